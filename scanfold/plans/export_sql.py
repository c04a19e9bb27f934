"""Reference SQL for the delivery jobs of ``export_jobs``.

Each constant restates what a job's written files read back as, in plain
SQL (DuckDB dialect) over the stored tables; tests compare the Spark job
with it.
"""

from __future__ import annotations

from scanfold.plans.findings_sql import MEDIUM_HIGH_ROWS

EXPORT_CSV = f"""
    SELECT scanner, source_file, sheet, source_row, ip, CAST(port AS VARCHAR) AS port, url, vuln_name,
           risk_rank, risk_label
    FROM ({MEDIUM_HIGH_ROWS})"""
