"""Access to the consolidated scan tables stored as Parquet in one folder.

Each table lives at ``<tables_dir>/<name>.parquet``. Reads are lazy, so the
column pruning and filters of each job reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

UPLOAD_FILES = "upload_files"
SITE_UPLOADS = "site_uploads"
NESSUS_FINDINGS = "nessus_findings"
AWVS_ALERTS = "awvs_alerts"
SHEET_CELLS = "sheet_cells"
NMAP_HOSTS = "nmap_hosts"
PLUGIN_CATALOG = "plugin_catalog"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily read one table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
