"""The command line: listing jobs and running one into a new folder."""

from __future__ import annotations

import os
import tempfile

from scanfold.__main__ import jobs, main
from tests.conftest import tables_dir


def test_run_writes_csv_with_lists_joined(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="scanfold-cli-"), "merged")
    assert main(["run", "merge_by_url", "--tables", tables_dir("sf0.001"), "--out", out, "--format", "csv"]) == 0
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(out)
    assert back.columns == ["url", "vuln_name", "risk_rank", "scope", "plugin_id", "vuln_names", "n_records"]
    assert back.count() == spark.read.parquet(f"{tables_dir('sf0.001')}/awvs_alerts.parquet").select(
        "url"
    ).dropna().selectExpr("trim(url)").filter("length(trim(url)) > 0").distinct().count()
