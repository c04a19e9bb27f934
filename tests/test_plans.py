"""Physical plans: relational jobs stay in the JVM, scans are pruned, no join is forced."""

from __future__ import annotations

import re

import pytest

from scanfold.plans import findings_jobs
from tests.conftest import tables_dir

PYTHON_NODES = re.compile(r"Python|InPandas|InArrow|ArrowEval")


def plan_of(df) -> str:
    """The formatted physical plan, as DataFrame.explain('formatted') prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)


def test_scans_read_only_needed_columns(spark):
    where = tables_dir("sf0.001")
    assert _read_schemas(plan_of(findings_jobs.distinct_ips(spark, where))) == ["struct<host:string>"]
    schemas = _read_schemas(plan_of(findings_jobs.medium_high_hosts(spark, where)))
    assert "struct<risk:string,host:string>" in schemas
    assert "struct<url:string,severity:string>" in schemas
    assert all("plugin_output" not in s and "evidence" not in s for s in schemas)


def test_filters_reach_the_scan(spark):
    plan = plan_of(findings_jobs.medium_high_hosts(spark, tables_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*StringContains\(source_file,/rsas/\)", plan)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(source_row,1\)", plan)


def test_catalog_join_is_left_to_adaptive_execution(spark):
    """No hint forces a side, and building the job runs nothing: Spark picks the join by measured bytes."""
    spark.sparkContext.setJobGroup("lazy", "building the enrichment")
    built = findings_jobs.enrich_plugins(spark, tables_dir("sf0.001"))
    started = [j for j in spark.sparkContext.statusTracker().getJobIdsForGroup("lazy")]
    spark.sparkContext.setJobGroup("tests", "other tests")
    plan = plan_of(built)
    assert "AdaptiveSparkPlan" in plan
    assert "ResolvedHint" not in built._jdf.queryExecution().analyzed().toString()
    assert len(started) <= 2  # reading the two tables' schemas


def test_exposure_and_overlap_need_no_join(spark):
    where = tables_dir("sf0.001")
    for job in (findings_jobs.host_exposure, findings_jobs.scanner_overlap):
        plan = plan_of(job(spark, where))
        assert "Join" not in plan, plan
