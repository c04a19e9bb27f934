"""Jobs that relate findings to other scans, to networks and to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanfold.operators import issues, networks, timelines
from scanfold.plans.findings_jobs import medium_high_table, nessus_table, rsas_table, union_table
from scanfold.sources.tables import NMAP_HOSTS, read_table


def finding_port_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the last Nmap scan before each Nessus finding saw its port open."""
    return timelines.finding_port_state(nessus_table(spark, tables_dir, with_catalog=False), read_table(spark, tables_dir, NMAP_HOSTS))


def time_to_fix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long findings of each Nessus plugin stay open."""
    return timelines.time_to_fix(nessus_table(spark, tables_dir, with_catalog=False))


def subnet_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks in which findings of medium risk or above concentrate."""
    return networks.subnet_exposure(medium_high_table(spark, tables_dir))


def host_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What Nessus and RSAS report about the same vulnerability on a host, as one issue."""
    return issues.host_issues(nessus_table(spark, tables_dir), rsas_table(spark, tables_dir))


def similar_vulnerability_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vulnerability names that differ only slightly, within and across scanners."""
    return issues.similar_names(union_table(spark, tables_dir))


# Jobs runnable by name: each takes (session, tables folder) and returns its result.
JOBS = (
    "finding_port_state",
    "time_to_fix",
    "subnet_exposure",
    "host_issues",
    "similar_vulnerability_names",
)
