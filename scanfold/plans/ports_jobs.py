"""Jobs over Nmap host records and prepared open-port sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanfold.operators import ports as po
from scanfold.sources.tables import NMAP_HOSTS, SHEET_CELLS, read_table


def open_port_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open ports of the Nmap host records."""
    return po.open_port_rows(read_table(spark, tables_dir, NMAP_HOSTS))


def merge_host_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per open endpoint across repeated scans."""
    return po.merge_host_scans(open_port_rows(spark, tables_dir))


def port_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host scans and hosts with each port open."""
    return po.port_frequency(open_port_rows(spark, tables_dir))


def port_persistence(spark: SparkSession, tables_dir: str, min_percent: int = 80) -> DataFrame:
    """Always-open versus temporarily open ports per host."""
    hosts = read_table(spark, tables_dir, NMAP_HOSTS)
    return po.port_persistence(po.open_port_rows(hosts), hosts, min_percent)


def port_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open-port statistics by port, service and protocol."""
    return po.port_stats(open_port_rows(spark, tables_dir))


def port_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ports that opened or closed on each host between consecutive scans."""
    return po.port_changes(read_table(spark, tables_dir, NMAP_HOSTS))


def port_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The port survey from Nmap records and prepared open-port sheets."""
    return po.port_survey(read_table(spark, tables_dir, NMAP_HOSTS), read_table(spark, tables_dir, SHEET_CELLS))


# Jobs runnable by name: each takes (session, tables folder) and returns its result.
JOBS = (
    "open_port_rows",
    "merge_host_scans",
    "port_frequency",
    "port_persistence",
    "port_stats",
    "port_changes",
    "port_survey",
)
