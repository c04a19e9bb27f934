"""Jobs over the consolidated findings tables.

Each job takes a SparkSession and the folder holding the tables and returns
a lazy DataFrame; nothing is collected. Jobs that deliver files also write
them below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.functions import (
    coerce_fields as coerce,
    extract_cves as cve_ids,
    file_name,
    risk_rank,
    url_host,
    url_port,
    url_scheme,
)
from scanfold.operators import findings as fo
from scanfold.operators import normalize as nz
from scanfold.operators import ports as po
from scanfold.operators import reports as rp
from scanfold.operators.numbering import medium_high_order
from scanfold.operators.numbering import number_rows as number
from scanfold.sources.tables import (
    AWVS_ALERTS,
    NESSUS_FINDINGS,
    NMAP_HOSTS,
    PLUGIN_CATALOG,
    SHEET_CELLS,
    read_table,
)
from scanfold.storage import new_work_dir

# ---------------------------------------------------------------- building blocks


def nessus_table(spark: SparkSession, tables_dir: str, with_catalog: bool = True) -> DataFrame:
    """Standardized Nessus findings, completed from the plugin catalog if asked."""
    catalog = read_table(spark, tables_dir, PLUGIN_CATALOG) if with_catalog else None
    return nz.normalize_nessus(read_table(spark, tables_dir, NESSUS_FINDINGS), catalog)


def rsas_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nz.normalize_rsas(read_table(spark, tables_dir, SHEET_CELLS))


def awvs_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nz.normalize_awvs(read_table(spark, tables_dir, AWVS_ALERTS))


def union_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The catalog only completes texts and CVEs, none of which the union carries.
    return fo.union_findings(
        nessus_table(spark, tables_dir, with_catalog=False),
        rsas_table(spark, tables_dir),
        awvs_table(spark, tables_dir),
    )


def medium_high_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fo.medium_high(union_table(spark, tables_dir))


def open_ports_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return po.open_port_rows(read_table(spark, tables_dir, NMAP_HOSTS))


# ---------------------------------------------------------------- normalization


def normalize_awvs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AWVS web findings standardized, one row per alert."""
    return awvs_table(spark, tables_dir)


def enrich_plugins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nessus findings completed from the plugin catalog, row count unchanged."""
    return nz.enrich_plugins(
        read_table(spark, tables_dir, NESSUS_FINDINGS), read_table(spark, tables_dir, PLUGIN_CATALOG)
    )


def resolve_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook rows with their differing headers mapped onto standard fields.

    The files whose header row matches no known spelling at all are written
    beside, as a report of templates the mapping does not cover yet.
    """
    cells = read_table(spark, tables_dir, SHEET_CELLS)
    nz.unmapped_files(cells).write.parquet(f"{new_work_dir(spark, 'resolved-columns')}/unmapped_files")
    return nz.resolve_columns(cells)


def union_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings of all three vulnerability scanners in one format."""
    return union_table(spark, tables_dir)


def coerce_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed port, protocol and scan time of raw Nessus findings."""
    typed = coerce("port", "protocol")
    return read_table(spark, tables_dir, NESSUS_FINDINGS).select(
        "source_file",
        "source_row",
        F.col("port").alias("port_raw"),
        F.col("protocol").alias("protocol_raw"),
        typed["port"].alias("port"),
        typed["protocol"].alias("protocol"),
        "scan_time",
    )


def extract_cves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct CVE ids of every Nessus finding that names any."""
    rows = read_table(spark, tables_dir, NESSUS_FINDINGS).filter(F.col("cve").isNotNull())
    return rows.select("source_file", "source_row", "cve", cve_ids("cve").alias("cves")).withColumn(
        "n_cves", F.size("cves").cast("int")
    )


def url_endpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheme, host and port of every distinct web finding URL."""
    urls = read_table(spark, tables_dir, AWVS_ALERTS).select("url").filter(F.col("url").isNotNull()).distinct()
    return urls.select(
        "url", url_scheme("url").alias("scheme"), url_host("url").alias("host"), url_port("url").alias("port")
    )


def source_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanner and file-name label of every scan file."""
    parts = []
    for scanner, table in (("nessus", NESSUS_FINDINGS), ("awvs", AWVS_ALERTS), ("nmap", NMAP_HOSTS)):
        files = read_table(spark, tables_dir, table).select("source_file").distinct()
        parts.append(files.select(F.lit(scanner).alias("scanner"), "source_file"))
    files = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return files.select(
        "scanner",
        "source_file",
        file_name("source_file").alias("file_name"),
        F.concat("scanner", F.lit(":"), file_name("source_file")).alias("source"),
    )


def risk_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw risk spelling across the scanner tables with rank, labels and count."""
    raw = (
        read_table(spark, tables_dir, NESSUS_FINDINGS).select(F.col("risk").alias("risk_raw"))
        .unionByName(read_table(spark, tables_dir, AWVS_ALERTS).select(F.col("severity").alias("risk_raw")))
        .unionByName(
            nz.resolve_columns(read_table(spark, tables_dir, SHEET_CELLS), ("risk",)).select(
                F.col("risk").alias("risk_raw")
            )
        )
    )
    return fo.risk_levels(raw)


# ---------------------------------------------------------------- lists and filters


def filter_min_risk(spark: SparkSession, tables_dir: str, level: str = "High") -> DataFrame:
    """Nessus findings at or above ``level`` (default 'High'), unchanged."""
    rows = read_table(spark, tables_dir, NESSUS_FINDINGS)
    return fo.filter_min_risk(rows, level, risk_rank("risk")).select(
        "source_file", "source_row", "host", "port", "name", "risk"
    )


def medium_high(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The medium-or-higher findings list across scanners."""
    return medium_high_table(spark, tables_dir)


def number_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The medium-or-higher list numbered 1..n in report order."""
    rows = medium_high_table(spark, tables_dir).select(
        "scanner", "source_file", "sheet", "source_row", "ip", "port", "vuln_name", "risk_rank"
    )
    numbered = number(rows, medium_high_order())
    return numbered.select(
        "seq", "scanner", "source_file", "sheet", "source_row", "ip", "port", "vuln_name", "risk_rank"
    )


def redact_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Medium-or-higher web findings with IPv4 addresses masked."""
    return rp.redact_web_list(awvs_table(spark, tables_dir))


def to_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thirteen recommended report fields for every unified finding, N/A filled.

    Rows follow the medium-or-higher report order and are numbered 1..n;
    first found and last scanned are the earliest and latest scan of the
    same finding across all records.
    """
    unified = rp.unified_findings(
        nessus_table(spark, tables_dir), rsas_table(spark, tables_dir), awvs_table(spark, tables_dir)
    )
    return rp.to_report(number(unified, medium_high_order("source"), derive=rp.with_history_times))


def with_placeholder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per RSAS file its medium-or-higher rows, or one note row when it has none."""
    cells = read_table(spark, tables_dir, SHEET_CELLS)
    rows = nz.normalize_rsas(cells).filter(F.col("risk_rank") >= 2).select(
        "source_file", "source_row", "ip", "vuln_name", "risk_rank"
    )
    return rp.with_placeholder(rows, nz.rsas_files(cells), "source_file")


# ---------------------------------------------------------------- per-host and per-URL summaries


def host_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings per host across all scanners, split by level."""
    return fo.host_summary(union_table(spark, tables_dir))


def medium_high_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts with medium-or-higher findings, counted by level."""
    return fo.medium_high_hosts(union_table(spark, tables_dir))


def distinct_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct hosts of the Nessus findings."""
    return fo.distinct_ips(read_table(spark, tables_dir, NESSUS_FINDINGS))


def merge_by_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One merged record per web finding URL."""
    return fo.merge_by_url(awvs_table(spark, tables_dir))


def merge_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicated evidence text per URL."""
    return fo.merge_evidence(read_table(spark, tables_dir, AWVS_ALERTS))


def finding_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last scan of each web finding."""
    return fo.finding_history(awvs_table(spark, tables_dir))


def web_host_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web findings per URL host."""
    return fo.web_host_totals(awvs_table(spark, tables_dir))


def top_vulnerabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty vulnerabilities on the most hosts at medium risk or above."""
    return fo.top_vulnerabilities(medium_high_table(spark, tables_dir), 20)


def scanner_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which scanners saw each host."""
    return fo.scanner_overlap(union_table(spark, tables_dir), open_ports_table(spark, tables_dir))


def host_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Medium-or-higher findings beside open endpoints, per host."""
    return fo.host_exposure(union_table(spark, tables_dir), po.open_endpoints(open_ports_table(spark, tables_dir)))


# ---------------------------------------------------------------- plugins, CVEs, delivery checks


def catalog_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plugins in findings that the plugin catalog lacks."""
    return fo.catalog_coverage(
        read_table(spark, tables_dir, NESSUS_FINDINGS), read_table(spark, tables_dir, PLUGIN_CATALOG)
    )


def cve_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CVEs across findings and catalog with affected host counts."""
    return fo.cve_inventory(nessus_table(spark, tables_dir))


def approx_hosts_per_plugin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and estimated distinct hosts per Nessus plugin."""
    return fo.approx_hosts_per_plugin(read_table(spark, tables_dir, NESSUS_FINDINGS))


def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan files delivered more than a week after their scan."""
    return fo.late_deliveries(read_table(spark, tables_dir, NESSUS_FINDINGS))


def duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered more than once in the Nessus and AWVS tables."""
    return fo.duplicate_records(read_table(spark, tables_dir, NESSUS_FINDINGS), "nessus").unionByName(
        fo.duplicate_records(read_table(spark, tables_dir, AWVS_ALERTS), "awvs")
    )


def unmatched_ports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings on endpoints that no Nmap scan saw open."""
    rows = nessus_table(spark, tables_dir, with_catalog=False).filter(
        F.col("ip").isNotNull() & (F.col("port") > 0) & F.col("protocol").isNotNull()
    )
    endpoints = po.open_endpoints(open_ports_table(spark, tables_dir))
    return rows.join(endpoints, ["ip", "port", "protocol"], "left_anti").select(
        "source_file", "source_row", "ip", "port", "protocol", "vuln_name", "risk_rank"
    )



# ---------------------------------------------------------------- trends over repeated scans


def weekly_host_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Medium-or-higher findings per host and scan week (Nessus and web findings)."""
    nessus = nessus_table(spark, tables_dir, with_catalog=False).select(
        "ip", "risk_rank", "scan_time", "source_file"
    )
    web = awvs_table(spark, tables_dir).select(F.col("host").alias("ip"), "risk_rank", "scan_time", "source_file")
    return fo.weekly_host_risk(nessus.unionByName(web))


def remediation_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Medium-or-higher Nessus findings of each host's latest scan already seen before."""
    rows = nessus_table(spark, tables_dir, with_catalog=False).select(
        "ip", "port", "protocol", "vuln_name", "risk_rank", "scan_time", "source_file"
    )
    return fo.remediation_backlog(rows)


def scan_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Nessus scan file: medium-or-higher findings, new ones and recurring ones."""
    rows = nessus_table(spark, tables_dir, with_catalog=False).select(
        "source_file", "scan_time", "ip", "port", "protocol", "vuln_name", "risk_rank"
    )
    return fo.scan_delta(rows)


def risk_vs_cvss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nessus findings per stated risk and CVSS band, showing where they disagree."""
    return fo.risk_vs_cvss(read_table(spark, tables_dir, NESSUS_FINDINGS))


# Jobs runnable by name: each takes (session, tables folder) and returns its result.
JOBS = (
    "normalize_awvs",
    "enrich_plugins",
    "resolve_columns",
    "union_findings",
    "coerce_fields",
    "extract_cves",
    "url_endpoint",
    "source_label",
    "risk_levels",
    "filter_min_risk",
    "medium_high",
    "number_rows",
    "redact_report",
    "to_report",
    "with_placeholder",
    "host_summary",
    "medium_high_hosts",
    "distinct_ips",
    "merge_by_url",
    "merge_evidence",
    "finding_history",
    "web_host_totals",
    "top_vulnerabilities",
    "scanner_overlap",
    "host_exposure",
    "catalog_coverage",
    "cve_inventory",
    "approx_hosts_per_plugin",
    "late_deliveries",
    "duplicate_records",
    "unmatched_ports",
    "weekly_host_risk",
    "remediation_backlog",
    "scan_delta",
    "risk_vs_cvss",
)
