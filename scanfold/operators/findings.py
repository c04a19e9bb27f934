"""Unified findings and the reports built on them.

Every function takes and returns DataFrames. Aggregations group on host,
URL, plugin or CVE keys; all use aggregates with map-side partial
aggregation, so a host or URL holding a large share of the rows is combined
inside each task before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scanfold.functions import (
    blank_to_null,
    normalize_plugin_id,
    rank_of,
    risk_label_en,
    risk_label_zh,
    risk_rank,
    source_label,
    url_host,
)
from scanfold.functions.risk import MEDIUM

UNION_COLUMNS = (
    "scanner",
    "source",
    "source_file",
    "sheet",
    "source_row",
    "ip",
    "port",
    "url",
    "vuln_name",
    "risk_rank",
)

MEDIUM_HIGH_COLUMNS = (
    "scanner",
    "source_file",
    "sheet",
    "source_row",
    "ip",
    "port",
    "url",
    "vuln_name",
    "risk_rank",
    "risk_label",
)


def _null_str() -> Column:
    return F.lit(None).cast("string")


def union_findings(nessus: DataFrame, rsas: DataFrame, awvs: DataFrame) -> DataFrame:
    """All scanners' standardized findings in one format, duplicates kept.

    Inputs are the outputs of normalize_nessus, normalize_rsas and
    normalize_awvs. A web finding's host and port come from its URL.
    """
    n = nessus.select(
        F.lit("nessus").alias("scanner"),
        source_label("nessus", "source_file").alias("source"),
        "source_file",
        _null_str().alias("sheet"),
        "source_row",
        "ip",
        "port",
        _null_str().alias("url"),
        "vuln_name",
        "risk_rank",
    )
    r = rsas.select(
        F.lit("rsas").alias("scanner"),
        source_label("rsas", "source_file").alias("source"),
        "source_file",
        "sheet",
        "source_row",
        "ip",
        "port",
        _null_str().alias("url"),
        "vuln_name",
        "risk_rank",
    )
    a = awvs.select(
        F.lit("awvs").alias("scanner"),
        source_label("awvs", "source_file").alias("source"),
        "source_file",
        _null_str().alias("sheet"),
        "source_row",
        F.col("host").alias("ip"),
        "port",
        "url",
        "vuln_name",
        "risk_rank",
    )
    return n.unionByName(r).unionByName(a)


def filter_min_risk(df: DataFrame, level: str, rank: Column | str = "risk_rank") -> DataFrame:
    """Rows whose rank is at least the rank of ``level`` (e.g. 'Medium' or '中').

    ``rank`` is a rank column or expression; pass ``risk_rank('risk')`` to rank
    raw text. Unknown levels raise instead of returning nothing.
    """
    threshold = rank_of(level)
    r = F.col(rank) if isinstance(rank, str) else rank
    return df.filter(r.isNotNull() & (r >= threshold))


def medium_high(union: DataFrame, level: str = "Medium") -> DataFrame:
    """The list of findings at ``level`` or above, critical ones included, with Chinese labels."""
    return filter_min_risk(union, level).select(
        *MEDIUM_HIGH_COLUMNS[:-1], risk_label_zh("risk_rank").alias("risk_label")
    )


def _count_rank(rank: int) -> Column:
    return F.count_if(F.col("risk_rank") == rank)


def host_summary(union: DataFrame) -> DataFrame:
    """Per host: all findings, the split by level and the highest rank."""
    return (
        union.filter(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(
            F.count(F.lit(1)).alias("n_findings"),
            _count_rank(4).alias("n_critical"),
            _count_rank(3).alias("n_high"),
            _count_rank(2).alias("n_medium"),
            _count_rank(1).alias("n_low"),
            F.max("risk_rank").alias("max_rank"),
        )
    )


def medium_high_hosts(union: DataFrame) -> DataFrame:
    """Hosts with medium-or-higher findings, counted by level."""
    return (
        union.filter(F.col("ip").isNotNull() & (F.col("risk_rank") >= MEDIUM))
        .groupBy("ip")
        .agg(
            F.count(F.lit(1)).alias("n_findings"),
            _count_rank(4).alias("n_critical"),
            _count_rank(3).alias("n_high"),
            _count_rank(2).alias("n_medium"),
        )
    )


def distinct_ips(findings: DataFrame, host: str = "host") -> DataFrame:
    """Distinct trimmed, non-blank hosts, compared exactly."""
    return findings.select(blank_to_null(host).alias("ip")).filter(F.col("ip").isNotNull()).distinct()


def merge_by_url(awvs: DataFrame, keys: tuple[str, ...] = ("url",)) -> DataFrame:
    """One record per URL (or per ``keys``): the most severe record's fields plus all names.

    The winner has the highest rank (null lowest), then the lowest
    (source_file, source_row). Names are de-duplicated map-side. Records
    with a null first key pass no row.
    """
    order = F.struct(
        (-F.coalesce(F.col("risk_rank"), F.lit(-1))).alias("r"),
        F.col("source_file").alias("f"),
        F.col("source_row").alias("n"),
    )
    fields = [c for c in ("vuln_name", "risk_rank", "scope", "plugin_id") if c not in keys]
    rec = F.struct(*fields)
    return (
        awvs.filter(F.col(keys[0]).isNotNull())
        .groupBy(*keys)
        .agg(
            F.min_by(rec, order).alias("w"),
            F.array_sort(F.collect_set("vuln_name")).alias("vuln_names"),
            F.count(F.lit(1)).alias("n_records"),
        )
        .select(*keys, *[F.col(f"w.{c}").alias(c) for c in fields], "vuln_names", "n_records")
    )


def _joined_evidence(evidence: Column) -> Column:
    texts = F.array_sort(F.collect_set(evidence))
    return F.when(F.size(texts) > 0, F.array_join(texts, "\n"))


def merge_evidence(alerts: DataFrame, keys: tuple[str, ...] = ("url",)) -> DataFrame:
    """Per URL (or per ``keys``, trimmed): distinct trimmed evidence texts, sorted and joined by newlines."""
    ev = blank_to_null("evidence")
    return (
        alerts.select(*[blank_to_null(k).alias(k) for k in keys], ev.alias("ev"))
        .filter(F.col(keys[0]).isNotNull())
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_set("ev")).alias("texts"))
        .select(
            *keys,
            F.when(F.size("texts") > 0, F.array_join("texts", "\n")).alias("evidence"),
            F.size("texts").cast("int").alias("n_evidence"),
        )
    )


def web_summary(awvs: DataFrame) -> DataFrame:
    """Merged web summary: per URL the worst level in Chinese, names and evidence."""
    return (
        awvs.filter(F.col("url").isNotNull())
        .groupBy("url")
        .agg(
            F.max("risk_rank").alias("risk_rank"),
            F.array_sort(F.collect_set("vuln_name")).alias("vuln_names"),
            _joined_evidence(F.col("evidence")).alias("evidence"),
            F.count(F.lit(1)).alias("n_records"),
        )
        .select(
            "url",
            "risk_rank",
            risk_label_zh("risk_rank").alias("risk_label"),
            "vuln_names",
            "evidence",
            "n_records",
        )
    )


def finding_history(awvs: DataFrame, keys: tuple[str, ...] = ("url", "vuln_name")) -> DataFrame:
    """First and last scan time of each web finding, identified by ``keys`` (nulls equal)."""
    return (
        awvs.filter(F.col("url").isNotNull())
        .groupBy(*keys)
        .agg(
            F.min("scan_time").alias("first_seen"),
            F.max("scan_time").alias("last_seen"),
            F.count(F.lit(1)).alias("n_records"),
            F.count_distinct("source_file").alias("n_scans"),
        )
    )


def web_host_totals(awvs: DataFrame) -> DataFrame:
    """Per URL host: web findings before merging, URLs and the split by level."""
    return (
        awvs.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count(F.lit(1)).alias("n_findings"),
            F.count_distinct("url").alias("n_urls"),
            _count_rank(3).alias("n_high"),
            _count_rank(2).alias("n_medium"),
            _count_rank(1).alias("n_low"),
            F.max("risk_rank").alias("max_rank"),
        )
    )


def top_vulnerabilities(medium_high_rows: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` vulnerability names affecting the most hosts.

    Distinct (name, host) pairs are formed first, so a name seen on one host
    many times costs one pair; the final ordering is a top-k per partition
    followed by a merge of ``n`` rows per partition.
    """
    host = F.coalesce(F.col("ip"), url_host("url"))
    per_name = (
        medium_high_rows.select("vuln_name", host.alias("host"), "risk_rank")
        .filter(F.col("vuln_name").isNotNull() & F.col("host").isNotNull())
        .groupBy("vuln_name")
        .agg(F.count_distinct("host").alias("n_hosts"), F.max("risk_rank").alias("max_rank"))
    )
    top = per_name.orderBy(F.desc("n_hosts"), F.desc("max_rank"), F.asc("vuln_name")).limit(n)
    # At most n rows remain, so numbering them in one partition is free.
    top = top.coalesce(1)
    rank = F.row_number().over(Window.orderBy(F.desc("n_hosts"), F.desc("max_rank"), F.asc("vuln_name")))
    return top.select(rank.cast("int").alias("rank"), "vuln_name", "n_hosts", "max_rank")


def scanner_overlap(union: DataFrame, open_ports: DataFrame) -> DataFrame:
    """Per host, the sorted set of scanners (nessus, rsas, awvs, nmap) that saw it."""
    seen = union.select("ip", "scanner").unionByName(open_ports.select("ip", F.lit("nmap").alias("scanner")))
    return (
        seen.filter(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(F.array_sort(F.collect_set("scanner")).alias("scanners"))
        .select("ip", "scanners", F.size("scanners").cast("int").alias("n_scanners"))
    )


def host_exposure(union: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Medium-or-higher findings and open endpoints per host, in one aggregation.

    ``endpoints`` holds one row per open (ip, port, protocol). Both inputs are
    tagged and unioned, then grouped once by ip: no join, one shuffle.
    """
    f = union.filter(F.col("ip").isNotNull()).select(
        "ip",
        (F.col("risk_rank") >= MEDIUM).cast("int").alias("mh"),
        "risk_rank",
        F.lit(0).alias("ep"),
    )
    e = endpoints.select("ip", F.lit(0).alias("mh"), F.lit(None).cast("int").alias("risk_rank"), F.lit(1).alias("ep"))
    agg = (
        f.unionByName(e)
        .groupBy("ip")
        .agg(
            F.coalesce(F.sum("mh"), F.lit(0)).cast("bigint").alias("n_findings"),
            F.max("risk_rank").alias("max_rank"),
            F.sum("ep").cast("bigint").alias("n_open_endpoints"),
        )
    )
    return agg.filter((F.col("n_findings") > 0) | (F.col("n_open_endpoints") > 0))


def risk_levels(raw_values: DataFrame) -> DataFrame:
    """Every distinct raw risk spelling with its rank, labels and frequency."""
    counted = raw_values.groupBy("risk_raw").agg(F.count(F.lit(1)).alias("n_rows"))
    rank = risk_rank("risk_raw")
    return counted.select(
        "risk_raw",
        rank.alias("risk_rank"),
        risk_label_en(rank).alias("label_en"),
        risk_label_zh(rank).alias("label_zh"),
        "n_rows",
    )


def catalog_coverage(findings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plugins seen in findings that the catalog lacks, with their frequency."""
    keys = catalog.select(normalize_plugin_id("plugin_id").alias("plugin_id")).filter(
        F.col("plugin_id").isNotNull()
    ).distinct()
    rows = findings.select(
        normalize_plugin_id("plugin_id").alias("plugin_id"),
        blank_to_null("host").alias("host"),
        blank_to_null("name").alias("name"),
    ).filter(F.col("plugin_id").isNotNull())
    missing = rows.join(keys, "plugin_id", "left_anti")
    return missing.groupBy("plugin_id").agg(
        F.min("name").alias("vuln_name"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("host").alias("n_hosts"),
    )


def cve_inventory(nessus_std: DataFrame) -> DataFrame:
    """Per CVE: affected hosts, findings and the highest rank, from enriched findings."""
    return (
        nessus_std.filter(F.col("ip").isNotNull())
        .select("ip", "risk_rank", F.explode("cves").alias("cve"))
        .groupBy("cve")
        .agg(
            F.count_distinct("ip").alias("n_hosts"),
            F.count(F.lit(1)).alias("n_findings"),
            F.max("risk_rank").alias("max_rank"),
        )
    )


def approx_hosts_per_plugin(findings: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Rows and an HLL estimate of distinct hosts per plugin.

    Sketches merge map-side, so a plugin present on millions of rows costs a
    few kilobytes of shuffle. lgConfigK=12 gives about 1.6% standard error,
    and small cardinalities are counted exactly by the sketch's list and set
    modes.
    """
    rows = findings.select(
        normalize_plugin_id("plugin_id").alias("plugin_id"), blank_to_null("host").alias("host")
    ).filter(F.col("plugin_id").isNotNull())
    return rows.groupBy("plugin_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("host", lg_config_k)), F.lit(0)).alias("n_hosts"),
    )


def late_deliveries(findings: DataFrame, max_delay_days: int = 7) -> DataFrame:
    """Scan files loaded more than ``max_delay_days`` after they were scanned."""
    files = findings.groupBy("source_file").agg(
        F.min("scan_time").alias("scan_time"),
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    delay_us = F.timestamp_diff("MICROSECOND", F.col("scan_time"), F.col("loaded_at"))
    return files.filter(
        F.col("scan_time").isNotNull() & (delay_us > max_delay_days * 86_400_000_000)
    ).select("source_file", "scan_time", "loaded_at", (delay_us / 3_600_000_000).alias("delay_hours"), "n_rows")


def duplicate_records(df: DataFrame, table: str) -> DataFrame:
    """Groups of rows identical in every column, with their size.

    Rows are grouped by their record key and a 64-bit fingerprint of all
    columns, with a null flag per column so that nulls in different places
    never hash alike. The shuffle carries a few dozen bytes per row instead
    of the full text columns; two different rows of one record key would
    have to collide in 64 bits to be merged.
    """
    cols = [F.col(c) for c in df.columns]
    fp = F.xxhash64(*cols, *[c.isNull() for c in cols])
    return (
        df.select("source_file", "source_row", fp.alias("fp"))
        .groupBy("source_file", "source_row", "fp")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select(F.lit(table).alias("table"), "source_file", "source_row", "copies")
    )


def week_start(ts: Column | str) -> Column:
    """Monday of the ISO week holding a timestamp, as a date."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_sub(F.to_date(t), (F.dayofweek(t) + 5) % 7)


def weekly_host_risk(timed: DataFrame) -> DataFrame:
    """Medium-or-higher findings per host and scan week, with the scans behind them.

    ``timed`` holds findings with ip, risk_rank, scan_time and source_file;
    rows without a host or a scan time are left out.
    """
    rows = timed.filter(F.col("ip").isNotNull() & F.col("scan_time").isNotNull() & (F.col("risk_rank") >= MEDIUM))
    return rows.groupBy("ip", week_start("scan_time").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_findings"),
        _count_rank(4).alias("n_critical"),
        _count_rank(3).alias("n_high"),
        _count_rank(2).alias("n_medium"),
        F.count_distinct("source_file").alias("n_scans"),
    )


FINDING_IDENTITY = ("ip", "port", "protocol", "vuln_name")


def remediation_backlog(findings: DataFrame) -> DataFrame:
    """Medium-or-higher findings of each host's latest scan that earlier scans already saw.

    ``findings`` holds standardized rows (ip, port, protocol, vuln_name,
    risk_rank, scan_time, source_file). The latest scan time per host is one
    small aggregation, joined back to the rows; adaptive execution broadcasts
    it when its measured size allows and otherwise splits a hot host's side
    of the shuffled join. One more aggregation per finding identity (nulls
    equal) yields first and last sighting, so no host's rows are ever
    gathered in one task.
    """
    rows = findings.filter(F.col("ip").isNotNull() & F.col("scan_time").isNotNull())
    latest = rows.groupBy("ip").agg(F.max("scan_time").alias("latest_scan"))
    marked = rows.join(latest, "ip").withColumn(
        "in_latest", F.col("scan_time") == F.col("latest_scan")
    )
    per_finding = marked.groupBy(*FINDING_IDENTITY).agg(
        F.min("scan_time").alias("first_seen"),
        F.max("scan_time").alias("last_seen"),
        F.max(F.when(F.col("in_latest"), F.col("risk_rank"))).alias("risk_rank"),
        F.count_distinct("source_file").alias("n_scans"),
    )
    return per_finding.filter(
        (F.col("risk_rank") >= MEDIUM) & (F.col("first_seen") < F.col("last_seen"))
    ).select(
        *FINDING_IDENTITY,
        "risk_rank",
        "first_seen",
        "last_seen",
        F.datediff(F.to_date("last_seen"), F.to_date("first_seen")).alias("age_days"),
        "n_scans",
    )


def scan_delta(findings: DataFrame) -> DataFrame:
    """Per scan file with a scan time: its medium-or-higher findings, how many are new, how many recur.

    ``findings`` holds standardized rows (source_file, scan_time, ip, port,
    protocol, vuln_name, risk_rank). A finding (ip, port, protocol, name;
    nulls equal) is new in a file when no scan before that file's scan time
    saw it. A scan that found nothing of medium risk or above shows zeros, so
    a clean rescan is visible. The first sighting per finding is one
    aggregation joined back on the full identity, so a finding seen in many
    scans is never gathered in one task.
    """
    timed = findings.filter(F.col("scan_time").isNotNull())
    rows = timed.filter(F.col("risk_rank") >= MEDIUM).select("source_file", "scan_time", *FINDING_IDENTITY)
    per_file = rows.groupBy("source_file", *FINDING_IDENTITY).agg(F.min("scan_time").alias("scan_time"))
    first = rows.groupBy(*FINDING_IDENTITY).agg(F.min("scan_time").alias("first_seen"))
    keyed = first.select(*[F.col(c).alias(f"_k_{c}") for c in FINDING_IDENTITY], "first_seen")
    cond = [per_file[c].eqNullSafe(keyed[f"_k_{c}"]) for c in FINDING_IDENTITY]
    marked = per_file.join(keyed, cond).select(
        "source_file", "scan_time", (F.col("first_seen") >= F.col("scan_time")).alias("is_new")
    )
    scans = timed.groupBy("source_file").agg(F.min("scan_time").alias("scan_time"))
    return marked.unionByName(scans.withColumn("is_new", F.lit(None).cast("boolean"))).groupBy("source_file").agg(
        F.min("scan_time").alias("scan_time"),
        F.count("is_new").alias("n_findings"),
        F.count_if("is_new").alias("n_new"),
        F.count_if(~F.col("is_new")).alias("n_recurring"),
    )


def cvss_rank(score: Column | str) -> Column:
    """Rank of a CVSS score text by the CVSS v3 qualitative scale, null when not a score in 0-10.

    0.0 None, 0.1-3.9 Low, 4.0-6.9 Medium, 7.0-8.9 High, 9.0-10.0 Critical.
    """
    col = F.col(score) if isinstance(score, str) else score
    value = blank_to_null(col).try_cast("double")
    rank = (
        F.when(value == 0, 0).when(value < 4.0, 1).when(value < 7.0, 2).when(value < 9.0, 3).otherwise(4)
    )
    return F.when((value >= 0) & (value <= 10), rank).cast("int")


def risk_vs_cvss(findings: DataFrame) -> DataFrame:
    """Stated risk against the CVSS band of each scored Nessus finding, counted per pair.

    Rows whose score text is missing or not a number from 0 to 10 are left
    out; repeated rows count. ``agrees`` tells pairs whose ranks match, so
    findings rated far below their score stand out.
    """
    scored = findings.select(
        risk_rank("risk").alias("risk_rank"), cvss_rank("cvss").alias("cvss_rank"), blank_to_null("host").alias("host")
    ).filter(F.col("cvss_rank").isNotNull())
    return (
        scored.groupBy("risk_rank", "cvss_rank")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("host").alias("n_hosts"))
        .withColumn("agrees", F.coalesce(F.col("risk_rank") == F.col("cvss_rank"), F.lit(False)))
    )
