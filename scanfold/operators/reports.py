"""Report shaping: the thirteen recommended fields, placeholders, redaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanfold.functions import risk_label_zh, source_label
from scanfold.functions.network import IPV4_PATTERN
from scanfold.functions.risk import MEDIUM, rank_of

# The recommended report fields, in order, with their Chinese headers.
REPORT_FIELDS = (
    ("seq", "序号"),
    ("ip", "IP"),
    ("port", "端口"),
    ("protocol", "协议"),
    ("vuln_name", "漏洞名称"),
    ("risk_level", "风险等级"),
    ("description", "漏洞说明"),
    ("remediation", "加固建议"),
    ("cve", "CVE"),
    ("evidence", "证据"),
    ("source", "来源文件"),
    ("first_seen", "首次发现时间"),
    ("last_seen", "最后扫描时间"),
)

PLACEHOLDER_NOTE = "no medium or high findings"


def placeholder_note(level: str) -> str:
    """What a report says that has no finding at ``level`` or above."""
    return PLACEHOLDER_NOTE if rank_of(level) == MEDIUM else f"no findings at {level} or above"


# Masking rules as (Java regular expression, replacement): by default every
# IPv4 address keeps its first two octets, 192.0.2.17 -> 192.0.*.*.
DEFAULT_REDACTIONS: tuple[tuple[str, str], ...] = ((IPV4_PATTERN, "$1.*.*"),)


def unified_findings(nessus: DataFrame, rsas: DataFrame, awvs: DataFrame) -> DataFrame:
    """All scanners' findings carrying every field of the report."""
    none = F.lit(None).cast("string")
    n = nessus.select(
        source_label("nessus", "source_file").alias("source"), "source_file", none.alias("sheet"), "source_row",
        "ip", "port", "protocol", none.alias("url"), "vuln_name", "risk_rank", "description", "remediation", "cves",
        "evidence", "scan_time",
    )
    r = rsas.select(
        source_label("rsas", "source_file").alias("source"), "source_file", "sheet", "source_row",
        "ip", "port", "protocol", none.alias("url"), "vuln_name", "risk_rank", "description", "remediation", "cves",
        none.alias("evidence"), F.lit(None).cast("timestamp_ntz").alias("scan_time"),
    )
    a = awvs.select(
        source_label("awvs", "source_file").alias("source"), "source_file", none.alias("sheet"), "source_row",
        F.col("host").alias("ip"), "port", none.alias("protocol"), "url", "vuln_name", "risk_rank",
        none.alias("description"), F.col("remediation"), F.array().cast("array<string>").alias("cves"),
        "evidence", "scan_time",
    )
    return n.unionByName(r).unionByName(a)


FINDING_IDENTITY = ("ip", "port", "protocol", "url", "vuln_name")


def with_history_times(findings: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """``findings`` with first_seen and last_seen: the earliest and latest scan
    time of the same finding (ip, port, protocol, url, name; nulls equal) in
    ``seen``, which is ``findings`` itself unless given.

    One aggregation per finding, joined back on the full identity, so a
    finding seen in many scans is combined map-side instead of being gathered
    in one task. Records without scan times leave both times null.
    """
    times = (findings if seen is None else seen).groupBy(*FINDING_IDENTITY).agg(
        F.min("scan_time").alias("first_seen"), F.max("scan_time").alias("last_seen")
    )
    keyed = times.select(*[F.col(c).alias(f"_k_{c}") for c in FINDING_IDENTITY], "first_seen", "last_seen")
    cond = [findings[c].eqNullSafe(keyed[f"_k_{c}"]) for c in FINDING_IDENTITY]
    return findings.join(keyed, cond, "left").drop(*[f"_k_{c}" for c in FINDING_IDENTITY])


def to_report(numbered: DataFrame, missing: str = "N/A", lang: str = "en") -> DataFrame:
    """The thirteen report fields in order, as text, absent values filled.

    ``numbered`` is unified_findings with ``seq``, and with first_seen and
    last_seen from :func:`with_history_times`; without them both times are
    the record's own scan time. A missing time shows ``missing``.
    """
    ts_fmt = "yyyy-MM-dd HH:mm:ss"
    first = F.col("first_seen") if "first_seen" in numbered.columns else F.col("scan_time")
    last = F.col("last_seen") if "last_seen" in numbered.columns else F.col("scan_time")
    cols = {
        "seq": F.col("seq").cast("string"),
        "ip": F.col("ip"),
        "port": F.col("port").cast("string"),
        "protocol": F.col("protocol"),
        "vuln_name": F.col("vuln_name"),
        "risk_level": risk_label_zh("risk_rank"),
        "description": F.col("description"),
        "remediation": F.col("remediation"),
        "cve": F.when(F.size("cves") > 0, F.array_join("cves", ",")),
        "evidence": F.col("evidence"),
        "source": F.col("source"),
        "first_seen": F.date_format(first, ts_fmt),
        "last_seen": F.date_format(last, ts_fmt),
    }
    names = {en: (zh if lang == "zh" else en) for en, zh in REPORT_FIELDS}
    return numbered.select(*[F.coalesce(cols[en], F.lit(missing)).alias(names[en]) for en, _ in REPORT_FIELDS])


def with_placeholder(rows: DataFrame, groups: DataFrame, key: str, note: str = PLACEHOLDER_NOTE) -> DataFrame:
    """``rows`` plus one placeholder row (fields null, ``note`` set) per empty group.

    ``groups`` lists every group key (for example every input file), so a
    group with no rows is told apart from a group that failed to load.
    Found by an anti join on the key; nothing is collected to the driver.
    """
    empty = groups.select(key).distinct().join(rows.select(key).distinct(), key, "left_anti")
    fields = [c for c in rows.columns if c != key]
    placeholder = empty.select(
        key, *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in fields], F.lit(note).alias("note")
    )
    return rows.withColumn("note", F.lit(None).cast("string")).unionByName(placeholder)


def redact(report: DataFrame, columns: list[str], rules: tuple[tuple[str, str], ...] = DEFAULT_REDACTIONS) -> DataFrame:
    """``report`` with every rule applied, in order, to the text ``columns``.

    Run it after all grouping, so masked values never merge distinct hosts.
    Null values and text no rule matches stay as they are.
    """
    masked = {}
    for c in columns:
        expr = F.col(c)
        for pattern, replacement in rules:
            expr = F.regexp_replace(expr, pattern, replacement)
        masked[c] = expr
    return report.withColumns(masked)


def redact_web_list(awvs: DataFrame, rules: tuple[tuple[str, str], ...] = DEFAULT_REDACTIONS) -> DataFrame:
    """Medium-or-higher web findings with IPv4 addresses masked for hand-off."""
    listed = awvs.filter(F.col("risk_rank") >= MEDIUM).select(
        "source_file", "source_row", "url", "host", "evidence", "vuln_name", "risk_rank"
    )
    return redact(listed, ["url", "host", "evidence"], rules)
