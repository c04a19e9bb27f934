"""Standardize each scanner's raw records into findings.

Nessus CSV rows, RSAS workbook cells and AWVS web alerts arrive under
different field names and spellings. Each function here is one projection
(plus, for workbooks, one aggregation that pivots cells into records), so a
scanner's normalization runs as a single stage with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanfold.functions import (
    blank_or_na_to_null,
    blank_to_null,
    extract_cves,
    normalize_plugin_id,
    normalize_protocol,
    parse_port,
    risk_label_zh,
    risk_rank,
    trim_header,
    url_host,
    url_port,
    utrim,
)

# Accepted header spellings per standard field, in order of preference.
# Report templates differ between scanner versions and languages.
HEADER_CANDIDATES: dict[str, tuple[str, ...]] = {
    "ip": ("IP", "主机", "IP地址"),
    "port": ("端口", "端口号", "Port"),
    "protocol": ("协议", "Protocol"),
    "vuln_name": ("漏洞名称", "Vulnerability"),
    "risk": ("风险等级", "危险程度", "Risk", "风险级别"),
    "description": ("漏洞说明", "详细描述", "Description"),
    "remediation": ("加固建议", "解决办法", "Solution"),
    "cve": ("CVE", "CVE编号"),
    "service": ("服务", "Service"),
    "found_at": ("发现时间",),
}

# Header spellings of AWVS report workbooks, mapped to the web alert fields.
AWVS_CANDIDATES: dict[str, tuple[str, ...]] = {
    "url": ("URL",),
    "vuln_name": ("漏洞名称", "Vulnerability"),
    "severity": ("风险", "风险等级", "Severity"),
    "evidence": ("证据", "Evidence"),
    "recommendation": ("建议", "加固建议", "Recommendation"),
    "scope": ("影响范围", "Scope"),
    "plugin_id": ("插件ID", "Plugin ID"),
}

# Header spellings of plugin mapping workbooks.
CATALOG_CANDIDATES: dict[str, tuple[str, ...]] = {
    "plugin_id": ("插件ID", "Plugin ID", "plugin_id"),
    "vuln_name": ("漏洞名称", "Vulnerability", "Name", "vuln_name"),
    "description": ("漏洞说明", "详细描述", "Description"),
    "remediation": ("加固建议", "解决办法", "Solution", "remediation"),
    "cve": ("CVE", "CVE编号"),
}

FINDING_FIELDS = ("ip", "port", "protocol", "vuln_name", "risk", "description", "remediation", "cve")
SHEET_KEYS = ("source_file", "sheet", "source_row")


def with_spellings(extra: dict[str, tuple[str, ...]]) -> dict[str, tuple[str, ...]]:
    """The accepted header spellings with ``extra`` ones after them, by standard field."""
    unknown = extra.keys() - HEADER_CANDIDATES.keys()
    if unknown:
        raise ValueError(f"no such standard fields: {sorted(unknown)}")
    return {field: (*known, *extra.get(field, ())) for field, known in HEADER_CANDIDATES.items()}


def _header_match(
    header: Column, fields: tuple[str, ...], candidates: dict[str, tuple[str, ...]] | None = None
) -> tuple[Column, Column]:
    """(field, preference) of a header cell, both null when nothing matches."""
    candidates = candidates or HEADER_CANDIDATES
    key = trim_header(header)
    field = None
    prio = None
    for name in fields:
        for i, cand in enumerate(candidates[name]):
            cond = key == cand.lower()
            field = F.when(cond, F.lit(name)) if field is None else field.when(cond, F.lit(name))
            prio = F.when(cond, F.lit(i)) if prio is None else prio.when(cond, F.lit(i))
    return field, prio


def resolve_columns(
    cells: DataFrame,
    fields: tuple[str, ...] = tuple(HEADER_CANDIDATES),
    na_is_null: bool = True,
    candidates: dict[str, tuple[str, ...]] | None = None,
) -> DataFrame:
    """Pivot long workbook cells into one wide record per sheet row.

    Each cell's header is matched against the candidate spellings after
    removing a BOM, trimming and lower-casing. A field takes the value of the
    most preferred candidate whose cell is non-blank, the lowest column
    winning among equal headers. Row 1 is the header row and yields no record.
    The pivot is an aggregation with map-side partial aggregation on the
    row key, so one large sheet spreads over many tasks.
    """
    field, prio = _header_match(F.col("header"), fields, candidates)
    clean = blank_or_na_to_null if na_is_null else blank_to_null
    tagged = cells.filter(F.col("source_row") > 1).select(
        *SHEET_KEYS,
        field.alias("_field"),
        F.struct(prio.alias("p"), F.col("col_index").alias("c")).alias("_order"),
        clean(F.col("value")).alias("_value"),
    )
    aggs = [
        F.min_by(
            "_value",
            F.when((F.col("_field") == name) & F.col("_value").isNotNull(), F.col("_order")),
        ).alias(name)
        for name in fields
    ]
    wide = tagged.groupBy(*SHEET_KEYS).agg(*aggs)
    mapped = sum((F.col(n).isNotNull().cast("int") for n in fields), F.lit(0))
    return wide.withColumn("mapped", mapped.cast("int"))


def unmapped_files(
    cells: DataFrame,
    fields: tuple[str, ...] = tuple(HEADER_CANDIDATES),
    candidates: dict[str, tuple[str, ...]] | None = None,
) -> DataFrame:
    """Workbook files whose header rows match no candidate spelling at all."""
    field, _ = _header_match(F.col("header"), fields, candidates)
    return (
        cells.filter(F.col("source_row") == 1)
        .groupBy("source_file")
        .agg(F.max(field.isNotNull().cast("int")).alias("_hit"), F.count_distinct("sheet").alias("n_sheets"))
        .filter(F.col("_hit") == 0)
        .select("source_file", "n_sheets")
    )


def normalize_rsas(cells: DataFrame, candidates: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """RSAS workbook records (files under an 'rsas' folder) as findings."""
    return rsas_from_cells(cells.filter(F.col("source_file").contains("/rsas/")), candidates)


def rsas_from_cells(cells: DataFrame, candidates: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Findings from RSAS workbook cells, one per data row of each sheet."""
    rows = resolve_columns(cells, FINDING_FIELDS, na_is_null=False, candidates=candidates)
    return rsas_findings(rows)


def rsas_findings(rows: DataFrame) -> DataFrame:
    """Typed RSAS findings from text records (ip, port, protocol, vuln_name, risk, ...)."""
    return rows.select(
        "source_file",
        "sheet",
        "source_row",
        blank_to_null("ip").alias("ip"),
        parse_port("port").alias("port"),
        normalize_protocol("protocol").alias("protocol"),
        blank_to_null("vuln_name").alias("vuln_name"),
        risk_rank("risk").alias("risk_rank"),
        blank_to_null("risk").alias("risk_raw"),
        blank_to_null("description").alias("description"),
        blank_to_null("remediation").alias("remediation"),
        extract_cves("cve").alias("cves"),
    )


def rsas_files(cells: DataFrame) -> DataFrame:
    """Every RSAS workbook file, including templates holding only a header row."""
    return cells.filter(F.col("source_file").contains("/rsas/")).select("source_file").distinct()


def catalog_from_cells(cells: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Catalog entries from the cells of mapping workbooks, followed by those of ``catalog``.

    ``source_row`` orders the entries, so that a workbook's entry for a plugin
    is taken before the catalog's.
    """
    fields = tuple(CATALOG_CANDIDATES)

    def place(after: int, *keys: Column) -> Column:
        names = ("source_file", "sheet", "row")
        return F.struct(F.lit(after).alias("after"), *[k.alias(n) for k, n in zip(keys, names)]).alias("source_row")

    books = resolve_columns(cells, fields, candidates=CATALOG_CANDIDATES).select(
        place(0, F.col("source_file"), F.col("sheet"), F.col("source_row").cast("bigint")), *fields
    )
    if catalog is None:
        return books
    return books.unionByName(
        catalog.select(place(1, F.lit(""), F.lit(""), F.col("source_row").cast("bigint")), *fields)
    )


def catalog_by_plugin(catalog: DataFrame) -> DataFrame:
    """One catalog entry per normalized plugin id; the lowest source_row wins."""
    entry = F.struct(
        blank_to_null("vuln_name").alias("vuln_name"),
        F.when(utrim("description") != "", F.col("description")).alias("description"),
        F.when(utrim("remediation") != "", F.col("remediation")).alias("remediation"),
        F.col("cve").alias("cve"),
    )
    return (
        catalog.select(normalize_plugin_id("plugin_id").alias("plugin_key"), "source_row", entry.alias("e"))
        .filter(F.col("plugin_key").isNotNull())
        .groupBy("plugin_key")
        .agg(F.min_by("e", "source_row").alias("e"))
        .select(
            "plugin_key",
            F.col("e.vuln_name").alias("cat_vuln_name"),
            F.col("e.description").alias("cat_description"),
            F.col("e.remediation").alias("cat_remediation"),
            F.col("e.cve").alias("cat_cve"),
        )
    )


def _with_catalog(findings: DataFrame, catalog: DataFrame | None) -> DataFrame:
    keyed = findings.withColumn("plugin_key", normalize_plugin_id("plugin_id"))
    if catalog is None:
        return keyed.select(
            "*",
            F.lit(None).cast("string").alias("cat_vuln_name"),
            F.lit(None).cast("string").alias("cat_description"),
            F.lit(None).cast("string").alias("cat_remediation"),
            F.lit(None).cast("string").alias("cat_cve"),
            F.lit(False).alias("matched"),
        )
    entries = catalog_by_plugin(catalog).withColumn("_hit", F.lit(True))
    joined = keyed.join(entries, "plugin_key", "left")
    return joined.withColumn("matched", F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit")


def non_blank(c: str) -> Column:
    """The text as it is, null when it holds only white space."""
    return F.when(utrim(c) != "", F.col(c))


def enrich_plugins(findings: DataFrame, catalog: DataFrame | None, prefer: str = "finding") -> DataFrame:
    """Complete Nessus findings from the plugin catalog without changing the row count.

    The finding's own non-blank values win and the catalog fills the gaps, or
    the other way round if ``prefer`` is "catalog"; the CVEs of both are
    unioned. The catalog is de-duplicated per plugin id first, so
    the left join can never multiply rows.
    """
    if prefer not in ("finding", "catalog"):
        raise ValueError(f"prefer must be 'finding' or 'catalog', not {prefer!r}")
    j = _with_catalog(findings, catalog)

    def chosen(own: Column, other: str) -> Column:
        return F.coalesce(own, F.col(other)) if prefer == "finding" else F.coalesce(F.col(other), own)

    return j.select(
        "source_file",
        "source_row",
        F.col("plugin_key").alias("plugin_id"),
        chosen(blank_to_null("name"), "cat_vuln_name").alias("vuln_name"),
        chosen(non_blank("description"), "cat_description").alias("description"),
        chosen(non_blank("solution"), "cat_remediation").alias("remediation"),
        extract_cves("cve", "cat_cve").alias("cves"),
        "matched",
    )


def normalize_nessus(findings: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Standardized Nessus table: typed endpoint, ranked risk, catalog-completed texts."""
    j = _with_catalog(findings, catalog)
    return j.select(
        "source_file",
        "source_row",
        blank_to_null("host").alias("ip"),
        parse_port("port").alias("port"),
        normalize_protocol("protocol").alias("protocol"),
        F.col("plugin_key").alias("plugin_id"),
        blank_to_null("name").alias("vuln_name"),
        risk_rank("risk").alias("risk_rank"),
        F.col("risk").alias("risk_raw"),
        F.coalesce(non_blank("description"), F.col("cat_description")).alias("description"),
        F.coalesce(non_blank("solution"), F.col("cat_remediation")).alias("remediation"),
        extract_cves("cve", "cat_cve").alias("cves"),
        non_blank("plugin_output").alias("evidence"),
        "scan_time",
    )


def normalize_awvs(alerts: DataFrame) -> DataFrame:
    """AWVS web findings with trimmed texts, URL host and port, and ranked risk."""
    url = blank_to_null("url")
    rank = risk_rank("severity")
    return alerts.select(
        "source_file",
        "source_row",
        url.alias("url"),
        url_host(url).alias("host"),
        url_port(url).alias("port"),
        blank_to_null("vuln_name").alias("vuln_name"),
        rank.alias("risk_rank"),
        risk_label_zh(rank).alias("risk_label"),
        blank_to_null("evidence").alias("evidence"),
        blank_to_null("recommendation").alias("remediation"),
        blank_to_null("scope").alias("scope"),
        blank_to_null("plugin_id").alias("plugin_id"),
        "scan_time",
    )
