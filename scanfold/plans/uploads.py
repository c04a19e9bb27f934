"""One run from a folder of uploads to every consolidated table, plus a per-file audit.

The upload table is expanded (nested ZIP bundles included), routed to the
scanner modules and written once to the shared folder; every reader then
takes only its own scanner's files from that written table, so the bytes are
read from storage instead of recomputing the expansion. Parsed records are
written once as well, and all reports are built from those tables.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from scanfold.functions.text import trim_header
from scanfold.operators import findings as fo
from scanfold.operators import headers as hd
from scanfold.operators import normalize as nz
from scanfold.operators import numbering
from scanfold.operators import ports as po
from scanfold.operators import reports as rp
from scanfold.plans import consolidation as cons
from scanfold.sinks import snapshots
from scanfold.sinks import workbooks as wb
from scanfold.sources import files as fl
from scanfold.sources import readers as rd
from scanfold.sources.formats import NESSUS_CSV_HEADERS
from scanfold.sources.tables import NESSUS_FINDINGS, PLUGIN_CATALOG, SITE_UPLOADS, UPLOAD_FILES, read_table
from scanfold.storage import new_work_dir

NESSUS_RAW_COLUMNS = (
    "source_file", "source_row", "plugin_id", "cve", "risk", "host", "protocol", "port", "name",
    "description", "solution", "plugin_output", "scan_time",
)

# Standard fields that Nessus CSV records hold under another name.
NESSUS_COLUMNS = {"ip": "host", "vuln_name": "name", "remediation": "solution"}


def _save(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _row_count(spark: SparkSession, path: str) -> int:
    """Rows of a written table; a partitioned table without rows holds no data files."""
    try:
        table = spark.read.parquet(path)
        # A snapshot has a row for each write beside those of the table.
        return table.filter(snapshots.IS_ROW).count() if snapshots.IS_ROW in table.columns else table.count()
    except AnalysisException as exc:
        if exc.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return 0
        raise


# A bundle may hold several files of one name. Readers therefore see each file's
# path after a number of its own, which is taken off again in the results.
_NUMBERED = r"^(\d+)\|(.*)$"


def with_own_paths(rows: DataFrame) -> DataFrame:
    """Records with the path of their file as it was uploaded."""
    return rows.withColumn("source_file", F.regexp_replace("source_file", r"^\d+\|", ""))


def stage_files(uploads: DataFrame, out: str) -> DataFrame:
    """Expand bundles, route and repair names; write the file table once, by scanner, and read it back."""
    expanded = rd.expand_archives(uploads)
    scanner = fl.scanner_of(F.col("name"), F.col("path"))
    is_archive = F.lower("name").endswith(".zip")
    # Bytes are kept only for files a reader will parse: archives were
    # expanded into their members, and unknown files are only audited.
    readable = ~is_archive & (scanner != "unknown") & F.col("error").isNull()
    routed = expanded.select(
        F.concat(F.monotonically_increasing_id().cast("string"), F.lit("|"), F.col("path")).alias("numbered_path"),
        "path",
        "name",
        "depth",
        fl.repaired_path("path").alias("repaired_path"),
        scanner.alias("scanner"),
        is_archive.alias("is_archive"),
        F.when(readable, F.col("content")).alias("content"),
        "error",
    )
    # One folder per scanner: each reader then lists and reads only its own
    # files' bytes instead of scanning every upload.
    routed.write.partitionBy("scanner").parquet(f"{out}/files")
    # With no uploads there are no data files to infer the schema from.
    return uploads.sparkSession.read.schema(routed.schema).parquet(f"{out}/files")


def _readable(files: DataFrame, scanner: str) -> DataFrame:
    read = files.filter((F.col("scanner") == scanner) & F.col("error").isNull() & ~F.col("is_archive"))
    return read.withColumn("path", F.col("numbered_path"))


def _count(df: DataFrame, mapped: F.Column | None = None) -> DataFrame:
    """(source_file, n_rows, n_mapped, error) per file of a reader's output."""
    is_record = F.col("error").isNull()
    has_field = is_record if mapped is None else (is_record & mapped)
    return df.groupBy("source_file").agg(
        F.count_if(is_record).alias("n_rows"),
        F.count_if(has_field).alias("n_mapped"),
        F.max("error").alias("error"),
    )


def ingest(
    spark: SparkSession, uploads: DataFrame, out: str, headers: dict[str, tuple[str, ...]] | None = None
) -> dict[str, DataFrame]:
    """Parse every upload into raw record tables under ``out``; return them and the audit.

    The ``source_file`` of raw records starts with the file's number, see :func:`with_own_paths`.

    ``headers`` gives further header spellings by standard field for Nessus CSV files and for
    workbooks other than AWVS reports.
    """
    files = stage_files(uploads, out)
    candidates = nz.with_spellings(headers or {})
    spellings = {NESSUS_COLUMNS.get(field, field): names for field, names in (headers or {}).items()}

    nessus_csv = _save(rd.read_nessus_csv(_readable(files, "nessus"), spellings), f"{out}/raw/nessus_csv")
    nessus_xml = _save(rd.read_nessus_xml(_readable(files, "nessus"), scan_times=True), f"{out}/raw/nessus_xml")
    nmap_xml = _save(rd.read_nmap_xml(_readable(files, "nmap")), f"{out}/raw/nmap_xml")
    rsas_html = _save(rd.read_rsas_html(_readable(files, "rsas")), f"{out}/raw/rsas_html")
    awvs_html = _save(rd.read_awvs_html(_readable(files, "awvs")), f"{out}/raw/awvs_html")
    books = None
    for scanner in ("rsas", "awvs", "nmap", "catalog"):
        cells = rd.read_workbooks(_readable(files, scanner)).withColumn("scanner", F.lit(scanner))
        books = cells if books is None else books.unionByName(cells)
    cells = _save(books, f"{out}/raw/cells")

    good_cells = rd.records(cells)
    resolved = nz.resolve_columns(good_cells.filter(F.col("scanner") != "awvs"), candidates=candidates)
    resolved_awvs = nz.resolve_columns(
        good_cells.filter(F.col("scanner") == "awvs"), tuple(nz.AWVS_CANDIDATES), na_is_null=False, candidates=nz.AWVS_CANDIDATES
    )
    book_counts = (
        resolved.select("source_file", "mapped").unionByName(resolved_awvs.select("source_file", "mapped"))
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("mapped") > 0).alias("n_mapped"))
        .withColumn("error", F.lit(None).cast("string"))
    )
    book_errors = cells.filter(F.col("error").isNotNull()).select(
        "source_file", F.lit(0).cast("bigint").alias("n_rows"), F.lit(0).cast("bigint").alias("n_mapped"), "error"
    )
    csv_fields = [F.col(c).isNotNull() for c in ("plugin_id", "risk", "host", "name")]
    counts = (
        _count(nessus_csv, csv_fields[0] | csv_fields[1] | csv_fields[2] | csv_fields[3])
        .unionByName(_count(nessus_xml))
        .unionByName(_count(nmap_xml))
        .unionByName(_count(rsas_html))
        .unionByName(_count(awvs_html))
        .unionByName(book_counts)
        .unionByName(book_errors)
        .groupBy("source_file")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_mapped").alias("n_mapped"), F.max("error").alias("error"))
    )
    audit = _save(ingest_audit_table(files, counts), f"{out}/audit")
    return {
        "files": files,
        "nessus_csv": nessus_csv,
        "nessus_xml": nessus_xml,
        "nmap_xml": nmap_xml,
        "rsas_html": rsas_html,
        "awvs_html": awvs_html,
        "cells": good_cells,
        "awvs_sheet_rows": resolved_awvs,
        "audit": audit.drop("numbered_path"),
        "read_files": audit.filter(F.col("status") == "ok").select(F.col("numbered_path").alias("source_file")),
    }


def ingest_audit_table(files: DataFrame, counts: DataFrame) -> DataFrame:
    """Status of every uploaded file and archive member.

    ok: records were read; empty: readable but no records; unmapped: records
    whose headers match no known field; unsupported: no scanner module reads
    it; error: unreadable, unsafe or over a limit.
    """
    joined = files.select("numbered_path", "path", "depth", "scanner", "is_archive", F.col("error").alias("file_error")).join(
        counts.withColumnRenamed("source_file", "numbered_path"), "numbered_path", "left"
    )
    error = F.coalesce(F.col("file_error"), F.col("error"))
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0))
    status = (
        F.when(error.isNotNull(), "error")
        .when(F.col("is_archive"), "ok")
        .when(F.col("scanner") == "unknown", "unsupported")
        .when(n_rows == 0, "empty")
        .when(F.coalesce(F.col("n_mapped"), F.lit(0)) == 0, "unmapped")
        .otherwise("ok")
    )
    return joined.select(
        "numbered_path",
        F.col("path").alias("source_file"),
        "depth",
        "scanner",
        status.alias("status"),
        n_rows.cast("bigint").alias("n_rows"),
        error.alias("error"),
    )


def nessus_raw(tables: dict[str, DataFrame]) -> DataFrame:
    """Nessus records of both export formats in the shape of the Nessus findings table."""
    csv_rows = rd.records(tables["nessus_csv"]).withColumn("scan_time", F.lit(None).cast("timestamp_ntz"))
    xml_rows = rd.records(tables["nessus_xml"]).select(
        "source_file",
        "source_row",
        "plugin_id",
        F.when(F.size("cves") > 0, F.array_join("cves", ",")).alias("cve"),
        "risk",
        F.col("host"),
        "protocol",
        F.col("port").cast("string").alias("port"),
        F.col("vuln_name").alias("name"),
        "description",
        "solution",
        "plugin_output",
        "scan_time",
    )
    return csv_rows.select(*NESSUS_RAW_COLUMNS).unionByName(xml_rows.select(*NESSUS_RAW_COLUMNS))


def rsas_records(tables: dict[str, DataFrame], candidates: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """RSAS findings from report workbooks and HTML reports."""
    cells = tables["cells"].filter(F.col("scanner") == "rsas")
    from_books = nz.rsas_from_cells(cells, candidates)
    from_html = nz.rsas_findings(
        rd.records(tables["rsas_html"]).withColumn("sheet", F.lit(None).cast("string"))
    )
    return from_books.unionByName(from_html)


def awvs_records(tables: dict[str, DataFrame]) -> DataFrame:
    """AWVS alerts from report workbooks and HTML reports, in the web alert shape."""
    none_ts = F.lit(None).cast("timestamp_ntz")
    books = tables["awvs_sheet_rows"].select(
        "source_file", "sheet", "source_row", "url", "vuln_name", "severity", "evidence", "recommendation", "scope",
        "plugin_id", none_ts.alias("scan_time"),
    )
    html = rd.records(tables["awvs_html"]).select(
        "source_file", F.lit(None).cast("string").alias("sheet"), "source_row", "url", "vuln_name", F.col("risk").alias("severity"), "evidence",
        F.col("remediation").alias("recommendation"), "scope", "plugin_id", none_ts.alias("scan_time"),
    )
    return books.unionByName(html)


def upload_findings_table(tables: dict[str, DataFrame]) -> DataFrame:
    """Standardized findings of every vulnerability scanner file that was read, one row per record."""
    no_text = F.lit(None).cast("string")
    nessus = nz.normalize_nessus(nessus_raw(tables)).select(
        F.lit("nessus").alias("scanner"), "source_file", no_text.alias("sheet"), "source_row", "ip", "port", "protocol",
        no_text.alias("url"), "vuln_name", "risk_rank", "cves", "scan_time",
    )
    rsas = rsas_records(tables).select(
        F.lit("rsas").alias("scanner"), "source_file", "sheet", "source_row", "ip", "port", "protocol",
        no_text.alias("url"), "vuln_name", "risk_rank", "cves", F.lit(None).cast("timestamp_ntz").alias("scan_time"),
    )
    # Web alerts name their file only; the sheet travels with it.
    alerts = awvs_records(tables).withColumn("source_file", F.struct("source_file", "sheet"))
    awvs = nz.normalize_awvs(alerts).select(
        F.lit("awvs").alias("scanner"), "source_file.source_file", "source_file.sheet", "source_row",
        F.col("host").alias("ip"), "port", no_text.alias("protocol"), "url", "vuln_name", "risk_rank",
        F.array().cast("array<string>").alias("cves"), "scan_time",
    )
    found = nessus.unionByName(rsas).unionByName(awvs).join(tables["read_files"], "source_file", "left_semi")
    return with_own_paths(found).select(nessus.columns)


def upload_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One table of standardized findings from all uploaded scanner exports, archives included."""
    return upload_findings_table(
        ingest(spark, read_table(spark, tables_dir, UPLOAD_FILES), new_work_dir(spark, "upload-findings"))
    )


def port_rows(tables: dict[str, DataFrame], headers: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Port survey rows from Nmap XML runs and prepared open-port workbooks, also under further ``headers``."""
    xml = rd.records(tables["nmap_xml"]).filter(F.lower(F.trim("state")) == "open").select(
        "ip", "port", "protocol", "service", F.col("scan_time").alias("discovered_at"), "source_file",
        F.col("host_index").cast("bigint").alias("source_row"),
    )
    sheets = po.sheet_port_rows(tables["cells"].filter(F.col("scanner") == "nmap"), headers)
    return with_own_paths(xml.unionByName(sheets))


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and record count of every uploaded file and archive member."""
    out = new_work_dir(spark, "ingest")
    tables = ingest(spark, read_table(spark, tables_dir, UPLOAD_FILES), out)
    return tables["audit"]


# Headers that each scanner's readers know.
KNOWN_HEADERS = {
    "nessus": [header for _, header in NESSUS_CSV_HEADERS],
    "rsas": [h for spellings in nz.HEADER_CANDIDATES.values() for h in spellings],
    "nmap": [h for spellings in po.PORT_SHEET_CANDIDATES.values() for h in spellings],
    "awvs": [h for spellings in nz.AWVS_CANDIDATES.values() for h in spellings],
    "catalog": [h for spellings in nz.CATALOG_CANDIDATES.values() for h in spellings],
}


def unfamiliar_columns(uploads: DataFrame, names: DataFrame, out: str) -> DataFrame:
    """Headers of uploaded CSV files and workbooks that no reader knows, with the field each probably holds.

    Such columns are left out of the consolidated tables. What is suggested here
    can be passed to :func:`consolidate` as ``headers``. Unreadable files are
    left to the audit.
    """
    files = stage_files(uploads, out)
    cells = None
    for scanner, known in KNOWN_HEADERS.items():
        readable = _readable(files, scanner)
        read = rd.read_csv_cells(readable) if scanner == "nessus" else rd.read_workbooks(readable).filter("source_row > 1")
        unknown = F.col("error").isNull() & ~trim_header("header").isin([h.lower() for h in known])
        read = read.filter(unknown).select(F.lit(scanner).alias("scanner"), "source_file", "header", "value")
        cells = read if cells is None else cells.unionByName(read)
    return hd.suggest_fields(cells, names)


def site_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unfamiliar headers in the branch sites' uploads and the fields they probably hold."""
    names = read_table(spark, tables_dir, NESSUS_FINDINGS).select("name")
    return unfamiliar_columns(read_table(spark, tables_dir, SITE_UPLOADS), names, new_work_dir(spark, "site-columns"))


# Delivered tables that are also written as workbooks on request, with the
# column that splits each into one set of files per value (None: one set).
WORKBOOK_TABLES = {
    "medium_high": "scanner",
    "nessus_ip": None,
    "awvs_web_summary": None,
    "awvs_host_totals": None,
    "nmap_port_survey": None,
    "host_summary": None,
}


def _as_workbook_columns(df: DataFrame) -> DataFrame:
    """Lists joined by newlines and times as text, which workbook cells hold."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            cols.append(F.array_join(F.col(f.name).cast("array<string>"), "\n").alias(f.name))
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.date_format(f.name, "yyyy-MM-dd HH:mm:ss").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def consolidate(
    spark: SparkSession,
    uploads: DataFrame,
    catalog: DataFrame | None,
    out: str,
    workbooks: bool = False,
    min_risk: str = "Medium",
    headers: dict[str, tuple[str, ...]] | None = None,
) -> DataFrame:
    """Every consolidated table from one folder of uploads; returns (table, path, n_rows).

    The lists called medium_high and the numbered report hold findings at
    ``min_risk`` or above. ``headers`` gives further header spellings of RSAS
    workbooks, open-port sheets and Nessus CSV files by standard field. Plugin mapping workbooks among the uploads
    complete Nessus findings before ``catalog`` does.

    With ``workbooks``, the delivered tables of ``WORKBOOK_TABLES`` are also
    written as size-bounded Excel workbooks below ``out/workbooks``.
    """
    candidates = nz.with_spellings(headers or {})
    tables = ingest(spark, uploads, f"{out}/ingest", headers)
    written = {}
    _save(tables["audit"], f"{out}/audit")
    written["audit"] = f"{out}/audit"

    run_ts = datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
    # Of several mapping workbooks, the first by path is taken first.
    mappings = tables["cells"].filter(F.col("scanner") == "catalog")
    mappings = mappings.withColumn("source_file", F.regexp_replace("source_file", _NUMBERED, "$2|$1"))
    plugins = nz.catalog_from_cells(mappings, catalog)
    nessus = cons.consolidate_nessus(spark, with_own_paths(nessus_raw(tables)), plugins, f"{out}/nessus", run_ts, min_risk)
    written.update({f"nessus_{t}": f"{out}/nessus/{t}" for t in ("full", "medium_high", "ip")})

    rsas = _save(with_own_paths(rsas_records(tables, candidates)), f"{out}/rsas/full")
    written["rsas_full"] = f"{out}/rsas/full"

    alerts = _save(with_own_paths(awvs_records(tables)), f"{out}/ingest/alerts")
    cons.consolidate_awvs(spark, alerts, f"{out}/awvs")
    written.update({f"awvs_{t}": f"{out}/awvs/{t}" for t in ("web_summary", "without_url", "host_totals")})

    cons.consolidate_ports(spark, port_rows(tables, headers), f"{out}/nmap")
    written.update({f"nmap_{t}": f"{out}/nmap/{t}" for t in ("port_survey", "port_stats")})

    web = nz.normalize_awvs(alerts)
    union = fo.union_findings(nessus, rsas, web)
    medium_high = _save(fo.medium_high(union, min_risk), f"{out}/reports/medium_high")
    written["medium_high"] = f"{out}/reports/medium_high"
    _save(cons.placeholder_if_empty(medium_high, rp.placeholder_note(min_risk)), f"{out}/reports/medium_high_delivery")
    written["medium_high_delivery"] = f"{out}/reports/medium_high_delivery"
    _save(fo.host_summary(union), f"{out}/reports/host_summary")
    written["host_summary"] = f"{out}/reports/host_summary"
    unified = rp.unified_findings(nessus, rsas, web)
    numbered = numbering.number_rows(
        fo.filter_min_risk(unified, min_risk), numbering.medium_high_order("source"),
        derive=lambda rows: rp.with_history_times(rows, seen=unified),
    )
    _save(rp.to_report(numbered), f"{out}/reports/report")
    written["report"] = f"{out}/reports/report"

    rows = [(name, path, _row_count(spark, path)) for name, path in written.items()]
    if workbooks:
        for name, split in WORKBOOK_TABLES.items():
            table = _as_workbook_columns(spark.read.parquet(written[name]))
            manifest = wb.write_workbooks(table, f"{out}/workbooks/{name}", split)
            n_rows = manifest.agg(F.sum("n_rows")).first()[0] or 0
            rows.append((f"{name}_workbooks", f"{out}/workbooks/{name}", n_rows))
    return spark.createDataFrame(rows, "table string, path string, n_rows bigint")


def consolidate_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn the upload folder into every consolidated table plus the audit."""
    out = new_work_dir(spark, "consolidated")
    return consolidate(
        spark, read_table(spark, tables_dir, UPLOAD_FILES), read_table(spark, tables_dir, PLUGIN_CATALOG), out
    )


# Jobs runnable by name: each takes (session, tables folder) and returns its result.
JOBS = (
    "ingest_audit",
    "consolidate_uploads",
    "upload_findings",
    "site_columns",
)
