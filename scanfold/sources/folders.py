"""Readers for folders of plain export files, which Spark's own sources read.

Uploads arrive as a table of whole files, and one task parses one file. Exports
that lie in a folder as they are need not be held whole: XML exports are cut
behind each host, so that many tasks share a large file, and CSV exports stream
through Spark's CSV source. No Python runs. The files must be UTF-8, as the
scanners write them; the results have the columns of the upload readers, and
files that are not whole give one row with an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scanfold.functions import trim_header
from scanfold.sources import readers
from scanfold.sources.formats import NESSUS_CSV_HEADERS
from scanfold.storage import new_work_dir

MALFORMED = "unreadable: malformed XML"


def _pieces(spark: SparkSession, path: str, tag: str) -> DataFrame:
    """The text of each file up to and after every closing ``tag``; a large file is split over tasks."""
    text = spark.read.option("lineSep", f"</{tag}>").option("recursiveFileLookup", "true").text(path)
    return text.select(F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("block"), "value")


def _elements(pieces: DataFrame, tag: str, ddl: str) -> DataFrame:
    """(source_file, block, doc) of every element ``tag``."""
    start = F.regexp_extract("value", rf"(?s)<{tag}[\s>].*$", 0)
    found = pieces.select("source_file", "block", start.alias("xml")).filter("xml <> ''")
    doc = F.from_xml(F.concat("xml", F.lit(f"</{tag}>")), f"{ddl}, _corrupt_record STRING", readers.XML_OPTIONS)
    # A generator keeps the optimizer from copying the parse into each place that reads the document.
    return found.select("source_file", "block", F.explode(F.array(doc)).alias("doc"))


def _placed(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written once, with ``at``, their place in their file from 0.

    The rows of a block of a file lie one after the other in one task; how many
    the blocks before it hold is one small row per block.
    """
    path = new_work_dir(rows.sparkSession, purpose)
    rows.withColumn("_id", F.monotonically_increasing_id()).write.parquet(path)
    written = rows.sparkSession.read.parquet(path)
    blocks = written.groupBy("source_file", "block").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select("source_file", "block", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"))
    return written.join(blocks, ["source_file", "block"]).withColumn("at", F.col("_id") + F.col("_shift")).drop("_id", "_shift", "block")


def _with_errors(rows: DataFrame, broken: DataFrame) -> DataFrame:
    """``rows`` of whole files, and one row with an ``error`` for each of the ``broken`` ones (source_file, error)."""
    return rows.join(broken, "source_file", "left_anti").unionByName(broken, allowMissingColumns=True)


def read_nessus_folder(spark: SparkSession, path: str, scan_times: bool = False) -> DataFrame:
    """ReportItems of the .nessus files at ``path`` as in ``read_nessus_xml``; many tasks read one large file."""
    pieces = _pieces(spark, path, "ReportHost")
    hosts = _elements(pieces, "ReportHost", readers.NESSUS_HOST_DDL)
    corrupt = F.col("doc._corrupt_record").isNotNull()
    end = F.get(F.filter("doc.HostProperties.tag", lambda t: t["_name"] == "HOST_END"), 0)["_VALUE"]
    items = F.when(corrupt, F.array(F.lit(None))).otherwise(F.col("doc.ReportItem"))
    found = hosts.select("source_file", "block", corrupt.alias("corrupt"), F.col("doc._name").alias("host"), end.alias("end"), F.explode(items).alias("it"))
    placed = _placed(found, "nessus-items")
    open_ended = pieces.groupBy("source_file").agg(F.max(F.col("value").rlike(r"</NessusClientData(_v2)?\s*>")).alias("closed")).filter("not closed")
    broken = placed.filter("corrupt").select("source_file").unionByName(open_ended.select("source_file")).distinct()
    rows = placed.drop("corrupt").withColumn("error", F.lit(None).cast("string"))
    return readers.nessus_items(_with_errors(rows, broken.withColumn("error", F.lit(MALFORMED))), scan_times)


def read_nmap_folder(spark: SparkSession, path: str) -> DataFrame:
    """Port observations of the Nmap XML files at ``path`` as in ``read_nmap_xml``; many tasks read one large file."""
    pieces = _pieces(spark, path, "host")
    placed = _placed(_elements(pieces, "host", readers.NMAP_HOST_DDL), "nmap-hosts")
    start = F.regexp_extract("value", r"""<nmaprun\s[^>]*?\bstart\s*=\s*["'](\d+)["']""", 1)
    runs = pieces.groupBy("source_file").agg(
        F.max(F.when(start != "", start)).alias("run_start"),
        F.max(F.col("value").rlike(r"<nmaprun[\s>]")).alias("is_run"),
        F.max(F.col("value").rlike(r"</nmaprun\s*>")).alias("closed"),
    ).filter("is_run")
    broken = placed.filter("doc._corrupt_record is not null").select("source_file")
    broken = broken.unionByName(runs.filter("not closed").select("source_file")).distinct()
    hosts = placed.join(runs, "source_file").select(
        "source_file", F.lit(None).cast("string").alias("error"), "run_start", F.col("at").alias("host_index"), F.col("doc").alias("h")
    )
    return readers.nmap_ports(_with_errors(hosts, broken.withColumn("error", F.lit(MALFORMED))))


def read_nessus_csv_folder(spark: SparkSession, path: str, most_columns: int = 64) -> DataFrame:
    """Records of the Nessus CSV files at ``path`` as in ``read_nessus_csv``, whatever the order of their columns.

    Of wider files, the first ``most_columns`` columns are read. A file with
    characters that are not UTF-8 gives one row with an error.
    """
    names = [f"_c{i}" for i in range(most_columns)]
    raw = (
        spark.read.schema(", ".join(f"{n} string" for n in names))
        .options(multiLine=True, escape='"', recursiveFileLookup=True)
        .csv(path)
    )
    cells = F.array(*[F.when(F.col(n) != "", F.col(n)) for n in names])
    rows = raw.select(F.col("_metadata.file_path").alias("source_file"), F.lit(0).alias("block"), cells.alias("cells"))
    placed = _placed(rows.filter(F.exists("cells", lambda c: c.isNotNull())), "nessus-csv")
    headers = placed.filter("at = 0").select("source_file", F.transform("cells", trim_header).alias("header"))

    def cell(title: str) -> Column:
        at = F.array_position("header", F.lit(title.lower()))
        return F.get("cells", F.when(at > 0, (at - 1).cast("int")))

    garbled = F.exists("cells", lambda c: c.contains("�"))
    broken = placed.filter(garbled).select("source_file", F.lit("undecodable").alias("error")).distinct()
    records = placed.filter("at > 0").join(headers, "source_file").select(
        "source_file", F.col("at").alias("source_row"), *[cell(title).alias(name) for name, title in NESSUS_CSV_HEADERS],
        F.lit("utf-8").alias("encoding"), F.lit(None).cast("string").alias("error"),
    )
    return _with_errors(records, broken)
