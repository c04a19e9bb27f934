"""Uploads ingested as they arrive, each exactly once, with a receipt per upload.

Every attempt at a micro-batch adds its findings to the store, and its receipts
last. Readers take one attempt of each batch that has receipts. A batch that is
replayed after a stop therefore counts once, and one that stopped halfway is not
seen. The stream's progress is kept inside the store, so that the two cannot part.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scanfold.functions.risk import MEDIUM
from scanfold.plans import uploads
from scanfold.storage import read_store

UPLOADS_DDL = "path string, content binary"
RECEIPTS_DDL = "path string, n_files bigint, n_unread bigint, n_findings bigint, n_medium_high bigint"
FINDINGS_DDL = (
    "scanner string, source_file string, sheet string, source_row bigint, ip string, port int, protocol string, "
    "url string, vuln_name string, risk_rank int, cves array<string>, scan_time timestamp_ntz"
)
# The folders that an attempt lies in.
ATTEMPT_DDL = "batch_id bigint, attempt string"
UNREAD = ("error", "unmapped", "unsupported")


def upload_of(path: Column) -> Column:
    """The upload that a file came with: the archive before the first '!', or the file itself."""
    archive = F.regexp_extract(path, r"(?is)^(.*?\.zip)!", 1)
    return F.when(archive != "", archive).otherwise(path)


def receipts_of(audit: DataFrame, findings: DataFrame) -> DataFrame:
    """Per upload: files in it, files not read, findings, and findings of medium risk or above."""
    none = F.lit(0)
    files = audit.select(
        upload_of(F.col("source_file")).alias("path"), F.lit(1).alias("file"),
        F.col("status").isin(*UNREAD).cast("int").alias("unread"), none.alias("finding"), none.alias("medium"),
    )
    found = findings.select(
        upload_of(F.col("source_file")).alias("path"), none.alias("file"), none.alias("unread"),
        F.lit(1).alias("finding"), F.coalesce((F.col("risk_rank") >= MEDIUM).cast("int"), none).alias("medium"),
    )
    return files.unionByName(found).groupBy("path").agg(
        F.sum("file").alias("n_files"),
        F.sum("unread").alias("n_unread"),
        F.sum("finding").alias("n_findings"),
        F.sum("medium").alias("n_medium_high"),
    )


def _ingest_batch(store: str) -> Callable[[DataFrame, int], None]:
    def ingest(batch: DataFrame, batch_id: int) -> None:
        place = f"batch_id={batch_id}/attempt=a{uuid.uuid4().hex[:12]}"
        tables = uploads.ingest(batch.sparkSession, batch, f"{store}/ingested/{place}")
        uploads.upload_findings_table(tables).write.parquet(f"{store}/findings/{place}")
        found = batch.sparkSession.read.schema(FINDINGS_DDL).parquet(f"{store}/findings/{place}")
        receipts_of(tables["audit"], found).coalesce(1).write.parquet(f"{store}/receipts/{place}")

    return ingest


def start_upload_receipts(
    spark: SparkSession, source_dir: str, store: str, files_per_batch: int = 1000, available_now: bool = True
) -> StreamingQuery:
    """Start ingesting the Parquet files of uploads (``path``, ``content``) that arrive in ``source_dir``.

    Restarting with the same ``store`` resumes where the last run stopped.
    """
    store = store.rstrip("/")
    arriving = spark.readStream.schema(UPLOADS_DDL).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    writer = arriving.writeStream.option("checkpointLocation", f"{store}/_progress").foreachBatch(_ingest_batch(store))
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return writer.trigger(**trigger).start()


def _attempts(spark: SparkSession, store: str) -> DataFrame:
    """One complete attempt of every batch."""
    written = read_store(spark, f"{store.rstrip('/')}/receipts", ATTEMPT_DDL)
    return written.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def _read(spark: SparkSession, store: str, part: str, ddl: str) -> DataFrame:
    rows = read_store(spark, f"{store.rstrip('/')}/{part}", f"{ddl}, {ATTEMPT_DDL}")
    return rows.join(_attempts(spark, store), ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")


def receipts(spark: SparkSession, store: str) -> DataFrame:
    """One receipt per ingested upload."""
    return _read(spark, store, "receipts", RECEIPTS_DDL)


def findings(spark: SparkSession, store: str) -> DataFrame:
    """The findings of all ingested uploads."""
    return _read(spark, store, "findings", FINDINGS_DDL)
