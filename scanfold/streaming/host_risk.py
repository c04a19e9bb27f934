"""Per-host counts of distinct Nessus records by risk rank, kept up to date from a stream.

Delivered Nessus records arrive as files in a folder; the query reads them
with Structured Streaming in delivery order. A record is one
(source_file, source_row) pair, and a file delivered twice counts once. The
pairs seen are kept in the stream's state without a time limit, so no record is
late, in whatever order and however long after its scan it arrives; that state
grows with the number of records.

The counts are a streaming aggregation keyed by host (state grows with the
number of hosts, not records) in update mode. Each micro-batch writes the
hosts it changed to a fresh attempt folder below its batch id; a replayed batch yields the same
rows, so a restart from the checkpoint neither loses nor double counts.
The current table is the newest row per host across the batch folders;
folders of unfinished attempts hold no committed files and read as empty.
``compact_counts`` writes the current table as a snapshot up to the last
batch; later reads start from the newest snapshot and read only the batch
folders after it, so reads stay small however long the stream runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scanfold.functions import blank_to_null, risk_rank
from scanfold.storage import read_store

# Columns of the written counts; batch and attempt name the folders they lie in.
COUNTS_DDL = "ip string, {counts}, {batch} bigint, attempt string"
COUNT_COLUMNS = ("n_records", "n_critical", "n_high", "n_medium", "n_low", "n_info", "n_unranked")


def host_risk_counts(records: DataFrame) -> DataFrame:
    """Streaming per-host counts of distinct records by risk rank.

    ``records`` is a streaming DataFrame of raw Nessus rows (source_file,
    source_row, host, risk). Blank hosts are dropped.
    """
    distinct = records.select("source_file", "source_row", "host", "risk").dropDuplicates(["source_file", "source_row"])
    ranked = distinct.select(blank_to_null("host").alias("ip"), risk_rank("risk").alias("r")).filter(
        F.col("ip").isNotNull()
    )
    return ranked.groupBy("ip").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("r") == 4).alias("n_critical"),
        F.count_if(F.col("r") == 3).alias("n_high"),
        F.count_if(F.col("r") == 2).alias("n_medium"),
        F.count_if(F.col("r") == 1).alias("n_low"),
        F.count_if(F.col("r") == 0).alias("n_info"),
        F.count_if(F.col("r").isNull()).alias("n_unranked"),
    )


def _updates(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/updates"


def _snapshots(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/snapshots"


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Every attempt gets its own folder: nothing is overwritten, and the
        # attempts of one batch hold the same rows.
        batch.write.parquet(f"{_updates(out_dir)}/batch_id={batch_id}/attempt=a{uuid.uuid4().hex[:12]}")

    return write


def start_host_risk_counts(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    schema: str | None = None,
    files_per_batch: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over Parquet delivery files in ``source_dir``.

    Files are taken in arrival (modification time) order, at most
    ``files_per_batch`` per micro-batch. ``checkpoint_dir`` holds the
    stream's progress and state; restarting with the same folders resumes
    where the last run stopped.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.schema(spark.read.parquet(source_dir).schema)
    counts = host_risk_counts(reader.parquet(source_dir))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_write_batch(out_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _read(spark: SparkSession, path: str, batch: str) -> DataFrame:
    return read_store(spark, path, COUNTS_DDL.format(counts=", ".join(f"{c} bigint" for c in COUNT_COLUMNS), batch=batch))


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest counts per host written by the stream so far."""
    snapshots, updates = _read(spark, _snapshots(out_dir), "upto"), _read(spark, _updates(out_dir), "batch_id")
    # One number: the newest snapshot's last batch.
    upto = snapshots.agg(F.max("upto")).first()[0]
    rows = updates.select("ip", *COUNT_COLUMNS, "batch_id", "attempt")
    if upto is not None:
        newest = snapshots.filter(F.col("upto") == upto).withColumnRenamed("upto", "batch_id")
        rows = rows.filter(F.col("batch_id") > upto).unionByName(newest)
    latest = rows.groupBy("ip").agg(
        F.max_by(F.struct(*COUNT_COLUMNS), F.struct("batch_id", "attempt")).alias("c")
    )
    return latest.select("ip", *[F.col(f"c.{c}").alias(c) for c in COUNT_COLUMNS])


def compact_counts(spark: SparkSession, out_dir: str) -> int | None:
    """Write the current counts as a snapshot up to the last written batch; return that batch id."""
    upto = _read(spark, _updates(out_dir), "batch_id").agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    current = current_counts(spark, out_dir)
    current.write.parquet(f"{_snapshots(out_dir)}/upto={upto}/attempt=a{uuid.uuid4().hex[:12]}")
    return upto
