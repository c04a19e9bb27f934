"""A finding history table maintained by merging delivered scan files in.

The store holds two tables that only ever grow. ``findings`` has the partial
history per scan file and finding (earliest and latest scan time, record
count), and ``files`` lists the scan files that were merged. A merge adds the
rows of the files that are not listed yet, and then lists them, so it costs in
proportion to the delivery.

The current history combines the rows of all listed files. A merge that stops
halfway listed nothing, and is not seen; when it is repeated, the rows it left
behind are equal to the new ones and count once. Delivering or merging a file
twice therefore changes nothing, and neither does the order of merges.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.storage import read_store

IDENTITY = ("ip", "port", "protocol", "vuln_name")
FILE_HISTORY_DDL = (
    "source_file string, ip string, port int, protocol string, vuln_name string, "
    "first_seen timestamp_ntz, last_seen timestamp_ntz, n_records bigint"
)


def _merged_files(spark: SparkSession, store: str) -> DataFrame:
    return read_store(spark, f"{store.rstrip('/')}/files", "source_file string")


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """The current history, or an empty table for a new store."""
    rows = read_store(spark, f"{store.rstrip('/')}/findings", FILE_HISTORY_DDL)

    def combined(rows: DataFrame, keys: tuple[str, ...], count: str) -> DataFrame:
        return rows.groupBy(*keys).agg(
            F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.expr(count).alias("n_records")
        )

    per_file = combined(rows.join(_merged_files(spark, store), "source_file", "left_semi"), ("source_file", *IDENTITY), "max(n_records)")
    return combined(per_file, IDENTITY, "sum(n_records)")


def merge_findings(spark: SparkSession, store: str, findings: DataFrame) -> bool:
    """Merge the not yet merged files of ``findings`` into the store; tell whether there were any.

    ``findings`` has columns source_file, source_row, scan_time and the
    identity columns.
    """
    store, merge = store.rstrip("/"), f"merge=m{uuid.uuid4().hex[:12]}"
    per_file = findings.join(_merged_files(spark, store), "source_file", "left_anti").groupBy("source_file", *IDENTITY).agg(
        F.min("scan_time").alias("first_seen"),
        F.max("scan_time").alias("last_seen"),
        F.count_distinct("source_row").alias("n_records"),
    )
    per_file.write.parquet(f"{store}/findings/{merge}")
    files = spark.read.schema("source_file string").parquet(f"{store}/findings/{merge}").distinct()
    if files.isEmpty():
        return False
    files.coalesce(1).write.parquet(f"{store}/files/{merge}")
    return True
