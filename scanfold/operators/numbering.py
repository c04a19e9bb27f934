"""Number a report 1..n in a fixed order without a single-partition sort.

Reports carry long texts that have no part in their order. The rows are
written once, each with a number of its own; from then on only the sort keys
travel. They are range-partitioned on the full key (sampled bounds), with the
row's own number last, so neither a hot host nor a large group of copies lands
whole in one task. Sorted keys are tagged with their partition and position
and written, so that both passes below see the same partitioning.
Per-partition counts form a table with one row per partition; its running
offsets give each row its place, and the texts are joined to it once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scanfold.functions import ipv4_value
from scanfold.storage import new_work_dir

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


Key = tuple[Column, str]
"""A sort key: an expression and its direction ('asc', 'asc_nulls_last', 'desc_nulls_last', ...)."""


def ip_order(ip: str = "ip") -> list[Key]:
    """Sort keys placing IPv4 addresses by value, then other hosts by code point, then nulls."""
    v = ipv4_value(ip)
    return [(F.col(ip).isNull(), "asc"), (v.isNull(), "asc"), (v, "asc"), (F.col(ip), "asc")]


def number_rows(
    df: DataFrame, keys: list[Key], seq: str = "seq", derive: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """``df`` with ``seq`` = 1..n following the sort ``keys``; equal rows get consecutive numbers.

    ``derive`` may add columns to the rows, such as totals of the group a row
    belongs to; only the columns that it reads travel for that. The result is
    in no particular order.
    """
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, "numbered")
    marks = {"_row": F.monotonically_increasing_id(), "_row_hash": F.xxhash64(*df.columns)}
    df.withColumns(marks).write.option("compression", "zstd").parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    derived = derive(rows) if derive else rows
    added = [c for c in derived.columns if c not in rows.columns]

    # Keys are computed once into columns, so the sort compares plain values. Rows equal
    # in every key but different elsewhere are told apart by their hash.
    names = [f"_k{i}" for i in range(len(keys))]
    slim = derived.select(*[expr.alias(n) for (expr, _), n in zip(keys, names)], "_row_hash", "_row", *added)
    order = [getattr(F.col(n), direction)() for (_, direction), n in zip(keys, names)]
    order += [F.col("_row_hash").asc(), F.col("_row").asc()]
    ranged = slim.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.select("_row", *added, F.monotonically_increasing_id().alias("_mid")).write.parquet(f"{path}/places")
    places = spark.read.parquet(f"{path}/places").withColumn("_part", F.shiftright("_mid", _POS_BITS))

    # One row per partition: a running sum over it is tiny.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = places.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    place = F.col("_off") + F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)) + 1
    numbered = places.join(F.broadcast(offsets), "_part").select("_row", *added, place.cast("bigint").alias(seq))
    return rows.join(numbered, "_row").select(*df.columns, *added, seq)


def medium_high_order(last: str = "scanner") -> list[Key]:
    """Report order: rank descending, host, port, name, file, sheet, row, then the column ``last``."""
    return [
        (F.col("risk_rank"), "desc_nulls_last"),
        *ip_order("ip"),
        (F.col("port"), "asc_nulls_last"),
        (F.col("vuln_name"), "asc_nulls_last"),
        (F.col("source_file"), "asc_nulls_last"),
        (F.col("sheet"), "asc_nulls_last"),
        (F.col("source_row"), "asc_nulls_last"),
        (F.col(last), "asc_nulls_last"),
    ]
