"""Snapshots of a table per run time, where rerunning a run replaces only its own.

Every write adds rows in a partition of its own, named by run and time of
writing, and readers take the newest write of each run. Nothing that was
written before is touched, so a write that fails leaves the old snapshot in
place. One row without values goes with every write, so that a rerun without
rows is seen too and empties its snapshot.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanfold.storage import read_store

# Partition columns of a store, and the column that tells a table's rows from the row of the write.
RUN, WRITTEN, IS_ROW = "_run", "_written", "_is_row"


def _run_name(run_ts: datetime) -> str:
    return run_ts.strftime("run-%Y%m%dT%H%M%S")


def write_snapshot(df: DataFrame, path: str, run_ts: datetime) -> None:
    """Write ``df`` as the snapshot of run ``run_ts`` under ``path``."""
    written = f"at-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    ts = F.lit(run_ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz").alias("run_ts")
    write = df.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema], ts, F.lit(False).alias(IS_ROW))
    rows = df.select("*", ts, F.lit(True).alias(IS_ROW)).unionByName(write)
    rows.write.parquet(f"{path.rstrip('/')}/{RUN}={_run_name(run_ts)}/{WRITTEN}={written}")


def stored_schema(df: DataFrame) -> T.StructType:
    """The schema snapshots of ``df`` are stored with (its columns and run_ts)."""
    return T.StructType([*df.schema.fields, T.StructField("run_ts", T.TimestampNTZType())])


def _store(spark: SparkSession, path: str, schema: T.StructType | None) -> DataFrame:
    if schema is None:
        return spark.read.parquet(path)
    marks = [T.StructField(IS_ROW, T.BooleanType()), T.StructField(RUN, T.StringType()), T.StructField(WRITTEN, T.StringType())]
    return read_store(spark, path, T.StructType([*schema.fields, *marks]))


def read_snapshots(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Every run's latest snapshot, with its ``run_ts`` column (``schema`` from :func:`stored_schema`)."""
    store = _store(spark, path, schema)
    # One row per run: sent to the tasks, so that the rows of a run are not gathered in one of them.
    latest = store.filter(~F.col(IS_ROW)).groupBy(RUN).agg(F.max(WRITTEN).alias(WRITTEN))
    return store.filter(IS_ROW).join(F.broadcast(latest), [RUN, WRITTEN], "left_semi").drop(RUN, WRITTEN, IS_ROW)


def read_snapshot(spark: SparkSession, path: str, run_ts: datetime, schema: T.StructType | None = None) -> DataFrame:
    """One run's latest snapshot; only its partition is read."""
    run = _store(spark, path, schema).filter(F.col(RUN) == _run_name(run_ts))
    latest = run.filter(~F.col(IS_ROW)).agg(F.max(WRITTEN)).first()[0]
    return run.filter(F.col(IS_ROW) & (F.col(WRITTEN) == latest)).drop(RUN, WRITTEN, IS_ROW)
