"""Stores of uploaded files, one folder per scanner module."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_routed_files(files: DataFrame, path: str) -> None:
    """Write files (path, repaired_path, scanner, content, ...) partitioned by scanner.

    Each scanner's folder then holds only its own files, so each reader
    prunes the others at listing time. Bytes stay in Parquet rows, which
    keeps archive members (which have no storage path) and retried tasks safe.
    """
    files.write.partitionBy("scanner").parquet(path)


def read_routed_files(
    spark: SparkSession, path: str, scanner: str | None = None, schema: T.StructType | None = None
) -> DataFrame:
    """The stored files, or one scanner's. Pass the written ``schema``: a store of no files
    holds no data files to infer it from."""
    df = (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    return df if scanner is None else df.filter(df.scanner == scanner)
