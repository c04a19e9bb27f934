"""Tables that an operator reads more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scanfold.storage import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    This cuts the lineage: a lost executor costs the re-reading of files, and
    values that depend on how rows were dealt to tasks stay as they are.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
