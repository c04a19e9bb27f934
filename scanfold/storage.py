"""Where jobs put the tables and files they write.

Jobs write below the shared folder that the cluster names in
``spark.checkpoint.dir``; every run takes a fresh sub-folder so reruns and
concurrent runs never clash. A machine-local folder is only used when the
session runs in local mode and names no checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without that setting gets a scratch folder of its own
    (set as the context's checkpoint folder); anywhere else the setting is
    required, since executors on other machines must reach the folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        sc = spark.sparkContext
    except Exception as exc:  # sessions without a local context (remote sessions)
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors") from exc
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="scanfold-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/scanfold/{purpose}-{uuid.uuid4().hex[:12]}"



def read_store(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A table that jobs add to, with the given columns; empty as long as nothing was written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise
