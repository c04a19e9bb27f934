"""From raw documents to a shuffled training set, in five stages.

Each stage works on what the one before it kept. ``run`` writes every stage's
result to the shared folder and reads it back for the next one, so a lost
executor costs the work of one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.llm import decontamination, mixing, quality, sharding, simhash
from scanfold.llm.jobs import GOOD_SCORE, held_out
from scanfold.llm.stored import stored
from scanfold.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text scores as good quality; null and empty texts are scored like the empty texts in training."""
    labels = read_table(spark, sf_dir, "labels").filter(~held_out(F.col("doc_id")))
    model = quality.learn(docs, labels)
    return docs.filter(quality.score_column(F.col("text"), model) >= GOOD_SCORE)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, or any if none has an id.

    Of repeated rows with the same id one stays.
    """
    groups = stored(simhash.near_duplicates(docs, width=3, max_bits=3), "groups")
    first = groups.filter("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("rows"))
    single = docs.join(first.filter("rows = 1"), "doc_id", "left_semi")
    repeated = docs.join(first.filter("rows > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    nameless = groups.filter("component_id is null").select(F.col("fingerprint").alias("_print"), F.col("group").alias("_group")).distinct()
    unnamed = docs.filter("doc_id is null").withColumn("_print", simhash.fingerprint_column(F.col("text"), 3))
    unnamed = unnamed.join(nameless, "_print").dropDuplicates(["_group"])
    return single.unionByName(repeated).select(*docs.columns).unionByName(unnamed.select(*docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; null and empty texts stay."""
    key = F.xxhash64("text")
    leaks = decontamination.find_leaks(docs.select(key.alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select(F.col("doc_id").alias("_leak")).distinct(), key == F.col("_leak"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many copies of each document as the mix takes, up to three; documents with none go."""
    mixed = mixing.mix(docs)
    return mixed.select(*docs.columns, F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("_copy")).drop("_copy")


def shuffle_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their shard and their place in it."""
    return sharding.shuffle_into_shards(docs, shards=24)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("quality classifier", keep_good_documents),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
    ("sharding", shuffle_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
