"""The stages from raw documents to a training set, on documents made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(n))


PASSAGE = prose(40, 999)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of tables: prose is good, repeated signs are not."""
    texts = {i: prose(80, i) + "." for i in range(40)} | {i: "$$ ## !! 11 " * 30 + str(i) for i in range(40, 80)}
    texts |= {80: texts[3], 81: None, 82: "", 83: f"{prose(30, 83)} {PASSAGE} {prose(30, 84)}"}
    rows = [(i, t, None if i % 7 == 0 else "en", f"s{i % 2}" if i % 5 else None, 0) for i, t in texts.items()]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([*rows, rows[5]], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 40), 0) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet")


def ids(frame) -> Counter:
    return Counter(r.doc_id for r in frame.select("doc_id").collect())


def test_good_documents_stay_and_junk_goes(spark, docs, tables):
    kept = pipeline.keep_good_documents(spark, docs, tables)
    found = ids(kept)
    assert kept.columns == docs.columns and found[5] == 2
    assert set(range(40)) | {80, 83} <= found.keys() and not found.keys() & set(range(40, 80))


def test_one_document_of_each_group_stays(spark, docs, tables):
    prose_only = docs.filter("doc_id < 40 or doc_id >= 80")
    kept = pipeline.keep_one_of_each_group(spark, prose_only, tables)
    # 80 is a copy of 3; null and empty texts are copies of each other.
    assert kept.columns == docs.columns and ids(kept) == Counter([*range(40), 81, 83])


def test_documents_with_benchmark_passages_go(spark, docs, tables):
    kept = pipeline.drop_benchmark_leaks(spark, docs, tables)
    assert kept.columns == docs.columns and ids(kept) == ids(docs.filter("doc_id <> 83"))


def test_the_mix_repeats_documents_up_to_three_times(spark, docs, tables):
    mixed = pipeline.mix_sources(spark, docs.dropDuplicates(["doc_id"]), tables)
    assert mixed.columns == docs.columns and max(ids(mixed).values()) <= 3


def test_all_stages_in_a_row(spark, docs, tables):
    placed = pipeline.run(spark, tables)
    found = ids(placed)
    assert found.keys() <= {*range(40), 81, 82} and len(found) > 15
    sizes = [r["count"] for r in placed.groupBy("shard").count().collect()]
    assert max(sizes) - min(sizes) <= 1


def test_stages_take_an_empty_table(spark, docs, tables):
    none = docs.filter(F.lit(False))
    assert all(stage(spark, none, tables).isEmpty() for _, stage in pipeline.STAGES)
