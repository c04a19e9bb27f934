"""Jobs over the corpus tables: each applies an operator to its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.llm import (
    decontamination,
    html_text,
    licenses,
    line_templates,
    mixing,
    quality,
    ranked_search,
    sharding,
    simhash,
    term_divergence,
    toxicity,
    url_filter,
    vector_links,
)
from scanfold.sources.tables import read_table

#: Documents that score at least this are kept.
GOOD_SCORE = 0.3
#: Documents that score at least this count as toxic.
TOXIC_SCORE = 0.5
#: Sites and paths that the crawl allows or blocks: host, path, verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of all, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page."""
    pages = html_text.extract_text(read_table(spark, tables, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The shard and place of every document after a uniform shuffle into 24 shards of equal counts."""
    placed = sharding.shuffle_into_shards(read_table(spark, tables, "documents"), shards=24)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return placed.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def licence_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices in all documents."""
    return licenses.find_licences(read_table(spark, tables, "documents"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, from labels of the documents that are not held out."""
    labels = read_table(spark, tables, "labels").filter(~held_out(F.col("doc_id")))
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    scored = quality.score_quality(documents, labels)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items found."""
    return decontamination.find_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the crawl's rules allow or block each page's URL."""
    listed = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, tables, "pages").select("page_id", "url"), listed).drop("url")


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    mixed = mixing.mix(read_table(spark, tables, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def unrepeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(read_table(spark, tables, "documents").select("doc_id", "text"))


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, tables, "documents"), width=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group and the number of links of every embedding."""
    return vector_links.link_vectors(read_table(spark, tables, "embeddings"))


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.rank_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), top=20)


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How far each source's words lie from those of other sources and of its language."""
    return term_divergence.audit_sources(read_table(spark, tables, "documents"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document, from labels of the documents that are not held out."""
    labels = read_table(spark, tables, "labels").filter(~held_out(F.col("doc_id")))
    scored = toxicity.score_toxicity(read_table(spark, tables, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
