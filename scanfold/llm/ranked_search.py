"""Ranked full-text search over all documents with an index that skips what cannot rank.

Documents are indexed in shards. A shard keeps, for every term that the queries
name, a list of its documents in packed blocks, with the highest impact that
the term has in each block. While a query runs over a shard, the lowest score in
its current result splits its terms: documents that hold only terms of little
weight cannot enter the result, so only the other terms' lists bring candidates.
For the lists of little weight, the blocks' highest impacts rule out most
candidates before a block is unpacked.

Scores are whole numbers, so they are equal however documents are dealt to shards.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.window import Window

from scanfold.llm.stored import stored

#: ASCII characters other than letters and digits separate terms; capitals count as small letters.
TERMS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Entries of a list that are packed, bounded and skipped together.
BLOCK = 128
#: A shard is closed when it holds so many list entries or documents.
SHARD_ENTRIES, SHARD_DOCUMENTS = 2_000_000, 60_000
#: Queries are run together up to so many bytes of text.
QUERY_BYTES = 8_000_000

SHARD = (
    "doc_ids array<bigint>, lengths binary, terms array<int>, sizes array<int>, "
    "firsts binary, peaks binary, gaps binary, uses binary"
)


@dataclass
class Collection:
    """Documents with any term, and all terms in them with repeats."""

    documents: int
    terms: int

    def damping(self, length: np.ndarray) -> np.ndarray:
        """How much a document's length lowers the impact of its terms; 100 for average length."""
        return 75 + 25 * length * self.documents // max(1, self.terms)


def impact(uses: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score per unit of its weight; rises with its uses, up to a million."""
    return 1_000_000_000 * uses // (1000 * uses + 12 * damping)


def measure(documents: DataFrame) -> Collection:
    """Count documents and terms, one row per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = total = 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                n = len(text.translate(TERMS).split())
                held, total = held + (n > 0), total + n
        yield pa.RecordBatch.from_arrays([pa.array([held]), pa.array([total])], names=["documents", "terms"])

    parts = documents.select(F.coalesce("text", F.lit("")).cast("binary")).mapInArrow(run, "documents long, terms long")
    row = parts.agg(F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).first()
    return Collection(row["documents"] or 0, row["terms"] or 0)


def _packed(doc_ids: list, lengths: list[int], per_document: list[int], terms: list[int], uses: list[int], size: Collection) -> dict:
    """One shard: the lists of all terms one after the other, cut into blocks."""
    length = np.array(lengths, dtype=np.int64)
    term, count = np.array(terms, dtype=np.int32), np.array(uses, dtype=np.int64)
    document = np.repeat(np.arange(len(doc_ids)), per_document)
    order = np.argsort(term, kind="stable")
    term, count, document = term[order], count[order], document[order]
    names, starts, sizes = np.unique(term, return_index=True, return_counts=True)
    first = np.flatnonzero((np.arange(len(term)) - np.repeat(starts, sizes)) % BLOCK == 0)
    gaps = np.diff(document, prepend=0)
    gaps[first] = 0
    peaks = np.maximum.reduceat(impact(count, size.damping(length[document])), first) if len(first) else first
    return {
        "doc_ids": doc_ids, "lengths": length.tobytes(), "terms": names.tolist(), "sizes": sizes.tolist(),
        "firsts": document[first].astype(np.uint16).tobytes(), "peaks": peaks.astype(np.uint32).tobytes(),
        "gaps": gaps.astype(np.uint16).tobytes(), "uses": count.astype(np.uint32).tobytes(),
    }


def build_index(documents: DataFrame, vocabulary: dict[bytes, int], size: Collection) -> DataFrame:
    """Shards of all ``documents`` (doc_id, text) with the lists of the terms in ``vocabulary``, one row each."""
    schema = to_arrow_schema(T.StructType.fromDDL(SHARD))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, ...] = ([], [], [], [], [])
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = text.translate(TERMS).split()
                found = Counter(map(vocabulary.get, words))
                found.pop(None, None)
                if not found:
                    continue
                doc_ids, lengths, per_document, terms, uses = held
                doc_ids.append(doc_id)
                lengths.append(len(words))
                per_document.append(len(found))
                terms.extend(found.keys())
                uses.extend(found.values())
                if len(terms) >= SHARD_ENTRIES or len(doc_ids) >= SHARD_DOCUMENTS:
                    yield pa.RecordBatch.from_pylist([_packed(*held, size)], schema)
                    held = ([], [], [], [], [])
        if held[0]:
            yield pa.RecordBatch.from_pylist([_packed(*held, size)], schema)

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary"))
    return texts.mapInArrow(run, SHARD)


class Shard:
    """One shard, unpacked block by block."""

    def __init__(self, row: dict, size: Collection, vocabulary: int) -> None:
        self.doc_ids = np.array([np.iinfo(np.int64).max if x is None else x for x in row["doc_ids"]], dtype=np.int64)
        self.damping = size.damping(np.frombuffer(row["lengths"], np.int64))
        sizes = np.array(row["sizes"], dtype=np.int64)
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        blocks = -(-sizes // BLOCK)
        self.last_block = np.cumsum(blocks)
        self.first_block = self.last_block - blocks
        self.firsts, self.peaks = np.frombuffer(row["firsts"], np.uint16).astype(np.int64), np.frombuffer(row["peaks"], np.uint32).astype(np.int64)
        self.gaps, self.uses = np.frombuffer(row["gaps"], np.uint16), np.frombuffer(row["uses"], np.uint32)
        self.highest = np.maximum.reduceat(self.peaks, self.first_block)
        self.place = np.full(vocabulary, -1)
        self.place[row["terms"]] = np.arange(len(sizes))

    def unpack(self, at: int, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and impacts in the given blocks of list ``at``."""
        entry = self.starts[at] + (blocks * BLOCK)[:, None] + np.arange(BLOCK)
        real = entry < self.ends[at]
        entry = np.minimum(entry, self.ends[at] - 1)
        documents = (self.firsts[self.first_block[at] + blocks][:, None] + np.cumsum(self.gaps[entry], axis=1, dtype=np.int64))[real]
        return documents, impact(self.uses[entry[real]].astype(np.int64), self.damping[documents])

    def search(self, terms: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents whose score is at least ``least``, and their scores."""
        at = self.place[terms]
        at, weights = at[at >= 0], weights[at >= 0]
        bounds = weights * self.highest[at]
        order = np.argsort(bounds, kind="stable")
        at, weights, reach = at[order], weights[order], np.cumsum(bounds[order])
        light = int(np.searchsorted(reach, least))  # lists that together stay below the least score
        scores, seen = np.zeros(len(self.doc_ids), np.int64), np.zeros(len(self.doc_ids), bool)
        for i in range(light, len(at)):
            documents, impacts = self.unpack(at[i], np.arange(self.last_block[at[i]] - self.first_block[at[i]]))
            scores[documents] += weights[i] * impacts
            seen[documents] = True
        candidates = np.flatnonzero(seen)
        if light:
            candidates = candidates[scores[candidates] + reach[light - 1] >= least]
        # The block of every light list in which a candidate would be, and the most that it could add there.
        blocks = np.empty((light, len(candidates)), np.int64)
        most = np.zeros((light, len(candidates)), np.int64)
        for i in range(light):
            start, stop = self.first_block[at[i]], self.last_block[at[i]]
            blocks[i] = np.searchsorted(self.firsts[start:stop], candidates, side="right") - 1
            most[i] = np.where(blocks[i] >= 0, weights[i] * self.peaks[start + np.maximum(blocks[i], 0)], 0)
        ahead = most.sum(0)
        alive = np.flatnonzero(scores[candidates] + ahead >= least)
        for i in reversed(range(light)):
            wanted = np.unique(blocks[i][alive])
            documents, impacts = self.unpack(at[i], wanted[wanted >= 0])
            scores[documents] += weights[i] * impacts
            ahead -= most[i]
            alive = alive[scores[candidates[alive]] + ahead[alive] >= least]
        return candidates[alive], scores[candidates[alive]]


def _search_all(index: DataFrame, queries: list, vocabulary: dict[bytes, int], size: Collection, top: int, id_type: T.DataType) -> DataFrame:
    """(item_id, query, doc_id, score): the best documents of each query, ``top`` per task."""
    listed = index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("x")).groupBy("x.terms").agg(F.sum("x.sizes").alias("n"))
    weight = np.zeros(len(vocabulary), np.int64)
    for row in listed.collect():  # at most one row per term of the queries
        weight[row["terms"]] = math.floor(1000 * math.log((2 * size.documents + 2) / (2 * row["n"] + 1)))
    wanted = []
    for item_id, terms in queries:
        places = np.array([vocabulary[t] for t in terms], dtype=np.int64)
        wanted.append((item_id, places, weight[places] * np.array(list(terms.values()), dtype=np.int64)))
    kind = T.StructType([T.StructField("item_id", id_type), *T.StructType.fromDDL("query int, doc_id long, score long").fields])
    schema = to_arrow_schema(kind)
    n_terms = len(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in wanted]
        for batch in batches:
            for i in range(batch.num_rows):
                shard = Shard(batch.slice(i, 1).to_pylist()[0], size, n_terms)
                for q, (_, terms, weights) in enumerate(wanted):
                    ids, scores = best[q]
                    found, more = shard.search(terms, weights, int(scores[-1]) if len(scores) == top else 1)
                    ids, scores = np.concatenate([ids, shard.doc_ids[found]]), np.concatenate([scores, more])
                    order = np.lexsort((ids, -scores))[:top]
                    best[q] = ids[order], scores[order]
        for q, (item_id, _, _) in enumerate(wanted):
            ids, scores = best[q]
            ids = pa.array(ids, mask=ids == np.iinfo(np.int64).max)
            columns = [pa.array([item_id] * len(ids), schema.field(0).type), pa.array([q] * len(ids), pa.int32()), ids, pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return index.mapInArrow(run, kind)


def rank_documents(documents: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents (doc_id, text) for each query (item_id, text).

    Terms are runs of letters, digits and characters beyond ASCII. A document's
    score adds up the query's terms, each as often as the query repeats it; rare
    terms weigh more, further uses in a document add less and less, and long
    documents count less. Only scores above 0 are listed. Equal scores are
    ordered by doc_id, documents without one last.

    Null and empty texts match nothing. Repeated documents are listed each;
    queries equal in id and text count once. Other columns are ignored. Empty
    tables give an empty result. Queries are taken in blocks of bounded size, and
    all documents are searched for each block.
    """
    size = measure(documents)
    asked = queries.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    blocks = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    results = None
    for block in range(blocks):
        some = asked.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        terms = [(row["item_id"], Counter(row["text"].encode().translate(TERMS).split())) for row in some]
        vocabulary = {term: i for i, term in enumerate(sorted({t for _, found in terms for t in found}))}
        index = stored(build_index(documents, vocabulary, size), "search-index")
        found = _search_all(index, terms, vocabulary, size, top, asked.schema["item_id"].dataType)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
        results = ranked if results is None else results.unionByName(ranked)
    return results
