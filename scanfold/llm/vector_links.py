"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; the vectors within a certain angle of it form its cap.
Two vectors at a small angle to each other share some cap almost surely, two
unrelated ones hardly ever. The directions are structured: each joins a code
word for the first half of a randomly rotated space to one for the second half.
So a vector need only be compared with the few code words, and those pairs of
them whose sum reaches the threshold are listed directly. Vectors are joined on
their filters and compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanfold.llm.grouping import components, lowest_linked, whole_groups
from scanfold.llm.stored import stored

ROTATIONS = 8


class CapFilters:
    """``words``^2 directions in each of several rotations of the space."""

    def __init__(self, width: int, words: int, caps: float, seed: int = 5) -> None:
        """A random vector lies in about ``caps`` caps of each rotation."""
        rng = np.random.default_rng(seed)
        self.words, self.half = words, (width + 1) // 2
        self.turns = [np.linalg.qr(rng.standard_normal((width, width)))[0] for _ in range(ROTATIONS)]
        self.codes = []
        for size in (self.half, width - self.half):
            code = rng.standard_normal((words, size))
            self.codes.append((code / np.maximum(np.linalg.norm(code, axis=1, keepdims=True), 1e-12)).T)
        trial = rng.standard_normal((200, width))
        first, second = self._sides(trial / np.linalg.norm(trial, axis=1, keepdims=True), self.turns[0])
        second = np.sort(second, axis=1)
        low, self.least = -2.0, 2.0  # halve the range of thresholds until the trial vectors lie in so many caps
        for _ in range(30):
            middle = (low + self.least) / 2
            held = sum(words * words - np.searchsorted(b, middle - a).sum() for a, b in zip(first, second)) / len(trial)
            low, self.least = (middle, self.least) if held > caps else (low, middle)
        self.least = low

    def _sides(self, x: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        y = x @ turn
        return y[:, : self.half] @ self.codes[0], y[:, self.half :] @ self.codes[1]

    def of(self, x: np.ndarray) -> list[np.ndarray]:
        """The sorted numbers of all filters whose cap holds each of the unit vectors."""
        rows, filters = [], []
        for number, turn in enumerate(self.turns):
            first, second = self._sides(x, turn)
            order = np.argsort(-second, axis=1)
            ranked = np.take_along_axis(second, order, axis=1)
            row, word = np.nonzero(first + ranked[:, :1] >= self.least)
            for k in range(self.words):  # the k-th best second word, while it still reaches the threshold
                near = first[row, word] + ranked[row, k] >= self.least
                row, word = row[near], word[near]
                if not len(row):
                    break
                rows.append(row)
                filters.append((number * self.words + word) * self.words + order[row, k])
        row, found = (np.concatenate(v) if v else np.empty(0, np.int64) for v in (rows, filters))
        by = np.lexsort((found, row))
        return np.split(found[by], np.searchsorted(row[by], np.arange(1, len(x))))


def link_vectors(vectors: DataFrame, least_cosine: float = 0.93, caps: float = 2.5, tile: int = 1024) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Two rows are linked if their labels are equal and not null, their vectors
    have the same length and the cosine of these, in double precision, is at least ``least_cosine``. n_links
    counts the other rows linked directly; component_id is the smallest vec_id
    reachable, itself included; kept marks the row that bears that id. A vector
    that is null or zero or holds null or non-finite components has no links. Equal vectors are
    compared once and count as often as they occur. Other columns are not read.

    A filter that more than ``tile`` vectors of a label share is compared tile
    by tile in tasks of their own. About one pair in a thousand at the limit of
    0.93 shares no filter and is missed, and fewer of the nearer ones.
    """
    spark = vectors.sparkSession
    whole = F.col("embedding").cast("array<double>")
    norm = F.aggregate(whole, F.lit(0.0), lambda s, x: s + x * x)
    usable = vectors.filter("label is not null and embedding is not null").filter(
        norm.isNotNull() & ~F.isnan(norm) & (norm > 0) & (norm < float("inf"))
    )
    usable = usable.withColumn("width", F.size("embedding"))
    distinct = stored(usable.groupBy("label", "width", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "vectors")
    most = distinct.groupBy("label", "width").count().groupBy("width").agg(F.max("count").alias("most")).collect()
    if not most:
        return _named(vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
    caps_of = {r["width"]: CapFilters(r["width"], min(4096, max(16, math.ceil(math.sqrt(3 * r["most"])))), caps) for r in most}

    @F.pandas_udf("array<long>")
    def filters(embedding: pd.Series) -> pd.Series:
        out = [np.empty(0, np.int64)] * len(embedding)
        for width, places in embedding.groupby(embedding.map(len).to_numpy()).indices.items():
            for i in range(0, len(places), 1024):
                some = places[i : i + 1024]
                x = np.stack(embedding.iloc[some]).astype(np.float64)
                for place, found in zip(some, caps_of[width].of(x / np.linalg.norm(x, axis=1, keepdims=True))):
                    out[place] = found
        return pd.Series(out, dtype=object)

    capped = stored(distinct.withColumn("filters", filters("embedding")), "caps")
    members = capped.select("label", "width", F.explode("filters").alias("filter"), "first_id", "copies", "embedding", "filters")
    shared = capped.select("label", "width", F.explode("filters").alias("filter")).groupBy("label", "width", "filter").count().filter("count > 1")
    tiles = F.ceil(F.col("count") / tile).cast("int")
    mine = F.pmod(F.xxhash64("first_id"), F.col("tiles")).cast("int")
    pairs = (
        members.join(shared.withColumn("tiles", tiles), ["label", "width", "filter"])
        .withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select(
            F.col("label").cast("long").alias("label"), "width", "filter", F.least("mine", "other").alias("a"), F.greatest("mine", "other").alias("b"),
            "mine", "first_id", "copies", "embedding", "filters",
        )
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 5):
            keys = [table.column(i).to_numpy() for i in range(5)]
            change = reduce(np.logical_or, [k[1:] != k[:-1] for k in keys])
            edges = np.flatnonzero(np.r_[True, change, True])
            mine, ids, copies = (table.column(c).to_numpy() for c in ("mine", "first_id", "copies"))
            vectors = table.column("embedding").combine_chunks()
            ends = vectors.offsets.to_numpy() - vectors.offsets[0].as_py()
            x = vectors.flatten().to_numpy().astype(np.float64)
            x /= np.repeat(np.sqrt(np.add.reduceat(x * x, ends[:-1])), np.diff(ends))
            lists = table.column("filters").combine_chunks()
            out = [
                _linked(
                    x[ends[s] : ends[e]].reshape(e - s, -1), mine[s:e], copies[s:e], lists[s:e], keys[2][s], keys[3][s] == keys[4][s], least_cosine
                )
                for s, e in zip(edges, edges[1:])
            ]
            links, low = np.concatenate([o[0] for o in out]), np.concatenate([o[1] + s for o, s in zip(out, edges)])
            some = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[low[some]]), pa.array(links[some])], names=["a", "b", "links"])

    keys = ["label", "width", "filter", "a", "b"]
    links = stored(pairs.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long, links long"), "vector-links")
    counts = links.groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("others"))
    joined = components(links.select("a", "b")).withColumnRenamed("node", "first_id")
    classes = distinct.join(counts, "first_id", "left").join(joined, "first_id", "left").select(
        F.col("label").alias("_label"), F.col("embedding").alias("_embedding"),
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id"),
    )
    same = (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding"))
    return _named(
        vectors.join(classes, same, "left").select(
            "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
        )
    )


def _named(linked: DataFrame) -> DataFrame:
    return linked.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def _linked(
    x: np.ndarray, mine: np.ndarray, copies: np.ndarray, filters: pa.ListArray, current: int, within: bool, least: float
) -> tuple[np.ndarray, np.ndarray]:
    """Of the vectors sharing a filter: links first met here, and the lowest vector that each one is linked to.

    A pair that shares several filters counts at the lowest of them only.
    ``within``: compare the members of one tile, else those of two tiles.
    """
    n = len(x)
    near = np.triu(x @ x.T >= least, 1)
    if not within:
        near &= mine[:, None] != mine[None, :]
    a, b = np.nonzero(near)
    low = lowest_linked(n, a, b)
    if len(a):
        sizes = np.diff(filters.offsets.to_numpy())
        owner, every = np.repeat(np.arange(n), sizes), filters.flatten().to_numpy()
        owner, every = owner[every < current], every[every < current]
        names, place, times = np.unique(every, return_inverse=True, return_counts=True)
        column = np.cumsum(times > 1) - 1
        often = times[place] > 1
        holds = np.zeros((n, int((times > 1).sum())), dtype=np.float32)
        holds[owner[often], column[place[often]]] = 1
        near &= holds @ holds.T == 0
    both = near | near.T
    return both @ copies, low
