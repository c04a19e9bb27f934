"""Toxic documents by logistic regression over hashed word n-grams, learnt online.

Each text becomes the set of its words, word beginnings, word pairs and pairs
with one word between them, all hashed into one table of weights. The weights
are learnt by the follow-the-regularised-leader rule: every weight has a
learning rate of its own, which falls as the weight is corrected, and stays
exactly zero until it has been corrected often enough. What remains are a few
thousand weights, small enough to go to every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanfold.llm.stored import stored

BITS = 20
#: Inflected forms of a word share its beginning, so that many characters count as a word of their own.
BEGINNING = 4
#: ASCII characters other than letters, digits and the underscore separate words.
SEPARATED = bytes(c if c >= 128 or chr(c).isalnum() or c == 95 else 32 for c in range(256))


class WordHashes(dict):
    """Hash of a word (upper half) and of its beginning (lower half) for the words met so far.

    All are forgotten when they are very many.
    """

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        start = word.decode("utf-8", "replace")[:BEGINNING]
        self[word] = both = xxhash.xxh32_intdigest(word) << 32 | xxhash.xxh32_intdigest("^" + start)
        return both


def text_features(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Places in the weight table of everything a whole text holds, repeats included; none without words."""
    words = (text or "").lower().encode("utf-8", "replace").translate(SEPARATED).split()
    both = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    whole = both >> np.uint64(32)
    pairs = whole[:-1] * np.uint64(0x9E3779B1) + whole[1:] * np.uint64(0x85EBCA77)
    skips = whole[:-2] * np.uint64(0xC2B2AE3D) + whole[2:] * np.uint64(0x27D4EB2F)
    mixed = np.concatenate([whole, both & np.uint64(0xFFFFFFFF), pairs, skips]) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - BITS)).astype(np.uint32)


@dataclass
class Ftrl:
    """Weights and their learning state; ``rate`` scales the steps, ``l1`` is the correction below which a weight stays zero."""

    rate: float = 0.5
    l1: float = 5.0
    l2: float = 0.01
    smooth: float = 1.0

    def __post_init__(self) -> None:
        # One more place than features have: the last weight is in every text.
        self.pull = np.zeros((1 << BITS) + 1)
        self.seen = np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull, seen = self.pull[at], self.seen[at]
        steps = (self.smooth + np.sqrt(seen)) / self.rate + self.l2
        return np.where(np.abs(pull) > self.l1, (np.sign(pull) * self.l1 - pull) / steps, 0.0)

    def learn(self, features: np.ndarray, label: int) -> None:
        """Correct the weights of one text, given as distinct places."""
        at = np.append(features, 1 << BITS)
        weights = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(weights.sum(), -50, 50))) - label
        more = self.seen[at] + error * error
        self.pull[at] += error - (np.sqrt(more) - np.sqrt(self.seen[at])) / self.rate * weights
        self.seen[at] = more


@dataclass
class ToxicityModel:
    """The weights that are not zero: their places and values, and the weight that every text has."""

    base: float
    places: np.ndarray
    values: np.ndarray

    def table(self) -> np.ndarray:
        table = np.zeros(1 << BITS)
        table[self.places] = self.values
        return table


def fit(passes: Iterable[Iterable[tuple[np.ndarray, int]]]) -> ToxicityModel:
    """Learn from examples (distinct places, label 0 or 1), one at a time, in as many passes as are given.

    Without examples nothing counts as toxic.
    """
    ftrl, n = Ftrl(), 0
    for examples in passes:
        for places, label in examples:
            ftrl.learn(places, label)
            n += 1
    weights = ftrl.weights()
    places = np.flatnonzero(weights[:-1])
    return ToxicityModel(float(weights[-1]) if n else -50.0, places, weights[places])


def learn(documents: DataFrame, labels: DataFrame, most_rows: int = 20_000, passes: int = 5) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic), of which at most ``most_rows`` are used, drawn by a hash of the id.

    Labels other than 0 and 1 and labels without a document are left out. The
    examples stay in a stored table, and the driver reads them partition by
    partition, so it never holds more than one partition's features.
    """
    drawn = labels.filter("toxic in (0, 1)").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most_rows)

    def distinct_places(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for some in texts:
            yield pd.Series([np.unique(text_features(t, hashes)).tobytes() for t in some], dtype=object)

    places = F.pandas_udf(distinct_places, "binary")
    texts = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    examples = texts.select(places("text").alias("places"), "toxic", F.xxhash64("doc_id", "text").alias("draw"))
    examples = stored(examples.orderBy("draw").select("places", "toxic"), "toxicity-examples")
    read = lambda: ((np.frombuffer(r["places"], np.uint32), r["toxic"]) for r in examples.toLocalIterator(prefetchPartitions=True))
    return fit(read() for _ in range(passes))


def score_column(text: Column, model: ToxicityModel) -> Column:
    """Chance between 0 and 1 that a text is toxic; null counts as empty."""

    def many(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table, hashes = model.table(), WordHashes()
        for some in texts:
            totals = np.full(len(some), model.base)
            for i, text in enumerate(some):
                places = text_features(text, hashes)
                totals[i] += table[np.unique(places[table[places] != 0])].sum()
            yield pd.Series(1 / (1 + np.exp(-np.clip(totals, -50, 50))))

    return F.pandas_udf(many, "double")(text)


def score_toxicity(documents: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """``documents`` with ``score``, the chance that the whole text is toxic, learnt from ``labels`` as in :func:`learn`.

    Only the text is looked at. Null and empty texts get the score of a text
    that holds nothing known. Equal texts get equal scores. An empty table gives
    an empty result; without labels every score is close to 0. A column called
    score is replaced.
    """
    return documents.withColumn("score", score_column(F.col("text"), learn(documents, labels, most_rows)))
