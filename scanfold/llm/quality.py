"""Document quality by a generalised additive model with pairwise interactions.

The model adds up lookup tables: one per text feature, and one for each of the
feature pairs that explain most of what is left. Tables are learnt by boosting:
again and again, feature after feature, a shallow tree is fitted to the
remaining error and a tenth of it is added to that feature's table. A score is
then a few table lookups, and each table shows how its feature acts.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "words (log)", "word length", "distinct words", "words equal to the one before", "share of the commonest word",
    "capitals", "digits", "symbols", "words of symbols only", "words ending in a symbol", "words per line (log)",
    "repeated lines", "lines ending in a full stop",
)
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def text_features(text: bytes | None) -> list[float]:
    """:data:`FEATURES` of a whole UTF-8 text; all zero without words."""
    text = text or b""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, counts = len(words), Counter(words)
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    letters = int(seen[65:91].sum() + seen[97:123].sum() + seen[0xC0:].sum())
    symbols = int(seen[33:48].sum() + seen[58:65].sum() + seen[91:97].sum() + seen[123:127].sum() - seen[44] - seen[46])
    solid = len(text) - int(seen[[9, 10, 13, 32]].sum())
    lines = [x.strip() for x in text.split(b"\n") if x.strip()]
    bare = sum(c for w, c in counts.items() if not w.strip(PUNCTUATION))
    ends = sum(c for w, c in counts.items() if w[-1:] in PUNCTUATION and w[-1:] not in b",.")
    return [
        float(np.log1p(n)), solid / n, len(counts) / n, sum(map(eq, words, words[1:])) / n, max(counts.values()) / n,
        int(seen[65:91].sum()) / max(1, letters), int(seen[48:58].sum()) / solid, symbols / solid, bare / n, ends / n,
        float(np.log1p(n / len(lines))), 1 - len(set(lines)) / len(lines), sum(x.endswith(b".") for x in lines) / len(lines),
    ]


def feature_column(text: Column) -> Column:
    def many(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts], dtype=object)

    return F.pandas_udf(many, "array<double>")(text.cast("binary"))


@dataclass
class AdditiveModel:
    """Bin edges and a table per feature, coarse bin edges and a square table per pair."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Chances of label 1 for rows of features."""
        total = np.full(len(x), self.base)
        for i, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[i], x[:, i], side="right")]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[i], x[:, i], side="right"), np.searchsorted(self.coarse[j], x[:, j], side="right")]
        return 1 / (1 + np.exp(-total))


def _edges(x: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.empty(0)


def _tree(g: np.ndarray, h: np.ndarray, leaves: int, smooth: float = 1.0) -> np.ndarray:
    """Leaf values per bin of a tree grown by the best splits of binned gradients."""
    cuts = [0, len(g)]
    G, H = np.r_[0, np.cumsum(g)], np.r_[0, np.cumsum(h)]
    gain = lambda a, b: (G[b] - G[a]) ** 2 / (H[b] - H[a] + smooth)
    for _ in range(leaves - 1):
        best = max(
            ((gain(a, np.arange(a + 1, b)) + gain(np.arange(a + 1, b), b) - gain(a, b), a, b) for a, b in zip(cuts, cuts[1:]) if b - a > 1),
            key=lambda t: t[0].max(), default=None,
        )
        if best is None or best[0].max() <= 1e-9:
            break
        cuts = sorted([*cuts, best[1] + 1 + int(best[0].argmax())])
    out = np.zeros(len(g))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = (G[b] - G[a]) / (H[b] - H[a] + smooth)
    return out


def _quadrants(g: np.ndarray, h: np.ndarray, smooth: float = 1.0) -> tuple[np.ndarray, float]:
    """Leaf values of the best tree with one cut per axis, and its gain."""
    G, H = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)
    parts = []
    for S in (G, H):
        a, row, col, every = S[:-1, :-1], S[:-1, -1:], S[-1:, :-1], S[-1, -1]
        parts.append(np.stack([a, row - a, col - a, every - row - col + a]))
    gains = (parts[0] ** 2 / (parts[1] + smooth)).sum(0)
    if not gains.size:
        return np.zeros_like(g), 0.0
    i, j = np.unravel_index(int(gains.argmax()), gains.shape)
    leaf = parts[0][:, i, j] / (parts[1][:, i, j] + smooth)
    out = np.empty_like(g)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = leaf
    return out, float(gains[i, j])


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 200, pair_rounds: int = 60, pairs: int = 8, rate: float = 0.1) -> AdditiveModel:
    """Learn the tables from rows of features and labels 0 or 1; without rows, every score is one half."""
    share = (y.sum() + 1) / (len(y) + 2)
    width = x.shape[1]
    edges, coarse = [_edges(x[:, i], 32) for i in range(width)], [_edges(x[:, i], 8) for i in range(width)]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], coarse, {})
    bins = [np.searchsorted(edges[i], x[:, i], side="right") for i in range(width)]
    total = np.full(len(y), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for i in range(width):
            g, h = slopes()
            size = len(model.tables[i])
            step = rate * _tree(np.bincount(bins[i], g, size), np.bincount(bins[i], h, size), leaves=3)
            model.tables[i] += step
            total += step[bins[i]]

    wide = [np.searchsorted(coarse[i], x[:, i], side="right") for i in range(width)]

    def squares(i: int, j: int) -> tuple[np.ndarray, float]:
        g, h = slopes()
        shape = (len(coarse[i]) + 1, len(coarse[j]) + 1)
        cell = wide[i] * shape[1] + wide[j]
        return _quadrants(*(np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in (g, h)))

    best = sorted(combinations(range(width), 2), key=lambda p: -squares(*p)[1])[:pairs]
    model.pairs = {(i, j): np.zeros((len(coarse[i]) + 1, len(coarse[j]) + 1)) for i, j in best}
    for _ in range(pair_rounds):
        for i, j in best:
            step = rate * squares(i, j)[0]
            model.pairs[i, j] += step
            total += step[wide[i], wide[j]]
    return model


def learn(documents: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> AdditiveModel:
    """Fit on ``labels`` (doc_id, quality), of which at most ``most_rows`` are used, drawn by a hash of the id.

    Labels other than 0 and 1 and labels without a document are left out.
    """
    drawn = labels.filter("quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most_rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    rows = texts.select(feature_column(F.col("text")).alias("x"), "quality").collect()
    x = np.array([r["x"] for r in rows], dtype=float).reshape(-1, len(FEATURES))
    return fit(x, np.array([r["quality"] for r in rows], dtype=float))


def score_column(text: Column, model: AdditiveModel) -> Column:
    """Chance between 0 and 1 that a text is of good quality; null counts as empty."""

    def many(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array([text_features(t) for t in texts], dtype=float).reshape(-1, len(FEATURES))))

    return F.pandas_udf(many, "double")(text.cast("binary"))


def score_quality(documents: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """``documents`` with ``score``, learnt from ``labels`` as in :func:`learn`.

    Only the text is looked at. Null and empty texts get the score that empty
    texts earned in training. Equal texts get equal scores. An empty table gives
    an empty result. A column called score is replaced.
    """
    return documents.withColumn("score", score_column(F.col("text"), learn(documents, labels, most_rows)))
