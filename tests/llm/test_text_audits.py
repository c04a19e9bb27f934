"""Ranked search, source divergence and toxicity against plain recomputations on small tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from scanfold.llm import ranked_search, term_divergence, toxicity

SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DOCUMENTS = "doc_id long, text string, lang string, source string, score double, rank int, value string"


def tokens(text: str | None, separators: str) -> list[str]:
    return [w.translate(SMALL) for w in re.findall(separators, text or "")]


def made_up_documents(n: int, seed: int) -> list[tuple]:
    """Invented documents, with missing values, empty texts, repeated rows, ties and one long text."""
    draw = random.Random(seed)
    words = ["Alpha", "beta", "Gamma-ray", "naïve", "42", "x1", "ÄÖ", "中文", "the", "the", "the", "of", "rare" + str(seed)]
    rows = []
    for i in range(n):
        text = draw.choice([" ", ", ", "\n"]).join(draw.choices(words, k=draw.randrange(1, 30)))
        rows.append((i, text, draw.choice(["en", "de", None]), draw.choice(["a", "b", "ü", None]), 1.0, 1, "x"))
    rows += [(n, None, "en", "a", None, None, None), (n + 1, "", "fr", "a", None, None, None), (n + 2, "!?", "fr", "b", None, None, None)]
    rows += [(n + 3, "the of Alpha " * 20_000, "en", "a", None, None, None), rows[0], (None, rows[1][1], "en", "b", None, None, None)]
    return rows


def ranked_plainly(documents: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    runs = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    counted = [(d[0], Counter(tokens(d[1], runs))) for d in documents]
    lengths = [c.total() for _, c in counted]
    held, total = sum(n > 0 for n in lengths), sum(lengths)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for (doc_id, c), n in zip(counted, lengths):
            damping = 75 + 25 * n * held // total
            score = sum(
                math.floor(1000 * math.log((2 * held + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * damping))
                for t in tokens(text, runs) if t in c
            )
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item, r + 1, doc_id, -s) for r, (s, _, doc_id) in enumerate(sorted(scores)[:top])]
    return out


@pytest.mark.parametrize("shard_documents", [7, 60_000])
def test_ranked_search_finds_the_best_documents(spark, monkeypatch, shard_documents):
    monkeypatch.setattr(ranked_search, "SHARD_DOCUMENTS", shard_documents)
    monkeypatch.setattr(ranked_search, "BLOCK", 4)
    documents = made_up_documents(300, 1)
    items = [(1, "alpha alpha rare1 x1"), (2, "the of"), (3, "中文 NAÏVE gamma"), (4, "unknown"), (5, None), (6, "")]
    found = ranked_search.rank_documents(
        spark.createDataFrame(documents, DOCUMENTS).repartition(3), spark.createDataFrame([*items, items[0]], "item_id long, text string"), top=5
    )
    assert sorted(map(tuple, found.collect()), key=str) == sorted(ranked_plainly(documents, items, 5), key=str)


def test_ranked_search_takes_queries_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 10)
    documents, items = made_up_documents(50, 2), [(i, t) for i, t in enumerate(["alpha", "beta the", "rare2 of", "42"])]
    found = ranked_search.rank_documents(spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(ranked_plainly(documents, items, 20), key=str)


def diverging_plainly(documents: list[tuple], least: int, top: int) -> list[tuple]:
    uses, df, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in documents:
        lang, source = lang or "", source or ""
        found = tokens(text, r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
        groups.add((lang, source))
        uses[lang, source].update(found)
        df[lang].update(set(found))
    out = []
    for lang in {lang for lang, _ in groups}:
        kept = [t for t, n in df[lang].items() if n >= least]
        sources = [s for other, s in groups if other == lang]

        def parts(counts: Counter) -> dict[str, int]:
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        p = {s: parts(uses[lang, s]) for s in sources}
        q = parts(sum((uses[lang, s] for s in sources), Counter()))
        for s in sources:
            apart = lambda other, t: (p[s][t] - other[t]) ** 2 // other[t]
            pairs = sorted((-sum(apart(p[o], t) for t in kept), o) for o in sources if o != s)
            terms = sorted((-apart(q, t), t) for t in kept if uses[lang, s][t] and p[s][t] > q[t])[:top]
            out += [(lang, s, part, item, -v, i + 1) for part, some in (("pair", pairs), ("term", terms)) for i, (v, item) in enumerate(some)]
    return out


@pytest.mark.parametrize("top", [2, 200])
def test_source_divergence(spark, top):
    documents = made_up_documents(200, 3)
    found = term_divergence.audit_sources(spark.createDataFrame(documents, DOCUMENTS).repartition(4), top=top)
    assert sorted(map(tuple, found.collect())) == sorted(diverging_plainly(documents, 3, top))


def test_undominated_rows():
    draw = np.random.default_rng(5)
    for n, top in ((1, 1), (400, 1), (1500, 7)):
        uses, others, place = draw.integers(1, 20, n), draw.integers(1, 30, n), draw.permutation(n)
        above = (uses[:, None] >= uses) & (others[:, None] <= others) & (place[:, None] < place)
        assert sorted(term_divergence.undominated(uses, others, place, top)) == np.flatnonzero(above.sum(0) < top).tolist()


def test_toxic_texts_are_found(spark):
    # Made-up words stand for insults.
    draw = random.Random(7)
    plain, bad = [f"word{i}" for i in range(300)], [f"grumf{e}" for e in ("", "s", "en", "ig", "t")]

    def text(toxic: bool) -> str:
        some = draw.choices(plain, k=draw.randrange(20, 200))
        for _ in range(4 * toxic):
            some.insert(draw.randrange(len(some)), draw.choice(bad))
        return " ".join(some)

    labels = {i: int(i % 5 == 0) for i in range(1000)}
    rows = [(i, text(bool(y)), 9.0) for i, y in labels.items()] + [(1000, None, None), (1001, "", None), (1002, "word1 " * 50_000, None), (1001, "", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score double")
    known = [(i, y) for i, y in labels.items() if i < 800] + [(1, None), (5000, 1)]
    scored = toxicity.score_toxicity(documents, spark.createDataFrame(known, "doc_id long, toxic int"))
    found = [(r["doc_id"], r["score"]) for r in scored.collect()]
    assert len(found) == len(rows) and all(0 <= s <= 1 for _, s in found)
    right = [(s >= 0.5) == bool(labels.get(i, 0)) for i, s in found if i >= 800]
    assert sum(right) / len(right) > 0.97


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    some = spark.createDataFrame(made_up_documents(3, 1), DOCUMENTS)
    items, labels = spark.createDataFrame([(1, "the")], "item_id long, text string"), spark.createDataFrame([], "doc_id long, toxic int")
    assert ranked_search.rank_documents(none, items).isEmpty()
    assert ranked_search.rank_documents(some, items.limit(0)).isEmpty()
    assert term_divergence.audit_sources(none).isEmpty()
    assert toxicity.score_toxicity(none, labels).isEmpty()
    assert all(r["score"] < 0.01 for r in toxicity.score_toxicity(some, labels).collect())
