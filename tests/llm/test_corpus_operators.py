"""Corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from scanfold.llm import decontamination, html_text, licenses, mixing, quality, sharding, simhash, url_filter, vector_links

DOCS = "doc_id long, text string, source string, shard string"


def words(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, words(60, i), f"s{i % 3}", "x") for i in range(60)]
    rows += [(60, rows[5][1], "s0", None), (60, rows[5][1], "s0", None), (61, None, None, "x"), (62, "", "s1", "x"), (63, words(30_000, 9), "s2", "x")]
    return spark.createDataFrame(rows, DOCS)


def test_page_text_follows_the_hosts_layout():
    page = (
        '<html><head><title>t</title></head><body class="with-sidebar"><nav>menu</nav><div class="ad">buy</div><div class="post-7">'
        '<h1>Head</h1><p>one <b>t</b>wo &amp;\n three<p>four<div class="comments">me too</div><script>"</p>"</script></div><footer>f</footer>'
    )
    assert html_text.page_text(page, ">body.with-sidebar>div.post-#") == "Head one two & three four"
    assert html_text.page_text(page, ">body>article") == "Head one two & three four"
    assert html_text.page_text(None, None) == html_text.page_text("", ">body") == ""


def test_whole_articles_stay():
    article = "<p>" + "long text of the article " * 9
    want = " ".join(("long text of the article " * 9).split())
    assert html_text.page_text(f"<body><form id=aspnetForm><div class=menu>a</div><div>{article}</div></form>", None) == want
    assert html_text.page_text(f"<body><article class='post category-social'>{article}</article><div class=ad>buy</div>", None) == want
    assert html_text.page_text(f"<body><div><p class=notice>closed today{article}</div>", None) == want
    assert html_text.page_text(f"<body><div class=a>more</div><div class=b>{article}</div>", ">body>div.a") == want
    assert html_text.page_text(f"<body><div class=a>{article}</div><div class=comments>{article * 3}</div>", None) == want


def test_pages_with_nulls_and_extra_columns(spark):
    pages = spark.createDataFrame([(1, "http://a/b", "<body><article>x y</article>", "old"), (2, None, None, None)], "page_id long, url string, html string, text string")
    assert {r.page_id: r.text for r in html_text.extract_text(pages).collect()} == {1: "x y", 2: ""}


def test_shards_are_gapless_and_hold_every_row(docs):
    rows = sharding.shuffle_into_shards(docs, shards=7, rows_per_task=4).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == 65 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert Counter(r.doc_id for r in rows)[60] == 2


def test_communication_matrix_keeps_its_margins():
    matrix = sharding.communication_matrix([1000, 0, 37, 5], 6, random.Random(1))
    assert [sum(r) for r in matrix] == [1000, 0, 37, 5]
    assert {sum(c) for c in zip(*matrix)} <= {173, 174}
    draws = [sharding.hypergeometric(30, 70, 20, random.Random(i)) for i in range(4000)]
    assert abs(np.mean(draws) - 6) < 0.15 and abs(np.var(draws) - 20 * 0.3 * 0.7 * 80 / 99) < 0.3


def test_licences_are_named_and_other_text_is_not(spark):
    rows = [(1, "a\n\nReleased under the MIT License."), (2, "Licensed under CC BY-NC 4.0."), (3, "A driving license is issued here."), (4, None), (5, "")]
    found = licenses.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.paragraph, r.licence) for r in found) == [(1, 1, "MIT"), (2, 0, "CC BY-NC")]


def test_quality_model_learns_single_features_and_pairs():
    x = np.random.default_rng(0).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit(x[:3000], y[:3000], rounds=20)
    assert ((model.scores(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
    assert quality.fit(np.empty((0, 3)), np.empty(0)).scores(x[:2]).tolist() == [0.5, 0.5]
    assert quality.text_features(None) == quality.text_features(b" \n") == [0.0] * len(quality.FEATURES)


def test_leaks_are_found_with_replaced_words(spark, docs):
    passage = words(40, 999).split()
    changed = [w if i % 9 else "other" for i, w in enumerate(passage)]
    rows = [(100, f"{words(50, 1)} {' '.join(passage)}. {words(9, 2)}", "s", ""), (101, " ".join(changed).upper(), "s", "")]
    items = spark.createDataFrame([(7, " ".join(passage)), (8, "too short"), (9, None)], "item_id long, text string")
    found = decontamination.find_leaks(docs.unionByName(spark.createDataFrame(rows, DOCS)), items).collect()
    assert sorted((r.doc_id, r.item_id, r.matched_words) for r in found) == [(100, 7, 40), (101, 7, 35)]


def test_leaks_with_added_words_parts_of_long_items_and_short_items(spark):
    item, long = words(40, 999).split(), words(300, 998).split()
    widened = [*item[:13], "more", *item[13:26], "words", *item[26:]]
    texts = [words(30, 1).split() + widened, words(30, 2).split() + long[120:220], ["so", "Two", "plus", "two", "is"], ["two", "two", "plus"], long[:30]]
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(long)), (9, "two plus two"), (10, "")], "item_id long, text string")
    found = decontamination.find_leaks(documents, items).collect()
    assert sorted((r.doc_id, r.item_id, r.matched_words) for r in found) == [(0, 7, 40), (1, 8, 100), (2, 9, 3)]


def test_longest_url_rule_wins(spark):
    listed = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en", "allow")], "host string, path string, verdict string")
    urls = ["http://x.A.net/en/1?q", "http://a.net/de", "https://net", "a.net/", None, "ftp://b.org/en", "http://ba.net/en"]
    got = {r.url: (r.rule, r.verdict) for r in url_filter.judge_urls(spark.createDataFrame([(u, "h") for u in urls], "url string, host string"), listed).collect()}
    free = (None, "allow")
    assert [got[u] for u in urls] == [("a.net/en", "allow"), ("net/", "block"), free, free, free, free, ("net/", "block")]


def test_mix_meets_its_targets(spark):
    rows = [(i, words(1 + i % 50, i), f"s{i % 4}", "") for i in range(2000)] + [(9999, None, None, "")]
    mixed = mixing.mix(spark.createDataFrame(rows, DOCS)).collect()
    taken, target = Counter(), {}
    for r in mixed:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 0.02 * t for s, t in target.items())
    assert sum(target.values()) == pytest.approx(sum(r.size for r in mixed))


def test_near_fingerprints_match_brute_force(spark, docs):
    rng = np.random.default_rng(1)
    base = rng.integers(-(2**62), 2**62, 200)
    prints = np.unique(np.concatenate([base, base ^ (1 << rng.integers(0, 60, 200)), np.arange(300)]))
    near = np.bitwise_count(prints.view(np.uint64)[:, None] ^ prints.view(np.uint64)[None, :]) <= 3
    want = simhash.lowest_linked(len(prints), *np.nonzero(near))
    table = spark.createDataFrame([(int(p),) for p in prints], "fingerprint long")
    found = {r.node: r.component for r in simhash.components(simhash.near_fingerprints(table, 3, most=150)).collect()}
    assert len({(w, found.get(int(p), int(p))) for w, p in zip(want, prints)}) == len(set(want)) == len({found.get(int(p), int(p)) for p in prints})
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert groups[60] == 5 and groups[62] == 61


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((120, 16))
    x[60:90] = x[:30] + 0.02 * rng.standard_normal((30, 16))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)] + [(200, x[0].tolist(), 0), (201, None, 0), (202, [0.0] * 16, 0), (203, x[0].tolist(), None)]
    got = {r.vec_id: r for r in vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert (got[0].n_links, got[200].component_id, got[60].component_id, got[60].kept) == (2, 0, 0, False)
    assert all(got[i].n_links == 0 and got[i].kept for i in (201, 202, 203))
    assert all(got[i + 60].component_id == i for i in range(30))


def test_vectors_of_each_length_are_linked(spark):
    x = np.random.default_rng(3).standard_normal((20, 16))
    rows = [(0, [1.0, 2.0, 3.0], 0)] + [(1 + i, v[: 16 - i % 2 * 4].tolist(), 0) for i, v in enumerate(x)]
    rows += [(i + 100, v, label) for i, v, label in rows]
    got = {r.vec_id: r for r in vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert all((got[i].n_links, got[i + 100].component_id, got[i + 100].kept) == (1, i, False) for i in range(21))


def test_headlines_leads_and_marked_looking_text_stay():
    # Made-up pages: the article's text lies in a block beside its headline and lead.
    block = "<div class=content><p>" + "long text " * 50 + "</p></div>"
    page = f"<body><div class=ad>buy</div><article><h1>Head</h1><p class=lead>Lead</p>{block}</article><footer>f</footer>"
    for path in (None, ">body>article>div.content", ">body>article"):
        assert html_text.page_text(page, path) == "Head Lead " + "long text " * 49 + "long text"
    page = f"<body><div class=post><h2 class=section-header>Part</h2><p class=share-price>12</p><p title=it's>x</p><p class=cookie-notice>c</p>{block}</div>"
    assert html_text.page_text(page, None).startswith("Part 12 x long text")


def test_columns_may_have_any_name(spark):
    pages = spark.createDataFrame([(1, "http://a.test/x", "<p>t</p>", "h", "p", "f")], "page_id long, url string, html string, _host string, _path string, found string")
    assert [(r.text, r._host, r._path) for r in html_text.extract_text(pages).collect()] == [("t", "h", "p")]
    listed = spark.createDataFrame([("a.test", "/", "block")], "host string, path string, verdict string")
    assert [(r.verdict, r.found) for r in url_filter.judge_urls(pages, listed).collect()] == [("block", "f")]
    documents = spark.createDataFrame([(1, "one two", "s", 0.5)], "doc_id long, text string, source string, tilt double")
    assert [(r.copies, r.tilt) for r in mixing.mix(documents).collect()] == [(1, 0.5)]
