"""Fingerprints, vector links and URL rules against plain recomputations, on rows made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from scanfold.llm import simhash, url_filter, vector_links

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(n: int, links: list[tuple[int, int]]) -> list[int]:
    first = list(range(n))
    for _ in range(n):
        for a, b in links:
            first[a] = first[b] = min(first[a], first[b])
    return first


def test_fingerprints_and_groups(spark):
    rng = random.Random(4)
    texts = [None, "", " \t\n", "One", "one two", "Élan É x y z", "a b c " * 400]
    for _ in range(12):
        words = rng.choices(["Sun", "moon", "ÄRA", "x1", "night", "day", "of", "the"], k=300)
        texts += [" ".join(words), " ".join([*words, "end"]), "\n".join(words).upper()]
    prints = [fingerprint(t) for t in texts]
    near = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    first = smallest_reachable(len(texts), near)
    got = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in got} == {i: (prints[i], first[i]) for i in range(len(texts))}


def test_vector_links(spark):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((12, 24))
    x = np.concatenate([centres[rng.integers(12, size=150)] + 0.25 * rng.standard_normal((150, 24)), rng.standard_normal((50, 24))])
    x = x.astype(np.float32).astype(float)
    label = rng.integers(2, size=200)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    first = smallest_reachable(200, [(int(a), int(b)) for a, b in zip(*np.nonzero(linked))])
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, label))]
    got = vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert linked.sum() > 100
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (int(linked[i].sum()), first[i], first[i] == i) for i in range(200)}


def test_url_rules(spark):
    rng = random.Random(9)
    hosts = ["test", "a.test", "b.a.test", "ba.test", "c.test"]
    paths = ["/", "/x", "/x/", "/x/y"]
    rules = [(h, p, rng.choice(["allow", "block"])) for h in hosts for p in paths if rng.random() < 0.4]
    urls = [f"{s}://{h}{p}{q}" for s in ("http", "ftp") for h in [*hosts, "z.b.A.test", "best", "test.c"] for p in ["", *paths, "/xx"] for q in ("", "?a=/x", "#/x")]
    urls += [None, "", "a.test/x", "http://", "http:///x"]

    def judge(url: str | None) -> tuple:
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [(len(h + p), v == "block", h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        return (host, path, *(max(fits)[2:] if fits else (None, "allow")))

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {i: judge(u) for i, u in enumerate(urls)}
