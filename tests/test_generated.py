"""Column functions against plain-Python readings of their rules, on generated text.

Each generated example is a batch of strings evaluated in one Spark job, so
the Spark expressions and the Python readings see exactly the same input.
"""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scanfold.functions import (
    extract_cves,
    normalize_plugin_id,
    parse_port,
    protocol_from_port,
    redact_ipv4,
    risk_rank,
    url_host,
    url_port,
    url_scheme,
    utrim,
)
from scanfold.functions.text import WHITE_SPACE_CHARS
from scanfold.operators.findings import cvss_rank

SPACES = list(WHITE_SPACE_CHARS)
WORDS = ["critical", "High", "MEDIUM", "low", "none", "info", "Informational", "严重", "高", "高危", "中", "中危",
         "低", "低危", "信息", "unrated", "N/A", "moderate", "", "?"]
RANKS = {"critical": 4, "严重": 4, "high": 3, "高": 3, "高危": 3, "medium": 2, "中": 2, "中危": 2, "low": 1, "低": 1,
         "低危": 1, "none": 0, "info": 0, "informational": 0, "信息": 0}

padding = st.text(alphabet=st.sampled_from(SPACES), max_size=3)
padded_words = st.builds(lambda a, w, b: a + w + b, padding, st.sampled_from(WORDS), padding)
port_texts = st.builds(
    lambda a, digits, tail, b: a + digits + tail + b,
    padding,
    st.text(alphabet="0123456789", max_size=7),
    st.sampled_from(["", ".0", "/tcp", "/UDP", "x", " 1"]),
    padding,
)
cve_texts = st.lists(
    st.one_of(
        st.builds(lambda c, y, n: f"{c}-{y}-{n}", st.sampled_from(["CVE", "cve", "Cve"]),
                  st.text(alphabet="0123456789", min_size=3, max_size=5),
                  st.text(alphabet="0123456789", min_size=3, max_size=7)),
        st.sampled_from([", ", ";", "\n", " ", "x", "CVE-", "-"]),
    ),
    max_size=8,
).map("".join)
ip_texts = st.lists(
    st.one_of(
        st.builds(lambda *o: ".".join(str(x) for x in o), *[st.integers(0, 300)] * 4),
        st.integers(0, 999).map(str),
        st.sampled_from([".", " ", "a", "/", ":", "1.2.3", "v1."]),
    ),
    max_size=6,
).map("".join)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def evaluate(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.select("i", expr(F.col("v"))).orderBy("i").collect()]


def py_trim(text: str) -> str:
    return text.strip(WHITE_SPACE_CHARS)


def py_port(text: str):
    digits = re.match(r"[0-9]*", py_trim(text)).group(0)
    return int(digits) if digits and int(digits) <= 65535 else None


def py_cves(text: str) -> list[str]:
    found = re.findall(r"[Cc][Vv][Ee]-[0-9]{4}-[0-9]{4,}", text)
    return sorted({c.upper() for c in found})


def py_redact(text: str) -> str:
    def mask(run: re.Match) -> str:
        parts = run.group(0).split(".")
        ok = len(parts) == 4 and all(p.isdigit() and 1 <= len(p) <= 3 and int(p) <= 255 for p in parts)
        return f"{parts[0]}.{parts[1]}.*.*" if ok else run.group(0)

    return re.sub(r"[0-9.]+", mask, text)


@SETTINGS
@given(st.lists(padded_words, min_size=1, max_size=40))
def test_risk_rank_and_trim(spark, values):
    assert evaluate(spark, values, risk_rank) == [RANKS.get(py_trim(v).lower()) for v in values]
    assert evaluate(spark, values, utrim) == [py_trim(v) for v in values]


@SETTINGS
@given(st.lists(port_texts, min_size=1, max_size=40))
def test_parse_port(spark, values):
    assert evaluate(spark, values, parse_port) == [py_port(v) for v in values]


@SETTINGS
@given(st.lists(cve_texts, min_size=1, max_size=40))
def test_extract_cves(spark, values):
    assert evaluate(spark, values, extract_cves) == [py_cves(v) for v in values]


@SETTINGS
@given(st.lists(ip_texts, min_size=1, max_size=40))
def test_redact_ipv4(spark, values):
    assert evaluate(spark, values, redact_ipv4) == [py_redact(v) for v in values]


def py_url(u: str):
    """(scheme, host, port) by the rule, parsed by hand."""
    t = py_trim(u)
    i = t.find("://")
    if i <= 0 or not (t[:i].isascii() and t[:i].isalpha()):
        return (None, None, None)
    scheme, rest = t[:i].lower(), t[i + 3:]
    stop = min([rest.find(c) for c in "/?#" if c in rest] + [len(rest)])
    at = rest.find("@")
    if 0 <= at < stop:
        rest = rest[at + 1:]
    if rest.startswith("[") and "]" in rest:
        j = rest.index("]")
        host, after = rest[1:j], rest[j + 1:]
    else:
        j = min([rest.find(c) for c in ":/?#" if c in rest] + [len(rest)])
        host, after = rest[:j], rest[j:]
    digits = re.match(r":([0-9]+)", after)
    port = int(digits.group(1)) if digits and int(digits.group(1)) < 2**31 else None
    if port is None:
        port = {"https": 443, "http": 80}.get(scheme)
    return (scheme, host, port)


# URLs assembled from made-up pieces, odd ones included.
urls = st.builds(
    lambda pad, scheme, sep, user, host, port, path, pad2: pad + scheme + sep + user + host + port + path + pad2,
    padding,
    st.sampled_from(["http", "https", "HTTPS", "ftp", "h2x", ""]),
    st.sampled_from(["://", ":/", ""]),
    st.sampled_from(["", "u@", "u:p@", "a@b@"]),
    st.sampled_from(["10.0.0.1", "Host.Test", "[fd00::1]", "[bad", "", "x y", "备份.test"]),
    st.sampled_from(["", ":8080", ":99999999999", ":abc", ":"]),
    st.sampled_from(["", "/", "/a?q=<x> y", "#f", "?x=1", "/p@q"]),
    padding,
)


@SETTINGS
@given(st.lists(urls, min_size=1, max_size=40))
def test_url_parts(spark, values):
    expected = [py_url(v) for v in values]
    assert evaluate(spark, values, url_scheme) == [e[0] for e in expected]
    assert evaluate(spark, values, url_host) == [e[1] for e in expected]
    assert evaluate(spark, values, url_port) == [e[2] for e in expected]


def py_plugin_key(text: str):
    t = py_trim(text)
    if t.endswith(".0"):
        t = t[:-2]
    return t or None


def py_protocol(protocol: str, port: str):
    p = py_trim(protocol).upper()
    if p:
        return p
    m = re.search(r"/(tcp|udp)$", py_trim(port), re.IGNORECASE)
    return m.group(1).upper() if m else None


plugin_ids = st.builds(
    lambda a, d, tail, b: a + d + tail + b,
    padding,
    st.text(alphabet="0123456789", max_size=6),
    st.sampled_from(["", ".0", ".00", ".0.0", "x"]),
    padding,
)
protocols = st.tuples(
    st.builds(lambda a, p, b: a + p + b, padding, st.sampled_from(["", "tcp", "UDP", "Tcp", "icmp"]), padding),
    port_texts,
)


@SETTINGS
@given(st.lists(plugin_ids, min_size=1, max_size=40))
def test_plugin_key(spark, values):
    assert evaluate(spark, values, normalize_plugin_id) == [py_plugin_key(v) for v in values]


@SETTINGS
@given(st.lists(protocols, min_size=1, max_size=40))
def test_protocol_fallback(spark, pairs):
    df = spark.createDataFrame([(i, p, q) for i, (p, q) in enumerate(pairs)], "i int, p string, q string")
    got = [r[1] for r in df.select("i", protocol_from_port("p", "q")).orderBy("i").collect()]
    assert got == [py_protocol(p, q) for p, q in pairs]


def py_cvss_rank(text: str):
    try:
        value = float(py_trim(text))
    except ValueError:
        return None
    if not 0 <= value <= 10:
        return None
    return 0 if value == 0 else 1 if value < 4 else 2 if value < 7 else 3 if value < 9 else 4


scores = st.builds(
    lambda a, v, b: a + v + b,
    padding,
    st.one_of(
        st.decimals(min_value=-1, max_value=11, places=1).map(str),
        st.sampled_from(["", "N/A", "10.0", "0.0", "3.9", "4.0", "6.9", "7.0", "8.9", "9.0", "1e1", "nan"]),
    ),
    padding,
)


@SETTINGS
@given(st.lists(scores, min_size=1, max_size=40))
def test_cvss_rank(spark, values):
    assert evaluate(spark, values, cvss_rank) == [py_cvss_rank(v) for v in values]
