"""Allow and block verdicts for URLs from a list of sites and paths.

A listed entry is canonical: lower-cased host and path, without scheme, query
and fragment. It covers its host, all subdomains and every path that starts
with its own. A URL is therefore looked up under several candidates: each of
its host's parent domains with each start of its path. A blocked Bloom filter
of the listed entries, one 64-bit block per entry, lets almost no unlisted
candidate pass; those that pass go to an exact join with the list, which
removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: 64-bit blocks of the filter; 2 MB of bits, however long the list is.
MOST_BLOCKS = 1 << 18
ENTRIES_PER_BLOCK = 4
BITS_PER_ENTRY = 4


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> Column:
    """A word with up to four bits set, chosen by a second hash."""
    hashed, word = F.xxhash64(F.lit("bits"), key), F.lit(0).cast("long")
    for i in range(BITS_PER_ENTRY):
        place = F.shiftrightunsigned(hashed, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        word = word.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return word


def bloom_filter(keys: DataFrame) -> tuple[DataFrame, int]:
    """The filter of a table's ``key`` column as (block, word) rows, and its number of blocks."""
    wanted = max(1, keys.count() // ENTRIES_PER_BLOCK)
    blocks = min(MOST_BLOCKS, 1 << (wanted - 1).bit_length())
    words = keys.groupBy(_block(F.col("key"), blocks).alias("block")).agg(F.bit_or(_bits(F.col("key"))).alias("word"))
    return words, blocks


def possible_members(rows: DataFrame, filled: tuple[DataFrame, int]) -> DataFrame:
    """``rows`` whose ``key`` may be in the filter: all that are, and a few others."""
    words, blocks = filled
    found = rows.withColumn("_block", _block(F.col("key"), blocks)).join(F.broadcast(words), F.col("_block") == F.col("block"))
    bits = _bits(F.col("key"))
    return found.filter(F.col("word").bitwiseAND(bits) == bits).select(*rows.columns)


def judge_urls(pages: DataFrame, listed: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict.

    ``listed`` has host, path and verdict. The longest entry that covers a URL
    decides; ``block`` wins between entries of equal length. Without one, the
    rule is null and the verdict is ``default``; that includes null URLs and
    those without ``://``, whose host and path are empty. Repeated URLs are
    judged once. Columns with the names of results are replaced. The driver
    reads the distinct lengths of listed paths.
    """
    entries = listed.select(
        F.concat("host", "path").alias("key"), F.length("host").alias("host_length"), "verdict"
    ).filter("key is not null").distinct()
    lengths = sorted(r[0] for r in listed.select(F.length("path")).filter("path is not null").distinct().collect())

    urls = pages.select(F.col(url_col).alias("_url")).filter("_url is not null").distinct()
    labels = F.split(url_host(F.col("_url")), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length(url_path(F.col("_url"))))
    candidates = (
        urls.select("_url", F.explode(domains).alias("domain"), starts.alias("starts"))
        .select("_url", "domain", F.explode("starts").alias("n"))
        .select("_url", F.length("domain").alias("host_length"), F.concat("domain", F.substring(url_path(F.col("_url")), F.lit(1), F.col("n"))).alias("key"))
    )
    possible = possible_members(candidates, bloom_filter(entries.select("key")))
    found = possible.join(entries, ["key", "host_length"])
    order = F.struct(F.length("key"), F.col("verdict") == "block", F.col("key"))
    judged = found.groupBy("_url").agg(F.max_by(F.struct("key", "verdict"), order).alias("_found"))
    kept = [F.col(c) for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    return pages.join(judged, F.col(url_col) == F.col("_url"), "left").select(
        *kept,
        url_host(F.col(url_col)).alias("host"),
        url_path(F.col(url_col)).alias("path"),
        F.col("_found.key").alias("rule"),
        F.coalesce("_found.verdict", F.lit(default)).alias("verdict"),
    )
