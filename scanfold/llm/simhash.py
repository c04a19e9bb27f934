"""Near-duplicate documents by SimHash fingerprints, joined through binary tries.

A fingerprint sums up the hashes of a document's word shingles in 64 bits;
documents whose fingerprints differ in few bits are near copies. To find all
such pairs, distinct fingerprints are put into binary tries. If two of them
differ in at most k bits, then at least one of k+1 stretches of bits is equal in
both, so each stretch roots a family of tries (one per value of the stretch) and
every pair meets in one of them. Within a trie, two nodes at a time are followed
down: the differing bits add up along the way, and the pair of nodes is given up
as soon as there are more than k.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanfold.llm.grouping import components, lowest_linked, whole_groups
from scanfold.llm.stored import stored

SEED = 42
ALL_BITS = (1 << 64) - 1


def fingerprint(text: bytes | None, width: int) -> int:
    """The 64-bit fingerprint of a text's word shingles, as a signed integer.

    A-Z are lower-cased and words end at ASCII white space. A bit is set if it
    is set in more than half of the shingles' hashes, repeats included. A text
    with fewer than ``width`` words is one shingle; without words (null too)
    the fingerprint is zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    spans = zip(starts, starts[min(width, len(words)) :])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in spans], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, width: int) -> Column:
    """:func:`fingerprint` of a text column."""

    def many(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    return F.pandas_udf(many, "long")(text.cast("binary"))


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id, group) for every row of ``documents``.

    Rows are linked if their fingerprints differ in at most ``max_bits`` bits;
    component_id is the smallest id reachable over links, itself included, and
    group is the component's lowest fingerprint.
    Null and empty texts have the fingerprint zero and are linked like any
    others. Repeated rows stay repeated. A row without an id gets its
    component's smallest id, or null if no row of it has one. An empty table
    gives an empty result. Other columns are not read.
    """
    marked = stored(documents.select(F.col(id_col).alias("doc_id"), fingerprint_column(F.col(text_col), width).alias("fingerprint")), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = components(near_fingerprints(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    rooted = rooted.withColumn("component", F.coalesce("component", "fingerprint"))
    first = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(first, "component").select("fingerprint", "component_id", F.col("component").alias("group"))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id", "group")


def near_fingerprints(fingerprints: DataFrame, max_bits: int = 3, most: int = 100_000) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints differing in at most ``max_bits`` bits.

    Each task returns a link per fingerprint to the lowest one it reaches
    within a trie, not every pair. A trie of more than ``most`` fingerprints is
    split by the stretches of its remaining bits, twice if need be, which loses
    no pair; after that, few bits are left that could differ.
    """
    masks, done = {0: stretches(0, max_bits + 1)}, None
    tries = fingerprints.select(F.lit(0).cast("long").alias("mask"), "fingerprint")
    for level in range(3):
        finer = F.create_map(*[c for m, xs in masks.items() for c in (_long(m), F.array(*[_long(x) for x in xs]))])
        tries = tries.select(F.explode(finer[F.col("mask")]).alias("mask"), "fingerprint")
        tries = tries.select("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("root"), "fingerprint")
        masks = {x: stretches(x, max_bits + 1) for xs in masks.values() for x in xs}
        large = stored(tries.groupBy("mask", "root").count().filter(F.col("count") > most), "large-tries")
        splits = level < 2 and not large.isEmpty()
        small = tries.join(large, ["mask", "root"], "left_anti") if splits else tries
        done = small if done is None else done.unionByName(small)
        if not splits:
            break
        tries = stored(tries.join(large, ["mask", "root"], "left_semi"), "tries")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 2):
            mask, root, prints = (c.to_numpy() for c in table.columns)
            group = np.cumsum(np.r_[0, (mask[1:] != mask[:-1]) | (root[1:] != root[:-1])])
            order = np.lexsort((prints.view(np.uint64), group))
            prints, group = prints[order], group[order]
            a, b = trie_pairs(prints.view(np.uint64), group, max_bits)
            low = lowest_linked(len(prints), a, b)
            moved = low != np.arange(len(low))
            yield pa.RecordBatch.from_arrays([pa.array(prints[moved]), pa.array(prints[low[moved]])], names=["a", "b"])

    return done.repartition("mask", "root").sortWithinPartitions("mask", "root").mapInArrow(run, "a long, b long")


def stretches(mask: int, parts: int) -> list[int]:
    """``mask`` widened by each of ``parts`` even stretches of the bits that it lacks."""
    free = [i for i in range(64) if not mask >> i & 1]
    cuts = [len(free) * i // parts for i in range(parts + 1)]
    return [mask | sum(1 << i for i in free[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a]


def _long(x: int) -> Column:
    return F.lit(x - (1 << 64) if x >> 63 else x).cast("long")


def trie_pairs(prints: np.ndarray, group: np.ndarray, max_bits: int, most: int = 1 << 19) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of a group that differ in at most ``max_bits`` bits.

    ``prints`` is sorted within each group, so a trie node is a range of
    positions, and each step goes one bit down for all open pairs of nodes.
    At most ``most`` pairs of nodes are open at once; the others wait.
    """
    ones: dict[int, np.ndarray] = {}

    def middle(lo: np.ndarray, hi: np.ndarray, bit: int) -> np.ndarray:
        """Where the bit becomes 1 within each range."""
        if bit not in ones:
            ones[bit] = np.r_[0, np.cumsum(prints >> np.uint64(bit) & np.uint64(1), dtype=np.int32)]
        return hi - (ones[bit][hi] - ones[bit][lo])

    edges = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True]).astype(np.int32)
    lo, hi = edges[:-1], edges[1:]
    keep = hi - lo > 1
    waiting = [(63, np.stack([lo, hi, lo, hi, np.zeros_like(lo)])[:, keep])]
    found_a, found_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while waiting:
        bit, pairs = waiting.pop()
        if pairs.shape[1] > most:
            waiting += [(bit, x) for x in np.array_split(pairs, pairs.shape[1] // most + 1, axis=1)]
            continue
        a_lo, a_hi, b_lo, b_hi, differing = pairs
        a_mid, b_mid = middle(a_lo, a_hi, bit), middle(b_lo, b_hi, bit)
        apart = a_lo != b_lo
        pairs = np.concatenate([
            np.stack([a_lo, a_mid, b_lo, b_mid, differing]),
            np.stack([a_mid, a_hi, b_mid, b_hi, differing]),
            np.stack([a_lo, a_mid, b_mid, b_hi, differing + 1]),
            np.stack([a_mid, a_hi, b_lo, b_mid, differing + 1])[:, apart],
        ], axis=1)
        a_size, b_size = pairs[1] - pairs[0], pairs[3] - pairs[2]
        keep = (a_size > 0) & (b_size > 0) & (pairs[4] <= max_bits) & ((pairs[0] != pairs[2]) | (a_size > 1))
        single = keep & (a_size == 1) & (b_size == 1)
        a, b = pairs[0][single], pairs[2][single]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        found_a.append(a[near])
        found_b.append(b[near])
        pairs = pairs[:, keep & ~single]
        if bit and pairs.shape[1]:
            waiting.append((bit - 1, pairs))
    return np.concatenate(found_a), np.concatenate(found_b)
