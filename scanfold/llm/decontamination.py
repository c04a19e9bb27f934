"""Benchmark passages in training documents, found by spaced-seed hashing.

A spaced seed is a mask over a few consecutive words that hashes some of them
and ignores the others, so a copied passage is still hit when words in it were
replaced. Hashes of benchmark items and documents are joined; around each hit,
item and document are laid side by side and compared word by word. Words added
or left out in a copy shift what follows, so what matches closely at
neighbouring shifts is put together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanfold.llm.stored import stored

#: Words that count (1) and words that are ignored (0); each starts and ends with a 1.
MASKS = ("11101101", "110010111", "1011000111")
#: Items of fewer words hold no seed and are looked up whole.
SEED = min(map(len, MASKS))
#: So many of SEED neighbouring words must match for the words to count as copied closely.
CLOSE = SEED - 2
WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")
#: The filter of benchmark hashes has 1024 bits for each, but at most 2^28 (32 MB).
MOST_BITS = 1 << 28


class WordHashes(dict):
    """64-bit hashes of words, remembered for up to a million of them."""

    def __missing__(self, word: str) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def word_hashes(text: str | None, known: WordHashes) -> list[int]:
    return list(map(known.__getitem__, WORD.findall((text or "").lower())))


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """A hash for each window of the mask's length, of the words that the mask keeps."""
    n = len(words) - len(mask) + 1
    out = np.full(max(0, n), len(mask), dtype=np.uint64)
    if n > 0:
        for i in (i for i, kept in enumerate(mask) if kept == "1"):
            out = (out ^ words[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
    return out


def _passes(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether both of a hash's bits are set."""
    size = np.uint64(len(bits) * 64 - 1)
    first, second = hashes & size, (hashes >> np.uint64(32)) & size
    lit = [bits[x >> np.uint64(6)] >> (x & np.uint64(63)) & np.uint64(1) for x in (first, second)]
    return (lit[0] & lit[1]).astype(bool)


def _seeded(rows: DataFrame, id_col: str, text_col: str, bits: np.ndarray | None, short: Iterable[int]) -> DataFrame:
    """(id, words, hits): word hashes, and the seed hashes that ``bits`` lets pass with their places.

    Runs of ``short`` lengths are hashed as well; without ``bits``, only texts
    that are no longer than the run. Rows without hits are left out.
    """
    masks = (*MASKS, *("1" * n for n in short))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            texts = [word_hashes(t.as_py(), known) for t in batch.column(1)]
            ends = np.cumsum([len(t) for t in texts])
            words = np.fromiter((w for t in texts for w in t), dtype=np.uint64, count=int(ends[-1]) if len(ends) else 0)
            owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0)) if len(texts) else np.empty(0, int)
            found: list[tuple[np.ndarray, np.ndarray]] = []
            for mask in masks:
                hashes = seed_hashes(words, mask)
                at = np.flatnonzero(owner[: len(hashes)] == owner[len(mask) - 1 :][: len(hashes)])
                if bits is not None:
                    at = at[_passes(hashes[at], bits)]
                elif len(mask) < SEED:
                    at = at[np.diff(ends, prepend=0)[owner[at]] == len(mask)]
                found.append((at, hashes[at]))
            at, hashes = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(at, kind="stable")
            at, hashes = at[order], hashes[order]
            which, first = np.unique(owner[at], return_index=True)
            cuts = np.r_[first, len(at)].astype(np.int32)
            starts = np.r_[0, ends][which]
            places = (at - np.repeat(starts, np.diff(cuts))).astype(np.int32)
            kept = [texts[i] for i in which]
            word_cuts = np.r_[0, np.cumsum([len(t) for t in kept])].astype(np.int32)
            flat = np.fromiter((w for t in kept for w in t), dtype=np.uint64, count=int(word_cuts[-1]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(which)),
                    pa.ListArray.from_arrays(pa.array(word_cuts), pa.array(flat.view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(cuts), pa.array(hashes.view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(cuts), pa.array(places)),
                ],
                names=["id", "words", "hashes", "places"],
            )

    found = rows.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id long, words array<long>, hashes array<long>, places array<int>"
    )
    return found.select("id", F.monotonically_increasing_id().alias("row"), "words", "hashes", "places")


def _hash_filter(hashes: DataFrame) -> np.ndarray:
    """Two bits set for each of the column ``hash``, in a bit field of bounded size."""
    size = min(MOST_BITS, 1 << (1024 * hashes.count() + 1).bit_length())
    places = F.array(F.col("hash").bitwiseAND(F.lit(size - 1)), F.shiftrightunsigned("hash", 32).bitwiseAND(F.lit(size - 1)))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place").bitwiseAND(F.lit(63)).cast("int"))
    words = hashes.select(F.explode(places).alias("place")).groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(bit).alias("word"))
    table = words.toArrow()
    bits = np.zeros(size // 64, dtype=np.uint64)
    bits[table.column("at").to_numpy()] = table.column("word").to_numpy().view(np.uint64)
    return bits


def _compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lay each item beside its part of a document, which begins ``late`` words after the item.

    Adds the number of equal words, the places of those copied closely, and the
    number of equal words in the longest stretch copied closely.
    """
    for batch in batches:
        item, part = batch.column("item"), batch.column("part")
        sizes, lengths = (np.diff(x.offsets.to_numpy()) for x in (item, part))
        words, others = item.flatten().to_numpy(), part.flatten().to_numpy()
        owner = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        beside = place - batch.column("late").to_numpy()[owner]
        both = np.flatnonzero((beside >= 0) & (beside < lengths[owner]))
        same = np.zeros(len(words), dtype=bool)
        same[both] = words[both] == others[(np.cumsum(lengths) - lengths)[owner[both]] + beside[both]]
        sums = np.r_[0, np.cumsum(same)]
        starts = np.flatnonzero((owner[: 1 - SEED] == owner[SEED - 1 :]) & (sums[SEED:] - sums[:-SEED] >= CLOSE)) if len(words) >= SEED else np.empty(0, int)
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        edges[starts] += 1
        edges[starts + SEED] -= 1
        close = np.cumsum(edges[:-1]) > 0
        first = close & np.r_[True, ~close[:-1] | (owner[1:] != owner[:-1])][: len(close)]
        stretch = np.bincount((np.cumsum(first) - 1)[close], weights=same[close], minlength=int(first.sum()))
        longest = np.zeros(len(sizes), dtype=np.int64)
        np.maximum.at(longest, owner[first], stretch.astype(np.int64))
        copied = close & same
        cuts = np.r_[0, np.cumsum(np.bincount(owner[copied], minlength=len(sizes)))].astype(np.int32)
        ids = ["doc_row", "doc_id", "item_row", "item_id", "shift"]
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(c) for c in ids),
                pa.array(sizes.astype(np.int32)),
                pa.array(np.bincount(owner, weights=same, minlength=len(sizes)).astype(np.int32)),
                pa.array(longest.astype(np.int32)),
                pa.ListArray.from_arrays(pa.array(cuts), pa.array(place[copied].astype(np.int32))),
            ],
            names=[*ids, "item_words", "equal", "longest", "copied"],
        )


def find_leaks(documents: DataFrame, benchmark: DataFrame, least_share: float = 0.5, least_run: int = 50) -> DataFrame:
    """(doc_id, item_id, matched_words, item_words) for each benchmark item found in a document.

    An item is found if at least ``least_share`` of its words stand in the
    document in place, that is, at the same distance from a seed hit, or in
    closely copied pieces that are moved against each other by no more than the
    item's length. Of items of any length, a closely copied stretch with
    ``least_run`` equal words is enough. Items of fewer than eight words are
    found if all their words follow each other in the document. Letter case and
    punctuation are ignored. Null and empty texts are never found. Repeated
    documents and items each get their rows; ids may be null. An empty table on
    either side gives an empty result. Other columns are not read.
    """
    items = stored(_seeded(benchmark, "item_id", "text", None, range(1, SEED)), "benchmark-seeds")
    short = [r["n"] for r in items.select(F.size("words").alias("n")).filter(F.col("n") < SEED).distinct().collect()]
    seeds = items.select(F.col("row").alias("item_row"), F.explode(F.arrays_zip("hashes", "places")).alias("seed"))
    seeds = seeds.select("item_row", F.col("seed.hashes").alias("hash"), F.col("seed.places").alias("item_place"))
    keyed = documents.select("doc_id", "text")
    found = stored(_seeded(keyed, "doc_id", "text", _hash_filter(seeds.select("hash").distinct()), short), "document-seeds")
    hits = found.select(F.col("row").alias("doc_row"), F.explode(F.arrays_zip("hashes", "places")).alias("seed"))
    hits = hits.select("doc_row", F.col("seed.hashes").alias("hash"), F.col("seed.places").alias("place"))
    shifts = hits.join(seeds, "hash").select("doc_row", "item_row", (F.col("place") - F.col("item_place")).alias("shift")).distinct()

    sides = (
        shifts.join(items.select(F.col("row").alias("item_row"), F.col("id").alias("item_id"), F.col("words").alias("item")), "item_row")
        .join(found.select(F.col("row").alias("doc_row"), F.col("id").alias("doc_id"), F.col("words").alias("doc")), "doc_row")
    )
    part = F.slice("doc", F.greatest("shift", F.lit(0)) + 1, F.size("item"))
    late = F.greatest(-F.col("shift"), F.lit(0))
    compared = sides.select("doc_row", "doc_id", "item_row", "item_id", "shift", late.alias("late"), "item", part.alias("part")).mapInArrow(
        _compared,
        "doc_row long, doc_id long, item_row long, item_id long, shift int, item_words int, equal int, longest int, copied array<int>",
    )
    # Two overlapping rows of ranges, so that shifts at most an item's length apart share one.
    span = 2 * F.col("item_words")
    ranges = F.array(2 * F.floor(F.col("shift") / span), 2 * F.floor((F.col("shift") + F.col("item_words")) / span) + 1)
    pair = ["doc_row", "doc_id", "item_row", "item_id", "item_words"]
    near = compared.withColumn("range", F.explode(ranges)).groupBy(*pair, "range").agg(
        F.max("equal").alias("equal"), F.max("longest").alias("longest"), F.size(F.array_distinct(F.flatten(F.collect_list("copied")))).alias("joined")
    )
    best = near.groupBy(*pair).agg(F.max(F.greatest("equal", "joined")).alias("matched_words"), F.max("longest").alias("longest"))
    enough = (F.col("matched_words") >= least_share * F.col("item_words")) | (F.col("longest") >= least_run)
    found_whole = F.col("matched_words") == F.col("item_words")
    return best.filter(F.when(F.col("item_words") < SEED, found_whole).otherwise(enough)).select("doc_id", "item_id", "matched_words", "item_words")
