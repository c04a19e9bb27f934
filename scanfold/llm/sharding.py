"""A uniform shuffle of a table into shards of equal row counts.

Every row ends up at a uniformly random place of a random shard, and shard
sizes differ by one row at most. Three steps give that without sorting the
whole table: rows are permuted within their partition; how many rows each
partition sends to each shard is drawn from the distribution that a uniform
shuffle has (multivariate hypergeometric, with the partitions' and the shards'
sizes as fixed margins); after the exchange, rows are permuted within their
shard.
"""

from __future__ import annotations

import json
import math
import random
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanfold.llm.stored import stored

#: monotonically_increasing_id() counts a partition's rows in the lower 33 bits.
ROW_BITS = 33


def shuffle_into_shards(rows: DataFrame, shards: int = 24, seed: int = 7, rows_per_task: int = 20_000) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (its place there, 0, 1, 2, ...).

    Nulls, repeated rows and any texts are dealt like all other rows; columns
    called shard or slot are replaced. With fewer rows than shards, the rest
    stay empty; an empty table gives an empty result. The driver holds one
    count per partition and shard, which does not depend on the rows' number
    or size. A shard's rows are numbered by several tasks, of about
    ``rows_per_task`` rows each.
    """
    rows = rows.drop("shard", "slot")
    permuted = rows.withColumn("_turn", F.rand(seed)).sortWithinPartitions("_turn")
    permuted = stored(
        permuted.withColumn("_place", F.monotonically_increasing_id()).withColumn("_turn", F.rand(seed + 1)), "permuted"
    )
    block, place = F.shiftright("_place", ROW_BITS), F.col("_place").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    permuted = permuted.withColumn("_block", block).withColumn("_place", place)
    sizes = {r["_block"]: r["count"] for r in permuted.groupBy("_block").count().collect()}
    matrix = communication_matrix([sizes[b] for b in sorted(sizes)], shards, random.Random(seed))
    plan = [{"_block": b, "ends": list(accumulate(counts))} for b, counts in zip(sorted(sizes), matrix)]
    ends = rows.sparkSession.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(plan)), "array<struct<_block: bigint, ends: array<bigint>>>"))
    )
    parts = max(1, math.ceil(sum(sizes.values()) / shards / rows_per_task))
    sent = (
        permuted.join(F.broadcast(ends), "_block")
        .withColumn("shard", F.size(F.filter("ends", lambda end: end <= F.col("_place"))))
        .withColumn("_part", F.floor(F.col("_turn") * parts))
        .drop("_block", "_place", "ends")
    )
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sent.groupBy("shard", "_part").count().select(
        "shard", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("shard", "_part").orderBy("_turn")
    numbered = sent.withColumn("_number", F.row_number().over(within)).join(F.broadcast(offsets), ["shard", "_part"])
    return numbered.select(*rows.columns, "shard", (F.col("_offset") + F.col("_number") - 1).alias("slot"))


def communication_matrix(sizes: list[int], shards: int, rng: random.Random) -> list[list[int]]:
    """How many rows each partition sends to each shard, as a uniform shuffle would have it.

    Row sums are the partitions' ``sizes``; column sums differ by one at most.
    """
    total = sum(sizes)
    room = [total // shards + (i < total % shards) for i in range(shards)]
    matrix = []
    for size in sizes:
        counts, left = [], sum(room)
        for i, free in enumerate(room):
            n = hypergeometric(free, left - free, size, rng)
            counts.append(n)
            room[i] -= n
            left -= free
            size -= n
        matrix.append(counts)
    return matrix


def hypergeometric(good: int, bad: int, draws: int, rng: random.Random) -> int:
    """The number of good items among ``draws`` taken without return, for populations of any size.

    Walks outwards from the likeliest number, so it takes about as many steps
    as the distribution is wide.
    """
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    up = min(high, (draws + 1) * (good + 1) // (good + bad + 2))

    def ways(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    p_up = p_down = math.exp(ways(good, up) + ways(bad, draws - up) - ways(good + bad, draws))
    down, u = up, rng.random() - p_up
    while u > 0 and (up < high or down > low):
        if up < high:
            p_up *= (good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1))
            up += 1
            u -= p_up
            if u <= 0:
                return up
        if down > low:
            p_down *= down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1))
            down -= 1
            u -= p_down
            if u <= 0:
                return down
    return min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))
