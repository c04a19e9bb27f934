"""Mixing the sources of a corpus to target shares of its words.

Each document gets a rate, the number of times that the mix should hold it.
Among all rates that meet a source's target, entropy balancing takes those that
differ least from one copy of each document (least relative entropy). They have
the form exp(tilt * words), with one tilt per source, and stop at ``most``
copies. The tilts solve a convex problem, here by Newton steps in which Spark
sums up rates over all documents. Rates are then rounded to copies by a random
number that belongs to the document, and the tilts are refined until the
rounded copies meet the targets too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanfold.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code point order, repeated as often as needed.
WEIGHTS = (5, 2, 1)
GRID = 16


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = 3, seed: int = 11) -> DataFrame:
    """``documents`` with size, source_size, target (words) and copies (0 to ``most``).

    Sizes are word counts of ``text``. The mix has as many words as all
    documents; a source's part of them follows its weight, but is at most
    ``most`` times its size, and what is above goes to the other sources by
    weight. Null is a source of its own, the last one. A document without words
    keeps one copy. Repeated rows (equal id and text) get equal copies. An
    empty table gives an empty result. Columns with the names of results are
    replaced.
    """
    sized = documents.drop("size", "source_size", "target", "copies")
    sized = sized.withColumn("size", word_count(F.col("text"))).withColumn("_luck", luck(seed))
    slim = stored(sized.select("source", "size", "_luck"), "sizes")
    counts = stored(slim.groupBy("source", "size").count(), "size-counts")
    tilts = round_to_targets(slim, balance(counts, source_targets(counts, weights, most), most), most)
    return (
        sized.join(tilts.withColumnsRenamed({"source": "_source", "tilt": "_tilt"}), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", copies(F.col("size"), F.col("_tilt"), F.col("_luck"), most))
        .select(*[F.col(c) for c in documents.columns if c not in ("size", "source_size", "target", "copies")], "size", "source_size", "target", "copies")
    )


def luck(seed: int) -> Column:
    """A number in [0, 1) that depends on a document's id and text only."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11)
    return bits / F.lit(float(1 << 53))


def rate(size: Column, tilt: Column, most: int) -> Column:
    return F.least(F.lit(float(most)), F.exp(size * tilt))


def copies(size: Column, tilt: Column, luck: Column, most: int) -> Column:
    """The rate rounded up with a chance of its fraction, else down."""
    return F.floor(rate(size, tilt, most) + luck).cast("int")


def source_targets(counts: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """(source, source_size, least, target) for each source.

    Sources that reach ``most`` times their size first, in order of that size
    by weight, stop there; the others share the rest by weight. This is what
    repeated sharing of the excess ends in.
    """
    totals = counts.groupBy("source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size"),
        F.min(F.when(F.col("size") > 0, F.col("size"))).alias("least"),
    )
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    full = most * F.col("source_size")
    order = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = totals.withColumn("weight", weight).withColumn("all", F.sum("source_size").over(everyone))
    level = (F.col("all") - F.coalesce(F.sum(full).over(before), F.lit(0))) / F.sum("weight").over(onward)
    # The level of the first source that stays below its full size holds for all after it.
    ranked = ranked.withColumn("level", level).withColumn("below", F.when(F.col("level") * F.col("weight") < full, F.col("level")))
    shared = F.first("below", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return ranked.select("source", "source_size", "least", F.coalesce(shared * F.col("weight"), full.cast("double")).alias("target"))


def balance(counts: DataFrame, targets: DataFrame, most: int, near: float = 1e-4, rounds: int = 60) -> DataFrame:
    """``targets`` with the tilt at which a source's rates add up to its target, and the slope there.

    Newton steps on the logarithm of the sum; where a step leaves the range
    known to hold the answer, that range is halved instead.
    """
    least = F.coalesce("least", F.lit(1))
    ratio = F.log(F.greatest(F.col("target"), F.lit(1e-9)) / F.greatest("source_size", F.lit(1)))
    state = targets.withColumn("low", F.least(F.lit(0.0), ratio / least)).withColumn(
        "high", F.when(ratio > 0, F.log(F.lit(float(most))) / least).otherwise(0.0)
    )
    state = stored(state.withColumn("tilt", F.lit(0.0)), "tilts")
    for _ in range(rounds):
        tilted = counts.withColumnRenamed("source", "_source").join(
            state.select("source", "tilt"), F.col("_source").eqNullSafe(F.col("source"))
        )
        words, each = F.col("size") * F.col("count"), rate(F.col("size"), F.col("tilt"), most)
        sums = tilted.groupBy("source").agg(
            F.sum(words * each).alias("sum"), F.sum(F.when(each < most, words * F.col("size") * each).otherwise(0.0)).alias("slope")
        )
        state = state.drop("sum", "slope").join(
            sums.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))
        ).drop("_source")
        state = stored(state, "tilts")
        if state.filter(F.abs(F.col("sum") - F.col("target")) > near * F.col("target") + 1e-6).isEmpty():
            break
        above = F.col("sum") > F.col("target")
        step = F.log(F.col("target") / F.col("sum")) * F.col("sum") / F.nullif(F.col("slope"), F.lit(0.0))
        state = (
            state.withColumn("high", F.when(above, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("low", F.when(above, F.col("low")).otherwise(F.col("tilt")))
            .withColumn("next", F.col("tilt") + step)
            .withColumn("tilt", F.when(F.col("next").between(F.col("low"), F.col("high")), F.col("next")).otherwise((F.col("low") + F.col("high")) / 2))
            .drop("next")
        )
    return state


def round_to_targets(slim: DataFrame, state: DataFrame, most: int, rounds: int = 4) -> DataFrame:
    """(source, source_size, target, tilt): tilts at which rounded copies add up to the targets.

    A document's copies never fall as the tilt grows, so the range around the
    balanced tilt is searched on a grid, ever finer; each pass sums up the
    copies of all documents for every point of the grid.
    """
    width = F.coalesce(F.col("sum") / F.nullif(F.col("slope"), F.lit(0.0)), F.lit(0.0))
    state = state.select("source", "source_size", "target", (F.col("tilt") - width).alias("start"), (2 * width / GRID).alias("step"))
    for _ in range(rounds):
        state = stored(state, "tilts")
        joined = slim.withColumnRenamed("source", "_source").join(state, F.col("_source").eqNullSafe(F.col("source")))
        sums = joined.groupBy("source").agg(
            F.array(*[
                F.sum(F.col("size") * copies(F.col("size"), F.col("start") + i * F.col("step"), F.col("_luck"), most))
                for i in range(GRID + 1)
            ]).alias("sums")
        )
        state = state.join(sums.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        last_below = reduce(lambda a, b: a + b, [(F.col("sums")[i] <= F.col("target")).cast("int") for i in range(1, GRID)])
        miss = [F.abs(F.col("sums")[i] - F.col("target")) for i in range(GRID + 1)]
        best = F.array_position(F.array(*miss), F.least(*miss)) - 1
        state = state.select(
            "source", "source_size", "target",
            (F.col("start") + best * F.col("step")).alias("tilt"),
            (F.col("start") + last_below * F.col("step")).alias("start"),
            (F.col("step") / GRID).alias("step"),
        )
    return stored(state.select("source", "source_size", "target", "tilt"), "tilts")
