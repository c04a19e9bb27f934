"""Linked rows: components within a task and across the cluster, and whole groups per task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanfold.llm.stored import stored


def whole_groups(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Re-cut batches sorted by their first ``keys`` integer columns so that no group is split.

    A group must fit in memory; everything before the last, unfinished group
    is handed on at once.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*held, batch])
        columns = [table.column(i).to_numpy() for i in range(keys)]
        unfinished = np.logical_and.reduce([c == c[-1] for c in columns])
        cut = int(np.argmax(unfinished))
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def lowest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For items 0..n-1 and links a[i]-b[i]: the lowest item that each one is linked to, over any number of steps."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for ends in (label[a], label[b]):
            np.minimum.at(new, ends, low)
        while not np.array_equal(new, jumped := new[new]):
            new = jumped
        if np.array_equal(new, label):
            return label
        label = new


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: longs, equal ends ignored).

    The component is its lowest node. Every round points each node at the
    lowest neighbour known so far, first for the neighbours above it, then for
    those below it, until all links are stars around their lowest node. Links
    stay in Spark; minima are combined before the shuffle, so a node with very
    many links costs no single task more than its share.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, "links")
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        edges = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        below = edges.join(lowest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(below.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )


def _are_stars(edges: DataFrame) -> bool:
    """Whether each upper end has one link and no lower end is an upper end too."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    tangled = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return tangled.filter("up > 1 or (up = 1 and down = 1)").isEmpty()
