"""Connected components of a link table by repeated joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.common import staged


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first())


def connected(links: DataFrame) -> DataFrame:
    """(doc_id, component_id) for every end of a link (a, b); component_id is the smallest id reachable.

    Large-star and small-star steps alternate: each node's neighbours are hung on its smallest neighbour,
    first the larger ones, then the smaller ones. The trees flatten in a number of rounds that grows with
    the logarithm of the component size, and the links never outnumber those given. Minima are combined
    before each shuffle, so a node with very many links is no bottleneck.
    """
    current = staged(links.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).where("low < high").distinct(), "links")
    seen = None
    while True:
        both = current.unionByName(current.select(F.col("high").alias("low"), F.col("low").alias("high"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("m", "node").alias("m"))
        large = both.where("other > node").join(least, "node").select(F.col("m").alias("low"), F.col("other").alias("high")).distinct()
        # Each node's smaller neighbours, and the node itself, now hang on the smallest of them.
        lowest = large.groupBy("high").agg(F.min("low").alias("m"))
        small = large.join(lowest, "high").select(F.col("m").alias("low"), F.explode(F.array("low", "high")).alias("high"))
        current = staged(small.where("low < high").distinct(), "links")
        before, seen = seen, _fingerprint(current)
        if seen == before:
            break
    ends = current.groupBy(F.col("high").alias("doc_id")).agg(F.min("low").alias("component_id"))
    roots = current.select(F.col("low").alias("doc_id"), F.col("low").alias("component_id")).distinct()
    return ends.unionByName(roots)


def smallest_reachable(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions the smallest one that the links (i, j) lead to: components within a task."""
    group = np.arange(n)
    while True:
        before = group.copy()
        least = np.minimum(group[i], group[j])
        np.minimum.at(group, i, least)
        np.minimum.at(group, j, least)
        group = group[group]
        if np.array_equal(before, group):
            return group
