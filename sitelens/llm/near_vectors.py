"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Every vector is projected on random lines. Two vectors collide on a line if the second lies in a window
centred on the first. Near pairs collide on almost all lines: the window's width and the least count are
set so that a pair at the threshold is missed with a chance of a millionth. Spark sorts the table by label
and a first line and cuts it into blocks; blocks that come within reach of each other on that line are
compared, collisions are counted for all their pairs at once, and pairs with enough of them are verified
on the vectors.

Equal vectors are collapsed first. A pair of blocks returns how many links each vector has in it and one
row that ties the vector to its group there, never the links themselves.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.common import staged
from sitelens.llm.components import connected
from sitelens.llm.vectors import matrix, usable

LINES, BLOCK = 24, 2048
MISSED = 1e-6


def least_count(chance: float) -> int:
    """Most collisions to ask for, so that a pair colliding on each line with ``chance`` is hardly ever missed."""
    below = 0.0
    for count in range(LINES + 1):
        below += math.comb(LINES, count) * chance**count * (1 - chance) ** (LINES - count)
        if below > MISSED:
            return count
    return LINES


def _linked(a: np.ndarray, b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in a, in b) of pairs of unit vectors that collide often enough and reach ``cosine``."""
    lines = np.random.default_rng(1).standard_normal((LINES, a.shape[1]))
    spread = math.sqrt(2 - 2 * cosine)
    window = 2.5 * spread
    most_misses = LINES - least_count(math.erf(2.5 / math.sqrt(2)))
    on_a, on_b = (np.ascontiguousarray((x @ lines.T).T, np.float32) for x in (a, b))
    misses = np.zeros((len(a), len(b)), np.uint8)
    first = LINES // 2
    for x, y in zip(on_a[:first], on_b[:first], strict=True):
        misses += np.abs(x[:, None] - y) > window
    i, j = np.nonzero(misses <= most_misses)
    for start in range(0, len(i), 1 << 18):
        part = slice(start, start + (1 << 18))
        p, q = i[part], j[part]
        more = (np.abs(on_a[first:, p] - on_b[first:, q]) > window).sum(axis=0)
        good = misses[p, q] + more <= most_misses
        good[good] = np.einsum("ij,ij->i", a[p[good]], b[q[good]]) >= cosine
        i[part], j[part] = np.where(good, p, -1), q
    return i[i >= 0], j[i >= 0]


def _compare(cosine: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Rows of one pair of blocks; the two sides are the same for a block with itself."""
        left, right = rows[rows.side == 0], rows[rows.side == 1]
        alone = right.empty
        right = left if alone else right
        a, b = matrix(left.unit), matrix(right.unit)
        i, j = _linked(a, b, cosine)
        if alone:
            i, j = i[i != j], j[i != j]
        ids = np.concatenate([left.vec_id, right.vec_id[:0] if alone else right.vec_id])
        weight = [x.copies.to_numpy(np.int64) for x in (left, right)]
        links = np.zeros(len(ids), np.int64)
        np.add.at(links, i, weight[1][j])
        if not alone:
            j = j + len(left)
            np.add.at(links, j, weight[0][i])
        group = ids.copy()
        while True:
            before = group.copy()
            least = np.minimum(group[i], group[j])
            np.minimum.at(group, i, least)
            np.minimum.at(group, j, least)
            if np.array_equal(before, group):
                break
        found = links > 0
        return pd.DataFrame({"vec_id": ids[found], "links": links[found], "group_id": group[found]})

    return compare


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding, label).

    Rows with the same label, not null, are linked if their cosine is at least ``cosine``. component_id is
    the smallest vec_id that links lead to. Vectors that are null, all zero or hold null or non-finite
    components have no links.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    distinct = usable(vectors.where("label is not null"), "embedding").groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))

    def unit(column: pd.Series) -> pd.Series:
        found = matrix(column)
        largest = np.abs(found).max(axis=1, keepdims=True) if len(found) else 1
        found = found / largest
        return pd.Series(list(found / np.linalg.norm(found, axis=1, keepdims=True)))

    def first_line(column: pd.Series) -> pd.Series:
        found = matrix(column)
        return pd.Series(found @ np.random.default_rng(0).standard_normal(found.shape[1]) if len(found) else [], dtype=float)

    distinct = staged(distinct.withColumn("unit", F.pandas_udf(unit, "array<double>")("embedding")), "near-vectors")
    lined = distinct.select("label", F.col("first_id").alias("vec_id"), "copies", "unit", F.pandas_udf(first_line, "double")("unit").alias("place"))
    blocks = max(1, math.ceil(distinct.count() / BLOCK))
    placed = staged(lined.repartitionByRange(blocks, "label", "place", "vec_id").withColumn("block", F.spark_partition_id()), "near-vector-blocks")
    spans = placed.groupBy("label", "block").agg(F.min("place").alias("low"), F.max("place").alias("high"))
    reach = 5 * math.sqrt(2 - 2 * cosine)  # a pair at the threshold is further apart with a chance of 0.0000006
    pairs = spans.alias("x").join(spans.alias("y"), F.expr(f"x.label = y.label and x.block <= y.block and y.low <= x.high + {reach}"))
    pairs = pairs.select("x.label", F.col("x.block").alias("one"), F.col("y.block").alias("other"))
    sides = pairs.select("label", "one", "other", F.col("one").alias("block"), F.lit(0).alias("side")).unionByName(
        pairs.where("one < other").select("label", "one", "other", F.col("other").alias("block"), F.lit(1).alias("side"))
    )
    found = staged(
        placed.join(sides, ["label", "block"]).select("label", "one", "other", "side", "vec_id", "copies", "unit")
        .groupBy("label", "one", "other").applyInPandas(_compare(cosine), "vec_id long, links long, group_id long"), "near-vector-links",
    )
    groups = connected(found.select(F.col("vec_id").alias("a"), F.col("group_id").alias("b"))).withColumnRenamed("doc_id", "first_id")
    links = found.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("links").alias("links"))
    classes = distinct.join(links, "first_id", "left").join(groups, "first_id", "left").select(
        F.col("label").alias("of_label"), F.col("embedding").alias("of_embedding"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component_id", "first_id").alias("component_id"),
    )
    component = F.coalesce("component_id", "vec_id")
    return vectors.join(classes, (vectors.label == classes.of_label) & (vectors.embedding == classes.of_embedding), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group and number of links of every embedding, within its label."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), 0.98)
