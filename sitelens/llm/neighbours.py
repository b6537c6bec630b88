"""Nearest neighbours by largest inner product over shifted Hilbert curves.

Vectors are projected to a few dimensions, and a Hilbert curve through that space orders them so that
neighbours on the curve are near in space. Near vectors that one curve parts are mostly together on
another, so several curves with other projections and shifts are used. Spark range-partitions the table
along each curve; a query meets the partitions in a window around its own, and the exact inner products
there are merged over all curves.

How wide the window must be depends on the data: a bounded sample gives the narrowest one that finds
``recall`` of the true neighbours. Vectors without structure, which no order can bring together, need the
whole curve; then one curve is walked in full and the result is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.llm.common import staged
from sitelens.llm.vectors import matrix, usable

CURVES, DIMENSIONS, BITS = 4, 6, 8
#: Rows of a partition along a curve, and queries that meet it in one task.
BLOCK, QUERIES = 8192, 4096


def hilbert_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Position of each vector (by direction) along one of the curves, as a whole number."""
    rng = np.random.default_rng(curve)
    length = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    flat = vectors / length @ rng.standard_normal((vectors.shape[1], DIMENSIONS)) + rng.uniform(0, 0.5, DIMENSIONS)
    top = 1 << (BITS - 1)
    x = np.clip((flat + 4) / 8.5 * 2 * top, 0, 2 * top - 1).astype(np.int64).T
    # From coordinates to the curve's transposed index: undo the rotations level by level, then Gray-decode.
    level = top
    while level > 1:
        low = level - 1
        for i in range(DIMENSIONS):
            high = (x[i] & level) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, DIMENSIONS):
        x[i] ^= x[i - 1]
    flip, level = np.zeros_like(x[0]), top
    while level > 1:
        flip ^= np.where(x[-1] & level, level - 1, 0)
        level >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(BITS - 1, -1, -1):
        for i in range(DIMENSIONS):
            key = key << 1 | (x[i] >> bit & 1)
    return key


def window_share(sample: np.ndarray, k: int, recall: float) -> float:
    """Part of a curve to look at, so that all curves find ``recall`` of the k nearest in the sample; 1: all of it."""
    queries = np.arange(0, len(sample), max(1, len(sample) // 200))
    products = sample[queries] @ sample.T
    products[np.arange(len(queries)), queries] = -np.inf
    k = min(k, len(sample) - 1)
    if k < 1:
        return 1.0
    nearest = np.argpartition(-products, k - 1, axis=1)[:, :k]
    places = [np.argsort(np.argsort(hilbert_keys(sample, c), kind="stable")) for c in range(CURVES)]
    apart = np.min([np.abs(p[nearest] - p[queries][:, None]) for p in places], axis=0) / len(sample)
    share = 2 * float(np.quantile(apart, recall))
    return share if share * CURVES < 1 else 1.0


def joined_partitions(placed: DataFrame, blocks: int) -> DataFrame:
    """``placed`` with its partitions, numbered by ``block``, joined to at most ``blocks`` runs of neighbouring ones.

    Spark may cut a curve into more partitions than asked for. A query gets k rows from every block it meets, so blocks
    have to follow the number of vectors, not that of partitions.
    """
    partitions = (placed.agg(F.max("block")).first()[0] or 0) + 1
    return placed.withColumn("block", F.floor(F.col("block") * blocks / partitions).cast("int")) if partitions > blocks else placed


def nearest_vectors(vectors: DataFrame, is_query, k: int = 20, recall: float = 0.95, sample: int = 5000) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` nearest other rows for each row of ``vectors`` that ``is_query`` marks.

    ``vectors`` has vec_id (unique) and embedding. Ranked by inner product in double precision, ties by
    vec_id. Vectors that are null, all zero or hold null or non-finite components take no part.
    """
    rows = staged(usable(vectors.select("vec_id", "embedding"), "embedding").withColumn("asks", is_query), "search-vectors")
    count = rows.count()
    drawn = rows.orderBy(F.xxhash64("vec_id")).limit(sample).select("embedding").toPandas()
    share = window_share(matrix(drawn.embedding), k, recall) if count else 1.0
    curves = CURVES if share < 1 else 1
    blocks = max(1, math.ceil(count / BLOCK))

    def keys(column: pd.Series) -> pd.Series:
        found = matrix(column)
        return pd.Series(list(np.stack([hilbert_keys(found, c) for c in range(curves)], axis=1)) if len(found) else [])

    along = rows.select("vec_id", "embedding", "asks", F.posexplode(F.pandas_udf(keys, "array<long>")("embedding")).alias("curve", "key"))
    parts = [along.where(F.col("curve") == c).repartitionByRange(blocks, "key", "vec_id").withColumn("block", F.spark_partition_id()) for c in range(curves)]
    placed = parts[0]
    for part in parts[1:]:
        placed = placed.unionByName(part)
    placed = joined_partitions(staged(placed, "search-curves"), blocks)
    ends = placed.groupBy("curve").agg(F.min("block").alias("first"), F.max("block").alias("last"), F.sum(F.col("asks").cast("int")).alias("asked"))
    ends = {r.curve: r for r in ends.collect()}
    slices = max(1, math.ceil(max((r.asked for r in ends.values()), default=0) / QUERIES))
    first, last = F.col("block"), F.col("block")
    for c, r in ends.items():
        reach = r.last - r.first if share == 1 else math.ceil(share / 2 * (r.last - r.first + 1))
        on_curve = F.col("curve") == c
        first = F.when(on_curve, F.greatest(F.lit(r.first), F.col("block") - reach)).otherwise(first)
        last = F.when(on_curve, F.least(F.lit(r.last), F.col("block") + reach)).otherwise(last)
    asked = placed.where("asks").select(
        "curve", F.explode(F.sequence(first, last)).alias("block"), F.pmod(F.xxhash64("vec_id"), F.lit(slices)).alias("slice"), "vec_id", "embedding"
    )
    offered = placed.select("curve", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice"), "vec_id", "embedding")

    def rank(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates):
            ids, table = candidates.vec_id.to_numpy(), matrix(candidates.embedding)
            for a in range(0, len(queries), 256):
                asking, own = queries.vec_id.to_numpy()[a : a + 256], matrix(queries.embedding[a : a + 256])
                products = own @ table.T
                products[asking[:, None] == ids] = -np.inf
                last = np.partition(products, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(asking), -np.inf)
                q, c = np.nonzero((products >= last[:, None] - 1e-9 * np.abs(last[:, None])) & (products > -np.inf) if len(ids) > k else products > -np.inf)
                # The same order of additions for every pair, so equal vectors tie exactly.
                score = np.einsum("ij,ij->i", own[q], table[c])
                order = np.lexsort((ids[c], -score, q))
                q, c, score = q[order], c[order], score[order]
                top = np.arange(len(q)) - np.searchsorted(q, q) < k
                found.append(pd.DataFrame({"query_id": asking[q[top]], "vec_id": ids[c[top]], "score": score[top]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    at = ["curve", "block", "slice"]
    found = asked.groupBy(*at).cogroup(offered.groupBy(*at)).applyInPandas(rank, "query_id long, vec_id long, score double")
    found = found.distinct() if curves > 1 else found
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings to every twentieth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_vectors(vectors, F.col("vec_id") % 20 == 0)
