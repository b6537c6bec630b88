"""Top-k per group that stays distributed when one group holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    spread_col: str | None = None,
    spread: int = 64,
) -> DataFrame:
    """Rows ranked 1..k (no gaps) within each group by ``order``; ties must be broken by ``order``.

    With ``spread_col``, ranking runs in two stages: first within (group, hash(spread_col) % spread),
    keeping k rows of each slice, then within the group over at most k * spread rows. A hot group is
    thus sorted by many tasks instead of one.
    """
    if spread_col is not None:
        slice_key = F.pmod(F.xxhash64(F.col(spread_col)), F.lit(spread))
        w1 = Window.partitionBy(*group_cols, slice_key).orderBy(*order)
        df = df.withColumn("__r1", F.row_number().over(w1)).where(F.col("__r1") <= k).drop("__r1")
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
