"""Running totals over a whole table or within hot groups, without sorting any group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.llm.common import staged


def running_total(df: DataFrame, group: str | None, order: list[str], value: str, name: str) -> DataFrame:
    """``df`` with the sum of ``value`` over all earlier rows of the same ``group`` in ``name``.

    Rows are range-partitioned by group and order, so a hot group spreads over many partitions. Each
    partition sums its own rows, and a table of one row per group and partition gives what went before.
    Rows equal in group and order get the same total. Null groups count as one.
    """
    keys = [group] if group else []
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = staged(df.repartitionByRange(parts, *keys, *order).withColumn("part", F.spark_partition_id()), "ranges")
    before = lambda window, sum_of: F.coalesce(F.sum(sum_of).over(window), F.lit(0))
    sums = placed.groupBy(*keys, "part").agg(F.sum(value).alias("in part"))
    starts = sums.select(
        *[F.col(k).alias("start group") for k in keys], F.col("part").alias("start part"),
        before(Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1), "in part").alias("start"),
    )
    same = placed.part == starts["start part"]
    if group:
        same &= placed[group].eqNullSafe(starts["start group"])
    peers = Window.partitionBy("part", *keys).orderBy(*order)
    inside = F.sum(value).over(peers) - F.sum(value).over(Window.partitionBy("part", *keys, *order))
    return placed.join(starts, same).withColumn(name, F.col("start") + inside).select(*df.columns, name)
