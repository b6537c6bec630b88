"""Row labels of outline-coded task lists (desktop-schedule exports)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = 1 << 16


def classify_outline_rows(tasks: DataFrame, code: str = "wbs", order: str = "row_id", group: str = "project",
                          bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Adds ``Type`` ('WBS' or 'Activity') from the string length L of neighbouring outline codes.

    First match wins: first row WBS; L equal to the previous row's: the previous row's label; last
    row Activity; L above the previous and at least the next: Activity; otherwise WBS. Case two is
    filled forward. A missing code has length 0.

    Rows are cut into buckets of ``bucket_size`` consecutive ``order`` values, so a project with a
    large share of all rows is still scanned by many tasks. Windows run within (project, bucket); a
    per-bucket summary (one row per bucket) supplies the neighbour across each bucket edge and the
    label carried into a bucket from the ones before it.
    """
    length = F.coalesce(F.length(F.col(code)), F.lit(0))
    df = tasks.withColumn("__len", length).withColumn("__b", F.floor(F.col(order) / F.lit(bucket_size)))
    local = Window.partitionBy(group, "__b").orderBy(order)
    df = df.withColumn("__prev", F.lag("__len").over(local)).withColumn("__next", F.lead("__len").over(local))

    edges = df.groupBy(group, "__b").agg(
        F.min(F.struct(F.col(order), F.col("__len"))).alias("__first"),
        F.max(F.struct(F.col(order), F.col("__len"))).alias("__last"),
    )
    across = Window.partitionBy(group).orderBy("__b")
    edges = edges.select(
        group, "__b",
        F.col("__first")[order].alias("__first_order"), F.col("__last")[order].alias("__last_order"),
        F.lag(F.col("__last")["__len"]).over(across).alias("__prev_edge"),
        F.lead(F.col("__first")["__len"]).over(across).alias("__next_edge"),
    )
    df = df.join(edges, [group, "__b"])
    is_first = F.col(order) == F.col("__first_order")
    is_last = F.col(order) == F.col("__last_order")
    prev_len = F.when(is_first, F.col("__prev_edge")).otherwise(F.col("__prev"))
    next_len = F.when(is_last, F.col("__next_edge")).otherwise(F.col("__next"))
    raw = (
        F.when(prev_len.isNull(), F.lit("WBS"))
        .when(F.col("__len") == prev_len, F.lit(None))
        .when(next_len.isNull(), F.lit("Activity"))
        .when((F.col("__len") > prev_len) & (F.col("__len") >= next_len), F.lit("Activity"))
        .otherwise(F.lit("WBS"))
    )
    df = df.withColumn("__raw", raw)
    fill = local.rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("__local", F.last("__raw", ignorenulls=True).over(fill))

    tail = df.where(F.col("__raw").isNotNull()).groupBy(group, "__b").agg(
        F.max(F.struct(F.col(order), F.col("__raw"))).alias("__t")
    )
    # Buckets with no label of their own carry the previous buckets' last label on to later ones.
    tails = tail.select(group, "__b", F.col("__t")["__raw"].alias("__own"))
    chain = edges.select(group, "__b").join(tails, [group, "__b"], "left").select(
        group, "__b",
        F.last("__own", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("__before"),
    )
    out = df.join(chain, [group, "__b"], "left")
    return out.select(*tasks.columns, F.coalesce(F.col("__local"), F.col("__before")).alias("Type"))
