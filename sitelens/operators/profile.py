"""Table profiles: missing-value counts, value counts and shape reports, each one aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def is_missing(df: DataFrame, name: str):
    """Null, or NaN for floating columns."""
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(df: DataFrame) -> DataFrame:
    """(column_name, position, missing, rows): one row per column in table order, from a single pass."""
    names = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(is_missing(df, n)).alias(f"m{i}") for i, n in enumerate(names)],
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(n).alias("column_name"),
                    F.lit(i + 1).alias("position"),
                    F.col(f"m{i}").alias("missing"),
                )
                for i, n in enumerate(names)
            ]
        )
    ).alias("s")
    return wide.select(stacked, F.col("__rows").alias("rows")).select(
        "s.column_name", "s.position", F.col("s.missing").cast("bigint").alias("missing"),
        F.col("rows").cast("bigint"),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, n) for every non-null value of each column, as stored; one shuffle."""
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    ).alias("c")
    return (
        df.select(cells)
        .select("c.column_name", "c.value")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def shape_report(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """(stage, n_rows, n_columns) per named stage, one count aggregate each."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("stage"), F.col("n_rows").cast("bigint"), F.lit(len(df.columns)).alias("n_columns")
        )
        for name, df in stages
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
