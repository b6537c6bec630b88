"""Cleaning operators for training tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.operators.profile import is_missing
from sitelens.session import cut_lineage


def drop_rare_categories(df: DataFrame, cols: Sequence[str], tol: int = 5) -> DataFrame:
    """For each column in turn, drop rows whose value occurs fewer than ``tol`` times among the rows
    still present. Nulls are kept. One pass.

    The passes run on the counted combinations of values, one row for each, so ``df`` is read once to
    count them and once to keep the rows whose combination is left.
    """
    found = cut_lineage(df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows of these")))
    for c in cols:
        rare = found.where(F.col(c).isNotNull()).groupBy(c).agg(F.sum("rows of these").alias("n")).where(F.col("n") < tol)
        found = found.join(rare.select(c), c, "left_anti")
    left = found.select(*[F.col(c).alias(f"left {c}") for c in cols])
    return df.join(left, reduce(and_, [df[c].eqNullSafe(left[f"left {c}"]) for c in cols]), "left_semi")


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null (or NaN, for floating columns) in any of ``cols``."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | is_missing(df, c)
    return df.where(~cond)


def holdout_flag(key: Column, test_ratio: float = 0.2, seed: int = 0) -> Column:
    """True for the test side of a seeded, unstratified split that depends only on (seed, key).

    Independent of partitioning and run order; all rows sharing a key fall on one side.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1_000_000))
    return bucket < F.lit(int(round(test_ratio * 1_000_000)))


def sanitize_header(name: str) -> str:
    """SQL-safe column name: space to _, delete ( ) . /, - to _, then one left-to-right pass of __ to _."""
    out = name.replace(" ", "_")
    for ch in "()./":
        out = out.replace(ch, "")
    out = out.replace("-", "_")
    return out.replace("__", "_")


def sanitize_headers(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`sanitize_header`; colliding names are an error."""
    names = [sanitize_header(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"sanitized column names collide: {names}")
    return df.toDF(*names)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop named columns; an unknown name is an error (Spark alone would ignore it)."""
    unknown = [c for c in cols if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    return df.drop(*cols)


def select_rename(df: DataFrame, mapping: dict[str, str], constants: dict | None = None) -> DataFrame:
    """Keep, order and rename columns (``{source: target}``, in order), then add constant columns."""
    cols = [F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()]
    cols += [F.lit(v).alias(k) for k, v in (constants or {}).items()]
    return df.select(*cols)


def drop_missing(df: DataFrame, how: str = "any", subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows missing any (or all) of ``subset`` (default every column); NaN counts as missing."""
    cols = list(subset or df.columns)
    flags = [is_missing(df, c) for c in cols]
    if how == "any":
        cond = F.lit(False)
        for f in flags:
            cond = cond | f
    elif how == "all":
        cond = F.lit(True)
        for f in flags:
            cond = cond & f
    else:
        raise ValueError("how must be 'any' or 'all'")
    return df.where(~cond)
