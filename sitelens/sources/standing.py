"""Standing tables kept as snapshots: ``<root>/snapshots/<id>/<table>``, listed in ``<root>/published``.

A snapshot may hold several tables. It is listed only once all of them are written, so a write that stops
at any point leaves the state before it readable, and the next write starts afresh. Older snapshots stay.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_snapshot(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """Version and folder of the newest snapshot under ``root``, or None when there is none yet."""
    try:
        published = spark.read.schema("version long, folder string").parquet(f"{root}/published")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    newest = published.agg(F.max(F.struct("version", "folder"))).first()[0]
    return None if newest is None else (newest["version"], f"{root}/{newest['folder']}")


def read_snapshot(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """``table`` as the newest snapshot under ``root`` has it."""
    latest = latest_snapshot(spark, root)
    if latest is None:
        raise FileNotFoundError(f"no snapshot has been published under {root}")
    return spark.read.format(fmt).load(f"{latest[1]}/{table}")


def write_snapshot(spark: SparkSession, tables: dict[str, DataFrame], root: str, fmt: str = "parquet") -> int:
    """Write ``tables`` (by name) as the next snapshot, publish it and return its version."""
    latest = latest_snapshot(spark, root)
    version = 0 if latest is None else latest[0] + 1
    folder = f"snapshots/{uuid.uuid4().hex}"
    for name, df in tables.items():
        df.write.format(fmt).save(f"{root}/{folder}/{name}")
    entry = spark.range(0, 1, 1, 1).select(F.lit(version).cast("long").alias("version"), F.lit(folder).alias("folder"))
    entry.write.mode("append").parquet(f"{root}/published")
    return version
