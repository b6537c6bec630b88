"""Access to a folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; Catalyst prunes columns and pushes filters to the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def write_outputs(outputs: dict[str, DataFrame], folder: str) -> None:
    """Write each of a job's further results, such as rejects and reports, as Parquet under ``folder``."""
    for name, df in outputs.items():
        df.write.parquet(f"{folder}/{name}")
