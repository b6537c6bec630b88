"""Global ranking without a single-partition window.

``row_number()`` over an unpartitioned window moves every row to one task. Here rows are range
partitioned and sorted by the ranking keys, each task numbers its own rows (an Arrow batch pass), and
a per-partition count table (one row per partition) supplies the offsets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sitelens.session import cut_lineage


def _number_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    pid = TaskContext.get().partitionId()
    seen = 0
    for b in batches:
        n = b.num_rows
        idx = pa.array(range(seen + 1, seen + n + 1), type=pa.int64())
        part = pa.array([pid] * n, type=pa.int64())
        seen += n
        yield pa.RecordBatch.from_arrays(
            list(b.columns) + [part, idx], names=list(b.schema.names) + ["__pid", "__idx"]
        )


def global_rank(df: DataFrame, order_cols: Sequence[str], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """``df`` with ``rank_col`` = 1-based position in ascending ``order_cols`` (which must be unique)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    schema = StructType(
        list(df.schema.fields) + [StructField("__pid", LongType(), False), StructField("__idx", LongType(), False)]
    )
    numbered = cut_lineage(ordered.mapInArrow(_number_rows, schema))
    counts = numbered.groupBy("__pid").agg(F.max("__idx").alias("__n"))
    offsets = counts.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    )
    return numbered.join(F.broadcast(offsets), "__pid").select(
        *[F.col(f"`{c}`") for c in df.columns],
        (F.coalesce(F.col("__off"), F.lit(0)) + F.col("__idx")).cast("bigint").alias(rank_col),
    )
