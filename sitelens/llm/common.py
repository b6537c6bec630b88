"""Helpers shared by the training-data operators: staging tables and byte views of Arrow text."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.session import run_folder

#: Text handed to one vectorised step, in bytes: small enough for its 8-byte-per-character arrays to stay in cache.
SLICE_BYTES = 1 << 18


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet in the cluster's shared folder and read back, which ends its lineage."""
    path = run_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def release_memory() -> None:
    """Gives freed memory back to the machine. A Python worker waits for its next task for a while, and would hold on to it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only where the C library is glibc
    if trim:
        trim(0)


def releasing(work: Callable) -> Callable:
    """``work`` on a task's batches, with the memory released once they are done."""

    @functools.wraps(work)
    def until_done(batches: Iterator) -> Iterator:
        try:
            yield from work(batches)
        finally:
            release_memory()

    return until_done


def first_by_hash(rows: DataFrame, most: int, *order: str) -> DataFrame:
    """``most`` rows of ``rows`` (doc_id, …) with the smallest hashes of doc_id, then by ``order``.

    All but about twice as many are put aside before rows are compared, so what partitions send doesn't grow with their number.
    """
    place, top = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)), 1 << 40
    share = min(1.0, 2 * most / max(1, rows.select("doc_id").count()))
    return rows.where(place < int(share * top)).orderBy(place, *order).limit(most)


def learns_from(doc_id) -> F.Column:
    """False for the third of all documents whose labels no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1


def utf8_views(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, row offsets into them) for runs of whole texts; null reads as empty.

    A run holds about ``slice_bytes``; a longer text makes a run of its own.
    """
    texts = texts.fill_null("") if texts.null_count else texts
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(ends, ends[first] + slice_bytes, "right")) - 1)
        yield first, end, data[ends[first] : ends[end]], ends[first : end + 1] - ends[first]
        first = end


def scramble(x: np.ndarray) -> np.ndarray:
    """64-bit finaliser: spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random 64-bit value per byte value.
BYTE_CODES = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
