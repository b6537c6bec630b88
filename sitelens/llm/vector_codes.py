"""Compresses vectors to one byte per part by product quantisation, in whole numbers throughout.

Vectors are cut into equal parts, and each part position has a codebook of entries; a part is stored as the index
of its nearest entry. Codebooks come from a few rounds of averaging. Only they reach the driver and the tasks;
sums are taken where the vectors lie. As all sums are whole numbers, results don't depend on partitioning.

Nearest entries are found by equal-average search: the squared distance between two parts is at least the squared
gap between their component sums over their dimension. Entries are sorted by that sum and visited outward from the
part's own, until the gap alone rules out the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from sitelens.llm.common import staged

SCALE = 4096


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest row of ``entries`` for each row of ``parts`` (the lowest of equals), and its squared distance."""
    width, n = parts.shape[1], len(entries)
    order = np.argsort(entries.sum(axis=1), kind="stable")
    never = np.iinfo(np.int64).max
    sums = entries[order].sum(axis=1)
    own = parts.sum(axis=1)
    above = np.searchsorted(sums, own)
    below = above - 1
    best, index = np.full(len(parts), never), np.full(len(parts), n)
    open_ = np.arange(len(parts))
    while len(open_):
        left = np.where(below >= 0, own - sums[below], never)
        right = np.where(above < n, sums[np.minimum(above, n - 1)] - own, never)
        gap, up = np.minimum(left, right), right < left
        near = gap < never
        near[near] = (gap[near] ** 2 - 1) // width < best[open_[near]]  # that is, unless gap^2 > width * best
        open_, own, above, below, up = open_[near], own[near], above[near], below[near], up[near]
        entry = order[np.where(up, above, below)]
        distance = ((parts[open_] - entries[entry]) ** 2).sum(axis=1)
        better = (distance < best[open_]) | ((distance == best[open_]) & (entry < index[open_]))
        best[open_[better]], index[open_[better]] = distance[better], entry[better]
        above, below = above + up, below - ~up
    return index, best


def _matrices(batch: pa.RecordBatch, codebooks: np.ndarray, rows: int = 1 << 14) -> Iterator[tuple[int, np.ndarray]]:
    """The vectors of a batch as (first row, parts by row, part position and component), some rows at a time."""
    vectors = batch.column("whole numbers")
    positions, _, width = codebooks.shape
    for first in range(0, len(vectors), rows):
        yield first, vectors[first : first + rows].flatten().to_numpy().reshape(-1, positions, width)


def _entry_sums(codebooks: np.ndarray):
    """Per component of each entry: the number of parts assigned to the entry and their sum, within one task."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        positions, n, width = codebooks.shape
        counts, totals = np.zeros((positions, n), np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            for _, parts in _matrices(batch, codebooks):
                for k in range(positions):
                    index, _ = nearest_entries(parts[:, k], codebooks[k])
                    counts[k] += np.bincount(index, minlength=n)
                    np.add.at(totals[k], index, parts[:, k])
        used = np.flatnonzero(np.repeat(counts.ravel(), width))
        columns = used, np.repeat(counts.ravel(), width)[used], totals.ravel()[used]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["slot", "n", "total"])

    return add


def _encoded(codebooks: np.ndarray):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = [np.zeros((0, len(codebooks)), np.uint8)], [np.zeros(0, np.int64)]
            for _, parts in _matrices(batch, codebooks):
                found = [nearest_entries(parts[:, k], entries) for k, entries in enumerate(codebooks)]
                codes.append(np.stack([index for index, _ in found], axis=1).astype(np.uint8))
                errors.append(sum(error for _, error in found))
            code = pa.FixedSizeBinaryArray.from_buffers(pa.binary(len(codebooks)), batch.num_rows, [None, pa.py_buffer(np.concatenate(codes).tobytes())])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], code.cast(pa.binary()), pa.array(np.concatenate(errors))], names=[*batch.schema.names[:-1], "code", "error"]
            )

    return encode


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """The rows of ``vectors`` (vec_id, embedding, …) with their code and its error, and the codebooks.

    code (binary) has a byte for each of ``parts`` equal parts: the index of the nearest of up to 256 ``entries``.
    error is the squared distance to them, with components multiplied by 4096 and rounded down. The codebooks (part,
    entry, component) start from the vectors with the smallest vec_ids and are averaged ``rounds`` times. embedding
    gives way to code and error; other columns stay, but for any with these names.

    Rows are left out if their vector is null, holds a null or non-finite component, or is not as long as that of the
    smallest vec_id. With fewer rows than ``entries``, each row gives an entry; a table without usable rows gives no
    rows and no codebooks. Repeated rows count each time. A length that ``parts`` doesn't divide is an error, and so
    are components too large for exact sums in 64 bits (from 2^15 on, for parts of up to eight).
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    others = [c for c in vectors.columns if c not in ("embedding", "code", "error", "whole numbers")]
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("whole numbers")
    kept = staged(vectors.where(finite & (F.size("embedding") > 0)).select(*[f"`{c}`" for c in others], whole), "whole-vectors")
    first = kept.select("vec_id", "whole numbers").orderBy("vec_id", "whole numbers").limit(1).collect()
    length = len(first[0][1]) if first else parts
    if length % parts:
        raise ValueError(f"{parts} equal parts can't be cut from vectors of {length} components")
    width = length // parts
    kept = kept.where(F.size("whole numbers") == length)
    limit = int(2**31 / (2 * width))
    if not kept.where(F.exists("whole numbers", lambda x: F.abs(x) >= limit)).isEmpty():
        raise ValueError(f"components of {limit / SCALE} or more are too large for exact sums")
    start = kept.select("vec_id", "whole numbers").orderBy("vec_id", "whole numbers").limit(entries).collect()
    codebooks = np.array([r[1] for r in start], np.int64).reshape(len(start), parts, width).transpose(1, 0, 2).copy()
    numbers = kept.select("whole numbers")
    for _ in range(rounds if start else 0):
        sums = numbers.mapInArrow(_entry_sums(codebooks), "slot long, n long, total long").groupBy("slot").agg(F.sum("n"), F.sum("total"))
        slot, n, total = np.array(sums.collect(), np.int64).T
        codebooks.ravel()[slot] = total // n
    schema = StructType([*kept.schema.fields[:-1], StructField("code", BinaryType()), StructField("error", LongType())])
    return kept.mapInArrow(_encoded(codebooks), schema), codebooks


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every usable embedding, with the error of all that share its label and a digest of the codebooks."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "label", "embedding")
    codes, codebooks = compress_vectors(vectors)
    codes = staged(codes, "vector-codes")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, codes.label.eqNullSafe(F.col("of label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
