"""Exact removal of long passages that occur more than once in a corpus.

A suffix array sorts text positions into buckets by their first q bytes and then refines each bucket by
the bucket identifiers at later offsets. The same refinement runs here over a cluster:

* Every position gets identifiers for its next 1, 2, 4 … 32 bytes, each made from two identifiers of
  half the length, and from the 32-byte ones those for 64, 128 and ``min_bytes``.
* The place of the smallest 32-byte identifier inside a string of ``min_bytes`` anchors it, so equal
  strings have their anchor at the same offset wherever they stand. Neighbouring strings with one anchor
  and nearly the same offset form a run, and one row per run is shuffled instead of one per position.
* The text that all strings of a run could share names the run's bucket. It is refined from the 32-byte
  identifiers at later offsets, so a common phrase alone brings no runs together.
* Buckets with a single run are finished: nothing in them repeats. Runs whose text is equal repeat in
  full. Only where a bucket holds different runs are the full-length identifiers of their positions
  compared, once for each distinct run.

Identifiers have 64 bits. Counts are combined before each shuffle, so a passage that a third of all
documents hold costs no more per task than a rare one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from sitelens.llm.common import BYTE_CODES, documents, releasing, staged, utf8_views

GRAM = 32
#: Runs per anchor. More of them mean longer shared texts, so fewer strings to list, but more rows.
PARTS = 2
RESULTS = ("kept", "n_bytes", "n_removed", "n_spans")
#: Bits of a bucket's name that are kept, which makes its rows smaller. Buckets that fall together cost a comparison, no more.
_BUCKET = np.uint64(0xFFFFFFFFFFFF0000)
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _joined(ids: np.ndarray, offset: int) -> np.ndarray:
    """Identifier of each position from its own and the one ``offset`` further on."""
    out = ids[: max(0, len(ids) - offset)] * _LEFT
    out += ids[offset:] * _RIGHT
    out ^= out >> np.uint64(31)
    return out


def gram_ids(data: np.ndarray) -> np.ndarray:
    """Identifiers of all strings of GRAM bytes."""
    ids = BYTE_CODES[data]
    for half in (1, 2, 4, 8, 16):
        ids = _joined(ids, half)
    return ids


def string_ids(grams: np.ndarray, length: int) -> np.ndarray:
    """Identifiers of all strings of ``length`` bytes, from those of GRAM bytes."""
    ids, known = grams, GRAM
    while known < length:
        step = min(known, length - known)
        ids, known = _joined(ids, step), known + step
    return ids


def _least(ids: np.ndarray, width: int) -> np.ndarray:
    """Offset of the first minimum among each ``width`` neighbours."""
    offset = np.zeros(len(ids), np.min_scalar_type(width))
    known = 1
    while known < width:
        step = min(known, width - known)
        n = max(0, len(ids) - step)
        later = ids[step:] < ids[:n]
        offset = np.where(later, offset[step:] + offset.dtype.type(step), offset[:n])
        ids, known = np.minimum(ids[:n], ids[step:]), known + step
    return offset


def _shared_ids(grams: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Identifiers of the strings of ``length`` bytes that start at the positions ``at``."""
    ids = grams[at]
    for offset in [*range(GRAM, length - GRAM, GRAM), length - GRAM]:
        ids = ids * _LEFT + grams[at + offset] * _RIGHT
        ids ^= ids >> np.uint64(31)
    return ids


def _runs(data: np.ndarray, bounds: np.ndarray, min_bytes: int):
    """Bucket, text sum, row, first position and length of each run in a slice of whole texts."""
    if len(data) < min_bytes:
        return None
    grams = gram_ids(data)
    whole = string_ids(grams, min_bytes)
    span = min_bytes - GRAM + 1
    part = -(-span // PARTS)
    offset = _least(grams, span)
    block = offset // offset.dtype.type(part)
    n = len(whole)
    sizes = np.diff(bounds)
    inside = np.ones(n, bool)  # strings that end in the text they start in
    for end in bounds[1:-1][sizes[:-1] > 0]:
        inside[max(0, end - min_bytes + 1) : end] = False
    fresh = np.ones(n, bool)
    fresh[1:] = (offset[1:] != offset[:-1] - offset.dtype.type(1)) | (block[1:] != block[:-1]) | ~inside[:-1]
    starts = np.flatnonzero(fresh & inside)
    if not len(starts):
        return None
    stops = np.flatnonzero(np.append(fresh[1:] | ~inside[1:], True) & inside) + 1
    row = np.searchsorted(bounds, starts, "right") - 1
    bucket = _shared_ids(grams, starts + offset[starts] - block[starts].astype(np.int64) * part, min_bytes - part + 1)
    return bucket & _BUCKET, np.add.reduceat(np.where(inside, whole, np.uint64(0)), starts), row, starts - bounds[row], stops - starts


def _find_runs(min_bytes: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, _, data, bounds in utf8_views(batch.column(1)):
                if (found := _runs(data, bounds, min_bytes)) is None:
                    continue
                bucket, content, row, start, length = found
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(bucket.view(np.int64)), pa.array(content.view(np.int64)),
                        ids.take(pa.array(row + first)), pa.array(start.astype(np.int32)), pa.array(length.astype(np.int32)),
                    ],
                    names=["bucket", "content", "text_id", "start", "length"],
                )

    return find


def _list_strings(min_bytes: int):
    """Identifiers of the strings that start in the runs listed beside each text."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, runs = batch.columns
            listed, to = runs.flatten(), np.concatenate([[0], np.cumsum(runs.value_lengths().to_numpy(zero_copy_only=False))])
            start, length = (listed.field(k).to_numpy(zero_copy_only=False) for k in ("start", "length"))
            settled = listed.field("settled").to_numpy(zero_copy_only=False)
            for first, end, data, bounds in utf8_views(texts):
                own = slice(to[first], to[end])
                row = np.repeat(np.arange(end - first), np.diff(to[first : end + 1]))
                n, at = length[own], bounds[row] + start[own]
                position = np.repeat(at - np.cumsum(n) + n, n) + np.arange(n.sum())
                row = np.repeat(row, n)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(string_ids(gram_ids(data), min_bytes)[position].view(np.int64)), ids.take(pa.array(row + first)),
                        pa.array((position - bounds[row]).astype(np.int32)), pa.array(np.repeat(settled[own], n)),
                    ],
                    names=["string", "text_id", "start", "settled"],
                )

    return strings


def _cut(min_bytes: int, whole_characters: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, runs = batch.columns[-2:]
            kept, sizes, removed, spans = [], [], [], []
            for text, found in zip(texts, runs, strict=True):
                data = (text.as_py() or "").encode()
                pieces, at, gone, n = [], 0, 0, 0
                if found.is_valid and len(found.values):
                    start = found.values.field("start").to_numpy(zero_copy_only=False).astype(np.int64)
                    order = np.argsort(start, kind="stable")
                    start = start[order]
                    end = np.maximum.accumulate(start + found.values.field("length").to_numpy(zero_copy_only=False)[order] + min_bytes - 1)
                    new = np.append(True, start[1:] > end[:-1])
                    for a, b in zip(start[new].tolist(), end[np.append(new[1:], True)].tolist(), strict=True):
                        if whole_characters:
                            while data[a] & 0xC0 == 0x80:
                                a -= 1
                            while b < len(data) and data[b] & 0xC0 == 0x80:
                                b += 1
                            a = max(a, at)
                        pieces.append(data[at:a])
                        at, gone, n = b, gone + b - a, n + 1
                pieces.append(data[at:])
                kept.append(b"".join(pieces))
                sizes.append(len(data)), removed.append(gone), spans.append(n)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                names=[*batch.schema.names[:-2], *RESULTS],
            )

    return cut


def repeated_strings(texts: DataFrame, min_bytes: int) -> DataFrame:
    """(text_id, start, length): runs of positions whose next ``min_bytes`` bytes also start elsewhere.

    ``texts`` has the columns text_id (unique, not null) and text.
    """
    kind = texts.schema["text_id"].dataType.simpleString()
    # Runs are found twice, to count their buckets and to keep those that share one: they would take more room than the texts.
    runs = texts.mapInArrow(releasing(_find_runs(min_bytes)), f"bucket long, content long, text_id {kind}, start int, length int")
    buckets = runs.groupBy("bucket").agg(F.count("*").alias("n"), (F.min("content") == F.max("content")).alias("alike"))
    # One number for start and length (below 2^16) takes less room in the shuffle than two.
    packed = runs.select("bucket", "content", "text_id", (F.shiftleft(F.col("start").cast("long"), 16) + F.col("length")).alias("place"))
    shared = staged(
        packed.join(buckets.where("n > 1"), "bucket").select(
            "content", "text_id", F.shiftright("place", 16).cast("int").alias("start"), (F.col("place") % 65536).cast("int").alias("length"), "alike"
        ), "repeat-buckets",
    )
    alike, mixed = shared.where("alike"), shared.where("not alike")
    contents = mixed.groupBy("content").agg(
        F.min(F.struct("text_id", "start", "length")).alias("run"), (F.count("*") > 1).alias("settled")
    )
    listed = contents.groupBy("run.text_id").agg(F.collect_list(F.struct("run.start", "run.length", "settled")).alias("runs"))
    strings = staged(
        texts.join(listed, "text_id").select("text_id", "text", "runs")
        .mapInArrow(releasing(_list_strings(min_bytes)), f"string long, text_id {kind}, start int, settled boolean"), "repeat-strings",
    )
    several = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1")
    single = strings.where("not settled").join(several, "string", "left_semi").select("text_id", "start", F.lit(1).alias("length"))
    whole = mixed.join(contents.where("settled"), "content", "left_semi")
    return alike.select("text_id", "start", "length").unionByName(whole.select("text_id", "start", "length")).unionByName(single)


def remove_repeats(docs: DataFrame, min_bytes: int = 200, whole_characters: bool = False) -> DataFrame:
    """Each text without the bytes of any string of ``min_bytes`` bytes that also starts somewhere else.

    Strings never reach from one text of ``docs`` (doc_id, text, …) into the next; two that overlap in one
    text count. All copies go, and strings are judged on the input. text gives way to kept (binary: a cut
    may fall inside a character, unless ``whole_characters`` removes those as well), n_bytes, n_removed and n_spans; other columns stay, but for any with these
    names. A null text reads as empty; texts shorter than ``min_bytes`` stay whole, and so do those whose
    doc_id is null. Repeated rows of a doc_id repeat each other. ``min_bytes`` is from 32 to 131,000.
    """
    texts = docs.select(F.col("doc_id").alias("text_id"), "text")
    found = repeated_strings(texts, min_bytes).groupBy(F.col("text_id").alias("doc_id")).agg(F.collect_list(F.struct("start", "length")).alias("found in text"))
    others = [c for c in docs.columns if c not in ("text", *RESULTS)]
    schema = StructType([*docs.select(*[f"`{c}`" for c in others]).schema, *(StructField(n, BinaryType() if n == "kept" else LongType()) for n in RESULTS)])
    joined = docs.join(found, "doc_id", "left").select(*[f"`{c}`" for c in others], "text", "found in text")
    return joined.mapInArrow(releasing(_cut(min_bytes, whole_characters)), schema)


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and digest of every document after passages of 200 bytes that occur elsewhere are removed."""
    return remove_repeats(documents(spark, tables_dir).select("doc_id", "text"), 200).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
