"""Finds every stretch of a text that repeats with a fixed period, such as a looping crawl or a stuck generator.

A run is a stretch of words in which words ``period`` apart are identical, at least twice the period long, that
no neighbouring word extends. Runs are found scale by scale. At scale D the words are cut into blocks of D / 2.
A run with a period from D to 2D - 1 holds a whole block that occurs again one period later, so each block is
compared with the D places that start D to 2D - 1 words after it:

* Words become small integers, and the sum of squared differences between block and text at all D places
  comes from one convolution. It is done in whole numbers, by a number-theoretic transform, so places
  without any mismatch give exactly zero.
* The distance of such a place is a candidate period. Blocks in a row that repeat at one distance are joined
  and extended word by word in both directions, which also settles words that share an integer.

A block can repeat only if every three words in it occur again within reach; the others, nearly all in
ordinary text, are left out of the convolution. Many texts are laid end to end, with a mark between them that
equals nothing, so that each step works on millions of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from sitelens.llm.common import scramble, utf8_views

#: A prime that has roots of unity for transforms up to 2^20 long; 3 generates them. Products stay below 2^53, exact in doubles.
PRIME, GENERATOR = 7_340_033, 3
#: Places and block of one convolution at most. More places are searched in turn, for the first words of a longer block.
WIDEST = 1 << 16
#: Numbers transformed at once, and words compared at once.
BATCH = 1 << 17
SLICE_BYTES = 1 << 21
_RUNS = ArrayType(StructType([StructField(name, LongType()) for name in ("start", "length", "period")]))


def _reduced(x: np.ndarray) -> np.ndarray:
    """``x`` less the nearest multiple of PRIME, in place."""
    x -= np.rint(x * (1 / PRIME)) * PRIME
    return x


_ROOTS: dict[tuple[int, bool], np.ndarray] = {}


def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order 2 * half, as a column."""
    if (half, inverse) not in _ROOTS:
        step = pow(GENERATOR, (PRIME - 1) // (2 * half) * (-1 if inverse else 1), PRIME)
        powers = np.ones(1)
        while len(powers) < half:
            powers = np.concatenate([powers, _reduced(powers * float(pow(step, len(powers), PRIME)))])
        _ROOTS[half, inverse] = powers[:, None]
    return _ROOTS[half, inverse]


def _transform(x: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each column, in place; the order of the results is bit-reversed."""
    half, n = len(x) // 2, x.shape[1]
    while half:
        pairs = x.reshape(-1, 2, half, n)
        difference = pairs[:, 0] - pairs[:, 1]
        pairs[:, 0] += pairs[:, 1]
        _reduced(pairs[:, 0])
        pairs[:, 1] = _reduced(difference * _roots(half, False))
        half //= 2
    return x


def _restore(x: np.ndarray) -> np.ndarray:
    """Undoes :func:`_transform`, but for a factor of the length."""
    half, n = 1, x.shape[1]
    while half < len(x):
        pairs = x.reshape(-1, 2, half, n)
        turned = _reduced(pairs[:, 1] * _roots(half, True))
        pairs[:, 1] = pairs[:, 0] - turned
        pairs[:, 0] += turned
        _reduced(pairs)
        half *= 2
    return x


def _occurrences(codes: np.ndarray, at: np.ndarray, block: int, near: int, places: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks (by index into ``at``) and distances from ``near`` on at which they occur again without a mismatch.

    ``codes`` must go on for at least near + places + block numbers after each block, and the sum of ``block``
    squared differences must stay below PRIME.
    """
    size = 1 << (places + block - 2).bit_length()
    found = []
    for first in range(0, len(at), max(1, BATCH // size)):
        starts = at[first : first + max(1, BATCH // size)]
        blocks = codes[starts + np.arange(block)[:, None]]
        texts = codes[starts + near + np.arange(places + block - 1)[:, None]]
        left, right = np.zeros((size, len(starts))), np.zeros((size, len(starts)))
        left[-np.arange(block)] = blocks  # read backwards, so that the product is a correlation
        right[: len(texts)] = texts
        products = _restore(_reduced(_transform(left) * _transform(right)))[:places]
        squares = np.zeros((len(texts) + 1, len(starts)))
        np.cumsum(texts * texts, axis=0, out=squares[1:])
        sums = (blocks * blocks).sum(axis=0) + squares[block : block + places] - squares[:places]
        place, column = np.nonzero(_reduced(sums * size - 2 * products) == 0)
        found.append((column + first, place + near))
    return (np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])) if found else (np.zeros(0, int), np.zeros(0, int))


def _equal_words(words: np.ndarray, start: np.ndarray, distance: np.ndarray, step: int, most: int) -> np.ndarray:
    """How many words from each ``start`` on, going by ``step``, equal the word ``distance`` after them; ``most`` at most."""
    out = np.zeros(len(start), np.int64)
    going, done, width = np.arange(len(start)), 0, 8
    while len(going) and done < most:
        width = min(2 * width, most - done)
        unequal = np.empty(len(going), np.int64)
        for first in range(0, len(going), max(1, BATCH // width)):
            part = going[first : first + max(1, BATCH // width)]
            here = start[part, None] + step * np.arange(done, done + width)
            there = here + distance[part, None]
            same = (here >= 0) & (there < len(words))
            same &= words.take(here, mode="clip") == words.take(there, mode="clip")
            unequal[first : first + len(part)] = np.where(same.all(axis=1), width, same.argmin(axis=1))
        out[going] += unequal
        going, done = going[unequal == width], done + width
    return out


def _recurrence(words: np.ndarray) -> np.ndarray:
    """For every three words, how much later they may occur again at the earliest (never: the length of ``words``)."""
    n = max(0, len(words) - 2)
    x = words.astype(np.uint64)
    trigram = scramble(scramble(scramble(x[:n]) + x[1 : n + 1]) + x[2 : n + 2])
    bits = np.uint64(max(1, n.bit_length()))
    order = np.sort((trigram >> bits << bits) | np.arange(n, dtype=np.uint64))
    at = (order & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    again = np.flatnonzero(order[1:] >> bits == order[:-1] >> bits)
    out = np.full(len(words), len(words))
    out[at[again]] = at[again + 1] - at[again]
    return out


def find_runs(words: np.ndarray, longest: int, min_words: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs of ``min_words`` (9 or more) in ``words``, by start, then period.

    ``words`` holds a number for each word; texts of up to ``longest`` words are parted by numbers that occur once.
    """
    if min_words < 9:
        raise ValueError("runs of fewer than 9 words can escape the search")
    runs = np.zeros((3, 0), np.int64)
    recurs = _recurrence(words)
    near, places, block = 1, 7, 3
    later = recurs[: len(recurs) // 4 * 4].reshape(-1, 4)[:, :2].max(axis=1)  # by block of four words
    while near <= longest // 2:
        if block == 3:
            at = np.flatnonzero(recurs[: len(words) - 2 : 3] < near + places) * 3
        else:
            at = np.flatnonzero(later < near + places) * block
            later = later[: len(later) // 2 * 2].reshape(-1, 2).max(axis=1)
        if len(at):
            compared = min(block, WIDEST)
            top = isqrt((PRIME - 1) // compared)  # the number of places after the end
            codes = scramble(words.astype(np.uint64)) % np.uint64(top)
            codes = np.concatenate([codes.astype(np.float64), np.full(near + places + block, float(top))])
            for first in range(0, len(at), max(1, 8 * BATCH // places)):
                starts = at[first : first + max(1, 8 * BATCH // places)]
                for nearest in range(near, near + places, WIDEST):
                    which, distance = _occurrences(codes, starts, compared, nearest, min(places, WIDEST))
                    runs = _with_runs(runs, words, starts[which], distance, compared, min_words)
        near, places, block = (8, 8, 4) if block == 3 else (2 * near, 2 * places, 2 * block)
    return tuple(runs[:, np.lexsort((runs[2], runs[0]))])


def _with_runs(runs: np.ndarray, words: np.ndarray, start: np.ndarray, distance: np.ndarray, block: int, min_words: int) -> np.ndarray:
    """``runs`` and those that hold the blocks from ``start`` on and again ``distance`` words later."""
    if runs.shape[1] and len(start):
        # Within a run of a shorter period, multiples of it say nothing new.
        by_start = runs[:, np.argsort(runs[0], kind="stable")]
        record = np.append(True, by_start[1, 1:] > np.maximum.accumulate(by_start[1])[:-1])
        widest = np.maximum.accumulate(np.where(record, np.arange(len(record)), 0))
        last = np.searchsorted(by_start[0], start, "right") - 1
        s, e, period = by_start[:, widest[last]]
        known = (last >= 0) & (e >= start + block + distance) & (distance % period == 0) & (e - s >= distance + period)
        start, distance = start[~known], distance[~known]
    same = _equal_words(words, start, distance, 1, block) == block
    start, distance = start[same], distance[same]
    if not len(start):
        return runs
    order = np.lexsort((start, distance))
    start, distance = start[order], distance[order]
    fresh = np.append(True, (distance[1:] != distance[:-1]) | (start[1:] != start[:-1] + block))
    end, start, distance = start[np.append(fresh[1:], True)] + block, start[fresh], distance[fresh]
    s = start - _equal_words(words, start - 1, distance, -1, len(words))
    e = end + _equal_words(words, end, distance, 1, len(words)) + distance
    long = e - s >= np.maximum(min_words, 2 * distance)
    if not long.any():
        return runs
    runs = np.concatenate([runs, np.stack([s, e, distance])[:, long]], axis=1)
    runs = runs[:, np.lexsort((runs[2], runs[1], runs[0]))]
    return runs[:, np.append(True, (np.diff(runs[:2]) != 0).any(axis=0))]


def _periodic(min_words: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for first, end, _, _ in utf8_views(texts, SLICE_BYTES):
                split = pc.ascii_split_whitespace(texts[first:end].fill_null(""))
                flat, bounds = split.flatten(), split.offsets.to_numpy().astype(np.int64)
                bounds -= bounds[0]
                real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
                bounds = np.append(0, np.cumsum(real))[bounds]
                flat = flat.filter(pa.array(real))
                sizes = np.diff(bounds)
                # Each text is followed by a mark; marks are negative and all differ.
                own = np.arange(len(flat)) + np.repeat(np.arange(len(sizes)), sizes)
                words = -1 - np.arange(len(flat) + len(sizes))
                words[own] = flat.dictionary_encode().indices.to_numpy()
                start, stop, period = find_runs(words, int(sizes.max(initial=0)), min_words)
                change = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(stop, minlength=len(words) + 1)
                kept = np.cumsum(change)[own] == 0
                text = np.searchsorted(bounds[1:] + np.arange(1, len(sizes) + 1), start, "right")
                runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - bounds[text] - text, stop - start, period)], ["start", "length", "period"])
                of_text = np.searchsorted(text, np.arange(len(sizes) + 1)).astype(np.int32)
                remaining = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(kept))[bounds].astype(np.int32)), flat.filter(pa.array(kept)))
                yield pa.RecordBatch.from_arrays(
                    [*(c[first:end] for c in batch.columns[:-1]), pa.ListArray.from_arrays(pa.array(of_text), runs), pc.binary_join(remaining, " ")],
                    names=[*batch.schema.names[:-1], "runs", "collapsed"],
                )

    return search


def periodic_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Each text's runs of at least ``min_words`` words, and the text with every run cut to its first period.

    ``docs`` has a column text, which gives way to runs (start by word number from 0, length and period in words;
    by start, then period) and collapsed (the remaining words joined by one space); other columns stay, but for any
    with these names. Words are parted by ASCII white space. A null or empty text has no runs and collapses to the
    empty text; rows are independent, so repeated rows and null ids make no difference.
    """
    others = [c for c in docs.columns if c not in ("text", "runs", "collapsed")]
    rows = docs.select(*[f"`{c}`" for c in others], "text")
    schema = StructType([*rows.schema.fields[:-1], StructField("runs", _RUNS), StructField("collapsed", StringType())])
    return rows.mapInArrow(_periodic(min_words), schema)
