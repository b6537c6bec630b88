"""Word shingles of whole texts as sorted 50-bit numbers, computed from the UTF-8 bytes in one pass.

Words are runs of characters other than the six ASCII white-space ones; A-Z count as a-z.
"""

from __future__ import annotations

import numpy as np

from sitelens.llm.common import BYTE_CODES, scramble

BITS = 50
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER_CODES = BYTE_CODES.copy()
_LETTER_CODES[65:91] = BYTE_CODES[97:123]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _PowerTable:
    """Powers of the hash base and of its inverse, grown as longer texts arrive."""

    def __init__(self) -> None:
        self.size = 0

    def up_to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > self.size:
            self.size = max(n, 1 << 19)
            self.up, self.down = _powers(_BASE, self.size), _powers(_BASE_INVERSE, self.size)
        return self.up[:n], self.down


_TABLE = _PowerTable()


def word_hashes(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in a slice of whole texts, and the row of its text; ``separators`` marks byte values."""
    word = ~separators[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    edges = bounds[1:-1]
    edges = edges[edges < len(data)]
    first[edges] = word[edges]
    last = word.copy()
    last[:-1] &= ~word[1:]
    edges = edges[edges > 0]
    last[edges - 1] = word[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _TABLE.up_to(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER_CODES[data] * up[:-1], out=total[1:])
    hashes = scramble((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))
    return hashes, np.searchsorted(bounds, start, "right") - 1


def shingle_sets(data: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``words`` words of each text: (shingles sorted within each text, row bounds).

    A text with fewer words has its whole word sequence as its only shingle; one without words has none.
    """
    hashes, row = word_hashes(data, bounds)
    rows = len(bounds) - 1
    count = np.bincount(row, minlength=rows)
    n = max(0, len(hashes) - words + 1)
    mixed = np.zeros(n, np.uint64)
    for k in range(words):
        mixed = scramble(mixed * _STEP + hashes[k : k + n])
    inside = row[:n] == row[words - 1 : words - 1 + n]
    mixed, owner = mixed[inside], row[:n][inside]
    ends = np.cumsum(count)
    short = np.flatnonzero((count > 0) & (count < words))
    if len(short):
        whole = []
        for r in short:
            value = np.zeros(1, np.uint64)
            for h in hashes[ends[r] - count[r] : ends[r]]:
                value = scramble(value * _STEP + h)
            whole.append(scramble(value + np.uint64(count[r]))[0])
        mixed, owner = np.append(mixed, np.array(whole, np.uint64)), np.append(owner, short)
    sets, sizes = [], np.zeros(rows, np.int64)
    for a in range(0, rows, 1 << (64 - BITS)):  # as many texts as the bits above a shingle can number
        part = (owner >= a) & (owner < a + (1 << (64 - BITS))) if rows > 1 << (64 - BITS) else slice(None)
        keys = np.sort(((owner[part] - a).astype(np.uint64) << np.uint64(BITS)) | (mixed[part] >> np.uint64(64 - BITS)))
        keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
        sizes[a : a + (1 << (64 - BITS))] = np.bincount((keys >> np.uint64(BITS)).astype(np.int64), minlength=min(rows - a, 1 << (64 - BITS)))
        sets.append(keys & np.uint64((1 << BITS) - 1))
    return np.concatenate(sets), np.append(0, np.cumsum(sizes))
