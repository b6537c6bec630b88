"""SetSketch: mergeable, locality-sensitive registers of exponentially spaced minima.

Every element sends arrivals of a Poisson process to random registers; a register keeps its earliest
arrival time h as floor(1 - log_BASE h), limited to 0 … TOP. The registers of a union are the maxima of
the two sketches. Two sketches agree in a register about as often as the sets' Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from sitelens.llm.common import scramble

BASE, TOP, RATE = 1.001, 65534, 20.0
_NEXT = np.uint64(0x9E3779B97F4A7C15)


def sketches(elements: np.ndarray, bounds: np.ndarray, registers: int) -> np.ndarray:
    """(sets, registers) as uint16; ``bounds`` cuts ``elements`` into sets. An empty set has zeros."""
    sizes = np.diff(bounds)
    sets = len(sizes)
    owner = np.repeat(np.arange(sets), sizes)
    earliest = np.full(sets * registers, np.inf)
    latest = np.full(sets, np.inf)  # the time after which no arrival can change a set's registers
    seed = scramble(elements + _NEXT)
    time = np.zeros(len(elements))
    while len(seed):
        seed = seed + _NEXT
        draw = scramble(seed)
        time = time - np.log1p(-(draw >> np.uint64(12)).astype(np.float64) * 2.0**-52) / registers
        useful = np.flatnonzero(time < latest[owner])
        seed, time, owner = seed[useful], time[useful], owner[useful]
        place = owner * registers + ((draw[useful] & np.uint64(4095)) * np.uint64(registers) >> np.uint64(12)).astype(np.int64)
        np.minimum.at(earliest, place, time)
        latest = earliest.reshape(sets, registers).max(axis=1)
    with np.errstate(divide="ignore"):
        return np.clip(np.floor(1 - np.log(earliest / RATE) / np.log(BASE)), 0, TOP + 1).reshape(sets, registers).astype(np.uint16)


def joint_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of pairs of sketches (rows) whose set sizes are known.

    The counts of registers where a is larger, where b is larger and where they are equal follow a
    trinomial law in the similarity; its log-likelihood is concave, so a ternary search finds the top.
    """
    more, less = (a > b).sum(1), (a < b).sum(1)
    same = a.shape[1] - more - less
    u = size_a / (size_a + size_b)
    v = 1 - u
    chance = lambda x: -np.log1p(-np.clip(x, 1e-12, None) * (BASE - 1) / BASE) / np.log(BASE)

    def likelihood(j):
        p, q = chance(u - v * j), chance(v - u * j)
        return more * np.log(p) + less * np.log(q) + same * np.log(np.clip(1 - p - q, 1e-12, None))

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(40):
        left, right = low + (high - low) / 3, high - (high - low) / 3
        up = likelihood(left) < likelihood(right)
        low, high = np.where(up, left, low), np.where(up, high, right)
    return (low + high) / 2
