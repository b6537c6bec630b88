"""Sparse hashed-text features and an L1-regularised fit, shared by the text classifiers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from sitelens.llm.shingles import word_hashes

BITS = 18
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def text_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of each distinct word of each text, row bounds). Words are runs of letters and digits."""
    hashes, row = word_hashes(data, bounds, ~_LETTERS)
    keys = np.unique((row.astype(np.int64) << BITS) | (hashes >> np.uint64(64 - BITS)).astype(np.int64))
    return keys & ((1 << BITS) - 1), np.searchsorted(keys, np.arange(len(bounds)) << BITS)


@dataclass
class Rows:
    """Sparse rows: the columns of each row with their values."""

    columns: np.ndarray
    values: np.ndarray
    row: np.ndarray
    size: int

    @classmethod
    def of(cls, lists: list, values: list | None = None) -> Rows:
        lengths = [len(x) for x in lists]
        columns = np.concatenate([np.asarray(x, np.int64) for x in lists]) if lists else np.zeros(0, np.int64)
        return cls(columns, np.concatenate(values) if values else np.ones(len(columns)), np.repeat(np.arange(len(lists)), lengths), len(lists))

    def common(self, least: int = 3) -> Rows:
        """Without the columns that fewer than ``least`` rows have."""
        keep = np.bincount(self.columns)[self.columns] >= least if len(self.columns) else slice(None)
        return Rows(self.columns[keep], self.values[keep], self.row[keep], self.size)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.columns] * self.values, self.size)

    def back(self, errors: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(self.columns, errors[self.row] * self.values, width)


def fit_sparse(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, free: np.ndarray, penalty: float | np.ndarray, rounds: int = 100) -> np.ndarray:
    """Minimises loss(w) + penalty * |w| by accelerated proximal steps; entries marked ``free`` aren't penalised."""
    weights = ahead = start
    momentum, step = 1.0, 1.0
    for _ in range(rounds):
        value, slope = loss(ahead)
        while True:
            moved = ahead - step * slope
            moved = np.where(free, moved, np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0))
            change = moved - ahead
            if loss(moved)[0] <= value + slope @ change + change @ change / (2 * step) + 1e-12:
                break
            step /= 2
        if np.abs(moved - weights).max() < 2e-3:
            return moved
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = moved + (momentum - 1) / following * (moved - weights)
        weights, momentum, step = moved, following, step * 1.2
    return weights


def fit_selected(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, free: np.ndarray, penalty: float) -> np.ndarray:
    """``fit_sparse``, then a second fit of the chosen entries alone at a tenth of the penalty, which undoes their shrinking."""
    first = fit_sparse(loss, start, free, penalty)
    return fit_sparse(loss, first, free, np.where(first != 0, penalty / 10, np.inf))
