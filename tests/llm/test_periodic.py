"""Periodic runs against a search that tries every period, and texts cut to their first period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sitelens.llm import periodic
from sitelens.llm.periodic import find_runs, periodic_runs


def every_period(words, least=12):
    """Runs found by comparing the words with themselves at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if i + period - start >= max(least, 2 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((s, e, p) for (s, e), p in found.items())


def looping_text(rng, length, words):
    out = []
    while len(out) < length:
        if out and rng.random() < 0.3:
            loop = out[-rng.randint(1, min(len(out), 40)):]
            out += (loop * rng.randint(1, 6))[: rng.randint(1, 200)]
        else:
            out += [rng.randint(0, words) for _ in range(rng.randint(1, 12))]
    return out


def test_runs_equal_those_of_every_period():
    rng = random.Random(1)
    for _ in range(500):
        texts = [looping_text(rng, rng.choice([0, 1, 5, 20, 60, 150]), rng.choice([0, 1, 3, 30])) for _ in range(rng.randint(1, 4))]
        words, want = [], []
        for i, text in enumerate(texts):
            want += [(s + len(words), e + len(words), p) for s, e, p in every_period(text)]
            words += [*text, -1 - i]
        start, end, period = find_runs(np.array(words), max(map(len, texts)))
        assert sorted(zip(start.tolist(), end.tolist(), period.tolist())) == sorted(want)


def test_long_periods_are_searched_in_steps(monkeypatch):
    monkeypatch.setattr(periodic, "WIDEST", 64)
    rng = np.random.default_rng(2)
    words = np.concatenate([rng.integers(0, 50, 300), np.tile(rng.integers(0, 50, 701), 3), rng.integers(0, 50, 90)])
    assert [x.tolist() for x in find_runs(words, len(words))] == [list(x) for x in zip(*every_period(words.tolist()))]


def test_a_single_repeated_word_is_one_run():
    assert [x.tolist() for x in find_runs(np.zeros(20_000, int), 20_000)] == [[0], [20_000], [1]]


def test_short_runs_are_refused():
    with pytest.raises(ValueError):
        find_runs(np.zeros(30, int), 30, 5)


def test_texts_are_cut_to_their_first_period(spark):
    loop = " a\tb\n\nc" * 4 + " d"
    odd = [(1, loop), (1, loop), (None, None), (3, ""), (4, "no\xa0run here"), (5, "x " * 5000), (6, "y " * 11)]
    rows = periodic_runs(spark.createDataFrame(odd, "doc_id long, text string").selectExpr("doc_id", "text", "'mine' AS runs", "doc_id AS `a b`"))
    assert rows.columns == ["doc_id", "a b", "runs", "collapsed"]
    found = sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in rows.collect())
    assert found == [(0, [], ""), (1, [(0, 12, 3)], "a b c d"), (1, [(0, 12, 3)], "a b c d"), (3, [], ""), (4, [], "no\xa0run here"),
                     (5, [(0, 5000, 1)], "x"), (6, [], " ".join("y" * 11))]
    assert periodic_runs(spark.createDataFrame([], "text string")).collect() == []
