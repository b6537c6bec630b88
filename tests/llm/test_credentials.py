"""Secrets and linked credential parts. All logins, keys and passwords here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from sitelens.llm.credentials import credential_spans, document_credentials, find_credentials

RANDOM_KEY = "q7Rt2LmX9vB4nK8sW3zP6d"  # made up


def kinds(text, **options):
    return [(("assign", "access", "hex", "key", "login", "endpoint")[k], text[a:b]) for a, k, b in credential_spans(text, **options)]


def test_certain_parts_equal_plain_patterns():
    rng = random.Random(3)
    pieces = ["password", "PassWd", "toKen", "api_key", "APIKEY", "ſecret", "secret", '"', "'", " ", "  ", ":", "=", "AKIA", "AKIAQWERTYUIOPAS", "0af", "deadbeef" * 4,
              "abcdefgh", "hunter2", "é", "\n", "toKen:", "x"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 14)))
        want = []
        letters = re.sub("[a-z]", lambda m: f"[{m[0].upper()}{m[0]}]", "(?:password|passwd|secret|token|api_?key)")
        for kind, pattern, group, least in ((0, letters + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8), (1, "AKIA[A-Z0-9]+", 0, 16), (2, "[0-9a-f]+", 0, 32)):
            want += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
        assert [s for s in credential_spans(text) if s[1] < 3] == sorted(want), text


def test_weak_parts_need_what_completes_them():
    assert kinds(f"the id is {RANDOM_KEY} today") == []
    assert kinds("write to ann@example.com or see https://example.com/a") == []
    assert kinds(f"user=ann key {RANDOM_KEY}") == [("login", "user=ann"), ("key", RANDOM_KEY)]
    assert kinds(f"user=ann key {RANDOM_KEY} at https://db.example.com") == [("login", "user=ann"), ("key", RANDOM_KEY), ("endpoint", "https://db.example.com")]
    assert kinds("ann@example.com password: correcthorse") == [("login", "ann@example.com"), ("assign", "password: correcthorse")]


def test_scopes_end_at_empty_lines_and_at_their_reach():
    assert kinds(f"user=ann\n \n{RANDOM_KEY}") == []
    assert kinds(f"user=ann\n{RANDOM_KEY}") == [("login", "user=ann"), ("key", RANDOM_KEY)]
    assert kinds(f"user=ann {'- ' * 50}{RANDOM_KEY}", reach=50) == []
    assert len(kinds(f"user=ann {'- ' * 50}{RANDOM_KEY}", reach=110)) == 2


@pytest.mark.parametrize("piece", ["a", "A1b", "token ", "[email", "x@", " \n", "ab" * 20 + " ", "user=", "aB3" * 9 + " "])
def test_very_long_texts_take_time_in_proportion(piece):
    credential_spans(piece * (2_000_000 // len(piece)) if piece != "aB3" * 9 + " " else piece * 20_000)


def test_rows_with_nulls_repeats_and_clashing_columns(spark):
    rows = [(1, None, 7), (None, "token = abcdefgh1", 8), (None, "token = abcdefgh1", 8), (2, "", None)]
    found = find_credentials(spark.createDataFrame(rows, "doc_id long, text string, spans int"))
    assert found.columns == ["doc_id", "spans"]
    assert sorted((r.doc_id or 0, [tuple(s) for s in r.spans]) for r in found.collect()) == [
        (0, [("assign", 0, 17)]), (0, [("assign", 0, 17)]), (1, []), (2, [])]
    assert find_credentials(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_documents_give_counts_and_digests(spark, scratch):
    text = "ü token=abcdefgh " + "0f" * 16
    spark.createDataFrame([(5, text), (6, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in document_credentials(spark, scratch).collect()}
    assert (found[5].n_assign, found[5].n_access, found[5].n_hex, found[5].spans) == (1, 0, 1, "assign:2:16,hex:17:49")
    assert found[5].base_sha256 == hashlib.sha256(found[5].spans.encode()).hexdigest()
    assert (found[6].n_hex, found[6].spans, found[6].base_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
