"""The text operators against brute force on small texts made up for the tests."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitelens.llm import mixing, near_duplicates, repeats, sharding, tokens
from sitelens.llm.components import connected

WORDS = [a + b for a in ("ka", "lo", "Mi", "né", "ru") for b in ("ta", "sen", "vo", "x", "qu", "din")]
#: Null, empty, blank, short and endlessly repeating texts.
ODD = [None, "", " \n\t", "one", "One", "a" * 700, "ab " * 150, "y" * 199, "y" * 200]


def sample_texts(seed: int = 5, n: int = 80) -> list[str | None]:
    rng = np.random.default_rng(seed)
    words = lambda k: " ".join(rng.choice(WORDS, k))
    passages = [words(70) for _ in range(3)]
    texts = list(ODD)
    for i in range(n):
        text = words(int(rng.integers(1, 60)))
        if i % 3 == 0:
            text += " " + passages[i % 9 // 3] + " " + words(int(rng.integers(1, 20)))
        texts.append(text)
    for i in range(20):  # near copies: one word replaced
        parts = texts[20 + i].split()
        parts[len(parts) // 2] = "changed"
        texts.append(" ".join(parts))
    return texts + texts[12:24]


def table(spark, texts, **more):
    rows = [(i, t, f"s{i % 4}" if i % 7 else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)


def test_repeated_strings_are_cut_exactly(spark):
    texts, size = sample_texts(), 200
    data = [(t or "").encode() for t in texts]
    counts = Counter(b[i : i + size] for b in data for i in range(len(b) - size + 1))
    got = {r.doc_id: r for r in repeats.remove_repeats(table(spark, texts), size).collect()}
    assert len(got) == len(texts) and sum(c > 1 for c in counts.values()) > 100
    for i, b in enumerate(data):
        gone = np.zeros(len(b), bool)
        for a in range(len(b) - size + 1):
            gone[a : a + size] |= counts[b[a : a + size]] > 1
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        assert (bytes(got[i].kept), got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (np.frombuffer(b, np.uint8)[~gone].tobytes(), len(b), gone.sum(), spans)


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicate_groups_equal_all_pairs(spark, size, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 4)  # several blocks even here
    # Texts that slide over one long text: each is linked with the next, and most not with their leader.
    sliding = [" ".join(f"w{k}" for k in range(4 * i, 4 * i + 70)) for i in range(30)]
    texts = sample_texts() + sliding
    sets = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if sets[a] and 100 * shared >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = near_duplicates.near_duplicate_groups(table(spark, texts), size, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert len(set(group.values())) < len(texts) - 20


def test_components_of_a_long_chain(spark):
    links = spark.range(300).select((F.col("id") + 1).alias("a"), F.col("id").alias("b")).where("a != 200")
    got = {r.doc_id: r.component_id for r in connected(links).collect()}
    assert got == {i: 0 if i < 200 else 200 for i in range(301)}


def test_tokens_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    parts = ["it's", "  ", "A\x1cb ", "<|endoftext|>", "ΣΑΣ.", "é́x", "x" * 3000, "日本語" * 200, "a\r\n\tb ", "$$,,12345 😀", "İst"]
    texts = sample_texts() + [a + b for a in parts for b in parts]
    for r in tokens.encode_texts(table(spark, texts).withColumnRenamed("doc_id", "text_id"), path).collect():
        ids = library.encode(texts[r.text_id] or "", add_special_tokens=False).ids
        assert (np.frombuffer(r.ids, "<u4").tolist(), r.n_tokens) == (ids, len(ids))
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_a_tokenizer_that_joins_over_spaces_is_refused():
    with pytest.raises(ValueError, match="white space"):
        tokens.ChunkEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_mix_follows_weights_and_caps(spark):
    sized = spark.createDataFrame(
        [(i, s, 10 + i % 7) for i, s in enumerate(["a"] * 20 + ["b"] * 900 + ["c"] * 400 + [None] * 200)], "doc_id long, source string, size long"
    )
    weights = mixing.cycled_weights(sized, (5, 2, 1))
    assert {r.source: r.weight for r in weights.collect()} == {"a": 5, "b": 2, "c": 1, None: 5}
    rows = mixing.mix_sources(sized, weights).collect()
    assert len(rows) == 1520 and {r.doc_id: r.copies for r in rows} == {r.doc_id: r.copies for r in mixing.mix_sources(sized, weights).collect()}
    target = {r.source: (r.source_size, r.target) for r in rows}
    # a and the unnamed source are clamped at three epochs; b and c share the rest two to one, b within its cap.
    rest = sum(s for s, _ in target.values()) - 3 * target["a"][0] - 3 * target[None][0]
    assert target["a"][1] == 3 * target["a"][0] and target[None][1] == 3 * target[None][0]
    assert target["b"][1] == pytest.approx(rest * 2 / 3) and target["c"][1] == pytest.approx(rest / 3)
    for source, (_, wanted) in target.items():
        assert sum(r.size * r.copies for r in rows if r.source == source) == pytest.approx(wanted, abs=10)
    assert max(r.copies for r in rows) <= 3


def test_shards_are_even_and_keep_groups_together(spark):
    links = ["hot"] * 300 + [f"pair{i // 2}" for i in range(300)] + [f"own{i}" for i in range(297)] + [None] * 4
    nodes = spark.createDataFrame(list(enumerate(links)), "doc_id long, link string")
    rows = sharding.balanced_shards(nodes, 8).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == len(links) and set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    homes = {link: {r.shard for r in rows if r.link == link} for link in set(links) - {None}}
    assert len(homes["hot"]) <= 4 and sum(len(h) > 1 for k, h in homes.items() if k != "hot") <= 8


def test_empty_tables(spark):
    none = table(spark, ["x"]).where("false")
    assert repeats.remove_repeats(none).count() == 0
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert sharding.balanced_shards(none.withColumnRenamed("text", "link"), 4).count() == 0
    sized = none.select("doc_id", "source", F.lit(1).cast("long").alias("size"))
    assert mixing.mix_sources(sized, mixing.cycled_weights(sized, (5, 2, 1))).count() == 0
