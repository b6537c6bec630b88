"""The corpus pipeline on small tables made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int = 80) -> str:
    return " ".join(np.random.default_rng(seed).choice(["stone", "river", "lamp", "green", "seven", "walks", "under", "paper", "cold", "bridge"], words))


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "s", len(t) if t else None) for i, t, lang in rows], COLUMNS).repartition(3)


def test_repeated_rows_and_rows_without_an_id_keep_their_texts(spark, scratch):
    texts = [prose(i) for i in range(12)]
    rows = [(i, t, "en") for i, t in enumerate(texts[:9])] + [(None, t, "en") for t in texts[9:]]
    rows += [(0, texts[0], "en")] * 3 + [(1, texts[1][:250], "en"), (None, texts[10], "en"), (None, texts[2], "en")]
    docs = table(spark, rows)
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeated_passages):
        docs = corpus_pipeline.staged(stage(spark, docs, ""), "test")
        assert sorted((r.text, r.doc_id) for r in docs.collect()) == sorted((t, i if i < 9 else None) for i, t in enumerate(texts))
    table(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(r.decoded.replace("</w>", "") for r in found) == sorted(texts)


def test_mixing_repeated_rows_does_not_multiply_them(spark):
    docs = table(spark, [(i % 5, prose(i % 5), "en") for i in range(40)] + [(None, prose(9), "en")])
    assert sorted(str(r.doc_id) for r in corpus_pipeline.mix(spark, docs, "").collect()) == ["0", "1", "2", "3", "4", "None"]


def test_texts_stay_if_no_language_is_known(spark):
    docs = table(spark, [(1, "Eine kurze Notiz.", None), (2, "short note", None), (3, "12 - 3", None), (4, None, None)])
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {1, 2}


def test_the_prediction_rejects_texts_in_no_language(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars")
    # Made up for the test: random letters.
    rng = np.random.default_rng(1)
    noise = table(spark, [(-1 - i, "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz   "), 600)), None) for i in range(50)])
    kept = corpus_pipeline.identify_language(spark, docs.unionByName(noise), "")
    held_out = ~corpus_pipeline.learns_from(F.col("doc_id")) & (F.col("doc_id") >= 0)
    assert kept.where("doc_id < 0").count() <= 35
    assert kept.where(held_out).count() >= 0.999 * docs.where(held_out).where("text rlike '[a-z]'").count()


def test_only_characters_cut_in_two_go_with_a_passage(spark):
    # Made up for the test: the shared passage starts and ends inside a character, and \ufffd stands in the original.
    passage = "\u0101" + prose(3) + "\u00e9"
    texts = ["old \ufffd mark " + passage + " end", "\ufffd " + passage.replace("\u0101", "\u0141").replace("\u00e9", "\u00ea") + "!"]
    found = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, table(spark, [(i, t, "en") for i, t in enumerate(texts)]), "").collect()}
    assert found == {0: "old \ufffd mark  end", 1: "\ufffd !"}
