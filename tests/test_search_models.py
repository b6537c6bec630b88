"""Search scoring rules and model fits against closed forms."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from sitelens.operators.search import SearchInputs, best_by_cosine, best_by_dot, search_sentences, top_k_by_cosine, with_sentence
from sitelens.plans.embeddings import dense_best_match


def test_dense_ties_and_positive_only_dot(spark):
    sents = spark.createDataFrame([(1, 1, [3.0, 4.0]), (1, 2, [2.0, 0.0]), (1, 3, [1.0, 0.0]), (1, 4, [-1.0, 0.0])],
                                  "entry_id bigint, sent_pos int, vec array<double>")
    q = spark.createDataFrame([(7, [1.0, 0.0])], "query_id bigint, vec array<double>")
    cos = dense_best_match(sents, q, "cosine").first()
    assert (cos.sent_pos, round(cos.score, 12)) == (2, 0.0)
    dot = dense_best_match(sents, q, "dot").first()
    assert (dot.sent_pos, dot.score) == (1, 3.0)
    assert dense_best_match(sents.where(F.col("sent_pos") == 4), q, "dot").count() == 0


def test_dense_search_takes_any_number_of_phrases(spark):
    rng = np.random.default_rng(6)
    sents, phrases = rng.integers(-3, 4, (5000, 3)).astype(float), rng.integers(-3, 4, (10_001, 3)).astype(float)
    s = spark.createDataFrame([(i // 4, i % 4, v) for i, v in enumerate(sents.tolist())], "entry_id bigint, sent_pos int, vec array<double>")
    q = spark.createDataFrame(list(enumerate(phrases.tolist())), "query_id bigint, vec array<double>")
    dots, sizes = phrases @ sents.T, np.outer(np.linalg.norm(phrases, axis=1), np.linalg.norm(sents, axis=1))
    distance = np.where(sizes > 0, 1 - dots / np.where(sizes > 0, sizes, 1), np.inf).round(12)
    for metric, rank in (("cosine", distance), ("dot", np.where(dots > 0, -dots, np.inf))):
        want = {i: (int(k) // 4, int(k) % 4) for i, k in enumerate(rank.argmin(axis=1)) if rank[i, k] < np.inf}
        assert {r.query_id: (r.entry_id, r.sent_pos) for r in dense_best_match(s, q, metric).collect()} == want


def test_word_count_search_rules(spark):
    long = " ".join(["crane"] * 77) + "."
    reg = spark.createDataFrame([(1, "Crane failure. Crane failure! " + long), (2, "Nothing here.")], "entry_id bigint, risk_description string")
    q = spark.createDataFrame([(1, "crane failure"), (2, "zzz"), (3, "")], "query_id bigint, phrase string")
    inp = SearchInputs(search_sentences(reg, "risk_description"), q, "phrase")
    cos = {r.query_id: (r.entry_id, r.sent_pos, round(r.distance, 9)) for r in best_by_cosine(inp).collect()}
    assert cos == {1: (1, 1, 0.0), 2: (1, 1, 1.0)}
    dot = {r.query_id: (r.sent_pos, r.score) for r in best_by_dot(inp).collect()}
    assert dot == {1: (1, 2.0)}


def _toy(spark, n=400, d=5, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d))
    y = x @ rng.normal(size=d) + 0.3 + rng.normal(scale=0.1, size=n)
    from pyspark.ml.linalg import VectorUDT
    from pyspark.sql.types import DoubleType, StructField, StructType

    schema = StructType([StructField("features", VectorUDT()), StructField("label", DoubleType())])
    df = spark.createDataFrame([(Vectors.dense(r), float(t)) for r, t in zip(x, y)], schema)
    return x, y, df


def _pls_numpy(x, y, k):
    mx, sx = x.mean(0), x.std(0, ddof=1)
    my, sy = y.mean(), y.std(ddof=1)
    X, Y = (x - mx) / sx, (y - my) / sy
    W, P, Q = [], [], []
    for _ in range(k):
        w = X.T @ Y
        w /= np.linalg.norm(w)
        t = X @ w
        p = X.T @ t / (t @ t)
        q = Y @ t / (t @ t)
        X, Y = X - np.outer(t, p), Y - t * q
        W.append(w), P.append(p), Q.append(q)
    W, P = np.stack(W, 1), np.stack(P, 1)
    B = W @ np.linalg.inv(P.T @ W) @ np.array(Q)
    return lambda z: ((z - mx) / sx) @ B * sy + my


def test_one_hot_keeps_fitted_categories_only(spark):
    train = spark.createDataFrame([("b",), ("a",), ("b",)], "c string")
    test = spark.createDataFrame([("a",), ("b",), ("new",), (None,)], "c string")
    p = Pipeline(stages=[StringIndexer(inputCol="c", outputCol="i", handleInvalid="keep", stringOrderType="alphabetAsc"),
                         OneHotEncoder(inputCols=["i"], outputCols=["o"], dropLast=True)]).fit(train)
    assert [list(r.o.toArray()) for r in p.transform(test).collect()] == [[1, 0], [0, 1], [0, 0], [0, 0]]


def test_common_words_pair_no_phrase_with_every_sentence(spark):
    rng = random.Random(8)
    rare = [f"word{i}" for i in range(400)]
    texts = [(i, 1, " ".join(["the", "the", *rng.sample(rare, rng.randint(1, 6)), "the"][: rng.randint(2, 9)])) for i in range(3000)]
    texts += [(9000, 1, "the"), (9001, 1, "the the"), (9002, 1, "word1 " * 80), (9003, 1, "...")]
    phrases = [(i, " ".join(["the", *rng.sample(rare, 3)])) for i in range(60)] + [(100, "the"), (101, "word1 word1"), (102, "unheard"), (103, "")]
    inp = SearchInputs(spark.createDataFrame(texts, "entry_id long, sent_pos int, sentence string"), spark.createDataFrame(phrases, "query_id long, phrase string"), "phrase")
    nearest = {(r.query_id, r.rank): (r.entry_id, round(r.distance, 9)) for r in top_k_by_cosine(inp, 3).collect()}
    first = {r.query_id: (r.entry_id, round(r.distance, 9)) for r in best_by_cosine(inp).collect()}
    largest = {r.query_id: (r.entry_id, r.score) for r in best_by_dot(inp).collect()}
    counts = {i: Counter(re.findall(r"\w+", t)) for i, _, t in texts}
    length = lambda c: math.sqrt(sum(n * n for n in c.values()))
    for query, phrase in phrases:
        own = Counter(phrase.split())
        dots = {i: sum(n * c[w] for w, n in own.items()) for i, c in counts.items()}
        order = sorted((round(1 - d / (length(own) * length(counts[i])), 9), i) for i, d in dots.items() if own and counts[i])[:3]
        assert [nearest[query, k + 1] for k in range(len(order))] == [(i, d) for d, i in order]
        assert first.get(query) == ((order[0][1], order[0][0]) if order else None)
        best = min(((-d, i) for i, d in dots.items() if d and i != 9002), default=None)
        assert largest.get(query) == (best and (best[1], float(-best[0])))
    assert inp.candidates(1).where("query_id < 60").count() < 60 * 3000 / 20


def _joins(df):
    return re.findall(r"(?:BroadcastHashJoin|SortMergeJoin) .*", df._jdf.queryExecution().executedPlan().toString())


def test_sentences_are_never_broadcast(spark):
    """Files tell little of the size of exploded words: phrases go to the sentences, however small those seem."""
    sentences = spark.createDataFrame([(1, 1, "Pump delay.")], "entry_id long, sent_pos int, sentence string")
    phrases = spark.createDataFrame([(i, f"pump delay at site {i}") for i in range(200)], "query_id long, phrase string")
    inp = SearchInputs(sentences, phrases, "phrase")
    for df in (inp.candidates(1), inp.candidates(1, by_cosine=False), top_k_by_cosine(inp, 2), with_sentence(inp, best_by_cosine(inp))):
        assert _joins(df) and not any("BuildLeft" in j for j in _joins(df)), _joins(df)
    assert with_sentence(inp, best_by_cosine(inp)).count() == 200
