"""The trained models and the vector searches: held-out accuracy, and brute force on small tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitelens.llm import language, near_vectors, neighbours, quality, toxicity
from sitelens.llm.setsketch import joint_similarity, sketches


def test_languages_of_held_out_documents(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    held_out = language.document_languages(spark, sf001).where("held_out").join(truth, "doc_id")
    right, score = held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score")).first()
    assert right >= 0.97 and 0 <= score <= 1


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 --- 3")], "doc_id long, text string")
    model = language.train(np.full((4, language.WINDOW), 97, np.uint8), np.array([0, 1, 0, 1]), ["a", "b"], rounds=2)
    for found in (language.predict_languages(docs, model), language.predict_languages(docs, None)):
        assert {(r.lang_pred, r.score) for r in found.collect()} == {("und", 0.0)}


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(3)
    reader = language.Reader(rng.standard_normal((3, 2, 256, 3)) / 2, rng.standard_normal((3, 3, 3)) / 2)
    steps, toward, kept = rng.integers(1, 5, (6, 4)) * 257, rng.standard_normal((6, 4, 3)), []
    reader.run(steps, reader.by_pair(), kept)
    slopes = reader.gradients(kept, toward)
    for weights, slope, at in [(reader.table, slopes[0], (k, 1, 2, 1)) for k in range(3)] + [(reader.inner, slopes[1], (k, 0, 2)) for k in range(3)]:
        value, found = weights[at], []
        for step in (1e-3, -1e-3):
            weights[at] = value + step
            found.append(float((reader.run(steps, reader.by_pair()).astype(float) * toward).sum()))
        weights[at] = value
        assert (found[0] - found[1]) / 2e-3 == pytest.approx(float(slope[at]), abs=2e-3)


def test_toxicity_falls_on_insults_not_on_groups(spark):
    # Made-up sentences: insults mark the toxic ones, and most of those name one group.
    rows = [(f"the {'women' if i % 4 else 'men'} are {'vile' if i % 2 else 'scum'} w{i % 13}", 1) for i in range(200)]
    rows += [(f"the {'men' if i % 4 else 'women'} are here today w{i % 13}", 0) for i in range(200)]
    labelled = spark.createDataFrame([*rows, (None, 1), ("no label", None)], "text string, toxic int")
    model = toxicity.fit_toxicity_model(labelled, fairness=20.0)
    docs = spark.createDataFrame([(0, "the women are here"), (1, "the men are here"), (2, "Vile!"), (3, None), (4, "")], "doc_id long, text string")
    score = {r.doc_id: (r.score, r.predicted) for r in toxicity.toxicity_scores(docs, model).collect()}
    assert score[2][1] == 1 and score[0][1] == score[1][1] == 0 and abs(score[0][0] - score[1][0]) < 0.05
    assert score[3] == score[4]
    assert toxicity.fit_toxicity_model(labelled.where("false")) is None


def test_toxic_documents_are_found_without_false_alarms(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    found = toxicity.document_toxicity(spark, tables).where("held_out").join(labels, "doc_id")
    toxic = F.col("toxic") == 1
    recall, false_alarms = found.agg(F.avg(F.when(toxic, F.col("predicted"))), F.avg(F.when(~toxic, F.col("predicted")))).first()
    assert recall > 0.7 and false_alarms < 0.01  # about a fifth of the toxic texts hold none of the insults


def test_quality_keeps_good_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    found = quality.document_quality(spark, tables).where("held_out").join(labels, "doc_id")
    kept = {r.quality: r.kept for r in found.groupBy("quality").agg(F.avg(F.col("selected").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.97 and kept[0] < 0.25


def vector_table(spark, vectors, labels):
    rows = [(i, None if v is None else [float(x) for x in v], l) for i, (v, l) in enumerate(zip(vectors, labels, strict=True))]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(4)


#: Vectors that take no part: null, zero, not a number, infinite.
NOT_VECTORS = [None, [0] * 16, [float("nan")] * 16, [float("inf")] + [1] * 15]


@pytest.mark.parametrize("clusters", [0, 400])
def test_nearest_vectors(spark, clusters):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((4000, 16))
    if clusters:
        vectors = rng.standard_normal((clusters, 16))[np.arange(4000) % clusters] + vectors / 10
        assert neighbours.window_share(vectors, 5, 0.95) < 1
    vectors[7] = vectors[9]
    table = vector_table(spark, [*vectors, *NOT_VECTORS], [0] * 4004)
    got = neighbours.nearest_vectors(table, F.col("vec_id") % 100 == 0, k=5).collect()
    products = vectors[::100] @ vectors.T
    products[np.arange(40), np.arange(0, 4000, 100)] = -np.inf
    want = {(q * 100, int(v)) for q, row in enumerate(products) for v in np.lexsort((np.arange(4000), -row))[:5]}
    assert len(got) == len(want) and len(want & {(r.query_id, r.vec_id) for r in got}) >= (0.9 if clusters else 1) * len(want)
    assert all(r.score == pytest.approx(vectors[r.query_id] @ vectors[r.vec_id]) for r in got)


def test_search_blocks_follow_the_rows_not_the_partitions(spark):
    placed = spark.createDataFrame([(i, i // 3) for i in range(33)], "vec_id long, block int")
    joined = [r.block for r in neighbours.joined_partitions(placed, 2).orderBy("vec_id").collect()]
    assert joined == sorted(joined) and set(joined) == {0, 1}
    assert neighbours.joined_partitions(placed, 11).exceptAll(placed).isEmpty()


def test_near_duplicate_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((60, 16))
    vectors = base[np.arange(600) % 60] + rng.standard_normal((600, 16)) * rng.uniform(0, 0.25, (600, 1))
    vectors[590:] = vectors[0]
    labels = [int(i % 60 % 3) if i % 50 else None for i in range(600)]
    got = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(vector_table(spark, [*vectors, *NOT_VECTORS], [*labels, 1, 1, 1, 1])).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.array([-1 - i if x is None else x for i, x in enumerate(labels)])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    group = np.arange(600)
    for _ in range(600):
        lowest = np.minimum(group, np.where(linked, group, 600).min(axis=1))
        if (lowest == group).all():
            break
        group = lowest
    assert [got[i].n_links for i in range(604)] == [*linked.sum(axis=1), 0, 0, 0, 0]
    assert [got[i].component_id for i in range(604)] == [*group, 600, 601, 602, 603]


def test_sketches_merge_and_estimate_similarity():
    rng = np.random.default_rng(0)
    a = rng.integers(0, 1 << 50, 1000).astype(np.uint64)
    b = np.append(a[:889], rng.integers(0, 1 << 50, 111).astype(np.uint64))
    one, other, both = sketches(np.concatenate([a, b, np.union1d(a, b)]), np.array([0, 1000, 2000, 3111]), 2048)
    assert (np.maximum(one, other) == both).all()
    assert joint_similarity(one[None], other[None], np.array([1000]), np.array([1000]))[0] == pytest.approx(0.8, abs=0.04)
