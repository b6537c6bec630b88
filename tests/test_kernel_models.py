"""The support-vector regressor against an exact solver, training from a board's documents and suggested types."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, Tokenizer
from pyspark.sql import functions as F
from sitelens.plans.documents import suggest_document_types, types_by_name


def exact_fit(x, y, gamma, penalty, epsilon):
    """Coordinate descent on the dual problem, whose variables must add up to zero; a function that predicts."""
    kernel = lambda a, b: np.exp(-gamma * ((a[:, None] - b) ** 2).sum(axis=2))
    k, dual, low, high = kernel(x, x), np.zeros(len(y)), y.min(), y.max()
    for _ in range(30):
        intercept = (low + high) / 2
        for _ in range(60):
            for i in range(len(y)):
                rest = y[i] - intercept - k[i] @ dual + dual[i]
                dual[i] = np.clip(np.sign(rest) * max(abs(rest) - epsilon, 0), -penalty, penalty)
        low, high = (intercept, high) if dual.sum() > 0 else (low, intercept)
    return lambda rows: kernel(rows, x) @ dual + intercept


def test_untyped_files_get_a_type_from_the_saved_model(spark, scratch):
    titles = [(1, "site plan.pdf", "plan"), (500, "cost sheet (2).pdf", None), (501, "Site plan", None), (502, None, None), (503, "cost_sheet.pdf", None)]
    spark.createDataFrame(titles, "title_id long, file_name string, doc_type string").write.parquet(f"{scratch}/doc_titles.parquet")
    words = [Tokenizer(inputCol="clean_name", outputCol="words"), HashingTF(inputCol="words", outputCol="features", numFeatures=64)]
    known = spark.createDataFrame([("site plan pdf", 0.0), ("cost sheet pdf", 1.0)], "clean_name string, label double")
    model = Pipeline(stages=[*words, NaiveBayes(), IndexToString(inputCol="prediction", outputCol="predicted_type", labels=["plan", "cost"])]).fit(known)
    model.write().save(f"{scratch}/model")
    found = {r.title_id: (r.clean_name, r.suggested_type) for r in suggest_document_types(spark, scratch, f"{scratch}/model").collect()}
    assert found.keys() == {500, 501, 503}
    assert found[500] == ("cost sheet pdf", "cost") == found[503] and found[501][1] == "plan"


def test_equal_names_go_through_the_model_once(spark):
    class Labeller:
        def transform(self, names):
            return names.withColumn("predicted_type", F.expr("uuid()"))

    titles = spark.createDataFrame([(i, f"site plan {'abc'[i % 3]}") for i in range(30)], "title_id long, clean_name string")
    found = types_by_name(Labeller(), titles.repartition(5)).collect()
    assert sorted(r.title_id for r in found) == list(range(30))
    assert len({r.predicted_type for r in found}) == 3
