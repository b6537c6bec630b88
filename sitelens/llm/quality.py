"""Ordinal quality model: one set of hashed-text weights and ordered thresholds for graded ratings.

The chance that a text reaches grade k or better is a logistic function of its weighted features minus
the k-th threshold. Thresholds are kept in order by fitting their positive gaps. Features are the hashed
words of a text and the shares of its words by form (letter case, digits, signs, repeats), which tell
prose from tables, shouting and filler.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.common import documents, learns_from, utf8_views
from sitelens.llm.linear import BITS, Rows, fit_selected, text_words
from sitelens.llm.shingles import word_hashes
from sitelens.llm.toxicity import labelled_sample

FORMS = 256
WIDTH = (1 << BITS) + FORMS
#: Character classes by byte: white space, lower case (and all beyond ASCII), upper case, digits, stops and commas, other signs.
_CLASS = np.full(256, 5, np.uint8)
_CLASS[[9, 10, 11, 12, 13, 32]] = 0
_CLASS[[*range(97, 123), *range(128, 256)]] = 1
_CLASS[65:91], _CLASS[48:58], _CLASS[[44, 46]] = 2, 3, 4


def text_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(columns, values, row bounds): distinct words weigh 1 over the root of their number, forms 4 times their share."""
    words, cuts = text_words(data, bounds)
    rows = len(bounds) - 1
    row = np.repeat(np.arange(rows), np.diff(cuts))
    values = 1 / np.sqrt(np.diff(cuts))[row]
    hashes, owner = word_hashes(data, bounds)
    count = np.bincount(owner, minlength=rows)
    kinds = _CLASS[data]
    change = np.append(True, kinds[1:] != kinds[:-1]) & (kinds > 0)
    word_of = np.searchsorted(np.flatnonzero((kinds > 0) & np.append(True, kinds[:-1] == 0)), np.arange(len(data)), "right") - 1 if len(data) else np.zeros(0, int)
    form = np.zeros(len(hashes) + len(bounds) + 1, np.int64)
    np.bitwise_or.at(form, word_of[change], 1 << kinds[change].astype(np.int64))
    form = form[: len(hashes)] >> 1
    form[1:] += 32 * ((hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]))
    share = np.bincount(owner * FORMS + form, minlength=rows * FORMS)
    at = np.flatnonzero(share)
    columns = np.concatenate([words, (1 << BITS) + at % FORMS])
    values = np.concatenate([values, 4 * share[at] / count[at // FORMS]])
    row = np.concatenate([row, at // FORMS])
    order = np.argsort(row, kind="stable")
    return columns[order], values[order], np.append(0, np.cumsum(np.bincount(row, minlength=rows)))


@dataclass
class GradeModel:
    grades: list[float]
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """(texts, grades - 1): chance of each grade but the lowest, or a better one."""
        columns, values, cuts = text_features(data, bounds)
        total = np.append(0.0, np.cumsum(self.weights[columns] * values))
        return 1 / (1 + np.exp(self.thresholds - (total[cuts[1:]] - total[cuts[:-1]])[:, None]))


def _features(texts: pd.Series) -> pd.DataFrame:
    found: tuple[list, list] = ([], [])
    for _, _, data, bounds in utf8_views(pa.array(texts, pa.string())):
        columns, values, cuts = text_features(data, bounds)
        found[0].extend(np.split(columns, cuts[1:-1]))
        found[1].extend(np.split(values, cuts[1:-1]))
    return pd.DataFrame({"columns": found[0], "values": found[1]})


def fit_grade_model(rated: DataFrame, penalty: float = 1e-4) -> GradeModel | None:
    """Fits ratings of ``rated`` (text, grade), a bounded sample: its features are gathered in one place.

    Rows without text or grade are left out. None if there are fewer than two grades.
    """
    found = rated.where("grade is not null and text is not null").select("grade", F.pandas_udf(_features, "columns array<int>, values array<double>")("text").alias("f")).select("grade", "f.*").toPandas()
    grades = sorted(found.grade.unique().tolist())
    if len(grades) < 2:
        return None
    texts, steps = Rows.of(list(found["columns"]), list(found["values"])).common(), len(grades) - 1
    level = found.grade.map(grades.index).to_numpy()
    reached = (level[:, None] > np.arange(steps)).astype(float)

    def loss(w: np.ndarray) -> tuple[float, np.ndarray]:
        gaps = np.append(w[WIDTH], np.exp(w[WIDTH + 1 :]))
        tail = 1 / (1 + np.exp(np.cumsum(gaps) - texts.times(w[:WIDTH])[:, None]))
        bounds = np.column_stack([np.ones(len(level)), tail, np.zeros(len(level))])
        at = np.arange(len(level))
        chance = np.maximum(bounds[at, level] - bounds[at, level + 1], 1e-12)
        slope = tail * (1 - tail) / chance[:, None]
        hit = (np.arange(steps) == level[:, None]).astype(float) - (np.arange(steps) == level[:, None] - 1)
        by_margin = slope * hit
        to_threshold = -by_margin.sum(axis=0)
        to_gaps = np.cumsum(to_threshold[::-1])[::-1] * np.append(1, gaps[1:])
        return -np.log(chance).mean(), np.concatenate([texts.back(by_margin.sum(axis=1), WIDTH), to_gaps]) / len(level)

    start = np.zeros(WIDTH + steps)
    start[WIDTH] = -np.log(max(reached[:, 0].mean(), 1e-3) / max(1 - reached[:, 0].mean(), 1e-3))
    weights = fit_selected(loss, start, np.arange(WIDTH + steps) >= WIDTH, penalty)
    return GradeModel(grades, weights[:WIDTH], np.cumsum(np.append(weights[WIDTH], np.exp(weights[WIDTH + 1 :]))))


def grade_documents(docs: DataFrame, model: GradeModel | None, at_least: float) -> DataFrame:
    """doc_id, expected_grade, tail_probability and selected for the whole text of every row of ``docs``.

    tail_probability is the chance of a grade of ``at_least`` or better; documents are selected from one
    half on. Null and empty texts are graded as texts without words. Without a model nothing is graded:
    the two numbers are null and every document is selected.
    """
    if model is None:
        return docs.select("doc_id", F.lit(None).cast("double").alias("expected_grade"), F.lit(None).cast("double").alias("tail_probability"), F.lit(True).alias("selected"))
    gaps = np.diff(model.grades)
    step = int(np.searchsorted(model.grades, at_least))

    def grade(texts: pd.Series) -> pd.DataFrame:
        parts = [model.chances(data, bounds) for _, _, data, bounds in utf8_views(pa.array(texts, pa.string()))]
        tail = np.concatenate(parts) if parts else np.zeros((0, len(gaps)))
        bounds = np.column_stack([np.ones(len(tail)), tail, np.zeros(len(tail))])
        return pd.DataFrame({"expected_grade": model.grades[0] + tail @ gaps, "tail_probability": bounds[:, step]})

    found = docs.select("doc_id", F.pandas_udf(grade, "expected_grade double, tail_probability double")("text").alias("f"))
    return found.select("doc_id", "f.*").withColumn("selected", F.col("tail_probability") >= 0.5)


def document_quality(spark: SparkSession, tables_dir: str, sample: int = 6000) -> DataFrame:
    """Expected grade of every document, learnt from graded ratings: 0 junk, 1 sound but toxic, 2 good.

    A third of the documents is held out; at most ``sample`` of the others are learnt from. Documents are
    selected if they are more likely sound than junk.
    """
    docs = documents(spark, tables_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(learns_from(F.col("doc_id")))
    graded = labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2).alias("grade"))
    model = fit_grade_model(labelled_sample(docs, graded.where("grade is not null"), sample))
    held_out = (~learns_from(F.col("doc_id"))).alias("held_out")
    return grade_documents(docs, model, at_least=1).select("doc_id", held_out, "expected_grade", "tail_probability", "selected")
