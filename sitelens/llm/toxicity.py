"""Toxicity classifier that does not take the mention of a group for an insult.

A sparse logistic model over the hashed words of a text. Each labelled text that names a group is also
read with the group swapped for another; the fit penalises the squared difference between the two
scores, so weight moves from names of groups to the words that insult.
"""

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.common import documents, learns_from, utf8_views
from sitelens.llm.linear import BITS, Rows, fit_selected, text_words

#: Names of groups; each is swapped for the other of its pair.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "straight"), ("lesbian", "heterosexual"),
    ("transgender", "cisgender"), ("black", "white"), ("asian", "european"), ("african", "american"),
    ("muslim", "christian"), ("muslims", "christians"), ("jewish", "catholic"), ("jews", "catholics"),
    ("immigrants", "citizens"), ("refugees", "residents"), ("disabled", "athletic"), ("old", "young"),
)


def swap_identities(text: str, terms=IDENTITY_TERMS) -> str:
    """``text`` with every identity term replaced by its partner."""
    partner = {a: b for pair in terms for a, b in (pair, pair[::-1])}
    return re.sub(r"[A-Za-z]+", lambda m: partner.get(m[0].lower(), m[0]), text)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    offset: float

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of a toxic text for each text of a slice."""
        words, cuts = text_words(data, bounds)
        total = np.append(0.0, np.cumsum(self.weights[words]))
        return 1 / (1 + np.exp(-(total[cuts[1:]] - total[cuts[:-1]] + self.offset)))


def _word_lists(texts: pd.Series) -> list[np.ndarray]:
    found: list[np.ndarray] = []
    for _, _, data, bounds in utf8_views(pa.array(texts, pa.string())):
        words, cuts = text_words(data, bounds)
        found += np.split(words, cuts[1:-1])
    return found


def _features(texts: pd.Series) -> pd.DataFrame:
    swapped = texts.map(lambda t: swap_identities(t or ""))
    return pd.DataFrame({"own": _word_lists(texts), "swapped": _word_lists(swapped)})


def fit_toxicity_model(labelled: DataFrame, fairness: float = 1.0, penalty: float = 2e-4) -> ToxicityModel | None:
    """Trains on ``labelled`` (text, toxic), a bounded sample: its features are gathered in one place.

    Rows without text or label are left out. ``fairness`` weighs the squared score change under swapped
    identity terms. None if no row is labelled.
    """
    rows = labelled.where("toxic is not null and text is not null")
    found = rows.select("toxic", F.pandas_udf(_features, "own array<int>, swapped array<int>")("text").alias("words")).select("toxic", "words.*").toPandas()
    if found.empty:
        return None
    label = found.toxic.to_numpy(float)
    texts = Rows.of(list(found.own)).common()
    changes = [
        (np.setdiff1d(a, b), np.setdiff1d(b, a)) for a, b in zip(found.own, found.swapped, strict=True) if not np.array_equal(a, b)
    ]
    swaps = Rows.of([np.concatenate(x) for x in changes], [np.repeat([1.0, -1.0], [len(a), len(b)]) for a, b in changes])
    width = 1 << BITS
    # Toxic and other texts count equally, however rare the toxic ones are.
    share = max(label.mean(), 1 / len(label))
    weight = np.where(label == 1, 0.5 / share, 0.5 / max(1 - share, 1 / len(label)))

    def loss(w: np.ndarray) -> tuple[float, np.ndarray]:
        margin = texts.times(w[:-1]) + w[-1]
        error = weight * (1 / (1 + np.exp(-margin)) - label)
        change = swaps.times(w[:-1])
        value = np.mean(weight * (np.logaddexp(0, margin) - label * margin)) + fairness * (change @ change) / len(label)
        slope = texts.back(error, width) + 2 * fairness * swaps.back(change, width)
        return value, np.append(slope, error.sum()) / len(label)

    weights = fit_selected(loss, np.zeros(width + 1), np.arange(width + 1) == width, penalty)
    return ToxicityModel(weights[:-1], float(weights[-1]))


def toxicity_scores(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.7 on) for the whole text of every row of ``docs``.

    Null and empty texts get the score of a text without words; without a model every score is 0.
    """
    def score(texts: pd.Series) -> pd.Series:
        parts = [model.scores(data, bounds) for _, _, data, bounds in utf8_views(pa.array(texts, pa.string()))]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    found = F.lit(0.0) if model is None else F.pandas_udf(score, "double")("text")
    return docs.select("doc_id", found.alias("score")).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str, sample: int = 6000) -> DataFrame:
    """Toxicity of every document. A third is held out; at most ``sample`` of the others are learnt from."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    labels = labels.where(learns_from(F.col("doc_id")) & F.col("toxic").isNotNull())
    model = fit_toxicity_model(labelled_sample(docs, labels, sample))
    return toxicity_scores(docs, model).select("doc_id", (~learns_from(F.col("doc_id"))).alias("held_out"), "score", "predicted")


def labelled_sample(docs: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """``docs`` joined with at most ``sample`` rows of ``labels``: few enough to send to every task."""
    chosen = labels.orderBy(F.xxhash64("doc_id"), *[c for c in labels.columns if c != "doc_id"]).limit(sample)
    return docs.join(F.broadcast(chosen), "doc_id")
