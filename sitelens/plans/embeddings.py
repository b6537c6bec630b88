"""Embedding jobs: store text vectors for reuse, and search sentences by embedding similarity.

The encoder is pluggable (``sitelens.ml.encoders``): a pretrained sentence encoder exported to ONNX,
or the offline hashed-word encoder by default. Dense search is exact: batches of sentences meet blocks
of phrases, each pair of them is scored in one task by matrix products, and only the best sentence per
phrase and batch leaves it. Neither table has to fit in one process.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.ml.encoders import text_vector_stages
from sitelens.operators.search import search_sentences
from sitelens.session import run_folder
from sitelens.sources.tables import read_table

RISK_TEXT_COLS = ["risk_description", "risk_driver", "risk_impact"]
SEARCH_DIM = 768
#: Sentences and phrases that meet in one task.
BATCH, BLOCK = 4096, 2048


def embed_column(df: DataFrame, text_col: str, out_col: str, encoder: dict | None) -> DataFrame:
    """``df`` with ``out_col`` = the encoder's vector of ``text_col`` as ``array<double>``."""
    model = Pipeline(stages=text_vector_stages(text_col, "__vec", encoder)).fit(df)
    return model.transform(df).withColumn(out_col, vector_to_array("__vec")).drop("__vec", "__vec__tokens")


def embed_risk_texts(spark: SparkSession, tables_dir: str, encoder: dict | None = None, out_dir: str | None = None) -> DataFrame:
    """Vectors of every description, driver and impact, one row per (entry_id, column), stored as Parquet."""
    reg = read_table(spark, tables_dir, "risk_register").dropDuplicates(["entry_id"])
    long = reg.select("entry_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")) for c in RISK_TEXT_COLS
    ])).alias("t")).select("entry_id", "t.column_name", "t.text").where(F.col("text").isNotNull())
    vecs = embed_column(long, "text", "vector", encoder or {"kind": "hashing", "dim": 256}).select("entry_id", "column_name", "vector")
    path = out_dir or run_folder(spark, "risk_text_vectors")
    vecs.write.parquet(path)
    return spark.read.parquet(path)


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _best_in_batch(cosine: bool):
    def best(sentences: pa.Table, queries: pa.Table) -> pa.Table:
        """The best sentence of a batch for each query of a block; none if no sentence qualifies."""
        at, scores = np.zeros(0, np.int64), np.zeros((2, 0))
        found = np.zeros(0, np.int64)
        if len(sentences) and len(queries):
            # In the order that decides ties, so the first of equal scores is the one to keep.
            order = pa.compute.sort_indices(sentences.select(["entry_id", "sent_pos"]), [("entry_id", "ascending"), ("sent_pos", "ascending")], null_placement="at_start")
            sentences = sentences.take(order)
            m, q = _vectors(sentences["vec"]), _vectors(queries["vec"])
            sizes = np.linalg.norm(m, axis=1)
            at, scores = np.zeros(len(q), np.int64), np.full((2, len(q)), np.inf)
            for a in range(0, len(q), 256):
                score = q[a : a + 256] @ m.T
                if cosine:
                    with np.errstate(divide="ignore", invalid="ignore"):
                        score = 1.0 - score / np.outer(np.linalg.norm(q[a : a + 256], axis=1), sizes)
                    rank = np.where(np.isfinite(score), np.round(score, 12), np.inf)
                else:
                    rank = np.where(score > 0, -np.round(score, 12), np.inf)
                rows, top = np.arange(len(score)), rank.argmin(axis=1)
                at[a : a + 256], scores[:, a : a + 256] = top, (rank[rows, top], score[rows, top])
            found = np.flatnonzero(scores[0] < np.inf)
        chosen = sentences.take(pa.array(at[found]))
        return pa.table({
            "query_id": queries["query_id"].take(pa.array(found)), "rank": scores[0, found],
            "entry_id": chosen["entry_id"], "sent_pos": chosen["sent_pos"], "score": scores[1, found],
        })

    return best


def dense_best_match(sentences: DataFrame, queries: DataFrame, metric: str = "cosine") -> DataFrame:
    """(query_id, entry_id, sent_pos, score) of the best sentence per query by dense vectors.

    ``sentences`` has (entry_id, sent_pos, vec) and ``queries`` (query_id, vec), vec ``array<double>``.
    Cosine keeps the smallest distance (zero vectors excluded); dot keeps the largest positive score.
    Ties go to the smallest (entry_id, sent_pos).
    """
    batches, blocks = (max(1, math.ceil(df.count() / size)) for df, size in ((sentences, BATCH), (queries, BLOCK)))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    dealt = lambda n, *keys: F.pmod(F.xxhash64(*keys), F.lit(n))
    sentences = sentences.select(dealt(batches, "entry_id", "sent_pos").alias("batch"), every(blocks).alias("block"), "entry_id", "sent_pos", "vec")
    queries = queries.select(every(batches).alias("batch"), dealt(blocks, "query_id").alias("block"), "query_id", "vec")
    kind = {f.name: f.dataType.simpleString() for f in [*sentences.schema, *queries.schema]}
    best = sentences.groupBy("batch", "block").cogroup(queries.groupBy("batch", "block")).applyInArrow(
        _best_in_batch(metric == "cosine"),
        f"query_id {kind['query_id']}, rank double, entry_id {kind['entry_id']}, sent_pos {kind['sent_pos']}, score double",
    )
    key = F.struct("rank", "entry_id", "sent_pos", "score")
    return best.groupBy("query_id").agg(F.min(key).alias("b")).select("query_id", "b.entry_id", "b.sent_pos", "b.score")


def sentence_search_encoder(spark: SparkSession, tables_dir: str, encoder: dict | None = None, metric: str = "cosine") -> DataFrame:
    """Best sentence per phrase by an embedding model (offline hashed words unless ``encoder`` is given)."""
    enc = encoder or {"kind": "hashing", "dim": SEARCH_DIM}
    reg = read_table(spark, tables_dir, "risk_register")
    sents = search_sentences(reg, "risk_description")
    phrases = read_table(spark, tables_dir, "search_phrases").select(F.col("phrase_id").alias("query_id"), F.col("phrase").alias("sentence"))
    fitted = Pipeline(stages=text_vector_stages("sentence", "__vec", enc)).fit(phrases)

    def vec(df):
        return fitted.transform(df).withColumn("vec", vector_to_array("__vec"))

    best = dense_best_match(vec(sents).select("entry_id", "sent_pos", "vec"), vec(phrases).select("query_id", "vec"), metric)
    return best.join(sents, ["entry_id", "sent_pos"]).select(
        F.col("query_id").alias("phrase_id"), "entry_id", "sent_pos", "sentence", F.lit(metric).alias("metric"), "score"
    )
