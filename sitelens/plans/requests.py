"""Batch jobs over the scoring-request log: answers, rejects, delays and volumes."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.plans.risk_models import fit_serving_model
from sitelens.session import run_folder
from sitelens.sources.tables import read_table, write_outputs
from sitelens.streaming.requests import (
    good_requests,
    latency_quantiles,
    parse_requests,
    rejected_requests,
    score_requests,
)

# Exact-neighbour regression on the category one-hot and the text vector: a request repeating a known
# (category, text) gets the mean rating of those entries, others a linear model's estimate.
REQUEST_MODEL_METHOD = "NEIGHBOUR"
REQUEST_TEXT_ENCODER = {"kind": "hashing", "dim": 256}


def train_request_model(spark: SparkSession, tables_dir: str, method: str = REQUEST_MODEL_METHOD) -> str:
    """Fit the one-category-plus-text scorer the request handler uses on all cleaned register rows;
    returns its saved path."""
    reg = read_table(spark, tables_dir, "risk_register")
    return fit_serving_model(spark, reg, method, encoder=REQUEST_TEXT_ENCODER, category_cols=["risk_category"],
                             text_cols=["risk_description"])


def answer_requests(model_path: str, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(scores, rejects) for a batch of requests with the saved model (loaded once)."""
    parsed = parse_requests(requests)
    return score_requests(PipelineModel.load(model_path), good_requests(parsed)), rejected_requests(parsed)


def score_request_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answers to every well-formed request in the log; retries are answered again.

    Malformed requests are written with their reason to ``rejects`` under ``out_dir``, a new run folder if not given.
    """
    path = train_request_model(spark, tables_dir)
    scores, rejects = answer_requests(path, read_table(spark, tables_dir, "score_requests"))
    write_outputs({"rejects": rejects}, out_dir or run_folder(spark, "scored_requests"))
    return scores


def request_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th-percentile delivery delay per day of sending."""
    return latency_quantiles(read_table(spark, tables_dir, "score_requests"))


# Equivalent SQL (DuckDB) for the request-log jobs whose result is exact.
REQUEST_VOLUME_PER_HOUR_SQL = """
WITH per_id AS (
  SELECT date_trunc('hour', sent_at) AS w, request_id, count(*) AS n, min(received_at) AS fr, min(sent_at) AS s
  FROM score_requests GROUP BY 1, 2)
SELECT w AS window_start, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_requests,
       (count(*) FILTER (WHERE epoch_us(fr) - epoch_us(s) > 600000000))::BIGINT AS n_late
FROM per_id GROUP BY 1
"""

REQUEST_STREAM_DEDUP_SQL = """
SELECT request_id, min(sent_at) AS sent_at, min(received_at) AS first_received_at, count(*)::BIGINT AS n_received
FROM score_requests GROUP BY request_id
"""

REQUEST_STREAM_QUARANTINE_SQL = """
WITH p AS (SELECT request_id, received_at, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM score_requests)
SELECT request_id, received_at, j->>'$.data' AS data, j->>'$.nlpData' AS nlp_data FROM p
WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j->'$.nlpData') = 'VARCHAR'
"""
