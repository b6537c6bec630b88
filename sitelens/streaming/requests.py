"""Risk-scoring requests: JSON ``{"data": category, "nlpData": text}`` in, ``{"score": x}`` out.

The same parsing and scoring expressions serve a batch table and a stream. Streams read in arrival
order with ``maxFilesPerTrigger``, keep their progress in a checkpoint, and write to append-only
file sinks, so a stopped query restarts where it left off without loss or doubles.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.dates import as_utc_instant, micros_between, utc_wall_clock

REQUEST_SCHEMA = "request_id string, sent_at timestamp_ntz, received_at timestamp_ntz, body string"


def parse_requests(df: DataFrame) -> DataFrame:
    """Adds ``data``, ``nlp_data`` and ``reason`` (null for a good request).

    Good: the body is a JSON object whose nlpData is a non-null string; data may be a string or
    null. Otherwise reason is 'not_json' (not a JSON object) or 'no_text'.
    """
    v = F.try_parse_json(F.col("body"))
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    text = F.try_variant_get(v, "$.nlpData", "variant")
    text_ok = F.coalesce(F.schema_of_variant(text) == "STRING", F.lit(False))
    reason = F.when(~is_object, F.lit("not_json")).when(~text_ok, F.lit("no_text"))
    return df.select(
        "*",
        F.try_variant_get(v, "$.data", "string").alias("data"),
        F.when(text_ok, F.try_variant_get(v, "$.nlpData", "string")).alias("nlp_data"),
        reason.alias("reason"),
    )


def good_requests(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("request_id", "received_at", "data", "nlp_data")


def rejected_requests(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("request_id", "received_at", "body", "reason")


def score_requests(model: PipelineModel, good: DataFrame, category_col: str = "risk_category",
                   text_col: str = "risk_description") -> DataFrame:
    """(request_id, received_at, score, reply) for parsed good requests; stateless per row."""
    renamed = good.select("request_id", "received_at", F.col("data").alias(category_col), F.col("nlp_data").alias(text_col))
    scored = model.transform(renamed)
    return scored.select(
        "request_id", "received_at", F.col("prediction").alias("score"),
        F.to_json(F.struct(F.col("prediction").alias("score"))).alias("reply"),
    )


def request_source(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """A stream of request files (Parquet) in file-name order, one file per micro-batch by default."""
    return spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)


def run_to_end(query) -> None:
    """Block until an ``availableNow`` query has consumed everything, then stop it."""
    query.awaitTermination()
    query.stop()


def score_request_stream(spark: SparkSession, model_path: str, source: str, sink: str, rejects: str,
                         checkpoint: str, files_per_trigger: int = 1) -> None:
    """Score requests as they arrive; scores and rejects go to append-only Parquet sinks.

    The model is loaded once when the query starts; each micro-batch is transformed in the JVM.
    Run with ``availableNow`` so it processes what has arrived and stops; restarting with the same
    checkpoint resumes after the last committed batch.
    """
    model = PipelineModel.load(model_path)
    parsed = parse_requests(request_source(spark, source, files_per_trigger))
    q1 = (score_requests(model, good_requests(parsed)).writeStream.format("parquet").option("path", sink)
          .option("checkpointLocation", f"{checkpoint}/scores").outputMode("append").trigger(availableNow=True).start())
    q2 = (rejected_requests(parsed).writeStream.format("parquet").option("path", rejects)
          .option("checkpointLocation", f"{checkpoint}/rejects").outputMode("append").trigger(availableNow=True).start())
    run_to_end(q1)
    run_to_end(q2)


def quarantine_stream(spark: SparkSession, source: str, good_sink: str, quarantine_sink: str, checkpoint: str,
                      files_per_trigger: int = 1) -> None:
    """Validate requests as a stream: good ones parsed to one sink, malformed ones with a reason to
    a quarantine sink. Two queries with their own checkpoints; each file sink commits exactly once
    per batch."""
    parsed = parse_requests(request_source(spark, source, files_per_trigger))
    q1 = (good_requests(parsed).writeStream.format("parquet").option("path", good_sink)
          .option("checkpointLocation", f"{checkpoint}/good").trigger(availableNow=True).start())
    q2 = (rejected_requests(parsed).writeStream.format("parquet").option("path", quarantine_sink)
          .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(availableNow=True).start())
    run_to_end(q1)
    run_to_end(q2)


def dedup_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, retry_window: str = "1 minute",
                 files_per_trigger: int = 1) -> None:
    """First arrival per request id, with the number of arrivals, from a stream in arrival order.

    Retries arrive within ``retry_window`` of the first, so arrivals of one id form one session
    window (gap = window + 1 s) on received_at; the watermark lets Spark close the session, emit its
    row once and drop its state, so state stays bounded by the ids seen in the last window.
    """
    gap = f"{_seconds(retry_window) + 1} seconds"
    s = request_source(spark, source, files_per_trigger).withColumn("received_ts", as_utc_instant(F.col("received_at")))
    out = (
        s.withWatermark("received_ts", retry_window)
        .groupBy(F.session_window("received_ts", gap), "request_id")
        .agg(F.min("sent_at").alias("sent_at"), F.min("received_at").alias("first_received_at"),
             F.count(F.lit(1)).alias("n_received"))
        .select("request_id", "sent_at", "first_received_at", "n_received")
    )
    q = (out.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    run_to_end(q)


def volume_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, lateness: str = "2 days",
                  late_after_seconds: int = 600, files_per_trigger: int = 1) -> None:
    """Hourly request volume by send time, counting rows that arrive up to ``lateness`` late.

    Stage one groups by (hour window, request_id) to count rows and find each id's first arrival;
    stage two counts rows, distinct ids and late ids per window. Both are event-time aggregations on
    sent_at with the same watermark, so each window is emitted once when it can no longer change.
    """
    s = request_source(spark, source, files_per_trigger).withColumn("sent_ts", as_utc_instant(F.col("sent_at")))
    per_id = (
        s.withWatermark("sent_ts", lateness)
        .groupBy(F.window("sent_ts", "1 hour").alias("w"), "request_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("received_at").alias("first_received"), F.min("sent_at").alias("sent_at"))
    )
    late = micros_between(F.col("sent_at"), F.col("first_received")) > late_after_seconds * 1_000_000
    per_window = per_id.groupBy("w").agg(
        F.sum("rows").alias("n_rows"), F.count(F.lit(1)).alias("n_requests"), F.count_if(late).alias("n_late")
    ).select(utc_wall_clock(F.col("w.start")).alias("window_start"), "n_rows", "n_requests", "n_late")
    q = (per_window.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    run_to_end(q)


def _seconds(text: str) -> int:
    n, unit = text.split()
    return int(n) * {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}[unit]


def hourly_volume(df: DataFrame, late_after_seconds: int = 600) -> DataFrame:
    """Batch form of :func:`volume_stream` over a whole table."""
    per_id = df.groupBy(F.date_trunc("hour", F.col("sent_at")).alias("window_start"), "request_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("received_at").alias("first_received"), F.min("sent_at").alias("sent_at")
    )
    late = micros_between(F.col("sent_at"), F.col("first_received")) > late_after_seconds * 1_000_000
    return per_id.groupBy("window_start").agg(
        F.sum("rows").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_requests"), F.count_if(late).alias("n_late")
    ).select(F.col("window_start").cast("timestamp_ntz").alias("window_start"), "n_rows", "n_requests", "n_late")


def latency_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per sent_at day: exact row count and approximate median and 95th-percentile delivery delay."""
    delay = micros_between(F.col("sent_at"), F.col("received_at")) / 1e6
    q = F.percentile_approx(delay, [0.5, 0.95], accuracy)
    return df.groupBy(F.to_date("sent_at").alias("day")).agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )
