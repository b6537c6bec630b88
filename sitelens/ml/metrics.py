"""Evaluation aggregates: regression error and per-class classification reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rmse(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: root mean squared error."""
    return df.agg(F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2))).alias("rmse"))


def classification_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """(class, precision, recall, f1, support) per class, then 'accuracy', 'macro avg' and
    'weighted avg' rows. An undefined ratio is 0. Built from the (label, prediction) count table,
    which has at most classes^2 rows."""
    pairs = df.groupBy(F.col(label).alias("y"), F.col(prediction).alias("p")).agg(F.count(F.lit(1)).alias("n"))
    hits = pairs.where(F.col("y") == F.col("p")).select(F.col("y").alias("c"), F.col("n").alias("tp"))
    support = pairs.groupBy(F.col("y").alias("c")).agg(F.sum("n").alias("support"))
    predicted = pairs.groupBy(F.col("p").alias("c")).agg(F.sum("n").alias("predicted"))
    per = (
        support.join(predicted, "c", "full").join(hits, "c", "left")
        .select("c", *[F.coalesce(F.col(x), F.lit(0)).alias(x) for x in ["tp", "support", "predicted"]])
    )
    prec = F.coalesce(F.try_divide(F.col("tp"), F.col("predicted")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    per = per.select(F.col("c").cast("string").alias("class"), prec.alias("precision"), rec.alias("recall"), "support", "tp")
    per = per.withColumn("f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)))
    whole = Window.partitionBy()
    total = F.sum("support").over(whole)
    summary = per.select(
        F.lit(1).alias("k"), "precision", "recall", "f1", "support", "tp",
        (F.sum("tp").over(whole) / total).alias("acc"), total.alias("total"),
    )
    agg = summary.groupBy("k").agg(
        F.first("acc").alias("acc"), F.first("total").alias("total"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"),
    )
    def row(name, p, r, f):
        return F.struct(F.lit(name).alias("class"), F.col(p).alias("precision"), F.col(r).alias("recall"),
                        F.col(f).alias("f1"), F.col("total").alias("support"))

    rows = agg.select(F.explode(F.array(
        row("accuracy", "acc", "acc", "acc"), row("macro avg", "mp", "mr", "mf"), row("weighted avg", "wp", "wr", "wf"),
    )).alias("r")).select("r.*")
    return per.select("class", "precision", "recall", "f1", F.col("support").cast("bigint")).unionByName(
        rows.select("class", "precision", "recall", "f1", F.col("support").cast("bigint"))
    )
