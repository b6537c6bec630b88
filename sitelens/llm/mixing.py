"""Mixing of sources to target weights by capped water-filling, in DataFrame operations only.

Every source gets a share of the word budget in proportion to its weight. A source whose share is above
``max_epochs`` times its own size is clamped there, and what it can't take is shared out again by weight,
until no source is above its cap. A target of 2.4 epochs means two whole repetitions of every document
and a third one of a random 0.4 of the source, measured in words: documents are put in a seeded random
order and taken while they fit. Those that still fit the gap are tried twice more, and last one document
is repeated that fills it best.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.common import documents, staged
from sitelens.llm.ranking import running_total

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """``sources`` (source, source_size, weight) with each one's target in words.

    ``budget`` must not exceed ``max_epochs`` times the total size; if it does, every source is clamped.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0  # words per unit of weight
    while True:
        clamped = cap <= F.col("weight") * level
        left, weight = sources.agg(F.lit(budget) - F.sum(F.when(clamped, cap).otherwise(0.0)), F.sum(F.when(~clamped, F.col("weight")))).first()
        if not weight or left / weight <= level:
            return sources.withColumn("target", F.when(clamped, cap).otherwise(F.col("weight") * level))
        level = left / weight


def mix_sources(sized: DataFrame, weights: DataFrame, max_epochs: float = 3.0, seed: int = 11) -> DataFrame:
    """``sized`` (doc_id, source, size) with source_size, target and copies, how often the mix has a document.

    ``weights`` gives a positive weight to every source (source, weight); a null source is a source of its
    own. The budget is the total size. Documents of size 0 are repeated like the others of their source.
    Repeated rows of one doc_id share one fate. Reruns with the same seed agree.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = staged(sources.join(weights, sources.source.eqNullSafe(weights.source)).select(sources.source, "source_size", "weight"), "mix-sources")
    budget = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = staged(source_targets(sources, budget, max_epochs), "mix-targets")
    per_epoch = F.greatest("source_size", F.lit(1))
    plan = targets.select(
        F.col("source").alias("of_source"), "source_size", "target", F.floor(F.col("target") / per_epoch).cast("int").alias("whole"),
        (F.col("target") - F.floor(F.col("target") / per_epoch) * F.col("source_size")).alias("wanted"),
    )
    known = sized.join(plan, sized.source.eqNullSafe(plan.of_source)).drop("of_source")
    known = known.withColumns({"place": F.xxhash64(F.lit(seed), "doc_id"), "gap": F.col("wanted"), "extra": F.lit(0)})
    for _ in range(3):
        open_ = (F.col("extra") == 0) & (F.col("size") <= F.col("gap"))
        known = running_total(known.withColumn("asked", F.when(open_, F.col("size")).otherwise(0)), "source", ["place", "doc_id"], "asked", "before")
        known = known.withColumn("extra", F.when(open_ & (F.col("before") + F.col("size") <= F.col("gap")), 1).otherwise(F.col("extra")))
        left = known.groupBy("source").agg((F.max("wanted") - F.sum(F.col("extra") * F.col("size"))).alias("gap"))
        left = left.withColumnRenamed("source", "left_source")
        known = staged(known.drop("gap", "before", "asked").join(left, known.source.eqNullSafe(left.left_source)).drop("left_source"), "mix-order")
    once_more = (F.col("size") > 0) & (F.col("size") <= F.col("gap")) & (F.col("whole") + F.col("extra") + 1 <= max_epochs)
    filler = known.where(once_more).groupBy("source").agg(F.max_by("doc_id", F.struct("size", "place")).alias("doc_id"))
    copies = F.col("whole") + F.col("extra") + F.coalesce("fills", F.lit(0))
    return known.join(filler.select("doc_id", F.lit(1).alias("fills")), "doc_id", "left").select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )


def cycled_weights(sized: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """(source, weight): the sources in code-point order, null last, take ``weights`` in turn."""
    names = sized.select("source").distinct().select("source", F.lit(1).alias("one"), F.col("source").isNull().alias("unnamed"))
    ranked = running_total(names, None, ["unnamed", "source"], "one", "rank")
    return ranked.select("source", F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int")).alias("weight"))


def sized_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size): words of each text; 0 if it is null."""
    return staged(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each document; sources weigh 5, 2 and 1 in turn."""
    sized = sized_documents(documents(spark, tables_dir))
    mixed = mix_sources(sized, cycled_weights(sized, (5, 2, 1)))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
