"""Balanced label propagation: documents into shards of equal size, linked ones together.

Linked documents start in random shards. In each round every group of linked documents looks up where
most of its members are, among the shards with room, and the members not settled yet move there until
the shard's quota is full; whoever finds no room tries again in the next round, with the shards left.
Documents without links fill the remaining places, so row counts differ by one at most. All steps are
joins, aggregations and range sorts; only one number per shard reaches the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.common import documents, staged
from sitelens.llm.ranking import running_total


def balanced_shards(nodes: DataFrame, shards: int) -> DataFrame:
    """``nodes`` (doc_id, link, …) with a shard from 0 to ``shards`` - 1 and a slot, gapless from 0, within it.

    Documents with equal ``link`` are linked; a null link joins nothing. Each shard gets its even part of
    all rows. A group is split only where a shard is full. doc_id must be unique.
    """
    rows = nodes.count()
    room = [rows // shards + (s < rows % shards) for s in range(shards)]
    groups = nodes.where("link is not null").groupBy("link").agg(F.count("*").alias("members")).where("members > 1")
    waiting = staged(
        nodes.join(groups, "link").select("doc_id", "link", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(1).alias("one")),
        "shard-links",
    )
    settled = None
    while not waiting.isEmpty():
        everyone = waiting.select("link", "shard") if settled is None else waiting.select("link", "shard").unionByName(settled.select("link", "shard"))
        free = F.array(*map(F.lit, room))
        votes = everyone.groupBy("link", "shard").agg(F.count("*").alias("votes")).where(F.get(free, "shard") > 0)
        wishes = votes.groupBy("link").agg(F.max_by("shard", F.struct("votes", F.xxhash64("link", "shard"))).alias("wish"))
        fullest = max(range(shards), key=room.__getitem__)
        asking = waiting.join(wishes, "link", "left").withColumn("wish", F.coalesce("wish", F.lit(fullest)))
        queued = staged(running_total(asking, "wish", ["link", "doc_id"], "one", "before"), "shard-queue")
        fits = F.col("before") < F.get(free, "wish")
        moved = queued.where(fits).select("doc_id", "link", F.col("wish").alias("shard"))
        for shard, taken in moved.groupBy("shard").count().collect():
            room[shard] -= taken
        settled = moved if settled is None else settled.unionByName(moved)
        waiting = queued.where(~fits).select("doc_id", "link", "shard", "one")
    single = nodes if settled is None else nodes.join(settled, "doc_id", "left_anti")
    ranked = running_total(single.select("doc_id", F.xxhash64("doc_id").alias("place"), F.lit(1).alias("one")), None, ["place", "doc_id"], "one", "before")
    shard = F.lit(shards - 1)
    for s, end in reversed(list(enumerate(accumulate(room)))):
        shard = F.when(F.col("before") < end, s).otherwise(shard)
    placed = ranked.select("doc_id", shard.alias("shard"))
    placed = placed if settled is None else placed.unionByName(settled.select("doc_id", "shard"))
    return running_total(nodes.join(placed, "doc_id").withColumn("one", F.lit(1)), "shard", ["doc_id"], "one", "slot").drop("one")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts; documents with equal texts are linked."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    nodes = documents(spark, tables_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text, F.octet_length(text)).alias("link")
    )
    return balanced_shards(staged(nodes, "shard-documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )
