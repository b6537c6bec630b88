"""Rejects, quarantined rows and reports that jobs write beside their results."""

from __future__ import annotations

from pyspark.sql import functions as F

from sitelens.plans.requests import score_request_batch
from sitelens.plans.risk_text import risk_word_graph
from sitelens.plans.schedules import outline_date_quality
from sitelens.sources.tables import read_table


def test_word_graph_nodes_are_the_ends_of_its_edges(spark, data_root, scratch):
    edges = risk_word_graph(spark, f"{data_root}/sf0.001", scratch)
    ends = edges.select(F.explode(F.array("src", "dst")).alias("word")).distinct()
    nodes = spark.read.parquet(f"{scratch}/nodes")
    assert nodes.count() > 0 and ends.join(nodes, "word", "left_anti").isEmpty()
    assert not spark.read.parquet(f"{scratch}/null_profile").isEmpty()


def test_rows_with_date_problems_are_quarantined_whole(spark, data_root, scratch):
    found = outline_date_quality(spark, f"{data_root}/sf0.001", scratch)
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    tasks = read_table(spark, f"{data_root}/sf0.001", "outline_tasks")
    assert quarantine.count() == found.count() > 0
    assert quarantine.select(tasks.columns).exceptAll(tasks).isEmpty()


def test_every_request_is_answered_or_rejected(spark, data_root, scratch):
    answered = score_request_batch(spark, f"{data_root}/sf0.001", scratch).count()
    rejects = spark.read.parquet(f"{scratch}/rejects")
    assert rejects.where("reason is null").isEmpty()
    assert answered + rejects.count() == read_table(spark, f"{data_root}/sf0.001", "score_requests").count()
