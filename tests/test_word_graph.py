"""Word-graph operators on hand-worked cases and brute-force checks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sitelens.operators.graph import connected_components, cooccurrence_edges, k_core, node_degree
from sitelens.operators.rank import global_rank
from sitelens.plans.risk_text import word_graph

ROWS = [
    (1, "north", "<p>Crane failure delays concrete work.</p>"),
    (2, "north", "Concrete delays. Crane failure must stop 24 lifts."),
    (3, "south", None),
    (4, "south", "Permit."),
]


def _sheet(spark):
    return spark.createDataFrame(ROWS, "entry_id bigint, region string, risk_description string")


def test_edges_follow_pairing_and_weight_rules(spark):
    g = word_graph(_sheet(spark), min_degree=3)
    edges = {(r.src, r.dst): (r.weight, r.total_weight) for r in g.all_edges.collect()}
    assert len(edges) == 9
    assert edges[("crane", "failure")] == (2, 2)
    assert edges[("concrete", "delays")] == (1, 2)
    for e in [("crane", "delays"), ("crane", "stop"), ("concrete", "failure"), ("delays", "failure"),
              ("delays", "work"), ("failure", "lifts"), ("failure", "stop")]:
        assert edges[e] == (1, 1)
    assert ("concrete", "work") not in edges and ("lifts", "stop") not in edges


def test_degrees_and_single_pass_prune(spark):
    g = word_graph(_sheet(spark), min_degree=3)
    deg = {r.word: r.degree for r in node_degree(g.all_edges).collect()}
    assert deg == {"failure": 5, "delays": 4, "crane": 3, "concrete": 2, "stop": 2, "lifts": 1, "work": 1}
    kept = {(r.src, r.dst) for r in g.edges.collect()}
    assert kept == {("crane", "delays"), ("crane", "failure"), ("delays", "failure")}
    # One pass only: each survivor now has degree 2, below the cut, and stays.
    assert {r.word: r.degree for r in node_degree(g.edges).collect()} == {"crane": 2, "delays": 2, "failure": 2}


def test_null_profile_and_area_filter(spark):
    g = word_graph(_sheet(spark), min_degree=3)
    missing = {r.column_name: r.missing for r in g.null_profile.collect()}
    assert missing == {"entry_id": 0, "region": 0, "risk_description": 1}
    assert word_graph(_sheet(spark), area="south", min_degree=3).edges.count() == 0


def test_repeated_rows_count_each_time(spark):
    rows = ROWS + [ROWS[0]]
    g = word_graph(spark.createDataFrame(rows, "entry_id bigint, region string, risk_description string"), min_degree=1)
    edges = {(r.src, r.dst): (r.weight, r.total_weight) for r in g.all_edges.collect()}
    assert edges[("crane", "failure")] == (3, 3)


def _random_graph(seed, n_nodes=40, n_edges=90):
    rng = random.Random(seed)
    words = [f"w{i:02d}" for i in range(n_nodes)]
    edges = set()
    while len(edges) < n_edges:
        a, b = rng.choice(words), rng.choice(words)
        edges.add((min(a, b), max(a, b)))
    return sorted(edges)


def _edges_df(spark, edges):
    return spark.createDataFrame([(a, b, 1, 1) for a, b in edges], "src string, dst string, weight bigint, total_weight bigint")


def test_k_core_matches_brute_force(spark):
    for seed in range(3):
        edges = _random_graph(seed)
        k = 4
        cur = set(edges)
        while True:
            deg = {}
            for a, b in cur:
                deg[a] = deg.get(a, 0) + 1
                deg[b] = deg.get(b, 0) + 1
            low = {w for w, d in deg.items() if d < k}
            if not low:
                break
            cur = {(a, b) for a, b in cur if a not in low and b not in low}
        got = {(r.src, r.dst) for r in k_core(_edges_df(spark, edges), k).collect()}
        assert got == cur


def test_components_match_brute_force(spark):
    edges = _random_graph(7, n_nodes=60, n_edges=45) + [("zz", "zz")]
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    expect = {}
    for start in adj:
        seen, stack = {start}, [start]
        while stack:
            for n in adj[stack.pop()]:
                if n not in seen:
                    seen.add(n)
                    stack.append(n)
        expect[start] = (min(seen), len(seen))
    got = {r.word: (r.component, r.component_size) for r in connected_components(_edges_df(spark, edges)).collect()}
    assert got == expect


def test_global_rank_is_a_total_order(spark):
    rows = [(f"w{i}", i % 7) for i in range(500)]
    df = spark.createDataFrame(rows, "word string, degree bigint")
    got = sorted((r["rank"], r.degree, r.word) for r in global_rank(df, ["degree", "word"], partitions=5).collect())
    expect = sorted(rows, key=lambda t: (t[1], t[0]))
    assert [(d, w) for _, d, w in got] == [(d, w) for w, d in expect]
    assert [r for r, _, _ in got] == list(range(1, 501))


@pytest.mark.parametrize("key", ["bigint", "string"])
def test_the_later_order_of_a_pair_gives_its_weight(spark, key):
    # Places in visiting order at the limits of each number; "b a" comes once and last, "a b" twice.
    places = [((-(2**63), 2**30, 9), (-5, 0, 0)), ((-5, 7, 2**29), (-5, 8, 0)), ((3, 2, 1), (3, 2, 5)), ((2**63 - 2, 2**30, 7), (2**63 - 1, 0, 0))]
    if key == "string":
        places = [(("x", 2, 1), ("x", 2, 5)), (("x", 9, 1), ("y", 0, 0))]
    for early, late in places:
        rows = [(*early, 1, "a", "b"), (*early, 2, "a", "b"), (*late, 1, "b", "a")]
        pairs = spark.createDataFrame(rows, f"entry_id {key}, sent_pos int, i int, j int, a string, b string")
        assert [tuple(r) for r in cooccurrence_edges(pairs).collect()] == [("a", "b", 1, 3)]


def test_pairs_are_counted_without_sorting_them(spark):
    plan = cooccurrence_edges(spark.createDataFrame([], "entry_id bigint, sent_pos int, i int, j int, a string, b string"))
    assert "SortAggregate" not in plan._jdf.queryExecution().sparkPlan().toString()
