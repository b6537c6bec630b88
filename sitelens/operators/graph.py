"""Word co-occurrence graphs as edge and node DataFrames.

Pairs come from a map-side ``explode`` over each sentence's token array; counting is a hash
aggregate with partial (map-side) combine, so a very common pair never lands whole on one task.
Iterative operators (k-core, connected components) cut lineage with reliable checkpoints.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.session import cut_lineage


def _pairs_expr(tokens: Column, n_gram: int) -> Column:
    """Array of structs (a, b, i, j) for the W2 pairing rule, i and j 0- and 1-based."""
    n = F.size(tokens)
    short = F.flatten(
        F.transform(
            F.sequence(F.lit(0), n - 2),
            lambda i: F.transform(
                F.sequence(i + 1, n - 1),
                lambda k: F.struct(
                    tokens[i].alias("a"), tokens[k].alias("b"), i.alias("i"), (k - i).alias("j")
                ),
            ),
        )
    )
    long = F.flatten(
        F.transform(
            F.sequence(F.lit(0), n - n_gram - 1),
            lambda i: F.transform(
                F.sequence(F.lit(1), F.lit(n_gram)),
                lambda j: F.struct(
                    tokens[i].alias("a"), tokens[i + j].alias("b"), i.alias("i"), j.alias("j")
                ),
            ),
        )
    )
    return F.when(n < 2, F.array()).when(n <= n_gram, short).otherwise(long)


def word_pairs(sentences: DataFrame, n_gram: int = 2, order_cols=("entry_id", "sent_pos")) -> DataFrame:
    """One row per emitted ordered pair (a, b) with the visiting order (order_cols..., i, j).

    Rule: for n tokens, if n <= n_gram every pair i < k; otherwise (w[i], w[i+j]) for
    0 <= i < n - n_gram and 1 <= j <= n_gram, so pairs among the last n_gram words are never made.
    Needs a ``tokens`` array column; runs without a shuffle.
    """
    p = F.explode(_pairs_expr(F.col("tokens"), n_gram)).alias("p")
    return sentences.select(*order_cols, p).select(
        *order_cols, "p.a", "p.b", "p.i", "p.j"
    )


def _visit(pairs: DataFrame, order_cols) -> Column:
    """The place of a pair in the visiting order. The two orders of a pair start at different words, so ``j`` isn't needed.

    The numbers of the row and the sentence are joined to one decimal number. Spark keeps its maximum in a hash table of the
    distinct pairs; for a struct, which other kinds of keys need, it sorts all pairs, in memory that grows with the text.
    """
    if [dict(pairs.dtypes)[c] for c in order_cols] != ["bigint", "int"]:
        return F.struct(*order_cols, "i")
    row, sentence = (F.coalesce(F.col(c).cast("bigint"), F.lit(least)) for c, least in zip(order_cols, (-(2**63), 0)))
    within = F.shiftleft(sentence, 31) + F.col("i")
    return row.cast("decimal(19,0)") * F.lit(2**62).cast("decimal(19,0)") + within.cast("decimal(19,0)")


def cooccurrence_edges(pairs: DataFrame, order_cols=("entry_id", "sent_pos"), weight_col: str | None = None) -> DataFrame:
    """Undirected edges (src <= dst, weight, total_weight) from ordered pairs.

    Each order keeps its own count; ``weight`` is the count of the order whose last occurrence (by the
    visiting order) is later, ``total_weight`` the sum of both orders. ``weight_col`` weighs each pair.
    """
    cnt = F.sum(weight_col).cast("bigint") if weight_col else F.count(F.lit(1))
    directed = pairs.groupBy("a", "b").agg(cnt.alias("n"), F.max(_visit(pairs, order_cols)).alias("last"))
    return directed.groupBy(
        F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")
    ).agg(
        F.max_by("n", "last").cast("bigint").alias("weight"),
        F.sum("n").cast("bigint").alias("total_weight"),
    )


def node_degree(edges: DataFrame) -> DataFrame:
    """(word, degree): distinct neighbours of each word; a self-loop adds 2."""
    return (
        edges.select(F.explode(F.array("src", "dst")).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("degree"))
    )


def restrict_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges whose two ends are both in ``nodes`` (a ``word`` column); two semi-joins."""
    keep = nodes.select("word")
    return edges.join(keep.withColumnRenamed("word", "src"), "src", "left_semi").join(
        keep.withColumnRenamed("word", "dst"), "dst", "left_semi"
    ).select("src", "dst", "weight", "total_weight")


class PrunedGraph(NamedTuple):
    nodes: DataFrame  # (word, degree) of the surviving nodes, degree before pruning
    edges: DataFrame  # surviving edges


def prune_by_degree(edges: DataFrame, min_degree: int = 10) -> PrunedGraph:
    """One pass: drop nodes of degree below ``min_degree`` and their edges. Survivors are not re-checked."""
    nodes = node_degree(edges).where(F.col("degree") >= min_degree)
    return PrunedGraph(nodes, restrict_edges(edges, nodes))


def k_core(edges: DataFrame, k: int = 10) -> DataFrame:
    """Edges of the k-core: repeat the degree cut until every remaining node has degree >= k.

    Each round is one aggregation and two semi-joins; the edge set is checkpointed every round so the
    plan stays short however many rounds the graph needs.
    """
    current = cut_lineage(edges)
    while True:
        low = node_degree(current).where(F.col("degree") < k)
        if low.isEmpty():
            return current
        low_words = low.select("word")
        current = cut_lineage(
            current.join(low_words.withColumnRenamed("word", "src"), "src", "left_anti")
            .join(low_words.withColumnRenamed("word", "dst"), "dst", "left_anti")
            .select("src", "dst", "weight", "total_weight")
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """(word, component, component_size) for every end of an edge; component = smallest word reached.

    Min-label propagation with pointer jumping: each round a node takes the smallest label among itself
    and its neighbours, then the label of its label. The number of rounds grows with the logarithm of
    the diameter in practice. Labels are checkpointed each round.
    """
    links = edges.where(F.col("src") != F.col("dst")).select("src", "dst")
    both = cut_lineage(
        links.select(F.col("src").alias("u"), F.col("dst").alias("v"))
        .union(links.select(F.col("dst").alias("u"), F.col("src").alias("v")))
        .distinct()
    )
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("word")).distinct()
    labels = cut_lineage(nodes.select("word", F.col("word").alias("label")))
    while True:
        nb = (
            both.join(labels.withColumnRenamed("word", "v"), "v")
            .groupBy(F.col("u").alias("word"))
            .agg(F.min("label").alias("nb_label"))
        )
        step = labels.join(nb, "word", "left").select(
            "word", F.least("label", F.coalesce("nb_label", "label")).alias("label")
        )
        jumped = (
            step.alias("x")
            .join(step.alias("y"), F.col("x.label") == F.col("y.word"), "left")
            .select(
                F.col("x.word").alias("word"),
                F.least(F.col("x.label"), F.coalesce(F.col("y.label"), F.col("x.label"))).alias("label"),
            )
        )
        new_labels = cut_lineage(jumped)
        changed = new_labels.join(labels.withColumnRenamed("label", "old"), "word").where(
            F.col("label") != F.col("old")
        )
        labels = new_labels
        if changed.isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "word", F.col("label").alias("component"), F.col("component_size").cast("bigint")
    )


def graph_view(pruned: PrunedGraph) -> DataFrame:
    """Drawing data per surviving node: degree before and after pruning, size and summed edge width."""
    after = node_degree(pruned.edges)
    widths = (
        pruned.edges.select(
            F.explode(
                F.when(F.col("src") == F.col("dst"), F.array("src")).otherwise(F.array("src", "dst"))
            ).alias("word"),
            (F.col("weight") * 2).alias("w"),
        )
        .groupBy("word")
        .agg(F.sum("w").alias("width_sum"))
    )
    deg = F.coalesce(F.col("degree_after"), F.lit(0)).cast("bigint")
    return (
        pruned.nodes.select("word", F.col("degree").cast("bigint").alias("degree_before"))
        .join(after.withColumnRenamed("degree", "degree_after"), "word", "left")
        .join(widths, "word", "left")
        .select(
            "word",
            "degree_before",
            deg.alias("degree"),
            (deg * 10).alias("size"),
            F.coalesce(F.col("width_sum"), F.lit(0)).cast("bigint").alias("width_sum"),
        )
    )
