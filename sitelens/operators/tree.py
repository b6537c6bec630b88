"""Parent-link trees (WBS) as edge DataFrames: cycles, ancestor paths and subtree roll-ups.

Trees are keyed by ``group`` columns, and nodes of different groups never meet. A tree comes from one file, so one
task can hold it: Spark deals the trees out, and each is walked where it lies, in one pass and one shuffle however
deep it is. A node's ancestors are put together from those of its parent.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType


def first_parent_links(nodes: DataFrame, group: Sequence[str], node: str, parent: str, order: str) -> DataFrame:
    """(group..., node, parent): each distinct node id with the parent of its first-listed row."""
    first = F.min(F.struct(F.col(order), F.col(parent).alias("p")))
    return (
        nodes.where(F.col(node).isNotNull())
        .groupBy(*group, F.col(node).alias("node"))
        .agg(first.alias("f"))
        .select(*group, "node", F.col("f.p").alias("parent"))
    )


def climb(parents: dict[str, str | None]) -> tuple[dict[str, list[str] | None], list[list[str]]]:
    """The ancestors of every node, nearest first (None if they run into a cycle), and all cycles."""
    ancestors: dict[str, list[str] | None] = {}
    cycles = []
    for node in parents:
        trail, place = [], {}
        while node in parents and node not in ancestors and node not in place:
            place[node] = len(trail)
            trail.append(node)
            node = parents[node]
        if node in place:
            cycles.append(trail[place[node] :])
        looped = node in place or (node in ancestors and ancestors[node] is None)
        for below in reversed(trail):
            up = parents[below]
            ancestors[below] = None if looped else [] if up is None else [up, *ancestors.get(up, ())]
    return ancestors, cycles


def _walk(links: DataFrame, group: Sequence[str]) -> DataFrame:
    """(group..., node, ancestors, cycle_ids): cycle_ids (sorted) stand at the first node of a cycle, and are null elsewhere."""
    texts = ArrayType(StringType())
    keys = list(links.select(*group).schema)
    schema = StructType([*keys, StructField("node", StringType()), StructField("ancestors", texts), StructField("cycle_ids", texts)])

    def walk(key: tuple, tree: pa.Table) -> pa.Table:
        nodes = tree.column("node").to_pylist()
        ancestors, found = climb(dict(zip(nodes, tree.column("parent").to_pylist())))
        cycles = {min(c): sorted(c) for c in found}
        columns = [pa.array([ancestors[n] for n in nodes], pa.list_(pa.string())), pa.array([cycles.get(n) for n in nodes], pa.list_(pa.string()))]
        return pa.Table.from_arrays([*(tree.column(k.name) for k in keys), tree.column("node"), *columns], names=schema.names)

    return links.groupBy(*group).applyInArrow(walk, schema)


def cycles(links: DataFrame, group: Sequence[str]) -> DataFrame:
    """(group..., cycle_ids sorted as text, cycle_length) for every cycle of parent links."""
    found = _walk(links, group).where(F.col("cycle_ids").isNotNull())
    return found.select(*group, "cycle_ids", F.size("cycle_ids").alias("cycle_length"))


def ancestor_paths(links: DataFrame, group: Sequence[str]) -> DataFrame:
    """(group..., node, ancestors, dotted_path, depth, in_cycle) for every node.

    ``ancestors`` lists parent ids nearest first, ending at the root, plus the root's parent id
    when that id is not a node; a null parent ends it. ``dotted_path`` joins them root first; an
    empty path is the node's own id with depth 0. Nodes whose chain reaches a cycle get null
    path, ancestors and depth, and in_cycle true.
    """
    known = F.col("ancestors").isNotNull()
    path = F.when(F.size("ancestors") == 0, F.col("node")).otherwise(F.array_join(F.reverse("ancestors"), "."))
    return _walk(links, group).select(
        *group, "node", "ancestors", F.when(known, path).alias("dotted_path"), F.when(known, F.size("ancestors")).alias("depth"), (~known).alias("in_cycle")
    )


def subtree_rollup(paths: DataFrame, items: DataFrame, group: Sequence[str]) -> DataFrame:
    """Roll item aggregates up the tree: for every acyclic node, the sums over its whole subtree.

    ``items`` has (group..., node, n, total, n_valued) already aggregated per node, so the fan-out
    over ancestors is nodes x depth, not items x depth.
    """
    nodes = paths.where(~F.col("in_cycle"))
    ids = nodes.select(*group, F.col("node").alias("up"))
    up = (
        nodes.join(items, [*group, "node"])
        .select(*group, F.explode(F.concat(F.array("node"), "ancestors")).alias("up"), "n", "total", "n_valued")
        .join(ids, [*group, "up"], "left_semi")
        .groupBy(*group, "up")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("n_valued").alias("n_valued"))
    )
    return nodes.join(up.withColumnRenamed("up", "node"), [*group, "node"], "left").select(
        *group,
        "node",
        "depth",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_tasks"),
        F.try_divide(F.col("total"), F.col("n_valued")).alias("avg_complete"),
    )
