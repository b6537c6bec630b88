"""Near-duplicate documents: groups linked by the Jaccard similarity of their word shingles.

1. One pass over the texts gives each document's number of distinct shingles, a digest of the set and its
   SetSketch registers. Documents with equal sets collapse into one, so exact copies never form pairs.
2. Bands of registers are hashed; documents that agree in a band share a bucket. At the threshold of 0.8
   a pair shares none of the 32 bands of six registers with a chance of 0.00006.
3. Each bucket's leader is the document that shares most buckets with others: among near copies that is the
   one closest to all. Members are compared with their leader only. A pair is dropped if the sketches' joint
   likelihood puts it far below the threshold; all others are compared on their full shingle sets.
4. Members that their leader leaves in several groups may still be linked with each other. They are
   described by how their sets differ from the leader's, which takes little room and gives the exact
   similarity of any two of them. Blocks of members are compared within a task, and each task returns a row
   for each document that it links, never its pairs. Two members linked with their leader are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.common import documents, releasing, scramble, staged, utf8_views
from sitelens.llm.components import connected, smallest_reachable
from sitelens.llm.setsketch import joint_similarity, sketches
from sitelens.llm.shingles import shingle_sets

BANDS, ROWS = 32, 6
#: Estimates vary with a standard deviation of about 0.03 at 0.8; pairs are dropped five deviations below.
MARGIN = 0.16
#: Members and bytes of set differences in a block of members that one task compares with another block.
BLOCK_MEMBERS, BLOCK_BYTES = 512, 1 << 25


def _describe(words: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in utf8_views(batch.column(1), 1 << 20):
                elements, cuts = shingle_sets(data, bounds, words)
                digests = []
                for salt in (1, 2):
                    total = np.append(np.uint64(0), np.cumsum(scramble(elements + np.uint64(salt << 60))))
                    digests.append(pa.array((total[cuts[1:]] - total[cuts[:-1]]).view(np.int64)))
                registers = sketches(elements, cuts, BANDS * ROWS)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, end - first), pa.array(np.diff(cuts)), *digests,
                        pa.array([r.tobytes() for r in registers], pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "digest", "digest2", "registers"],
                )

    return describe


def _sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    found = []
    for _, _, data, bounds in utf8_views(texts, 1 << 20):
        elements, cuts = shingle_sets(data, bounds, words)
        found += np.split(elements, cuts[1:-1])
    return found


def _reaches(total, apart, percent: int):
    """Whether two sets with ``total`` elements together, ``apart`` of them in one set only, are similar enough."""
    return 100 * (total - apart) >= percent * (total + apart)


def _differ(words: int, percent: int):
    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaders = batch.column(0).dictionary_encode()
            at = leaders.indices.to_numpy()
            of_leader = _sets(batch.column(2).take(pa.array(np.unique(at, return_index=True)[1])), words)
            own = _sets(batch.column(3), words)
            apart = [np.setxor1d(of_leader[k], x, assume_unique=True) for k, x in zip(at, own, strict=True)]
            size, n = np.array([len(x) for x in own], np.int64), np.array([len(x) for x in apart], np.int64)
            total = size + np.array([len(of_leader[k]) for k in at], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(size), pa.array(_reaches(total, n, percent)), pa.array([x.tobytes() for x in apart], pa.binary())],
                names=["leader", "doc_id", "size", "linked", "apart"],
            )

    return differ


def _likely(threshold: float):
    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(batch.num_rows, -1) for c in ("ra", "rb"))
            keep = joint_similarity(a, b, *(batch.column(c).to_numpy() for c in ("na", "nb"))) >= threshold - MARGIN
            yield batch.select(["leader", "doc_id"]).filter(pa.array(keep))

    return likely


def _differences(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Each (leader, doc_id) of ``pairs`` with the document's number of shingles, whether the two are linked, and the shingles in one set only."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    both = pairs.join(docs.select(F.col("doc_id").alias("leader"), F.col("text").alias("leader_text")), "leader").join(docs, "doc_id")
    return both.select("leader", "doc_id", "leader_text", "text").mapInArrow(
        releasing(_differ(words, percent)), f"leader {kind}, doc_id {kind}, size long, linked boolean, apart binary"
    )


def _compare(percent: int):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between two blocks of one leader's members, or within one block: what differs from the leader in both counts for neither."""
        rows = rows.sort_values("doc_id", ignore_index=True)
        sides = [np.flatnonzero(rows.block == rows[side].iloc[0]) for side in ("one", "other")]
        ids = rows.doc_id.to_numpy()
        if not all(len(side) for side in sides):  # a block can be empty
            return pd.DataFrame({"a": ids[:0], "b": ids[:0]})
        apart = [[np.frombuffer(rows.apart[i], np.uint64) for i in side] for side in sides]
        n = [np.array([len(x) for x in side], np.int64) for side in apart]
        values = [np.concatenate(side) for side in apart]
        common = np.intersect1d(*values)
        marks = []
        for side, count in zip(values, n, strict=True):
            place = np.minimum(np.searchsorted(common, side), max(0, len(common) - 1))
            found = common[place] == side if len(common) else np.zeros(len(side), bool)
            place, owner = place[found], np.repeat(np.arange(len(count)), count)[found]
            order = np.argsort(place, kind="stable")
            marks.append((place[order], owner[order]))
        shared = np.zeros((len(n[0]), len(n[1])), np.float32)
        for first in range(0, len(common), 4096):
            width, tables = min(4096, len(common) - first), []
            for (place, owner), count in zip(marks, n, strict=True):
                part = slice(*np.searchsorted(place, (first, first + width)))
                table = np.zeros((len(count), width), np.float32)
                table[owner[part], place[part] - first] = 1
                tables.append(table)
            shared += tables[0] @ tables[1].T
        size, component = rows["size"].to_numpy(), rows.component_id.to_numpy()
        total = size[sides[0]][:, None] + size[sides[1]]
        linked = _reaches(total, n[0][:, None] + n[1] - 2 * shared.astype(np.int64), percent)
        i, j = np.nonzero(linked & (component[sides[0]][:, None] != component[sides[1]]))
        i, j = sides[0][i], sides[1][j]
        ends = np.unique(np.concatenate([i, j]))
        return pd.DataFrame({"a": ids[smallest_reachable(len(rows), i, j)[ends]], "b": ids[ends]})

    return compare


def _links_among_members(stars: DataFrame, links: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that join members of one leader which ``links`` leave in different groups."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    grouped = stars.join(connected(links), "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    grouped = staged(grouped, "near-duplicate-groups")
    split = grouped.groupBy("leader").agg((F.min("component_id") != F.max("component_id")).alias("split")).where("split").select("leader")
    rest = _differences(grouped.join(split, "leader", "left_semi").select("leader", "doc_id"), docs, words, percent)
    rest = staged(rest, "near-duplicate-differences").join(grouped, ["leader", "doc_id"])
    # Members not linked with the leader fill the first blocks and meet all others; linked ones meet only those.
    share = F.lit(1 / BLOCK_MEMBERS) + F.octet_length("apart") / F.lit(BLOCK_BYTES)
    blocks = rest.groupBy("leader").agg(
        F.ceil(F.sum(F.when(F.col("linked"), 0.0).otherwise(share))).alias("loose"), F.ceil(F.sum(F.when(F.col("linked"), share).otherwise(0.0))).alias("tied")
    ).where("loose > 0")
    place = lambda n: F.pmod(F.xxhash64("doc_id"), F.greatest(F.col(n), F.lit(1)))
    placed = rest.join(blocks, "leader").withColumn("block", F.when(F.col("linked"), F.col("loose") + place("tied")).otherwise(place("loose")))
    met = F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("linked"), F.col("loose")).otherwise(F.col("loose") + F.col("tied")) - 1))
    placed = placed.select("leader", "doc_id", "size", "apart", "component_id", "block", met.alias("met"))
    placed = placed.withColumn("one", F.least("block", "met")).withColumn("other", F.greatest("block", "met")).drop("met")
    # Little data but much work: a fixed number of partitions keeps it from being merged into a few tasks.
    keys, partitions = ("leader", "one", "other"), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return staged(placed.repartition(partitions, *keys).groupBy(*keys).applyInPandas(_compare(percent), f"a {kind}, b {kind}"), "near-duplicate-links")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document of ``docs`` (doc_id, text, …).

    Documents are linked if 100 * shared shingles >= ``percent`` * all shingles of the two. component_id
    is the smallest doc_id that links lead to; kept marks the document with that id. Null texts and texts
    without words have no shingles and no links. doc_id must be unique and not null.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    described = staged(
        docs.mapInArrow(releasing(_describe(shingle_words)), f"doc_id {kind}, n_shingles long, digest long, digest2 long, registers binary"),
        "near-duplicate-sketches",
    )
    same = ["n_shingles", "digest", "digest2"]
    distinct = described.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    sketched = described.join(distinct.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    width = 2 * ROWS
    bands = sketched.select(
        "doc_id",
        F.explode(F.array(*[F.xxhash64(F.lit(i), F.substring("registers", i * width + 1, width)) for i in range(BANDS)])).alias("band"),
    )
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = staged(bands.join(shared, "band"), "near-duplicate-buckets")
    central = members.groupBy("doc_id").agg(F.sum("n").alias("central"))
    leaders = members.join(central, "doc_id").groupBy("band").agg(F.max_by("doc_id", F.struct("central", "doc_id")).alias("leader"))
    stars = staged(members.join(leaders, "band").where("doc_id != leader").select("leader", "doc_id").distinct(), "near-duplicate-stars")
    # The texts to compare are set apart once, so later joins do not move all others.
    compared = stars.select(F.explode(F.array("leader", "doc_id")).alias("doc_id")).distinct()
    texts = staged(docs.join(compared, "doc_id", "left_semi"), "near-duplicate-texts")
    side = lambda x, n: sketched.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n{n}"), F.col("registers").alias(f"r{n}"))
    sized = stars.join(side("leader", "a"), "leader").join(side("doc_id", "b"), "doc_id").where(f"100 * least(na, nb) >= {percent} * greatest(na, nb)")
    likely = staged(sized.mapInArrow(releasing(_likely(percent / 100)), f"leader {kind}, doc_id {kind}"), "near-duplicate-pairs")
    links = staged(_differences(likely, texts, shingle_words, percent).where("linked").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")), "near-duplicate-links")
    links = links.unionByName(_links_among_members(stars, links, texts, shingle_words, percent))
    groups = distinct.join(connected(links).withColumnRenamed("doc_id", "first_id"), "first_id", "left")
    component = F.coalesce("component_id", "first_id", "doc_id")
    return described.join(groups, same, "left").select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, on shingles of two words and a similarity of 0.8 or more."""
    return near_duplicate_groups(documents(spark, tables_dir), shingle_words=2, percent=80)
