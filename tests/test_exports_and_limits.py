"""Exports, cleaning and searches at the edges: own folders per export, deletion order, many phrases."""

from __future__ import annotations

import csv
import glob
import hashlib
import re

from pyspark.sql import functions as F

from sitelens.functions.text import strip_patterns
from sitelens.operators.clean import drop_rare_categories
from sitelens.operators.search import SearchInputs, distances_per_document
from sitelens.plans.documents import classify_documents, distinct_titles
from sitelens.sources import xer
from sitelens.sources.xer import write_xer_tables, xer_cells, xer_rows


def _csv_rows(pattern, encoding="utf-8"):
    (path,) = glob.glob(pattern)
    with open(path, encoding=encoding, newline="") as f:
        return list(csv.reader(f))


def test_each_export_has_its_own_folder_and_table_files(spark, scratch):
    # Made-up schedule exports of one project: two lie in folders of the same name, one has another field and an empty table.
    first = 'ERMHDR\t1\n%T\tTASK\n%F\ttask_id\ttask_name\n%R\t1\tDig, "deep"\n%R\t2\t\n%T\tPROJECT\n%F\tproj_id\n%R\t9\n%E\n'
    second = "ERMHDR\t1\n%T\tTASK\n%F\ttask_id\tstatus\n%R\t1\tdone\n%T\tUDFTYPE\n%F\tudf_id\n%E\n"
    paths = ["a/2024-01/P1.xer", "b/2024-01/P1.xer", "a/2024-02/P1.xer"]
    files = spark.createDataFrame([(p, bytearray(t.encode())) for p, t in zip(paths, [first, first, second])], "path string, content binary")
    write_xer_tables(files, f"{scratch}/out")

    def read(path, table):
        folder = path.split("/")[1] + "-" + hashlib.md5(path.encode()).hexdigest()[:8]
        return _csv_rows(f"{scratch}/out/project=P1/export={folder}/table={table}/part-*")

    for path in paths[:2]:
        assert read(path, "TASK") == [["task_id", "task_name"], ["1", 'Dig, "deep"'], ["2", ""]]
        assert read(path, "PROJECT") == [["proj_id"], ["9"]]
    assert read(paths[2], "TASK") == [["task_id", "status"], ["1", "done"]]
    assert read(paths[2], "UDFTYPE") == [["udf_id"]]
    assert xer_cells(xer_rows(files)).count() == 12


def test_files_of_one_block_are_read_by_several_tasks(spark):
    # Made-up schedule exports.
    files = spark.createDataFrame([(f"a/P{i}.xer", bytearray(b"%T\tTASK\n%F\ttask_id\n%R\t1\n%E\n")) for i in range(64)], "path string, content binary")
    tasks = xer_rows(files.coalesce(1)).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1 and max(r["count"] for r in tasks) < 32 and sum(r["count"] for r in tasks) == 64


def test_long_tables_are_split_in_pieces(monkeypatch):
    # A made-up export in CP949 with bytes that don't decode, one of them before a marker.
    rows = [f"%R\t{i}\t이름 {i}" for i in range(50)]
    text = "ERMHDR\r\n%T\tTASK\r\n%F\tid\tname\r\n" + "\r\n".join(rows) + "\r\n%R\r\n"
    data = text.encode("cp949") + b"\xff%T\tNEXT\r\n%F\tid\r\n%R\t\xff7\r\n%E"
    for size in (7, 64, 1 << 20):
        monkeypatch.setattr(xer, "PIECE_BYTES", size)
        pieces = list(xer.table_pieces(memoryview(data)))
        task = [p for p in pieces if p[0] == "TASK"]
        assert [p[1] for p in task] == [["id", "name"]] * len(task) and [p[2] for p in task] == list(range(len(task)))
        assert "".join(p[4] for p in task).split("\n") == ["%F\tid\tname", *rows, "%R", ""]
        before = 0
        for p in task:
            assert p[3] == before
            before += sum(line.startswith("%R") for line in p[4].split("\n"))
        assert "".join(p[4] for p in pieces if p[0] == "NEXT") == "%F\tid\n%R\t7\n%E"


def test_patterns_are_deleted_in_order(spark):
    text = spark.createDataFrame([("A </<p>p> b\n1. C",)], "t string")
    assert text.select(strip_patterns(F.col("t"))).first()[0] == "a  b c"


def test_rare_categories_are_dropped_column_by_column(spark, scratch):
    rows = [("a", "x")] * 4 + [("a", "y")] * 2 + [("b", "y")] * 3 + [(None, "z")] * 5 + [("c", None)] * 6
    spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id long, one string, other string").write.parquet(f"{scratch}/rows")
    df = spark.read.parquet(f"{scratch}/rows")
    kept = rows
    for c in (0, 1):
        kept = [r for r in kept if r[c] is None or sum(k[c] == r[c] for k in kept) >= 5]
    got = drop_rare_categories(df, ["one", "other"], 5)
    assert sorted(map(str, kept)) == sorted(str((r.one, r.other)) for r in got.collect())
    # Counting the combinations read the table once; what is left reads it once more.
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1


def test_more_phrases_than_one_block(spark):
    sentences = spark.createDataFrame([(1, 1, "pump leaks"), (1, 2, "road shut"), (2, 1, "...")], "entry_id long, sent_pos int, sentence string")
    phrases = spark.range(2500).select(F.col("id").alias("query_id"), F.when(F.col("id") % 2 == 0, "pump").otherwise("road").alias("phrase"))
    found = distances_per_document(SearchInputs(sentences, phrases, "phrase")).collect()
    assert len(found) == 5000
    near = 1 - 2**-0.5
    for r in found:
        want = [None] if r.entry_id == 2 else [near, 1.0] if r.query_id % 2 == 0 else [1.0, near]
        assert [d if d is None else round(d, 9) for d in r.distances] == [d if d is None else round(d, 9) for d in want]


def test_distances_shuffle_sentences_not_pairs(spark):
    sentences = spark.createDataFrame([(1, 1, "pump leaks")], "entry_id long, sent_pos int, sentence string")
    phrases = spark.createDataFrame([(1, "pump"), (2, "road"), (2, "road")], "query_id long, phrase string")
    found = distances_per_document(SearchInputs(sentences, phrases, "phrase"))
    assert sorted((r.query_id, round(r.best, 9)) for r in found.collect()) == [(1, round(1 - 2**-0.5, 9)), (2, 1.0), (2, 1.0)]
    assert not re.search(r"hashpartitioning\(query_id#\w+, entry_id", found._jdf.queryExecution().executedPlan().toString())


def test_kernel_classifier_learns_document_types(spark):
    titles = spark.createDataFrame(
        [(i, f"{['site plan', 'cost sheet'][i % 2]} {i % 17}.pdf", ["plan", "cost"][i % 2]) for i in range(300)], "title_id long, file_name string, doc_type string"
    )
    predictions, _, _ = classify_documents(spark, titles, "SVM")
    assert predictions.agg(F.avg((F.col("doc_type") == F.col("predicted_type")).cast("int"))).first()[0] > 0.95


def test_equal_titles_train_as_one_weighted_row(spark):
    titles = spark.createDataFrame([("site plan", 1)] * 40 + [("site plan", 0), ("cost sheet", 0)], "clean_name string, label_index int")
    found = distinct_titles(titles.coalesce(1))
    assert {tuple(r) for r in found.collect()} == {("site plan", 1, 40.0), ("site plan", 0, 1.0), ("cost sheet", 0, 1.0)}
    assert found.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
