"""Cleaning and ingest rules on small hand-made rows."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from sitelens.operators.clean import drop_rare_categories, holdout_flag, sanitize_header, sanitize_headers
from sitelens.plans.documents import clean_title
from sitelens.sources.collection import board_items, field_type_profile
from sitelens.plans.ingest import rest_table_export
from sitelens.sources.rest import catalog_tables, fetch_failures, records_to_cells
from sitelens.sources.sheets import read_utf16_sheet, scan_csv, write_utf16_sheet
from sitelens.sources.sql import sql_strings_table


def test_rare_values_drop_column_by_column(spark):
    df = spark.createDataFrame([(1, "x", "p"), (2, "x", "q"), (3, "y", "q"), (4, "x", "p"), (5, None, "p")],
                               "id int, a string, b string")
    assert sorted(r.id for r in drop_rare_categories(df, ["a", "b"], 2).collect()) == [1, 4, 5]


def test_flag_and_amount_coercion(spark):
    # Made-up documents for the test.
    bodies = ['{"boardId":"B","approved":true,"cost_estimate":" 3 "}', '{"boardId":"B","approved":1,"cost_estimate":"1e2"}',
              '{"boardId":"B","approved":"true","cost_estimate":"1,000"}', '{"boardId":"B","approved":2,"cost_estimate":"1d"}',
              '{"boardId":"B","approved":null,"cost_estimate":"NaN"}', '{"boardId":"B","approved":1.0}', 'not json']
    df = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "doc_key string, body string")
    got = {r.doc_key: (r.approved, r.cost_estimate) for r in board_items(df).collect()}
    assert [got[str(i)] for i in range(7)] == [(True, 3.0), (True, 100.0), (False, 0.0), (False, 0.0), (False, 0.0),
                                               (True, 0.0), (False, 0.0)]
    kinds = {(r.field, r.json_type): r.n for r in field_type_profile(df).where(F.col("board") == "B").collect()}
    assert kinds[("approved", "integer")] == 2 and kinds[("approved", "decimal")] == 1
    assert kinds[("cost_estimate", "missing")] == 1 and kinds[("approved", "null")] == 1


def test_header_sanitising(spark):
    assert [sanitize_header(h) for h in ["Cost (USD)", "No.", "In/Out", "Cost - Total"]] == ["Cost_USD", "No", "InOut", "Cost__Total"]
    df = spark.createDataFrame([("1", None, "NA")], "`a b` string, `a-b` string, c string")
    try:
        sanitize_headers(df)
        raise AssertionError("collision not detected")
    except ValueError:
        pass
    out = sql_strings_table(spark.createDataFrame([("1", None, "NA")], "a string, b string, c string"), ["a"]).first()
    assert (out.b, out.c) == ("None", "None")


def test_title_cleaning(spark):
    df = spark.createDataFrame([("2021_안전-보고서(v3).pdf",), ("  a　b  ",)], "n string")
    assert [r.c for r in df.select(clean_title(F.col("n")).alias("c")).collect()] == ["안전 보고서 v pdf", "a b"]


def test_catalog_pattern_and_records(spark):
    cat = '{"value":[{"name":"Risks"},{"name": "A"},{"name":"B-1"},{"name":"T"}]}'
    bodies = spark.createDataFrame([
        ("https://h/odata/", 200, cat),
        ("https://h/odata/Risks/", 200, '{"value":[{"a":1},{"b":{"z":2},"a":3}]}'),
        ("https://h/odata/T/", 503, '{"error":1}'),
    ], "url string, status int, body string")
    assert [r.name for r in catalog_tables(bodies).orderBy("pos").collect()] == ["Risks", "T"]
    cells = {(r.row_pos, r.column_name): r.value for r in records_to_cells(bodies).collect()}
    assert cells == {(1, "a"): "1", (1, "b"): None, (2, "a"): "3", (2, "b"): '{"z":2}'}
    assert [(r.name, r.reason) for r in fetch_failures(bodies).collect()] == [("T", "status")]


def test_rest_export_writes_each_table_and_lists_failures(spark, scratch):
    catalog = '{"value":[{"name":"Risks"},{"name":"T"}]}'
    pages = [("https://h/a/odata/", 200, catalog), ("https://h/a/odata/Risks/", 200, '{"value":[{"a":1},{"b":"x,y","a":null}]}'),
             ("https://h/b/odata/", 200, catalog), ("https://h/b/odata/Risks/", 200, '{"value":[{"c":true}]}'), ("https://h/b/odata/T/", 503, "")]
    spark.createDataFrame(pages, "url string, status int, body string").write.parquet(f"{scratch}/api_bodies.parquet")
    assert rest_table_export(spark, scratch, f"{scratch}/out").count() == 5
    tables = sorted(open(f, encoding="utf-8").read() for f in glob.glob(f"{scratch}/out/tables/catalog=odata-*/table=Risks/part-*"))
    assert tables == ['a,b\n1,\n,"x,y"\n', "c\ntrue\n"]
    failures = spark.read.parquet(f"{scratch}/out/failures").collect()
    assert sorted((r.catalog_url, r.name, r.reason) for r in failures) == [("https://h/a/odata/", "T", "missing"), ("https://h/b/odata/", "T", "status")]


def test_holdout_is_stable_and_near_ratio(spark):
    ids = spark.range(0, 20000).select(F.col("id").alias("entry_id"))
    a = ids.select("entry_id", holdout_flag(F.col("entry_id")).alias("t"))
    b = ids.repartition(7).select("entry_id", holdout_flag(F.col("entry_id")).alias("t"))
    share = a.agg(F.avg(F.col("t").cast("double"))).first()[0]
    assert 0.19 <= share <= 0.21
    assert a.join(b, ["entry_id", "t"]).count() == 20000
    other = ids.select("entry_id", holdout_flag(F.col("entry_id"), seed=1).alias("u")).join(a, "entry_id")
    assert other.where(F.col("u") != F.col("t")).count() > 0


def test_csv_and_utf16_round_trips(spark, scratch):
    # Made-up rows with breaks, quotes, Korean text and edge spaces.
    rows = [(1, " Safety ", 'He said "stop",\nthen left\r\n', 2.5), (2, None, "", float("nan")), (3, "안전", "NA", None)]
    df = spark.createDataFrame(rows, "id bigint, cat string, text string, score double")
    df.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{scratch}/csv")
    back = {r.id: (r.cat, r.text, r.score) for r in scan_csv(spark, f"{scratch}/csv").collect()}
    assert back == {1: (" Safety ", 'He said "stop",\nthen left\r\n', 2.5), 2: (None, None, None), 3: ("안전", None, None)}
    write_utf16_sheet(df.select("id", "cat", "text"), f"{scratch}/u16")
    got = {int(r.id): (r.cat, r.text) for r in read_utf16_sheet(spark, f"{scratch}/u16").collect()}
    assert got[1] == (" Safety ", 'He said "stop",\nthen left\r\n') and got[3] == ("안전", "NA") and got[2][0] is None


def test_classification_report(spark):
    from sitelens.ml.metrics import classification_report

    df = spark.createDataFrame(list(zip("aabbc", "abbbb")), "y string, p string")
    r = {row["class"]: row for row in classification_report(df, "y", "p").collect()}
    assert (r["a"].precision, r["a"].recall) == (1.0, 0.5)
    assert (r["b"].precision, r["b"].recall) == (0.5, 1.0)
    assert (r["c"].precision, r["c"].recall, r["c"].f1) == (0.0, 0.0, 0.0)
    assert abs(r["accuracy"].precision - 0.6) < 1e-12
    assert abs(r["macro avg"].f1 - 4 / 9) < 1e-12 and abs(r["weighted avg"].f1 - 8 / 15) < 1e-12


def test_standing_table_merge_is_incremental_and_idempotent(spark, scratch):
    import datetime as dt

    from sitelens.plans.risk_register import merge_latest_versions

    cols = "entry_id bigint, board_id string, risk_code string, version int, region string, risk_category string, " \
           "risk_description string, risk_rating double, loaded_at timestamp_ntz"
    t = dt.datetime(2024, 1, 1)
    first = [(1, "B", "R1", 1, "n", "c", "old", 1.0, t), (2, "B", "R2", 1, "n", "c", "x", 2.0, t)]
    # A late row: version 2 of R1 loaded before a repeat of version 1 arrives again.
    second = [(3, "B", "R1", 2, "n", "c", "new", 5.0, t), (1, "B", "R1", 1, "n", "c", "old", 1.0, t + dt.timedelta(days=9))]
    root = f"{scratch}/standing"
    merge_latest_versions(spark, spark.createDataFrame(first, cols), root)
    after = merge_latest_versions(spark, spark.createDataFrame(second, cols), root)
    state = {r.risk_code: (r.version, r.risk_description, r.n_versions) for r in after.collect()}
    assert state == {"R1": (2, "new", 2), "R2": (1, "x", 1)}
    again = merge_latest_versions(spark, spark.createDataFrame(first + second, cols), root)
    assert {r.risk_code: (r.version, r.risk_description, r.n_versions) for r in again.collect()} == state


def test_backup_refuses_empty_snapshot(spark, scratch):
    import pytest

    from sitelens.sources.collection import read_backup, replace_backup

    empty = spark.createDataFrame([], "doc_key string, title string")
    with pytest.raises(ValueError):
        replace_backup(empty, f"{scratch}/backup")
    full = spark.createDataFrame([("k1", "t")], "doc_key string, title string")
    replace_backup(full, f"{scratch}/backup")
    replace_backup(spark.createDataFrame([("k2", "u")], full.schema), f"{scratch}/backup")
    assert [tuple(r) for r in read_backup(spark, f"{scratch}/backup").collect()] == [("k2", "u")]


def test_a_write_that_stops_leaves_the_state_before_it(spark, scratch):
    import pytest

    from sitelens.sources.standing import read_snapshot, write_snapshot

    one, two = (spark.createDataFrame([(i,)], "i int") for i in (1, 2))
    write_snapshot(spark, {"a": one, "b": one}, scratch)
    with pytest.raises(Exception, match="stopped"):
        write_snapshot(spark, {"a": two, "b": two.select(F.raise_error(F.lit("stopped")).cast("int").alias("i"))}, scratch)
    assert [read_snapshot(spark, scratch, t).first().i for t in "ab"] == [1, 1]
    write_snapshot(spark, {"a": two, "b": two}, scratch)
    assert [read_snapshot(spark, scratch, t).first().i for t in "ab"] == [2, 2]


def test_select_rename_and_drop_missing(spark):
    from sitelens.operators.clean import drop_missing, select_rename

    df = spark.createDataFrame([(1, None, float("nan")), (2, "b", 1.0), (None, None, None)], "a int, b string, c double")
    assert select_rename(df, {"b": "B", "a": "A"}, {"k": 0}).columns == ["B", "A", "k"]
    assert [r.a for r in drop_missing(df).collect()] == [2]
    assert sorted((r.a for r in drop_missing(df, "all").collect()), key=str) == [1, 2]
