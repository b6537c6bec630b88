"""XER parsing, WBS trees and activity reports on hand-worked exports."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sitelens.operators.outline import classify_outline_rows
from sitelens.operators.tree import ancestor_paths, cycles
from sitelens.plans import schedules

XER = "\n".join([
    "ERMHDR\t8.0",
    "%T\tCALENDAR", "%F\tclndr_id\tday_hr_cnt", "%R\t1\t8", "%R\t2\t10", "%R\t3\t8",
    "%T\tPROJWBS", "%F\twbs_id\twbs_name\tparent_wbs_id", "%R\t10\tPlant\t1", "%R\t11\tCivil\t10", "%R\t12\tFootings\t11",
    "%T\tTASK", "%F\ttask_code\twbs_id\tclndr_id\ttarget_drtn_hr_cnt\ttotal_float_hr_cnt",
    "%R\tA100\t12\t1\t40\t16", "%R\tA200\t11\t2\t25\t-5", "%R\tA300\t99\t1\t8", "%R\tA400\t12\t7\t8\t0",
    "%E",
])


def _files(spark, folder, files):
    rows = [(p, dt.datetime(2024, 1, 1 + i), len(c), bytearray(c)) for i, (p, c) in enumerate(files)]
    df = spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint, content binary")
    df.write.parquet(f"{folder}/xer_files.parquet")
    return folder


def test_report_matches_hand_worked_rows(spark, scratch):
    d = _files(spark, scratch, [("s3://x/exports/2024-01/P1.xer", XER.encode())])
    for mode, types in [("leaf", {"A100": "Activity", "A200": "WBS", "A300": "Activity"}),
                        ("longest", {"A100": "Activity", "A200": "WBS", "A300": "WBS"})]:
        rows = {r["Activity ID"]: r for r in schedules.xer_activity_report(spark, d, mode).collect()}
        assert set(rows) == {"A100", "A200", "A300"}
        assert (rows["A100"]["WBS"], rows["A100"]["WBS Name"], rows["A100"]["Original Duration"], rows["A100"]["Float"]) == ("1.10.11", "Footings", 5.0, 2.0)
        assert (rows["A200"]["WBS"], rows["A200"]["WBS Name"], rows["A200"]["Original Duration"], rows["A200"]["Float"]) == ("1.10", "Civil", 2.5, -0.5)
        assert (rows["A300"]["WBS"], rows["A300"]["WBS Name"], rows["A300"]["Original Duration"], rows["A300"]["Float"]) == ("99", None, 1.0, None)
        assert {k: v["Type"] for k, v in rows.items()} == types


def test_decoding_markers_and_padding(spark, scratch):
    korean = XER.replace("Plant", "플랜트").replace("\n", "\r\n").encode("cp949") + b"\xff"
    marker = XER.replace("%R\tA200", "%R\tA200 %R %T inside").encode()
    d = _files(spark, scratch, [("s3://x/a/KO.xer", korean), ("s3://x/a/MK.xer", marker)])
    cells = schedules.xer_table_export(spark, d)
    names = {r.value for r in cells.where((F.col("field") == "wbs_name") & (F.col("project") == "KO")).collect()}
    assert "플랜트" in names
    codes = {r.value for r in cells.where((F.col("field") == "task_code") & (F.col("project") == "MK")).collect()}
    assert "A200 %R %T inside" in codes
    short = cells.where((F.col("project") == "KO") & (F.col("table_name") == "TASK") & (F.col("row_pos") == 3)
                        & (F.col("field") == "total_float_hr_cnt")).collect()
    assert len(short) == 1 and short[0].value is None
    assert cells.where(F.col("value") == "%E").count() == 0


def test_long_row_is_an_error(spark, scratch):
    bad = XER.replace("%R\t1\t8", "%R\t1\t8\textra")
    d = _files(spark, scratch, [("s3://x/a/BAD.xer", bad.encode())])
    with pytest.raises(Exception):
        schedules.xer_table_export(spark, d).collect()


def _links(spark, rows):
    return spark.createDataFrame(rows, "file string, project string, node string, parent string")


def _brute_paths(links):
    parent = {n: p for n, p in links}
    out = {}
    for n in parent:
        seq, cur, seen, cyc = [], parent[n], {n}, False
        while cur is not None:
            seq.append(cur)
            if cur not in parent:
                break
            if cur in seen:
                cyc = True
                break
            seen.add(cur)
            cur = parent[cur]
        if cyc:
            out[n] = (None, None, True)
        else:
            out[n] = (".".join(reversed(seq)) if seq else n, len(seq), False)
    return out


def test_ancestor_paths_and_cycles_match_brute_force(spark):
    rng = random.Random(3)
    rows, expect = [], {}
    for f in range(3):
        n = 60
        links = []
        for i in range(n):
            p = rng.choice([None, f"x{rng.randint(0, 3)}"] + [str(j) for j in range(i)]) if i else None
            links.append((str(i), p))
        if f == 1:  # make a cycle with a tail leading into it
            links += [("c1", "c2"), ("c2", "c3"), ("c3", "c1"), ("t1", "c2")]
        rows += [(f"f{f}", "P", a, b) for a, b in links]
        expect[f"f{f}"] = _brute_paths(links)
    got = ancestor_paths(_links(spark, rows), ["file", "project"]).collect()
    for r in got:
        assert (r.dotted_path, r.depth, r.in_cycle) == expect[r.file][r.node], (r.file, r.node)
    cyc = cycles(_links(spark, rows), ["file", "project"]).collect()
    assert [(r.file, list(r.cycle_ids), r.cycle_length) for r in cyc] == [("f1", ["c1", "c2", "c3"], 3)]


def test_outline_labels(spark):
    codes = ["1", "1.1", "1.1.1", "1.1.2", "1.2", "1.3", "1.3.1", "2"]
    df = spark.createDataFrame([(i, "P", c) for i, c in enumerate(codes)], "row_id bigint, project string, wbs string")
    got = [r.Type for r in classify_outline_rows(df).orderBy("row_id").collect()]
    assert got == ["WBS", "WBS", "Activity", "Activity", "WBS", "WBS", "Activity", "Activity"]
    lone = spark.createDataFrame([(1, "Q", "1")], "row_id bigint, project string, wbs string")
    assert classify_outline_rows(lone).first().Type == "WBS"


def _brute_labels(codes):
    out = []
    for i, c in enumerate(codes):
        L = len(c) if c is not None else 0
        prev = (len(codes[i - 1]) if codes[i - 1] is not None else 0) if i else None
        nxt = (len(codes[i + 1]) if codes[i + 1] is not None else 0) if i + 1 < len(codes) else None
        if prev is None:
            out.append("WBS")
        elif L == prev:
            out.append(out[-1])
        elif nxt is None:
            out.append("Activity")
        elif L > prev and L >= nxt:
            out.append("Activity")
        else:
            out.append("WBS")
    return out


def test_outline_labels_across_buckets_match_brute_force(spark):
    rng = random.Random(5)
    rows, expect = [], {}
    for p in ["A", "B", "C"]:
        codes = [rng.choice(["1", "1.1", "1.1.1", "1.10", None, "2.3.4.5"]) for _ in range(300)]
        if p == "B":
            codes = ["1.1"] * 150 + codes[:150]
        ids = sorted(rng.sample(range(100_000), 300))
        rows += [(i, p, c) for i, c in zip(ids, codes)]
        expect.update({(p, i): t for i, t in zip(ids, _brute_labels(codes))})
    df = spark.createDataFrame(rows, "row_id bigint, project string, wbs string")
    for size in [7, 64, 1 << 20]:
        got = {(r.project, r.row_id): r.Type for r in classify_outline_rows(df, bucket_size=size).collect()}
        assert got == expect, size


def test_outline_exports_and_report_csv(spark, scratch):
    import json
    import os

    os.makedirs(f"{scratch}/json")
    doc = {"properties": [{"k": "v"}], "tasks": [
        {"unique_id": 1, "wbs": "1", "name": "Plant", "start": "2024-01-01T08:00:00.000", "finish": None,
         "early_start": None, "early_finish": "2024-01-03T08:00:00.000", "late_start": None,
         "late_finish": "2024-01-02T23:00:00.000", "percent_work_complete": 50, "duration": 144000},
        {"unique_id": 2, "wbs": "1.1", "name": "Civil"}]}
    with open(f"{scratch}/json/P9.json", "w") as f:
        json.dump(doc, f)
    t = schedules.outline_tasks_from_exports(spark, f"{scratch}/json")
    rows = {r.unique_id: r for r in t.collect()}
    assert rows[1].project == "P9" and rows[1].wbs == "1" and rows[1].duration == 144000.0 and rows[2].name == "Civil"
    t.write.parquet(f"{scratch}/tables/outline_tasks.parquet")
    rep = schedules.outline_activity_report(spark, f"{scratch}/tables")
    first = rep.where(F.col("Activity ID") == "1").first()
    assert first["Original Duration"] == 5.0 and first["Float"] == -1.0
    schedules.write_activity_report(rep, f"{scratch}/report")
    text = open([os.path.join(dp, f) for dp, _, fs in os.walk(f"{scratch}/report") for f in fs if f.endswith(".csv")][0], encoding="utf-8").read()
    assert text.startswith("﻿source,")


def _parse_xer_python(path, content):
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        text = content.decode("cp949", errors="ignore")
    text = text.replace("\r\n", "\n")
    project = path.rsplit("/", 1)[-1]
    project = project[:-4] if project.lower().endswith(".xer") else project
    cells, table, fields, pos = [], None, [], 0
    for line in text.split("\n"):
        if line.startswith("%T\t"):
            table, fields, pos = line[3:].strip(), [], 0
        elif table is None:
            continue
        elif line.startswith("%F\t") and not fields:
            fields = line.split("\t")[1:]
        elif line.startswith("%R\t") or line == "%R":
            pos += 1
            vals = [v if v != "" else None for v in line.split("\t")[1:]]
            vals += [None] * (len(fields) - len(vals))
            cells += [(path, project, table, pos, i + 1, f, vals[i]) for i, f in enumerate(fields)]
    return cells


def test_xer_export_matches_plain_parse_of_real_files(spark, sf001):
    from collections import Counter

    import pyarrow.parquet as pq

    files = pq.read_table(f"{sf001}/xer_files.parquet", columns=["path", "content"]).to_pylist()
    want = Counter(c for f in files for c in _parse_xer_python(f["path"], f["content"]))
    got = Counter(tuple(r) for r in schedules.xer_table_export(spark, sf001).collect())
    assert got == want
