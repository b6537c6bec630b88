"""Critical paths, changes between exports, progress curves and desktop tables on made-up schedules."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import json
import random

import pytest

from sitelens.operators.network import critical_path
from sitelens.operators.tree import climb
from sitelens.plans import schedules

GAPS = {"PR_FS": lambda a, b: a, "PR_SS": lambda a, b: 0, "PR_FF": lambda a, b: a - b, "PR_SF": lambda a, b: -b}


def _export(tables):
    """The text of an XER export from {table: (fields, rows)}."""
    lines = ["ERMHDR\t8.0"]
    for name, (fields, rows) in tables.items():
        lines += [f"%T\t{name}", "\t".join(["%F", *fields]), *("\t".join(["%R", *("" if v is None else str(v) for v in r)]) for r in rows)]
    return "\n".join([*lines, "%E"])


def _xer_files(spark, folder, files):
    rows = [(p, dt.datetime(2024, 1, day), len(t), bytearray(t.encode())) for p, day, t in files]
    spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint, content binary").write.parquet(f"{folder}/xer_files.parquet")
    return folder


def _dates_by_repetition(duration, links):
    """Earliest and latest starts, by going over all links until nothing moves; None if that doesn't end."""
    start = dict.fromkeys(duration, 0.0)
    ties = [(a, b, lag + GAPS[kind](duration[a], duration[b])) for a, b, kind, lag in links]
    for _ in range(len(duration) + 1):
        moved = [(b, start[a] + gap) for a, b, gap in ties if start[a] + gap > start[b]]
        for b, value in moved:
            start[b] = max(start[b], value)
    if moved:
        return None
    end = max(start[t] + duration[t] for t in duration)
    latest = {t: end - duration[t] for t in duration}
    for _ in range(len(duration)):
        for a, b, gap in ties:
            latest[a] = min(latest[a], latest[b] - gap)
    return start, latest


def test_critical_paths_equal_repeated_relaxation(spark):
    rng = random.Random(4)
    tasks, links, want = [], [], {}
    for p in range(12):
        duration = {f"t{i}": float(rng.choice([0, 8, 12.5, 40])) for i in range(rng.randint(1, 30))}
        names = list(duration)
        own = []
        for _ in range(rng.randint(0, 60)):
            a, b = sorted(rng.choices(range(len(names)), k=2))
            if a != b:
                own.append((names[a], names[b], rng.choice(list(GAPS)), float(rng.choice([0, 8, -16, 200]))))
        if p == 3:
            own += [("t0", "t0", "PR_FS", -500.0)]
        tasks += [(f"p{p}", t, d) for t, d in duration.items()]
        links += [(f"p{p}", *l) for l in own] + [(f"p{p}", "gone", names[0], "PR_FS", 9.0), (f"p{p}", names[-1], names[0], "other", 9.0)]
        want[f"p{p}"] = None if p == 3 else _dates_by_repetition(duration, own)
    links.append(("no tasks", "a", "b", "PR_FS", 0.0))
    found = critical_path(
        spark.createDataFrame(tasks, "project string, task_id string, duration double"),
        spark.createDataFrame(links, "project string, pred_task_id string, task_id string, pred_type string, lag double"), ["project"],
    ).collect()
    assert [(r.project, r.task_id) for r in found if r.cyclic] == [("p3", None)]
    assert len(found) == 1 + sum(t[0] != "p3" for t in tasks)
    for r in found:
        if not r.cyclic:
            start, latest = (dates[r.task_id] for dates in want[r.project])
            assert (r.start, r.float, r.critical) == (start, latest - start, latest == start)


def test_a_chain_of_thousands_and_a_cycle(spark, scratch):
    n = 3000
    tasks = (["task_id", "task_code", "target_drtn_hr_cnt"], [(i, f"A{i}", 8) for i in range(n)] + [(0, "again", 99), (n, "lone", None)])
    fields = ["task_id", "pred_task_id", "pred_type", "lag_hr_cnt"]
    chain = _export({"TASK": tasks, "TASKPRED": (fields, [(i + 1, i, "PR_FS", None) for i in range(n - 1)])})
    ring = _export({"TASK": (tasks[0], [(1, "A", 8), (2, "B", 8)]), "TASKPRED": (fields, [(1, 2, "PR_SS", -9), (2, 1, "PR_SS", -9)])})
    free = _export({"TASK": (tasks[0], [(1, "A", 8)])})
    folder = _xer_files(spark, scratch, [("a/old/P.xer", 1, free), ("a/new/P.xer", 2, chain), ("a/R.xer", 1, ring), ("a/F.xer", 1, free)])
    found = {(r.project, r.task_id): r for r in schedules.schedule_critical_path(spark, folder, f"{scratch}/out").collect()}
    assert len(found) == n + 2
    assert all(found["P", str(i)][2:] == (f"A{i}", 8.0 * i, 8.0 * i + 8, 0.0, True) for i in range(n))
    assert found["P", str(n)][2:] == ("lone", 0.0, 0.0, 8.0 * n, False)
    assert found["F", "1"].critical
    assert [r.project for r in spark.read.parquet(f"{scratch}/out/rejected").collect()] == ["R"]


def test_very_deep_trees_are_climbed_without_recursion():
    parents = {str(i): str(i - 1) if i else None for i in range(5000)}
    ancestors, cycles = climb(parents | {"x": "y", "y": "x", "z": "x"})
    assert ancestors["4999"] == [str(i) for i in range(4998, -1, -1)] and cycles == [["x", "y"]]
    assert ancestors["x"] is ancestors["z"] is None


def test_deep_paths_are_typed_by_what_lies_below(spark, scratch):
    wbs = [(f"n{i}", "w", f"n{i - 1}" if i else "root") for i in range(60)] + [("n1-b", "w", "n0"), ("n1!", "w", "n0")]
    tasks = [(f"T{i}", f"n{i}", 1) for i in (3, 10, 40)] + [("B", "n1-b", 1), ("C", "n1!", 1), ("D", "unknown", 1)]
    text = _export({"CALENDAR": (["clndr_id", "day_hr_cnt"], [(1, 8)]), "PROJWBS": (["wbs_id", "wbs_name", "parent_wbs_id"], wbs),
                    "TASK": (["task_code", "wbs_id", "clndr_id"], tasks)})
    rows = schedules.xer_activity_report(spark, _xer_files(spark, scratch, [("a/P.xer", 1, text)])).collect()
    paths = {r["Activity ID"]: r["WBS"].split(".") for r in rows}
    assert len(rows) == 6
    for r in rows:
        own = paths[r["Activity ID"]]
        below = any(len(p) > len(own) and p[: len(own)] == own for p in paths.values())
        assert r["Type"] == ("WBS" if below else "Activity")


def test_changes_between_exports(spark, scratch):
    fields = ["task_code", "early_end_date", "phys_complete_pct"]
    day = lambda d, hour=8: f"2024-03-{d:02d} {hour:02d}:00"
    versions = [
        [("kept", day(1), 10), ("gone", day(1), 0), (None, day(1), 5), ("twice", day(1), 1), ("twice", day(9), 90)],
        [("kept", day(2, 20), 35), ("new", day(1), 0), (None, day(2), 5), ("twice", day(2), None)],
        [("kept", "", 35)],
    ]
    texts = [_export({"TASK": (fields, v)}) for v in versions]
    # The second and third export have one time and are ordered by path; the other project has no earlier export.
    files = [("x/1/P.xer", 1, texts[0]), ("x/2/P.xer", 2, texts[1]), ("x/3/P.xer", 2, texts[2]), ("x/1/Q.xer", 1, texts[0])]
    found = sorted(tuple(r) for r in schedules.schedule_export_changes(spark, _xer_files(spark, scratch, files)).collect())
    assert found == [
        ("P", "x/2/P.xer", "x/1/P.xer", "gone", "removed", None, None),
        ("P", "x/2/P.xer", "x/1/P.xer", "kept", "kept", 1.5, 25.0),
        ("P", "x/2/P.xer", "x/1/P.xer", "new", "added", None, None),
        ("P", "x/2/P.xer", "x/1/P.xer", "twice", "kept", 1.0, None),
        ("P", "x/3/P.xer", "x/2/P.xer", "kept", "kept", None, 0.0),
        ("P", "x/3/P.xer", "x/2/P.xer", "new", "removed", None, None),
        ("P", "x/3/P.xer", "x/2/P.xer", "twice", "removed", None, None),
    ]


def test_progress_curves_equal_sums_by_month(spark):
    rng = random.Random(6)
    date = lambda: None if rng.random() < 0.3 else dt.datetime(2023, 11, 1) + dt.timedelta(days=rng.randint(0, 400), hours=rng.randint(0, 23))
    rows = [(f"p{i % 3}", None if rng.random() < 0.1 else rng.randint(0, 90) / 7, date(), date(), date()) for i in range(200)] + [("undated", 3.0, None, None, None)]
    report = spark.createDataFrame(rows, "project string, `Original Duration` double, `BL_Project Finish` timestamp_ntz, `Early Finish` timestamp_ntz, Finish timestamp_ntz")
    found = {(r.project, r.month): r[2:] for r in schedules.progress_curve(report).collect()}
    want = {}
    for project in ("p0", "p1", "p2"):
        own = [r for r in rows if r[0] == project and r[1] is not None]
        months = sorted({(d.year, d.month) for r in own for d in r[2:] if d})
        (year, month), last = months[0], months[-1]
        while (year, month) <= last:
            sums = [sum(r[1] for r in own if r[k] and (r[k].year, r[k].month) <= (year, month)) for k in (2, 3, 4)]
            want[project, dt.date(year, month, 1)] = (*sums, sum(r[1] for r in own))
            year, month = (year, month + 1) if month < 12 else (year + 1, 1)
    assert found.keys() == want.keys()
    for key, values in found.items():
        assert values == pytest.approx(want[key], abs=1e-6)
        assert max(values[:3]) <= values[3]


def test_desktop_tables(spark, scratch):
    good = {"calendars": [{"id": 1}], "none": [], "mixed": [{"a": 1}, 2], "title": "no table",
            "tasks": [{"name": ' Gründung "A",\n', "n": 1.5, "done": None}, {"n": True, "links": [{"to": [1, 2]}], "name": "NA"}]}
    text = json.dumps(good, ensure_ascii=False, indent=1)
    files = [("d/2024-01/P.json", text), ("d/2024-02/P.json", '{"tasks": [{"only": "\\ud83d"}]}'), ("d/cut.json", text[:-9]), ("d/nan.json", '{"t": [{"a": NaN}]}'),
             ("d/list.json", "[{}]"), ("d/empty.json", "")]
    rows = [(p, bytearray(t.encode())) for p, t in files] + [("d/latin.json", bytearray('{"t": [{"a": "ü"}]}'.encode("latin-1"))), ("d/null.json", None)]
    spark.createDataFrame(rows, "path string, content binary").write.parquet(f"{scratch}/desktop_exports.parquet")
    found = schedules.desktop_schedule_tables(spark, scratch, f"{scratch}/out")
    cells = {(r.path, r.table_name, r.row_pos, r.col_pos): (r.column_name, r.value) for r in found.collect()}
    path = "d/2024-01/P.json"
    assert {k[1:]: v for k, v in cells.items() if k[0] == path} == {
        ("calendars", 1, 1): ("id", "1"),
        ("tasks", 1, 1): ("name", ' Gründung "A",\n'), ("tasks", 1, 2): ("n", "1.5"), ("tasks", 1, 3): ("done", None), ("tasks", 1, 4): ("links", None),
        ("tasks", 2, 1): ("name", "NA"), ("tasks", 2, 2): ("n", "true"), ("tasks", 2, 3): ("done", None), ("tasks", 2, 4): ("links", '[{"to": [1, 2]}]'),
    }
    assert {k[0] for k in cells} == {path, "d/2024-02/P.json"}
    assert {r.path for r in spark.read.parquet(f"{scratch}/out/unreadable").collect()} == {"d/cut.json", "d/nan.json", "d/list.json", "d/empty.json", "d/latin.json", "d/null.json"}
    (written,) = glob.glob(f"{scratch}/out/tables/project=P/export=2024-01-*/table=tasks/part-*")
    with open(written, encoding="utf-8", newline="") as f:
        assert f.read(1) == "﻿"
        assert list(csv.reader(f)) == [["name", "n", "done", "links"], [' Gründung "A",\n', "1.5", "", ""], ["NA", "true", "", '[{"to": [1, 2]}]']]
