"""Schedule jobs: XER exports and desktop-schedule outlines to tables, trees and activity reports.

One plan covers every file at once. Files are decoded and split in parallel; the trees and link networks of
all files are walked in parallel too (``sitelens.operators.tree``, ``sitelens.operators.network``); every join also
matches on the file, because ids repeat across projects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.functions.dates import MICROS_PER_DAY, float_days, micros_between, parse_outline_date, work_days
from sitelens.operators.network import critical_path
from sitelens.operators.outline import classify_outline_rows
from sitelens.operators.tree import ancestor_paths, cycles, first_parent_links, subtree_rollup
from sitelens.session import cut_lineage, run_folder
from sitelens.sources.csv_tables import folder_of, write_csv_tables
from sitelens.sources.desktop import desktop_records
from sitelens.sources.records import record_cells, record_lines
from sitelens.sources.tables import read_table, write_outputs
from sitelens.sources.xer import (
    calendar_table,
    link_table,
    project_name,
    task_table,
    wbs_table,
    write_xer_tables,
    xer_cells,
    xer_rows,
)

TREE = ["file", "project"]


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "xer_files")


def parsed_rows(files: DataFrame) -> DataFrame:
    """Parsed ``%R`` rows of every file, checkpointed so later steps reuse them without re-decoding."""
    return cut_lineage(xer_rows(files))


def xer_table_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every field of every row of every table of every file, in long form.

    Each table of each file is written as a CSV to ``tables`` under ``out_dir``, a new run folder if not given.
    """
    files = _files(spark, tables_dir)
    write_xer_tables(files, f"{out_dir or run_folder(spark, 'xer_tables')}/tables")
    return xer_cells(xer_rows(files))


def xer_task_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed TASK rows of all files."""
    return task_table(xer_rows(_files(spark, tables_dir)))


def latest_exports(files: DataFrame) -> DataFrame:
    """(project, path, modification_time, n_exports, superseded): the newest file per project,
    ties broken by the greatest path."""
    latest = F.max(F.struct("modification_time", "path"))
    return (
        files.select(project_name(F.col("path")).alias("project"), "path", "modification_time")
        .groupBy("project")
        .agg(latest.alias("l"), F.count(F.lit(1)).cast("int").alias("n_exports"), F.collect_list("path").alias("all"))
        .select(
            "project",
            F.col("l.path").alias("path"),
            F.col("l.modification_time").alias("modification_time"),
            "n_exports",
            F.sort_array(F.array_remove("all", F.col("l.path"))).alias("superseded"),
        )
    )


def xer_latest_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_exports(_files(spark, tables_dir).select("path", "modification_time"))


def _latest_files(files: DataFrame) -> DataFrame:
    return files.join(latest_exports(files.select("path", "modification_time")).select("path"), "path", "left_semi")


def wbs_links(rows: DataFrame) -> DataFrame:
    """(file, project, node, parent): first-listed parent of every WBS id of every file."""
    return first_parent_links(
        wbs_table(rows).withColumnRenamed("path", "file"), TREE, "wbs_id", "parent_wbs_id", "row_pos"
    )


def wbs_paths(rows: DataFrame) -> DataFrame:
    return ancestor_paths(wbs_links(rows), TREE)


def wbs_ancestor_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dotted ancestor path, depth and cycle flag of every WBS node of every file."""
    p = wbs_paths(parsed_rows(_files(spark, tables_dir)))
    return p.select(
        F.col("file").alias("path_file"), "project", F.col("node").alias("wbs_id"),
        F.col("dotted_path").alias("path"), "depth", "in_cycle",
    )


def wbs_cycle_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cycle of WBS parent links per file, ids sorted as text."""
    c = cycles(wbs_links(parsed_rows(_files(spark, tables_dir))), TREE)
    return c.select(F.col("file").alias("path"), "project", "cycle_ids", "cycle_length")


def wbs_progress_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per WBS node of each project's latest export: tasks of its whole subtree and their mean progress."""
    rows = parsed_rows(_latest_files(_files(spark, tables_dir)))
    paths = wbs_paths(rows)
    tasks = task_table(rows).withColumnRenamed("path", "file")
    per_node = tasks.groupBy(*TREE, F.col("wbs_id").alias("node")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("phys_complete_pct").alias("total"),
        F.count("phys_complete_pct").alias("n_valued"),
    )
    r = subtree_rollup(paths, per_node, TREE)
    return r.select("project", F.col("node").alias("wbs_id"), "depth", "n_tasks", "avg_complete")


def _xer_report_parts(rows: DataFrame):
    """Tasks joined to WBS names and calendars with their WBS paths, for files without WBS cycles."""
    paths = wbs_paths(rows)
    bad_files = paths.where(F.col("in_cycle")).select("file").distinct()
    tasks = task_table(rows).withColumnRenamed("path", "file").join(bad_files, "file", "left_anti")
    names = (
        wbs_table(rows).withColumnRenamed("path", "file")
        .groupBy("file", "wbs_id").agg(F.min(F.struct("row_pos", "wbs_name")).alias("f"))
        .select("file", "wbs_id", F.col("f.wbs_name").alias("wbs_name"))
    )
    cals = (
        calendar_table(rows).withColumnRenamed("path", "file").where(F.col("clndr_id").isNotNull())
        .groupBy("file", "clndr_id").agg(F.min(F.struct("row_pos", "day_hr_cnt")).alias("f"))
        .select("file", "clndr_id", F.col("f.day_hr_cnt").alias("day_hr_cnt"))
    )
    return tasks, names, cals, paths, bad_files


def xer_activity_report(spark: SparkSession, tables_dir: str, mode: str = "leaf") -> DataFrame:
    """The 16-column activity report of each project's latest XER export.

    Tasks need a known calendar and a wbs_id; files with a WBS cycle are rejected. WBS is the path
    of the task's WBS node, or its own wbs_id when the node is unknown. Type is 'Activity' unless
    the row's WBS is a proper prefix of another row's (``mode='leaf'``), or, with
    ``mode='longest'``, unless it is shorter than the project's longest WBS.
    """
    rows = parsed_rows(_latest_files(_files(spark, tables_dir)))
    tasks, names, cals, paths, _ = _xer_report_parts(rows)
    node_paths = paths.where(~F.col("in_cycle")).select("file", F.col("node").alias("wbs_id"), "dotted_path")
    joined = (
        tasks.where(F.col("wbs_id").isNotNull())
        .join(cals, ["file", "clndr_id"])
        .join(names, ["file", "wbs_id"], "left")
        .join(node_paths, ["file", "wbs_id"], "left")
        .withColumn("WBS", F.coalesce("dotted_path", "wbs_id"))
    )
    if mode == "leaf":
        # In the order of their segments, a path's descendants follow right after it.
        path = F.translate("WBS", ".", "\x01")
        following = F.lead("path").over(Window.partitionBy("file").orderBy("path"))
        types = joined.select("file", "WBS", path.alias("path")).distinct().withColumn(
            "Type", F.when(following.startswith(F.concat("path", F.lit("\x01"))), F.lit("WBS")).otherwise(F.lit("Activity"))
        )
        typed = joined.join(types.drop("path"), ["file", "WBS"])
    elif mode == "longest":
        longest = joined.groupBy("file").agg(F.max(F.length("WBS")).alias("longest"))
        typed = joined.join(longest, "file").withColumn(
            "Type", F.when(F.length("WBS") == F.col("longest"), F.lit("Activity")).otherwise(F.lit("WBS"))
        )
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return typed.select(
        F.lit("xer").alias("source"),
        "project",
        "WBS",
        "Type",
        F.col("wbs_name").alias("WBS Name"),
        F.col("task_code").alias("Activity ID"),
        F.col("task_name").alias("Activity Name"),
        work_days(F.col("target_drtn_hr_cnt"), F.col("day_hr_cnt")).alias("Original Duration"),
        work_days(F.col("total_float_hr_cnt"), F.col("day_hr_cnt")).alias("Float"),
        F.col("act_start_date").alias("Start"),
        F.col("act_end_date").alias("Finish"),
        F.col("early_start_date").alias("Early Start"),
        F.col("early_end_date").alias("Early Finish"),
        F.col("late_start_date").alias("Late Start"),
        F.col("late_end_date").alias("Late Finish"),
        F.col("target_start_date").alias("BL_Project Start"),
        F.col("target_end_date").alias("BL_Project Finish"),
        F.col("phys_complete_pct").alias("Activity Percentage Complete"),
    )


def xer_dropped_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TASK rows of the latest exports that the activity report leaves out, with the first reason."""
    rows = parsed_rows(_latest_files(_files(spark, tables_dir)))
    tasks, _, cals, _, bad_files = _xer_report_parts(rows)
    all_tasks = task_table(rows).withColumnRenamed("path", "file")
    rejected = all_tasks.join(bad_files, "file", "left_semi").withColumn("reason", F.lit("wbs_cycle"))
    known_cal = cals.select("file", "clndr_id", F.lit(True).alias("known"))
    others = tasks.join(known_cal, ["file", "clndr_id"], "left").withColumn(
        "reason",
        F.when(F.col("wbs_id").isNull(), F.lit("no_wbs_id")).when(F.col("known").isNull(), F.lit("no_calendar")),
    ).where(F.col("reason").isNotNull())
    cols = [F.col("file").alias("path"), "project", "row_pos", "task_code", "reason"]
    return rejected.select(*cols).unionByName(others.select(*cols))


def schedule_critical_path(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Earliest start and finish, float and criticality of every task of each project's latest export.

    Hours count from the project's start and follow from durations and links alone. Projects whose links form a cycle
    are left out and listed in ``rejected`` under ``out_dir``, a new run folder if not given.
    """
    rows = parsed_rows(_latest_files(_files(spark, tables_dir)))
    number = lambda name: F.coalesce(F.col(name), F.lit(0.0))
    tasks = (
        task_table(rows).where(F.col("task_id").isNotNull()).groupBy("project", "task_id")
        .agg(F.min(F.struct("row_pos", "task_code", number("target_drtn_hr_cnt").alias("duration"))).alias("first"))
        .select("project", "task_id", "first.task_code", "first.duration")
    )
    links = link_table(rows).select("project", "pred_task_id", "task_id", "pred_type", number("lag_hr_cnt").alias("lag"))
    found = cut_lineage(critical_path(tasks.drop("task_code"), links, ["project"]))
    write_outputs({"rejected": found.where("cyclic").select("project")}, out_dir or run_folder(spark, "critical_path"))
    return found.where("not cyclic").join(tasks.drop("duration"), ["project", "task_id"]).select(
        "project", "task_id", "task_code", F.col("start").alias("start_hr"), F.col("finish").alias("finish_hr"), F.col("float").alias("float_hr"), "critical"
    )


def schedule_export_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activities added, removed and kept from each export of a project to the next, with slips and progress.

    A file takes part in two comparisons, so its activities are sent to both under the path of the later file, and
    the two sides meet in one aggregation. Of rows that repeat a code within a file the first counts.
    """
    files = _files(spark, tables_dir)
    exports = Window.partitionBy("project").orderBy("modification_time", "path")
    listed = files.select(project_name(F.col("path")).alias("project"), "path", "modification_time").select(
        "path", F.lag("path").over(exports).alias("previous_path"), F.lead("path").over(exports).alias("next_path")
    )
    tasks = task_table(xer_rows(files)).where(F.col("task_code").isNotNull()).select("project", "path", "task_code", "row_pos", "early_end_date", "phys_complete_pct")
    sides = F.array(
        F.struct(F.col("path").alias("later"), F.col("previous_path").alias("earlier"), F.lit(True).alias("is_later")),
        F.struct(F.col("next_path").alias("later"), F.col("path").alias("earlier"), F.lit(False).alias("is_later")),
    )
    placed = tasks.join(listed, "path").select("project", "task_code", F.inline(sides), F.struct("row_pos", "early_end_date", "phys_complete_pct").alias("row"))
    compared = placed.where(F.col("later").isNotNull() & F.col("earlier").isNotNull()).groupBy("project", "later", "earlier", "task_code").agg(
        F.min(F.when(F.col("is_later"), F.col("row"))).alias("new"), F.min(F.when(~F.col("is_later"), F.col("row"))).alias("old")
    )
    change = F.when(F.col("old").isNull(), F.lit("added")).when(F.col("new").isNull(), F.lit("removed")).otherwise(F.lit("kept"))
    return compared.select(
        "project", F.col("later").alias("path"), F.col("earlier").alias("previous_path"), "task_code", change.alias("change"),
        (micros_between(F.col("old.early_end_date"), F.col("new.early_end_date")) / F.lit(MICROS_PER_DAY)).alias("finish_slip_days"),
        (F.col("new.phys_complete_pct") - F.col("old.phys_complete_pct")).alias("progress_gain"),
    )


def progress_curve(report: DataFrame) -> DataFrame:
    """Monthly running totals of the durations in an activity report, by planned, forecast and actual finish.

    Only the months in which something finishes are summed from the rows; the months between are filled in after that,
    so rows are never multiplied by months. Sums are taken in decimals, which keeps curves from falling by rounding.
    """
    finishes = {"baseline_days": "BL_Project Finish", "forecast_days": "Early Finish", "actual_days": "Finish"}
    amount = "decimal(38, 12)"
    days = report.where(F.col("Original Duration").isNotNull()).select(
        "project", F.col("Original Duration").cast("decimal(26, 12)").alias("days"), *[F.trunc(F.col(c).cast("date"), "month").alias(n) for n, c in finishes.items()]
    )
    totals = days.groupBy("project").agg(
        F.sum("days").alias("total"), F.min(F.least(*finishes)).alias("first"), F.max(F.greatest(*finishes)).alias("last")
    ).where(F.col("first").isNotNull())
    finished = days.select("project", "days", F.inline(F.array(*[F.struct(F.lit(n).alias("curve"), F.col(n).alias("month")) for n in finishes]))).where(
        F.col("month").isNotNull()
    ).groupBy("project", "month").agg(*[F.sum(F.when(F.col("curve") == n, F.col("days"))).alias(n) for n in finishes])
    months = totals.select("project", "total", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    so_far = Window.partitionBy("project").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    running = [F.coalesce(F.sum(n).over(so_far), F.lit(0).cast(amount)).cast("double").alias(n) for n in finishes]
    return months.join(finished, ["project", "month"], "left").select("project", "month", *running, F.col("total").cast("double").alias("total_days"))


def schedule_progress_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly S-curve of each project: work finished by plan, by current forecast and in fact."""
    return progress_curve(xer_activity_report(spark, tables_dir))


def outline_activity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16-column activity report of desktop-schedule task exports, labelled by outline codes."""
    t = classify_outline_rows(read_table(spark, tables_dir, "outline_tasks"))
    d = {c: parse_outline_date(F.col(c)) for c in ["start", "finish", "early_start", "early_finish", "late_start", "late_finish"]}
    return t.select(
        F.lit("mpp").alias("source"),
        "project",
        F.col("wbs").alias("WBS"),
        "Type",
        F.col("name").alias("WBS Name"),
        F.col("unique_id").cast("string").alias("Activity ID"),
        F.col("name").alias("Activity Name"),
        work_days(F.col("duration") / 3600, F.lit(8)).alias("Original Duration"),
        float_days(d["late_finish"], d["early_finish"]).alias("Float"),
        d["start"].alias("Start"),
        d["finish"].alias("Finish"),
        d["early_start"].alias("Early Start"),
        d["early_finish"].alias("Early Finish"),
        d["late_start"].alias("Late Start"),
        d["late_finish"].alias("Late Finish"),
        F.lit(None).cast("timestamp_ntz").alias("BL_Project Start"),
        F.lit(None).cast("timestamp_ntz").alias("BL_Project Finish"),
        F.col("percent_work_complete").alias("Activity Percentage Complete"),
    )


def portfolio_activity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both activity reports in one table, ``source`` telling them apart."""
    return xer_activity_report(spark, tables_dir).unionByName(outline_activity_report(spark, tables_dir))


def project_schedule_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per (source, project): counts, progress, float and date range of the activity report."""
    r = portfolio_activity_report(spark, tables_dir)
    act = F.col("Type") == "Activity"
    return r.groupBy("source", "project").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(act).alias("n_activities"),
        F.avg(F.when(act, F.col("Activity Percentage Complete"))).alias("avg_complete"),
        F.min(F.when(act, F.col("Float"))).alias("min_float"),
        F.count_if(act & (F.col("Float") < 0)).alias("n_negative_float"),
        F.min("Early Start").alias("first_start"),
        F.max("Early Finish").alias("last_finish"),
    )


OUTLINE_DATES = ["start", "finish", "early_start", "early_finish", "late_start", "late_finish"]


def outline_date_quality(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outline task rows whose dates are missing, unparsable or out of order.

    The whole rows are written to ``quarantine`` under ``out_dir``, a new run folder if not given.
    """
    t = read_table(spark, tables_dir, "outline_tasks")
    parsed = {c: parse_outline_date(F.col(c)) for c in OUTLINE_DATES}
    n_missing = sum((F.col(c).isNull().cast("int") for c in OUTLINE_DATES), F.lit(0))
    n_bad = sum(((F.col(c).isNotNull() & parsed[c].isNull()).cast("int") for c in OUTLINE_DATES), F.lit(0))
    reversed_ = F.coalesce(parsed["finish"] < parsed["start"], F.lit(False)) | F.coalesce(
        parsed["early_finish"] < parsed["early_start"], F.lit(False)
    )
    problems = {"n_missing": n_missing.cast("int"), "n_bad": n_bad.cast("int"), "finish_before_start": reversed_}
    out = t.withColumns(problems).where((F.col("n_missing") > 0) | (F.col("n_bad") > 0) | F.col("finish_before_start"))
    folder = out_dir or run_folder(spark, "outline_dates")
    write_outputs({"quarantine": out}, folder)
    return spark.read.parquet(f"{folder}/quarantine").select("row_id", "project", *problems)


# Equivalent SQL (DuckDB) for the schedule jobs that need no text decoding.
XER_LATEST_EXPORTS_SQL = r"""
WITH f AS (SELECT regexp_replace(regexp_extract(path, '[^/]*$', 0), '(?i)\.xer$', '') AS project, path, modification_time
           FROM xer_files),
r AS (SELECT *, row_number() OVER (PARTITION BY project ORDER BY modification_time DESC, path DESC) AS rn,
             count(*) OVER (PARTITION BY project) AS n FROM f)
SELECT project, path, modification_time, n::INT AS n_exports,
       coalesce((SELECT list_sort(list(f2.path)) FROM f f2 WHERE f2.project = r.project AND f2.path <> r.path), []) AS superseded
FROM r WHERE rn = 1
"""

_OUTLINE_PARSE_SQL = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{3}}') THEN TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP) END"

OUTLINE_DATE_QUALITY_SQL = "WITH p AS (SELECT row_id, project, " + ", ".join(
    f"{c}, {_OUTLINE_PARSE_SQL.format(c=c)} AS p_{c}" for c in OUTLINE_DATES
) + " FROM outline_tasks), q AS (SELECT row_id, project, (" + " + ".join(
    f"({c} IS NULL)::INT" for c in OUTLINE_DATES
) + ")::INT AS n_missing, (" + " + ".join(
    f"({c} IS NOT NULL AND p_{c} IS NULL)::INT" for c in OUTLINE_DATES
) + """)::INT AS n_bad,
  coalesce(p_finish < p_start, false) OR coalesce(p_early_finish < p_early_start, false) AS finish_before_start FROM p)
SELECT * FROM q WHERE n_missing > 0 OR n_bad > 0 OR finish_before_start
"""


DESKTOP_TABLE = ["path", "project", "table_name"]


def desktop_schedule_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every cell of every table of every desktop-schedule export: (path, project, table, record, column, value).

    Each table of each file is written as a CSV with a byte-order mark to ``tables`` under ``out_dir``, a new run folder
    if not given, and the paths of files that aren't valid JSON to ``unreadable``.
    """
    folder = out_dir or run_folder(spark, "desktop_tables")
    found = cut_lineage(desktop_records(read_table(spark, tables_dir, "desktop_exports")))
    records = found.where(F.col("table_name").isNotNull())
    lines = record_lines(records, DESKTOP_TABLE).select("project", folder_of(F.col("path")).alias("export"), F.col("table_name").alias("table"), "row_pos", "cells")
    write_csv_tables(lines, ["project", "export", "table"], ["row_pos"], f"{folder}/tables", bom=True)
    write_outputs({"unreadable": found.where(F.col("table_name").isNull()).select("path")}, folder)
    return record_cells(records, DESKTOP_TABLE)


def outline_tasks_from_exports(spark: SparkSession, path: str) -> DataFrame:
    """The ``tasks`` table of the desktop-schedule exports below ``path`` in the shape of ``outline_tasks``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.json").option("recursiveFileLookup", "true").load(path)
    r = F.col("record")
    return desktop_records(files).where(F.col("table_name") == "tasks").select(
        F.col("row_pos").alias("row_id"), "project",
        r["unique_id"].try_cast("bigint").alias("unique_id"), r["wbs"].alias("wbs"), r["name"].alias("name"),
        *[r[c].alias(c) for c in OUTLINE_DATES],
        r["percent_work_complete"].try_cast("double").alias("percent_work_complete"),
        r["duration"].try_cast("double").alias("duration"),
    )


def write_activity_report(report: DataFrame, out_dir: str, bom: bool = True) -> None:
    """Write the activity report as CSV, one folder per project; a UTF-8 byte-order mark on the first
    header lets spreadsheet tools read Korean text."""
    from sitelens.sources.sheets import write_csv

    write_csv(report.repartition("project"), out_dir, bom=bom, partition_by=["project"])
