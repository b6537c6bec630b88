"""XER schedule exports: decoding, table splitting and typed tables.

An XER file is text: a header line, then per table a ``%T<TAB>name`` line, a ``%F<TAB>field...``
line and ``%R<TAB>value...`` rows, ending in ``%E``. Files arrive as a binary-file listing
(path, modification_time, length, content). One Python step finds the tables in a file's bytes and hands on
their lines in pieces of bounded size, decoded (UTF-8 if the file is valid UTF-8, else CP949 dropping bad
bytes); all splitting into rows and values is done with built-in array functions.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.dates import parse_xer_date
from sitelens.functions.values import parse_number
from sitelens.session import dealt_out
from sitelens.sources.csv_tables import folder_of, write_csv_tables

PIECE_BYTES = 1 << 20
_TABLE = re.compile(rb"^%T\t([^\n]*)\n?", re.MULTILINE)
_FIELDS = re.compile(rb"^%F(?:\t[^\n]*)?\r?$", re.MULTILINE)
_ROW = re.compile(rb"^%R(?:\t|\r?$)", re.MULTILINE)
_LINE_END = re.compile(rb"\n")


def _chunks(data: memoryview) -> Iterator[tuple[memoryview, bool]]:
    """``data`` in pieces of bounded size, and whether each is the last."""
    for i in range(0, len(data), PIECE_BYTES):
        yield data[i : i + PIECE_BYTES], i + PIECE_BYTES >= len(data)


def _utf8(data: memoryview) -> memoryview:
    """``data`` itself if it is valid UTF-8, else what CP949 makes of it without its undecodable bytes."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    try:
        for chunk in _chunks(data):
            decoder.decode(*chunk)
        return data
    except UnicodeDecodeError:
        decoder, out = codecs.getincrementaldecoder("cp949")("ignore"), bytearray()
        for chunk in _chunks(data):
            out += decoder.decode(*chunk).encode()
        return memoryview(out)


def table_pieces(data: memoryview) -> Iterator[tuple[str, list[str], int, int, str]]:
    """(table name, fields, piece from 0, rows before it, lines) for the lines of all tables in an export's bytes."""
    data = _utf8(data)

    def text(part) -> str:
        return codecs.decode(part, "utf-8").replace("\r\n", "\n")

    table = _TABLE.search(data)
    while table:
        following = _TABLE.search(data, table.end())
        start, stop = table.end(), following.start() if following else len(data)
        fields = _FIELDS.search(data, start, stop)
        fields = text(fields[0]).rstrip("\r").split("\t")[1:] if fields else []
        piece = rows = 0
        while start < stop or not piece:
            cut = _LINE_END.search(data, min(start + PIECE_BYTES, stop), stop)
            end = cut.end() if cut else stop
            yield text(table[1]).rstrip("\r").strip(" "), fields, piece, rows, text(data[start:end])
            piece, rows, start = piece + 1, rows + sum(1 for _ in _ROW.finditer(data[start:end])), end
        table = following


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(*batch.columns):
            if content.is_valid:
                for table in table_pieces(memoryview(content.as_buffer())):
                    yield pa.RecordBatch.from_pylist([dict(zip(_PIECES.names, (path.as_py(), *table)))], _PIECES)


_PIECES = pa.schema([("path", pa.string()), ("table_name", pa.string()), ("fields", pa.list_(pa.string())), ("piece", pa.int32()),
                     ("rows_before", pa.int64()), ("lines", pa.string())])


def project_name(path: Column) -> Column:
    """File name without folders and the .xer suffix."""
    return F.regexp_replace(F.regexp_extract(path, r"[^/]*$", 0), r"(?i)\.xer$", "")


def read_xer_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """A binary-file listing of ``*.xer`` files below ``path_glob``."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xer")
        .option("recursiveFileLookup", "true")
        .load(path_glob)
    )


def xer_tables(files: DataFrame) -> DataFrame:
    """The tables of all files: (path, project, table_name, fields, piece, rows_before, lines).

    A long table has several rows, numbered by ``piece`` from 0, of some lines each. Only line-initial markers
    count, and text before the first ``%T`` is skipped. Files are dealt out to all cores, as a listing may be a single block.
    """
    pieces = dealt_out(files.select("path", "content")).mapInArrow(
        _split_files, "path string, table_name string, fields array<string>, piece int, rows_before long, lines string"
    )
    return pieces.select("path", project_name(F.col("path")).alias("project"), *pieces.columns[1:])


def _row_lines(lines: Column) -> Column:
    return F.filter(F.split(lines, "\n", -1), lambda l: l.startswith("%R\t") | (l == "%R"))


def _values(line: Column) -> Column:
    """A row's values in the order of ``fields``: padded with null, an empty value is null, one too many is an error."""
    raw = F.transform(after_tag(line), lambda v: F.when(v != "", v))
    too_long = F.raise_error(F.concat(F.lit("XER row longer than its field list: "), F.col("path"), F.lit(" "), F.col("table_name")))
    return F.when(F.size(raw) > F.size("fields"), too_long).otherwise(
        F.concat(raw, F.array_repeat(F.lit(None).cast("string"), F.size("fields") - F.size(raw)))
    )


def xer_rows(files: DataFrame) -> DataFrame:
    """One row per ``%R`` line: (path, project, table_name, row_pos, fields, values).

    ``values`` is padded with null to the field list; an empty value is null; a row longer than its
    field list raises an error.
    """
    return xer_tables(files).select(
        "path", "project", "table_name", "fields", "rows_before", F.posexplode(_row_lines(F.col("lines"))).alias("pos", "line")
    ).select(
        "path", "project", "table_name", (F.col("rows_before") + F.col("pos") + 1).alias("row_pos"), "fields", _values(F.col("line")).alias("values")
    )


def after_tag(line: Column) -> Column:
    """All tab-separated parts of a line but its tag."""
    parts = F.split(line, "\t", -1)
    return F.slice(parts, F.lit(2), F.size(parts))


def xer_cells(rows: DataFrame) -> DataFrame:
    """Long form: one row per (file, table, row, field) with the value as text or null."""
    return rows.select(
        "path", "project", "table_name", "row_pos",
        F.posexplode(F.arrays_zip(F.col("fields").alias("field"), F.col("values").alias("value"))).alias("p", "fv"),
    ).select(
        "path", "project", "table_name", "row_pos",
        (F.col("p") + 1).cast("int").alias("field_pos"),
        F.col("fv.field").alias("field"),
        F.col("fv.value").alias("value"),
    )


def xer_table(rows: DataFrame, name: str, fields: list[str]) -> DataFrame:
    """Wide text table ``name`` with the given fields (missing fields are null)."""
    def value(f: str) -> Column:
        return F.get(F.col("values"), F.array_position(F.col("fields"), F.lit(f)).cast("int") - 1)

    return rows.where(F.col("table_name") == name).select(
        "path", "project", "row_pos", *[value(f).alias(f) for f in fields]
    )


TASK_TEXT_FIELDS = ["task_id", "wbs_id", "clndr_id", "task_code", "task_name"]
TASK_NUMBER_FIELDS = ["target_drtn_hr_cnt", "total_float_hr_cnt", "phys_complete_pct"]
TASK_DATE_FIELDS = [
    "act_start_date", "act_end_date", "early_start_date", "early_end_date",
    "late_start_date", "late_end_date", "target_start_date", "target_end_date",
]


def task_table(rows: DataFrame) -> DataFrame:
    """Typed TASK rows: texts as text, hour counts and percent as doubles, dates as timestamp_ntz."""
    t = xer_table(rows, "TASK", TASK_TEXT_FIELDS + TASK_NUMBER_FIELDS + TASK_DATE_FIELDS)
    return t.select(
        "path", "project", "row_pos",
        *TASK_TEXT_FIELDS,
        *[parse_number(F.col(c), trim=False).alias(c) for c in TASK_NUMBER_FIELDS],
        *[parse_xer_date(F.col(c)).alias(c) for c in TASK_DATE_FIELDS],
    )


def wbs_table(rows: DataFrame) -> DataFrame:
    return xer_table(rows, "PROJWBS", ["wbs_id", "wbs_name", "parent_wbs_id"])


def calendar_table(rows: DataFrame) -> DataFrame:
    t = xer_table(rows, "CALENDAR", ["clndr_id", "day_hr_cnt", "week_hr_cnt", "month_hr_cnt", "year_hr_cnt"])
    return t.select(
        "path", "project", "row_pos", "clndr_id",
        *[parse_number(F.col(c), trim=False).alias(c) for c in ["day_hr_cnt", "week_hr_cnt", "month_hr_cnt", "year_hr_cnt"]],
    )


def link_table(rows: DataFrame) -> DataFrame:
    """Typed TASKPRED rows: links from a task's predecessor to the task, with their type and lag in hours."""
    t = xer_table(rows, "TASKPRED", ["task_id", "pred_task_id", "pred_type", "lag_hr_cnt"])
    return t.withColumn("lag_hr_cnt", parse_number(F.col("lag_hr_cnt"), trim=False))


def write_xer_tables(files: DataFrame, out_dir: str) -> None:
    """Write each table of each file as one CSV with a header of its own fields; one without rows has the header alone.

    The folders are ``out_dir/project=<project>/export=<folder the file lay in>-<digest of its path>/table=<name>/``,
    so exports of one project stay apart.
    """
    rows = F.transform(_row_lines(F.col("lines")), _values)
    cells = F.when(F.col("piece") == 0, F.concat(F.array("fields"), rows)).otherwise(rows)
    lines = xer_tables(files).select(
        "project", folder_of(F.col("path")).alias("export"), F.col("table_name").alias("table"), "piece", F.posexplode(cells).alias("line", "cells")
    )
    write_csv_tables(lines, ["project", "export", "table"], ["piece", "line"], out_dir)
