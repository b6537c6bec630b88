"""Tables whose records are maps of text: their columns, cells and CSV lines.

``records`` has the key columns that name a table, row_pos (from 1) and record (map of text). A table's columns are
the union of its records' keys in first-seen order; a key that a record lacks gives null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def table_columns(records: DataFrame, table: Sequence[str]) -> DataFrame:
    """(table..., col_pos, column_name) for every column of every table."""
    keys = records.select(*table, "row_pos", F.posexplode(F.map_keys("record")).alias("key_pos", "column_name"))
    first = keys.groupBy(*table, "column_name").agg(F.min(F.struct("row_pos", "key_pos")).alias("f"))
    w = Window.partitionBy(*table).orderBy("f")
    return first.select(*table, F.row_number().over(w).cast("int").alias("col_pos"), "column_name")


def _headers(records: DataFrame, table: Sequence[str]) -> DataFrame:
    """(table..., names): the column names of every table, in order."""
    cols = table_columns(records, table).groupBy(*table).agg(F.sort_array(F.collect_list(F.struct("col_pos", "column_name"))).alias("cols"))
    return cols.select(*table, F.col("cols.column_name").alias("names"))


def record_cells(records: DataFrame, table: Sequence[str]) -> DataFrame:
    """(table..., row_pos, col_pos, column_name, value): one row per record and column of its table."""
    cells = records.join(_headers(records, table), list(table)).select(*table, "row_pos", "record", F.posexplode("names").alias("p", "column_name"))
    return cells.select(*table, "row_pos", (F.col("p") + 1).cast("int").alias("col_pos"), "column_name", F.col("record")[F.col("column_name")].alias("value"))


def record_lines(records: DataFrame, table: Sequence[str]) -> DataFrame:
    """(table..., row_pos, cells): the lines of every table's CSV; the header has row_pos 0."""
    headers = _headers(records, table)
    rows = records.join(headers, list(table)).select(*table, "row_pos", F.transform("names", lambda n: F.col("record")[n]).alias("cells"))
    return headers.select(*table, F.lit(0).cast("long").alias("row_pos"), F.col("names").alias("cells")).unionByName(rows)
