"""Many small tables of different columns, written as one CSV each by a single job."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def folder_of(path: Column) -> Column:
    """A folder name for the file at ``path``: that of the folder it lies in, and a digest that keeps equal names apart."""
    return F.concat_ws("-", F.regexp_extract(path, r"([^/]*)/[^/]*$", 1), F.substring(F.md5(path), 1, 8))


def _csv_line(cells: Column) -> Column:
    """``cells`` as one CSV line; text with commas, quotes or line breaks is quoted, null is empty."""
    quoted = lambda v: F.when(v.rlike('[",\r\n]'), F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(v)
    return F.array_join(F.transform(cells, lambda v: F.coalesce(quoted(v), F.lit(""))), ",")


def write_csv_tables(lines: DataFrame, folders: Sequence[str], order: Sequence[str], out_dir: str, bom: bool = False) -> None:
    """Write the lines of many tables (``cells``: array of text), one CSV per distinct ``folders`` below ``out_dir``.

    The header of a table has 0 in all columns of ``order``. ``bom`` marks each file as UTF-8 for spreadsheet tools.
    As a table is one file, one task writes it; its lines are sorted on disk if need be.
    """
    text = _csv_line(F.col("cells"))
    if bom:
        header = reduce(and_, (F.col(c) == 0 for c in order))
        text = F.when(header, F.concat(F.lit("\ufeff"), text)).otherwise(text)
    placed = lines.repartition(*folders).sortWithinPartitions(*folders, *order)
    placed.select(*folders, text.alias("value")).write.partitionBy(*folders).text(out_dir)
