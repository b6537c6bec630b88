"""Desktop-schedule exports: one JSON object per file, in which every array of objects is a table.

Files arrive as a binary-file listing. A file counts as a whole: unless all of it is valid JSON in UTF-8, none of it is
read. Records are handed on as they are found, so no more than one file is held at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORDS = 10_000
_SCHEMA = pa.schema([("path", pa.string()), ("table_name", pa.string()), ("row_pos", pa.int64()), ("record", pa.map_(pa.string(), pa.string()))])


def _no_number(name: str):
    raise ValueError(f"{name} is not JSON")


def _text(value) -> str | None:
    """Text as it is (half surrogate pairs become ``?``), null as null, anything else as JSON."""
    if value is None:
        return None
    text = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    return text if text.isascii() else text.encode("utf-8", "replace").decode()


def json_tables(content: bytes) -> Iterator[tuple[str, list[dict]]]:
    """Name and records of every table in a file; an error if the file isn't one valid JSON object."""
    found = json.loads(content.decode("utf-8-sig"), parse_constant=_no_number)
    if not isinstance(found, dict):
        raise ValueError("not an object")
    return ((k, v) for k, v in found.items() if isinstance(v, list) and v and all(isinstance(r, dict) for r in v))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(*batch.columns):
            path = path.as_py()
            try:
                tables = json_tables(content.as_py() or b"")
            except (ValueError, RecursionError):
                yield pa.RecordBatch.from_pylist([{"path": path}], _SCHEMA)
                continue
            for name, records in tables:
                for first in range(0, len(records), RECORDS):
                    rows = [{_text(k): _text(v) for k, v in r.items()}.items() for r in records[first : first + RECORDS]]
                    n = len(rows)
                    columns = [[path] * n, [_text(name)] * n, range(first + 1, first + n + 1), [list(r) for r in rows]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _SCHEMA.types)], schema=_SCHEMA)


def desktop_project(path: Column) -> Column:
    """File name without folders and the .json suffix."""
    return F.regexp_replace(F.regexp_extract(path, r"[^/]*$", 0), r"(?i)\.json$", "")


def desktop_records(files: DataFrame) -> DataFrame:
    """(path, project, table_name, row_pos, record) for every record of every table; an unreadable file has one row of nulls."""
    rows = files.select("path", "content").mapInArrow(_read, "path string, table_name string, row_pos long, record map<string,string>")
    return rows.select("path", desktop_project(F.col("path")).alias("project"), "table_name", "row_pos", "record")
