"""Delimited sheets: header CSV with the usual missing-value tokens, and UTF-16 tab-separated exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

# Cell texts that spreadsheet and pandas readers treat as missing.
MISSING_TOKENS = ("", "NA", "N/A", "null", "None")


def null_tokens(df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Text cells equal to a missing-value token become null; floating NaN becomes null."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType):
            c = F.when(~c.isin(list(tokens)), c)
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.when(~F.isnan(c), c)
        out.append(c.alias(f.name))
    return df.select(*out)


def scan_csv(spark: SparkSession, path: str, schema=None, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Read header CSV (RFC 4180 quoting, values may span lines) with inferred or given types.

    Cells equal to one of ``tokens`` are missing, and so is a floating NaN. Types are inferred after
    the tokens are removed, so a numeric column whose missing cells read ``NA`` still comes back
    numeric.
    """
    reader = _reader(spark)
    if schema is not None:
        return null_tokens(reader.schema(schema).csv(path), tokens)
    cleaned = null_tokens(reader.csv(path), tokens)
    typed = cleaned.select(
        *[F.col(f"`{n}`").try_cast(t).alias(n) if t != "string" else F.col(f"`{n}`") for n, t in _infer_types(cleaned)]
    )
    return null_tokens(typed, ())


def _infer_types(df: DataFrame) -> list[tuple[str, str]]:
    """Per column: bigint if every non-null value is an integer, double if every one is a number,
    else string. One aggregate pass; only the verdicts reach the driver."""
    checks = []
    for n in df.columns:
        c = F.col(f"`{n}`")
        checks.append(F.bool_and(c.isNull() | c.rlike(r"^[+-]?[0-9]+$")).alias(f"i_{len(checks)}"))
        checks.append(F.bool_and(c.isNull() | c.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$")).alias(f"d_{len(checks)}"))
    row = df.agg(*checks).first()
    out = []
    for k, n in enumerate(df.columns):
        is_int, is_num = row[2 * k], row[2 * k + 1]
        out.append((n, "bigint" if is_int else "double" if is_num else "string"))
    return out


def _writer(df: DataFrame):
    """CSV writer with a header and RFC 4180 quoting that keeps values exactly (no trimming)."""
    return (
        df.write.option("header", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )


def _reader(spark: SparkSession):
    """CSV reader matching :func:`_writer`: values may span lines and keep their edge spaces."""
    return (
        spark.read.option("header", True).option("multiLine", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )


def write_csv(df: DataFrame, path: str, bom: bool = False, partition_by: Sequence[str] = ()) -> None:
    """Header CSV in UTF-8 with RFC 4180 quoting. ``bom`` marks the file as UTF-8 for spreadsheet
    tools by prefixing the first written header with U+FEFF."""
    if bom:
        first = next(c for c in df.columns if c not in partition_by)
        df = df.withColumnRenamed(first, "\ufeff" + first)
    w = _writer(df)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def write_utf16_sheet(df: DataFrame, path: str) -> None:
    """UTF-16 tab-separated sheet with a header; values with tabs, quotes or breaks are quoted."""
    _writer(df.select(*[F.col(c).cast("string") for c in df.columns])).option("sep", "\t").option(
        "encoding", "UTF-16"
    ).option("lineSep", "\n").csv(path)


def read_utf16_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-16 tab-separated sheet with a header; all values as text."""
    return _reader(spark).option("sep", "\t").option("encoding", "UTF-16").csv(path)
