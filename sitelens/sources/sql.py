"""Loading sheets into SQL databases as all-text tables, through Spark's JDBC writer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.operators.clean import drop_columns, sanitize_headers
from sitelens.sources.sheets import MISSING_TOKENS


def fill_none_text(df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS, text: str = "None") -> DataFrame:
    """Every cell as text; null and missing-value tokens become ``text``. Columns become non-null."""
    return df.select(
        *[
            F.coalesce(F.when(~F.col(f"`{c}`").cast("string").isin(list(tokens)), F.col(f"`{c}`").cast("string")), F.lit(text)).alias(c)
            for c in df.columns
        ]
    )


def sql_strings_table(df: DataFrame, drop: Sequence[str] = ()) -> DataFrame:
    """The all-text, non-null, SQL-safe-header table the loader inserts."""
    return sanitize_headers(fill_none_text(drop_columns(df, drop)))


def write_sql_strings(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Create ``table`` (failing if it exists) with non-null text columns and insert every row.

    Spark's JDBC writer quotes names, batches inserts per partition and commits; the dialect picks
    the text type.
    """
    df.write.jdbc(url, table, mode="errorifexists", properties=properties or {})
