"""Value parsing and coercion expressions for loosely typed inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal or exponent number: what counts as numeric text (no thousands separators, no
# suffixes such as "d", no NaN or Infinity).
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A whole number as text.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def parse_number(text: Column, trim: bool = True) -> Column:
    """Double value of numeric text, else null."""
    t = F.trim(text) if trim else text
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))


def parse_integer(text: Column, trim: bool = True) -> Column:
    """Long value of whole-number text, else null."""
    t = F.trim(text) if trim else text
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def null_if_blank(text: Column) -> Column:
    """Empty text becomes null."""
    return F.when(text != F.lit(""), text)


def nan_to_null(x: Column) -> Column:
    """Floating NaN becomes null."""
    return F.when(~F.isnan(x), x)
