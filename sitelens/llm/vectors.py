"""Vectors as numpy matrices, shared by the search and the near-duplicate search."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is not null, has only finite components and is not all zero."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(column).isNotNull() & finite & F.exists(column, lambda x: x != 0))


def matrix(column) -> np.ndarray:
    return np.stack(column.to_list()).astype(np.float64) if len(column) else np.zeros((0, 1))
