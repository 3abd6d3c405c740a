"""Helpers for tables of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparable(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id, vector`` of every row; ``vector`` is null where it cannot be compared.

    That is so without an id, and for vectors that are null, all zero or hold
    null or non-finite components.
    """
    vector = F.transform(F.col(vector_col), lambda x: x.cast("double") + 0.0)  # -0.0 becomes 0.0
    good = F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.select(F.col(id_col).alias("id"), vector.alias("vector")).withColumn(
        "vector", F.when(good, F.col("vector")))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of vectors of one length as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(len(column), -1)
