"""Checks and batches shared by the operators on embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that can be compared with others of their length.

    Left out are null vectors, those with a null or non-finite component, zero
    vectors, and rows without an id.
    """
    value = F.col("embedding")
    whole = value.isNotNull() & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(whole, F.lit(False))
                         & F.exists(value, lambda x: x != 0)).select(F.col("vec_id").cast("long"), "embedding")


def lengths(vectors: DataFrame) -> dict[int, int]:
    """How many vectors there are of each length."""
    return {r["n"]: r["count"] for r in vectors.groupBy(F.size("embedding").alias("n")).count().orderBy("n").collect()}


def matrix(column: pa.Array, dimension: int) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, max(1, dimension)).astype(float)
