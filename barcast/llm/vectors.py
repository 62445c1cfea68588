"""Checks and conversions shared by the operators on embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for a vector that is not null or zero and holds only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id, embedding (doubles), label and ``size``, the number of dimensions."""
    rows = embeddings.where(usable(F.col("embedding")))
    return rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label", F.size("embedding").alias("size"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
