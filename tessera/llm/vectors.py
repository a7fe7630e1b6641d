"""Embedding columns: choosing usable vectors and moving them into arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def usable_vectors(embeddings: DataFrame) -> tuple[DataFrame, int]:
    """``vec_id, embedding`` of the vectors that can be compared, and their dimension.

    Left out are null and all-zero vectors, those with a null or non-finite
    component, and those of another length than most.  The dimension is 0 if
    nothing is left.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(
        F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda x: x != 0))
    most = usable.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    size = most["d"] if most else 0
    return usable.where(F.size("embedding") == size), size


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A list column without nulls as a matrix with ``size`` columns."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
