"""Standardising feature arrays and reducing them by principal components.

``fit_scaled_pca`` fits, as one model, the per-feature means and sample
deviations and the leading eigenvectors of the standardised covariance.

* Means and deviations come from Spark ML's ``Summarizer`` (the
  distributed summary behind ``StandardScaler``), in one pass.
* The covariance is a distributed sum: every task multiplies its block of
  standardised rows into a d x d partial product with NumPy, and the partial
  products are summed row by row across tasks.  Only that d x d matrix (its
  size set by the feature count, never by the row count) reaches the
  driver, where a block subspace iteration finds the leading eigenpairs
  (O(d^2 k) per step rather than a full O(d^3) decomposition).  Spark ML's
  own PCA decomposes the same matrix in full on the driver, which takes
  minutes at thousands of features.
* Component signs are fixed: the loading of largest magnitude is positive.

The fitted ``ScaledPCAModel`` projects rows in Arrow batches (NumPy on
zero-copy views of the batch) and is saved as a row of a Parquet table, so a
later job can apply it without refitting.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

# Ship this module's functions to Python workers by value (NumPy and Arrow
# are all the workers need).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MODEL_SCHEMA = StructType([
    StructField("mean", ArrayType(DoubleType())),
    StructField("std", ArrayType(DoubleType())),
    StructField("variance", ArrayType(DoubleType())),
    StructField("components", ArrayType(ArrayType(DoubleType()))),
    StructField("rows", LongType()),
])


def standardize(x: np.ndarray, mean: np.ndarray, std: np.ndarray) -> np.ndarray:
    """``(x - mean) / std`` per feature, 0 where the deviation is 0."""
    safe = np.where(std > 0, std, 1.0)
    return np.where(std > 0, (x - mean) / safe, 0.0)


def to_matrix(arr: pa.Array, width: int) -> np.ndarray:
    """A list column of equal-length rows as a (rows, width) float matrix."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    if len(arr) == 0:
        return np.zeros((0, width))
    return arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(len(arr), width)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """A (rows, width) matrix as a list column, one row per list."""
    rows, width = matrix.shape
    offsets = pa.array(np.arange(0, rows * width + 1, width, dtype=np.int64), type=pa.int64())
    return pa.LargeListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(matrix).ravel())).cast(
        pa.list_(pa.float64()))


@dataclass
class ScalerStats:
    mean: np.ndarray
    std: np.ndarray
    rows: int


def fit_scaler(df: DataFrame, features: str) -> ScalerStats:
    """Per-feature mean and sample deviation (divisor n - 1) of an array column.

    One pass of Spark ML's ``Summarizer`` (the summary ``StandardScaler``
    fits on), which also yields the row count.
    """
    vec = df.select(array_to_vector(F.col(features)).alias("_v"))
    summary = vec.select(Summarizer.metrics("mean", "variance", "count").summary(F.col("_v")).alias("s"))
    row = summary.select("s.mean", "s.variance", "s.count").collect()[0]
    rows = int(row["count"])
    if rows == 0:
        raise ValueError("cannot fit on an empty feature table")
    mean = row["mean"].toArray()
    var = row["variance"].toArray() if rows > 1 else np.zeros(len(mean))
    return ScalerStats(mean, np.sqrt(np.clip(np.nan_to_num(var), 0.0, None)), rows)


def scale_column(features: Column, stats: ScalerStats) -> Column:
    """Standardised copy of an array column, as an Arrow-batched projection."""
    mean, std = stats.mean, stats.std

    @F.arrow_udf(ArrayType(DoubleType()))
    def _scale(col: pa.Array) -> pa.Array:
        return from_matrix(standardize(to_matrix(col, len(mean)), mean, std))

    return _scale(features)


def _gram(df: DataFrame, column: str, stats: ScalerStats) -> np.ndarray:
    """Sum over rows of z z^T, z the standardised features, across tasks.

    Each task standardises its rows and multiplies them into one d x d
    partial product with NumPy.  The product is symmetric, so only its upper
    triangle is summed by row index and fetched as Arrow data.
    """
    width = len(stats.mean)
    mean, std = stats.mean, stats.std
    upper = np.triu_indices(width)
    schema = StructType([StructField("i", IntegerType()), StructField("row", ArrayType(DoubleType()))])

    def partial(batches):
        acc = np.zeros((width, width))
        seen = False
        for batch in batches:
            if batch.num_rows:
                z = standardize(to_matrix(batch.column(0), width), mean, std)
                acc += z.T @ z
                seen = True
        if seen:
            ends = np.concatenate([[0], np.cumsum(np.arange(width, 0, -1))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(width, dtype=np.int32)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(acc[np.triu_indices(width)]))], names=["i", "row"])

    summed = (df.select(column).mapInArrow(partial, schema).groupBy("i")
              .agg(Summarizer.sum(array_to_vector(F.col("row"))).alias("s"))
              .select("i", vector_to_array("s").alias("s")))
    rows = summed.toArrow().sort_by("i").column("s").combine_chunks()
    out = np.zeros((width, width))
    out[upper] = rows.flatten().to_numpy(zero_copy_only=False)
    return out + np.triu(out, 1).T


def top_eigenpairs(cov: np.ndarray, k: int, tol: float = 1e-10, max_iter: int = 500,
                   seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues (descending) and unit eigenvectors of a
    symmetric positive semi-definite matrix.

    Block subspace iteration with a Rayleigh-Ritz step costs O(d^2 b) per
    iteration (b a little above k) instead of the O(d^3) of a full
    decomposition.  It stops when every wanted pair has a residual
    ||C v - l v|| below ``tol`` times the largest eigenvalue; a full
    decomposition is the fallback when it does not converge.
    """
    width = cov.shape[0]
    k = min(k, width)
    block = min(width, 4 * k + 20)
    rng = np.random.default_rng(seed)
    basis, _ = np.linalg.qr(cov @ rng.standard_normal((width, block)))
    for _ in range(max_iter):
        product = cov @ basis
        ritz_values, ritz_vectors = np.linalg.eigh(basis.T @ product)
        order = np.argsort(ritz_values)[::-1]
        ritz_values, ritz_vectors = ritz_values[order], ritz_vectors[:, order]
        vectors = basis @ ritz_vectors
        residual = product @ ritz_vectors - vectors * ritz_values
        scale = max(abs(ritz_values[0]), 1e-300)
        if np.all(np.linalg.norm(residual[:, :k], axis=0) <= tol * scale):
            return ritz_values[:k], vectors[:, :k]
        basis, _ = np.linalg.qr(product @ ritz_vectors)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    return values[order], vectors[:, order]


def principal_components(gram: np.ndarray, rows: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Top-k eigenvalues and unit eigenvectors of gram / (rows - 1), signed
    so that each vector's entry of largest magnitude is positive."""
    cov = gram / max(rows - 1, 1)
    values, vectors = top_eigenpairs((cov + cov.T) / 2, k)
    vectors = vectors.T.copy()
    for comp in vectors:
        if comp[np.argmax(np.abs(comp))] < 0:
            comp *= -1
    return np.clip(values, 0.0, None), vectors


@dataclass
class ScaledPCAModel:
    """Fitted scaling plus projection on the leading principal components."""

    mean: np.ndarray
    std: np.ndarray
    variance: np.ndarray
    components: np.ndarray
    rows: int

    def transform_column(self, features: Column) -> Column:
        """The k projections of each row's standardised features."""
        mean, std, comps = self.mean, self.std, self.components

        @F.arrow_udf(ArrayType(DoubleType()))
        def _project(col: pa.Array) -> pa.Array:
            return from_matrix(standardize(to_matrix(col, len(mean)), mean, std) @ comps.T)

        return _project(features)

    def save(self, spark: SparkSession, path: str) -> None:
        """Add the model to the table at ``path``; earlier ones stay."""
        row = (self.mean.tolist(), self.std.tolist(), self.variance.tolist(),
               [c.tolist() for c in self.components], int(self.rows))
        spark.createDataFrame([row], MODEL_SCHEMA).coalesce(1).write.mode("append").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ScaledPCAModel":
        """The model saved last at ``path``."""
        saved = spark.read.schema(MODEL_SCHEMA).parquet(path)
        r = saved.orderBy(F.col("_metadata.file_modification_time").desc()).first()
        return cls(np.asarray(r["mean"]), np.asarray(r["std"]), np.asarray(r["variance"]),
                   np.asarray(r["components"]).reshape(len(r["variance"]), len(r["mean"])), r["rows"])


def fit_scaled_pca(df: DataFrame, features: str, k: int = 15) -> ScaledPCAModel:
    """Fit scaling and a k-component PCA on an array column, as one model."""
    stats = fit_scaler(df, features)
    gram = _gram(df, features, stats)
    variance, components = principal_components(gram, stats.rows, k)
    return ScaledPCAModel(stats.mean, stats.std, variance, components, stats.rows)
