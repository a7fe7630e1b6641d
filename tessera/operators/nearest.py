"""Matching every row of a table to the nearest label centre, the row itself left out."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.features import to_matrix
from tessera.session import output_dir, write_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Centres that serve as landmarks, which bounds what tasks and driver hold.
LANDMARKS = 256


def _distances(points: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Euclidean distance of every point to every landmark, one landmark at a time."""
    return np.stack([np.linalg.norm(points - mark, axis=1) for mark in landmarks], axis=1)


def nearest_label(rows: DataFrame, size: int, landmarks: int = LANDMARKS) -> DataFrame:
    """``id, label, matched_label, distance`` for rows with ``id, label, vector`` (``size`` numbers).

    A label's centre is the mean vector of its rows without the row being
    matched, taken from the label's sum and count.  Equal distances go to the
    smallest label.  Without any centre both results are null.

    Centres are dealt to the nearest of a few landmarks, themselves centres.
    The distances to the landmarks bound how far the nearest centre of a row
    can be, and so name the only groups that can hold it; the row meets those
    groups in an ordinary join.  The choice of landmarks affects the work,
    never the result.
    """
    spark = rows.sparkSession
    store = lambda df, part: write_table(df, output_dir(spark, f"nearest_{part}"))
    rows = store(rows.select("id", "label", "vector"), "rows")
    sums = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.array(
        *[F.sum(F.get("vector", F.lit(i))) for i in range(size)]).alias("sum"))
    centres = store(sums.withColumn("centre", F.transform("sum", lambda s: s / F.col("n"))), "centres")
    chosen = centres.orderBy(F.xxhash64("label"), "label").limit(landmarks).select("label", "centre").collect()
    if not chosen:
        return rows.select("id", "label", F.lit("").alias("matched_label"), F.lit(0.0).alias("distance"))
    marks, names = np.array([c["centre"] for c in chosen]), np.array([c["label"] for c in chosen])

    @F.arrow_udf("struct<landmark: int, away: double>")
    def nearest_landmark(vectors: pa.Array) -> pa.Array:
        away = _distances(to_matrix(vectors, size), marks)
        return pa.StructArray.from_arrays(
            [pa.array(away.argmin(axis=1).astype(np.int32)), pa.array(away.min(axis=1))], ["landmark", "away"])

    dealt = store(centres.withColumn("_near", nearest_landmark("centre")).select("label", "centre", "_near.*"), "dealt")
    reach = np.full(len(marks), -np.inf)
    for group in dealt.groupBy("landmark").agg(F.max("away").alias("reach")).collect():
        reach[group["landmark"]] = group["reach"]

    @F.arrow_udf("array<int>")
    def groups_in_reach(vectors: pa.Array, labels: pa.Array) -> pa.Array:
        away = _distances(to_matrix(vectors, size), marks)
        other = labels.to_numpy(zero_copy_only=False)[:, None] != names
        bound = np.where(other, away, np.inf).min(axis=1, initial=np.inf)
        near = away - reach <= bound[:, None] * (1 + 1e-9) + 1e-9
        return pa.array([np.flatnonzero(row) for row in near], pa.list_(pa.int32()))

    def distance(centre: str) -> F.Column:
        return F.sqrt(sum((F.get("vector", F.lit(i)) - F.get(centre, F.lit(i))) ** 2 for i in range(size)))

    others = (rows.select("id", "label", "vector", F.explode(groups_in_reach("vector", "label")).alias("landmark"))
              .join(dealt.select(F.col("label").alias("_other"), "centre", "landmark"), "landmark")
              .where(F.col("label") != F.col("_other"))
              .select("id", "label", F.struct(distance("centre").alias("distance"), F.col("_other").alias("label")).alias("_match")))
    left = F.transform(F.arrays_zip("sum", "vector"), lambda x: (x["sum"] - x["vector"]) / (F.col("n") - 1))
    own = (rows.join(centres.select("label", "n", "sum"), "label")
           .select("id", "label", "vector", F.when(F.col("n") > 1, left).alias("_own"))
           .select("id", "label", F.when(F.col("_own").isNotNull(), F.struct(
               distance("_own").alias("distance"), F.col("label").alias("label"))).alias("_match")))
    return (others.unionByName(own).groupBy("id", "label").agg(F.min("_match").alias("_match"))
            .select("id", "label", F.col("_match.label").alias("matched_label"), "_match.distance"))
