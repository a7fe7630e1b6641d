"""Ordering: top-k, first-n and numbering every row of a global sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as a partial top-k in every task followed by
    one merge of at most k rows per task; the rank is then numbered over
    those k rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_global_position(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Number every row of a global sort from 1, without a single-task window.

    The sorted data is range-partitioned and checkpointed (so partition
    contents are fixed even if an executor is lost); the row count of each
    partition gives its starting offset, and a row's position is its
    partition's offset plus its index inside the partition.  Only one number
    per partition reaches the driver.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    tagged = (df.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    stored = tagged.checkpoint(eager=True)
    sizes = sorted((r["_pid"], r["n"]) for r in stored.groupBy("_pid").agg(F.count("*").alias("n")).collect())
    offsets, running = [], 0
    for pid, n in sizes:
        offsets.append((pid, running))
        running += n
    starts = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _start long")
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (stored.join(F.broadcast(starts), "_pid")
            .withColumn(position, F.col("_start") + local_index + 1)
            .drop("_pid", "_mid", "_start"))
