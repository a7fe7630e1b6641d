"""Stored tables: one Parquet file or folder per table inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Column pruning and filters written later reach the Parquet scan, so the
    jobs never select columns by hand before filtering.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def range_source(spark: SparkSession, n: int, column: str = "value") -> DataFrame:
    """The integers 1..n, both ends included, generated across partitions."""
    return spark.range(1, n + 1).withColumnRenamed("id", column)
