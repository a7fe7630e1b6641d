"""Column statistics computed in a single pass over the data.

Each function issues one global aggregate for all requested columns
(partial aggregation in every task, one small final merge) and reshapes the
single result row into one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def as_double(c: str) -> Column:
    """The column widened to DOUBLE, with NaN treated as missing."""
    v = F.col(c).cast("double")
    return F.nanvl(v, F.lit(None).cast("double"))


def melt(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = (),
         name: str = "column", value: str = "value", drop_nulls: bool = True) -> DataFrame:
    """Long form ``(ids..., column, value)`` with values widened to DOUBLE."""
    wide = df.select(*ids, *[as_double(c).alias(c) for c in columns])
    long = wide.unpivot(list(ids), list(columns), name, value)
    return long.where(F.col(value).isNotNull()) if drop_nulls else long


def _reshape(df: DataFrame, columns: Sequence[str], metrics: Sequence[tuple[str, str, callable]]) -> DataFrame:
    aggs = []
    for i, c in enumerate(columns):
        v = as_double(c)
        for metric, _, fn in metrics:
            aggs.append(fn(v).alias(f"m{i}_{metric}"))
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"),
                 *[F.col(f"m{i}_{metric}").cast(kind).alias(metric) for metric, kind, _ in metrics])
        for i, c in enumerate(columns)])
    return one.select(F.inline(rows))


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: count of values, mean, sample deviation, minimum, maximum.

    Values are widened to DOUBLE.  ``stddev`` is null below two values and
    every statistic is null for a column without values.
    """
    metrics = [
        ("count", "bigint", F.count),
        ("mean", "double", F.avg),
        ("stddev", "double", F.stddev_samp),
        ("min", "double", F.min),
        ("max", "double", F.max),
    ]
    return _reshape(df, columns, metrics)


def summary_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: count, mean, population deviation, minimum, maximum."""
    metrics = [
        ("count", "bigint", F.count),
        ("mean", "double", F.avg),
        ("stdev", "double", F.stddev_pop),
        ("min", "double", F.min),
        ("max", "double", F.max),
    ]
    return _reshape(df, columns, metrics)


def scalar_row(df: DataFrame) -> Row:
    """The single row of a global aggregate (a handful of numbers)."""
    rows = df.collect()
    if len(rows) != 1:
        raise ValueError(f"expected one row, got {len(rows)}")
    return rows[0]


def moments(df: DataFrame, columns: Sequence[str], ddof: int) -> dict[str, tuple[float | None, float | None]]:
    """Mean and standard deviation (divisor n - ddof) of each column, one pass."""
    dev = F.stddev_pop if ddof == 0 else F.stddev_samp
    row = scalar_row(df.agg(*[e for i, c in enumerate(columns)
                              for e in (F.avg(as_double(c)).alias(f"m{i}"),
                                        dev(as_double(c)).alias(f"s{i}"))]))
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(columns)}
