"""Missing values: reports, dropping, mean filling and seeded random filling."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import seeded_hash, seeded_index
from tessera.operators.stats import as_double, melt, scalar_row


def complete(columns: Sequence[str]) -> Column:
    """True when none of the columns is null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with a value in every column (all columns by default)."""
    return df.where(complete(columns or df.columns))


def missing_row_report(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: rows before, rows with every value, and rows removed."""
    cols = columns or df.columns
    counted = df.agg(F.count(F.lit(1)).alias("rows_before"),
                     F.count_if(complete(cols)).alias("rows_after"))
    return counted.select("rows_before", "rows_after",
                          (F.col("rows_before") - F.col("rows_after")).alias("removed"))


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Mean of the observed values of each column, in DOUBLE, one pass."""
    row = scalar_row(df.agg(*[F.avg(as_double(c)).alias(f"m{i}") for i, c in enumerate(columns)]))
    return {c: row[f"m{i}"] for i, c in enumerate(columns)}


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill the gaps of each column with the mean of its observed values.

    The mean is cast to the column's type: rounded for FLOAT, truncated toward
    zero for integers.  A column with no values keeps its gaps.
    """
    means = column_means(df, columns)
    types = dict(df.dtypes)
    fills = {}
    for c in columns:
        if means[c] is not None:
            fills[c] = F.coalesce(F.col(c), F.lit(means[c]).cast(types[c]))
    return df.withColumns(fills)


def fill_constant(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace nulls in each named column by its value, cast to the column's type."""
    types = dict(df.dtypes)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in values.items()}) if values else df


def sample_pools(df: DataFrame, cell_key: str, columns: Sequence[str], size: int = 10,
                 seed: int = 0) -> DataFrame:
    """A uniform sample without replacement of each column's observed cells.

    ``cell_key`` must tell rows apart (repeated records included), for
    example a hash of the source file and row position.  Every cell gets a
    seeded hash of (column, cell key); the ``size`` cells with the smallest
    hashes form the pool.  The choice depends only on the seed and the data,
    never on partitioning.  One pass ranks the cells of all columns, and every
    task passes on at most ``size`` of each column.

    Returns ``column, position, value`` with value as DOUBLE.
    """
    cells = melt(df, columns, ids=[cell_key])
    drawn = cells.withColumn("_h", seeded_hash(seed, "pool", F.col("column"), F.col(cell_key)))
    w = Window.partitionBy("column").orderBy("_h", cell_key)
    return (drawn.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= size)
            .select("column", "position", "value"))


def impute_random(df: DataFrame, id_col: str, columns: Sequence[str], pools: dict[str, list],
                  seed: int = 0) -> DataFrame:
    """Fill each gap with a value drawn from its column's pool (hot deck).

    ``pools`` maps a column to its few donor values.  The draw for a cell is
    a seeded hash of (column, record id), so rows sharing an id get the same
    values and reruns give the same table.  Types are kept.
    """
    types = dict(df.dtypes)
    fills = {}
    for c in columns:
        pool = pools.get(c) or []
        if not pool:
            continue
        arr = F.array(*[F.lit(v).cast(types[c]) for v in pool])
        idx = seeded_index(seed, "draw", F.lit(len(pool)), F.lit(c), F.col(id_col))
        fills[c] = F.coalesce(F.col(c), F.element_at(arr, (idx + 1).cast("int")))
    return df.withColumns(fills)


def pools_as_dict(pools: DataFrame) -> dict[str, list]:
    """Collect the small pool table (``size`` rows per column) in position order."""
    out: dict[str, list] = {}
    for r in pools.orderBy("column", "position").collect():
        out.setdefault(r["column"], []).append(r["value"])
    return out
