"""Standard scores and outlier rules (z-score and interquartile fences).

Statistics come from one aggregate pass and are applied as literals, so the
scoring pass is a plain projection and filter with no join or shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.quantiles import positional_quantiles
from tessera.operators.stats import as_double, melt, moments


def zscore_expr(c: str, mean: float | None, sd: float | None) -> Column:
    """``(x - mean) / sd`` as DOUBLE; null when x is missing or sd is 0 or unknown."""
    if mean is None or sd is None or sd == 0 or sd != sd:
        return F.lit(None).cast("double")
    return (as_double(c) - F.lit(mean)) / F.lit(sd)


def zscores(df: DataFrame, columns: Sequence[str], ddof: int = 0) -> dict[str, Column]:
    """Z-score expressions for each column (deviation with divisor n - ddof)."""
    stats = moments(df, columns, ddof)
    return {c: zscore_expr(c, *stats[c]) for c in columns}


def fences(df: DataFrame, columns: Sequence[str], factor: float = 1.5, **quantile_options) -> dict[str, tuple]:
    """Interquartile fences per column: ``(q1, q3, lower, upper)`` or Nones."""
    quartiles = positional_quantiles(melt(df, columns), keys=list(columns), **quantile_options).collect()
    out = {}
    for r in quartiles:
        if r["q1"] is None:
            out[r["column"]] = (None, None, None, None)
        else:
            iqr = r["q3"] - r["q1"]
            out[r["column"]] = (r["q1"], r["q3"], r["q1"] - factor * iqr, r["q3"] + factor * iqr)
    return out


def outside(c: Column, lower: float | None, upper: float | None) -> Column:
    """True when the value lies strictly below ``lower`` or above ``upper``."""
    if lower is None or upper is None:
        return F.lit(False)
    return F.coalesce((c < F.lit(lower)) | (c > F.lit(upper)), F.lit(False))


def long_outliers(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
                  bounds: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """One row per (record, column) whose value is outside that column's bounds.

    Returns ``ids..., column, value, lower, upper``.
    """
    def pick(i: int) -> Column:
        expr = F.lit(None).cast("double")
        for c in columns:
            val = bounds[c][i]
            expr = F.when(F.col("column") == c, F.lit(val).cast("double")).otherwise(expr)
        return expr

    long = melt(df, columns, ids)
    return (long.withColumn("lower", pick(0)).withColumn("upper", pick(1))
            .where((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))))


def rows_outside_bounds(df: DataFrame, bounds: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """Whole rows with a value strictly outside its column's bounds in any of
    the named columns; a column without bounds never matches."""
    conds = [outside(as_double(c), lo, hi) for c, (lo, hi) in bounds.items()]
    if not conds:
        return df.where(F.lit(False))
    cond = conds[0]
    for more in conds[1:]:
        cond = cond | more
    return df.where(cond)
