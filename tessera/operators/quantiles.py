"""Positional quantiles: exact at any size, and approximate with a rank bound.

The exact quantile at probability p of n sorted values is the value at
zero-based position floor(p * n), with no interpolation (for 1..8 the
quartiles are 3 and 7).

Sorting a whole column, or collecting it, does not scale.  Instead the
target is bracketed:

1. an approximate quantile sketch (``percentile_approx``, rank error at most
   n / accuracy) gives values ``lo <= hi`` around the target rank;
2. one counting pass checks that the bracket really holds the target and
   counts the values below it;
3. while a bracket still holds too many rows, it is narrowed again inside
   itself;
4. the distinct values of the final, small bracket are counted and ranked
   with a running sum, which pins the exact value.

All targets (every column, every probability) share each pass, and the
driver only ever sees a few numbers per target.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType


@dataclass
class _Target:
    key: object
    prob: float
    rank: int          # zero-based target position among all values of the key
    lo: float | None   # bracket, inclusive; None means unbounded
    hi: float | None
    below: int         # values of the key strictly below lo
    inside: int        # values of the key within [lo, hi]


def _in_bracket(t: _Target, k, v):
    cond = k == F.lit(t.key)
    if t.lo is not None:
        cond = cond & (v >= F.lit(t.lo))
    if t.hi is not None:
        cond = cond & (v <= F.lit(t.hi))
    return cond


def _key_counts(base: DataFrame) -> list:
    return base.groupBy("k").agg(F.count("*").alias("n")).collect()


def positional_quantiles(long_df: DataFrame, probs: Sequence[float] = (0.25, 0.75),
                         names: Sequence[str] = ("q1", "q3"), key: str = "column",
                         value: str = "value", keys: Sequence | None = None,
                         max_exact_rows: int = 1_000_000, accuracy: int = 10_000,
                         max_rounds: int = 8) -> DataFrame:
    """Exact positional quantiles of ``value`` for each ``key``.

    Returns ``key, n, <names...>``: one row per key (all of ``keys`` when
    given, so a key without values still gets a row with n = 0 and null
    quantiles).  Nulls and NaN are not values.
    """
    spark = long_df.sparkSession
    v = F.nanvl(F.col(value).cast("double"), F.lit(None).cast("double"))
    base = long_df.select(F.col(key).alias("k"), v.alias("v")).where(F.col("v").isNotNull())
    # Every pass reads the same two columns; keep them (in memory, spilling
    # to disk) instead of re-reading and re-parsing the source each time.  A
    # lost block is recomputed from the source.
    base = base.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _positional_quantiles(spark, base, long_df, probs, names, key, keys,
                                     max_exact_rows, accuracy, max_rounds)
    finally:
        base.unpersist()


def _positional_quantiles(spark, base, long_df, probs, names, key, keys, max_exact_rows, accuracy,
                          max_rounds) -> DataFrame:
    counts = {r["k"]: r["n"] for r in _key_counts(base)}
    all_keys = list(keys) if keys is not None else sorted(counts, key=str)
    targets: list[_Target] = []
    for k in all_keys:
        n = counts.get(k, 0)
        if n == 0:
            continue
        for p in probs:
            targets.append(_Target(k, p, min(int(math.floor(p * n)), n - 1), None, None, 0, n))

    eps = 1.0 / accuracy
    for _ in range(max_rounds):
        big = [t for t in targets if t.inside > max_exact_rows]
        if not big:
            break
        # Pass 1: sketch each bracket and read values around the local rank.
        sketches = []
        for i, t in enumerate(big):
            frac = (t.rank - t.below) / t.inside
            lo_p, hi_p = max(0.0, frac - 2 * eps), min(1.0, frac + 2 * eps)
            sketches.append(F.percentile_approx(F.when(_in_bracket(t, F.col("k"), F.col("v")), F.col("v")),
                                                [lo_p, hi_p], accuracy).alias(f"b{i}"))
        row = base.agg(*sketches).collect()[0]
        proposals = [row[f"b{i}"] for i in range(len(big))]
        # Pass 2: count below and inside each proposed bracket.
        checks = []
        for i, (t, (new_lo, new_hi)) in enumerate(zip(big, proposals)):
            in_old = _in_bracket(t, F.col("k"), F.col("v"))
            checks.append(F.count_if(in_old & (F.col("v") < F.lit(new_lo))).alias(f"lo{i}"))
            checks.append(F.count_if(in_old & F.col("v").between(F.lit(new_lo), F.lit(new_hi))).alias(f"in{i}"))
        row = base.agg(*checks).collect()[0]
        progressed = False
        for i, (t, (new_lo, new_hi)) in enumerate(zip(big, proposals)):
            below, inside = row[f"lo{i}"], row[f"in{i}"]
            local = t.rank - t.below
            if below <= local < below + inside and inside < t.inside:
                t.lo, t.hi, t.below, t.inside = new_lo, new_hi, t.below + below, inside
                progressed = True
        if not progressed:
            break

    values = {}
    if targets:
        # Final pass: exact ranks of the distinct values inside each bracket.
        ids = F.array(*[F.when(_in_bracket(t, F.col("k"), F.col("v")), F.lit(i)) for i, t in enumerate(targets)])
        tagged = (base.select(F.explode(F.array_compact(ids)).alias("t"), "v")
                  .groupBy("t", "v").agg(F.count("*").alias("c")))
        w = Window.partitionBy("t").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        offsets = spark.createDataFrame([(i, t.below, t.rank) for i, t in enumerate(targets)],
                                        "t int, below long, target long")
        picked = (tagged.withColumn("upto", F.sum("c").over(w))
                  .join(F.broadcast(offsets), "t")
                  .where((F.col("below") + F.col("upto") - F.col("c") <= F.col("target"))
                         & (F.col("target") < F.col("below") + F.col("upto")))
                  .select("t", "v").collect())
        for r in picked:
            t = targets[r["t"]]
            values[(t.key, t.prob)] = r["v"]

    key_type = long_df.schema[key].dataType if key in long_df.columns else StringType()
    schema = StructType([StructField(key, key_type), StructField("n", LongType())]
                        + [StructField(nm, DoubleType()) for nm in names])
    out = [(k, counts.get(k, 0), *[values.get((k, p)) for p in probs]) for k in all_keys]
    return spark.createDataFrame(out, schema)


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = (0.25, 0.75),
                     names: Sequence[str] = ("q1", "q3"), rank_error: float = 0.01) -> DataFrame:
    """Approximate positional quantiles: one row ``column, n, <names>`` per column.

    All columns share one global aggregate, so an empty table gives its rows
    too, with ``n`` 0.  The sketch's rank error is at most n / accuracy; the
    accuracy is ten times finer than ``rank_error``, so the returned values
    (which always occur in the data) lie well within ``rank_error * n``
    positions of the exact ones.
    """
    accuracy = int(math.ceil(10.0 / rank_error))
    stats = []
    for c in columns:
        v = F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
        stats.append(F.struct(F.lit(c).alias("column"), F.count(v).alias("n"),
                              F.percentile_approx(v, list(probs), accuracy).alias("q")))
    rows = df.agg(F.array(*stats).alias("s")).select(F.inline("s"))
    return rows.select("column", "n", *[F.get(F.col("q"), i).alias(nm) for i, nm in enumerate(names)])
