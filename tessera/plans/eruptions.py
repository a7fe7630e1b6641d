"""Geyser eruption logs: parsing ``duration,waiting`` lines and describing them.

Lines end in a carriage return and carry some dirt (blank lines, ``NA``,
missing fields, padding).  Accepted lines become ``(path, line_no,
duration FLOAT, waiting FLOAT)``; the rest are written apart with their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import parse_float, strip_trailing_cr
from tessera.operators.ordering import top_k
from tessera.operators.outliers import fences, long_outliers
from tessera.operators.quarantine import quarantine
from tessera.operators.stats import melt, moments, scalar_row, summary_stats
from tessera.plans import sql_text as sql
from tessera.session import output_dir
from tessera.sources.tables import read_table

COLUMNS = ["duration", "waiting"]


def parse_eruptions(lines: DataFrame) -> DataFrame:
    """Split each line at commas; accept exactly two finite decimal fields.

    Adds ``reason`` ('fields' or 'number'), null for accepted lines.
    """
    parts = F.split(strip_trailing_cr("value"), ",", -1)
    staged = lines.select("path", "line_no", "value", parts.alias("_p"))
    duration = parse_float(F.get(F.col("_p"), 0))
    waiting = parse_float(F.get(F.col("_p"), 1))
    parsed = staged.select("path", "line_no", "value", F.size("_p").alias("_n"),
                           duration.alias("duration"), waiting.alias("waiting"))
    reason = (F.when(F.col("_n") != 2, F.lit("fields"))
              .when(F.col("duration").isNull() | F.col("waiting").isNull(), F.lit("number")))
    return parsed.withColumn("reason", reason).drop("_n")


def accepted_eruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The geyser lines that parse, as (path, line_no, duration, waiting)."""
    parsed = parse_eruptions(read_table(spark, data_dir, "eruption_lines"))
    return parsed.where(F.col("reason").isNull()).select("path", "line_no", *COLUMNS)


def eruption_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log lines; write accepted rows and rejected lines apart."""
    parsed = parse_eruptions(read_table(spark, data_dir, "eruption_lines"))
    accepted, _ = quarantine(parsed, F.col("reason"), output_dir(spark, "eruption_lines_parsed"))
    return accepted.select("path", "line_no", *COLUMNS)


def eruption_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the geyser parse rejects, written apart with their reason.

    ``reason`` is 'fields' (not exactly two comma-separated fields, blank
    lines included) or 'number' (a field that is not a finite decimal).
    """
    parsed = parse_eruptions(read_table(spark, data_dir, "eruption_lines"))
    _, rejected = quarantine(parsed, F.col("reason"), output_dir(spark, "eruption_lines_parsed"))
    return rejected.select("path", "line_no", "value", "reason")


def eruption_top_two(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """The k largest (duration, waiting) pairs, duplicates kept."""
    ranked = top_k(accepted_eruptions(spark, data_dir).select(*COLUMNS),
                   [F.col("duration").desc(), F.col("waiting").desc()], k)
    return ranked.select("rank", *COLUMNS)


def eruption_first_durations(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n durations in file order (path, then line number)."""
    ranked = top_k(accepted_eruptions(spark, data_dir).select("path", "line_no", "duration"),
                   [F.col("path").asc(), F.col("line_no").asc()], n, rank="position")
    return ranked.select("position", "duration")


def eruption_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, population deviation, min and max of both columns, one pass."""
    return summary_stats(accepted_eruptions(spark, data_dir), COLUMNS)


def eruption_iqr_outliers(spark: SparkSession, data_dir: str, factor: float = 1.5) -> DataFrame:
    """Values strictly outside their own column's interquartile fences."""
    accepted = accepted_eruptions(spark, data_dir)
    bounds = {c: f[2:] for c, f in fences(accepted, COLUMNS, factor).items()}
    return long_outliers(accepted, ["path", "line_no"], COLUMNS, bounds) \
        .select("path", "line_no", "column", "value", "lower", "upper")


def _long_zscores(df: DataFrame, ids: list[str], columns: list[str], ddof: int) -> DataFrame:
    stats = moments(df, columns, ddof)
    z: Column = F.lit(None).cast("double")
    for c in columns:
        m, s = stats[c]
        if m is not None and s is not None and s != 0:
            z = F.when(F.col("column") == c, (F.col("value") - F.lit(m)) / F.lit(s)).otherwise(z)
    return melt(df, columns, ids).withColumn("z", z)


def eruption_zscore_outliers(spark: SparkSession, data_dir: str, t: float = 3.0) -> DataFrame:
    """Values whose standard score (population form) is beyond ±t."""
    long = _long_zscores(accepted_eruptions(spark, data_dir), ["path", "line_no"], COLUMNS, ddof=0)
    return long.where((F.col("z") < -t) | (F.col("z") > t)).select("path", "line_no", "column", "value", "z")


def best_split(values: DataFrame, column: str) -> float | None:
    """The limit that splits a column into two kinds with the smallest squared distances to their means.

    Values up to the limit are of the lower kind; the smallest limit wins a tie.
    Null when there are no two different values.  Only one row per different
    value is sorted, with the values counted from their mean to keep the sums exact.
    """
    stats = scalar_row(values.agg(F.avg(column), F.count(column)))
    if not stats[1]:
        return None
    distinct = values.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    upto = Window.orderBy(column).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = distinct.select(column, F.sum("n").over(upto).alias("below"),
                           F.sum(F.col("n") * (F.col(column) - F.lit(stats[0]))).over(upto).alias("sum"))
    # The squared distances shrink by this much when the kinds get means of their own.
    gain = F.col("sum") * F.col("sum") * (1 / F.col("below") + 1 / (stats[1] - F.col("below")))
    best = sums.where(F.col("below") < stats[1]).orderBy(gain.desc(), column).select(column).first()
    return best and best[0]


def eruption_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short and long eruptions, split where the durations divide best, with their waiting times."""
    accepted = accepted_eruptions(spark, data_dir).select(*[F.col(c).cast("double").alias(c) for c in COLUMNS])
    limit = best_split(accepted, "duration")
    mode = F.lit("short") if limit is None else F.when(F.col("duration") <= limit, "short").otherwise("long")
    return accepted.groupBy(mode.alias("mode")).agg(
        F.count(F.lit(1)).alias("eruptions"), F.min("duration").alias("min_duration"), F.max("duration").alias("max_duration"),
        F.avg("duration").alias("mean_duration"), F.avg("waiting").alias("mean_waiting"),
        F.stddev_pop("waiting").alias("stdev_waiting"))


# ------------------------------------------------------- results stated in SQL
# The same results in DuckDB SQL over the raw lines, for independent checks.

_PARSED = f"""
SELECT path, line_no, value, len(p) AS n, {sql.as_float('p[1]')} AS duration, {sql.as_float('p[2]')} AS waiting
FROM (SELECT *, string_split({sql.cr_strip('value')}, ',') AS p FROM eruption_lines)"""

ACCEPTED_ERUPTIONS_SQL = f"""
SELECT path, line_no, duration, waiting FROM ({_PARSED})
WHERE n = 2 AND duration IS NOT NULL AND waiting IS NOT NULL"""

REJECTED_ERUPTIONS_SQL = f"""
SELECT path, line_no, value, CASE WHEN n <> 2 THEN 'fields' ELSE 'number' END AS reason
FROM ({_PARSED}) WHERE n <> 2 OR duration IS NULL OR waiting IS NULL"""

TOP_TWO_SQL = f"""
SELECT row_number() OVER (ORDER BY duration DESC, waiting DESC) AS rank, duration, waiting
FROM (SELECT duration, waiting FROM ({ACCEPTED_ERUPTIONS_SQL}) ORDER BY duration DESC, waiting DESC LIMIT 2)"""

FIRST_DURATIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY path, line_no) AS position, duration
FROM (SELECT path, line_no, duration FROM ({ACCEPTED_ERUPTIONS_SQL}) ORDER BY path, line_no LIMIT 5)"""

SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_pop(CAST({c} AS DOUBLE)) AS stdev, CAST(min({c}) AS DOUBLE) AS min, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM ({ACCEPTED_ERUPTIONS_SQL})" for c in COLUMNS)

IQR_OUTLIERS_SQL = f"""
WITH a AS ({ACCEPTED_ERUPTIONS_SQL}),
{sql.quartile_ctes('d', 'SELECT CAST(duration AS DOUBLE) AS v FROM a')},
{sql.quartile_ctes('w', 'SELECT CAST(waiting AS DOUBLE) AS v FROM a')}
SELECT path, line_no, 'duration' AS "column", CAST(duration AS DOUBLE) AS value,
       q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM a, d_q WHERE CAST(duration AS DOUBLE) < q1 - 1.5 * (q3 - q1) OR CAST(duration AS DOUBLE) > q3 + 1.5 * (q3 - q1)
UNION ALL
SELECT path, line_no, 'waiting', CAST(waiting AS DOUBLE), q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
FROM a, w_q WHERE CAST(waiting AS DOUBLE) < q1 - 1.5 * (q3 - q1) OR CAST(waiting AS DOUBLE) > q3 + 1.5 * (q3 - q1)"""

ZSCORE_OUTLIERS_SQL = f"""
WITH a AS ({ACCEPTED_ERUPTIONS_SQL}),
s AS (SELECT avg(CAST(duration AS DOUBLE)) AS md, stddev_pop(CAST(duration AS DOUBLE)) AS sd,
             avg(CAST(waiting AS DOUBLE)) AS mw, stddev_pop(CAST(waiting AS DOUBLE)) AS sw FROM a),
z AS (SELECT path, line_no, 'duration' AS "column", CAST(duration AS DOUBLE) AS value,
             CASE WHEN sd > 0 THEN (duration - md) / sd END AS z FROM a, s
      UNION ALL
      SELECT path, line_no, 'waiting', CAST(waiting AS DOUBLE),
             CASE WHEN sw > 0 THEN (waiting - mw) / sw END FROM a, s)
SELECT * FROM z WHERE z < -3 OR z > 3"""

MODES_SQL = f"""
WITH a AS (SELECT CAST(duration AS DOUBLE) AS d, CAST(waiting AS DOUBLE) AS w FROM ({ACCEPTED_ERUPTIONS_SQL})),
c AS (SELECT DISTINCT d FROM a WHERE d < (SELECT max(d) FROM a)),
e AS (SELECT c.d, var_pop(a.d) FILTER (WHERE a.d <= c.d) * count(*) FILTER (WHERE a.d <= c.d)
                + var_pop(a.d) FILTER (WHERE a.d > c.d) * count(*) FILTER (WHERE a.d > c.d) AS squares
      FROM c, a GROUP BY c.d),
l AS (SELECT d FROM e ORDER BY squares, d LIMIT 1)
SELECT CASE WHEN d > (SELECT d FROM l) THEN 'long' ELSE 'short' END AS mode, count(*) AS eruptions, min(d) AS min_duration,
       max(d) AS max_duration, avg(d) AS mean_duration, avg(w) AS mean_waiting, stddev_pop(w) AS stdev_waiting
FROM a GROUP BY ALL"""
