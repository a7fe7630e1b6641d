"""Shellfish survey: typing, profiling, filling gaps and finding outliers.

The survey has seven measurement columns and a ring count, each with its own
gaps.  Records may occur twice (same ``specimen_id``, same values); they are
counted each time, as the rows of the table are.
"""

from __future__ import annotations

import itertools

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegerType, LongType, StringType, StructField, StructType

from tessera.functions.text import parse_digits, parse_float
from tessera.operators.missing import (fill_constant, drop_incomplete as keep_complete, impute_mean, impute_random,
                                       missing_row_report as row_report, pools_as_dict, sample_pools)
from tessera.operators.ordering import with_global_position
from tessera.operators.outliers import fences, long_outliers, outside, zscores
from tessera.operators.quantiles import approx_quantiles, positional_quantiles
from tessera.operators.schema import apply_schema, cast_columns, check_schema
from tessera.operators.stats import column_profile, melt
from tessera.plans import sql_text as sql
from tessera.session import output_dir, write_table
from tessera.sources.tables import read_table

MEASURES = ["Length", "Diameter", "Height", "WholeWeight", "ShuckedWeight", "Vweight", "ShellWeight"]
NUMERIC = MEASURES + ["Rings"]

SURVEY_SCHEMA = StructType(
    [StructField("specimen_id", LongType()), StructField("Sex", StringType())]
    + [StructField(c, FloatType()) for c in MEASURES]
    + [StructField("Rings", IntegerType())])

PAIR_SCHEMA = StructType([StructField("specimen_id", LongType()),
                          StructField("Length", FloatType(), True),
                          StructField("Height", FloatType(), True)])


def type_specimens(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Measurements to FLOAT (finite decimal text, trimmed), rings to INT.

    Columns named in ``keep`` are carried along after the survey columns.
    """
    casts = {c: parse_float(c) for c in MEASURES}
    casts["Rings"] = parse_digits("Rings")
    typed = cast_columns(raw.select(*SURVEY_SCHEMA.names, *keep), casts)
    check_schema(typed.select(*SURVEY_SCHEMA.names), SURVEY_SCHEMA)
    return typed


def typed_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed survey (not written)."""
    return type_specimens(read_table(spark, data_dir, "specimens"))


CELL = "_cell"


def typed_specimens_with_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed survey plus ``_cell``, a key of each row.

    The key hashes the row's values and the number of the copy among equal
    rows.  Repeated records are separate cells, and the key is the same
    however the table is stored or partitioned.
    """
    raw = read_table(spark, data_dir, "specimens")
    columns = raw.columns
    # Copies are numbered in steps of a thousand, so no array grows with them.
    step = F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / 1000)))
    copies = (raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
              .select(*columns, "_n", step.alias("_step"))
              .select(*columns, F.explode(F.sequence(
                  F.col("_step") * 1000, F.least(F.col("_n"), (F.col("_step") + 1) * 1000) - 1)).alias("_copy")))
    cell = F.xxhash64(*columns, "_copy")
    return type_specimens(copies.select(*columns, cell.alias(CELL)), keep=(CELL,))


def specimens_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the survey export and write the typed table."""
    return write_table(typed_specimens(spark, data_dir), output_dir(spark, "specimens_typed"))


def specimen_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, max, min and population deviation of Length in one pass."""
    v = F.col("Length").cast("double")
    return typed_specimens(spark, data_dir).agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.max(v).alias("max"),
        F.min(v).alias("min"), F.stddev_pop(v).alias("stdev"))


def describe_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of every numeric column."""
    return column_profile(typed_specimens(spark, data_dir), NUMERIC)


def specimen_sex_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per raw Sex code; nulls and variant spellings kept apart."""
    return (read_table(spark, data_dir, "specimens")
            .groupBy("Sex").agg(F.count(F.lit(1)).alias("records")))


def specimen_length_stats_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length statistics per raw Sex code; null is a group of its own."""
    v = F.col("Length").cast("double")
    return typed_specimens(spark, data_dir).groupBy("Sex").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_pop(v).alias("stdev"),
        F.var_pop(v).alias("variance"), F.min(v).alias("min"), F.max(v).alias("max"))


def missing_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records before and after dropping those with any gap."""
    return row_report(typed_specimens(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the records with every value."""
    return keep_complete(typed_specimens(spark, data_dir))


def mean_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill numeric gaps with the column mean and write the filled table."""
    filled = impute_mean(typed_specimens(spark, data_dir), NUMERIC)
    return write_table(filled, output_dir(spark, "specimens_mean_filled"))


def constant_imputation(spark: SparkSession, data_dir: str,
                        values: dict[str, object] | None = None) -> DataFrame:
    """Fill the gaps of named columns with given values and write the filled table.

    By default every numeric column is filled with 0.
    """
    filled = fill_constant(typed_specimens(spark, data_dir),
                           dict.fromkeys(NUMERIC, 0) if values is None else values)
    return write_table(filled, output_dir(spark, "specimens_constant_filled"))


def specimen_sample_pools(spark: SparkSession, data_dir: str, seed: int = 0, n: int = 10) -> DataFrame:
    """A seeded uniform sample of n observed cells per numeric column."""
    return sample_pools(typed_specimens_with_cells(spark, data_dir), CELL, NUMERIC, n, seed)


def random_imputation(spark: SparkSession, data_dir: str, seed: int = 0, pool_size: int = 10) -> DataFrame:
    """Fill numeric gaps from a seeded pool of each column's observed values.

    Writes the filled table and a before/after profile next to it.
    """
    # Three passes (pools, filling, the profile before filling) read the
    # typed survey: parse it once and keep it, spilling to disk if needed.
    cells = typed_specimens_with_cells(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        pools = pools_as_dict(sample_pools(cells, CELL, NUMERIC, pool_size, seed))
        typed = cells.drop(CELL)
        filled = impute_random(typed, "specimen_id", NUMERIC, pools, seed)
        out = output_dir(spark, "specimens_random_filled")
        stored = write_table(filled, f"{out}/table")
        write_table(_profile_stages(typed, stored), f"{out}/profile")
    finally:
        cells.unpersist()
    return stored


def _profile_stages(before: DataFrame, after: DataFrame) -> DataFrame:
    return (column_profile(before, NUMERIC).select(F.lit("before").alias("stage"), "*")
            .unionByName(column_profile(after, NUMERIC).select(F.lit("after").alias("stage"), "*")))


def imputation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column statistics before and after mean filling, 16 rows."""
    typed = typed_specimens(spark, data_dir)
    return _profile_stages(typed, impute_mean(typed, NUMERIC))


def length_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard score of each record's Length (population deviation)."""
    typed = typed_specimens(spark, data_dir)
    z = zscores(typed, ["Length"], ddof=0)["Length"]
    return typed.select("specimen_id", F.col("Length").cast("double").alias("Length"), z.alias("z"))


def length_zscore_outliers(spark: SparkSession, data_dir: str, t: float = 3.0) -> DataFrame:
    """Records whose Length score lies strictly beyond ±t."""
    return length_zscores(spark, data_dir).where((F.col("z") < -t) | (F.col("z") > t))


def length_iqr_fences(spark: SparkSession, data_dir: str, factor: float = 1.5) -> DataFrame:
    """Positional quartiles of Length, the IQR and the fences, one row."""
    q = positional_quantiles(melt(typed_specimens(spark, data_dir), ["Length"]), keys=["Length"])
    iqr = F.col("q3") - F.col("q1")
    return q.select("n", "q1", "q3", iqr.alias("iqr"),
                    (F.col("q1") - factor * iqr).alias("lower"), (F.col("q3") + factor * iqr).alias("upper"))


def length_iqr_outliers(spark: SparkSession, data_dir: str, factor: float = 1.5) -> DataFrame:
    """Records whose Length lies strictly outside the fences."""
    typed = typed_specimens(spark, data_dir)
    _, _, lower, upper = fences(typed, ["Length"], factor)["Length"]
    length = F.col("Length").cast("double")
    return (typed.where(outside(length, lower, upper))
            .select("specimen_id", length.alias("Length"),
                    F.lit(lower).cast("double").alias("lower"), F.lit(upper).cast("double").alias("upper")))


def specimen_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact positional quartiles of every numeric column."""
    return positional_quantiles(melt(typed_specimens(spark, data_dir), NUMERIC), keys=NUMERIC)


def specimen_quartiles_approx(spark: SparkSession, data_dir: str, rank_error: float = 0.01) -> DataFrame:
    """Approximate quartiles of every numeric column, one pass."""
    return approx_quantiles(typed_specimens(spark, data_dir), NUMERIC, rank_error=rank_error)


def specimen_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard scores (sample deviation) of every numeric column per record."""
    typed = typed_specimens(spark, data_dir)
    z = zscores(typed, NUMERIC, ddof=1)
    return typed.select("specimen_id", *[z[c].alias(f"z_{c}") for c in NUMERIC])


def specimen_outliers_all_columns(spark: SparkSession, data_dir: str, factor: float = 1.5) -> DataFrame:
    """Values outside their own column's interquartile fences, all columns."""
    typed = typed_specimens(spark, data_dir)
    bounds = {c: f[2:] for c, f in fences(typed, NUMERIC, factor).items()}
    return long_outliers(typed, ["specimen_id"], NUMERIC, bounds) \
        .select("specimen_id", "column", "value", "lower", "upper")


def specimens_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record numbered in a global sort by Length (nulls first), then id.

    Copies of one record are interchangeable in the output, but the stored
    row key is the last sort key so that even a very large group of copies
    is split across range partitions instead of landing in one task.
    """
    cells = typed_specimens_with_cells(spark, data_dir).select("specimen_id", "Length", CELL)
    order = [F.col("Length").asc_nulls_first(), F.col("specimen_id").asc(), F.col(CELL).asc()]
    return with_global_position(cells, order).select("position", "specimen_id", "Length")


def length_height_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and height bound to an explicit schema; complete pairs only."""
    typed = typed_specimens(spark, data_dir).select("specimen_id", "Length", "Height")
    bound = apply_schema(typed, PAIR_SCHEMA)
    return bound.where(F.col("Length").isNotNull() & F.col("Height").isNotNull())


def specimen_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson's correlation of every two numeric columns over the rows that have both.

    One pass gives each row to all 28 pairs, which are summed up in every task.
    The result is null where a column has only one value or fewer than two rows count.
    """
    pairs = list(itertools.combinations(NUMERIC, 2))
    each = F.array(*[F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(a).cast("double").alias("x"),
                              F.col(b).cast("double").alias("y")) for a, b in pairs])
    varied = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    found = (typed_specimens(spark, data_dir).select(F.inline(each)).where("x is not null and y is not null")
             .groupBy("column_a", "column_b").agg(F.count(F.lit(1)).alias("count"), F.when(
                 varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr("x", "y")))).alias("correlation")))
    every = spark.createDataFrame(pairs, "column_a string, column_b string")
    return every.join(found, ["column_a", "column_b"], "left").select(
        "column_a", "column_b", F.coalesce("count", F.lit(0)).alias("count"), "correlation")


def fit_rings_model(measured: DataFrame, path: str) -> LinearRegressionModel | None:
    """Fit rings on the seven measurements by least squares, save the model at ``path`` and load it again.

    ``measured`` has no gaps in the measurements; rows without rings are left
    out.  The fit needs one pass that sums products of the columns, eight by
    eight numbers.  Where measurements depend on each other, one of the best
    models is found by descent instead.  Without any rings there is no model.
    """
    known = measured.where("Rings is not null").select(F.col("Rings").cast("double").alias("label"), "features")
    if known.isEmpty():
        return None
    LinearRegression(solver="normal", maxIter=1000, tol=1e-12).fit(known).save(path)
    return LinearRegressionModel.load(path)


def specimen_rings_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The age rings that a linear model expects of every fully measured specimen."""
    typed = typed_specimens(spark, data_dir).dropna(subset=MEASURES)
    measured = VectorAssembler(inputCols=MEASURES, outputCol="features").transform(typed)
    model = fit_rings_model(measured, output_dir(spark, "specimen_rings_model"))
    if model is None:
        return measured.select("specimen_id", "Rings", F.lit(None).cast("double").alias("predicted"))
    return model.transform(measured).select("specimen_id", "Rings", F.col("prediction").alias("predicted"))


# ------------------------------------------------------- results stated in SQL
# The same results in DuckDB SQL over the raw survey, for independent checks.

_TYPED = ("SELECT specimen_id, Sex, " + ", ".join(f"{sql.as_float(c)} AS {c}" for c in MEASURES)
          + f", {sql.as_digits_int('Rings')} AS Rings FROM specimens")

TYPED_SPECIMENS_SQL = _TYPED

LENGTH_STATS_SQL = f"""
SELECT count(Length) AS count, avg(CAST(Length AS DOUBLE)) AS mean, CAST(max(Length) AS DOUBLE) AS max,
       CAST(min(Length) AS DOUBLE) AS min, stddev_pop(CAST(Length AS DOUBLE)) AS stdev FROM ({_TYPED})"""


def _profile_sql(source: str, stage: str | None = None) -> str:
    head = f"'{stage}' AS stage, " if stage else ""
    return "\nUNION ALL\n".join(
        f"SELECT {head}'{c}' AS \"column\", count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
        f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min, "
        f"CAST(max({c}) AS DOUBLE) AS max FROM ({source})" for c in NUMERIC)


DESCRIBE_SQL = _profile_sql(_TYPED)

SEX_COUNTS_SQL = "SELECT Sex, count(*) AS records FROM specimens GROUP BY Sex"

_ALL_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in SURVEY_SCHEMA.names)

MISSING_REPORT_SQL = f"""
SELECT count(*) AS rows_before, count(*) FILTER (WHERE {_ALL_PRESENT}) AS rows_after,
       count(*) - count(*) FILTER (WHERE {_ALL_PRESENT}) AS removed FROM ({_TYPED})"""

COMPLETE_RECORDS_SQL = f"SELECT * FROM ({_TYPED}) WHERE {_ALL_PRESENT}"

MEAN_FILLED_SQL = (
    f"WITH t AS ({_TYPED}), m AS (SELECT "
    + ", ".join(f"avg(CAST({c} AS DOUBLE)) AS m_{c}" for c in NUMERIC) + " FROM t)\n"
    + "SELECT specimen_id, Sex, "
    + ", ".join(f"coalesce({c}, CAST(m_{c} AS FLOAT)) AS {c}" for c in MEASURES)
    + ", coalesce(Rings, CAST(trunc(m_Rings) AS INTEGER)) AS Rings FROM t, m")

IMPUTATION_PROFILE_SQL = _profile_sql(_TYPED, "before") + "\nUNION ALL\n" + _profile_sql(MEAN_FILLED_SQL, "after")

LENGTH_ZSCORES_SQL = f"""
WITH t AS ({_TYPED}),
s AS (SELECT avg(CAST(Length AS DOUBLE)) AS m, stddev_pop(CAST(Length AS DOUBLE)) AS sd FROM t)
SELECT specimen_id, CAST(Length AS DOUBLE) AS Length, CASE WHEN sd > 0 THEN (Length - m) / sd END AS z FROM t, s"""

LENGTH_ZSCORE_OUTLIERS_SQL = f"SELECT * FROM ({LENGTH_ZSCORES_SQL}) WHERE z < -3 OR z > 3"

_LENGTH_FENCES = f"""
WITH t AS ({_TYPED}),
{sql.quartile_ctes('l', 'SELECT CAST(Length AS DOUBLE) AS v FROM t WHERE Length IS NOT NULL')}"""

LENGTH_FENCES_SQL = _LENGTH_FENCES + """
SELECT n, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM l_q"""

LENGTH_IQR_OUTLIERS_SQL = _LENGTH_FENCES + """
SELECT specimen_id, CAST(Length AS DOUBLE) AS Length, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM t, l_q
WHERE CAST(Length AS DOUBLE) < q1 - 1.5 * (q3 - q1) OR CAST(Length AS DOUBLE) > q3 + 1.5 * (q3 - q1)"""

_ALL_QUARTILES = (f"WITH t AS ({_TYPED}),\n" + ",\n".join(
    sql.quartile_ctes(f"c{i}", f"SELECT CAST({c} AS DOUBLE) AS v FROM t WHERE {c} IS NOT NULL")
    for i, c in enumerate(NUMERIC)))

QUARTILES_SQL = _ALL_QUARTILES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", n, q1, q3 FROM c{i}_q" for i, c in enumerate(NUMERIC))

OUTLIERS_ALL_COLUMNS_SQL = _ALL_QUARTILES + "\n" + "\nUNION ALL\n".join(
    f"SELECT specimen_id, '{c}' AS \"column\", CAST({c} AS DOUBLE) AS value, "
    f"q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM t, c{i}_q "
    f"WHERE CAST({c} AS DOUBLE) < q1 - 1.5 * (q3 - q1) OR CAST({c} AS DOUBLE) > q3 + 1.5 * (q3 - q1)"
    for i, c in enumerate(NUMERIC))

ZSCORES_SQL = (f"WITH t AS ({_TYPED}), s AS (SELECT "
               + ", ".join(f"avg(CAST({c} AS DOUBLE)) AS m_{c}, stddev_samp(CAST({c} AS DOUBLE)) AS s_{c}"
                           for c in NUMERIC)
               + " FROM t)\nSELECT specimen_id, "
               + ", ".join(f"CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} END AS z_{c}" for c in NUMERIC)
               + " FROM t, s")

BY_LENGTH_SQL = f"""
SELECT row_number() OVER (ORDER BY Length ASC NULLS FIRST, specimen_id) AS position, specimen_id, Length
FROM ({_TYPED})"""

LENGTH_HEIGHT_PAIRS_SQL = (f"SELECT specimen_id, Length, Height FROM ({_TYPED}) "
                           f"WHERE Length IS NOT NULL AND Height IS NOT NULL")

CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS count, CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) "
    f"THEN corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) END AS correlation "
    f"FROM ({_TYPED}) WHERE {a} IS NOT NULL AND {b} IS NOT NULL" for a, b in itertools.combinations(NUMERIC, 2))
