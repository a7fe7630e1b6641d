from pyspark.sql import functions as F

from tessera.operators.outliers import fences, long_outliers, zscores


def test_constant_column_has_no_scores(spark):
    df = spark.createDataFrame([(i, 4.0) for i in range(10)], "id long, v double")
    z = zscores(df, ["v"], ddof=0)["v"]
    assert df.select(z.alias("z")).where(F.col("z").isNotNull()).count() == 0


def test_value_on_fence_is_not_an_outlier_and_second_column_counts(spark):
    # a: 1..7 and 13 give q1 = 3, q3 = 7, fences -3 and 13; 13 sits exactly on the upper fence.
    rows = [(i, float(i), 0.0) for i in range(1, 8)] + [(8, 13.0, 0.0)]
    rows[0] = (1, 1.0, 100.0)   # an outlier only in the second column
    df = spark.createDataFrame(rows, "id long, a double, b double")
    bounds = {c: f[2:] for c, f in fences(df, ["a", "b"]).items()}
    out = long_outliers(df, ["id"], ["a", "b"], bounds).collect()
    assert [(r["id"], r["column"]) for r in out] == [(1, "b")]


def test_fences_of_one_to_eight(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 9)], "v double")
    q1, q3, lower, upper = fences(df, ["v"])["v"]
    assert (q1, q3, lower, upper) == (3.0, 7.0, -3.0, 13.0)


def test_rows_outside_any_column(spark):
    from tessera.operators.outliers import rows_outside_bounds
    df = spark.createDataFrame([(1, 5.0, 0.0), (2, 50.0, 0.0), (3, 5.0, -9.0), (4, None, None)],
                               "id long, a double, b double")
    got = sorted(r["id"] for r in rows_outside_bounds(df, {"a": (0.0, 10.0), "b": (-1.0, 1.0)}).collect())
    assert got == [2, 3]
    assert rows_outside_bounds(df, {"a": (None, None)}).count() == 0
