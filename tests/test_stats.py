import math

import numpy as np

from tessera.operators.features import fit_scaled_pca
from tessera.operators.stats import column_profile, summary_stats


def test_empty_one_row_and_nan_inputs(spark):
    empty = spark.createDataFrame([], "a double, b int")
    for row in column_profile(empty, ["a", "b"]).collect():
        assert row["count"] == 0 and row["mean"] is None and row["stddev"] is None and row["max"] is None
    one = spark.createDataFrame([(2.0, 5)], "a double, b int")
    row = {r["column"]: r for r in column_profile(one, ["a", "b"]).collect()}["a"]
    assert row["count"] == 1 and row["mean"] == 2.0 and row["stddev"] is None
    pop = {r["column"]: r for r in summary_stats(one, ["a"]).collect()}["a"]
    assert pop["stdev"] == 0.0
    with_nan = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (3.0,)], "a double")
    row = summary_stats(with_nan, ["a"]).collect()[0]
    assert row["count"] == 2 and row["mean"] == 2.0 and row["stdev"] == 1.0


def test_ties_and_sample_deviation(spark):
    values = [1.0, 1.0, 2.0, 4.0]
    df = spark.createDataFrame([(v,) for v in values], "a double")
    row = column_profile(df, ["a"]).collect()[0]
    mean = sum(values) / 4
    assert row["mean"] == mean
    assert math.isclose(row["stddev"], math.sqrt(sum((v - mean) ** 2 for v in values) / 3))


def test_pca_with_more_components_than_features(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(30, 3)) @ np.array([[3.0, 0, 0], [1, 1, 0], [0, 0, 0.1]])
    df = spark.createDataFrame([(r.tolist(),) for r in x], "f array<double>")
    model = fit_scaled_pca(df, "f", k=15)
    assert model.components.shape == (3, 3)
    assert np.all(np.diff(model.variance) <= 1e-12)
    assert np.allclose(model.components @ model.components.T, np.eye(3), atol=1e-10)
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    assert math.isclose(model.variance.sum(), np.trace(np.cov(z, rowvar=False)), rel_tol=1e-9)
