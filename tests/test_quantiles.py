import math
import random

from pyspark.sql import functions as F

from tessera.operators.quantiles import approx_quantiles, positional_quantiles


def _brute(values, p):
    xs = sorted(v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v)))
    return xs[int(math.floor(p * len(xs)))] if xs else None


def _long(spark, data, partitions=4):
    return spark.createDataFrame(data, "column string, value double").repartition(partitions)


def test_one_to_eight_gives_three_and_seven(spark):
    df = _long(spark, [("x", float(i)) for i in range(1, 9)])
    row = positional_quantiles(df, keys=["x"]).collect()[0]
    assert (row["n"], row["q1"], row["q3"]) == (8, 3.0, 7.0)


def test_bracketing_matches_brute_force_with_ties(spark):
    rng = random.Random(7)
    data = []
    for key, size in (("a", 3000), ("b", 1777), ("c", 1)):
        for _ in range(size):
            data.append((key, float(rng.choice([rng.randint(0, 50), rng.random() * 100]))))
    data += [("a", None), ("b", float("nan"))]
    df = _long(spark, data, 7)
    # A tiny exact limit forces several narrowing rounds.
    got = {r["column"]: r for r in positional_quantiles(df, keys=["a", "b", "c", "empty"],
                                                        max_exact_rows=40, accuracy=200).collect()}
    for key in ("a", "b", "c"):
        values = [v for k, v in data if k == key]
        assert got[key]["q1"] == _brute(values, 0.25)
        assert got[key]["q3"] == _brute(values, 0.75)
    assert got["empty"]["n"] == 0 and got["empty"]["q1"] is None


def test_heavy_hitter_value(spark):
    data = [("x", 5.0)] * 2000 + [("x", float(i)) for i in range(1000)]
    df = _long(spark, data, 5)
    row = positional_quantiles(df, keys=["x"], max_exact_rows=10, accuracy=100).collect()[0]
    values = [v for _, v in data]
    assert (row["q1"], row["q3"]) == (_brute(values, 0.25), _brute(values, 0.75))


def test_approx_quantiles_within_rank_bound(spark):
    rng = random.Random(3)
    values = [float(rng.randint(0, 10_000)) for _ in range(20_000)]
    df = _long(spark, [("x", v) for v in values], 6)
    row = approx_quantiles(df, ["value"], rank_error=0.01).collect()[0]
    xs = sorted(values)
    n = len(xs)
    for p, q in ((0.25, row["q1"]), (0.75, row["q3"])):
        lo = xs.index(q)
        hi = n - 1 - xs[::-1].index(q)
        target = math.floor(p * n)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
    assert row["n"] == n


def test_approx_quantiles_of_an_empty_table(spark):
    df = spark.createDataFrame([], "x double, y int")
    rows = approx_quantiles(df, ["x", "y"]).collect()
    assert [tuple(r) for r in rows] == [("x", 0, None, None), ("y", 0, None, None)]


def test_property_positional_quantiles_equal_sorted_positions(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    values = st.lists(st.one_of(st.integers(-20, 20).map(float),
                                st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=300)

    @settings(max_examples=12, deadline=None)
    @given(xs=values, parts=st.integers(1, 9), limit=st.sampled_from([5, 50, 1_000_000]))
    def check(xs, parts, limit):
        df = spark.createDataFrame([("k", v) for v in xs], "column string, value double").repartition(parts)
        row = positional_quantiles(df, keys=["k"], max_exact_rows=limit, accuracy=100).collect()[0]
        assert (row["q1"], row["q3"]) == (_brute(xs, 0.25), _brute(xs, 0.75))

    check()
