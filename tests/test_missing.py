from pyspark.sql import functions as F

from tessera.operators.missing import (drop_incomplete, impute_mean, impute_random, missing_row_report,
                                       pools_as_dict, sample_pools)

ROWS = [
    (1, 1.5, 10, "a"), (2, None, 20, None), (3, 2.5, None, "c"), (3, 2.5, None, "c"),
    (4, None, 7, "d"), (5, 4.0, None, "e"), (6, 3.0, 9, "f"), (7, None, None, None),
]
SCHEMA = "id long, x float, k int, s string"


def test_report_and_drop(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    row = missing_row_report(df).collect()[0]
    assert (row["rows_before"], row["rows_after"], row["removed"]) == (8, 2, 6)
    assert sorted(r["id"] for r in drop_incomplete(df).collect()) == [1, 6]


def test_mean_fill_rounds_floats_and_truncates_integers(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    filled = {r["id"]: r for r in impute_mean(df, ["x", "k"]).collect()}
    xs = [1.5, 2.5, 2.5, 4.0, 3.0]
    assert abs(filled[2]["x"] - sum(xs) / len(xs)) < 1e-6
    assert filled[3]["k"] == int((10 + 20 + 7 + 9) / 4)   # 11.5 truncates to 11
    assert filled[1]["x"] == 1.5 and filled[7]["s"] is None


def test_all_null_column_keeps_gaps(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id long, y double")
    assert impute_mean(df, ["y"]).where(F.col("y").isNull()).count() == 2
    pools = pools_as_dict(sample_pools(df, "id", ["y"], 10, seed=1))
    assert impute_random(df, "id", ["y"], pools, seed=1).where(F.col("y").isNull()).count() == 2


def test_pools_are_partition_independent_and_observed(spark):
    rows = [(i, float(i % 37) if i % 5 else None) for i in range(1, 400)]
    rows += rows[:30]   # repeated records: the cell key (position) still tells them apart
    rows = [(pos, i, v) for pos, (i, v) in enumerate(rows)]
    a = spark.createDataFrame(rows, "cell long, id long, v double").repartition(1)
    b = spark.createDataFrame(rows, "cell long, id long, v double").repartition(13)
    pa = sample_pools(a, "cell", ["v"], 10, seed=42).orderBy("position").collect()
    pb = sample_pools(b, "cell", ["v"], 10, seed=42).orderBy("position").collect()
    assert pa == pb and len(pa) == 10
    observed = {v for _, _, v in rows if v is not None}
    assert all(r["value"] in observed for r in pa)
    other = sample_pools(a, "cell", ["v"], 10, seed=43).orderBy("position").collect()
    assert other != pa


def test_fewer_donors_than_pool_size(spark):
    df = spark.createDataFrame([(1, 2.0), (2, None), (3, 5.0)], "id long, v double")
    pools = sample_pools(df, "id", ["v"], 10, seed=0).collect()
    assert sorted(r["value"] for r in pools) == [2.0, 5.0]


def test_random_fill_is_reproducible_and_keeps_types(spark):
    rows = [(i, float(i) if i % 3 else None, i if i % 4 else None) for i in range(1, 200)]
    rows += rows[:10]
    schema = "id long, v float, k int"
    results = []
    for parts in (1, 6):
        df = spark.createDataFrame(rows, schema).repartition(parts)
        pools = pools_as_dict(sample_pools(df, "id", ["v", "k"], 10, seed=9))
        filled = impute_random(df, "id", ["v", "k"], pools, seed=9)
        assert dict(filled.dtypes) == {"id": "bigint", "v": "float", "k": "int"}
        results.append(sorted(tuple(r) for r in filled.collect()))
    assert results[0] == results[1]
    filled = results[0]
    assert all(v is not None and k is not None for _, v, k in filled)
    for c, idx in (("v", 1), ("k", 2)):
        originals = {r[0]: r[idx] for r in rows}
        drawn = {r[idx] for r in filled if originals[r[0]] is None}
        assert len(drawn) <= 10
    by_id = {}
    for r in filled:
        assert by_id.setdefault(r[0], r) == r   # same id, same values
