import random

from pyspark.sql import functions as F

from tessera.operators.ordering import top_k, with_global_position


def test_global_position_matches_sorted_order(spark):
    rng = random.Random(11)
    rows = [(i, rng.choice([None, rng.randint(0, 30)])) for i in range(500)]
    rows += rows[:20]  # repeated records
    df = spark.createDataFrame(rows, "id long, v int").repartition(9)
    got = with_global_position(df, [F.col("v").asc_nulls_first(), F.col("id").asc()]).collect()
    assert sorted(r["position"] for r in got) == list(range(1, len(rows) + 1))
    expected = sorted(rows, key=lambda r: (r[1] is not None, r[1] if r[1] is not None else 0, r[0]))
    by_pos = {r["position"]: (r["id"], r["v"]) for r in got}
    assert [by_pos[i + 1] for i in range(len(rows))] == expected


def test_top_k_keeps_duplicates_and_handles_small_input(spark):
    df = spark.createDataFrame([(5.0, 1.0), (5.0, 1.0), (5.0, 0.5), (1.0, 9.0)], "a double, b double")
    got = top_k(df, [F.col("a").desc(), F.col("b").desc()], 3).orderBy("rank").collect()
    assert [(r["rank"], r["a"], r["b"]) for r in got] == [(1, 5.0, 1.0), (2, 5.0, 1.0), (3, 5.0, 0.5)]
    assert top_k(df, [F.col("a").desc()], 10).count() == 4
