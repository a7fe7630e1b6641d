from collections import Counter

from tessera.operators.duplicates import duplicate_rows

ROWS = [("a", None, "1"), ("a", None, "1"), (None, "a", "1"), ("a", "1", None), ("a", "1", None),
        ("a", "1", None), ("b", "x", "2"), ("B", "x", "2"), ("b", "x", "2 "), (None, None, None),
        (None, None, None)]


def _expected():
    counts = Counter(ROWS)
    return {row: n for row, n in counts.items() if n > 1}


def test_duplicates_equal_a_plain_count(spark):
    df = spark.createDataFrame(ROWS, "x string, y string, z string").repartition(4)
    got = {(r["x"], r["y"], r["z"]): r["copies"] for r in duplicate_rows(df, ["x", "y", "z"]).collect()}
    assert got == _expected()
    assert duplicate_rows(df.limit(0), ["x", "y", "z"]).count() == 0
