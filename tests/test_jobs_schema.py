"""Every job runs on the smallest tables and returns its documented columns."""

import pytest

from tessera.plans import  papers, retail, specimens


def test_top_authors_order_and_estimate(spark, sf):
    counts = {r["author"]: r["count"] for r in papers.author_counts(spark, sf).collect()}
    named = sorted(((c, a) for a, c in counts.items() if a != ""), key=lambda t: (-t[0], t[1]))
    top = [(r["author"], r["count"]) for r in papers.top_authors(spark, sf).orderBy("rank").collect()]
    assert top == [(a, c) for c, a in named[:10]]
    estimate = papers.distinct_authors_approx(spark, sf).collect()[0]["distinct_authors"]
    assert abs(estimate - len(named)) <= 0.02 * len(named)


def test_random_imputation_laws(spark, sf):
    typed = specimens.typed_specimens(spark, sf)
    filled = specimens.random_imputation(spark, sf, seed=5)
    before = {r["specimen_id"]: r for r in typed.collect()}
    pools = {}
    for r in specimens.specimen_sample_pools(spark, sf, seed=5).collect():
        pools.setdefault(r["column"], set()).add(r["value"])
    for row in filled.collect():
        orig = before[row["specimen_id"]]
        for c in specimens.NUMERIC:
            if orig[c] is not None:
                assert row[c] == orig[c]
            elif pools.get(c):
                assert float(row[c]) in pools[c]


def test_country_filter_by_api_equals_sql_count(spark, sf):
    for country in ("Ostravia", "Veldmark", "nowhere"):
        listed = retail.retail_rows_country(spark, sf, country=country).count()
        total = retail.retail_rows_country_total(spark, sf, country=country).collect()[0]["total"]
        assert listed == total
        listed = retail.retail_lines_country(spark, sf, country=country).count()
        total = retail.retail_lines_country_total(spark, sf, country=country).collect()[0]["total"]
        assert listed == total


def test_length_statistics_one_at_a_time_equal_one_pass(spark, sf):
    from pyspark.sql import functions as F
    one = specimens.specimen_length_stats(spark, sf).collect()[0]
    typed = specimens.typed_specimens(spark, sf)
    v = F.col("Length").cast("double")
    separately = {
        "mean": typed.agg(F.avg(v)).collect()[0][0],
        "max": typed.agg(F.max(v)).collect()[0][0],
        "min": typed.agg(F.min(v)).collect()[0][0],
        "stdev": typed.agg(F.stddev_pop(v)).collect()[0][0],
    }
    for k, val in separately.items():
        assert abs(one[k] - val) <= 1e-12 * max(1.0, abs(val))
