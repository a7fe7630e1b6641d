from pyspark.sql import functions as F

from tessera.plans import specimens
from tessera.sources.tables import read_table


def test_samples_do_not_depend_on_stored_files(spark, sf, tmp_path):
    read_table(spark, sf, "specimens").orderBy(F.rand(1)).repartition(3).write.parquet(f"{tmp_path}/specimens.parquet")
    for job in (specimens.specimen_sample_pools, specimens.random_imputation):
        assert sorted(map(str, job(spark, sf).collect())) == sorted(map(str, job(spark, str(tmp_path)).collect()))


def test_length_per_sex_adds_up(spark, sf):
    rows = specimens.specimen_length_stats_by_sex(spark, sf).collect()
    assert sum(r["count"] for r in rows) == specimens.specimen_length_stats(spark, sf).first()["count"]
    assert all(r["stdev"] is None or abs(r["stdev"] ** 2 - r["variance"]) < 1e-9 for r in rows)


def test_constants_fill_named_columns_only(spark, sf):
    filled = specimens.constant_imputation(spark, sf, {"Length": 0.5, "Rings": 3.9})
    assert filled.where("Length is null or Rings is null").count() == 0
    before = specimens.typed_specimens(spark, sf)
    assert filled.where("Height is null").count() == before.where("Height is null").count()
    assert filled.where("Rings = 3").count() == before.where("Rings = 3 or Rings is null").count()
