import pytest
from tessera.session import checkpoint_root, output_dir, write_table


def test_checkpoint_root_comes_from_the_session(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")


def test_output_folders_are_new_and_never_overwritten(spark):
    a, b = output_dir(spark, "job"), output_dir(spark, "job")
    assert a != b and a.startswith(checkpoint_root(spark))
    df = spark.range(3)
    assert write_table(df, a).count() == 3
    with pytest.raises(Exception):
        write_table(df, a)
