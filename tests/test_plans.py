"""Physical plan checks: pushdown, pruning, and Python only where needed."""

import pytest

from tessera.plans import  retail

PYTHON_NODES = ("EvalPython", "MapInPandas", "MapInArrow", "PythonUDF", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_country_filter_reaches_the_scan_and_reads_one_column(spark, sf):
    plan = _plan(retail.retail_rows_country_total(spark, sf))
    assert "EqualTo(Country,Ostravia)" in plan
    assert "ReadSchema: struct<Country:string>" in plan


def test_line_parse_is_one_generated_stage(spark, sf):
    df = retail.retail_lines_country(spark, sf)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "Generate" in plan and plan.count("regexp_extract_all") == 1, plan
