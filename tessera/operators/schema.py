"""Typing and schema steps: casting many columns at once, binding a schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def cast_columns(df: DataFrame, types: Mapping[str, str | DataType | Column],
                 strict: bool = False) -> DataFrame:
    """Replace each named column, in place, by its typed version.

    A value can be a type name or a ready column expression for parsing
    rules a plain cast cannot state.  Type names use ``try_cast`` (bad text
    becomes null) unless ``strict`` is set, in which case a value that does
    not convert fails the job (under ANSI mode, Spark's default).  All columns change in one projection,
    keeping the table's column order.
    """
    exprs = {}
    for name, how in types.items():
        if isinstance(how, Column):
            exprs[name] = how
        else:
            exprs[name] = F.col(name).cast(how) if strict else F.col(name).try_cast(how)
    return df.withColumns(exprs)


def apply_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind positional columns to an explicit schema (names, types, nullability)."""
    renamed = df.toDF(*schema.names)
    return renamed.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]).to(schema)


def check_schema(df: DataFrame, expected: StructType) -> DataFrame:
    """Fail fast when ``df`` does not have the expected names and types."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in expected.fields]
    if got != want:
        raise ValueError(f"schema mismatch: got {got}, expected {want}")
    return df
