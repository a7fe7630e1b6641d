"""Headerless delimited lines to typed columns by position."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import (computed_once, csv_field, csv_field_count, csv_tokens,
                                    strip_trailing_cr)


def parse_delimited(lines: DataFrame, fields: Sequence[tuple[str, Callable[[Column], Column] | str]],
                    quoted: bool = True, sep: str = ",", keep: Sequence[str] = ()) -> DataFrame:
    """Split each ``value`` line and type its fields by position.

    ``fields`` lists ``(name, how)`` in field order, where ``how`` is a type
    name (``try_cast``) or a function from the raw field text to a column.
    With ``quoted`` (comma-separated input only), a field opening with a
    double quote runs to its closing quote and doubled quotes stand for one;
    otherwise lines are split plainly at ``sep``.  One trailing carriage
    return is removed.  Adds ``_fields``, the number of fields once trailing
    empty fields are dropped, so callers can reject short lines.
    ``keep`` names input columns carried along (for example path and line).
    """
    text = strip_trailing_cr("value")
    if quoted:
        if sep != ",":
            raise ValueError("quoted splitting reads comma-separated lines")
        staged = (lines.select(*keep, text.alias("_text"))
                  .select("*", computed_once(csv_tokens("_text")).alias("_tok")))
        count = csv_field_count(F.col("_tok"))

        def raw(i: int) -> Column:
            return csv_field(F.col("_tok"), i)
    else:
        staged = lines.select(*keep, text.alias("_text"),
                              F.split(text, _escape(sep), -1).alias("_tok"))
        count = F.size(F.col("_tok"))

        def raw(i: int) -> Column:
            return F.get(F.col("_tok"), i - 1)
    typed = []
    for i, (name, how) in enumerate(fields, start=1):
        value = raw(i)
        typed.append((how(value) if callable(how) else value.try_cast(how)).alias(name))
    return staged.select(*keep, *typed, count.alias("_fields"))


def _escape(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in sep)
