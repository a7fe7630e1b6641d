"""SQL text fragments for the SQL statements of results kept beside each job.

The jobs state their results as DuckDB SQL over the input tables, so a
test can compute the same answer with an independent engine.  These helpers
spell the shared parsing rules once: trimming, decimal and integer text,
day-first dates.
"""

from __future__ import annotations

# Decimal text: optional sign, digits with optional fraction, or a bare fraction.
DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
DAY_FIRST_RE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"


def ws_trim(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def cr_strip(x: str) -> str:
    return rf"regexp_replace({x}, '\r$', '')"


def as_float(x: str, trim: bool = True) -> str:
    t = ws_trim(x) if trim else x
    return f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_RE}') THEN TRY_CAST({t} AS FLOAT) END)"


def as_int_truncating(x: str) -> str:
    t = ws_trim(x)
    return (f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_RE}') "
            f"THEN TRY_CAST(trunc(TRY_CAST({t} AS DECIMAL(38,10))) AS INTEGER) END)")


def as_digits_int(x: str) -> str:
    t = ws_trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


def _part(x: str, i: int, pattern: str) -> str:
    return f"TRY_CAST(regexp_extract({x}, '{pattern}', {i}) AS INTEGER)"


def day_first(x: str, exact: bool = False) -> str:
    pattern = DAY_FIRST_RE + ("$" if exact else "")
    d, m, y = (_part(x, i, pattern) for i in (1, 2, 3))
    rolled = f"CAST(make_date({y}, 1, 1) + to_months({m} - 1) + to_days({d} - 1) AS DATE)"
    return (f"(CASE WHEN regexp_matches({x}, '{pattern}') AND {y} >= 1 "
            f"AND {rolled} BETWEEN DATE '0001-01-01' AND DATE '9999-12-31' THEN {rolled} END)")


def day_first_valid(x: str) -> str:
    d, m, y = (_part(x, i, DAY_FIRST_RE) for i in (1, 2, 3))
    return (f"(CASE WHEN {x} IS NOT NULL AND regexp_matches({x}, '{DAY_FIRST_RE}') "
            f"AND {m} BETWEEN 1 AND 12 AND {y} >= 1 "
            f"THEN {d} BETWEEN 1 AND day(last_day(make_date({y}, {m}, 1))) ELSE false END)")


def quartile_ctes(name: str, values_sql: str) -> str:
    """CTEs ``<name>_v``, ``<name>_r`` and ``<name>_q`` (one row: n, q1, q3).

    ``values_sql`` selects the non-null values as a DOUBLE column ``v``;
    q1 and q3 are the values at zero-based positions floor(0.25 n) and
    floor(0.75 n) of the ascending order.
    """
    return f"""{name}_v AS ({values_sql}),
    {name}_r AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS pos, count(*) OVER () AS n FROM {name}_v),
    {name}_q AS (SELECT coalesce(max(n), 0) AS n,
                        max(CASE WHEN pos = floor(0.25 * n) THEN v END) AS q1,
                        max(CASE WHEN pos = floor(0.75 * n) THEN v END) AS q3 FROM {name}_r)"""
