"""Finding rows that occur more than once, without shuffling every row.

Grouping a table by all of its columns moves every full row across the
network.  When repeats are a small share of the rows, most of that traffic
is wasted, so the search runs in two steps:

1. hash each row to 64 bits and count the hashes (partial counts in every
   task; only 8-byte keys are shuffled); hashes seen more than once are the
   candidates, and are stored;
2. keep only the rows whose hash is a candidate, and group those rows by
   their real columns.  The planner knows the size of the stored candidates
   and picks the join.

Hash collisions can only add candidates, and the final grouping is on the
real values, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import output_dir, write_table


def duplicate_rows(df: DataFrame, columns: Sequence[str], copies: str = "copies") -> DataFrame:
    """Distinct rows (over ``columns``; nulls equal) occurring at least twice,
    with their number of occurrences."""
    cols = list(columns)
    # Row hash: null-aware (a null is hashed as a marker, not skipped).
    row_hash = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000null")) for c in cols],
                          *[F.col(c).isNull() for c in cols])
    rows = df.select(*cols, row_hash.alias("_h"))
    candidates = write_table(rows.groupBy("_h").count().where(F.col("count") > 1).select("_h"),
                             output_dir(df.sparkSession, "repeated-row-hashes"))
    return (rows.join(candidates, "_h", "left_semi")
            .groupBy(*cols).agg(F.count(F.lit(1)).alias(copies)).where(F.col(copies) > 1))
