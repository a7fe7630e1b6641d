"""Seeded hashing for reproducible random choices.

``rand(seed)`` depends on how rows fall into partitions.  A hash of the seed,
a purpose and the row's key does not, so the same seed gives the same draw
on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, purpose: str, *keys: Column) -> Column:
    """A 64-bit hash of the seed, a purpose tag and the key columns."""
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *keys)


def seeded_index(seed: int, purpose: str, size: Column, *keys: Column) -> Column:
    """A reproducible index in ``[0, size)``; null when ``size`` is 0."""
    return F.when(size > 0, F.pmod(seeded_hash(seed, purpose, *keys), size.cast("bigint")))
