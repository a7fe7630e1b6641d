"""Frequent item sets and the rules between their items."""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import output_dir, write_table


def frequent_sets(baskets: DataFrame, support: float) -> tuple[DataFrame, int]:
    """Every item set held by at least ``support`` of the baskets, and the number of baskets.

    ``baskets`` has ``items``, an array of distinct texts.  Returns a stored
    table ``items`` (ascending by code point) and ``baskets``.  Baskets are
    grouped into conditional prefix trees that each task mines alone; the
    driver holds only the frequent single items, of which there are at most
    the mean basket size divided by ``support``.

    The share is taken as the decimal written, so a set exactly on the
    threshold is frequent whatever the rounding of ``support * n``.
    """
    spark = baskets.sparkSession
    n = baskets.count()
    if n == 0:
        return spark.createDataFrame([], "items array<string>, baskets bigint"), 0
    least = max(1, math.ceil(Fraction(str(support)) * n))
    miner = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / n)
    found = miner.fit(baskets.select("items")).freqItemsets
    sets = found.select(F.array_sort("items").alias("items"), F.col("freq").alias("baskets"))
    return write_table(sets, output_dir(spark, "frequent_sets")), n


def association_rules(baskets: DataFrame, support: float = 0.02, confidence: float = 0.5) -> DataFrame:
    """``antecedent, consequent, baskets, confidence, lift`` of every rule that passes both thresholds.

    Each frequent set of two or more items gives one rule per item in it.
    All its parts are frequent too, so their counts come from the same table.
    Confidence is compared in whole numbers: a rule exactly on the threshold
    passes.
    """
    sets, n = frequent_sets(baskets, support)
    least = Fraction(str(confidence))
    whole = lambda c, factor: F.col(c).cast("decimal(19,0)") * F.lit(Decimal(factor))
    parts = (sets.where(F.size("items") > 1)
             .select("items", "baskets", F.explode("items").alias("consequent"))
             .select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "baskets"))
    antecedents = sets.select(F.col("items").alias("antecedent"), F.col("baskets").alias("_with_antecedent"))
    single = (sets.where(F.size("items") == 1)
              .select(F.get("items", F.lit(0)).alias("consequent"), F.col("baskets").alias("_with_consequent")))
    share = F.col("baskets") / F.col("_with_antecedent")
    return (parts.join(antecedents, "antecedent")
            .where(whole("baskets", least.denominator) >= whole("_with_antecedent", least.numerator))
            .join(single, "consequent")
            .select("antecedent", "consequent", "baskets", share.alias("confidence"),
                    (share / (F.col("_with_consequent") / F.lit(n))).alias("lift")))
