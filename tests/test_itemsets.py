"""Association rules against counting every item set."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest

from tessera.operators.itemsets import association_rules, frequent_sets
from tessera.plans.baskets import basket_items, basket_sets


def _plain_rules(baskets, support, confidence):
    held = Counter(s for b in baskets for k in range(1, len(b) + 1) for s in itertools.combinations(sorted(b), k))
    support, confidence, n = Fraction(str(support)), Fraction(str(confidence)), len(baskets)
    rules = {}
    for whole, count in held.items():
        for item in whole if len(whole) > 1 and count >= support * n else ():
            rest = tuple(i for i in whole if i != item)
            if count >= confidence * held[rest]:
                share = count / held[rest]
                rules[rest, item] = (count, share, share / (held[item,] / n))
    return rules


def _frame(spark, baskets):
    return spark.createDataFrame([(sorted(b),) for b in baskets], "items array<string>").repartition(3)


@pytest.mark.parametrize("support,confidence,n", [(0.02, 0.5, 350), (0.1, 0.7, 60), (0.07, 0.29, 100)])
def test_rules_match_counting_every_set(spark, support, confidence, n):
    # 0.02 * 350 and 0.07 * 100 come out just above 7 in floating point.
    rng = random.Random(n)
    baskets = [{rng.choice("aabbccdEé1") for _ in range(rng.randint(1, 5))} for _ in range(n - 7)] + [{"x", "y"}] * 7
    got = {(tuple(r["antecedent"]), r["consequent"]): (r["baskets"], r["confidence"], r["lift"])
           for r in association_rules(_frame(spark, baskets), support, confidence).collect()}
    want = _plain_rules(baskets, support, confidence)
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)
    if support < 0.1:
        assert (("x",), "y") in got


def test_no_baskets_give_no_rules(spark):
    empty = spark.createDataFrame([], "items array<string>")
    assert frequent_sets(empty, 0.5)[1] == 0
    assert association_rules(empty).collect() == []


def test_a_basket_is_one_line_without_repeats(spark):
    lines = spark.createDataFrame([
        ("b/1.csv", 1, "i1,a,b,a,\r"), ("b/1.csv", 1, "i1,a,b,a,\r"), ("b/1.csv", 2, "i2,"),
        ("b/1.txt", 1, "i3 a:c"), ("b/1.txt", 2, "i4"), ("b/1.txt", 3, None)], "path string, line_no long, value string")
    assert sorted(sorted(r["items"]) for r in basket_sets(basket_items(lines)).collect()) == [["a", "b"], ["a", "c"]]
