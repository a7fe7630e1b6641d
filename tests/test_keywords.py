"""Keywords against counting by hand.  All papers are made up."""

import math
import re
from collections import Counter

from tessera.functions.xmldoc import body_text
from tessera.plans.papers import keywords, paper_keywords


def test_body_text():
    assert body_text("<a><t>no</t><body>one<b>two</b>th&#233;<body>in</body></body><s><body>x</body></s></a>").split() == [
        "one", "two", "thé", "in", "x"]
    assert body_text("<a><body>") is None and body_text("<a/>") == ""


def test_ranks_match_counting(spark):
    texts = {"a": "Élan élan the 3x the", "b": "the wind x", "c": "wind Wind the q r s", "d": "123", "e": None, "f": ""}
    counts = {p: Counter(w.lower() for w in re.findall(r"[^\W\d_]+", t or "")) for p, t in texts.items()}
    n, held = sum(map(bool, counts.values())), Counter(w for c in counts.values() for w in c)
    want = set()
    for path, words in counts.items():
        best = sorted((-round(c * math.log(n / held[w]), 9), w, c) for w, c in words.items() if held[w] < n)
        want |= {(path, rank, w, c, -s) for rank, (s, w, c) in enumerate(best[:3], 1)}
    got = keywords(spark.createDataFrame(list(texts.items()), "path string, text string"), 3).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_every_paper_has_its_best_words(spark, sf):
    rows = paper_keywords(spark, sf).collect()
    ranks = Counter(r["path"] for r in rows)
    assert rows and max(ranks.values()) <= 10 and all(r["score"] > 0 for r in rows)
