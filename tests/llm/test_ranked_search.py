"""Ranked search against scoring every document.  All texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm.ranked_search import Query, Segment, best_documents, word_lists

DOCUMENTS, ITEMS = "doc_id long, text string, score string", "item_id long, text string, rank int"


def _words(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in found]


def _plain(documents, items, k):
    words = {i: Counter(_words(t)) for i, t in documents}
    n_documents, total = sum(bool(w) for w in words.values()), sum(w.total() for w in words.values())
    holding = Counter(w for c in words.values() for w in c)
    rows = []
    for item_id, text in items:
        scores = Counter()
        for word in _words(text):
            weight = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding[word] + 1)))
            for i, c in words.items():
                if c[word]:
                    m = 25 + 75 * c.total() * n_documents // total
                    scores[i] += weight * (10**9 * c[word] // (1000 * c[word] + 8 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        rows += [(item_id, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(rows)


def _texts(seed, n):
    rng = random.Random(seed)
    pool = [f"{a}{b}" for a in ("Un", "é", "É", "ß9", "the", "THE", "x") for b in ("", "da", "lo", "\x7f", "_m", "中")]
    return [" ".join(rng.choices(pool, [1 / (i + 1) for i in range(len(pool))], k=rng.randint(0, 40))) for _ in range(n)]


@pytest.mark.parametrize("options", [{}, {"segment": 50}, {"query_bytes": 300, "segment": 1000}])
def test_matches_scoring_every_document(spark, options):
    texts = _texts(1, 300)
    documents = list(enumerate([*texts, None, "", "...", texts[5], texts[5], "Rare " + texts[6]]))
    items = list(enumerate([*_texts(2, 12), "rare rare the", None, "", "nowhere", texts[5]]))
    got = best_documents(spark.createDataFrame([(*d, "x") for d in documents], DOCUMENTS).repartition(3),
                         spark.createDataFrame([(*i, 1) for i in items], ITEMS), 10, **options)
    assert sorted(tuple(r) for r in got.collect()) == _plain(documents, items, 10)


def test_reading_stops_early():
    rng = np.random.default_rng(0)
    sizes, n = np.full(5000, 4), 8
    words = np.concatenate([rng.choice(n, 4, replace=False) for _ in range(5000)])
    impacts = (rng.pareto(2, len(words)) * 1000).astype(np.int64) + 1
    query = Query(1, np.array([1, 4]), np.array([3, 2]))
    doc_ids, scores, looked_up = Segment(np.arange(5000), sizes, words, impacts, n).search(query, 10)
    weights = np.array([0, 3, 0, 0, 2, 0, 0, 0])
    want = (weights[words] * impacts).reshape(-1, 4).sum(axis=1)
    assert sorted(scores)[-10:] == sorted(want)[-10:] and looked_up < 1000


def test_long_texts_are_split_between_words():
    text = "Ab-1 é" * 400_000
    assert sum((part for part in word_lists(text)), []) == [w.encode() for w in _words(text)]


def test_empty_tables(spark):
    documents, items = spark.createDataFrame([(1, "a b", "")], DOCUMENTS), spark.createDataFrame([(1, "a", 0)], ITEMS)
    assert best_documents(documents.limit(0), items).collect() == []
    assert best_documents(documents, items.limit(0)).collect() == []
