"""Co-author pairs and citation ranks against plain calculations.  All names are made up."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from tessera.functions.xmldoc import parse_names
from tessera.operators.ranking import citation_rank
from tessera.plans.networks import name_pairs, people_of_papers

SCHEMA = "doc string, authors array<string>, cited array<string>"

PAPER = """<article><contrib-group>
  <contrib><name><surname>Ostby</surname><given-names>
     Kara  L.</given-names></name></contrib>
  <contrib><collab>The Group</collab></contrib>
  <contrib><name><surname>Ostby</surname><given-names>Kara L.</given-names></name></contrib>
</contrib-group><ref-list><ref><person-group><name><surname>Lund, Jr.</surname></name>
  <name><surname>Ostby</surname><given-names>Kara L.</given-names></name></person-group></ref></ref-list>
  <name><surname>Outside</surname></name></article>"""


def _corpus(seed):
    rng = random.Random(seed)
    people = [f"P{i}" for i in range(25)] + ["é", "Z z"]
    some = lambda most: sorted(rng.sample(people, rng.randint(0, most)))
    return [(f"d{i}", some(6), some(9)) for i in range(40)] + [("big", sorted(people), ["P1", "new"])]


def _plain_rank(documents, damping=0.85):
    names = sorted({n for _, a, c in documents for n in a + c})
    at = {n: i for i, n in enumerate(names)}
    weight = np.zeros((len(names), len(names)))
    for _, authors, cited in documents:
        for a, c in itertools.product(authors, cited):
            weight[at[a], at[c]] += a != c
    given = weight.sum(axis=1, keepdims=True)
    move = np.where(given > 0, weight / np.maximum(given, 1), 1 / len(names))
    score = np.linalg.solve(np.eye(len(names)) - damping * move.T, np.full(len(names), (1 - damping) / len(names)))
    return dict(zip(names, score))


def test_names_of_a_paper(spark):
    assert parse_names("<article><contrib>") == {"authors": None, "cited": None} == parse_names(None)
    frame = spark.createDataFrame([("a", PAPER), ("b", "<article>"), ("c", "<article/>")], "path string, content string")
    got = {r["doc"]: (r["authors"], r["cited"]) for r in people_of_papers(frame).collect()}
    assert got == {"a": (["Kara L. Ostby"], ["Kara L. Ostby", "Lund, Jr."]), "c": ([], [])}


@pytest.mark.parametrize("block", [1, 4, 64])
def test_every_pair_is_counted_once_per_document(spark, block):
    documents = _corpus(3)
    want = Counter(p for _, authors, _ in documents for p in itertools.combinations(authors, 2))
    got = name_pairs(spark.createDataFrame(documents, SCHEMA), block).collect()
    assert len(got) == len(want) and {(r["author_a"], r["author_b"]): r["papers"] for r in got} == want


@pytest.mark.parametrize("documents", [
    _corpus(1),
    [("a", ["x"], ["x"]), ("b", ["x", "y"], []), ("c", [], ["z"])],
    [("a", ["x"], ["y"]), ("b", ["y"], ["x"]), ("c", ["w"], ["x", "w"])],
], ids=["many", "nobody cites another", "a closed circle"])
def test_scores_solve_the_equations(spark, documents):
    got = {r["name"]: r for r in citation_rank(spark.createDataFrame(documents, SCHEMA)).collect()}
    want = _plain_rank(documents)
    assert got.keys() == want.keys()
    assert all(got[n]["score"] == pytest.approx(s, rel=1e-3) for n, s in want.items())
    assert sum(r["score"] for r in got.values()) == pytest.approx(1)
    assert {n: r["citing"] for n, r in got.items()} == {n: sum(n in c for _, _, c in documents) for n in want}


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert citation_rank(empty).collect() == [] and name_pairs(empty).collect() == []
