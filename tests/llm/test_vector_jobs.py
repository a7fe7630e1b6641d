import numpy as np
import pytest

from tessera.operators.components import components
from tessera.llm.vector_dedup import link_recall, near_duplicate_vectors
from tessera.llm.vector_search import nearest_vectors


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    base = rng.standard_normal((400, 16))
    near = np.repeat(base[:20], 12, axis=0) + rng.standard_normal((240, 16)) * 0.1
    return np.vstack([base, near, base[:5]]).astype(np.float32)


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] * 16, 1), (2003, [None] * 16, 1), (2020, [], 1)]
    return spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)] + odd,
                                 "vec_id long, embedding array<float>, label int").repartition(3)


def test_nearest_vectors_match_exhaustive_search(table, vectors):
    got = nearest_vectors(table, k=10, block=200).toPandas()
    exact, hits = vectors.astype(float), 0
    assert sorted(got["query_id"].unique()) == list(range(0, len(vectors), 20))
    for query, found in got.groupby("query_id"):
        score = exact @ exact[query]
        assert np.allclose(found["score"], score[found["vec_id"]]) and found["rank"].tolist() == list(range(1, 11))
        score[query] = -np.inf
        hits += len(set(found["vec_id"]) & set(np.lexsort((np.arange(len(score)), -score))[:10]))
    assert hits >= 0.95 * len(got)


@pytest.mark.parametrize("shard_rows", [60, 1500])
def test_near_duplicates_match_exhaustive_links(table, vectors, shard_rows):
    result = near_duplicate_vectors(table, shard_rows=shard_rows, most_pivots=8)
    got = result.toPandas().set_index("vec_id")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = got["n_links"].loc[range(len(vectors))].to_numpy()
    assert (found <= true).all() and found.sum() >= 0.9 * true.sum()
    assert got["kept"].loc[2000] and got["n_links"].loc[[2000, 2001, 2002, 2003, 2020]].sum() == 0
    assert link_recall(table, result) >= 0.9


def test_a_dense_cluster_with_a_third_of_all_rows_keeps_every_link(spark):
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((3000, 32))
    vectors[:1000] = rng.standard_normal(32) + vectors[:1000] * 0.3
    vectors[1000:1300] = vectors[-300:] + rng.standard_normal((300, 32)) * 0.4
    vectors = vectors.astype(np.float32)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    got = near_duplicate_vectors(frame, shard_rows=200).toPandas().sort_values("vec_id")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    assert got["n_links"].tolist() == (near.sum(axis=1) - 1).tolist()
    group = np.arange(len(vectors))
    while (group != (group := np.where(near, group, len(group)).min(axis=1))).any():
        pass
    assert got["component_id"].tolist() == group.tolist()


def test_components_follow_chains(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(7, 7), (100, 90), (90, 100)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 90: 90, 100: 90}
