"""Nearest label centres against comparing every row with every centre."""

import numpy as np
import pytest

from tessera.operators.nearest import nearest_label

SCHEMA = "id string, label string, vector array<double>"


def _plain(rows):
    found = {}
    for i, (row_id, label, vector) in enumerate(rows):
        rest = [r for j, r in enumerate(rows) if j != i]
        centres = {l: np.mean([r[2] for r in rest if r[1] == l], axis=0) for l in {r[1] for r in rest}}
        found[row_id] = min(((np.linalg.norm(np.subtract(vector, c)), l) for l, c in centres.items()), default=(None, None))
    return found


@pytest.mark.parametrize("landmarks", [1, 5, 100])
def test_matches_comparing_everything(spark, landmarks):
    rng = np.random.default_rng(4)
    place = rng.normal(size=(20, 3)) * 3
    rows = [(f"r{i}", f"L{k:02}", (place[k] + rng.normal(size=3)).tolist()) for i, k in enumerate(rng.integers(0, 20, 90))]
    rows += [("alone", "single", [50.0, 50.0, 50.0]), ("twin 1", "a", [9.0, 9.0, 9.0]), ("twin 2", "b", [9.0, 9.0, 9.0]),
             ("twin 3", "c", [9.0, 9.0, 9.0])]
    got = {r["id"]: r for r in nearest_label(spark.createDataFrame(rows, SCHEMA), 3, landmarks).collect()}
    want = _plain(rows)
    assert got.keys() == want.keys()
    for row_id, (distance, label) in want.items():
        assert got[row_id]["matched_label"] == label
        assert got[row_id]["distance"] == pytest.approx(distance, abs=1e-9)
    assert got["twin 1"]["matched_label"] == "b" and got["twin 2"]["matched_label"] == "a"


def test_without_another_row_there_is_no_match(spark):
    only = nearest_label(spark.createDataFrame([("x", "a", [1.0])], SCHEMA), 1).collect()
    assert [tuple(r) for r in only] == [("x", "a", None, None)]
    assert nearest_label(spark.createDataFrame([], SCHEMA), 1).collect() == []
