"""The rings model against NumPy's least squares, on invented survey rows."""

import numpy as np
import pytest

from tessera.plans.specimens import MEASURES, specimen_rings_prediction


def _predict(spark, path, rows):
    columns = ["Sex", *MEASURES, "Rings"]
    frame = spark.createDataFrame([(i, "M", *[None if v is None else str(v) for v in r]) for i, r in enumerate(rows)],
                                  "specimen_id long, " + ", ".join(f"{c} string" for c in columns))
    frame.write.parquet(f"{path}/specimens.parquet")
    return {r["specimen_id"]: r for r in specimen_rings_prediction(spark, str(path)).collect()}


@pytest.mark.parametrize("dependent", [False, True])
def test_predictions_have_the_smallest_error(spark, tmp_path, dependent):
    rng = np.random.default_rng(2)
    x = np.round(rng.random((60, 7)), 3).astype(np.float32).astype(float)
    if dependent:
        x[:, 3], x[:, 5] = x[:, 2], 0.5
    rings = rng.integers(1, 29, 60)
    rows = [[*a, None if i % 9 == 0 else r] for i, (a, r) in enumerate(zip(x.tolist(), rings.tolist()))]
    got = _predict(spark, tmp_path, rows + [[None, *rows[0][1:7], 5]])
    assert got.keys() == set(range(60))
    known = np.arange(60) % 9 != 0
    full = np.column_stack([np.ones(60), x])
    best = full[known] @ np.linalg.lstsq(full[known], rings[known], rcond=None)[0]
    fitted = np.array([got[i]["predicted"] for i in np.flatnonzero(known)])
    assert fitted == pytest.approx(best, abs=1e-3 if dependent else 1e-8)
    assert got[0]["Rings"] is None and got[0]["predicted"] is not None


def test_rows_without_any_rings(spark, tmp_path):
    got = _predict(spark, tmp_path, [[0.1] * 7 + [None]])
    assert [(r["Rings"], r["predicted"]) for r in got.values()] == [(None, None)]
