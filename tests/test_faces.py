import os

import numpy as np
import pytest

from test_png import make_png
from tessera.operators.features import ScaledPCAModel, fit_scaled_pca
from tessera.plans import faces


@pytest.fixture(scope="module")
def face_dir(spark, tmp_path_factory):
    """A small face table: labelled greyscale images plus each kind of reject."""
    rng = np.random.default_rng(1)
    rows = []
    names = ["Ann_0001.png", "Ann_0002.png", "Ann-Marie_0001.png", "Bo_Lund_0007.png",
             "Bo_Lund_0003.png", "Cy_0001.png"]
    for name in names:
        rows.append((f"file:/faces/{name}", make_png(rng.integers(0, 256, size=(52, 56), dtype=np.uint8))))
    rows.append(("file:/faces/Dee_0001.png", make_png(np.zeros((40, 46), dtype=np.uint8))))
    rows.append(("file:/faces/Eve_0001.png", make_png(np.zeros((60, 180), dtype=np.uint8), colour=2)))
    rows.append(("file:/faces/Fay_0001.png", make_png(np.zeros((60, 60), dtype=np.uint8))[:50]))
    rows.append(("file:/faces/Gus-0001.png", make_png(np.zeros((60, 60), dtype=np.uint8))))
    folder = str(tmp_path_factory.mktemp("faces"))
    import datetime
    df = spark.createDataFrame(
        [(p, datetime.datetime(2022, 1, 1), len(c), bytearray(c)) for p, c in rows],
        "path string, modificationTime timestamp, length long, content binary")
    df.write.parquet(os.path.join(folder, "face_images.parquet"))
    return folder


def test_rejects_and_dictionary(spark, face_dir):
    rejects = {r["path"].rsplit("/", 1)[1]: r["reason"] for r in faces.face_rejects(spark, face_dir).collect()}
    assert rejects == {"Dee_0001.png": "undersized", "Eve_0001.png": "colour",
                       "Fay_0001.png": "undecodable", "Gus-0001.png": "no_label"}
    ids = {r["label"]: r["label_id"] for r in faces.face_label_dictionary(spark, face_dir).collect()}
    # Sorted file names put 'Ann-Marie_0001' before 'Ann_0001'.
    assert ids == {"Ann-Marie": 0, "Ann": 1, "Bo_Lund": 2, "Cy": 3, "Dee": 4, "Eve": 5, "Fay": 6}
    per_label = {r["label"]: r["images"] for r in faces.face_images_per_label(spark, face_dir).collect()}
    assert per_label == {"Ann": 2, "Ann-Marie": 1, "Bo_Lund": 2, "Cy": 1}


def test_pca_matches_numpy_and_reloads(spark, face_dir, tmp_path):
    vectors = faces.face_labeled_vectors(spark, face_dir)
    x = np.array([r["features"] for r in vectors.orderBy("path").collect()])
    assert x.shape == (6, 2500)
    model = fit_scaled_pca(vectors, "features", k=3)
    mean, std = x.mean(axis=0), x.std(axis=0, ddof=1)
    z = np.where(std > 0, (x - mean) / np.where(std > 0, std, 1), 0)
    values, vecs = np.linalg.eigh(np.cov(z, rowvar=False))
    top = np.argsort(values)[::-1][:3]
    assert np.allclose(model.variance, values[top], rtol=1e-6)
    for comp, i in zip(model.components, top):
        assert abs(abs(comp @ vecs[:, i]) - 1) < 1e-6
        assert comp[np.argmax(np.abs(comp))] > 0
    path = str(tmp_path / "model")
    model.save(spark, path)
    again = ScaledPCAModel.load(spark, path)
    projected = np.array([r["p"] for r in vectors.orderBy("path").select(
        again.transform_column(vectors["features"]).alias("p")).collect()])
    assert np.allclose(projected, z @ model.components.T, atol=1e-8)
    assert np.allclose(projected.mean(axis=0), 0, atol=1e-8)
    assert np.allclose(projected.var(axis=0, ddof=1), model.variance, rtol=1e-6)


def test_covariance_sum_across_many_tasks(spark):
    from tessera.operators import features
    rng = np.random.default_rng(2)
    x = rng.normal(size=(20, 7))
    x[:, 3] = 1.5   # a constant feature standardises to 0
    df = spark.createDataFrame([(row.tolist(),) for row in x], "f array<double>").repartition(5)
    stats = features.fit_scaler(df, "f")
    assert stats.rows == 20 and np.allclose(stats.mean, x.mean(axis=0))
    assert np.allclose(stats.std, x.std(axis=0, ddof=1))
    gram = features._gram(df, "f", stats)
    z = features.standardize(x, stats.mean, stats.std)
    assert np.allclose(gram, z.T @ z)
    assert np.all(gram[3] == 0)


def test_vectors_from_image_files(spark, tmp_path):
    from tessera.plans.faces import vectors_from_windows
    from tessera.sources import scan_image_windows
    rng = np.random.default_rng(3)
    for name in ("Ann_0001.png", "Ann_0002.png", "Bo_0001.png"):
        (tmp_path / name).write_bytes(make_png(rng.integers(0, 256, size=(50, 52), dtype=np.uint8)))
    (tmp_path / "Cy-0001.png").write_bytes(make_png(np.zeros((50, 50), dtype=np.uint8)))
    vectors, rejects = vectors_from_windows(scan_image_windows(spark, str(tmp_path)))
    got = {r["path"].rsplit("/", 1)[1]: (r["label"], r["label_id"]) for r in vectors.collect()}
    assert got == {"Ann_0001.png": ("Ann", 0.0), "Ann_0002.png": ("Ann", 0.0), "Bo_0001.png": ("Bo", 1.0)}
    assert [(r["path"].rsplit("/", 1)[1], r["reason"]) for r in rejects.collect()] == [("Cy-0001.png", "no_label")]
    model = fit_scaled_pca(vectors, "features", k=2)
    assert model.components.shape == (2, 2500)


def test_saved_model_reapplied_equals_fitted_projection(spark, face_dir):
    fitted = {r["path"]: r["pca"] for r in faces.face_pca_features(spark, face_dir, k=3).collect()}
    _, model_path = faces.fit_face_model(spark, face_dir, k=3)
    applied = {r["path"]: r["pca"] for r in faces.face_pca_apply(spark, face_dir, model_path=model_path).collect()}
    assert fitted.keys() == applied.keys()
    for path, values in fitted.items():
        assert np.allclose(values, applied[path], atol=1e-9)


def test_second_application_fits_nothing(spark, face_dir, monkeypatch):
    fitted = {r["path"]: (r["label_id"], r["pca"]) for r in faces.face_pca_features(spark, face_dir, k=4).collect()}

    def refuse(*_):
        raise AssertionError("fitted again")

    monkeypatch.setattr(faces, "fit_scaled_pca", refuse)
    applied = {r["path"]: (r["label_id"], r["pca"]) for r in faces.face_pca_apply(spark, face_dir).collect()}
    assert fitted.keys() == applied.keys()
    for path, (label_id, values) in fitted.items():
        assert applied[path][0] == label_id and np.allclose(values, applied[path][1], atol=1e-9)


def test_scaled_features_and_components_match_numpy(spark, face_dir):
    x = {r["path"]: r["features"] for r in faces.face_labeled_vectors(spark, face_dir).collect()}
    scaled = {r["path"]: r["std_features"] for r in faces.face_standard_scale(spark, face_dir).collect()}
    raw, got = np.array([x[p] for p in sorted(x)]), np.array([scaled[p] for p in sorted(scaled)])
    std = raw.std(axis=0, ddof=1)
    want = np.where(std > 0, (raw - raw.mean(axis=0)) / np.where(std > 0, std, 1), 0)
    assert np.allclose(got, want)
    for row in faces.face_principal_components(spark, face_dir, k=2).collect():
        loading = np.array(row["loadings"])
        assert np.allclose(np.cov(want, rowvar=False) @ loading, row["variance"] * loading, atol=1e-6 * row["variance"])


@pytest.mark.parametrize("job", [
    faces.face_pca_apply,
    faces.face_vector_head,
    faces.face_labeled_vectors,
    faces.face_pca_features,
    faces.face_image_headers,
    faces.face_rejects,
    faces.face_principal_components,
    faces.face_recognition,
    faces.face_standard_scale,
    faces.face_images_per_label,
])
def test_workers_get_few_images_at_once(spark, face_dir, job):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "10000")
    try:
        job(spark, face_dir)
        assert int(spark.conf.get(setting)) <= 200
    finally:
        spark.conf.set(setting, before)
