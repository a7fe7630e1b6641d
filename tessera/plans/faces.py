"""Face images: decoding, labelling, pixel vectors, scaling and PCA.

Input is a table of image file records (``path, modificationTime, length,
content``), the shape Spark's ``binaryFile`` source produces.  The person
label comes from the file name (the text before ``_0``), label ids follow
sorted file names, and each usable image (decodable, greyscale, at least
50 x 50, labelled) becomes the raw grey levels of its top-left 50 x 50
window, row by row: a crop, not a resize.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.png import decode_images_udf
from tessera.operators.features import ScaledPCAModel, fit_scaled_pca, fit_scaler, scale_column
from tessera.operators.nearest import nearest_label
from tessera.operators.ordering import with_global_position
from tessera.operators.quarantine import quarantine
from tessera.session import checkpoint_root, limit_batches, output_dir, write_table
from tessera.sources.tables import read_table

CROP = 50
LABEL_MARKER = "_0"
COMPONENTS = 15
#: Images that go to a worker at once.  Files and pixel vectors are large, so the usual 10,000 take much memory.
IMAGES_PER_BATCH = 200


def file_name(path: Column) -> Column:
    """The part of a path after its last '/', percent-decoded ('+' kept)."""
    raw = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.coalesce(F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B"))), raw)


def label_of(name: Column, marker: str = LABEL_MARKER) -> Column:
    """The text before the first marker; null when the name has none."""
    return F.when(F.instr(name, marker) > 0, F.substring_index(name, marker, 1))


def file_names(images: DataFrame) -> DataFrame:
    """``path, file_name, label`` for each file record."""
    named = images.select("path", file_name(F.col("path")).alias("file_name"))
    return named.withColumn("label", label_of(F.col("file_name")))


def decoded(images: DataFrame, crop: int = CROP) -> DataFrame:
    """Header fields and the grey window of each file, with its name and label.

    Keeps the session's batches small, for this step and those on its vectors.
    """
    limit_batches(images.sparkSession, IMAGES_PER_BATCH)
    return (images.select("path", file_name(F.col("path")).alias("file_name"),
                          decode_images_udf(F.col("content"), F.lit(crop)).alias("d"))
            .select("path", "file_name", label_of(F.col("file_name")).alias("label"), "d.*"))


def reject_reason(crop: int = CROP) -> Column:
    """The first failing check: undecodable, colour, undersized, no_label."""
    return (F.when(~F.col("decodable"), F.lit("undecodable"))
            .when(F.col("channels") > 1, F.lit("colour"))
            .when((F.col("width") < crop) | (F.col("height") < crop), F.lit("undersized"))
            .when(F.col("label").isNull(), F.lit("no_label")))


def face_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's name and the person label taken from it."""
    return file_names(read_table(spark, data_dir, "face_images"))


def face_image_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each file decodes, and its width, height and channel count."""
    return decoded(read_table(spark, data_dir, "face_images")).select(
        "path", "decodable", "width", "height", "channels")


def face_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images that cannot feed the feature job, with the first failed check."""
    d = decoded(read_table(spark, data_dir, "face_images"))
    return d.select("path", reject_reason().alias("reason")).where(F.col("reason").isNotNull())


def usable(d: DataFrame) -> DataFrame:
    """Decoded images that pass every check."""
    return d.where(reject_reason().isNull())


def face_images_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable images per person label."""
    d = decoded(read_table(spark, data_dir, "face_images"))
    return usable(d).groupBy("label").agg(F.count(F.lit(1)).alias("images"))


def label_dictionary(names: DataFrame) -> DataFrame:
    """Zero-based label ids in the order of each label's smallest file name."""
    first = (names.where(F.col("label").isNotNull())
             .groupBy("label").agg(F.min("file_name").alias("first_file")))
    numbered = with_global_position(first, [F.col("first_file").asc()])
    return numbered.select("label", (F.col("position") - 1).cast("int").alias("label_id"))


def face_label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label ids following sorted file names, decodable or not."""
    return label_dictionary(file_names(read_table(spark, data_dir, "face_images")))


def _with_label_ids(vectors: DataFrame, names: DataFrame) -> DataFrame:
    """Attach the ids of the labels in ``names``.

    The dictionary is stored first, so the planner knows its size and
    broadcasts it, not the vectors, as long as it is small.
    """
    spark = vectors.sparkSession
    dictionary = write_table(label_dictionary(names), output_dir(spark, "face_labels"))
    return (vectors.join(dictionary, "label")
            .select("path", "label", F.col("label_id").cast("double").alias("label_id"), "features"))


def pixel_vectors(d: DataFrame) -> DataFrame:
    """``path, label, features`` of the decoded images that pass every check."""
    return usable(d).select("path", "label", F.col("window").alias("features"))


def labeled_vectors(images: DataFrame, crop: int = CROP) -> DataFrame:
    """Usable images as ``path, label, label_id, features`` (decoded on the fly).

    The dictionary is built from file names alone, so it never reads image
    bytes.
    """
    return _with_label_ids(pixel_vectors(decoded(images, crop)), file_names(images))


def vectors_from_windows(windows: DataFrame, crop: int = CROP) -> tuple[DataFrame, DataFrame]:
    """(vectors, rejects) from already decoded images.

    ``windows`` has ``path, decodable, width, height, channels, window``, as
    ``tessera.sources.scan_image_windows`` returns for image files of any
    format Spark's image source reads.  Labels, ids and reject reasons follow
    the same rules as for stored file records.
    """
    named = (windows.withColumn("file_name", file_name(F.col("path")))
             .withColumn("label", label_of(F.col("file_name"))))
    rejects = named.select("path", reject_reason(crop).alias("reason")).where(F.col("reason").isNotNull())
    return _with_label_ids(pixel_vectors(named), named.select("file_name", "label")), rejects


def _stored_vectors(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Decode every image once, writing usable and rejected images apart in
    one pass; returns ``path, label, features`` read from the stored copy."""
    images = read_table(spark, data_dir, "face_images")
    accepted, _ = quarantine(decoded(images), reject_reason(), output_dir(spark, job))
    return accepted.select("path", "label", F.col("window").alias("features"))


def face_labeled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable images as labelled 2,500-value pixel vectors; rejects written apart."""
    return _with_label_ids(_stored_vectors(spark, data_dir, "face_vectors"),
                           file_names(read_table(spark, data_dir, "face_images")))


def face_vector_head(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The first n values of each pixel vector."""
    vectors = pixel_vectors(decoded(read_table(spark, data_dir, "face_images")))
    return vectors.select("path", F.slice("features", 1, n).alias("head"))


def face_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pixel feature centred and divided by its sample deviation."""
    vectors = _stored_vectors(spark, data_dir, "face_scale")
    stats = fit_scaler(vectors, "features")
    return vectors.select("path", scale_column(F.col("features"), stats).alias("std_features"))


def face_principal_components(spark: SparkSession, data_dir: str, k: int = COMPONENTS) -> DataFrame:
    """The leading components of the standardised vectors, with variances."""
    vectors = _stored_vectors(spark, data_dir, "face_components")
    model = fit_scaled_pca(vectors, "features", k)
    rows = [(i, float(v), c.tolist()) for i, (v, c) in enumerate(zip(model.variance, model.components))]
    return spark.createDataFrame(rows, "component int, variance double, loadings array<double>")


def face_model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the models fitted on the images of ``data_dir`` are kept."""
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/tessera/face_models/{name}"


def fit_face_model(spark: SparkSession, data_dir: str, k: int = COMPONENTS) -> tuple[DataFrame, str]:
    """Fit scaling plus PCA on the face vectors and save the model.

    Returns the stored, labelled vectors and the model's path.  A later fit
    on the same folder is saved beside the earlier ones and takes their place.
    """
    vectors = _stored_vectors(spark, data_dir, "face_pca")
    path = face_model_path(spark, data_dir)
    fit_scaled_pca(vectors, "features", k).save(spark, path)
    return _with_label_ids(vectors, file_names(read_table(spark, data_dir, "face_images"))), path


def apply_face_model(vectors: DataFrame, model: ScaledPCAModel) -> DataFrame:
    """``path, label_id, pca`` for labelled vectors."""
    return vectors.select("path", "label_id", model.transform_column(F.col("features")).alias("pca"))


def face_pca_features(spark: SparkSession, data_dir: str, k: int = COMPONENTS) -> DataFrame:
    """Fit and save the scaling-plus-PCA model, then project every usable image."""
    vectors, model_path = fit_face_model(spark, data_dir, k)
    return apply_face_model(vectors, ScaledPCAModel.load(spark, model_path))


def face_pca_apply(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Project usable images with a saved model, without refitting it.

    ``model_path`` names a saved model; without it, the newest one fitted on
    ``data_dir`` is taken.  Only if none was ever saved there, ``face_pca_features``
    runs first.
    """
    try:
        model = ScaledPCAModel.load(spark, model_path or face_model_path(spark, data_dir))
    except AnalysisException as error:
        if model_path or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return face_pca_features(spark, data_dir)
    return apply_face_model(labeled_vectors(read_table(spark, data_dir, "face_images")), model)


def face_recognition(spark: SparkSession, data_dir: str, k: int = COMPONENTS) -> DataFrame:
    """The person whose mean projected face is nearest to each usable image, the image itself left out."""
    vectors, model_path = fit_face_model(spark, data_dir, k)
    model = ScaledPCAModel.load(spark, model_path)
    projected = vectors.select(F.col("path").alias("id"), "label", model.transform_column(F.col("features")).alias("vector"))
    return nearest_label(projected, len(model.components)).select(
        F.col("id").alias("path"), "label", "matched_label", "distance",
        F.coalesce(F.col("matched_label") == F.col("label"), F.lit(False)).alias("correct"))


# ------------------------------------------------------- results stated in SQL
# File names, labels and label ids in DuckDB SQL, for independent checks.

FILE_NAMES_SQL = r"""
SELECT path, file_name, CASE WHEN strpos(file_name, '_0') > 0 THEN split_part(file_name, '_0', 1) END AS label
FROM (SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name FROM face_images)"""

LABEL_DICTIONARY_SQL = f"""
SELECT label, CAST(row_number() OVER (ORDER BY first_file) - 1 AS INTEGER) AS label_id
FROM (SELECT label, min(file_name) AS first_file FROM ({FILE_NAMES_SQL}) WHERE label IS NOT NULL GROUP BY label)"""
