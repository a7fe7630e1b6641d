"""Readers for directories of raw files.

They return the same shapes as the stored tables the jobs consume, so a job
can start from a landing folder as well as from a table:

* text lines     -> ``path, line_no, value``
* whole files    -> ``path, content``
* binary files   -> ``path, modificationTime, length, content``
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every file under ``path``, with its 1-based number.

    Files are read in splits, in parallel, however large they are.  Lines
    break at ``\\n`` only, so a carriage return stays at the end of its line,
    as in the stored tables.  Numbering: within a split, lines come in file
    order, so a line's number is the count of lines in the file's earlier
    splits plus its place in its own split.  Only one row per split (file,
    block start, first row id, line count) is aggregated to compute those
    offsets; the split table is joined back and the planner broadcasts it
    when it is small.  Both sides read the same files with the same split
    planning, so row ids agree.
    """
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_row"), "value"))
    per_split = lines.groupBy("path", "_block").agg(F.min("_row").alias("_first"),
                                                     F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_split.select("path", "_block", "_first",
                              F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    return (lines.join(starts, ["path", "_block"])
            .select("path", (F.col("_start") + F.col("_row") - F.col("_first") + 1).cast("bigint").alias("line_no"),
                    "value"))


def scan_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: its path and whole text content."""
    return (spark.read.text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("path"),
                    F.col("value").alias("content")))


def scan_csv_header(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with a header; every column is read as text.

    Typing is a separate, explicit step (see ``operators.schema``), so a bad
    value becomes a null in one column instead of failing the read.
    """
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def scan_file_listing(spark: SparkSession, path: str) -> DataFrame:
    """The files of a directory with size and modification time, no content."""
    return (spark.read.format("binaryFile").load(path)
            .select("path", "modificationTime", "length"))


def scan_images(spark: SparkSession, path: str) -> DataFrame:
    """Binary image files as ``path, modificationTime, length, content``.

    This is the shape the face jobs take; they decode the bytes themselves so
    that undecodable files are reported rather than silently dropped.
    """
    return spark.read.format("binaryFile").load(path)


def scan_image_windows(spark: SparkSession, path: str, crop: int = 50) -> DataFrame:
    """Decode image files with Spark's image source (any format it reads).

    Returns ``path, decodable, width, height, channels, window``: the shape
    the face jobs build from file records, where ``window`` is the top-left
    ``crop`` x ``crop`` grey levels, row by row, for single-channel images
    at least that large.  Files the source cannot decode are kept with
    ``decodable`` false.
    """
    img = F.col("image")
    width, height, channels = img["width"], img["height"], img["nChannels"]
    decodable = width > 0
    fits = decodable & (channels == 1) & (width >= crop) & (height >= crop)
    index = F.sequence(F.lit(0), F.lit(crop * crop - 1))
    pixel = lambda i: F.conv(F.hex(F.substring(img["data"], (F.floor(i / crop) * width + i % crop + 1).cast("int"),
                                                F.lit(1))), 16, 10).cast("double")
    return (spark.read.format("image").option("dropInvalid", False).load(path)
            .select(F.coalesce(F.try_url_decode(F.replace(img["origin"], F.lit("+"), F.lit("%2B"))),
                               img["origin"]).alias("path"),
                    decodable.alias("decodable"),
                    F.when(decodable, width).alias("width"),
                    F.when(decodable, height).alias("height"),
                    F.when(decodable, channels).alias("channels"),
                    F.when(fits, F.transform(index, pixel)).alias("window")))
