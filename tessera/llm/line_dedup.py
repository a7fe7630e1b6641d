"""Delete runs of lines that already occurred earlier in the corpus.

Lines are compared by hash.  Of every ``window`` consecutive lines the
smallest hash is selected as a fingerprint (winnowing), so two equal windows
always select the same one.  Only windows whose fingerprint is selected at
several positions are compared further: they are joined to the earliest
position of the same window.  Later windows that touch or overlap extend a
match both ways into one run, and the runs are deleted.

Shorter windows take part in the same way if they hold enough words or are a
whole document, so only short lines that any text may contain are spared.

Everything is built-in DataFrame work on arrays of hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.session import output_dir, write_table


def _n_words(line: Column) -> Column:
    """Words of a line; scripts without spaces count one for every 8 bytes."""
    line = F.btrim(line, F.lit(" \t\r\f\v"))
    return F.greatest(F.size(F.split(line, r"\s+", -1)), F.floor(F.octet_length(line) / 8).cast("int"))


def _runs(documents: DataFrame, window: int, least_words: int) -> DataFrame:
    """``doc_id`` and its sorted runs (``first``, ``last`` line, from 0) that repeat earlier lines."""
    spark = documents.sparkSession
    texts = F.split("text", "\n", -1)
    hashes = documents.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.transform(texts, lambda line: F.xxhash64(line)).alias("lines"),
        F.transform(texts, _n_words).alias("words"), F.col("text").rlike(r"\S").alias("filled"))
    total = lambda words: F.aggregate(words, F.lit(0), lambda a, b: a + b)

    def windows_of(n: int) -> Column:
        cut = lambda column, i: F.slice(column, i + 1, n)
        # Lines that are long enough alone need no wider window.
        wanted = lambda i: (F.lit(n == 1) | (F.array_min(cut("words", i)) < least_words)) & (
            F.lit(n == window) | (total(cut("words", i)) >= least_words))
        starts = F.when(F.size("lines") >= n, F.sequence(F.lit(0), F.size("lines") - n)).otherwise(
            F.array().cast("array<int>"))
        return F.transform(F.filter(starts, wanted), lambda i: F.struct(
            i.alias("start"), (i + n - 1).alias("last"), F.array_min(cut("lines", i)).alias("fingerprint"),
            F.xxhash64(cut("lines", i)).alias("content")))

    # A short document is compared with whole documents only, not with lines inside others.
    whole = F.filter(F.array(F.struct(
        F.lit(0).alias("start"), (F.size("lines") - 1).alias("last"), F.array_min("lines").alias("fingerprint"),
        F.xxhash64("lines", F.lit("whole")).alias("content"))),
        lambda _: F.col("filled") & (F.size("lines") < window) & (total(F.col("words")) < least_words))
    windows = hashes.select("doc_id", F.explode(F.concat(
        *[windows_of(n) for n in range(1, window + 1)], whole)).alias("w")).select("doc_id", "w.*")
    repeated = windows.groupBy("fingerprint").count().where("count > 1").select("fingerprint")
    windows = write_table(windows.join(repeated, "fingerprint"), output_dir(spark, "line-windows"))
    place = F.struct("doc_id", "start")
    earliest = (windows.groupBy("fingerprint", "content").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    later = windows.join(earliest, ["fingerprint", "content"]).where(place > F.col("first"))
    in_order = Window.partitionBy("doc_id").orderBy("start", "last")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (later.select("doc_id", "start", "last", F.coalesce(F.col("start") > before + 1, F.lit(True)).cast("int").alias("apart"))
            .withColumn("run", F.sum("apart").over(in_order))
            .groupBy("doc_id", "run").agg(F.min("start").alias("first"), F.max("last").alias("last"))
            .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("_runs")))


def delete_repeated_lines(documents: DataFrame, window: int = 3, least_words: int = 8) -> DataFrame:
    """``documents`` with repeated runs of lines cut from ``text``, and ``n_lines, n_deleted`` (long).

    A line is deleted when ``window`` consecutive lines over it also start
    earlier: in a document with a smaller ``doc_id``, or earlier in the same
    one.  Fewer lines are enough if they hold ``least_words`` words together, or
    if they are a whole document and an earlier document is the same.  Lines
    end at a newline and are compared exactly; other repeats stay.

    All rows and other columns are kept; columns named like the two counts are
    replaced.  A null text stays null with 0 lines.  Rows without ``doc_id``
    are left as they are and take no part; rows that share one count as one
    place.
    """
    names = [c for c in documents.columns if c not in ("n_lines", "n_deleted")]
    runs = _runs(documents, window, least_words).withColumnRenamed("doc_id", "_run_doc")
    joined = documents.select(*names).join(runs, F.col("doc_id") == F.col("_run_doc"), "left")
    lines, gaps = F.split("text", "\n", -1), F.size("_runs")
    # Keep the lines between one run's end and the next run's start.
    kept = F.flatten(F.transform(F.sequence(F.lit(0), gaps), lambda i: F.slice(
        lines,
        F.when(i == 0, 1).otherwise(F.get("_runs", i - 1)["last"] + 2),
        F.when(i == gaps, F.size(lines)).otherwise(F.get("_runs", i)["first"])
        - F.when(i == 0, 0).otherwise(F.get("_runs", i - 1)["last"] + 1))))
    deleted = F.aggregate("_runs", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    return joined.select(
        *[F.when(F.col("_runs").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text")
          if c == "text" else F.col(c) for c in names],
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.coalesce(deleted, F.lit(0)).cast("long").alias("n_deleted"))
