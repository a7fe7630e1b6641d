"""Remove long byte strings that occur more than once in the corpus.

The index is a logarithmic family of suffix arrays.  Of the suffixes in every
window of ``length`` bytes, the one whose first ``key_bytes`` bytes hash
lowest is sampled, so equal windows sample the same suffix.  A batch of
documents gets an array of its sampled suffixes, ordered by that hash: equal
beginnings lie next to each other.  The array is merge-joined with every
existing level to find suffixes that begin alike, and levels of equal size are
merged, so a corpus that grows in n batches has at most log2(n) + 1 levels.

Neighbouring windows with the same sampled suffix form one stretch.  Stretches
of suffixes that begin alike are compared as a whole; where they differ, at
the ends of long matches, window by window.  The result is exact up to 64-bit
hash collisions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.llm.hashing import Stretches, byte_values, text_chunks
from tessera.llm.substring_dedup import PATH_SCHEMA, compacted_paths
from tessera.session import output_dir, write_table


class SuffixLevels:
    """Sorted arrays of suffix keys whose sizes double from level to level."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.levels: list[tuple[int, DataFrame]] = []       # (batches held, keys)

    def _store(self, keys: DataFrame) -> DataFrame:
        return write_table(keys.sortWithinPartitions("node"), output_dir(self.spark, "suffix-level"))

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Index the ``node`` column of a new batch; returns the keys it has twice or shares with older batches."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, newer), (_, older) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, self._store(newer.union(older).distinct())))
        counted = self._store(suffixes.groupBy("node").count())
        batch = counted.select("node")
        repeated = counted.where("count > 1").select("node")
        for _, level in self.levels:
            repeated = repeated.union(batch.join(level, "node"))
        self.levels.append((1, batch))
        return repeated


def _stretches(length: int, key_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_chunks(batch):
                found = compacted_paths(byte_values(data), offsets, length, key_bytes)
                if found is not None:
                    text, start, windows, nodes, paths = found
                    yield pa.RecordBatch.from_arrays([
                        pa.array(nodes.view(np.int64)), pa.array(paths.view(np.int64)),
                        rows.column(0).take(pa.array(text)), pa.array(start.astype(np.int32)),
                        pa.array(windows.astype(np.int32))], ["node", "path", "doc_id", "start", "windows"])
    return run


def _windows(length: int):
    """Hash every window of the listed stretches of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_chunks(batch):
                hashes = Stretches(byte_values(data)).windows(length)
                lists = rows.column(2)
                text = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy(zero_copy_only=False))
                spans = lists.flatten()
                start, count = (spans.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
                each = np.repeat(np.arange(len(start)), count)
                at = start[each] + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
                text = text[each]
                yield pa.RecordBatch.from_arrays([
                    pa.array(hashes[offsets[text] + at].view(np.int64)),
                    rows.column(0).take(pa.array(text)), pa.array(at.astype(np.int32))], ["hash", "doc_id", "start"])
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the covered bytes of every text."""
    for batch in batches:
        for rows, data, offsets in text_chunks(batch):
            lists = rows.column(2).fill_null([])
            text = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy(zero_copy_only=False))
            spans, edge = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.zeros(len(data) + 1, np.int64)
            np.add.at(edge, offsets[text] + (spans >> 32), 1)
            np.add.at(edge, offsets[text] + (spans & 0xFFFFFFFF), -1)
            covered = np.cumsum(edge[:-1]) > 0
            starts = covered.copy()
            starts[1:] &= ~covered[:-1]
            inner = offsets[:-1][offsets[:-1] < len(data)]
            starts[inner] = covered[inner]                  # a run ends with its text
            kept = np.concatenate([[0], np.cumsum(~covered)])[offsets]
            runs = np.concatenate([[0], np.cumsum(starts)])[offsets]
            raw = data[~covered].tobytes()
            yield pa.RecordBatch.from_arrays([
                rows.column(0), pa.array(np.diff(offsets)), pa.array(np.diff(offsets) - np.diff(kept)),
                pa.array(np.diff(runs)), pa.array([raw[a:b] for a, b in zip(kept[:-1].tolist(), kept[1:].tolist())], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"])


def remove_repeated_strings(documents: DataFrame, length: int = 200, key_bytes: int = 100,
                            batches: int = 3) -> DataFrame:
    """Per document: ``doc_id, n_bytes, n_removed, n_spans, kept_bytes``.

    A byte of the UTF-8 text is removed when a string of ``length`` bytes over
    it also starts anywhere else, in another document or the same one.  All
    copies go, the first too.  ``n_spans`` counts the removed runs.

    ``documents`` needs ``doc_id`` (long) and ``text``; a null text is empty.
    Rows without ``doc_id`` are returned whole and take no part.  Rows that
    share a ``doc_id`` and a text are copies of each other.  The documents are
    indexed in ``batches`` parts, as if they had arrived one after the other;
    from three on, levels of the index merge.
    """
    spark = documents.sparkSession
    everything = documents.select("doc_id", "text")
    # The joins with the texts below start from the same plain columns, so Spark shuffles the texts once.
    texts = everything.where("doc_id is not null")
    stretches = texts.mapInArrow(_stretches(length, key_bytes), PATH_SCHEMA)
    family, alike = SuffixLevels(spark), None
    for part in range(batches):
        own = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == part)
        found = family.add(own.mapInArrow(_stretches(length, key_bytes), PATH_SCHEMA).select("node"))
        alike = found if alike is None else alike.union(found)
    alike = write_table(alike.distinct(), output_dir(spark, "alike-suffixes"))
    stretches = write_table(stretches.join(alike, "node"), output_dir(spark, "alike-stretches"))
    firsts = write_table(stretches.groupBy("node", "path").agg(
        F.min(F.struct("doc_id", "start", "windows")).alias("first"), F.count("*").alias("copies")),
        output_dir(spark, "distinct-stretches"))
    whole = (stretches.join(firsts.where("copies > 1").select("node", "path"), ["node", "path"])
             .select("doc_id", "start", (F.col("start") + F.col("windows") + length - 1).alias("end")))

    differing = write_table(firsts.groupBy("node").count().where("count > 1").select("node"),
                            output_dir(spark, "differing-suffixes"))
    unclear = (firsts.join(differing, "node").select("first.*").groupBy("doc_id")
               .agg(F.collect_list(F.struct("start", "windows")).alias("stretches")))
    windows = texts.join(unclear, "doc_id").mapInArrow(_windows(length), "hash long, doc_id long, start int")
    met = F.count("*").over(Window.partitionBy("hash"))
    single = windows.withColumn("met", met).where("met > 1").select(
        "doc_id", "start", (F.col("start") + length).alias("end"))

    # A span is one number, its start above its end, which takes a quarter of a struct's room in a list.
    span = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    spans = whole.union(single).groupBy("doc_id").agg(F.collect_list(span).alias("spans"))
    unnamed = everything.where("doc_id is null").withColumn("spans", F.lit(None).cast("array<bigint>"))
    return texts.join(spans, "doc_id", "left").union(unnamed).mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_bytes binary")
