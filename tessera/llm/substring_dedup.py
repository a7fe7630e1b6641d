"""Remove word sequences that already occurred earlier in the corpus.

Every window of ``window`` consecutive words is an edge of the corpus' De
Bruijn graph.  Neighbouring windows of a text share most of their words, so
the graph is compacted before anything is compared: the smallest hash among
the ``node_words``-word nodes inside a window picks its node, and a run of
neighbouring windows with the same node is one path, described by the hash of
its node, the hash of all its words, and its place in the source.

* A node that occurs once in the corpus cannot lie in a repeated window; a
  count of nodes drops those paths.
* Paths with equal words are joined to their earliest place.  All later ones
  repeat every window they hold.
* Where a node has several different paths (the graph branches there, at the
  ends of repeated passages), the earliest place of each path is read again
  from the source and compared window by window.

The result is exact up to 64-bit hash collisions: a word goes if and only if
some window over it also starts earlier.  Frequent passages are counted with
partial aggregation and joined to one row each, so no task gathers them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tessera.llm.hashing import Stretches, sliding_min, text_chunks, word_bounds, word_hashes
from tessera.session import output_dir, write_table

PATH_SCHEMA = "node long, path long, doc_id long, start int, windows int"
WINDOW_SCHEMA = "hash long, doc_id long, start int"


def compacted_paths(values: np.ndarray, first: np.ndarray, window: int, node: int):
    """Compacted paths: (text number, start in the text, windows, node hash, path hash)."""
    n = len(values) - window + 1
    if n <= 0:
        return None
    stretches = Stretches(values)
    nodes = stretches.windows(node) if node < len(values) else stretches.hash(
        np.array([0]), np.array([len(values)]))
    # The low bits hold the position, so equal hashes choose the leftmost node.
    bits = np.uint64(max(21, len(nodes).bit_length()))
    low = (np.uint64(1) << bits) - np.uint64(1)
    packed = (nodes & ~low) | np.arange(len(nodes), dtype=np.uint64)
    chosen = (sliding_min(packed, window - node + 1) & low).astype(np.int64)
    text = np.repeat(np.arange(len(first) - 1, dtype=np.int32), np.diff(first))
    whole = text[:n] == text[window - 1:]
    joined = (chosen[1:] == chosen[:-1]) & whole[1:] & whole[:-1]
    starts = np.flatnonzero(whole & np.concatenate([[True], ~joined]))
    last = np.flatnonzero(whole & np.concatenate([~joined, [True]]))
    rows = text[starts]
    return (rows, starts - first[rows], last - starts + 1, nodes[chosen[starts]],
            stretches.hash(starts, last + window))


def _path_batches(window: int, node: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_chunks(batch):
                begin, end, first = word_bounds(data, offsets)
                found = compacted_paths(word_hashes(data, begin, end), first, window, node)
                if found is None:
                    continue
                text, start, windows, nodes, paths = found
                yield pa.RecordBatch.from_arrays([
                    pa.array(nodes.view(np.int64)), pa.array(paths.view(np.int64)),
                    rows.column(0).take(pa.array(text)), pa.array(start.astype(np.int32)),
                    pa.array(windows.astype(np.int32))],
                    ["node", "path", "doc_id", "start", "windows"])
    return run


def _window_batches(window: int):
    """Hash every window of the listed paths of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_chunks(batch):
                begin, end, first = word_bounds(data, offsets)
                hashes = Stretches(word_hashes(data, begin, end)).windows(window)
                lists = rows.column(2)
                text = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy(zero_copy_only=False))
                spans = lists.flatten()
                start, count = (spans.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
                each = np.repeat(np.arange(len(start)), count)
                at = start[each] + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
                text = text[each]
                yield pa.RecordBatch.from_arrays([
                    pa.array(hashes[first[text] + at].view(np.int64)),
                    rows.column(0).take(pa.array(text)), pa.array(at.astype(np.int32))],
                    ["hash", "doc_id", "start"])
    return run


def _kept_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the covered words of every text and join the rest with single spaces."""
    for batch in batches:
        for rows, data, offsets in text_chunks(batch):
            begin, end, first = word_bounds(data, offsets)
            lists = rows.column(2).fill_null([])
            text = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy(zero_copy_only=False))
            spans = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            edge = np.zeros(len(begin) + 1, np.int64)
            np.add.at(edge, first[text] + (spans >> 32), 1)
            np.add.at(edge, first[text] + (spans & 0xFFFFFFFF), -1)
            kept = np.cumsum(edge[:-1]) == 0
            # Copy the kept words, each followed by one space, and cut the last space of a text.
            size = np.where(kept, end - begin + 1, 0)
            inside = np.zeros(len(data) + 1, np.int8)
            np.add.at(inside, begin[kept], 1)
            np.add.at(inside, end[kept], -1)
            places = np.concatenate([[0], np.cumsum(size)])
            out = np.full(places[-1], 32, np.uint8)
            letters = np.ones(places[-1], bool)
            letters[places[1:][kept] - 1] = False
            out[letters] = data[np.cumsum(inside[:-1]).astype(bool)]
            raw, at = out.tobytes(), places[first]
            n_kept = np.add.reduceat(np.append(kept, False).astype(np.int64), first[:-1])
            n_kept[first[1:] == first[:-1]] = 0
            yield pa.RecordBatch.from_arrays([
                rows.column(0), pa.array(np.diff(first)), pa.array(np.diff(first) - n_kept),
                pa.array([raw[a:max(a, b - 1)].decode("utf-8", "replace")
                          for a, b in zip(at[:-1].tolist(), at[1:].tolist())], pa.string()),
                *rows.columns[3:]],
                ["doc_id", "n_words", "n_removed", "kept_text", *rows.schema.names[3:]])


def remove_repeated_passages(documents: DataFrame, window: int = 20, node_words: int = 5,
                             keep: tuple[str, ...] = ()) -> DataFrame:
    """Per document: ``doc_id, n_words, n_removed, kept_text``.

    ``documents`` needs ``doc_id`` (long) and ``text``.  The columns named in
    ``keep`` are returned as well, as ``input_<name>``; others are ignored.
    Words are runs of characters other than space and tab to carriage return.
    A word is removed when a window of ``window`` words over it also starts
    earlier: in a document with a smaller ``doc_id``, or earlier in the same one.  ``kept_text`` joins the other words with single
    spaces.

    A null or empty text has no words.  Rows without ``doc_id`` are returned
    whole and take no part.  Rows that share a ``doc_id`` count as one place,
    so none of them is a repeat of the other.
    """
    spark = documents.sparkSession
    extra = [F.col(name).alias(f"input_{name}") for name in keep]
    everything = documents.select("doc_id", "text", *extra)
    # Without extra columns, the joins with the texts below share one shuffle of them.
    named = everything.where("doc_id is not null")
    texts = named.select("doc_id", "text")
    paths = texts.mapInArrow(_path_batches(window, node_words), PATH_SCHEMA)
    # Counts are stored first: joins between two plain exchanges can be split where a node is frequent.
    repeated = write_table(paths.groupBy("node").count().where("count > 1").select("node"),
                           output_dir(spark, "repeated-nodes"))
    paths = write_table(paths.join(repeated, "node"), output_dir(spark, "repeated-paths"))
    place = F.struct("doc_id", "start")
    firsts = write_table(
        paths.groupBy("node", "path").agg(F.min(F.struct("doc_id", "start", "windows")).alias("first"),
                                          F.count("*").alias("copies")),
        output_dir(spark, "distinct-paths"))

    known = firsts.where("copies > 1").select("node", "path", "first.doc_id", "first.start").toDF(
        "node", "path", "first_doc", "first_start")
    later = (paths.join(known, ["node", "path"])
             .where(place > F.struct(F.col("first_doc").alias("doc_id"), F.col("first_start").alias("start")))
             .select("doc_id", "start", (F.col("start") + F.col("windows") + window - 1).alias("end")))

    branching = write_table(firsts.groupBy("node").count().where("count > 1").select("node"),
                            output_dir(spark, "branching-nodes"))
    unclear = (firsts.join(branching, "node").select("first.*").groupBy("doc_id")
               .agg(F.collect_list(F.struct("start", "windows")).alias("paths")))
    windows = texts.join(unclear, "doc_id").mapInArrow(_window_batches(window), WINDOW_SCHEMA)
    earliest = (windows.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("copies"))
                .where("copies > 1").select("hash", "first"))
    later_windows = (windows.join(earliest, "hash").where(place > F.col("first"))
                     .select("doc_id", "start", (F.col("start") + window).alias("end")))

    # A span is one number, its start above its end, which takes a quarter of a struct's room in a list.
    span = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    spans = later.union(later_windows).groupBy("doc_id").agg(F.collect_list(span).alias("spans"))
    unnamed = everything.where("doc_id is null").withColumn("spans", F.lit(None).cast("array<bigint>"))
    result = named.join(spans, "doc_id", "left").unionByName(unnamed).select(
        "doc_id", "text", "spans", *[f"input_{name}" for name in keep])
    types = "".join(f", input_{name} {documents.schema[name].dataType.simpleString()}" for name in keep)
    return result.mapInArrow(
        _kept_batches, f"doc_id long, n_words long, n_removed long, kept_text string{types}")
