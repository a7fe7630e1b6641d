"""Pack tokenised documents into fixed-length training sequences.

Each task keeps a bounded number of open windows.  A document that fits goes
to the open window it fills best.  When none has room, the fullest window is
filled up with the document's beginning, if the gap is worth a piece, and
emitted.  What is still open when a task ends is merged in a second step over
groups of tasks, whose last sequence is cut at powers of two, so that it needs
no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from tessera.llm.byte_bpe import BytePairEncoder
from tessera.llm.hashing import text_chunks
from tessera.session import output_dir, write_table

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, ids array<int>")
#: Special token that the tokenizer file recognises inside texts, beside the ranks.
END_OF_TEXT = {"<|endoftext|>": 50256}
#: Tasks whose open windows are merged together; also the factor by which sequence ids of tasks are spaced.
TASKS_PER_MERGE = 64
_TASK_SPAN = 1 << 32


class OpenWindows:
    """Bounded-space best-fit packing of (doc_id, ids) into windows of ``length`` ids."""

    def __init__(self, length: int, open_windows: int, least_piece: int):
        self.length, self.limit, self.least = length, open_windows, least_piece
        self.open: list[tuple[int, list]] = []          # (used ids, pieces)

    def add(self, doc_id: int, ids: np.ndarray) -> Iterator[list]:
        """Place one document and yield the windows that are complete.

        A piece is (doc_id, start, ids, ids of the whole document).
        """
        total, start = len(ids), 0
        while total - start >= self.length:             # whole windows of a long document
            yield [(doc_id, start, ids[start:start + self.length], total)]
            start += self.length
        while start < total:
            rest = total - start
            fits = [i for i, (used, _) in enumerate(self.open) if used + rest <= self.length]
            if fits:
                best = max(fits, key=lambda i: self.open[i][0])
                used, pieces = self.open.pop(best)
            elif len(self.open) < self.limit:
                used, pieces = 0, []
            else:
                used, pieces = self.open.pop(max(range(len(self.open)), key=lambda i: self.open[i][0]))
                gap = self.length - used
                if gap >= self.least:
                    pieces.append((doc_id, start, ids[start:start + gap], total))
                    start += gap
                yield pieces
                continue
            pieces.append((doc_id, start, ids[start:], total))
            start = total
            if used + rest == self.length:
                yield pieces
            else:
                self.open.append((used + rest, pieces))


def _table(windows: list[tuple[int, list]], keep_ids: bool) -> pa.RecordBatch:
    """Piece rows of numbered windows."""
    pieces = [(number, piece) for number, window in windows for piece in window]
    length = np.array([len(p[2]) for _, p in pieces], np.int64)
    number = np.array([n for n, _ in pieces], np.int64)
    before = np.cumsum(length) - length
    first = np.searchsorted(number, number) if len(number) else number
    flat = np.concatenate([p[2] for _, p in pieces]) if keep_ids and pieces else np.zeros(0, "<u4")
    ends = np.concatenate([[0], np.cumsum(length if keep_ids else length * 0)]).astype(np.int32)
    return pa.RecordBatch.from_arrays([
        pa.array([p[0] for _, p in pieces], pa.int64()), pa.array([p[1] for _, p in pieces], pa.int64()),
        pa.array(length), pa.array([zlib.crc32(p[2].tobytes()) for _, p in pieces], pa.int64()),
        pa.array([p[3] for _, p in pieces], pa.int64()), pa.array(number), pa.array(before - before[first]),
        pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int32)))],
        [f.split()[0] for f in PIECES.split(", ")])


def pack_documents(documents: DataFrame, encoder: BytePairEncoder, end_id: int = 1, length: int = 2048,
                   open_windows: int = 64, least_piece: int = 16, keep_ids: bool = True) -> DataFrame:
    """One row per piece of a document in a sequence: the columns of ``PIECES``.

    ``documents`` needs ``doc_id`` and ``text``; every row, also one with a
    null or empty text, gives its ids and ``end_id``.  ``start`` counts the
    document's ids before the piece, ``offset`` the ids before it in its
    sequence, ``doc_tokens`` all ids of the document.  ``ids_crc32`` is the
    checksum of the ids as little-endian 32-bit numbers.  Sequences hold at
    most ``length`` ids, a power of two; shorter ones are either less than
    ``least_piece`` short of it or a power of two long.  ``keep_ids`` also returns the ids;
    without it they are null.

    Sequence ids are unique but not consecutive.  The packing is stored under
    the checkpoint folder, so reading the result again does not repeat it.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(encoder)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        windows = OpenWindows(length, open_windows, least_piece)
        number, ready, held = task * _TASK_SPAN, [], 0
        for batch in batches:
            for rows, data, offsets in text_chunks(batch):
                ids, places = shared.value.encode(data, offsets)
                for i, doc_id in enumerate(rows.column(0).to_pylist()):
                    own = np.append(ids[places[i]:places[i + 1]], np.uint32(end_id)).astype("<u4", copy=False)
                    for window in windows.add(doc_id, own):
                        ready.append((number, window))
                        number += 1
                if len(ready) >= 256:
                    yield _with_merge(_table(ready, keep_ids), None)
                    ready = []
        yield _with_merge(_table(ready, keep_ids), None)
        left = [(number + i, pieces) for i, (_, pieces) in enumerate(windows.open)]
        yield _with_merge(_table(left, True), task // TASKS_PER_MERGE)

    packed = write_table(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                         .mapInArrow(pack, f"{PIECES}, merge long"), output_dir(spark, "packed"))

    def merge(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        """Lay the pieces of open windows end to end and cut the row into sequences."""
        frame = frame.sort_values(["sequence_id", "offset"], kind="stable")
        left = int(frame["length"].sum())
        sizes = [length] * (left // length) + [1 << b for b in range(length.bit_length(), -1, -1)
                                               if (left % length) >> b & 1]
        number, room, used, done = int(frame["sequence_id"].iloc[0]), iter(sizes), 0, []
        size, window = next(room), []
        for doc_id, start, ids, total in zip(frame["doc_id"], frame["start"], frame["ids"], frame["doc_tokens"]):
            ids, at = np.asarray(ids).astype("<u4"), 0
            while at < len(ids):
                part = ids[at:at + size - used]
                window.append((doc_id if pd.notna(doc_id) else None, start + at, part, total))
                at, used = at + len(part), used + len(part)
                if used == size:
                    done.append((number, window))
                    number, used, window, size = number + 1, 0, [], next(room, 0)
        return _table(done, keep_ids).to_pandas()

    # Merged sequences are numbered on from the last complete window of the group's first task.
    merged = packed.where("merge is not null").groupBy("merge").applyInPandas(merge, PIECES)
    return packed.where("merge is null").drop("merge").unionByName(merged)


def _with_merge(batch: pa.RecordBatch, group: int | None) -> pa.RecordBatch:
    return batch.append_column("merge", pa.array([group] * len(batch), pa.int64()))
