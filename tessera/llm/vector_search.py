"""Nearest neighbours by inner product from one-bit codes.

Every vector is turned by one random rotation and stored as the signs of its
components, with two correction scalars: its length, and how well the signs
represent it.  The inner product of a query with the signs, corrected, is an
unbiased estimate of the true one, with a known spread.  Only vectors whose
upper bound reaches the k-th best product known so far are compared exactly.

Vectors and queries are packed into blocks of bounded size; every block of
queries meets every block of codes once, and leaves k rows per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tessera.llm.vectors import matrix, usable_vectors
from tessera.session import output_dir, write_table

BLOCK_SCHEMA = "ids binary, vectors binary, codes binary, length binary, fit binary"


def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, lengths, and inner products of the unit vectors with their sign vectors."""
    length = np.linalg.norm(vectors.astype(np.float64), axis=1)
    turned = (vectors / length[:, None]) @ turn.T
    return np.packbits(turned > 0, axis=1), length, np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 codes: np.ndarray, length: np.ndarray, fit: np.ndarray, turn: np.ndarray,
                 k: int, spread: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best vectors of a block per query: query positions, vector positions, inner products."""
    size = vectors.shape[1]
    signs = (np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1) / np.sqrt(size)
    turned = (queries @ turn.T).astype(np.float32)
    scale = (length / fit).astype(np.float32)
    error = (spread * length * np.sqrt(np.maximum(1 - fit ** 2, 0)) / fit / np.sqrt(max(size - 1, 1))).astype(np.float32)
    found = []
    for at in range(0, len(queries), 256):
        part = turned[at:at + 256]
        estimate = (part @ signs.T) * scale
        bound = np.linalg.norm(part, axis=1)[:, None] * error
        own = query_ids[at:at + 256, None] == ids
        # The exact products of the k best estimates bound the k-th best from below.
        best = np.argpartition(np.where(own, np.inf, -estimate), min(k, len(ids)) - 1, axis=1)[:, :k]
        exact = np.einsum("qd,qkd->qk", queries[at:at + 256], vectors[best], optimize=True)
        limit = np.where(np.take_along_axis(own, best, axis=1), -np.inf, exact).min(axis=1) - 1e-5 * np.abs(exact).max(axis=1)
        chosen = (estimate + bound >= limit[:, None]) & ~own
        # Rerank in single precision first, with room for its rounding, and what is left in double.
        q, v = np.nonzero(chosen & (queries[at:at + 256] @ vectors.T >= limit[:, None]))
        for start in range(0, len(q), 1 << 16):
            a, b = q[start:start + (1 << 16)], v[start:start + (1 << 16)]
            found.append((a + at, b, np.einsum("ij,ij->i", queries[a + at].astype(np.float64), vectors[b].astype(np.float64))))
    if not found:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    q, v, score = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return q[rank < k], v[rank < k], score[rank < k]


def nearest_vectors(embeddings: DataFrame, every: int = 20, k: int = 20, block: int = 4096,
                    spread: float = 3.0) -> DataFrame:
    """``query_id, rank, vec_id, score`` for queries whose ``vec_id`` is divisible by ``every``.

    Candidates are all other usable vectors (see ``usable_vectors``).  The
    score is the inner product in double precision; equal scores rank by the
    smaller ``vec_id``.  ``spread`` is the width of the error bounds in
    standard deviations of the estimate; at 3, fewer than one in 300 true
    neighbours can be missed.
    """
    spark = embeddings.sparkSession
    usable, size = usable_vectors(embeddings)
    if not size:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    turn = rotation(size)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = [], []
        def blocks(whole: bool) -> Iterator[pa.RecordBatch]:
            all_ids, all_vectors = np.concatenate(ids), np.concatenate(vectors)
            end = len(all_ids) // block * block if whole else len(all_ids)
            for at in range(0, end, block):
                part = all_vectors[at:min(at + block, end)]
                values = (all_ids[at:min(at + block, end)], part, *encode(part, turn))
                yield pa.RecordBatch.from_arrays([pa.array([v.tobytes()], pa.binary()) for v in values],
                                                 ["ids", "vectors", "codes", "length", "fit"])
            ids[:], vectors[:] = [all_ids[end:]], [all_vectors[end:]]
        for batch in batches:
            ids.append(batch.column(0).to_numpy())
            vectors.append(matrix(batch.column(1), size).astype(np.float32))
            if sum(map(len, ids)) >= block:
                yield from blocks(True)
        if ids:
            yield from blocks(False)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                raw = [batch.column(i)[row].as_py() for i in range(7)]
                ids, vectors = np.frombuffer(raw[0], np.int64), np.frombuffer(raw[1], np.float32).reshape(-1, size)
                codes = np.frombuffer(raw[2], np.uint8).reshape(len(ids), -1)
                query_ids = np.frombuffer(raw[5], np.int64)
                q, v, score = search_block(
                    np.frombuffer(raw[6], np.float32).reshape(-1, size), query_ids, vectors, ids, codes,
                    np.frombuffer(raw[3]), np.frombuffer(raw[4]), turn, k, spread)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[q]), pa.array(ids[v]), pa.array(score)],
                                                 ["query_id", "vec_id", "score"])

    codes = write_table(usable.mapInArrow(pack, BLOCK_SCHEMA), output_dir(spark, "vector-codes"))
    queries = write_table(usable.where(F.col("vec_id") % every == 0).mapInArrow(pack, BLOCK_SCHEMA),
                          output_dir(spark, "vector-queries"))
    # A fixed set of query blocks against all code blocks: a few rows on each side.
    pairs = codes.crossJoin(queries.select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")))
    best = pairs.mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
