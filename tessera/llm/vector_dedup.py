"""Link near-duplicate embeddings by comparing all vectors that can be within range.

Vectors are grouped by their nearest pivot.  Pivots lie far apart, so a dense
cluster stays with one of them.  Groups are cut into shards of bounded size,
and each pair of shards is a task of its own, so no task grows with a hot
cluster.

A pair of shards is left out only if the angles to their pivots rule out every
link between them.  All other pairs are compared in full as matrix products, so
no link is lost.  Vectors without close neighbours can't be ruled out in this
way: for them the work grows with the square of their number.

A task returns a count and one spanning link per vector, never all pairs.
``link_recall`` audits a result against an exhaustive comparison for a sample of
vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tessera.operators.components import components
from tessera.llm.vectors import matrix, usable_vectors
from tessera.session import output_dir, write_table

#: Vectors from which pivots are chosen.
PIVOT_SAMPLE = 4096


def _unit(column: pa.Array, size: int) -> np.ndarray:
    """The vectors of a list column in double precision, scaled to length 1."""
    vectors = matrix(column, size).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)   # squares of extreme values stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def far_apart(vectors: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` positions: the unit vector nearest the middle, then always the one farthest from those chosen."""
    chosen = [int((vectors @ vectors.mean(axis=0)).argmax())]
    nearest = vectors @ vectors[chosen[0]]
    while len(chosen) < min(most, len(vectors)):
        nearest[chosen] = np.inf
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    return np.array(chosen)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position connected to every position over the links a-b."""
    root = np.arange(n)
    while len(a):
        low = root.copy()
        np.minimum.at(low, root[a], root[b])
        np.minimum.at(low, root[b], root[a])
        while (low != low[low]).any():
            low = low[low]
        low = low[root]
        if (low == root).all():
            break
        root = low
    return root


def linked(exact: np.ndarray, copies: np.ndarray, split: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of every unit vector, counted in ``copies``, and the smallest position connected to it.

    The first ``split`` vectors are compared with the others, or with each
    other if there are no others.
    """
    n, single = len(exact), exact.astype(np.float32)
    start = split if split < n else 0
    # Single precision is off by less than this; what lies closer to the bound is computed again.
    doubt = (exact.shape[1] + 4) * 2.0 ** -23
    links, root = np.zeros(n), np.arange(n)
    for at in range(0, split, 256):
        near = single[at:min(at + 256, split)] @ single[start:].T
        a, b = np.divmod(np.flatnonzero(near >= least - doubt), near.shape[1])
        unsure = np.flatnonzero(near[a, b] < least + doubt)
        a, b = a + at, b + start
        true = a != b
        for i in range(0, len(unsure), 65536):
            some = unsure[i:i + 65536]
            true[some] &= np.einsum("ij,ij->i", exact[a[some]], exact[b[some]]) >= least
        a, b = a[true], b[true]
        links += np.bincount(a, copies[b], n)
        if start:
            links += np.bincount(b, copies[a], n)
        apart = root[a] != root[b]
        if apart.any():
            root = _roots(n, root[a[apart]], root[b[apart]])[root]
    return links.astype(np.int64), root


def near_duplicate_vectors(embeddings: DataFrame, least: float = 0.9, shard_rows: int = 4096,
                           most_pivots: int = 256) -> DataFrame:
    """Per row: ``vec_id, n_links, component_id, kept``.

    Two vectors are linked when their cosine, in double precision, is at least
    ``least``.  ``n_links`` counts the others linked to a vector,
    ``component_id`` is the smallest ``vec_id`` reachable over links, and
    ``kept`` marks one vector per component.  Unusable vectors (see
    ``usable_vectors``) are linked with nothing.  Rows without ``vec_id`` are
    left out.

    Shards hold about ``shard_rows`` vectors at most.  Their number and that of
    the pivots, at most ``most_pivots``, change the time taken, not the result.
    """
    spark = embeddings.sparkSession
    everything = embeddings.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"))
    usable, size = usable_vectors(embeddings)
    # Identical vectors are compared once and count as many links as they have copies.
    usable = usable.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    usable = write_table(usable, output_dir(spark, "distinct-vectors"))
    rows = usable.count()
    if not rows:
        return everything.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                 F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = _unit(pa.array([r["embedding"] for r in usable.orderBy(F.xxhash64("node"), "node").limit(PIVOT_SAMPLE).collect()]), size)
    pivots = sample[far_apart(sample, min(most_pivots, 1 + rows // shard_rows))]
    kind = usable.schema["embedding"].dataType.elementType.simpleString()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = (_unit(batch.column(2), size) @ pivots.T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest.astype(np.int32))],
                                             ["node", "copies", "embedding", "pivot"])

    dealt = write_table(usable.select("node", "copies", "embedding").mapInArrow(
        deal, f"node long, copies long, embedding array<{kind}>, pivot int"), output_dir(spark, "vector-groups"))
    sizes = dealt.groupBy("pivot").agg(F.ceil(F.count("*") / shard_rows).alias("parts"))
    dealt = dealt.join(F.broadcast(sizes), "pivot").select(
        "node", "copies", "embedding", "pivot", F.pmod(F.xxhash64("node"), "parts").alias("part"))

    def gather(table: pa.Table) -> pa.Table:
        """One row per shard, with the largest cosine of its vectors to every pivot.

        Another shard can be linked with it only if it has a cosine of
        ``reach`` or more to this shard's pivot.
        """
        column = lambda name: table.column(name).combine_chunks()
        cosines, pivot = _unit(column("embedding"), size) @ pivots.T, table.column("pivot")[0].as_py()
        widest = np.arccos(np.clip(cosines[:, pivot].min(), -1, 1)) + np.arccos(np.clip(least, -1, 1))
        return pa.table({
            "shard": pa.array([pivot << 32 | table.column("part")[0].as_py()]), "pivot": pa.array([pivot], pa.int32()),
            "reach": [float(np.cos(min(widest, np.pi)) - 1e-6)], "nearest": [cosines.max(axis=0)],
            "nodes": [column("node").to_numpy()], "copies": [column("copies").to_numpy()],
            "vectors": [column("embedding").flatten().to_numpy(zero_copy_only=False)]})

    shards = write_table(dealt.groupBy("pivot", "part").applyInArrow(
        gather, "shard long, pivot int, reach double, nearest array<double>, nodes array<long>, copies array<long>, "
                f"vectors array<{kind}>"), output_dir(spark, "vector-shards"))
    one, two = (shards.select(F.struct("shard", "pivot", "reach", "nearest").alias(name)) for name in ("one", "two"))
    pairs = one.join(two, (F.col("one.shard") <= F.col("two.shard"))
                     & (F.get("two.nearest", F.col("one.pivot")) >= F.col("one.reach"))
                     & (F.get("one.nearest", F.col("two.pivot")) >= F.col("two.reach")))
    pairs = pairs.select(F.col("one.shard").alias("first"), F.col("two.shard").alias("second"))
    placed = pairs.withColumn("shard", F.explode(F.array_distinct(F.array("first", "second")))).join(
        shards.select("shard", "nodes", "copies", "vectors"), "shard")

    def link(table: pa.Table) -> pa.Table:
        ids, copies = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("nodes", "copies"))
        split = len(table.column("nodes")[0])
        links, root = linked(_unit(table.column("vectors").combine_chunks(), size), copies, split, least)
        some = np.flatnonzero((links > 0) | (root != np.arange(len(ids))))
        return pa.table({"node": ids[some], "links": links[some], "root": ids[root[some]]})

    found = write_table(placed.groupBy("first", "second").applyInArrow(link, "node long, links long, root long"),
                        output_dir(spark, "vector-links"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.select("node", "root"))
    nodes = (usable.join(counts, "node", "left").join(groups, "node", "left")
             .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    members = usable_vectors(embeddings)[0].join(nodes, "embedding").drop("embedding")
    return everything.join(members, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"))


def link_recall(embeddings: DataFrame, result: DataFrame, least: float = 0.9, sample: int = 500) -> float:
    """Share of the true links of about ``sample`` vectors that ``result`` counts; 1.0 if they have none."""
    usable, size = usable_vectors(embeddings)
    chosen = usable.orderBy(F.xxhash64("vec_id")).limit(sample).toPandas()
    if not len(chosen):
        return 1.0
    ids = chosen["vec_id"].to_numpy()
    probe = np.stack(chosen["embedding"].to_numpy()).astype(np.float64)
    probe /= np.linalg.norm(probe, axis=1, keepdims=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(1), size).astype(np.float64)
            near = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ probe.T >= least
            near &= batch.column(0).to_numpy()[:, None] != ids
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(near.sum(axis=0))], ["vec_id", "n"])

    true = usable.mapInArrow(count, "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n"))
    total = true.join(result.select("vec_id", "n_links"), "vec_id").agg(
        F.sum("n").alias("n"), F.sum("n_links").alias("found")).first()
    return total["found"] / total["n"] if total["n"] else 1.0
