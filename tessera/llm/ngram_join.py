"""Link documents whose word n-gram sets have a high Jaccard similarity.

A prefix join: if two sets are similar enough, the first few n-grams of both,
in one common order, overlap.  The order puts n-grams of ten texts or more last, the
most frequent at the very end, so that prefixes are made of rare ones.  Texts that
share only a quotation or a notice then never meet, however many hold it.

1. Documents with the same prefix and set size are collapsed into one group,
   so copies and close copies are looked up once.
2. Groups meet at the n-grams of their prefixes.  N-grams of one group only,
   and group rows whose size and position rule out every partner, are dropped.
3. Groups are expanded to their distinct sets.  A few sets of each n-gram, its
   hubs, are compared with all others first.  Sets that this already connects
   need no further comparison; only pairs that are still in different
   components are compared after that.

Before two full sets are compared, their outlines are: a bit per hash bucket, odd
or even, which can only overrate what the sets share.  Outlines are small and stored for
every document; full sets are built again from the texts, and only for pairs
that pass.  A still shorter outline of fixed length drops most pairs of
step 3 before they are listed.

No pair is lost for the components: each is either verified or already
connected through verified links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.operators.components import components
from tessera.llm.hashing import Stretches, mix, text_chunks, word_bounds, word_hashes
from tessera.session import output_dir, write_table

#: 64-bit numbers that hold the short outline of a set.  Four tell apart sets of up to about 500 n-grams.
MARKS = 4

#: The most n-grams that are ordered by their count; every task holds them.  All others count as rare, which
#: only makes more sets meet.
RANKED = 1 << 20


def ngram_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of every text, with A-Z in lower case.

    A text with fewer than ``n`` words has one entry for all of them, and none
    without words.
    """
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    begin, end, first = word_bounds(data, offsets)
    stretches = Stretches(word_hashes(data, begin, end))
    grams = stretches.windows(n)
    short = stretches.hash(first[:-1], first[1:])
    sets = []
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        sets.append(np.unique(grams[a:b - n + 1]) if b - a >= n else short[i:i + 1] if b > a else grams[:0])
    return sets


def _repeated(n: int, texts: int = 8192, rows: int = 1 << 16):
    """N-grams that are in more than one of some ``texts`` neighbouring texts, with their count there."""
    def repeated(sets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        grams, count = np.unique(np.concatenate(sets), return_counts=True)
        grams, count = grams[count > 1].view(np.int64), count[count > 1]
        for at in range(0, len(grams), rows):
            yield pa.RecordBatch.from_arrays([pa.array(grams[at:at + rows]), pa.array(count[at:at + rows])], ["gram", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: list[np.ndarray] = []
        for batch in batches:
            for _, data, offsets in text_chunks(batch):
                sets += ngram_sets(data, offsets, n)
                if len(sets) >= texts:
                    yield from repeated(sets)
                    sets = []
        if sets:
            yield from repeated(sets)
    return run


def frequent_ngrams(texts: DataFrame, n: int, share: float = 0) -> DataFrame:
    """``gram, n`` of the n-grams in at least ``share`` of all texts, and 10 at least.

    Counts leave out stretches of texts where an n-gram is in one text only, so
    one close to the bound may be missing.
    """
    least = max(10, share * texts.count()) if share else 10
    return (texts.select("text").mapInArrow(_repeated(n), "gram long, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def _counts_of(grams: np.ndarray, counts: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that looks up n-grams in the sorted ``grams``: their counts, and 0 for all others."""
    mask = np.uint64((1 << (8 * len(grams)).bit_length()) - 1)
    listed = np.zeros(int(mask) + 1, bool)                  # most n-grams are ruled out by their last bits
    listed[grams & mask] = True

    def look_up(wanted: np.ndarray) -> np.ndarray:
        found = np.zeros(len(wanted), np.int64)
        maybe = np.flatnonzero(listed[wanted & mask])
        at = np.minimum(np.searchsorted(grams, wanted[maybe]), len(grams) - 1)
        found[maybe] = np.where(grams[at] == wanted[maybe], counts[at], 0)
        return found
    return look_up


def _described(n: int, percent: int, frequent, rows_of: Callable):
    """Run ``rows_of(ids, sets, prefixes, groups)`` over chunks of documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counts_of(*frequent.value)
        for batch in batches:
            for rows, data, offsets in text_chunks(batch):
                sets = ngram_sets(data, offsets, n)
                weight = count(np.concatenate(sets))
                ends = np.cumsum([len(s) for s in sets])
                prefixes, groups = [], []
                for own, end in zip(sets, ends.tolist()):
                    size = len(own)
                    order = weight[end - size:end]
                    if order.any():
                        own = own[np.argsort(order, kind="stable")]
                    # One more than the n-grams that a similar set can lack.
                    prefix = own[:size + 1 - (size * percent + 99) // 100]
                    prefixes.append(prefix)
                    groups.append(mix(prefix + np.arange(size, size + len(prefix), dtype=np.uint64)).sum(dtype=np.uint64))
                yield rows_of(rows.column(0), sets, prefixes, np.array(groups, np.uint64))
    return run


def set_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One hash for each whole set."""
    return np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)


def odd_buckets(grams: np.ndarray, buckets: int) -> np.ndarray:
    """For each of ``buckets`` hash buckets, a bit that tells whether an odd number of n-grams falls there."""
    count = np.bincount((grams & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets)
    return np.packbits((count & 1).astype(np.uint8), bitorder="little")


def outline(grams: np.ndarray) -> bytes:
    """The size of a set and its odd buckets, out of about as many as it has n-grams."""
    return np.uint32(len(grams)).tobytes() + odd_buckets(grams, 1 << max(6, len(grams).bit_length())).tobytes()


def most_common(a: bytes, b: bytes) -> int:
    """The most n-grams that the sets of two outlines can share.

    A bucket that is odd in one outline only holds an n-gram that the other set lacks.
    """
    size = int.from_bytes(a[:4], "little") + int.from_bytes(b[:4], "little")
    a, b = sorted((a[4:], b[4:]), key=len)
    bits, width = int.from_bytes(b, "little"), len(b) * 8
    while width > len(a) * 8:                               # halve the finer outline
        width //= 2
        bits = (bits >> width) ^ (bits & ((1 << width) - 1))
    return (size - (bits ^ int.from_bytes(a, "little")).bit_count()) // 2


def _possible(percent: int):
    """Drop pairs whose outlines prove that the sets have too little in common."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                size = int.from_bytes(a[:4], "little") + int.from_bytes(b[:4], "little")
                keep.append(most_common(a, b) * (100 + percent) >= size * percent)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return run


def _document_rows(ids: pa.Array, sets: list, prefixes: list, groups: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [ids, pa.array([len(s) for s in sets], pa.int64()), pa.array(set_keys(sets)), pa.array(groups.view(np.int64)),
         pa.array([outline(s) for s in sets], pa.binary()),
         pa.array([odd_buckets(s, 64 * MARKS).view(np.int64) for s in sets], pa.list_(pa.int64()))],
        ["doc_id", "n_shingles", "set", "group", "outline", "marks"])


def _prefix_rows(ids: pa.Array, sets: list, prefixes: list, groups: np.ndarray) -> pa.RecordBatch:
    size = np.array([len(p) for p in prefixes], np.int64)
    flat = np.concatenate(prefixes)
    return pa.RecordBatch.from_arrays(
        [pa.array(flat.view(np.int64)), pa.array(np.repeat(groups, size).view(np.int64)),
         pa.array(np.repeat(np.array([len(s) for s in sets], np.int32), size)),
         pa.array((np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)).astype(np.int32))],
        ["gram", "group", "size", "place"])


def _set_batches(n: int):
    """The n-gram set of every listed text that has the wanted key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_chunks(batch):
                sets = ngram_sets(data, offsets, n)
                ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                found = pa.RecordBatch.from_arrays([rows.column(0), pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))], ["set", "grams"])
                # Another text may have the same doc_id.
                yield found.filter(pa.array(set_keys(sets) == rows.column(0).to_numpy()))
    return run


def _spanning(batches: Iterator[pa.RecordBatch], limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Replace the links of a task by one from every node to the smallest it reaches there.

    At most ``limit`` nodes are held at a time, so a large task gives several such stars.
    """
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        top = node
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[node] != top:
            parent[node], node = top, parent[node]
        return top

    def stars() -> pa.RecordBatch:
        ends = [(node, root(node)) for node in list(parent) if parent[node] != node]
        return pa.RecordBatch.from_arrays([pa.array([e[i] for e in ends], pa.int64()) for i in (0, 1)], ["a", "b"])

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        if len(parent) >= limit:
            yield stars()
            parent.clear()
    yield stars()


def similar_documents(documents: DataFrame, n: int = 5, percent: int = 80,
                      frequent_share: float = 0, hubs: int = 3) -> DataFrame:
    """Per document: ``doc_id, n_shingles, component_id``.

    Two documents are linked when their sets of ``n``-word sequences share at
    least ``percent`` of their union.  The component is the smallest
    ``doc_id`` reachable over links.  ``documents`` needs ``doc_id`` (long)
    and ``text``.  A null text, or one without words, has an empty set and is
    linked with nothing.  Rows without ``doc_id`` are left out.  ``hubs`` sets
    of every n-gram are compared with all others before any other pair is.
    N-grams in fewer than 10 texts, or ``frequent_share`` of them, count as rare.
    """
    spark = documents.sparkSession
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counted = write_table(frequent_ngrams(texts, n, frequent_share), output_dir(spark, "ngram-counts"))
    listed = counted.groupBy("n").count().toPandas().sort_values("n", ascending=False)
    least = min(listed["n"][listed["count"].cumsum() <= RANKED], default=float("inf"))
    often = counted.where(F.col("n") >= float(least)).toPandas()
    table = (often["gram"].to_numpy(np.int64).view(np.uint64), often["n"].to_numpy(np.int64))
    by_gram = np.argsort(table[0])
    known = (table[0][by_gram], table[1][by_gram]) if len(by_gram) else (np.zeros(1, np.uint64), np.zeros(1, np.int64))
    frequent = spark.sparkContext.broadcast(known)

    described = write_table(texts.mapInArrow(_described(n, percent, frequent, _document_rows),
                                             "doc_id long, n_shingles long, set long, group long, outline binary, "
                                             "marks array<long>"),
                            output_dir(spark, "ngram-sets"))
    prefixes = texts.mapInArrow(_described(n, percent, frequent, _prefix_rows),
                                "gram long, group long, size int, place int")
    members = described.where("n_shingles > 0").select("group", "set").distinct()
    met = F.count("*").over(Window.partitionBy("gram"))
    groups = prefixes.withColumn("met", met).where("met > 1").drop("met").distinct()
    rows = write_table(groups.join(members, "group").drop("group"), output_dir(spark, "ngram-prefixes"))

    def reachable(size: Column, place: Column, other: Column, other_place: Column | int = 0) -> Column:
        """Whether sets of these sizes that first meet at these places can be similar."""
        left = F.least(size - place, other - other_place)
        return (left * (100 + percent) >= (size + other) * percent)

    smallest = F.greatest("least", F.ceil(F.col("size") * percent / 100))
    bounds = rows.groupBy("gram").agg(F.min("size").alias("least"), F.min("set").alias("low"),
                                      F.max("set").alias("high")).where("low <> high").drop("low", "high")
    rows = write_table(rows.join(bounds, "gram").where(reachable(F.col("size"), F.col("place"), smallest)).drop("least"),
                       output_dir(spark, "ngram-candidates"))

    def pair(a: str, b: str) -> list[Column]:
        return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    sets = write_table(described.join(rows.select("set").distinct(), "set").groupBy("set").agg(
        F.min(F.struct("doc_id", "outline", "marks")).alias("first")).select("set", "first.*"), output_dir(spark, "ngram-outlines"))
    outlines = sets.select("set", "outline")

    def similar(pairs: DataFrame) -> DataFrame:
        """The pairs whose sets are similar enough."""
        possible = write_table(
            pairs.join(outlines.toDF("a", "outline_a"), "a").join(outlines.toDF("b", "outline_b"), "b")
            .select("a", "b", "outline_a", "outline_b").mapInArrow(_possible(percent), "a long, b long"),
            output_dir(spark, "ngram-possible"))
        needed = write_table(possible.select(F.explode(F.array("a", "b")).alias("set")).distinct()
                             .join(sets.select("set", "doc_id"), "set"), output_dir(spark, "ngram-needed"))
        grams = write_table(texts.join(needed, "doc_id").select("set", "text").mapInArrow(
            _set_batches(n), "set long, grams array<long>"), output_dir(spark, "ngram-full-sets"))
        both = possible.join(grams.toDF("a", "grams_a"), "a").join(grams.toDF("b", "grams_b"), "b")
        common = F.size(F.array_intersect("grams_a", "grams_b"))
        union = F.size("grams_a") + F.size("grams_b") - common
        return both.where(common * 100 >= union * percent).select("a", "b")

    # One order for all n-grams, so that a set meets few different hubs.
    picked = rows.groupBy("gram").agg(*[F.min_by(F.struct("place", "size", "set"), F.xxhash64("set", F.lit(i)))
                                        .alias(f"hub_{i}") for i in range(hubs)])
    hub = F.explode(F.array_distinct(F.array(*[f"hub_{i}" for i in range(hubs)]))).alias("hub")
    tried = write_table(rows.join(picked, "gram").select("set", "size", "place", hub)
                        .where(F.col("set") != F.col("hub.set"))
                        .where(reachable(F.col("size"), F.col("place"), F.col("hub.size"), F.col("hub.place")))
                        .select(*pair("set", "hub.set")).distinct(), output_dir(spark, "ngram-hub-pairs"))
    links = write_table(similar(tried).mapInArrow(_spanning, "a long, b long"), output_dir(spark, "ngram-links"))
    labelled = (rows.join(components(links).withColumnRenamed("node", "set"), "set", "left")
                .withColumn("component", F.coalesce("component", "set")))
    mixed = (labelled.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low <> high").select("gram"))
    still_open = write_table(labelled.join(mixed, "gram").join(sets.select("set", "marks"), "set"),
                             output_dir(spark, "ngram-open"))
    left, right = (still_open.select("gram", *[F.col(c).alias(f"{c}_{side}")
                                               for c in ("set", "size", "place", "component", "marks")])
                   for side in "ab")
    # Every bucket that is odd in one set only holds an n-gram that the other lacks.
    lacking = sum(F.bit_count(F.col("marks_a")[i].bitwiseXOR(F.col("marks_b")[i])) for i in range(MARKS))
    both_sizes = F.col("size_a") + F.col("size_b")
    rest = write_table(left.join(right, "gram").where("component_a < component_b")
                       .where(reachable(F.col("size_a"), F.col("place_a"), F.col("size_b"), F.col("place_b")))
                       .where((both_sizes - lacking) * (100 + percent) >= both_sizes * (2 * percent))
                       .select(*pair("set_a", "set_b")).distinct().join(tried, ["a", "b"], "left_anti"),
                       output_dir(spark, "ngram-other-pairs"))
    found = components(links.union(similar(rest)).coalesce(spark.sparkContext.defaultParallelism)
                       .mapInArrow(_spanning, "a long, b long"))

    labels = (described.join(found.withColumnRenamed("node", "set"), "set", "left")
              .withColumn("component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set"))))
    least = labels.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least_doc"))
    return labels.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("least_doc", "doc_id").alias("component_id"))
