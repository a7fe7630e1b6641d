"""The best documents for each of a set of texts, by the words they share.

Scores are of the BM25 kind: rare words weigh more, repeats count less and less,
and long documents are held back.  Documents are searched in segments.  In a
segment every word has an impact list, the documents that hold it with the highest
score first.  The lists of a query are read side by side, and every document met
is looked up in full, which also shows where it stands in the other lists.  No
unseen document can score more than the sum of the scores at the best positions,
the ends of the parts of each list that are seen without a gap.  Once that sum is
below the k-th best score so far, the rest of the segment is left unread.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tessera.operators.stats import scalar_row
from tessera.session import output_dir, write_table

#: ASCII letters in lower case and digits as they are, other ASCII characters as spaces.
FOLD = bytes(c if c >= 0x80 else ord(chr(c).lower()) if chr(c).isalnum() else ord(" ") for c in range(256))
#: Bytes of text split into words at once.
CHUNK = 1 << 20
#: Bytes of query text per pass over the documents, which bounds the words that tasks and driver hold.
QUERY_BYTES = 4 << 20
#: Words of documents per segment, repeats not counted.
SEGMENT = 4_000_000

COUNTED = "doc_id long, n long, words array<int>, times array<int>"


def word_lists(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text, a part of the text at a time: runs of ASCII letters, digits and other characters above."""
    data, at = (text or "").encode().translate(FOLD), 0
    while at < len(data):
        end = data.find(b" ", at + CHUNK)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


@dataclass
class Query:
    """A text to search for: its words that occur in documents, and their weights times their repeats."""
    item_id: int | None
    words: np.ndarray
    weights: np.ndarray


class Segment:
    """Impact lists and full records of some documents."""

    def __init__(self, doc_ids: np.ndarray, sizes: np.ndarray, words: np.ndarray, impacts: np.ndarray, n_words: int):
        self.doc_ids, self.words, self.impacts = doc_ids, words, impacts
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        order = np.lexsort((-impacts, words))
        self.listed = np.repeat(np.arange(len(sizes)), sizes)[order]
        self.listed_impacts = impacts[order]
        self.lists = np.searchsorted(words[order], np.arange(n_words + 1))
        self.places = np.empty(len(order), np.int64)
        self.places[order] = np.arange(len(order))
        self.weights = np.zeros(n_words, np.int64)

    def look_up(self, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of documents under the current weights, and their places in all lists."""
        sizes = self.starts[documents + 1] - self.starts[documents]
        ends = np.cumsum(sizes)
        record = np.arange(ends[-1]) + np.repeat(self.starts[documents] - ends + sizes, sizes)
        scores = np.add.reduceat(self.weights[self.words[record]] * self.impacts[record], ends - sizes)
        return scores, self.places[record]

    def search(self, query: Query, k: int, least: int = 0, step: int = 64) -> tuple[np.ndarray, np.ndarray, int]:
        """Doc ids and scores of all documents that can be among the k best, and the number looked up.

        ``least`` is the k-th best score of earlier segments.
        """
        self.weights[query.words] = query.weights
        first, last = self.lists[query.words], self.lists[query.words + 1]
        best, read = first.copy(), first.copy()
        covered, seen = np.zeros(len(self.places), bool), np.zeros(len(self.doc_ids), bool)
        found, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while True:
            # No unseen document stands before the best positions.
            open_lists = best < last
            at_best = np.where(best > first, best - 1, best)
            bound = int((query.weights * self.listed_impacts[np.minimum(at_best, len(self.listed) - 1)])[open_lists].sum())
            if not open_lists.any() or bound < least:
                break
            ahead = np.minimum(np.maximum(read, best) + step, last)
            new = np.unique(np.concatenate([self.listed[a:b] for a, b in zip(best, ahead)]))
            new = new[~seen[new]]
            if len(new):
                seen[new] = True
                more, places = self.look_up(new)
                covered[places] = True
                found.append(new)
                scores.append(more)
                every = np.concatenate(scores)
                if len(every) >= k:
                    least = max(least, int(np.partition(every, len(every) - k)[-k]))
            read, step = ahead, step * 2
            for i in np.flatnonzero(open_lists):
                rest = covered[best[i]:last[i]]
                gap = int(rest.argmin())
                best[i] = last[i] if rest[gap] else best[i] + gap
        self.weights[query.words] = 0
        found, scores = np.concatenate(found), np.concatenate(scores)
        kept = scores >= max(least, 1)
        return self.doc_ids[found[kept]], scores[kept], len(found)


def _count_words(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, words, times``: the number of words of every document, and which of the vocabulary it holds."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                times: Counter = Counter()
                for words in word_lists(text.as_py()):
                    times.update(map(shared.value.get, words))
                n = times.total()
                times.pop(None, None)
                rows.append((doc_id.as_py(), n, list(times), list(times.values())))
            types = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                                             ["doc_id", "n", "words", "times"])

    counted = documents.select("doc_id", "text").mapInArrow(count, COUNTED)
    return write_table(counted, output_dir(documents.sparkSession, "word-counts"))


def _search(counted: DataFrame, items: dict[int | None, Counter], k: int, segment: int) -> DataFrame:
    """``item_id, doc_id, score`` of the k best documents of every task for every item."""
    spark = counted.sparkSession
    n_documents, n_words = scalar_row(counted.where("n > 0").agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))))
    holding = dict(counted.select(F.explode("words").alias("word")).groupBy("word").count().collect())
    size = max(holding, default=-1) + 1
    weigh = lambda word: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding[word] + 1)))
    queries = []
    for item_id, words in items.items():
        known = sorted(w for w in words if w in holding)
        queries.append(Query(item_id, np.array(known, np.int64), np.array([weigh(w) * words[w] for w in known], np.int64)))
    shared = spark.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in shared.value]

        def search_segment(held: list[pa.RecordBatch]) -> None:
            rows = pa.Table.from_batches(held).combine_chunks()
            column = lambda name: rows.column(name).combine_chunks()
            words, times = (column(c).flatten().to_numpy().astype(np.int64) for c in ("words", "times"))
            sizes = column("words").value_lengths().to_numpy().astype(np.int64)
            length = 25 + 75 * column("n").to_numpy() * n_documents // n_words
            impacts = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(length, sizes))
            part = Segment(column("doc_id").to_numpy(), sizes, words, impacts, size)
            for i, query in enumerate(shared.value):
                if len(query.words):
                    doc_ids, scores = best[i]
                    least = int(scores.min()) if len(scores) == k else 0
                    more_ids, more_scores, _ = part.search(query, k, least)
                    doc_ids, scores = np.concatenate([doc_ids, more_ids]), np.concatenate([scores, more_scores])
                    order = np.lexsort((doc_ids, -scores))[:k]
                    best[i] = doc_ids[order], scores[order]

        held, n_held = [], 0
        for batch in batches:
            held.append(batch)
            n_held += len(batch.column("words").flatten())
            if n_held >= segment:
                search_segment(held)
                held, n_held = [], 0
        if held:
            search_segment(held)
        for query, (doc_ids, scores) in zip(shared.value, best):
            yield pa.RecordBatch.from_arrays([pa.array([query.item_id] * len(doc_ids), pa.int64()), pa.array(doc_ids),
                                              pa.array(scores)], ["item_id", "doc_id", "score"])

    return counted.where(F.size("words") > 0).mapInArrow(search, "item_id long, doc_id long, score long")


def best_documents(documents: DataFrame, items: DataFrame, k: int = 10, query_bytes: int = QUERY_BYTES,
                   segment: int = SEGMENT) -> DataFrame:
    """``item_id, rank, doc_id, score``: the k highest-scoring documents for the text of every item.

    Equal scores rank by the smaller ``doc_id``, and documents without a common
    word of any weight are left out.  Every row of ``documents`` is a document;
    texts of one ``item_id`` are searched together, equal ones once.  Null and empty
    texts have no words; other columns are ignored.  The items are dealt into
    blocks of about ``query_bytes`` of text, each one pass over the documents.
    """
    spark = documents.sparkSession
    items = write_table(items.select("item_id", "text").distinct(), output_dir(spark, "search-items"))
    n_blocks = 1 + int(scalar_row(items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))))[0]) // query_bytes
    found = None
    for block in range(n_blocks):
        vocabulary: dict[bytes, int] = {}
        texts: dict[int | None, Counter] = {}
        for item_id, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).collect():
            for words in word_lists(text):
                texts.setdefault(item_id, Counter()).update(vocabulary.setdefault(w, len(vocabulary)) for w in words)
        part = _search(_count_words(documents, vocabulary), texts, k, segment)
        found = part if found is None else found.unionAll(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")
