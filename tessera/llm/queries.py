"""The corpus jobs over a folder of tables, each returning one compact row per result.

Most functions take the session and a folder with ``documents.parquet``,
``embeddings.parquet``, ``labels.parquet`` and ``benchmark.parquet``, and work on whole
tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm import (
    byte_bpe, conversation_repair, language_id, line_dedup, ngram_join, packing, ranked_search, substring_dedup,
    suffix_dedup, toxicity, vector_dedup, vector_search,
)
from tessera.llm import personal_data as personal_data_spans
from tessera.llm.workers import prepare_workers
from tessera.sources import read_table


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    prepare_workers(spark)
    return read_table(spark, sf_dir, name)


def _held_out() -> Column:
    """A third of the documents, by checksum of their id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def repeated_word_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words left in every document once 20-word repeats of earlier text are gone."""
    kept = substring_dedup.remove_repeated_passages(_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of documents not held out."""
    documents = _table(spark, sf_dir, "documents").withColumn("held_out", _held_out())
    model = language_id.fit_language_model(documents.where("not held_out"))
    return language_id.with_language(documents.select("doc_id", "held_out", "text"), model).drop("text")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of documents not held out."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", _held_out().alias("held_out"), "text")
    labels = _table(spark, sf_dir, "labels").select("doc_id", "toxic")
    lexicon = toxicity.fit_lexicon(toxicity.labelled_texts(documents.where("not held_out"), labels))
    return toxicity.with_toxicity(documents, lexicon).select(
        "doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    encoder = byte_bpe.BytePairEncoder.from_file(byte_bpe.rank_file())
    documents = _table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    tokens = byte_bpe.with_token_ids(documents, encoder).drop("text")
    return byte_bpe.with_decoded_bytes(tokens, encoder).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the runs of lines that occurred earlier, with line counts."""
    return line_dedup.delete_repeated_lines(_table(spark, sf_dir, "documents").select("doc_id", "text"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2,048 tokens."""
    encoder = byte_bpe.BytePairEncoder.from_file(byte_bpe.rank_file(), packing.END_OF_TEXT)
    return packing.pack_documents(_table(spark, sf_dir, "documents"), encoder, keep_ids=False).drop("ids")


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.8 of their five-word sequences."""
    return ngram_join.similar_documents(_table(spark, sf_dir, "documents"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth embedding."""
    return vector_search.nearest_vectors(_table(spark, sf_dir, "embeddings"))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more."""
    return vector_dedup.near_duplicate_vectors(_table(spark, sf_dir, "embeddings"))


def repeated_string_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes left in every document once strings of 200 bytes that occur twice are gone."""
    kept = suffix_dedup.remove_repeated_strings(_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document holds personal data, with counts and a digest of the fixed patterns' matches.

    A span is written kind:start:end; spans are sorted by kind, as counted, and start.
    """
    documents = _table(spark, sf_dir, "documents")
    spans = personal_data_spans.find_personal_data(documents)
    order = F.array_position(F.array(*map(F.lit, personal_data_spans.KINDS)), F.col("kind"))
    span = F.struct(order.alias("order"), "start", F.concat_ws(":", "kind", "start", "end").alias("span"))
    listed = lambda spans: F.array_join(F.transform(F.array_sort(spans), lambda s: s["span"]), ",")
    # Every document once, whether it has spans or not.
    rows = spans.select("doc_id", "kind", span.alias("span"), F.col("trust").isNull().alias("base")).unionByName(
        documents.select("doc_id"), allowMissingColumns=True)
    count = lambda kind: F.count_if(F.col("base") & (F.col("kind") == kind)).alias(f"n_{kind}")
    return rows.groupBy("doc_id").agg(
        *map(count, personal_data_spans.KINDS),
        F.sha2(listed(F.collect_list(F.when(F.col("base"), F.col("span")))), 256).alias("base_sha256"),
        listed(F.collect_list("span")).alias("spans"))


def documents_like_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return ranked_search.best_documents(_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def _digests_of_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``conv_id, repaired_sha256`` of texts whose pieces arrive in order, one after the other."""
    current, digest, empty = None, None, True
    row = lambda: pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])],
                                             ["conv_id", "repaired_sha256"])
    for batch in batches:
        for conv_id, text in zip(batch.column("conv_id").to_pylist(), batch.column("text").to_pylist()):
            if digest is None or conv_id != current:
                if digest is not None:
                    yield row()
                current, digest, empty = conv_id, hashlib.sha256(), True
            if text:
                digest.update(("" if empty else "\n").encode() + text.encode())
                empty = False
    if digest is not None:
        yield row()


def conversation_report(turns: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired turns of every conversation in ``turns``.

    ``gaps`` counts the turn numbers missing between the first and the last.
    """
    number = F.col("turn")
    gaps = turns.groupBy("conv_id").agg(F.coalesce(
        F.max(number) - F.min(number) + 1 - F.count_distinct(number), F.lit(0)).alias("gaps"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    repaired = conversation_repair.repair_conversations(turns).withColumn("text", F.array_join(lines, "\n"))
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    whole = repaired.where("pieces = 1").select("conv_id", *counts, "audit", F.sha2("text", 256).alias("repaired_sha256"))
    # The text of a long conversation passes through one task piece by piece and is never held there.
    pieces = repaired.where("pieces > 1")
    digests = (pieces.select("conv_id", "piece", "text").repartition("conv_id").sortWithinPartitions("conv_id", "piece")
               .mapInArrow(_digests_of_pieces, "conv_id long, repaired_sha256 string"))
    edits = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("piece", "audit"))), lambda p: p["audit"]), "")
    long_ones = pieces.groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in counts], edits.alias("audit")).join(digests, "conv_id")
    return gaps.join(whole.unionByName(long_ones), "conv_id")
