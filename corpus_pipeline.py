"""From raw documents to packed training sequences, in five stored stages.

Each stage takes the session, the documents its predecessor kept, and the
folder of input tables, and returns a DataFrame with the columns of
``documents``; the last returns packed pieces.  ``run`` writes every stage as
Parquet and starts the next from the stored copy, so a lost executor or a
restart never repeats finished stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm import byte_bpe, language_id, line_dedup, ngram_join, packing, substring_dedup
from tessera.llm.workers import prepare_workers
from tessera.session import output_dir, write_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _measured(documents: DataFrame) -> DataFrame:
    """The columns of ``documents``, with the length of the changed text."""
    return documents.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language: no letters, or text unlike every learned language."""
    prepare_workers(spark)
    model = language_id.fit_language_model(docs)
    return language_id.with_language(docs, model).where("accepted").select(*COLUMNS)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of lines seen earlier; a document that consisted of nothing else goes."""
    prepare_workers(spark)
    cut = line_dedup.delete_repeated_lines(docs)
    return _measured(cut.where("n_deleted = 0 or trim(text) <> ''"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies."""
    prepare_workers(spark)
    groups = ngram_join.similar_documents(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(groups, "doc_id", "left_anti").select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut 20-word passages seen earlier; documents without one keep their text unchanged."""
    prepare_workers(spark)
    cut = substring_dedup.remove_repeated_passages(docs, keep=("text", "lang", "source"))
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("input_text"))
    return _measured(cut.where("n_removed = 0 or kept_text <> ''").select(
        "doc_id", text.alias("text"), F.col("input_lang").alias("lang"), F.col("input_source").alias("source")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2,048."""
    prepare_workers(spark)
    encoder = byte_bpe.BytePairEncoder.from_file(byte_bpe.rank_file(), packing.END_OF_TEXT)
    return packing.pack_documents(docs, encoder)


STAGES = [
    ("language", keep_known_languages),
    ("lines", cut_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``sf_dir`` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_dir(spark, f"corpus-{name.replace(' ', '-')}"))
    return docs
