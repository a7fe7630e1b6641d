"""Scientific papers (one XML document per row): identifiers, contributors,
author counts.

Each document is parsed once (``functions.xmldoc``); the per-paper struct is
then flattened, split and counted with built-in operators.  Papers that fail
to parse are kept and reported, never dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import trim_control
from tessera.functions.xmldoc import body_text_udf, parse_papers_udf
from tessera.operators.ordering import top_k
from tessera.session import output_dir, write_table
from tessera.sources.tables import read_table

NO_NAME = ""


def parse_corpus(papers: DataFrame) -> DataFrame:
    """``path, ok, error, article_id, contribs`` for each paper."""
    return (papers.select("path", parse_papers_udf(F.col("content")).alias("p"))
            .select("path", "p.ok", "p.error", "p.article_id", "p.contribs"))


def parsed_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus parsed once per paper (not written)."""
    return parse_corpus(read_table(spark, data_dir, "papers"))


def paper_parse_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each paper is well-formed XML, with the error when it is not."""
    return parsed_papers(spark, data_dir).select("path", "ok", "error")


def paper_article_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined text of all article-id elements; null when the paper fails."""
    return parsed_papers(spark, data_dir).select("path", "article_id")


def _contribs(parsed: DataFrame) -> DataFrame:
    """One row per contrib of the papers that parse."""
    return parsed.where(F.col("ok")).select("path", F.inline("contribs"))


def paper_contrib_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every contrib element with its position and contrib-type."""
    return _contribs(parsed_papers(spark, data_dir)).select("path", "position", "contrib_type")


def paper_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The display name of every contrib element: given names, space, surname."""
    return _contribs(parsed_papers(spark, data_dir)).select("path", "position", "name")


def authors_column(contribs: F.Column) -> F.Column:
    """Names in position order joined by ', '; null without contributors."""
    return F.when(F.size(contribs) > 0,
                  F.array_join(F.transform(contribs, lambda c: c["name"]), ", "))


def with_authors(parsed: DataFrame) -> DataFrame:
    """``path, article_id, authors`` from a parsed corpus."""
    return parsed.select("path", "article_id", authors_column(F.col("contribs")).alias("authors"))


def paper_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paper: identifier and authors joined by ', '."""
    return with_authors(parsed_papers(spark, data_dir))


def author_pieces(authors: DataFrame) -> DataFrame:
    """Split author strings at every comma and trim each piece.

    A name holding a comma becomes two pieces, and a contributor without a
    name becomes the author ''.
    """
    return (authors.where(F.col("authors").isNotNull())
            .select(F.explode(F.split(F.col("authors"), ",", -1)).alias("_piece"))
            .select(trim_control(F.col("_piece")).alias("author")))


def count_authors(authors: DataFrame) -> DataFrame:
    """Occurrences per exact author text (partial counts in every task)."""
    return author_pieces(authors).groupBy("author").agg(F.count(F.lit(1)).alias("count"))


def author_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author occurrences across the corpus.

    The corpus is parsed once into a stored table; papers that fail to parse
    are written apart as a report, and the counts are taken from the stored
    parse.
    """
    out = output_dir(spark, "author_counts")
    parsed = write_table(parsed_papers(spark, data_dir), f"{out}/parsed")
    write_table(parsed.where(~F.col("ok")).select("path", "error"), f"{out}/failed")
    return count_authors(with_authors(parsed))


def top_authors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent named authors, ties broken by author text."""
    counts = count_authors(with_authors(parsed_papers(spark, data_dir))).where(F.col("author") != NO_NAME)
    return top_k(counts, [F.col("count").desc(), F.col("author").asc()], k).select("rank", "author", "count")


def distinct_authors_approx(spark: SparkSession, data_dir: str, lg_k: int = 16) -> DataFrame:
    """Estimated number of distinct named authors, one row.

    A mergeable HyperLogLog sketch (``hll_sketch_agg`` with 2^lg_k buckets,
    relative standard error about 1.04 / 2^(lg_k/2), 0.4% at the default) is
    built in every task and merged once, so memory stays fixed whatever the
    corpus size; small corpora are counted exactly by the sketch's list mode.
    """
    pieces = author_pieces(with_authors(parsed_papers(spark, data_dir)))
    named = F.when(F.col("author") != NO_NAME, F.col("author"))
    return pieces.agg(F.hll_sketch_estimate(F.hll_sketch_agg(named, lg_k)).alias("distinct_authors"))


def keywords(texts: DataFrame, k: int = 10) -> DataFrame:
    """``path, rank, word, occurrences, score``: the words that set each text apart from the others.

    ``texts`` has ``path, text``.  A word weighs its occurrences times the
    logarithm of how rare the texts holding it are; equal weights rank by word.
    Words are counted per text in every task, and each task passes on the k best.
    """
    spark = texts.sparkSession
    words = texts.select("path", F.explode(F.regexp_extract_all("text", F.lit(r"\p{L}+"), F.lit(0))).alias("_word"))
    counts = write_table(words.groupBy("path", F.lower("_word").alias("word")).agg(F.count(F.lit(1)).alias("occurrences")),
                         output_dir(spark, "paper_words"))
    n = counts.select("path").distinct().count()
    holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_papers"))
    score = F.round(F.col("occurrences") * F.log(F.lit(n) / F.col("_papers")), 9)
    order = Window.partitionBy("path").orderBy(F.desc("score"), "word")
    return (counts.join(holding, "word").withColumn("score", score).where(F.col("score") > 0)
            .withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
            .select("path", "rank", "word", "occurrences", "score"))


def paper_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most telling words of every paper that parses, from the text of its body."""
    papers = read_table(spark, data_dir, "papers")
    return keywords(papers.select("path", body_text_udf("content").alias("text")), k)
