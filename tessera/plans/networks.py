"""Networks of people in the paper corpus: who writes with whom, and who is cited."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import single_spaced
from tessera.functions.xmldoc import parse_names_udf
from tessera.operators.ranking import citation_rank
from tessera.session import output_dir, write_table
from tessera.sources.tables import read_table

#: Longer author lists are cut into blocks of this many names, and every two blocks are paired apart.
BLOCK = 64


def _distinct_names(names: str) -> F.Column:
    """The different non-empty names of an array, single-spaced, ascending by code point."""
    return F.array_sort(F.array_distinct(F.filter(F.transform(names, single_spaced), lambda name: name != "")))


def people_of_papers(papers: DataFrame) -> DataFrame:
    """``doc, authors, cited``: the different names of each paper that parses."""
    return (papers.select(F.col("path").alias("doc"), parse_names_udf("content").alias("_names"))
            .where("_names.authors is not null")
            .select("doc", _distinct_names("_names.authors").alias("authors"),
                    _distinct_names("_names.cited").alias("cited")))


def name_pairs(documents: DataFrame, block: int = BLOCK) -> DataFrame:
    """``author_a, author_b, papers``: documents shared by each two names of ``authors``.

    ``authors`` is sorted and without repeats.  A document's names are cut
    into blocks; every two blocks are one row of bounded size, spread over
    all tasks, so a list of thousands of names does not fall to one of them.
    Pairs are counted in each task before they are shuffled.
    """
    last = F.floor((F.size("authors") - 1) / block).cast("int")
    part = lambda number: F.slice("authors", number * block + 1, F.lit(block))
    blocks = (documents.where(F.size("authors") > 1)
              .select("doc", "authors", last.alias("_last"), F.explode(F.sequence(F.lit(0), last)).alias("_i"))
              .select("doc", "authors", "_i", F.explode(F.sequence("_i", "_last")).alias("_j"))
              .select("doc", "_i", "_j", part(F.col("_i")).alias("_first"), part(F.col("_j")).alias("_second"))
              .repartition("doc", "_i", "_j"))
    later = F.when(F.col("_i") == F.col("_j"), F.slice("_first", F.col("_at") + 2, F.lit(block))).otherwise(F.col("_second"))
    return (blocks.select("_i", "_j", "_first", "_second", F.posexplode("_first").alias("_at", "author_a"))
            .select("author_a", F.explode(later).alias("author_b"))
            .groupBy("author_a", "author_b").agg(F.count(F.lit(1)).alias("papers")))


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two people who share a paper, with the number of papers they share."""
    return name_pairs(people_of_papers(read_table(spark, data_dir, "papers")))


def author_citation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors and cited people, scored by who cites them.

    The corpus is parsed once and its names are stored; the ranking only
    reads those.
    """
    people = write_table(people_of_papers(read_table(spark, data_dir, "papers")), output_dir(spark, "paper_people"))
    return citation_rank(people).select(F.col("name").alias("author"), F.col("citing").alias("citing_papers"), "score")
