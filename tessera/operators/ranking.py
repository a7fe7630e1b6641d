"""Ranking people by who cites them, over documents with authors and cited names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.stats import scalar_row
from tessera.session import output_dir, write_table

#: After so many rounds the part of a score still missing is below 1e-14 in total.
MAX_ROUNDS = 200


def citation_rank(documents: DataFrame, damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """``name, citing, score`` for every name in ``documents`` (``doc, authors, cited``).

    ``authors`` and ``cited`` are arrays of distinct names.  A person passes
    their score on to everyone their documents cite, in proportion to the
    number of documents, and never to themselves; those who cite nobody else
    pass it on to all names evenly.  ``citing`` counts the documents citing a
    name.  Scores sum to 1 and lie within ``tolerance``, as a share of each
    score, of the exact solution.

    The table of author-to-cited pairs is never built: scores flow from the
    authors to their document and from there to its cited names, so a round
    costs one row per authorship and citation even where hundreds of authors
    sign a long reference list.  What authors would pass to themselves is
    taken off again.  Each round is stored, so a lost executor costs one round.
    """
    spark = documents.sparkSession
    store = lambda df, part: write_table(df, output_dir(spark, f"citation_rank_{part}"))
    own = F.array_contains("cited", F.col("name")).cast("bigint")
    written = store(documents.select("doc", "cited", F.explode("authors").alias("name"))
                    .select("doc", "name", own.alias("own"), (F.size("cited") - own).alias("links")), "authors")
    cited = store(documents.select("doc", F.explode("cited").alias("name")), "cited")
    people = store(written.select("name", "own", "links", F.lit(0).alias("citing"))
                   .unionAll(cited.select("name", F.lit(0), F.lit(0), F.lit(1)))
                   .groupBy("name").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("own", "links", "citing")]), "people")
    n = people.count()
    if n == 0:
        return people.select("name", "citing", F.lit(0.0).alias("score"))
    scores = people.withColumn("score", F.lit(1.0 / n))
    idle = F.sum(F.when(F.col("links") == 0, F.col("score")).otherwise(0.0))
    unlinked = scalar_row(scores.agg(idle))[0]
    for _ in range(MAX_ROUNDS):
        passed = scores.where("links > 0").select("name", (F.col("score") / F.col("links")).alias("_each"))
        flows = written.where("links > 0 or own > 0").join(passed, "name").groupBy("doc").agg(F.sum("_each").alias("_flow"))
        received = cited.join(flows, "doc").groupBy("name").agg(F.sum("_flow").alias("_received"))
        to_self = F.when(F.col("links") > 0, F.col("own") * F.col("score") / F.col("links")).otherwise(0.0)
        score = (1 - damping + damping * unlinked) / n + damping * F.greatest(
            F.coalesce("_received", F.lit(0.0)) - to_self, F.lit(0.0))
        scores = store(scores.join(received, "name", "left").select(
            "name", "own", "links", "citing", score.alias("score"), F.col("score").alias("before")), "round")
        unlinked, change, largest = scalar_row(scores.agg(
            idle, F.max(F.abs(F.col("score") - F.col("before")) / F.col("before")), F.max("before")))
        # One more round turns a change of at most change * before into at most kept * change * before.
        kept = 1 + change - (1 - damping) / (n * largest)
        if kept < 1 and change * kept / (1 - kept) <= tolerance:
            break
    return scores.select("name", "citing", "score")
