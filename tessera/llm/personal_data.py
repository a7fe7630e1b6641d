"""Personal data in texts: fixed patterns first, then what stands where known entities stand.

E-mail addresses, IP addresses, card numbers and phone numbers that match a
fixed pattern are found in any case.  They are also seeds: the words around
them become context patterns, and a context in which nearly every identifier
is known to be of one kind vouches for the others there, such as a phone number
without its country code after "call me at".  Identifiers found in this way
are known wherever else they occur, and so lead to further contexts.

Everything runs as built-in expressions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.session import output_dir, write_table

KINDS = ("email", "ip", "card", "phone")

#: What each kind looks like.  A match starts where its run of characters starts or
#: the last match ended, and runs are never given back, so long texts take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    # 13 to 19 digits with at most one space or hyphen between two.
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Identifiers of any form: words with a digit or an @, and up to 20 number-like words after them.
IDENTIFIER = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?: ++[0-9().+-]++){0,20}+"
#: Characters next to an identifier in which its context is looked up.
CONTEXT = 60


def _valid(kind: Column, text: Column) -> Column:
    """Whether a match passes the checks that its pattern can't express."""
    digits = F.regexp_replace(text, "[^0-9]", "")
    return (F.when(kind == "ip", ~text.rlike(r"(?:^|\.)0*+(?:[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])"))
            .when(kind == "card", F.call_function("luhn_check", digits))
            .when(kind == "phone", F.length(digits).between(9, 15)).otherwise(True))


def _matches(kind: str, pattern: str, text: Column) -> Column:
    """All matches of a pattern, with the text between them measured and its ends kept."""
    gaps = F.split(text, pattern, -1)
    return F.struct(F.lit(kind).alias("kind"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                    F.transform(gaps, lambda gap: F.struct(
                        F.length(gap).alias("length"), F.right(gap, F.lit(CONTEXT)).alias("before"),
                        F.left(gap, F.lit(CONTEXT)).alias("after"))).alias("gaps"))


def _occurrences(documents: DataFrame) -> DataFrame:
    """``doc_id, row, kind, start, end, text, before, after`` of every match of every pattern, in one scan."""
    kinds = F.array(*[_matches(kind, pattern, F.col("text")) for kind, pattern in
                      {**PATTERNS, "identifier": IDENTIFIER}.items()])
    gap = lambda at, field: F.get("gaps", at)[field]
    found = (documents.where(F.col("text").rlike("[0-9@]"))
             .select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
             .select("doc_id", "row", F.inline(kinds))
             .select("doc_id", "row", "kind", "gaps", F.posexplode("found").alias("at", "text"))
             .select("doc_id", "row", "kind", "at", "text", gap(F.col("at"), "length").alias("_gap"),
                     gap(F.col("at"), "before").alias("before"), gap(F.col("at") + 1, "after").alias("after"))
             .repartition("doc_id"))
    # A match starts after all gaps and matches before it.
    upto = Window.partitionBy("doc_id", "row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("_gap") + F.length("text")).over(upto)
    return found.withColumn("end", end).withColumn("start", F.col("end") - F.length("text"))


def _with_seeds(found: DataFrame) -> DataFrame:
    """Valid matches, and identifiers with the kind of the first valid match inside (``seed``).

    Identifiers that overlap a valid match from the left are left out: they are parts of it.
    """
    valid = found.where((F.col("kind") == "identifier") | _valid(F.col("kind"), F.col("text")))
    known = F.col("kind") != "identifier"
    around = Window.partitionBy("doc_id", "row")
    before = around.orderBy("start", known).rowsBetween(Window.unboundedPreceding, -1)
    after = around.orderBy(F.desc("start"), known.desc()).rowsBetween(Window.unboundedPreceding, -1)
    next_known = F.last(F.when(known, F.struct("start", "kind")), ignorenulls=True).over(after)
    reached = F.coalesce(F.max(F.when(known, F.col("end"))).over(before), F.lit(0))
    return (valid.withColumn("_next", next_known).withColumn("_reached", reached)
            .where(known | (F.col("_reached") <= F.col("start")))
            .withColumn("seed", F.when(~known & (F.col("_next.start") < F.col("end")), F.col("_next.kind"))))


def _contexts() -> Column:
    """Context patterns of an identifier: the two words before it, and the words on either side."""
    words = lambda side: F.regexp_extract_all(F.lower(side), F.lit(r"\p{L}+"), F.lit(0))
    before, after = F.reverse(words(F.col("before"))), words(F.col("after"))
    last, second, following = F.get(before, F.lit(0)), F.get(before, F.lit(1)), F.get(after, F.lit(0))
    return F.array_compact(F.array(F.concat(second, F.lit(" "), last, F.lit(" _")),
                                   F.concat(last, F.lit(" _ "), following)))


def trusted_contexts(edges: DataFrame, seeds: DataFrame, least_known: int = 5, least_share: float = 0.8,
                     rounds: int = 5) -> DataFrame:
    """``context, kind, trust`` of the contexts that vouch for a kind.

    ``edges`` links every ``context`` with every different ``instance`` in it,
    and ``seeds`` gives instances their ``kind``.  A context is trusted with
    at least ``least_known`` different known instances of one kind that make
    up ``least_share`` of all its instances and one more.  Its other instances
    are then known as well, with its trust as their weight, and the next round
    counts them, until nothing new is found or ``rounds`` are over.
    """
    spark = edges.sparkSession
    sizes = edges.groupBy("context").agg(F.count(F.lit(1)).alias("size"))
    known, n_known = seeds.select("instance", "kind", F.lit(1.0).alias("weight")), None
    for _ in range(rounds):
        scored = (edges.join(known, "instance").groupBy("context", "kind")
                  .agg(F.sum("weight").alias("known")).where(F.col("known") >= least_known)
                  .join(sizes, "context").withColumn("trust", F.col("known") / (F.col("size") + 1)))
        trusted = write_table(scored.where(F.col("trust") >= least_share).select("context", "kind", "trust"),
                              output_dir(spark, "trusted-contexts"))
        found = edges.join(trusted, "context").groupBy("instance").agg(
            F.max(F.struct(F.col("trust").alias("weight"), "kind")).alias("best")).select("instance", "best.kind", "best.weight")
        known = write_table(seeds.select("instance", "kind", F.lit(1.0).alias("weight")).unionByName(
            found.join(seeds, "instance", "left_anti")), output_dir(spark, "known-identifiers"))
        before, n_known = n_known, known.count()
        if trusted.isEmpty() or before == n_known:
            break
    return trusted


def find_personal_data(documents: DataFrame, least_known: int = 5, least_share: float = 0.8) -> DataFrame:
    """``doc_id, kind, start, end, trust`` of all personal data in ``text``.

    Positions are code points, the end exclusive.  ``trust`` is null for
    matches of the fixed patterns, and otherwise the share of known
    identifiers in the context that vouches for this one.  Identifiers found by
    context have at least five digits or an @, and never overlap a match.
    Rows of one ``doc_id`` count together: equal rows give each span once.
    Null and empty texts have none; other columns are ignored.
    """
    spark = documents.sparkSession
    found = _with_seeds(_occurrences(documents.select("doc_id", "text")))
    core = r"^[^\p{L}0-9+(]*+"
    skipped = F.length("text") - F.length(F.regexp_replace("text", core, ""))
    instance = F.regexp_replace(F.regexp_replace("text", core, ""), r"[^\p{L}0-9]++$", "")
    stored = write_table(found.select(
        "doc_id", "kind", "seed", F.when(F.col("kind") == "identifier", F.lower(instance)).alias("instance"),
        F.when(F.col("kind") == "identifier", _contexts()).alias("contexts"),
        F.when(F.col("kind") == "identifier", F.col("start") + skipped).otherwise(F.col("start")).alias("start"),
        F.when(F.col("kind") == "identifier", F.col("start") + skipped + F.length(instance)).otherwise(F.col("end")).alias("end"),
    ), output_dir(spark, "identifiers"))
    identifiers = stored.where((F.col("kind") == "identifier") & F.col("instance").rlike("@|(?:[0-9][^0-9]*+){5}"))
    edges = write_table(identifiers.select(F.explode("contexts").alias("context"), "instance").distinct(),
                        output_dir(spark, "identifier-contexts"))
    seeds = identifiers.where("seed is not null").groupBy("instance").agg(F.min("seed").alias("kind"))
    trusted = trusted_contexts(edges, seeds, least_known, least_share)
    place = ("doc_id", "start", "end")
    by_context = (identifiers.where("seed is null").select(*place, F.explode("contexts").alias("context"))
                  .join(trusted, "context").groupBy(*place).agg(F.max(F.struct("trust", "kind")).alias("_best"))
                  .select("doc_id", "_best.kind", "start", "end", "_best.trust"))
    matched = stored.where("kind <> 'identifier'").select("doc_id", "kind", "start", "end").distinct()
    return matched.withColumn("trust", F.lit(None).cast("double")).unionByName(by_context)
