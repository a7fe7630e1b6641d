"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation has an optional system turn and then user and assistant
turns in pairs.  Turns can be kept, deleted, given another role, or inserted
without text; the cheapest edits win.  What was repaired up to some turn matters
later only through one of four states: nothing yet, or the last role.

The edits are found by divide and conquer.  Costs from the start and costs from
the end, one number per state each, meet in the middle of a conversation and
name the state in which the best edits cross it; both halves follow in the same
way.  So no table of all turns and states is kept.  Very long conversations are
cut into pieces on which tasks work apart; the same search over the pieces' costs
gives each its first and last state.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from tessera.operators.ordering import with_global_position
from tessera.session import output_dir, write_table

#: Longest run of turns that is repaired in one go.
PIECE = 1024

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Initials of the roles that a repaired conversation can have; any other role is the fourth.
ROLES = "sua"
NONE, TRUNCATED, DUPLICATE, BLANK = range(4)
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a user or assistant turn that may follow each state, and the kept roles that may.
NEXT = (USER, USER, ASSISTANT, USER)
FOLLOWS = {SYSTEM: (START,), USER: (START, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
IN_ORDER = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
#: Turns to insert at the end, by state.
TAIL = (0, 2, 1, 0)
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1

# Paths through a turn or a piece: for each state before, (cost, rank) of the best edits
# to each state after it, or None.  Ranks order equally cheap edits as text.
Paths = Sequence[Sequence[tuple | None]]


def _turn_paths(mark: int) -> Paths:
    """The paths through one turn; their ranks are the edits themselves."""
    role, fault = mark // 4 + 1, mark % 4
    paths = [[None] * 4 for _ in range(4)]
    for before, inserted in product(range(4), range(3)):
        state = before
        for _ in range(inserted):
            state = NEXT[state]
        options = [(DELETE, "D", state)]
        if fault < DUPLICATE:
            options.append((REROLE + CUT_OFF * fault, "R", NEXT[state]))
            if state in FOLLOWS.get(role, ()):
                options.append((CUT_OFF * fault, "K", role))
        for cost, edit, after in options:
            path = (cost + INSERT * inserted, "I" * inserted + edit)
            paths[before][after] = min(path, paths[before][after] or path)
    return paths


TURNS = [_turn_paths(mark) for mark in range(16)]


def _advance(costs: list, paths: Paths) -> list:
    """Costs and ranks of all states after one more turn or piece.

    Edits that end in different states differ before either is over, so the
    order of the longer edits is that of their beginnings.
    """
    best = [min(((costs[p][0] + paths[p][q][0], (costs[p][1], paths[p][q][1]))
                 for p in range(4) if costs[p] and paths[p][q]), default=None) for q in range(4)]
    ranks = sorted({b[1] for b in best if b})
    return [b and (b[0], ranks.index(b[1])) for b in best]


def _forward(steps: Sequence[Paths], state: int) -> list:
    costs = [(0, 0) if s == state else None for s in range(4)]
    for paths in steps:
        costs = _advance(costs, paths)
    return costs


def _backward(steps: Sequence[Paths], state: int) -> list[float]:
    costs = [0 if s == state else float("inf") for s in range(4)]
    for paths in reversed(steps):
        costs = [min((path[0] + costs[q] for q, path in enumerate(paths[p]) if path), default=float("inf")) for p in range(4)]
    return costs


def crossings(steps: Sequence[Paths], before: int, after: int) -> Iterator[tuple[int, int]]:
    """The states before and after every step on the best way from ``before`` to ``after``."""
    if len(steps) < 2:
        yield from [(before, after)] * len(steps)
        return
    half = len(steps) // 2
    left, right = _forward(steps[:half], before), _backward(steps[half:], after)
    middle = min((s for s in range(4) if left[s]), key=lambda s: (left[s][0] + right[s], left[s][1]))
    yield from crossings(steps[:half], before, middle)
    yield from crossings(steps[half:], middle, after)


def last_state(steps: Sequence[Paths], before: int = START) -> int:
    """The state in which the best edits leave the last turn of a conversation."""
    costs = _forward(steps, before)
    return min((s for s in range(4) if costs[s]), key=lambda s: (costs[s][0] + INSERT * TAIL[s], costs[s][1]))


@lru_cache(1 << 16)
def repair(marks: bytes, before: int = START, after: int | None = None) -> tuple[int, str, list[str]]:
    """Cost and edits of a run of turns, and what becomes of each.

    A turn becomes one character for every turn that replaces it: ``=`` for
    itself, ``U`` or ``A`` for itself as user or assistant, and ``u`` or ``a`` for
    one inserted before it.  Without a given last state the run ends its
    conversation, and what is inserted after it is the last entry.
    """
    steps = [TURNS[m] for m in marks]
    end = last_state(steps, before) if after is None else after
    ways = [steps[i][p][q] for i, (p, q) in enumerate(crossings(steps, before, end))]
    if after is None:
        ways.append((INSERT * TAIL[end], "I" * TAIL[end]))
    state, becomes = before, []
    for mark, (_, edits) in zip([*marks, 0], ways):
        turn = ""
        for edit in edits:
            if edit == "K":
                state = mark // 4 + 1
            elif edit != "D":
                state = NEXT[state]
            turn += {"D": "", "K": "="}.get(edit, (" sua" if edit == "I" else " SUA")[state])
        becomes.append(turn)
    return sum(cost for cost, _ in ways), "".join(edits for _, edits in ways), becomes


COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")
REPAIR = StructType([*[StructField(c, LongType()) for c in COUNTS], StructField("audit", StringType()),
                     StructField("becomes", ArrayType(StringType()))])
PATHS = ArrayType(ArrayType(StructType([StructField("cost", IntegerType()), StructField("rank", IntegerType())])))
STATES = ArrayType(StructType([StructField("before", IntegerType()), StructField("after", IntegerType())]))


def _faults(marks: list[int], keys: list[int], previous: int | None) -> tuple[bytes, list[int], int]:
    """Marks with repeats found, the number of turns of each fault, and of roles out of order."""
    seen, found, counts, illegal = set(), bytearray(), [0] * 4, 0
    for mark, key in zip(marks, keys):
        role, fault = mark // 4 + 1, mark % 4
        if fault < DUPLICATE and key in seen:
            fault = DUPLICATE
        seen.add(key)
        found.append((role - 1) * 4 + fault)
        counts[fault] += 1
        illegal += previous is not None and (previous, role) not in IN_ORDER
        previous = role
    return bytes(found), counts, illegal


@F.arrow_udf(REPAIR)
def _repaired(marks: pa.Array, keys: pa.Array, before: pa.Array, after: pa.Array, previous: pa.Array) -> pa.Array:
    rows = []
    for m, k, b, a, p in zip(*(c.to_pylist() for c in (marks, keys, before, after, previous))):
        found, counts, illegal = _faults(m, k, p)
        rows.append((counts[BLANK], counts[DUPLICATE], counts[TRUNCATED], illegal, *repair(found, b, a)))
    types = [pa.int64()] * len(COUNTS) + [pa.string(), pa.list_(pa.string())]
    return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], REPAIR.names)


@F.arrow_udf(PATHS)
def _piece_paths(marks: pa.Array) -> pa.Array:
    steps = ([TURNS[m] for m in row] for row in marks.to_pylist())
    paths = [[[s and {"cost": s[0], "rank": s[1]} for s in _forward(row, p)] for p in range(4)] for row in steps]
    return pa.array(paths, pa.list_(pa.list_(pa.struct([("cost", pa.int32()), ("rank", pa.int32())]))))


@F.arrow_udf(STATES)
def _piece_states(paths: pa.Array) -> pa.Array:
    found = []
    for pieces in paths.to_pylist():
        steps = [[[s and (s["cost"], s["rank"]) for s in row] for row in piece] for piece in pieces]
        states = [{"before": p, "after": q} for p, q in crossings(steps, START, last_state(steps))]
        states[-1]["after"] = None
        found.append(states)
    return pa.array(found, pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32())])))


def _marked(turns: DataFrame) -> DataFrame:
    """Turns with their place in the input, a mark for role and fault, and a key of role and text."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    last = F.right(F.rtrim(text, F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(last == "", BLANK).when(last.isin(".", "!", "?"), NONE).otherwise(TRUNCATED)
    initial = F.left(role, F.lit(1))
    kind = F.coalesce(*[F.when(initial == r, i) for i, r in enumerate(ROLES)], F.lit(3))
    return turns.select("conv_id", "turn", F.monotonically_increasing_id().alias("place"), role.alias("role"),
                        text.alias("text"), F.xxhash64(role, text).alias("key"), (kind * 4 + fault).alias("mark"))


def _finished(pieces: DataFrame, before: Column, after: Column, previous: Column) -> DataFrame:
    """Repair every piece, given as ``rows``, and put its turns together."""
    each = lambda field: F.transform("rows", lambda r: r[field])
    done = pieces.withColumn("_done", _repaired(each("mark"), each("key"), before, after, previous))
    made = lambda role: F.struct(F.lit(role).alias("role"), F.lit("").alias("text"))
    turn = lambda code, row: (F.when(code == "u", made("user")).when(code == "a", made("assistant")).otherwise(F.struct(
        F.when(code == "U", "user").when(code == "A", "assistant").otherwise(row["role"]).alias("role"), row["text"].alias("text"))))
    turns = F.flatten(F.transform("_done.becomes", lambda codes, i: F.transform(
        F.filter(F.split(codes, ""), lambda c: c != ""), lambda code: turn(code, F.get("rows", i)))))
    return done.select("conv_id", "piece", "pieces", "_done.*", turns.alias("turns")).drop("becomes")


def _long_pieces(turns: DataFrame, piece: int) -> DataFrame:
    """Repaired pieces of conversations that are too long for one task.

    Turns are numbered by a global sort, repeats are found through the first
    turn of every text, and each piece learns its first and last state from the
    costs of all pieces of its conversation.
    """
    spark = turns.sparkSession
    numbered = with_global_position(turns, [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("place")])
    first = numbered.groupBy("conv_id", "key").agg(F.min("position").alias("_first"))
    repeated = (F.col("position") > F.col("_first")) & (F.col("mark") % 4 < DUPLICATE)
    mark = F.when(repeated, F.floor(F.col("mark") / 4).cast("int") * 4 + DUPLICATE).otherwise(F.col("mark"))
    row = F.struct("position", mark.alias("mark"), F.col("position").alias("key"), "role", "text")
    pieces = write_table(
        numbered.join(first, ["conv_id", "key"]).groupBy("conv_id", F.floor(F.col("position") / piece).alias("piece"))
        .agg(F.array_sort(F.collect_list(row)).alias("rows")), output_dir(spark, "conversation-pieces"))
    marks = F.transform("rows", lambda r: r["mark"])
    last_role = (F.floor(F.element_at(marks, -1) / 4) + 1).cast("int")
    link = F.struct("piece", last_role.alias("role"), _piece_paths(marks).alias("paths"))
    chain = (pieces.select("conv_id", link.alias("_piece"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("_piece")).alias("_chain")))
    states = (chain.withColumn("_states", _piece_states(F.transform("_chain", lambda c: c["paths"])))
              .select("conv_id", F.size("_chain").alias("pieces"), F.posexplode("_states").alias("_at", "_state"), "_chain")
              .select("conv_id", "pieces", F.get("_chain", F.col("_at"))["piece"].alias("piece"), "_state.*",
                      F.get("_chain", F.col("_at") - 1)["role"].alias("previous")))
    return _finished(pieces.join(states, ["conv_id", "piece"]), F.col("before"), F.col("after"), F.col("previous"))


def repair_conversations(turns: DataFrame, piece: int = PIECE) -> DataFrame:
    """Faults, cheapest edits and repaired turns of every conversation in ``conv_id, turn, role, text``.

    Returns ``conv_id, piece, pieces, blank, duplicate, truncated, illegal,
    cost, audit, turns``: one row per conversation, or several in order of
    ``piece`` where it has more than ``piece`` turns; counts, costs and edits
    of pieces add up.

    Turns are taken by number, nulls first; equal numbers keep the order of the rows.  A turn's
    first fault counts: blank, duplicate (role and text seen earlier), or
    truncated (no ``.``, ``!`` or ``?`` at the end).  ``illegal`` counts roles that
    can't follow the one before.  ``audit`` has one letter per edit: K (keep),
    D (delete, 3; a must for blank and repeated turns), R (rerole to user or
    assistant, 2), I (insert one without text, 2); truncated turns that stay cost 1
    more.  Equally cheap edits are chosen by the least audit.  Null roles and
    texts count as empty; other columns are ignored.
    """
    spark = turns.sparkSession
    marked = _marked(turns)
    long_ones = write_table(turns.groupBy("conv_id").count().where(F.col("count") > piece).select("conv_id"),
                            output_dir(spark, "long-conversations"))
    none = F.lit(None).cast("int")
    row = F.struct("turn", "place", "role", "key", "mark", "text")
    split = not long_ones.isEmpty()
    short = marked.join(long_ones, "conv_id", "left_anti") if split else marked
    whole = short.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("rows")).select(
        "conv_id", F.lit(0).cast("long").alias("piece"), F.lit(1).alias("pieces"), "rows")
    repaired = _finished(whole, F.lit(START), none, none)
    if not split:
        return repaired
    return repaired.unionByName(_long_pieces(marked.join(long_ones, "conv_id", "left_semi"), piece))
