"""Repaired conversations against trying all edits.  All turns are made up for the test."""

import hashlib
import heapq
import random

import pytest

from tessera.llm.conversation_repair import repair_conversations
from tessera.llm.queries import conversation_report

SCHEMA = "conv_id long, turn long, role string, text string"


def _faults(turns):
    seen, found = set(), []
    for role, text in turns:
        last = text.strip(" \t\n\x0b\x0c\r")[-1:]
        found.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))
    return found


def _cheapest(turns):
    """Cost, audit and turns of the cheapest edits, the least audit first, by trying edits in that order."""
    faults, heap, done = _faults(turns), [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, last, made = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, audit, made
        following = {"": ["u"], "s": ["u"], "u": ["a"], "a": ["u"]}[last]
        name = {"u": "user", "a": "assistant"}
        for role in following:
            heapq.heappush(heap, (cost + 2, audit + "I", at, role, (*made, (name[role], ""))))
        if at == len(turns):
            continue
        role, text = turns[at]
        heapq.heappush(heap, (cost + 3, audit + "D", at + 1, last, made))
        if faults[at] not in ("blank", "duplicate"):
            more = cost + (faults[at] == "truncated")
            for new in following:
                heapq.heappush(heap, (more + 2, audit + "R", at + 1, new, (*made, (name[new], text))))
            if role[:1] in following or (role[:1] == "s" and last == ""):
                heapq.heappush(heap, (more, audit + "K", at + 1, role[:1], (*made, turns[at])))


def _conversations(seed, n, longest):
    rng = random.Random(seed)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", " ", ""], ["Yes.", "No!", "So", " \n", "", "Why?", "é."]
    return {i: [(rng.choice(roles), rng.choice(texts) + str(j) * rng.randint(0, 1) + rng.choice(["", ".", " "]))
                for j in range(rng.randint(1, longest))] for i in range(n)}


def _frame(spark, conversations):
    rows = [(i, t, *turn) for i, turns in conversations.items() for t, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.mark.parametrize("piece", [1024, 5])
def test_edits_are_the_cheapest_and_least(spark, piece):
    conversations = _conversations(2, 250, 9) | {900: _conversations(3, 1, 60)[0], 901: _conversations(4, 1, 60)[0] * 2}
    got = {}
    for r in sorted(repair_conversations(_frame(spark, conversations), piece).collect(), key=lambda r: (r["conv_id"], r["piece"])):
        got.setdefault(r["conv_id"], []).append(r)
    assert got.keys() == conversations.keys()
    assert any(len(parts) > 1 for parts in got.values()) == (piece == 5)
    for i, turns in conversations.items():
        faults, (cost, audit, made) = _faults(turns), _cheapest(turns)
        assert all(len(got[i]) == r["pieces"] for r in got[i])
        assert {f: sum(r[f] for r in got[i]) for f in ("blank", "duplicate", "truncated")} == {
            f: faults.count(f) for f in ("blank", "duplicate", "truncated")}
        assert sum(r["illegal"] for r in got[i]) == sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert (sum(r["cost"] for r in got[i]), "".join(r["audit"] for r in got[i])) == (cost, audit)
        assert [tuple(t) for r in got[i] for t in r["turns"]] == list(made)


def test_report_with_nulls_gaps_and_long_conversations(spark):
    long_one = [("user" if t % 2 == 0 else "assistant", f"Turn {t}.") for t in range(1500)]
    rows = [(7, t, *turn) for t, turn in enumerate(long_one)]
    rows += [(1, None, "user", "Hi."), (1, 4, "assistant", "Yes."), (1, 9, None, None), (2, None, None, None)]
    got = {r["conv_id"]: r for r in conversation_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    text = lambda turns: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()
    assert got.keys() == {1, 2, 7}
    assert (got[7]["audit"], got[7]["cost"], got[7]["repaired_sha256"]) == ("K" * 1500, 0, text(long_one))
    assert (got[1]["gaps"], got[1]["audit"], got[1]["illegal"]) == (4, "KKD", 1)
    assert got[1]["repaired_sha256"] == text([("user", "Hi."), ("assistant", "Yes.")])
    assert (got[2]["gaps"], got[2]["audit"], got[2]["repaired_sha256"]) == (0, "D", text([]))


def test_no_turns(spark):
    assert conversation_report(spark.createDataFrame([], SCHEMA)).collect() == []
