"""Personal data against plain pattern matching.  All texts, numbers and addresses are made up."""

import random
import re

import pytest

from tessera.llm.personal_data import find_personal_data
from tessera.llm.queries import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


def _valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in text.split(".")),
            "card": lambda: 13 <= len(digits) <= 19 and _luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]()


def _plain(text):
    return {(kind, m.start(), m.end()) for kind, p in PATTERNS.items() for m in re.finditer(p, text or "") if _valid(kind, m[0])}


def _spans(frame, **options):
    rows = find_personal_data(frame, **options).collect()
    assert len({tuple(r) for r in rows}) == len(rows)
    return rows


def test_fixed_patterns_match_plain_reading(spark):
    rng = random.Random(8)
    pieces = ["4444 4444-4444 4448", "378282246310005", "+1 (017) 555-7713", "1.2.3.4", "255.256.1.1", "010.0.0.255", "a.b@c-d.e",
              "é", "\U0001f600", " ", "  ", "-", ".", "@", "+", "1", "23", "x", "\n", "(", ")", "00", "_", "a@b@c.d"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 25))) for _ in range(1500)]
    texts += [None, "", "7" * 50_000, "a" * 50_000 + "@", "1 " * 30_000, "+" + "( " * 20_000, "1.2.3.4 " * 5000]
    frame = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, kind string, start int")
    got = {(r["doc_id"], r["kind"], r["start"], r["end"]) for r in _spans(frame.repartition(5)) if r["trust"] is None}
    assert got == {(i, *span) for i, t in enumerate(texts) for span in _plain(t)}


@pytest.fixture(scope="module")
def letters(spark):
    """Texts in which the words before a number tell what it is."""
    texts = [f"Hello, please call me at +1 (0{i}) 555-77{i} soon." for i in range(10, 30)]
    texts += ["Or call me at 555-0199, thanks.", "My old number: 555-0199!"]
    # The number found above is known here, with four others, so the fifth is one as well.
    texts += [f"Ring office +1 (0{i}) 444-77{i}" for i in range(10, 30)] + ["Ring office 555-0199", "ring OFFICE: 555-8888 7"]
    texts += [f"order number {i}5551234" for i in range(30)] + ["order number +1 (017) 555-7713"]
    return texts, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_contexts_find_numbers_that_no_pattern_matches(letters):
    texts, frame = letters
    found = {texts[r["doc_id"]][r["start"]:r["end"]]: r for r in _spans(frame) if r["trust"] is not None}
    assert set(found) == {"555-0199", "555-8888 7"}
    assert {r["kind"] for r in found.values()} == {"phone"} and all(0.8 <= r["trust"] < 1 for r in found.values())


def test_copies_of_one_text_do_not_make_a_context(spark):
    texts = ["Call me at +1 (017) 555-7713 now"] * 50 + ["call me at 555-0199 now"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["trust"] for r in _spans(frame)} == {None}


def test_repeated_rows_and_empty_tables(spark):
    row = (1, "a@b.cd, 1.2.3.4")
    frame = spark.createDataFrame([row, row, (2, None)], "doc_id long, text string")
    assert sorted(tuple(r)[:4] for r in _spans(frame)) == [(1, "email", 0, 6), (1, "ip", 8, 15)]
    assert _spans(frame.limit(0)) == []


def test_every_document_has_its_digest(spark, letters, tmp_path):
    import hashlib
    texts, frame = letters
    texts = [*texts, None, "x@y.zz 1.1.1.1"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in personal_data(spark, str(tmp_path)).collect()}
    assert rows.keys() == set(range(len(texts)))
    for i, text in enumerate(texts):
        base = ",".join(f"{k}:{a}:{b}" for kind in PATTERNS for k, a, b in sorted(_plain(text)) if k == kind)
        assert rows[i]["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
        assert [rows[i][f"n_{k}"] for k in PATTERNS] == [base.count(f"{k}:") for k in PATTERNS]
    assert rows[20]["spans"] == f"phone:{texts[20].index('555')}:{texts[20].index(',')}"
