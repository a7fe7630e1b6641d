import datetime

from pyspark.sql import functions as F

from tessera.functions import text
from tessera.functions.dates import day_first_is_valid, day_first_lenient, day_first_strict
from tessera.functions.text import (csv_fields, parse_digits, parse_float, parse_int_strict,
                                    parse_int_truncating, strip_trailing_cr, trim_control)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).collect()[0]["r"]


def test_csv_fields_quotes_and_trailing_empties(spark):
    cases = {
        'a,"b, c",d': ["a", "b, c", "d"],
        'a,"say ""hi""",c': ["a", 'say "hi"', "c"],
        "a,b,,": ["a", "b"],
        "": [],
        ",,": [],
        "a,,b": ["a", "", "b"],
        '"",x': ["", "x"],
        "a,b,\"\"": ["a", "b"],
    }
    for line, want in cases.items():
        assert _one(spark, csv_fields(F.col("v")), line) == want, line


def test_csv_fields_long_quoted_field(spark):
    text = '"' + ("AB, CD " * 2000) + '",7'
    got = _one(spark, csv_fields(F.col("v")), text)
    assert got == ["AB, CD " * 2000, "7"]


def test_strip_one_carriage_return_only(spark):
    assert _one(spark, strip_trailing_cr("v"), "x\r") == "x"
    assert _one(spark, strip_trailing_cr("v"), "x\r\r") == "x\r"
    assert _one(spark, strip_trailing_cr("v"), "x\ry") == "x\ry"


def test_trim_control_keeps_inner_space(spark):
    assert _one(spark, trim_control("v"), "\n  Kara  L.\t\x01") == "Kara  L."


def test_number_parsing(spark):
    assert _one(spark, parse_float("v"), " 2.5 ") == 2.5
    assert _one(spark, parse_float("v"), "1,25") is None
    assert _one(spark, parse_float("v"), "NaN") is None
    assert _one(spark, parse_float("v"), "1e5") is None
    assert _one(spark, parse_int_truncating("v"), " 12.0 ") == 12
    assert _one(spark, parse_int_truncating("v"), "-7.9") == -7
    assert _one(spark, parse_int_truncating("v"), "99999999999") is None
    assert _one(spark, parse_int_truncating("v"), "") is None
    assert _one(spark, parse_int_strict("v"), "6.5") is None
    assert _one(spark, parse_int_strict("v"), "-4") == -4
    assert _one(spark, parse_digits("v"), " 9 ") == 9
    assert _one(spark, parse_digits("v"), "NA") is None


def test_day_first_dates(spark):
    d = datetime.date
    cases = {
        "1/2/2010": d(2010, 2, 1),
        "01/12/2010 08:26": d(2010, 12, 1),
        "31/02/2010": d(2010, 3, 3),
        "12/13/2010": d(2011, 1, 12),
        "2010-01-01": None,
        "0/1/0000": None,
        None: None,
    }
    for text, want in cases.items():
        assert _one(spark, day_first_lenient("v"), text) == want, text
    assert _one(spark, day_first_lenient("v", exact=True), "01/12/2010 08:26") is None


def test_day_first_validity(spark):
    assert _one(spark, day_first_is_valid("v"), "28/02/2022 10:00") is True
    assert _one(spark, day_first_is_valid("v"), "31/02/2022 10:mm") is False
    assert _one(spark, day_first_is_valid("v"), "29/02/2024") is True
    assert _one(spark, day_first_is_valid("v"), "1/13/2022") is False
    assert _one(spark, day_first_is_valid("v"), None) is False


def test_strict_day_first_dates(spark):
    assert _one(spark, day_first_strict("v"), "31/02/2010") is None
    assert _one(spark, day_first_strict("v"), "1/2/2010 10:00") == datetime.date(2010, 2, 1)
    assert _one(spark, day_first_strict("v"), "29/02/2023") is None


def test_cast_columns_lenient_and_strict(spark):
    import pytest

    from tessera.operators.schema import cast_columns
    df = spark.createDataFrame([("7", "x"), ("bad", "y")], "n string, tmp string")
    lenient = cast_columns(df, {"n": "int"}).collect()
    assert [r["n"] for r in lenient] == [7, None] and [r["tmp"] for r in lenient] == ["x", "y"]
    with pytest.raises(Exception):   # ANSI mode (the default) rejects the bad text
        cast_columns(df, {"n": "int"}, strict=True).collect()


def test_parse_delimited_by_position(spark):
    from tessera.functions.dates import day_first_lenient as dates
    from tessera.operators.delimited import parse_delimited
    # Lines made up for the test.
    lines = spark.createDataFrame([
        (1, '536365,"WHITE HANGING HEART, T-LIGHT",6,01/12/2010 08:26,2.55\r'),
        (2, "536366,HAND WARMER,x,2/12/2010,1.85,,"),
        (3, "536367,SHORT"),
    ], "line_no long, value string")
    fields = [("InvoiceNum", "string"), ("Desc", "string"), ("Qty", "int"),
              ("Date", dates), ("uPrice", "float")]
    rows = {r["line_no"]: r for r in parse_delimited(lines, fields, keep=["line_no"]).collect()}
    assert rows[1]["Desc"] == "WHITE HANGING HEART, T-LIGHT" and rows[1]["Qty"] == 6
    assert str(rows[1]["Date"]) == "2010-12-01" and rows[1]["_fields"] == 5
    assert rows[2]["Qty"] is None and rows[2]["_fields"] == 5
    assert rows[3]["_fields"] == 2 and rows[3]["Qty"] is None
    plain = parse_delimited(spark.createDataFrame([("a|b|c",)], "value string"),
                            [("x", "string"), ("z", "string")], quoted=False, sep="|").collect()[0]
    assert (plain["x"], plain["z"], plain["_fields"]) == ("a", "b", 3)


def test_property_quoted_split_round_trips_csv_module(spark):
    import csv
    import io

    from hypothesis import given, settings
    from hypothesis import strategies as st

    from tessera.operators.delimited import parse_delimited

    field = st.text(alphabet='ab ,"x\t1', max_size=8)

    @settings(max_examples=8, deadline=None)
    @given(rows=st.lists(st.lists(field, min_size=1, max_size=6), min_size=1, max_size=40))
    def check(rows):
        lines = []
        for fields in rows:
            out = io.StringIO()
            csv.writer(out, lineterminator="").writerow(fields)
            lines.append(out.getvalue())
        width = max(len(f) for f in rows)
        df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i long, value string")
        parsed = {r["i"]: r for r in parse_delimited(
            df, [(f"f{j}", "string") for j in range(width)], keep=["i"]).collect()}
        for i, fields in enumerate(rows):
            got = [parsed[i][f"f{j}"] for j in range(len(fields))]
            assert got == fields, (lines[i], got, fields)
            kept = len(fields)
            while kept and fields[kept - 1] == "":
                kept -= 1
            assert parsed[i]["_fields"] == kept, (lines[i], parsed[i]["_fields"], kept)

    check()


def test_property_lenient_dates_match_calendar_arithmetic(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    part = st.tuples(st.integers(0, 99), st.integers(0, 99), st.integers(1, 9000),
                     st.booleans(), st.sampled_from(["", " 10:00", "x"]))

    def expected(d, m, y):
        year, month = y + (m - 1) // 12, (m - 1) % 12 + 1
        return datetime.date(year, month, 1) + datetime.timedelta(days=d - 1)

    @settings(max_examples=6, deadline=None)
    @given(cases=st.lists(part, min_size=1, max_size=60))
    def check(cases):
        texts = [(f"{d:02d}" if pad else str(d)) + "/" + (f"{m:02d}" if pad else str(m)) + f"/{y:04d}{tail}"
                 for d, m, y, pad, tail in cases]
        got = [r["r"] for r in spark.createDataFrame([(t,) for t in texts], "v string")
               .select(day_first_lenient("v").alias("r")).collect()]
        for (d, m, y, _, _), text, value in zip(cases, texts, got):
            try:
                want = expected(d, m, y)
            except (ValueError, OverflowError):
                want = None
            if want is not None and want.year >= 1:
                assert value == want, (text, value, want)

    check()


def test_very_long_lines_do_not_overflow(spark):
    lines = ["x" + "," * 100_000, 'a,"' + '""' * 100_000 + '",b']
    rows = spark.createDataFrame([(x,) for x in lines], "v string").select(
        F.size(text.csv_tokens("v")).alias("n"), text.csv_field_count(text.csv_tokens("v")).alias("k")).collect()
    assert [tuple(r) for r in rows] == [(100_001, 1), (3, 3)]


def test_integers_truncate_without_rounding(spark):
    cases = {"0.99999999999": 0, "-2.9999999999999": -2, ".5": 0, "+12.0": 12, "-0": 0, "007": 7, "2147483648": None}
    df = spark.createDataFrame(list(cases.items()), "v string, want int")
    assert df.where(~text.parse_int_truncating("v").eqNullSafe(F.col("want"))).collect() == []
