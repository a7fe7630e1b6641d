import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.plans.eruptions import parse_eruptions

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
number = st.one_of(st.sampled_from(["NA", "", " ", "4.7", "84.0", "1e3", "-2", ".5", "3."]),
                   st.decimals(0, 200, places=3, allow_nan=False).map(str))
piece = st.tuples(number, st.sampled_from(["", " ", "\t"]))


def _plain(value):
    text = value[:-1] if value.endswith("\r") else value
    parts = text.split(",")
    if len(parts) != 2:
        return None
    out = []
    for p in parts:
        s = p.strip()
        if not DECIMAL.fullmatch(s):
            return None
        out.append(float(np.float32(float(s))))
    return tuple(out)


def test_property_eruption_lines_match_plain_reading(spark):
    @settings(max_examples=6, deadline=None)
    @given(lines=st.lists(st.tuples(st.lists(piece, min_size=1, max_size=3), st.booleans()),
                          min_size=1, max_size=50))
    def check(lines):
        values = [",".join(pad + n + pad for n, pad in fields) + ("\r" if cr else "") for fields, cr in lines]
        df = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], "path string, line_no long, value string")
        got = {r["line_no"]: r for r in parse_eruptions(df).collect()}
        for i, v in enumerate(values):
            want = _plain(v)
            row = got[i]
            if want is None:
                assert row["reason"] is not None, v
            else:
                assert row["reason"] is None and (row["duration"], row["waiting"]) == want, (v, row)

    check()
