import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.plans.specimens import MEASURES, SURVEY_SCHEMA, type_specimens

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
text = st.one_of(st.none(), st.sampled_from(["NA", "", " 0.455", "0.5 ", "1e-3", "7", "-0", "0.1.2", "2,5"]),
                 st.decimals(0, 3, places=4, allow_nan=False).map(str))
rings = st.one_of(st.none(), st.sampled_from(["9", " 12", "NA", "7.0", "-1", ""]), st.integers(1, 29).map(str))


def _measure(s):
    if s is None or not DECIMAL.fullmatch(s.strip()):
        return None
    return float(np.float32(float(s.strip())))


def _rings(s):
    return int(s.strip()) if s is not None and s.strip().isdigit() else None


def test_property_survey_typing_matches_plain_reading(spark):
    @settings(max_examples=6, deadline=None)
    @given(rows=st.lists(st.tuples(st.lists(text, min_size=7, max_size=7), rings), min_size=1, max_size=40))
    def check(rows):
        data = [(i, "M", *values, ring) for i, (values, ring) in enumerate(rows)]
        raw = spark.createDataFrame(data, ", ".join(f"{c} {'bigint' if c == 'specimen_id' else 'string'}"
                                                    for c in SURVEY_SCHEMA.names))
        got = {r["specimen_id"]: r for r in type_specimens(raw).collect()}
        for i, (values, ring) in enumerate(rows):
            assert [got[i][c] for c in MEASURES] == [_measure(v) for v in values]
            assert got[i]["Rings"] == _rings(ring)

    check()
