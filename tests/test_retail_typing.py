import math
import re
from decimal import Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.plans.retail import RAW_COLUMNS, type_retail_rows

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
quantity = st.one_of(st.none(), st.sampled_from(["12.0", " 6 ", "NaN", "", "-7.9", "2147483648", "99999.5", "1e3"]),
                     st.integers(-200, 80000).map(str))
price = st.one_of(st.none(), st.sampled_from(["2.5", "3", "1,25", "0", "-12345.06", " 4.2 ", "NaN"]),
                  st.decimals(0, 60, places=2, allow_nan=False).map(str))


def _quantity(s):
    if s is None or not DECIMAL.fullmatch(s.strip()):
        return None
    value = int(math.trunc(Decimal(s.strip())))
    return value if -2**31 <= value < 2**31 else None


def _price(s):
    if s is None or not DECIMAL.fullmatch(s.strip()):
        return None
    return float(np.float32(float(s.strip())))


def test_property_retail_typing_matches_plain_reading(spark):
    @settings(max_examples=6, deadline=None)
    @given(rows=st.lists(st.tuples(quantity, price), min_size=1, max_size=50))
    def check(rows):
        data = [(str(i), "S", None, q, "01/02/2021", p, None, "X") for i, (q, p) in enumerate(rows)]
        raw = spark.createDataFrame(data, ", ".join(f"{c} string" for c in RAW_COLUMNS))
        got = {r["InvoiceNo"]: r for r in type_retail_rows(raw).collect()}
        for i, (q, p) in enumerate(rows):
            assert got[str(i)]["Quantity"] == _quantity(q), q
            assert got[str(i)]["UnitPrice"] == _price(p), p

    check()
