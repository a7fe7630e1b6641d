from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.plans.baskets import basket_items

item = st.text(alphabet="AB12c", min_size=0, max_size=4)
line = st.tuples(st.sampled_from([".csv", ".txt"]), st.text(alphabet="9012", min_size=0, max_size=3),
                 st.lists(item, max_size=6), st.booleans(), st.booleans())


def _expected(suffix, invoice, items, trailing, cr):
    if suffix == ".csv":
        text = ",".join([invoice] + items) + ("," if trailing else "")
    else:
        text = invoice + " " + ":".join(items) if items or trailing else invoice
    value = text + ("\r" if cr else "")
    if suffix == ".csv":
        fields = text.split(",")
        kept = [x for x in fields[1:] if x]
        return value, [(fields[0], i + 1, x) for i, x in enumerate(kept)]
    if " " not in text:
        return value, []
    head, rest = text.split(" ", 1)
    kept = [x for x in rest.split(":") if x]
    return value, [(head, i + 1, x) for i, x in enumerate(kept)]


def test_property_basket_lines_match_plain_reading(spark):
    @settings(max_examples=6, deadline=None)
    @given(lines=st.lists(line, min_size=1, max_size=40))
    def check(lines):
        rows, want = [], []
        for n, (suffix, invoice, items, trailing, cr) in enumerate(lines):
            value, items_out = _expected(suffix, invoice, items, trailing, cr)
            path = f"baskets/orders-{n:03d}{suffix}"
            rows.append((path, 1, value))
            want += [(path, 1, inv, pos, sku) for inv, pos, sku in items_out]
        df = spark.createDataFrame(rows, "path string, line_no long, value string")
        got = sorted(tuple(r) for r in basket_items(df).collect())
        assert got == sorted(want)

    check()
