"""Sales reports on a few invented rows with awkward amounts."""

import datetime
from decimal import Decimal

import pytest

from tessera.operators.recommend import recommend
from tessera.plans.sales import (accepted_rows, retail_customer_value, retail_demand_forecast, retail_monthly_sales,
                                 retail_return_matches)

COLUMNS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        ("1", "a", "x", "1", "03/01/2022 10:00", "0.005", "7.0", "Home"),
        ("1", "b", "x", "1", "03/01/2022 10:00", "0.12", "7", "Home"),
        ("C2", "a", "x", "-1", "1/2/2022 9:00", "0.125", "7", "Home"),
        ("C3", "a", "x", "-2", "05/02/2022 10:00", "1.1", "8", "home"),
        ("4", "a", "x", "3", "09/02/2022 10:00", " 2.5 ", None, "Home"),
        ("5", "a", "x", "3", "31/02/2022 10:00", "2.5", "9", "Home"),
        ("6", "a", "x", "3", "01/02/2022 10:00", "1,25", "9", "Home"),
        ("7", "a", "x", "NaN", "01/02/2022 10:00", "1.25", "9", "Home"),
        ("8", "a", "x", "1", "01/02/2022 10:00", "1.25", "", "Home")]
    path = str(tmp_path_factory.mktemp("sales"))
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS)).write.parquet(f"{path}/retail_rows.parquet")
    return path


def test_monthly_sales(spark, folder):
    got = {(r["month"].month, r["Country"]): tuple(r)[2:] for r in retail_monthly_sales(spark, folder).collect()}
    assert got == {(1, "Home"): (1, Decimal("0.13"), Decimal("0.00")), (2, "Home"): (3, Decimal("8.63"), Decimal("-0.13")),
                   (2, "home"): (1, Decimal("-2.20"), Decimal("-2.20"))}


def test_customer_value(spark, folder):
    got = {r["CustomerID"]: tuple(r)[1:] for r in retail_customer_value(spark, folder).collect()}
    days = (datetime.date(2022, 2, 9) - datetime.date(2022, 1, 3)).days
    assert got == {"7": (days, 1, Decimal("0.00")), "8": (None, 0, Decimal("-2.20"))}


def test_return_matches(spark, tmp_path):
    lines = [  # invoice, product, quantity, day of the month, customer
        ("1", "a", "5", "03", "7"), ("2", "a", "5", "05", "7"), ("3", "a", "1", "05", "7.0"), ("4", "a", "5", "09", "7"),
        ("C5", "a", "-1", "05", "7"), ("C5", "a", "-1", "05", "7"), ("C6", "a", "-2", "04", "7"), ("C7", "a", "-1", "02", "7"),
        ("8", None, "1", "01", "7"), ("C9", None, "-1", "03", "7"), ("10", "b", "1", "01", "7"), ("C11", "b", "-1", "02", "8"),
        ("12", "a", "1", "01", None), ("C13", "a", "-1", "02", None)]
    rows = [(invoice, code, "x", quantity, f"{day}/01/2022 10:00", "1", customer, "Home")
            for invoice, code, quantity, day, customer in lines]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS)).write.parquet(f"{tmp_path}/retail_rows.parquet")
    found = retail_return_matches(spark, str(tmp_path))
    got = sorted((r["InvoiceNo"], r["CustomerID"], r["StockCode"], r["sale_invoice"], r["days_kept"]) for r in found.collect())
    assert got == [("C11", "8", "b", None, None), ("C5", "7", "a", "3", 0), ("C5", "7", "a", "3", 0), ("C6", "7", "a", "1", 1),
                   ("C7", "7", "a", None, None), ("C9", "7", None, "8", 2)]
    # Sales of products that were never returned are dropped before they are sorted, and returns are not broadcast.
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "LeftSemi" in plan and "Broadcast" not in plan, plan


def test_demand_forecast_matches_a_week_by_week_reading(spark, sf):
    rows = [(r["StockCode"], r["Quantity"], r["day"], r["cancelled"]) for r in accepted_rows(spark, sf).collect()]
    latest = max(r[2] for r in rows)
    after = latest - datetime.timedelta(days=latest.isoweekday() % 7)  # the last Sunday
    after += datetime.timedelta(days=1)
    sold = {}
    for code, quantity, day, cancelled in rows:
        if not cancelled and day < after:
            ago = (after - day).days + 6
            weeks = sold.setdefault(code, {})
            weeks[ago // 7] = weeks.get(ago // 7, 0) + quantity
    got = {r["StockCode"]: r for r in retail_demand_forecast(spark, sf).collect()}
    assert got.keys() == sold.keys()
    for code, weeks in sold.items():
        n = max(weeks)
        values = [weeks.get(n - t, 0) for t in range(n)]
        forecast, errors = values[0], []
        for t, x in enumerate(values):
            errors += [abs(x - forecast)] if t else []
            forecast = 0.3 * x + 0.7 * forecast
        r = got[code]
        assert (r["week"], r["weeks"]) == (after, n)
        assert r["forecast"] == pytest.approx(forecast, abs=1e-9)
        assert r["mean_error"] == (pytest.approx(sum(errors) / (n - 1), abs=1e-9) if n > 1 else None)


def recommended(bought, k):
    """What ``recommend`` should find for ``{customer: products}``, product by product."""
    products = set().union(*bought.values())
    n = {p: sum(p in own for own in bought.values()) for p in products}
    both = lambda p, q: sum(p in own and q in own for own in bought.values())
    expected = set()
    for customer, own in bought.items():
        scores = {q: round(sum(both(p, q) / (n[p] * n[q]) ** 0.5 for p in own), 9) for q in products if q not in own}
        best = sorted((-score, q) for q, score in scores.items() if score > 0)[:k]
        expected |= {(customer, i + 1, q, -score) for i, (score, q) in enumerate(best)}
    return expected


def test_recommendations_in_several_blocks_and_slices(spark):
    bought = {"a": "123", "b": "124", "c": "23", "d": "5", "e": "12345"}
    rows = spark.createDataFrame([(c, p) for c, own in bought.items() for p in own], "customer string, product string")
    assert {tuple(r) for r in recommend(rows, k=2, width=2, customers=2).collect()} == recommended(bought, 2)
    assert recommend(rows.limit(0)).collect() == []


def test_recommendations_with_repeated_and_missing_names(spark):
    bought = {None: "12", "a": "1123", "b": "334", "c": "4", "d": "15"}
    rows = [(c, p) for c, own in bought.items() for p in own] + [("a", None), ("c", None), ("e", None)]
    rows = spark.createDataFrame(rows, "customer string, product string")
    expected = recommended({c: set(p) for c, p in bought.items()}, 3)
    for width, customers in ((2, 2), (512, 100_000)):
        assert {tuple(r) for r in recommend(rows, 3, width, customers).collect()} == expected


def test_recommendations_join_only_the_product_names(spark):
    rows = spark.createDataFrame([("a", "1"), ("a", "2"), ("b", "1")], "customer string, product string")
    plan = recommend(rows)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Join") == 1, plan      # the counts of all pairs of products are too many to join
