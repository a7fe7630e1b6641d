"""Sales reports over the retail export: what was sold when, and to whom.

All reports read the rows that pass every check of ``retail_rows_rejects``,
repeated rows each time.  Money is exact: prices are taken as the decimal
written (up to 17 digits before the point and 10 after it), and only sums are
rounded, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import day_first_strict
from tessera.functions.text import parse_float, parse_int_truncating, trim_whitespace
from tessera.operators.recommend import recommend
from tessera.plans import sql_text as sql
from tessera.session import output_dir, write_table
from tessera.sources.tables import read_table


def accepted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``InvoiceNo, StockCode, Quantity, day, value, cancelled, Country, customer`` of every usable row.

    ``value`` is quantity times price; ``customer`` is the number without a
    trailing '.0', null when unknown.
    """
    raw = read_table(spark, data_dir, "retail_rows")
    price = F.when(parse_float("UnitPrice").isNotNull(), trim_whitespace("UnitPrice").cast("decimal(27,10)"))
    # A generator keeps the filter below from parsing every field a second time.
    parsed = F.inline(F.array(F.struct(parse_int_truncating("Quantity").alias("Quantity"), price.alias("_price"),
                                       day_first_strict("InvoiceDate").alias("day"))))
    customer = F.nullif(F.regexp_replace("CustomerID", r"\.0\z", ""), F.lit(""))
    return (raw.select("InvoiceNo", "StockCode", "Country", "CustomerID", parsed)
            .where("Quantity is not null and _price is not null and day is not null")
            .select("InvoiceNo", "StockCode", "Country", "Quantity", "day",
                    (F.col("Quantity").cast("decimal(10,0)") * F.col("_price")).alias("value"),
                    F.col("InvoiceNo").startswith("C").alias("cancelled"), customer.alias("customer")))


def money(total: Column) -> Column:
    """An exact sum with two decimals, rounded half away from zero; 0 without values."""
    return F.coalesce(total, F.lit(0)).cast("decimal(38,2)")


def retail_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, cancelled value and invoices per country and calendar month.

    Invoices are counted in two levels, first per (month, country, invoice),
    so a home country with most of the rows is spread over all tasks.
    """
    rows = accepted_rows(spark, data_dir).withColumn("month", F.trunc("day", "month"))
    return rows.groupBy("month", "Country").agg(
        F.count_distinct("InvoiceNo").alias("invoices"), money(F.sum("value")).alias("revenue"),
        money(F.sum(F.when(F.col("cancelled"), F.col("value")))).alias("cancelled"))


def retail_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and revenue of every known customer.

    Days are counted up to the latest day of the whole input, which comes
    from the same stored rows as the customers, so the export is read once.
    """
    bought = F.when(~F.col("cancelled"), F.col("InvoiceNo"))
    per_customer = write_table(accepted_rows(spark, data_dir).groupBy("customer").agg(
        F.count_distinct(bought).alias("invoices"), F.max("day").alias("_day"),
        F.max(F.when(~F.col("cancelled"), F.col("day"))).alias("_bought"), money(F.sum("value")).alias("revenue")),
        output_dir(spark, "customer_value"))
    latest = per_customer.agg(F.max("_day")).scalar()
    return per_customer.where("customer is not null").select(
        F.col("customer").alias("CustomerID"), F.datediff(latest, "_bought").alias("recency_days"), "invoices", "revenue")


def retail_return_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every returned line with the latest earlier sale of the product to the same customer.

    Only sales of a product that the customer returned at some time count, and
    they shrink to one row per customer, product and day first.  Each return
    then takes the last sale before it in one sort.
    """
    rows = accepted_rows(spark, data_dir).where("customer is not null")
    returned = write_table(rows.where("Quantity < 0 and cancelled")
                           .select("customer", "StockCode", "day", "InvoiceNo", "Quantity"), output_dir(spark, "returned_lines"))
    # Joined by hash, missing codes match as well; a sale that matches by chance finds no return below.
    # Returns grow with the sales, so they are not broadcast, and only they are kept in memory.
    pair = F.xxhash64("customer", "StockCode")
    pairs = returned.select(pair.alias("_returned")).hint("shuffle_hash")
    sale = (rows.where("Quantity > 0 and not cancelled").join(pairs, pair == F.col("_returned"), "left_semi")
            .groupBy("customer", "StockCode", "day").agg(F.max("InvoiceNo").alias("_sale")))
    so_far = (Window.partitionBy("customer", "StockCode").orderBy("day", F.col("_sale").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = F.last(F.when(F.col("_sale").isNotNull(), F.struct("day", "_sale")), ignorenulls=True).over(so_far)
    return (returned.unionByName(sale, allowMissingColumns=True).withColumn("_last", last).where(F.col("_sale").isNull())
            .select("InvoiceNo", F.col("customer").alias("CustomerID"), "StockCode", "Quantity",
                    F.col("day").alias("return_date"), F.col("_last._sale").alias("sale_invoice"),
                    F.datediff("day", "_last.day").alias("days_kept")))


def smoothed(weeks: Column, n: Column, weight: float) -> Column:
    """``forecast, error`` after ``n`` weeks of exponential smoothing.

    ``weeks`` lists the weeks with sales as ``(t, x)`` in order, from week 1.
    Weeks without sales between them shrink the forecast by the same factor
    each, so their errors are a geometric sum and need no rows.
    """
    first = F.get(weeks, F.lit(0))["x"].cast("double")
    state = lambda t, forecast, error: F.struct(t.cast("int").alias("t"), forecast.alias("forecast"), error.alias("error"))

    def skip(s: Column, t: Column) -> tuple[Column, Column]:
        kept = F.pow(F.lit(1 - weight), t - s["t"] - 1)
        return s["forecast"] * kept, s["error"] + F.abs(s["forecast"]) * (1 - kept) / weight

    def sell(s: Column, week: Column) -> Column:
        forecast, error = skip(s, week["t"])
        return state(week["t"], weight * week["x"] + (1 - weight) * forecast, error + F.abs(week["x"] - forecast))

    def finish(s: Column) -> Column:
        forecast, error = skip(s, n + 1)
        return F.struct(forecast.alias("forecast"), error.alias("error"))

    return F.aggregate(F.slice(weeks, F.lit(2), F.size(weeks)), state(F.lit(1), first, F.lit(0.0)), sell, finish)


def retail_demand_forecast(spark: SparkSession, data_dir: str, weight: float = 0.3) -> DataFrame:
    """Next week's demand for every product by exponential smoothing, and how far off such forecasts were.

    Weeks run from Monday to Sunday, and only whole weeks count.
    """
    sale = F.when(~F.col("cancelled"), F.col("Quantity"))
    weekly = write_table(
        accepted_rows(spark, data_dir).groupBy("StockCode", F.date_trunc("week", "day").cast("date").alias("_week"))
        .agg(F.sum(sale).alias("x"), F.max("day").alias("_day")), output_dir(spark, "weekly_demand"))
    # The Monday after the last Sunday that the data reaches.
    after = F.date_trunc("week", F.date_add(weekly.agg(F.max("_day")).scalar(), 1)).cast("date")
    weekly = weekly.where("x is not null").withColumn("_after", after).where(F.col("_week") < F.col("_after"))
    sold = weekly.groupBy("StockCode", "_after").agg(F.array_sort(F.collect_list(F.struct("_week", "x"))).alias("_sold"))
    week_number = lambda day: (F.datediff(day, F.get("_sold", F.lit(0))["_week"]) / 7).cast("int")
    numbered = F.transform("_sold", lambda w: F.struct((week_number(w["_week"]) + 1).alias("t"), w["x"].alias("x")))
    return (sold.select("StockCode", F.col("_after").alias("week"), week_number(F.col("_after")).alias("weeks"),
                        numbered.alias("_weeks"))
            .withColumn("_end", smoothed(F.col("_weeks"), F.col("weeks"), weight))
            .select("StockCode", "week", "weeks", F.col("_end.forecast").alias("forecast"),
                    F.when(F.col("weeks") > 1, F.col("_end.error") / (F.col("weeks") - 1)).alias("mean_error")))


def retail_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products that go best with what each known customer bought, and that they have not bought yet.

    Only codes that begin with a digit are products; postage and the like are not.
    """
    bought = (accepted_rows(spark, data_dir)
              .where("customer is not null and Quantity > 0 and not cancelled and StockCode rlike '^[0-9]'")
              .select("customer", F.col("StockCode").alias("product")).distinct())
    return recommend(bought, k).select(F.col("customer").alias("CustomerID"), "rank", F.col("product").alias("StockCode"), "score")


# ------------------------------------------------------- results stated in SQL
# The same results in DuckDB SQL over the raw export, for independent checks.

_ACCEPTED = f"""
SELECT InvoiceNo, StockCode, {sql.as_int_truncating('Quantity')} AS Quantity, Country,
       starts_with(InvoiceNo, 'C') AS cancelled, {sql.day_first('InvoiceDate')} AS day,
       nullif(regexp_replace(CustomerID, '\\.0$', ''), '') AS customer,
       {sql.as_int_truncating('Quantity')} * CAST({sql.ws_trim('UnitPrice')} AS DECIMAL(18,6)) AS value
FROM retail_rows
WHERE {sql.as_int_truncating('Quantity')} IS NOT NULL AND {sql.as_float('UnitPrice')} IS NOT NULL
  AND {sql.day_first_valid('InvoiceDate')}"""

MONTHLY_SALES_SQL = f"""
SELECT CAST(date_trunc('month', day) AS DATE) AS month, Country, count(DISTINCT InvoiceNo) AS invoices,
       CAST(sum(value) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(sum(value) FILTER (WHERE cancelled), 0) AS DECIMAL(38,2)) AS cancelled
FROM ({_ACCEPTED}) GROUP BY ALL"""

CUSTOMER_VALUE_SQL = f"""
WITH r AS ({_ACCEPTED})
SELECT customer AS CustomerID,
       CAST((SELECT max(day) FROM r) - max(day) FILTER (WHERE NOT cancelled) AS INTEGER) AS recency_days,
       count(DISTINCT InvoiceNo) FILTER (WHERE NOT cancelled) AS invoices, CAST(sum(value) AS DECIMAL(38,2)) AS revenue
FROM r WHERE customer IS NOT NULL GROUP BY customer"""

RETURN_MATCHES_SQL = f"""
WITH r AS ({_ACCEPTED}),
s AS (SELECT customer, StockCode, day, max(InvoiceNo) AS sale_invoice FROM r
      WHERE Quantity > 0 AND NOT cancelled GROUP BY ALL)
SELECT r.InvoiceNo, r.customer AS CustomerID, r.StockCode, r.Quantity, r.day AS return_date, s.sale_invoice,
       CAST(r.day - s.day AS INTEGER) AS days_kept
FROM r ASOF LEFT JOIN s ON r.customer = s.customer AND r.StockCode = s.StockCode AND r.day >= s.day
WHERE r.customer IS NOT NULL AND r.Quantity < 0 AND r.cancelled"""

RECOMMENDATIONS_SQL = f"""
WITH b AS (SELECT DISTINCT customer AS c, StockCode AS p FROM ({_ACCEPTED})
           WHERE customer IS NOT NULL AND Quantity > 0 AND NOT cancelled AND regexp_matches(StockCode, '^[0-9]')),
n AS (SELECT p, count(*) AS n FROM b GROUP BY p),
alike AS (SELECT x.p, y.p AS q, count(*) / sqrt(any_value(nx.n) * any_value(ny.n)) AS likeness
          FROM b x JOIN b y ON x.c = y.c AND x.p <> y.p JOIN n nx ON nx.p = x.p JOIN n ny ON ny.p = y.p GROUP BY x.p, y.p),
s AS (SELECT b.c, q, round(sum(likeness), 9) AS score FROM b JOIN alike USING (p) GROUP BY b.c, q)
SELECT c AS CustomerID, CAST(row_number() OVER (PARTITION BY c ORDER BY score DESC, q) AS INTEGER) AS rank,
       q AS StockCode, score
FROM s ANTI JOIN b ON s.c = b.c AND s.q = b.p WHERE score > 0
QUALIFY rank <= 10"""
