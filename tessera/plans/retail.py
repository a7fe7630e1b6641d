"""Retail invoice lines: typing the exports, listing, counting, profiling.

Two inputs carry the same invoice lines:

* ``retail_rows``: a CSV export with a header, every field text;
* ``retail_lines``: headerless CSV files, one row per text line, parsed here
  by position with quote handling and day-first dates.

Every job takes the session and the folder holding the tables, and returns
a DataFrame.  Jobs that produce a table (the typed loads, the quarantines)
write it under the session's checkpoint folder and return the stored copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, FloatType, IntegerType, LongType, StringType, StructField,
                               StructType)

from tessera.functions.dates import day_first_is_valid, day_first_lenient
from tessera.functions.text import (parse_float, parse_int_strict, parse_int_truncating,
                                    strip_trailing_cr)
from tessera.operators.delimited import parse_delimited
from tessera.operators.duplicates import duplicate_rows
from tessera.operators.missing import missing_row_report
from tessera.operators.ordering import top_k
from tessera.operators.outliers import fences, outside, zscores
from tessera.operators.quarantine import quarantine
from tessera.operators.quantiles import approx_quantiles
from tessera.operators.schema import cast_columns, check_schema
from tessera.operators.stats import column_profile
from tessera.plans import sql_text as sql
from tessera.session import output_dir, write_table
from tessera.sources.tables import read_table

DEFAULT_COUNTRY = "Ostravia"

RAW_COLUMNS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
               "UnitPrice", "CustomerID", "Country"]

TYPED_ROWS_SCHEMA = StructType([
    StructField("InvoiceNo", StringType()),
    StructField("StockCode", StringType()),
    StructField("Description", StringType()),
    StructField("Quantity", IntegerType()),
    StructField("InvoiceDate", StringType()),
    StructField("UnitPrice", FloatType()),
    StructField("CustomerID", StringType()),
    StructField("Country", StringType()),
])

PARSED_LINES_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("line_no", LongType()),
    StructField("InvoiceNum", StringType()),
    StructField("Skus", StringType()),
    StructField("Desc", StringType()),
    StructField("Qty", IntegerType()),
    StructField("Date", DateType()),
    StructField("uPrice", FloatType()),
    StructField("cID", StringType()),
    StructField("Country", StringType()),
])

ROWS_VIEW = "tessera_retail_rows"
LINES_VIEW = "tessera_retail_lines"

# Counting one country's lines, as run against the registered typed table.
COUNTRY_TOTAL_SQL = "SELECT COUNT(*) AS total FROM {view} WHERE Country = :country"


# ---------------------------------------------------------------- retail_rows

def type_retail_rows(raw: DataFrame) -> DataFrame:
    """Cast the text export: Quantity to INT (truncating), UnitPrice to FLOAT.

    Other columns stay text exactly as exported; a bad number becomes null
    and the row is kept.
    """
    typed = cast_columns(raw.select(*RAW_COLUMNS), {
        "Quantity": parse_int_truncating("Quantity"),
        "UnitPrice": parse_float("UnitPrice"),
    })
    return check_schema(typed, TYPED_ROWS_SCHEMA)


def typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed retail export (not written)."""
    return type_retail_rows(read_table(spark, data_dir, "retail_rows"))


def retail_rows_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the headered export and write the typed invoice-line table."""
    return write_table(typed_rows(spark, data_dir), output_dir(spark, "retail_rows_typed"))


def retail_rows_country(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """All typed lines of one country, matched exactly (case, spaces, accents)."""
    return (typed_rows(spark, data_dir)
            .where(F.col("Country") == F.lit(country))
            .select("InvoiceNo", "Description", "Quantity", "Country"))


def retail_rows_country_total(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Count one country's invoice lines with SQL over the registered typed table."""
    typed_rows(spark, data_dir).createOrReplaceTempView(ROWS_VIEW)
    return spark.sql(COUNTRY_TOTAL_SQL.format(view=ROWS_VIEW), args={"country": country})


def rows_reject_reason(raw: DataFrame) -> F.Column:
    """The first failing check of a raw row: quantity, price, then date."""
    date_ok = F.col("InvoiceDate").isNotNull() & day_first_is_valid("InvoiceDate")
    return (F.when(parse_int_truncating("Quantity").isNull(), F.lit("quantity"))
            .when(parse_float("UnitPrice").isNull(), F.lit("price"))
            .when(~date_ok, F.lit("date")))


def retail_rows_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows with an unusable quantity, price or date, with the reason.

    One pass writes the clean typed rows and the rejected raw rows side by
    side; the rejected side is returned.
    """
    raw = read_table(spark, data_dir, "retail_rows").select(*RAW_COLUMNS)
    staged = raw.select(*RAW_COLUMNS,
                        parse_int_truncating("Quantity").alias("typed_Quantity"),
                        parse_float("UnitPrice").alias("typed_UnitPrice"),
                        day_first_lenient("InvoiceDate").alias("InvoiceDay"))
    _, rejected = quarantine(staged, rows_reject_reason(raw), output_dir(spark, "retail_rows_quarantine"))
    return rejected.select(*RAW_COLUMNS, "reason")


def retail_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows occurring more than once (nulls equal), with their copies.

    Candidates are found by row hash first, so only the few repeated rows
    are grouped by their full text (see ``operators.duplicates``).
    """
    return duplicate_rows(read_table(spark, data_dir, "retail_rows"), RAW_COLUMNS)


def country_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines and distinct invoices per exact Country value.

    The distinct count is planned as an aggregate on (Country, InvoiceNo)
    followed by a partial count per Country, so a country holding most rows
    does not concentrate the work in one task.
    """
    raw = read_table(spark, data_dir, "retail_rows")
    return raw.groupBy("Country").agg(F.count(F.lit(1)).alias("lines"),
                                      F.count_distinct("InvoiceNo").alias("invoices"))


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct Country values, exactly as stored."""
    return read_table(spark, data_dir, "retail_rows").select("Country").distinct()


def daily_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines and distinct invoices per invoice day (lenient day-first)."""
    raw = read_table(spark, data_dir, "retail_rows")
    return (raw.select(day_first_lenient("InvoiceDate").alias("day"), "InvoiceNo")
            .where(F.col("day").isNotNull())
            .groupBy("day").agg(F.count(F.lit(1)).alias("lines"),
                                F.count_distinct("InvoiceNo").alias("invoices")))


def retail_price_iqr_outliers(spark: SparkSession, data_dir: str, factor: float = 1.5) -> DataFrame:
    """Lines whose unit price lies strictly outside the interquartile fences."""
    typed = typed_rows(spark, data_dir).withColumn("UnitPrice", F.col("UnitPrice").cast("double"))
    _, _, lower, upper = fences(typed, ["UnitPrice"], factor)["UnitPrice"]
    return (typed.where(outside(F.col("UnitPrice"), lower, upper))
            .select("InvoiceNo", "StockCode", "UnitPrice",
                    F.lit(lower).cast("double").alias("lower"), F.lit(upper).cast("double").alias("upper")))


def retail_quantity_zscore_outliers(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Lines whose quantity's standard score (population form) is beyond ±threshold."""
    typed = typed_rows(spark, data_dir)
    z = zscores(typed, ["Quantity"], ddof=0)["Quantity"]
    return (typed.select("InvoiceNo", "StockCode", "Quantity", z.alias("z"))
            .where((F.col("z") < -threshold) | (F.col("z") > threshold)))


def largest_quantities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k largest (Quantity, UnitPrice) pairs, compared field by field."""
    typed = typed_rows(spark, data_dir).where(F.col("Quantity").isNotNull() & F.col("UnitPrice").isNotNull())
    ranked = top_k(typed.select("Quantity", "UnitPrice"),
                   [F.col("Quantity").desc(), F.col("UnitPrice").desc()], k)
    return ranked.select("rank", "Quantity", "UnitPrice")


def retail_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of Quantity and UnitPrice."""
    return column_profile(typed_rows(spark, data_dir), ["Quantity", "UnitPrice"])


def retail_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after dropping typed lines with any missing field."""
    return missing_row_report(typed_rows(spark, data_dir))


def retail_price_quartiles_approx(spark: SparkSession, data_dir: str, rank_error: float = 0.01) -> DataFrame:
    """Approximate first and third quartiles of unit price, in one pass."""
    return approx_quantiles(typed_rows(spark, data_dir), ["UnitPrice"], rank_error=rank_error).select("n", "q1", "q3")


# --------------------------------------------------------------- retail_lines

LINE_FIELDS = [
    ("InvoiceNum", "string"),
    ("Skus", "string"),
    ("Desc", "string"),
    ("Qty", parse_int_strict),
    ("Date", day_first_lenient),
    ("uPrice", lambda c: parse_float(c, trim=False)),
    ("cID", lambda c: F.nullif(c, F.lit(""))),
    ("Country", "string"),
]


def parse_retail_lines(lines: DataFrame) -> DataFrame:
    """Parse headerless CSV lines by position; adds ``reason`` (null = accepted).

    Fields: invoice, stock code, description, quantity, day-first date, unit
    price, customer (empty = unknown), country; field 9 on is ignored.
    Checks, in order: blank, fields (fewer than 8), quantity, date, price.
    The line is split once per row (see ``operators.delimited``); every
    field is then a cheap array access.
    """
    typed = parse_delimited(lines, LINE_FIELDS, keep=["path", "line_no", "value"])
    reason = (F.when(strip_trailing_cr("value") == "", F.lit("blank"))
              .when(F.col("_fields") < 8, F.lit("fields"))
              .when(F.col("Qty").isNull(), F.lit("quantity"))
              .when(F.col("Date").isNull(), F.lit("date"))
              .when(F.col("uPrice").isNull(), F.lit("price")))
    return typed.withColumn("reason", reason).drop("_fields")


def accepted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headerless lines that parse, typed (not written)."""
    parsed = parse_retail_lines(read_table(spark, data_dir, "retail_lines"))
    return parsed.where(F.col("reason").isNull()).select(*PARSED_LINES_SCHEMA.names)


def _quarantine_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    parsed = parse_retail_lines(read_table(spark, data_dir, "retail_lines"))
    accepted, rejected = quarantine(parsed, F.col("reason"), output_dir(spark, "retail_lines_parsed"))
    return (check_schema(accepted.select(*PARSED_LINES_SCHEMA.names), PARSED_LINES_SCHEMA),
            rejected.select("path", "line_no", "value", "reason"))


def retail_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the headerless lines; write the typed table and the rejects."""
    accepted, _ = _quarantine_lines(spark, data_dir)
    return accepted


def retail_lines_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines the parse rejects, with path, line number, raw text and reason."""
    _, rejected = _quarantine_lines(spark, data_dir)
    return rejected


def retail_lines_country(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """One country's accepted lines, matched exactly."""
    return (accepted_lines(spark, data_dir)
            .where(F.col("Country") == F.lit(country))
            .select("path", "line_no", "InvoiceNum", "Desc", "Qty", "Country"))


def retail_lines_country_total(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Count one country's accepted lines with SQL over the registered table."""
    accepted_lines(spark, data_dir).createOrReplaceTempView(LINES_VIEW)
    return spark.sql(COUNTRY_TOTAL_SQL.format(view=LINES_VIEW), args={"country": country})


# ------------------------------------------------------- results stated in SQL
# The same results stated in DuckDB SQL over the raw tables, for tests that
# check the jobs against an independent engine (default country).

_TYPED_ROWS = (f"SELECT InvoiceNo, StockCode, Description, {sql.as_int_truncating('Quantity')} AS Quantity, "
               f"InvoiceDate, {sql.as_float('UnitPrice')} AS UnitPrice, CustomerID, Country FROM retail_rows")

TYPED_ROWS_SQL = _TYPED_ROWS

ROWS_OF_COUNTRY_SQL = (f"SELECT InvoiceNo, Description, Quantity, Country FROM ({_TYPED_ROWS}) "
                       f"WHERE Country = '{DEFAULT_COUNTRY}'")

ROWS_COUNTRY_TOTAL_SQL = f"SELECT count(*) AS total FROM retail_rows WHERE Country = '{DEFAULT_COUNTRY}'"

REJECTED_ROWS_SQL = f"""
SELECT * FROM (
  SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
         CASE WHEN {sql.as_int_truncating('Quantity')} IS NULL THEN 'quantity'
              WHEN {sql.as_float('UnitPrice')} IS NULL THEN 'price'
              WHEN NOT {sql.day_first_valid('InvoiceDate')} THEN 'date' END AS reason
  FROM retail_rows) WHERE reason IS NOT NULL"""

DUPLICATE_ROWS_SQL = f"""
SELECT {', '.join(RAW_COLUMNS)}, count(*) AS copies FROM retail_rows
GROUP BY {', '.join(RAW_COLUMNS)} HAVING count(*) > 1"""

COUNTRY_LINE_COUNTS_SQL = """
SELECT Country, count(*) AS lines, count(DISTINCT InvoiceNo) AS invoices FROM retail_rows GROUP BY Country"""

DISTINCT_COUNTRIES_SQL = "SELECT DISTINCT Country FROM retail_rows"

DAILY_INVOICE_LINES_SQL = f"""
SELECT day, count(*) AS lines, count(DISTINCT InvoiceNo) AS invoices
FROM (SELECT {sql.day_first('InvoiceDate')} AS day, InvoiceNo FROM retail_rows)
WHERE day IS NOT NULL GROUP BY day"""

PRICE_IQR_OUTLIERS_SQL = f"""
WITH typed AS ({_TYPED_ROWS}),
{sql.quartile_ctes('p', 'SELECT CAST(UnitPrice AS DOUBLE) AS v FROM typed WHERE UnitPrice IS NOT NULL')},
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM p_q)
SELECT InvoiceNo, StockCode, CAST(UnitPrice AS DOUBLE) AS UnitPrice, lower, upper
FROM typed, f WHERE CAST(UnitPrice AS DOUBLE) < lower OR CAST(UnitPrice AS DOUBLE) > upper"""

QUANTITY_ZSCORE_OUTLIERS_SQL = f"""
WITH typed AS ({_TYPED_ROWS}),
s AS (SELECT avg(CAST(Quantity AS DOUBLE)) AS m, stddev_pop(CAST(Quantity AS DOUBLE)) AS sd FROM typed)
SELECT InvoiceNo, StockCode, Quantity, (Quantity - m) / sd AS z
FROM typed, s WHERE sd > 0 AND abs((Quantity - m) / sd) > 3"""

LARGEST_QUANTITIES_SQL = f"""
SELECT row_number() OVER (ORDER BY Quantity DESC, UnitPrice DESC) AS rank, Quantity, UnitPrice FROM (
  SELECT Quantity, UnitPrice FROM ({_TYPED_ROWS})
  WHERE Quantity IS NOT NULL AND UnitPrice IS NOT NULL
  ORDER BY Quantity DESC, UnitPrice DESC LIMIT 10)"""

RETAIL_DESCRIBE_SQL = f"""
WITH typed AS ({_TYPED_ROWS})
SELECT 'Quantity' AS "column", count(Quantity) AS count, avg(CAST(Quantity AS DOUBLE)) AS mean,
       stddev_samp(CAST(Quantity AS DOUBLE)) AS stddev, CAST(min(Quantity) AS DOUBLE) AS min,
       CAST(max(Quantity) AS DOUBLE) AS max FROM typed
UNION ALL
SELECT 'UnitPrice', count(UnitPrice), avg(CAST(UnitPrice AS DOUBLE)), stddev_samp(CAST(UnitPrice AS DOUBLE)),
       CAST(min(UnitPrice) AS DOUBLE), CAST(max(UnitPrice) AS DOUBLE) FROM typed"""

RETAIL_MISSING_REPORT_SQL = f"""
WITH typed AS ({_TYPED_ROWS})
SELECT count(*) AS rows_before,
       count(*) FILTER (WHERE {' AND '.join(f'{c} IS NOT NULL' for c in RAW_COLUMNS)}) AS rows_after,
       count(*) - count(*) FILTER (WHERE {' AND '.join(f'{c} IS NOT NULL' for c in RAW_COLUMNS)}) AS removed
FROM typed"""

_LINE_FIELDS = r"""
  SELECT path, line_no, value, t,
         list_transform(raw, lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                      THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS uq
  FROM (SELECT path, line_no, value, t,
               regexp_extract_all(',' || t, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1) AS raw
        FROM (SELECT path, line_no, value, regexp_replace(value, '\r$', '') AS t FROM retail_lines))"""

_PARSED_LINES = f"""
SELECT path, line_no, value, t, n,
       f[1] AS InvoiceNum, f[2] AS Skus, f[3] AS "Desc",
       CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS Qty,
       {sql.day_first('f[5]')} AS "Date",
       {sql.as_float('f[6]', trim=False)} AS uPrice,
       NULLIF(f[7], '') AS cID, f[8] AS Country
FROM (SELECT *, len(f) AS n FROM (
  SELECT path, line_no, value, t,
         uq[1:len(uq) - coalesce(list_position(list_reverse(list_transform(uq, lambda x: x <> '')), true) - 1,
                                 len(uq))] AS f
  FROM ({_LINE_FIELDS})))"""

_LINE_REASONS = f"""
SELECT *, CASE WHEN t = '' THEN 'blank' WHEN n < 8 THEN 'fields' WHEN Qty IS NULL THEN 'quantity'
               WHEN "Date" IS NULL THEN 'date' WHEN uPrice IS NULL THEN 'price' END AS reason
FROM ({_PARSED_LINES})"""

PARSED_LINES_SQL = f"""
SELECT path, line_no, InvoiceNum, Skus, "Desc", Qty, "Date", uPrice, cID, Country
FROM ({_LINE_REASONS}) WHERE reason IS NULL"""

REJECTED_LINES_SQL = f"SELECT path, line_no, value, reason FROM ({_LINE_REASONS}) WHERE reason IS NOT NULL"

LINES_OF_COUNTRY_SQL = (f"SELECT path, line_no, InvoiceNum, \"Desc\", Qty, Country FROM ({PARSED_LINES_SQL}) "
                        f"WHERE Country = '{DEFAULT_COUNTRY}'")

LINES_COUNTRY_TOTAL_SQL = f"SELECT count(*) AS total FROM ({PARSED_LINES_SQL}) WHERE Country = '{DEFAULT_COUNTRY}'"

LINES_PER_COUNTRY_SQL = f"SELECT Country, count(*) AS lines FROM ({PARSED_LINES_SQL}) GROUP BY Country"
