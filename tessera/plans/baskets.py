"""Market-basket files in two layouts, read into one row per basket item.

* ``.csv`` files: ``invoice,sku,sku,...`` (a trailing comma adds no item)
* ``.txt`` files: ``invoice sku:sku:...``

Items keep their text exactly; a repeated item gives two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import strip_trailing_cr
from tessera.operators.itemsets import association_rules
from tessera.session import output_dir, write_table
from tessera.sources.tables import read_table

ITEM_COLUMNS = ["path", "line_no", "invoice", "position", "sku"]


def _explode_items(df: DataFrame) -> DataFrame:
    kept = F.filter(F.col("_items"), lambda x: x != "")
    return (df.select("path", "line_no", "invoice", F.posexplode(kept).alias("_pos", "sku"))
            .select("path", "line_no", "invoice", (F.col("_pos") + 1).cast("int").alias("position"), "sku"))


def _comma_parts(text):
    fields = F.split(text, ",", -1)
    return F.get(fields, 0), F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0)))


def _colon_parts(text):
    space = F.instr(text, " ")
    invoice = F.when(space > 0, F.substring(text, F.lit(1), space - 1))
    items = F.when(space > 0, F.split(F.substring(text, space + 1, F.lit(2147483647)), ":", -1))
    return invoice, items


def basket_items(lines: DataFrame) -> DataFrame:
    """Items of both layouts in one scan, chosen per line by file suffix.

    ``.csv`` lines are ``invoice,sku,...``; ``.txt`` lines are
    ``invoice sku:sku:...`` and give nothing without a space.
    """
    text = strip_trailing_cr("value")
    is_csv, is_txt = F.col("path").endswith(".csv"), F.col("path").endswith(".txt")
    (c_inv, c_items), (t_inv, t_items) = _comma_parts(F.col("_t")), _colon_parts(F.col("_t"))
    staged = (lines.where(is_csv | is_txt).select("path", "line_no", text.alias("_t"))
              .select("path", "line_no",
                      F.when(is_csv, c_inv).otherwise(t_inv).alias("invoice"),
                      F.when(is_csv, c_items).otherwise(t_items).alias("_items")))
    return _explode_items(staged.where(F.col("_items").isNotNull()))


def comma_items(lines: DataFrame) -> DataFrame:
    """Items of ``invoice,sku,...`` lines."""
    return basket_items(lines.where(F.col("path").endswith(".csv")))


def colon_items(lines: DataFrame) -> DataFrame:
    """Items of ``invoice sku:sku:...`` lines; lines without a space give none."""
    return basket_items(lines.where(F.col("path").endswith(".txt")))


def basket_items_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item of the comma-layout basket files."""
    return comma_items(read_table(spark, data_dir, "basket_lines"))


def basket_items_colon(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item of the space-and-colon layout basket files."""
    return colon_items(read_table(spark, data_dir, "basket_lines"))


def basket_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and baskets per item over both layouts.

    Both layouts come from one scan.  Counting runs in two levels, first per
    (item, basket line) and then per item, so a very popular item is
    pre-aggregated in every task before it is shuffled.
    """
    items = basket_items(read_table(spark, data_dir, "basket_lines"))
    per_basket = items.groupBy("sku", "path", "line_no").agg(F.count(F.lit(1)).alias("_c"))
    return per_basket.groupBy("sku").agg(F.sum("_c").cast("bigint").alias("occurrences"),
                                         F.count(F.lit(1)).alias("baskets"))


def basket_sets(items: DataFrame) -> DataFrame:
    """``items``: the distinct items of each basket line that has any."""
    return items.groupBy("path", "line_no").agg(F.collect_set("sku").alias("items")).select("items")


def basket_association_rules(spark: SparkSession, data_dir: str, support: float = 0.02,
                             confidence: float = 0.5) -> DataFrame:
    """Which items are bought together: rules between items, over both layouts.

    The baskets are parsed once and stored, as mining reads them several times.
    """
    baskets = write_table(basket_sets(basket_items(read_table(spark, data_dir, "basket_lines"))),
                          output_dir(spark, "baskets"))
    return association_rules(baskets, support, confidence)


# ------------------------------------------------------- results stated in SQL
# The same results in DuckDB SQL over the raw lines, for independent checks.

COMMA_ITEMS_SQL = r"""
WITH s AS (SELECT path, line_no, string_split(regexp_replace(value, '\r$', ''), ',') AS p
           FROM basket_lines WHERE ends_with(path, '.csv')),
i AS (SELECT path, line_no, p[1] AS invoice, list_filter(p[2:], lambda x: x <> '') AS it FROM s)
SELECT path, line_no, invoice, CAST(generate_subscripts(it, 1) AS INTEGER) AS position, unnest(it) AS sku FROM i"""

COLON_ITEMS_SQL = r"""
WITH s AS (SELECT path, line_no, regexp_replace(value, '\r$', '') AS t
           FROM basket_lines WHERE ends_with(path, '.txt')),
i AS (SELECT path, line_no, substr(t, 1, strpos(t, ' ') - 1) AS invoice,
             list_filter(string_split(substr(t, strpos(t, ' ') + 1), ':'), lambda x: x <> '') AS it
      FROM s WHERE strpos(t, ' ') > 0)
SELECT path, line_no, invoice, CAST(generate_subscripts(it, 1) AS INTEGER) AS position, unnest(it) AS sku FROM i"""

ITEM_COUNTS_SQL = f"""
WITH items AS (SELECT * FROM ({COMMA_ITEMS_SQL}) UNION ALL SELECT * FROM ({COLON_ITEMS_SQL})),
per_basket AS (SELECT sku, path, line_no, count(*) AS c FROM items GROUP BY sku, path, line_no)
SELECT sku, CAST(sum(c) AS BIGINT) AS occurrences, count(*) AS baskets FROM per_basket GROUP BY sku"""
