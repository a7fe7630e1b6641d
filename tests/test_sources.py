"""Readers for raw directories give the shapes the jobs consume."""

import os

from pyspark.sql import functions as F

from tessera.operators.stats import summary_stats
from tessera.plans.eruptions import parse_eruptions
from tessera.plans.retail import parse_retail_lines, type_retail_rows
from tessera.sources import (range_source, scan_csv_header, scan_file_listing, scan_text_lines,
                             scan_whole_files)


def test_text_lines_keep_carriage_returns_and_number_lines(spark, tmp_path):
    folder = tmp_path / "geyser"
    folder.mkdir()
    (folder / "a.csv").write_bytes(b"3.600,79\r\n1.800,54\r\n\r\nNA,62\r\n")
    (folder / "b.csv").write_bytes(b"4.533,85")
    lines = scan_text_lines(spark, str(folder))
    got = sorted((os.path.basename(r["path"]), r["line_no"], r["value"]) for r in lines.collect())
    assert got == [("a.csv", 1, "3.600,79\r"), ("a.csv", 2, "1.800,54\r"), ("a.csv", 3, "\r"),
                   ("a.csv", 4, "NA,62\r"), ("b.csv", 1, "4.533,85")]
    parsed = parse_eruptions(lines)
    assert parsed.where(F.col("reason").isNull()).count() == 3


def test_line_numbers_across_many_splits(spark, tmp_path):
    folder = tmp_path / "logs"
    folder.mkdir()
    texts = {
        "a.log": "".join(f"line {i},x\r\n" for i in range(1, 301)),
        "b.log": "".join(f"row {i}\n" for i in range(1, 151)) + "\n" + "last",
    }
    for name, text in texts.items():
        (folder / name).write_text(text)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        got = {(os.path.basename(r["path"]), r["line_no"]): r["value"]
               for r in scan_text_lines(spark, str(folder)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {}
    for name, text in texts.items():
        for i, line in enumerate(text.split("\n"), start=1):
            if i == len(text.split("\n")) and line == "":
                continue
            want[(name, i)] = line
    assert got == want


def test_csv_with_header_types_like_the_table(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text("InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
                    '536365,85123A,"HANGING HEART, WHITE",6,01/12/2010 08:26,2.55,17850,Ostravia\n'
                    "536366,22633,HAND WARMER,12.0,01/12/2010 08:28,1.25,,Ostravia\n")
    typed = type_retail_rows(scan_csv_header(spark, str(path))).collect()
    assert typed[0]["Description"] == "HANGING HEART, WHITE" and typed[0]["Quantity"] == 6
    assert typed[1]["Quantity"] == 12 and abs(typed[1]["UnitPrice"] - 1.25) < 1e-6


def test_whole_files_and_listing(spark, tmp_path):
    folder = tmp_path / "papers"
    folder.mkdir()
    first, second = "<article>\n<article-id>1</article-id>\n</article>", "<article/>"
    (folder / "p1.xml").write_text(first)
    (folder / "p2.xml").write_text(second)
    whole = {os.path.basename(r["path"]): r["content"] for r in scan_whole_files(spark, str(folder)).collect()}
    assert whole["p1.xml"].count("\n") == 2 and whole["p2.xml"] == "<article/>"
    listing = scan_file_listing(spark, str(folder)).collect()
    assert sorted(r["length"] for r in listing) == sorted([len(first), len(second)])


def test_headerless_lines_from_files(spark, tmp_path):
    folder = tmp_path / "retail"
    folder.mkdir()
    (folder / "export-000.csv").write_text(
        '700001,88284,"HOT WATER BOTTLE, PAPER KNITTED",10,10/01/2021,3.44,20030,Veldmark\r\n'
        "700002,77364,MINI PLATE,2,1/2/2021 10:00,1.36,,Veldmark,\r\n")
    parsed = parse_retail_lines(scan_text_lines(spark, str(folder))).orderBy("line_no").collect()
    assert [r["reason"] for r in parsed] == [None, None]
    assert parsed[0]["Desc"] == "HOT WATER BOTTLE, PAPER KNITTED" and parsed[1]["cID"] is None
    assert str(parsed[1]["Date"]) == "2021-02-01"


def test_range_moments_are_population_form(spark):
    row = summary_stats(range_source(spark, 1_000_000), ["value"]).collect()[0]
    assert row["count"] == 1_000_000 and row["mean"] == 500000.5
    assert abs(row["stdev"] - 288675.134595) < 1e-5
