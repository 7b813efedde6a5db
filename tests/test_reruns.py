"""Reruns, bad cells and small batches, on rows made up for the test."""

from __future__ import annotations

from lifetide.operators import approximate
from lifetide.plans import feed
from lifetide.sources import workbook
from lifetide.streaming.feed import FEED_SCHEMA

HEADER = workbook.HEADERS[0]


def sheet(spark, rows):
    cells = [("f.xlsx", "Lines", i + 1, c) for i, c in enumerate([HEADER, *rows])]
    return spark.createDataFrame(cells, "file_name string, sheet_name string, row_no bigint, cells array<string>")


def line(quantity="1", date="40000.5", customer="17850"):
    return ["1", "a", "b", quantity, date, "2.5", customer, "France"]


def test_a_rerun_on_a_uri_adds_nothing(spark, tmp_path):
    rows, out = sheet(spark, [line(), line()]), f"file://{tmp_path}/ingest"
    for _ in range(2):
        workbook.ingest(rows, out)
        assert workbook.committed(spark, out, "lines").count() == 2


def test_cells_beyond_any_range_are_rejects(spark):
    rows = [line("9" * 20), line(date="20101201082600"), line(customer="9" * 20), line("12\n"), line(date="2011-01-02 03:04:05.1234567")]
    got = {r.row_no: r.reason for r in workbook.rejected_rows(sheet(spark, rows)).collect()}
    assert got == {2: "quantity", 3: "invoice_date", 4: "customer_id", 5: "quantity"}


def test_segments_of_too_few_customers_are_empty(spark):
    none = spark.createDataFrame([], FEED_SCHEMA).withColumnRenamed("event_id", "last_event_id")
    assert feed.segments(none).count() == 0


def test_small_distinct_counts_are_exact(spark):
    rows = spark.range(0, 60_000).selectExpr(
        "'1' invoice", "'a' stock_code", "'b' description", "1L quantity", "timestamp_ntz'2011-01-01' invoice_date", "1.0d price",
        "id * 7919 customer_id", "cast(id div 100 as string) country")
    counts = approximate.distinct_customers_by_country(rows).toDF("country", "n")
    assert counts.where("abs(n - 100) > 1").count() == 0 and counts.count() == 600
