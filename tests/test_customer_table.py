"""The published customer table: its content, and what failed and repeated runs leave."""

import pytest
from pyspark.sql import functions as F

from lifetide import refresh
from lifetide.plans import clv, feed, jobs
from lifetide.sources import published, workbook
from lifetide.sqlref import clean_lines_sql, rfm_segments_sql

from .conftest import assert_close_rows, duck, rows_of, sql_rows

COLUMNS = "invoice, stock_code, description, quantity, invoice_date, price, customer_id, country"
ALL_LINES = " UNION ALL ".join(f"SELECT {COLUMNS} FROM {source}" for source in (
    "invoice_lines", f"({feed.CURRENT_LINES_SQL})", f"({workbook.WORKBOOK_INGEST_SQL})"))


def test_refresh(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    refresh.main(["--data", sf001, "--out", out])
    table = published.published(spark, f"{out}/customers")
    assert table.columns == ["customer_id", "recency", "frequency", "monetary", "segment", "clv", "scaled_clv", "tier"]
    want = sql_rows(duck(sf001), rfm_segments_sql(clean_sql=clean_lines_sql(f"({ALL_LINES})")))
    assert_close_rows(rows_of(table.drop("clv", "scaled_clv", "tier")), want)
    # The forecast of the same lines, all given as one source.
    lines = spark.createDataFrame(duck(sf001).sql(ALL_LINES).fetchall(), "invoice string, stock_code string, description string, quantity long, invoice_date timestamp_ntz, price double, customer_id long, country string")
    forecast = clv.clv_forecast(lines, tiers=True).select("customer_id", "clv", "scaled_clv", "segment")
    assert_close_rows(rows_of(table.filter("clv is not null").select("customer_id", "clv", "scaled_clv", "tier"), 3), rows_of(forecast, 3), 1e-3)
    assert spark.read.parquet(f"{out}/workbooks/rejects").count() > 0

    before = rows_of(table)
    with pytest.raises(Exception):
        jobs.customer_table_refresh(spark, sf001, country="Nowhere", out=out)
    assert rows_of(published.published(spark, f"{out}/customers")) == before
    assert_close_rows(rows_of(jobs.customer_table_refresh(spark, sf001, out=out), 3), rows_of(table, 3), 1e-6)


def test_publishing_in_one_step(spark, tmp_path):
    path = str(tmp_path / "table")
    assert published.published(spark, path) is None
    published.publish(spark.range(3), path)
    old = published.published(spark, path)
    with pytest.raises(Exception):
        published.publish(spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id")), path)
    assert published.published(spark, path).count() == 3
    assert published.publish(spark.range(5), path).count() == 5
    assert old.count() == 3  # a reader of the old version is not disturbed
