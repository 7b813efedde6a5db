"""Tables derived from the current lines of the change feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifetide.functions.timecalc import DEFAULT_ANALYSIS_DATE, elapsed_days, ts_literal
from lifetide.operators.cleaning import clean_lines
from lifetide.operators.customers import MONEY, per_invoice
from lifetide.operators.feed import PerKey, as_invoice_lines
from lifetide.plans.rfm import RepeatedEdgesError, segments_from_metrics
from lifetide.runtime import keep
from lifetide.sqlref import clean_lines_sql, rfm_segments_sql


SEGMENTS_SCHEMA = ("customer_id bigint, recency bigint, frequency bigint, monetary double, "
                   "segment string")


def _customer_totals(current: DataFrame) -> DataFrame:
    """Per customer with clean current lines: last purchase, invoices, spend."""
    return per_invoice(clean_lines(as_invoice_lines(current))).groupBy("customer_id").agg(
        F.max("last_date").alias("last_invoice_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("spend").cast("double").alias("monetary"),
    )


def _daily_revenue(current: DataFrame) -> DataFrame:
    """Per calendar day of invoice_date: clean current lines, invoices, revenue."""
    clean = clean_lines(as_invoice_lines(current))
    return clean.groupBy(F.to_date("invoice_date").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("invoice").alias("invoices"),
        F.sum((F.col("quantity") * F.col("price")).cast(MONEY)).cast("double").alias("revenue"),
    )


#: Kept current from the feed: a change touches the customers and days of its lines alone.
customer_totals = PerKey(_customer_totals, "customer_id", "customer_id")
daily_revenue = PerKey(_daily_revenue, "day", "to_date(invoice_date)")


def segments(current: DataFrame, analysis_date: dt.datetime = DEFAULT_ANALYSIS_DATE) -> DataFrame:
    """RFM segments of the current lines."""
    return segments_of_totals(customer_totals(current), analysis_date)


def segments_of_totals(totals: DataFrame,
                       analysis_date: dt.datetime = DEFAULT_ANALYSIS_DATE) -> DataFrame:
    """RFM segments of customers given their totals; empty as long as there are too few
    customers to tell quintiles apart."""
    recency = elapsed_days(F.col("last_invoice_date"), ts_literal(analysis_date))
    metrics = keep(totals.select("customer_id", recency.alias("recency"), "frequency", "monetary"))
    try:
        return segments_from_metrics(metrics)
    except RepeatedEdgesError:
        return totals.sparkSession.createDataFrame([], SEGMENTS_SCHEMA)


CURRENT_LINES_SQL = """
SELECT invoice, line_no, stock_code, description, quantity, invoice_date, price, customer_id,
       country, event_id AS last_event_id
FROM (SELECT *, row_number() OVER (PARTITION BY invoice, line_no ORDER BY event_id DESC,
        arrived_at, op NULLS FIRST, stock_code NULLS FIRST, description NULLS FIRST, quantity NULLS FIRST, invoice_date NULLS FIRST, price NULLS FIRST, customer_id NULLS FIRST, country NULLS FIRST) AS rn
      FROM line_feed)
WHERE rn = 1 AND op <> 'delete'"""

FEED_DEDUP_EVENTS_SQL = """
SELECT event_id, arrived_at, op, invoice, line_no, stock_code, description, quantity,
       invoice_date, price, customer_id, country
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at,
        op NULLS FIRST, invoice NULLS FIRST, line_no NULLS FIRST, stock_code NULLS FIRST,
        description NULLS FIRST, quantity NULLS FIRST, invoice_date NULLS FIRST,
        price NULLS FIRST, customer_id NULLS FIRST, country NULLS FIRST) AS rn
      FROM line_feed)
WHERE rn = 1"""

_CLEAN_CURRENT = clean_lines_sql(f"({CURRENT_LINES_SQL})")

FEED_STREAM_CUSTOMER_RFM_SQL = f"""
SELECT customer_id, max(invoice_date) AS last_invoice_date, count(DISTINCT invoice) AS frequency,
       sum(quantity * price) AS monetary
FROM ({_CLEAN_CURRENT}) GROUP BY customer_id"""

FEED_STREAM_DAILY_REVENUE_SQL = f"""
SELECT CAST(invoice_date AS DATE) AS day, count(*) AS lines, count(DISTINCT invoice) AS invoices,
       sum(quantity * price) AS revenue
FROM ({_CLEAN_CURRENT}) GROUP BY ALL"""

FEED_STREAM_SEGMENTS_SQL = rfm_segments_sql(clean_sql=_CLEAN_CURRENT)

FEED_INVOICE_TOTALS_SQL = f"""
SELECT invoice, count(*) AS n_lines, sum(quantity) AS quantity,
       sum(CASE WHEN quantity IS NOT NULL AND price IS NOT NULL
                 AND lower(CAST(price AS VARCHAR)) <> 'nan' THEN quantity * price END) AS revenue
FROM ({CURRENT_LINES_SQL}) GROUP BY invoice"""

FEED_LATE_ARRIVALS_SQL = f"""
SELECT event_id, invoice, line_no, invoice_date, arrived_at,
       CAST(floor(date_diff('microsecond', invoice_date, arrived_at) / 86400000000) AS BIGINT)
         AS late_days
FROM ({FEED_DEDUP_EVENTS_SQL})
WHERE op <> 'delete' AND invoice_date IS NOT NULL
  AND date_diff('microsecond', invoice_date, arrived_at) > 3 * 86400000000"""

RFM_SEGMENTS_BATCH_AND_FEED_SQL = rfm_segments_sql(clean_sql=clean_lines_sql(
    "(SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country "
    f"FROM invoice_lines UNION ALL SELECT invoice, stock_code, description, quantity, "
    f"invoice_date, price, customer_id, country FROM ({CURRENT_LINES_SQL}))"))
