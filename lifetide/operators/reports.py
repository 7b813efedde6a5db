"""Business reports over the cleaned invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifetide.functions.predicates import is_cancellation, is_clean_sale
from lifetide.functions.timecalc import month_start
from lifetide.operators.customers import MONEY
from lifetide.operators.ordering import DEFAULT_ROWS_PER_BUCKET, global_rank
from lifetide.runtime import keep
from lifetide.sqlref import CLEAN_LINES



def _revenue() -> F.Column:
    return F.col("quantity").cast("double") * F.col("price")


def _money_sum(value: F.Column) -> F.Column:
    """Exact (order-independent) sum of line values, returned as a double."""
    return F.sum(value.cast(MONEY)).cast("double")


def country_summary(lines: DataFrame) -> DataFrame:
    """Per exact country text: customers, invoices, lines, revenue and share."""
    per_country = lines.filter(is_clean_sale()).groupBy("country").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("invoice").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
        _money_sum(_revenue()).alias("revenue"),
    )
    # One row per country reaches the unpartitioned window.
    total = F.sum("revenue").over(Window.partitionBy())
    return per_country.withColumn("revenue_share", F.col("revenue") / total).orderBy(
        F.desc("revenue"), "country"
    )


def invoice_totals(lines: DataFrame) -> DataFrame:
    """One row per cleaned invoice: earliest time, its customer when all lines
    agree, line count, units and revenue."""
    return lines.filter(is_clean_sale()).groupBy("invoice").agg(
        F.min("invoice_date").alias("invoice_date"),
        F.when(F.min("customer_id") == F.max("customer_id"), F.min("customer_id"))
        .alias("customer_id"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("units"),
        _money_sum(_revenue()).alias("revenue"),
    )


def monthly_revenue_by_country(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(is_clean_sale())
        .withColumn("month", month_start(F.col("invoice_date")))
        .groupBy("month", "country")
        .agg(
            _money_sum(_revenue()).alias("revenue"),
            F.count_distinct("invoice").alias("invoices"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def product_revenue_ranking(lines: DataFrame,
                            rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per stock code: units, revenue, buyers and rank by revenue (desc), code."""
    per_code = keep(lines.filter(is_clean_sale()).groupBy("stock_code").agg(
        F.sum("quantity").alias("units"),
        _money_sum(_revenue()).alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    ).withColumn("_neg_revenue", -F.col("revenue")))
    ranked = global_rank(per_code, ["_neg_revenue", "stock_code"], "revenue_rank",
                         rows_per_bucket)
    return ranked.select("stock_code", "units", "revenue", "customers", "revenue_rank")


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Of the customers first buying in a month, how many bought k months later.

    Works on one row per (customer, active month); a customer's cohort comes
    from a window over its own few months, so no join is needed.
    """
    active = (
        lines.filter(is_clean_sale())
        .select("customer_id", month_start(F.col("invoice_date")).alias("month"))
        .distinct()
    )
    by_customer = Window.partitionBy("customer_id")
    with_cohort = active.withColumn("cohort_month", F.min("month").over(by_customer)).withColumn(
        "month_offset",
        (F.months_between(F.col("month"), F.col("cohort_month"))).cast("int"),
    )
    counts = with_cohort.groupBy("cohort_month", "month_offset").agg(
        F.count(F.lit(1)).alias("active")
    )
    # Offset 0 counts every member; at most one row per cohort month per month.
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active"))).over(
        Window.partitionBy("cohort_month")
    )
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "month_offset", "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


def cancellation_summary(lines: DataFrame) -> DataFrame:
    """Per customer: distinct bought and cancelled invoices, cancelled value and
    rate. Aggregates per (customer, invoice) first, then per customer."""
    value_ok = (
        F.col("quantity").isNotNull() & F.col("price").isNotNull() & ~F.isnan(F.col("price"))
    )
    per_invoice = (
        lines.filter(F.col("customer_id").isNotNull() & F.col("invoice").isNotNull())
        .groupBy("customer_id", "invoice")
        .agg(F.sum(F.when(value_ok, _revenue())).alias("value"))
        .withColumn("cancel", is_cancellation())
    )
    return per_invoice.groupBy("customer_id").agg(
        F.count_if(~F.col("cancel")).alias("purchases"),
        F.count_if(F.col("cancel")).alias("cancellations"),
        (-F.coalesce(F.sum(F.when(F.col("cancel"), F.col("value"))), F.lit(0.0)))
        .alias("cancelled_value"),
    ).withColumn(
        "cancel_rate", F.col("cancellations") / (F.col("purchases") + F.col("cancellations"))
    )


COUNTRY_SUMMARY_SQL = f"""
SELECT country, count(DISTINCT customer_id) AS customers, count(DISTINCT invoice) AS invoices,
       count(*) AS lines, sum(quantity * price) AS revenue,
       sum(quantity * price) / sum(sum(quantity * price)) OVER () AS revenue_share
FROM ({CLEAN_LINES}) GROUP BY country ORDER BY revenue DESC, country"""

INVOICE_TOTALS_SQL = f"""
SELECT invoice, min(invoice_date) AS invoice_date,
       CASE WHEN min(customer_id) = max(customer_id) THEN min(customer_id) END AS customer_id,
       count(*) AS n_lines, sum(quantity) AS units, sum(quantity * price) AS revenue
FROM ({CLEAN_LINES}) GROUP BY invoice"""

MONTHLY_REVENUE_BY_COUNTRY_SQL = f"""
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, country,
       sum(quantity * price) AS revenue, count(DISTINCT invoice) AS invoices,
       count(DISTINCT customer_id) AS customers
FROM ({CLEAN_LINES}) GROUP BY ALL"""

PRODUCT_REVENUE_RANKING_SQL = f"""
SELECT stock_code, sum(quantity) AS units, sum(quantity * price) AS revenue,
       count(DISTINCT customer_id) AS customers,
       row_number() OVER (ORDER BY sum(CAST(quantity * price AS DECIMAL(38, 10))) DESC,
                          stock_code) AS revenue_rank
FROM ({CLEAN_LINES}) GROUP BY stock_code"""

COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month
           FROM ({CLEAN_LINES})),
c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY customer_id),
j AS (SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INT) AS month_offset
      FROM a JOIN c USING (customer_id)),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT j.cohort_month, month_offset, cohort_size, count(*) AS active,
       count(*) / cohort_size AS retention
FROM j JOIN s USING (cohort_month) GROUP BY j.cohort_month, month_offset, cohort_size"""

CANCELLATION_SUMMARY_SQL = """
SELECT customer_id,
       count(DISTINCT invoice) FILTER (WHERE strpos(invoice, 'C') = 0) AS purchases,
       count(DISTINCT invoice) FILTER (WHERE strpos(invoice, 'C') > 0) AS cancellations,
       -coalesce(sum(quantity * price) FILTER (WHERE strpos(invoice, 'C') > 0
            AND quantity IS NOT NULL AND price IS NOT NULL
            AND lower(CAST(price AS VARCHAR)) <> 'nan'), 0.0) AS cancelled_value,
       count(DISTINCT invoice) FILTER (WHERE strpos(invoice, 'C') > 0) / count(DISTINCT invoice)
         AS cancel_rate
FROM invoice_lines WHERE customer_id IS NOT NULL AND invoice IS NOT NULL GROUP BY customer_id"""
