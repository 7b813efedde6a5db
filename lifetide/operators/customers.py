"""Customer summaries: RFM metrics and the lifetime-model summary.

Both aggregate in two steps, first per (customer, invoice) and then per
customer. The first step combines the lines of an invoice on the map side and
spreads a very large customer over many tasks (its invoices hash apart); the
second sees one row per invoice. Spend is summed as DECIMAL so the totals do not
depend on the order rows meet in, and a rebuilt partition gives the same bins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifetide.functions.timecalc import DEFAULT_ANALYSIS_DATE, elapsed_days, ts_literal

#: Money is summed exactly at this scale; prices carry at most a few decimals.
MONEY = "decimal(38,10)"


def _line_money(total: str | None) -> F.Column:
    if total is None:
        value = F.col("quantity").cast("double") * F.col("price").cast("double")
    else:
        value = F.col(total)
    return value.cast(MONEY)


def per_invoice(lines: DataFrame, total: str | None = None,
                keys=("customer_id",)) -> DataFrame:
    """One row per (keys, invoice): first and last time and spend."""
    return lines.groupBy(*keys, "invoice").agg(
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
        F.sum(_line_money(total)).alias("spend"),
    )


def rfm_metrics(clean: DataFrame, analysis_date: dt.datetime = DEFAULT_ANALYSIS_DATE) -> DataFrame:
    """Per customer: recency (whole days from the last
    invoice to the analysis date, rounded down), frequency (distinct invoices)
    and monetary (total spend). ``clean`` holds cleaned lines, whose totals are positive."""
    by_customer = per_invoice(clean).groupBy("customer_id").agg(
        F.max("last_date").alias("last_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("spend").alias("spend"),
    )
    return by_customer.select(
        "customer_id",
        elapsed_days(F.col("last_date"), ts_literal(analysis_date)).alias("recency"),
        F.col("frequency").cast("bigint"),
        F.col("spend").cast("double").alias("monetary"),
    )


def lifetime_summary(capped: DataFrame, analysis_date: dt.datetime | F.Column = DEFAULT_ANALYSIS_DATE,
                     min_frequency: int = 2, keys=("customer_id",)) -> DataFrame:
    """Per repeat customer: recency = whole days first to last invoice / 7,
    T = whole days first invoice to the analysis date / 7, frequency = distinct
    invoices and monetary = spend per invoice. ``capped`` holds capped lines. The
    analysis date may be a column made from ``keys``."""
    by_customer = per_invoice(
        capped.withColumn("total_price", F.col("quantity") * F.col("price")), "total_price", keys
    ).groupBy(*keys).agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("spend").alias("spend"),
    )
    return by_customer.filter(F.col("frequency") >= min_frequency).select(
        *keys,
        (elapsed_days(F.col("first_date"), F.col("last_date")) / 7.0).alias("recency"),
        (elapsed_days(F.col("first_date"), ts_literal(analysis_date)) / 7.0).alias("T"),
        F.col("frequency").cast("bigint"),
        (F.col("spend").cast("double") / F.col("frequency")).alias("monetary"),
    )
