"""One table of all customers: segment, forecast value and value tier."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifetide import LINE_COLUMNS
from lifetide.functions.timecalc import DEFAULT_ANALYSIS_DATE
from lifetide.operators.cleaning import DEFAULT_COUNTRY, clean_lines
from lifetide.plans import clv, rfm
from lifetide.runtime import in_parallel, keep


def all_lines(*sources: DataFrame) -> DataFrame:
    """The clean lines of all sources together; equal lines all count.

    Every scoring step reads them, so they are cached, without the long descriptions.
    """
    lines = sources[0].select(*LINE_COLUMNS)
    for more in sources[1:]:
        lines = lines.unionByName(more.select(*LINE_COLUMNS))
    return keep(clean_lines(lines).withColumn("description", F.lit("")))


def customer_table(lines: DataFrame, months: int = 6, country: str = DEFAULT_COUNTRY,
                   analysis_date: dt.datetime = DEFAULT_ANALYSIS_DATE) -> DataFrame:
    """One row per buying customer of any country. clv, scaled_clv and tier are null for customers
    that the forecast of ``country`` does not cover."""
    segments, forecast = in_parallel(
        lambda: rfm.rfm_segments(lines, analysis_date),
        lambda: clv.clv_forecast(lines, months, country, analysis_date, tiers=True),
    )
    values = forecast.select("customer_id", "clv", "scaled_clv", F.col("segment").alias("tier"))
    return segments.join(values, "customer_id", "left")
