"""Which customers a few more invoices would lift into the highest value tier."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifetide.functions import models
from lifetide.functions.search import least_whole
from lifetide.functions.timecalc import DEFAULT_ANALYSIS_DATE
from lifetide.operators.cleaning import DEFAULT_COUNTRY
from lifetide.operators.ordering import exact_quantiles
from lifetide.plans import clv
from lifetide.runtime import keep


def value_with(fitted: clv.FittedModels, months: int, extra: Column) -> Column:
    """A customer's value after ``extra`` more invoices, the last one today, at their present mean spend."""
    return models.discounted_clv(fitted.bg, fitted.gg, months, x=F.col("frequency") + extra, t_x="T")


def invoices_to_reach(customers: DataFrame, fitted: clv.FittedModels, months: int, edge: float) -> DataFrame:
    """(customer_id, clv, extra_invoices, clv_after): the fewest further invoices, at least one, that
    bring a customer's value above ``edge``."""
    extra = least_whole(lambda k: value_with(fitted, months, k) > F.lit(edge))
    return customers.withColumn("extra_invoices", extra).select(
        "customer_id", "clv", "extra_invoices", value_with(fitted, months, F.col("extra_invoices")).alias("clv_after"))


def tier_upgrades(lines: DataFrame, months: int = 6, country: str = DEFAULT_COUNTRY,
                  analysis_date: dt.datetime = DEFAULT_ANALYSIS_DATE) -> DataFrame:
    """For every customer of tier B the invoices that lead into tier A. Models, tiers and the other
    customers stay as they are."""
    summary = keep(clv.valid_for_models(clv.country_summary_table(lines, country, analysis_date)))
    fitted = clv.fit_models(summary)
    scored = keep(clv.score_clv(summary, fitted, months))
    tiered = clv.value_tiers(keep(clv.min_max_scale(scored)))
    edge = exact_quantiles(scored, "clv", [0.75])[0.75]
    return invoices_to_reach(tiered.filter("segment = 'B'"), fitted, months, edge)
