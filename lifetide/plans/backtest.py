"""The value forecast tested on the past."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifetide.functions import models
from lifetide.functions.models import BgNbdParams, GammaGammaParams
from lifetide.operators.cleaning import DEFAULT_COUNTRY, clean_lines, filter_country
from lifetide.operators.customers import MONEY
from lifetide.operators.fitting import bgnbd_fit_many, gamma_gamma_fit_many
from lifetide.plans.clv import grouped_capped_summaries, grouped_value_tiers
from lifetide.runtime import in_parallel, keep

CUT_OFFS = (dt.date(2010, 12, 1), dt.date(2011, 3, 1), dt.date(2011, 6, 1), dt.date(2011, 9, 1))


def revenue_backtest(lines: DataFrame, cut_offs: Sequence[dt.date] = CUT_OFFS,
                     country: str = DEFAULT_COUNTRY, weeks: int = 13) -> DataFrame:
    """Forecast and actual revenue of the ``weeks`` after each cut-off date, by value tier.

    What is known at a cut-off comes from earlier lines alone: outlier bounds, summaries,
    both fits and tiers. All dates are worked on together: the lines are read once, and
    the fits of all dates share each step's job. Only repeat customers of the cut-off
    count. Forecasts are not discounted.
    """
    sales = keep(filter_country(clean_lines(lines), country).select("customer_id", "invoice", "invoice_date", "quantity", "price"))
    dates = F.array(*[F.lit(d) for d in sorted(set(cut_offs))])
    time = lambda date: date.cast("timestamp_ntz")
    known = sales.select(F.explode(F.filter(dates, lambda d: F.col("invoice_date") < time(d))).alias("cut_off"), "*")
    summary = keep(grouped_capped_summaries(known, "cut_off", time(F.col("cut_off"))))
    bg_fits, gg_fits = in_parallel(lambda: bgnbd_fit_many(summary, "cut_off"), lambda: gamma_gamma_fit_many(summary, "cut_off"))
    fits = [(dt.date.fromisoformat(d), bg.r, bg.alpha, bg.a, bg.b, gg.p, gg.q, gg.v) for d, (bg, _) in bg_fits.items() for gg, _ in [gg_fits[d]]]
    params = lines.sparkSession.createDataFrame(fits, "cut_off date, r double, alpha double, a double, b double, p double, q double, v double")
    bg = BgNbdParams(*map(F.col, ("r", "alpha", "a", "b")))
    gg = GammaGammaParams(*map(F.col, ("p", "q", "v")))
    forecast = models.expected_purchases(bg, weeks) * models.expected_average_profit(gg)
    # One row of parameters for each date.
    tiered = grouped_value_tiers(keep(summary.join(F.broadcast(params), "cut_off").select("cut_off", "customer_id", forecast.alias("forecast"))), "cut_off", "forecast", "tier")

    after = F.filter(dates, lambda d: (F.col("invoice_date") >= time(d)) & (F.col("invoice_date") < time(F.date_add(d, 7 * weeks))))
    spend = (F.col("quantity") * F.col("price")).cast(MONEY)
    actual = sales.select(F.explode(after).alias("cut_off"), "customer_id", spend.alias("spend")).groupBy("cut_off", "customer_id").agg(F.sum("spend").alias("actual"))
    return tiered.join(actual, ["cut_off", "customer_id"], "left").groupBy("cut_off", "tier").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("forecast").alias("forecast_revenue"),
        F.coalesce(F.sum("actual").cast("double"), F.lit(0.0)).alias("actual_revenue"))
