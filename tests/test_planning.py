"""Tier upgrades against trying every number, and the backtest against runs for one date."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lifetide.functions.models import BgNbdParams, GammaGammaParams
from lifetide.functions.search import least_whole
from lifetide.operators.cleaning import clean_lines, filter_country
from lifetide.plans import backtest, clv, jobs, targets
from lifetide.sources.tables import invoice_lines


def test_least_whole(spark):
    wanted = [1, 2, 3, 4, 5, 7, 8, 9, 1000, 2**40 + 1]
    df = spark.createDataFrame([(n,) for n in wanted] + [(None,)], "n long")
    got = df.select("n", least_whole(lambda k: k >= F.col("n")).alias("k"), least_whole(lambda k: (k == 1) | (k > 50)).alias("one")).collect()
    assert all(r.k == r.n and r.one == 1 for r in got)


def test_upgrades_equal_trying_every_number(spark):
    fitted = clv.FittedModels(BgNbdParams(0.7, 9.0, 0.6, 3.0), GammaGammaParams(2.1, 3.5, 320.0), 0)
    rows = [(i, float(i % 7), 10.0 + 9 * (i % 10), 2 + i % 5, 20.0 + 50 * (i % 9)) for i in range(60)]
    summary = spark.createDataFrame(rows, "customer_id long, recency double, T double, frequency long, monetary double")
    scored = clv.score_clv(summary, fitted, 3).filter("clv <= 400")
    got = {r.customer_id: r for r in targets.invoices_to_reach(scored, fitted, 3, 400.0).collect()}
    tried = scored.select("customer_id", F.explode(F.sequence(F.lit(1), F.lit(400))).alias("k"), "frequency", "T", "monetary")
    tried = tried.select("customer_id", "k", targets.value_with(fitted, 3, F.col("k")).alias("value")).filter("value > 400")
    want = {r.customer_id: r for r in tried.groupBy("customer_id").agg(F.min(F.struct("k", "value")).alias("first")).collect()}
    assert len(got) == scored.count() > 40 and len(want) > 30
    for i, r in got.items():
        if i in want:
            assert r.extra_invoices == want[i]["first"].k and r.clv_after == pytest.approx(want[i]["first"].value)
        else:
            assert r.extra_invoices > 400
        assert r.clv <= 400 < r.clv_after


def test_upgrades_cover_tier_b(spark, sf001):
    got = jobs.tier_upgrade_targets(spark, sf001).collect()
    tiers = jobs.clv_forecast_tiers(spark, sf001).filter("segment = 'B'").count()
    assert len(got) == tiers and all(r.extra_invoices >= 1 and r.clv < r.clv_after for r in got)


def test_backtest_dates_do_not_touch_each_other(spark, sf001):
    together = {(r.cut_off, r.tier): r for r in jobs.revenue_forecast_backtest(spark, sf001, cut_offs=backtest.CUT_OFFS[2:]).collect()}
    date = backtest.CUT_OFFS[3]
    start = dt.datetime(date.year, date.month, date.day)
    lines = invoice_lines(spark, sf001)
    summary = clv.country_summary_table(lines, analysis_date=start, before=start).persist()
    fitted = clv.fit_models(summary)
    from lifetide.functions import models

    forecast = summary.select("customer_id", (models.expected_purchases(fitted.bg, 13) * models.expected_average_profit(fitted.gg)).alias("forecast")).persist()
    tiered = {r.customer_id: r for r in clv.value_tiers(forecast, "forecast", "tier").collect()}
    actual = {r.customer_id: r.a for r in filter_country(clean_lines(lines)).filter(
        (F.col("invoice_date") >= F.lit(start)) & (F.col("invoice_date") < F.lit(start + dt.timedelta(weeks=13)))
    ).groupBy("customer_id").agg(F.sum(F.col("quantity") * F.col("price")).alias("a")).collect()}
    for tier in "ABCD":
        own, got = [r for r in tiered.values() if r.tier == tier], together[date, tier]
        assert got.customers == len(own)
        assert got.forecast_revenue == pytest.approx(sum(r.forecast for r in own), rel=1e-4)
        assert got.actual_revenue == pytest.approx(sum(actual.get(r.customer_id, 0.0) for r in own))
    assert len(together) == 8


def test_values_join_their_summary_and_other_horizons(spark, sf001):
    forecast = {months: {r.customer_id: r.clv for r in jobs.clv_forecast(spark, sf001, months).collect()} for months in (1, 6, 12)}
    summary = {r.customer_id: r for r in jobs.lifetime_summary(spark, sf001).collect()}
    attached = {r.customer_id: r for r in jobs.attach_clv(spark, sf001).collect()}
    assert set(attached) == set(summary) and len(attached) >= len(forecast[6]) > 20
    for i, r in attached.items():
        assert (r.recency, r["T"], r.frequency) == (summary[i].recency, summary[i]["T"], summary[i].frequency)
        assert (r.clv is None) == (summary[i].recency > summary[i]["T"]) == (i not in forecast[6])
        if r.clv is not None:
            assert r.clv == pytest.approx(forecast[6][i], rel=1e-4)
    top = {months: sorted(forecast[months], key=lambda i: (-forecast[months][i], i))[:10] for months in (1, 12)}
    got = jobs.clv_horizon_comparison(spark, sf001).collect()
    assert [r.customer_id for r in got] == top[1]
    for r in got:
        assert r.clv_x == pytest.approx(forecast[1][r.customer_id], rel=1e-4)
        assert (r.clv_y is None) == (r.customer_id not in top[12])
        assert r.clv_y is None or r.clv_y == pytest.approx(forecast[12][r.customer_id], rel=1e-4)
