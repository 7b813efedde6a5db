"""Scoring formulas at fixed parameters and the distributed fits."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lifetide.functions import models
from lifetide.functions.models import BgNbdParams, GammaGammaParams
from lifetide.operators.fitting import bgnbd_fit, gamma_gamma_fit
from lifetide.plans import clv
from lifetide.sources.tables import invoice_lines

from .conftest import data_root

BG = BgNbdParams(0.243, 4.414, 0.793, 2.426)
GG = GammaGammaParams(6.25, 3.74, 15.44)


def _one(spark, col, x=2, t_x=30.43, T=38.86, m=22.35):
    df = spark.createDataFrame([(x, float(t_x), float(T), float(m))],
                               "frequency long, recency double, T double, monetary double")
    return df.select(col.alias("v")).first()["v"]


def test_expected_purchases_worked_example(spark):
    for t, want in ((1, 0.037448), (4, 0.147334), (39, 1.226028)):
        assert _one(spark, models.expected_purchases(BG, t)) == pytest.approx(want, abs=5e-7)
    assert _one(spark, models.expected_purchases(BG, 0)) == 0.0


def test_expected_average_profit_and_clv_worked_example(spark):
    assert _one(spark, models.expected_average_profit(GG)) == pytest.approx(24.663714, abs=5e-7)
    for months, want in ((1, 3.900875), (6, 20.600636), (12, 36.289211)):
        assert _one(spark, models.discounted_clv(BG, GG, months)) == pytest.approx(want, abs=5e-6)


def test_expected_purchases_is_continuous_at_a_equal_one(spark):
    vals = [_one(spark, models.expected_purchases(BgNbdParams(0.9, 11.0, a, 2.0), 5.0), 3, 10, 20)
            for a in (1 - 1e-7, 1.0, 1 + 1e-7)]
    assert vals[0] == pytest.approx(vals[1], rel=1e-6)
    assert vals[2] == pytest.approx(vals[1], rel=1e-6)


def test_expected_purchases_grows_with_time_and_p_alive_in_range(spark):
    e = [_one(spark, models.expected_purchases(BG, t)) for t in (1, 4, 13, 52, 200)]
    assert all(a < b for a, b in zip(e, e[1:]))
    p_last = _one(spark, models.probability_alive(BG), t_x=38.86)
    p_early = _one(spark, models.probability_alive(BG), t_x=5.0)
    assert 0 < p_early < p_last <= 1


def test_profit_fails_when_mean_spend_is_undefined(spark):
    with pytest.raises(Exception, match="p\\*x \\+ q <= 1"):
        _one(spark, models.expected_average_profit(GammaGammaParams(0.1, 0.5, 2.0)), x=2)


@pytest.fixture(scope="module")
def summary(spark):
    folder = os.path.join(data_root(), "sf0.01")
    return clv.keep(clv.valid_for_models(clv.country_summary_table(invoice_lines(spark, folder))))


def _objectives(rows):
    x = np.array([r["frequency"] for r in rows], float)
    tx = np.array([r["recency"] for r in rows])
    T = np.array([r["T"] for r in rows])
    m = np.array([r["monetary"] for r in rows])
    S = T.max()
    lg = np.vectorize(math.lgamma)

    def bg(th):
        r, A, a, b = np.exp(th)
        ll = (lg(r + x) - lg(r) + r * np.log(A) + lg(a + b) + lg(b + x) - lg(b) - lg(a + b + x)
              + np.log((A + T / S) ** -(r + x) + a / (b + x - 1) * (A + tx / S) ** -(r + x)))
        return -ll.mean() + 0.001 * np.sum(np.exp(th) ** 2)

    def gg(th):
        p, q, v = np.exp(th)
        ll = (lg(p * x + q) - lg(p * x) - lg(q) + q * np.log(v) + (p * x - 1) * np.log(m)
              + p * x * np.log(x) - (p * x + q) * np.log(v + x * m))
        return -ll.mean() + 0.01 * np.sum(np.exp(th) ** 2)

    return bg, gg, S


def _is_local_minimum(f, th):
    f0 = f(th)
    grad = np.array([(f(th + 1e-5 * e) - f(th - 1e-5 * e)) / 2e-5 for e in np.eye(th.size)])
    assert np.max(np.abs(grad)) < 1e-5
    rng = np.random.default_rng(0)
    for _ in range(100):
        d = rng.normal(size=th.size)
        assert f(th + 1e-3 * d / np.linalg.norm(d)) >= f0 - 1e-12


def test_fits_reach_the_penalised_minimum(summary):
    rows = summary.collect()
    bg_obj, gg_obj, S = _objectives(rows)
    bg, n = bgnbd_fit(summary)
    assert n == len(rows)
    _is_local_minimum(bg_obj, np.log([bg.r, bg.alpha / S, bg.a, bg.b]))
    gg, _ = gamma_gamma_fit(summary)
    _is_local_minimum(gg_obj, np.log([gg.p, gg.q, gg.v]))


def test_fit_ignores_row_order_and_partitioning(summary):
    a, _ = bgnbd_fit(summary)
    b, _ = bgnbd_fit(summary.repartition(3, "customer_id").orderBy("monetary"))
    for f in ("r", "alpha", "a", "b"):
        assert getattr(b, f) == pytest.approx(getattr(a, f), rel=1e-6)


def test_empty_input_fails(spark):
    empty = spark.createDataFrame([], "customer_id long, recency double, T double, frequency long, monetary double")
    with pytest.raises(ValueError):
        bgnbd_fit(empty)


def test_parameters_as_columns_give_the_literal_values(spark):
    rows = [(2, 30.43, 38.86, 22.35), (1, 0.0, 12.0, 5.0), (7, 50.0, 51.0, 80.0)]
    df = spark.createDataFrame(rows, "frequency long, recency double, T double, monetary double")
    params = df.select(
        "*", F.lit(BG.r).alias("r"), F.lit(BG.alpha).alias("alpha"), F.lit(BG.a).alias("a"),
        F.lit(BG.b).alias("b"), F.lit(GG.p).alias("p"), F.lit(GG.q).alias("q"),
        F.lit(GG.v).alias("v"), F.lit(1.0).alias("one"),
    )
    bg_col = BgNbdParams(F.col("r"), F.col("alpha"), F.col("a"), F.col("b"))
    gg_col = GammaGammaParams(F.col("p"), F.col("q"), F.col("v"))
    at_one = BgNbdParams(0.9, 11.0, 1.0, 2.0)
    at_one_col = BgNbdParams(F.lit(0.9), F.lit(11.0), F.col("one"), F.lit(2.0))
    got = params.select(
        models.discounted_clv(bg_col, gg_col, 6).alias("c1"),
        models.discounted_clv(BG, GG, 6).alias("c2"),
        models.probability_alive(bg_col).alias("p1"), models.probability_alive(BG).alias("p2"),
        models.expected_purchases(at_one_col, 5.0).alias("e1"),
        models.expected_purchases(at_one, 5.0).alias("e2"),
    ).collect()
    for r in got:
        assert r["c1"] == pytest.approx(r["c2"], rel=1e-12)
        assert r["p1"] == pytest.approx(r["p2"], rel=1e-12)
        assert r["e1"] == pytest.approx(r["e2"], rel=1e-12)


def test_forecast_by_country_matches_the_one_country_forecast(spark):
    lines = invoice_lines(spark, os.path.join(data_root(), "sf0.01"))
    # A low threshold brings several countries into the same fitting jobs.
    by_country = clv.keep(clv.clv_forecast_by_country(lines, min_customers=5))
    got = {r["customer_id"]: r for r in
           by_country.filter(F.col("country") == clv.DEFAULT_COUNTRY).collect()}
    want = {r["customer_id"]: r for r in clv.clv_forecast(lines, tiers=True).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        assert got[k]["clv"] == pytest.approx(w["clv"], rel=1e-5)
        assert got[k]["scaled_clv"] == pytest.approx(w["scaled_clv"], rel=1e-5, abs=1e-6)
        assert got[k]["segment"] == w["segment"]
    counts = by_country.groupBy("country").count().collect()
    assert len(counts) >= 2
    assert all(c["count"] >= 5 for c in counts)
    scaled = by_country.groupBy("country").agg(F.min("scaled_clv"), F.max("scaled_clv")).collect()
    assert all(r[1] == 0.0 and r[2] == pytest.approx(100.0) for r in scaled)
