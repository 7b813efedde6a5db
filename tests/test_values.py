"""Scales, tiers and segment names against values worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lifetide.functions import segments
from lifetide.plans import clv

FORECAST = "customer_id long, recency double, T double, frequency long, monetary double, clv double"


@pytest.fixture(scope="module")
def forecast(spark):
    return spark.createDataFrame([(i, 1.0, 2.0, i, 10.0 * i, v) for i, v in enumerate([5.0, 15.0, 25.0, 45.0, 105.0], 1)], FORECAST)


def test_scale(spark, forecast):
    assert [r.scaled_clv for r in clv.min_max_scale(forecast).orderBy("customer_id").collect()] == [0, 10, 20, 40, 100]
    same = forecast.selectExpr("customer_id", "7D clv")
    assert {r.scaled_clv for r in clv.min_max_scale(same).collect()} == {0.0}


def test_tiers_and_their_profile(forecast):
    # Edges are 0, 10, 20, 40 and 100; a value at an edge takes the lower tier.
    tiered = clv.value_tiers(clv.min_max_scale(forecast))
    assert [r.segment for r in tiered.orderBy("customer_id").collect()] == ["D", "D", "C", "B", "A"]
    profile = [(r.segment, r.customers, r.monetary_mean, r.clv_sum, r.scaled_clv_mean) for r in clv.tier_profile(tiered).collect()]
    assert profile == [("A", 1, 50, 105, 100), ("B", 1, 40, 45, 40), ("C", 1, 30, 25, 20), ("D", 2, 15, 20, 5)]


def test_top_customers_break_ties_by_id(spark):
    rows = spark.createDataFrame([(3, 9.0, 1.0), (2, 9.0, 1.0), (1, 4.0, 0.5), (4, 10.0, 2.0)], "customer_id long, clv double, scaled_clv double")
    assert [r.customer_id for r in clv.top_customers(rows, 3).collect()] == [4, 2, 3]


def test_every_segment_code(spark):
    # Rows: recency score 1 to 5; columns: frequency score 1 to 5.
    names = [
        ["hibernating", "hibernating", "at_risk", "at_risk", "cant_loose"],
        ["hibernating", "hibernating", "at_risk", "at_risk", "cant_loose"],
        ["about_to_sleep", "about_to_sleep", "need_attention", "loyal_customers", "loyal_customers"],
        ["promising", "potential_loyalists", "potential_loyalists", "loyal_customers", "loyal_customers"],
        ["new_customers", "potential_loyalists", "potential_loyalists", "champions", "champions"],
    ]
    scores = spark.createDataFrame([(r, f) for r in range(1, 6) for f in range(1, 6)], "r int, f int")
    found = {(x.r, x.f): x.segment for x in scores.withColumn("segment", segments.segment_from_scores(F.col("r"), F.col("f"))).collect()}
    assert found == {(r, f): names[r - 1][f - 1] for r in range(1, 6) for f in range(1, 6)}
