"""Distributed order statistics, rank and quantile bins against plain sorting."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lifetide.operators.ordering import (
    exact_quantiles_many,
    global_rank,
    order_statistics_many,
    quantile_bins,
)


def _values(seed=7, n=700):
    rng = random.Random(seed)
    # Made-up values with a heavy repeated value (a third of rows) and ties.
    return [(i, 1 if i % 3 == 0 else rng.randint(0, 60)) for i in range(n)]


@pytest.mark.parametrize("rows_per_bucket", [10_000, 37, 5])
def test_order_statistics_match_sorting(spark, rows_per_bucket):
    rows = _values()
    df = spark.createDataFrame(rows, "id long, v long").repartition(5)
    positions = [0, 1, 233, 234, 350, 699]
    got_v, got_pair = order_statistics_many(
        df, [(["v"], positions), (["v", "id"], positions)], rows_per_bucket=rows_per_bucket)
    by_v = sorted(v for _, v in rows)
    by_pair = sorted((v, i) for i, v in rows)
    for p in positions:
        assert got_v[p] == (by_v[p],)
        assert got_pair[p] == by_pair[p]


@pytest.mark.parametrize("rows_per_bucket", [10_000, 23])
def test_global_rank_is_row_number(spark, rows_per_bucket):
    rows = _values(3, 300)
    df = spark.createDataFrame(rows, "id long, v long").repartition(4)
    ranked = global_rank(df, ["v", "id"], "k", rows_per_bucket).collect()
    want = {i: k for k, (v, i) in enumerate(sorted((v, i) for i, v in rows), start=1)}
    assert {r["id"]: r["k"] for r in ranked} == want


def test_quantiles_interpolate_like_numpy(spark):
    values = [1.0, 2.0, 3.0, 4.0]
    df = spark.createDataFrame([(v,) for v in values] + [(None,), (float("nan"),)], "x double")
    got = exact_quantiles_many(df, ["x"], [0.25, 0.5, 0.0, 1.0])["x"]
    assert got == {0.25: 1.75, 0.5: 2.5, 0.0: 1.0, 1.0: 4.0}
    rng = np.random.default_rng(1)
    data = rng.integers(0, 50, 501).astype(float)
    df = spark.createDataFrame([(float(v),) for v in data], "x double")
    probs = [0.01, 0.2, 0.5, 0.99]
    got = exact_quantiles_many(df, ["x"], probs, rows_per_bucket=40)["x"]
    for p in probs:
        assert got[p] == pytest.approx(float(np.quantile(data, p)), rel=1e-12)


def test_rank_bins_of_seven_equal_frequencies(spark):
    df = spark.createDataFrame([(i, 3) for i in range(7)], "customer_id long, frequency long")
    bins = quantile_bins(df, ["frequency", "customer_id"], 5)
    got = sorted((r["customer_id"], r["b"]) for r in df.select(
        "customer_id", bins.bin(df).alias("b")).collect())
    assert [b for _, b in got] == [1, 1, 2, 3, 4, 5, 5]


def test_rank_bins_follow_integer_formula(spark):
    for n in (2, 3, 11, 64):
        df = spark.createDataFrame([(i, i % 4) for i in range(n)], "customer_id long, frequency long")
        bins = quantile_bins(df, ["frequency", "customer_id"], 5, rows_per_bucket=7)
        order = sorted(range(n), key=lambda i: (i % 4, i))
        rank = {cid: k for k, cid in enumerate(order, start=1)}
        for r in df.select("customer_id", bins.bin(df).alias("b")).collect():
            k = rank[r["customer_id"]]
            assert r["b"] == max(1, -(-5 * (k - 1) // (n - 1)))


def test_value_bins_close_on_the_right_and_detect_repeats(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 6, 7, 8, 9, 10]], "x double")
    bins = quantile_bins(df, "x", 5)
    assert not bins.repeated
    got = [r["b"] for r in df.orderBy("x").select(bins.bin(df).alias("b")).collect()]
    # Edges 1, 2.8, 4.6, 6.4, 8.2, 10: a value equal to an edge stays below it.
    assert got == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    same = spark.createDataFrame([(1.0,)] * 5 + [(2.0,)], "x double")
    assert quantile_bins(same, "x", 5).repeated
