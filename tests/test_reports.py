"""Approximate reports within their error bounds, sinks round trips, and the
segment history merge against its one-pass definition."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from lifetide.operators import approximate, profiling
from lifetide.operators.cleaning import clean_lines
from lifetide.operators.customers import rfm_metrics
from lifetide.plans import snapshots
from lifetide.sources.tables import invoice_lines

from .conftest import data_root


def _lines(spark, name="sf0.01"):
    return invoice_lines(spark, os.path.join(data_root(), name))


def test_approx_distinct_counts_within_bounds(spark):
    lines = _lines(spark)
    exact = {r[0]: r[1] for r in clean_lines(lines).groupBy("country").agg(
        F.count_distinct("customer_id")).collect()}
    approx = {r[0]: r[1] for r in approximate.distinct_customers_by_country(lines).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= (1 if n <= 100 else 0.05 * n)


def test_only_lines_that_come_again_are_grouped_whole(spark, sf001):
    line = invoice_lines(spark, sf001).limit(1)
    made_up = line.drop("price", "invoice").crossJoin(spark.createDataFrame(
        [("a", float("nan")), ("a", float("nan")), ("b", 0.0), ("b", -0.0), (None, None), (None, None), (None, 1.0), ("a", 1.0)],
        "invoice string, price double"))
    found = profiling.duplicate_lines(made_up)
    assert sorted((str(r.invoice), str(r.price), r.copies) for r in found.collect()) == [("None", "None", 2), ("a", "nan", 2), ("b", "0.0", 2)]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()


def test_approx_quantiles_rank_bound(spark):
    lines = _lines(spark)
    clean = clean_lines(lines)
    n = clean.count()
    values = {c: sorted(r[0] for r in clean.select(F.col(c).cast("double")).collect())
              for c in ("quantity", "price")}
    for r in approximate.line_quantiles(lines).collect():
        vs = values[r["column_name"]]
        lo = sum(v < r["value"] for v in vs)
        hi = sum(v <= r["value"] for v in vs)
        target = r["p"] * n
        assert r["value"] in vs
        assert lo - 0.001 * n <= target <= hi + 0.001 * n


def test_incremental_history_equals_runs(spark):
    lines = _lines(spark, "sf0.001")
    root = tempfile.mkdtemp(prefix="history-")
    hist = snapshots.build_segment_history(lines, root)
    # Rerunning every month changes nothing.
    again = snapshots.build_segment_history(lines, root)
    snaps = snapshots.snapshot_segments(lines, snapshots.month_starts(
        snapshots.DEFAULT_FIRST_MONTH, snapshots.DEFAULT_LAST_MONTH)).select(
        F.to_date("snapshot").alias("month"), "customer_id", "segment")
    runs = snapshots.segment_runs(snaps)
    cols = ["customer_id", "segment", "valid_from", "valid_to"]
    rows = sorted(tuple(r) for r in runs.select(*cols).collect())
    assert sorted(tuple(r) for r in hist.select(*cols).collect()) == rows
    assert sorted(tuple(r) for r in again.select(*cols).collect()) == rows


def test_history_merge_survives_a_stop_before_the_month_is_logged(spark):
    root = tempfile.mkdtemp(prefix="history-")
    m1, m2, m3 = dt.date(2011, 1, 1), dt.date(2011, 2, 1), dt.date(2011, 3, 1)

    def snap(rows):
        return spark.createDataFrame(rows, "customer_id bigint, segment string")

    def hist():
        h, months = snapshots.history_table(spark, root)
        return sorted(tuple(r) for r in h.collect()), months

    snapshots.merge_month(spark, root, snap([(1, "champions"), (2, "at_risk")]), m1)
    snapshots.merge_month(spark, root, snap([(1, "champions"), (3, "new_customers")]), m2)
    want = [(1, "champions", m1, None), (2, "at_risk", m1, m2), (3, "new_customers", m2, None)]
    assert hist() == (want, [m1, m2])
    # A merge of m3 that wrote its rows but stopped before logging the month.
    open_m2 = snapshots.history_table(spark, root)[0].filter("valid_to IS NULL")
    snapshots.merge_into_history(open_m2, snap([(9, "hibernating")]), m3).write.partitionBy(
        "state").parquet(os.path.join(root, "versions", f"month={m3.isoformat()}"))
    assert hist() == (want, [m1, m2])
    # Rerunning a merged month changes nothing; the rerun of m3 replaces the rows.
    snapshots.merge_month(spark, root, snap([(5, "loyal_customers")]), m2)
    assert hist() == (want, [m1, m2])
    snapshots.merge_month(spark, root, snap([(1, "loyal_customers")]), m3)
    assert hist() == ([(1, "champions", m1, m3), (1, "loyal_customers", m3, None),
                       (2, "at_risk", m1, m2), (3, "new_customers", m2, m3)], [m1, m2, m3])
