"""The streamed change feed: restart after a stop, and agreement with the
batch definition of the current lines."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from lifetide.operators import feed as feed_ops
from lifetide.plans import feed as feed_tables
from lifetide.streaming import feed as feed_stream

from .conftest import data_root


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_resumes_without_loss_or_double_apply(spark):
    feed = spark.read.parquet(os.path.join(data_root(), "sf0.001", "line_feed.parquet"))
    src = tempfile.mkdtemp(prefix="feed-src-")
    root = tempfile.mkdtemp(prefix="feed-out-")
    parts = feed.withColumn("_p", F.pmod(F.col("event_id"), 4))
    for p in range(4):
        parts.filter(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(
            os.path.join(src, f"part{p}"))

    def files():
        out = []
        for p in range(4):
            d = os.path.join(src, f"part{p}")
            out += [os.path.join(d, f) for f in os.listdir(d) if f.endswith(".parquet")]
        return out

    landing = tempfile.mkdtemp(prefix="feed-landing-")
    derived = {"daily_revenue": feed_tables.daily_revenue, "customers": feed_tables.customer_totals}
    # First run sees half the files, as if the job stopped there.
    for f in files()[:2]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    feed_stream.run_feed(spark, landing, root, derived, max_files_per_trigger=1)
    for f in files()[2:]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    feed_stream.run_feed(spark, landing, root, derived, max_files_per_trigger=1)
    # A rerun with nothing new changes nothing.
    feed_stream.run_feed(spark, landing, root, derived, max_files_per_trigger=1)

    want = feed_ops.current_lines(feed)
    assert _rows(feed_stream.current_lines(spark, root)) == _rows(want)
    assert _rows(feed_stream.latest_derived(spark, root, "daily_revenue", "day")) == _rows(
        feed_tables.daily_revenue(want))
    assert _rows(feed_stream.latest_derived(spark, root, "customers", "customer_id")) == _rows(
        feed_tables.customer_totals(want))


def test_late_update_beats_earlier_insert(spark):
    schema = feed_stream.FEED_SCHEMA
    import datetime as dt

    t = dt.datetime(2011, 1, 1)
    # Made-up events: the update (id 2) arrives before its insert (id 1);
    # a repeated delivery of event 3 deletes another line.
    rows = [
        (2, t, "update", "900001", 1, "1", "A", 5, t, 2.0, 7, "X"),
        (1, t + dt.timedelta(days=40), "insert", "900001", 1, "1", "A", 1, t, 2.0, 7, "X"),
        (4, t, "insert", "900001", 2, "2", "B", 1, t, 1.0, 7, "X"),
        (3, t, "delete", "900001", 2, None, None, None, None, None, None, None),
        (5, t, "insert", "900001", 3, "3", "C", 1, t, 1.0, 7, "X"),
        (5, t + dt.timedelta(hours=1), "insert", "900001", 3, "3", "C", 1, t, 1.0, 7, "X"),
    ]
    cur = feed_ops.current_lines(spark.createDataFrame(rows, schema))
    got = {(r["line_no"], r["quantity"], r["last_event_id"]) for r in cur.collect()}
    assert got == {(1, 5, 2), (2, 1, 4), (3, 1, 5)}
    dedup = feed_ops.distinct_events(spark.createDataFrame(rows, schema))
    assert dedup.count() == 5
    assert dedup.filter("event_id = 5").first()["arrived_at"] == t


def test_only_touched_customers_and_days_are_made_anew(spark):
    import datetime as dt

    t = dt.datetime(2011, 1, 1)
    # Made-up events: line 1 moves from customer 7 to 8 and to the next day, line 2 stays with customer 9.
    event = lambda i, op, line, customer, days: (i, t, op, "900001", line, "1", "A", 5, t + dt.timedelta(days=days), 2.0, customer, "X")
    log = spark.createDataFrame([event(1, "insert", 1, 7, 0), event(2, "insert", 2, 9, 0), event(3, "insert", 3, 8, 5), event(4, "update", 1, 8, 1)], feed_stream.FEED_SCHEMA)
    changed = log.filter("event_id = 4")
    totals = {r.customer_id: (r.frequency, r.monetary, r._live) for r in feed_ops.changed_rows(feed_tables.customer_totals, log, changed).collect()}
    assert totals == {7: (None, None, False), 8: (1, 20.0, True)}
    days = {r.day.day: (r.lines, r._live) for r in feed_ops.changed_rows(feed_tables.daily_revenue, log, changed).collect()}
    assert days == {1: (1, True), 2: (1, True)}
