"""RFM segments at many analysis dates or within many countries, in one pass.

A snapshot at date D scores the customers from the lines dated before D. Rather
than one full RFM job per date, each line is assigned the period between two
snapshot dates it falls in; per (customer, period) totals are accumulated in
date order (a window over one customer's few periods), and each cumulative
state is fanned out to the snapshots it governs, until the customer's next
active period. Quintile cuts are then found per snapshot by grouped selection.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifetide.functions.segments import segment_from_scores
from lifetide.functions.timecalc import DEFAULT_ANALYSIS_DATE, elapsed_days, ts_literal
from lifetide.operators.cleaning import clean_lines
from lifetide.operators.customers import MONEY
from lifetide.operators.grouped import bin_from_cuts, grouped_bins
from lifetide.operators.ordering import DEFAULT_ROWS_PER_BUCKET
from lifetide.runtime import keep, written_table

SEGMENT_COLUMNS = ["customer_id", "recency", "frequency", "monetary", "segment"]


def month_starts(first: dt.date, last: dt.date) -> list[dt.datetime]:
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.datetime(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def grouped_segments(metrics: DataFrame, groups: list[str],
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """rfm_segments computed within each group. Groups with fewer than two
    customers or repeated recency edges are left out."""
    metrics = keep(metrics)
    cuts = grouped_bins(
        metrics, groups, {"r": ["recency"], "f": ["frequency", "customer_id"]}, 5,
        check=["r"], rows_per_bucket=rows_per_bucket,
    )
    # One row per scored group.
    scored = metrics.join(F.broadcast(cuts), groups)
    r_score = F.lit(6) - bin_from_cuts("r", ["recency"], 5)
    f_score = bin_from_cuts("f", ["frequency", "customer_id"], 5)
    return scored.select(*groups, *SEGMENT_COLUMNS[:-1],
                         segment_from_scores(r_score, f_score).alias("segment"))


def country_metrics(clean: DataFrame, analysis_date: dt.datetime = DEFAULT_ANALYSIS_DATE) -> DataFrame:
    per_invoice = clean.groupBy("country", "customer_id", "invoice").agg(
        F.max("invoice_date").alias("last_date"),
        F.sum((F.col("quantity") * F.col("price")).cast(MONEY)).alias("spend"),
    )
    return per_invoice.groupBy("country", "customer_id").agg(
        F.max("last_date").alias("last_date"), F.count(F.lit(1)).alias("frequency"),
        F.sum("spend").alias("spend"),
    ).filter(F.col("spend") > 0).select(
        "country", "customer_id",
        elapsed_days(F.col("last_date"), ts_literal(analysis_date)).alias("recency"),
        F.col("frequency").cast("bigint"), F.col("spend").cast("double").alias("monetary"),
    )


def segments_by_country(lines: DataFrame, analysis_date: dt.datetime = DEFAULT_ANALYSIS_DATE,
                        rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    return grouped_segments(country_metrics(clean_lines(lines), analysis_date), ["country"],
                            rows_per_bucket)


def snapshot_metrics(clean: DataFrame, dates: list[dt.datetime]) -> DataFrame:
    """(snapshot, customer_id, recency, frequency, monetary) for every snapshot
    date, each from the lines dated strictly before it; spend > 0 only."""
    dates = sorted(dates)
    k = len(dates)
    period = F.lit(0)
    for d in dates:
        period = period + F.when(F.col("invoice_date") >= ts_literal(d), 1).otherwise(0)
    lines = clean.withColumn("period", period).filter(F.col("period") < k)
    per_invoice = lines.groupBy("customer_id", "invoice", "period").agg(
        F.sum((F.col("quantity") * F.col("price")).cast(MONEY)).alias("spend"),
        F.max("invoice_date").alias("last_date"),
    ).withColumn(
        "first_seen",
        F.col("period") == F.min("period").over(Window.partitionBy("customer_id", "invoice")),
    )
    per_period = per_invoice.groupBy("customer_id", "period").agg(
        F.sum("spend").alias("spend"), F.max("last_date").alias("last_date"),
        F.count_if("first_seen").alias("new_invoices"),
    )
    by_customer = Window.partitionBy("customer_id").orderBy("period")
    running = by_customer.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = per_period.select(
        "customer_id", "period",
        F.sum("spend").over(running).alias("spend"),
        F.max("last_date").over(running).alias("last_date"),
        F.sum("new_invoices").over(running).alias("frequency"),
        F.coalesce(F.lead("period").over(by_customer), F.lit(k)).alias("next_period"),
    )
    # A state holds for the snapshots after its period, up to the next active one.
    fanned = state.withColumn(
        "snap", F.explode(F.sequence(F.col("period") + 1, F.col("next_period")))
    )
    snapshot = F.element_at(F.array(*[ts_literal(d) for d in dates]), F.col("snap"))
    return fanned.filter(F.col("spend") > 0).select(
        snapshot.alias("snapshot"), "customer_id",
        elapsed_days(F.col("last_date"), snapshot).alias("recency"),
        F.col("frequency").cast("bigint"), F.col("spend").cast("double").alias("monetary"),
    )


def snapshot_segments(lines: DataFrame, dates: list[dt.datetime],
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """(snapshot, customer_id, recency, frequency, monetary, segment)."""
    return grouped_segments(snapshot_metrics(clean_lines(lines), dates), ["snapshot"],
                            rows_per_bucket)


DEFAULT_FIRST_MONTH = dt.date(2010, 2, 1)
DEFAULT_LAST_MONTH = dt.date(2011, 12, 1)


def segment_counts_by_month(lines: DataFrame, first: dt.date = DEFAULT_FIRST_MONTH,
                            last: dt.date = DEFAULT_LAST_MONTH) -> DataFrame:
    snaps = snapshot_segments(lines, month_starts(first, last))
    return snaps.groupBy(F.to_date("snapshot").alias("month_start"), "segment").agg(
        F.count(F.lit(1)).alias("customers")
    )


def segment_migration(lines: DataFrame, d1: dt.datetime = dt.datetime(2011, 6, 11),
                      d2: dt.datetime = DEFAULT_ANALYSIS_DATE) -> DataFrame:
    snaps = keep(snapshot_segments(lines, [d1, d2]))
    before = snaps.filter(F.col("snapshot") == ts_literal(d1)).select(
        "customer_id", F.col("segment").alias("from_segment"))
    after = snaps.filter(F.col("snapshot") == ts_literal(d2)).select(
        "customer_id", F.col("segment").alias("to_segment"))
    return before.join(after, "customer_id", "full_outer").groupBy(
        "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))


def segment_transition_rates(lines: DataFrame, first: dt.date = DEFAULT_FIRST_MONTH,
                             last: dt.date = DEFAULT_LAST_MONTH) -> DataFrame:
    """Month-over-month segment transition matrix, pooled over all months.

    Each customer scored at one month start and at the next gives one
    transition (from_segment, to_segment); ``rate`` is the share of the
    transitions out of ``from_segment`` that land in ``to_segment`` (staying
    included). A window over one customer's snapshots (at most one per month)
    pairs consecutive months; the matrix is a partial aggregate.
    """
    snaps = snapshot_segments(lines, month_starts(first, last))
    by_customer = Window.partitionBy("customer_id").orderBy("snapshot")
    pairs = snaps.select(
        "snapshot", F.col("segment").alias("from_segment"),
        F.lead("snapshot").over(by_customer).alias("next_snapshot"),
        F.lead("segment").over(by_customer).alias("to_segment"),
    ).filter(F.col("next_snapshot") == F.add_months("snapshot", 1))
    counts = pairs.groupBy("from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("transitions"))
    out_of = Window.partitionBy("from_segment")
    return counts.withColumn("rate", F.col("transitions") / F.sum("transitions").over(out_of))


# -- segment history ----------------------------------------------------------------

HISTORY_SCHEMA = "customer_id bigint, segment string, valid_from date, valid_to date"
_STORED_SCHEMA = HISTORY_SCHEMA + ", month date, state string"


def merge_into_history(open_intervals: DataFrame, snapshot: DataFrame,
                       month: dt.date) -> DataFrame:
    """Merge one month's (customer_id, segment) snapshot into the open intervals
    (valid_to null) of a history table.

    An open interval stays open while the segment is unchanged; a changed
    segment or an absent customer closes it at ``month``, and a new or changed
    segment opens one from ``month``. Returns the month's rows tagged ``state``:
    ``closed`` for the intervals that ended at ``month`` and ``open`` for the
    intervals open after it. Closed intervals never change again, so only the
    open ones (at most one per customer) are read by the next month's merge.
    The join is computed once; each joined row emits its one or two intervals.
    """
    m = F.lit(month).cast("date")
    open_ = open_intervals.select("customer_id", "segment", "valid_from")
    snap = snapshot.select("customer_id", F.col("segment").alias("new_segment"))
    j = open_.join(snap, "customer_id", "full_outer")
    has_open = F.col("segment").isNotNull()
    has_new = F.col("new_segment").isNotNull()
    same = has_open & has_new & (F.col("segment") == F.col("new_segment"))
    no_date = F.lit(None).cast("date")

    def interval(cond, segment, valid_from, valid_to, state):
        return F.when(cond, F.struct(
            segment.alias("segment"), valid_from.alias("valid_from"),
            valid_to.alias("valid_to"), F.lit(state).alias("state")))

    out = F.filter(F.array(
        interval(same, F.col("segment"), F.col("valid_from"), no_date, "open"),
        interval(has_open & ~same, F.col("segment"), F.col("valid_from"), m, "closed"),
        interval(has_new & ~same, F.col("new_segment"), m, no_date, "open"),
    ), lambda e: e.isNotNull())
    return j.select("customer_id", F.inline(out))


def _versions(folder: str) -> str:
    return os.path.join(folder, "versions")


def _merged_months(spark, folder: str) -> list[dt.date]:
    merged = written_table(spark, os.path.join(folder, "merged_months"))
    return sorted(r["month"] for r in merged.collect()) if merged is not None else []


def _stored(spark, folder: str, months: list[dt.date]) -> DataFrame:
    """Stored rows of the logged months; rows of a month whose merge stopped
    before it was logged are left out (the month's partition filter prunes them)."""
    return spark.read.schema(_STORED_SCHEMA).option("basePath", _versions(folder)).parquet(
        _versions(folder)).filter(F.col("month").isin(*[F.lit(m) for m in months]))


def history_table(spark, folder: str):
    """The latest committed history kept under ``folder``: (history DataFrame
    or None, months already merged). The history is every logged month's
    closed intervals plus the open intervals after the last logged month."""
    months = _merged_months(spark, folder)
    if not months:
        return None, []
    rows = _stored(spark, folder, months).filter(
        (F.col("state") == "closed") | (F.col("month") == F.lit(months[-1])))
    return rows.select(*[c.split()[0] for c in HISTORY_SCHEMA.split(", ")]), months


def merge_month(spark, folder: str, snapshot: DataFrame, month: dt.date) -> None:
    """Merge one month into the history under ``folder``, once: a month already
    merged (or older than the last one) is skipped, so reruns change nothing.
    The month's rows are written first and the month logged after them, so a
    stop between the two leaves the last logged version in force, and a rerun
    overwrites the unlogged rows."""
    months = _merged_months(spark, folder)
    if months and month <= months[-1]:
        return
    if months:
        open_intervals = _stored(spark, folder, [months[-1]]).filter(F.col("state") == "open")
    else:
        open_intervals = spark.createDataFrame([], HISTORY_SCHEMA)
    merged = merge_into_history(open_intervals, snapshot, month)
    merged.write.mode("overwrite").partitionBy("state").parquet(
        os.path.join(_versions(folder), f"month={month.isoformat()}"))
    spark.createDataFrame([(month,)], "month date").write.mode("append").parquet(
        os.path.join(folder, "merged_months"))


def build_segment_history(lines: DataFrame, folder: str, first: dt.date = DEFAULT_FIRST_MONTH,
                          last: dt.date = DEFAULT_LAST_MONTH) -> DataFrame:
    """Monthly snapshots merged in date order into the history under ``folder``.
    Months without a snapshot (repeated edges, under two customers) are skipped
    and break no run."""
    spark = lines.sparkSession
    snaps = keep(snapshot_segments(lines, month_starts(first, last)).select(
        F.to_date("snapshot").alias("month"), "customer_id", "segment"))
    present = sorted(r["month"] for r in snaps.select("month").distinct().collect())
    for month in present:
        merge_month(spark, folder, snaps.filter(F.col("month") == F.lit(month)), month)
    history, _ = history_table(spark, folder)
    return history if history is not None else spark.createDataFrame([], HISTORY_SCHEMA)


def segment_runs(snapshots: DataFrame) -> DataFrame:
    """The same history computed at once from (month, customer_id, segment):
    runs of consecutive snapshot months with one segment (gaps and islands)."""
    months = snapshots.select("month").distinct()
    idx = Window.orderBy("month")  # one row per snapshot month
    numbered = months.withColumn("i", F.row_number().over(idx)).withColumn(
        "next_month", F.lead("month").over(idx))
    rows = snapshots.join(F.broadcast(numbered), "month")
    w = Window.partitionBy("customer_id").orderBy("i")
    brk = (
        (F.lag("i").over(w).isNull()) | (F.lag("i").over(w) != F.col("i") - 1)
        | (F.lag("segment").over(w) != F.col("segment"))
    )
    runs = rows.withColumn("run", F.sum(brk.cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return runs.groupBy("customer_id", "run").agg(
        F.first("segment").alias("segment"), F.min("month").alias("valid_from"),
        F.max_by("next_month", "i").alias("valid_to"),
    ).drop("run")


def _sqlref():
    from lifetide import sqlref

    return sqlref


RFM_SEGMENTS_BY_COUNTRY_SQL = _sqlref().grouped_segments_sql(
    f"""SELECT country, customer_id,
       CAST(floor(date_diff('microsecond', max(invoice_date), TIMESTAMP '2011-12-11 00:00:00')
                  / 86400000000) AS BIGINT) AS recency,
       count(DISTINCT invoice) AS frequency, sum(quantity * price) AS monetary
FROM ({_sqlref().CLEAN_LINES}) GROUP BY country, customer_id HAVING sum(quantity * price) > 0""",
    "country",
)

_MONTHLY_SNAPSHOTS_SQL = _sqlref().grouped_segments_sql(
    _sqlref().snapshot_metrics_sql(_sqlref().month_start_literals()), "snapshot")

SEGMENT_COUNTS_BY_MONTH_SQL = f"""
SELECT CAST(snapshot AS DATE) AS month_start, segment, count(*) AS customers
FROM ({_MONTHLY_SNAPSHOTS_SQL}) GROUP BY ALL"""

_MIGRATION_SNAPSHOTS_SQL = _sqlref().grouped_segments_sql(
    _sqlref().snapshot_metrics_sql(["2011-06-11 00:00:00", "2011-12-11 00:00:00"]), "snapshot")

SEGMENT_MIGRATION_SQL = f"""
WITH s AS ({_MIGRATION_SNAPSHOTS_SQL}),
a AS (SELECT customer_id, segment AS from_segment FROM s WHERE snapshot = TIMESTAMP '2011-06-11'),
b AS (SELECT customer_id, segment AS to_segment FROM s WHERE snapshot = TIMESTAMP '2011-12-11')
SELECT from_segment, to_segment, count(*) AS customers
FROM a FULL OUTER JOIN b USING (customer_id) GROUP BY ALL"""

SEGMENT_TRANSITION_RATES_SQL = f"""
WITH s AS ({_MONTHLY_SNAPSHOTS_SQL}),
p AS (SELECT snapshot, segment AS from_segment,
             lead(snapshot) OVER w AS next_snapshot, lead(segment) OVER w AS to_segment
      FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY snapshot)),
c AS (SELECT from_segment, to_segment, count(*) AS transitions FROM p
      WHERE next_snapshot = snapshot + INTERVAL 1 MONTH GROUP BY ALL)
SELECT from_segment, to_segment, transitions,
       transitions / sum(transitions) OVER (PARTITION BY from_segment) AS rate
FROM c"""

SEGMENT_HISTORY_MERGE_SQL = f"""
WITH s AS (SELECT CAST(snapshot AS DATE) AS month, customer_id, segment
           FROM ({_MONTHLY_SNAPSHOTS_SQL})),
mo AS (SELECT month, row_number() OVER (ORDER BY month) AS i,
              lead(month) OVER (ORDER BY month) AS nxt FROM (SELECT DISTINCT month FROM s)),
r AS (SELECT s.*, i, nxt FROM s JOIN mo USING (month)),
b AS (SELECT r.*, CASE WHEN lag(i) OVER w IS NULL OR lag(i) OVER w <> i - 1
                         OR lag(segment) OVER w <> segment THEN 1 ELSE 0 END AS brk
      FROM r WINDOW w AS (PARTITION BY customer_id ORDER BY i)),
g AS (SELECT b.*, sum(brk) OVER (PARTITION BY customer_id ORDER BY i
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM b)
SELECT customer_id, any_value(segment) AS segment, min(month) AS valid_from,
       arg_max_null(nxt, i) AS valid_to
FROM g GROUP BY customer_id, run"""
