"""Runnable jobs: each reads the tables of a data folder and returns its result.

Every function takes ``(spark, folder)`` plus keyword parameters with the
library's defaults, so a scheduler can call any of them the same way.
Jobs that write tables put them under the folder given as ``out`` or, when it is
not given, in a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifetide.functions.timecalc import DEFAULT_ANALYSIS_DATE
from lifetide.functions import models
from lifetide.operators import cleaning, fitting, profiling, reports
from lifetide.operators.cleaning import DEFAULT_COUNTRY
from lifetide.operators.customers import rfm_metrics as _rfm_metrics
from lifetide.operators import approximate
from lifetide.operators import feed as feed_ops
from lifetide.operators.fitting import bgnbd_fit_many
from lifetide.plans import backtest, baskets, cancellations, clv, customer_table, rfm, snapshots, targets
from lifetide.plans import feed as feed_tables
from lifetide.streaming import feed as feed_stream
from lifetide.runtime import keep, new_run_dir
from lifetide.sources import published, sinks, workbook
from lifetide.sources.tables import invoice_lines, line_feed, model_params, read_table, sheet_rows

DEFAULT_PROBS = [0.01, 0.25, 0.5, 0.75, 0.99]


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return invoice_lines(spark, folder)


# -- line-level cleaning -------------------------------------------------------

def drop_incomplete_rows(spark, folder):
    return cleaning.drop_incomplete_rows(_lines(spark, folder))


def drop_cancellations(spark, folder):
    return cleaning.drop_cancellations(_lines(spark, folder))


def keep_positive_quantity(spark, folder):
    return cleaning.keep_positive_quantity(_lines(spark, folder))


def keep_positive_price(spark, folder):
    return cleaning.keep_positive_price(_lines(spark, folder))


def filter_country(spark, folder, country: str = DEFAULT_COUNTRY):
    return cleaning.filter_country(_lines(spark, folder), country)


def line_totals(spark, folder):
    return cleaning.add_line_total(_lines(spark, folder))


def clean_transactions(spark, folder, out: str | None = None):
    """Writes the cleaned lines as a Parquet table and returns it."""
    path = out or new_run_dir(spark, "clean_transactions")
    cleaning.clean_transactions(_lines(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def exact_quantiles(spark, folder, probs=DEFAULT_PROBS):
    from lifetide.operators.ordering import exact_quantiles_many

    clean = keep(cleaning.clean_lines(_lines(spark, folder)).select("quantity", "price"))
    qs = exact_quantiles_many(clean, ["quantity", "price"], list(probs))
    rows = [(c, float(p), qs[c][p]) for c in ("quantity", "price") for p in probs]
    return spark.createDataFrame(rows, "column_name string, p double, value double")


def outlier_bounds(spark, folder, country: str = DEFAULT_COUNTRY):
    lines = keep(cleaning.filter_country(cleaning.clean_lines(_lines(spark, folder)), country)
                 .select("quantity", "price"))
    bounds = cleaning.outlier_bounds(lines)
    rows = [(c, *bounds[c]) for c in ("quantity", "price")]
    return spark.createDataFrame(
        rows, "column_name string, q01 double, q99 double, low double, up double"
    )


def cap_outliers(spark, folder, country: str = DEFAULT_COUNTRY):
    lines = cleaning.filter_country(cleaning.clean_lines(_lines(spark, folder)), country)
    capped = cleaning.cap_outliers(lines, cleaning.outlier_bounds(keep(lines.select("quantity", "price"))))
    return cleaning.add_line_total(capped)


def cleaning_rule_counts(spark, folder):
    return cleaning.cleaning_rule_counts(_lines(spark, folder))


# -- profiling -------------------------------------------------------------------

def describe_columns(spark, folder):
    return profiling.describe_columns(keep(_lines(spark, folder).select(*profiling.NUMERIC_COLUMNS)))


def null_counts(spark, folder):
    return profiling.null_counts(_lines(spark, folder))


def distinct_products(spark, folder):
    return profiling.distinct_products(_lines(spark, folder))


def product_value_counts(spark, folder):
    return profiling.product_value_counts(_lines(spark, folder))


def product_line_counts(spark, folder):
    return profiling.product_line_counts(_lines(spark, folder))


def top_products(spark, folder, k: int = 5):
    return profiling.top_products(_lines(spark, folder), k)


def latest_invoice_date(spark, folder):
    return profiling.latest_invoice_date(_lines(spark, folder))


def duplicate_lines(spark, folder):
    return profiling.duplicate_lines(_lines(spark, folder))


def description_variants(spark, folder):
    return profiling.description_variants(_lines(spark, folder))


# -- reports ---------------------------------------------------------------------

def country_summary(spark, folder):
    return reports.country_summary(_lines(spark, folder))


def invoice_totals(spark, folder):
    return reports.invoice_totals(_lines(spark, folder))


def monthly_revenue_by_country(spark, folder):
    return reports.monthly_revenue_by_country(_lines(spark, folder))


def product_revenue_ranking(spark, folder):
    return reports.product_revenue_ranking(_lines(spark, folder))


def cohort_retention(spark, folder):
    return reports.cohort_retention(_lines(spark, folder))


def cancellation_summary(spark, folder):
    return reports.cancellation_summary(_lines(spark, folder))


# -- RFM -------------------------------------------------------------------------

def rfm_metrics(spark, folder, analysis_date: dt.datetime = DEFAULT_ANALYSIS_DATE):
    return _rfm_metrics(cleaning.clean_lines(_lines(spark, folder)), analysis_date)


def frequency_rank(spark, folder, analysis_date: dt.datetime = DEFAULT_ANALYSIS_DATE):
    metrics = keep(rfm_metrics(spark, folder, analysis_date))
    return rfm.frequency_rank(metrics)


def rfm_scores(spark, folder, analysis_date: dt.datetime = DEFAULT_ANALYSIS_DATE):
    return rfm.rfm_scores(_lines(spark, folder), analysis_date)


def rfm_segments(spark, folder, analysis_date: dt.datetime = DEFAULT_ANALYSIS_DATE):
    return rfm.rfm_segments(_lines(spark, folder), analysis_date)


def rfm_segment_profile(spark, folder):
    return rfm.segment_profile(rfm_segments(spark, folder))


def segment_share(spark, folder):
    return rfm.segment_share(rfm_segments(spark, folder))


def segment_members(spark, folder, segment: str = "loyal_customers"):
    return rfm.segment_members(rfm_segments(spark, folder), segment)


# -- lifetime value ------------------------------------------------------------------

def lifetime_summary(spark, folder, country: str = DEFAULT_COUNTRY,
                     analysis_date: dt.datetime = DEFAULT_ANALYSIS_DATE):
    return clv.country_summary_table(_lines(spark, folder), country, analysis_date)


def _valid_summary(spark, folder, country=DEFAULT_COUNTRY, analysis_date=DEFAULT_ANALYSIS_DATE):
    return keep(clv.valid_for_models(lifetime_summary(spark, folder, country, analysis_date)))


def bgnbd_fit(spark, folder, country: str = DEFAULT_COUNTRY):
    params, n = fitting.bgnbd_fit(_valid_summary(spark, folder, country))
    return spark.createDataFrame(
        [(params.r, params.alpha, params.a, params.b, n)],
        "r double, alpha double, a double, b double, n_customers bigint",
    )


def gamma_gamma_fit(spark, folder, country: str = DEFAULT_COUNTRY):
    params, n = fitting.gamma_gamma_fit(_valid_summary(spark, folder, country))
    return spark.createDataFrame(
        [(params.p, params.q, params.v, n)], "p double, q double, v double, n_customers bigint"
    )


def clv_forecast(spark, folder, months: int = 6, country: str = DEFAULT_COUNTRY,
                 analysis_date: dt.datetime = DEFAULT_ANALYSIS_DATE):
    return clv.clv_forecast(_lines(spark, folder), months, country, analysis_date)


def clv_forecast_expected(spark, folder, months: int = 6, country: str = DEFAULT_COUNTRY):
    return clv.clv_forecast(_lines(spark, folder), months, country, expected=True)


def clv_forecast_tiers(spark, folder, months: int = 6, country: str = DEFAULT_COUNTRY):
    return clv.clv_forecast(_lines(spark, folder), months, country, tiers=True)


def clv_forecast_by_country(spark, folder, months: int = 6, min_customers: int = 20):
    """Per-country lifetime value: each country's own fits, scale and tiers."""
    return clv.clv_forecast_by_country(_lines(spark, folder), months, min_customers)


def clv_horizon_comparison(spark, folder, month1: int = 1, month2: int = 12):
    return clv.horizon_comparison(_lines(spark, folder), month1, month2)


def top_customers(spark, folder, k: int = 10):
    return clv.top_customers(clv_forecast(spark, folder), k)


def clv_tier_profile(spark, folder):
    return clv.tier_profile(clv_forecast_tiers(spark, folder))


def attach_clv(spark, folder, months: int = 6):
    return clv.attach_clv(_lines(spark, folder), months)


def model_input_validation(spark, folder):
    return clv.input_validation(lifetime_summary(spark, folder))


def _stored(spark, folder, param_set, needed):
    return clv.load_params(model_params(spark, folder), param_set, needed)


def expected_purchases(spark, folder, param_set: str = "baseline"):
    bg = clv.bg_of(_stored(spark, folder, param_set, ["r", "alpha", "a", "b"]))
    return _valid_summary(spark, folder).select(
        "customer_id",
        models.expected_purchases(bg, 1).alias("e_1_week"),
        models.expected_purchases(bg, 4).alias("e_4_weeks"),
    )


def expected_average_profit(spark, folder, param_set: str = "baseline"):
    gg = clv.gg_of(_stored(spark, folder, param_set, ["p", "q", "v"]))
    return _valid_summary(spark, folder).select(
        "customer_id", models.expected_average_profit(gg).alias("expected_average_profit")
    )


def probability_alive(spark, folder, param_set: str = "baseline"):
    bg = clv.bg_of(_stored(spark, folder, param_set, ["r", "alpha", "a", "b"]))
    return _valid_summary(spark, folder).select(
        "customer_id", models.probability_alive(bg).alias("p_alive")
    )


def discounted_clv(spark, folder, param_set: str = "baseline", months: int = 6):
    row = _stored(spark, folder, param_set, clv.PARAM_COLUMNS)
    return _valid_summary(spark, folder).select(
        "customer_id",
        models.discounted_clv(clv.bg_of(row), clv.gg_of(row), months).alias("clv"),
    )


def min_max_scale(spark, folder, param_set: str = "baseline", months: int = 6):
    return clv.min_max_scale(keep(discounted_clv(spark, folder, param_set, months)))


def clv_scores_fixed_params(spark, folder, months: int = 6):
    return clv.scores_for_all_sets(
        _valid_summary(spark, folder), model_params(spark, folder), months
    )


def clv_holdout_evaluation(spark, folder, cutoff: dt.datetime = dt.datetime(2011, 6, 11),
                           end: dt.datetime = DEFAULT_ANALYSIS_DATE,
                           country: str = DEFAULT_COUNTRY):
    return clv.holdout_evaluation(_lines(spark, folder), cutoff, end, country)


# -- RFM by country and over time -------------------------------------------------------

def rfm_segments_by_country(spark, folder, analysis_date: dt.datetime = DEFAULT_ANALYSIS_DATE):
    return snapshots.segments_by_country(_lines(spark, folder), analysis_date)


def segment_counts_by_month(spark, folder):
    return snapshots.segment_counts_by_month(_lines(spark, folder))


def segment_migration(spark, folder, d1: dt.datetime = dt.datetime(2011, 6, 11),
                      d2: dt.datetime = DEFAULT_ANALYSIS_DATE):
    return snapshots.segment_migration(_lines(spark, folder), d1, d2)


def segment_transition_rates(spark, folder):
    return snapshots.segment_transition_rates(_lines(spark, folder))


def segment_history_merge(spark, folder, out: str | None = None):
    """Merges the monthly snapshots into a history table kept under ``out``."""
    path = out or new_run_dir(spark, "segment_history")
    return snapshots.build_segment_history(_lines(spark, folder), path)


# -- change feed ------------------------------------------------------------------------

def feed_source(folder: str) -> str:
    """The feed's table in a data folder, as a pattern that matches this one name."""
    import os

    return os.path.join(folder, "line_feed[.]parquet")


def _run_feed(spark, folder, name, out, derived=None):
    root = out or new_run_dir(spark, name)
    feed_stream.run_feed(spark, feed_source(folder), root, derived)
    return root


def feed_dedup_events(spark, folder, out: str | None = None):
    """Streams the feed; the result is one row per distinct event."""
    root = _run_feed(spark, folder, "feed_dedup_events", out)
    events = spark.read.parquet(f"{root}/events").select(*feed_ops.EVENT_COLUMNS)
    return feed_ops.distinct_events(events)


def feed_upsert_lines(spark, folder, out: str | None = None):
    """Streams the feed into the lines table; returns its current state."""
    root = _run_feed(spark, folder, "feed_upsert_lines", out)
    return feed_stream.current_lines(spark, root)


def feed_stream_customer_rfm(spark, folder, out: str | None = None):
    root = _run_feed(spark, folder, "feed_customer_rfm", out,
                     {"customer_rfm": feed_tables.customer_totals})
    return feed_stream.latest_derived(spark, root, "customer_rfm", "customer_id")


def feed_stream_daily_revenue(spark, folder, out: str | None = None):
    root = _run_feed(spark, folder, "feed_daily_revenue", out,
                     {"daily_revenue": feed_tables.daily_revenue})
    return feed_stream.latest_derived(spark, root, "daily_revenue", "day")


def feed_stream_segments(spark, folder, out: str | None = None,
                         analysis_date: dt.datetime = DEFAULT_ANALYSIS_DATE):
    return feed_tables.segments_of_totals(feed_stream_customer_rfm(spark, folder, out), analysis_date)


def feed_late_arrivals(spark, folder, lag_days: float = 3.0):
    return feed_ops.late_arrivals(line_feed(spark, folder), lag_days)


def feed_invoice_totals(spark, folder):
    return feed_ops.invoice_totals(feed_ops.current_lines(line_feed(spark, folder)))


def rfm_segments_batch_and_feed(spark, folder, analysis_date: dt.datetime = DEFAULT_ANALYSIS_DATE):
    current = feed_ops.as_invoice_lines(feed_ops.current_lines(line_feed(spark, folder)))
    lines = _lines(spark, folder).select(*current.columns).unionByName(current)
    return rfm.rfm_segments(lines, analysis_date)


# -- workbook ingest ----------------------------------------------------------------------

def workbook_ingest(spark, folder, out: str | None = None):
    """Types the workbook rows into the lines table under ``out`` (resumable)."""
    root = out or new_run_dir(spark, "workbook_ingest")
    workbook.ingest(sheet_rows(spark, folder), root)
    return workbook.committed(spark, root, "lines")


def workbook_ingest_rejects(spark, folder, out: str | None = None):
    root = out or new_run_dir(spark, "workbook_ingest")
    workbook.ingest(sheet_rows(spark, folder), root)
    return workbook.committed(spark, root, "rejects")


def workbook_folder_ingest(spark, folder, sheet: str = "Year 2010-2011", out: str | None = None):
    """Types the invoice lines of one sheet of every uploaded workbook into a table under ``out``,
    with rejected rows and unreadable files listed beside it (resumable)."""
    root = out or new_run_dir(spark, "workbook_files")
    workbook.ingest_files(read_table(spark, folder, "workbook_files"), root, sheet)
    return workbook.committed(spark, root, "lines").drop("sheet_name")


def scored_lines_ingest_to_rfm(spark, folder, out: str | None = None,
                               analysis_date: dt.datetime = DEFAULT_ANALYSIS_DATE):
    """Batch entry point: ingest workbook rows (skipping committed files), then
    write and return the RFM segments of all committed typed lines."""
    import os

    root = out or new_run_dir(spark, "scored_lines")
    workbook.ingest(sheet_rows(spark, folder), root)
    lines = workbook.committed(spark, root, "lines").select(*cleaning.LINE_COLUMNS)
    segments_path = os.path.join(root, "segments")
    rfm.rfm_segments(lines, analysis_date).write.mode("overwrite").parquet(segments_path)
    return spark.read.parquet(segments_path)


# -- approximate reports ---------------------------------------------------------------

def approx_distinct_customers_by_country(spark, folder):
    return approximate.distinct_customers_by_country(_lines(spark, folder))


def approx_monthly_active_customers(spark, folder):
    return approximate.monthly_active_customers(_lines(spark, folder))


def approx_line_quantiles(spark, folder):
    return approximate.line_quantiles(_lines(spark, folder))


def approx_top_products(spark, folder, k: int = 20):
    return approximate.top_products(_lines(spark, folder), k)


def approx_rfm_scores(spark, folder, analysis_date: dt.datetime = DEFAULT_ANALYSIS_DATE):
    return approximate.rfm_scores(keep(rfm_metrics(spark, folder, analysis_date)))


# -- cross reports and per-country fits ------------------------------------------------------

def segment_tier_matrix(spark, folder):
    """RFM segment (all countries) against value tier (one country's forecast)."""
    segments = rfm_segments(spark, folder).select("customer_id", "segment")
    tiers = clv_forecast_tiers(spark, folder).select(
        "customer_id", F.col("segment").alias("tier"), "clv")
    return segments.join(tiers, "customer_id").groupBy("segment", "tier").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("clv").alias("clv_sum"))


def bgnbd_fit_by_country(spark, folder, min_customers: int = 20,
                         analysis_date: dt.datetime = DEFAULT_ANALYSIS_DATE):
    """One BG/NBD fit per country with enough repeat customers, all countries'
    Newton steps sharing each Spark job."""
    summary = keep(clv.valid_for_models(
        clv.summaries_by_country(_lines(spark, folder), analysis_date)))
    sizes = summary.groupBy("country").count().filter(F.col("count") >= min_customers)
    eligible = keep(summary.join(F.broadcast(sizes.select("country")), "country"))
    fits = bgnbd_fit_many(eligible, "country")
    rows = [(k, n, p.r, p.alpha, p.a, p.b) for k, (p, n) in fits.items()]
    return spark.createDataFrame(
        rows, "country string, n_customers bigint, r double, alpha double, a double, b double")


# -- campaigns and planning ------------------------------------------------------------------

def tier_upgrade_targets(spark, folder, months: int = 6, country: str = DEFAULT_COUNTRY,
                         analysis_date: dt.datetime = DEFAULT_ANALYSIS_DATE):
    """How many more invoices would lift each tier B customer into tier A."""
    return targets.tier_upgrades(_lines(spark, folder), months, country, analysis_date)


def revenue_forecast_backtest(spark, folder, cut_offs=backtest.CUT_OFFS, country: str = DEFAULT_COUNTRY,
                              weeks: int = 13):
    """Forecast against actual revenue per value tier, at several dates of the past."""
    return backtest.revenue_backtest(_lines(spark, folder), cut_offs, country, weeks)


def customer_table_refresh(spark, folder, months: int = 6, country: str = DEFAULT_COUNTRY,
                           analysis_date: dt.datetime = DEFAULT_ANALYSIS_DATE, out: str | None = None):
    """Scores all customers from lines, change feed and workbooks and publishes the table.

    ``out`` keeps the published table (``customers``) and what workbooks gave, with rows that
    cannot be typed in quarantine (``workbooks/rejects``). A run that fails changes nothing
    that readers of the table see.
    """
    root = out or new_run_dir(spark, "customer_table")
    workbook.ingest(sheet_rows(spark, folder), f"{root}/workbooks")
    typed = workbook.committed(spark, f"{root}/workbooks", "lines")
    current = feed_ops.as_invoice_lines(feed_ops.current_lines(line_feed(spark, folder)))
    lines = customer_table.all_lines(_lines(spark, folder), current, typed)
    return published.publish(customer_table.customer_table(lines, months, country, analysis_date), f"{root}/customers")


# -- baskets and cancellations ---------------------------------------------------------------

def products_bought_together(spark, folder, companions: int = 5):
    """For each product what is bought with it most, for bundles and cross-selling."""
    return baskets.bought_together(_lines(spark, folder), companions)


def cancelled_sales(spark, folder):
    """Every cancelled product with the sale it most likely takes back."""
    return cancellations.cancelled_sales(_lines(spark, folder))


# -- exports -------------------------------------------------------------------------------

def win_back_offers(spark, folder, segment: str = "at_risk", offers: int = 5, out: str | None = None,
                    analysis_date: dt.datetime = DEFAULT_ANALYSIS_DATE):
    """Products to offer each customer of one segment, written as a CSV campaign file."""
    members = rfm_segments(spark, folder, analysis_date).filter(F.col("segment") == segment)
    found = baskets.product_offers(_lines(spark, folder), members, offers)
    return sinks.write_headed_csv(found, out or new_run_dir(spark, "offers"), ["customer_id", "offer_rank"])


def loyal_audience_export(spark, folder, segment: str = "loyal_customers",
                          out: str | None = None,
                          analysis_date: dt.datetime = DEFAULT_ANALYSIS_DATE):
    """Members of one segment, numbered from 0 by customer id, as a CSV file."""
    from lifetide.operators.ordering import global_rank

    path = out or new_run_dir(spark, "audience")
    members = keep(rfm.segment_members(rfm_segments(spark, folder, analysis_date), segment))
    ranked = global_rank(members, ["new_customer_id"], "row_no").select(
        (F.col("row_no") - 1).alias("row_no"), "new_customer_id")
    return sinks.write_audience_csv(ranked, path)


def _database(spark, url, properties):
    if url is None:
        url, properties = sinks.embedded_derby(new_run_dir(spark, "analytics_db"))
    return url, properties or {}


def clv_table_overwrite(spark, folder, table: str = "clv_prediction", url: str | None = None,
                        properties: dict | None = None, months: int = 6,
                        country: str = DEFAULT_COUNTRY,
                        analysis_date: dt.datetime = DEFAULT_ANALYSIS_DATE):
    """Replaces the named table with the lifetime value forecast and reads it back."""
    url, properties = _database(spark, url, properties)
    forecast = clv_forecast(spark, folder, months, country, analysis_date)
    sinks.jdbc_overwrite(forecast, url, table, properties)
    return sinks.jdbc_table(spark, url, table, properties, "customer_id")
