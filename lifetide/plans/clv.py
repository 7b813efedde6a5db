"""Customer lifetime value: summary, model fits, forecasts, tiers and reports.

The pipeline: clean lines of one country, cap quantity and price at their
outlier bounds, summarise each repeat customer (recency, T, frequency, mean
spend), fit the BG/NBD and Gamma-Gamma models by distributed aggregation, then
score every customer in a projection. The summary is cached because the fits
read it once per Newton step.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifetide.functions import models
from lifetide.functions.models import BgNbdParams, GammaGammaParams
from lifetide.functions.timecalc import DEFAULT_ANALYSIS_DATE, elapsed_days, ts_literal
from lifetide.operators.cleaning import (
    DEFAULT_COUNTRY,
    cap_outliers,
    clean_lines,
    filter_country,
    outlier_bounds,
)
from lifetide.operators.customers import lifetime_summary
from lifetide.operators.fitting import (
    bgnbd_fit,
    bgnbd_fit_many,
    gamma_gamma_fit,
    gamma_gamma_fit_many,
)
from lifetide.operators.grouped import grouped_order_statistics
from lifetide.operators.ordering import quantile_bins
from lifetide.runtime import in_parallel, keep

SUMMARY_COLUMNS = ["customer_id", "recency", "T", "frequency", "monetary"]
TIER_LABELS = ["D", "C", "B", "A"]


def country_summary_table(lines: DataFrame, country: str = DEFAULT_COUNTRY,
                          analysis_date: dt.datetime = DEFAULT_ANALYSIS_DATE,
                          before: dt.datetime | None = None) -> DataFrame:
    """lifetime_summary of one country's clean lines, capped at their outlier
    bounds (computed on the same lines). ``before`` keeps only earlier lines."""
    clean = filter_country(clean_lines(lines), country)
    if before is not None:
        clean = clean.filter(F.col("invoice_date") < ts_literal(before))
    clean = keep(clean.select("customer_id", "invoice", "invoice_date", "quantity", "price"))
    capped = cap_outliers(clean, outlier_bounds(clean))
    return lifetime_summary(capped, analysis_date)


def summaries_by_country(lines: DataFrame,
                         analysis_date: dt.datetime = DEFAULT_ANALYSIS_DATE) -> DataFrame:
    """lifetime_summary of every country at once, each country's lines capped at
    its own outlier bounds."""
    clean = keep(clean_lines(lines).select(
        "country", "customer_id", "invoice", "invoice_date", "quantity", "price"))
    return grouped_capped_summaries(clean, "country", analysis_date)


def grouped_capped_summaries(clean: DataFrame, group: str,
                             analysis_date: dt.datetime | Column) -> DataFrame:
    """lifetime_summary within each value of ``group`` (few, but each may have most
    lines), each group's lines capped at its own outlier bounds. The bounds are exact
    interpolated percentiles per group (Spark's ``percentile``, whose state is one count
    per distinct quantity or price value), broadcast back as one row per group."""
    bounds = clean.groupBy(group).agg(
        F.percentile(F.col("quantity").cast("double"), [0.01, 0.99]).alias("qb"),
        F.percentile("price", [0.01, 0.99]).alias("pb"),
    )
    width_q = F.col("qb")[1] - F.col("qb")[0]
    width_p = F.col("pb")[1] - F.col("pb")[0]
    bounds = bounds.select(
        group,
        (F.col("qb")[0] - 1.5 * width_q).alias("q_low"), (F.col("qb")[1] + 1.5 * width_q).alias("q_up"),
        (F.col("pb")[0] - 1.5 * width_p).alias("p_low"), (F.col("pb")[1] + 1.5 * width_p).alias("p_up"),
    )

    def clamp(c, lo, up):
        v = F.col(c).cast("double")
        return F.when(v < F.col(lo), F.col(lo)).when(v > F.col(up), F.col(up)).otherwise(v)

    capped = clean.join(F.broadcast(bounds), group).select(
        group, "customer_id", "invoice", "invoice_date",
        clamp("quantity", "q_low", "q_up").alias("quantity"),
        clamp("price", "p_low", "p_up").alias("price"),
    )
    return lifetime_summary(capped, analysis_date, keys=(group, "customer_id"))


def valid_for_models(summary: DataFrame) -> DataFrame:
    """Rows the lifetime models accept: recency within the customer's age."""
    return summary.filter(F.col("recency") <= F.col("T"))


@dataclass
class FittedModels:
    bg: BgNbdParams
    gg: GammaGammaParams
    n_customers: int


def fit_models(summary: DataFrame) -> FittedModels:
    """Both fits, their Newton steps running side by side."""
    (bg, n), (gg, _) = in_parallel(lambda: bgnbd_fit(summary), lambda: gamma_gamma_fit(summary))
    return FittedModels(bg, gg, n)


def min_max_scale(df: DataFrame, col: str = "clv", out: str = "scaled_clv") -> DataFrame:
    """out = 100 (v - min)/(max - min); 0 everywhere when all values are equal.
    The minimum and maximum come from one aggregate and enter as literals."""
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    if lo is None or hi == lo:
        return df.withColumn(out, F.lit(0.0))
    return df.withColumn(out, F.lit(100.0) * (F.col(col) - F.lit(lo)) / F.lit(hi - lo))


def value_tiers(df: DataFrame, col: str = "scaled_clv", out: str = "segment",
                strict: bool = True) -> DataFrame:
    """Quartile tier D (lowest) to A of ``col``; a value equal to an edge takes
    the lower tier. Repeated edges raise, or give null tiers when not strict."""
    bins = quantile_bins(df, col, 4)
    if bins.n == 0 or bins.repeated:
        if strict:
            raise ValueError(f"repeated quartile edges of {col}: {bins.edges}")
        return df.withColumn(out, F.lit(None).cast("string"))
    label = F.element_at(F.array(*[F.lit(t) for t in TIER_LABELS]), bins.bin(df))
    return df.withColumn(out, label)


def score_clv(summary: DataFrame, fitted: FittedModels, months: int = 6,
              expected: bool = False) -> DataFrame:
    cols = [F.col(c) for c in SUMMARY_COLUMNS]
    if expected:
        cols += [
            models.expected_purchases(fitted.bg, 1).alias("expected_purc_1_week"),
            models.expected_purchases(fitted.bg, 4).alias("expected_purc_1_month"),
            models.expected_average_profit(fitted.gg).alias("expected_average_profit"),
        ]
    cols.append(models.discounted_clv(fitted.bg, fitted.gg, months).alias("clv"))
    return summary.select(*cols)


def clv_forecast(lines: DataFrame, months: int = 6, country: str = DEFAULT_COUNTRY,
                 analysis_date: dt.datetime = DEFAULT_ANALYSIS_DATE, expected: bool = False,
                 tiers: bool = False) -> DataFrame:
    """Ranked, scaled lifetime value of each repeat customer of one country."""
    if months < 1:
        raise ValueError("months must be at least 1")
    summary = keep(valid_for_models(country_summary_table(lines, country, analysis_date)))
    fitted = fit_models(summary)
    scored = keep(score_clv(summary, fitted, months, expected))
    scaled = min_max_scale(scored)
    if tiers:
        scaled = value_tiers(keep(scaled))
    return scaled.orderBy(F.desc("clv"), "customer_id")


# -- one model per country ---------------------------------------------------------

COUNTRY_PARAMS_SCHEMA = ("country string, n_customers bigint, r double, alpha double, "
                         "a double, b double, p double, q double, v double")


def fit_models_by_country(summary: DataFrame, min_customers: int = 20) -> DataFrame:
    """BG/NBD and Gamma-Gamma parameters of every country with at least
    ``min_customers`` repeat customers, one row per country.

    All countries share each Newton step's Spark job. A country whose spend
    model has no finite mean for its least frequent customer (p x + q <= 1) keeps
    its row with null spend parameters, so its customers get null values. The table has one row per country, so it is small by construction.
    """
    sizes = summary.groupBy("country").agg(
        F.count(F.lit(1)).alias("n"), F.min("frequency").alias("min_x"),
    ).filter(F.col("n") >= min_customers)
    eligible = keep(summary.join(F.broadcast(sizes.select("country")), "country"))
    try:
        bg_fits, gg_fits = in_parallel(lambda: bgnbd_fit_many(eligible, "country"),
                                       lambda: gamma_gamma_fit_many(eligible, "country"))
    finally:
        eligible.unpersist()
    min_x = {r["country"]: r["min_x"] for r in sizes.collect()}
    rows = []
    for country in sorted(set(bg_fits) & set(gg_fits)):
        (bg, n), (gg, _) = bg_fits[country], gg_fits[country]
        spend = (gg.p, gg.q, gg.v) if gg.p * min_x[country] + gg.q > 1 else (None, None, None)
        rows.append((country, n, bg.r, bg.alpha, bg.a, bg.b, *spend))
    return summary.sparkSession.createDataFrame(rows, COUNTRY_PARAMS_SCHEMA)


def grouped_min_max_scale(df: DataFrame, group: str, col: str = "clv",
                          out: str = "scaled_clv") -> DataFrame:
    """min_max_scale within each group; the per-group range is a partial
    aggregate broadcast back as one row per group."""
    ranges = df.groupBy(group).agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    scaled = F.when(F.col("_hi") == F.col("_lo"), F.lit(0.0)).otherwise(
        F.lit(100.0) * (F.col(col) - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
    return df.join(F.broadcast(ranges), group).withColumn(out, scaled).drop("_lo", "_hi")


def grouped_value_tiers(df: DataFrame, group: str, col: str = "scaled_clv",
                        out: str = "segment") -> DataFrame:
    """value_tiers within each group: interpolated quartile edges per group,
    a value equal to an edge taking the lower tier. A group with fewer than
    two rows or repeated edges gets null tiers."""
    stats = grouped_order_statistics(df.filter(F.col(col).isNotNull()), [group], [col], 4)
    rows = []
    for (g,), (n, found) in stats.items():
        if n < 2:
            continue
        edges = []
        for j in range(5):
            lo, frac = (j * (n - 1)) // 4, ((j * (n - 1)) % 4) / 4
            a = found[lo][0]
            b = found[lo + 1][0] if frac else a
            edges.append(a + (b - a) * frac)
        if any(edges[j] == edges[j + 1] for j in range(4)):
            continue
        rows.append((g, *edges[1:4]))
    types = dict(df.dtypes)
    cuts = df.sparkSession.createDataFrame(
        rows, f"{group} {types[group]}, _cut1 double, _cut2 double, _cut3 double")
    tier = F.lit(1)
    for j in (1, 2, 3):
        tier = tier + F.when(F.col(col) > F.col(f"_cut{j}"), 1).otherwise(0)
    label = F.when(F.col("_cut1").isNotNull() & F.col(col).isNotNull(),
                   F.element_at(F.array(*[F.lit(t) for t in TIER_LABELS]), tier))
    return df.join(F.broadcast(cuts), group, "left").withColumn(out, label).drop(
        "_cut1", "_cut2", "_cut3")


def clv_forecast_by_country(lines: DataFrame, months: int = 6, min_customers: int = 20,
                            analysis_date: dt.datetime = DEFAULT_ANALYSIS_DATE) -> DataFrame:
    """Lifetime value of the repeat customers of every country large enough to
    fit, each country with its own capping, model fits, 0-100 scale and A-D
    tiers, so every market is valued against itself."""
    if months < 1:
        raise ValueError("months must be at least 1")
    summary = keep(valid_for_models(summaries_by_country(lines, analysis_date)))
    params = fit_models_by_country(summary, min_customers)
    bg = BgNbdParams(F.col("r"), F.col("alpha"), F.col("a"), F.col("b"))
    gg = GammaGammaParams(F.col("p"), F.col("q"), F.col("v"))
    scored = keep(summary.join(F.broadcast(params), "country").select(
        "country", *SUMMARY_COLUMNS, models.discounted_clv(bg, gg, months).alias("clv")))
    tiered = grouped_value_tiers(keep(grouped_min_max_scale(scored, "country")), "country")
    return tiered.orderBy("country", F.desc("clv"), "customer_id")


def top_customers(forecast: DataFrame, k: int = 10) -> DataFrame:
    return forecast.orderBy(F.desc("clv"), "customer_id").limit(k).select(
        "customer_id", "clv", "scaled_clv"
    )


def horizon_comparison(lines: DataFrame, month1: int = 1, month2: int = 12,
                       country: str = DEFAULT_COUNTRY,
                       analysis_date: dt.datetime = DEFAULT_ANALYSIS_DATE, k: int = 10) -> DataFrame:
    """Top k at month1 with their value at month2 when also in month2's top k."""
    if month1 < 1 or month2 < 1:
        raise ValueError("horizons must be at least 1 month")
    summary = keep(valid_for_models(country_summary_table(lines, country, analysis_date)))
    fitted = fit_models(summary)
    first = score_clv(summary, fitted, month1).orderBy(F.desc("clv"), "customer_id").limit(k)
    second = score_clv(summary, fitted, month2).orderBy(F.desc("clv"), "customer_id").limit(k)
    joined = first.select("customer_id", F.col("clv").alias("clv_x")).join(
        # At most k rows.
        F.broadcast(second.select("customer_id", F.col("clv").alias("clv_y"))),
        "customer_id", "left",
    )
    return joined.orderBy(F.desc("clv_x"), "customer_id")


def tier_profile(tiered: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("customers")]
    for c in ("recency", "T", "frequency", "monetary", "clv", "scaled_clv"):
        aggs += [F.avg(c).alias(f"{c}_mean"), F.sum(F.col(c).cast("double")).alias(f"{c}_sum")]
    return tiered.groupBy("segment").agg(*aggs).orderBy("segment")


def attach_clv(lines: DataFrame, months: int = 6, country: str = DEFAULT_COUNTRY,
               analysis_date: dt.datetime = DEFAULT_ANALYSIS_DATE) -> DataFrame:
    """Every summary row with its clv, null where the models cannot score it.

    The forecast is a function of the same summary row, so no join is needed.
    """
    summary = keep(country_summary_table(lines, country, analysis_date))
    fitted = fit_models(keep(valid_for_models(summary)))
    clv = models.discounted_clv(fitted.bg, fitted.gg, months)
    return summary.select(*SUMMARY_COLUMNS, F.when(F.col("recency") <= F.col("T"), clv).alias("clv"))


def input_validation(summary: DataFrame) -> DataFrame:
    """Customers the lifetime models would reject, with the first broken rule."""
    reason = (
        F.when(F.col("T") < 0, "T_negative")
        .when(F.col("recency") > F.col("T"), "recency_above_T")
        .when(F.col("monetary").isNull() | (F.col("monetary") <= 0), "monetary_not_positive")
    )
    return summary.select("customer_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


# -- stored parameter sets --------------------------------------------------------

PARAM_COLUMNS = ["r", "alpha", "a", "b", "p", "q", "v"]


def load_params(params: DataFrame, name: str, needed=PARAM_COLUMNS) -> dict:
    """One named parameter set (the table is small and fixed-size)."""
    rows = params.filter(F.col("param_set") == F.lit(name)).collect()
    if not rows:
        raise ValueError(f"no parameter set named {name!r}")
    row = rows[0].asDict()
    missing = [c for c in needed if row.get(c) is None]
    if missing:
        raise ValueError(f"parameter set {name!r} has null {missing}")
    return row


def bg_of(row: dict) -> BgNbdParams:
    return BgNbdParams(row["r"], row["alpha"], row["a"], row["b"])


def gg_of(row: dict) -> GammaGammaParams:
    return GammaGammaParams(row["p"], row["q"], row["v"])


def scores_for_all_sets(summary: DataFrame, params: DataFrame, months: int = 6) -> DataFrame:
    """clv, scaled clv and tier of every customer under every usable stored set.

    A set is usable when its seven parameters are set and p x + q > 1 for the
    smallest frequency. A set whose quartile edges repeat gets null tiers.
    """
    summary = keep(summary)
    min_x = summary.agg(F.min("frequency")).first()[0]
    parts = []
    for row in params.collect():  # the parameter table has a handful of rows
        row = row.asDict()
        if any(row.get(c) is None for c in PARAM_COLUMNS):
            continue
        if min_x is not None and row["p"] * min_x + row["q"] <= 1:
            continue
        scored = keep(summary.select(
            "customer_id",
            models.discounted_clv(bg_of(row), gg_of(row), months).alias("clv"),
        ))
        tiered = value_tiers(keep(min_max_scale(scored)), out="tier", strict=False)
        parts.append(tiered.select(F.lit(row["param_set"]).alias("param_set"),
                                   "customer_id", "clv", "scaled_clv", "tier"))
    if not parts:
        return summary.sparkSession.createDataFrame(
            [], "param_set string, customer_id bigint, clv double, scaled_clv double, tier string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def holdout_evaluation(lines: DataFrame, cutoff: dt.datetime = dt.datetime(2011, 6, 11),
                       end: dt.datetime = DEFAULT_ANALYSIS_DATE,
                       country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Fit on lines before the cut-off, predict purchases up to the end date and
    compare with the distinct invoices actually bought in that window."""
    calibration = keep(valid_for_models(
        country_summary_table(lines, country, cutoff, before=cutoff)))
    bg, _ = bgnbd_fit(calibration)
    days = elapsed_days(ts_literal(cutoff), ts_literal(end))
    horizon = lines.sparkSession.range(1).select(days).first()[0] / 7.0
    holdout = (
        filter_country(clean_lines(lines), country)
        .filter((F.col("invoice_date") >= ts_literal(cutoff)) & (F.col("invoice_date") < ts_literal(end)))
        .groupBy("customer_id").agg(F.count_distinct("invoice").alias("actual"))
    )
    return calibration.select(
        "customer_id",
        F.col("frequency").alias("frequency_cal"),
        models.expected_purchases(bg, horizon).alias("predicted"),
    ).join(holdout, "customer_id", "left").select(
        "customer_id", "frequency_cal", "predicted",
        F.coalesce(F.col("actual"), F.lit(0)).cast("bigint").alias("actual"),
    )


def _capped_lines_sql(country: str = DEFAULT_COUNTRY) -> str:
    from lifetide.sqlref import CLEAN_LINES

    return f"""
WITH c AS (SELECT * FROM ({CLEAN_LINES}) WHERE country = '{country}'),
b AS (SELECT quantile_cont(quantity, 0.01) AS q1, quantile_cont(quantity, 0.99) AS q99,
             quantile_cont(price, 0.01) AS p1, quantile_cont(price, 0.99) AS p99 FROM c),
l AS (SELECT q1 - 1.5 * (q99 - q1) AS ql, q99 + 1.5 * (q99 - q1) AS qu,
             p1 - 1.5 * (p99 - p1) AS pl, p99 + 1.5 * (p99 - p1) AS pu FROM b)
SELECT c.* REPLACE (
         CASE WHEN quantity < ql THEN ql WHEN quantity > qu THEN qu ELSE CAST(quantity AS DOUBLE) END
           AS quantity,
         CASE WHEN price < pl THEN pl WHEN price > pu THEN pu ELSE price END AS price)
FROM c, l"""


CAP_OUTLIERS_SQL = f"SELECT *, quantity * price AS total_price FROM ({_capped_lines_sql()})"

LIFETIME_SUMMARY_SQL = f"""
WITH i AS (SELECT customer_id, invoice, min(invoice_date) AS f, max(invoice_date) AS l,
                  sum(quantity * price) AS s
           FROM ({_capped_lines_sql()}) GROUP BY customer_id, invoice)
SELECT customer_id,
       floor(date_diff('microsecond', min(f), max(l)) / 86400000000) / 7.0 AS recency,
       floor(date_diff('microsecond', min(f), TIMESTAMP '2011-12-11 00:00:00') / 86400000000) / 7.0
         AS T,
       count(*) AS frequency, sum(s) / count(*) AS monetary
FROM i GROUP BY customer_id HAVING count(*) > 1"""

MODEL_INPUT_VALIDATION_SQL = f"""
SELECT customer_id,
       CASE WHEN T < 0 THEN 'T_negative' WHEN recency > T THEN 'recency_above_T'
            WHEN monetary IS NULL OR monetary <= 0 THEN 'monetary_not_positive' END AS reason
FROM ({LIFETIME_SUMMARY_SQL})
WHERE T < 0 OR recency > T OR monetary IS NULL OR monetary <= 0"""
