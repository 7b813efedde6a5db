"""Approximate counterparts of the counting and ranking reports, for line and
customer tables too large for exact distinct counts or a global ranking.

Each is one or a few aggregate passes with bounded state per group: HyperLogLog
sketches for distinct customers, Greenwald-Khanna summaries for quantiles, and
hashed keys for product counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifetide.functions.predicates import is_clean_sale, is_complete
from lifetide.functions.segments import segment_from_scores
from lifetide.functions.timecalc import month_start

#: log2 of the cells of a distinct-count sketch: exact for small groups, then within 1%.
SKETCH_BITS = 14
#: Accuracy of the quantile summaries: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000


def distinct_customers_by(lines: DataFrame, key) -> DataFrame:
    return lines.filter(is_clean_sale()).groupBy(key).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", SKETCH_BITS)).cast("double").alias("approx_customers")
    )


def distinct_customers_by_country(lines: DataFrame) -> DataFrame:
    return distinct_customers_by(lines, F.col("country"))


def monthly_active_customers(lines: DataFrame) -> DataFrame:
    return distinct_customers_by(lines, month_start(F.col("invoice_date")).alias("month"))


def line_quantiles(lines: DataFrame, probs=(0.01, 0.25, 0.5, 0.75, 0.99)) -> DataFrame:
    """Values present in the column whose rank is within n/ACCURACY of p*n."""
    clean = lines.filter(is_clean_sale())
    ps = [float(p) for p in probs]
    row = clean.agg(
        F.percentile_approx(F.col("quantity").cast("double"), ps, QUANTILE_ACCURACY).alias("q"),
        F.percentile_approx("price", ps, QUANTILE_ACCURACY).alias("p"),
    )
    parts = [
        F.struct(F.lit(name).alias("column_name"), F.lit(p).alias("p"),
                 F.col(col)[i].alias("value"))
        for name, col in (("quantity", "q"), ("price", "p")) for i, p in enumerate(ps)
    ]
    return row.select(F.inline(F.array(*parts)))


def top_products(lines: DataFrame, k: int = 20) -> DataFrame:
    """The k descriptions with most lines. Lines are counted by a 64-bit hash of
    the description (8-byte shuffle keys instead of free text); the text of the
    top hashes is then picked from the rows carrying them."""
    complete = lines.filter(is_complete()).select("description").withColumn(
        "_h", F.xxhash64("description"))
    counts = complete.groupBy("_h").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), "_h").limit(k)
    names = complete.join(F.broadcast(top), "_h").groupBy("_h").agg(
        F.min("description").alias("description"), F.first("n").alias("n"))
    return names.select("description", F.col("n").cast("double").alias("approx_lines"))


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """Recency and frequency scores from approximate cut points.

    Recency edges are quantile-summary values at 20..80%. The frequency cut j
    is the (frequency, customer_id) pair near rank floor(j(n-1)/5): the
    frequency at that rank from a quantile summary, then the customer id at the
    right fraction of that frequency's tie group from a second summary. Three
    aggregate passes over the customer table, no global sort.
    """
    ps = [0.2, 0.4, 0.6, 0.8]
    first = metrics.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("recency").alias("rmin"), F.max("recency").alias("rmax"),
        F.percentile_approx("recency", ps, QUANTILE_ACCURACY).alias("r"),
        F.percentile_approx("frequency", ps, QUANTILE_ACCURACY).alias("f"),
    ).first()
    n = first["n"]
    if n < 2:
        raise ValueError("fewer than two customers: quintile edges repeat")
    edges = [first["rmin"], *first["r"], first["rmax"]]
    if any(a == b for a, b in zip(edges, edges[1:])):
        raise ValueError(f"repeated quintile edges of recency: {edges}")
    freqs = list(first["f"])
    counts = metrics.agg(*[
        agg for j, f in enumerate(freqs) for agg in (
            F.count_if(F.col("frequency") < f).alias(f"lt{j}"),
            F.count_if(F.col("frequency") == f).alias(f"eq{j}"),
        )
    ]).first()
    fracs = []
    for j in range(4):
        pos = ((j + 1) * (n - 1)) // 5
        lt, eq = counts[f"lt{j}"], counts[f"eq{j}"]
        fracs.append(min(max((pos - lt) / eq, 0.0), 1.0) if eq else 0.0)
    ids = metrics.agg(*[
        F.percentile_approx(F.when(F.col("frequency") == f, F.col("customer_id")), fr,
                            QUANTILE_ACCURACY).alias(f"id{j}")
        for j, (f, fr) in enumerate(zip(freqs, fracs))
    ]).first()
    r_bin = F.lit(1)
    for e in first["r"]:
        r_bin = r_bin + F.when(F.col("recency") > F.lit(e), 1).otherwise(0)
    f_score = F.lit(1)
    key = F.struct("frequency", "customer_id")
    for j, f in enumerate(freqs):
        cid = ids[f"id{j}"]
        cut = F.struct(F.lit(f).cast("bigint").alias("frequency"),
                       F.lit(cid if cid is not None else -(2 ** 62)).cast("bigint").alias("customer_id"))
        f_score = f_score + F.when(key > cut, 1).otherwise(0)
    r_score = (F.lit(6) - r_bin).cast("int")
    f_score = f_score.cast("int")
    return metrics.select(
        "customer_id", "recency", "frequency", "monetary",
        r_score.alias("recency_score"), f_score.alias("frequency_score"),
        segment_from_scores(r_score, f_score).alias("segment"),
    )
