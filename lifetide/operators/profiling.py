"""First-look profiling of the raw invoice lines and product counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifetide import LINE_COLUMNS
from lifetide.functions.predicates import is_clean_sale, is_complete, is_missing
from lifetide.operators.ordering import exact_quantiles_many
from lifetide.sqlref import CLEAN_LINES, COMPLETE_LINES

NUMERIC_COLUMNS = ["quantity", "price", "customer_id"]


def describe_columns(df: DataFrame, columns=NUMERIC_COLUMNS) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per numeric
    column, over values that are neither null nor NaN. One aggregate pass for
    the moments, distributed selection for the quartiles."""
    def val(c):
        x = F.col(c).cast("double")
        return F.when(~F.isnan(x), x)

    aggs = []
    for c in columns:
        aggs += [
            F.count(val(c)).alias(f"{c}__count"),
            F.avg(val(c)).alias(f"{c}__mean"),
            F.stddev_samp(val(c)).alias(f"{c}__std"),
            F.min(val(c)).alias(f"{c}__min"),
            F.max(val(c)).alias(f"{c}__max"),
        ]
    moments = df.agg(*aggs).first()
    quartiles = exact_quantiles_many(df, list(columns), [0.25, 0.5, 0.75])
    rows = []
    for c in columns:
        n = moments[f"{c}__count"]
        qs = quartiles[c]
        std = moments[f"{c}__std"] if n >= 2 else None
        rows.append((c, n, moments[f"{c}__mean"], std, moments[f"{c}__min"],
                     qs[0.25], qs[0.5], qs[0.75], moments[f"{c}__max"]))
    schema = ("column_name string, count bigint, mean double, std double, min double, "
              "q25 double, q50 double, q75 double, max double")
    return df.sparkSession.createDataFrame(rows, schema)


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (null, or NaN for price), before and after
    dropping incomplete rows; one pass."""
    types = dict(df.dtypes)
    complete = is_complete()
    aggs = []
    for c in LINE_COLUMNS:
        miss = is_missing(c, types[c])
        aggs += [F.count_if(miss).alias(f"b_{c}"), F.count_if(miss & complete).alias(f"a_{c}")]
    counts = df.agg(*aggs)
    return counts.select(
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"b_{c}").alias("missing_before"),
                     F.col(f"a_{c}").alias("missing_after"))
            for c in LINE_COLUMNS
        ]))
    )


def distinct_products(df: DataFrame) -> DataFrame:
    return df.filter(is_complete()).agg(F.count_distinct("description").alias("n_products"))


def product_value_counts(df: DataFrame) -> DataFrame:
    return (
        df.filter(is_complete()).groupBy("description")
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .orderBy(F.desc("n_lines"), "description")
    )


def product_line_counts(df: DataFrame) -> DataFrame:
    """Lines carrying a quantity per description: a count of lines, not units."""
    return df.filter(is_complete()).groupBy("description").agg(
        F.count("quantity").alias("quantity_lines")
    )


def top_products(df: DataFrame, k: int = 5) -> DataFrame:
    """The k descriptions with most lines, cancellations included (top-k, no full sort)."""
    return product_line_counts(df).orderBy(F.desc("quantity_lines"), "description").limit(k)


def latest_invoice_date(df: DataFrame) -> DataFrame:
    return df.filter(is_clean_sale()).agg(F.max("invoice_date").alias("latest_invoice_date"))


def duplicate_lines(df: DataFrame) -> DataFrame:
    """Groups of identical rows (null matches null, NaN matches NaN) with copies.

    Hashes are counted first. Most rows have no copy, and only those whose hash comes
    again are grouped by all their columns, which takes far more memory.
    """
    hashed = df.select(*LINE_COLUMNS, F.xxhash64(*LINE_COLUMNS).alias("_hash"))
    again = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > 1)
    return (
        hashed.join(again, "_hash", "left_semi").groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def description_variants(df: DataFrame) -> DataFrame:
    """Stock codes sold under two or more exact description texts."""
    pairs = df.filter(is_complete()).select("stock_code", "description").distinct()
    return (
        pairs.groupBy("stock_code")
        .agg(F.count(F.lit(1)).alias("n_descriptions"),
             F.array_sort(F.collect_list("description")).alias("descriptions"))
        .filter(F.col("n_descriptions") >= 2)
    )


DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CAST({c} AS DOUBLE) AS v FROM invoice_lines
      WHERE {c} IS NOT NULL AND lower(CAST({c} AS VARCHAR)) <> 'nan')"""
    for c in NUMERIC_COLUMNS
)

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
       count(*) FILTER (WHERE {c} IS NULL{" OR lower(CAST(price AS VARCHAR)) = 'nan'" if c == "price" else ""}) AS missing_before,
       CAST(0 AS BIGINT) AS missing_after FROM invoice_lines"""
    for c in LINE_COLUMNS
)

DISTINCT_PRODUCTS_SQL = f"SELECT count(DISTINCT description) AS n_products FROM ({COMPLETE_LINES})"

PRODUCT_VALUE_COUNTS_SQL = f"""SELECT description, count(*) AS n_lines FROM ({COMPLETE_LINES})
GROUP BY description ORDER BY n_lines DESC, description"""

PRODUCT_LINE_COUNTS_SQL = f"""SELECT description, count(quantity) AS quantity_lines
FROM ({COMPLETE_LINES}) GROUP BY description"""

TOP_PRODUCTS_SQL = PRODUCT_LINE_COUNTS_SQL + " ORDER BY quantity_lines DESC, description LIMIT 5"

LATEST_INVOICE_DATE_SQL = f"SELECT max(invoice_date) AS latest_invoice_date FROM ({CLEAN_LINES})"

DUPLICATE_LINES_SQL = f"""SELECT {", ".join(LINE_COLUMNS)}, count(*) AS copies FROM invoice_lines
GROUP BY ALL HAVING count(*) > 1"""

DESCRIPTION_VARIANTS_SQL = f"""SELECT stock_code, count(*) AS n_descriptions,
       list_sort(list(description)) AS descriptions
FROM (SELECT DISTINCT stock_code, description FROM ({COMPLETE_LINES}))
GROUP BY stock_code HAVING count(*) >= 2"""
