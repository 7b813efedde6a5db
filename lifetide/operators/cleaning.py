"""Line-level cleaning: the four rules, line totals and outlier capping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifetide import LINE_COLUMNS
from lifetide.functions.predicates import (
    is_clean_sale,
    is_complete,
    not_cancellation,
    positive,
)
from lifetide.operators.ordering import exact_quantiles_many
from lifetide.sqlref import CLEAN_LINES, COMPLETE_LINES

DEFAULT_COUNTRY = "United Kingdom"


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop a line with a null in any of its eight columns or a NaN price."""
    return df.filter(is_complete())


def drop_cancellations(df: DataFrame) -> DataFrame:
    """Drop lines whose invoice holds an upper-case C; null invoices stay."""
    return df.filter(not_cancellation())


def keep_positive_quantity(df: DataFrame) -> DataFrame:
    return df.filter(positive("quantity"))


def keep_positive_price(df: DataFrame) -> DataFrame:
    return df.filter(positive("price"))


def filter_country(df: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Exact match: no trimming or case folding; null never matches."""
    return df.filter(F.col("country") == F.lit(country))


def add_line_total(df: DataFrame) -> DataFrame:
    """total_price = quantity * price, as a double."""
    return df.withColumn(
        "total_price", F.col("quantity").cast("double") * F.col("price").cast("double")
    )


def clean_lines(df: DataFrame) -> DataFrame:
    """Complete, non-cancelled sales with positive quantity and price (one filter)."""
    return df.filter(is_clean_sale())


def clean_transactions(df: DataFrame) -> DataFrame:
    """Cleaned lines of the eight columns plus their total."""
    return add_line_total(clean_lines(df).select(*LINE_COLUMNS))


def outlier_bounds(df: DataFrame, columns=("quantity", "price"),
                   low_p: float = 0.01, high_p: float = 0.99,
                   factor: float = 1.5) -> dict[str, tuple[float, float, float, float]]:
    """Per column (q_low, q_high, low, up), where low = q_low - factor * width and
    up = q_high + factor * width, width = q_high - q_low. Exact quantiles."""
    out = {}
    quantiles = exact_quantiles_many(df, list(columns), [low_p, high_p])
    for c in columns:
        q1, q99 = quantiles[c][low_p], quantiles[c][high_p]
        if q1 is None:
            out[c] = (None, None, None, None)
            continue
        width = q99 - q1
        out[c] = (q1, q99, q1 - factor * width, q99 + factor * width)
    return out


def cap_outliers(df: DataFrame, bounds: dict | None = None,
                 columns=("quantity", "price")) -> DataFrame:
    """Clamp each column to its bounds (computed on ``df`` unless given), every
    row kept; the capped columns become doubles. Null stays null."""
    if bounds is None:
        bounds = outlier_bounds(df, columns)
    for c in columns:
        _, _, low, up = bounds[c]
        col = F.col(c).cast("double")
        if low is not None:
            col = F.when(col < F.lit(low), F.lit(low)).when(col > F.lit(up), F.lit(up)).otherwise(col)
        df = df.withColumn(c, col)
    return df


def cleaning_rule_counts(df: DataFrame) -> DataFrame:
    """Rows each cleaning rule removes, in order, then the rows kept (one pass)."""
    complete = is_complete()
    not_cancel = complete & not_cancellation()
    qty_ok = not_cancel & positive("quantity")
    kept = qty_ok & positive("price")
    counts = df.agg(
        F.count_if(~complete).alias("s1"),
        F.count_if(complete & ~not_cancel).alias("s2"),
        F.count_if(not_cancel & ~qty_ok).alias("s3"),
        F.count_if(qty_ok & ~kept).alias("s4"),
        F.count_if(kept).alias("s5"),
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("step"), F.lit(rule).alias("rule"),
                             F.col(f"s{i}").cast("bigint").alias("removed"))
                    for i, rule in enumerate(
                        ["incomplete", "cancellation", "quantity", "price", "kept"], start=1
                    )
                ]
            )
        )
    )


CLEAN_TRANSACTIONS_SQL = f"""
SELECT *, CAST(quantity AS DOUBLE) * price AS total_price FROM ({CLEAN_LINES})"""

DROP_INCOMPLETE_ROWS_SQL = f"SELECT * FROM ({COMPLETE_LINES})"

DROP_CANCELLATIONS_SQL = """
SELECT * FROM invoice_lines WHERE invoice IS NULL OR strpos(invoice, 'C') = 0"""

KEEP_POSITIVE_QUANTITY_SQL = "SELECT * FROM invoice_lines WHERE quantity > 0"

KEEP_POSITIVE_PRICE_SQL = """
SELECT * FROM invoice_lines WHERE price > 0 AND lower(CAST(price AS VARCHAR)) <> 'nan'"""

FILTER_COUNTRY_SQL = "SELECT * FROM invoice_lines WHERE country = 'United Kingdom'"

LINE_TOTALS_SQL = "SELECT *, CAST(quantity AS DOUBLE) * price AS total_price FROM invoice_lines"

CLEANING_RULE_COUNTS_SQL = """
WITH f AS (
  SELECT (invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
          AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND price IS NOT NULL
          AND customer_id IS NOT NULL AND country IS NOT NULL
          AND lower(CAST(price AS VARCHAR)) <> 'nan') AS ok1,
         strpos(invoice, 'C') = 0 AS ok2, quantity > 0 AS ok3, price > 0 AS ok4
  FROM invoice_lines)
SELECT 1 AS step, 'incomplete' AS rule, count(*) FILTER (WHERE NOT ok1) AS removed FROM f
UNION ALL SELECT 2, 'cancellation', count(*) FILTER (WHERE ok1 AND NOT ok2) FROM f
UNION ALL SELECT 3, 'quantity', count(*) FILTER (WHERE ok1 AND ok2 AND NOT ok3) FROM f
UNION ALL SELECT 4, 'price', count(*) FILTER (WHERE ok1 AND ok2 AND ok3 AND NOT ok4) FROM f
UNION ALL SELECT 5, 'kept', count(*) FILTER (WHERE ok1 AND ok2 AND ok3 AND ok4) FROM f"""


EXACT_QUANTILES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({p} AS DOUBLE) AS p, quantile_cont({c}, {p}) AS value FROM ({CLEAN_LINES})"
    for c in ("quantity", "price") for p in (0.01, 0.25, 0.5, 0.75, 0.99)
)

OUTLIER_BOUNDS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, q01, q99, q01 - 1.5 * (q99 - q01) AS low,
       q99 + 1.5 * (q99 - q01) AS up
FROM (SELECT quantile_cont({c}, 0.01) AS q01, quantile_cont({c}, 0.99) AS q99
      FROM ({CLEAN_LINES}) WHERE country = 'United Kingdom')"""
    for c in ("quantity", "price")
)
