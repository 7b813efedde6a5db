"""Which sale a cancellation takes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifetide.functions.predicates import is_cancellation
from lifetide.operators.asof import latest_before
from lifetide.operators.cleaning import clean_lines
from lifetide.sqlref import CLEAN_LINES

KEYS = ["customer_id", "stock_code"]


def cancelled_sales(lines: DataFrame) -> DataFrame:
    """One row for each customer, cancellation invoice and product, with the customer's latest sale of
    the product until then; sale columns are null if there is none.

    Quantities need not agree, and several cancellations may point to one sale. Of sales at
    the same time, the one with the greatest invoice text counts. sold_quantity is what
    that invoice had sold of the product by the time of the cancellation.
    """
    back = lines.filter(is_cancellation() & (F.col("quantity") < 0) & F.col("invoice_date").isNotNull())
    for key in KEYS:
        back = back.filter(F.col(key).isNotNull())
    back = back.groupBy("customer_id", F.col("invoice").alias("cancel_invoice"), "stock_code").agg(
        F.min("invoice_date").alias("cancelled_at"), (-F.sum("quantity")).alias("cancelled_quantity"))
    sales = clean_lines(lines).groupBy(*KEYS, F.col("invoice").alias("sale_invoice"), F.col("invoice_date").alias("sold_at")).agg(F.sum("quantity").alias("sold_quantity"))
    until = Window.partitionBy(*KEYS, "sale_invoice").orderBy("sold_at")
    sales = sales.withColumn("sold_quantity", F.sum("sold_quantity").over(until))
    found = latest_before(back, sales, KEYS, "cancelled_at", "sold_at", ["sale_invoice"], "sale")
    return found.select(
        "customer_id", "cancel_invoice", "stock_code", "cancelled_at", "cancelled_quantity", "sale.sale_invoice", "sale.sold_at", "sale.sold_quantity")


CANCELLED_SALES_SQL = f"""
WITH c AS (SELECT customer_id, invoice AS cancel_invoice, stock_code, min(invoice_date) AS cancelled_at, -sum(quantity) AS cancelled_quantity
           FROM invoice_lines
           WHERE strpos(invoice, 'C') > 0 AND quantity < 0 AND customer_id IS NOT NULL AND stock_code IS NOT NULL AND invoice_date IS NOT NULL
           GROUP BY ALL),
s AS (SELECT c.customer_id, cancel_invoice, c.stock_code, invoice, max(invoice_date) AS sold_at, sum(quantity) AS sold_quantity
      FROM c JOIN ({CLEAN_LINES}) l ON l.customer_id = c.customer_id AND l.stock_code = c.stock_code AND l.invoice_date <= cancelled_at
      GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id, cancel_invoice, stock_code ORDER BY sold_at DESC, invoice DESC) AS k FROM s)
SELECT c.customer_id, c.cancel_invoice, c.stock_code, cancelled_at, cancelled_quantity, invoice, sold_at, sold_quantity
FROM c LEFT JOIN (SELECT * FROM r WHERE k = 1) r
  ON r.customer_id = c.customer_id AND r.cancel_invoice = c.cancel_invoice AND r.stock_code = c.stock_code"""
