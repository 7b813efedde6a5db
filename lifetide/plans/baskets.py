"""What products are bought together, and what to offer a customer because of it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifetide.operators.cleaning import clean_lines
from lifetide.operators.pairs import distinct_items, pair_counts
from lifetide.sqlref import CLEAN_LINES, rfm_segments_sql

#: Product codes start with five digits; other codes are charges.
PRODUCT_CODE = "^[0-9]{5}"
#: Similarities that a block of products has room for, and customers that meet it in one task.
BLOCK_CELLS = 4_000_000
BLOCK_CUSTOMERS = 50_000


def product_lines(lines: DataFrame) -> DataFrame:
    """Clean lines that sell a product."""
    return clean_lines(lines).filter(F.col("stock_code").rlike(PRODUCT_CODE))


def bought_together(lines: DataFrame, companions: int = 5) -> DataFrame:
    """For each product the ``companions`` products found most often on the same invoices.

    confidence: the share of the product's invoices that have the companion. lift: how many
    times more often they meet than if they had nothing to do with each other. Ties go by
    the companion's code. A product that was only ever sold alone has no row.
    """
    held = distinct_items(product_lines(lines), "invoice", "stock_code")
    pairs = pair_counts(held, "invoice", "stock_code", together="invoices_together")
    order = Window.partitionBy("stock_code").orderBy(F.desc("invoices_together"), "companion")
    best = pairs.withColumn("companion_rank", F.row_number().over(order)).filter(F.col("companion_rank") <= companions)
    sizes = held.groupBy("stock_code").agg(F.count(F.lit(1)).alias("_own"))
    others = sizes.select(F.col("stock_code").alias("companion"), F.col("_own").alias("_other"))
    invoices = held.select("invoice").distinct().count()
    together = F.col("invoices_together")
    return best.join(sizes, "stock_code").join(others, "companion").select(
        "stock_code", "companion_rank", "companion", "invoices_together", (together / F.col("_own")).alias("confidence"),
        (together * F.lit(float(invoices)) / (F.col("_own") * F.col("_other"))).alias("lift"),
    )


def similar_products(held: DataFrame) -> DataFrame:
    """(stock_code, offer, similarity) of products with a common customer: the cosine of their
    customers. ``held`` has distinct (customer_id, stock_code) rows."""
    pairs = pair_counts(held, "customer_id", "stock_code", other="offer")
    sizes = held.groupBy("stock_code").agg(F.count(F.lit(1)).cast("double").alias("_own"))
    others = sizes.select(F.col("stock_code").alias("offer"), F.col("_own").alias("_other"))
    return pairs.join(sizes, "stock_code").join(others, "offer").select(
        "stock_code", "offer", (F.col("together") / F.sqrt(F.col("_own") * F.col("_other"))).alias("similarity"))


def best_in_block(bought: pa.Table, similar: pa.Table, offers: int) -> pa.Table:
    """(customer_id, stock_code, score): for each customer of a block the best products of a block of
    products, with all that tie with the last one."""
    codes = similar.column("offer").unique().sort()
    products = pc.unique(bought.column("stock_code"))
    weights = np.zeros((len(products), len(codes)))
    row, column = (pc.index_in(similar.column(c), value_set=v) for c, v in (("stock_code", products), ("offer", codes)))
    met = row.is_valid().to_numpy()
    weights[row.drop_null().to_numpy(), column.to_numpy()[met]] = similar.column("similarity").to_numpy()[met]
    bought = bought.sort_by([("customer_id", "ascending"), ("stock_code", "ascending")])
    customers, first = np.unique(bought.column("customer_id").to_numpy(), return_index=True)
    own = pc.index_in(bought.column("stock_code"), value_set=products).to_numpy()
    known = pc.fill_null(pc.index_in(bought.column("stock_code"), value_set=codes), -1).to_numpy()
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for customer, start, end in zip(customers, first, [*first[1:], len(own)]):
        score = weights[own[start:end]].sum(axis=0)
        had = known[start:end]
        score[had[had >= 0]] = 0
        best = np.flatnonzero(score > 0)
        if len(best) > offers:
            least = np.partition(score[best], -offers)[-offers]
            best = best[score[best] > least - 2e-9]
        found.append((np.full(len(best), customer), best, score[best]))
    ids, at, scores = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    return pa.table({"customer_id": pa.array(ids, pa.int64()), "stock_code": codes.take(pa.array(at, pa.int64())), "score": pa.array(scores, pa.float64())})


def product_offers(lines: DataFrame, customers: DataFrame, offers: int = 5, block_cells: int = BLOCK_CELLS,
                   block_customers: int = BLOCK_CUSTOMERS) -> DataFrame:
    """For each of the ``customers`` the ``offers`` products they never bought that are most similar
    to all they bought.

    The customers' purchases times the products' similarities is a product of two sparse
    matrices. It is worked out in blocks of customers and products of bounded size, and only
    the best of each block leave it. Equal scores, to 9 decimals, go by the product's code.
    """
    held = distinct_items(product_lines(lines), "customer_id", "stock_code")
    asked = customers.select("customer_id").distinct()
    products = held.select("stock_code").distinct().count()
    across, down = products**2 // block_cells + 1, asked.count() // block_customers + 1
    part = lambda column, parts: F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    bought = held.join(asked, "customer_id").withColumn("_down", part("customer_id", down)).withColumn("_across", every(across))
    similar = similar_products(held).withColumn("_across", part("offer", across)).withColumn("_down", every(down))
    scores = bought.groupBy("_down", "_across").cogroup(similar.groupBy("_down", "_across")).applyInArrow(
        lambda left, right: best_in_block(left, right, offers), "customer_id long, stock_code string, score double")
    order = Window.partitionBy("customer_id").orderBy(F.desc(F.round("score", 9)), "stock_code")
    return scores.withColumn("offer_rank", F.row_number().over(order)).filter(F.col("offer_rank") <= offers).select(
        "customer_id", "offer_rank", "stock_code", "score")


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT invoice, stock_code FROM ({CLEAN_LINES}) WHERE regexp_matches(stock_code, '^[0-9]{{5}}')),
n AS (SELECT stock_code, count(*) AS n FROM b GROUP BY stock_code),
p AS (SELECT x.stock_code, y.stock_code AS companion, count(*) AS together
      FROM b x JOIN b y USING (invoice) WHERE x.stock_code <> y.stock_code GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY together DESC, companion) AS k FROM p)
SELECT r.stock_code, k, companion, together, together / x.n AS confidence,
       together / x.n / (y.n / (SELECT count(DISTINCT invoice) FROM b)) AS lift
FROM r JOIN n x ON x.stock_code = r.stock_code JOIN n y ON y.stock_code = companion
WHERE k <= 5"""

WIN_BACK_OFFERS_SQL = f"""
WITH b AS (SELECT DISTINCT customer_id, stock_code FROM ({CLEAN_LINES}) WHERE regexp_matches(stock_code, '^[0-9]{{5}}')),
n AS (SELECT stock_code, count(*) AS n FROM b GROUP BY stock_code),
p AS (SELECT x.stock_code, y.stock_code AS offer, count(*) AS together
      FROM b x JOIN b y USING (customer_id) WHERE x.stock_code <> y.stock_code GROUP BY ALL),
s AS (SELECT p.stock_code, offer, together / sqrt(x.n * y.n) AS similarity
      FROM p JOIN n x ON x.stock_code = p.stock_code JOIN n y ON y.stock_code = offer),
c AS (SELECT customer_id FROM ({rfm_segments_sql()}) WHERE segment = 'at_risk'),
o AS (SELECT customer_id, offer, sum(similarity) AS score
      FROM b JOIN c USING (customer_id) JOIN s USING (stock_code) GROUP BY ALL),
r AS (SELECT o.customer_id, row_number() OVER (PARTITION BY o.customer_id ORDER BY round(score, 9) DESC, offer) AS k, offer, score
      FROM o LEFT JOIN b ON b.customer_id = o.customer_id AND b.stock_code = offer WHERE b.stock_code IS NULL)
SELECT * FROM r WHERE k <= 5"""
