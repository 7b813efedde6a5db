"""Reference SQL fragments shared by the queries' own SQL statements.

Each query module holds a SQL statement (DuckDB dialect, over views named after
the tables) that states what the query returns; the tests compare the Spark
result with it. These are the pieces they share.
"""



def clean_lines_sql(source: str = "invoice_lines") -> str:
    """Cleaned lines of ``source``: no null column, price not NaN, no upper-case
    C in the invoice, positive quantity and price; repeats kept."""
    return f"""
SELECT * FROM {source}
WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
  AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND price IS NOT NULL
  AND customer_id IS NOT NULL AND country IS NOT NULL AND lower(CAST(price AS VARCHAR)) <> 'nan'
  AND strpos(invoice, 'C') = 0 AND quantity > 0 AND price > 0
"""


#: Cleaned invoice lines.
CLEAN_LINES = """
SELECT * FROM invoice_lines
WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
  AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND price IS NOT NULL
  AND customer_id IS NOT NULL AND country IS NOT NULL AND lower(CAST(price AS VARCHAR)) <> 'nan'
  AND strpos(invoice, 'C') = 0 AND quantity > 0 AND price > 0
"""

#: Lines with no null column and no NaN price.
COMPLETE_LINES = """
SELECT * FROM invoice_lines
WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
  AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND price IS NOT NULL
  AND customer_id IS NOT NULL AND country IS NOT NULL AND lower(CAST(price AS VARCHAR)) <> 'nan'
"""

#: The ten segment patterns as a CASE over a column named code.
SEGMENT_CASE = """
CASE
  WHEN regexp_full_match(code, '[1-2][1-2]') THEN 'hibernating'
  WHEN regexp_full_match(code, '[1-2][3-4]') THEN 'at_risk'
  WHEN regexp_full_match(code, '[1-2]5') THEN 'cant_loose'
  WHEN regexp_full_match(code, '3[1-2]') THEN 'about_to_sleep'
  WHEN regexp_full_match(code, '33') THEN 'need_attention'
  WHEN regexp_full_match(code, '[3-4][4-5]') THEN 'loyal_customers'
  WHEN regexp_full_match(code, '41') THEN 'promising'
  WHEN regexp_full_match(code, '51') THEN 'new_customers'
  WHEN regexp_full_match(code, '[4-5][2-3]') THEN 'potential_loyalists'
  WHEN regexp_full_match(code, '5[4-5]') THEN 'champions'
  ELSE code
END
"""


def rfm_segments_sql(clean_sql: str = CLEAN_LINES, analysis_date: str = "2011-12-11 00:00:00",
                     with_scores: bool = False) -> str:
    """RFM metrics, quintile scores and segments over the lines of ``clean_sql``."""
    cols = ("customer_id, recency, frequency, monetary, r_score AS recency_score, "
            "f_score AS frequency_score, m_score AS monetary_score, code AS rfm_code, "
            if with_scores else "customer_id, recency, frequency, monetary, ")
    return f"""
WITH clean AS ({clean_sql}),
m AS (
  SELECT customer_id,
         CAST(floor(date_diff('microsecond', max(invoice_date),
                    TIMESTAMP '{analysis_date}') / 86400000000) AS BIGINT) AS recency,
         count(DISTINCT invoice) AS frequency,
         sum(quantity * price) AS monetary
  FROM clean GROUP BY customer_id HAVING sum(quantity * price) > 0
),
e AS (
  SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS re,
         quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS me, count(*) AS n FROM m
),
k AS (SELECT m.*, row_number() OVER (ORDER BY frequency, customer_id) AS k FROM m),
s AS (
  SELECT k.*,
    CAST(5 - (recency > re[1])::INT - (recency > re[2])::INT - (recency > re[3])::INT
         - (recency > re[4])::INT AS INT) AS r_score,
    CAST(greatest(1, (5 * (k - 1) + n - 2) // (n - 1)) AS INT) AS f_score,
    CAST(1 + (monetary > me[1])::INT + (monetary > me[2])::INT + (monetary > me[3])::INT
         + (monetary > me[4])::INT AS INT) AS m_score
  FROM k, e
),
c AS (SELECT *, r_score::VARCHAR || f_score::VARCHAR AS code FROM s)
SELECT {cols}{SEGMENT_CASE} AS segment FROM c
"""


def grouped_segments_sql(metrics_sql: str, group: str) -> str:
    """rfm_segments within each value of ``group`` over a metrics query with
    columns (group, customer_id, recency, frequency, monetary); groups with
    fewer than two customers or repeated recency edges are left out."""
    return f"""
WITH m AS ({metrics_sql}),
e AS (SELECT {group}, quantile_cont(recency, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS re,
             count(*) AS n FROM m GROUP BY {group}),
ok AS (SELECT * FROM e WHERE n >= 2 AND re[1] < re[2] AND re[2] < re[3] AND re[3] < re[4]
         AND re[4] < re[5] AND re[5] < re[6]),
k AS (SELECT m.*, row_number() OVER (PARTITION BY {group} ORDER BY frequency, customer_id) AS k
      FROM m),
s AS (
  SELECT k.*,
    CAST(5 - (recency > re[2])::INT - (recency > re[3])::INT - (recency > re[4])::INT
         - (recency > re[5])::INT AS INT) AS r_score,
    CAST(greatest(1, (5 * (k - 1) + n - 2) // (n - 1)) AS INT) AS f_score
  FROM k JOIN ok USING ({group})
),
c AS (SELECT *, r_score::VARCHAR || f_score::VARCHAR AS code FROM s)
SELECT {group}, customer_id, recency, frequency, monetary, {SEGMENT_CASE} AS segment FROM c
"""


def snapshot_metrics_sql(dates: list[str]) -> str:
    """Per snapshot date: RFM metrics of the clean lines dated before it."""
    values = ", ".join(f"TIMESTAMP '{d}'" for d in dates)
    return f"""
SELECT d.snapshot, customer_id,
       CAST(floor(date_diff('microsecond', max(invoice_date), d.snapshot) / 86400000000) AS BIGINT)
         AS recency,
       count(DISTINCT invoice) AS frequency, sum(quantity * price) AS monetary
FROM ({CLEAN_LINES}) c JOIN (SELECT unnest([{values}]) AS snapshot) d ON c.invoice_date < d.snapshot
GROUP BY d.snapshot, customer_id HAVING sum(quantity * price) > 0"""


def month_start_literals(first=(2010, 2), last=(2011, 12)) -> list[str]:
    out, (y, m) = [], first
    while (y, m) <= last:
        out.append(f"{y:04d}-{m:02d}-01 00:00:00")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out
