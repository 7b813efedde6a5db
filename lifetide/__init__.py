"""lifetide: customer analytics on Spark.

From a table of retail invoice lines the library profiles and cleans the data,
scores customers by recency, frequency and spend (RFM), sorts them into named
marketing segments, and forecasts purchases and discounted lifetime value with
the BG/NBD and Gamma-Gamma models fitted by distributed aggregation.

Every operator is a function from DataFrame to DataFrame (or to a small result
computed by Spark aggregates), so pipelines compose with ``df.transform``.
"""

LINE_COLUMNS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
]
