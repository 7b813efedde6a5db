"""Typing raw workbook rows into invoice lines, with a quarantine of rejects.

Input rows are (file_name, sheet_name, row_no, cells) as exported from the
workbooks' sheets. A sheet is a data sheet when its first row is one of the two
header layouts; its later rows that are neither blank nor a repeated header are
data rows. Every cell is checked and converted with built-in expressions, so
the typing runs in the JVM next to the rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifetide.runtime import written_table
from lifetide.sources.xlsx import read_tables

#: The two header rows a data sheet can start with, in column order.
HEADERS = [
    ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID",
     "Country"],
    ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
     "CustomerID", "Country"],
]
FIELDS = ["invoice", "stock_code", "description", "quantity", "invoice_date", "price",
          "customer_id", "country"]
#: Order in which a reject's failing column is reported.
TYPED = ["quantity", "invoice_date", "price", "customer_id"]
#: Spreadsheet serial day 0.
SERIAL_EPOCH = "1899-12-30 00:00:00"

#: Days of 0001-01-01 and of the day after 9999-12-31.
SERIAL_RANGE = (-693593, 2958466)

_INT = r"^[+-]?[0-9]+(\.0)?\z"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_CUSTOMER = r"^[0-9]+(\.0)?\z"
_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?\z"
_DMY = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})\z"


def _cell(i: int) -> Column:
    v = F.coalesce(F.get(F.col("cells"), i), F.lit(""))
    return F.when(v == "", F.lit(None)).otherwise(v)


def _clock(date: Column, hour: Column, minute: Column, second: Column,
           micros: Column) -> Column:
    """A zone-less timestamp from a valid date and clock fields; null when the
    date or the time of day is impossible."""
    ok = (hour < 24) & (minute < 60) & (second < 60)
    h, m, s = hour.cast("bigint"), minute.cast("bigint"), second.cast("bigint")
    total = (h * 3600 + m * 60 + s) * 1_000_000 + micros.cast("bigint")
    ts = F.timestamp_add("MICROSECOND", total, date.cast("timestamp_ntz"))
    return F.when(date.isNotNull() & ok, ts)


def parse_invoice_date(text: Column) -> Column:
    """Serial day number (rounded to the second), 'YYYY-MM-DD HH:MM:SS[.f]' or
    'DD/MM/YYYY HH:MM'; null when the text fits none or names an impossible date."""
    days = text.try_cast("double")
    in_range = (days >= SERIAL_RANGE[0]) & (days < SERIAL_RANGE[1])
    serial_secs = F.when(in_range, F.round(days * 86400)).cast("bigint")
    serial = F.timestamp_add("SECOND", serial_secs, F.lit(SERIAL_EPOCH).cast("timestamp_ntz"))

    def part(pattern, i):
        return F.regexp_extract(text, pattern, i)

    iso_date = F.try_to_date(F.concat_ws("-", part(_ISO, 1), part(_ISO, 2), part(_ISO, 3)),
                             "yyyy-MM-dd")
    frac = part(_ISO, 7)
    micros = F.when(frac == "", F.lit(0)).otherwise(
        F.rpad(F.substring(frac, 2, 6), 6, "0").cast("int"))
    iso = _clock(iso_date, part(_ISO, 4).cast("int"), part(_ISO, 5).cast("int"),
                 part(_ISO, 6).cast("int"), micros)
    dmy_date = F.try_to_date(F.concat_ws("-", part(_DMY, 3), part(_DMY, 2), part(_DMY, 1)),
                             "yyyy-MM-dd")
    dmy = _clock(dmy_date, part(_DMY, 4).cast("int"), part(_DMY, 5).cast("int"), F.lit(0),
                 F.lit(0))
    return (
        F.when(text.rlike(_DECIMAL), serial)
        .when(text.rlike(_ISO), iso)
        .when(text.rlike(_DMY), dmy)
    )


def data_rows(rows: DataFrame) -> DataFrame:
    """Rows of data sheets after the header that are neither blank nor a header.

    Whether a sheet is a data sheet is decided from its first row with a window
    over the sheet's own rows (a few thousand at most).
    """
    headers = [F.array(*[F.lit(h) for h in hdr]) for hdr in HEADERS]
    is_header = (F.col("cells") == headers[0]) | (F.col("cells") == headers[1])
    sheet = Window.partitionBy("file_name", "sheet_name")
    first_is_header = F.max(F.when(F.col("row_no") == 1, is_header)).over(sheet)
    blank = F.forall(F.col("cells"), lambda c: c == "")
    return (
        rows.withColumn("_data_sheet", F.coalesce(first_is_header, F.lit(False)))
        .filter(F.col("_data_sheet") & (F.col("row_no") > 1) & ~blank & ~is_header)
        .drop("_data_sheet")
    )


def typed_cells(rows: DataFrame) -> DataFrame:
    """Adds the eight typed fields and ``reason``: the first typed column whose
    non-empty cell fails its rule, or null for an accepted row."""
    text = {f: _cell(i) for i, f in enumerate(FIELDS)}
    whole = {
        f: F.when(text[f].rlike(pattern), F.regexp_replace(text[f], r"\.0\z", "").try_cast("bigint"))
        for f, pattern in (("quantity", _INT), ("customer_id", _CUSTOMER))
    }
    price_ok = text["price"].rlike(_DECIMAL)
    date = parse_invoice_date(text["invoice_date"])
    fails = {
        "quantity": text["quantity"].isNotNull() & whole["quantity"].isNull(),
        "invoice_date": text["invoice_date"].isNotNull() & date.isNull(),
        "price": text["price"].isNotNull() & ~price_ok,
        "customer_id": text["customer_id"].isNotNull() & whole["customer_id"].isNull(),
    }
    reason = None
    for name in TYPED:
        reason = (F.when(fails[name], F.lit(name)) if reason is None
                  else reason.when(fails[name], F.lit(name)))
    return rows.select(
        "file_name", "sheet_name", "row_no", "cells",
        text["invoice"].alias("invoice"),
        text["stock_code"].alias("stock_code"),
        text["description"].alias("description"),
        whole["quantity"].alias("quantity"),
        date.alias("invoice_date"),
        F.when(price_ok, text["price"].cast("double")).alias("price"),
        whole["customer_id"].alias("customer_id"),
        text["country"].alias("country"),
        reason.alias("reason"),
    )


LINE_OUTPUT = ["file_name", "sheet_name", "row_no", *FIELDS]


def typed_lines(rows: DataFrame) -> DataFrame:
    """Accepted data rows as typed invoice lines (repeats included)."""
    t = typed_cells(data_rows(rows))
    return t.filter(F.col("reason").isNull()).select(*LINE_OUTPUT)


def rejected_rows(rows: DataFrame) -> DataFrame:
    """Data rows that cannot be typed, with the first failing column."""
    t = typed_cells(data_rows(rows))
    return t.filter(F.col("reason").isNotNull()).select(
        "file_name", "sheet_name", "row_no", "reason", "cells")


# -- resumable ingest ----------------------------------------------------------------

def ingested(spark, root: str) -> DataFrame | None:
    """Manifest of committed (file_name, run) pairs under ``root``."""
    return written_table(spark, os.path.join(root, "manifest"))


def ingest(rows: DataFrame, root: str) -> None:
    """Type every file not yet ingested under ``root`` and commit it.

    Typed lines and rejects are written under a new run id first; the run's
    file names are then appended to the manifest, which is the commit. Readers
    only see runs in the manifest, so a stop before the commit leaves no trace
    and a rerun types those files again; committed files are skipped.
    """
    spark = rows.sparkSession
    run = "r" + uuid.uuid4().hex[:12]
    done = ingested(spark, root)
    todo = rows if done is None else rows.join(done.select("file_name"), "file_name", "left_anti")
    t = typed_cells(data_rows(todo)).persist()
    try:
        files = todo.select("file_name").distinct().withColumn("run", F.lit(run))
        t.filter(F.col("reason").isNull()).select(*LINE_OUTPUT).write.mode(
            "overwrite").parquet(os.path.join(root, "lines", f"run={run}"))
        t.filter(F.col("reason").isNotNull()).select(
            "file_name", "sheet_name", "row_no", "reason", "cells").write.mode(
            "overwrite").parquet(os.path.join(root, "rejects", f"run={run}"))
        files.write.mode("append").parquet(os.path.join(root, "manifest"))
    finally:
        t.unpersist()


def ingest_files(files: DataFrame, root: str, sheet: str) -> None:
    """Open every workbook of (file_name, content) not yet ingested under ``root`` and commit it.

    Only the sheet of that name is read. As in ``ingest``, typed lines and rejects count
    once their file is in the manifest; ``unreadable`` lists files without rows and why.
    """
    spark = files.sparkSession
    run = "r" + uuid.uuid4().hex[:12]
    done = ingested(spark, root)
    todo = files if done is None else files.join(done.select("file_name"), "file_name", "left_anti")
    # Opening a file takes longer than moving it, so files are dealt to many tasks.
    dealt = todo.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file_name")
    rows = read_tables(dealt, sheet, HEADERS).persist()
    target = lambda part: os.path.join(root, part, f"run={run}")
    try:
        broken = rows.filter("problem is not null").select("file_name", F.col("problem").alias("reason"))
        broken.write.parquet(target("unreadable"))
        t = typed_cells(rows.join(broken, "file_name", "left_anti"))
        t.filter(F.col("reason").isNull()).select(*LINE_OUTPUT).write.parquet(target("lines"))
        t.filter(F.col("reason").isNotNull()).select("file_name", "sheet_name", "row_no", "reason", "cells").write.parquet(target("rejects"))
        todo.select("file_name").withColumn("run", F.lit(run)).write.mode("append").parquet(os.path.join(root, "manifest"))
    finally:
        rows.unpersist()


def committed(spark, root: str, part: str) -> DataFrame:
    """Rows of ``lines`` or ``rejects`` from committed runs only."""
    data = spark.read.option("basePath", os.path.join(root, part)).parquet(
        os.path.join(root, part, "run=*"))
    manifest = spark.read.parquet(os.path.join(root, "manifest"))
    return data.join(manifest, ["file_name", "run"], "left_semi").drop("run")


def _header_sql(h: list[str]) -> str:
    return "[" + ", ".join(f"'{x}'" for x in h) + "]"


_DATA_ROWS_SQL = f"""
WITH h AS (SELECT file_name, sheet_name FROM sheet_rows
           WHERE row_no = 1 AND (cells = {_header_sql(HEADERS[0])} OR cells = {_header_sql(HEADERS[1])}))
SELECT r.* FROM sheet_rows r JOIN h USING (file_name, sheet_name)
WHERE row_no > 1 AND len(cells) > 0 AND NOT list_bool_and(list_transform(cells, lambda x: x = ''))
  AND NOT (cells = {_header_sql(HEADERS[0])} OR cells = {_header_sql(HEADERS[1])})"""

_TYPED_SQL = f"""
WITH d AS ({_DATA_ROWS_SQL}),
c AS (SELECT file_name, sheet_name, row_no, cells,
             {", ".join(f"nullif(coalesce(cells[{i + 1}], ''), '') AS c{i + 1}" for i in range(8))}
      FROM d),
t AS (
  SELECT *,
    regexp_full_match(c4, '[+-]?[0-9]+(\\.0)?') AS q_ok,
    regexp_full_match(c6, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') AS p_ok,
    regexp_full_match(c7, '[0-9]+(\\.0)?') AS k_ok,
    CASE
      WHEN regexp_full_match(c5, '[0-9]+(\\.[0-9]*)?')
        THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(CAST(c5 AS DOUBLE) * 86400) AS BIGINT))
      WHEN regexp_full_match(c5, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
        THEN try_strptime(c5, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(c5, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{1,6}}')
        THEN try_strptime(c5, '%Y-%m-%d %H:%M:%S.%f')
      WHEN regexp_full_match(c5, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}')
        THEN try_strptime(c5, '%d/%m/%Y %H:%M')
    END AS dt
  FROM c),
r AS (
  SELECT *, CASE WHEN c4 IS NOT NULL AND NOT q_ok THEN 'quantity'
                 WHEN c5 IS NOT NULL AND dt IS NULL THEN 'invoice_date'
                 WHEN c6 IS NOT NULL AND NOT p_ok THEN 'price'
                 WHEN c7 IS NOT NULL AND NOT k_ok THEN 'customer_id' END AS reason
  FROM t)
SELECT * FROM r"""

WORKBOOK_INGEST_SQL = f"""
SELECT file_name, sheet_name, row_no, c1 AS invoice, c2 AS stock_code, c3 AS description,
       CAST(regexp_replace(c4, '\\.0$', '') AS BIGINT) AS quantity, CAST(dt AS TIMESTAMP) AS invoice_date,
       CAST(c6 AS DOUBLE) AS price, CAST(regexp_replace(c7, '\\.0$', '') AS BIGINT) AS customer_id,
       c8 AS country
FROM ({_TYPED_SQL}) WHERE reason IS NULL"""

WORKBOOK_INGEST_REJECTS_SQL = f"""
SELECT file_name, sheet_name, row_no, reason, cells FROM ({_TYPED_SQL}) WHERE reason IS NOT NULL"""
