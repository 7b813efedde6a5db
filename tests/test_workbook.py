"""Typing workbook rows: header layouts, cell rules, rejects and reruns."""

from __future__ import annotations

import datetime as dt
import tempfile

from lifetide.sources import workbook

H1 = workbook.HEADERS[0]
H2 = workbook.HEADERS[1]


def _rows(spark):
    # Made-up workbook rows covering both layouts and dirty cells.
    rows = [
        ("a.xlsx", "Lines", 1, H1),
        ("a.xlsx", "Lines", 2, ["8000001", "85123A", "MUG", "6", "40886.67638888889", "2.55", "17850", "United Kingdom"]),
        ("a.xlsx", "Lines", 3, []),
        ("a.xlsx", "Lines", 4, ["", "", ""]),
        ("a.xlsx", "Lines", 5, H1),
        ("a.xlsx", "Lines", 6, ["C8000002", "85123A", "MUG", "-6.0", "2010-12-01 08:26:00.5", "2.55", "17850.0", "France"]),
        ("a.xlsx", "Lines", 7, ["8000003", "22", "CUP", "1,200", "01/12/2010 08:26", "1", "1", "X"]),
        ("a.xlsx", "Lines", 8, ["8000004", "22", "CUP", "2", "31/02/2011 10:00", "abc", "", "X"]),
        ("a.xlsx", "Lines", 9, ["8000005", "22", "CUP", "2", "01/12/2010 08:26", "1.5"]),
        ("a.xlsx", "Notes", 1, ["Exported by till system"]),
        ("a.xlsx", "Notes", 2, ["8000006", "22", "CUP", "2", "40000", "1", "1", "X"]),
        ("b.xlsx", "Sheet1", 1, H2),
        ("b.xlsx", "Sheet1", 2, ["8000007", "22", "CUP", "n/a", "40000", "1", "1", "X"]),
        ("b.xlsx", "Sheet1", 3, ["8000008", "22", "CUP", "3", "40000.5", "0.5", "12.5", "X"]),
    ]
    return spark.createDataFrame(rows, "file_name string, sheet_name string, row_no long, cells array<string>")


def test_typing_and_rejects(spark):
    rows = _rows(spark)
    lines = {(r["file_name"], r["row_no"]): r for r in workbook.typed_lines(rows).collect()}
    assert set(lines) == {("a.xlsx", 2), ("a.xlsx", 6), ("a.xlsx", 9)}
    first = lines[("a.xlsx", 2)]
    assert first["quantity"] == 6 and first["customer_id"] == 17850
    assert first["invoice_date"] == dt.datetime(2011, 12, 9, 16, 14)
    second = lines[("a.xlsx", 6)]
    assert second["quantity"] == -6 and second["customer_id"] == 17850
    assert second["invoice_date"] == dt.datetime(2010, 12, 1, 8, 26, 0, 500000)
    short = lines[("a.xlsx", 9)]
    assert short["customer_id"] is None and short["country"] is None
    rejects = {(r["file_name"], r["row_no"]): r["reason"] for r in workbook.rejected_rows(rows).collect()}
    assert rejects == {("a.xlsx", 7): "quantity", ("a.xlsx", 8): "invoice_date",
                       ("b.xlsx", 2): "quantity", ("b.xlsx", 3): "customer_id"}


def test_rerun_skips_committed_files(spark):
    rows = _rows(spark)
    root = tempfile.mkdtemp(prefix="ingest-")
    workbook.ingest(rows.filter("file_name = 'a.xlsx'"), root)
    workbook.ingest(rows, root)
    workbook.ingest(rows, root)
    lines = workbook.committed(spark, root, "lines")
    assert lines.count() == 3
    assert workbook.committed(spark, root, "rejects").count() == 4
