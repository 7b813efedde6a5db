"""Workbook files to sheet rows, then typed lines."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile

from lifetide.sources import workbook
from lifetide.sources.xlsx import read_workbook_rows

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _write_workbook(path: str) -> None:
    # A made-up two-sheet workbook: shared and inline strings, numbers, a gap.
    shared = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price",
              "Customer ID", "Country", "WHITE MUG", "United Kingdom", "Exported by till"]
    sst = f'<sst {_NS}>' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>"
    header = "".join(f'<c r="{chr(65 + i)}1" t="s"><v>{i}</v></c>' for i in range(8))
    row2 = ('<c r="A2"><v>536365</v></c><c r="B2" t="inlineStr"><is><t>85123A</t></is></c>'
            '<c r="C2" t="s"><v>8</v></c><c r="D2"><v>6</v></c><c r="E2"><v>40148.35</v></c>'
            '<c r="F2"><v>2.55</v></c><c r="G2"><v>17850</v></c><c r="H2" t="s"><v>9</v></c>')
    row3 = '<c r="A3"><v>536366</v></c><c r="D3"><v>1</v></c>'
    sheet1 = (f'<worksheet {_NS}><sheetData><row r="1">{header}</row><row r="2">{row2}</row>'
              f'<row r="3">{row3}</row></sheetData></worksheet>')
    sheet2 = (f'<worksheet {_NS}><sheetData><row r="1"><c r="A1" t="s"><v>10</v></c></row>'
              '</sheetData></worksheet>')
    book = (f'<workbook {_NS} {_RNS}><sheets><sheet name="Lines" sheetId="1" r:id="rId1"/>'
            '<sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", book)
        zf.writestr("xl/_rels/workbook.xml.rels", rels)
        zf.writestr("xl/sharedStrings.xml", sst)
        zf.writestr("xl/worksheets/sheet1.xml", sheet1)
        zf.writestr("xl/worksheets/sheet2.xml", sheet2)


def test_workbook_files_become_sheet_rows(spark):
    folder = tempfile.mkdtemp(prefix="xlsx-")
    for name in ("a.xlsx", "b.xlsx"):
        _write_workbook(os.path.join(folder, name))
    rows = read_workbook_rows(spark, folder)
    got = sorted((os.path.basename(r["file_name"]), r["sheet_name"], r["row_no"], r["cells"])
                 for r in rows.collect())
    assert len(got) == 8
    assert got[1] == ("a.xlsx", "Lines", 2, ["536365", "85123A", "WHITE MUG", "6", "40148.35",
                                             "2.55", "17850", "United Kingdom"])
    assert got[2] == ("a.xlsx", "Lines", 3, ["536366", "", "", "1"])
    assert got[3] == ("a.xlsx", "Notes", 1, ["Exported by till"])
    lines = workbook.typed_lines(rows).collect()
    assert sorted(r["invoice"] for r in lines) == ["536365", "536365", "536366", "536366"]


def _sheet_file(rows: str, sheet: str = "Year 2010-2011", shared: str = "") -> bytes:
    # A made-up workbook of one sheet.
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {_NS} {_RNS}><sheets><sheet name="{sheet}" sheetId="1" r:id="a"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="a" Target="/xl/s.xml"/></Relationships>')
        zf.writestr("xl/sharedStrings.xml", f"<sst {_NS}>{shared}</sst>")
        zf.writestr("xl/s.xml", f"<worksheet {_NS}><sheetData>{rows}</sheetData></worksheet>")
    return content.getvalue()


def _text_row(*cells: str) -> str:
    return "<row>" + "".join(f'<c t="inlineStr"><is><t>{c}</t></is></c>' for c in cells) + "</row>"


def test_a_folder_of_uploaded_workbooks(spark, tmp_path):
    header = _text_row("Country", "CustomerID", "UnitPrice", "InvoiceDate", "Quantity", "Description", "StockCode", "InvoiceNo")
    runs = "<si><r><t>RED </t></r><r><rPr/><t>MUG</t></r><rPh><t>not read</t></rPh></si>"
    good = ('<row/><row><c t="inlineStr"><is><t>France</t></is></c><c><v>12345.0</v></c><c><v>2.5</v></c><c><v>40600.5</v></c><c><v>6</v></c>'
            '<c t="s"><v>0</v></c><c><v>8.5123E4</v></c><c><v>536365</v></c></row>')
    bad = '<row r="9"><c r="E9" t="inlineStr"><is><t>n/a</t></is></c><c r="H9"><v>7</v></c></row>'
    files = {
        "good": _sheet_file(header + good + bad, shared=runs), "other": _sheet_file(header + good, "Year 2009-2010", runs),
        "headless": _sheet_file(_text_row("a", "b")), "cut": _sheet_file(header + good, shared=runs)[:400], "empty": b"",
        "torn": _sheet_file(header + good + "<row><c>", shared=runs),
    }
    table = spark.createDataFrame(list(files.items()), "file_name string, content binary")
    root = str(tmp_path)
    workbook.ingest_files(table.filter("file_name <> 'other'"), root, "Year 2010-2011")
    workbook.ingest_files(table, root, "Year 2010-2011")
    lines = [tuple(r) for r in workbook.committed(spark, root, "lines").collect()]
    assert lines == [("good", "Year 2010-2011", 3, "536365", "85123", "RED MUG", 6, dt.datetime(2011, 2, 26, 12), 2.5, 12345, "France")]
    assert [(r.file_name, r.row_no, r.reason) for r in workbook.committed(spark, root, "rejects").collect()] == [("good", 9, "quantity")]
    reasons = {r.file_name: r.reason for r in workbook.committed(spark, root, "unreadable").collect()}
    assert set(reasons) == {"other", "headless", "cut", "empty", "torn"} and "header" in reasons["headless"]
    assert workbook.ingested(spark, root).count() == len(files)
