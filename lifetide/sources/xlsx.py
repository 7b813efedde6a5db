"""Reading .xlsx workbook files into sheet rows, in parallel across files.

A workbook cannot be split, so each file is one unit of work: Spark lists the
files (``binaryFile``), and each task opens its files with the standard
library's ``zipfile`` and streams every sheet's XML, emitting one row per
spreadsheet row: (file_name, sheet_name, row_no, cells). Cells run from column A
with skipped cells as "" and trailing empty cells dropped; numbers keep the text
the file stores (an invoice 536365 stays "536365"). The rows then go through
the same typing and quarantine as exported sheet rows (``sources.workbook``).
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# The parser ships to executors by value: they need only the standard library,
# pandas and pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_SCHEMA = "file_name string, sheet_name string, row_no bigint, cells array<string>"
_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_COL = re.compile(r"^([A-Z]+)")


def _column_index(ref: str) -> int:
    letters = _COL.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(elem) -> str:
    """The text of all formatted runs, without pronunciation hints."""
    runs = [elem, *elem.findall(f"{_MAIN}r")]
    return "".join(t.text or "" for run in runs for t in run.findall(f"{_MAIN}t"))


def _number(text: str) -> str:
    """A stored number as text: whole ones as plain digits, others as they are."""
    try:
        value = Decimal(text)
        return format(value.to_integral_value(), "f") if value == value.to_integral_value() else text
    except ArithmeticError:
        return text


def parse_workbook(content: bytes, only: str | None = None):
    """Yield (sheet_name, row_no, cells) for every row of every sheet, or of one sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        names = set(zf.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            with zf.open("xl/sharedStrings.xml") as f:
                for _, el in ElementTree.iterparse(f):
                    if el.tag == f"{_MAIN}si":
                        shared.append(_text(el))
                        el.clear()
        rels = {}
        with zf.open("xl/_rels/workbook.xml.rels") as f:
            for rel in ElementTree.parse(f).getroot().iter(f"{_PKG_REL}Relationship"):
                target = rel.get("Target")
                path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                    posixpath.join("xl", target))
                rels[rel.get("Id")] = path
        with zf.open("xl/workbook.xml") as f:
            sheets = [(s.get("name"), rels[s.get(f"{_REL}id")])
                      for s in ElementTree.parse(f).getroot().iter(f"{_MAIN}sheet")]
        for sheet_name, path in sheets:
            if only is not None and sheet_name != only:
                continue
            row_no = 0
            with zf.open(path) as f:
                for _, el in ElementTree.iterparse(f):
                    if el.tag != f"{_MAIN}row":
                        continue
                    cells: list[str] = []
                    for c in el.iter(f"{_MAIN}c"):
                        ref = c.get("r")
                        idx = _column_index(ref) if ref else len(cells)
                        kind = c.get("t")
                        v = c.find(f"{_MAIN}v")
                        if kind == "s" and v is not None:
                            value = shared[int(v.text)]
                        elif kind == "inlineStr":
                            value = _text(c.find(f"{_MAIN}is")) if c.find(f"{_MAIN}is") is not None else ""
                        elif kind in (None, "n") and v is not None and v.text:
                            value = _number(v.text)
                        else:
                            value = v.text if v is not None and v.text is not None else ""
                        while len(cells) < idx:
                            cells.append("")
                        cells.append(value)
                    while cells and cells[-1] == "":
                        cells.pop()
                    row_no = int(el.get("r") or row_no + 1)
                    yield sheet_name, row_no, cells
                    el.clear()


def _rows_of_files(batches):
    import pandas as pd

    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            for sheet, row_no, cells in parse_workbook(content):
                out.append((path, sheet, row_no, cells))
        yield pd.DataFrame(out, columns=["file_name", "sheet_name", "row_no", "cells"])


def read_workbook_rows(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Sheet rows of every workbook under ``folder`` (recursively)."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )
    return files.mapInPandas(_rows_of_files, ROWS_SCHEMA)


#: Rows that leave a file at once.
SENT_ROWS = 10_000


def table_rows(content: bytes, sheet: str, headers: list[list[str]]) -> Iterator[tuple[int, list[str]]]:
    """(row_no, cells) of a sheet's rows below its header that are not blank, cells in the order of
    the one of ``headers`` whose names stand in row 1 in any order."""
    rows = parse_workbook(content, sheet)
    first = next(rows, None)
    if first is None:
        raise ValueError("the sheet is missing or empty")
    names = first[2] if first[1] == 1 else []
    header = next((h for h in headers if sorted(h) == sorted(names)), None)
    if header is None:
        raise ValueError("row 1 is no known header")
    order = [names.index(name) for name in header]
    for _, row_no, cells in rows:
        if cells:
            yield row_no, [cells[i] if i < len(cells) else "" for i in order]


def read_tables(files: DataFrame, sheet: str, headers: list[list[str]]) -> DataFrame:
    """Rows of one sheet of each workbook in (file_name, content), and a row with ``problem`` for each
    file that cannot be read to its end; rows before the end may be there too."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("file_name", pa.string()), ("sheet_name", pa.string()), ("row_no", pa.int64()), ("cells", pa.list_(pa.string())), ("problem", pa.string())])
        batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        for files in batches:
            for name, content in zip(files.column(0).to_pylist(), files.column(1)):
                found = []
                try:
                    for row_no, cells in table_rows(content.as_py() or b"", sheet, headers):
                        found.append((name, sheet, row_no, cells, None))
                        if len(found) == SENT_ROWS:
                            yield batch(found)
                            found = []
                except Exception as error:  # a broken file can fail in any part of the reader
                    found.append((name, sheet, None, None, f"{type(error).__name__}: {error}"))
                if found:
                    yield batch(found)

    return files.select("file_name", "content").mapInArrow(read, ROWS_SCHEMA + ", problem string")
