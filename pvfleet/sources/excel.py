"""Read the first sheet of many .xlsx workbooks in parallel.

Spark has no Excel source, so workbooks are read as binary files and
decoded on the executors, one workbook per record, with the standard
library's ``zipfile`` and XML parser.  The first row is the header; the
result has the shape of the uploaded-file tables: one row per data line
with the workbook's headers and the line's cells as text.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import islice
from typing import IO
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "p": "http://schemas.openxmlformats.org/package/2006/relationships"}

#: Lines that are handed back to Spark at a time.
LINES_AT_ONCE = 10_000

SHEET_SCHEMA = "path string, headers array<string>, line_no long, cells array<string>"

#: Built-in number formats that show a date or a time of day.
DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}


def _column_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet(z: zipfile.ZipFile) -> str:
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", NS)
    rid = sheet.get(f"{{{NS['r']}}}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
    raise ValueError("workbook has no first sheet")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    with z.open("xl/sharedStrings.xml") as part:
        return ["".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")) for si in _elements(part, "sst", "si")]


def _elements(part: IO[bytes], parent: str, name: str) -> Iterator[ElementTree.Element]:
    """Each ``name`` within ``parent``, read one after another and then forgotten."""
    above = None
    for event, e in ElementTree.iterparse(part, ("start", "end")):
        if event == "start" and e.tag == f"{{{NS['m']}}}{parent}":
            above = e
        elif event == "end" and e.tag == f"{{{NS['m']}}}{name}":
            yield e
            above.remove(e)


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Cell styles whose number format shows a date or time."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ElementTree.fromstring(z.read("xl/styles.xml"))
    # Letters of a format count only outside quoted text, escapes and colours in brackets.
    own = {int(f.get("numFmtId")) for f in root.findall("m:numFmts/m:numFmt", NS)
           if re.search("[dmyhs]", re.sub(r'"[^"]*"|\\.|\[[^]]*[^hms\]][^]]*\]', "", f.get("formatCode", "").lower()))}
    return {i for i, x in enumerate(root.findall("m:cellXfs/m:xf", NS)) if int(x.get("numFmtId", 0)) in DATE_FORMATS | own}


def date_text(serial: float, from_1904: bool = False) -> str:
    """A date cell's number as ``yyyy-mm-dd hh:mm:ss``, or only the time for numbers below 1.

    Days count from 1904, or from 1900 with a 29 February that never was.
    """
    seconds = round(serial * 86_400)
    if from_1904:
        start = datetime(1904, 1, 1)
    elif seconds < 86_400:
        return str(datetime(1900, 1, 1) + timedelta(seconds=seconds))[11:]
    else:
        start = datetime(1899, 12, 30) if serial >= 60 else datetime(1899, 12, 31)
    return str(start + timedelta(seconds=seconds))


def _cell_text(c, strings: list[str], dates: set[int], from_1904: bool) -> str | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in c.iter(f"{{{NS['m']}}}t"))
    v = c.find("m:v", NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind == "b":
        return "True" if v.text == "1" else "False"
    if kind == "n" and int(c.get("s", 0)) in dates:
        return date_text(float(v.text), from_1904)
    return v.text


def decode_first_sheet(data: bytes) -> Iterator[list[str | None]]:
    """Rows of the first sheet as lists of cell text (sparse cells become NULL), one at a time."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        strings, dates = _shared_strings(z), _date_styles(z)
        settings = ElementTree.fromstring(z.read("xl/workbook.xml")).find("m:workbookPr", NS)
        from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        with z.open(_first_sheet(z)) as sheet:
            for row in _elements(sheet, "sheetData", "row"):
                cells: dict[int, str | None] = {}
                for i, c in enumerate(row.findall("m:c", NS)):
                    ref = c.get("r")
                    cells[_column_index(ref) if ref else i] = _cell_text(c, strings, dates, from_1904)
                yield [cells.get(i) for i in range(max(cells, default=-1) + 1)]


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = decode_first_sheet(bytes(content))
            headers, start = next(rows, []), 1
            yield pd.DataFrame({"path": [path], "headers": [headers], "line_no": [0], "cells": [headers]})
            while lines := list(islice(rows, LINES_AT_ONCE)):
                yield pd.DataFrame({"path": path, "headers": [headers] * len(lines), "line_no": range(start, start + len(lines)), "cells": lines})
                start += len(lines)


def workbook_rows(spark: SparkSession, path: str) -> DataFrame:
    """``path, headers, line_no, cells`` of every ``.xlsx`` workbook under ``path``; line 0 is the header itself.

    The ending counts in either case.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.[xX][lL][sS][xX]")
                  .option("recursiveFileLookup", "true").load(path)
                  .select("path", "content"))
    return files.mapInPandas(_decode, SHEET_SCHEMA)


def scan_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """One row per data line of every ``.xlsx`` workbook under ``path``: file name, headers, line number, cells."""
    name = F.url_decode(F.regexp_replace(F.regexp_extract("path", r"([^/]+)$", 1), r"\+", "%2B"))
    return workbook_rows(spark, path).where("line_no > 0").select(name.alias("file_name"), "headers", "line_no", "cells")
