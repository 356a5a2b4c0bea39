"""Bulk reading of statement workbooks (.xlsx) into the cell grid.

Each file is parsed inside an executor task (``binaryFile`` + ``mapInArrow``): the first
sheet's rows become ``(file_id, row_no, cells)`` with ``row_no = sheet row - 1``. Files are
independent, so a folder of any size is read in parallel; a file that cannot be parsed yields
one row carrying its error instead of failing the job.

Workbooks hold dates as day numbers that a number format shows as a date. Such cells become the
text that the format shows, with a four-digit year, as the suppliers' text exports have them, and
their calendar days travel beside the texts in ``dates``, so that no loader has to guess a format.
Numbers become plain decimal text, without an exponent or the binary rounding that files store.
"""

from __future__ import annotations

import gc
import io
import os
import re
import zipfile
import xml.etree.ElementTree as ET
from datetime import datetime, timedelta
from decimal import Decimal
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
READ_SCHEMA = "file_id string, row_no bigint, cells array<string>, dates map<int, date>, error string"
COLUMNS = pa.schema([("file_id", pa.string()), ("row_no", pa.int64()), ("cells", pa.list_(pa.string())), ("dates", pa.map_(pa.int32(), pa.date32())), ("error", pa.string())])
ROWS_PER_BATCH = 10_000
ROW, CELL, VALUE, TEXT = (f"{{{NS['m']}}}{tag}" for tag in ("row", "c", "v", "t"))
DIGITS = "0123456789"
# Sheets up to this size are parsed in one piece, which is faster; larger ones row by row.
WHOLE_SHEET = 16 << 20
# Built-in number formats that show a date.
DATE_FORMATS = {14: "m/d/yyyy", 15: "d-mmm-yy", 16: "d-mmm", 17: "mmm-yy", 22: "m/d/yyyy h:mm"}
NOT_SHOWN = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.|_.')
MONTH_FIRST = re.compile(r"(m{1,2})([/-])(d{1,2})\2y+", re.IGNORECASE)
ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")


def unescape(text: str) -> str:
    """Decode the workbook escape for characters XML cannot carry (``_xHHHH_``)."""
    return ESCAPE.sub(lambda m: chr(int(m.group(1), 16)), text) if "_x" in text else text


@lru_cache(maxsize=1 << 15)
def column_index(letters: str) -> int:
    """0-based column of the letters of a cell reference, such as 'AB'."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _text(el) -> str:
    # Most cells hold one plain text: <is><t>.
    if len(el) == 1 and len(el[0]) == 1 and el[0][0].tag == TEXT:
        return el[0][0].text or ""
    return "".join(t.text or "" for t in el.iter(TEXT))


def first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", NS)
    rid = sheet.get(f"{{{NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else "xl/" + target
    raise ValueError("first sheet not found")


def date_styles(z: zipfile.ZipFile) -> dict:
    """The date format of every cell style that has one."""
    if "xl/styles.xml" not in z.namelist():
        return {}
    root = ET.fromstring(z.read("xl/styles.xml"))
    codes = DATE_FORMATS | {int(f.get("numFmtId")): f.get("formatCode") for f in root.findall("m:numFmts/m:numFmt", NS)}
    used = [codes.get(int(x.get("numFmtId", 0)), "") for x in root.findall("m:cellXfs/m:xf", NS)]
    # An escaped separator (m\/d\/yyyy) is shown, so it stays.
    shown = [NOT_SHOWN.sub("", re.sub(r"\\([/-])", r"\1", c)) for c in used]
    return {i: c for i, c in enumerate(shown) if re.search("[yd]", c, re.IGNORECASE)}


def first_day(z: zipfile.ZipFile) -> datetime:
    """Day 0 of the workbook's day numbers."""
    properties = ET.fromstring(z.read("xl/workbook.xml")).find("m:workbookPr", NS)
    since_1904 = properties is not None and properties.get("date1904") in ("1", "true")
    return datetime(1904, 1, 1) if since_1904 else datetime(1899, 12, 30)


def moment(number: str, day_0: datetime) -> datetime:
    """The date and time of a day number."""
    return day_0 + timedelta(seconds=round(float(number) * 86400))


def number_text(number: str) -> str:
    """A stored number in the fewest decimal digits that stand for it."""
    return number if number.lstrip("-").isdigit() else format(Decimal(repr(float(number))), "f")


def date_text(number: str, code: str, day_0: datetime) -> str:
    """A day number as month, day and year where its format has that order, else as YYYY-MM-DD."""
    t = moment(number, day_0)
    order = MONTH_FIRST.search(code)
    if order:
        month, sign, day = order.groups()
        text = f"{t.month:0{len(month)}}{sign}{t.day:0{len(day)}}{sign}{t.year}"
    else:
        text = f"{t:%Y-%m-%d}"
    return text if (t.hour, t.minute, t.second) == (0, 0, 0) else f"{text} {t:%H:%M:%S}"


def sheet_rows(z: zipfile.ZipFile):
    """The row elements of the first sheet."""
    path = first_sheet_path(z)
    if z.getinfo(path).file_size <= WHOLE_SHEET:
        yield from ET.fromstring(z.read(path)).iter(ROW)
        return
    with z.open(path) as fh:
        for _, el in ET.iterparse(fh):
            if el.tag == ROW:
                yield el
                el.clear()


def parse_workbook(data: bytes) -> list:
    """[(sheet_row, [texts or None], {position: date})] for every non-empty row of the first sheet."""
    z = zipfile.ZipFile(io.BytesIO(data))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", NS):
            shared.append(unescape(_text(si)))
    dates, day_0 = date_styles(z), first_day(z)
    rows = []
    for el in sheet_rows(z):
        cells, days = {}, {}
        for c in el.iterfind(CELL):
            t, column = c.get("t"), column_index(c.get("r").rstrip(DIGITS))
            if t == "inlineStr":
                val = unescape(_text(c))
            elif t == "s":
                v = c.findtext(VALUE)
                val = shared[int(v)] if v is not None else None
            else:
                val = unescape(c.findtext(VALUE) or "")
                style = int(c.get("s", 0))
                if val and t in (None, "n"):
                    if style in dates:
                        days[column] = moment(val, day_0).date()
                    val = date_text(val, dates[style], day_0) if style in dates else number_text(val)
            if val:
                cells[column] = val
        if cells:
            rows.append((int(el.get("r")), [cells.get(i) for i in range(max(cells) + 1)], days))
    return rows


def _parse_files(batches):
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            file_id = os.path.splitext(os.path.basename(path.as_py()))[0]
            gc.disable()  # Parsed sheets hold no cycles, and searching them for some takes a third of the time.
            try:
                by_row = {r: (cells, days) for r, cells, days in parse_workbook(content.as_py())}
            except Exception as exc:  # reported per file, the job goes on
                yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip((file_id, None, None, None, f"{type(exc).__name__}: {exc}"), COLUMNS)], schema=COLUMNS)
                continue
            finally:
                gc.enable()
            numbers = range(min(by_row), max(by_row) + 1) if by_row else range(0)
            for lo in range(0, len(numbers), ROWS_PER_BATCH):
                part = numbers[lo:lo + ROWS_PER_BATCH]
                found = [by_row.get(r, ([], {})) for r in part]
                values = [file_id] * len(part), [r - 1 for r in part], [cells for cells, _ in found], [list(days.items()) for _, days in found], [None] * len(part)
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(values, COLUMNS)], schema=COLUMNS)


def read_workbooks_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Every workbook of a folder parsed; unreadable files give a row with ``error`` set."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    return files.select("path", "content").mapInArrow(_parse_files, READ_SCHEMA)


def read_statement_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The cell grid of a folder of statement workbooks."""
    return read_typed_workbooks(spark, folder).drop("dates")


def read_typed_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The cell grid with the dates of true date cells beside it; loaders take either."""
    return read_workbooks_raw(spark, folder).where(F.col("error").isNull()).drop("error")


def unreadable_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Files of the folder that could not be read, with the reason."""
    return read_workbooks_raw(spark, folder).where(F.col("error").isNotNull()).select("file_id", "error")
