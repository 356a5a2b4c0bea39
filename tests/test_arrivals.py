"""Workbooks with date cells, statements that arrive in parts, and blank values. All rows are made up."""

import datetime
import zipfile
from decimal import Decimal

from pyspark.sql import functions as F

from quotaflow.operators.quality import blank_cells
from quotaflow.plans import loaders
from quotaflow.schemas import FACT, REP_TERRITORY, SERVICE_LINES, STATEMENT_GRID, STATEMENT_UPLOADS
from quotaflow.sources import workbooks
from quotaflow.sources.workbooks import date_text, read_statement_workbooks, read_typed_workbooks, unreadable_workbooks
from quotaflow.streaming import commission_totals, statement_ingest
from tests.conftest import rows_of

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
HEADER = ["Sales Rep", "Cust. ID", "Cust- Name", "Name", "Address", "City", "State", "Invoice", "ClosedDate",
          "Invoice Total", "Total Rep Due"]


def workbook(path, rows, formats):
    """One sheet; a cell is a text or (number, style)."""
    def cell(ref, v):
        if isinstance(v, tuple):
            return f'<c r="{ref}" s="{v[1]}"><v>{v[0]}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'

    body = "".join(f'<row r="{r}">' + "".join(cell(f"{chr(65 + i)}{r}", v) for i, v in enumerate(row)) + "</row>"
                   for r, row in rows.items())
    own = "".join(f'<numFmt numFmtId="{i}" formatCode="{f}"/>' for i, f in formats if f)
    used = "".join(f'<xf numFmtId="{i}"/>' for i, _ in formats)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{LINKS}"><sheets><sheet name="a" sheetId="1" r:id="x"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="x" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/styles.xml", f"<styleSheet {MAIN}><numFmts>{own}</numFmts><cellXfs>{used}</cellXfs></styleSheet>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {MAIN}><sheetData>{body}</sheetData></worksheet>")


def statement(spark):
    """An upload of one statement, and a territory without customers."""
    row = (1, "f", "cygnus", "f.xlsx", datetime.datetime(2025, 4, 2), "ann", 2025, 3, None, None)
    return spark.createDataFrame([row], STATEMENT_UPLOADS), spark.createDataFrame([], REP_TERRITORY)


def line(name, invoice, date, total="10.00"):
    return ["Vendor", "1", "Customer", name, "Street", "Town", "TX", invoice, date, total, "1.00"]


def test_date_cells_count_whatever_their_format(spark, tmp_path):
    names = ["Date", "Customer", "Quantity", "Amount line", "Purchase price", "Line order", "Sales Rep Name"]
    rows = {5: names} | {6 + i: [(45731, i + 1), "Acme", "1", ("1234.5599999999999", 0), ("1E-2", 0), "1", "ann"] for i in range(3)}
    workbook(tmp_path / "f.xlsx", rows, [(0, None), (14, None), (170, "yyyy-mm-dd"), (171, "dd.mm.yyyy")])
    uploads, _ = statement(spark)
    uploads = uploads.withColumn("source", F.lit("quickbooks"))
    services = spark.createDataFrame([], SERVICE_LINES)
    got = loaders.load_quickbooks(read_typed_workbooks(spark, str(tmp_path)), uploads, services)
    assert rows_of(got, ["rev_date", "amount", "margin"]) == [(datetime.date(2025, 3, 15), Decimal("1234.560000"), Decimal("1234.550000"))] * 3


def test_date_cells_load_as_dates(spark, tmp_path):
    formats = [(0, None), (14, None), (170, "mm\\-dd\\-yyyy"), (171, "yyyy-mm-dd;@"), (172, "0.00&quot; days&quot;")]
    workbook(tmp_path / "f.xlsx", {4: HEADER, 5: line("A", "7", (45731, 1)), 6: line("B", "8", (45731, 3)),
                                   7: line("C", "9", (45731, 2), (45731, 4))}, formats)
    grid = read_statement_workbooks(spark, str(tmp_path))
    cells = {r["row_no"]: r["cells"] for r in grid.collect()}
    assert [cells[i][8] for i in (4, 5, 6)] == ["3/15/2025", "2025-03-15", "03-15-2025"]
    assert cells[6][9] == "45731"
    assert unreadable_workbooks(spark, str(tmp_path)).isEmpty()
    uploads, territory = statement(spark)
    got = loaders.load_cygnus(grid, uploads, territory).where("invoice in ('7', '8')")
    assert rows_of(got, ["rev_date"]) == [(datetime.date(2025, 3, 15),)] * 2


def test_date_text_keeps_the_time():
    assert date_text("45731.5", "m/d/yyyy h:mm", datetime.datetime(1899, 12, 30)) == "3/15/2025 12:00:00"


def test_blank_values_after_filling_down(spark):
    filled, blank = line(None, None, "3/1/2025"), line("B", "8", None)
    rows = [("f", 3, HEADER), ("f", 4, line("A", "7", "3/1/2025")), ("f", 5, filled), ("f", 6, blank)]
    uploads, territory = statement(spark)
    lines = loaders.load_cygnus(spark.createDataFrame(rows, STATEMENT_GRID), uploads, territory).drop("sales_rep")
    assert rows_of(blank_cells({"cygnus": lines}), ["row_no", "source", "column"]) == [(6, "cygnus", "rev_date")]


def test_a_statement_may_arrive_in_parts(spark, tmp_path):
    uploads, territory = statement(spark)
    services = spark.createDataFrame([], SERVICE_LINES)
    rows = [("f", 3, HEADER), ("f", 4, line("A", "7", "3/1/2025")), ("f", 5, line(None, None, "3/2/2025")), ("f", 6, line("B", "8", None))]
    folders = [str(tmp_path / n) for n in ("grid", "landed", "offsets")]
    for part in (rows[:2], rows[2:], rows[2:]):
        spark.createDataFrame(part, STATEMENT_GRID).coalesce(1).write.mode("append").parquet(folders[0])
        statement_ingest.start(spark, folders[0], uploads, territory, services, *folders[1:]).awaitTermination()
    landed = statement_ingest.landed_lines(spark, folders[1])
    assert rows_of(landed, ["row_no", "rev_date"]) == [(4, datetime.date(2025, 3, 1)), (5, datetime.date(2025, 3, 2)), (6, None)]


def test_waiting_files_are_added_up_in_one_batch(spark, tmp_path):
    line = {"sales_rep": "Ann", "product_line": "Novo", "comm_year": 2025, "comm_month": 3, "sales_actual": Decimal("1.50")}
    row = [line.get(f.name) for f in FACT.fields]
    spark.createDataFrame([row] * 8, FACT).repartition(8).write.parquet(str(tmp_path / "in"))
    run = commission_totals.start(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "state"))
    run.awaitTermination()
    assert run.lastProgress["batchId"] == 0
    assert [r["sales_actual"] for r in spark.read.parquet(str(tmp_path / "out")).collect()] == [Decimal("12.00")]


def test_large_sheets_are_read_like_small_ones(tmp_path, monkeypatch):
    workbook(tmp_path / "a.xlsx", {1: HEADER, 3: ["Ann", (45731, 1), "x_x0041_y &amp; z", (1.5, 0)]}, [(0, ""), (14, "")])
    data = (tmp_path / "a.xlsx").read_bytes()
    rows = workbooks.parse_workbook(data)
    assert rows[1] == (3, ["Ann", "3/15/2025", "xAy & z", "1.5"], {1: datetime.date(2025, 3, 15)})
    monkeypatch.setattr(workbooks, "WHOLE_SHEET", 0)
    assert workbooks.parse_workbook(data) == rows
