"""Hand edits, upload gates, restated payouts and customer totals. All rows are made up."""

import datetime
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from quotaflow.operators.corrections import apply_corrections, apply_line_edits
from quotaflow.operators.quality import duplicate_uploads, first_copies
from quotaflow.plans import gates, harmonise, ingest, pipeline_jobs
from quotaflow.schemas import LINE_EDITS, REP_RATES, REP_TERRITORY, SERVICE_LINES, STATEMENT_GRID, STATEMENT_UPLOADS
from quotaflow.sources.layouts import LAYOUTS
from quotaflow.sources.tables import Tables
from tests.conftest import rows_of

DAY = datetime.date(2025, 3, 15)


def test_only_the_last_edit_of_a_line_counts(spark):
    lines = spark.createDataFrame([("f", i, "old", None, None, None) for i in range(6)],
                                  "file_id string, row_no long, sales_rep string, rev_date date, rev_year int, rev_month int")
    edits = [(1, "f", 0, False, "zoe", None), (2, "f", 0, False, "ann", DAY), (3, "f", 1, True, None, None), (4, "f", 1, False, None, DAY),
             (5, "f", 2, False, "bob", None), (6, "f", 2, True, None, None), (7, "f", 3, False, None, None), (8, "g", 4, True, None, None), (9, "f", 99, True, None, None)]
    got = sorted(tuple(r)[1:] for r in apply_line_edits(lines, spark.createDataFrame(edits, LINE_EDITS)).collect())
    assert got == [(0, "ann", DAY, 2025, 3), (1, "old", DAY, 2025, 3), *((i, "old", None, None, None) for i in (3, 4, 5))]


def test_edits_are_not_sent_whole_to_every_task(spark, tmp_path):
    """A small file can hold very many edits."""
    spark.createDataFrame([(i, "f", i, True, None, None) for i in range(99)], LINE_EDITS).write.parquet(str(tmp_path / "edits"))
    lines = spark.createDataFrame([("f", i, "old", None, None, None) for i in range(100)],
                                  "file_id string, row_no long, sales_rep string, rev_date date, rev_year int, rev_month int")
    kept = apply_line_edits(lines, spark.read.parquet(str(tmp_path / "edits")))
    assert [r["row_no"] for r in kept.collect()] == [99]
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()


def test_patches_change_delete_and_add_lines(spark):
    lines = spark.createDataFrame([("f", i, "old", i) for i in range(4)], "file_id string, row_no long, rep string, amount int")
    patches = [("f", 0, "edit", "zoe", 1), ("f", 0, "edit", "ann", 2), ("f", 0, "edit", None, 3), ("f", 1, "edit", "bob", 4), ("f", 1, "delete", None, 5), ("f", -1, "add", "new", 6), ("g", 2, "delete", None, 7)]
    patches = spark.createDataFrame(patches, "file_id string, row_no long, action string, rep string, n int")
    for order, winner in (("n", "ann"), (None, "zoe")):
        got = sorted(tuple(r)[1:] for r in apply_corrections(lines, patches, ["rep"], order).collect())
        assert got == [(-1, "new", None), (0, winner, 0), (2, "old", 2), (3, "old", 3)]


def inspektor_file(name, rows, header=None):
    columns = [*LAYOUTS["inspektor"].required, "Name", "Date"]
    grid = [(name, 0, header or columns)]
    for i, changes in enumerate(rows, 1):
        cells = dict.fromkeys(columns, "1") | {"Customer:Project": "Acme", "Name": "ann", "Date": "3/15/2025"} | changes
        grid.append((name, i, [cells[c] for c in columns]))
    return grid


@pytest.fixture(scope="module")
def judged(spark):
    files = {"fine": [{}, {}], "mended": [{"Name": "nobody"}, {"Date": ""}, {"Total": "n/a"}], "unknown": [{"Name": "nobody"}, {"Name": "nobody"}, {"Name": "else"}],
             "blank": [{"Date": "", "Total": ""}, {}], "unreadable": [{"Date": "15 March"}], "headless": [{}], "empty": []}
    header = [*LAYOUTS["inspektor"].required[1:], "Name", "Date", "x"]
    grid = [row for name, rows in files.items() for row in inspektor_file(name, rows, header if name == "headless" else None)]
    uploads = [(i, name, "inspektor", name, datetime.datetime(2025, 4, 2), "ann", 2025, 3, None, None) for i, name in enumerate(files)]
    edits = [(1, "mended", 1, False, "bob", None), (2, "mended", 2, False, None, DAY), (3, "mended", 3, True, None, None)]
    grid, uploads, edits = (spark.createDataFrame(r, s) for r, s in ((grid, STATEMENT_GRID), (uploads, STATEMENT_UPLOADS), (edits, LINE_EDITS)))
    rates = spark.createDataFrame([(1, "ann", "a", Decimal("0.1"), Decimal("0.1")), (2, "bob", "a", None, None), (3, None, "a", None, None)], REP_RATES)
    territory, services = spark.createDataFrame([], REP_TERRITORY), spark.createDataFrame([], SERVICE_LINES)
    lines = gates.edited_lines(grid, uploads, territory, services, edits)
    saved = gates.accepted_lines(grid, uploads, territory, rates, services, edits)
    return {r["file_id"]: tuple(r)[2:] for r in gates.judge_files(lines, grid, uploads, rates).collect()}, {(r["file_id"], r["row_no"]) for r in saved.collect()}


def test_every_gate_blocks_its_file(judged):
    assert judged[0] == {"fine": (2, 0, 0, 0, False), "mended": (2, 0, 0, 0, False), "unknown": (3, 0, 2, 0, True), "blank": (2, 0, 0, 2, True),
                         "unreadable": (0, 0, 0, 0, True), "headless": (0, 1, 0, 0, True), "empty": (0, 0, 0, 0, False)}


def test_blocked_files_are_not_saved(judged):
    assert judged[1] == {("fine", 1), ("fine", 2), ("mended", 1), ("mended", 2)}


def test_uploads_save_only_accepted_lines(spark, odd_dir):
    t = Tables(spark, odd_dir)
    report = {r["file_id"]: r for r in pipeline_jobs.upload_gate_report(spark, odd_dir).collect()}
    assert len(report) == t.statement_uploads.select("file_id").distinct().count()
    assert {r["blocked"] for r in report.values()} == {True, False}
    before = Counter((r["file_id"], r["row_no"]) for r in t.fact_history.select("file_id", "row_no").collect())
    after = Counter((r["file_id"], r["row_no"]) for r in pipeline_jobs.ingest_statements(spark, odd_dir).select("file_id", "row_no").collect())
    new = {f for f, _ in after - before}
    assert new and not any(report[f]["blocked"] for f in new)


def test_restated_payouts(spark):
    columns = "sales_rep string, product_line string, comm_year int, comm_month int, sales_actual decimal(15,2), tier1_amount decimal(15,2), tier2_diff decimal(15,2), tier2_date string"
    old = [("ann", "A", 2025, 1, 60, 6, 3), ("ann", "a", 2025, 2, 60, 6, 3), ("bob", "A", 2025, 1, 10, 1, 1)]
    new = [("ann", "A", 2025, 1, 100, 10, 5), ("ann", "a", 2025, 2, 60, 6, 3), ("cat", "A", 2025, None, 10, 1, 1)]
    tables = [spark.createDataFrame([(*r[:4], *map(Decimal, r[4:]), None) for r in rows], columns) for rows in (old, new)]
    thresholds = spark.createDataFrame([(1, "A", "ann", 2025, Decimal(100))], "row_no long, product_line string, sales_rep string, year int, threshold decimal(15,2)")
    got = {(r["sales_rep"], r["comm_month"]): tuple(map(int, tuple(r)[4:])) for r in ingest.payout_restatement(*tables, thresholds).collect()}
    # The first month now reaches the threshold, so the second no longer pays what the first had deferred.
    assert got == {("ann", 1): (6, 15, 9), ("ann", 2): (12, 9, -3), ("bob", 1): (1, 0, -1), ("cat", None): (0, 1, 1)}


def test_customer_totals(spark, odd_dir):
    t = Tables(spark, odd_dir)
    again = {r["file_id"] for r in duplicate_uploads(t.statement_grid, t.statement_uploads).collect()}
    want = defaultdict(lambda: [0, Decimal(0), Decimal(0), set()])
    for layout, lines in harmonise.loaded_lines(t.statement_grid, t.statement_uploads, t.rep_territory, t.service_lines).items():
        sales, commission, _ = harmonise.FACT_MAPPING[layout]
        for r in (r.asDict() for r in lines.collect()):
            customer = " ".join((r[pipeline_jobs.CUSTOMER_KEYS[layout][1]] or "").split()).lower()
            if customer and r["file_id"] not in again:
                day = r["rev_date"] if "rev_date" in r else r["rev_month_start"]
                own = want[LAYOUTS[layout].data_source, customer, day and day.year, day and day.month]
                own[0] += 1
                own[1] += r[sales] or 0
                own[2] += r[commission] or 0
                own[3] |= {r["sales_rep"]} - {None}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in pipeline_jobs.customer_sales(spark, odd_dir).collect()}
    assert got == {k: (n, a.quantize(Decimal("0.01")), b.quantize(Decimal("0.01")), len(reps)) for k, (n, a, b, reps) in want.items()}


def test_only_files_that_may_be_copied_are_compared(spark):
    # Made-up statements: the second upload repeats the first, the third is a different file.
    grid = spark.createDataFrame([(f, n, [text, None]) for f, text in (("a", "x"), ("b", "x"), ("c", "y")) for n in (0, 1)], STATEMENT_GRID)
    candidates = spark.createDataFrame([("b", "a")], "file_id string, first_file_id string")
    assert rows_of(first_copies(grid, candidates), ["first_file_id", "row_no"]) == [("a", 0), ("a", 1)]
