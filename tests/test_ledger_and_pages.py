"""Ledger pairing and page-grid rules against a plain sequential version."""

import itertools
from decimal import Decimal as D

from quotaflow.operators.ledger import pair_payments
from quotaflow.operators.pages import stitch_address_rows, strip_page_furniture

SCHEMA = "file_id string, row_no long, client string, date string, type string, memo string, " \
         "num string, invoiced string, paid string"


def sequential(rows):
    """The pairing rule written as a loop over one file's rows."""
    out, last_client, i, n = [], None, 0, len(rows)
    absorbed = set()
    for i, r in enumerate(rows):
        if r["client"]:
            last_client = r["client"]
        if i in absorbed:
            continue
        if r["type"] == "Payment" and not r["client"] and 0 < i < n - 1:
            nxt = rows[i + 1]
            absorbed.add(i + 1)
            out.append((r["row_no"], last_client, r["date"], nxt["date"], nxt["num"], r["paid"]))
        elif not r["client"] and i < n - 1:
            out.append((r["row_no"], r["client"], r["date"], None, r["num"], r["paid"]))
    return out


def make(rows):
    return [dict(file_id="f", row_no=i, client=c, date=f"d{i}", type=t, memo=None, num=f"n{i}",
                 invoiced="1", paid="100") for i, (c, t) in enumerate(rows)]


def run(spark, rows):
    df = spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMA)
    got = pair_payments(df).orderBy("row_no").collect()
    return [(r["row_no"], r["client"], r["pay_date"], r["invoice_date"], r["num"], str(int(r["paid"])))
            for r in got]


def test_worked_ledger(spark):
    rows = make([("Acme", None), (None, "Payment"), (None, "Invoice"), (None, "Payment"),
                 (None, "Invoice"), ("Total", None)])
    rows[1]["paid"], rows[3]["paid"] = "100", "50"
    df = spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMA)
    got = pair_payments(df).orderBy("row_no").collect()
    assert [(r["client"], r["paid"], r["commission"]) for r in got] == \
        [("Acme", D("100.00"), D("7.00")), ("Acme", D("50.00"), D("3.50"))]


import pytest


@pytest.mark.parametrize("chunk", [None, 1, 2, 3])
def test_pairing_matches_loop_on_all_short_sequences(spark, chunk):
    kinds = [("C", None), (None, "Payment"), (None, "Invoice")]
    cases = []
    for n in range(1, 6):
        for combo in itertools.product(kinds, repeat=n):
            cases.append(make(list(combo)))
    rows, expected = [], []
    for k, case in enumerate(cases):
        for r in case:
            r["file_id"] = f"f{k}"
        rows += case
        expected += [(f"f{k}",) + e for e in sequential(case)]
    df = spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMA)
    got = [(r["file_id"], r["row_no"], r["client"], r["pay_date"], r["invoice_date"], r["num"],
            str(int(r["paid"]))) for r in pair_payments(df, chunk_rows=chunk).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_page_furniture_and_address_rows(spark):
    # A made-up page-extracted statement: rep code, banner run, titles, two lines, total.
    cells = [["5884.00", "", "", "", "", ""], ["", "", "", "", "", ""], ["", "", "", "", "", ""],
             ["", "4/30/2026 Commission Detail", "", "", "", ""],
             ["Name", "Invoice", "Item", "Net Sales", "Rate", "Comm"], ["Address", "", "", "", "", ""],
             ["Acme Clinic", "1", "SM1", "1,051.77", "0.075", "78.88"], ["KS Juniper, 84643", "", "", "", "", ""],
             ["Total", "", "", "1,051.77", "", "78.88"]]
    df = spark.createDataFrame([("g", i, c) for i, c in enumerate(cells)],
                               "file_id string, row_no long, cells array<string>")
    kept = strip_page_furniture(df)
    assert [r["row_no"] for r in kept.orderBy("row_no").collect()] == [0, 6, 7]
    assert str(kept.first()["statement_date"]) == "2026-04-30"
    line = stitch_address_rows(kept).collect()
    assert len(line) == 1
    r = line[0]
    assert (r["client"], r["net_sales"], r["state"], r["zip"], r["rep_code"]) == \
        ("Acme Clinic", D("1051.77"), "KS", "84643", "5884")
