"""Statement jobs compared with plain sequential versions (tests/brute_force.py)."""

import os
from decimal import Decimal

import pytest

from quotaflow.plans import jobs
from quotaflow.plans import statement_jobs as sj

from . import brute_force as bf

JOBS = {
    "load_cygnus": sj.load_cygnus, "load_logiquip": sj.load_logiquip, "load_quickbooks": sj.load_quickbooks,
    "load_inspektor": sj.load_inspektor, "load_sunoptic": sj.load_sunoptic, "load_novo": sj.load_novo,
    "load_chemence": sj.load_chemence, "load_summit_sheet": sj.load_summit_sheet,
    "pair_payments": sj.pair_payments, "promote_header": sj.promote_header,
    "parse_money": sj.parse_money, "parse_percent": sj.parse_percent, "normalize_id": sj.normalize_id_job,
    "parse_date": sj.parse_date_job, "clean_text": sj.clean_text_job, "drop_blank_rows": sj.drop_blank_rows,
    "drop_marker_rows": sj.drop_marker_rows, "exclude_quickbooks_lines": sj.exclude_quickbooks_lines,
    "repeated_lines": sj.repeated_lines, "stamp_upload_periods": sj.stamp_upload_periods,
    "forward_fill": sj.forward_fill, "strip_page_furniture": sj.strip_page_furniture,
    "stitch_address_rows": sj.stitch_address_rows, "missing_columns": sj.missing_columns,
    "duplicate_uploads": sj.duplicate_uploads, "attribute_rep": jobs.attribute_rep,
}


def norm(row):
    return tuple(v.quantize(Decimal("0.000001")) if isinstance(v, Decimal) else v for v in row)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sequential_version(spark, name, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    bf.init(base)
    got = sorted((norm(r) for r in JOBS[name](spark, base).collect()), key=repr)
    exp = sorted((norm(r) for r in getattr(bf, name)()), key=repr)
    assert got == exp


def test_harmonised_lines_agree_with_each_loader(spark):
    """The full load (grid split once, territory resolved once) credits the same reps."""
    from quotaflow.plans import harmonise as H
    from quotaflow.plans import loaders as L
    from quotaflow.sources.tables import Tables

    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    g, u, terr = t.statement_grid, t.statement_uploads, t.rep_territory
    h = H.harmonise_lines(g, u, terr, t.rep_rates, t.service_lines)
    got = {(r[0], r[1]): (r[2], r[3]) for r in
           h.select("file_id", "row_no", "sales_rep", "sales_actual").collect()}
    parts = [(L.load_cygnus(g, u, terr), "invoice_total"), (L.load_logiquip(g, u, terr), "doc_amt"),
             (L.load_sunoptic(g, u, terr), "line_amount"), (L.load_novo(g, u, terr), "extension"),
             (L.load_chemence(g, u, terr), "sales_total"), (L.load_ternio(g, u, terr), "paid")]
    for df, amount in parts:
        for r in df.select("file_id", "row_no", "sales_rep", amount).collect():
            assert got[(r[0], r[1])] == (r[2], r[3])


@pytest.mark.parametrize("name", ["load_cygnus", "load_logiquip", "load_summit_sheet", "forward_fill"])
def test_fill_down_across_small_chunks(spark, monkeypatch, name):
    """Cutting files into chunks of a few rows gives the same fill-down as whole files."""
    from quotaflow.operators import rows
    monkeypatch.setattr(rows, "FILL_CHUNK_ROWS", 5)
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    bf.init(base)
    got = sorted((norm(r) for r in JOBS[name](spark, base).collect()), key=repr)
    exp = sorted((norm(r) for r in getattr(bf, name)()), key=repr)
    assert got == exp


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ledger_pairing_across_small_chunks(spark, monkeypatch, folder):
    """Cutting ledgers into chunks of three rows gives the same pairs as whole files."""
    from quotaflow.operators import ledger
    monkeypatch.setattr(ledger, "LEDGER_CHUNK_ROWS", 3)
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    bf.init(base)
    got = sorted((norm(r) for r in sj.pair_payments(spark, base).collect()), key=repr)
    exp = sorted((norm(r) for r in bf.pair_payments()), key=repr)
    assert got == exp


@pytest.mark.parametrize("name", ["strip_page_furniture", "stitch_address_rows"])
def test_page_rules_across_small_chunks(spark, monkeypatch, name):
    """Cutting page grids into chunks of two rows gives the same rows as whole files."""
    from quotaflow.operators import pages
    monkeypatch.setattr(pages, "PAGE_CHUNK_ROWS", 2)
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    bf.init(base)
    got = sorted((norm(r) for r in JOBS[name](spark, base).collect()), key=repr)
    exp = sorted((norm(r) for r in getattr(bf, name)()), key=repr)
    assert got == exp
