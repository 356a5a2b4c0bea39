"""Jobs over loaded lines against plain loops over the same lines."""

from collections import Counter

import pytest

from quotaflow.plans import harmonise, pipeline_jobs, statement_jobs
from quotaflow.sources.layouts import LAYOUTS
from quotaflow.sources.tables import Tables


@pytest.fixture(scope="module")
def loaded(spark, small_dir):
    t = Tables(spark, small_dir)
    lines = harmonise.loaded_lines(t.statement_grid, t.statement_uploads, t.rep_territory, t.service_lines)
    return {layout: [r.asDict() for r in df.collect()] for layout, df in lines.items()}


def test_preview_counts_the_rows_that_uploads_replace(spark, small_dir, loaded):
    stored = Counter((r["data_source"], r["rev_year"], r["rev_month"]) for r in Tables(spark, small_dir).fact_history.collect())
    want = set()
    for layout, lines in loaded.items():
        for r in lines:
            day = r["rev_date"] if "rev_date" in r else r["rev_month_start"]
            chosen = r["rev_year"] and r["rev_month"]
            key = (LAYOUTS[layout].data_source, *((r["rev_year"], r["rev_month"]) if chosen else (day and day.year, day and day.month)))
            if key[1] and stored[key]:
                want.add((r["upload_id"], *key, stored[key]))
    assert want and sorted(map(tuple, pipeline_jobs.overwrite_preview(spark, small_dir).collect())) == sorted(want)


def test_sales_history_lists_territory_reps_by_date(spark, small_dir, loaded):
    reps = {r["sales_rep"].strip(" ") for r in Tables(spark, small_dir).rep_territory.where("source = 'Cygnus' and sales_rep is not null").collect()}
    got = [tuple(r) for r in statement_jobs.sales_history(spark, small_dir).collect()]
    columns = ["file_id", "row_no", "sales_rep", "customer", "rev_date", "invoice_total"]
    assert Counter(got) == Counter(tuple(r[c] for c in columns) for r in loaded["cygnus"] if r["sales_rep"] in reps)
    dates = [r[4] for r in got]
    dated = [d for d in dates if d]
    assert dated == sorted(dated) and dates[:len(dated)] == dated


def test_amounts_of_zero_or_less_are_reported(spark, small_dir, loaded):
    got = {(r["file_id"], r["row_no"], r["amount"]) for r in statement_jobs.nonpositive_amounts(spark, small_dir).collect()}
    assert got == {(r["file_id"], r["row_no"], r["amount"]) for r in loaded["quickbooks"] if r["amount"] <= 0}


def test_union_keeps_every_line(spark, small_dir, loaded):
    got = Counter(tuple(r) for r in statement_jobs.union_sources(spark, small_dir).collect())
    sheets = {layout: lines for layout, lines in loaded.items() if layout not in ("ternio", "summit_grid")}
    assert got == Counter((layout, r["file_id"], r["row_no"], r["sales_rep"]) for layout, lines in sheets.items() for r in lines)


def test_line_measures(spark, small_dir, loaded):
    measures = {"quickbooks": "margin", "ternio": "commission", "chemence": "rate"}
    got = Counter(tuple(r) for r in statement_jobs.line_measures(spark, small_dir).collect())
    assert got == Counter((r["file_id"], r["row_no"], name, r[name]) for layout, name in measures.items() for r in loaded[layout])
    assert {key[2] for key in got} == set(measures.values())
