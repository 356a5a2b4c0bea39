"""Jobs compared with the DuckDB statements that state their results."""

import pytest

from quotaflow.plans import jobs, statement_jobs
from quotaflow.plans.sql_statements import statements

from .conftest import duck_rows, rows_of

JOBS = {
    "monthly_commission": jobs.monthly_commission,
    "attach_threshold": jobs.attach_threshold,
    "tiered_payout": jobs.tiered_payout,
    "stamped_payout": jobs.stamped_payout,
    "monthly_sales": jobs.monthly_sales,
    "monthly_objectives": jobs.monthly_objectives,
    "price_fact_lines": jobs.price_fact_lines,
    "unknown_reps": jobs.unknown_reps,
    "dedupe_rates": jobs.dedupe_rates,
    "stamp_tier2_dates": jobs.stamp_tier2_dates,
    "tier2_status": jobs.tier2_status,
    "commission_report": jobs.commission_report,
    "attainment": jobs.attainment,
    "fill_months": jobs.fill_months,
    "product_line_labels": jobs.product_line_labels,
    "late_lines": jobs.late_lines,
    "attribution_coverage": jobs.attribution_coverage,
    "effective_uploads": jobs.effective_uploads,
    "dimension_values": jobs.dimension_values,
    "period_parts": jobs.period_parts,
    "row_hash": jobs.row_hash_job,
    "pivot_objectives": jobs.pivot_objectives,
    "attribute_rep_undated": jobs.attribute_rep_undated,
    "service_line_lookup": jobs.service_line_lookup,
    "validate_rates": jobs.validate_rates,
    "slice_facts": jobs.slice_facts,
    "scope_to_viewer": jobs.scope_to_viewer,
    "upload_status_grid": jobs.upload_status_grid,
    "performance_summary": jobs.performance_summary,
    "rep_performance_summary": jobs.rep_performance_summary,
    "add_subtotals": jobs.add_subtotals,
    "payout_reconciliation": jobs.payout_reconciliation,
    "rep_commission_report": jobs.rep_commission_report,
    "order_report": jobs.order_report,
    "objective_matrix": jobs.objective_matrix,
    "unpivot_objective_sheet": jobs.unpivot_objective_sheet,
    "validate_territory": jobs.validate_territory,
    "canonical_product_line": jobs.canonical_product_line_job,
    "ytd_totals": jobs.ytd_totals,
    "performance_matrix": jobs.performance_matrix,
    "territory_overlaps": jobs.territory_overlaps,
    "format_report": jobs.format_report,
    "scan_fact_table": jobs.scan_fact_table,
    "attribute_rep": jobs.attribute_rep,
    "duplicate_uploads": statement_jobs.duplicate_uploads,
    "repeated_lines": statement_jobs.repeated_lines,
    "stamp_upload_periods": statement_jobs.stamp_upload_periods,
    "drop_blank_rows": statement_jobs.drop_blank_rows,
    "exclude_quickbooks_lines": statement_jobs.exclude_quickbooks_lines,
}


@pytest.mark.parametrize("name", sorted(statements()))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_statement(spark, name, folder):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = JOBS[name](spark, base)
    assert rows_of(df) == duck_rows(base, statements()[name], df.columns)
