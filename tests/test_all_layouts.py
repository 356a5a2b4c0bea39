"""Jobs over loaded lines take every layout."""

from collections import Counter

from pyspark.sql import functions as F

from quotaflow.plans import harmonise, pipeline_jobs, statement_jobs
from quotaflow.schemas import STATEMENT_UPLOADS
from quotaflow.sources.grid import split_by_layout
from quotaflow.sources.layouts import LAYOUTS
from quotaflow.sources.tables import Tables


def loaded(spark, base):
    t = Tables(spark, base)
    return harmonise.loaded_lines(t.statement_grid, t.statement_uploads, t.rep_territory, t.service_lines)


def test_customers_without_a_known_rep(spark, odd_dir):
    known = {r["sales_rep"] for r in Tables(spark, odd_dir).rep_rates.collect()} - {None}
    want = Counter()
    for layout, lines in loaded(spark, odd_dir).items():
        source, key = pipeline_jobs.CUSTOMER_KEYS[layout]
        for r in (r.asDict() for r in lines.collect()):
            if r.get("sales_rep") not in known:
                want[source, r[key] and r[key].strip(" ")] += 1
    got = {(r["source"], r["customer"]): r["lines"] for r in pipeline_jobs.unattributed_customers(spark, odd_dir).collect()}
    assert got == want
    assert {"QuickBooks", "InspeKtor", "Summit Medical"} <= {source for source, _ in got}


def test_conformed_lines(spark, odd_dir):
    want = Counter()
    for layout, lines in loaded(spark, odd_dir).items():
        sales, commission, _ = harmonise.FACT_MAPPING[layout]
        dated = "rev_date" if "rev_date" in lines.columns else "rev_month_start"
        for r in (r.asDict() for r in lines.collect()):
            want[layout, r["file_id"], r["row_no"], r[dated], r[sales], r[commission], r.get("sales_rep")] += 1
    columns = ["source", "file_id", "row_no", "rev_date", "sales_amount", "commission_amount", "sales_rep"]
    assert Counter(tuple(r) for r in statement_jobs.conform_columns(spark, odd_dir).select(columns).collect()) == want
    assert {key[0] for key in want} == set(LAYOUTS)


def test_a_layout_is_read_by_many_tasks(spark):
    grid = spark.range(0, 40_000, 1, 1).select(F.lit("f").alias("file_id"), F.col("id").alias("row_no"), F.array(F.col("id").cast("string")).alias("cells"))
    uploads = spark.createDataFrame([{"upload_id": 1, "file_id": "f", "source": "novo"}], STATEMENT_UPLOADS)
    rows = split_by_layout(grid, uploads)["novo"]
    assert len(rows.inputFiles()) > 1
    assert rows.agg(F.count_distinct("row_no"), F.count("*")).first() == (40_000, 40_000)
