"""Whole-pipeline jobs: harmonising all suppliers, the upload job and the month-end close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.functions.cells import one_spelling
from quotaflow.operators.quality import duplicate_uploads
from quotaflow.operators.rows import union_sources
from quotaflow.plans import gates
from quotaflow.plans import harmonise as H
from quotaflow.plans import ingest as I
from quotaflow.plans import loaders as L
from quotaflow.sources.tables import Tables


def harmonise_lines(spark: SparkSession, base: str) -> DataFrame:
    """All uploaded statement lines as priced fact rows."""
    t = Tables(spark, base)
    return H.harmonise_lines(t.statement_grid, t.statement_uploads, t.rep_territory, t.rep_rates,
                             t.service_lines)


def ingest_statements(spark: SparkSession, base: str) -> DataFrame:
    """The fact table after applying every upload, with tier-2 dates recomputed."""
    t = Tables(spark, base)
    return I.ingest_statements(t.statement_grid, t.statement_uploads, t.rep_territory, t.rep_rates,
                               t.tier_thresholds, t.service_lines, t.line_edits, t.fact_history)


def upload_gate_report(spark: SparkSession, base: str) -> DataFrame:
    """Whether each uploaded file may be saved after its hand edits, and what blocks it."""
    t = Tables(spark, base)
    lines = gates.edited_lines(t.statement_grid, t.statement_uploads, t.rep_territory, t.service_lines, t.line_edits)
    return gates.judge_files(lines, t.statement_grid, t.statement_uploads, t.rep_rates)


def payout_restatement(spark: SparkSession, base: str) -> DataFrame:
    """What each rep is owed or was overpaid per commission month once all uploads are applied."""
    t = Tables(spark, base)
    return I.payout_restatement(t.fact_history, ingest_statements(spark, base), t.tier_thresholds)


def replay_uploads_in_order(spark: SparkSession, base: str) -> DataFrame:
    """The fact table after applying uploads in upload order, tier 2 dated as each upload was saved."""
    t = Tables(spark, base)
    return I.replay_uploads(t.statement_grid, t.statement_uploads, t.rep_territory, t.rep_rates,
                            t.tier_thresholds, t.service_lines, t.line_edits, t.fact_history)


def fact_versions(spark: SparkSession, base: str) -> DataFrame:
    """Every line the fact table ever held, with the uploads that stored and replaced it.

    The table as it stood after an upload is the rows stored by then and not replaced by then.
    """
    t = Tables(spark, base)
    versions = I.all_versions(t.statement_grid, t.statement_uploads, t.rep_territory, t.rep_rates,
                              t.service_lines, t.line_edits, t.fact_history)
    return versions.select("file_id", "row_no", "data_source", "product_line", "sales_rep", "rev_year", "rev_month", "comm_year", "comm_month",
                           "sales_actual", "rev_actual", F.col("saved.upload_id").alias("stored_by"), F.col("replaced.upload_id").alias("replaced_by"))


def month_end_close(spark: SparkSession, base: str) -> DataFrame:
    """Month-end pack; returns the all-rep commission report over the refreshed facts."""
    t = Tables(spark, base)
    pack = I.month_end_close(t.statement_grid, t.statement_uploads, t.rep_territory, t.rep_rates,
                             t.tier_thresholds, t.rep_objectives, t.service_lines, t.line_edits,
                             t.fact_history)
    return pack["commission_report"]


def overwrite_preview(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows each upload would replace, per revenue month of its source."""
    t = Tables(spark, base)
    loaded = H.loaded_lines(t.statement_grid, t.statement_uploads, t.rep_territory, t.service_lines)
    month = ["data_source", "rev_year", "rev_month"]
    periods = union_sources(*(H.to_fact_lines(n, lines).select("upload_id", *month) for n, lines in loaded.items())).distinct()
    stored = t.fact_history.groupBy(*month).agg(F.count(F.lit(1)).alias("stored_rows"))
    # Lines without a revenue month match nothing here.
    return periods.join(stored, month).select("upload_id", *month, "stored_rows")


# Each layout's name in the territory sheet and the column that names the customer.
CUSTOMER_KEYS = {
    "cygnus": ("Cygnus", "customer"), "logiquip": ("Logiquip", "key"),
    "quickbooks": ("QuickBooks", "customer"), "inspektor": ("InspeKtor", "customer"),
    "sunoptic": ("Sunoptics", "customer_id"), "ternio": ("Ternio", "client"),
    "novo": ("NOVO DIRECT", "customer_number"), "chemence": ("Chemence", "account_number"),
    "summit_sheet": ("Summit Medical", "client"), "summit_grid": ("Summit Medical", "client"),
}


def customer_lines(t: Tables) -> DataFrame:
    """All suppliers' loaded lines that name a customer, in fact-table shape; ``customer`` is in lower case with single spaces."""
    loaded = H.loaded_lines(t.statement_grid, t.statement_uploads, t.rep_territory, t.service_lines)
    named = [H.to_fact_lines(layout, lines, one_spelling(CUSTOMER_KEYS[layout][1]).alias("customer")) for layout, lines in loaded.items()]
    return union_sources(*named).where("customer != ''")


def customer_sales(spark: SparkSession, base: str) -> DataFrame:
    """Monthly sales and commission per supplier and customer; files uploaded again unchanged count once.

    Customers are compared without regard to case and spacing; lines without one are left out.
    """
    t = Tables(spark, base)
    again = duplicate_uploads(t.statement_grid, t.statement_uploads).select("file_id")
    lines = customer_lines(t).join(again, "file_id", "left_anti")

    def total(amount: str, name: str):
        return F.sum(F.coalesce(amount, F.lit(0))).cast("decimal(25,2)").alias(name)

    month = [F.year("rev_date").alias("rev_year"), F.month("rev_date").alias("rev_month")]
    return lines.groupBy("data_source", "customer", *month).agg(
        F.count("*").alias("lines"), total("sales_actual", "sales"), total("rev_actual", "commission"), F.count_distinct("sales_rep").alias("reps"))


def unattributed_customers(spark: SparkSession, base: str) -> DataFrame:
    """Customers whose lines got no known rep, with their first territory row if any.

    Summit Medical lines name no rep, so all their customers are listed.
    """
    t = Tables(spark, base)
    terr = t.rep_territory
    known = t.rep_rates.select(F.col("sales_rep").alias("_known")).distinct()
    loaded = H.loaded_lines(t.statement_grid, t.statement_uploads, terr, t.service_lines)
    parts = None
    for layout, df in loaded.items():
        source, key = CUSTOMER_KEYS[layout]
        rep = F.col("sales_rep") if "sales_rep" in df.columns else F.lit(None).cast("string")
        p = df.select(F.lit(source).alias("source"), F.btrim(F.col(key), F.lit(" ")).alias("customer"),
                      rep.alias("sales_rep"))
        parts = p if parts is None else parts.unionByName(p)
    miss = (parts.join(known, parts["sales_rep"] == known["_known"], "left")
            .where(F.col("_known").isNull()).groupBy("source", "customer")
            .agg(F.count(F.lit(1)).alias("lines")))
    first = (terr.select("source", F.btrim("field_value", F.lit(" ")).alias("customer"),
                         F.struct("row_no", F.btrim("sales_rep", F.lit(" ")).alias("sales_rep"),
                                  "valid_from", "valid_until").alias("t"))
             .groupBy("source", "customer").agg(F.min("t").alias("t")))
    return (miss.join(first, ["source", "customer"], "left")
            .select("source", "customer", "lines", F.col("t.row_no").alias("territory_row_no"),
                    F.col("t.sales_rep").alias("territory_rep"), F.col("t.valid_from").alias("valid_from"),
                    F.col("t.valid_until").alias("valid_until")))


def tier2_eligibility_quickbooks(spark: SparkSession, base: str) -> DataFrame:
    """Provisional QuickBooks tier-2 month per rep, line and commission year."""
    t = Tables(spark, base)
    qb = H.to_fact_lines("quickbooks", L.load_quickbooks(t.statement_grid, t.statement_uploads,
                                                         t.service_lines))
    return I.tier2_eligibility_quickbooks(qb, t.fact_history, t.tier_thresholds)
