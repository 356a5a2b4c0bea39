"""All suppliers' loaded lines projected onto the one fact schema, priced and fingerprinted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.hashing import FACT_HASH_COLUMNS, row_hash
from quotaflow.operators.attribution import prepare_territory
from quotaflow.operators.commission import price_lines
from quotaflow.operators.rows import union_sources
from quotaflow.plans import loaders as L
from quotaflow.schemas import FACT
from quotaflow.session import cut_lineage
from quotaflow.sources.grid import split_by_layout
from quotaflow.sources.layouts import LAYOUTS

# Measures and product line of each supplier's lines in the fact table.
FACT_MAPPING = {
    "cygnus": ("invoice_total", "rep_due", "Cygnus"),
    "logiquip": ("doc_amt", "comm_amt", "Logiquip"),
    "quickbooks": ("amount", "margin", None),
    "inspektor": ("total", "formula", "InspeKtor"),
    "sunoptic": ("line_amount", "commission", "Sunoptic"),
    "ternio": ("paid", "commission", "Miscellaneous"),
    "novo": ("extension", "commission_amount", "Surgical Instruments"),
    "chemence": ("sales_total", "commission", "Chemence"),
    "summit_sheet": ("net_sales", "commission", "Summit Medical"),
    "summit_grid": ("net_sales", "commission", "Summit Medical"),
}

# Sources whose tier-2 dates are computed over their own rows only; the others pool every
# source of the product line.
SOURCE_SCOPED_TIER_DATING = ("Chemence", "Novo", "Ternio", "QuickBooks")


def loaded_lines(grid: DataFrame, uploads: DataFrame, territory: DataFrame,
                 service_lines: DataFrame, split: bool = True) -> dict:
    """Each supplier's loaded lines, keyed by layout name.

    With ``split`` the grid is first split by layout in one pass (see
    ``grid.split_by_layout``), so ten loaders cost one scan of the grid instead of ten.
    """
    g = split_by_layout(grid, uploads) if split else {n: grid for n in LAYOUTS}
    if "_from" not in territory.columns:
        territory = cut_lineage(prepare_territory(territory))
    return {
        "cygnus": L.load_cygnus(g["cygnus"], uploads, territory),
        "logiquip": L.load_logiquip(g["logiquip"], uploads, territory),
        "quickbooks": L.load_quickbooks(g["quickbooks"], uploads, service_lines),
        "inspektor": L.load_inspektor(g["inspektor"], uploads),
        "sunoptic": L.load_sunoptic(g["sunoptic"], uploads, territory),
        "ternio": L.load_ternio(g["ternio"], uploads, territory),
        "novo": L.load_novo(g["novo"], uploads, territory),
        "chemence": L.load_chemence(g["chemence"], uploads, territory),
        # Summit Medical statements name no rep: it is filled in by hand.
        "summit_sheet": L.load_summit_sheet(g["summit_sheet"], uploads).withColumns(
            {"rev_date": F.make_date("rev_year", "rev_month", F.lit(1)), "sales_rep": F.lit(None).cast("string")}),
        "summit_grid": L.load_summit_grid(g["summit_grid"], uploads).withColumns(
            {"rev_date": F.col("rev_month_start"), "sales_rep": F.lit(None).cast("string")}),
    }


def to_fact_lines(source: str, lines: DataFrame, *more: F.Column) -> DataFrame:
    """One supplier's lines in fact-table shape, before pricing, with ``more`` columns at the end."""
    sales, rev, line = FACT_MAPPING[source]
    if "rev_date" not in lines.columns:
        lines = lines.withColumn("rev_date", F.col("rev_month_start"))
    override = F.col("rev_year").isNotNull() & F.col("rev_month").isNotNull()
    rep = F.col("sales_rep") if "sales_rep" in lines.columns else F.lit(None).cast("string")
    product = F.col("product_line") if line is None else F.lit(line)
    return lines.select(
        "file_id", F.col("row_no").cast("bigint").alias("row_no"), "upload_id",
        F.lit(source).alias("source"), F.lit(LAYOUTS[source].data_source).alias("data_source"),
        product.alias("product_line"), rep.alias("sales_rep"), "rev_date",
        F.when(override, F.col("rev_year")).otherwise(F.year("rev_date")).alias("rev_year"),
        F.when(override, F.col("rev_month")).otherwise(F.month("rev_date")).alias("rev_month"),
        "comm_year", "comm_month",
        F.col(sales).cast("decimal(15,2)").alias("sales_actual"),
        F.col(rev).cast("decimal(15,2)").alias("rev_actual"), *more)


def harmonise(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Price fact-shaped lines at current rates and fingerprint them (tier-2 date unset)."""
    priced = price_lines(lines, rates)
    out = (priced.withColumn("tier2_date", F.lit(None).cast("string"))
           .withColumn("row_hash", row_hash(*FACT_HASH_COLUMNS)))
    return out.select(*[f.name for f in FACT.fields], "upload_id", "source")


def harmonise_lines(grid: DataFrame, uploads: DataFrame, territory: DataFrame, rates: DataFrame,
                    service_lines: DataFrame) -> DataFrame:
    """Every supplier's loaded lines as priced fact rows (with upload_id and layout)."""
    parts = [to_fact_lines(s, df) for s, df in
             loaded_lines(grid, uploads, territory, service_lines).items()]
    return harmonise(union_sources(*parts), rates)
