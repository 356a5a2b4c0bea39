"""Jobs over uploaded statements: loading each layout and the cell-level cleaning rules.

Each job takes ``(spark, base)``, reads the statement grid and the upload log (plus the
dimensions it needs) from ``base`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.functions.cells import all_blank, clean_text, normalize_id
from quotaflow.functions.dates import parse_date
from quotaflow.functions.numbers import parse_money as parse_money_col
from quotaflow.functions.numbers import parse_percent as parse_percent_col
from quotaflow.operators import rows as ROWS
from quotaflow.plans import loaders as L
from quotaflow.sources import grid as G
from quotaflow.sources.layouts import HEADER_LAYOUTS
from quotaflow.sources.tables import Tables


def _t(spark, base) -> Tables:
    return Tables(spark, base)


def load_cygnus(spark: SparkSession, base: str) -> DataFrame:
    """Cygnus statement lines, typed and attributed."""
    t = _t(spark, base)
    return L.load_cygnus(t.statement_grid, t.statement_uploads, t.rep_territory).select(
        "file_id", "row_no", "customer", "invoice", "rev_date", "invoice_total", "rep_due", "sales_rep")


def load_logiquip(spark: SparkSession, base: str) -> DataFrame:
    """Logiquip statement lines with the ZIP-customer key and exact-date attribution."""
    t = _t(spark, base)
    return L.load_logiquip(t.statement_grid, t.statement_uploads, t.rep_territory).select(
        "file_id", "row_no", "doc_num", "key", "rev_date", "comm_rate", "doc_amt", "comm_amt",
        "sales_rep")


def load_quickbooks(spark: SparkSession, base: str) -> DataFrame:
    """Commissionable QuickBooks lines with product line and margin."""
    t = _t(spark, base)
    return L.load_quickbooks(t.statement_grid, t.statement_uploads, t.service_lines).select(
        "file_id", "row_no", "rev_date", "service_line", "product_line", "customer", "amount",
        "margin", "sales_rep")


def load_inspektor(spark: SparkSession, base: str) -> DataFrame:
    """InspeKtor lines; files with an unreadable date are rejected whole."""
    t = _t(spark, base)
    return L.load_inspektor(t.statement_grid, t.statement_uploads).select(
        "file_id", "row_no", "sales_rep", "customer", "rev_date", "total", "commission_rate",
        "formula")


def inspektor_rejections(spark: SparkSession, base: str) -> DataFrame:
    """InspeKtor files rejected for unreadable dates, with the first bad row."""
    t = _t(spark, base)
    return L.inspektor_rejections(t.statement_grid, t.statement_uploads)


def load_sunoptic(spark: SparkSession, base: str) -> DataFrame:
    """Sunoptic lines attributed by customer ID at the revenue month."""
    t = _t(spark, base)
    return L.load_sunoptic(t.statement_grid, t.statement_uploads, t.rep_territory).select(
        "file_id", "row_no", "customer_id", "rev_month_start", "line_amount", "commission",
        "commission_pct", "sales_rep")


def load_novo(spark: SparkSession, base: str) -> DataFrame:
    """Novo lines attributed by customer number."""
    t = _t(spark, base)
    return L.load_novo(t.statement_grid, t.statement_uploads, t.rep_territory).select(
        "file_id", "row_no", "customer_number", "invoice_number", "rev_month_start", "extension",
        "commission_rate", "commission_amount", "sales_rep")


def load_chemence(spark: SparkSession, base: str) -> DataFrame:
    """Chemence lines attributed by account number."""
    t = _t(spark, base)
    return L.load_chemence(t.statement_grid, t.statement_uploads, t.rep_territory).select(
        "file_id", "row_no", "account_number", "source_id", "rev_date", "sales_total", "commission",
        "rate", "sales_rep")


def load_summit_sheet(spark: SparkSession, base: str) -> DataFrame:
    """Summit Medical pivot-export lines stamped with the upload's periods."""
    t = _t(spark, base)
    return L.load_summit_sheet(t.statement_grid, t.statement_uploads).select(
        "file_id", "row_no", "client", "invoice", "net_sales", "commission", "rev_year", "rev_month",
        "comm_year", "comm_month")


def load_summit_grid(spark: SparkSession, base: str) -> DataFrame:
    """Summit Medical lines rebuilt from page grids."""
    t = _t(spark, base)
    return L.load_summit_grid(t.statement_grid, t.statement_uploads).select(
        "file_id", "row_no", "client", "invoice", "item", "net_sales", "rate", "commission", "state",
        "zip", "rep_code", "statement_date", "rev_month_start", "comm_year", "comm_month")


def load_ternio(spark: SparkSession, base: str) -> DataFrame:
    """Paired Ternio payments with commission and the rep credited by client and date."""
    t = _t(spark, base)
    return L.load_ternio(t.statement_grid, t.statement_uploads, t.rep_territory).select(
        "file_id", "row_no", "client", "pay_date", "rev_date", "invoice_date", "memo", "num",
        "invoiced", "paid", "commission", "sales_rep")


def pair_payments(spark: SparkSession, base: str) -> DataFrame:
    """The Ternio ledger collapsed to payment lines."""
    from quotaflow.operators.ledger import pair_payments as pair
    t = _t(spark, base)
    return pair(L.ternio_rows(t.statement_grid, t.statement_uploads))


def strip_page_furniture(spark: SparkSession, base: str) -> DataFrame:
    """Page grid rows left after removing page furniture, with the statement date."""
    from quotaflow.operators.pages import strip_page_furniture as strip
    t = _t(spark, base)
    return strip(L.summit_grid_rows(t.statement_grid, t.statement_uploads)).select(
        "file_id", "row_no", "statement_date")


def stitch_address_rows(spark: SparkSession, base: str) -> DataFrame:
    """Page grid lines joined with their address row and the file's rep code."""
    t = _t(spark, base)
    return L.load_summit_grid(t.statement_grid, t.statement_uploads).select(
        "file_id", "row_no", "client", "invoice", "item", "net_sales", "rate", "commission", "state",
        "zip", "rep_code")


def promote_header(spark: SparkSession, base: str) -> DataFrame:
    """Data rows as named cells, one row per named header position."""
    t = _t(spark, base)
    return G.promote_header(t.statement_grid, t.statement_uploads).drop("source")


def stamp_upload_periods(spark: SparkSession, base: str) -> DataFrame:
    """Statement rows below the header with the upload's commission and revenue months."""
    t = _t(spark, base)
    rows = G.file_rows(t.statement_grid, G.layout_files(t.statement_uploads, list(G.LAYOUTS)))
    below = rows.where(F.col("header_row").isNull() | (F.col("row_no") > F.col("header_row")))
    return ROWS.stamp_upload_periods(below)


def _all_blank(cols) -> F.Column:
    out = F.lit(True)
    for c in cols:
        out = out & ROWS.blank_cell(c)
    return out


def drop_blank_rows(spark: SparkSession, base: str) -> DataFrame:
    """Statement rows that carry data; ternio rows also need one of their first five cells and
    sunoptic rows below the header one of their fifteen key cells."""
    t = _t(spark, base)
    files = G.layout_files(t.statement_uploads, list(G.LAYOUTS)).select("file_id", "source",
                                                                        "header_row")
    rows = t.statement_grid.join(files, "file_id", "left")
    ternio = (F.col("source") == "ternio") & _all_blank([G.at(i) for i in range(5)])
    sunoptic = ((F.col("source") == "sunoptic") & (F.col("row_no") > F.col("header_row"))
                & _all_blank([G.at(i) for i in range(15)]))
    drop = all_blank("cells") | F.coalesce(ternio, F.lit(False)) | F.coalesce(sunoptic, F.lit(False))
    return rows.where(~drop).select("file_id", "row_no")


# --- cell-level rules over named cells ---------------------------------------------------------

def _named(t: Tables, pairs: dict) -> DataFrame:
    """Named cells of the given (source -> column names)."""
    cells = G.promote_header(t.statement_grid, t.statement_uploads, list(pairs))
    cond = F.lit(False)
    for src, cols in pairs.items():
        cond = cond | ((F.col("source") == src) & F.col("column").isin(list(cols)))
    return cells.where(cond)


# Money columns, whichever layout carries them, and the layouts whose junk money reads as 0.
MONEY_NAMES = ["Invoice Total", "Total Rep Due", "Doc Amt", "Comm Amt", "Amount line", "Total", "Formula",
               "Line Amount", "Commission $", "Extension", "Commission Amount", "Sales Total",
               "Commission", "Sum of Net Sales Amount", "Sum of Comm $"]
JUNK_ZERO = ["quickbooks", "ternio", "novo", "chemence"]


def parse_money(spark: SparkSession, base: str) -> DataFrame:
    """Every money cell read as an amount with its source's junk default."""
    t = _t(spark, base)
    c = _named(t, {src: MONEY_NAMES for src in HEADER_LAYOUTS})
    qb_amount = (F.col("source") == "quickbooks") & (F.col("column") == "Amount line")
    amount = F.when(qb_amount, parse_money_col("value", strip=",")).otherwise(parse_money_col("value"))
    amount = F.when(F.col("source").isin(JUNK_ZERO), F.coalesce(amount, F.lit(0).cast("decimal(15,2)"))) \
        .otherwise(amount)
    return c.select("file_id", "row_no", "column", F.col("value").alias("raw"), amount.alias("amount"))


PERCENT_COLUMNS = {"cygnus": ["Rep %"], "logiquip": ["Comm Rate"], "inspektor": ["Commission %"],
                   "sunoptic": ["Commission %"], "novo": ["Commission Percentage"]}


def parse_percent(spark: SparkSession, base: str) -> DataFrame:
    """Commission-percent cells read by each source's rule."""
    t = _t(spark, base)
    c = _named(t, PERCENT_COLUMNS)
    v = F.col("value")
    rate = (F.when(F.col("source") == "cygnus", parse_percent_col(v, "as_is", decimal_comma=True))
            .when(F.col("source") == "logiquip", parse_percent_col(v, "divide", decimal_comma=True))
            .when(F.col("source") == "inspektor", parse_percent_col(v, "divide"))
            .when(F.col("source") == "sunoptic", parse_percent_col(v, "as_is"))
            .when(F.col("source") == "novo", parse_percent_col(v, "auto")))
    return c.select("file_id", "row_no", "column", F.col("value").alias("raw"),
                    rate.cast("decimal(12,6)").alias("rate"))


ID_COLUMNS = {"chemence": ["Account Number", "Source ID"], "logiquip": ["Ship To Zip"],
              "summit_sheet": ["Invoice #"], "ternio": ["Num"]}


def normalize_id_job(spark: SparkSession, base: str) -> DataFrame:
    """Identifier cells repaired from float text."""
    t = _t(spark, base)
    c = _named(t, ID_COLUMNS)
    return c.select("file_id", "row_no", "column", F.col("value").alias("raw"),
                    normalize_id("value").alias("normalized"))


DATE_COLUMNS = {"cygnus": ["ClosedDate", "Inv Date", "Due Date"], "logiquip": ["Date Paid"],
                "quickbooks": ["Date"], "inspektor": ["Date"], "sunoptic": ["Invoice Date"],
                "novo": ["Invoice Date", "Order Date"], "chemence": ["Invoice Date"]}


def parse_date_job(spark: SparkSession, base: str) -> DataFrame:
    """Statement date cells read in the source's forms; bad values null."""
    t = _t(spark, base)
    c = _named(t, DATE_COLUMNS)
    value = F.when(F.col("source") == "logiquip", parse_date("value", L.US_DASH_ONLY)) \
        .otherwise(parse_date("value", ("us_slash", "us_dash", "iso")))
    return c.select("file_id", "row_no", "column", F.col("value").alias("raw"), value.alias("value"))


def clean_text_job(spark: SparkSession, base: str) -> DataFrame:
    """Every grid cell trimmed (and collapsed), 'nan' and blanks as null."""
    g = _t(spark, base).statement_grid
    x = g.select("file_id", "row_no", F.posexplode("cells").alias("position", "cell"))
    return x.select("file_id", "row_no", F.col("position").cast("int"),
                    clean_text("cell").alias("trimmed"), clean_text("cell", collapse=True).alias("collapsed"))


def composite_key(spark: SparkSession, base: str) -> DataFrame:
    """Territory key of each Logiquip line."""
    t = _t(spark, base)
    return L.load_logiquip(t.statement_grid, t.statement_uploads, t.rep_territory).select(
        "file_id", "row_no", "key")


def line_measures(spark: SparkSession, base: str) -> DataFrame:
    """QuickBooks margin, Ternio commission and Chemence rate per line."""
    from quotaflow.operators.ledger import pair_payments as pair
    t = _t(spark, base)
    qb = L.load_quickbooks(t.statement_grid, t.statement_uploads, t.service_lines)
    te = pair(L.ternio_rows(t.statement_grid, t.statement_uploads))
    ch = L.load_chemence(t.statement_grid, t.statement_uploads, t.rep_territory)
    def v(c):
        return F.col(c).cast("decimal(15,2)").alias("value")
    return (qb.select("file_id", "row_no", F.lit("margin").alias("measure"), v("margin"))
            .unionByName(te.select("file_id", "row_no", F.lit("commission").alias("measure"),
                                   v("commission")))
            .unionByName(ch.select("file_id", "row_no", F.lit("rate").alias("measure"), v("rate"))))


def drop_marker_rows(spark: SparkSession, base: str) -> DataFrame:
    """Cygnus, Logiquip and QuickBooks data rows left after dropping marker rows."""
    t = _t(spark, base)
    rows = G.with_header(G.file_rows(t.statement_grid,
                                     G.layout_files(t.statement_uploads, ["cygnus", "logiquip",
                                                                          "quickbooks"])))
    m = ROWS.contains_marker
    drop = (F.when(F.col("source") == "cygnus",
                   m(G.at(0), "total") | m(G.cell("Cust. ID"), "total"))
            .when(F.col("source") == "logiquip", m(G.cell("Doc Num"), "total"))
            .when(F.col("source") == "quickbooks", m(G.cell("Purchase description"), "shipping"))
            .otherwise(F.lit(False)))
    return rows.where(~drop).select("file_id", "row_no")


def exclude_quickbooks_lines(spark: SparkSession, base: str) -> DataFrame:
    """Each QuickBooks data row with the first reason it is excluded, or 'kept'."""
    t = _t(spark, base)
    return L.quickbooks_rows(t.statement_grid, t.statement_uploads).select("file_id", "row_no", "reason")


def forward_fill(spark: SparkSession, base: str) -> DataFrame:
    """Cygnus rows with grouped cells filled down the file."""
    t = _t(spark, base)
    r = L.cygnus_rows(t.statement_grid, t.statement_uploads)
    return r.select("file_id", "row_no", "invoice", F.col("sales_rep_vendor").alias("sales_rep"),
                    "cust_id", "cust_name", "name", "address", "city", "state")


def repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Rows repeating the row directly above them."""
    return ROWS.repeated_lines(_t(spark, base).statement_grid)


def union_sources(spark: SparkSession, base: str) -> DataFrame:
    """Loaded lines of eight layouts in one table, by column name."""
    t = _t(spark, base)
    g, u, terr = t.statement_grid, t.statement_uploads, t.rep_territory
    parts = {
        "cygnus": L.load_cygnus(g, u, terr), "logiquip": L.load_logiquip(g, u, terr),
        "quickbooks": L.load_quickbooks(g, u, t.service_lines), "inspektor": L.load_inspektor(g, u),
        "sunoptic": L.load_sunoptic(g, u, terr), "novo": L.load_novo(g, u, terr),
        "chemence": L.load_chemence(g, u, terr), "summit_sheet": L.load_summit_sheet(g, u),
    }
    tagged = [df.withColumn("source", F.lit(s)) for s, df in parts.items()]
    return ROWS.union_sources(*tagged).select("source", "file_id", "row_no", "sales_rep")


# The source-table shape every layout is conformed to: (output, loader column, type).
CONFORMED = {
    "cygnus": [("customer", "customer", "string"), ("rev_date", "rev_date", "date"),
               ("sales_amount", "invoice_total", "decimal(15,2)"),
               ("commission_amount", "rep_due", "decimal(15,2)"), ("sales_rep", "sales_rep", "string")],
    "logiquip": [("customer", "customer", "string"), ("rev_date", "rev_date", "date"),
                 ("sales_amount", "doc_amt", "decimal(15,2)"),
                 ("commission_amount", "comm_amt", "decimal(15,2)"), ("sales_rep", "sales_rep", "string")],
    "quickbooks": [("customer", "customer", "string"), ("rev_date", "rev_date", "date"),
                   ("sales_amount", "amount", "decimal(15,2)"),
                   ("commission_amount", "margin", "decimal(15,2)"),
                   ("sales_rep", "sales_rep", "string")],
    "inspektor": [("customer", "customer", "string"), ("rev_date", "rev_date", "date"),
                  ("sales_amount", "total", "decimal(15,2)"),
                  ("commission_amount", "formula", "decimal(15,2)"),
                  ("sales_rep", "sales_rep", "string")],
    "sunoptic": [("customer", "customer_id", "string"), ("rev_date", "rev_month_start", "date"),
                 ("sales_amount", "line_amount", "decimal(15,2)"),
                 ("commission_amount", "commission", "decimal(15,2)"),
                 ("sales_rep", "sales_rep", "string")],
    "novo": [("customer", "customer_number", "string"), ("rev_date", "rev_month_start", "date"),
             ("sales_amount", "extension", "decimal(15,2)"),
             ("commission_amount", "commission_amount", "decimal(15,2)"),
             ("sales_rep", "sales_rep", "string")],
    "chemence": [("customer", "account_number", "string"), ("rev_date", "rev_date", "date"),
                 ("sales_amount", "sales_total", "decimal(15,2)"),
                 ("commission_amount", "commission", "decimal(15,2)"),
                 ("sales_rep", "sales_rep", "string")],
    "ternio": [("customer", "client", "string"), ("rev_date", "rev_date", "date"),
               ("sales_amount", "paid", "decimal(15,2)"),
               ("commission_amount", "commission", "decimal(15,2)"),
               ("sales_rep", "sales_rep", "string")],
    "summit_sheet": [("customer", "client", "string"), ("rev_date", "rev_date", "date"),
                     ("sales_amount", "net_sales", "decimal(15,2)"),
                     ("commission_amount", "commission", "decimal(15,2)"),
                     ("sales_rep", None, "string")],
    "summit_grid": [("customer", "client", "string"), ("rev_date", "rev_date", "date"),
                    ("sales_amount", "net_sales", "decimal(15,2)"),
                    ("commission_amount", "commission", "decimal(15,2)"),
                    ("sales_rep", None, "string")],
}


def conform_columns(spark: SparkSession, base: str) -> DataFrame:
    """Each layout's cleaned lines renamed, ordered and padded to one source-table schema."""
    from quotaflow.plans.harmonise import loaded_lines
    t = _t(spark, base)
    parts = loaded_lines(t.statement_grid, t.statement_uploads, t.rep_territory, t.service_lines)
    key = [("file_id", "file_id", "string"), ("row_no", "row_no", "bigint")]
    out = [ROWS.conform_columns(df, key + CONFORMED[s]).withColumn("source", F.lit(s))
           for s, df in parts.items()]
    return ROWS.union_sources(*out)


def missing_columns(spark: SparkSession, base: str) -> DataFrame:
    """Required header names missing from each statement file."""
    from quotaflow.operators.quality import missing_columns as check
    t = _t(spark, base)
    return check(t.statement_grid, t.statement_uploads)


def blank_cells(spark: SparkSession, base: str) -> DataFrame:
    """Required values left blank, per statement line."""
    from quotaflow.operators.quality import blank_cells as check
    from quotaflow.plans.harmonise import loaded_lines
    t = _t(spark, base)
    return check(loaded_lines(t.statement_grid, t.statement_uploads, t.rep_territory, t.service_lines))


def nonpositive_amounts(spark: SparkSession, base: str) -> DataFrame:
    """QuickBooks lines with an amount of zero or less."""
    from quotaflow.operators.quality import nonpositive_amounts as check
    t = _t(spark, base)
    return check(L.load_quickbooks(t.statement_grid, t.statement_uploads, t.service_lines))


def duplicate_uploads(spark: SparkSession, base: str) -> DataFrame:
    """Files uploaded again unchanged, with the earliest identical file."""
    from quotaflow.operators.quality import duplicate_uploads as check
    t = _t(spark, base)
    return check(t.statement_grid, t.statement_uploads)


def sales_history(spark: SparkSession, base: str) -> DataFrame:
    """Cygnus lines of every rep with a Cygnus territory row, oldest revenue date first."""
    t = _t(spark, base)
    reps = (t.rep_territory.where(F.col("source") == "Cygnus")
            .select(F.btrim("sales_rep", F.lit(" ")).alias("sales_rep")).distinct())
    lines = L.load_cygnus(t.statement_grid, t.statement_uploads, t.rep_territory)
    return (lines.join(reps, "sales_rep", "left_semi")
            .select("file_id", "row_no", "sales_rep", "customer", "rev_date", "invoice_total")
            .orderBy(F.asc_nulls_last("rev_date"), "sales_rep"))


# Suppliers that send workbooks.
WORKBOOK_LAYOUTS = ["cygnus", "logiquip", "quickbooks", "inspektor", "sunoptic", "novo", "chemence"]


def load_workbook_lines(grid: DataFrame, uploads: DataFrame, territory: DataFrame, service_lines: DataFrame) -> DataFrame:
    """Date, sale and rep of every line in statement workbooks (see ``workbooks.read_typed_workbooks``)."""
    from quotaflow.plans.harmonise import loaded_lines, to_fact_lines
    loaded = loaded_lines(grid, uploads.where(F.col("source").isin(WORKBOOK_LAYOUTS)), territory, service_lines)
    lines = ROWS.union_sources(*(to_fact_lines(n, loaded[n]) for n in WORKBOOK_LAYOUTS))
    return lines.select("source", "file_id", "row_no", "rev_date", "sales_actual", "sales_rep")
