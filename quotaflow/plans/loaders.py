"""Per-supplier statement loaders: from the cell grid to typed, attributed lines.

Every loader follows the same plan: pick the layout's files from the upload log, attach the
header names, drop noise rows, parse cells with column expressions, fill grouped cells down
the file (a window partitioned by file), and credit the rep through the territory. The
supplier differences are data (header row, column names, junk defaults, percent rule,
territory source and lookup date), kept next to each loader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.cells import blank_to_null, clean_text, composite_key, normalize_id, strip_ws
from quotaflow.functions.dates import month_start, parse_date
from quotaflow.functions.numbers import parse_money, parse_percent
from quotaflow.operators.attribution import attribute_rep, service_line_lookup
from quotaflow.operators.ledger import pair_payments
from quotaflow.operators.pages import stitch_address_rows, strip_page_furniture
from quotaflow.operators.rows import blank_cell, contains_marker, drop_blank_rows, forward_fill
from quotaflow.sources.grid import at, cell, date_cell, file_rows, layout_files, layout_rows

# Date forms per supplier.
ISO_OR_US = ("iso", "us_slash")
US_ONLY = ("us_slash",)
US_DASH_ONLY = ("us_dash_strict",)


# What every loaded line keeps of its row and its upload. Fill-down stores rows, so cells are parsed before it.
UPLOADED = ["file_id", "row_no", "comm_year", "comm_month", "rev_year", "rev_month", "upload_id"]


def _upload_month_start() -> F.Column:
    return F.make_date(F.col("comm_year"), F.col("comm_month"), F.lit(1))


def _override_month_start() -> F.Column:
    return F.when(F.col("rev_year").isNotNull(), F.make_date(F.col("rev_year"), F.col("rev_month"),
                                                             F.lit(1)))


def unfilled(names: list) -> F.Column:
    """The names of the given statement columns whose cells are blank."""
    return F.array_compact(F.array(*[F.when(blank_cell(cell(c)), F.lit(c)) for c in names])).alias("unfilled")


# --- Cygnus -----------------------------------------------------------------------------------

CYGNUS_FILL = {"invoice": "Invoice", "sales_rep_vendor": "Sales Rep", "cust_id": "Cust. ID",
               "cust_name": "Cust- Name", "name": "Name", "address": "Address", "city": "City",
               "state": "State"}


def cygnus_rows(grid: DataFrame, uploads: DataFrame, fields=tuple(CYGNUS_FILL)) -> DataFrame:
    """Cygnus data rows without blank and total rows: parsed values, and the wanted grouped cells filled down."""
    r = drop_blank_rows(layout_rows(grid, uploads, "cygnus"))
    r = r.where(~contains_marker(at(0), "total") & ~contains_marker(cell("Cust. ID"), "total"))
    r = r.select(*UPLOADED, *[cell(CYGNUS_FILL[f]).alias(f) for f in fields], date_cell(r, "ClosedDate", ISO_OR_US).alias("rev_date"),
                 parse_money(cell("Invoice Total")).alias("invoice_total"), parse_money(cell("Total Rep Due")).alias("rep_due"))
    return forward_fill(r, list(fields))


def load_cygnus(grid: DataFrame, uploads: DataFrame, territory: DataFrame) -> DataFrame:
    """Typed Cygnus lines with the rep credited by customer name at the revenue month."""
    r = cygnus_rows(grid, uploads, ("invoice", "sales_rep_vendor", "cust_id", "name")).where(F.col("invoice").isNotNull())
    on = F.coalesce(month_start("rev_date"), _upload_month_start())
    r = attribute_rep(r, territory, "Cygnus", "name", on)
    return r.select("file_id", "row_no", F.col("name").alias("customer"), "invoice", "rev_date",
                    "invoice_total", "rep_due", "sales_rep", "comm_year", "comm_month", "rev_year",
                    "rev_month", "upload_id", F.col("sales_rep_vendor"), "cust_id")


# --- Logiquip ---------------------------------------------------------------------------------

def load_logiquip(grid: DataFrame, uploads: DataFrame, territory: DataFrame) -> DataFrame:
    """Logiquip lines: grouped cells filled around the rate filter, ZIP-customer key, exact date."""
    r = drop_blank_rows(layout_rows(grid, uploads, "logiquip"))
    r = r.where(~contains_marker(cell("Doc Num"), "total"))
    names = {"customer": "Customer", "po_number": "PO Number", "zip": "Ship To Zip", "doc_num": "Doc Num"}
    r = r.select(*UPLOADED, *[cell(v).alias(k) for k, v in names.items()],
                 date_cell(r, "Date Paid", US_DASH_ONLY).alias("rev_date"),
                 parse_percent(cell("Comm Rate"), "divide", decimal_comma=True).alias("comm_rate"),
                 parse_money(cell("Doc Amt")).alias("doc_amt"),
                 parse_money(cell("Comm Amt")).alias("comm_amt"))
    # The doc number is filled only from rows that keep a rate (the rows without one are dropped before
    # that fill); customer, PO and ZIP were already filled from every row, so filling them again over the
    # kept rows changes nothing. One pass does both.
    has_rate = F.col("comm_rate").isNotNull()
    r = r.withColumn("doc_num", F.when(has_rate, F.col("doc_num")))
    r = forward_fill(r, ["customer", "po_number", "zip", "rev_date", "doc_num"], typed=("rev_date",))
    r = r.where(has_rate)
    r = r.withColumn("zip", normalize_id("zip"))
    r = r.withColumn("key", composite_key("zip", "customer"))
    r = attribute_rep(r, territory, "Logiquip", "key", "rev_date")
    return r.select("file_id", "row_no", "doc_num", "key", "rev_date",
                    F.col("comm_rate").cast("decimal(9,6)").alias("comm_rate"), "doc_amt", "comm_amt",
                    "sales_rep", "customer", "po_number", "zip", "comm_year", "comm_month",
                    "rev_year", "rev_month", "upload_id")


# --- QuickBooks -------------------------------------------------------------------------------

INTERCOMPANY_CUSTOMER = "HHS Transfers Customer"


def quickbooks_rows(grid: DataFrame, uploads: DataFrame) -> DataFrame:
    """QuickBooks data rows (all-blank rows removed) with the first exclusion reason."""
    r = drop_blank_rows(layout_rows(grid, uploads, "quickbooks"))
    d = date_cell(r, "Date", US_ONLY)
    reason = (F.when(F.coalesce(strip_ws(cell("Line order")) == "0", F.lit(False)), "line_order_0")
              .when(blank_cell(cell("Quantity")), "no_quantity")
              .when(F.coalesce(cell("Company name") == INTERCOMPANY_CUSTOMER, F.lit(False)),
                    "intercompany")
              .when(contains_marker(cell("Purchase description"), "shipping"), "shipping")
              .when(d.isNull(), "bad_date")
              .otherwise("kept"))
    return r.select("*", d.alias("rev_date"), reason.alias("reason"))


def load_quickbooks(grid: DataFrame, uploads: DataFrame, service_lines: DataFrame) -> DataFrame:
    """Commissionable QuickBooks lines with product line and margin; the rep is in the file."""
    r = quickbooks_rows(grid, uploads).where(F.col("reason") == "kept")
    amount = parse_money(cell("Amount line"), junk=0, strip=",")
    price = parse_money(cell("Purchase price"), junk=0, strip=",")
    qty = parse_money(cell("Quantity"), junk=0, strip=",")
    r = r.select("*", cell("Service Lines").alias("service_line"), cell("Customer").alias("customer"),
                 amount.alias("amount"),
                 F.round(amount - price * qty, 2).cast("decimal(15,2)").alias("margin"),
                 blank_to_null(cell("Sales Rep Name")).alias("sales_rep"))
    lookup = service_line_lookup(service_lines)
    r = r.join(lookup, "service_line", "left").withColumn("product_line",
                                                          F.coalesce("product_line", F.lit("")))
    return r.select("file_id", "row_no", "rev_date", "service_line", "product_line", "customer",
                    "amount", "margin", "sales_rep", "comm_year", "comm_month", "rev_year",
                    "rev_month", "upload_id")


# --- InspeKtor --------------------------------------------------------------------------------

def inspektor_lines(grid: DataFrame, uploads: DataFrame) -> DataFrame:
    """InspeKtor rows with a rep, before whole-file date rejection."""
    r = layout_rows(grid, uploads, "inspektor")
    r = r.select("*", clean_text(cell("Name"), collapse=True).alias("sales_rep"),
                 date_cell(r, "Date", US_ONLY).alias("rev_date"))
    return r.where(F.col("sales_rep").isNotNull())


def inspektor_rejections(grid: DataFrame, uploads: DataFrame) -> DataFrame:
    """Files rejected whole because a kept row has a Date that is not M/D/YYYY.

    A blank Date is not unreadable: that line is kept with no revenue date.
    """
    r = inspektor_lines(grid, uploads)
    unreadable = F.col("rev_date").isNull() & ~blank_cell(cell("Date"))
    return (r.where(unreadable).groupBy("file_id")
            .agg(F.count(F.lit(1)).alias("bad_rows"), F.min("row_no").alias("first_bad_row"))
            .withColumn("rule", F.lit("unreadable_date")).withColumn("severity", F.lit("error")))


def load_inspektor(grid: DataFrame, uploads: DataFrame) -> DataFrame:
    """InspeKtor lines: collapsed Name is the rep; files with a bad date give no rows."""
    r = inspektor_lines(grid, uploads)
    bad = inspektor_rejections(grid, uploads).select("file_id")
    r = r.join(bad, "file_id", "left_anti")
    return r.select("file_id", "row_no", "sales_rep", cell("Customer:Project").alias("customer"),
                    "rev_date", parse_money(cell("Total")).alias("total"),
                    parse_percent(cell("Commission %"), "divide").cast("decimal(9,6)")
                    .alias("commission_rate"),
                    parse_money(cell("Formula")).alias("formula"), "comm_year", "comm_month",
                    "rev_year", "rev_month", "upload_id")


# --- Sunoptic ---------------------------------------------------------------------------------

SUNOPTIC_KEY_COLUMNS = ["Invoice ID", "Invoice Date", "Customer ID", "Bill Name", "Sales Order ID",
                        "Item ID", "Item Name", "Prod Fam", "Unit Price", "Ship Qty", "Customer Type",
                        "Ship To Name", "Address Ship to", "Ship To City", "Ship To State"]


def load_sunoptic(grid: DataFrame, uploads: DataFrame, territory: DataFrame) -> DataFrame:
    """Sunoptic lines; the territory's rep for the customer overrides the file's rep."""
    r = layout_rows(grid, uploads, "sunoptic")
    r = drop_blank_rows(r, [cell(c) for c in SUNOPTIC_KEY_COLUMNS])
    invoice_month = month_start(date_cell(r, "Invoice Date", ISO_OR_US))
    r = r.select("*", F.coalesce(_override_month_start(), invoice_month).alias("rev_month_start"),
                 F.btrim(cell("Customer ID"), F.lit(" ")).alias("customer_id"))
    r = attribute_rep(r, territory, "Sunoptics", "customer_id", "rev_month_start")
    return r.select("file_id", "row_no", "customer_id", "rev_month_start",
                    parse_money(cell("Line Amount")).alias("line_amount"),
                    parse_money(cell("Commission $")).alias("commission"),
                    parse_percent(cell("Commission %"), "as_is").alias("commission_pct"),
                    "sales_rep", "comm_year", "comm_month", "rev_year", "rev_month", "upload_id")


# --- Novo -------------------------------------------------------------------------------------

def load_novo(grid: DataFrame, uploads: DataFrame, territory: DataFrame) -> DataFrame:
    """Novo lines: verbatim identifiers, numbers default to 0, auto-detected percent."""
    r = drop_blank_rows(layout_rows(grid, uploads, "novo"))
    invoice_month = month_start(date_cell(r, "Invoice Date", US_ONLY))
    r = r.select("*", cell("Customer Number").alias("customer_number"),
                 cell("Invoice Number").alias("invoice_number"),
                 F.coalesce(_override_month_start(), invoice_month).alias("rev_month_start"))
    r = attribute_rep(r, territory, "NOVO DIRECT", "customer_number", "rev_month_start")
    return r.select("file_id", "row_no", "customer_number", "invoice_number", "rev_month_start",
                    parse_money(cell("Extension"), junk=0).alias("extension"),
                    parse_percent(cell("Commission Percentage"), "auto").cast("decimal(9,4)")
                    .alias("commission_rate"),
                    parse_money(cell("Commission Amount"), junk=0).alias("commission_amount"),
                    "sales_rep", "comm_year", "comm_month", "rev_year", "rev_month", "upload_id")


# --- Chemence ---------------------------------------------------------------------------------

# Text that every Chemence line must have, besides its identifiers; the lines themselves don't keep it.
CHEMENCE_FILLED = ["Source", "Sales Group", "Account Name", "Street", "City", "State", "Zip", "Description", "Part #", "UOM"]


def load_chemence(grid: DataFrame, uploads: DataFrame, territory: DataFrame) -> DataFrame:
    """Chemence lines: numbers default to 0, derived rate, repaired account IDs."""
    r = drop_blank_rows(layout_rows(grid, uploads, "chemence"))
    sales = parse_money(cell("Sales Total"), junk=0)
    comm = parse_money(cell("Commission"), junk=0)
    r = r.select("*", normalize_id(cell("Account Number")).alias("account_number"),
                 normalize_id(cell("Source ID")).alias("source_id"),
                 date_cell(r, "Invoice Date", ISO_OR_US).alias("rev_date"),
                 sales.alias("sales_total"), comm.alias("commission"),
                 F.when(sales != 0, F.round(comm / sales, 2)).cast("decimal(12,2)").alias("rate"))
    on = F.coalesce(month_start("rev_date"), _upload_month_start())
    r = attribute_rep(r, territory, "Chemence", "account_number", on)
    return r.select("file_id", "row_no", "account_number", "source_id", "rev_date", "sales_total",
                    "commission", "rate", "sales_rep", "comm_year", "comm_month", "rev_year",
                    "rev_month", "upload_id", unfilled(CHEMENCE_FILLED))


# --- Summit Medical ---------------------------------------------------------------------------

SUMMIT_DETAIL = ["St", "ZIP Code", "Invoice #", "Item", "CommRate"]


def load_summit_sheet(grid: DataFrame, uploads: DataFrame) -> DataFrame:
    """Summit Medical pivot exports: client labels filled first, empty detail rows dropped."""
    r = layout_rows(grid, uploads, "summit_sheet")
    empty = F.lit(True)
    for name in SUMMIT_DETAIL:
        empty = empty & blank_cell(cell(name))
    r = r.select(*UPLOADED, cell("Row Labels").alias("client"), normalize_id(cell("Invoice #")).alias("invoice"),
                 parse_money(cell("Sum of Net Sales Amount")).alias("net_sales"), parse_money(cell("Sum of Comm $")).alias("commission"),
                 cell("ZIP Code").alias("zip"), cell("Item").alias("item"), empty.alias("empty"))
    r = forward_fill(r, ["client"]).where(~F.col("empty"))
    return r.select("file_id", "row_no", "client", "invoice", "net_sales", "commission",
                    F.coalesce("rev_year", "comm_year").alias("rev_year"),
                    F.when(F.col("rev_year").isNotNull(), F.col("rev_month"))
                    .otherwise(F.col("comm_month")).alias("rev_month"),
                    "comm_year", "comm_month", "upload_id", "zip", "item")


def summit_grid_rows(grid: DataFrame, uploads: DataFrame) -> DataFrame:
    return file_rows(grid, layout_files(uploads, "summit_grid"))


def load_summit_grid(grid: DataFrame, uploads: DataFrame) -> DataFrame:
    """Summit Medical lines rebuilt from page grids, with the statement month and rep code."""
    kept = strip_page_furniture(summit_grid_rows(grid, uploads))
    lines = stitch_address_rows(kept)
    stmt = F.coalesce(month_start("statement_date"), _upload_month_start())
    return lines.withColumn("rev_month_start", F.coalesce(_override_month_start(), stmt))


# --- Ternio -----------------------------------------------------------------------------------

TERNIO_FIELDS = ["client", "date", "type", "memo", "num", "invoiced", "paid"]


def ternio_rows(grid: DataFrame, uploads: DataFrame) -> DataFrame:
    """Ledger rows below the header, not blank in all of the first five cells, named."""
    r = layout_rows(grid, uploads, "ternio")
    r = r.select("file_id", "row_no", "comm_year", "comm_month", "rev_year", "rev_month", "upload_id",
                 *[at(i).alias(n) for i, n in enumerate(TERNIO_FIELDS)])
    return drop_blank_rows(r, TERNIO_FIELDS[:5])


def load_ternio(grid: DataFrame, uploads: DataFrame, territory: DataFrame) -> DataFrame:
    """Paired Ternio payments, 7% commission, the rep credited after pairing by payment date."""
    rows = ternio_rows(grid, uploads)
    paired = pair_payments(rows)
    periods = layout_files(uploads, "ternio").drop("source", "header_row", "uploaded_at")
    r = paired.join(periods, "file_id").withColumn("rev_date", parse_date("pay_date", US_ONLY))
    return attribute_rep(r, territory, "Ternio", "client", "rev_date")
