"""Statement layouts: where each supplier's header sits and which columns it must carry."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Layout:
    name: str                      # layout name as recorded with each upload
    data_source: str               # name used in the fact table
    header_row: int | None         # 0-based header row; None for page grids without one
    required: tuple = field(default_factory=tuple)   # names the header check demands


# Header columns each layout must carry, as the supplier exports name them.
CYGNUS_REQUIRED = ("Sales Rep", "Cust. ID", "Cust- Name", "Name", "Address", "City", "State", "Invoice",
                   "SKU", "Inv Date", "Due Date", "Days Past", "Rep %", "Invoice Total", "Total Rep Due")
LOGIQUIP_REQUIRED = ("Agency", "Rep", "Doc Num", "Customer", "PO Number", "Ship To Zip", "Contract",
                     "Item Class", "Comm Rate", "Doc Amt", "Comm Amt")
QUICKBOOKS_REQUIRED = ("Service Lines", "Customer", "Transaction type", "Amount line", "Purchase price",
                       "Quantity", "Num", "Line order", "Purchase description", "Sales Rep Name",
                       "Sales Rep Territory", "Product/Service")
SUMMIT_SHEET_REQUIRED = ("Row Labels", "St", "ZIP Code", "Invoice #", "Item", "CommRate",
                         "Sum of Net Sales Amount", "Sum of Comm $")
INSPEKTOR_REQUIRED = ("Company", "Document Number", "Customer:Project", "Item: Name", "Description",
                      "Quantity", "Total", "Commission %", "Formula", "Ship To")
SUNOPTIC_REQUIRED = ("Invoice ID", "Customer ID", "Bill Name", "Sales Order ID", "Item ID", "Item Name",
                     "Prod Fam", "Unit Price", "Ship Qty", "Customer Type", "Ship To Name",
                     "Address Ship to", "Ship To City", "Ship To State", "Sales Rep Name", "Line Amount",
                     "Commission %", "Commission $")
NOVO_REQUIRED = ("Salesperson Number", "AR Division Number", "Customer Number", "Bill To Name",
                 "Ship To Name", "Invoice Number", "Customer PO Number", "Item Code", "Alias Item Number",
                 "Item Code Description", "Quantity Ordered", "Qty Shipped", "Quantity Backordered",
                 "Unit Price", "Extension", "Comment", "Order Date", "Sales Order Number", "Ship To State",
                 "Ship To Zip Code", "UD F LOTBUS", "Commission Percentage", "Commission Amount")
CHEMENCE_REQUIRED = ("Source", "Sales Group", "Source ID", "Account Number", "Account Name", "Street",
                     "City", "State", "Zip", "Description", "Part #", "Qty Shipped", "UOM", "Sales Price",
                     "Sales Total", "Commission", "Unit Price", "Agreement")

LAYOUTS = {
    "cygnus": Layout("cygnus", "Cygnus", 3, CYGNUS_REQUIRED),
    "logiquip": Layout("logiquip", "Logiquip", 1, LOGIQUIP_REQUIRED),
    "quickbooks": Layout("quickbooks", "QuickBooks", 4, QUICKBOOKS_REQUIRED),
    "inspektor": Layout("inspektor", "InspeKtor", 0, INSPEKTOR_REQUIRED),
    "sunoptic": Layout("sunoptic", "Sunoptic", 0, SUNOPTIC_REQUIRED),
    "novo": Layout("novo", "Novo", 2, NOVO_REQUIRED),
    "chemence": Layout("chemence", "Chemence", 3, CHEMENCE_REQUIRED),
    "summit_sheet": Layout("summit_sheet", "Summit Medical", 0, SUMMIT_SHEET_REQUIRED),
    "ternio": Layout("ternio", "Ternio", 4, ()),
    "summit_grid": Layout("summit_grid", "Summit Medical", None, ()),
}

HEADER_LAYOUTS = [n for n, lay in LAYOUTS.items() if lay.header_row is not None]
CHECKED_LAYOUTS = [n for n, lay in LAYOUTS.items() if lay.required]
