"""Plain pandas versions of the statement jobs, written directly from their rules.

They loop over files and rows in order, one file at a time, so they are slow but obviously
sequential; the tests compare the Spark jobs with them on the small tables.
"""
import datetime as dt
import re
from decimal import Decimal, ROUND_HALF_EVEN, ROUND_HALF_UP, InvalidOperation
import pandas as pd, pyarrow.parquet as pq

G = U = T = SL = None


def init(base):
    """Load the tables of one folder for the functions below."""
    global G, U, T, SL
    G = pq.read_table(f"{base}/statement_grid.parquet").to_pandas()
    U = pq.read_table(f"{base}/statement_uploads.parquet").to_pandas().drop_duplicates("file_id")
    T = pq.read_table(f"{base}/rep_territory.parquet").to_pandas()
    SL = pq.read_table(f"{base}/service_lines.parquet").to_pandas()

HDR = dict(cygnus=3, logiquip=1, quickbooks=4, inspektor=0, sunoptic=0, novo=2, chemence=3, summit_sheet=0, ternio=4)

def files(src):
    return U[U.source == src]

def rows_of(fid):
    sub = G[G.file_id == fid].sort_values("row_no")
    return [(int(r), list(c) if c is not None else []) for r, c in zip(sub.row_no, sub.cells)]

def blank(v): return v is None or v.strip(" ") == ""
def strip(v): return None if v is None else v.strip()

def named(header, cells, name):
    h = [strip(x) for x in header]
    if name not in h: return None
    i = h.index(name)
    return cells[i] if i < len(cells) else None

PLAIN = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)$")
def money(v, junk=None, chars="$,", mode="even"):
    if v is None: return junk
    s = v
    for c in chars: s = s.replace(c, "")
    s = s.strip(" ")
    if not PLAIN.match(s): return junk
    return Decimal(s).quantize(Decimal("0.01"), ROUND_HALF_EVEN if mode == "even" else ROUND_HALF_UP)

def pdate(v, forms=("us", "usdash", "iso")):
    if v is None: return None
    s = v.strip()
    for f in forms:
        m = None
        if f == "us": m = re.match(r"^(\d{1,2})/(\d{1,2})/(\d{4})$", s); o = (3, 1, 2)
        elif f == "usdash": m = re.match(r"^(\d{1,2})-(\d{1,2})-(\d{4})$", s); o = (3, 1, 2)
        elif f == "strict": m = re.match(r"^(\d{2})-(\d{2})-(\d{4})$", s); o = (3, 1, 2)
        elif f == "iso": m = re.match(r"^(\d{4})-(\d{2})-(\d{2})( 00:00:00)?$", s); o = (1, 2, 3)
        if m:
            try: return dt.date(int(m.group(o[0])), int(m.group(o[1])), int(m.group(o[2])))
            except ValueError: return None
    return None

def terr(source, key, d):
    if key is None or d is None: return None, None
    t = T[(T.source == source)]
    best = None
    for r in t.itertuples():
        if r.field_value is None: continue
        if r.field_value.strip(" ") != key.strip(" "): continue
        if r.valid_from is None or r.valid_from > d: continue
        if r.valid_until is not None and not (d < r.valid_until): continue
        if best is None or r.row_no < best.row_no: best = r
    return (best.sales_rep.strip(" ") if best is not None and best.sales_rep is not None else None,
            best.row_no if best is not None else None)

def load_cygnus():
    out = []
    for u in files("cygnus").itertuples():
        rows = rows_of(u.file_id)
        header = dict(rows).get(3)
        if header is None: continue
        data = [(r, c) for r, c in rows if r > 3 and not all(blank(x) for x in c)]
        def tot(v): return v is not None and "total" in v.lower()
        data = [(r, c) for r, c in data if not tot(c[0] if c else None) and not tot(named(header, c, "Cust. ID"))]
        fillc = ["Invoice", "Sales Rep", "Cust. ID", "Cust- Name", "Name", "Address", "City", "State"]
        last = {k: None for k in fillc}
        for r, c in data:
            vals = {}
            for k in fillc:
                v = named(header, c, k)
                if not (v is None or v.strip() == ""): last[k] = v.strip()
                vals[k] = last[k]
            if vals["Invoice"] is None: continue
            d = pdate(named(header, c, "ClosedDate"), ("iso", "us"))
            on = dt.date(d.year, d.month, 1) if d else dt.date(u.comm_year, u.comm_month, 1)
            rep, _ = terr("Cygnus", vals["Name"], on)
            out.append((u.file_id, r, vals["Name"], vals["Invoice"], d, money(named(header, c, "Invoice Total")),
                        money(named(header, c, "Total Rep Due")), rep))
    return out

def load_logiquip():
    out = []
    for u in files("logiquip").itertuples():
        rows = rows_of(u.file_id); header = dict(rows).get(1)
        if header is None: continue
        data = [(r, c) for r, c in rows if r > 1 and not all(blank(x) for x in c)]
        data = [(r, c) for r, c in data if not ((named(header, c, "Doc Num") or "").lower().find("total") >= 0)]
        p1 = ["Rep", "Customer", "PO Number", "Ship To Zip", "Item Class"]
        last = {k: None for k in p1}; lastd = None
        recs = []
        for r, c in data:
            v = {k: named(header, c, k) for k in ["Agency", "Contract", "Doc Num", "Doc Amt", "Comm Amt", "Comm Rate", "Date Paid"]}
            for k in p1:
                x = named(header, c, k)
                if not (x is None or x.strip() == ""): last[k] = x.strip()
                v[k] = last[k]
            d = pdate(v["Date Paid"], ("strict",))
            if d is not None: lastd = d
            v["rev_date"] = lastd
            rate = v["Comm Rate"]
            if rate is not None:
                s = rate.replace("%", "").replace(",", ".").strip(" ")
                rate = (Decimal(s) / 100) if PLAIN.match(s) else None
            v["rate"] = rate
            recs.append((r, v))
        recs = [(r, v) for r, v in recs if v["rate"] is not None]
        p2 = ["Agency", "Contract", "Doc Num", "Customer", "PO Number", "Ship To Zip"]
        last = {k: None for k in p2}
        for r, v in recs:
            for k in p2:
                x = v[k]
                if not (x is None or x.strip() == ""): last[k] = x.strip()
                v[k] = last[k]
            z = v["Ship To Zip"]
            if z is not None and re.match(r"^(\d+\.?\d*|\.\d+)$", z):
                z = str(int(z.split(".")[0] or "0"))
            key = None if z is None or v["Customer"] is None else f"{z}; {v['Customer']}"
            rep, _ = terr("Logiquip", key, v["rev_date"])
            out.append((u.file_id, r, v["Doc Num"], key, v["rev_date"], v["rate"].quantize(Decimal("0.000001")),
                        money(v["Doc Amt"]), money(v["Comm Amt"]), rep))
    return out

def svc():
    m = {}
    for r in SL.sort_values("row_no").itertuples(): m[r.service_line] = r.product_line
    return m

def load_quickbooks():
    out = []; m = svc()
    for u in files("quickbooks").itertuples():
        rows = rows_of(u.file_id); header = dict(rows).get(4)
        if header is None: continue
        for r, c in rows:
            if r <= 4 or all(blank(x) for x in c): continue
            g = lambda k: named(header, c, k)
            lo = g("Line order")
            if lo is not None and lo.strip() == "0": continue
            if blank(g("Quantity")): continue
            if g("Company name") == "HHS Transfers Customer": continue
            if g("Purchase description") is not None and "shipping" in g("Purchase description").lower(): continue
            d = pdate(g("Date"), ("us",))
            if d is None: continue
            amt = money(g("Amount line"), Decimal(0), ","); pr = money(g("Purchase price"), Decimal(0), ",")
            q = money(g("Quantity"), Decimal(0), ",")
            margin = (amt - pr * q).quantize(Decimal("0.01"), ROUND_HALF_UP)
            sl = g("Service Lines")
            rep = g("Sales Rep Name"); rep = None if rep is None or rep.strip() == "" else rep.strip()
            out.append((u.file_id, r, d, sl, m.get(sl, ""), g("Customer"), amt, margin, rep))
    return out

def load_inspektor():
    out = []
    for u in files("inspektor").itertuples():
        rows = rows_of(u.file_id); header = dict(rows).get(0)
        if header is None: continue
        recs = []; bad = False
        for r, c in rows:
            if r <= 0: continue
            g = lambda k: named(header, c, k)
            name = g("Name")
            name = None if name is None else re.sub(r"\s+", " ", name).strip()
            if not name: continue
            d = pdate(g("Date"), ("us",))
            if d is None and not blank(g("Date")): bad = True
            pct = g("Commission %")
            if pct is not None:
                s = pct.replace("%", "").strip(" ")
                pct = (Decimal(s) / 100).quantize(Decimal("0.000001")) if PLAIN.match(s) else None
            recs.append((u.file_id, r, name, g("Customer:Project"), d, money(g("Total")), pct, money(g("Formula"))))
        if not bad: out += recs
    return out

def load_sunoptic():
    out = []
    keys = ["Invoice ID", "Invoice Date", "Customer ID", "Bill Name", "Sales Order ID", "Item ID", "Item Name", "Prod Fam",
            "Unit Price", "Ship Qty", "Customer Type", "Ship To Name", "Address Ship to", "Ship To City", "Ship To State"]
    for u in files("sunoptic").itertuples():
        rows = rows_of(u.file_id); header = dict(rows).get(0)
        if header is None: continue
        for r, c in rows:
            if r <= 0: continue
            g = lambda k: named(header, c, k)
            if all(blank(g(k)) for k in keys): continue
            if pd.notna(u.rev_year) and pd.notna(u.rev_month):
                ms = dt.date(int(u.rev_year), int(u.rev_month), 1)
            else:
                d = pdate(g("Invoice Date"), ("us", "iso")); ms = dt.date(d.year, d.month, 1) if d else None
            cid = g("Customer ID"); cid = None if cid is None else cid.strip(" ")
            rep, _ = terr("Sunoptics", cid, ms)
            pct = g("Commission %")
            if pct is not None:
                s = pct.replace("%", "").strip(" ")
                pct = Decimal(s).quantize(Decimal("0.000001")) if PLAIN.match(s) else None
            out.append((u.file_id, r, cid, ms, money(g("Line Amount")), money(g("Commission $")), pct, rep))
    return out

def load_novo():
    out = []
    for u in files("novo").itertuples():
        rows = rows_of(u.file_id); header = dict(rows).get(2)
        if header is None: continue
        for r, c in rows:
            if r <= 2 or all(blank(x) for x in c): continue
            g = lambda k: named(header, c, k)
            if pd.notna(u.rev_year) and pd.notna(u.rev_month):
                ms = dt.date(int(u.rev_year), int(u.rev_month), 1)
            else:
                d = pdate(g("Invoice Date"), ("us",)); ms = dt.date(d.year, d.month, 1) if d else None
            cn = g("Customer Number")
            rep, _ = terr("NOVO DIRECT", cn, ms)
            p = g("Commission Percentage"); rate = Decimal(0)
            if p is not None:
                s = p.replace("%", "").replace(",", ".").strip(" ")
                if PLAIN.match(s):
                    x = Decimal(s)
                    x = x / 100 if ("%" in p or x >= 1) else x
                    rate = x.quantize(Decimal("0.0001"), ROUND_HALF_UP)
            out.append((u.file_id, r, cn, g("Invoice Number"), ms, money(g("Extension"), Decimal(0)), rate,
                        money(g("Commission Amount"), Decimal(0)), rep))
    return out

def nid(v):
    if v is not None and re.match(r"^(\d+\.?\d*|\.\d+)$", v):
        return str(int(v.split(".")[0] or "0"))
    return v

def load_chemence():
    out = []
    for u in files("chemence").itertuples():
        rows = rows_of(u.file_id); header = dict(rows).get(3)
        if header is None: continue
        for r, c in rows:
            if r <= 3 or all(blank(x) for x in c): continue
            g = lambda k: named(header, c, k)
            st = money(g("Sales Total"), Decimal(0)); cm = money(g("Commission"), Decimal(0))
            rate = None if st == 0 else (cm / st).quantize(Decimal("0.01"), ROUND_HALF_UP)
            acct = nid(g("Account Number"))
            d = pdate(g("Invoice Date"), ("iso", "us"))
            on = dt.date(d.year, d.month, 1) if d else dt.date(u.comm_year, u.comm_month, 1)
            rep, _ = terr("Chemence", acct, on)
            out.append((u.file_id, r, acct, nid(g("Source ID")), d, st, cm, rate, rep))
    return out

def load_summit_sheet():
    out = []
    for u in files("summit_sheet").itertuples():
        rows = rows_of(u.file_id); header = dict(rows).get(0)
        if header is None: continue
        last = None
        for r, c in rows:
            if r <= 0: continue
            g = lambda k: named(header, c, k)
            lab = g("Row Labels")
            if not (lab is None or lab.strip() == ""): last = lab.strip()
            if all(blank(g(k)) for k in ["St", "ZIP Code", "Invoice #", "Item", "CommRate"]): continue
            ov = pd.notna(u.rev_year) and pd.notna(u.rev_month)
            out.append((u.file_id, r, last, nid(g("Invoice #")), money(g("Sum of Net Sales Amount")), money(g("Sum of Comm $")),
                        int(u.rev_year) if ov else u.comm_year, int(u.rev_month) if ov else u.comm_month, u.comm_year, u.comm_month))
    return out

def pair_payments():
    out = []
    for u in files("ternio").itertuples():
        rows = [(r, c + [None] * 7) for r, c in rows_of(u.file_id) if r > 4]
        rows = [(r, c) for r, c in rows if not all(blank(x) for x in c[:5])]
        n = len(rows); last = None; absorbed = set()
        for i, (r, c) in enumerate(rows):
            cl = c[0]
            if not blank(cl): last = cl
            if i in absorbed or not blank(cl): continue
            if c[2] == "Payment" and 0 < i < n - 1:
                nx = rows[i + 1][1]; absorbed.add(i + 1)
                paid = money(c[6], Decimal(0))
                out.append((u.file_id, r, last, c[1], nx[1], nx[3], nx[4], money(nx[5], Decimal(0)), paid,
                            (paid * Decimal("0.07")).quantize(Decimal("0.01"), ROUND_HALF_UP)))
            elif i < n - 1:
                paid = money(c[6], Decimal(0))
                out.append((u.file_id, r, c[0], c[1], None, c[3], c[4], money(c[5], Decimal(0)), paid,
                            (paid * Decimal("0.07")).quantize(Decimal("0.01"), ROUND_HALF_UP)))
    return out

def _named_cells(sources):
    out = []
    for u in U[U.source.isin(sources)].itertuples():
        h = HDR[u.source]; rows = rows_of(u.file_id); header = dict(rows).get(h)
        if header is None: continue
        names = [strip(x) for x in header]
        for r, c in rows:
            if r <= h: continue
            for i, nm in enumerate(names):
                if nm is None or nm == "": continue
                out.append((u.file_id, r, i, nm, c[i] if i < len(c) else None, u.source))
    return out

def promote_header():
    return [x[:5] for x in _named_cells(list(HDR))]

MONEY = ["Invoice Total", "Total Rep Due", "Doc Amt", "Comm Amt", "Amount line", "Total", "Formula", "Line Amount",
         "Commission $", "Extension", "Commission Amount", "Sales Total", "Commission", "Sum of Net Sales Amount", "Sum of Comm $"]
def parse_money():
    out = []
    for f, r, i, nm, v, src in _named_cells(list(HDR)):
        if nm not in MONEY: continue
        junk = Decimal(0) if src in ("quickbooks", "ternio", "novo", "chemence") else None
        chars = "," if (src == "quickbooks" and nm == "Amount line") else "$,"
        out.append((f, r, nm, v, money(v, junk, chars)))
    return out

def parse_percent():
    rules = {("cygnus", "Rep %"): ("as_is", True), ("logiquip", "Comm Rate"): ("divide", True),
             ("inspektor", "Commission %"): ("divide", False), ("sunoptic", "Commission %"): ("as_is", False),
             ("novo", "Commission Percentage"): ("auto", True)}
    out = []
    for f, r, i, nm, v, src in _named_cells(list(HDR)):
        if (src, nm) not in rules: continue
        mode, comma = rules[(src, nm)]
        val = None
        if v is not None:
            s = v.replace("%", "").strip(" ")
            if comma: s = s.replace(",", ".")
            if PLAIN.match(s): val = Decimal(s)
        if mode == "divide" and val is not None: val = val / 100
        if mode == "auto":
            if val is None: val = Decimal(0)
            else:
                val = val / 100 if ("%" in v or val >= 1) else val
                val = val.quantize(Decimal("0.0001"), ROUND_HALF_UP)
        out.append((f, r, nm, v, None if val is None else val.quantize(Decimal("0.000001"), ROUND_HALF_UP)))
    return out

def normalize_id():
    rules = {("chemence", "Account Number"), ("chemence", "Source ID"), ("logiquip", "Ship To Zip"),
             ("summit_sheet", "Invoice #"), ("ternio", "Num")}
    return [(f, r, nm, v, nid(v)) for f, r, i, nm, v, src in _named_cells(list(HDR)) if (src, nm) in rules]

def parse_date():
    rules = {("cygnus", "ClosedDate"), ("cygnus", "Inv Date"), ("cygnus", "Due Date"), ("logiquip", "Date Paid"),
             ("quickbooks", "Date"), ("inspektor", "Date"), ("sunoptic", "Invoice Date"), ("novo", "Invoice Date"),
             ("novo", "Order Date"), ("chemence", "Invoice Date")}
    out = []
    for f, r, i, nm, v, src in _named_cells(list(HDR)):
        if (src, nm) not in rules: continue
        d = pdate(v, ("strict",)) if src == "logiquip" else pdate(v, ("us", "usdash", "iso"))
        out.append((f, r, nm, v, d))
    return out

def clean_text():
    out = []
    for f, r, c in zip(G.file_id, G.row_no, G.cells):
        for i, v in enumerate(c):
            t = None if v is None else v.strip()
            t = None if t in ("", "nan") else t
            col = None if t is None else re.sub(r"\s+", " ", t)
            out.append((f, int(r), i, t, col))
    return out

def drop_blank_rows():
    src = dict(zip(U.file_id, U.source)); out = []
    for f, r, c in zip(G.file_id, G.row_no, G.cells):
        c = list(c); s = src.get(f)
        if all(blank(x) for x in c): continue
        if s == "ternio" and all(blank(x) for x in (c + [None] * 5)[:5]): continue
        if s == "sunoptic" and r > 0 and all(blank(x) for x in (c + [None] * 15)[:15]): continue
        out.append((f, int(r)))
    return out

def drop_marker_rows():
    out = []
    for u in U[U.source.isin(["cygnus", "logiquip", "quickbooks"])].itertuples():
        h = HDR[u.source]; rows = rows_of(u.file_id); header = dict(rows).get(h)
        for r, c in rows:
            if r <= h: continue
            t = lambda v, m: v is not None and m in v.lower()
            if u.source == "cygnus" and (t(c[0] if c else None, "total") or t(named(header, c, "Cust. ID") if header else None, "total")): continue
            if u.source == "logiquip" and t(named(header, c, "Doc Num") if header else None, "total"): continue
            if u.source == "quickbooks" and t(named(header, c, "Purchase description") if header else None, "shipping"): continue
            out.append((u.file_id, r))
    return out

def exclude_quickbooks_lines():
    out = []
    for u in files("quickbooks").itertuples():
        rows = rows_of(u.file_id); header = dict(rows).get(4)
        for r, c in rows:
            if r <= 4 or all(blank(x) for x in c): continue
            g = lambda k: named(header, c, k)
            lo = g("Line order")
            if lo is not None and lo.strip() == "0": reason = "line_order_0"
            elif blank(g("Quantity")): reason = "no_quantity"
            elif g("Company name") == "HHS Transfers Customer": reason = "intercompany"
            elif g("Purchase description") is not None and "shipping" in g("Purchase description").lower(): reason = "shipping"
            elif pdate(g("Date"), ("us",)) is None: reason = "bad_date"
            else: reason = "kept"
            out.append((u.file_id, r, reason))
    return out

def repeated_lines():
    d = {(f, int(r)): list(c) for f, r, c in zip(G.file_id, G.row_no, G.cells)}
    return [(f, r) for (f, r), c in d.items() if (f, r - 1) in d and d[(f, r - 1)] == c and any(not blank(x) for x in c)]

def stamp_upload_periods():
    out = []
    for u in U.itertuples():
        h = HDR.get(u.source, -1)
        for r, c in rows_of(u.file_id):
            if r <= h: continue
            ov = pd.notna(u.rev_year) and pd.notna(u.rev_month)
            out.append((u.file_id, r, u.source, u.comm_year, u.comm_month, int(u.rev_year) if ov else None, int(u.rev_month) if ov else None))
    return out

def forward_fill():
    out = []
    for u in files("cygnus").itertuples():
        rows = rows_of(u.file_id); header = dict(rows).get(3)
        data = [(r, c) for r, c in rows if r > 3 and not all(blank(x) for x in c)]
        tot = lambda v: v is not None and "total" in v.lower()
        data = [(r, c) for r, c in data if not tot(c[0] if c else None) and not tot(named(header, c, "Cust. ID"))]
        cols = ["Invoice", "Sales Rep", "Cust. ID", "Cust- Name", "Name", "Address", "City", "State"]
        last = {k: None for k in cols}
        for r, c in data:
            for k in cols:
                v = named(header, c, k)
                if not (v is None or v.strip() == ""): last[k] = v.strip()
            out.append((u.file_id, r, *[last[k] for k in cols]))
    return out

def _strip_file(rows):
    n = len(rows); drop = set()
    first = [(c[0] if c else None) for r, c in rows]
    i = 0; runs = []
    while i < n:
        if blank(first[i]):
            j = i
            while j < n and blank(first[j]): j += 1
            if j - i >= 3: runs.append((i, j))
            i = j
        else: i += 1
    for a, b in runs:
        drop.update(range(a, a + 3))
    for k in range(n):
        f = first[k]
        if f is not None and f.startswith("Total"): drop.add(k)
        if f is not None and f.startswith("Name"):
            drop.add(k)
            if k + 1 < n: drop.add(k + 1)
    sd = None
    if runs:
        c = rows[runs[0][0] + 2][1]
        ne = [x for x in c if x is not None and x.strip(" ") != ""]
        if ne:
            m = re.match(r"^(\d{1,2}/\d{1,2}/\d{4})", ne[0])
            if m: sd = pdate(m.group(1), ("us",))
    return [(rows[k], sd) for k in range(n) if k not in drop]

def strip_page_furniture():
    out = []
    for u in files("summit_grid").itertuples():
        for (r, c), sd in _strip_file(rows_of(u.file_id)):
            out.append((u.file_id, r, sd))
    return out

def stitch_address_rows():
    out = []
    for u in files("summit_grid").itertuples():
        kept = [rc for rc, sd in _strip_file(rows_of(u.file_id))]
        if not kept: continue
        rep = kept[0][1][0] if kept[0][1] else None
        rep = re.sub(r"\.00$", "", rep) if rep is not None else None
        for k, (r, c) in enumerate(kept):
            c = c + [None] * 6
            if any(blank(x) for x in c[1:6]): continue
            nxt = kept[k + 1][1][0] if k + 1 < len(kept) and kept[k + 1][1] else None
            rate = money(c[4], None, ",")
            out.append((u.file_id, r, c[0], c[1], c[2], money(c[3], None, ","), rate, money(c[5], None, ","),
                        nxt[:2] if nxt is not None else None, nxt[-5:] if nxt is not None else None, rep))
    return out

def missing_columns():
    from quotaflow.sources.layouts import LAYOUTS
    out = []
    for u in U.itertuples():
        lay = LAYOUTS[u.source]
        if not lay.required: continue
        header = dict(rows_of(u.file_id)).get(lay.header_row)
        names = set() if header is None else {strip(x) for x in header}
        for req in lay.required:
            if req not in names: out.append((u.file_id, u.source, req, "missing_column", "error"))
    return out

def duplicate_uploads():
    out = []
    content = {}
    for u in U.itertuples():
        content[u.file_id] = (u.source, tuple((r, tuple(c)) for r, c in rows_of(u.file_id)), u.uploaded_at)
    for f, (s, rows, t) in content.items():
        twins = [(t2, f2) for f2, (s2, rows2, t2) in content.items() if f2 != f and s2 == s and rows2 == rows and (t2, f2) < (t, f)]
        if twins: out.append((f, s, min(twins)[1], len(rows)))
    return out

def attribute_rep():
    out = []
    keys = {(r.source, r.field_value and r.field_value.strip(" ")) for r in T.itertuples()}
    dates = [dt.date(y, m, d) for y in (2024, 2025, 2026) for m in range(1, 13) for d in (1, 15) if (y, m) <= (2026, 6)]
    for s, k in keys:
        for d in dates:
            rep, row = terr(s, k, d)
            out.append((s, k, d, rep, row))
    return out
