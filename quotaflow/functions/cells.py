"""Text cells: white space, blanks, identifiers and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode white space: ASCII white space, the separator categories (non-breaking and
# other wide spaces, line and paragraph separators), the information separators and NEL.
WS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"
# The same characters one by one: trimming them is far cheaper than searching a text for a pattern.
SPACES = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.btrim(_col(c), F.lit(SPACES))


def trim_spaces(c) -> Column:
    """Remove leading and trailing ASCII spaces only."""
    return F.btrim(_col(c), F.lit(" "))


def is_blank(c) -> Column:
    """True when the cell is null or empty after trimming."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == "")


def blank_to_null(c) -> Column:
    """The cell trimmed, or null when nothing is left."""
    t = strip_ws(c)
    return F.when(t != "", t)


def clean_text(c, collapse: bool = False) -> Column:
    """Trim, turn blank or the literal text 'nan' into null, optionally collapse inner runs."""
    t = strip_ws(c)
    if collapse:
        t = F.regexp_replace(t, f"{WS}+", " ")
    return F.when((t != "") & (t != "nan"), t)


def one_spelling(c) -> Column:
    """The text trimmed, in lower case, with inner runs of white space as one space: equal for names that differ only in these."""
    return F.lower(F.regexp_replace(strip_ws(c), f"{WS}+", " "))


def normalize_id(c) -> Column:
    """Repair identifiers that went through floats.

    Digits with at most one dot (at least one digit) become the integer part without leading
    zeros: '123.0' -> '123', '02134' -> '2134', '0' -> '0'. Anything else passes unchanged.
    """
    c = _col(c)
    ok = c.rlike(r"^(\d+\.?\d*|\.\d+)$")
    int_part = F.regexp_extract(c, r"^(\d*)", 1)
    stripped = F.regexp_replace(int_part, r"^0+", "")
    return F.when(ok, F.when(stripped == "", F.lit("0")).otherwise(stripped)).otherwise(c)


def composite_key(zip_code, customer) -> Column:
    """Territory key 'ZIP; customer'; null when either part is null."""
    return F.concat(_col(zip_code), F.lit("; "), _col(customer))


def all_blank(arr) -> Column:
    """True when every element of an array column is blank (an empty array counts)."""
    return F.forall(_col(arr), lambda x: x.isNull() | (F.btrim(x, F.lit(" ")) == ""))
