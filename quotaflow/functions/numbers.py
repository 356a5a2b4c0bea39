"""Money and percent cells as exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotaflow.functions.cells import _col

# A plain signed decimal number, nothing else (no exponent, no parentheses, no words).
PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)$"


def _number(text: Column) -> Column:
    """Exact decimal of a plain number text, else null."""
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("decimal(38,12)"))


def parse_money(c, junk=None, strip: str = "$,", rounding: str = "even") -> Column:
    """Read a money cell to 2 places.

    ``strip`` lists the characters removed first (QuickBooks keeps '$', so '$5' is junk);
    outer spaces are always removed. Unreadable text becomes ``junk`` (None or 0).
    ``rounding`` is 'even' (half to even) or 'up' (half away from zero).
    """
    text = _col(c)
    if strip:
        text = F.translate(text, strip, "")
    text = F.btrim(text, F.lit(" "))
    value = _number(text)
    value = F.bround(value, 2) if rounding == "even" else F.round(value, 2)
    value = value.cast("decimal(15,2)")
    if junk is not None:
        value = F.coalesce(value, F.lit(junk).cast("decimal(15,2)"))
    return value


def _percent_text(c, decimal_comma: bool) -> Column:
    text = F.btrim(F.regexp_replace(_col(c), "%", ""), F.lit(" "))
    if decimal_comma:
        text = F.translate(text, ",", ".")
    return text


def parse_percent(c, mode: str, decimal_comma: bool = False) -> Column:
    """Read a commission-percent cell.

    ``as_is``: drop '%' and read the number. ``divide``: the same, divided by 100.
    ``auto``: text with '%' is divided by 100; otherwise a number below 1 is kept and 1 or more
    is divided by 100; rounded to 4 places; null or junk gives 0. Unreadable text is null in
    the first two modes.
    """
    raw = _col(c)
    value = _number(_percent_text(raw, decimal_comma or mode == "auto"))
    if mode == "as_is":
        return value.cast("decimal(12,6)")
    if mode == "divide":
        return (value / F.lit(100)).cast("decimal(12,6)")
    if mode == "auto":
        has_pct = raw.contains("%")
        scaled = F.when(has_pct | (value >= 1), value / F.lit(100)).otherwise(value)
        return F.coalesce(F.round(scaled, 4), F.lit(0)).cast("decimal(12,6)")
    raise ValueError(f"unknown percent mode {mode!r}")
