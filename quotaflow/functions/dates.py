"""Statement dates and the two monthly calendars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotaflow.functions.cells import _col, strip_ws

MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
               "October", "November", "December"]

# Accepted date forms. US forms allow one- or two-digit month and day; ISO may carry a zero time.
US_SLASH = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
US_DASH = r"^(\d{1,2})-(\d{1,2})-(\d{4})$"
US_DASH_STRICT = r"^(\d{2})-(\d{2})-(\d{4})$"
ISO = r"^(\d{4})-(\d{2})-(\d{2})( 00:00:00)?$"


def _us(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), F.regexp_replace(text, pattern, "$3-$1-$2").try_cast("date"))


def _iso(text: Column) -> Column:
    return F.when(text.rlike(ISO), F.substring(text, 1, 10).try_cast("date"))


FORMS = {
    "us_slash": lambda t: _us(t, US_SLASH),
    "us_dash": lambda t: _us(t, US_DASH),
    "us_dash_strict": lambda t: _us(t, US_DASH_STRICT),
    "iso": _iso,
}


def parse_date(c, forms=("us_slash", "us_dash", "iso")) -> Column:
    """Read a date cell in the first matching form; impossible days and other text give null."""
    text = strip_ws(c)
    return F.coalesce(*[FORMS[f](text) for f in forms])


def month_start(c) -> Column:
    return F.trunc(_col(c), "month")


def period_text(year, month) -> Column:
    """'YYYY-MM', zero-padded; null when either part is null."""
    y, m = _col(year), _col(month)
    return F.when(y.isNotNull() & m.isNotNull(), F.format_string("%04d-%02d", y, m))


def month_name(month) -> Column:
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.element_at(names, _col(month).cast("int"))
