"""Report measures and display formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotaflow.functions.cells import _col


def attainment(actual, objective) -> Column:
    """Percent of objective reached, 2 places; 0 when the objective is not positive."""
    a, o = _col(actual), _col(objective)
    pct = F.round(F.lit(100) * a.cast("decimal(38,6)") / o, 2)
    return F.when(o > 0, pct).otherwise(F.lit(0)).cast("decimal(12,2)")


def format_money(c) -> Column:
    """'$1,234.50' / '$-5.00'; null becomes ''."""
    c = _col(c)
    return F.when(c.isNull(), F.lit("")).otherwise(F.concat(F.lit("$"), F.format_number(c, 2)))


def format_threshold(c) -> Column:
    """Like money, but blank when missing or not positive."""
    c = _col(c)
    return F.when(c.isNull() | (c <= 0), F.lit("")).otherwise(format_money(c))


def format_percent(c) -> Column:
    c = _col(c)
    return F.when(c.isNull(), F.lit("")).otherwise(F.concat(F.format_number(c, 2), F.lit("%")))
