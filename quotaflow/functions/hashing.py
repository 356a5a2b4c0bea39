"""Line fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotaflow.functions.cells import _col


def canonical_text(c) -> Column:
    """Value as text for fingerprinting; dates as YYYY-MM-DD, decimals plain; null as ''."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def row_hash(*cols) -> Column:
    """Lower-case hex SHA-256 of the values' texts joined with no separator."""
    return F.sha2(F.concat(*[canonical_text(c) for c in cols]), 256)


FACT_HASH_COLUMNS = ["data_source", "product_line", "sales_rep", "rev_date", "sales_actual",
                     "rev_actual", "comm_year", "comm_month"]
