"""Declared schemas of the stored tables and of the harmonised fact table."""

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

MONEY = DecimalType(15, 2)
RATE = DecimalType(9, 6)
SUM = DecimalType(25, 2)
MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september",
          "october", "november", "december"]


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


STATEMENT_GRID = _s(("file_id", StringType()), ("row_no", LongType()), ("cells", ArrayType(StringType())))

STATEMENT_UPLOADS = _s(("upload_id", LongType()), ("file_id", StringType()), ("source", StringType()),
                       ("file_name", StringType()), ("uploaded_at", TimestampType()),
                       ("uploaded_by", StringType()), ("comm_year", IntegerType()),
                       ("comm_month", IntegerType()), ("rev_year", IntegerType()),
                       ("rev_month", IntegerType()))

REP_TERRITORY = _s(("row_no", LongType()), ("source", StringType()), ("customer_field", StringType()),
                   ("field_value", StringType()), ("sales_rep", StringType()), ("valid_from", DateType()),
                   ("valid_until", DateType()))

REP_RATES = _s(("row_no", LongType()), ("sales_rep", StringType()), ("rep_category", StringType()),
               ("tier1_rate", RATE), ("tier2_rate", RATE))

TIER_THRESHOLDS = _s(("row_no", LongType()), ("product_line", StringType()), ("sales_rep", StringType()),
                     ("year", IntegerType()), ("threshold", MONEY))

REP_OBJECTIVES = _s(("row_no", LongType()), ("product_line", StringType()), ("sales_rep", StringType()),
                    ("year", IntegerType()), ("month", IntegerType()), ("objective", MONEY))

OBJECTIVE_SHEET = _s(("row_no", LongType()), ("product_line", StringType()), ("sales_rep", StringType()),
                     ("threshold", StringType()), *[(m, StringType()) for m in MONTHS])

SERVICE_LINES = _s(("row_no", LongType()), ("service_line", StringType()), ("product_line", StringType()))

LINE_STATUS = _s(("product_line", StringType()), *[(m, BooleanType()) for m in MONTHS])

REP_ACCESS = _s(("sales_rep", StringType()), ("permission", StringType()))

LINE_EDITS = _s(("edit_id", LongType()), ("file_id", StringType()), ("row_no", LongType()), ("deleted", BooleanType()),
                ("sales_rep", StringType()), ("rev_date", DateType()))

FACT = _s(("file_id", StringType()), ("row_no", LongType()), ("data_source", StringType()),
          ("product_line", StringType()), ("sales_rep", StringType()), ("rev_date", DateType()),
          ("rev_year", IntegerType()), ("rev_month", IntegerType()), ("comm_year", IntegerType()),
          ("comm_month", IntegerType()), ("sales_actual", MONEY), ("rev_actual", MONEY),
          ("tier1_amount", MONEY), ("tier2_diff", MONEY), ("tier2_date", StringType()),
          ("row_hash", StringType()))

TABLES = {
    "statement_grid": STATEMENT_GRID,
    "statement_uploads": STATEMENT_UPLOADS,
    "rep_territory": REP_TERRITORY,
    "rep_rates": REP_RATES,
    "tier_thresholds": TIER_THRESHOLDS,
    "rep_objectives": REP_OBJECTIVES,
    "objective_sheet": OBJECTIVE_SHEET,
    "service_lines": SERVICE_LINES,
    "line_status": LINE_STATUS,
    "rep_access": REP_ACCESS,
    "line_edits": LINE_EDITS,
    "fact_history": FACT,
}
