"""Page-extracted statement grids: page furniture, address rows and the rep code.

Each statement line is printed on two rows (the line, then 'ST City, ZIP'); every page repeats
a banner block, a column-title row and an 'Address' row.

Files are cut into chunks of consecutive rows. Every rule needs only nearby rows (the row
above, the row below, the nearest non-blank rows around a blank run), so a bounded window per
chunk does the work and a table with one row per chunk supplies the values across chunk
edges; no task holds a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions.dates import parse_date
from quotaflow.functions.numbers import parse_money
from quotaflow.operators.rows import blank_cell
from quotaflow.session import cut_lineage
from quotaflow.sources.grid import at

DATE_PREFIX = r"^(\d{1,2}/\d{1,2}/\d{4})"
# Rows per ordered chunk of a page grid.
PAGE_CHUNK_ROWS = 4096
KEYS = ["file_id", "_chunk"]


def _chunked(rows: DataFrame, chunk_rows: int | None) -> DataFrame:
    n = chunk_rows or PAGE_CHUNK_ROWS
    r = rows.withColumn("_chunk", F.floor(F.col("row_no") / F.lit(n)))
    return r.withColumn("_rn", F.row_number().over(Window.partitionBy(*KEYS).orderBy("row_no")))


def strip_page_furniture(rows: DataFrame, chunk_rows: int | None = None) -> DataFrame:
    """Drop page furniture and find each file's statement date.

    Dropped: the first three rows of every run of at least three rows with a blank first
    cell; rows whose first cell starts with 'Total'; rows whose first cell starts with 'Name'
    and the row after each. ``statement_date`` is the first M/D/YYYY opening the first
    non-empty cell of the third row of the file's first such run.
    """
    w = Window.partitionBy(*KEYS).orderBy("row_no")
    r = _chunked(rows, chunk_rows).withColumn("_first", at(0))
    r = r.withColumn("_blank", blank_cell(F.col("_first")))
    nb = F.when(~F.col("_blank"), F.col("_rn"))
    r = r.select(
        "*",
        F.last(nb, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_nb_up_in"),
        F.first(nb, ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing)).alias("_nb_down_in"),
        F.lag(F.struct("_first")).over(w).alias("_prev_in"))
    r = cut_lineage(r)
    chunks = (r.groupBy(*KEYS)
              .agg(F.count(F.lit(1)).alias("_cnt"),
                   F.max(F.when(~F.col("_blank"), F.col("_rn"))).alias("_last_nb"),
                   F.min(F.when(~F.col("_blank"), F.col("_rn"))).alias("_first_nb"),
                   F.max(F.struct("row_no", "_first")).alias("_last_row")))
    by_chunk = Window.partitionBy("file_id").orderBy("_chunk")
    earlier = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    later = by_chunk.rowsBetween(1, Window.unboundedFollowing)
    chunks = chunks.withColumn("_before", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))
    carry = chunks.select(
        *KEYS, "_before",
        F.last(F.col("_before") + F.col("_last_nb"), ignorenulls=True).over(earlier).alias("_nb_up_carry"),
        F.first(F.col("_before") + F.col("_first_nb"), ignorenulls=True).over(later).alias("_nb_down_carry"),
        F.lag("_last_row").over(by_chunk)["_first"].alias("_prev_carry"),
        F.sum("_cnt").over(Window.partitionBy("file_id")).alias("_total"))
    r = r.join(carry, KEYS, "left")
    idx = F.col("_before") + F.col("_rn")
    up = F.coalesce(F.col("_before") + F.col("_nb_up_in"), F.col("_nb_up_carry"), F.lit(0))
    down = F.coalesce(F.col("_before") + F.col("_nb_down_in"), F.col("_nb_down_carry"),
                      F.col("_total") + 1)
    pos = idx - up
    furniture_run = F.col("_blank") & ((down - up - 1) >= 3)
    prev_first = F.when(F.col("_rn") > 1, F.col("_prev_in._first")).otherwise(F.col("_prev_carry"))
    name_row = F.coalesce(F.col("_first").startswith("Name"), F.lit(False))
    after_name = F.coalesce(prev_first.startswith("Name"), F.lit(False))
    total_row = F.coalesce(F.col("_first").startswith("Total"), F.lit(False))
    r = r.select("*", idx.alias("_idx"), pos.alias("_pos"), furniture_run.alias("_furniture"),
                 (name_row | after_name | total_row).alias("_marker"))
    first_nonempty = F.filter("cells", lambda x: x.isNotNull() & (F.btrim(x, F.lit(" ")) != ""))[0]
    third = F.when(F.col("_furniture") & (F.col("_pos") == 3),
                   F.struct("_idx", parse_date(F.regexp_extract(first_nonempty, DATE_PREFIX, 1),
                                               ("us_slash",)).alias("d")))
    dates = r.groupBy("file_id").agg(F.min(third)["d"].alias("statement_date"))
    kept = r.where(~((F.col("_furniture") & (F.col("_pos") <= 3)) | F.col("_marker")))
    helper = [c for c in kept.columns if c.startswith("_")]
    return kept.drop(*helper).join(dates, "file_id", "left")


def stitch_address_rows(kept: DataFrame, chunk_rows: int | None = None) -> DataFrame:
    """Join each line with the state and ZIP on the next kept row and the file's rep code.

    Only rows whose cells 1..5 are all non-blank are lines. Money keeps '$' out of the
    picture: only thousands commas are removed.
    """
    w = Window.partitionBy(*KEYS).orderBy("row_no")
    r = _chunked(kept, chunk_rows).withColumn("_first", at(0))
    r = r.withColumn("_next_in", F.lead(F.struct("_first")).over(w))
    r = cut_lineage(r)
    chunks = r.groupBy(*KEYS).agg(F.min(F.struct("row_no", "_first")).alias("_head"))
    carry = chunks.select(*KEYS, F.lead("_head").over(Window.partitionBy("file_id").orderBy("_chunk"))
                          ["_first"].alias("_next_carry"))
    reps = r.groupBy("file_id").agg(F.min(F.struct("row_no", "_first"))["_first"].alias("_rep"))
    r = r.join(carry, KEYS, "left").join(reps, "file_id", "left")
    nxt = F.when(F.col("_next_in").isNotNull(), F.col("_next_in._first")).otherwise(F.col("_next_carry"))
    r = r.withColumn("_next", nxt)
    is_line = F.lit(True)
    for i in range(1, 6):
        is_line = is_line & ~blank_cell(at(i))
    r = r.where(is_line)
    return r.select(
        "file_id", "row_no", at(0).alias("client"), at(1).alias("invoice"), at(2).alias("item"),
        parse_money(at(3), strip=",").alias("net_sales"),
        parse_money(at(4), strip=",").cast("decimal(9,2)").alias("rate"),
        parse_money(at(5), strip=",").alias("commission"),
        F.substring("_next", 1, 2).alias("state"),
        F.when(F.col("_next").isNotNull(), F.expr("right(_next, 5)")).alias("zip"),
        F.regexp_replace("_rep", r"\.00$", "").alias("rep_code"),
        *[c for c in kept.columns if c in ("statement_date", "source", "upload_id", "comm_year",
                                            "comm_month", "rev_year", "rev_month")])
