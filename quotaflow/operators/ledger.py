"""Payments ledgers: client heading rows, then Payment rows each followed by its Invoice row.

A Payment row with no client of its own absorbs the row after it. In a run of consecutive
absorbing candidates the 1st, 3rd, 5th... absorb (an absorbed row cannot absorb). With rows
numbered 1.. in file order, a candidate absorbs exactly when the number of candidates directly
above it is even, and any row is absorbed exactly when that number is odd; the first and last
rows of a file never absorb.

Nothing here needs a whole file in one task: files are cut into chunks of consecutive rows,
each chunk is numbered and scanned by a bounded window, and the few values that cross a chunk
edge (rows above, last client named, last non-candidate row, the row below) come from a
small table with one row per chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions.numbers import parse_money
from quotaflow.operators.rows import blank_cell
from quotaflow.session import cut_lineage

COMMISSION_RATE = "0.07"
# Rows per ordered chunk of a ledger file.
LEDGER_CHUNK_ROWS = 4096
NEXT_FIELDS = ["date", "memo", "num", "invoiced"]


def pair_payments(rows: DataFrame, chunk_rows: int | None = None) -> DataFrame:
    """Collapse ledger rows into payment lines.

    ``rows``: (file_id, row_no, client, date, type, memo, num, invoiced, paid) as text, already
    limited to the ledger's data rows. Returns one row per absorbing payment and per other row
    that is neither a client row, an absorbed row nor the file's last row.
    """
    chunk_rows = chunk_rows or LEDGER_CHUNK_ROWS
    keys = ["file_id", "_chunk"]
    in_chunk = Window.partitionBy(*keys).orderBy("row_no")
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    above = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    client_blank = blank_cell(F.col("client"))
    candidate = (F.col("type") == "Payment") & client_blank
    r = (rows.withColumn("_chunk", F.floor(F.col("row_no") / F.lit(chunk_rows)))
         .withColumn("_cand", F.coalesce(candidate, F.lit(False))))
    r = r.withColumn("_rn", F.row_number().over(in_chunk))
    r = r.select(
        "*",
        F.last(F.when(~client_blank, F.col("client")), ignorenulls=True).over(upto).alias("_client_in"),
        F.last(F.when(~F.col("_cand"), F.col("_rn")), ignorenulls=True).over(above).alias("_nc_in"),
        F.lead(F.struct(*NEXT_FIELDS)).over(in_chunk).alias("_next_in"))
    r = cut_lineage(r)
    chunks = (r.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("_cnt"), F.max("row_no").alias("_max_row"),
                   F.max(F.when(~client_blank, F.struct("row_no", "client")))["client"].alias("_last_client"),
                   F.max(F.when(~F.col("_cand"), F.col("_rn"))).alias("_last_nc"),
                   F.min(F.struct("row_no", *NEXT_FIELDS)).alias("_first")))
    by_chunk = Window.partitionBy("file_id").orderBy("_chunk")
    earlier = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_before", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))
    carry = chunks.select(
        *keys, "_before",
        F.last("_last_client", ignorenulls=True).over(earlier).alias("_client_carry"),
        F.last(F.col("_before") + F.col("_last_nc"), ignorenulls=True).over(earlier).alias("_nc_carry"),
        F.lead("_first").over(by_chunk).alias("_next_chunk"),
        F.max("_max_row").over(Window.partitionBy("file_id")).alias("_file_last"))
    r = r.join(carry, keys, "left")
    idx = F.col("_before") + F.col("_rn")
    last_nc = F.coalesce(F.col("_before") + F.col("_nc_in"), F.col("_nc_carry"), F.lit(0))
    last_nc = F.greatest(last_nc, F.when(idx > 1, F.lit(1)).otherwise(F.lit(0)))
    run = idx - 1 - last_nc
    is_last = F.col("row_no") == F.col("_file_last")
    absorbs = F.col("_cand") & (idx > 1) & ~is_last & (run % 2 == 0)
    absorbed = run % 2 == 1
    r = r.select("*", absorbs.alias("_absorbs"), absorbed.alias("_absorbed"),
                 F.coalesce("_next_in", F.struct(*[F.col(f"_next_chunk.{f}").alias(f) for f in NEXT_FIELDS]))
                 .alias("_next"),
                 F.coalesce("_client_in", "_client_carry").alias("_client"))
    r = r.where(F.col("_absorbs") | (client_blank & ~F.col("_absorbed") & ~is_last))

    def pick(k):
        return F.when(F.col("_absorbs"), F.col(f"_next.{k}")).otherwise(F.col(k))

    paid = parse_money("paid", junk=0)
    return r.select(
        "file_id", "row_no", F.when(F.col("_absorbs"), F.col("_client")).otherwise(F.col("client")).alias("client"), F.col("date").alias("pay_date"),
        F.when(F.col("_absorbs"), F.col("_next.date")).alias("invoice_date"), pick("memo").alias("memo"), pick("num").alias("num"),
        parse_money(pick("invoiced"), junk=0).alias("invoiced"), paid.alias("paid"),
        F.round(paid * F.lit(COMMISSION_RATE).cast("decimal(4,2)"), 2).cast("decimal(15,2)")
        .alias("commission"))
