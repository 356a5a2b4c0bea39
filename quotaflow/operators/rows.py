"""Row-level cleaning of statement lines: blanks, markers, fill-down, periods, conforming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.functions.cells import all_blank, is_blank, strip_ws
from quotaflow.session import cut_lineage



def file_order() -> Window:
    """A file's rows in row order."""
    return Window.partitionBy("file_id").orderBy("row_no")


def running() -> Window:
    """From a file's first row up to the current row."""
    return file_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def blank_cell(c: Column) -> Column:
    """Null or empty after trimming spaces."""
    return c.isNull() | (F.btrim(c, F.lit(" ")) == "")


def drop_blank_rows(df: DataFrame, subset: list | None = None) -> DataFrame:
    """Drop rows blank in every cell, or, with ``subset``, blank in all of those columns."""
    if subset is None:
        return df.where(~all_blank("cells"))
    cond = F.lit(True)
    for c in subset:
        cond = cond & blank_cell(c if isinstance(c, Column) else F.col(c))
    return df.where(~cond)


def contains_marker(c: Column, marker: str) -> Column:
    """Case-insensitive substring test; null cells never match."""
    return F.coalesce(F.lower(c).contains(marker.lower()), F.lit(False))


def drop_marker_rows(df: DataFrame, col, marker: str) -> DataFrame:
    """Drop subtotal and noise rows whose marker column contains ``marker`` (any case)."""
    c = col if isinstance(col, Column) else F.col(col)
    return df.where(~contains_marker(c, marker))


# Rows per ordered chunk of a file in fill-down: bounds what one window task holds, so a
# file of any size is filled by many tasks.
FILL_CHUNK_ROWS = 4096


def forward_fill(df: DataFrame, cols: list, chunk_rows: int | None = None,
                 typed: tuple = ()) -> DataFrame:
    """Fill blank cells with the last non-blank value above in the same file, trimmed.

    Non-blank cells are trimmed too; a blank with nothing above stays null. Columns named in
    ``typed`` are not text: a null there takes the last non-null value above, unchanged. Files never share
    values. "Last non-blank value" combines across pieces, so each file is cut into chunks of
    consecutive row numbers: a window fills within each chunk, each chunk reports its last
    value per column, and a small window over those reports carries values into the chunks
    below. No task ever holds more than one chunk of a file.
    """
    keys = ["file_id", "_chunk"]
    chunk_rows = chunk_rows or FILL_CHUNK_ROWS
    r = df.withColumn("_chunk", F.floor(F.col("row_no") / F.lit(chunk_rows)))
    vals = {c: F.col(c) if c in typed else F.when(~is_blank(c), strip_ws(c)) for c in cols}
    w = Window.partitionBy(*keys).orderBy("row_no").rowsBetween(Window.unboundedPreceding,
                                                                 Window.currentRow)
    r = r.select("*", *[F.last(v, ignorenulls=True).over(w).alias(f"_in_{c}") for c, v in vals.items()])
    # The chunk-filled rows feed both the chunk summaries and the final join; storing them once
    # keeps the statement rows from being read and shuffled twice.
    r = cut_lineage(r)
    ends = r.groupBy(*keys).agg(*[
        F.max(F.when(F.col(f"_in_{c}").isNotNull(), F.struct("row_no", f"_in_{c}")))[f"_in_{c}"]
        .alias(f"_end_{c}") for c in cols])
    above = Window.partitionBy("file_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select(*keys, *[F.last(f"_end_{c}", ignorenulls=True).over(above).alias(f"_carry_{c}")
                                 for c in cols])
    r = r.join(carry, keys, "left")
    filled = {c: F.coalesce(F.col(f"_in_{c}"), F.col(f"_carry_{c}")).alias(c) for c in cols}
    return r.select(*[filled.get(c, F.col(c)) for c in df.columns])


def repeated_lines(grid: DataFrame) -> DataFrame:
    """Rows whose cells equal those of the row directly above (row_no - 1) in the same file.

    A self-join on (file_id, row_no - 1) instead of a per-file window: both sides are hash
    partitioned on file_id and a large file does not have to fit one ordered task.
    """
    prev = grid.select("file_id", (F.col("row_no") + 1).alias("row_no"),
                       F.col("cells").alias("prev_cells"))
    rows = grid.where(F.exists("cells", lambda x: x.isNotNull() & (F.btrim(x, F.lit(" ")) != "")))
    j = rows.join(prev, ["file_id", "row_no"])
    same = (F.size("cells") == F.size("prev_cells")) & F.forall(
        F.arrays_zip(F.col("cells").alias("a"), F.col("prev_cells").alias("b")),
        lambda z: z["a"].eqNullSafe(z["b"]))
    return j.where(same).select("file_id", "row_no")


def stamp_upload_periods(rows: DataFrame) -> DataFrame:
    """Commission month chosen at upload and the revenue-month override where both are set.

    ``rows`` already carry the upload fields (see ``grid.file_rows``); this selects them.
    """
    return rows.select("file_id", "row_no", "source", "comm_year", "comm_month", "rev_year",
                       "rev_month")


def conform_columns(df: DataFrame, spec: list) -> DataFrame:
    """Rename, drop, order and add columns to fit a stored schema in one projection.

    ``spec`` is a list of (output name, source column or None, type); a missing source column
    becomes a typed null.
    """
    present = set(df.columns)
    cols = []
    for out, src, dtype in spec:
        if src is not None and src in present:
            cols.append(F.col(src).cast(dtype).alias(out))
        else:
            cols.append(F.lit(None).cast(dtype).alias(out))
    return df.select(*cols)


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Union-all by column name; columns a source lacks are null there."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
