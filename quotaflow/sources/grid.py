"""Statement grids: one row per sheet or page row, ``(file_id, row_no, cells)``.

Row order is data (``row_no``), so nothing depends on the physical order of rows after a
shuffle. Columns are named per file from its header row: the header is looked up once per
file and joined to the file's rows, and each named cell is ``cells[position of name]``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quotaflow.functions.cells import strip_ws
from quotaflow.functions.dates import parse_date
from quotaflow.session import compile_in_pieces, delete_at_end, work_dir
from quotaflow.sources.layouts import LAYOUTS


def layout_files(uploads: DataFrame, sources) -> DataFrame:
    """Uploaded files of the given layouts with their header row and upload periods."""
    if isinstance(sources, str):
        sources = [sources]
    hdr = F.create_map(*[x for n in sources for x in (F.lit(n), F.lit(LAYOUTS[n].header_row))])
    both = F.col("rev_year").isNotNull() & F.col("rev_month").isNotNull()
    # A file listed twice in the upload log is the same upload recorded twice.
    return (uploads.where(F.col("source").isin(list(sources))).dropDuplicates(["file_id"])
            .select("file_id", "source", "upload_id", "uploaded_at", "comm_year", "comm_month",
                    F.when(both, F.col("rev_year")).alias("rev_year"),
                    F.when(both, F.col("rev_month")).alias("rev_month"),
                    F.try_element_at(hdr, F.col("source")).cast("int").alias("header_row")))


def file_rows(grid: DataFrame, files: DataFrame) -> DataFrame:
    """Grid rows of the given files, carrying each file's upload fields."""
    compile_in_pieces(grid.sparkSession)  # Loaders parse a dozen cells of a row at once.
    return grid.join(files, "file_id")


def with_header(rows: DataFrame) -> DataFrame:
    """Data rows below each file's header row, each carrying the trimmed header names.

    ``rows`` are file rows (see :func:`file_rows`). Header rows sit near the top of every file,
    so the header side is read with a ``row_no`` bound that reaches the Parquet scan and skips
    row groups deep inside large files; the one-row-per-file header table is then joined on
    ``file_id`` (broadcast when adaptive execution measures it small, otherwise a shuffle join
    that can split a very large file). No window runs over a whole file.
    """
    top = max(lay.header_row for lay in LAYOUTS.values() if lay.header_row is not None)
    header = (rows.where(F.col("row_no") <= top).where(F.col("row_no") == F.col("header_row"))
              .select("file_id", F.transform("cells", lambda x: strip_ws(x)).alias("header")))
    data = rows.where(F.col("row_no") > F.col("header_row"))
    return data.join(header, "file_id", "left")


def cell(name: str) -> Column:
    """The cell under header ``name`` (first occurrence), null when absent or the row is short."""
    pos = F.coalesce(F.array_position("header", F.lit(name)), F.lit(0)).cast("int")
    return F.when(pos > 0, F.try_element_at("cells", pos))


def date_cell(rows: DataFrame, name: str, forms: tuple) -> Column:
    """The date under header ``name``: that of a true date cell, else the cell's text read in the given forms.

    Rows read from workbooks carry their date cells in ``dates``, by position; rows of text exports don't.
    """
    text = parse_date(cell(name), forms)
    if "dates" not in rows.columns:
        return text
    position = F.coalesce(F.array_position("header", F.lit(name)), F.lit(0)).cast("int") - 1
    return F.coalesce(F.try_element_at("dates", position), text)


def at(position: int) -> Column:
    """The cell at a 0-based position, null when the row is shorter."""
    return F.try_element_at("cells", F.lit(position + 1))


def layout_rows(grid: DataFrame, uploads: DataFrame, source: str) -> DataFrame:
    """Data rows of one layout with header names attached (see :func:`with_header`)."""
    return with_header(file_rows(grid, layout_files(uploads, source)))


def promote_header(grid: DataFrame, uploads: DataFrame, sources=None) -> DataFrame:
    """One row per data row and named header position: (file_id, row_no, position, column, value).

    Positions whose trimmed header name is empty are dropped; a name used twice keeps both.
    """
    sources = sources or [n for n, lay in LAYOUTS.items() if lay.header_row is not None]
    rows = with_header(file_rows(grid, layout_files(uploads, sources)))
    named = rows.select("file_id", "row_no", "source", "cells",
                        F.posexplode("header").alias("position", "column"))
    named = named.where(F.col("column").isNotNull() & (F.col("column") != ""))
    return named.select("file_id", "row_no", "source", F.col("position").cast("int"), "column",
                        F.try_element_at("cells", F.col("position") + 1).alias("value"))


# Rows per stored file of a layout: a file is read by one task, and parsing cells is the larger part of the work.
SPLIT_ROWS = 1 << 15


def split_by_layout(grid: DataFrame, uploads: DataFrame, layouts=None) -> dict:
    """Each layout's grid rows, from a single pass over the grid.

    The grid is read once, tagged with its files' layout and written partitioned by layout
    under the session's checkpoint folder; each layout's loader then reads only its own
    partition instead of scanning the whole grid again.
    """
    layouts = list(layouts or LAYOUTS)
    spark = grid.sparkSession
    path = work_dir(spark, "grid-by-layout")
    files = (uploads.where(F.col("source").isin(layouts)).dropDuplicates(["file_id"])
             .select("file_id", F.col("source").alias("layout")))
    grid.join(files, "file_id").write.mode("overwrite").option("maxRecordsPerFile", SPLIT_ROWS).partitionBy("layout").parquet(path)
    delete_at_end(spark, path)
    schema = StructType(grid.schema.fields + [StructField("layout", StringType())])
    staged = spark.read.schema(schema).parquet(path)
    return {n: staged.where(F.col("layout") == n).drop("layout") for n in layouts}
