"""Writing the stored tables.

The fact table is stored as Parquet partitioned by (data_source, rev_year, rev_month), so
replacing a source's revenue months rewrites only those partitions (dynamic partition
overwrite) and leaves every other source and month in place. A write that reads what it
replaces is staged first: the new partition contents are written to a fresh folder under the
session's checkpoint folder, then moved into place by a second write that reads only the
staged copy.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.operators.commission import price_lines
from quotaflow.schemas import FACT
from quotaflow.session import checkpoint_dir, path_exists

FACT_PARTITIONS = ["data_source", "rev_year", "rev_month"]
FACT_COLS = [f.name for f in FACT.fields]


def save_period():
    """The period that a line is saved under: its revenue month or, if it has none, the commission month.

    Never null, and undated lines never share a period with dated ones.
    """
    undated = F.col("rev_year").isNull() | F.col("rev_month").isNull()
    parts = [F.when(undated, F.col(f"comm_{x}")).otherwise(F.col(f"rev_{x}")) for x in ("year", "month")]
    return F.concat_ws("-", F.when(undated, "undated").otherwise("dated"), *(F.coalesce(p.cast("string"), F.lit("none")) for p in parts))


def _staging(spark: SparkSession) -> str:
    return os.path.join(checkpoint_dir(spark), f"staging-{uuid.uuid4().hex}")


def _drop_staging(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that this module created, in any file system that Spark can reach."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def write_fact_store(df: DataFrame, path: str) -> None:
    """Write a whole fact table to a partitioned store (replacing it)."""
    (df.select(*FACT_COLS).hint("rebalance", *FACT_PARTITIONS).write.mode("overwrite")
     .partitionBy(*FACT_PARTITIONS).parquet(path))


def read_fact_store(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT.fields])


def overwrite_partitions(spark: SparkSession, path: str, new_content: DataFrame,
                         partitions=FACT_PARTITIONS) -> None:
    """Replace exactly the partitions present in ``new_content``; others stay as they are."""
    stage = _staging(spark)
    cols = new_content.columns
    # Rebalanced, a large partition is written by several tasks. The staged files already have the right
    # layout, so the second write needs no shuffle.
    new_content.hint("rebalance", *partitions).write.mode("overwrite").partitionBy(*partitions).parquet(stage)
    staged = spark.read.schema(new_content.schema).parquet(stage).select(*cols)
    (staged.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path))
    _drop_staging(spark, stage)


def stored_beside(spark: SparkSession, path: str, batch: DataFrame, data_source: str) -> DataFrame:
    """The source's stored rows in the partitions that saving the batch rewrites."""
    touched = batch.select(F.col("rev_year").alias("_y"), F.col("rev_month").alias("_m")).distinct()
    stored = read_fact_store(spark, path).where(F.col("data_source") == data_source)
    same = stored["rev_year"].eqNullSafe(touched["_y"]) & stored["rev_month"].eqNullSafe(touched["_m"])
    return stored.join(touched, same, "left_semi").withColumn("_period", save_period())


def replace_source_periods(spark: SparkSession, path: str, batch: DataFrame, data_source: str) -> None:
    """Save a batch of one source: delete every period it contains, then append it.

    Undated lines replace only undated lines of their commission month.
    """
    new = batch.select(*FACT_COLS).withColumn("data_source", F.lit(data_source)).select(*FACT_COLS)
    undated = new.where("rev_year is null or rev_month is null")
    kept = stored_beside(spark, path, undated, data_source).join(undated.select(save_period().alias("_period")).distinct(), "_period", "left_anti")
    overwrite_partitions(spark, path, new.unionByName(kept.select(*FACT_COLS)))


def replace_periods_by_line(spark: SparkSession, path: str, batch: DataFrame,
                            data_source: str) -> None:
    """QuickBooks-style save: with several product lines in the batch delete only its periods
    times its lines; with one line delete the whole periods. Then append the batch."""
    new = batch.select(*FACT_COLS).withColumn("data_source", F.lit(data_source)).select(*FACT_COLS)
    periods = new.select(save_period().alias("_period")).distinct().withColumn("_touched", F.lit(True))
    lines = new.select(F.coalesce("product_line", F.lit("")).alias("_line")).distinct()
    many = lines.agg((F.count("*") > 1).alias("_many")).scalar()
    beside = (stored_beside(spark, path, new, data_source).withColumn("_line", F.coalesce("product_line", F.lit("")))
              .join(periods, "_period", "left").join(lines.withColumn("_in_batch", F.lit(True)), "_line", "left"))
    deleted = F.col("_touched").isNotNull() & (~F.col("_many") | F.col("_in_batch").isNotNull())
    kept = beside.withColumn("_many", many).where(~deleted).select(*FACT_COLS)
    overwrite_partitions(spark, path, new.unionByName(kept))


def refreshed_slice(facts: DataFrame, rates: DataFrame, data_source: str) -> DataFrame:
    """One source's fact rows re-priced at today's rates; other columns unchanged."""
    s = facts.where(F.col("data_source") == data_source).drop("tier1_amount", "tier2_diff")
    return price_lines(s, rates).select(*FACT_COLS)


def refresh_source_slice(spark: SparkSession, path: str, rates: DataFrame, data_source: str) -> None:
    """Rewrite one source's partitions at today's rates; other sources are not touched."""
    new = refreshed_slice(read_fact_store(spark, path), rates, data_source)
    overwrite_partitions(spark, path, new)


def restamp_tier2_dates(spark: SparkSession, path: str, thresholds: DataFrame) -> None:
    """Write freshly computed tier-2 dates into every stored fact row.

    A threshold crossing can move dates in any revenue month of a rep's line, so every
    partition is rewritten (staged first, since the new rows are computed from the old ones).
    """
    from quotaflow.operators.commission import stamp_tier2_dates
    new = stamp_tier2_dates(read_fact_store(spark, path), thresholds).select(*FACT_COLS)
    overwrite_partitions(spark, path, new)


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Replace a whole (small) table, staged so it may read its own previous version."""
    stage = _staging(spark)
    df.write.mode("overwrite").parquet(stage)
    spark.read.schema(df.schema).parquet(stage).write.mode("overwrite").parquet(path)
    _drop_staging(spark, stage)


def replace_year(spark: SparkSession, path: str, new_rows: DataFrame, year: int) -> None:
    """Replace one year of a small table partitioned by year; without new rows the year is cleared."""
    stored = spark.read.schema(new_rows.schema).parquet(path)
    others = stored.where(~F.col("year").eqNullSafe(F.lit(year))).select(*new_rows.columns)
    stage = _staging(spark)
    others.unionByName(new_rows.where(F.col("year") == year)).write.parquet(stage)
    write_by_year(spark.read.schema(new_rows.schema).parquet(stage), path)
    _drop_staging(spark, stage)


def write_by_year(df: DataFrame, path: str) -> None:
    df.hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(path)


# --- upload journal: which uploads have been applied, and what they held -----------------------

JOURNAL = "upload_id bigint, data_source string, _period string, _line string, saved struct<at: timestamp, upload_id: bigint>"


def read_journal(spark: SparkSession, journal: str) -> DataFrame:
    """One row per applied upload, period and product line it held (empty when no journal exists yet).

    An upload that held no lines has one row with nulls.
    """
    if not path_exists(spark, journal):
        return spark.createDataFrame([], JOURNAL)
    return spark.read.schema(JOURNAL).parquet(journal).distinct()


def record_applied(held: DataFrame, journal: str) -> None:
    """Append uploads, with what they held, to the journal (after their data is in place)."""
    held.select("upload_id", "data_source", "_period", "_line", "saved").write.mode("append").parquet(journal)
