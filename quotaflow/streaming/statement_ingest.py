"""Land statement grids as they arrive, cleaned and attributed.

A statement's rows may arrive in several Parquet files and in different micro-batches, and some
rules (cells filled from above, payments paired with the next row) need the whole statement. So
each micro-batch loads its statements anew from all of their rows that have arrived, and
``landed_lines`` returns every statement as its latest micro-batch left it. Rows delivered twice
count once. The checkpoint records committed offsets, and a micro-batch replayed after a failure
overwrites its own partition, so a restart neither loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.plans.harmonise import loaded_lines, to_fact_lines
from quotaflow.operators.rows import union_sources
from quotaflow.operators.attribution import prepare_territory
from quotaflow.schemas import STATEMENT_GRID
from quotaflow.session import cut_lineage


def land_batch(batch: DataFrame, uploads: DataFrame, territory: DataFrame,
               service_lines: DataFrame) -> DataFrame:
    """Load one batch of grid rows into fact-shaped lines (unpriced)."""
    parts = [to_fact_lines(s, df) for s, df in
             loaded_lines(batch, uploads, territory, service_lines, split=False).items()]
    return union_sources(*parts)


def landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """The landed lines of every statement, without those that a later micro-batch replaced."""
    landed = spark.read.parquet(path)
    latest = landed.groupBy("file_id").agg(F.max("landed_epoch").alias("landed_epoch"))
    return landed.join(latest, ["file_id", "landed_epoch"], "left_semi")


def start(spark: SparkSession, grid_dir: str, uploads: DataFrame, territory: DataFrame,
          service_lines: DataFrame, out_path: str, checkpoint: str, glob: str | None = None,
          files_per_batch: int = 1000):
    """Stream grid files from ``grid_dir`` into the landing table at ``out_path``.

    Arrived files must stay in ``grid_dir`` while their statements can still grow. The territory is
    resolved into validity segments once, when the stream starts, and every micro-batch reuses that
    stored copy.
    """
    territory = cut_lineage(prepare_territory(territory))
    options = {"pathGlobFilter": glob} if glob else {}
    stream = (spark.readStream.schema(STATEMENT_GRID).options(maxFilesPerTrigger=files_per_batch, **options)
              .parquet(grid_dir))

    def land(batch: DataFrame, epoch_id: int) -> None:
        arrived = batch.sparkSession.read.schema(STATEMENT_GRID).options(**options).parquet(grid_dir)
        grid = (arrived.join(batch.select("file_id").distinct(), "file_id", "left_semi")
                .dropDuplicates(["file_id", "row_no"]))
        # One partition per epoch, overwritten if the epoch is replayed after a failure.
        (land_batch(cut_lineage(grid), uploads, territory, service_lines)
         .withColumn("landed_epoch", F.lit(epoch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("landed_epoch").parquet(out_path))

    return (stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
