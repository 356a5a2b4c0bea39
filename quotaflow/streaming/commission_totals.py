"""Per rep, line and commission month totals kept current while fact rows stream in.

The aggregation state lives in the streaming state store under the query's checkpoint, and the
result table is rewritten whole from each micro-batch's complete output, so a restart resumes
from the last committed offsets and never counts a row twice. Late rows for an old month simply
update that month's totals; nothing is dropped for lateness (commission months are few, so the
state stays small without a watermark).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.schemas import FACT

SUM_T = "decimal(25,2)"


def totals(stream: DataFrame) -> DataFrame:
    rows = (stream.withColumn("line_key", F.lower("product_line"))
            .where(F.col("sales_rep").isNotNull() & F.col("line_key").isNotNull()))
    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    return (rows.groupBy("sales_rep", "line_key", "comm_year", "comm_month")
            .agg(F.sum(z("sales_actual")).cast(SUM_T).alias("sales_actual"),
                 F.sum(z("tier1_amount")).cast(SUM_T).alias("tier1_amount"),
                 F.sum(z("tier2_diff")).cast(SUM_T).alias("tier2_diff")))


def start(spark: SparkSession, source_dir: str, out_path: str, checkpoint: str,
          glob: str | None = None, files_per_batch: int = 1000, available_now: bool = True,
          recursive: bool = False):
    """Start the stream from Parquet files landing in ``source_dir`` into ``out_path``.

    A micro-batch reads and writes the whole state, however little arrived, so it takes all waiting files up to ``files_per_batch``.
    """
    reader = spark.readStream.schema(FACT).option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    stream = reader.parquet(source_dir)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = (totals(stream).writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
