"""Session helpers: sensible defaults and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for every job in the package: adaptive execution re-plans joins and
# partition counts from runtime sizes, splits skewed join partitions (one customer or rep can
# hold a large share of all rows) and turns joins with small sides into broadcasts only after
# measuring them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
}


def build_session(master: str = "local[*]", app: str = "quotaflow", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Java runs a method of more bytes than this uncompiled, many times slower.
LARGEST_METHOD = "8000"


def compile_in_pieces(spark: SparkSession) -> None:
    """Have Spark turn long expressions into several methods where one would be too large for Java to compile.

    A value that the session has already is kept.
    """
    if spark.conf.get("spark.sql.codegen.hugeMethodLimit", None) is None:
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", LARGEST_METHOD)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage. Only when it is unset (a local run or a
    test) do we create a private folder, so lineage can still be cut with ``checkpoint()``.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder on shared storage")
        current = tempfile.mkdtemp(prefix="quotaflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint folder for tables a job writes itself."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def delete_at_end(spark: SparkSession, path: str) -> None:
    """Have a folder that this run made deleted when the application ends."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and continue from the stored copy.

    Used where a large plan is reused several times (the harmonised batch feeds the period
    replacement and both passes of tier dating) and so that a lost executor recomputes from
    the stored copy instead of from the raw statements. The copy is deleted when the application ends.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    # The folder that Spark has just made for this call's copy.
    delete_at_end(spark, spark.sparkContext.getCheckpointDir())
    return df.checkpoint(eager=True)


def store(df, name: str):
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    Like ``cut_lineage``, but columnar: later reads take only the columns they need, and the row
    count is free. The folder is deleted when the application ends.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    delete_at_end(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table or folder exists, in any file system that Spark can read."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)
