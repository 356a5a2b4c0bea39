"""Scans of the stored tables with their declared schemas.

Each table is a Parquet dataset under one base folder. Reading with a declared schema keeps
types stable whatever the writer inferred, and lets Catalyst prune columns and push filters
into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quotaflow import schemas


def table_path(base: str, name: str) -> str:
    path = os.path.join(base, f"{name}.parquet")
    return path if os.path.exists(path) or "://" in base else os.path.join(base, name)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table, cast to its declared schema."""
    schema = schemas.TABLES.get(name)
    df = spark.read.parquet(table_path(base, name))
    if schema is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy accessors for the stored tables of one base folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)


def scan_fact_table(facts: DataFrame) -> DataFrame:
    """Project the reporting columns of the stored fact table, typed as declared."""
    return facts.select("file_id", "row_no", "data_source", "product_line", "sales_rep", "comm_year",
                        "comm_month", "sales_actual", "tier1_amount", "tier2_diff")
