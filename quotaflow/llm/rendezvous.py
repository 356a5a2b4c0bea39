"""Deal records to weighted shards so that few of them move when shards come or go.

Method: rendezvous hashing. Each shard draws a number from the record's key, weighted by the shard's weight, and the
best one gets the record. A new shard only takes records that it wins, and a shard that goes only gives up its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaflow.session import store

# Rows are numbered in blocks of this many, so that no task orders a whole shard.
BLOCK_BITS = 16


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins the key. Keys that read the same as text win the same shard, and so do all null keys."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above zero")

    def cost(weight: Column, shard: Column) -> Column:
        drawn = (F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
        return F.struct((-F.log(drawn) / weight).alias("cost"), shard.alias("shard"))

    return F.array_min(F.transform(F.array(*map(F.lit, map(float, weights))), cost))["shard"]


def place_records(records: DataFrame, weights: Sequence[float], key_col: str = "doc_id") -> DataFrame:
    """Give each record its shard and its slot there; slots run from 0 without gaps.

    A shard gets about its weight's share of the keys. Repeated rows and rows with equal keys go to one shard, each
    with a slot of its own. Columns named shard or slot are replaced, all others stay. No records give none.
    """
    carried = [c for c in records.columns if c not in ("shard", "slot")]
    placed = records.select(F.struct(*carried).alias("record"), shard_of(F.col(key_col), weights).alias("shard"), F.monotonically_increasing_id().alias("row"))
    # Stored, because a row's number must not change between the two passes.
    placed = store(placed, "placed").withColumn("block", F.shiftright("row", BLOCK_BITS))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("shard", "block").agg(F.count("*").alias("n"))
    starts = sizes.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("row")) - 1
    numbered = placed.withColumn("within", within).join(starts, ["shard", "block"])
    return numbered.select("record.*", "shard", (F.col("start") + F.col("within")).alias("slot"))
