"""Incremental load: append-or-replace rows by key from a cursor onwards.

Source rows whose cursor is at or after the target's greatest cursor form the
batch (all source rows when the target is empty); the result is the target
without the batch's keys plus the batch. Reapplying the same source to the
result changes nothing. This differs from a full rebuild on purpose: rows
older than the target's cursor are never reconsidered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.sources import sinks


def incremental_batch(target: DataFrame, source: DataFrame, cursor: str) -> DataFrame:
    """Source rows with ``cursor >=`` the target's maximum; every source row if the target has none."""
    bound = target.agg(F.max(cursor).alias("_bound"))
    batch = source.crossJoin(F.broadcast(bound))
    return batch.where(F.col("_bound").isNull() | (F.col(cursor) >= F.col("_bound"))).drop("_bound")


def incremental_upsert(target: DataFrame, source: DataFrame, key: str, cursor: str) -> DataFrame:
    """Target rows whose key is not in the batch, plus every batch row."""
    batch = incremental_batch(target, source, cursor)
    keys = batch.select(F.col(key).alias("_batch_key"))
    kept = target.join(keys, target[key] == keys["_batch_key"], "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def incremental_load(spark: SparkSession, target_path: str, source: DataFrame, key: str, cursor: str,
                     output_path: str) -> DataFrame:
    """Read the current target table, write the merged table to ``output_path`` and return it.

    Plain Parquet cannot be overwritten while it is read, so the merge goes to
    a new location; the caller promotes it to be the next target.
    """
    target = spark.read.schema(source.schema).parquet(target_path)
    merged = incremental_upsert(target, source, key, cursor)
    sinks.write_table(merged, output_path)
    return spark.read.parquet(output_path)
