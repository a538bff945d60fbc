"""Operators that turn a duplicated CDC feed into one clean row per key.

The staging order is fixed: drop deleted rows, keep the first row per key,
drop test rows, standardise values, reject invalid rows, require the parent.
Validation runs after deduplication on purpose: an invalid first copy removes
the whole key rather than letting a later copy through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELETE_MARKER = "_ab_cdc_deleted_at"

# Order in which CDC copies of a key compete: earliest event time (a missing
# time first), then earliest capture, then the delivery id. Copies that share
# the delivery id are identical, so the winner is fully determined.
CDC_ORDER_COLUMNS = ("created_at", "_airbyte_extracted_at", "_airbyte_raw_id")


def cdc_order() -> list[Column]:
    """Sort order of competing CDC copies, best first."""
    return [F.col(c).asc_nulls_first() for c in CDC_ORDER_COLUMNS]


def drop_soft_deleted(df: DataFrame, marker: str = DELETE_MARKER) -> DataFrame:
    """Keep live rows: any non-NULL delete marker (even empty text) removes its row only."""
    return df.where(F.col(marker).isNull())


def keep_first(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column] | None = None) -> DataFrame:
    """Keep the first row per key under ``order``; NULL keys form one group.

    ``row_number() == 1`` lets Spark place a partial group limit before the
    shuffle, so a key repeated millions of times sends at most one row per
    input partition across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*(order or cdc_order()))
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def drop_test_rows(df: DataFrame, column: str, *, equals: str | None = None, contains: str | None = None) -> DataFrame:
    """Remove test rows, and rows where ``column`` is NULL.

    ``equals`` is an exact, case-sensitive sentinel; ``contains`` is a marker
    searched in the lower-cased value.
    """
    c = F.col(column)
    if equals is not None:
        return df.where(c.isNotNull() & (c != F.lit(equals)))
    if contains is not None:
        return df.where(c.isNotNull() & ~F.lower(c).contains(contains.lower()))
    return df.where(c.isNotNull())


def reject_invalid(df: DataFrame, *rules: Column) -> DataFrame:
    """Drop a row only when a rule is TRUE; a rule that is NULL keeps the row."""
    if not rules:
        return df
    any_rule = rules[0]
    for r in rules[1:]:
        any_rule = any_rule | r
    return df.where(~F.coalesce(any_rule, F.lit(False)))


def require_parent(child: DataFrame, parent: DataFrame, fk: str, pk: str) -> DataFrame:
    """Keep child rows whose ``fk`` equals a parent ``pk``; NULL never matches.

    A left-semi join never duplicates child rows, even if the parent key were
    repeated, and lets adaptive execution split a hot foreign key.
    """
    keys = parent.select(F.col(pk).alias("_parent_key"))
    return child.join(keys, child[fk] == keys["_parent_key"], "left_semi")
