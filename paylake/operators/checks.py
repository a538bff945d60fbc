"""Generic data-quality operators. Each returns the failing rows (or a count report) as a DataFrame.

Checks that compare keys aggregate first and join second: counting each value
once before an anti-join means a value repeated millions of times travels as
one row, and only distinct keys meet the parent table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

NUMERIC_TYPES = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)


def null_counts(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """(model, column_name, failing_rows): NULLs per listed column, zeros included, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "failing_rows").select(
        F.lit(model).alias("model"), "column_name", F.col("failing_rows").cast("long"))


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def _tagged(df: DataFrame, model: str, column: str, name: str) -> DataFrame:
    """(model, column_name, <name>) rows of the non-NULL values of one column, as text."""
    value = F.col(column).cast("string")
    return df.where(value.isNotNull()).select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                                              value.alias(name))


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def duplicate_keys(df: DataFrame, model: str, column: str) -> DataFrame:
    """(model, column_name, key_value, occurrences) for non-NULL keys seen more than once."""
    return duplicate_keys_many([(df, model, column)])


def duplicate_keys_many(keys: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """:func:`duplicate_keys` for many (table, model, column) at once, in a single aggregation.

    All key columns are stacked as tagged text and counted together, so the
    suite costs one shuffle rather than one per key.
    """
    stacked = _union_all([_tagged(df, model, column, "key_value") for df, model, column in keys])
    return (
        stacked.groupBy("model", "column_name", "key_value").agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def values_outside(df: DataFrame, model: str, column: str, accepted: Sequence[str]) -> DataFrame:
    """(model, column_name, value, rows) for each non-NULL value outside ``accepted`` (exact text)."""
    return values_outside_many([(df, model, column, accepted)])


def values_outside_many(items: Sequence[tuple[DataFrame, str, str, Sequence[str]]]) -> DataFrame:
    """:func:`values_outside` for many columns at once, in a single aggregation."""
    stacked = _union_all([
        _tagged(df, model, column, "value").where(~F.col("value").isin(list(accepted)))
        for df, model, column, accepted in items
    ])
    return stacked.groupBy("model", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def orphans(child: DataFrame, model: str, column: str, parent: DataFrame, parent_column: str,
            unique_parent: bool = False) -> DataFrame:
    """(model, column_name, value, rows) for non-NULL child values with no equal parent value.

    Child values are counted first (partial aggregation collapses hot keys
    before the shuffle), so only distinct values meet the parent keys.
    ``unique_parent`` skips deduplicating parent keys that are unique by
    construction (the calendar), which also keeps the parent's join hint.
    Checks that share a parent build the same parent-key plan, so Spark
    shuffles those keys once for all of them.
    """
    per_value = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("rows"))
    keys = parent.select(F.col(parent_column).alias("_pk")).where(F.col("_pk").isNotNull())
    keys = keys if unique_parent else keys.distinct()
    missing = per_value.join(keys, per_value["value"] == keys["_pk"], "left_anti")
    return missing.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                          F.col("value").cast("string").alias("value"), "rows")


def value_matches(df: DataFrame, model: str, column: str, value: str) -> DataFrame:
    """One row (model, column_name, value, failing_rows): rows equal to ``value`` exactly, 0 included."""
    return df.agg(F.count_if(F.col(column) == F.lit(value)).alias("failing_rows")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(value).alias("value"),
        F.col("failing_rows").cast("long"))


def self_transfers(transactions: DataFrame) -> DataFrame:
    """Transactions whose debtor and creditor are the same customer (NULLs never equal)."""
    return transactions.where(F.col("debtor_customer_id") == F.col("creditor_customer_id")).select(
        "transaction_id", "debtor_customer_id", "creditor_customer_id")


def missing_downstream(upstream: DataFrame, downstream: DataFrame, key: str, model: str) -> DataFrame:
    """(model, missing_id): upstream keys absent from the table built from it."""
    down = downstream.select(F.col(key).alias("_k"))
    return upstream.select(key).join(down, F.col(key) == F.col("_k"), "left_anti").select(
        F.lit(model).alias("model"), F.col(key).cast("string").alias("missing_id"))


def non_positive(df: DataFrame, model: str, row_id: Column, amount: str = "amount") -> DataFrame:
    """(model, row_id, amount) for rows whose amount is zero or negative; NULL passes."""
    return df.where(F.col(amount) <= F.lit(0)).select(
        F.lit(model).alias("model"), row_id.alias("row_id"), F.col(amount).cast("decimal(38,9)").alias("amount"))


def duplicate_rate(df: DataFrame, table: str, key: str, threshold: float = 0.05) -> DataFrame:
    """(table_name, rows, distinct_keys, duplicate_rate, exceeds_threshold) for one raw table.

    duplicate_rate = 1 - distinct non-NULL keys / rows, 0 for an empty table.
    """
    counts = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("distinct_keys"))
    rate = F.when(F.col("rows") == 0, F.lit(0.0)).otherwise(
        F.lit(1.0) - F.col("distinct_keys").cast("double") / F.col("rows").cast("double"))
    return counts.select(
        F.lit(table).alias("table_name"), F.col("rows").cast("long"), F.col("distinct_keys").cast("long"),
        rate.alias("duplicate_rate"), (rate > F.lit(threshold)).alias("exceeds_threshold"))


def column_type_report(spark: SparkSession, schemas: Sequence[tuple[str, StructType, str]]) -> DataFrame:
    """(table_name, column_name, actual_type, is_numeric) from the schemas of tables as read.

    This inspects metadata only, so the rows are built from the schemas.
    """
    rows = []
    for table, schema, column in schemas:
        field = next((f for f in schema.fields if f.name == column), None)
        if field is None:
            rows.append((table, column, None, False))
        else:
            rows.append((table, column, field.dataType.simpleString(), isinstance(field.dataType, NUMERIC_TYPES)))
    report_schema = StructType([
        StructField("table_name", StringType()), StructField("column_name", StringType()),
        StructField("actual_type", StringType()), StructField("is_numeric", BooleanType()),
    ])
    return spark.createDataFrame(rows, report_schema)
