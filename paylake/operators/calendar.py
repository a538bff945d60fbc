"""Calendar operators: a gap-free date spine and its derived columns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions.columns import date_key, sunday_week

# Largest calendar (in days) that joins by broadcast: about 100 bytes a row, so
# 100,000 days (274 years) is about 10 MB. Longer calendars join by shuffle.
MAX_BROADCAST_DAYS = 100_000


def calendar_days(start: str, end: str) -> int:
    """Number of days from ``start`` to ``end``, both included."""
    return (date.fromisoformat(end) - date.fromisoformat(start)).days + 1


def join_hint(start: str, end: str) -> str:
    """How a calendar with these bounds should join: broadcast when its size is bounded, else sort-merge.

    The row count is exact from the bounds; Spark's own estimate for a
    generated calendar does not grow with the span, so it cannot decide this.
    """
    return "broadcast" if calendar_days(start, end) <= MAX_BROADCAST_DAYS else "merge"


def date_spine(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One ``calendar_date`` per day from ``start`` to ``end``, both included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("calendar_date")
    )


def spine_between(bounds: DataFrame, first: str | Column, last: str | Column) -> DataFrame:
    """Days between two date columns of a one-row DataFrame, both included; no rows if either is NULL."""
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return bounds.where(first.isNotNull() & last.isNotNull()).select(
        F.explode(F.sequence(first, last)).alias("calendar_date")
    )


def with_calendar_columns(days: DataFrame) -> DataFrame:
    """Add the dim_date columns to a DataFrame of ``calendar_date`` values."""
    d = F.col("calendar_date")
    dow = F.dayofweek(d).cast("long")
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("calendar_date"),
        F.year(d).cast("long").alias("year"),
        F.month(d).cast("long").alias("month"),
        F.dayofmonth(d).cast("long").alias("day"),
        F.quarter(d).cast("long").alias("quarter"),
        sunday_week(d).alias("week"),
        dow.alias("day_of_week"),
        dow.isin(1, 7).alias("is_weekend"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
    )
