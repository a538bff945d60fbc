"""Versions over time from repeated observations of the same things."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.columns import MICROS_PER_DAY


def versions(observations: DataFrame, key: str, at: str, recorded: Sequence[str], ended: Column) -> DataFrame:
    """Runs of equal observations per ``key``: ``version``, ``valid_from``, ``valid_to`` and ``is_current``.

    A version starts where an observation differs from the one before it in any
    of the ``recorded`` columns (NULL equals NULL) and lasts until the next one
    that does. Where ``ended`` is true, nothing is valid until the next other
    observation. There must be at most one observation per ``key`` and time ``at``.

    Only changes matter, so observations that repeat the one before are first
    dropped day by day. A key with very many observations is thereby spread
    over its days, and its last step sees little more than its changes.
    """
    state = F.struct(ended.alias("ended"), *(F.when(~ended, F.col(c)).alias(c) for c in recorded))
    rows = observations.select(key, F.col(at).alias("valid_from"), state.alias("_state"),
                               F.floor(F.unix_micros(at) / F.lit(MICROS_PER_DAY)).alias("_day"))
    for group in ([key, "_day"], [key]):
        in_time = Window.partitionBy(*group).orderBy("valid_from")
        before = F.lag("_state").over(in_time)
        rows = rows.withColumn("_repeat", before.isNotNull() & before.eqNullSafe(F.col("_state"))).where("NOT _repeat").drop("_repeat")
    in_time = Window.partitionBy(key).orderBy("valid_from")
    rows = rows.withColumn("valid_to", F.lead("valid_from").over(in_time)).where("NOT _state.ended")
    return rows.select(key, F.row_number().over(in_time).cast("long").alias("version"), *(f"_state.{c}" for c in recorded),
                       "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))
