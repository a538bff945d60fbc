"""Carry a table's other columns through an operator, whatever their names are."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def carrying(*needed: str) -> Callable:
    """Let an operator that keeps its table's columns see only ``needed`` and one struct of all others.

    Columns that the operator adds for itself then can't clash with any of the table's.
    """
    def decorate(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def carried(docs: DataFrame, *args, **kwargs) -> DataFrame:
            others = [name for name in docs.columns if name not in needed]
            packed = docs.select(*needed, F.struct(F.lit(0).alias("0"), *(
                F.col(f"`{name}`").alias(str(k + 1)) for k, name in enumerate(others))).alias("others"))
            out = operator(packed, *args, **kwargs)
            return out.select(*(F.col(name) if name in needed else
                                F.col("others").getField(str(others.index(name) + 1)).alias(name) for name in docs.columns))

        return carried

    return decorate
