"""Join operators for lookups of a large table into a dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_lookup(df: DataFrame, dim: DataFrame, fk: str, pk: str, columns: Sequence[str],
                row_key: str) -> DataFrame:
    """Left join ``df`` to ``dim`` on ``df[fk] == dim[pk]``, adding ``columns`` of ``dim``.

    A left outer join keeps rows with a NULL key and, unlike an inner join,
    still shuffles them: all into one partition, since they share one hash.
    Here a NULL key is replaced by a salt (a hash of the row's own key
    ``row_key``, so retries reproduce it and no other column is read for it) and the join key gets
    a second part, "the key was NULL", which is false on every dimension row.
    Salted rows therefore spread over all partitions and can never match.
    ``dim`` must have at most one row per key.
    """
    key = F.col(fk).cast("string")
    salted = df.withColumns({
        "_lookup_key": F.coalesce(key, F.xxhash64(row_key).cast("string")),
        "_lookup_null": key.isNull(),
    })
    right = dim.select(F.col(pk).cast("string").alias("_dim_key"), F.lit(False).alias("_dim_null"), *columns)
    cond = (salted["_lookup_key"] == right["_dim_key"]) & (salted["_lookup_null"] == right["_dim_null"])
    return salted.join(right, cond, "left").drop("_lookup_key", "_lookup_null", "_dim_key", "_dim_null")
