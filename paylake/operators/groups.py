"""Groups of things that are connected by links, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.sources import sinks


def connected_groups(links: DataFrame) -> DataFrame:
    """``member`` and ``group_id`` (the group's smallest member) for everything that ``links`` (``a``, ``b``) connects.

    Every member is repeatedly linked to the smallest neighbour found so far:
    first its larger neighbours, then its smaller ones, are handed to the
    smallest of them, until nothing changes. The number of passes grows with the
    logarithm of the longest chain.

    The smallest neighbours are written to the shared folder before they are
    joined. A member with very many links is thereby summed before the shuffle,
    and its links can be split over several tasks in the join. These tables grow
    with the links, so they are merged rather than gathered in one place to be broadcast.
    """
    spark = links.sparkSession
    folder = sinks.scratch_folder(spark, "groups")
    passes = 0

    def smallest(pairs: DataFrame, step: str) -> DataFrame:
        found = pairs.groupBy("a").agg(F.min("b").alias("least"))
        return sinks.write_and_reload(spark, found, f"{folder}/{passes}_{step}").hint("merge")

    # a is always the larger end.
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = sinks.write_and_reload(spark, pairs, f"{folder}/links")
    before = None
    while True:
        passes += 1
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(smallest(both, "all"), "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        larger = sinks.write_and_reload(spark, larger, f"{folder}/{passes}_larger")
        least = smallest(larger, "smaller")
        handed = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = sinks.write_and_reload(spark, handed.union(least).distinct(), f"{folder}/{passes}_links")
        after = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if after == before:
            break
        before = after
    return pairs.select(F.col("a").alias("member"), F.col("b").alias("group_id")).union(
        pairs.select("b", "b").distinct())
