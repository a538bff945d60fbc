"""Compare replicas of web archives by hash trees and locate damaged records.

Every record (``file``, ``offset``, ``record``) is hashed. The hashes of a
range of offsets, in order, make a leaf; ``FANOUT`` neighbouring nodes make
their parent, up to one root per file. Two replicas are compared from the roots
down, and only below nodes that differ, so sound files cost one comparison.

Only DataFrame functions are used. Defined results for odd input: a NULL record
has a hash of its own and equals another NULL record only; a record repeated at
one offset counts each time; a file or record that one replica lacks is
reported; two empty replicas agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.sources.sinks import scratch_folder, write_and_reload

#: A leaf covers this many bytes of a file.
RANGE_BYTES = 1 << 20
FANOUT = 16


def record_hashes(records: DataFrame) -> DataFrame:
    """``file``, ``offset`` and the hash of each record."""
    return records.select("file", "offset", F.coalesce(F.sha2("record", 256), F.lit("none")).alias("hash"))


def _parents(nodes: DataFrame, place: str, width: int) -> DataFrame:
    """Hash the nodes of each stretch of ``width`` places, in order. A stretch holds a bounded number of nodes."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(place), "hash")))
    text = F.transform(ordered, lambda n: F.concat_ws(":", n[place].cast("string"), n["hash"]))
    return (nodes.groupBy("file", F.floor(F.col(place) / width).alias("node"))
            .agg(F.sha2(F.array_join(text, "\n"), 256).alias("hash")))


def hash_tree(hashes: DataFrame, levels: int) -> list[DataFrame]:
    """The tree's levels from the leaves up to the roots: ``file``, ``node``, ``hash``."""
    spark = hashes.sparkSession
    tree = [_parents(hashes, "offset", RANGE_BYTES)]
    for _ in range(levels):
        tree[-1] = write_and_reload(spark, tree[-1], scratch_folder(spark, "hash-tree"))
        tree.append(_parents(tree[-1], "node", FANOUT))
    return tree


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    return (left.withColumnRenamed("hash", "expected").join(right.withColumnRenamed("hash", "found"), keys, "full")
            .where(~F.col("expected").eqNullSafe(F.col("found"))))


def damaged_records(original: DataFrame, replica: DataFrame) -> DataFrame:
    """The records that differ: ``file``, ``offset``, ``problem`` (changed, missing or added) and both hashes."""
    spark = original.sparkSession
    hashes = [write_and_reload(spark, record_hashes(x), scratch_folder(spark, "record-hashes"))
              for x in (original, replica)]
    last = max(x.agg(F.max("offset")).first()[0] or 0 for x in hashes)
    levels, reach = 0, RANGE_BYTES
    while reach <= last:
        levels, reach = levels + 1, reach * FANOUT
    trees = [hash_tree(x, levels) for x in hashes]
    bad = _differing(trees[0][-1], trees[1][-1], ["file", "node"]).select("file", "node")
    for level in range(levels - 1, -1, -1):
        parents = bad.withColumnRenamed("node", "parent")
        below = [t[level].withColumn("parent", F.floor(F.col("node") / FANOUT)).join(parents, ["file", "parent"], "left_semi")
                 .drop("parent") for t in trees]
        bad = write_and_reload(spark, _differing(*below, ["file", "node"]).select("file", "node"),
                               scratch_folder(spark, "differing-nodes"))
    inside = [x.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES)).join(bad, ["file", "node"], "left_semi").drop("node")
              .groupBy("file", "offset").agg(F.array_join(F.array_sort(F.collect_list("hash")), " ").alias("hash"))
              for x in hashes]
    problem = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "added").otherwise("changed")
    return _differing(*inside, ["file", "offset"]).select("file", "offset", problem.alias("problem"), "expected", "found")
