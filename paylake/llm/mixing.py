"""Mix sources to target weights by repeating and sampling whole documents.

The size of a document is its number of words. The targets share out the total
size by the sources' weights, but no target exceeds ``MAX_REPEATS`` times its
source; what a full source cannot take goes to the others by weight. A source's
rate is its target divided by its size: each of its documents is taken
floor(rate) times, and once more with a probability equal to the fraction,
decided by a hash of the document's id and text. The hash has a few seeds to
choose from per source; the one whose taken words come nearest to the target is
used, so that small sources come near their targets too.

Everything is a pure function of the rows, so reruns agree. Defined results for
odd input: a NULL or wordless text has size 0; documents without a source form
one source, ordered last; a repeated row is decided like its copy; an empty
table gives an empty mix. Other columns are carried along and never read.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.carried import carrying

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEEDS = 16
_NAMES = ("_size", "_source_size", "_target", "_copies", "_key", "_name", "_seed_name", "_seed", "_whole", "_part")
_WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The number of words of a text, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def targets(sizes: Sequence[int], weights: Sequence[float], most: float = MAX_REPEATS) -> list[float]:
    """Share the total of ``sizes`` by weight, holding each share to ``most`` times its size."""
    out, open_, left = [0.0] * len(sizes), list(range(len(sizes))), float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total > most * sizes[i]]
        if not full:
            for i in open_:
                out[i] = left * weights[i] / total
            break
        for i in full:
            out[i] = float(most * sizes[i])
        left -= sum(out[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return out


def _draw(seed: Column | int) -> Column:
    """A number from 0 up to 1 that a document's id and text decide."""
    return F.pmod(F.xxhash64("_key", F.lit(seed) if isinstance(seed, int) else seed), F.lit(1 << 40)) / float(1 << 40)


def _small_table(spark: SparkSession, rows: list[tuple], schema: pa.Schema) -> DataFrame:
    """``rows`` as an Arrow table, which Spark reads without starting Python workers for it."""
    return spark.createDataFrame(pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema))


def mixing_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """The documents with ``_size``, ``_source_size``, ``_target`` and ``_copies``, how often the mix takes each.

    Columns of these names, and the other names with an underscore used here, give way to the results.
    The sources' sizes are collected: one row per source, which must be a bounded list of names.
    """
    spark = docs.sparkSession
    docs = docs.drop(*_NAMES)
    sized = docs.withColumns({"_size": words(F.col("text")), "_key": F.xxhash64("doc_id", "text")})
    by_source = sized.groupBy("source").agg(F.sum("_size").alias("size"))
    # Java orders text by UTF-16 units, Python by code points.
    rows = sorted(by_source.collect(), key=lambda r: (r["source"] is None, r["source"] or ""))
    aims = targets([r["size"] for r in rows], [weights[i % len(weights)] for i in range(len(rows))])
    rates = [(r["source"], r["size"], aim, *(math.modf(aim / r["size"]) if r["size"] else (0.0, 0.0)))
             for r, aim in zip(rows, aims)]
    plan = _small_table(spark, [(s, n, aim, whole, part) for s, n, aim, part, whole in rates], pa.schema(
        {"_name": pa.string(), "_source_size": pa.int64(), "_target": pa.float64(), "_whole": pa.float64(), "_part": pa.float64()}))
    # One row per source.
    plain = sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_name")))
    extras = plain.groupBy("_name").agg(*(
        F.sum(F.when(_draw(seed) < F.col("_part"), F.col("_size")).otherwise(0)).alias(str(seed))
        for seed in range(SEEDS)))
    missing = {s: aim - whole * n for s, n, aim, part, whole in rates}
    seeds = [(r["_name"], min(range(SEEDS), key=lambda k: (abs(r[str(k)] - missing[r["_name"]]), k)))
             for r in extras.collect()]
    chosen = _small_table(spark, seeds, pa.schema({"_seed_name": pa.string(), "_seed": pa.int32()}))
    once_more = (_draw(F.col("_seed")) < F.col("_part")).cast("int")
    return (plain.join(F.broadcast(chosen), F.col("_name").eqNullSafe(F.col("_seed_name")))
            .withColumn("_copies", F.col("_whole").cast("int") + once_more)
            .drop("_key", "_name", "_seed_name", "_seed", "_whole", "_part"))


@carrying("doc_id", "text", "source")
def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the columns of ``docs``."""
    plan = mixing_plan(docs, weights).where("_copies > 0")
    return plan.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)
