"""A training corpus from raw documents: filter, deduplicate, decontaminate and mix.

``STAGES`` lists the steps in order. Each takes (spark, docs, location) and
returns documents with the same columns; ``run`` stores each step's result in
the shared folder and reads it again for the next one. ``location`` is the
folder with ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake.llm.decontamination import drop_contaminated
from paylake.llm.mixing import mix_sources
from paylake.llm.near_duplicates import keep_one_of_each_group
from paylake.llm.quality_rules import keep_good, train_quality_model
from paylake.llm.queries import table
from paylake.llm.repeated_passages import remove_repeats
from paylake.sources.sinks import scratch_folder, write_and_reload


def quality_rules(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good(docs, train_quality_model(docs, table(spark, location, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Cut passages that an earlier document holds."""
    return remove_repeats(docs)


def decontamination(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, table(spark, location, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Repeat and sample documents until the sources meet their target weights."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("decontamination", decontamination),
    ("source mix", source_mix),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """The training corpus made from ``documents`` at ``location``."""
    docs = table(spark, location, "documents")
    for name, stage in STAGES:
        docs = write_and_reload(spark, stage(spark, docs, location), scratch_folder(spark, f"corpus/{name.replace(' ', '-')}"))
    return docs
