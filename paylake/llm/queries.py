"""The corpus operators over whole tables: each function takes (spark, location) and returns a DataFrame.

``location`` is the folder that holds ``documents.parquet``, ``labels.parquet``,
``pages.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm import mixing, quality_rules, weak_labels
from paylake.llm.decontamination import drop_contaminated, find_items
from paylake.llm.near_duplicates import near_duplicate_groups
from paylake.llm.repeated_passages import find_repeats
from paylake.llm.repeated_windows import remove_repeated_windows
from paylake.llm.token_alignment import align_tokens


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Word statistics, base rules and the classifier's verdict for every document."""
    docs = table(spark, location, "documents")
    model = quality_rules.train_quality_model(docs, table(spark, location, "labels"))
    return quality_rules.quality_verdicts(docs, model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "good_probability")


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """How many words of each document a mix to target weights takes."""
    plan = mixing.mixing_plan(table(spark, location, "documents"))
    return plan.selectExpr("doc_id", "_size AS size", "_source_size AS source_size", "_target AS target",
                           "_size * _copies AS taken")


def weakly_labelled_quality(spark: SparkSession, location: str) -> DataFrame:
    """A quality probability and verdict for every document, learned without labels."""
    return weak_labels.classify(table(spark, location, "documents"))


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """The near-duplicate component of every document, and whether it is the one that stays."""
    groups = near_duplicate_groups(table(spark, location, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and a hash of what stays."""
    return find_repeats(table(spark, location, "documents").select("doc_id", "text")).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) - F.octet_length("_kept")).cast("long").alias("n_removed"),
        F.size("_removed").cast("long").alias("n_spans"), F.sha2("_kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Every document that holds a benchmark item, exact or edited, with the item and the alignment's score."""
    return find_items(table(spark, location, "documents"), table(spark, location, "benchmark"))


def repeated_windows(spark: SparkSession, location: str) -> DataFrame:
    """How many words of every document lie in passages that occur again anywhere, and a hash of what stays."""
    found = remove_repeated_windows(table(spark, location, "documents").select("doc_id", "text"))
    removed = F.aggregate("_repeats", F.lit(0).cast("long"), lambda total, run: total + run[1] - run[0])
    return found.select("doc_id", F.col("_words").alias("n_words"), removed.alias("n_removed"),
                        F.sha2(F.col("_kept").cast("binary"), 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary cut every document, and how their tokens correspond.

    ``tokenizers`` is the folder with the vocabulary files, by default that of the environment variable TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    found = align_tokens(table(spark, location, "documents").select("doc_id", "text"),
                         os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    alignment = F.col("_alignment")
    return found.select(
        "doc_id", F.col("_tokens_a").alias("n_a"), F.col("_tokens_b").alias("n_b"), F.col("_groups").alias("n_groups"),
        F.col("_links").alias("n_links"), F.col("_best_links").alias("n_best"), F.col("_link_counts").alias("count_sum"),
        F.when(alignment == "", "").otherwise(F.sha2(alignment.cast("binary"), 256)).alias("groups_sha256"))
