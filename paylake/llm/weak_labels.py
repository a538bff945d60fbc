"""A quality classifier trained without labels, from heuristics that vote on each text.

Each heuristic looks at one statistic and votes good (1), bad (-1) or abstains
(0). Expectation-maximisation over the counts of all vote patterns estimates how
often each heuristic is right when it votes; these accuracies give the
probability that a text is good, given its votes. A hashed n-gram
model then learns these probabilities, so it also judges texts on which most
heuristics abstain.

Defined results for odd input: a NULL or empty text gets no bad vote and is
scored like any other; rows are judged one by one, so repeated
rows and repeated or NULL ids get a result each; an empty table gives an empty
result. Columns other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm import hashed_linear
from paylake.llm.quality_rules import text_statistics
from paylake.llm.text_arrays import Prefix, is_space, mix, pieces, row_of, row_sums, text_slices

#: Each heuristic's statistic with the value from which it votes bad and the one up to which it votes good.
#: Most only know one kind of bad text, so they never vote good.
HEURISTICS = {
    "symbols_per_word": (0.3, None),
    "capitals_per_letter": (0.5, None),
    "exclamations_per_word": (0.3, None),
    "separators_per_word": (0.2, None),
    "repeated_word_share": (0.3, None),
    "familiar_word_share": (0.7, None),
    "odd_byte_share": (0.2, 0.07),
}
#: The scorer is fitted on at most this many texts, those with the smallest hash of their id.
MAX_TRAINING_ROWS = 3_000
#: A text is kept if both its votes and the scorer find it good with at least this probability.
MIN_GOOD_PROBABILITY = 0.5


def votes(column: pa.Array) -> np.ndarray:
    """The vote of each heuristic (columns) on each text (rows)."""
    stats = text_statistics(column)
    names = ("capitals", "letters", "shouts", "bars", "odd", "bytes", "distinct")
    n = {name: np.zeros(len(column)) for name in names}
    for first, last, data, bounds in text_slices(column):
        upper, lower = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)
        space = is_space(data)
        start, end, words = pieces(~space, bounds)
        row = row_of(words)
        seen = np.unique(mix(Prefix(data).ranges(start, end) + row.astype(np.uint64)), return_index=True)[1]
        for name, flags in (
                ("capitals", upper), ("letters", upper | lower), ("shouts", data == 33), ("bars", data == 124),
                ("odd", ~(lower | space | (data >= 128))), ("bytes", np.ones(len(data), bool))):
            n[name][first:last] = row_sums(flags, bounds)
        n["distinct"][first:last] = np.bincount(row[seen], minlength=last - first)
    words = np.maximum(stats["n_words"], 1)
    values = {
        "symbols_per_word": stats["n_symbols"] / words,
        "capitals_per_letter": n["capitals"] / np.maximum(n["letters"], 1),
        "exclamations_per_word": n["shouts"] / words,
        "separators_per_word": n["bars"] / words,
        "repeated_word_share": stats["n_repeat_words"] / words,
        # Long texts use a word again more often: compared with the square root of the length.
        "familiar_word_share": 1 - n["distinct"] / np.minimum(words, 10 * np.sqrt(words)),
        "odd_byte_share": n["odd"] / np.maximum(n["bytes"], 1),
    }
    return np.stack([
        np.where(values[name] >= bad, -1, 0 if good is None else np.where(values[name] <= good, 1, 0))
        for name, (bad, good) in HEURISTICS.items()], 1).astype(np.int8)


@dataclass(frozen=True)
class VoteModel:
    """The share of good texts and each heuristic's accuracy: how often its votes are right when it votes."""

    prior: float
    accuracy: np.ndarray

    def good_probability(self, vote: np.ndarray) -> np.ndarray:
        odds = vote @ np.log(self.accuracy / (1 - self.accuracy)) + np.log(self.prior / (1 - self.prior))
        return 1 / (1 + np.exp(-np.clip(odds, -40, 40)))


def estimate_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> VoteModel:
    """Expectation-maximisation over distinct vote patterns and how many texts show each.

    Accuracies start at 0.9 and stay at 0.75 or more, so that good and bad cannot change places.
    """
    model = VoteModel(0.5, np.full(patterns.shape[1], 0.9))
    for _ in range(rounds):
        good = model.good_probability(patterns)
        right = (counts[:, None] * ((patterns == 1) * good[:, None] + (patterns == -1) * (1 - good)[:, None])).sum(0)
        voted = (counts[:, None] * (patterns != 0)).sum(0)
        prior = float(((counts * good).sum() + 1) / (counts.sum() + 2))
        model = VoteModel(prior, np.clip((right + 8) / (voted + 10), 0.75, 0.99))
    return model


def train_vote_model(docs: DataFrame) -> VoteModel:
    """Estimate the heuristics' rates from the votes on all documents.

    Only the counts of the vote patterns reach the driver: at most 3 to the power of the number of heuristics.
    """
    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pattern, count = np.unique(votes(batch.column(0)), axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(list(pattern), pa.list_(pa.int32())), pa.array(count)],
                                             names=["pattern", "n"])

    rows = (docs.select("text").mapInArrow(voted, "pattern array<int>, n long")
            .groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").collect())
    patterns = np.array([row["pattern"] for row in rows], np.int64).reshape(len(rows), len(HEURISTICS))
    return estimate_votes(patterns, np.array([row["n"] for row in rows], float))


def train_scorer(docs: DataFrame, model: VoteModel, max_rows: int = MAX_TRAINING_ROWS) -> hashed_linear.HashedLinearModel | None:
    """Fit the hashed n-gram scorer to the vote model's probabilities, or None unless these differ."""
    chosen = (docs.select("doc_id").where(F.col("doc_id").isNotNull()).distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = pa.array(model.good_probability(votes(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), good],
                                             names=["doc_id", "text", "target"])

    # At most max_rows ids, so every task can hold them.
    rows = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
    return hashed_linear.fit_documents(rows.mapInArrow(voted, "doc_id long, text string, target double"), max_rows)


def classify(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, the votes' and the scorer's probability of being good, and whether it is kept."""
    model = train_vote_model(docs)
    scorer = train_scorer(docs, model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text")
            voted = model.good_probability(votes(text))
            score = scorer.probabilities(text) if scorer else voted
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(voted), pa.array(score), pa.array(np.minimum(voted, score) >= MIN_GOOD_PROBABILITY)],
                names=["doc_id", "vote_probability", "good_probability", "kept"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scored, "doc_id long, vote_probability double, good_probability double, kept boolean")
