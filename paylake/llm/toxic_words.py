"""Toxic texts by the words they hold.

A few insults make a long text toxic, so its average says little. This model
looks only at which words occur: a logistic regression that takes in words one
by one, as long as the next one explains more labels than chance would among so
many words. What remains is a short list of word hashes with weights.

Words are compared in lower case and without ASCII punctuation. A NULL or empty
text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.text_arrays import LETTER, Prefix, pieces, row_of, text_slices

#: Words in fewer training texts are not considered.
MIN_TEXTS = 3
#: A word also counts by its first bytes, which its inflected and compound forms share.
BEGINNINGS = (5, 6, 7, 8)
MAX_STEPS = 2_000
_SHRINK = 0.1


def _words(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, hash) of the words of each text and of their beginnings, for runs of rows."""
    for first, _, data, bounds in text_slices(pc.utf8_lower(column)):
        start, end, cuts = pieces(LETTER[data], bounds)
        prefix, row = Prefix(data), row_of(cuts) + first
        rows, hashes = [row], [prefix.ranges(start, end)]
        for size in BEGINNINGS:
            longer = end - start > size
            rows.append(row[longer])
            hashes.append(prefix.ranges(start[longer], start[longer] + size) + np.uint64(size))
        yield np.concatenate(rows), np.concatenate(hashes)


def _distinct(row: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair once, ordered by row."""
    order = np.lexsort((word, row))
    word, row = word[order], row[order]
    new = np.ones(len(word), bool)
    new[1:] = (word[1:] != word[:-1]) | (row[1:] != row[:-1])
    return row[new], word[new]


def distinct_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every distinct word or beginning of each text, ordered by row."""
    found = [_distinct(*part) for part in _words(column)]
    return (np.concatenate([np.zeros(0, np.int64), *(row for row, _ in found)]),
            np.concatenate([np.zeros(0, np.uint64), *(word for _, word in found)]))


@dataclass(frozen=True)
class ToxicWords:
    """Word hashes in ascending order, their weights, and the log-odds of a text without any of them."""

    words: np.ndarray
    weights: np.ndarray
    constant: float

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """The probability of each text to be toxic."""
        score = np.full(len(column), self.constant)
        for row, word in _words(column) if len(self.words) else ():
            at = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
            known = self.words[at] == word
            row, at = _distinct(row[known], at[known])
            score += np.bincount(row, self.weights[at], len(column))
        return 1 / (1 + np.exp(-np.clip(score, -40, 40)))


def fit(row: np.ndarray, word: np.ndarray, toxic: np.ndarray, toxic_share: float) -> ToxicWords:
    """Fit the model to distinct words per row; ``toxic_share`` is the share of toxic texts outside the sample."""
    words, number, count = np.unique(word, return_inverse=True, return_counts=True)
    common = count[number] >= MIN_TEXTS
    row = row[common]
    words, number = np.unique(word[common], return_inverse=True)
    order = np.argsort(number, kind="stable")
    cuts = np.searchsorted(number[order], np.arange(len(words) + 1))
    weights, used = np.zeros(len(words)), np.zeros(len(words), bool)
    score = np.full(len(toxic), np.log(toxic.mean() / (1 - toxic.mean())))
    constant = score[0]
    # The best of n words without any meaning gains about 2 log n.
    chance = 2 * np.log(len(words) + 2)
    for _ in range(MAX_STEPS if len(words) else 0):
        p = 1 / (1 + np.exp(-score))
        change = (toxic - p).sum() / ((p * (1 - p)).sum() + 1)
        score, constant = score + change, constant + change
        p = 1 / (1 + np.exp(-score))
        slope = np.bincount(number, (toxic - p)[row], len(words)) - _SHRINK * weights
        curve = np.bincount(number, (p * (1 - p))[row], len(words)) + _SHRINK
        gain = slope**2 / np.maximum(curve, 1)
        best = int(np.where(used | (gain > chance), gain, 0).argmax())
        if gain[best] < (0.01 if used[best] else chance):
            break
        step = np.clip(slope[best] / curve[best], -1, 1)
        weights[best] += step
        used[best] = True
        score[row[order[cuts[best] : cuts[best + 1]]]] += step
    sampled = toxic.mean()
    constant += np.log(toxic_share / (1 - toxic_share)) - np.log(sampled / (1 - sampled))
    return ToxicWords(words[used], weights[used], float(constant))


def train_toxic_words(docs: DataFrame, labels: DataFrame, max_rows: int) -> ToxicWords | None:
    """Fit the model on labelled documents (``doc_id``, ``toxic``), or None without rows of both kinds.

    Up to half of the ``max_rows`` texts are toxic ones, however rare they are. An id labelled more than once counts
    as toxic if any of its labels says so.
    """
    known = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    toxic_share = known.agg(F.avg("toxic")).first()[0]
    if not toxic_share or toxic_share == 1:
        return None
    chosen = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows // 2)
              for kind in (0, 1)]
    # One text per id, so that a repeated id takes no more room than others.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
            .groupBy("doc_id").agg(F.min(F.struct(F.xxhash64("text").alias("hash"), "text", "toxic")).alias("row"))
            .select(F.col("row.toxic").cast("double").alias("toxic"), "row.text"))

    def worded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, word = distinct_words(batch.column("text"))
            cuts = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.ListArray.from_arrays(pa.array(cuts), pa.array(word.view(np.int64)))],
                names=["toxic", "words"])

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, words = [], []
        for batch in batches:
            toxic += batch.column("toxic").to_pylist()
            words += [found.values.to_numpy().view(np.uint64) for found in batch.column("words")]
        if len(set(toxic)) > 1:
            model = fit(np.repeat(np.arange(len(words)), [len(w) for w in words]), np.concatenate(words),
                        np.array(toxic), toxic_share)
            yield pa.RecordBatch.from_pylist([{"words": model.words.tobytes(), "weights": model.weights.tobytes(),
                                               "constant": model.constant}])

    model = (rows.mapInArrow(worded, "toxic double, words array<long>").repartition(1)
             .mapInArrow(trained, "words binary, weights binary, constant double").collect())
    return ToxicWords(np.frombuffer(model[0]["words"], np.uint64), np.frombuffer(model[0]["weights"], np.float64),
                      model[0]["constant"]) if model else None
