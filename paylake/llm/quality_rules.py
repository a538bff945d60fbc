"""Quality rules: fixed limits on word statistics, then a calibrated classifier of the whole text and one of toxic words.

The classifier is a logistic regression over hashed word and byte n-grams,
trained on rows labelled good (1) or bad (0). It reads each text in Arrow
batches and compares the probability of being good with a fixed threshold. Good
prose can be toxic, so a second model judges that by single words; a text has to
pass both.

Defined results for odd input: a NULL or empty text has no words and fails the
base rules; rows are judged one by one, so repeated rows and repeated or NULL
ids get a verdict each; a model without labelled rows of both kinds rejects
nothing. Columns other than the named ones are neither read nor required.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm import hashed_linear
from paylake.llm.hashed_linear import HashedLinearModel
from paylake.llm.text_arrays import (Prefix, grams, is_space, mix, pieces, row_of, row_sums, text_slices)
from paylake.llm.toxic_words import ToxicWords, train_toxic_words

#: A text needs at least this many words.
MIN_WORDS = 20
#: At most this percentage of its words may lie in repeated windows of REPEAT_WINDOW words.
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
#: A text passes with at least this calibrated probability of being good.
MIN_GOOD_PROBABILITY = 0.5
#: A text with at least this probability of being toxic is rejected.
MIN_TOXIC_PROBABILITY = 0.5
#: Each model is fitted on at most this many labelled rows, those with the smallest hash of their id.
MAX_TRAINING_ROWS = 3_000
#: Texts are judged together up to about this many bytes.
PART_BYTES = 1 << 18

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT_SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                  "base_failed boolean, kept boolean, good_probability double")
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


@dataclass(frozen=True)
class QualityModel:
    """What was learned from labels; a part is None if there were no labels of both kinds for it."""

    good: HashedLinearModel | None
    toxic: ToxicWords | None


def text_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """Word and line statistics of each text; see STATISTICS."""
    out = {name: np.zeros(len(column), np.int64) for name in STATISTICS}
    for first, last, data, bounds in text_slices(column):
        rows = slice(first, last)
        inside = ~is_space(data)
        start, end, words = pieces(inside, bounds)
        prefix = Prefix(data)
        out["n_words"][rows] = np.diff(words)
        out["word_chars"][rows] = row_sums(inside & ((data & 0xC0) != 0x80), bounds)
        out["n_symbols"][rows] = row_sums(_SYMBOLS[data], bounds)
        line_start, line_end, lines = pieces(data != 10, bounds)
        spoken = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
        row = row_of(lines)[spoken]
        line = mix(prefix.ranges(line_start[spoken], line_end[spoken]) + row.astype(np.uint64))
        _, earliest = np.unique(line, return_index=True)
        out["n_dup_lines"][rows] = np.bincount(row, minlength=last - first) - np.bincount(row[earliest],
                                                                                           minlength=last - first)
        window, begin, windows = grams(prefix.ranges(start, end), words, REPEAT_WINDOW)
        window = mix(window + row_of(windows).astype(np.uint64))
        _, which, count = np.unique(window, return_inverse=True, return_counts=True)
        begin = begin[count[which] > 1]
        cover = np.bincount(begin, minlength=len(start) + 1) - np.bincount(begin + REPEAT_WINDOW,
                                                                           minlength=len(start) + 1)
        out["n_repeat_words"][rows] = row_sums(np.cumsum(cover)[: len(start)] > 0, words)
    return out


def _judge(column: pa.Array, model: QualityModel | None) -> dict[str, np.ndarray]:
    out = text_statistics(column)
    out["base_failed"] = (out["n_words"] < MIN_WORDS) | (
        100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"])
    out["good_probability"] = model.good.probabilities(column) if model and model.good else np.ones(len(column))
    out["kept"] = ~out["base_failed"] & (out["good_probability"] >= MIN_GOOD_PROBABILITY)
    if model and model.toxic:
        out["kept"] &= model.toxic.probabilities(column) < MIN_TOXIC_PROBABILITY
    return out


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Fit the models on labelled documents (``doc_id``, ``quality`` and, if there is such a column, ``toxic``).

    An id labelled more than once counts as bad, or toxic, if any of its labels says so.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    # At most max_rows small rows, so every task can hold them.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    good = hashed_linear.fit_documents(rows.withColumnRenamed("quality", "target"), max_rows)
    return QualityModel(good, train_toxic_words(docs, labels, max_rows) if "toxic" in labels.columns else None)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows with little text, as judging takes many times the memory of the text at hand."""
    for first, last, _, _ in text_slices(batch.column("text"), PART_BYTES):
        yield batch.slice(first, last - first)


def quality_verdicts(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Statistics and verdict per document: ``doc_id`` and the columns of VERDICT_SCHEMA."""

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(_parts, batches)):
            verdict = _judge(batch.column("text"), model)
            names = [field.split()[0] for field in VERDICT_SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(verdict[n]) for n in names)],
                                             names=["doc_id", *names])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judged, f"doc_id long, {VERDICT_SCHEMA}")


def keep_good(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """The documents that pass, with all their columns."""

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                yield part.filter(pa.array(_judge(part.column("text"), model)["kept"]))
            # Spark keeps its Python workers for later tasks, and they would hold on to what is free by now.
            pa.default_memory_pool().release_unused()

    return docs.mapInArrow(passing, docs.schema)
