"""Hashed n-gram features of texts and a logistic regression over them.

A text has two groups of features: its lower-cased words with their pairs, and
its runs of three and five bytes. Each n-gram is hashed to one of ``WIDTH``
weights of its group; the text's score is the mean weight of each group's
n-grams, plus a constant. Scoring therefore needs one table lookup per n-gram
and no dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.text_arrays import Prefix, grams, is_space, lower_ascii, mix, pieces, row_of, row_sums, text_slices

WIDTH = 1 << 16
_SHIFT = np.uint64(48)
#: Training looks at the features of this many texts at a time; all of them at once take several times the memory.
_ROWS_TOGETHER = 64


def _hashed_groups(data: np.ndarray, bounds: np.ndarray) -> list[list[tuple[np.ndarray, np.ndarray]]]:
    """For each feature group, (weight numbers, row bounds) of its kinds of n-grams."""
    start, end, words = pieces(~is_space(data), bounds)
    hashes = Prefix(lower_ascii(data)).ranges(start, end)
    by_word = [((hashes >> _SHIFT).astype(np.int64), words)]
    pairs, _, pair_bounds = grams(hashes, words, 2)
    by_word.append(((pairs >> _SHIFT).astype(np.int64), pair_bounds))
    by_byte = []
    prefix = Prefix(data)
    for size in (3, 5):
        counts = np.maximum(np.diff(bounds) - size + 1, 0)
        row_bounds = np.concatenate([[0], np.cumsum(counts)])
        first = np.arange(row_bounds[-1]) + np.repeat(bounds[:-1] - row_bounds[:-1], counts)
        by_byte.append(((prefix.windows(size)[first] >> _SHIFT).astype(np.int64), row_bounds))
    return [by_word, by_byte]


@dataclass(frozen=True)
class HashedLinearModel:
    """Weights of the two feature groups, and the line that turns a raw score into a calibrated log-odds."""

    weights: np.ndarray
    constant: float
    slope: float = 1.0
    shift: float = 0.0

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """The calibrated probability of each text; an empty or NULL text has only the constant."""
        out = np.zeros(len(column))
        for first, last, data, bounds in text_slices(column):
            score = np.full(last - first, self.constant)
            for group, kinds in enumerate(_hashed_groups(data, bounds)):
                weights = self.weights[group * WIDTH : (group + 1) * WIDTH]
                total = sum(row_sums(weights[numbers], rows) for numbers, rows in kinds)
                score += total / np.maximum(sum(np.diff(rows) for _, rows in kinds), 1)
            out[first:last] = score
        return _sigmoid(self.slope * out + self.shift)


def features(column: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Each text's weight numbers and their shares of the text, for training."""
    numbers_out, shares_out = [], []
    for first, last, data, bounds in text_slices(column):
        rows, numbers, shares = [], [], []
        for group, kinds in enumerate(_hashed_groups(data, bounds)):
            row = np.concatenate([row_of(b) for _, b in kinds])
            key, count = np.unique(row * (2 * WIDTH) + np.concatenate([n for n, _ in kinds]) + group * WIDTH,
                                   return_counts=True)
            row = key // (2 * WIDTH)
            rows.append(row)
            numbers.append(key % (2 * WIDTH))
            shares.append(count / np.maximum(np.bincount(row, count, last - first), 1)[row])
        row = np.concatenate(rows)
        order = np.argsort(row, kind="stable")
        cuts = np.searchsorted(row[order], np.arange(1, last - first))
        numbers_out += np.split(np.concatenate(numbers)[order].astype(np.int32), cuts)
        shares_out += np.split(np.concatenate(shares)[order].astype(np.float32), cuts)
    return numbers_out, shares_out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _parts(numbers: list[np.ndarray], shares: list[np.ndarray]) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """For each run of rows: the rows, and the row, weight number and share of every feature."""
    for first in range(0, len(numbers), _ROWS_TOGETHER):
        rows = slice(first, first + _ROWS_TOGETHER)
        yield (rows, np.repeat(np.arange(len(numbers[rows])), [len(x) for x in numbers[rows]]),
               np.concatenate(numbers[rows]).astype(np.int64), np.concatenate(shares[rows]).astype(np.float64))


def fit(numbers: list[np.ndarray], shares: list[np.ndarray], target: np.ndarray, steps: int = 60,
        calibration_share: int = 5) -> HashedLinearModel:
    """Fit the regression to ``target`` (0 to 1), calibrated on every ``calibration_share``-th row, held out for that.

    Rows are used in the given order, so the same rows give the same model.
    """
    train = np.arange(len(target)) % calibration_share != 0
    if not train.any():
        train = ~train
    goal = target[train]
    learned = [[x for x, used in zip(part, train) if used] for part in (numbers, shares)]
    weights, constant = np.zeros(2 * WIDTH), 0.0
    mean, square, learning = np.zeros(2 * WIDTH + 1), np.zeros(2 * WIDTH + 1), 0.3
    for step in range(1, steps + 1):
        error, pull = np.zeros(len(goal)), np.zeros(2 * WIDTH)
        for rows, r, c, v in _parts(*learned):
            own = goal[rows]
            error[rows] = (_sigmoid(np.bincount(r, v * weights[c], len(own)) + constant) - own) / len(goal)
            np.add.at(pull, c, v * error[rows][r])
        slope = np.append(pull + 1e-7 * weights, error.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        change = learning * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        weights -= change[:-1]
        constant -= change[-1]
    score = np.array([share @ weights[number] for number, share, used in zip(numbers, shares, train) if not used])
    return HashedLinearModel(weights.astype(np.float32), constant, *_calibrate(score + constant, target[~train]))


def fit_documents(rows: DataFrame, max_rows: int) -> HashedLinearModel | None:
    """Fit the regression to texts (``doc_id``, ``text``) with a ``target``, or None unless two targets differ.

    The caller bounds the number of ids by ``max_rows``. One row of each id is used, however often it is repeated, so
    the features fit into one task, which trains the model, and only its weights reach the driver.
    """
    single = (rows.select(F.col("doc_id").cast("long"), F.col("target").cast("double"), "text").groupBy("doc_id")
              .agg(F.min(F.struct(F.xxhash64("text").alias("hash"), "target", "text")).alias("row"))
              .select("doc_id", "row.target", "row.text"))

    def featurised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, shares = features(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("target"), pa.array(numbers, pa.list_(pa.int32())),
                 pa.array(shares, pa.list_(pa.float32()))], names=["doc_id", "target", "numbers", "shares"])

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(int(mix(np.array([i], np.int64).view(np.uint64))[0]), len(n), t, n.values.to_numpy(), s.values.to_numpy())
                 for batch in batches for i, t, n, s in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                                            batch.column(2), batch.column(3))]
        found = sorted(found, key=lambda row: row[:3])[:max_rows]
        if len({row[2] for row in found}) > 1:
            model = fit([row[3] for row in found], [row[4] for row in found], np.array([row[2] for row in found], float))
            yield pa.RecordBatch.from_pylist([{"weights": model.weights.tobytes(), "constant": float(model.constant),
                                               "slope": model.slope, "shift": model.shift}])

    model = (single.mapInArrow(featurised, "doc_id long, target double, numbers array<int>, shares array<float>")
             .repartition(1).mapInArrow(trained, "weights binary, constant double, slope double, shift double").collect())
    return HashedLinearModel(np.frombuffer(model[0]["weights"], np.float32), *model[0][1:]) if model else None


def _calibrate(score: np.ndarray, target: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve from scores to observed shares (Newton's method)."""
    good, bad = target.sum(), (1 - target).sum()
    if not good or not bad:
        return 1.0, 0.0
    # Targets are drawn in by one pseudo-row of each class, which keeps the curve finite for separable scores.
    aim = target * (good + 1) / (good + 2) + (1 - target) / (bad + 2)
    scale = max(float(np.abs(score).max()), 1e-6)
    x, line = np.stack([score / scale, np.ones_like(score)], 1), np.array([1.0, 0.0])

    def loss(at: np.ndarray) -> float:
        z = x @ at
        return float((np.logaddexp(0, z) - aim * z).sum() + 5e-4 * at @ at)

    for _ in range(50):
        p = _sigmoid(x @ line)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        change = np.linalg.solve(curve, x.T @ (p - aim) + 1e-3 * line)
        # A full step can overshoot where the curve is flat.
        while loss(line - change) > loss(line) and np.abs(change).max() > 1e-9:
            change = change / 2
        line = line - change
    return float(line[0] / scale), float(line[1])
