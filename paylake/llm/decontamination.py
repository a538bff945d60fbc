"""Find benchmark items in documents, also where the copy was edited.

1. Pairs of words that are neighbours, or have one word between them, are the
   seeds. A copy shares many of them with its item, in about the same order.
2. Wherever a document holds enough seeds, the words around them are aligned with
   the item by the Smith-Waterman method: a shared word adds 1, a changed, missing
   or added one takes half a point. The score is the share of the points that
   an exact copy would get.

No copy is missed for lack of seeds. With m shared words and e edits, a score of
at least s for an item of n words means e <= 2 (m - s n). So at most m - s n of the
m - 1 steps from one shared word to the next hold two edits or more, and at least
s n - 1 steps hold one or none. Each of those is a seed.

Words are compared in lower case, in any script, and without ASCII punctuation. The
items are worked off in blocks of bounded size, each against all documents.

Defined results for odd input: NULL, empty and very short items (under three
words) match nothing, nor do NULL and empty texts; repeated rows match each for
itself; empty tables give an empty result. Only ``doc_id``, ``item_id`` and
``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.text_arrays import LETTER, Prefix, mix, pieces, row_of, text_slices

#: Shorter items match nothing.
MIN_ITEM_WORDS = 3
#: A document holds an item if its best alignment gets at least this share of the points.
MIN_SCORE = 0.5
#: Items are compared in blocks of at most this many bytes of text.
BLOCK_BYTES = 4 << 20
#: Alignments are computed together up to this many words of documents.
_ALIGNED_WORDS = 1 << 20


def plain_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words of each row of lower-case text, without punctuation, and their bounds by row."""
    start, end, words = pieces(LETTER[data], bounds)
    return Prefix(data).ranges(start, end), words


def seed_pairs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all seeds within rows of words, and where each begins."""
    row, hashes, places = row_of(bounds), [], []
    for distance in (1, 2):
        place = np.flatnonzero(row[distance:] == row[:-distance])
        hashes.append(mix(words[place] * np.uint64(3) + words[place + distance]))
        places.append(place)
    return np.concatenate(hashes), np.concatenate(places)


@dataclass(frozen=True)
class ItemIndex:
    """A block of items: their words, and their seeds ordered by hash."""

    ids: np.ndarray
    words: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray
    seed_item: np.ndarray
    seed_place: np.ndarray

    @staticmethod
    def build(ids: list[int | None], texts: list[str]) -> ItemIndex:
        words, bounds = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for _, _, data, rows in text_slices(pc.utf8_lower(pa.array(texts, pa.large_string()))):
            found, cuts = plain_words(data, rows)
            words.append(found)
            bounds.append(cuts[1:] + bounds[-1][-1])
        words, bounds = np.concatenate(words), np.concatenate(bounds)
        seeds, place = seed_pairs(words, bounds)
        item = row_of(bounds)[place]
        long = np.diff(bounds)[item] >= MIN_ITEM_WORDS
        seeds, place, item = seeds[long], place[long], item[long]
        order = np.argsort(seeds, kind="stable")
        return ItemIndex(np.array([-1 if i is None else i for i in ids], np.int64), words, bounds, seeds[order],
                         item[order], (place - bounds[item])[order])


def _blocks(items: DataFrame) -> Iterator[ItemIndex]:
    ids, texts, size = [], [], 0
    for row in items.where("text IS NOT NULL").select("item_id", "text").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"])
        if size >= BLOCK_BYTES:
            yield ItemIndex.build(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield ItemIndex.build(ids, texts)


def align(item: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The Smith-Waterman score of an item's words with each row of ``texts`` (0 stands for no word)."""
    best = np.zeros(len(texts))
    above = np.zeros((len(texts), texts.shape[1] + 1))
    steps = 0.5 * np.arange(texts.shape[1] + 1)
    for word in item:
        row = np.maximum(above - 0.5, 0)
        row[:, 1:] = np.maximum(row[:, 1:], above[:, :-1] + np.where(texts == word, 1.0, -0.5))
        # Skipping words of the text costs half a point each: a running maximum along the row.
        above = np.maximum.accumulate(row + steps, axis=1) - steps
        best = np.maximum(best, above.max(axis=1))
    return best


def _matches(index: ItemIndex, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The items found in each row of words: (row, item number, score)."""
    found, place = seed_pairs(words, bounds)
    low = np.searchsorted(index.seeds, found)
    hit = np.flatnonzero(np.append(index.seeds, np.uint64(0))[low] == found) if len(index.seeds) else low[:0]
    low = low[hit]
    count = np.searchsorted(index.seeds, found[hit], "right") - low
    seed = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
    row, place = np.repeat(row_of(bounds)[place[hit]], count), np.repeat(place[hit], count)
    item = index.seed_item[seed]
    size = np.diff(index.bounds)[item]
    # Where the item would begin, in steps of its own length; one alignment covers a step and its neighbours.
    step = (place - bounds[row] - index.seed_place[seed] + size) // size
    # Edits shift a copy by less than its item's length, so its seeds lie in two steps at most.
    steps = int(step.max(initial=0)) + 2
    key, count = np.unique((item * len(bounds) + row) * steps + step, return_counts=True)
    after = np.append(np.where(np.diff(key) == 1, count[1:], 0), 0)[: len(key)]
    before = np.append(0, np.where(np.diff(key) == 1, count[:-1], 0))[: len(key)]
    item = key // steps // len(bounds)
    key = key[count + np.maximum(before, after) >= MIN_SCORE * np.diff(index.bounds)[item] - 1]
    tries = np.stack([key // steps // len(bounds), key // steps % len(bounds), key % steps], 1)
    rows, items, scores = [], [], []
    for number in np.unique(tries[:, 0]):
        own = tries[tries[:, 0] == number]
        text = index.words[index.bounds[number] : index.bounds[number + 1]]
        together = max(1, _ALIGNED_WORDS // (4 * len(text)))
        for part in (own[k : k + together] for k in range(0, len(own), together)):
            begin = bounds[part[:, 1]] + (part[:, 2] - 2) * len(text)
            at = begin[:, None] + np.arange(4 * len(text))
            inside = (at >= bounds[part[:, 1]][:, None]) & (at < bounds[part[:, 1] + 1][:, None])
            score = align(text, np.where(inside, words[np.clip(at, 0, len(words) - 1)], np.uint64(0))) / len(text)
            good = score >= MIN_SCORE
            rows.append(part[good, 1])
            items.append(part[good, 0])
            scores.append(score[good])
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return np.concatenate(rows), np.concatenate(items), np.concatenate(scores)


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and item found in it: ``doc_id``, ``item_id`` and the best score."""
    schema = "doc_id long, item_id long, score double"

    def search(index: ItemIndex) -> DataFrame:
        def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, last, data, bounds in text_slices(pc.utf8_lower(batch.column("text"))):
                    row, item, score = _matches(index, *plain_words(data, bounds))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(row + first)),
                         pa.array(index.ids[item], mask=index.ids[item] < 0), pa.array(score)],
                        names=["doc_id", "item_id", "score"])

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(searched, schema)

    found = [search(index) for index in _blocks(items)]
    every = reduce(DataFrame.unionByName, found, docs.sparkSession.createDataFrame([], schema))
    return every.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold none of the items, with all their columns."""
    for index in _blocks(items):
        def clean(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for first, _, data, bounds in text_slices(pc.utf8_lower(batch.column("text"))):
                    keep[first + _matches(index, *plain_words(data, bounds))[0]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
