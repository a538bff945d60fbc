"""Find and remove passages that an earlier document already holds, by sampled suffixes.

A byte is removed if a string of 50 bytes that covers it also starts in a
document with a smaller id. Strings are judged on the input and never cross
documents.

Comparing all suffixes would move fifty times the corpus. As in induced suffix
sorting, only suffixes at local minima are compared directly, and the rest
follow from them: every 50-byte string is represented by the smallest hashed
run of 16 bytes inside it, its anchor, so equal strings have equal anchors.
Neighbouring strings share an anchor and form its surroundings.

1. Documents are dealt into blocks that one task can hold. Each block asks which
   of its distinct anchors other blocks have too. This takes 5 bytes per anchor,
   and text that occurs once needs nothing more.
2. For the others, each block sends one entry per anchor: a hash of its
   surroundings and the smallest document with them. If all surroundings agree,
   the smallest document settles all their strings at once. This covers the
   inside of every repeat.
3. Where surroundings differ, at the edges of repeats or in common phrases, the
   strings are halved: each holds 17 more bytes before or after the anchor, which
   tells common phrases apart. What still differs is compared string by string.

A passage that very many documents share costs one entry per block, not one
per document. An answer is two bits for each entry, in the order in which the
entries were sent: whether an earlier document has it, and whether surroundings
differ.

Nothing is removed on less than 63 equal bits that cover every byte in question,
between entries that the anchor's own bits brought together. Anchors themselves
are compared by fewer bits, as a chance match only sends them on to the next step.

Defined results for odd input: a NULL or empty text has no bytes; documents
with equal ids never remove each other's text; a NULL id counts as larger than
all others; an empty table gives an empty result. A text is never split between
tasks, so the task that holds the longest one needs memory for it. Other columns
are carried along.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from paylake.llm.blocks import deal_into_blocks, number_of_blocks, text_bytes
from paylake.llm.carried import carrying
from paylake.llm.text_arrays import Prefix, mix, row_sums, text_slices

LENGTH = 50
ANCHOR_BYTES = 16
#: Runs of ANCHOR_BYTES in a string of LENGTH bytes.
_RUNS = LENGTH - ANCHOR_BYTES + 1
#: Every string holds this many more bytes on one side of its anchor.
_SIDE = (LENGTH - ANCHOR_BYTES) // 2
#: Anchors alone, anchors with surroundings, anchors with one side, single strings.
STEPS = 4
#: Bytes of a key at each step.
_KEY_BYTES = (5, 5, 5, 8)
#: Texts are handled together up to about this many bytes, few enough for the processor's cache.
_SLICE_BYTES = 1 << 18
_PLACE_BITS = 23
_NO_ID = np.iinfo(np.int64).max
_TOP = np.uint64(63)
_ENTRIES = "_shard int, _from int, keys binary, surroundings binary, ids binary"
_ANSWERS = "_block int, step int, shard int, bits binary"


def _smallest_run(hashes: np.ndarray) -> np.ndarray:
    """For each position, where the smallest of the next _RUNS hashes stands, the leftmost of equals."""
    places = np.uint64((1 << _PLACE_BITS) - 1)
    least = (hashes & ~places) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while 2 * size <= _RUNS:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = _RUNS - size
    return ((np.minimum(least[: len(least) - rest], least[rest:]) if rest else least) & places).astype(np.int64)


def anchors(prefix: Prefix, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """The anchors of the rows between ``bounds``: (first string, last string, place of the anchor, row)."""
    hashes, out = prefix.windows(ANCHOR_BYTES), []
    starts = np.maximum(np.diff(bounds) - LENGTH + 1, 0)
    row = np.repeat(np.arange(len(starts)), starts)
    string = np.arange(starts.sum()) + np.repeat(bounds[:-1] - np.cumsum(starts) + starts, starts)
    # A longer text is handled in parts; an anchor cut in two there is settled by its single strings.
    step = (1 << _PLACE_BITS) - LENGTH
    for begin in range(0, len(hashes), step):
        low, high = np.searchsorted(string, (begin, begin + step))
        if low == high:
            continue
        place = _smallest_run(hashes[begin : begin + step + _RUNS - 1])[string[low:high] - begin] + begin
        new = np.flatnonzero(np.diff(place, prepend=-1))
        last = string[low:high][np.append(new[1:], high - low) - 1]
        out.append((string[low:high][new], last, place[new], row[low:high][new]))
    return tuple(np.concatenate(part) for part in zip((np.zeros(0, np.int64),) * 4, *out))


def _merge(keys: np.ndarray, around: np.ndarray, ids: np.ndarray, differ: np.ndarray) -> tuple[np.ndarray, ...]:
    """One entry per key, and which entry each input belongs to.

    An entry has the place of its first input, its smallest id, whether surroundings differ, and the number of inputs.
    """
    order = np.argsort(keys, kind="stable")
    keys, around, ids, differ = keys[order], around[order], ids[order], differ[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    entry = np.empty(len(keys), np.int64)
    entry[order] = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    if not len(first):
        return order, ids, differ, entry, entry
    mixed = np.logical_or.reduceat(differ, first) | (
        np.minimum.reduceat(around, first) != np.maximum.reduceat(around, first))
    return order[first], np.minimum.reduceat(ids, first), mixed, np.diff(np.append(first, len(keys))), entry


class _Block:
    """The texts of one block and, step by step, the ranges of strings that are not settled yet."""

    def __init__(self, texts: pa.Table, shards: int, answers: pa.Table | None = None, steps: int = 0):
        """``steps`` is how many steps ``answers`` settles."""
        ids = texts.column("doc_id").cast(pa.int64()).fill_null(_NO_ID).to_numpy()
        self.slices, self.open, self.shards, at = [], [], shards, 0
        for chunk in texts.column("text").chunks:
            for first, last, data, bounds in text_slices(chunk, _SLICE_BYTES):
                prefix = Prefix(data)
                low, high, place, row = anchors(prefix, bounds)
                own = ids[at + first : at + last]
                self.slices.append((data, bounds, []))
                home = (prefix.ranges(place, place + ANCHOR_BYTES) >> np.uint64(8 * _KEY_BYTES[0])).astype(np.uint32)
                self.open.append(self._ranges(prefix, low, high, place, place, place + ANCHOR_BYTES, own[row], home))
            at += len(chunk)
        self._gather(0)
        for step in range(steps):
            self._settle(answers, step)

    @staticmethod
    def _ranges(prefix: Prefix, low: np.ndarray, high: np.ndarray, place: np.ndarray, begin: np.ndarray, end: np.ndarray,
                ids: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, ...]:
        """Ranges of strings, with the hash of the bytes that all of them hold, and one of all bytes around.

        ``home`` is a part of the anchor's hash. Equal strings have the same one, so it decides where they meet.
        """
        around = mix(prefix.ranges(low, high + LENGTH) + (begin - low).astype(np.uint64)) >> np.uint64(1)
        return prefix.ranges(begin, end), around, ids, home, low, high, place

    def _gather(self, step: int) -> None:
        """Merge the open ranges to entries, and put these in the order in which they are sent."""
        kinds = (np.uint64, np.uint64, np.int64, np.uint32)
        keys, around, ids, home = (np.concatenate([np.zeros(0, kind), *(part[k] for part in self.open)])
                                   for k, kind in enumerate(kinds))
        self.step = step
        keys &= np.uint64((1 << 8 * _KEY_BYTES[step]) - 1)
        if step == STEPS - 1:
            around[:] = 0
        place, self.first, self.differ, _, self.entry = _merge(keys, around, ids, np.zeros(len(keys), bool))
        self.keys, self.around = keys[place], around[place]
        shard = home[place].astype(np.int64) % self.shards
        self.order = np.argsort(shard, kind="stable")
        self.cuts = np.searchsorted(shard[self.order], np.arange(self.shards + 1))

    def _settle(self, answers: pa.Table, step: int) -> None:
        """Take in the answers of a step: note what to remove, and go on with the ranges that are not settled."""
        first, differ = self.first, self.differ
        for about, shard, bits in zip(*(answers.column(n).to_pylist() for n in ("step", "shard", "bits"))):
            if about == step:
                own = self.order[self.cuts[shard] : self.cuts[shard + 1]]
                told = np.unpackbits(np.frombuffer(bits, np.uint8), count=2 * len(own)).astype(bool)
                first[own[told[: len(own)]]] = np.iinfo(np.int64).min
                differ[own[told[len(own) :]]] = True
        begin = 0
        for number, ((data, _, gone), ranges) in enumerate(zip(self.slices, self.open)):
            ids, low, high = ranges[2], ranges[4], ranges[5]
            entry = self.entry[begin : begin + len(ids)]
            begin += len(ids)
            again = ~differ[entry] & (first[entry] < ids)
            gone.append((low[again], high[again]))
            rest = np.flatnonzero(differ[entry])
            if step == 0:
                self.open[number] = tuple(part[rest] for part in ranges)
                continue
            ids, home, low, high, place = (part[rest] for part in ranges[2:])
            prefix = Prefix(data if len(rest) else data[:0])
            if step == 1:
                before, after = low <= place - _SIDE, high > place - _SIDE
                left = self._ranges(prefix, low[before], np.minimum(high, place - _SIDE)[before], place[before],
                                    place[before] - _SIDE, place[before] + ANCHOR_BYTES, ids[before], home[before])
                right = self._ranges(prefix, np.maximum(low, place - _SIDE + 1)[after], high[after], place[after],
                                     place[after], place[after] + ANCHOR_BYTES + _SIDE, ids[after], home[after])
                self.open[number] = tuple(np.concatenate(pair) for pair in zip(left, right))
            else:
                count = high - low + 1
                start = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
                self.open[number] = self._ranges(prefix, start, start, start, start, start + LENGTH,
                                                 np.repeat(ids, count), np.repeat(home, count))
        if step + 1 < STEPS:
            self._gather(step + 1)

    def removed(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each run of texts: (bytes, bounds, which bytes to remove)."""
        for data, bounds, gone in self.slices:
            depth = np.bincount(np.concatenate([low for low, _ in gone]), minlength=len(data) + 1)
            depth -= np.bincount(np.concatenate([high for _, high in gone]) + LENGTH, minlength=len(data) + 1)
            yield data, bounds, np.cumsum(depth)[: len(data)] > 0


def _pack(values: np.ndarray, size: int = 0) -> np.ndarray:
    """The low bytes of 64-bit numbers: ``size`` of them, or as many as the largest needs with its sign."""
    if not size:
        size = 8 if len(values) and values.min() < 0 else (int(values.max(initial=0)).bit_length() + 8) // 8
    return values.view(np.uint8).reshape(-1, 8)[:, :size]


def _unpack(packed: bytes, count: int) -> np.ndarray:
    out = np.zeros((count, 8), np.uint8)
    given = np.frombuffer(packed, np.uint8).reshape(count, -1)
    out[:, : given.shape[1]] = given
    return out.view(np.int64).ravel()


def _entries(block: _Block, number: int) -> pa.Table:
    """A block's entries by shard; the top bit of the surroundings marks those that differ within the block."""
    columns = {"keys": _pack(block.keys, _KEY_BYTES[block.step])}
    if 0 < block.step < STEPS - 1:
        columns["surroundings"] = block.around | (block.differ.astype(np.uint64) << _TOP)
    if block.step:
        columns["ids"] = _pack(block.first)
    used = np.flatnonzero(np.diff(block.cuts))
    part = [block.order[block.cuts[s] : block.cuts[s + 1]] for s in used]
    return pa.table({
        "_shard": pa.array(used, pa.int32()), "_from": pa.array([number] * len(used), pa.int32()),
        **{name: pa.array([columns[name][p].tobytes() if name in columns else None for p in part], pa.binary())
           for name in ("keys", "surroundings", "ids")}})


def _answer(step: int):
    def answer(entries: pa.Table) -> pa.Table:
        """For each entry, whether another block has a smaller id, and whether it must be looked at more closely."""
        keys = [_unpack(x, len(x) // _KEY_BYTES[step]).view(np.uint64) for x in entries.column("keys").to_pylist()]
        count = sum(map(len, keys))
        ids, around = np.zeros(count, np.int64), np.zeros(count, np.uint64)
        if step:
            ids = np.concatenate([_unpack(x, len(k)) for x, k in zip(entries.column("ids").to_pylist(), keys)])
        if 0 < step < STEPS - 1:
            around = np.frombuffer(b"".join(entries.column("surroundings").to_pylist()), np.uint64)
        _, first, differ, blocks, entry = _merge(np.concatenate(keys), around, ids, around >> _TOP > 0)
        # At first all that matters is whether another block has the anchor at all.
        smaller, differ = first[entry] < ids, (differ if step else blocks > 1)[entry]
        shard, rows, begin = entries.column("_shard")[0].as_py(), [], 0
        for block, own in zip(entries.column("_from").to_pylist(), keys):
            told = np.concatenate([smaller[begin : begin + len(own)], differ[begin : begin + len(own)]])
            begin += len(own)
            if told.any():
                rows.append((block, step, shard, np.packbits(told).tobytes()))
        columns = list(zip(*rows)) or [[]] * 4
        kinds = (pa.int32(), pa.int32(), pa.int32(), pa.binary())
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["_block", "step", "shard", "bits"])

    return answer


#: Makes a block's result of its texts and, for each run of them, (bytes, bounds, which bytes to remove).
_Result = Callable[[pa.Table, Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]], pa.Table]


def _search(docs: DataFrame, schema: StructType, result: _Result) -> DataFrame:
    """What ``result`` makes of each block of ``docs``, in the same task that settles the block's last strings."""
    blocks = number_of_blocks(text_bytes(docs))
    dealt = deal_into_blocks(docs, blocks)

    def first_entries(texts: pa.Table) -> pa.Table:
        return _entries(_Block(texts, blocks), texts.column("_block")[0].as_py())

    def further_entries(steps: int):
        return lambda texts, answers: _entries(_Block(texts, blocks, answers, steps), texts.column("_block")[0].as_py())

    def remaining(texts: pa.Table, answers: pa.Table) -> pa.Table:
        return result(texts.drop_columns(["_block"]), _Block(texts, blocks, answers, STEPS).removed())

    # All steps read the same exchange of the dealt documents.
    by_block = dealt.groupBy("_block")
    answers = by_block.applyInArrow(first_entries, _ENTRIES).groupBy("_shard").applyInArrow(_answer(0), _ANSWERS)
    for step in range(1, STEPS):
        entries = by_block.cogroup(answers.groupBy("_block")).applyInArrow(further_entries(step), _ENTRIES)
        answers = answers.unionByName(entries.groupBy("_shard").applyInArrow(_answer(step), _ANSWERS))
    return by_block.cogroup(answers.groupBy("_block")).applyInArrow(remaining, schema)


def _with_repeats(texts: pa.Table, runs: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.Table:
    kept, removed = [], []
    for data, bounds, gone in runs:
        edge = np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))
        cut = bounds[1:-1][(gone[np.minimum(bounds[1:-1], len(gone) - 1)]) & (bounds[1:-1] > 0)
                           & (bounds[1:-1] < len(gone))] if len(gone) else bounds[:0]
        # A run that goes on into the next text is one run in each.
        begin = np.unique(np.concatenate([np.flatnonzero(edge == 1), cut]))
        end = np.unique(np.concatenate([np.flatnonzero(edge == -1), cut[gone[cut - 1]]]))
        row = np.searchsorted(bounds, begin, "right") - 1
        spans = np.stack([begin - bounds[row], end - bounds[row]], 1).tolist()
        cuts = np.searchsorted(row, np.arange(len(bounds)))
        removed += [spans[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        stays = ~gone
        kept += [data[a:b][stays[a:b]].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
    return (texts.append_column("_kept", pa.array(kept, pa.binary()))
            .append_column("_removed", pa.array(removed, pa.list_(pa.list_(pa.int64())))))


def find_repeats(docs: DataFrame) -> DataFrame:
    """The documents (``doc_id``, ``text``) with ``_kept`` (binary, the bytes that stay) and ``_removed`` (start and end of each removed run)."""
    return _search(docs, StructType([*docs.schema.fields, StructField("_kept", BinaryType()),
                                     StructField("_removed", ArrayType(ArrayType(LongType())))]), _with_repeats)


def _shortened(texts: pa.Table, runs: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.Table:
    is_cut, shorter = [np.zeros(0, bool)], []
    for data, bounds, gone in runs:
        is_cut.append(row_sums(gone, bounds) > 0)
        for row in np.flatnonzero(is_cut[-1]):
            own = slice(bounds[row], bounds[row + 1])
            shorter.append(data[own][~gone[own]].tobytes().decode("utf-8", "ignore"))
    place, whole = texts.column_names.index("text"), texts.column("text")
    return texts.set_column(place, "text", pc.replace_with_mask(
        whole, pa.array(np.concatenate(is_cut)), pa.array(shorter, whole.type)))


@carrying("doc_id", "text")
def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out of their texts; a character cut in part goes whole."""
    return _search(docs, docs.schema, _shortened)
