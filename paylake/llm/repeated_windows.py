"""Remove word passages that occur more than once, wherever the other copy is.

A window is a run of 35 words of one document. Every window whose words also
start anywhere else, in the same document or another one, is removed, in all
places. Windows are judged on the input.

1. Every document is cut into reference blocks of 18 words that do not overlap.
   Whatever its place, a window holds one whole reference block.
2. Every run of 18 words, at every place, is a probe. A reference block that no
   other place repeats settles all windows around it: they are unique.
3. Around each block that was hit, the match is extended to whole windows:
   those that another place has too are repeats, and windows that follow each
   other join to maximal repeats.

Documents are dealt into blocks that one task can hold. A task sends each
distinct run once, so a passage that very many documents share costs one entry
per task and not one per document, and no pairs of documents are ever made.
Hashes of probes only sort out what is unique, so they may be short. Windows
are compared by 96 bits: over 10**13 windows the chance of one wrong match is
below 1 in 1000.

Defined results for odd input: a NULL or empty text, or one of white space, has
no words; documents with equal or missing ids are documents of their own, so
equal texts remove each other; an empty table gives an empty result. A text
is never split, so the task that holds the longest one needs memory for it.
Other columns are carried along.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from paylake.llm.blocks import deal_into_blocks, number_of_blocks, text_bytes
from paylake.llm.text_arrays import Prefix, grams, is_space, mix, pieces, row_of, text_slices

WINDOW = 35
#: Every window holds a whole reference block, as WINDOW >= 2 * REFERENCE - 1.
REFERENCE = (WINDOW + 1) // 2
_WINDOW_BYTES = 12
_SLICE_BYTES = 1 << 18
_SECOND = np.uint64(0xD6E8FEB86659FD93)
_ENTRIES = "_shard int, _from int, keys binary, asked int"
_ANSWERS = "_block int, step int, shard int, hits binary"


def word_hashes(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the texts, in order, and where each text's words begin."""
    hashes, bounds, total = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], 0
    for chunk in texts.chunks:
        for _, _, data, rows in text_slices(chunk, _SLICE_BYTES):
            start, end, at = pieces(~is_space(data), rows)
            hashes.append(Prefix(data).ranges(start, end))
            bounds.append(at[1:] + total)
            total += len(start)
    return np.concatenate(hashes), np.concatenate(bounds)


def _columns(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed keys as numbers: their first 8 bytes, and the rest."""
    whole = np.zeros((len(keys), 16), np.uint8)
    whole[:, : keys.shape[1]] = keys
    return tuple(whole.view(np.uint64).T)


def _entries(number: int, shards: int, keys: np.ndarray, asked: np.ndarray) -> pa.Table:
    """Distinct packed keys by shard; those that this block asks about come first."""
    shard = (_columns(keys)[0] % np.uint64(shards)).astype(np.int64)
    order = np.lexsort((~asked, shard))
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    used = np.flatnonzero(np.diff(cuts))
    questions = np.bincount(shard[asked], minlength=shards)[used]
    return pa.table({
        "_shard": pa.array(used, pa.int32()), "_from": pa.array([number] * len(used), pa.int32()),
        "keys": pa.array([keys[order[cuts[s] : cuts[s + 1]]].tobytes() for s in used], pa.binary()),
        "asked": pa.array(questions, pa.int32())})


def _hits(answers: pa.Table, step: int, shards: int, keys: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """For every key, whether another block has it too; only known for those asked about."""
    shard = (_columns(keys)[0] % np.uint64(shards)).astype(np.int64)
    order = np.lexsort((~asked, shard))
    order = order[asked[order]]
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    found = np.zeros(len(keys), bool)
    for about, at, bits in zip(*(answers.column(name).to_pylist() for name in ("step", "shard", "hits"))):
        if about == step:
            own = order[cuts[at] : cuts[at + 1]]
            found[own] = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(own)).astype(bool)
    return found


def _answer(step: int, size: int) -> Callable[[pa.Table], pa.Table]:
    def answer(entries: pa.Table) -> pa.Table:
        """Which keys of each block another block has too. Every block sends a key once."""
        own = [np.frombuffer(x, np.uint8).reshape(-1, size) for x in entries.column("keys").to_pylist()]
        first, second = _columns(np.concatenate(own))
        order = np.lexsort((second, first)) if size > 8 else np.argsort(first)
        same = (first[order[1:]] == first[order[:-1]]) & (second[order[1:]] == second[order[:-1]])
        found = np.zeros(len(order), bool)
        found[order[1:][same]] = found[order[:-1][same]] = True
        begins = np.cumsum([0, *map(len, own)])
        rows = [(block, step, entries.column("_shard")[0].as_py(), np.packbits(found[begin : begin + asked]).tobytes())
                for block, asked, begin in zip(entries.column("_from").to_pylist(), entries.column("asked").to_pylist(), begins)
                if asked]
        columns = list(zip(*rows)) or [[]] * 4
        kinds = (pa.int32(), pa.int32(), pa.int32(), pa.binary())
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["_block", "step", "shard", "hits"])

    return answer


class _Block:
    """The words of one block of documents and what is known of their repeats."""

    def __init__(self, texts: pa.Table, probe_bytes: int):
        self.hashes, self.bounds = word_hashes(texts.column("text"))
        probes, _, self.runs = grams(self.hashes, self.bounds, REFERENCE)
        keys, self.key_of, count = np.unique(probes & np.uint64((1 << 8 * probe_bytes) - 1), return_inverse=True,
                                             return_counts=True)
        self.probes = keys.view(np.uint8).reshape(-1, 8)[:, :probe_bytes]
        place = np.arange(len(probes)) - np.repeat(self.runs[:-1], np.diff(self.runs))
        self.references = np.zeros(len(keys), bool)
        self.references[self.key_of[place % REFERENCE == 0]] = True
        self.often = count > 1

    def extend(self, hits: np.ndarray) -> None:
        """Find the windows around reference blocks that were hit."""
        hit = hits | self.often
        starts = np.maximum(np.diff(self.bounds) - WINDOW + 1, 0)
        begin = np.concatenate([[0], np.cumsum(starts)])
        row = row_of(begin)
        place = np.arange(begin[-1]) - begin[row]
        reference = self.runs[row] + -(-place // REFERENCE) * REFERENCE
        near = np.flatnonzero(hit[self.key_of[reference]]) if len(reference) else reference
        self.start = (self.bounds[row] + place)[near]
        first = grams(self.hashes, self.bounds, WINDOW)[0][near]
        second = grams(mix(self.hashes ^ _SECOND), self.bounds, WINDOW)[0][near]
        second &= np.uint64((1 << 8 * (_WINDOW_BYTES - 8)) - 1)
        order = np.lexsort((second, first))
        new = np.ones(len(order), bool)
        new[1:] = (first[order[1:]] != first[order[:-1]]) | (second[order[1:]] != second[order[:-1]])
        self.window_of = np.empty(len(order), np.int64)
        self.window_of[order] = np.cumsum(new) - 1
        both = np.stack([first[order[new]], second[order[new]]], 1)
        self.windows = np.ascontiguousarray(both).view(np.uint8).reshape(-1, 16)[:, :_WINDOW_BYTES]
        self.again = np.bincount(self.window_of, minlength=len(both)) > 1

    def removed(self, hits: np.ndarray) -> np.ndarray:
        """For every word, whether a repeated window covers it."""
        start = self.start[(hits | self.again)[self.window_of]]
        depth = np.bincount(start, minlength=len(self.hashes) + 1) - np.bincount(start + WINDOW, minlength=len(self.hashes) + 1)
        return np.cumsum(depth)[: len(self.hashes)] > 0


def _spans(gone: np.ndarray) -> list[list[int]]:
    edge = np.diff(gone.astype(np.int8), prepend=0, append=0)
    return np.stack([np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)], 1).tolist()


def remove_repeated_windows(docs: DataFrame) -> DataFrame:
    """The documents with ``_words`` (their number of words), ``_repeats`` (first and next word of each removed run) and ``_kept`` (the words that stay, joined by one space).

    Works on the columns ``doc_id`` and ``text``.
    """
    size = text_bytes(docs)
    blocks = number_of_blocks(size)
    shards = blocks // 2 + 1
    # Long enough that few unique probes are taken for repeats.
    probe_bytes = min(8, (size.bit_length() + 12) // 8)
    schema = StructType([*docs.schema.fields, StructField("_words", LongType()),
                         StructField("_repeats", ArrayType(ArrayType(LongType()))), StructField("_kept", StringType())])

    def probes(texts: pa.Table) -> pa.Table:
        block = _Block(texts, probe_bytes)
        return _entries(texts.column("_block")[0].as_py(), shards, block.probes, block.references)

    def extended(texts: pa.Table, answers: pa.Table) -> _Block:
        block = _Block(texts, probe_bytes)
        block.extend(_hits(answers, 0, shards, block.probes, block.references))
        return block

    def windows(texts: pa.Table, answers: pa.Table) -> pa.Table:
        found = extended(texts, answers).windows
        return _entries(texts.column("_block")[0].as_py(), shards, found, np.ones(len(found), bool))

    def remaining(texts: pa.Table, answers: pa.Table) -> pa.Table:
        block = extended(texts, answers)
        gone = block.removed(_hits(answers, 1, shards, block.windows, np.ones(len(block.windows), bool)))
        kept, spans = [], []
        bounds = block.bounds.tolist()
        for text, begin, end in zip(texts.column("text").cast(pa.large_binary()).to_pylist(), bounds, bounds[1:]):
            own = gone[begin:end]
            words = (text or b"").split()
            spans.append(_spans(own) if own.any() else [])
            kept.append(b" ".join(compress(words, (~own).tolist()) if spans[-1] else words))
        return (texts.drop_columns(["_block"])
                .append_column("_words", pa.array(np.diff(block.bounds), pa.int64()))
                .append_column("_repeats", pa.array(spans, pa.list_(pa.list_(pa.int64()))))
                .append_column("_kept", pa.array(kept, pa.binary()).cast(pa.string())))

    # All steps read the same exchange of the dealt documents.
    by_block = deal_into_blocks(docs, blocks).groupBy("_block")
    hits = by_block.applyInArrow(probes, _ENTRIES).groupBy("_shard").applyInArrow(_answer(0, probe_bytes), _ANSWERS)
    found = by_block.cogroup(hits.groupBy("_block")).applyInArrow(windows, _ENTRIES)
    hits = hits.unionByName(found.groupBy("_shard").applyInArrow(_answer(1, _WINDOW_BYTES), _ANSWERS))
    return by_block.cogroup(hits.groupBy("_block")).applyInArrow(remaining, schema)
