"""Align the tokens that two tokenizers make of the same text.

Tokens of both sides are compared by the bytes they cover. Places where tokens
of both end are shared cuts; between two neighbouring cuts lies a group, the
smallest run of tokens that stands for the same bytes on both sides. Tokens
whose bytes overlap are linked, and an id pair's links in the whole corpus tell
which id of one vocabulary stands best for an id of the other.

Cuts are found by divide and conquer: the common end next to an interval's
middle is located by bisection, both halves go on in the same way, and an
interval without a cut is a group.

Documents are dealt into blocks that one task can hold. Neither tokenizer lets a
token run over a space that follows another character, so a text is split there
and every different piece of a block is encoded once. The ids are stored. Counts of id pairs are
summed by Spark and joined back to the blocks that asked for them.

Defined results for odd input: a text that is NULL or empty has no tokens, and
neither has one that either tokenizer can't give back byte by byte; rows with
equal ids are documents of their own; an empty table gives an empty result. A
text is never split between tasks, so the task that holds the longest one needs
memory for it. Other columns are carried along.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from paylake.llm.blocks import deal_into_blocks, number_of_blocks, text_bytes
from paylake.llm.text_arrays import is_space
from paylake.sources.sinks import scratch_folder, write_and_reload

#: Pieces that are encoded in one call.
_RUN = 256
_IDS = "ids_a binary, ids_b binary"
_COUNTS = ("_tokens_a", "_tokens_b", "_groups", "_links", "_best_links", "_link_counts")


class Vocabulary:
    """A tokenizer: ``encode`` turns a text that begins with a space into ids, ``token_bytes`` has the bytes of each id."""

    def __init__(self, encode: Callable[[str], Sequence[int]], token_bytes: list[bytes]):
        self.encode = encode
        self.token_bytes = token_bytes
        self.lengths = np.array([len(b) for b in token_bytes], np.int64)


@lru_cache(maxsize=4)
def byte_level(path: str) -> Vocabulary:
    """A byte-level BPE vocabulary from a JSON file; special tokens in a text are plain text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # Such vocabularies write each byte as one character: printable ones as themselves, the rest from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}
    names = [tokenizer.id_to_token(k) or "" for k in range(tokenizer.get_vocab_size())]
    token_bytes = [bytes(byte_of[c] for c in name) if all(c in byte_of for c in name) else name.encode() for name in names]
    return Vocabulary(lambda text: tokenizer.encode(text, add_special_tokens=False).ids, token_bytes)


@lru_cache(maxsize=4)
def sentence_pieces(path: str) -> Vocabulary:
    """A SentencePiece model with byte fallback, which puts a space before each text itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    token_bytes = [bytes([int(model.id_to_piece(k)[3:-1], 16)]) if model.is_byte(k)
                   else model.id_to_piece(k).replace("▁", " ").encode() for k in range(model.get_piece_size())]
    return Vocabulary(lambda text: model.encode(text[1:]), token_bytes)


def _expand(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """first, first + 1, ... for each range, one after the other."""
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)


def shared_cuts(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """Where tokens of both sides end, in order; both sides end with the same last cut.

    All intervals of one depth are handled together.
    """
    if not len(ends_a):
        return ends_a
    found = [ends_a[-1:]]
    low, high = np.zeros(1, np.int64), np.array([len(ends_a) - 1])  # tokens whose end may be a cut inside
    while len(low := low[keep := low < high]):
        high = high[keep]
        middle = (low + high) // 2
        cut, reach, searched = np.full(len(low), -1), 1, np.arange(len(low))
        while len(searched):  # look around the middle, twice as far each time
            first = np.maximum(low[searched], middle[searched] - reach)
            count = np.minimum(high[searched], middle[searched] + reach + 1) - first
            token = _expand(first, count)
            common = ends_b[np.searchsorted(ends_b, ends_a[token])] == ends_a[token]
            away = np.where(common, np.abs(token - np.repeat(middle[searched], count)) * 2 + (token > np.repeat(middle[searched], count)),
                            np.iinfo(np.int64).max)
            nearest = np.minimum.reduceat(away, np.cumsum(count) - count)
            hit = nearest < np.iinfo(np.int64).max
            cut[searched[hit]] = middle[searched[hit]] + np.where(nearest[hit] % 2, 1, -1) * (nearest[hit] // 2)
            done = hit | (count == high[searched] - low[searched])
            searched, reach = searched[~done], 2 * reach
        split = cut >= 0
        low, high, cut = low[split], high[split], cut[split]
        found.append(ends_a[cut])
        low, high = np.concatenate([low, cut + 1]), np.concatenate([cut, high])
    return np.sort(np.concatenate(found))


def _encode(pieces: list[str], vocabulary: Vocabulary) -> np.ndarray:
    """The ids of all pieces. Where piece ``k`` does not come back byte by byte, ``-1 - k`` stands for its tokens."""
    ids: list[np.ndarray] = [np.zeros(0, np.int32)]

    def encode(first: int, last: int) -> None:
        text = "".join(pieces[first:last])
        own = vocabulary.encode(text)
        if b"".join(map(vocabulary.token_bytes.__getitem__, own)) == text.encode():
            ids.append(np.array(own, np.int32))
        elif last - first > 1:
            encode(first, (first + last) // 2)
            encode((first + last) // 2, last)
        else:
            ids.append(np.array([-1 - first], np.int32))

    first = 0
    while first < len(pieces):
        last = first + 1
        # A space at the end of a piece, and so of a text, could merge with the next piece.
        while last < len(pieces) and last - first < _RUN and not pieces[last - 1].endswith(" "):
            last += 1
        encode(first, last)
        first = last
    return np.concatenate(ids)


def _sized(ids: np.ndarray, piece_bytes: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, their lengths in bytes, and which pieces did not come back; those count as one token."""
    missing = ids < 0
    lost = -1 - ids[missing]
    failed = np.zeros(len(piece_bytes), bool)
    failed[lost] = True
    ids = np.where(missing, 0, ids).astype(np.int64)
    size = vocabulary.lengths[ids]
    size[missing] = piece_bytes[lost]
    return ids, size, failed


def _cut_texts(texts: pa.ChunkedArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The pieces of all texts, each with the space before it, and where each text's pieces begin."""
    empty, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    spaced = pc.binary_join_element_wise(empty, texts.cast(pa.large_string()).fill_null(""), space)
    if isinstance(spaced, pa.ChunkedArray):
        spaced = spaced.combine_chunks()
    offsets = np.frombuffer(spaced.buffers()[1], np.int64)[spaced.offset : spaced.offset + len(spaced) + 1]
    data = np.frombuffer(spaced.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    before, earlier = np.full(len(data), 32, np.uint8), np.zeros(len(data), np.uint8)
    before[1:], earlier[2:] = data[:-1], data[:-2]
    # White space outside ASCII ends in one of these bytes and another one; a few other characters do, too.
    maybe_space = (before >= 128) & np.isin(earlier, (0xC2, 0x80, 0x81, 0x9A))
    cut = (data == 32) & ~is_space(before) & ~maybe_space
    cut[offsets[1:] - 1] = False  # the text's last character
    cut[offsets[:-1]] = True
    bounds = np.append(np.flatnonzero(cut), len(data)).astype(np.int64)
    found = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data))
    return found, np.searchsorted(bounds, offsets)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.int64), np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


class _Aligned:
    """The different pieces of a block of texts, aligned."""

    def __init__(self, texts: pa.ChunkedArray, a: Vocabulary, b: Vocabulary, ids: tuple[np.ndarray, np.ndarray] | None = None):
        """``ids`` are those of an earlier object for the same texts, which saves encoding them again."""
        found, self.bounds = _cut_texts(texts)
        encoded = found.dictionary_encode()
        # Sorted, as a block's texts may come in another order the next time.
        order = pc.sort_indices(encoded.dictionary)
        pieces = encoded.dictionary.take(order)
        rank = np.empty(len(order), np.int64)
        rank[order.to_numpy()] = np.arange(len(order))
        self.piece_of = rank[encoded.indices.to_numpy()]
        del found, encoded
        if ids is None:
            listed = pieces.to_pylist()
            ids = _encode(listed, a), _encode(listed, b)
            del listed
        self.ids = ids
        piece_bytes = pc.binary_length(pieces).to_numpy()
        (self.a, size_a, failed_a), (self.b, size_b, failed_b) = (_sized(own, piece_bytes, v) for own, v in zip(ids, (a, b)))
        self.end_a, self.end_b = np.cumsum(size_a), np.cumsum(size_b)
        ends = np.cumsum(piece_bytes)
        cuts = shared_cuts(self.end_a, self.end_b)
        self.tokens_a, self.tokens_b, self.groups = (
            np.diff(np.searchsorted(x, ends, "right"), prepend=0) for x in (self.end_a, self.end_b, cuts))
        self.group_a, self.group_b = np.searchsorted(cuts, self.end_a), np.searchsorted(cuts, self.end_b)
        # Every token of one side is linked with a run of the other's.
        first = np.searchsorted(self.end_b, self.end_a - size_a, "right")
        count = np.searchsorted(self.end_b, self.end_a) - first + 1
        self.links = np.concatenate([[0], np.cumsum(count)])[np.concatenate([[0], np.cumsum(self.tokens_a)])]
        self.pairs = np.repeat(self.a, count) << 32 | self.b[_expand(first, count)]
        # Texts that are empty or hold a piece that did not come back have no tokens.
        self.good = (_sums((failed_a | failed_b)[self.piece_of], self.bounds) == 0) & (
            pc.fill_null(pc.binary_length(texts), 0).to_numpy() > 0)

    def pair_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Every different id pair (a's id in the upper half) and its links in the texts."""
        used = np.bincount(self.piece_of[np.repeat(self.good, np.diff(self.bounds))], minlength=len(self.tokens_a))
        pairs, which = np.unique(self.pairs, return_inverse=True)
        counts = np.zeros(len(pairs), np.int64)
        np.add.at(counts, which, np.repeat(used, np.diff(self.links)))
        return pairs[counts > 0], counts[counts > 0]

    def per_text(self, of_pieces: np.ndarray) -> np.ndarray:
        return np.where(self.good, _sums(of_pieces[self.piece_of], self.bounds), 0)

    def group_texts(self) -> list[bytes]:
        """Each text's groups as ``a1,a2|b1;a3|b2``."""
        ids = np.concatenate([self.a, self.b])
        side = np.repeat([0, 1], [len(self.a), len(self.b)])
        group = np.concatenate([self.group_a, self.group_b])
        order = np.argsort(2 * group + side, kind="stable")
        group, side = group[order], side[order]
        last = np.ones(len(order), bool)
        last[:-1] = (group[1:] != group[:-1]) | (side[1:] != side[:-1])
        signs = pa.array([",", "|", ";"]).take(pa.array(np.where(last, 1 + side, 0)))
        written = pc.binary_join_element_wise(pa.array(ids[order]).cast(pa.string()), signs, "")
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(written).to_numpy(), dtype=np.int64)])
        ends = ends[np.concatenate([[0], np.cumsum(self.tokens_a + self.tokens_b)])]
        data = np.frombuffer(written.buffers()[2] or b"", np.uint8)
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])
        out = []
        for begin, end, good in zip(self.bounds.tolist(), self.bounds[1:].tolist(), self.good.tolist()):
            own = pieces.take(pa.array(self.piece_of[begin:end])) if good else []
            out.append(own.buffers()[2].to_pybytes()[: pc.sum(pc.binary_length(own)).as_py() - 1] if good else b"")
        return out


def align_tokens(docs: DataFrame, bytes_file: str, pieces_file: str) -> DataFrame:
    """The documents with their tokens by a byte-level (a) and a SentencePiece vocabulary (b), aligned.

    Adds ``_tokens_a``, ``_tokens_b``, ``_groups`` and ``_links`` (how many),
    ``_best_links`` (links whose id pair no other one of the same b id exceeds in
    the corpus), ``_link_counts`` (the corpus-wide links of each link's pair,
    summed) and ``_alignment`` (the groups as ``a1,a2|b1;a3|b2``). The files must
    lie at the same path on every machine.
    """
    spark = docs.sparkSession
    by_block = deal_into_blocks(docs, number_of_blocks(text_bytes(docs))).groupBy("_block")
    schema = StructType([*docs.schema.fields, *(StructField(name, LongType()) for name in _COUNTS),
                         StructField("_alignment", StringType())])

    def count(texts: pa.Table) -> pa.Table:
        block = _Aligned(texts.column("text"), byte_level(bytes_file), sentence_pieces(pieces_file))
        pairs, links = block.pair_counts()
        # The last row carries the ids of all pieces, so that no text is encoded twice.
        ids = [pa.array([None] * len(pairs) + [own.tobytes()], pa.binary()) for own in block.ids]
        return pa.table({"_block": pa.array([texts.column("_block")[0].as_py()] * (len(pairs) + 1), pa.int32()),
                         "a": pa.array([*(pairs >> 32).tolist(), None], pa.int32()),
                         "b": pa.array([*(pairs & 0xFFFFFFFF).tolist(), None], pa.int32()),
                         "links": pa.array([*links.tolist(), None], pa.int64()), "ids_a": ids[0], "ids_b": ids[1]})

    def judge(texts: pa.Table, answers: pa.Table) -> pa.Table:
        encoded = answers.filter(pc.is_valid(answers.column("ids_a")))
        answers = answers.filter(pc.is_valid(answers.column("a")))
        block = _Aligned(texts.column("text"), byte_level(bytes_file), sentence_pieces(pieces_file),
                         tuple(np.frombuffer(encoded.column(name)[0].as_py(), np.int32) for name in ("ids_a", "ids_b")))
        known = answers.column("a").to_numpy().astype(np.int64) << 32 | answers.column("b").to_numpy()
        order = np.argsort(known)
        at = order[np.minimum(np.searchsorted(known[order], block.pairs), len(known) - 1)] if len(known) else None
        # Pairs that occur only in texts without tokens have no answer, and no text counts them.
        total, best = (np.zeros(len(block.pairs), np.int64) if at is None else answers.column(name).to_numpy()[at]
                       for name in ("total", "best"))
        columns = (block.tokens_a, block.tokens_b, block.groups, np.diff(block.links), _sums(best, block.links),
                   _sums(total, block.links))
        out = texts.drop_columns(["_block"])
        for name, values in zip(_COUNTS, columns):
            out = out.append_column(name, pa.array(block.per_text(values), pa.int64()))
        return out.append_column("_alignment", pa.array(block.group_texts(), pa.binary()).cast(pa.string()))

    counted = write_and_reload(spark, by_block.applyInArrow(count, f"_block int, a int, b int, links long, {_IDS}"),
                               scratch_folder(spark, "token_pairs"))
    pairs = counted.where("a IS NOT NULL")
    totals = pairs.groupBy("a", "b").agg(F.sum("links").alias("total")).withColumn(
        "best", (F.col("total") == F.max("total").over(Window.partitionBy("b"))).cast("int"))
    answers = pairs.select("_block", "a", "b").join(totals, ["a", "b"]).unionByName(
        counted.where("a IS NULL").select("_block", "ids_a", "ids_b"), allowMissingColumns=True)
    return by_block.cogroup(answers.groupBy("_block")).applyInArrow(judge, schema)
