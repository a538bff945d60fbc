"""Token alignment against encoding every whole text and comparing all tokens in plain Python."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from paylake.llm.token_alignment import align_tokens, byte_level, sentence_pieces, shared_cuts

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def ends(ids, vocabulary) -> list[int]:
    return np.cumsum([len(vocabulary.token_bytes[k]) for k in ids]).tolist()


def expected(rows: list[tuple]) -> list[tuple]:
    vocabularies = [byte_level(FILES[0]), sentence_pieces(FILES[1])]
    counts, texts = Counter(), []
    for doc_id, text in rows:
        ids = [v.encode(" " + text) if text else [] for v in vocabularies]
        if any(b"".join(v.token_bytes[k] for k in own) != (" " + (text or "")).encode() for own, v in zip(ids, vocabularies)):
            ids = [[], []]
        (a, b), (ends_a, ends_b) = ids, map(ends, ids, vocabularies)
        links = [(x, y) for x, s, e in zip(a, [0, *ends_a], ends_a) for y, t, f in zip(b, [0, *ends_b], ends_b) if t < e and s < f]
        counts.update(links)
        groups, low = [], 0
        for cut in sorted({*ends_a} & {*ends_b}):
            groups.append("|".join(",".join(str(k) for k, e in zip(own, own_ends) if low < e <= cut)
                                   for own, own_ends in ((a, ends_a), (b, ends_b))))
            low = cut
        texts.append((doc_id, a, b, groups, links))
    best = {y: max(n for (_, other), n in counts.items() if other == y) for _, y in counts}
    return sorted(((doc_id, len(a), len(b), len(groups), len(links), sum(counts[p] == best[p[1]] for p in links),
                    sum(counts[p] for p in links), ";".join(groups)) for doc_id, a, b, groups, links in texts), key=str)


def odd_texts() -> list[tuple]:
    """Made-up texts with white space, scripts, marks and special tokens that tokenizers treat in their own ways."""
    texts = ["The internationalisation of café tokenisers, don't you think?", None, "", " ", "   ", "a  b", " \n x  y\t z ",
             "trailing ", "trailing\n", "next\u00a0 space\u3000 wide\u2003 em\u2028 line\x85 next", "<s> </s> <unk> <|endoftext|> <0x41>",
             "a ▁ b", "▁", "“Quoted” … text »here« 5 ° C", "日本語のテキスト と 한국어", "👩‍👩‍👧 🏳️‍🌈 x", "\x00 a\x1c b", "x" * 3000,
             "e\u0301 ﬁ ² Ⅷ", "12345 67,890.12  3", "if x:\n        return  y\n\n\n", "The internationalisation"]
    rng = random.Random(1)
    texts += ["".join(rng.choice("ab é\n 7'▂") for _ in range(60)) for _ in range(40)]
    return [*enumerate(texts), (None, "no id"), (3, "same id")]


@pytest.mark.parametrize("smallest_block", [2 << 20, 300])
def test_equals_whole_texts_compared_token_by_token(spark, monkeypatch, smallest_block):
    monkeypatch.setattr("paylake.llm.blocks.SMALLEST_BLOCK", smallest_block)
    docs = spark.createDataFrame(odd_texts(), "doc_id long, text string").repartition(3)
    found = align_tokens(docs, *FILES).drop("text").collect()
    assert sorted(map(tuple, found), key=str) == expected(odd_texts())


def test_no_documents(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES).collect() == []


def test_cuts_are_the_common_ends():
    rng = np.random.default_rng(1)
    for size, share in [(1, 1), (2, 0.5), (50, 0.5), (5000, 0.3), (5000, 0.01), (5000, 0.001)]:
        a, b = (np.append(np.flatnonzero(rng.random(size * 4) < share), size * 4) for _ in range(2))
        assert shared_cuts(a, b).tolist() == np.intersect1d(a, b).tolist()
    # One long stretch without a common end, with cuts on one side only.
    a = np.concatenate([np.arange(1, 50), np.arange(50, 20_000, 2), [20_001]])
    b = np.concatenate([np.arange(1, 50), np.arange(51, 20_000, 2), [20_001]])
    assert shared_cuts(a, b).tolist() == np.intersect1d(a, b).tolist()
