"""Removal of repeated word windows, against a count of all windows in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from paylake.llm import repeated_windows
from paylake.llm.repeated_windows import WINDOW, remove_repeated_windows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghijé") for _ in range(rng.randint(2, 8))) for _ in range(words)]


def expected(rows: list[tuple]) -> list[tuple]:
    texts = [WORD.findall(text or "") for _, text, *_ in rows]
    windows = Counter(tuple(words[k : k + WINDOW]) for words in texts for k in range(len(words) - WINDOW + 1))
    out = []
    for (doc_id, *_), words in zip(rows, texts):
        gone = {k + j for k in range(len(words) - WINDOW + 1) if windows[tuple(words[k : k + WINDOW])] > 1 for j in range(WINDOW)}
        out.append((doc_id, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out, key=str)


def found(spark, rows: list[tuple], parts: int = 3) -> list[tuple]:
    docs = spark.createDataFrame(rows, "doc_id long, text string, others string").repartition(parts)
    out = remove_repeated_windows(docs).collect()
    assert all(row.others == "x" for row in out)
    return sorted(((r.doc_id, r._words, sum(b - a for a, b in r._repeats), r._kept) for r in out), key=str)


def odd_rows() -> list[tuple]:
    """Made-up documents: shared passages at every offset, repeats within a text, copies, NULLs, odd white space."""
    passage, short = prose(1, WINDOW + 5), prose(2, WINDOW - 1)
    rows = [(k, " ".join(prose(100 + k, k) + passage + prose(200 + k, 40 - k))) for k in range(20)]
    rows += [(30 + k, " ".join(prose(300 + k, k) + short + prose(400 + k, 9))) for k in range(5)]
    once = prose(3, 60)
    rows += [(40, " ".join(once + ["between"] + once)), (41, "a b c " * 40), (42, "\n".join(once[:34])), (43, None), (44, ""),
             (45, " \t\x0b\x0c\r\n "), (46, "\u00a0".join(once)), (47, " ".join(prose(4, 30_000))), (None, " ".join(once)),
             (None, None), (48, " ".join(prose(5, WINDOW))), (48, " ".join(prose(5, WINDOW)))]
    return [(i, text, "x") for i, text in rows]


@pytest.mark.parametrize("smallest_block", [2 << 20, 2000])
def test_equals_a_count_of_all_windows(spark, monkeypatch, smallest_block):
    monkeypatch.setattr("paylake.llm.blocks.SMALLEST_BLOCK", smallest_block)
    assert found(spark, odd_rows()) == expected(odd_rows())


def test_no_documents(spark):
    assert found(spark, []) == []


def test_a_shared_reference_block_alone_removes_nothing(spark):
    # Made-up texts that share 34 words, and so a whole reference block, but no window.
    shared = prose(1, WINDOW - 1)
    rows = [(k, " ".join([f"before{k}", *shared, f"after{k}"]), "x") for k in range(8)]
    assert all(removed == 0 for _, _, removed, _ in found(spark, rows))
    assert repeated_windows.REFERENCE * 2 - 1 <= WINDOW
