"""The Merkle manifest against a recursive build in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from paylake.llm.manifest import folded, prove, row_digest, siblings


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over ``nodes``, and for each of them the other digests of its runs on the way up."""
    if len(nodes) < 2:
        return nodes[0], [[] for _ in nodes]
    runs = [nodes[k : k + 16] for k in range(0, len(nodes), 16)]
    root, above = tree([digest(*run) for run in runs])
    return root, [[*run[:k], *run[k + 1 :], *above[n]] for n, run in enumerate(runs) for k in range(len(run))]


def expected(rows: list[tuple]) -> list[tuple]:
    leaf = {row: digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)) for row in rows}
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for group in order:
        own = sorted(groups[group], key=lambda r: (r[0] is not None, r[0] or 0, leaf[r]))
        trees.append((own, *tree([leaf[row] for row in own])))
    root, above = tree([subroot for _, subroot, _ in trees])
    return sorted(((row[0], leaf[row], subroot, root, "".join(proof + upper))
                   for (own, subroot, proofs), upper in zip(trees, above) for row, proof in zip(own, proofs)), key=str)


def found(spark, rows: list[tuple]) -> list[tuple]:
    table = spark.createDataFrame(rows, "id long, kind string, text string").repartition(5)
    proven = prove(table.select("id", "kind", row_digest(table.columns).alias("leaf")), "kind", "id")
    proven = proven.select("id", "leaf", "subroot", "root", siblings(F.col("proof")),
                           folded(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert all(row.folded == row.root for row in proven)
    return sorted((tuple(row)[:5] for row in proven), key=str)


@pytest.mark.parametrize("sizes", [[1], [1, 1], [16], [17, 1, 256], [257, 16, 2], [4400, 3, 600]])
def test_proofs_of_groups_of_all_sizes(spark, sizes):
    rows = [(k, f"group {n}", f"text {n} {k}") for n, size in enumerate(sizes) for k in range(size)]
    assert found(spark, rows) == expected(rows)


def test_many_groups_with_odd_names_and_keys(spark):
    # Made-up rows: NULL and empty groups, repeated and missing keys, one group much larger than the others.
    rows = [(k, f"é{k}" if k % 3 else f"Z{k}", None) for k in range(300)]
    rows += [(k, "large", "ü" * k) for k in range(700)]
    rows += [(None, None, "a"), (None, None, "b"), (7, None, None), (7, None, "again"), (1, "", "empty name"), (2, "", "")]
    assert found(spark, rows) == expected(rows)


def test_a_changed_row_leads_to_another_root(spark):
    table = spark.createDataFrame([(k, "a", f"text {k}") for k in range(40)], "id long, kind string, text string")
    proven = prove(table.select("id", "kind", row_digest(["id", "kind", "text"]).alias("leaf")), "kind", "id")
    changed = row_digest(["id", "kind", F.lit("another text")])
    assert proven.where(folded(changed, F.col("proof")) == F.col("root")).count() == 0


def test_no_rows(spark):
    assert found(spark, []) == []
