"""Incremental upsert: cursor batch, replace by key, and a repeated load changes nothing."""

from __future__ import annotations

from paylake.operators.incremental import incremental_load, incremental_upsert
from paylake.plans.staging import STG_COLUMNS

from .rows import customer, transaction, ts, warehouse


def staged(spark, txs):
    return warehouse(spark, customers=[customer("c1"), customer("c2")], transactions=txs).stg_transactions


def test_upsert_takes_rows_from_cursor_and_replaces_by_key(spark):
    target = staged(spark, [transaction("t1", created_at=ts(1)), transaction("t2", created_at=ts(5), amount=1)])
    source = staged(spark, [transaction("t2", created_at=ts(5), amount=2), transaction("t3", created_at=ts(6)),
                            transaction("t0", created_at=ts(0)), transaction("tn", created_at=None)])
    got = {r["transaction_id"]: r["amount"] for r in incremental_upsert(target, source, "transaction_id",
                                                                          "created_at").collect()}
    assert sorted(got) == ["t1", "t2", "t3"]
    assert got["t2"] == 2


def test_empty_target_takes_everything_and_rerun_is_stable(spark, tmp_path):
    source = staged(spark, [transaction("t1", created_at=ts(1)), transaction("tn", created_at=None)])
    empty = source.limit(0)
    first = incremental_upsert(empty, source, "transaction_id", "created_at")
    assert sorted(r["transaction_id"] for r in first.collect()) == ["t1", "tn"]

    target_path = str(tmp_path / "target")
    first.write.parquet(target_path)
    merged = incremental_load(spark, target_path, source, "transaction_id", "created_at", str(tmp_path / "v2"))
    again = incremental_load(spark, str(tmp_path / "v2"), source, "transaction_id", "created_at",
                             str(tmp_path / "v3"))
    cols = STG_COLUMNS["stg_transactions"]
    assert sorted(map(tuple, merged.select(cols).collect()), key=str) == sorted(
        map(tuple, again.select(cols).collect()), key=str)
