"""A refreshed warehouse equals a full build over all raw rows. All rows are made up for the tests."""

from __future__ import annotations

import pytest

from paylake.plans.refresh import build_refreshable, refresh_warehouse
from paylake.plans.warehouse import MODELS, Warehouse, build_warehouse
from paylake.sources.raw import read_raw
from paylake.sources.schemas import CDC_TABLES, RAW_DDL

from .conftest import AS_OF, data_dir
from .rows import customer, raw, transaction, ts


def assert_equal_builds(spark, one: str, other: str) -> None:
    for model in MODELS:
        a, b = (spark.read.parquet(f"{path}/{model}") for path in (one, other))
        assert a.columns == b.columns, model
        assert (a.exceptAll(b).collect(), b.exceptAll(a).collect()) == ([], []), model


def child(key: str, value: str, transaction_id: str, **kw) -> dict:
    fk = "original_transaction_id" if key == "refund_id" else "transaction_id"
    return {key: value, fk: transaction_id, "amount": 5, "currency": "USD", "created_at": ts(2), **kw}


def legs(transaction_id: str | None, amount=10, **kw) -> list[dict]:
    return [{"leg_id": f"{transaction_id}-{d}", "transaction_id": transaction_id, "direction": d, "amount": amount,
             "currency": "USD", "created_at": ts(1), **kw} for d in ("DEBIT", "CREDIT")]


STORED = {
    "customers": [customer(c) for c in ("c1", "c2", "c3", "gone")] + [customer("old", updated_at=ts(300))],
    "payment_methods": [{"payment_method_id": "m1", "customer_id": "c1", "method_type": "card", "created_at": ts(0)},
                        {"payment_method_id": "m2", "customer_id": "late", "method_type": "card", "created_at": ts(0)}],
    "transactions": [transaction("t1", payment_method_id="m1"), transaction("t2", payment_method_id="m3"),
                     transaction("t3", creditor="gone"), transaction("t4", debtor="late"), transaction("t5", amount=50)],
    "transaction_legs": legs("t1") + legs("t2") + legs(None),
    "refunds": [child("refund_id", "r1", "t1"), child("refund_id", "r2", "t3"), child("refund_id", "r3", "t4")],
    "fees": [child("fee_id", "f1", "t1", fee_type="service"), child("fee_id", "f2", "t2", fee_type="service")],
    "payouts": [{"payout_id": "p1", "recipient_customer_id": "gone", "amount": 3, "created_at": ts(2), "status": "done"}],
}
NEW = {
    # An earlier copy turns "gone" into a test customer: its payments, refunds and payouts leave with it.
    "customers": [customer("gone", customer_type="samet", created_at=ts(-5)), customer("late"),
                  customer("c3", _ab_cdc_deleted_at="2025-03-01")],
    "payment_methods": [{"payment_method_id": "m3", "customer_id": "c2", "method_type": "bank", "created_at": ts(0)}],
    # A late first copy with another amount, one that is invalid and removes its key, and a redelivery that changes nothing.
    "transactions": [transaction("t1", amount=70, created_at=ts(0)), transaction("t5", amount=-1, created_at=ts(0)),
                     transaction("t2", amount=9, created_at=ts(9)), transaction("t6")],
    "transaction_legs": legs("t6") + legs("t2", created_at=ts(0))[:1] + [{**legs("t1")[0], "amount": 11, "created_at": ts(0)}] + legs(None, 20, created_at=ts(0)),
    # The refund turns out to belong to another payment.
    "refunds": [child("refund_id", "r1", "t2", created_at=ts(1))],
    "disputes": [child("dispute_id", "d1", "t6", reason="late"), child("dispute_id", "d2", "t3", reason="late")],
    "mandates": [{"mandate_id": "a1", "customer_id": "late", "created_at": ts(1)}],
}


def test_late_rows_are_followed_through_all_models(spark, tmp_path):
    stored = {e: raw(spark, e, STORED.get(e, [])) for e in RAW_DDL}
    every = {e: df.unionByName(raw(spark, e, NEW.get(e, []))) for e, df in stored.items()}
    old, new, again, full = (str(tmp_path / name) for name in ("old", "new", "again", "full"))
    build_refreshable(Warehouse.from_frames(spark, stored, "2026-01-20T00:00:00Z"), old)
    # Time has passed as well: the profile of customer "old" is no longer recent.
    counts = {r["model"]: tuple(r)[1:] for r in refresh_warehouse(Warehouse.from_frames(spark, every, AS_OF), old, new).collect()}
    build_warehouse(Warehouse.from_frames(spark, every, AS_OF), full)
    assert_equal_builds(spark, new, full)
    # inserted, updated, deleted, unchanged, all
    assert counts["stg_customers"] == (1, 0, 1, 4, 5)
    assert counts["stg_transactions"] == (2, 1, 2, 1, 4)  # t4 and t6 come, t3 and t5 go
    assert counts["fact_transactions"] == (2, 2, 2, 0, 4)  # the method of t2 is known now
    assert counts["stg_refunds"] == (1, 1, 1, 0, 2)
    assert counts["fact_payouts"] == (0, 0, 1, 0, 0)
    assert counts["dim_date"] == (0, 0, 0, 731, 731)

    repeated = refresh_warehouse(Warehouse.from_frames(spark, every, AS_OF), new, again).collect()
    assert all((r["inserted"], r["updated"], r["deleted"]) == (0, 0, 0) for r in repeated)
    assert_equal_builds(spark, again, full)


@pytest.mark.parametrize("new", ["_airbyte_extracted_at >= timestamp'2025-07-01 00:00:00Z'", "crc32(_airbyte_raw_id) % 4 = 0"])
def test_odd_tables(spark, tmp_path, new):
    """Rows with NULLs, repeats and repeated keys, whether the new ones are later or scattered over all times."""
    location = data_dir("odd")
    early = {e: (lambda e=e: read_raw(spark, location, e).where(f"NOT ({new})")) for e in CDC_TABLES}
    build_refreshable(Warehouse(spark, early, AS_OF), str(tmp_path / "old"))
    refresh_warehouse(Warehouse.from_location(spark, location, AS_OF), str(tmp_path / "old"), str(tmp_path / "new"))
    build_warehouse(Warehouse.from_location(spark, location, AS_OF), str(tmp_path / "full"))
    assert_equal_builds(spark, str(tmp_path / "new"), str(tmp_path / "full"))
