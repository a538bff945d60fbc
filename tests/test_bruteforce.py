"""Randomised CDC feeds against a plain-Python statement of the staging rules.

Hypothesis draws small made-up feeds with repeated keys, repeated deliveries,
NULLs, delete copies, dirty statuses and directions; the Spark models must
equal the brute-force results exactly.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paylake.plans.ledger import stg_transaction_legs
from paylake.plans.staging import stg_transactions

from .rows import raw

T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)
STATUS_MAP = {"pending": "PENDING", "processing": "PENDING", "completed": "COMPLETED", "success": "COMPLETED",
              "done": "COMPLETED", "failed": "FAILED", "declined": "FAILED", "cancelled": "CANCELLED",
              "refunded": "REFUNDED"}

times = st.one_of(st.none(), st.integers(0, 5).map(lambda d: T0 + timedelta(days=d)))
amounts = st.one_of(st.none(), st.sampled_from(["-1", "0", "0.01", "5", "12.345"]))
statuses = st.one_of(st.none(), st.sampled_from(["completed", "SUCCESS", " done", "canceled", "Refunded", "x"]))
parties = st.one_of(st.none(), st.sampled_from(["c1", "c2", "c3", "ghost"]))
deleted = st.one_of(st.none(), st.none(), st.sampled_from(["", "2025-03-01T00:00:00Z"]))

tx_rows = st.lists(
    st.fixed_dictionaries({
        "transaction_id": st.sampled_from(["t1", "t2", "t3"]),
        "debtor_customer_id": parties, "creditor_customer_id": parties, "amount": amounts, "status": statuses,
        "created_at": times, "extracted": st.integers(0, 3), "deleted": deleted,
    }),
    min_size=1, max_size=12,
)


def first_copy(rows, key):
    """The live copy with the smallest (created_at, extracted_at, raw_id), NULL created_at first."""
    out = {}
    for r in rows:
        if r["_ab_cdc_deleted_at"] is not None:
            continue
        rank = (r["created_at"] is not None, r["created_at"] or T0, r["_airbyte_extracted_at"], r["_airbyte_raw_id"])
        k = key(r)
        if k not in out or rank < out[k][0]:
            out[k] = (rank, r)
    return {k: v[1] for k, v in out.items()}


def expected_transactions(rows, customers):
    result = set()
    for r in first_copy(rows, lambda r: r["transaction_id"]).values():
        d, c, a = r["debtor_customer_id"], r["creditor_customer_id"], r["amount"]
        if d is None or c is None or d == c or (a is not None and a <= 0):
            continue
        if d not in customers or c not in customers:
            continue
        status = STATUS_MAP.get((r["status"] or "").lower(), "UNKNOWN") if r["status"] is not None else "UNKNOWN"
        result.add((r["transaction_id"], d, c, a, status))
    return result


def with_meta(rows):
    out = []
    for i, r in enumerate(rows):
        r = dict(r)
        r["_airbyte_raw_id"] = f"raw-{i:03d}"
        r["_airbyte_extracted_at"] = T0 + timedelta(days=10 + r.pop("extracted"))
        r["_ab_cdc_deleted_at"] = r.pop("deleted")
        if r.get("amount") is not None:
            r["amount"] = Decimal(r["amount"])
        out.append(r)
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(tx_rows)
def test_stg_transactions_matches_brute_force(spark, drawn):
    rows = with_meta(drawn)
    customers = {"c1", "c2", "c3"}
    staged_customers = spark.createDataFrame([(c,) for c in sorted(customers)], "customer_id string")
    got = stg_transactions(raw(spark, "transactions", rows), staged_customers).select(
        "transaction_id", "debtor_customer_id", "creditor_customer_id", "amount", "status").collect()
    assert {tuple(r) for r in got} == expected_transactions(rows, customers)
    assert len(got) == len({r[0] for r in got})


leg_rows = st.lists(
    st.fixed_dictionaries({
        "transaction_id": st.sampled_from(["t1", "t2"]),
        "direction": st.sampled_from(["DEBIT", "CREDIT", "debit", "credit", "Debit", "CREDIT ", None]),
        "amount": st.one_of(st.none(), st.sampled_from(["0", "10", "10.005", "10.01", "5", "-5"])),
        "currency": st.one_of(st.none(), st.sampled_from(["USD", "CHF"])),
        "account": st.one_of(st.none(), st.sampled_from(["A", "B"])),
        "created_at": times, "extracted": st.integers(0, 3), "deleted": deleted,
    }),
    min_size=1, max_size=12,
)


def expected_ledger(rows):
    kept = [r for r in rows if r["_ab_cdc_deleted_at"] is None and r["amount"] is not None and r["amount"] > 0
            and r["direction"] in ("DEBIT", "CREDIT", "debit", "credit")]
    firsts = first_copy([dict(r, _ab_cdc_deleted_at=None) for r in kept],
                        lambda r: (r["transaction_id"], r["direction"])).values()
    groups = {}
    for r in firsts:
        k = (r["transaction_id"], r["direction"].upper(), r["currency"])
        g = groups.setdefault(k, {"amount": Decimal(0), "accounts": []})
        g["amount"] += r["amount"]
        g["accounts"].append(r["account"])
    out = set()
    for tx in {k[0] for k in groups}:
        debit = sum((g["amount"] for k, g in groups.items() if k[0] == tx and k[1] == "DEBIT"), Decimal(0))
        credit = sum((g["amount"] for k, g in groups.items() if k[0] == tx and k[1] == "CREDIT"), Decimal(0))
        directions = {k[1] for k in groups if k[0] == tx}
        if len(directions) == 2 and abs(debit - credit) < Decimal("0.01"):
            for k, g in groups.items():
                if k[0] == tx:
                    accounts = [a for a in g["accounts"] if a is not None]
                    out.add((tx, k[1], k[2], g["amount"], max(accounts) if accounts else None, debit, credit,
                             debit == credit))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(leg_rows)
def test_ledger_matches_brute_force(spark, drawn):
    rows = [dict(r, leg_id=f"l{i}") for i, r in enumerate(with_meta(drawn))]
    got = stg_transaction_legs(raw(spark, "transaction_legs", rows)).select(
        "transaction_id", "direction", "currency", "amount", "account", "total_debit", "total_credit",
        "is_balanced").collect()
    assert {tuple(r) for r in got} == expected_ledger(rows)
