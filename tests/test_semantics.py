"""Hand-computed cases for the cleaning and metric rules that an obvious implementation gets wrong.

All inputs are small made-up rows built by ``tests.rows``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from paylake.functions.columns import pct
from paylake.functions.columns import surrogate_key
from paylake.plans import quality, reports
from paylake.plans.star import dim_date

from .rows import at, customer, transaction, ts, warehouse

C12 = [customer("c1"), customer("c2")]


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


# ---------------------------------------------------------------- keep first, deletes, validation order


def test_earliest_copy_wins_not_latest_update(spark):
    wh = warehouse(spark, customers=C12, transactions=[
        transaction("t1", status="pending", created_at=ts(1)),
        transaction("t1", status="completed", created_at=ts(2)),
    ])
    assert rows(wh.stg_transactions, "transaction_id", "status") == [("t1", "PENDING")]


def test_ties_break_on_extraction_then_null_created_at_wins(spark):
    wh = warehouse(spark, customers=C12, transactions=[
        transaction("t1", status="failed", _airbyte_extracted_at=ts(5)),
        transaction("t1", status="cancelled", _airbyte_extracted_at=ts(3)),
        transaction("t2", status="failed", created_at=ts(1)),
        transaction("t2", status="pending", created_at=None),
    ])
    assert rows(wh.stg_transactions, "transaction_id", "status") == [("t1", "CANCELLED"), ("t2", "PENDING")]


def test_delete_marker_removes_only_its_row(spark):
    wh = warehouse(spark, customers=[
        customer("c1"), customer("c2"),
        customer("c3", _ab_cdc_deleted_at="2025-03-04T10:11:12Z", created_at=ts(-5)), customer("c3"),
        customer("c4", _ab_cdc_deleted_at="2025-03-04T10:11:12Z"),
        customer("c5", _ab_cdc_deleted_at=""),  # empty text still marks a delete
    ])
    assert rows(wh.stg_customers, "customer_id") == [("c1",), ("c2",), ("c3",)]


def test_invalid_first_copy_loses_the_key_but_ledger_filters_first(spark):
    legs = [
        {"leg_id": "l1", "transaction_id": "t1", "direction": "DEBIT", "amount": 0, "currency": "USD",
         "account": "A", "created_at": ts(1)},
        {"leg_id": "l2", "transaction_id": "t1", "direction": "DEBIT", "amount": 10, "currency": "USD",
         "account": "A", "created_at": ts(2)},
        {"leg_id": "l3", "transaction_id": "t1", "direction": "CREDIT", "amount": 10, "currency": "USD",
         "account": "B", "created_at": ts(1)},
    ]
    wh = warehouse(spark, customers=C12, transactions=[
        transaction("t1", amount=0, created_at=ts(1)), transaction("t1", amount=10, created_at=ts(2))],
        transaction_legs=legs)
    assert wh.stg_transactions.count() == 0
    assert rows(wh.stg_transaction_legs, "direction", "amount") == [("CREDIT", Decimal("10.000000000")),
                                                                     ("DEBIT", Decimal("10.000000000"))]


def test_test_rows_and_nulls_are_dropped(spark):
    wh = warehouse(spark, customers=[
        customer("c1"), customer("c2"), customer("x1", customer_type="samet"),
        customer("x2", customer_type=None), customer("x3", customer_type="Samet"),
    ], transactions=[transaction("t1")], disputes=[
        {"dispute_id": d, "transaction_id": "t1", "amount": 1, "reason": r, "status": "open", "created_at": ts(2)}
        for d, r in [("d1", "Test Dispute"), ("d2", "Contested charge"), ("d3", None), ("d4", "Fraud")]
    ])
    assert rows(wh.stg_customers, "customer_id") == [("c1",), ("c2",), ("x3",)]
    assert rows(wh.stg_disputes, "reason") == [("Fraud",)]


def test_null_amount_is_valid_non_positive_is_not(spark):
    wh = warehouse(spark, customers=C12, transactions=[
        transaction("t1", amount=-1), transaction("t2", amount=0), transaction("t3", amount=None),
        transaction("t4", amount="0.01"),
    ])
    assert rows(wh.stg_transactions, "transaction_id") == [("t3",), ("t4",)]


def test_self_transfer_and_missing_party_are_rejected(spark):
    wh = warehouse(spark, customers=C12, transactions=[
        transaction("t1", debtor="c1", creditor="c1"), transaction("t2", debtor=None),
        transaction("t3", creditor="nobody"), transaction("t4"),
    ])
    assert rows(wh.stg_transactions, "transaction_id") == [("t4",)]


def test_value_maps_are_exact_on_lower_case_untrimmed_text(spark):
    wh = warehouse(spark, customers=[
        customer("c1", kyc_status="OK"), customer("c2", kyc_status="verified"),
        customer("c3", kyc_status=" ok"), customer("c4", kyc_status=None),
    ], payment_methods=[
        {"payment_method_id": "pm1", "customer_id": "c1", "method_type": "Crypto", "created_at": ts(1)},
        {"payment_method_id": "pm2", "customer_id": "c1", "method_type": "Debit Card", "is_default": True,
         "created_at": ts(1)},
    ], transactions=[transaction("t1")], fees=[
        {"fee_id": "f1", "transaction_id": "t1", "amount": 1, "fee_type": "fx_fee", "created_at": ts(1)},
        {"fee_id": "f2", "transaction_id": "t1", "amount": 1, "fee_type": " transaction_fee", "created_at": ts(1)},
    ])
    assert rows(wh.stg_customers, "customer_id", "kyc_status") == [
        ("c1", "VERIFIED"), ("c2", "UNKNOWN"), ("c3", "UNKNOWN"), ("c4", "UNKNOWN")]
    assert rows(wh.stg_payment_methods, "payment_method_id", "method_type", "is_default") == [
        ("pm1", "crypto", False), ("pm2", "card", True)]
    assert rows(wh.stg_fees, "fee_type") == [(" TRANSACTION_FEE",), ("FX_FEE",)]
    failing = rows(quality.check_accepted_values(wh), "model", "value")
    assert ("stg_payment_methods", "crypto") in failing and ("stg_fees", "FX_FEE") in failing


# ---------------------------------------------------------------- ledger


def _legs(tid, *legs):
    return [{"leg_id": f"{tid}-{i}", "transaction_id": tid, "direction": d, "amount": a, "currency": c,
             "account": f"acct-{i}", "created_at": ts(1, i)} for i, (d, a, c) in enumerate(legs)]


def test_ledger_balance_rules(spark):
    legs = (
        _legs("bal", ("DEBIT", 100, "USD"), ("CREDIT", 100, "USD"))
        + _legs("half", ("DEBIT", 100, "USD"), ("CREDIT", "100.005", "USD"))
        + _legs("cent", ("DEBIT", 100, "USD"), ("CREDIT", "100.01", "USD"))
        + _legs("one", ("DEBIT", 100, "USD"))
        + _legs("later", ("DEBIT", 60, "USD"), ("DEBIT", 40, "USD"), ("CREDIT", 100, "USD"))
        + _legs("cases", ("DEBIT", 60, "USD"), ("debit", 40, "USD"), ("CREDIT", 100, "USD"))
        + _legs("fx", ("DEBIT", 60, "USD"), ("debit", 40, "EUR"), ("CREDIT", 100, "USD"))
        + _legs("title", ("Debit", 100, "USD"), ("CREDIT", 100, "USD"))
    )
    wh = warehouse(spark, transaction_legs=legs)
    got = rows(wh.stg_transaction_legs, "transaction_id", "direction", "currency", "amount", "is_balanced")
    d = Decimal
    assert got == [
        ("bal", "CREDIT", "USD", d("100.000000000"), True), ("bal", "DEBIT", "USD", d("100.000000000"), True),
        ("cases", "CREDIT", "USD", d("100.000000000"), True), ("cases", "DEBIT", "USD", d("100.000000000"), True),
        ("fx", "CREDIT", "USD", d("100.000000000"), True), ("fx", "DEBIT", "EUR", d("40.000000000"), True),
        ("fx", "DEBIT", "USD", d("60.000000000"), True),
        ("half", "CREDIT", "USD", d("100.005000000"), False), ("half", "DEBIT", "USD", d("100.000000000"), False),
    ]
    assert rows(quality.check_ledger_balance(wh), "transaction_id") == [("half",)]
    assert rows(quality.check_leg_count(wh), "transaction_id", "leg_count") == [("fx", 3)]


# ---------------------------------------------------------------- calendar, facts and marts


def test_calendar_weeks_start_on_sunday(spark):
    cal = dim_date(spark).where(F.col("calendar_date").isin("2024-01-01", "2024-01-07", "2025-12-31"))
    assert rows(cal, "date_key", "week", "day_of_week", "is_weekend", "day_name") == [
        ("20240101", 0, 2, False, "Monday"), ("20240107", 1, 1, True, "Sunday"),
        ("20251231", 52, 4, False, "Wednesday")]
    assert dim_date(spark).count() == 731


def test_dates_outside_the_calendar_keep_their_key(spark):
    wh = warehouse(spark, as_of="2026-02-01T00:00:00Z", customers=C12,
                   transactions=[transaction("t1", created_at=at("2026-01-05T10:00:00Z"))])
    assert rows(wh.mart_transaction_metrics, "date_key", "calendar_date", "transaction_count") == [
        ("20260105", None, 1)]
    m = {r["customer_id"]: r for r in wh.mart_customer_metrics.collect()}["c1"]
    assert (m["total_transactions_count"], m["last_transaction_date"], m["is_active_customer_30d"],
            m["is_active_customer_90d"]) == (1, None, False, False)


def test_net_amount_subtracts_all_refunds_and_fees_not_disputes(spark):
    wh = warehouse(spark, customers=C12, transactions=[transaction("t1", amount=100)], refunds=[
        {"refund_id": "r1", "original_transaction_id": "t1", "amount": 10, "status": "completed",
         "created_at": ts(2)},
        {"refund_id": "r2", "original_transaction_id": "t1", "amount": 5, "status": "failed", "created_at": ts(2)},
    ], disputes=[{"dispute_id": "d1", "transaction_id": "t1", "amount": 30, "reason": "Fraud", "created_at": ts(2)}],
        fees=[{"fee_id": f"f{i}", "transaction_id": "t1", "amount": a, "fee_type": "service_fee",
               "created_at": ts(2)} for i, a in [(1, 1), (2, 2)]])
    r = wh.fact_transaction_details.collect()[0]
    assert r["net_transaction_amount"] == Decimal("82")
    assert (r["refund_count"], r["dispute_count"], r["fee_count"]) == (2, 1, 2)
    assert wh.mart_refund_dispute_metrics.collect()[0]["refund_rate_percent"] == 200.0


def test_kpi_sets_all_time_fees_against_the_latest_day(spark):
    wh = warehouse(spark, customers=C12, transactions=[
        transaction("t1", amount=900, created_at=ts(1)), transaction("t2", amount=100, created_at=ts(2))],
        fees=[{"fee_id": "f1", "transaction_id": "t1", "amount": 50, "fee_type": "service_fee",
               "created_at": ts(1)}])
    assert wh.mart_fee_metrics.collect()[0]["fee_margin_percent"] == 5.0
    kpi = wh.kpi_summary.collect()
    assert len(kpi) == 1 and kpi[0]["fee_to_transaction_ratio_percent"] == 50.0


def test_customer_activity_true_totals_and_fanout(spark):
    payouts = [{"payout_id": f"p{a}", "recipient_customer_id": "c1", "amount": a, "status": "completed",
                "created_at": ts(3)} for a in (1, 2, 3)]
    wh = warehouse(spark, customers=C12, transactions=[transaction("t1", amount=10), transaction("t2", amount=20)],
                   payouts=payouts)
    args = (wh.dim_customers, wh.fact_transactions, wh.fact_payouts)
    true = {r["customer_id"]: r for r in reports.customer_activity(*args).collect()}["c1"]
    fan = {r["customer_id"]: r for r in reports.customer_activity(*args, fanout=True).collect()}["c1"]
    assert (true["total_sent"], true["total_payouts"]) == (Decimal(30), Decimal(6))
    assert (fan["total_sent"], fan["total_payouts"]) == (Decimal(90), Decimal(12))


def test_empty_inputs(spark):
    wh = warehouse(spark, customers=C12)
    payout = wh.mart_payout_metrics.collect()
    assert len(payout) == 1 and payout[0]["total_payouts_count"] == 0
    assert payout[0]["completed_payouts_count"] is None
    assert wh.kpi_summary.count() == 0


def test_surrogate_key_is_hex_md5(spark):
    got = spark.range(1).select(surrogate_key(F.lit("a")).alias("k")).collect()[0]["k"]
    assert got == "0cc175b9c0f1b6a831c399e269772661"


def test_unknown_payment_method_keeps_the_transaction_with_null_key(spark):
    wh = warehouse(spark, customers=C12, transactions=[transaction("t1", payment_method_id="pm-missing")])
    assert rows(wh.fact_transactions, "transaction_id", "payment_method_key") == [("t1", None)]


def test_recency_flags_count_calendar_days(spark):
    wh = warehouse(spark, as_of="2025-12-31T12:00:00Z", customers=[customer(f"c{i}") for i in range(1, 6)],
                   transactions=[transaction(f"t{d}", debtor=f"c{i}", creditor="c5", created_at=at(day))
                                 for i, (d, day) in enumerate([(30, "2025-12-01T00:00:00Z"),
                                                               (31, "2025-11-30T00:00:00Z"),
                                                               (90, "2025-10-02T00:00:00Z"),
                                                               (91, "2025-10-01T00:00:00Z")], start=1)])
    got = rows(wh.mart_customer_metrics.where(F.col("customer_id") != "c5"), "customer_id",
               "days_since_last_transaction", "is_active_customer_30d", "is_active_customer_90d")
    assert got == [("c1", 30, True, True), ("c2", 31, False, True), ("c3", 90, False, True),
                   ("c4", 91, False, False)]


def test_profile_recency_is_ninety_days_before_as_of(spark):
    wh = warehouse(spark, as_of="2025-12-31T00:00:00Z", customers=[
        customer("c1", updated_at=at("2025-10-02T00:00:00Z")), customer("c2", updated_at=at("2025-10-01T23:59:59Z")),
        customer("c3", updated_at=None), customer("c4", updated_at=at("2026-06-01T00:00:00Z"))])
    assert rows(wh.dim_customers, "customer_id", "is_active") == [
        ("c1", True), ("c2", False), ("c3", False), ("c4", True)]


def test_mandate_coverage_counts_active_mandates_on_own_default_methods(spark):
    methods = [
        {"payment_method_id": "pm1", "customer_id": "c1", "method_type": "card", "is_default": True,
         "created_at": ts(1)},
        {"payment_method_id": "pm2", "customer_id": "c2", "method_type": "card", "is_default": False,
         "created_at": ts(1)},
        {"payment_method_id": "pm3", "customer_id": "c3", "method_type": "card", "is_default": True,
         "created_at": ts(1)},
        {"payment_method_id": "pm4", "customer_id": "c4", "method_type": "card", "is_default": True,
         "created_at": ts(1)},
    ]
    mandates = [
        {"mandate_id": "m1", "customer_id": "c1", "payment_method_id": "pm1", "status": "active", "created_at": ts(2)},
        {"mandate_id": "m2", "customer_id": "c1", "payment_method_id": "pm1", "status": "ENABLED",
         "created_at": ts(2)},
        {"mandate_id": "m3", "customer_id": "c2", "payment_method_id": "pm2", "status": "active", "created_at": ts(2)},
        {"mandate_id": "m4", "customer_id": "c3", "payment_method_id": "pm3", "status": "expired",
         "created_at": ts(2)},
        {"mandate_id": "m5", "customer_id": "c4", "payment_method_id": "pm1", "status": "active", "created_at": ts(2)},
    ]
    wh = warehouse(spark, customers=[customer(f"c{i}") for i in range(1, 6)], payment_methods=methods,
                   mandates=mandates)
    got = reports.mandate_coverage(wh.stg_customers, wh.stg_payment_methods, wh.stg_mandates).collect()
    assert [(r["customer_type"], r["customer_count"], r["covered_customers"], r["coverage_percent"]) for r in got] == [
        ("individual", 5, 1, 20.0)]


def test_percentages_are_rounded_once(spark):
    rows = [(Decimal("50"), Decimal("1000001")), (Decimal("1234499.9999"), Decimal("10000000")),
            (Decimal("-1"), Decimal("8")), (Decimal("1"), Decimal("0")), (None, Decimal("1")), (Decimal("0"), Decimal("3"))]
    df = spark.createDataFrame(rows, "a decimal(38,9), b decimal(38,9)")
    assert [r[0] for r in df.select(pct("a", "b")).collect()] == [0.0, 12.34, -12.5, None, None, 0.0]
