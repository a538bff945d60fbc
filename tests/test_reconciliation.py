"""Reconciliations on made-up rows: every outcome, NULL keys, and no fan-out."""

from __future__ import annotations

from paylake import jobs
from paylake.plans.reconciliation import _kept_rows, ledger_reconciliation, settlement_balances
from paylake.sources.schemas import RAW_DDL, table_name

from .rows import customer, dec, raw, transaction, ts


def test_every_outcome_of_a_raw_row(spark, tmp_path):
    repeated = transaction("t1", _airbyte_raw_id="same")
    leg = {"leg_id": "l", "transaction_id": "t1", "direction": "DEBIT", "amount": 5, "created_at": ts(1)}
    tables = {
        "customers": [customer("c1"), customer("c2"), customer("c2", created_at=ts(3)), customer("x", customer_type="samet"),
                      customer("y", customer_type=None), customer("c1", _ab_cdc_deleted_at="")],
        "transactions": [repeated, repeated, repeated, transaction("t2", amount=0), transaction("t3", debtor=None),
                         transaction("t4", creditor="x"), transaction("t5", amount=None), transaction("t6", "c1", "c1")],
        "fees": [{"fee_id": "f1", "transaction_id": "t1", "fee_type": "Testing", "amount": 1},
                 {"fee_id": "f2", "transaction_id": None, "fee_type": "card", "amount": 1},
                 {"fee_id": "f3", "transaction_id": "t5", "fee_type": "card", "amount": 1}],
        "transaction_legs": [leg, {**leg, "created_at": ts(2)}, {**leg, "direction": "CREDIT"}, {**leg, "direction": "Debit"},
                             {**leg, "amount": None}, {**leg, "transaction_id": None}, {**leg, "_ab_cdc_deleted_at": "x"},
                             {**leg, "transaction_id": None, "direction": "credit"}, {**leg, "transaction_id": "t2"}],
    }
    for entity in RAW_DDL:
        raw(spark, entity, tables.get(entity, [])).repartition(2).write.parquet(f"{tmp_path}/{table_name(entity)}.parquet")
    found = jobs.staging_reconciliation(spark, str(tmp_path), str(tmp_path / "quarantine")).collect()
    assert {(r.table_name.removeprefix("raw_"), r.outcome): r.row_count for r in found} == {
        ("customers", "staged"): 2, ("customers", "duplicate"): 1, ("customers", "rejected"): 2, ("customers", "deleted"): 1,
        ("transactions", "staged"): 2, ("transactions", "duplicate"): 2, ("transactions", "rejected"): 3, ("transactions", "orphan"): 1,
        ("fees", "rejected"): 1, ("fees", "orphan"): 1, ("fees", "staged"): 1,
        ("transaction_legs", "staged"): 4, ("transaction_legs", "duplicate"): 1, ("transaction_legs", "rejected"): 2,
        ("transaction_legs", "deleted"): 1, ("transaction_legs", "unbalanced"): 1}
    left_out = spark.read.parquet(f"{tmp_path}/quarantine/raw_transactions")
    assert sorted((r.transaction_id, r.outcome) for r in left_out.collect()) == [
        ("t1", "duplicate"), ("t1", "duplicate"), ("t2", "rejected"), ("t3", "rejected"), ("t4", "orphan"), ("t6", "rejected")]


def test_rows_are_told_apart_by_place_and_only_places_are_kept(spark, tmp_path):
    # Every third customer is a test row, and the last 50 repeat earlier ones.
    rows = [customer(f"c{n % 150}", customer_type="samet" if n % 3 == 0 else "individual", _airbyte_raw_id=f"{n:03}") for n in range(200)]
    for entity in RAW_DDL:
        raw(spark, entity, rows if entity == "customers" else []).coalesce(1).write.parquet(f"{tmp_path}/{table_name(entity)}.parquet")
    found = jobs.staging_reconciliation(spark, str(tmp_path), str(tmp_path / "quarantine")).collect()
    assert {r.outcome: r.row_count for r in found} == {"staged": 100, "rejected": 50, "duplicate": 50}
    left_out = spark.read.parquet(f"{tmp_path}/quarantine/raw_customers").collect()
    assert {(r._airbyte_raw_id, r.outcome) for r in left_out} == {
        (f"{n:03}", "duplicate" if n >= 150 else "rejected") for n in range(200) if n >= 150 or n % 3 == 0}
    kept = _kept_rows(raw(spark, "customers", rows).selectExpr("*", "_airbyte_raw_id AS _row"), "customers", {})
    assert kept.columns == ["customer_id", "_row", "outcome"]


def test_all_statuses_of_the_ledger(spark):
    paid = spark.createDataFrame([(t, dec(a)) for t, a in [("same", 10), ("near", "10.009"), ("off", "10.01"), ("unknown", None), ("only", 3)]],
                                 "transaction_id string, amount decimal(28,9)")
    legs = spark.createDataFrame([(t, dec(10), dec(10)) for t in ("same", "same", "near", "off", "unknown", "extra", None, None)],
                                 "transaction_id string, total_debit decimal(38,9), total_credit decimal(38,9)")
    found = {r.transaction_id: (r.reconciliation_status, r.difference) for r in ledger_reconciliation(paid, legs).collect()}
    assert found == {"same": ("MATCHED", dec(0)), "near": ("MATCHED", dec("0.009")), "off": ("AMOUNT_MISMATCH", dec("0.01")),
                     "unknown": ("AMOUNT_MISMATCH", None), "only": ("MISSING_IN_LEDGER", None),
                     "extra": ("MISSING_IN_TRANSACTIONS", None), None: ("MISSING_IN_TRANSACTIONS", None)}


def test_payments_and_payouts_do_not_repeat_each_other(spark):
    paid = spark.sql("""SELECT * FROM VALUES ('t1', 'c', 'usd', 'COMPLETED'), ('t2', 'c', 'USD', 'COMPLETED'), ('t3', 'c', NULL, 'COMPLETED'),
                        ('t4', 'c', 'USD', 'FAILED'), ('t5', 'd', ' USD', 'COMPLETED') AS t(transaction_id, creditor_customer_id, currency, status)""")
    details = spark.createDataFrame([("t1", dec(10)), ("t2", dec(5)), ("t3", dec(2)), ("t4", dec(99)), ("t5", None)],
                                    "transaction_id string, net_transaction_amount decimal(38,9)")
    payouts = spark.createDataFrame([("c", "Usd", "COMPLETED", dec(20)), ("c", "USD", "SCHEDULED", dec(1)), ("c", "USD", "PROCESSING", dec(2)),
                                     ("c", None, "COMPLETED", None), ("c", "EUR", "FAILED", dec(7)), ("e", "EUR", "PROCESSING", dec(4))],
                                    "recipient_customer_id string, currency string, status string, amount decimal(28,9)")
    found = {(r[0], r[1]): tuple(map(int, r[2:])) for r in settlement_balances(paid, details, payouts).collect()}
    assert found == {("c", "USD"): (15, 20, 3, -8), ("c", None): (2, 0, 0, 2), ("d", " USD"): (0, 0, 0, 0), ("e", "EUR"): (0, 0, 4, -4)}
