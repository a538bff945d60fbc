"""Each check operator finds planted faults in small made-up tables and passes clean ones."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from paylake.operators import checks
from paylake.plans import quality

from .conftest import data_dir
from .rows import customer, dec, transaction, warehouse


def test_null_counts_include_zeros(spark):
    df = spark.createDataFrame([("a", None), (None, None), ("c", "x")], "id string, v string")
    got = {r["column_name"]: r["failing_rows"] for r in checks.null_counts(df, "m", ["id", "v"]).collect()}
    assert got == {"id": 1, "v": 2}


def test_duplicate_keys_skip_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "id string")
    assert [(r["key_value"], r["occurrences"]) for r in checks.duplicate_keys(df, "m", "id").collect()] == [("a", 2)]


def test_values_outside_are_exact_and_skip_nulls(spark):
    df = spark.createDataFrame([("card",), ("Card",), ("card ",), (None,), ("wallet",), ("Card",)], "t string")
    got = sorted((r["value"], r["rows"]) for r in checks.values_outside(df, "m", "t", ["card", "wallet"]).collect())
    assert got == [("Card", 2), ("card ", 1)]
    flags = spark.createDataFrame([(True,), (False,), (False,)], "b boolean")
    assert [(r["value"], r["rows"]) for r in checks.values_outside(flags, "m", "b", ["true"]).collect()] == [
        ("false", 2)]


def test_orphans_count_rows_per_missing_value(spark):
    child = spark.createDataFrame([("p1",), ("p9",), ("p9",), (None,)], "fk string")
    parent = spark.createDataFrame([("p1",), ("p2",)], "pk string")
    got = [(r["value"], r["rows"]) for r in checks.orphans(child, "c", "fk", parent, "pk").collect()]
    assert got == [("p9", 2)]


def test_value_matches_self_transfers_and_missing_downstream(spark):
    df = spark.createDataFrame([("t1", "c1", "c1"), ("t2", "c1", "c2"), ("t3", None, None)],
                               "transaction_id string, debtor_customer_id string, creditor_customer_id string")
    assert [r["transaction_id"] for r in checks.self_transfers(df).collect()] == ["t1"]
    assert checks.value_matches(df, "m", "debtor_customer_id", "c1").first()["failing_rows"] == 2
    down = df.where(F.col("transaction_id") != "t2")
    assert [r["missing_id"] for r in checks.missing_downstream(df, down, "transaction_id", "m").collect()] == ["t2"]


def test_non_positive_and_duplicate_rate(spark):
    df = spark.createDataFrame([("a", 1), ("b", 0), ("c", -2), ("d", None), ("a", 5)], "id string, amount int")
    got = sorted(r["row_id"] for r in checks.non_positive(df, "m", F.col("id")).collect())
    assert got == ["b", "c"]
    rate = checks.duplicate_rate(df, "t", "id").first()
    assert (rate["rows"], rate["distinct_keys"], rate["exceeds_threshold"]) == (5, 4, True)
    assert abs(rate["duplicate_rate"] - 0.2) < 1e-12
    empty = checks.duplicate_rate(df.limit(0), "t", "id").first()
    assert (empty["rows"], empty["duplicate_rate"], empty["exceeds_threshold"]) == (0, 0.0, False)


def test_column_types_match_the_files(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    # made-up drifted files: amount stored as text in one table and missing in the other
    pq.write_table(pa.table({"transaction_id": ["t1"], "amount": ["12.50"]}), folder / "raw_transactions.parquet")
    pq.write_table(pa.table({"leg_id": ["l1"]}), folder / "raw_transaction_legs.parquet")
    got = {r["table_name"]: (r["actual_type"], r["is_numeric"]) for r in
           quality.check_column_types(spark, str(folder)).collect()}
    assert got == {"raw_transactions": ("string", False), "raw_transaction_legs": (None, False)}

    real = {r["table_name"]: (r["actual_type"], r["is_numeric"]) for r in
            quality.check_column_types(spark, data_dir("sf0.01")).collect()}
    for table in ("raw_transactions", "raw_transaction_legs"):
        arrow_type = pq.read_schema(f"{data_dir('sf0.01')}/{table}.parquet").field("amount").type
        assert real[table] == (f"decimal({arrow_type.precision},{arrow_type.scale})", True)


def planted(spark):
    """A made-up warehouse with a wrong net amount, a repeated and a missing key, and facts without a calendar date."""
    wh = warehouse(spark, customers=[customer("c1"), customer("c2")],
                   transactions=[transaction("t1"), transaction("t2", amount=7), transaction("t3", created_at=None)])
    details = wh.table("fact_transaction_details")
    wh.use_table("fact_transaction_details", details.withColumn(
        "net_transaction_amount", F.expr("net_transaction_amount - if(transaction_id = 't2', 0.02, 0.01)").cast("decimal(38,9)")))
    customers = wh.table("dim_customers")
    without_id = customers.limit(1).withColumn("customer_id", F.lit(None).cast("string"))
    wh.use_table("dim_customers", customers.union(customers.where("customer_id = 'c1'")).union(without_id).union(without_id))
    return wh


def test_a_wrong_net_amount_is_found(spark):
    found = quality.check_net_amount(planted(spark)).collect()
    assert [tuple(r) for r in found] == [("t2", dec("6.98"), dec(7), dec("-0.02"))]


def test_null_keys_fail_only_the_strict_checks(spark):
    wh = planted(spark)
    strict = {(r.check_kind, r.model, r.column_name): (r.null_rows, r.failures) for r in quality.check_strict_keys(wh).collect()}
    assert len(strict) == 23
    assert strict["unique", "dim_customers", "customer_id"] == (2, 2)  # c1, and NULL
    assert strict["relationships", "fact_transactions", "date_key"] == (1, 1)
    assert strict["unique", "dim_date", "date_key"] == strict["relationships", "fact_payouts", "date_key"] == (0, 0)
    assert [(r.column_name, r.key_value, r.occurrences) for r in quality.check_unique_keys(wh).collect()
            if r.column_name == "customer_id"] == [("customer_id", "c1", 2)]
    assert quality.check_relationships(wh).collect() == []


def test_only_failing_checks_look_for_their_rows(spark, tmp_path):
    wh = planted(spark)
    suspects = quality.suspect_checks(wh)
    assert suspects == {"unique__dim_customers__customer_id", "unique__dim_customers__customer_key",
                        "not_null__stg_transactions__created_at"}
    report = {r.check_name: r.failures for r in quality.quality_report(wh, str(tmp_path)).collect()}
    assert {name for name, failures in report.items() if failures} == suspects
    assert spark.read.parquet(f"{tmp_path}/unique__stg_fees__fee_id").count() == 0
