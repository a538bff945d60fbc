"""Hot keys: a merchant receiving most payments is split across tasks, and results stay whole.

Staged customers are read back from storage before they check the parties of
transactions, so both sides of each check are plain shuffles and adaptive
execution splits the merchant's partition.

The rows are made up for the test: one creditor receives two thirds of all
transactions, and one settlement transaction is replayed thousands of times.
"""

from __future__ import annotations

from paylake.plans.staging import stg_transactions
from paylake.plans.warehouse import Warehouse

from .rows import customer, raw, transaction, ts


def skewed_inputs(spark, n=6000):
    customers = raw(spark, "customers", [customer(f"c{i}") for i in range(200)] + [customer("merchant")])
    rows = [transaction(f"t{i}", debtor=f"c{i % 200}", creditor="merchant" if i % 3 else f"c{(i + 1) % 200}",
                        amount=1 + i % 7) for i in range(n)]
    rows += [transaction("settle", debtor="c1", creditor="merchant", amount=5, created_at=ts(2),
                         _airbyte_raw_id=f"replay-{k}") for k in range(3000)]
    return customers, raw(spark, "transactions", rows).repartition(8)


def test_hot_creditor_join_is_split_and_complete(spark):
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "8",
    }
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        raw_customers, raw_transactions = skewed_inputs(spark)
        wh = Warehouse.from_frames(spark, {"customers": raw_customers, "transactions": raw_transactions},
                                   materialize=("stg_customers",))
        staged = stg_transactions(raw_transactions, wh.table("stg_customers"))
        rows = staged.collect()
        plan = staged._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "skew=true" in plan
    assert len(rows) == 6001
    assert sum(1 for r in rows if r["creditor_customer_id"] == "merchant") == 4001


def test_hot_transaction_in_fees_is_split_and_complete(spark):
    from paylake.plans.staging import stg_fees

    conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "8",
    }
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        raw_customers, raw_transactions = skewed_inputs(spark, n=600)
        wh = Warehouse.from_frames(spark, {"customers": raw_customers, "transactions": raw_transactions},
                                   materialize=("stg_customers",))
        fees = [{"fee_id": f"f{i}", "transaction_id": "t1" if i % 3 else f"t{i % 600}", "amount": 1,
                 "fee_type": "service_fee", "created_at": ts(1)} for i in range(6000)]
        staged = stg_fees(raw(spark, "fees", fees).repartition(8), wh.table("stg_transactions"))
        rows = staged.collect()
        plan = staged._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "skew=true" in plan
    assert len(rows) == 6000
    assert sum(1 for r in rows if r["transaction_id"] == "t1") == 4000
