"""Properties over the sample tables: replays and partitioning do not change results; totals reconcile."""

from __future__ import annotations

from pyspark.sql import functions as F

from paylake.plans.warehouse import Warehouse
from paylake.sources.raw import read_raw
from paylake.sources.schemas import RAW_DDL

from .conftest import AS_OF, data_dir

CHECKED = ["stg_customers", "stg_transactions", "stg_transaction_legs", "stg_fees", "fact_transaction_details",
           "mart_customer_metrics"]


def frames(spark, transform):
    loc = data_dir("sf0.001")
    return {e: transform(read_raw(spark, loc, e)) for e in RAW_DDL}


def collected(wh, name):
    return sorted(map(tuple, wh.table(name).collect()), key=str)


def test_replayed_rows_and_partitioning_change_nothing(spark):
    base = Warehouse.from_frames(spark, frames(spark, lambda df: df), as_of=AS_OF)
    replayed = Warehouse.from_frames(spark, frames(spark, lambda df: df.unionByName(df).repartition(13)), as_of=AS_OF)
    single = Warehouse.from_frames(spark, frames(spark, lambda df: df.coalesce(1)), as_of=AS_OF)
    for name in CHECKED:
        expected = collected(base, name)
        assert expected, name
        assert collected(replayed, name) == expected, name
        assert collected(single, name) == expected, name


def test_totals_reconcile(spark):
    wh = Warehouse.from_location(spark, data_dir("sf0.01"), as_of=AS_OF)
    assert wh.fact_transaction_details.count() == wh.fact_transactions.count() == wh.stg_transactions.count()
    daily = wh.mart_transaction_metrics.agg(F.sum("transaction_count"), F.sum("total_transaction_amount")).first()
    facts = wh.fact_transactions.agg(F.count(F.lit(1)), F.sum("transaction_amount")).first()
    assert tuple(daily) == tuple(facts)
    clv = wh.mart_customer_metrics.agg(F.sum("customer_lifetime_value")).first()[0]
    net = wh.fact_transaction_details.agg(F.sum(F.coalesce("net_transaction_amount", F.lit(0)))).first()[0]
    assert clv == net
