"""Physical plans: no Python in the plans, hot keys collapse before the shuffle, filters reach the scan."""

from __future__ import annotations

import pytest

from paylake import jobs
from paylake.plans.warehouse import MODELS, Warehouse

from .conftest import AS_OF, data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
JOBS = ["stg_transactions", "stg_transaction_legs", "fact_transaction_details", "mart_customer_metrics",
        "kpi_summary", "transactions_in_context", "customer_activity", "check_relationships", "mask_contacts"]


def planned(spark, name):
    """A model as it is computed, or else the query of that name."""
    if name in MODELS:
        return Warehouse.from_location(spark, data_dir("sf0.01"), as_of=AS_OF).table(name)
    return getattr(jobs, name)(spark, data_dir("sf0.01"), as_of=AS_OF)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_cartesian_product(spark, name):
    text = plan(planned(spark, name))
    assert not any(node in text for node in PYTHON_NODES)
    assert "CartesianProduct" not in text


def formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("name", ["stg_transactions", "stg_transaction_legs", "stg_customers"])
def test_keep_first_limits_groups_before_the_shuffle(spark, name):
    text = formatted(spark, planned(spark, name))
    assert "WindowGroupLimit" in text and ", Partial" in text


def test_delete_filter_and_pruning_reach_the_scan(spark):
    formatted_plan = formatted(spark, planned(spark, "stg_customers"))
    assert "PushedFilters: [IsNull(_ab_cdc_deleted_at)]" in formatted_plan
    assert "address" not in formatted_plan.split("ReadSchema:")[1].split("\n")[0]


def test_calendar_broadcasts_only_when_its_bounds_keep_it_small(spark):
    from pyspark.sql import functions as F

    from paylake.operators.calendar import MAX_BROADCAST_DAYS, calendar_days, join_hint
    from paylake.plans.star import dim_date

    assert calendar_days("2024-01-01", "2025-12-31") == 731
    assert join_hint("2024-01-01", "2025-12-31") == "broadcast"
    assert join_hint("1000-01-01", "2999-12-31") == "merge"
    assert calendar_days("1000-01-01", "2999-12-31") > MAX_BROADCAST_DAYS

    facts = spark.range(100).select(F.date_format(F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast(
        "int")), "yyyyMMdd").alias("date_key"))
    small = facts.join(dim_date(spark).select("date_key", "calendar_date"), "date_key", "left")
    huge = facts.join(dim_date(spark, "1000-01-01", "2999-12-31").select("date_key", "calendar_date"), "date_key",
                      "left")
    assert "BroadcastHashJoin" in plan(small)
    assert "SortMergeJoin" in plan(huge) and "BroadcastHashJoin" not in plan(huge)


def static_plan(spark, df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def static_planning(spark):
    """Plans without adaptive re-planning or size-based broadcasts, so shuffles can be counted."""
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_ledger_uses_two_shuffles(spark, static_planning):
    text = static_plan(spark, planned(spark, "stg_transaction_legs"))
    assert text.count("Exchange hashpartitioning") == 2


def test_details_sum_children_before_their_shuffle(spark, static_planning):
    text = static_plan(spark, planned(spark, "fact_transaction_details"))
    joins = [line for line in text.splitlines() if "SortMergeJoin" in line and "LeftOuter" in line
             and "transaction_id" in line]
    assert len(joins) == 3
    # each child has a partial sum below its shuffle by transaction, so one hot transaction sends a row per task
    assert text.count("partial_sum(amount") == 3
    # only the two parties of a transaction are checked
    assert text.count("LeftSemi") == 2


@pytest.mark.parametrize("name", ["fact_transaction_details", "mart_transaction_metrics", "mart_customer_metrics",
                                  "mart_refund_dispute_metrics", "mart_fee_metrics", "kpi_summary", "volume_by_date",
                                  "volume_by_customer", "transaction_key_metrics", "customer_activity",
                                  "monthly_revenue", "net_transaction_impact", "fees_per_transaction"])
def test_payment_methods_are_read_only_where_needed(spark, name):
    assert "raw_payment_methods" not in " ".join(planned(spark, name).inputFiles())


def test_daily_metrics_do_not_read_long_texts(spark):
    assert "reference" not in formatted(spark, planned(spark, "mart_transaction_metrics")).replace("references", "")
