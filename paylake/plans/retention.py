"""How long customers keep paying, by the month they started in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.columns import MONEY_TOTAL, pct, utc_date


def customer_retention(transactions: DataFrame, details: DataFrame) -> DataFrame:
    """Per starting month and month since: active customers and the net amount of their payments.

    Payments are summed per customer and month first. What remains per starting
    month is one entry for each later month, so filling the gaps costs nothing.
    """
    day = utc_date("created_at")
    dated = transactions.where("created_at IS NOT NULL").select(
        "transaction_id", "debtor_customer_id", (F.year(day) * 12 + F.month(day) - 1).alias("month"))
    net = F.coalesce(F.sum("net"), F.lit(0)).cast(MONEY_TOTAL).alias("net")
    monthly = dated.join(details.select("transaction_id", F.col("net_transaction_amount").alias("net")), "transaction_id").groupBy(
        "debtor_customer_id", "month").agg(net)
    started = F.min("month").over(Window.partitionBy("debtor_customer_id"))
    cells = monthly.withColumn("started", started).groupBy("started", "month").agg(F.count("*").alias("active"), net)
    cohorts = cells.groupBy("started").agg(
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("active", "net")))).alias("cells"), F.max("month").alias("last"))
    # One row per starting month is left, so one task can find the latest month of all.
    cohorts = cohorts.withColumn("last", F.max("last").over(Window.partitionBy(F.lit(0))))
    rows = cohorts.select("started", F.col("cells")[F.col("started")]["active"].alias("cohort_size"), "cells",
                          F.explode(F.sequence("started", "last")).alias("month"))
    cell = F.try_element_at("cells", "month")
    rows = rows.select(
        F.format_string("%04d-%02d", F.floor(F.col("started") / 12), F.col("started") % 12 + 1).alias("cohort_month"),
        (F.col("month") - F.col("started")).cast("long").alias("months_since"), "cohort_size",
        F.coalesce(cell["active"], F.lit(0)).alias("active_customers"), F.coalesce(cell["net"], F.lit(0)).cast(MONEY_TOTAL).alias("net_amount"))
    so_far = Window.partitionBy("cohort_month").orderBy("months_since")
    return rows.select("cohort_month", "months_since", "cohort_size", "active_customers",
                       pct("active_customers", "cohort_size").alias("retention_percent"), "net_amount",
                       F.sum("net_amount").over(so_far).cast(MONEY_TOTAL).alias("cumulative_net_amount"))


# Reference statement in DuckDB's dialect, used by the tests.
CUSTOMER_RETENTION_SQL = """
SELECT * FROM (
WITH paid AS (
  SELECT t.debtor_customer_id AS customer, date_trunc('month', t.created_at AT TIME ZONE 'UTC')::DATE AS month, d.net_transaction_amount AS net
  FROM stg_transactions t JOIN fact_transaction_details d USING (transaction_id) WHERE t.created_at IS NOT NULL
), started AS (SELECT customer, min(month) AS cohort FROM paid GROUP BY customer
), sizes AS (SELECT cohort, count(*) AS cohort_size FROM started GROUP BY cohort
), grid AS (
  SELECT cohort, cohort_size, unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM paid)) + 1)) AS months_since FROM sizes
), cells AS (
  SELECT cohort, date_diff('month', cohort, month) AS months_since, count(DISTINCT customer) AS active, sum(net) AS net
  FROM paid JOIN started USING (customer) GROUP BY ALL
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, months_since, cohort_size, coalesce(active, 0) AS active_customers,
       round(coalesce(active, 0) * 100.0 / cohort_size, 2)::DOUBLE AS retention_percent, coalesce(net, 0)::DECIMAL(38,9) AS net_amount,
       sum(coalesce(net, 0)) OVER (PARTITION BY cohort ORDER BY months_since)::DECIMAL(38,9) AS cumulative_net_amount
FROM grid LEFT JOIN cells USING (cohort, months_since))
"""
