"""KPI marts over the star schema and the executive summary row.

Single-row marts are global aggregates; Spark computes them as partial
aggregates in every task and a final merge of one row per task, so they never
gather detail rows in one place. One-row results are combined with
``crossJoin``, which is a broadcast nested-loop join over one row per side.

The fixed calendar (``dim_date``) is bounded by its parameters (731 days by
default) and carries a broadcast hint up to a checked size; it is the only
detail table that is broadcast.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions import values as V
from paylake.functions.columns import (
    MONEY,
    MONEY_TOTAL,
    as_of_date,
    as_of_timestamp,
    count_where,
    exact_avg,
    money_difference,
    money_sum,
    pct,
    sum_where,
    utc_date,
)


def _calendar(dim_date: DataFrame, *columns: str) -> DataFrame:
    """Calendar columns by date key; the calendar's own hint picks the join strategy."""
    return dim_date.select("date_key", *columns)


def _status(name: str):
    return F.col("transaction_status") == F.lit(name)


def mart_transaction_metrics(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Daily volume, outcome counts and rates, one row per fact date key (NULL key included)."""
    completed = _status("COMPLETED")
    amount = F.col("transaction_amount")
    daily = facts.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        count_where(completed).alias("completed_transaction_count"),
        count_where(_status("FAILED")).alias("failed_transaction_count"),
        count_where(_status("PENDING")).alias("pending_transaction_count"),
        count_where(_status("CANCELLED")).alias("cancelled_transaction_count"),
        sum_where(completed, amount).alias("total_completed_amount"),
        money_sum(amount).alias("total_transaction_amount"),
        exact_avg(F.when(completed, amount)).alias("avg_completed_amount"),
        exact_avg(amount).alias("avg_transaction_amount"),
        F.min(amount).cast(MONEY_TOTAL).alias("min_transaction_amount"),
        F.max(amount).cast(MONEY_TOTAL).alias("max_transaction_amount"),
    )
    with_days = daily.join(_calendar(dim_date, "calendar_date", "year", "month", "quarter", "week"), "date_key", "left")
    return with_days.select(
        "date_key", "calendar_date", "year", "month", "quarter", "week",
        "transaction_count", "completed_transaction_count", "failed_transaction_count",
        "pending_transaction_count", "cancelled_transaction_count",
        "total_completed_amount", "total_transaction_amount", "avg_completed_amount", "avg_transaction_amount",
        "min_transaction_amount", "max_transaction_amount",
        pct("completed_transaction_count", "transaction_count").alias("transaction_success_rate"),
        pct("failed_transaction_count", "transaction_count").alias("transaction_failure_rate"),
        pct("pending_transaction_count", "transaction_count").alias("transaction_pending_rate"),
    )


def mart_customer_metrics(
    customers_dim: DataFrame, facts: DataFrame, details: DataFrame, dim_date: DataFrame, as_of: datetime
) -> DataFrame:
    """Lifetime value, payment counts and recency of each customer as debtor.

    Transactions are aggregated per debtor before meeting the customer
    dimension; partial aggregation absorbs heavy senders before the shuffle.
    """
    tx = facts.select("transaction_id", "debtor_customer_key", "transaction_amount", "transaction_status", "date_key")
    amounts = details.select("transaction_id", "refund_amount", "dispute_amount", "fee_amount",
                             "net_transaction_amount")
    enriched = tx.join(amounts, "transaction_id", "left").join(_calendar(dim_date, "calendar_date"), "date_key", "left")
    completed = _status("COMPLETED")
    amount = F.col("transaction_amount")
    per_debtor = enriched.groupBy(F.col("debtor_customer_key").alias("customer_key")).agg(
        F.count(F.lit(1)).alias("total_transactions_count"),
        count_where(completed).alias("completed_transactions_count"),
        count_where(_status("FAILED")).alias("failed_transactions_count"),
        money_sum(amount).alias("total_transaction_amount"),
        sum_where(completed, amount).alias("total_completed_amount"),
        exact_avg(F.when(completed, amount)).alias("avg_completed_transaction_amount"),
        exact_avg(amount).alias("avg_transaction_amount"),
        money_sum("refund_amount").alias("total_refund_amount"),
        money_sum("dispute_amount").alias("total_dispute_amount"),
        money_sum("fee_amount").alias("total_fee_amount"),
        money_sum(F.coalesce(F.col("net_transaction_amount"), F.lit(0))).alias("customer_lifetime_value"),
        F.max("calendar_date").alias("last_transaction_date"),
    )
    joined = customers_dim.join(per_debtor, "customer_key", "left")
    zero_money = F.lit(0).cast(MONEY_TOTAL)
    zero_count = F.lit(0).cast("long")
    days = F.datediff(F.lit(as_of_date(as_of)), F.col("last_transaction_date")).cast("long")
    return joined.select(
        "customer_key", "customer_id", "customer_type", "kyc_status", "is_kyc_verified",
        F.col("created_at").alias("customer_created_at"),
        F.coalesce("total_transactions_count", zero_count).alias("total_transactions_count"),
        F.coalesce("completed_transactions_count", zero_count).alias("completed_transactions_count"),
        F.coalesce("failed_transactions_count", zero_count).alias("failed_transactions_count"),
        "total_transaction_amount",
        F.coalesce("total_completed_amount", zero_money).alias("total_completed_amount"),
        "avg_completed_transaction_amount",
        "avg_transaction_amount",
        F.coalesce("total_refund_amount", zero_money).alias("total_refund_amount"),
        F.coalesce("total_dispute_amount", zero_money).alias("total_dispute_amount"),
        F.coalesce("total_fee_amount", zero_money).alias("total_fee_amount"),
        F.coalesce("customer_lifetime_value", zero_money).alias("customer_lifetime_value"),
        "last_transaction_date",
        days.alias("days_since_last_transaction"),
        F.coalesce(days <= 30, F.lit(False)).alias("is_active_customer_30d"),
        F.coalesce(days <= 90, F.lit(False)).alias("is_active_customer_90d"),
    )


def transaction_volume_totals(facts: DataFrame) -> DataFrame:
    """One row: N (transactions) and V (their amount total), the denominators of the risk marts."""
    return facts.agg(
        F.count("transaction_id").alias("_n"),
        money_sum("transaction_amount").alias("_v"),
    )


def _amount_stats(df: DataFrame, prefix: str, plural: str) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias(f"total_{plural}_count"),
        money_sum("amount").alias(f"total_{prefix}_amount"),
        exact_avg("amount").alias(f"avg_{prefix}_amount"),
        F.max("amount").cast(MONEY_TOTAL).alias(f"max_{prefix}_amount"),
        F.min("amount").cast(MONEY_TOTAL).alias(f"min_{prefix}_amount"),
    )


def mart_refund_dispute_metrics(facts: DataFrame, refunds: DataFrame, disputes: DataFrame) -> DataFrame:
    """One row of refund and dispute totals and rates. Rates count records, so they can exceed 100."""
    combined = (
        transaction_volume_totals(facts)
        .crossJoin(_amount_stats(refunds, "refund", "refunds"))
        .crossJoin(_amount_stats(disputes, "dispute", "disputes"))
    )
    return combined.select(
        "total_refunds_count", "total_refund_amount", "avg_refund_amount", "max_refund_amount", "min_refund_amount",
        "total_disputes_count", "total_dispute_amount", "avg_dispute_amount", "max_dispute_amount",
        "min_dispute_amount",
        pct("total_refunds_count", "_n").alias("refund_rate_percent"),
        pct("total_disputes_count", "_n").alias("dispute_rate_percent"),
        pct(F.col("total_refunds_count") + F.col("total_disputes_count"), "_n").alias("combined_risk_rate_percent"),
        pct("total_refund_amount", "_v").alias("refund_amount_percent_of_volume"),
        pct("total_dispute_amount", "_v").alias("dispute_amount_percent_of_volume"),
    )


def mart_fee_metrics(facts: DataFrame, fees: DataFrame) -> DataFrame:
    """One row of fee revenue, per fixed fee type, against transaction volume."""
    type_sums = {t.lower() + "s": sum_where(F.col("fee_type") == F.lit(t), "amount") for t in V.FEE_TYPES}
    fee_totals = fees.agg(
        money_sum("amount").alias("total_fees_collected"),
        F.count(F.lit(1)).alias("total_fee_records"),
        *[c.alias(name) for name, c in type_sums.items()],
    )
    combined = transaction_volume_totals(facts).crossJoin(fee_totals)
    per_tx = F.try_divide(F.col("total_fees_collected").cast(MONEY), F.when(F.col("_n") > 0, F.col("_n")).cast(
        "decimal(20,0)"))
    return combined.select(
        "total_fees_collected", "total_fee_records", *type_sums.keys(),
        F.round(per_tx, 2).cast("decimal(38,2)").alias("avg_fee_per_transaction"),
        pct("total_fees_collected", "_v").alias("fee_margin_percent"),
        pct("transaction_fees", "total_fees_collected").alias("transaction_fee_percent_of_total"),
        pct("service_fees", "total_fees_collected").alias("service_fee_percent_of_total"),
    )


def customer_payout_frequency(payouts_fact: DataFrame, customers_dim: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per recipient: payout count, total, average and the last payout date inside the calendar."""
    dated = payouts_fact.select("recipient_customer_key", "payout_amount", "date_key").join(
        _calendar(dim_date, "calendar_date"), "date_key", "left"
    )
    per_recipient = dated.groupBy("recipient_customer_key").agg(
        F.count(F.lit(1)).alias("customer_payout_count"),
        money_sum("payout_amount").alias("customer_total_payout_amount"),
        exact_avg("payout_amount").alias("customer_avg_payout_amount"),
        F.max("calendar_date").alias("customer_last_payout_date"),
    )
    dim = customers_dim.select("customer_key", "customer_id", "customer_type")
    joined = per_recipient.join(dim, per_recipient["recipient_customer_key"] == dim["customer_key"], "left")
    return joined.select(
        "customer_id", "customer_type", "customer_payout_count", "customer_total_payout_amount",
        "customer_avg_payout_amount", "customer_last_payout_date",
    )


def mart_payout_metrics(payouts_fact: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """One row of payout counts, amounts, success rates, execution delay and payouts per customer."""
    status = F.col("payout_status")
    amount = F.col("payout_amount")
    days = F.datediff(utc_date("executed_at"), utc_date("scheduled_at")).cast("long")
    overall = payouts_fact.withColumn("_days", days).agg(
        F.count(F.lit(1)).alias("total_payouts_count"),
        count_where(status == "COMPLETED").alias("completed_payouts_count"),
        count_where(status == "SCHEDULED").alias("scheduled_payouts_count"),
        count_where(status == "PROCESSING").alias("processing_payouts_count"),
        count_where(status == "FAILED").alias("failed_payouts_count"),
        count_where(status == "CANCELLED").alias("cancelled_payouts_count"),
        money_sum(amount).alias("total_payout_amount"),
        sum_where(status == "COMPLETED", amount).alias("completed_payout_amount"),
        sum_where(status.isin("SCHEDULED", "PROCESSING"), amount).alias("pending_payout_amount"),
        exact_avg(amount).alias("avg_payout_amount"),
        F.max(amount).cast(MONEY_TOTAL).alias("max_payout_amount"),
        F.min(amount).cast(MONEY_TOTAL).alias("min_payout_amount"),
        F.sum("_days").alias("_days_sum"),
        F.count("_days").alias("_days_n"),
        F.max("_days").alias("max_days_to_execute"),
        F.min("_days").alias("min_days_to_execute"),
    )
    # Count per recipient first (partial aggregation absorbs a hot recipient), then keep recipients found
    # in the dimension: one row per recipient meets the customer keys, not one per payout.
    per_recipient = payouts_fact.groupBy("recipient_customer_key").agg(F.count(F.lit(1)).alias("_payouts"))
    per_customer = per_recipient.join(
        customers_dim.select(F.col("customer_key").alias("recipient_customer_key")), "recipient_customer_key",
        "left_semi",
    )
    customers = per_customer.agg(
        F.count(F.lit(1)).alias("customers_with_payouts"), F.avg("_payouts").alias("avg_payouts_per_customer")
    )
    avg_days = F.try_divide(
        F.col("_days_sum").cast("decimal(20,0)"), F.when(F.col("_days_n") > 0, F.col("_days_n")).cast("decimal(20,0)")
    )
    return overall.crossJoin(customers).select(
        "total_payouts_count", "completed_payouts_count", "scheduled_payouts_count", "processing_payouts_count",
        "failed_payouts_count", "cancelled_payouts_count",
        "total_payout_amount", "completed_payout_amount", "pending_payout_amount", "avg_payout_amount",
        "max_payout_amount", "min_payout_amount",
        pct("completed_payouts_count", "total_payouts_count").alias("payout_success_rate"),
        pct("failed_payouts_count", "total_payouts_count").alias("payout_failure_rate"),
        F.round(avg_days, 2).cast("double").alias("avg_days_to_execute"),
        "max_days_to_execute", "min_days_to_execute",
        "customers_with_payouts", "avg_payouts_per_customer",
    )


def fees_per_transaction(facts: DataFrame, fees: DataFrame) -> DataFrame:
    """Each transaction with the total of its fees (0 when it has none)."""
    per_tx = fees.groupBy("transaction_id").agg(money_sum("amount").alias("_fees"))
    joined = facts.select("transaction_id", "transaction_amount").join(per_tx, "transaction_id", "left")
    return joined.select(
        "transaction_id", "transaction_amount",
        F.coalesce(F.col("_fees"), F.lit(0).cast(MONEY_TOTAL)).alias("total_fees_for_transaction"),
    )


def fee_type_breakdown(fees: DataFrame) -> DataFrame:
    """Count and amount statistics per cleaned fee type."""
    return fees.groupBy("fee_type").agg(
        F.count(F.lit(1)).alias("fee_count"),
        money_sum("amount").alias("fee_amount_total"),
        exact_avg("amount").alias("avg_fee_amount"),
        F.max("amount").cast(MONEY_TOTAL).alias("max_fee_amount"),
        F.min("amount").cast(MONEY_TOTAL).alias("min_fee_amount"),
    )


def dispute_reason_breakdown(disputes: DataFrame) -> DataFrame:
    """Dispute count, amount and share of all disputes per exact reason text."""
    per_reason = disputes.where(F.col("reason").isNotNull()).groupBy(F.col("reason").alias("dispute_reason")).agg(
        F.count(F.lit(1)).alias("dispute_count"), money_sum("amount").alias("dispute_amount")
    )
    total = disputes.agg(F.count(F.lit(1)).alias("_all"))
    return (
        per_reason.crossJoin(total)
        .select("dispute_reason", "dispute_count", "dispute_amount",
                pct("dispute_count", "_all").alias("reason_percentage"))
        .orderBy(F.col("dispute_count").desc(), F.col("dispute_reason"))
    )


def refund_reason_breakdown(refunds: DataFrame) -> DataFrame:
    """Refund count, amount and share of all refunds per exact reason text (NULL reasons left out)."""
    per_reason = refunds.where(F.col("reason").isNotNull()).groupBy(F.col("reason").alias("refund_reason")).agg(
        F.count(F.lit(1)).alias("refund_count"), money_sum("amount").alias("refund_amount")
    )
    total = refunds.agg(F.count(F.lit(1)).alias("_all"))
    return (
        per_reason.crossJoin(total)
        .select("refund_reason", "refund_count", "refund_amount",
                pct("refund_count", "_all").alias("reason_percentage"))
        .orderBy(F.col("refund_count").desc(), F.col("refund_reason"))
    )


def payout_delay_by_status(payouts_fact: DataFrame) -> DataFrame:
    """Per payout status: payouts, how many have both dates, and the average (2 places), min and max days
    from the scheduled to the executed UTC date."""
    days = F.datediff(utc_date("executed_at"), utc_date("scheduled_at")).cast("long")
    per_status = payouts_fact.withColumn("_days", days).groupBy("payout_status").agg(
        F.count(F.lit(1)).alias("payout_count"),
        F.count("_days").alias("timed_payouts"),
        F.sum("_days").alias("_days_sum"),
        F.min("_days").alias("min_days_to_execute"),
        F.max("_days").alias("max_days_to_execute"),
    )
    avg_days = F.try_divide(F.col("_days_sum").cast("decimal(20,0)"),
                            F.when(F.col("timed_payouts") > 0, F.col("timed_payouts")).cast("decimal(20,0)"))
    return per_status.select(
        "payout_status", "payout_count", "timed_payouts",
        F.round(avg_days, 2).cast("double").alias("avg_days_to_execute"),
        "min_days_to_execute", "max_days_to_execute",
    ).orderBy(F.col("payout_count").desc(), "payout_status")


def kpi_summary(
    daily: DataFrame,
    customer_metrics: DataFrame,
    risk: DataFrame,
    fee_metrics: DataFrame,
    payout_metrics: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """One executive row: the latest calendar day's volume with all-time customer, risk, fee and payout KPIs.

    Fees and refunds are all-time while the volume L is one day's, as in the
    published definition; with no transactions there is no latest day and the
    result has no rows.
    """
    latest = daily.orderBy(F.col("calendar_date").desc_nulls_last(), F.col("date_key").desc_nulls_last()).limit(1)
    latest = latest.select(
        "transaction_count", "completed_transaction_count", "failed_transaction_count", "pending_transaction_count",
        "total_transaction_amount", "avg_transaction_amount", "transaction_success_rate", "transaction_failure_rate",
    )
    customers = customer_metrics.agg(
        F.count(F.lit(1)).alias("total_customers"),
        count_where(F.col("is_active_customer_30d")).alias("active_customers_30d"),
        count_where(F.col("is_active_customer_90d")).alias("active_customers_90d"),
        count_where(F.col("is_kyc_verified")).alias("kyc_verified_customers"),
        count_where(F.col("total_transactions_count") == 0).alias("inactive_customers"),
        money_sum("customer_lifetime_value").alias("total_customer_lifetime_value"),
        exact_avg("customer_lifetime_value").alias("avg_customer_lifetime_value"),
    )
    risk = risk.select("total_refunds_count", "total_refund_amount", "refund_rate_percent", "total_disputes_count",
                       "total_dispute_amount", "dispute_rate_percent", "combined_risk_rate_percent")
    fees = fee_metrics.select("total_fees_collected", "fee_margin_percent", "avg_fee_per_transaction")
    payouts = payout_metrics.select("total_payouts_count", "completed_payouts_count", "payout_success_rate",
                                    "total_payout_amount", "avg_payout_amount", "pending_payout_amount",
                                    "avg_days_to_execute")
    row = latest.crossJoin(customers).crossJoin(risk).crossJoin(fees).crossJoin(payouts)
    volume = F.col("total_transaction_amount")
    n_customers = F.when(F.col("total_customers") > 0, F.col("total_customers")).cast("decimal(20,0)")
    return row.select(
        "*",
        pct("total_fees_collected", volume).alias("fee_to_transaction_ratio_percent"),
        pct("active_customers_30d", "total_customers").alias("customer_activation_rate_30d"),
        F.round(F.try_divide(volume.cast(MONEY), n_customers), 2).cast("decimal(38,2)").alias("revenue_per_customer"),
        F.round(F.try_divide(F.col("total_fees_collected").cast(MONEY), n_customers), 2).cast("decimal(38,2)").alias(
            "fee_revenue_per_customer"),
        pct(money_difference(volume, "total_refund_amount"), volume).alias("net_transaction_rate_percent"),
        as_of_timestamp(as_of).alias("report_generated_at"),
        F.lit(as_of_date(as_of)).alias("report_date"),
    )
