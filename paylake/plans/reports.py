"""Analytical reports over staged tables and the star schema.

Reports that join a large fact to a dimension aggregate the fact first
(partial aggregation runs before the shuffle), so the join and the shuffle
carry one row per key instead of one per transaction. The calendar is the only
broadcast side, and only when its bounds keep it small. Sorting is for presentation
and happens last.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.functions.columns import (
    MONEY_TOTAL,
    as_of_date,
    as_of_timestamp,
    exact_avg,
    money_difference,
    money_sum,
    pct,
    utc_date,
)
from paylake.operators.joins import left_lookup

# ---------------------------------------------------------------- helpers


def _calendar(dim_date: DataFrame, *columns: str) -> DataFrame:
    """Calendar columns by date key; the calendar's own hint picks the join strategy."""
    return dim_date.select("date_key", *columns)


def _share(part: str, whole: str) -> Column:
    """part / whole * 100 as an unrounded double, NULL when whole is 0 or NULL."""
    w = F.col(whole).cast("double")
    return F.try_divide(F.col(part).cast("double"), F.when(w != 0, w)) * F.lit(100.0)


def _partial_totals(df: DataFrame, keys: list[str], amount: str) -> DataFrame:
    """Rows, non-NULL amount count and amount sum per key, for a later exact average."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"), F.count(amount).alias("_n"), F.sum(amount).cast(MONEY_TOTAL).alias("_sum")
    )


def _merge_totals(df: DataFrame, keys: list[str], count_name: str, sum_name: str, avg_name: str) -> DataFrame:
    """Combine partial totals per key: row count, amount sum and exact average (9 places)."""
    merged = df.groupBy(*keys).agg(
        F.sum("_rows").cast("long").alias(count_name), F.sum("_n").alias("_n"), F.sum("_sum").cast(MONEY_TOTAL).alias(
            sum_name)
    )
    avg = (F.col(sum_name) / F.when(F.col("_n") > 0, F.col("_n")).cast("decimal(20,0)")).cast(MONEY_TOTAL)
    return merged.withColumn(avg_name, avg).drop("_n")


def _count_stats(df: DataFrame, key: str, count_name: str, amount: str, sum_name: str, avg_name: str | None):
    aggs = [F.count(F.lit(1)).alias(count_name), money_sum(amount).alias(sum_name)]
    if avg_name:
        aggs.append(exact_avg(amount).alias(avg_name))
    return df.groupBy(key).agg(*aggs)


# ---------------------------------------------------------------- staged customers and methods


def customer_list(customers: DataFrame) -> DataFrame:
    """All staged customers, newest first."""
    return customers.orderBy(F.col("created_at").desc_nulls_last(), "customer_id")


def customers_by_type(customers: DataFrame) -> DataFrame:
    """Staged customers per exact customer type, largest group first."""
    return customers.groupBy("customer_type").agg(F.count(F.lit(1)).alias("customer_count")).orderBy(
        F.col("customer_count").desc(), "customer_type")


def customers_by_kyc(customers: DataFrame) -> DataFrame:
    """Staged customers per standard KYC status, largest group first."""
    return customers.groupBy("kyc_status").agg(F.count(F.lit(1)).alias("customer_count")).orderBy(
        F.col("customer_count").desc(), "kyc_status")


def unverified_customers(customers: DataFrame) -> DataFrame:
    """Customers whose KYC is not VERIFIED, oldest first."""
    return (
        customers.where(~F.coalesce(F.col("kyc_status") == "VERIFIED", F.lit(False)))
        .orderBy(F.col("created_at").asc_nulls_first(), "customer_id")
        .select("customer_id", "email", "kyc_status")
    )


def methods_by_customer(methods: DataFrame) -> DataFrame:
    """Staged payment methods grouped by owner, oldest first within each owner."""
    return methods.select("customer_id", "payment_method_id", "method_type", "is_default", "created_at").orderBy(
        "customer_id", "created_at", "payment_method_id")


def methods_by_type(methods: DataFrame) -> DataFrame:
    """Staged payment methods per normalised type (NULL is one group), largest first."""
    return methods.groupBy("method_type").agg(F.count(F.lit(1)).alias("method_count")).orderBy(
        F.col("method_count").desc(), "method_type")


def default_methods(methods: DataFrame) -> DataFrame:
    """Payment methods flagged as their customer's default."""
    return methods.where(F.col("is_default")).select("customer_id", "payment_method_id", "method_type")


# ---------------------------------------------------------------- staged transactions


def transaction_list(transactions: DataFrame) -> DataFrame:
    """Staged transactions, newest first."""
    return transactions.select(
        "transaction_id", "debtor_customer_id", "creditor_customer_id", "amount", "currency", "status", "created_at"
    ).orderBy(F.col("created_at").desc_nulls_last(), "transaction_id")


def transactions_by_status(transactions: DataFrame) -> DataFrame:
    """Count, total and exact average amount per standard status, most frequent first."""
    return _count_stats(transactions, "status", "transaction_count", "amount", "total_amount", "avg_amount").orderBy(
        F.col("transaction_count").desc(), "status")


def transaction_volume(transactions: DataFrame) -> DataFrame:
    """One row of overall count and amount statistics."""
    return transactions.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        money_sum("amount").alias("total_amount"),
        exact_avg("amount").alias("avg_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )


def transactions_by_debtor(transactions: DataFrame) -> DataFrame:
    """Payments sent per debtor, largest senders first."""
    return _count_stats(
        transactions, "debtor_customer_id", "transaction_count", "amount", "total_sent", "avg_sent"
    ).orderBy(F.col("total_sent").desc_nulls_last(), "debtor_customer_id")


# ---------------------------------------------------------------- ledger


def ledger_structure(legs: DataFrame) -> DataFrame:
    """Ledger rows per transaction, direction and amount with the balance totals."""
    keys = ["transaction_id", "direction", "amount", "total_debit", "total_credit", "is_balanced"]
    return legs.groupBy(*keys).agg(F.count(F.lit(1)).alias("leg_count")).orderBy("transaction_id", "direction",
                                                                                  "amount")


def ledger_balance_status(legs: DataFrame) -> DataFrame:
    """Per transaction: totals, their absolute difference and BALANCED/UNBALANCED."""
    per_tx = legs.groupBy("transaction_id").agg(
        F.max("total_debit").alias("total_debit"), F.max("total_credit").alias("total_credit")
    )
    return per_tx.select(
        "transaction_id", "total_debit", "total_credit",
        F.abs(money_difference("total_debit", "total_credit")).alias("difference"),
        F.when(F.col("total_debit") == F.col("total_credit"), "BALANCED").otherwise("UNBALANCED").alias(
            "accounting_status"),
    ).orderBy(F.col("difference").desc(), "transaction_id")


def ledger_leg_anomalies(legs: DataFrame) -> DataFrame:
    """Ledger transactions without exactly two directions or two rows."""
    per_tx = legs.groupBy("transaction_id").agg(
        F.count_distinct("direction").alias("direction_count"), F.count(F.lit(1)).alias("total_legs")
    )
    return per_tx.where((F.col("direction_count") != 2) | (F.col("total_legs") != 2))


def ledger_currency_exposure(legs: DataFrame) -> DataFrame:
    """Ledger volume per currency and direction: transactions, rows and amount, unconverted."""
    return legs.groupBy("currency", "direction").agg(
        F.count_distinct("transaction_id").alias("transaction_count"),
        F.count(F.lit(1)).alias("ledger_rows"),
        money_sum("amount").alias("total_amount"),
    ).orderBy(F.col("currency").asc_nulls_first(), "direction")


# ---------------------------------------------------------------- mandates


def mandates_by_status(mandates: DataFrame) -> DataFrame:
    """Staged mandates per standard status, with the number of distinct customers holding them."""
    return mandates.groupBy("status").agg(
        F.count(F.lit(1)).alias("mandate_count"), F.count_distinct("customer_id").alias("customer_count")
    ).orderBy(F.col("mandate_count").desc(), "status")


def mandate_coverage(customers: DataFrame, methods: DataFrame, mandates: DataFrame) -> DataFrame:
    """Per customer type: customers, and how many hold an active mandate on their own default method.

    Covered customers are found once (active mandates meeting default
    methods by method and owner, then deduplicated) before they meet the
    customers, so a customer with many mandates counts once.
    """
    defaults = methods.where(F.col("is_default")).select(
        F.col("payment_method_id").alias("_pm"), F.col("customer_id").alias("_owner"))
    active = mandates.where(F.col("status") == "ACTIVE").select("customer_id", "payment_method_id")
    covered = active.join(
        defaults, (active["payment_method_id"] == defaults["_pm"]) & (active["customer_id"] == defaults["_owner"]),
        "left_semi",
    ).select("customer_id").distinct().withColumn("_covered", F.lit(True))
    flagged = customers.select("customer_id", "customer_type").join(covered, "customer_id", "left")
    per_type = flagged.groupBy("customer_type").agg(
        F.count(F.lit(1)).alias("customer_count"), F.count_if(F.col("_covered")).alias("covered_customers"))
    return per_type.select(
        "customer_type", "customer_count", "covered_customers",
        pct("covered_customers", "customer_count").alias("coverage_percent"),
    ).orderBy(F.col("customer_count").desc(), "customer_type")


# ---------------------------------------------------------------- refunds, disputes, fees


def refund_list(refunds: DataFrame) -> DataFrame:
    """Staged refunds, newest first."""
    return refunds.drop("updated_at").orderBy(F.col("created_at").desc_nulls_last(), "refund_id")


def refund_stats(refunds: DataFrame) -> DataFrame:
    """One row: refund count, total and exact average amount."""
    return refunds.agg(
        F.count(F.lit(1)).alias("total_refunds"),
        money_sum("amount").alias("total_refund_amount"),
        exact_avg("amount").alias("avg_refund_amount"),
    )


def refunds_by_status(refunds: DataFrame) -> DataFrame:
    """Refund count and amount per status, most frequent first."""
    return _count_stats(refunds, "status", "refund_count", "amount", "total_amount", None).orderBy(
        F.col("refund_count").desc(), "status")


def dispute_list(disputes: DataFrame) -> DataFrame:
    """Staged disputes, newest first."""
    return disputes.drop("updated_at").orderBy(F.col("created_at").desc_nulls_last(), "dispute_id")


def dispute_stats(disputes: DataFrame) -> DataFrame:
    """One row: dispute count, total and exact average amount."""
    return disputes.agg(
        F.count(F.lit(1)).alias("total_disputes"),
        money_sum("amount").alias("total_dispute_amount"),
        exact_avg("amount").alias("avg_dispute_amount"),
    )


def disputes_by_status(disputes: DataFrame) -> DataFrame:
    """Dispute count and amount per status, most frequent first."""
    return _count_stats(disputes, "status", "dispute_count", "amount", "total_amount", None).orderBy(
        F.col("dispute_count").desc(), "status")


def fee_list(fees: DataFrame) -> DataFrame:
    """Staged fees, newest first."""
    return fees.orderBy(F.col("created_at").desc_nulls_last(), "fee_id")


def fee_stats(fees: DataFrame) -> DataFrame:
    """One row: fee count (not money), total and exact average amount."""
    return fees.agg(
        F.count(F.lit(1)).alias("total_fees"),
        money_sum("amount").alias("total_fee_amount"),
        exact_avg("amount").alias("avg_fee_amount"),
    )


def fees_by_type(fees: DataFrame) -> DataFrame:
    """Fee count, total and exact average per upper-cased fee type, largest total first."""
    return _count_stats(fees, "fee_type", "fee_count", "amount", "total_amount", "avg_amount").orderBy(
        F.col("total_amount").desc_nulls_last(), "fee_type")


# ---------------------------------------------------------------- dimensions


def customer_dimension_list(customers_dim: DataFrame) -> DataFrame:
    """The customer dimension, newest first."""
    return customers_dim.orderBy(F.col("created_at").desc_nulls_last(), "customer_id")


def active_customers(customers_dim: DataFrame) -> DataFrame:
    """Customers whose profile changed within 90 days of the as-of time."""
    return customers_dim.where(F.col("is_active")).select("customer_id", "customer_type", "email",
                                                          "kyc_status").orderBy("customer_id")


def verified_customers(customers_dim: DataFrame) -> DataFrame:
    """Customers with verified KYC."""
    return customers_dim.where(F.col("is_kyc_verified")).select("customer_id", "customer_type", "email").orderBy(
        "customer_id")


def methods_with_customer(methods_dim: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Payment methods with their owner's type and email."""
    owners = customers_dim.select(F.col("customer_key").alias("_owner_key"), "customer_type", "email")
    joined = methods_dim.join(owners, methods_dim["customer_key"] == owners["_owner_key"], "left")
    return joined.orderBy("customer_id", "created_at", "payment_method_id").select(
        "payment_method_key", "payment_method_id", "customer_id", "method_type", "is_default", "customer_type",
        "email",
    )


def default_methods_dim(methods_dim: DataFrame) -> DataFrame:
    """Default payment methods, read from the dimension."""
    return default_methods(methods_dim)


def calendar_year(dim_date: DataFrame, year: int = 2025) -> DataFrame:
    """The calendar days of one year."""
    return dim_date.where(F.col("year") == year).select(
        "date_key", "calendar_date", "year", "month", "day", "quarter", "day_name", "month_name", "is_weekend"
    ).orderBy("calendar_date")


def calendar_weekdays(dim_date: DataFrame) -> DataFrame:
    """The calendar's Monday-to-Friday days."""
    return dim_date.where(~F.col("is_weekend")).select("date_key", "calendar_date", "day_name").orderBy(
        "calendar_date")


def calendar_weekends(dim_date: DataFrame) -> DataFrame:
    """The calendar's Saturdays and Sundays."""
    return dim_date.where(F.col("is_weekend")).select("date_key", "calendar_date", "day_name").orderBy(
        "calendar_date")


# ---------------------------------------------------------------- transaction fact


def transactions_in_context(
    facts: DataFrame, dim_date: DataFrame, customers_dim: DataFrame, methods_dim: DataFrame
) -> DataFrame:
    """Transactions with calendar date, party ids and method type resolved through the star."""
    debtors = customers_dim.select(F.col("customer_key").alias("_dk"), F.col("customer_id").alias("debtor_id"))
    creditors = customers_dim.select(F.col("customer_key").alias("_ck"), F.col("customer_id").alias("creditor_id"))
    with_method = left_lookup(facts, methods_dim, "payment_method_key", "payment_method_key", ["method_type"],
                              row_key="transaction_id")
    joined = (
        with_method.join(_calendar(dim_date, "calendar_date"), "date_key", "left")
        .join(debtors, with_method["debtor_customer_key"] == debtors["_dk"], "left")
        .join(creditors, with_method["creditor_customer_key"] == creditors["_ck"], "left")
    )
    return joined.orderBy(F.col("calendar_date").desc_nulls_last(), "transaction_id").select(
        "transaction_key", "transaction_id", "calendar_date", "debtor_id", "creditor_id", "method_type",
        "transaction_amount", "currency", "transaction_status",
    )


def volume_by_date(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Daily count, total and exact average; days outside the calendar share one NULL row."""
    per_key = _partial_totals(facts, ["date_key"], "transaction_amount")
    dated = per_key.join(_calendar(dim_date, "calendar_date", "day_name"), "date_key", "left")
    merged = _merge_totals(dated, ["calendar_date", "day_name"], "transaction_count", "total_amount", "avg_amount")
    return merged.orderBy(F.col("calendar_date").desc_nulls_last()).select(
        "calendar_date", "day_name", "transaction_count", "total_amount", "avg_amount")


def volume_by_method(facts: DataFrame, methods_dim: DataFrame) -> DataFrame:
    """Count, total and exact average per method type; no method and NULL type share the NULL group."""
    per_key = _partial_totals(facts, ["payment_method_key"], "transaction_amount")
    methods = methods_dim.select(F.col("payment_method_key").alias("_pk"), "method_type")
    typed = per_key.join(methods, per_key["payment_method_key"] == methods["_pk"], "left")
    merged = _merge_totals(typed, ["method_type"], "transaction_count", "total_amount", "avg_amount")
    return merged.orderBy(F.col("total_amount").desc_nulls_last(), "method_type").select(
        "method_type", "transaction_count", "total_amount", "avg_amount")


def volume_by_customer(facts: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Amount sent per debtor through the star schema, largest senders first."""
    per_key = _count_stats(facts, "debtor_customer_key", "transaction_count", "transaction_amount", "total_sent",
                           "avg_sent")
    dim = customers_dim.select("customer_key", "customer_id", "customer_type")
    joined = per_key.join(dim, per_key["debtor_customer_key"] == dim["customer_key"], "left")
    return joined.orderBy(F.col("total_sent").desc_nulls_last(), "customer_id").select(
        "customer_id", "customer_type", "transaction_count", "total_sent", "avg_sent")


def transaction_key_metrics(facts: DataFrame) -> DataFrame:
    """One row of headline statistics of the transaction fact."""
    return facts.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        money_sum("transaction_amount").alias("total_volume"),
        exact_avg("transaction_amount").alias("avg_transaction"),
        F.min("transaction_amount").alias("min_transaction"),
        F.max("transaction_amount").alias("max_transaction"),
    )


# ---------------------------------------------------------------- transaction details


def transaction_detail_list(details: DataFrame) -> DataFrame:
    """Per-transaction totals, by transaction id."""
    return details.drop("transaction_key").orderBy("transaction_id")


def transactions_with_refunds(details: DataFrame) -> DataFrame:
    """Refunded transactions with the refunded share of the amount and the net amount."""
    return details.where(F.col("refund_amount") > 0).select(
        "transaction_id", "transaction_amount", "refund_amount",
        _share("refund_amount", "transaction_amount").alias("refund_percentage"), "net_transaction_amount",
    ).orderBy(F.col("refund_amount").desc(), "transaction_id")


def transactions_with_disputes(details: DataFrame) -> DataFrame:
    """Disputed transactions with the disputed share of the amount."""
    return details.where(F.col("dispute_amount") > 0).select(
        "transaction_id", "transaction_amount", "dispute_amount",
        _share("dispute_amount", "transaction_amount").alias("dispute_percentage"),
    ).orderBy(F.col("dispute_amount").desc(), "transaction_id")


def transactions_with_fees(details: DataFrame) -> DataFrame:
    """Transactions that carried fees, with the fee share of the amount and the net amount."""
    return details.where(F.col("fee_amount") > 0).select(
        "transaction_id", "transaction_amount", "fee_amount",
        _share("fee_amount", "transaction_amount").alias("fee_percentage"), "net_transaction_amount",
    ).orderBy(F.col("fee_amount").desc(), "transaction_id")


def net_transaction_impact(details: DataFrame) -> DataFrame:
    """One row: gross volume, refunds, fees, net amount and refund and fee rates."""
    totals = details.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        money_sum("transaction_amount").alias("gross_amount"),
        money_sum("refund_amount").alias("total_refunds"),
        money_sum("fee_amount").alias("total_fees"),
        money_sum("net_transaction_amount").alias("net_amount"),
    )
    return totals.select(
        "*", _share("total_refunds", "gross_amount").alias("refund_rate"),
        _share("total_fees", "gross_amount").alias("fee_rate"),
    )


def monthly_revenue(details: DataFrame, facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly gross revenue, refunds, fees and net revenue; days outside the calendar share one row.

    Each detail row meets its fact row by transaction id (the transaction key
    is a function of it and both are unique), which is how the detail table is
    already partitioned, so the fact is not shuffled again.
    """
    dated = details.join(facts.select("transaction_id", "date_key"), "transaction_id", "left")
    per_day = dated.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("_rows"),
        money_sum("transaction_amount").alias("_gross"),
        money_sum("refund_amount").alias("_refunds"),
        money_sum("fee_amount").alias("_fees"),
        money_sum("net_transaction_amount").alias("_net"),
    )
    months = per_day.join(_calendar(dim_date, "year", "month", "month_name"), "date_key", "left")
    merged = months.groupBy("year", "month", "month_name").agg(
        F.sum("_rows").cast("long").alias("transaction_count"),
        money_sum("_gross").alias("gross_revenue"),
        money_sum("_refunds").alias("refunds"),
        money_sum("_fees").alias("fees"),
        money_sum("_net").alias("net_revenue"),
    )
    return merged.orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())


# ---------------------------------------------------------------- payouts


def payouts_in_context(payouts_fact: DataFrame, dim_date: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Payouts with creation date and recipient details resolved through the star."""
    recipients = customers_dim.select(F.col("customer_key").alias("_rk"), "customer_id", "customer_type")
    joined = payouts_fact.join(_calendar(dim_date, "calendar_date"), "date_key", "left").join(
        recipients, payouts_fact["recipient_customer_key"] == recipients["_rk"], "left")
    return joined.orderBy(F.col("calendar_date").desc_nulls_last(), "payout_id").select(
        "payout_key", "payout_id", "calendar_date", "customer_id", "customer_type", "payout_amount", "currency",
        "payout_status", "scheduled_at", "executed_at",
    )


def payouts_by_date(payouts_fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Daily payout count, total and exact average by creation date; outside days share one NULL row."""
    per_key = _partial_totals(payouts_fact, ["date_key"], "payout_amount")
    dated = per_key.join(_calendar(dim_date, "calendar_date"), "date_key", "left")
    merged = _merge_totals(dated, ["calendar_date"], "payout_count", "total_payout", "avg_payout")
    return merged.orderBy(F.col("calendar_date").desc_nulls_last()).select(
        "calendar_date", "payout_count", "total_payout", "avg_payout")


def payouts_by_customer(payouts_fact: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Payout count, total and exact average per recipient, largest first."""
    per_key = _count_stats(payouts_fact, "recipient_customer_key", "payout_count", "payout_amount", "total_payout",
                           "avg_payout")
    dim = customers_dim.select("customer_key", "customer_id", "customer_type")
    joined = per_key.join(dim, per_key["recipient_customer_key"] == dim["customer_key"], "left")
    return joined.orderBy(F.col("total_payout").desc_nulls_last(), "customer_id").select(
        "customer_id", "customer_type", "payout_count", "total_payout", "avg_payout")


def payouts_by_status(payouts_fact: DataFrame) -> DataFrame:
    """Payout count and amount per standard status, most frequent first."""
    return _count_stats(payouts_fact, "payout_status", "payout_count", "payout_amount", "total_amount",
                        None).orderBy(F.col("payout_count").desc(), "payout_status")


# ---------------------------------------------------------------- customers across facts


def customer_activity(
    customers_dim: DataFrame, facts: DataFrame, payouts_fact: DataFrame, fanout: bool = False
) -> DataFrame:
    """Per customer: payments sent and payouts received, as true totals.

    Each fact is aggregated per customer before the join, so no row is
    multiplied. ``fanout=True`` reproduces the totals of joining both facts
    row by row: each sum is multiplied by the other side's count when that
    count is at least 1.
    """
    sent = facts.groupBy(F.col("debtor_customer_key").alias("customer_key")).agg(
        F.count(F.lit(1)).alias("transaction_count"), money_sum("transaction_amount").alias("total_sent")
    )
    received = payouts_fact.groupBy(F.col("recipient_customer_key").alias("customer_key")).agg(
        F.count(F.lit(1)).alias("payout_count"), money_sum("payout_amount").alias("total_payouts")
    )
    joined = customers_dim.select("customer_key", "customer_id", "customer_type", "kyc_status", "is_active").join(
        sent, "customer_key", "left").join(received, "customer_key", "left")
    tx_count = F.coalesce(F.col("transaction_count"), F.lit(0).cast("long"))
    po_count = F.coalesce(F.col("payout_count"), F.lit(0).cast("long"))
    total_sent, total_payouts = F.col("total_sent"), F.col("total_payouts")
    if fanout:
        total_sent = (total_sent * F.greatest(po_count, F.lit(1)).cast("decimal(20,0)")).cast(MONEY_TOTAL)
        total_payouts = (total_payouts * F.greatest(tx_count, F.lit(1)).cast("decimal(20,0)")).cast(MONEY_TOTAL)
    return joined.select(
        "customer_id", "customer_type", "kyc_status", "is_active",
        tx_count.alias("transaction_count"), total_sent.alias("total_sent"),
        po_count.alias("payout_count"), total_payouts.alias("total_payouts"),
    ).orderBy(F.col("total_sent").desc_nulls_last(), "customer_id")


def customer_key_metrics(customers_dim: DataFrame) -> DataFrame:
    """One row: customers, active customers and KYC-verified customers."""
    return customers_dim.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("is_active")).alias("active_customers"),
        F.count_if(F.col("is_kyc_verified")).alias("verified_customers"),
    )


def method_key_metrics(methods_dim: DataFrame) -> DataFrame:
    """One row: payment methods, customers holding one, and default methods."""
    return methods_dim.agg(
        F.count(F.lit(1)).alias("total_methods"),
        F.count_distinct("customer_key").alias("customers_with_methods"),
        F.count_if(F.col("is_default")).alias("default_methods"),
    )


def mandate_expiry_outlook(mandates: DataFrame, terms: DataFrame, as_of: datetime) -> DataFrame:
    """Mandates per status and age in calendar months, with how many have expired or soon will.

    A mandate expires when the latest of its terms does; terms without an end
    don't count. Mandates that no term ends are counted as having no expiry.
    """
    expiry = terms.where(F.col("expires_at").isNotNull()).groupBy("mandate_id").agg(
        F.max("expires_at").alias("expires_at"))
    created, now, ends = utc_date("created_at"), as_of_timestamp(as_of), F.col("expires_at")
    today = as_of_date(as_of)
    age = F.lit(12 * today.year + today.month) - (12 * F.year(created) + F.month(created))

    def due_within(days: int) -> Column:
        return F.count_if(ends.between(now, as_of_timestamp(as_of + timedelta(days=days))))

    return mandates.join(expiry, "mandate_id", "left").groupBy("status", age.cast("long").alias("age_months")).agg(
        F.count(F.lit(1)).alias("mandate_count"),
        F.count_if(ends < now).alias("expired_count"),
        due_within(30).alias("due_30d_count"),
        due_within(90).alias("due_90d_count"),
        F.count_if(ends.isNull()).alias("no_expiry_count"),
    )
