"""Star schema: customer, payment-method and date dimensions; transaction and payout facts.

Surrogate keys are the lower-case hex MD5 of the natural key. Staging already
guarantees that every transaction party, payout recipient and method owner is
a staged customer, and ``dim_customers`` has one row per staged customer keyed
by ``md5(customer_id)``; so those customer keys are computed directly instead
of looked up, which saves a shuffle join per role. The payment method of a
transaction is *not* validated during staging, so its key is a real lookup and
is NULL for an unknown method.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions import values as V
from paylake.functions.columns import (
    MONEY_TOTAL,
    date_key,
    money_difference,
    surrogate_key,
    updated_within,
    utc_date,
)
from paylake.operators.calendar import date_spine, join_hint, spine_between, with_calendar_columns
from paylake.operators.joins import left_lookup

ACTIVE_PROFILE_DAYS = 90


def dim_customers(customers: DataFrame, as_of: datetime) -> DataFrame:
    """Customers with surrogate key, KYC flag and profile recency (updated in the last 90 days)."""
    return customers.select(
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id", "customer_type", "email", "phone_number", "kyc_status",
        (F.col("kyc_status") == F.lit("VERIFIED")).alias("is_kyc_verified"),
        updated_within("updated_at", as_of, ACTIVE_PROFILE_DAYS).alias("is_active"),
        "created_at", "updated_at",
    )


def dim_payment_methods(methods: DataFrame) -> DataFrame:
    """Payment methods with surrogate key and the owning customer's key."""
    return methods.select(
        surrogate_key("payment_method_id").alias("payment_method_key"),
        "payment_method_id",
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id", "method_type", "is_default", "created_at", "updated_at",
    )


def dim_date(spark: SparkSession, start: str = V.CALENDAR_START, end: str = V.CALENDAR_END) -> DataFrame:
    """The fixed calendar, one row per day from ``start`` to ``end``.

    The frame carries its join strategy: a broadcast hint when the span is
    at most ``MAX_BROADCAST_DAYS`` (731 days by default), a sort-merge hint
    beyond, so facts are never shuffled to meet a small calendar and a huge
    one is never broadcast.
    """
    return with_calendar_columns(date_spine(spark, start, end)).hint(join_hint(start, end))


def dim_date_from_data(transactions: DataFrame) -> DataFrame:
    """Calendar from the first to the last UTC date of staged transactions (NULL dates ignored)."""
    bounds = transactions.agg(
        F.min(utc_date("created_at")).alias("first_day"), F.max(utc_date("created_at")).alias("last_day")
    )
    return with_calendar_columns(spine_between(bounds, "first_day", "last_day"))


def fact_transactions(transactions: DataFrame, payment_methods_dim: DataFrame | None = None) -> DataFrame:
    """Transaction fact with date key, both party keys and the looked-up payment method key.

    Without the dimension there is no lookup and no ``payment_method_key``.
    """
    method_key = []
    if payment_methods_dim is not None:
        method_key = ["payment_method_key"]
        transactions = left_lookup(transactions, payment_methods_dim, "payment_method_id", "payment_method_id",
                                   method_key, row_key="transaction_id")
    return transactions.select(
        surrogate_key("transaction_id").alias("transaction_key"),
        "transaction_id",
        date_key(utc_date("created_at")).alias("date_key"),
        surrogate_key("debtor_customer_id").alias("debtor_customer_key"),
        surrogate_key("creditor_customer_id").alias("creditor_customer_key"),
        *method_key,
        F.col("amount").alias("transaction_amount"),
        "currency",
        F.col("status").alias("transaction_status"),
        "reference", "created_at", "updated_at",
    )


def _totals_by(child: DataFrame, fk: str, prefix: str) -> DataFrame:
    return child.groupBy(F.col(fk).alias("transaction_id")).agg(
        F.sum("amount").cast(MONEY_TOTAL).alias(f"{prefix}_amount"),
        F.count(F.lit(1)).alias(f"{prefix}_count"),
    )


def fact_transaction_details(facts: DataFrame, refunds: DataFrame, disputes: DataFrame, fees: DataFrame) -> DataFrame:
    """Per transaction: refund, dispute and fee totals and counts, and the net amount.

    Children are aggregated before the join (partial aggregation runs before
    the shuffle), and all three joins share one partitioning by transaction.
    Net subtracts refunds of every status and fees, never disputes.
    """
    base = facts.select("transaction_key", "transaction_id", "transaction_amount")
    joined = (
        base.join(_totals_by(refunds, "original_transaction_id", "refund"), "transaction_id", "left")
        .join(_totals_by(disputes, "transaction_id", "dispute"), "transaction_id", "left")
        .join(_totals_by(fees, "transaction_id", "fee"), "transaction_id", "left")
    )
    zero = F.lit(0).cast(MONEY_TOTAL)
    filled = joined.select(
        "transaction_key", "transaction_id", "transaction_amount",
        *[F.coalesce(F.col(f"{p}_amount"), zero).alias(f"{p}_amount") for p in ("refund", "dispute", "fee")],
        *[F.coalesce(F.col(f"{p}_count"), F.lit(0).cast("long")).alias(f"{p}_count")
          for p in ("refund", "dispute", "fee")],
    )
    return filled.withColumn(
        "net_transaction_amount", money_difference("transaction_amount", "refund_amount", "fee_amount")
    )


def fact_payouts(payouts: DataFrame) -> DataFrame:
    """Payout fact keyed by payout, creation date and recipient."""
    return payouts.select(
        surrogate_key("payout_id").alias("payout_key"),
        "payout_id",
        date_key(utc_date("created_at")).alias("date_key"),
        surrogate_key("recipient_customer_id").alias("recipient_customer_key"),
        F.col("amount").alias("payout_amount"),
        "currency",
        F.col("status").alias("payout_status"),
        "scheduled_at", "executed_at", "created_at",
    )
