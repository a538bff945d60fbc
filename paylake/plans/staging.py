"""Staging models: one clean row per business key for each raw CDC table.

Each function takes the raw DataFrame (read with its declared schema) and,
where rows must belong to a parent, the already staged parent. Because the
parents are the cleaned tables, removing a customer cascades to their
transactions and from there to refunds, disputes and fees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions import values as V
from paylake.functions.columns import standardize
from paylake.operators.cleaning import (
    DELETE_MARKER,
    drop_soft_deleted,
    drop_test_rows,
    keep_first,
    reject_invalid,
    require_parent,
)
from paylake.operators.history import versions

CDC_COLUMNS = ["_airbyte_raw_id", "_airbyte_extracted_at"]

STG_COLUMNS = {
    "stg_customers": ["customer_id", "customer_type", "email", "phone_number", "kyc_status", "created_at",
                      "updated_at"],
    "stg_payment_methods": ["payment_method_id", "customer_id", "method_type", "is_default", "created_at",
                            "updated_at"],
    "stg_transactions": ["transaction_id", "debtor_customer_id", "creditor_customer_id", "payment_method_id",
                         "amount", "currency", "status", "reference", "created_at", "updated_at"],
    "stg_refunds": ["refund_id", "original_transaction_id", "amount", "currency", "reason", "status", "created_at",
                    "updated_at"],
    "stg_disputes": ["dispute_id", "transaction_id", "amount", "currency", "reason", "status", "created_at",
                     "updated_at"],
    "stg_fees": ["fee_id", "transaction_id", "amount", "currency", "fee_type", "created_at"],
    "stg_mandates": ["mandate_id", "customer_id", "payment_method_id", "reference", "status", "created_at",
                     "updated_at"],
    "stg_payouts": ["payout_id", "recipient_customer_id", "amount", "currency", "status", "scheduled_at",
                    "executed_at", "created_at"],
}


def _first_live(raw: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Drop deleted copies, prune to the needed columns, keep the first copy per key."""
    live = drop_soft_deleted(raw).select(*columns, *CDC_COLUMNS)
    return keep_first(live, [key])


def _non_positive(amount: str = "amount"):
    return F.col(amount) <= F.lit(0)


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """Customers: drop the ``samet`` test type (exact) and NULL types; map KYC status."""
    first = _first_live(raw_customers, "customer_id", STG_COLUMNS["stg_customers"])
    kept = drop_test_rows(first, "customer_type", equals=V.TEST_CUSTOMER_TYPE)
    return kept.withColumn("kyc_status", standardize("kyc_status", V.KYC_STATUS, V.UNKNOWN)).select(
        *STG_COLUMNS["stg_customers"]
    )


def customer_history(raw_customers: DataFrame, customers: DataFrame) -> DataFrame:
    """What was recorded about each staged customer from when to when.

    Every raw row is an observation at its capture time; of several at the same
    instant the one with the greatest delivery id counts. A deletion ends the
    version before it, until the customer is seen again.
    """
    seen = keep_first(raw_customers, ["customer_id", "_airbyte_extracted_at"], [F.col("_airbyte_raw_id").desc()])
    seen = seen.withColumn("kyc_status", standardize("kyc_status", V.KYC_STATUS, V.UNKNOWN))
    history = versions(seen, "customer_id", "_airbyte_extracted_at", ["customer_type", "email", "phone_number", "kyc_status"],
                       ended=F.col(DELETE_MARKER).isNotNull())
    return require_parent(history, customers, "customer_id", "customer_id")


def stg_payment_methods(raw_methods: DataFrame, customers: DataFrame) -> DataFrame:
    """Payment methods of staged customers; card synonyms fold to ``card``; NULL default is false."""
    first = _first_live(raw_methods, "payment_method_id", STG_COLUMNS["stg_payment_methods"])
    mapped = first.withColumns(
        {
            "method_type": standardize("method_type", V.METHOD_TYPE, F.lower("method_type")),
            "is_default": F.coalesce(F.col("is_default"), F.lit(False)),
        }
    )
    return require_parent(mapped, customers, "customer_id", "customer_id").select(*STG_COLUMNS["stg_payment_methods"])


def stg_transactions(raw_transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Valid payments between two distinct staged customers.

    Rejects a NULL party, a self-transfer and a non-positive amount; a NULL
    amount is kept. The payment method is not validated.
    """
    first = _first_live(raw_transactions, "transaction_id", STG_COLUMNS["stg_transactions"])
    return clean_transactions(first, customers)


def clean_transactions(first: DataFrame, customers: DataFrame) -> DataFrame:
    """Validation half of :func:`stg_transactions`, applied to the kept copies."""
    mapped = first.withColumn("status", standardize("status", V.TRANSACTION_STATUS, V.UNKNOWN))
    valid = reject_invalid(
        mapped,
        F.col("debtor_customer_id").isNull(),
        F.col("creditor_customer_id").isNull(),
        F.col("debtor_customer_id") == F.col("creditor_customer_id"),
        _non_positive(),
    )
    with_debtor = require_parent(valid, customers, "debtor_customer_id", "customer_id")
    both = require_parent(with_debtor, customers, "creditor_customer_id", "customer_id")
    return both.select(*STG_COLUMNS["stg_transactions"])


def _of_transactions(children: DataFrame, transactions: DataFrame | None, fk: str) -> DataFrame:
    """Children of staged transactions, or all of them where ``transactions`` is not given."""
    return children if transactions is None else require_parent(children, transactions, fk, "transaction_id")


def stg_refunds(raw_refunds: DataFrame, transactions: DataFrame | None = None) -> DataFrame:
    """Refunds of staged transactions with a positive (or unknown) amount."""
    first = _first_live(raw_refunds, "refund_id", STG_COLUMNS["stg_refunds"])
    mapped = first.withColumn("status", standardize("status", V.REFUND_STATUS, V.UNKNOWN))
    valid = reject_invalid(mapped, _non_positive())
    return _of_transactions(valid, transactions, "original_transaction_id").select(*STG_COLUMNS["stg_refunds"])


def stg_disputes(raw_disputes: DataFrame, transactions: DataFrame | None = None) -> DataFrame:
    """Disputes of staged transactions, without test disputes (reason containing ``test``)."""
    first = _first_live(raw_disputes, "dispute_id", STG_COLUMNS["stg_disputes"])
    kept = drop_test_rows(first, "reason", contains=V.TEST_MARKER)
    mapped = kept.withColumn("status", standardize("status", V.DISPUTE_STATUS, V.UNKNOWN))
    valid = reject_invalid(mapped, _non_positive())
    return _of_transactions(valid, transactions, "transaction_id").select(*STG_COLUMNS["stg_disputes"])


def stg_fees(raw_fees: DataFrame, transactions: DataFrame | None = None) -> DataFrame:
    """Fees of staged transactions, without test fees; the fee type is upper-cased untrimmed."""
    first = _first_live(raw_fees, "fee_id", STG_COLUMNS["stg_fees"])
    kept = drop_test_rows(first, "fee_type", contains=V.TEST_MARKER)
    mapped = kept.withColumn("fee_type", F.upper("fee_type"))
    valid = reject_invalid(mapped, _non_positive())
    return _of_transactions(valid, transactions, "transaction_id").select(*STG_COLUMNS["stg_fees"])


def stg_mandates(raw_mandates: DataFrame, customers: DataFrame) -> DataFrame:
    """Mandates of staged customers with a standard status; the payment method is not checked."""
    first = _first_live(raw_mandates, "mandate_id", STG_COLUMNS["stg_mandates"])
    mapped = first.withColumn("status", standardize("status", V.MANDATE_STATUS, V.UNKNOWN))
    return require_parent(mapped, customers, "customer_id", "customer_id").select(*STG_COLUMNS["stg_mandates"])


def mandate_terms(raw_terms: DataFrame) -> DataFrame:
    """One row per term: a period for which a mandate was granted."""
    return _first_live(raw_terms, "term_id", ["term_id", "mandate_id", "expires_at", "created_at"]).select(
        "term_id", "mandate_id", "expires_at")


def stg_payouts(raw_payouts: DataFrame, customers: DataFrame) -> DataFrame:
    """Payouts to staged customers with a positive (or unknown) amount."""
    first = _first_live(raw_payouts, "payout_id", STG_COLUMNS["stg_payouts"])
    mapped = first.withColumn("status", standardize("status", V.PAYOUT_STATUS, V.UNKNOWN))
    valid = reject_invalid(mapped, _non_positive())
    return require_parent(valid, customers, "recipient_customer_id", "customer_id").select(*STG_COLUMNS["stg_payouts"])
