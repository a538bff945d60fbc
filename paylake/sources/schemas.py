"""Declared schemas of the raw change-data-capture tables.

Every field is nullable; the ingest metadata columns close every table.
Money is decimal(28,9) and times are UTC instants (``timestamp``).
"""

from __future__ import annotations

from pyspark.sql.types import StructType

CDC_META = "_airbyte_raw_id string, _airbyte_extracted_at timestamp, _ab_cdc_deleted_at string"

RAW_DDL = {
    "customers": "customer_id string, customer_type string, email string, phone_number string, "
    "kyc_status string, address string, risk_profile string, created_at timestamp, updated_at timestamp",
    "payment_methods": "payment_method_id string, customer_id string, method_type string, is_default boolean, "
    "details string, created_at timestamp, updated_at timestamp",
    "transactions": "transaction_id string, debtor_customer_id string, creditor_customer_id string, "
    "payment_method_id string, amount decimal(28,9), currency string, status string, reference string, "
    "created_at timestamp, updated_at timestamp",
    "transaction_legs": "leg_id string, transaction_id string, direction string, amount decimal(28,9), "
    "currency string, account string, created_at timestamp",
    "refunds": "refund_id string, original_transaction_id string, amount decimal(28,9), currency string, "
    "reason string, status string, created_at timestamp, updated_at timestamp",
    "disputes": "dispute_id string, transaction_id string, amount decimal(28,9), currency string, "
    "reason string, status string, created_at timestamp, updated_at timestamp",
    "fees": "fee_id string, transaction_id string, amount decimal(28,9), currency string, fee_type string, "
    "created_at timestamp",
    "mandates": "mandate_id string, customer_id string, payment_method_id string, reference string, "
    "status string, created_at timestamp, updated_at timestamp",
    "mandate_terms": "term_id string, mandate_id string, starts_at timestamp, expires_at timestamp, "
    "created_at timestamp",
    "payouts": "payout_id string, recipient_customer_id string, amount decimal(28,9), currency string, "
    "status string, scheduled_at timestamp, executed_at timestamp, created_at timestamp",
}

# Business key of each CDC table (its first column).
NATURAL_KEYS = {name: ddl.split(" ", 1)[0] for name, ddl in RAW_DDL.items()}

ENVELOPE_DDL = (
    "_airbyte_raw_id string, _airbyte_extracted_at timestamp, _airbyte_loaded_at timestamp, _airbyte_data string"
)

# The tables that the warehouse is built from. Mandate terms only serve a report.
CDC_TABLES = [name for name in RAW_DDL if name != "mandate_terms"]


def raw_schema(entity: str) -> StructType:
    """StructType of one raw CDC table, payload columns then ingest metadata."""
    return StructType.fromDDL(f"{RAW_DDL[entity]}, {CDC_META}")


def envelope_schema() -> StructType:
    """StructType of the raw customer JSON envelopes."""
    return StructType.fromDDL(ENVELOPE_DDL)


def table_name(entity: str) -> str:
    """File/table name of a raw entity, e.g. ``raw_customers``."""
    return f"raw_{entity}"
