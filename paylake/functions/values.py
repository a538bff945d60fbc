"""Value maps that standardise the free-text enums of the raw feeds.

Each map sends the lower-cased, untrimmed raw value to a canonical label.
Anything not listed (including NULL) takes the fallback given with the map.
"""

# Customer KYC status; fallback UNKNOWN.
KYC_STATUS = {
    "VERIFIED": ["ok", "done", "yes"],
    "PENDING": ["pending"],
    "REJECTED": ["rejected"],
}

# Payment method type; unlisted values fall back to their lower-case form.
METHOD_TYPE = {
    "card": ["credit_card", "creditcard", "credit card", "debit_card", "debitcard", "debit card"],
    "bank_transfer": ["bank_transfer"],
    "wallet": ["wallet"],
    "check": ["check"],
}

# Transaction status; fallback UNKNOWN.
TRANSACTION_STATUS = {
    "PENDING": ["pending", "processing"],
    "COMPLETED": ["completed", "success", "done"],
    "FAILED": ["failed", "declined"],
    "CANCELLED": ["cancelled"],
    "REFUNDED": ["refunded"],
}

# Refund status: the transaction statuses without REFUNDED; fallback UNKNOWN.
REFUND_STATUS = {
    "PENDING": ["pending", "processing"],
    "COMPLETED": ["completed", "success", "done"],
    "FAILED": ["failed", "declined"],
    "CANCELLED": ["cancelled"],
}

# Dispute status; fallback UNKNOWN.
DISPUTE_STATUS = {
    "OPEN": ["open", "pending"],
    "RESOLVED": ["resolved", "closed", "won"],
    "LOST": ["lost", "chargeback"],
}

# Mandate status; fallback UNKNOWN.
MANDATE_STATUS = {
    "ACTIVE": ["active", "enabled"],
    "INACTIVE": ["inactive", "disabled", "cancelled"],
    "EXPIRED": ["expired"],
    "PENDING": ["pending"],
}

# Payout status; fallback UNKNOWN.
PAYOUT_STATUS = {
    "SCHEDULED": ["scheduled", "pending"],
    "PROCESSING": ["processing", "in_progress"],
    "COMPLETED": ["completed", "success", "done"],
    "FAILED": ["failed", "declined"],
    "CANCELLED": ["cancelled"],
}

UNKNOWN = "UNKNOWN"

# Test-data sentinels removed during staging.
TEST_CUSTOMER_TYPE = "samet"  # exact, case-sensitive match
TEST_MARKER = "test"  # substring of the lower-cased dispute reason or fee type

# The five fee types reported as their own columns in the fee mart.
FEE_TYPES = ["TRANSACTION_FEE", "SERVICE_FEE", "PROCESSING_FEE", "MONTHLY_FEE", "PENALTY_FEE"]

# Accepted values per staged column, used by the quality checks.
ACCEPTED_VALUES = {
    ("stg_customers", "customer_type"): ["individual", "business"],
    ("stg_customers", "kyc_status"): ["VERIFIED", "PENDING", "REJECTED", "UNKNOWN"],
    ("stg_payment_methods", "method_type"): ["card", "bank_transfer", "wallet", "check"],
    ("stg_transactions", "status"): ["PENDING", "COMPLETED", "FAILED", "CANCELLED", "REFUNDED", "UNKNOWN"],
    ("stg_transaction_legs", "direction"): ["DEBIT", "CREDIT"],
    ("stg_transaction_legs", "is_balanced"): ["true"],
    ("stg_refunds", "status"): ["PENDING", "COMPLETED", "FAILED", "CANCELLED", "UNKNOWN"],
    ("stg_disputes", "status"): ["OPEN", "RESOLVED", "LOST", "UNKNOWN"],
    ("stg_fees", "fee_type"): ["TRANSACTION_FEE", "SERVICE_FEE", "PROCESSING_FEE", "MONTHLY_FEE", "PENALTY_FEE"],
    ("stg_mandates", "status"): ["ACTIVE", "INACTIVE", "EXPIRED", "PENDING", "UNKNOWN"],
    ("stg_payouts", "status"): ["SCHEDULED", "PROCESSING", "COMPLETED", "FAILED", "CANCELLED", "UNKNOWN"],
}

# Leftover values that cleaning must have removed or mapped.
FORBIDDEN_VALUES = [
    ("stg_payment_methods", "method_type", "credit_card"),
    ("stg_customers", "customer_type", "samet"),
    ("stg_disputes", "reason", "Test Dispute"),
    ("stg_fees", "fee_type", "Test Fee"),
]

# Ledger directions that survive the leg filter (exact case).
LEG_DIRECTIONS = ["DEBIT", "CREDIT", "debit", "credit"]

# Calendar bounds of dim_date, both included.
CALENDAR_START = "2024-01-01"
CALENDAR_END = "2025-12-31"
