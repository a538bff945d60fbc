"""Reference SQL for the models and reports, written independently of the Spark code.

Each ``<NAME>_SQL`` constant is one ``SELECT`` in DuckDB's dialect computing
the model or query of that name, over the raw tables (registered as views
named ``raw_customers``...) and over earlier models, referenced by name.
``MODELS`` and ``QUERIES`` record which models each statement reads, and
``reference_sql(name)`` assembles a single statement by placing every model
the query needs in a ``WITH`` clause, in dependency order.
The tests run these statements in DuckDB and compare them with the Spark
results; they are a second, plain-SQL statement of what each model computes.

Rounding is exact: averages and percentages are computed on scaled integers
and rounded half away from zero, as the Spark models do with decimals.
"""

from __future__ import annotations

from datetime import datetime

from paylake.functions import values as V
from paylake.functions.columns import as_of_micros, to_as_of
from paylake.plans import quality as Q
from paylake.plans import raw_feeds, retention, screening
from paylake.sources.schemas import CDC_TABLES, NATURAL_KEYS

AS_OF = "__AS_OF__"  # replaced by the build's as-of instant


def _scaled(x: str) -> str:
    """A money or count expression as an integer count of 1e-9 units."""
    return f"CAST(CAST({x} AS DECIMAL(38,9)) * 1000000000 AS HUGEINT)"


def _avg9(x: str) -> str:
    """Exact average of decimal ``x``, rounded half away from zero to 9 places, as DECIMAL(38,9)."""
    s, n = f"sum({x})", f"count({x})"
    return (
        f"(CASE WHEN {n} = 0 THEN NULL ELSE CAST((CASE WHEN {s} < 0 THEN -1 ELSE 1 END) * "
        f"((abs({_scaled(s)}) * 2 + {n}) // (2 * {n})) AS DECIMAL(38,0)) * CAST(0.000000001 AS DECIMAL(10,9)) END)"
    )


def _pct(a: str, b: str) -> str:
    """round(a / b * 100, 2), halves away from zero, NULL when b is 0 or NULL, as DOUBLE."""
    A, B = _scaled(a), _scaled(b)
    return (
        f"(CASE WHEN ({b}) = 0 OR ({b}) IS NULL OR ({a}) IS NULL THEN NULL ELSE "
        f"(CASE WHEN (({a}) < 0) <> (({b}) < 0) THEN -1 ELSE 1 END) * "
        f"((abs({A}) * 20000 + abs({B})) // (2 * abs({B}))) / 100.0 END)"
    )


def _round2_div(s: str, n: str, decimal: bool) -> str:
    """round(s / n, 2) half away from zero; DECIMAL(38,2) or DOUBLE."""
    S, N = _scaled(s), _scaled(n)
    q = f"(CASE WHEN ({s}) < 0 THEN -1 ELSE 1 END) * ((abs({S}) * 200 + abs({N})) // (2 * abs({N})))"
    val = f"CAST({q} AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))" if decimal else f"{q} / 100.0"
    return f"(CASE WHEN ({n}) = 0 OR ({n}) IS NULL OR ({s}) IS NULL THEN NULL ELSE {val} END)"


def _share(a: str, b: str) -> str:
    return f"(CAST({a} AS DOUBLE) / CAST(nullif({b}, 0) AS DOUBLE) * 100)"


def _first(table: str, key: str, extra_where: str = "") -> str:
    where = "_ab_cdc_deleted_at IS NULL" + (f" AND {extra_where}" if extra_where else "")
    return (
        f"(SELECT * FROM {table} WHERE {where} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY "
        f"created_at ASC NULLS FIRST, _airbyte_extracted_at ASC NULLS FIRST, _airbyte_raw_id ASC NULLS FIRST) = 1)"
    )


def _utc_date(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


_TX_STATUS = """CASE WHEN lower(status) IN ('pending', 'processing') THEN 'PENDING'
         WHEN lower(status) IN ('completed', 'success', 'done') THEN 'COMPLETED'
         WHEN lower(status) IN ('failed', 'declined') THEN 'FAILED'
         WHEN lower(status) = 'cancelled' THEN 'CANCELLED'
         {refunded}ELSE 'UNKNOWN' END"""

# name -> (models it reads, SELECT body)
MODELS: dict[str, tuple[list[str], str]] = {}

STG_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_type, email, phone_number,
       CASE WHEN lower(kyc_status) IN ('ok', 'done', 'yes') THEN 'VERIFIED'
            WHEN lower(kyc_status) = 'pending' THEN 'PENDING'
            WHEN lower(kyc_status) = 'rejected' THEN 'REJECTED' ELSE 'UNKNOWN' END AS kyc_status,
       created_at, updated_at
FROM {_first('raw_customers', 'customer_id')}
WHERE customer_type IS NOT NULL AND customer_type <> 'samet'
"""
MODELS["stg_customers"] = ([], STG_CUSTOMERS_SQL)

STG_PAYMENT_METHODS_SQL = f"""
SELECT payment_method_id, customer_id,
       CASE WHEN lower(method_type) IN ('credit_card', 'creditcard', 'credit card', 'debit_card', 'debitcard',
                                        'debit card') THEN 'card'
            ELSE lower(method_type) END AS method_type,
       coalesce(is_default, false) AS is_default, created_at, updated_at
FROM {_first('raw_payment_methods', 'payment_method_id')}
WHERE customer_id IN (SELECT customer_id FROM stg_customers)
"""
MODELS["stg_payment_methods"] = (["stg_customers"], STG_PAYMENT_METHODS_SQL)

STG_TRANSACTIONS_SQL = f"""
SELECT transaction_id, debtor_customer_id, creditor_customer_id, payment_method_id, amount, currency,
       {_TX_STATUS.format(refunded="WHEN lower(status) = 'refunded' THEN 'REFUNDED' ")} AS status,
       reference, created_at, updated_at
FROM {_first('raw_transactions', 'transaction_id')}
WHERE debtor_customer_id IS NOT NULL AND creditor_customer_id IS NOT NULL
  AND debtor_customer_id <> creditor_customer_id
  AND NOT coalesce(amount <= 0, false)
  AND debtor_customer_id IN (SELECT customer_id FROM stg_customers)
  AND creditor_customer_id IN (SELECT customer_id FROM stg_customers)
"""
MODELS["stg_transactions"] = (["stg_customers"], STG_TRANSACTIONS_SQL)

STG_TRANSACTION_LEGS_SQL = """
SELECT transaction_id, direction, amount, currency, account, created_at, total_debit, total_credit,
       total_debit = total_credit AS is_balanced
FROM (
  SELECT *,
         sum(CASE WHEN direction = 'DEBIT' THEN amount ELSE 0 END) OVER (PARTITION BY transaction_id) AS total_debit,
         sum(CASE WHEN direction = 'CREDIT' THEN amount ELSE 0 END) OVER (PARTITION BY transaction_id) AS total_credit,
         count(DISTINCT direction) OVER (PARTITION BY transaction_id) AS n_directions
  FROM (
    SELECT transaction_id, upper(direction) AS direction, currency, sum(amount) AS amount, max(account) AS account,
           max(created_at) AS created_at
    FROM (SELECT * FROM raw_transaction_legs
          WHERE _ab_cdc_deleted_at IS NULL AND amount > 0 AND direction IN ('DEBIT', 'CREDIT', 'debit', 'credit')
          QUALIFY row_number() OVER (PARTITION BY transaction_id, direction ORDER BY created_at ASC NULLS FIRST,
                  _airbyte_extracted_at ASC NULLS FIRST, _airbyte_raw_id ASC NULLS FIRST) = 1)
    GROUP BY transaction_id, upper(direction), currency
  )
)
WHERE n_directions = 2 AND abs(total_debit - total_credit) < 0.01
"""
MODELS["stg_transaction_legs"] = ([], STG_TRANSACTION_LEGS_SQL)

STG_REFUNDS_SQL = f"""
SELECT refund_id, original_transaction_id, amount, currency, reason,
       {_TX_STATUS.format(refunded="")} AS status, created_at, updated_at
FROM {_first('raw_refunds', 'refund_id')}
WHERE NOT coalesce(amount <= 0, false)
  AND original_transaction_id IN (SELECT transaction_id FROM stg_transactions)
"""
MODELS["stg_refunds"] = (["stg_transactions"], STG_REFUNDS_SQL)

STG_DISPUTES_SQL = f"""
SELECT dispute_id, transaction_id, amount, currency, reason,
       CASE WHEN lower(status) IN ('open', 'pending') THEN 'OPEN'
            WHEN lower(status) IN ('resolved', 'closed', 'won') THEN 'RESOLVED'
            WHEN lower(status) IN ('lost', 'chargeback') THEN 'LOST' ELSE 'UNKNOWN' END AS status,
       created_at, updated_at
FROM {_first('raw_disputes', 'dispute_id')}
WHERE reason IS NOT NULL AND NOT contains(lower(reason), 'test')
  AND NOT coalesce(amount <= 0, false)
  AND transaction_id IN (SELECT transaction_id FROM stg_transactions)
"""
MODELS["stg_disputes"] = (["stg_transactions"], STG_DISPUTES_SQL)

STG_FEES_SQL = f"""
SELECT fee_id, transaction_id, amount, currency, upper(fee_type) AS fee_type, created_at
FROM {_first('raw_fees', 'fee_id')}
WHERE fee_type IS NOT NULL AND NOT contains(lower(fee_type), 'test')
  AND NOT coalesce(amount <= 0, false)
  AND transaction_id IN (SELECT transaction_id FROM stg_transactions)
"""
MODELS["stg_fees"] = (["stg_transactions"], STG_FEES_SQL)

STG_MANDATES_SQL = f"""
SELECT mandate_id, customer_id, payment_method_id, reference,
       CASE WHEN lower(status) IN ('active', 'enabled') THEN 'ACTIVE'
            WHEN lower(status) IN ('inactive', 'disabled', 'cancelled') THEN 'INACTIVE'
            WHEN lower(status) = 'expired' THEN 'EXPIRED'
            WHEN lower(status) = 'pending' THEN 'PENDING' ELSE 'UNKNOWN' END AS status,
       created_at, updated_at
FROM {_first('raw_mandates', 'mandate_id')}
WHERE customer_id IN (SELECT customer_id FROM stg_customers)
"""
MODELS["stg_mandates"] = (["stg_customers"], STG_MANDATES_SQL)

STG_PAYOUTS_SQL = f"""
SELECT payout_id, recipient_customer_id, amount, currency,
       CASE WHEN lower(status) IN ('scheduled', 'pending') THEN 'SCHEDULED'
            WHEN lower(status) IN ('processing', 'in_progress') THEN 'PROCESSING'
            WHEN lower(status) IN ('completed', 'success', 'done') THEN 'COMPLETED'
            WHEN lower(status) IN ('failed', 'declined') THEN 'FAILED'
            WHEN lower(status) = 'cancelled' THEN 'CANCELLED' ELSE 'UNKNOWN' END AS status,
       scheduled_at, executed_at, created_at
FROM {_first('raw_payouts', 'payout_id')}
WHERE NOT coalesce(amount <= 0, false)
  AND recipient_customer_id IN (SELECT customer_id FROM stg_customers)
"""
MODELS["stg_payouts"] = (["stg_customers"], STG_PAYOUTS_SQL)

DIM_CUSTOMERS_SQL = f"""
SELECT md5(customer_id) AS customer_key, customer_id, customer_type, email, phone_number, kyc_status,
       kyc_status = 'VERIFIED' AS is_kyc_verified,
       coalesce(epoch_us(updated_at) >= {AS_OF} - CAST(90 AS BIGINT) * 86400000000, false) AS is_active,
       created_at, updated_at
FROM stg_customers
"""
MODELS["dim_customers"] = (["stg_customers"], DIM_CUSTOMERS_SQL)

DIM_PAYMENT_METHODS_SQL = """
SELECT md5(m.payment_method_id) AS payment_method_key, m.payment_method_id, c.customer_key, m.customer_id,
       m.method_type, m.is_default, m.created_at, m.updated_at
FROM stg_payment_methods m LEFT JOIN dim_customers c ON m.customer_id = c.customer_id
"""
MODELS["dim_payment_methods"] = (["stg_payment_methods", "dim_customers"], DIM_PAYMENT_METHODS_SQL)


def _calendar_select(days: str) -> str:
    return f"""
SELECT strftime(d, '%Y%m%d') AS date_key, d AS calendar_date, CAST(year(d) AS BIGINT) AS year,
       CAST(month(d) AS BIGINT) AS month, CAST(day(d) AS BIGINT) AS day, CAST(quarter(d) AS BIGINT) AS quarter,
       CAST(strftime(d, '%U') AS BIGINT) AS week, CAST(dayofweek(d) + 1 AS BIGINT) AS day_of_week,
       dayofweek(d) IN (0, 6) AS is_weekend, dayname(d) AS day_name, monthname(d) AS month_name,
       strftime(d, '%Y-%m') AS year_month
FROM ({days})
"""


DIM_DATE_SQL = _calendar_select(
    "SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS d")
MODELS["dim_date"] = ([], DIM_DATE_SQL)

DIM_DATE_FROM_DATA_SQL = _calendar_select(
    f"SELECT CAST(unnest(generate_series(min({_utc_date('created_at')}), max({_utc_date('created_at')}), "
    "INTERVAL 1 DAY)) AS DATE) AS d FROM stg_transactions HAVING min(created_at) IS NOT NULL")
MODELS["dim_date_from_data"] = (["stg_transactions"], DIM_DATE_FROM_DATA_SQL)

FACT_TRANSACTIONS_SQL = f"""
SELECT md5(t.transaction_id) AS transaction_key, t.transaction_id,
       strftime({_utc_date('t.created_at')}, '%Y%m%d') AS date_key,
       d.customer_key AS debtor_customer_key, c.customer_key AS creditor_customer_key, m.payment_method_key,
       t.amount AS transaction_amount, t.currency, t.status AS transaction_status, t.reference, t.created_at,
       t.updated_at
FROM stg_transactions t
LEFT JOIN dim_customers d ON t.debtor_customer_id = d.customer_id
LEFT JOIN dim_customers c ON t.creditor_customer_id = c.customer_id
LEFT JOIN dim_payment_methods m ON t.payment_method_id = m.payment_method_id
"""
MODELS["fact_transactions"] = (["stg_transactions", "dim_customers", "dim_payment_methods"], FACT_TRANSACTIONS_SQL)

FACT_TRANSACTION_DETAILS_SQL = """
SELECT f.transaction_key, f.transaction_id, f.transaction_amount,
       CAST(coalesce(r.amt, 0) AS DECIMAL(38,9)) AS refund_amount,
       CAST(coalesce(d.amt, 0) AS DECIMAL(38,9)) AS dispute_amount,
       CAST(coalesce(e.amt, 0) AS DECIMAL(38,9)) AS fee_amount,
       coalesce(r.n, 0) AS refund_count, coalesce(d.n, 0) AS dispute_count, coalesce(e.n, 0) AS fee_count,
       CAST(f.transaction_amount - coalesce(r.amt, 0) - coalesce(e.amt, 0) AS DECIMAL(38,9)) AS net_transaction_amount
FROM fact_transactions f
LEFT JOIN (SELECT original_transaction_id AS id, sum(amount) AS amt, count(*) AS n FROM stg_refunds GROUP BY 1) r
  ON f.transaction_id = r.id
LEFT JOIN (SELECT transaction_id AS id, sum(amount) AS amt, count(*) AS n FROM stg_disputes GROUP BY 1) d
  ON f.transaction_id = d.id
LEFT JOIN (SELECT transaction_id AS id, sum(amount) AS amt, count(*) AS n FROM stg_fees GROUP BY 1) e
  ON f.transaction_id = e.id
"""
MODELS["fact_transaction_details"] = (["fact_transactions", "stg_refunds", "stg_disputes", "stg_fees"], FACT_TRANSACTION_DETAILS_SQL)

FACT_PAYOUTS_SQL = f"""
SELECT md5(p.payout_id) AS payout_key, p.payout_id, strftime({_utc_date('p.created_at')}, '%Y%m%d') AS date_key,
       c.customer_key AS recipient_customer_key, p.amount AS payout_amount, p.currency, p.status AS payout_status,
       p.scheduled_at, p.executed_at, p.created_at
FROM stg_payouts p LEFT JOIN dim_customers c ON p.recipient_customer_id = c.customer_id
"""
MODELS["fact_payouts"] = (["stg_payouts", "dim_customers"], FACT_PAYOUTS_SQL)

MART_TRANSACTION_METRICS_SQL = f"""
SELECT a.date_key, d.calendar_date, d.year, d.month, d.quarter, d.week,
       a.transaction_count, a.completed_transaction_count, a.failed_transaction_count,
       a.pending_transaction_count, a.cancelled_transaction_count, a.total_completed_amount,
       a.total_transaction_amount, a.avg_completed_amount, a.avg_transaction_amount, a.min_transaction_amount,
       a.max_transaction_amount,
       {_pct('a.completed_transaction_count', 'a.transaction_count')} AS transaction_success_rate,
       {_pct('a.failed_transaction_count', 'a.transaction_count')} AS transaction_failure_rate,
       {_pct('a.pending_transaction_count', 'a.transaction_count')} AS transaction_pending_rate
FROM (
  SELECT date_key, count(*) AS transaction_count,
         count(*) FILTER (WHERE transaction_status = 'COMPLETED') AS completed_transaction_count,
         count(*) FILTER (WHERE transaction_status = 'FAILED') AS failed_transaction_count,
         count(*) FILTER (WHERE transaction_status = 'PENDING') AS pending_transaction_count,
         count(*) FILTER (WHERE transaction_status = 'CANCELLED') AS cancelled_transaction_count,
         CAST(sum(CASE WHEN transaction_status = 'COMPLETED' THEN transaction_amount ELSE 0 END) AS DECIMAL(38,9))
           AS total_completed_amount,
         CAST(sum(transaction_amount) AS DECIMAL(38,9)) AS total_transaction_amount,
         {_avg9("CASE WHEN transaction_status = 'COMPLETED' THEN transaction_amount END")} AS avg_completed_amount,
         {_avg9('transaction_amount')} AS avg_transaction_amount,
         CAST(min(transaction_amount) AS DECIMAL(38,9)) AS min_transaction_amount,
         CAST(max(transaction_amount) AS DECIMAL(38,9)) AS max_transaction_amount
  FROM fact_transactions GROUP BY date_key
) a LEFT JOIN dim_date d ON a.date_key = d.date_key
"""
MODELS["mart_transaction_metrics"] = (["fact_transactions", "dim_date"], MART_TRANSACTION_METRICS_SQL)

MART_CUSTOMER_METRICS_SQL = f"""
SELECT c.customer_key, c.customer_id, c.customer_type, c.kyc_status, c.is_kyc_verified,
       c.created_at AS customer_created_at,
       coalesce(a.total_transactions_count, 0) AS total_transactions_count,
       coalesce(a.completed_transactions_count, 0) AS completed_transactions_count,
       coalesce(a.failed_transactions_count, 0) AS failed_transactions_count,
       a.total_transaction_amount,
       coalesce(a.total_completed_amount, 0) AS total_completed_amount,
       a.avg_completed_transaction_amount, a.avg_transaction_amount,
       coalesce(a.total_refund_amount, 0) AS total_refund_amount,
       coalesce(a.total_dispute_amount, 0) AS total_dispute_amount,
       coalesce(a.total_fee_amount, 0) AS total_fee_amount,
       coalesce(a.customer_lifetime_value, 0) AS customer_lifetime_value,
       a.last_transaction_date,
       CAST(date_diff('day', a.last_transaction_date, CAST(make_timestamp({AS_OF}) AS DATE)) AS BIGINT)
         AS days_since_last_transaction,
       coalesce(date_diff('day', a.last_transaction_date, CAST(make_timestamp({AS_OF}) AS DATE)) <= 30, false)
         AS is_active_customer_30d,
       coalesce(date_diff('day', a.last_transaction_date, CAST(make_timestamp({AS_OF}) AS DATE)) <= 90, false)
         AS is_active_customer_90d
FROM dim_customers c LEFT JOIN (
  SELECT f.debtor_customer_key, count(*) AS total_transactions_count,
         count(*) FILTER (WHERE f.transaction_status = 'COMPLETED') AS completed_transactions_count,
         count(*) FILTER (WHERE f.transaction_status = 'FAILED') AS failed_transactions_count,
         CAST(sum(f.transaction_amount) AS DECIMAL(38,9)) AS total_transaction_amount,
         CAST(sum(CASE WHEN f.transaction_status = 'COMPLETED' THEN f.transaction_amount ELSE 0 END)
              AS DECIMAL(38,9)) AS total_completed_amount,
         {_avg9("CASE WHEN f.transaction_status = 'COMPLETED' THEN f.transaction_amount END")}
           AS avg_completed_transaction_amount,
         {_avg9('f.transaction_amount')} AS avg_transaction_amount,
         CAST(sum(t.refund_amount) AS DECIMAL(38,9)) AS total_refund_amount,
         CAST(sum(t.dispute_amount) AS DECIMAL(38,9)) AS total_dispute_amount,
         CAST(sum(t.fee_amount) AS DECIMAL(38,9)) AS total_fee_amount,
         CAST(sum(coalesce(t.net_transaction_amount, 0)) AS DECIMAL(38,9)) AS customer_lifetime_value,
         max(d.calendar_date) AS last_transaction_date
  FROM fact_transactions f
  LEFT JOIN fact_transaction_details t ON f.transaction_id = t.transaction_id
  LEFT JOIN dim_date d ON f.date_key = d.date_key
  GROUP BY f.debtor_customer_key
) a ON c.customer_key = a.debtor_customer_key
"""
MODELS["mart_customer_metrics"] = (["dim_customers", "fact_transactions", "fact_transaction_details",
                                    "dim_date"], MART_CUSTOMER_METRICS_SQL)

_N_V = "(SELECT count(DISTINCT transaction_id) AS n, CAST(sum(transaction_amount) AS DECIMAL(38,9)) AS v " \
       "FROM fact_transactions)"

MART_REFUND_DISPUTE_METRICS_SQL = f"""
SELECT r.total_refunds_count, r.total_refund_amount, r.avg_refund_amount, r.max_refund_amount, r.min_refund_amount,
       d.total_disputes_count, d.total_dispute_amount, d.avg_dispute_amount, d.max_dispute_amount,
       d.min_dispute_amount,
       {_pct('r.total_refunds_count', 'x.n')} AS refund_rate_percent,
       {_pct('d.total_disputes_count', 'x.n')} AS dispute_rate_percent,
       {_pct('(r.total_refunds_count + d.total_disputes_count)', 'x.n')} AS combined_risk_rate_percent,
       {_pct('r.total_refund_amount', 'x.v')} AS refund_amount_percent_of_volume,
       {_pct('d.total_dispute_amount', 'x.v')} AS dispute_amount_percent_of_volume
FROM {_N_V} x,
  (SELECT count(*) AS total_refunds_count, CAST(sum(amount) AS DECIMAL(38,9)) AS total_refund_amount,
          {_avg9('amount')} AS avg_refund_amount, CAST(max(amount) AS DECIMAL(38,9)) AS max_refund_amount,
          CAST(min(amount) AS DECIMAL(38,9)) AS min_refund_amount FROM stg_refunds) r,
  (SELECT count(*) AS total_disputes_count, CAST(sum(amount) AS DECIMAL(38,9)) AS total_dispute_amount,
          {_avg9('amount')} AS avg_dispute_amount, CAST(max(amount) AS DECIMAL(38,9)) AS max_dispute_amount,
          CAST(min(amount) AS DECIMAL(38,9)) AS min_dispute_amount FROM stg_disputes) d
"""
MODELS["mart_refund_dispute_metrics"] = (["fact_transactions", "stg_refunds", "stg_disputes"], MART_REFUND_DISPUTE_METRICS_SQL)


def _fee_sum(t: str) -> str:
    return f"CAST(sum(CASE WHEN fee_type = '{t}' THEN amount ELSE 0 END) AS DECIMAL(38,9))"


MART_FEE_METRICS_SQL = f"""
SELECT f.total_fees_collected, f.total_fee_records, f.transaction_fees, f.service_fees, f.processing_fees,
       f.monthly_fees, f.penalty_fees,
       {_round2_div('f.total_fees_collected', 'x.n', decimal=True)} AS avg_fee_per_transaction,
       {_pct('f.total_fees_collected', 'x.v')} AS fee_margin_percent,
       {_pct('f.transaction_fees', 'f.total_fees_collected')} AS transaction_fee_percent_of_total,
       {_pct('f.service_fees', 'f.total_fees_collected')} AS service_fee_percent_of_total
FROM {_N_V} x,
  (SELECT CAST(sum(amount) AS DECIMAL(38,9)) AS total_fees_collected, count(*) AS total_fee_records,
          {_fee_sum('TRANSACTION_FEE')} AS transaction_fees, {_fee_sum('SERVICE_FEE')} AS service_fees,
          {_fee_sum('PROCESSING_FEE')} AS processing_fees, {_fee_sum('MONTHLY_FEE')} AS monthly_fees,
          {_fee_sum('PENALTY_FEE')} AS penalty_fees
   FROM stg_fees) f
"""
MODELS["mart_fee_metrics"] = (["fact_transactions", "stg_fees"], MART_FEE_METRICS_SQL)


def _status_count(s: str) -> str:
    return f"CAST(sum(CASE WHEN payout_status = '{s}' THEN 1 ELSE 0 END) AS BIGINT)"


CUSTOMER_PAYOUT_FREQUENCY_SQL = f"""
SELECT c.customer_id, c.customer_type, a.customer_payout_count, a.customer_total_payout_amount,
       a.customer_avg_payout_amount, a.customer_last_payout_date
FROM (
  SELECT p.recipient_customer_key, count(*) AS customer_payout_count,
         CAST(sum(p.payout_amount) AS DECIMAL(38,9)) AS customer_total_payout_amount,
         {_avg9('p.payout_amount')} AS customer_avg_payout_amount, max(d.calendar_date) AS customer_last_payout_date
  FROM fact_payouts p LEFT JOIN dim_date d ON p.date_key = d.date_key
  GROUP BY p.recipient_customer_key
) a LEFT JOIN dim_customers c ON a.recipient_customer_key = c.customer_key
"""
MODELS["customer_payout_frequency"] = (["fact_payouts", "dim_customers", "dim_date"], CUSTOMER_PAYOUT_FREQUENCY_SQL)

_DAYS = f"date_diff('day', {_utc_date('scheduled_at')}, {_utc_date('executed_at')})"

MART_PAYOUT_METRICS_SQL = f"""
SELECT p.total_payouts_count, p.completed_payouts_count, p.scheduled_payouts_count, p.processing_payouts_count,
       p.failed_payouts_count, p.cancelled_payouts_count, p.total_payout_amount, p.completed_payout_amount,
       p.pending_payout_amount, p.avg_payout_amount, p.max_payout_amount, p.min_payout_amount,
       {_pct('p.completed_payouts_count', 'p.total_payouts_count')} AS payout_success_rate,
       {_pct('p.failed_payouts_count', 'p.total_payouts_count')} AS payout_failure_rate,
       {_round2_div('p.days_sum', 'p.days_n', decimal=False)} AS avg_days_to_execute,
       p.max_days_to_execute, p.min_days_to_execute,
       c.customers_with_payouts, c.avg_payouts_per_customer
FROM (
  SELECT count(*) AS total_payouts_count,
         {_status_count('COMPLETED')} AS completed_payouts_count,
         {_status_count('SCHEDULED')} AS scheduled_payouts_count,
         {_status_count('PROCESSING')} AS processing_payouts_count, {_status_count('FAILED')} AS failed_payouts_count,
         {_status_count('CANCELLED')} AS cancelled_payouts_count,
         CAST(sum(payout_amount) AS DECIMAL(38,9)) AS total_payout_amount,
         CAST(sum(CASE WHEN payout_status = 'COMPLETED' THEN payout_amount ELSE 0 END) AS DECIMAL(38,9))
           AS completed_payout_amount,
         CAST(sum(CASE WHEN payout_status IN ('SCHEDULED', 'PROCESSING') THEN payout_amount ELSE 0 END)
              AS DECIMAL(38,9)) AS pending_payout_amount,
         {_avg9('payout_amount')} AS avg_payout_amount,
         CAST(max(payout_amount) AS DECIMAL(38,9)) AS max_payout_amount,
         CAST(min(payout_amount) AS DECIMAL(38,9)) AS min_payout_amount,
         sum({_DAYS}) AS days_sum, count({_DAYS}) AS days_n,
         CAST(max({_DAYS}) AS BIGINT) AS max_days_to_execute, CAST(min({_DAYS}) AS BIGINT) AS min_days_to_execute
  FROM fact_payouts
) p, (
  SELECT count(*) AS customers_with_payouts,
         CAST(sum(n) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_payouts_per_customer
  FROM (SELECT recipient_customer_key, count(*) AS n FROM fact_payouts
        WHERE recipient_customer_key IN (SELECT customer_key FROM dim_customers) GROUP BY 1)
) c
"""
MODELS["mart_payout_metrics"] = (["fact_payouts", "dim_customers"], MART_PAYOUT_METRICS_SQL)

# ---------------------------------------------------------------- reports


def _group_stats(source: str, key: str, count_name: str, amount: str, sum_name: str, avg_name: str | None,
                 order: str) -> str:
    avg = f", {_avg9(amount)} AS {avg_name}" if avg_name else ""
    return (f"SELECT {key}, count(*) AS {count_name}, CAST(sum({amount}) AS DECIMAL(38,9)) AS {sum_name}{avg} "
            f"FROM {source} GROUP BY {key} ORDER BY {order}")


def _one_row_stats(source: str, count_name: str, amount: str, sum_name: str, avg_name: str) -> str:
    return (f"SELECT count(*) AS {count_name}, CAST(sum({amount}) AS DECIMAL(38,9)) AS {sum_name}, "
            f"{_avg9(amount)} AS {avg_name} FROM {source}")


FEES_PER_TRANSACTION_SQL = """
SELECT f.transaction_id, f.transaction_amount, CAST(coalesce(s.t, 0) AS DECIMAL(38,9)) AS total_fees_for_transaction
FROM fact_transactions f LEFT JOIN (SELECT transaction_id, sum(amount) AS t FROM stg_fees GROUP BY 1) s
  ON f.transaction_id = s.transaction_id
"""

FEE_TYPE_BREAKDOWN_SQL = f"""
SELECT fee_type, count(*) AS fee_count, CAST(sum(amount) AS DECIMAL(38,9)) AS fee_amount_total,
       {_avg9('amount')} AS avg_fee_amount, CAST(max(amount) AS DECIMAL(38,9)) AS max_fee_amount,
       CAST(min(amount) AS DECIMAL(38,9)) AS min_fee_amount
FROM stg_fees GROUP BY fee_type
"""

DISPUTE_REASON_BREAKDOWN_SQL = f"""
SELECT reason AS dispute_reason, count(*) AS dispute_count, CAST(sum(amount) AS DECIMAL(38,9)) AS dispute_amount,
       {_pct('count(*)', '(SELECT count(*) FROM stg_disputes)')} AS reason_percentage
FROM stg_disputes WHERE reason IS NOT NULL GROUP BY reason ORDER BY dispute_count DESC
"""

CUSTOMERS_BY_TYPE_SQL = """
SELECT customer_type, count(*) AS customer_count FROM stg_customers GROUP BY 1 ORDER BY 2 DESC
"""

CUSTOMERS_BY_KYC_SQL = """
SELECT kyc_status, count(*) AS customer_count FROM stg_customers GROUP BY 1 ORDER BY 2 DESC
"""

UNVERIFIED_CUSTOMERS_SQL = """
SELECT customer_id, email, kyc_status FROM stg_customers WHERE kyc_status <> 'VERIFIED'
ORDER BY created_at ASC NULLS FIRST
"""

METHODS_BY_TYPE_SQL = """
SELECT method_type, count(*) AS method_count FROM stg_payment_methods GROUP BY 1 ORDER BY 2 DESC
"""

DEFAULT_METHODS_SQL = """
SELECT customer_id, payment_method_id, method_type FROM stg_payment_methods WHERE is_default
"""

TRANSACTIONS_BY_STATUS_SQL = _group_stats(
        "stg_transactions", "status", "transaction_count", "amount", "total_amount", "avg_amount",
        "transaction_count DESC")

TRANSACTION_VOLUME_SQL = f"""
SELECT count(*) AS total_transactions, CAST(sum(amount) AS DECIMAL(38,9)) AS total_amount,
       {_avg9('amount')} AS avg_amount, min(amount) AS min_amount, max(amount) AS max_amount
FROM stg_transactions
"""

TRANSACTIONS_BY_DEBTOR_SQL = _group_stats(
        "stg_transactions", "debtor_customer_id", "transaction_count", "amount", "total_sent", "avg_sent",
        "total_sent DESC NULLS LAST")

LEDGER_STRUCTURE_SQL = """
SELECT transaction_id, direction, amount, total_debit, total_credit, is_balanced, count(*) AS leg_count
FROM stg_transaction_legs GROUP BY ALL ORDER BY transaction_id
"""

LEDGER_BALANCE_STATUS_SQL = """
SELECT DISTINCT transaction_id, total_debit, total_credit, CAST(abs(total_debit - total_credit) AS DECIMAL(38,9))
       AS difference, CASE WHEN total_debit = total_credit THEN 'BALANCED' ELSE 'UNBALANCED' END AS accounting_status
FROM stg_transaction_legs ORDER BY difference DESC
"""

LEDGER_LEG_ANOMALIES_SQL = """
SELECT transaction_id, count(DISTINCT direction) AS direction_count, count(*) AS total_legs
FROM stg_transaction_legs GROUP BY 1 HAVING count(DISTINCT direction) <> 2 OR count(*) <> 2
"""

REFUND_STATS_SQL = _one_row_stats("stg_refunds", "total_refunds", "amount",
                                                     "total_refund_amount", "avg_refund_amount")

REFUNDS_BY_STATUS_SQL = _group_stats(
        "stg_refunds", "status", "refund_count", "amount", "total_amount", None, "refund_count DESC")

DISPUTE_STATS_SQL = _one_row_stats("stg_disputes", "total_disputes", "amount",
                                                       "total_dispute_amount", "avg_dispute_amount")

DISPUTES_BY_STATUS_SQL = _group_stats(
        "stg_disputes", "status", "dispute_count", "amount", "total_amount", None, "dispute_count DESC")

FEE_STATS_SQL = _one_row_stats("stg_fees", "total_fees", "amount", "total_fee_amount",
                                               "avg_fee_amount")

FEES_BY_TYPE_SQL = _group_stats(
        "stg_fees", "fee_type", "fee_count", "amount", "total_amount", "avg_amount", "total_amount DESC NULLS LAST")

ACTIVE_CUSTOMERS_SQL = """
SELECT customer_id, customer_type, email, kyc_status FROM dim_customers WHERE is_active ORDER BY customer_id
"""

VERIFIED_CUSTOMERS_SQL = """
SELECT customer_id, customer_type, email FROM dim_customers WHERE is_kyc_verified ORDER BY customer_id
"""

METHODS_WITH_CUSTOMER_SQL = """
SELECT m.payment_method_key, m.payment_method_id, m.customer_id, m.method_type, m.is_default, c.customer_type,
       c.email
FROM dim_payment_methods m LEFT JOIN dim_customers c ON m.customer_key = c.customer_key
ORDER BY m.customer_id, m.created_at
"""

TRANSACTIONS_IN_CONTEXT_SQL = """
SELECT f.transaction_key, f.transaction_id, d.calendar_date, dc.customer_id AS debtor_id,
       cc.customer_id AS creditor_id, m.method_type, f.transaction_amount, f.currency, f.transaction_status
FROM fact_transactions f
LEFT JOIN dim_date d ON f.date_key = d.date_key
LEFT JOIN dim_customers dc ON f.debtor_customer_key = dc.customer_key
LEFT JOIN dim_customers cc ON f.creditor_customer_key = cc.customer_key
LEFT JOIN dim_payment_methods m ON f.payment_method_key = m.payment_method_key
ORDER BY d.calendar_date DESC NULLS LAST
"""

VOLUME_BY_DATE_SQL = f"""
SELECT d.calendar_date, d.day_name, count(*) AS transaction_count,
       CAST(sum(f.transaction_amount) AS DECIMAL(38,9)) AS total_amount, {_avg9('f.transaction_amount')} AS avg_amount
FROM fact_transactions f LEFT JOIN dim_date d ON f.date_key = d.date_key
GROUP BY d.calendar_date, d.day_name ORDER BY d.calendar_date DESC NULLS LAST
"""

VOLUME_BY_METHOD_SQL = f"""
SELECT m.method_type, count(*) AS transaction_count,
       CAST(sum(f.transaction_amount) AS DECIMAL(38,9)) AS total_amount, {_avg9('f.transaction_amount')} AS avg_amount
FROM fact_transactions f LEFT JOIN dim_payment_methods m ON f.payment_method_key = m.payment_method_key
GROUP BY m.method_type ORDER BY total_amount DESC NULLS LAST
"""

VOLUME_BY_CUSTOMER_SQL = f"""
SELECT c.customer_id, c.customer_type, count(*) AS transaction_count,
       CAST(sum(f.transaction_amount) AS DECIMAL(38,9)) AS total_sent, {_avg9('f.transaction_amount')} AS avg_sent
FROM fact_transactions f LEFT JOIN dim_customers c ON f.debtor_customer_key = c.customer_key
GROUP BY c.customer_id, c.customer_type ORDER BY total_sent DESC NULLS LAST
"""

TRANSACTIONS_WITH_REFUNDS_SQL = f"""
SELECT transaction_id, transaction_amount, refund_amount,
       {_share('refund_amount', 'transaction_amount')} AS refund_percentage, net_transaction_amount
FROM fact_transaction_details WHERE refund_amount > 0 ORDER BY refund_amount DESC
"""

TRANSACTIONS_WITH_DISPUTES_SQL = f"""
SELECT transaction_id, transaction_amount, dispute_amount,
       {_share('dispute_amount', 'transaction_amount')} AS dispute_percentage
FROM fact_transaction_details WHERE dispute_amount > 0 ORDER BY dispute_amount DESC
"""

TRANSACTIONS_WITH_FEES_SQL = f"""
SELECT transaction_id, transaction_amount, fee_amount, {_share('fee_amount', 'transaction_amount')} AS fee_percentage,
       net_transaction_amount
FROM fact_transaction_details WHERE fee_amount > 0 ORDER BY fee_amount DESC
"""

NET_TRANSACTION_IMPACT_SQL = f"""
SELECT *, {_share('total_refunds', 'gross_amount')} AS refund_rate, {_share('total_fees', 'gross_amount')} AS fee_rate
FROM (SELECT count(*) AS total_transactions, CAST(sum(transaction_amount) AS DECIMAL(38,9)) AS gross_amount,
             CAST(sum(refund_amount) AS DECIMAL(38,9)) AS total_refunds,
             CAST(sum(fee_amount) AS DECIMAL(38,9)) AS total_fees,
             CAST(sum(net_transaction_amount) AS DECIMAL(38,9)) AS net_amount
      FROM fact_transaction_details)
"""

PAYOUTS_IN_CONTEXT_SQL = """
SELECT p.payout_key, p.payout_id, d.calendar_date, c.customer_id, c.customer_type, p.payout_amount, p.currency,
       p.payout_status, p.scheduled_at, p.executed_at
FROM fact_payouts p LEFT JOIN dim_date d ON p.date_key = d.date_key
LEFT JOIN dim_customers c ON p.recipient_customer_key = c.customer_key
ORDER BY d.calendar_date DESC NULLS LAST
"""

PAYOUTS_BY_DATE_SQL = f"""
SELECT d.calendar_date, count(*) AS payout_count, CAST(sum(p.payout_amount) AS DECIMAL(38,9)) AS total_payout,
       {_avg9('p.payout_amount')} AS avg_payout
FROM fact_payouts p LEFT JOIN dim_date d ON p.date_key = d.date_key
GROUP BY d.calendar_date ORDER BY d.calendar_date DESC NULLS LAST
"""

PAYOUTS_BY_CUSTOMER_SQL = f"""
SELECT c.customer_id, c.customer_type, count(*) AS payout_count,
       CAST(sum(p.payout_amount) AS DECIMAL(38,9)) AS total_payout, {_avg9('p.payout_amount')} AS avg_payout
FROM fact_payouts p LEFT JOIN dim_customers c ON p.recipient_customer_key = c.customer_key
GROUP BY c.customer_id, c.customer_type ORDER BY total_payout DESC NULLS LAST
"""

PAYOUTS_BY_STATUS_SQL = _group_stats(
        "fact_payouts", "payout_status", "payout_count", "payout_amount", "total_amount", None,
        "payout_count DESC")

CUSTOMER_ACTIVITY_SQL = """
SELECT c.customer_id, c.customer_type, c.kyc_status, c.is_active, coalesce(t.n, 0) AS transaction_count,
       t.s AS total_sent, coalesce(p.n, 0) AS payout_count, p.s AS total_payouts
FROM dim_customers c
LEFT JOIN (SELECT debtor_customer_key AS k, count(*) AS n, CAST(sum(transaction_amount) AS DECIMAL(38,9)) AS s
           FROM fact_transactions GROUP BY 1) t ON c.customer_key = t.k
LEFT JOIN (SELECT recipient_customer_key AS k, count(*) AS n, CAST(sum(payout_amount) AS DECIMAL(38,9)) AS s
           FROM fact_payouts GROUP BY 1) p ON c.customer_key = p.k
ORDER BY total_sent DESC NULLS LAST
"""

MONTHLY_REVENUE_SQL = """
SELECT d.year, d.month, d.month_name, count(*) AS transaction_count,
       CAST(sum(t.transaction_amount) AS DECIMAL(38,9)) AS gross_revenue,
       CAST(sum(t.refund_amount) AS DECIMAL(38,9)) AS refunds, CAST(sum(t.fee_amount) AS DECIMAL(38,9)) AS fees,
       CAST(sum(t.net_transaction_amount) AS DECIMAL(38,9)) AS net_revenue
FROM fact_transaction_details t
LEFT JOIN fact_transactions f ON t.transaction_key = f.transaction_key
LEFT JOIN dim_date d ON f.date_key = d.date_key
GROUP BY d.year, d.month, d.month_name ORDER BY d.year NULLS FIRST, d.month NULLS FIRST
"""

CUSTOMER_KEY_METRICS_SQL = """
SELECT count(*) AS total_customers, count(*) FILTER (WHERE is_active) AS active_customers,
       count(*) FILTER (WHERE is_kyc_verified) AS verified_customers
FROM dim_customers
"""

TRANSACTION_KEY_METRICS_SQL = f"""
SELECT count(*) AS total_transactions, CAST(sum(transaction_amount) AS DECIMAL(38,9)) AS total_volume,
       {_avg9('transaction_amount')} AS avg_transaction, min(transaction_amount) AS min_transaction,
       max(transaction_amount) AS max_transaction
FROM fact_transactions
"""

METHOD_KEY_METRICS_SQL = """
SELECT count(*) AS total_methods, count(DISTINCT customer_key) AS customers_with_methods,
       count(*) FILTER (WHERE is_default) AS default_methods
FROM dim_payment_methods
"""

QUERIES: dict[str, tuple[list[str], str]] = {
    "fees_per_transaction": (["fact_transactions", "stg_fees"], FEES_PER_TRANSACTION_SQL),
    "fee_type_breakdown": (["stg_fees"], FEE_TYPE_BREAKDOWN_SQL),
    "dispute_reason_breakdown": (["stg_disputes"], DISPUTE_REASON_BREAKDOWN_SQL),
    "customers_by_type": (["stg_customers"], CUSTOMERS_BY_TYPE_SQL),
    "customers_by_kyc": (["stg_customers"], CUSTOMERS_BY_KYC_SQL),
    "unverified_customers": (["stg_customers"], UNVERIFIED_CUSTOMERS_SQL),
    "methods_by_type": (["stg_payment_methods"], METHODS_BY_TYPE_SQL),
    "default_methods": (["stg_payment_methods"], DEFAULT_METHODS_SQL),
    "transactions_by_status": (["stg_transactions"], TRANSACTIONS_BY_STATUS_SQL),
    "transaction_volume": (["stg_transactions"], TRANSACTION_VOLUME_SQL),
    "transactions_by_debtor": (["stg_transactions"], TRANSACTIONS_BY_DEBTOR_SQL),
    "ledger_structure": (["stg_transaction_legs"], LEDGER_STRUCTURE_SQL),
    "ledger_balance_status": (["stg_transaction_legs"], LEDGER_BALANCE_STATUS_SQL),
    "ledger_leg_anomalies": (["stg_transaction_legs"], LEDGER_LEG_ANOMALIES_SQL),
    "refund_stats": (["stg_refunds"], REFUND_STATS_SQL),
    "refunds_by_status": (["stg_refunds"], REFUNDS_BY_STATUS_SQL),
    "dispute_stats": (["stg_disputes"], DISPUTE_STATS_SQL),
    "disputes_by_status": (["stg_disputes"], DISPUTES_BY_STATUS_SQL),
    "fee_stats": (["stg_fees"], FEE_STATS_SQL),
    "fees_by_type": (["stg_fees"], FEES_BY_TYPE_SQL),
    "active_customers": (["dim_customers"], ACTIVE_CUSTOMERS_SQL),
    "verified_customers": (["dim_customers"], VERIFIED_CUSTOMERS_SQL),
    "methods_with_customer": (["dim_payment_methods", "dim_customers"], METHODS_WITH_CUSTOMER_SQL),
    "transactions_in_context": (["fact_transactions", "dim_date", "dim_customers", "dim_payment_methods"], TRANSACTIONS_IN_CONTEXT_SQL),
    "volume_by_date": (["fact_transactions", "dim_date"], VOLUME_BY_DATE_SQL),
    "volume_by_method": (["fact_transactions", "dim_payment_methods"], VOLUME_BY_METHOD_SQL),
    "volume_by_customer": (["fact_transactions", "dim_customers"], VOLUME_BY_CUSTOMER_SQL),
    "transactions_with_refunds": (["fact_transaction_details"], TRANSACTIONS_WITH_REFUNDS_SQL),
    "transactions_with_disputes": (["fact_transaction_details"], TRANSACTIONS_WITH_DISPUTES_SQL),
    "transactions_with_fees": (["fact_transaction_details"], TRANSACTIONS_WITH_FEES_SQL),
    "net_transaction_impact": (["fact_transaction_details"], NET_TRANSACTION_IMPACT_SQL),
    "payouts_in_context": (["fact_payouts", "dim_date", "dim_customers"], PAYOUTS_IN_CONTEXT_SQL),
    "payouts_by_date": (["fact_payouts", "dim_date"], PAYOUTS_BY_DATE_SQL),
    "payouts_by_customer": (["fact_payouts", "dim_customers"], PAYOUTS_BY_CUSTOMER_SQL),
    "payouts_by_status": (["fact_payouts"], PAYOUTS_BY_STATUS_SQL),
    "customer_activity": (["dim_customers", "fact_transactions", "fact_payouts"], CUSTOMER_ACTIVITY_SQL),
    "monthly_revenue": (["fact_transaction_details", "fact_transactions", "dim_date"], MONTHLY_REVENUE_SQL),
    "customer_key_metrics": (["dim_customers"], CUSTOMER_KEY_METRICS_SQL),
    "transaction_key_metrics": (["fact_transactions"], TRANSACTION_KEY_METRICS_SQL),
    "method_key_metrics": (["dim_payment_methods"], METHOD_KEY_METRICS_SQL),
}


def _closure(names: list[str], catalogue: dict[str, tuple[list[str], str]]) -> list[str]:
    """Models needed by ``names``, each after the models it reads."""
    ordered: list[str] = []

    def visit(n: str) -> None:
        if n in ordered:
            return
        for dep in catalogue[n][0]:
            visit(dep)
        ordered.append(n)

    for n in names:
        visit(n)
    return ordered


def reference_sql(name: str, as_of: datetime | str | None = None) -> str:
    """One DuckDB statement computing model or report ``name`` from the raw views.

    ``as_of`` pins the build time; when omitted the statement uses the time
    DuckDB runs it.
    """
    catalogue = {**MODELS, **QUERIES}
    deps, body = catalogue[name]
    ctes = _closure(deps, catalogue)
    if name in MODELS:
        ctes = [c for c in ctes if c != name]
    sql = ""
    if ctes:
        sql = "WITH " + ",\n".join(f"{c} AS ({catalogue[c][1]})" for c in ctes) + "\n"
    sql += body
    stamp = "epoch_us(now())" if as_of is None else f"CAST({as_of_micros(to_as_of(as_of))} AS BIGINT)"
    return sql.replace(AS_OF, stamp)


def names() -> list[str]:
    """Every model and report that has reference SQL."""
    return [*MODELS, *QUERIES]


# ---------------------------------------------------------------- quality checks
# The checks are stated once, in the suite's lists; each statement below
# unions one SELECT per listed column or relationship.


def _union_all(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _not_in(values) -> str:
    return ", ".join(repr(v) for v in values)


CHECK_NOT_NULL_SQL = _union_all([
    f"SELECT '{m}' AS model, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS failing_rows FROM {m}"
    for m, cols in Q.REQUIRED_COLUMNS.items() for c in cols])

CHECK_UNIQUE_KEYS_SQL = _union_all([
    f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS key_value, count(*) AS occurrences "
    f"FROM {m} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1" for m, c in Q.UNIQUE_KEYS])

CHECK_ACCEPTED_VALUES_SQL = _union_all([
    f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS rows FROM {m} "
    f"WHERE {c} IS NOT NULL AND CAST({c} AS VARCHAR) NOT IN ({_not_in(vals)}) "
    f"GROUP BY CAST({c} AS VARCHAR)" for (m, c), vals in V.ACCEPTED_VALUES.items()])

CHECK_RELATIONSHIPS_SQL = _union_all([
    f"SELECT '{ch}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS rows FROM {ch} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) GROUP BY {c}"
    for ch, c, p, pc in Q.RELATIONSHIPS])

CHECK_FORBIDDEN_VALUES_SQL = _union_all([
    f"SELECT '{m}' AS model, '{c}' AS column_name, '{v}' AS value, count(*) FILTER (WHERE {c} = '{v}') "
    f"AS failing_rows FROM {m}" for m, c, v in V.FORBIDDEN_VALUES])

CHECK_SELF_TRANSFER_SQL = """
SELECT transaction_id, debtor_customer_id, creditor_customer_id FROM stg_transactions
WHERE debtor_customer_id = creditor_customer_id"""

CHECK_LEG_COUNT_SQL = """
SELECT transaction_id, count(*) AS leg_count FROM stg_transaction_legs GROUP BY 1 HAVING count(*) <> 2"""

CHECK_LEDGER_BALANCE_SQL = """
SELECT DISTINCT transaction_id, total_debit, total_credit, is_balanced FROM stg_transaction_legs
WHERE abs(total_debit - total_credit) > 0.01 OR NOT is_balanced"""

CHECK_NET_AMOUNT_SQL = """
SELECT transaction_id, net_transaction_amount, calculated_net,
       CAST(net_transaction_amount - calculated_net AS DECIMAL(38,9)) AS difference
FROM (SELECT transaction_id, net_transaction_amount,
             CAST(transaction_amount - refund_amount - fee_amount AS DECIMAL(38,9)) AS calculated_net
      FROM fact_transaction_details)
WHERE abs(net_transaction_amount - calculated_net) > 0.01"""

CHECK_COMPLETENESS_SQL = _union_all([
    f"SELECT '{up}' AS model, CAST({k} AS VARCHAR) AS missing_id FROM {up} "
    f"WHERE {k} NOT IN (SELECT {k} FROM {down} WHERE {k} IS NOT NULL)" for up, down, k in Q.COMPLETENESS])

CHECK_POSITIVE_AMOUNTS_SQL = _union_all(
    [f"SELECT '{m}' AS model, {k} AS row_id, CAST(amount AS DECIMAL(38,9)) AS amount FROM {m} WHERE amount <= 0"
     for m, k in Q.MONEY_TABLES]
    + ["SELECT 'stg_transaction_legs' AS model, concat_ws('|', transaction_id, direction, currency) AS row_id, "
       "CAST(amount AS DECIMAL(38,9)) AS amount FROM stg_transaction_legs WHERE amount <= 0"])


def _rate(e: str) -> str:
    key = NATURAL_KEYS[e]
    return f"1.0 - CAST(count(DISTINCT {key}) AS DOUBLE) / CAST(count(*) AS DOUBLE)"


CHECK_DUPLICATE_RATE_SQL = _union_all([
    f"SELECT 'raw_{e}' AS table_name, count(*) AS rows, count(DISTINCT {NATURAL_KEYS[e]}) AS distinct_keys, "
    f"CASE WHEN count(*) = 0 THEN 0.0 ELSE {_rate(e)} END AS duplicate_rate, "
    f"CASE WHEN count(*) = 0 THEN false ELSE {_rate(e)} > 0.05 END AS exceeds_threshold FROM raw_{e}"
    for e in CDC_TABLES])

# Models written by the build, in build order (the KPI row is counted from the daily mart).
BUILD_MODELS = ["stg_customers", "stg_payment_methods", "stg_transactions", "stg_transaction_legs", "stg_refunds",
                "stg_disputes", "stg_fees", "stg_mandates", "stg_payouts", "dim_customers", "dim_payment_methods",
                "dim_date", "fact_transactions", "fact_transaction_details", "fact_payouts",
                "mart_transaction_metrics", "mart_customer_metrics", "mart_refund_dispute_metrics",
                "mart_fee_metrics", "mart_payout_metrics"]

WAREHOUSE_BUILD_SQL = _union_all(
    [f"SELECT '{m}' AS model, count(*) AS row_count FROM {m}" for m in BUILD_MODELS]
    + ["SELECT 'kpi_summary' AS model, CAST(count(*) > 0 AS BIGINT) AS row_count FROM mart_transaction_metrics"])

QUALITY_REPORT_SQL = (
    "SELECT check_name, model, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'error' END AS status FROM (\n"
    + _union_all(
        [f"SELECT 'not_null__{m}__{c}' AS check_name, '{m}' AS model, count(*) FILTER (WHERE {c} IS NULL) "
         f"AS failures FROM {m}" for m, cols in Q.REQUIRED_COLUMNS.items() for c in cols]
        + [f"SELECT 'unique__{m}__{c}', '{m}', count(*) FROM (SELECT {c} FROM {m} WHERE {c} IS NOT NULL "
           f"GROUP BY {c} HAVING count(*) > 1)" for m, c in Q.UNIQUE_KEYS]
        + [f"SELECT 'accepted_values__{m}__{c}', '{m}', count(DISTINCT CAST({c} AS VARCHAR)) FROM {m} "
           f"WHERE {c} IS NOT NULL AND CAST({c} AS VARCHAR) NOT IN ({_not_in(vals)})"
           for (m, c), vals in V.ACCEPTED_VALUES.items()]
        + [f"SELECT 'relationships__{ch}__{c}', '{ch}', count(*) FROM {ch} WHERE {c} IS NOT NULL AND {c} NOT IN "
           f"(SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)" for ch, c, p, pc in Q.RELATIONSHIPS]
        + [f"SELECT 'forbidden_value__{m}__{c}', '{m}', count(*) FILTER (WHERE {c} = '{v}') FROM {m}"
           for m, c, v in V.FORBIDDEN_VALUES]
        + ["SELECT 'self_transfer__stg_transactions__debtor_customer_id', 'stg_transactions', count(*) "
           "FROM stg_transactions WHERE debtor_customer_id = creditor_customer_id"])
    + "\n)")

QUERIES.update({
    "check_not_null": (sorted(Q.REQUIRED_COLUMNS), CHECK_NOT_NULL_SQL),
    "check_unique_keys": (sorted({m for m, _ in Q.UNIQUE_KEYS}), CHECK_UNIQUE_KEYS_SQL),
    "check_accepted_values": (sorted({m for m, _ in V.ACCEPTED_VALUES}), CHECK_ACCEPTED_VALUES_SQL),
    "check_relationships": (sorted({r[0] for r in Q.RELATIONSHIPS} | {r[2] for r in Q.RELATIONSHIPS}),
                            CHECK_RELATIONSHIPS_SQL),
    "check_forbidden_values": (sorted({m for m, _, _ in V.FORBIDDEN_VALUES}), CHECK_FORBIDDEN_VALUES_SQL),
    "check_self_transfer": (["stg_transactions"], CHECK_SELF_TRANSFER_SQL),
    "check_leg_count": (["stg_transaction_legs"], CHECK_LEG_COUNT_SQL),
    "check_ledger_balance": (["stg_transaction_legs"], CHECK_LEDGER_BALANCE_SQL),
    "check_net_amount": (["fact_transaction_details"], CHECK_NET_AMOUNT_SQL),
    "check_completeness": (sorted({a for a, _, _ in Q.COMPLETENESS} | {b for _, b, _ in Q.COMPLETENESS}),
                           CHECK_COMPLETENESS_SQL),
    "check_positive_amounts": (sorted({m for m, _ in Q.MONEY_TABLES} | {"stg_transaction_legs"}),
                               CHECK_POSITIVE_AMOUNTS_SQL),
    "check_duplicate_rate": ([], CHECK_DUPLICATE_RATE_SQL),
    "warehouse_build": (BUILD_MODELS, WAREHOUSE_BUILD_SQL),
    "quality_report": (BUILD_MODELS, QUALITY_REPORT_SQL),
})


CUSTOMER_LIST_SQL = "SELECT * FROM stg_customers ORDER BY created_at DESC NULLS LAST"

METHODS_BY_CUSTOMER_SQL = """
SELECT customer_id, payment_method_id, method_type, is_default, created_at FROM stg_payment_methods
ORDER BY customer_id, created_at"""

TRANSACTION_LIST_SQL = """
SELECT transaction_id, debtor_customer_id, creditor_customer_id, amount, currency, status, created_at
FROM stg_transactions ORDER BY created_at DESC NULLS LAST"""

REFUND_LIST_SQL = """
SELECT refund_id, original_transaction_id, amount, currency, reason, status, created_at FROM stg_refunds
ORDER BY created_at DESC NULLS LAST"""

DISPUTE_LIST_SQL = """
SELECT dispute_id, transaction_id, amount, currency, reason, status, created_at FROM stg_disputes
ORDER BY created_at DESC NULLS LAST"""

FEE_LIST_SQL = "SELECT * FROM stg_fees ORDER BY created_at DESC NULLS LAST"

CUSTOMER_DIMENSION_LIST_SQL = "SELECT * FROM dim_customers ORDER BY created_at DESC NULLS LAST"

DEFAULT_METHODS_DIM_SQL = """
SELECT customer_id, payment_method_id, method_type FROM dim_payment_methods WHERE is_default"""

TRANSACTION_DETAIL_LIST_SQL = """
SELECT transaction_id, transaction_amount, refund_amount, dispute_amount, fee_amount, refund_count, dispute_count,
       fee_count, net_transaction_amount
FROM fact_transaction_details ORDER BY transaction_id"""

QUERIES.update({
    "customer_list": (["stg_customers"], CUSTOMER_LIST_SQL),
    "methods_by_customer": (["stg_payment_methods"], METHODS_BY_CUSTOMER_SQL),
    "transaction_list": (["stg_transactions"], TRANSACTION_LIST_SQL),
    "refund_list": (["stg_refunds"], REFUND_LIST_SQL),
    "dispute_list": (["stg_disputes"], DISPUTE_LIST_SQL),
    "fee_list": (["stg_fees"], FEE_LIST_SQL),
    "customer_dimension_list": (["dim_customers"], CUSTOMER_DIMENSION_LIST_SQL),
    "default_methods_dim": (["dim_payment_methods"], DEFAULT_METHODS_DIM_SQL),
    "transaction_detail_list": (["fact_transaction_details"], TRANSACTION_DETAIL_LIST_SQL),
})


KPI_SUMMARY_SQL = f"""
SELECT l.transaction_count, l.completed_transaction_count, l.failed_transaction_count, l.pending_transaction_count,
       l.total_transaction_amount, l.avg_transaction_amount, l.transaction_success_rate, l.transaction_failure_rate,
       c.total_customers, c.active_customers_30d, c.active_customers_90d, c.kyc_verified_customers,
       c.inactive_customers, c.total_customer_lifetime_value, c.avg_customer_lifetime_value,
       r.total_refunds_count, r.total_refund_amount, r.refund_rate_percent, r.total_disputes_count,
       r.total_dispute_amount, r.dispute_rate_percent, r.combined_risk_rate_percent,
       f.total_fees_collected, f.fee_margin_percent, f.avg_fee_per_transaction,
       p.total_payouts_count, p.completed_payouts_count, p.payout_success_rate, p.total_payout_amount,
       p.avg_payout_amount, p.pending_payout_amount, p.avg_days_to_execute,
       {_pct('f.total_fees_collected', 'l.total_transaction_amount')} AS fee_to_transaction_ratio_percent,
       {_pct('c.active_customers_30d', 'c.total_customers')} AS customer_activation_rate_30d,
       {_round2_div('l.total_transaction_amount', 'c.total_customers', decimal=True)} AS revenue_per_customer,
       {_round2_div('f.total_fees_collected', 'c.total_customers', decimal=True)} AS fee_revenue_per_customer,
       {_pct('(l.total_transaction_amount - r.total_refund_amount)', 'l.total_transaction_amount')}
         AS net_transaction_rate_percent,
       make_timestamp({AS_OF}) AS report_generated_at, CAST(make_timestamp({AS_OF}) AS DATE) AS report_date
FROM (SELECT * FROM mart_transaction_metrics ORDER BY calendar_date DESC NULLS LAST, date_key DESC NULLS LAST
      LIMIT 1) l,
     (SELECT count(*) AS total_customers,
             CAST(sum(CASE WHEN is_active_customer_30d THEN 1 ELSE 0 END) AS BIGINT) AS active_customers_30d,
             CAST(sum(CASE WHEN is_active_customer_90d THEN 1 ELSE 0 END) AS BIGINT) AS active_customers_90d,
             CAST(sum(CASE WHEN is_kyc_verified THEN 1 ELSE 0 END) AS BIGINT) AS kyc_verified_customers,
             CAST(sum(CASE WHEN total_transactions_count = 0 THEN 1 ELSE 0 END) AS BIGINT) AS inactive_customers,
             CAST(sum(customer_lifetime_value) AS DECIMAL(38,9)) AS total_customer_lifetime_value,
             {_avg9('customer_lifetime_value')} AS avg_customer_lifetime_value
      FROM mart_customer_metrics) c,
     mart_refund_dispute_metrics r, mart_fee_metrics f, mart_payout_metrics p
"""
MODELS["kpi_summary"] = (["mart_transaction_metrics", "mart_customer_metrics", "mart_refund_dispute_metrics",
                          "mart_fee_metrics", "mart_payout_metrics"], KPI_SUMMARY_SQL)


LEDGER_CURRENCY_EXPOSURE_SQL = """
SELECT currency, direction, count(DISTINCT transaction_id) AS transaction_count, count(*) AS ledger_rows,
       CAST(sum(amount) AS DECIMAL(38,9)) AS total_amount
FROM stg_transaction_legs GROUP BY currency, direction ORDER BY currency NULLS FIRST, direction"""

MANDATES_BY_STATUS_SQL = """
SELECT status, count(*) AS mandate_count, count(DISTINCT customer_id) AS customer_count
FROM stg_mandates GROUP BY status ORDER BY mandate_count DESC"""

QUERIES.update({
    "ledger_currency_exposure": (["stg_transaction_legs"], LEDGER_CURRENCY_EXPOSURE_SQL),
    "mandates_by_status": (["stg_mandates"], MANDATES_BY_STATUS_SQL),
})


REFUND_REASON_BREAKDOWN_SQL = f"""
SELECT reason AS refund_reason, count(*) AS refund_count, CAST(sum(amount) AS DECIMAL(38,9)) AS refund_amount,
       {_pct('count(*)', '(SELECT count(*) FROM stg_refunds)')} AS reason_percentage
FROM stg_refunds WHERE reason IS NOT NULL GROUP BY reason ORDER BY refund_count DESC
"""

PAYOUT_DELAY_BY_STATUS_SQL = f"""
SELECT payout_status, count(*) AS payout_count, count({_DAYS}) AS timed_payouts,
       {_round2_div(f'sum({_DAYS})', f'count({_DAYS})', decimal=False)} AS avg_days_to_execute,
       CAST(min({_DAYS}) AS BIGINT) AS min_days_to_execute, CAST(max({_DAYS}) AS BIGINT) AS max_days_to_execute
FROM fact_payouts GROUP BY payout_status ORDER BY payout_count DESC
"""

QUERIES.update({
    "refund_reason_breakdown": (["stg_refunds"], REFUND_REASON_BREAKDOWN_SQL),
    "payout_delay_by_status": (["fact_payouts"], PAYOUT_DELAY_BY_STATUS_SQL),
})


MANDATE_COVERAGE_SQL = f"""
SELECT customer_type, customer_count, covered_customers,
       {_pct('covered_customers', 'customer_count')} AS coverage_percent
FROM (
  SELECT c.customer_type, count(*) AS customer_count, count(v.customer_id) AS covered_customers
  FROM stg_customers c
  LEFT JOIN (SELECT DISTINCT m.customer_id FROM stg_mandates m
             JOIN stg_payment_methods p ON m.payment_method_id = p.payment_method_id AND m.customer_id = p.customer_id
             WHERE m.status = 'ACTIVE' AND p.is_default) v ON c.customer_id = v.customer_id
  GROUP BY c.customer_type
) ORDER BY customer_count DESC
"""

QUERIES.update({
    "mandate_coverage": (["stg_customers", "stg_payment_methods", "stg_mandates"], MANDATE_COVERAGE_SQL),
})


SETTLEMENT_BALANCES_SQL = """
SELECT customer_id, currency, received_amount, paid_out_amount, pending_amount,
       CAST(received_amount - paid_out_amount - pending_amount AS DECIMAL(38,9)) AS balance
FROM (
  SELECT coalesce(r.customer_id, p.customer_id) AS customer_id,
         CASE WHEN r.customer_id IS NULL THEN p.currency ELSE r.currency END AS currency,
         CAST(coalesce(received, 0) AS DECIMAL(38,9)) AS received_amount,
         CAST(coalesce(paid, 0) AS DECIMAL(38,9)) AS paid_out_amount,
         CAST(coalesce(pending, 0) AS DECIMAL(38,9)) AS pending_amount
  FROM (SELECT t.creditor_customer_id AS customer_id, upper(t.currency) AS currency, sum(d.net_transaction_amount) AS received
        FROM stg_transactions t JOIN fact_transaction_details d USING (transaction_id)
        WHERE t.status = 'COMPLETED' GROUP BY 1, 2) r
  FULL JOIN (SELECT recipient_customer_id AS customer_id, upper(currency) AS currency,
                    sum(amount) FILTER (status = 'COMPLETED') AS paid, sum(amount) FILTER (status <> 'COMPLETED') AS pending
             FROM stg_payouts WHERE status IN ('COMPLETED', 'SCHEDULED', 'PROCESSING') GROUP BY 1, 2) p
    ON r.customer_id = p.customer_id AND coalesce('=' || r.currency, '') = coalesce('=' || p.currency, '')
)
"""

LEDGER_RECONCILIATION_SQL = """
SELECT coalesce(t.transaction_id, l.transaction_id) AS transaction_id, t.amount AS transaction_amount, total_debit, total_credit,
       CAST(t.amount - total_debit AS DECIMAL(38,9)) AS difference,
       CASE WHEN l.legs IS NULL THEN 'MISSING_IN_LEDGER' WHEN t.transaction_id IS NULL THEN 'MISSING_IN_TRANSACTIONS'
            WHEN abs(t.amount - total_debit) < 0.01 THEN 'MATCHED' ELSE 'AMOUNT_MISMATCH' END AS reconciliation_status
FROM stg_transactions t
FULL JOIN (SELECT transaction_id, any_value(total_debit) AS total_debit, any_value(total_credit) AS total_credit, count(*) AS legs
           FROM stg_transaction_legs GROUP BY transaction_id) l ON t.transaction_id = l.transaction_id
"""

CUSTOMER_HISTORY_SQL = """
SELECT * FROM (
WITH seen AS (
  SELECT *, _airbyte_extracted_at AS seen_at, _ab_cdc_deleted_at IS NOT NULL AS gone,
         CASE WHEN lower(kyc_status) IN ('ok', 'done', 'yes') THEN 'VERIFIED' WHEN lower(kyc_status) = 'pending' THEN 'PENDING'
              WHEN lower(kyc_status) = 'rejected' THEN 'REJECTED' ELSE 'UNKNOWN' END AS kyc
  FROM raw_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id, _airbyte_extracted_at ORDER BY _airbyte_raw_id DESC) = 1
), compared AS (
  SELECT *, lag(gone) OVER w AS was_gone, lag(customer_type) OVER w AS type_before, lag(email) OVER w AS email_before,
         lag(phone_number) OVER w AS phone_before, lag(kyc) OVER w AS kyc_before
  FROM seen WINDOW w AS (PARTITION BY customer_id ORDER BY seen_at)
), numbered AS (
  SELECT *, count(*) FILTER (was_gone IS NULL OR was_gone OR gone OR customer_type IS DISTINCT FROM type_before
                             OR email IS DISTINCT FROM email_before OR phone_number IS DISTINCT FROM phone_before
                             OR kyc <> kyc_before) OVER (PARTITION BY customer_id ORDER BY seen_at) AS run
  FROM compared
), runs AS (
  SELECT customer_id, run, gone, min(seen_at) AS valid_from, any_value(customer_type) AS customer_type, any_value(email) AS email,
         any_value(phone_number) AS phone_number, any_value(kyc) AS kyc_status
  FROM numbered GROUP BY customer_id, run, gone
), ended AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to FROM runs
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY valid_from) AS version, customer_type, email,
       phone_number, kyc_status, valid_from, valid_to, valid_to IS NULL AS is_current
FROM ended WHERE NOT gone AND customer_id IN (SELECT customer_id FROM stg_customers)
)
"""

# The rules of each raw table: its key, and what rejects a kept row by its own values.
_RECONCILED = {
    "customers": ("customer_id", "customer_type IS NULL OR customer_type = 'samet'"),
    "payment_methods": ("payment_method_id", "false"),
    "transactions": ("transaction_id", "debtor_customer_id IS NULL OR creditor_customer_id IS NULL "
                     "OR debtor_customer_id = creditor_customer_id OR amount <= 0"),
    "refunds": ("refund_id", "amount <= 0"),
    "disputes": ("dispute_id", "reason IS NULL OR lower(reason) LIKE '%test%' OR amount <= 0"),
    "fees": ("fee_id", "fee_type IS NULL OR lower(fee_type) LIKE '%test%' OR amount <= 0"),
    "mandates": ("mandate_id", "false"),
    "payouts": ("payout_id", "amount <= 0"),
}


def _reconciled(entity: str, key: str, rejected: str) -> str:
    """Outcomes as differences of counts."""
    raw, live = f"raw_{entity}", f"(SELECT count(*) FROM raw_{entity} WHERE _ab_cdc_deleted_at IS NULL)"
    kept, staged = f"(SELECT count(*) FROM {_first(raw, key)})", f"(SELECT count(*) FROM stg_{entity})"
    refused = f"(SELECT count(*) FROM {_first(raw, key)} WHERE {rejected})"
    return "UNION ALL ".join(f"SELECT '{raw}' AS table_name, '{outcome}' AS outcome, {count} AS row_count\n" for outcome, count in {
        "deleted": f"(SELECT count(_ab_cdc_deleted_at) FROM {raw})", "duplicate": f"{live} - {kept}", "rejected": refused,
        "orphan": f"{kept} - {refused} - {staged}", "staged": staged}.items())


_LEG = "amount > 0 AND direction IN ('DEBIT', 'CREDIT', 'debit', 'credit')"
_KEPT_LEGS = f"SELECT DISTINCT transaction_id, direction FROM raw_transaction_legs WHERE _ab_cdc_deleted_at IS NULL AND {_LEG}"
_STAGED_LEGS = (f"SELECT count(*) FROM ({_KEPT_LEGS}) k WHERE EXISTS "
                "(SELECT 1 FROM stg_transaction_legs s WHERE s.transaction_id IS NOT DISTINCT FROM k.transaction_id)")

STAGING_RECONCILIATION_SQL = "SELECT * FROM (" + "UNION ALL ".join(_reconciled(e, *rules) for e, rules in _RECONCILED.items()) + f"""
UNION ALL SELECT 'raw_transaction_legs', 'deleted', count(_ab_cdc_deleted_at) FROM raw_transaction_legs
UNION ALL SELECT 'raw_transaction_legs', 'rejected', count(*) FROM raw_transaction_legs
          WHERE _ab_cdc_deleted_at IS NULL AND NOT coalesce({_LEG}, false)
UNION ALL SELECT 'raw_transaction_legs', 'duplicate', count(*) - (SELECT count(*) FROM ({_KEPT_LEGS})) FROM raw_transaction_legs
          WHERE _ab_cdc_deleted_at IS NULL AND {_LEG}
UNION ALL SELECT 'raw_transaction_legs', 'staged', ({_STAGED_LEGS})
UNION ALL SELECT 'raw_transaction_legs', 'unbalanced', (SELECT count(*) FROM ({_KEPT_LEGS})) - ({_STAGED_LEGS})
) WHERE row_count > 0"""

CHECK_STRICT_KEYS_SQL = "UNION ALL ".join(
    [f"""SELECT 'unique' AS check_kind, '{model}' AS model, '{column}' AS column_name, (SELECT count(*) FROM {model} WHERE {column} IS NULL)
         AS null_rows, (SELECT count(*) FROM (SELECT {column} FROM {model} GROUP BY 1 HAVING count(*) > 1)) AS failures\n"""
     for model, column in Q.UNIQUE_KEYS]
    + [f"""SELECT 'relationships', '{child}', '{column}', (SELECT count(*) FROM {child} WHERE {column} IS NULL),
           (SELECT count(*) FROM {child} c WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{column}))\n"""
       for child, column, parent, key in Q.STRICT_RELATIONSHIPS])

QUERIES.update({
    "check_strict_keys": (sorted({model for model, _ in Q.UNIQUE_KEYS}), CHECK_STRICT_KEYS_SQL),
    "settlement_balances": (["stg_transactions", "fact_transaction_details", "stg_payouts"], SETTLEMENT_BALANCES_SQL),
    "ledger_reconciliation": (["stg_transactions", "stg_transaction_legs"], LEDGER_RECONCILIATION_SQL),
    "customer_history": (["stg_customers"], CUSTOMER_HISTORY_SQL),
    "staging_reconciliation": ([f"stg_{e}" for e in _RECONCILED] + ["stg_transaction_legs"], STAGING_RECONCILIATION_SQL),
})

QUERIES.update({
    "kyc_at_payment": (["stg_transactions", "customer_history"], screening.KYC_AT_PAYMENT_SQL),
    "payment_risk_features": (["stg_transactions", "stg_disputes"], screening.PAYMENT_RISK_FEATURES_SQL),
    "linked_customers": (["stg_customers"], screening.LINKED_CUSTOMERS_SQL),
    "customer_retention": (["stg_transactions", "fact_transaction_details"], retention.CUSTOMER_RETENTION_SQL),
    "raw_feed_compaction": ([], raw_feeds.RAW_FEED_COMPACTION_SQL),
    "customer_erasure": ([], raw_feeds.CUSTOMER_ERASURE_SQL),
})
