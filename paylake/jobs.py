"""Entry points: one function per published model, report and check.

Each takes ``(spark, location)``, where ``location`` is the folder holding the
raw Parquet tables (``raw_customers.parquet``...), and returns a DataFrame.
The final query runs only when the caller acts on the DataFrame; staged
tables that the query reads along several paths are written once to the
session's shared folder first (see ``PARENTS`` below). The staging, dimension,
fact and mart functions write their table there as a full refresh and return the
stored table; the next call for the same location replaces it, so keep results
of your own elsewhere. Models that depend on
the clock take ``as_of`` (default: ``spark.paylake.asOf`` if set, else the
time of the call).
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from paylake.plans import marts, quality, raw_feeds, reconciliation, refresh, reports, retention, screening, staging
from paylake.plans.warehouse import SHARED_STAGING, Warehouse, build_warehouse
from paylake.sources import sinks
from paylake.sources.raw import read_raw

AsOf = datetime | str | None


# Staged tables to write once per query. Staged customers are the parent of
# transactions, methods, mandates and payouts: read back from storage they have
# no partitioning of their own, so each parent check gets a plain shuffle on
# both sides and adaptive execution can split a hot customer (a merchant
# receiving a third of all payments) across tasks. Transactions and payouts
# are written too where a plan reads them along several paths pruned to
# different columns, which would otherwise deduplicate the raw table again.
PARENTS = ("stg_customers",)
WITH_CHILDREN = ("stg_customers", "stg_transactions")
WITH_METHODS = ("stg_customers", "stg_payment_methods")
EVERYTHING = (*SHARED_STAGING, "stg_payment_methods")


def warehouse(spark: SparkSession, location: str, as_of: AsOf = None,
              materialize: tuple[str, ...] = PARENTS) -> Warehouse:
    """The lazily built models over the raw tables in ``location``."""
    return Warehouse.from_location(spark, location, as_of, materialize=materialize)


def stg_customers(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """One clean row per customer id: test types dropped, KYC status standardised."""
    return warehouse(spark, location, as_of, materialize=()).store("stg_customers", location)


def stg_payment_methods(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """One clean row per payment method of a staged customer, method type normalised."""
    return warehouse(spark, location, as_of).store("stg_payment_methods", location)


def stg_transactions(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """One valid payment per transaction id between two distinct staged customers."""
    return warehouse(spark, location, as_of).store("stg_transactions", location)


def stg_transaction_legs(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """The rebuilt double-entry ledger: one row per transaction, direction and currency."""
    return warehouse(spark, location, as_of, materialize=()).store("stg_transaction_legs", location)


def stg_refunds(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """One refund per id, of a staged transaction, with a positive or unknown amount."""
    return warehouse(spark, location, as_of).store("stg_refunds", location)


def stg_disputes(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """One dispute per id, of a staged transaction, without test disputes."""
    return warehouse(spark, location, as_of).store("stg_disputes", location)


def stg_fees(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """One fee per id, of a staged transaction, without test fees; fee type upper-cased."""
    return warehouse(spark, location, as_of).store("stg_fees", location)


def stg_mandates(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """One mandate per id, of a staged customer, with a standard status."""
    return warehouse(spark, location, as_of).store("stg_mandates", location)


def stg_payouts(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """One payout per id, to a staged customer, with a positive or unknown amount."""
    return warehouse(spark, location, as_of).store("stg_payouts", location)


def dim_customers(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Customer dimension with surrogate key, KYC flag and profile-recency flag."""
    return warehouse(spark, location, as_of, materialize=()).store("dim_customers", location)


def dim_payment_methods(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Payment-method dimension with surrogate key and the owner's key."""
    return warehouse(spark, location, as_of).store("dim_payment_methods", location)


def dim_date_from_data(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Calendar from the first to the last staged transaction date."""
    return warehouse(spark, location, as_of).table("dim_date_from_data")


def fact_transactions(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Transaction fact with date, party and payment-method keys."""
    return warehouse(spark, location, as_of).store("fact_transactions", location)


def fact_transaction_details(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Per-transaction refund, dispute and fee totals and the net amount."""
    return warehouse(spark, location, as_of).store("fact_transaction_details", location)


def fact_payouts(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Payout fact with payout, creation-date and recipient keys."""
    return warehouse(spark, location, as_of).store("fact_payouts", location)


def mart_transaction_metrics(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Daily transaction volume, outcome counts and rates."""
    return warehouse(spark, location, as_of).store("mart_transaction_metrics", location)


def mart_customer_metrics(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Per-customer lifetime value, payment counts and recency as debtor."""
    return warehouse(spark, location, as_of, materialize=WITH_CHILDREN).store("mart_customer_metrics", location)


def mart_refund_dispute_metrics(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """One row of refund and dispute totals and risk rates."""
    return warehouse(spark, location, as_of, materialize=WITH_CHILDREN).store("mart_refund_dispute_metrics", location)


def mart_fee_metrics(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """One row of fee revenue by type and fee margin."""
    return warehouse(spark, location, as_of, materialize=WITH_CHILDREN).store("mart_fee_metrics", location)


def mart_payout_metrics(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """One row of payout counts, amounts, success rates and execution delay."""
    return warehouse(spark, location, as_of).store("mart_payout_metrics", location)


def kpi_summary(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """One executive KPI row: the latest day's volume with all-time KPIs."""
    return warehouse(spark, location, as_of, materialize=EVERYTHING).table("kpi_summary")


def customer_payout_frequency(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Payout count, total, average and last payout date per recipient."""
    wh = warehouse(spark, location, as_of)
    return marts.customer_payout_frequency(wh.table("fact_payouts"), wh.table("dim_customers"), wh.table("dim_date"))


def fees_per_transaction(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Total fees charged on each transaction."""
    wh = warehouse(spark, location, as_of)
    return marts.fees_per_transaction(wh.transaction_facts(), wh.transaction_children("fees"))


def fee_type_breakdown(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Fee count and amount statistics per cleaned fee type."""
    wh = warehouse(spark, location, as_of)
    return marts.fee_type_breakdown(wh.table("stg_fees"))


def dispute_reason_breakdown(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Dispute count, amount and share per reason."""
    wh = warehouse(spark, location, as_of)
    return marts.dispute_reason_breakdown(wh.table("stg_disputes"))


def customer_list(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """All staged customers, newest first."""
    wh = warehouse(spark, location, as_of, materialize=())
    return reports.customer_list(wh.table("stg_customers"))


def customers_by_type(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Staged customers per customer type."""
    wh = warehouse(spark, location, as_of, materialize=())
    return reports.customers_by_type(wh.table("stg_customers"))


def customers_by_kyc(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Staged customers per standard KYC status."""
    wh = warehouse(spark, location, as_of, materialize=())
    return reports.customers_by_kyc(wh.table("stg_customers"))


def unverified_customers(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Customers whose KYC is not verified, oldest first."""
    wh = warehouse(spark, location, as_of, materialize=())
    return reports.unverified_customers(wh.table("stg_customers"))


def methods_by_customer(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Staged payment methods by owner."""
    wh = warehouse(spark, location, as_of)
    return reports.methods_by_customer(wh.table("stg_payment_methods"))


def methods_by_type(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Staged payment methods per normalised type."""
    wh = warehouse(spark, location, as_of)
    return reports.methods_by_type(wh.table("stg_payment_methods"))


def default_methods(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Payment methods flagged as their customer's default."""
    wh = warehouse(spark, location, as_of)
    return reports.default_methods(wh.table("stg_payment_methods"))


def transaction_list(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Staged transactions, newest first."""
    wh = warehouse(spark, location, as_of)
    return reports.transaction_list(wh.table("stg_transactions"))


def transactions_by_status(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Count, total and average amount per transaction status."""
    wh = warehouse(spark, location, as_of)
    return reports.transactions_by_status(wh.table("stg_transactions"))


def transaction_volume(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Overall count and amount statistics of staged transactions."""
    wh = warehouse(spark, location, as_of)
    return reports.transaction_volume(wh.table("stg_transactions"))


def transactions_by_debtor(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Payments sent per debtor, largest senders first."""
    wh = warehouse(spark, location, as_of)
    return reports.transactions_by_debtor(wh.table("stg_transactions"))


def ledger_structure(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Ledger rows per transaction and direction with balance totals."""
    wh = warehouse(spark, location, as_of, materialize=())
    return reports.ledger_structure(wh.table("stg_transaction_legs"))


def ledger_balance_status(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Per-transaction ledger totals, difference and balance label."""
    wh = warehouse(spark, location, as_of, materialize=())
    return reports.ledger_balance_status(wh.table("stg_transaction_legs"))


def ledger_leg_anomalies(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Ledger transactions without exactly two directions or two rows."""
    wh = warehouse(spark, location, as_of, materialize=())
    return reports.ledger_leg_anomalies(wh.table("stg_transaction_legs"))


def refund_list(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Staged refunds, newest first."""
    wh = warehouse(spark, location, as_of)
    return reports.refund_list(wh.table("stg_refunds"))


def refund_stats(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Overall count, total and average of staged refunds."""
    wh = warehouse(spark, location, as_of)
    return reports.refund_stats(wh.table("stg_refunds"))


def refunds_by_status(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Count and amount of staged refunds per status."""
    wh = warehouse(spark, location, as_of)
    return reports.refunds_by_status(wh.table("stg_refunds"))


def dispute_list(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Staged disputes, newest first."""
    wh = warehouse(spark, location, as_of)
    return reports.dispute_list(wh.table("stg_disputes"))


def dispute_stats(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Overall count, total and average of staged disputes."""
    wh = warehouse(spark, location, as_of)
    return reports.dispute_stats(wh.table("stg_disputes"))


def disputes_by_status(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Count and amount of staged disputes per status."""
    wh = warehouse(spark, location, as_of)
    return reports.disputes_by_status(wh.table("stg_disputes"))


def fee_list(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Staged fees, newest first."""
    wh = warehouse(spark, location, as_of)
    return reports.fee_list(wh.table("stg_fees"))


def fee_stats(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Overall count, total and average of staged fees."""
    wh = warehouse(spark, location, as_of)
    return reports.fee_stats(wh.table("stg_fees"))


def fees_by_type(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Count, total and average of staged fees per fee type."""
    wh = warehouse(spark, location, as_of)
    return reports.fees_by_type(wh.table("stg_fees"))


def customer_dimension_list(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """The customer dimension, newest first."""
    wh = warehouse(spark, location, as_of, materialize=())
    return reports.customer_dimension_list(wh.table("dim_customers"))


def active_customers(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Customers whose profile changed within 90 days of the as-of time."""
    wh = warehouse(spark, location, as_of, materialize=())
    return reports.active_customers(wh.table("dim_customers"))


def verified_customers(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Customers with verified KYC."""
    wh = warehouse(spark, location, as_of, materialize=())
    return reports.verified_customers(wh.table("dim_customers"))


def methods_with_customer(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Payment methods with their owner's type and email."""
    wh = warehouse(spark, location, as_of)
    return reports.methods_with_customer(wh.table("dim_payment_methods"), wh.table("dim_customers"))


def default_methods_dim(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Default payment methods read from the dimension."""
    wh = warehouse(spark, location, as_of)
    return reports.default_methods_dim(wh.table("dim_payment_methods"))


def transactions_in_context(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Transactions with calendar date, party ids and method type."""
    wh = warehouse(spark, location, as_of, materialize=WITH_METHODS)
    return reports.transactions_in_context(wh.table("fact_transactions"), wh.table("dim_date"),
                                           wh.table("dim_customers"), wh.table("dim_payment_methods"))


def volume_by_date(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Daily transaction count and amount by calendar date."""
    wh = warehouse(spark, location, as_of)
    return reports.volume_by_date(wh.transaction_facts(), wh.table("dim_date"))


def volume_by_method(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Transaction count and amount per payment method type."""
    wh = warehouse(spark, location, as_of, materialize=WITH_METHODS)
    return reports.volume_by_method(wh.table("fact_transactions"), wh.table("dim_payment_methods"))


def volume_by_customer(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Amount sent per debtor through the star schema."""
    wh = warehouse(spark, location, as_of)
    return reports.volume_by_customer(wh.transaction_facts(), wh.table("dim_customers"))


def transaction_detail_list(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Per-transaction refund, dispute and fee totals by id."""
    wh = warehouse(spark, location, as_of, materialize=WITH_CHILDREN)
    return reports.transaction_detail_list(wh.table("fact_transaction_details"))


def transactions_with_refunds(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Refunded transactions with refund share and net amount."""
    wh = warehouse(spark, location, as_of, materialize=WITH_CHILDREN)
    return reports.transactions_with_refunds(wh.table("fact_transaction_details"))


def transactions_with_disputes(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Disputed transactions with the disputed share."""
    wh = warehouse(spark, location, as_of, materialize=WITH_CHILDREN)
    return reports.transactions_with_disputes(wh.table("fact_transaction_details"))


def transactions_with_fees(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Transactions with fees, fee share and net amount."""
    wh = warehouse(spark, location, as_of, materialize=WITH_CHILDREN)
    return reports.transactions_with_fees(wh.table("fact_transaction_details"))


def net_transaction_impact(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Gross volume, refunds, fees and net amount with rates."""
    wh = warehouse(spark, location, as_of, materialize=WITH_CHILDREN)
    return reports.net_transaction_impact(wh.table("fact_transaction_details"))


def payouts_in_context(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Payouts with calendar date and recipient details."""
    wh = warehouse(spark, location, as_of)
    return reports.payouts_in_context(wh.table("fact_payouts"), wh.table("dim_date"), wh.table("dim_customers"))


def payouts_by_date(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Daily payout count and amount by creation date."""
    wh = warehouse(spark, location, as_of)
    return reports.payouts_by_date(wh.table("fact_payouts"), wh.table("dim_date"))


def payouts_by_customer(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Payout count and amount per recipient, largest first."""
    wh = warehouse(spark, location, as_of)
    return reports.payouts_by_customer(wh.table("fact_payouts"), wh.table("dim_customers"))


def payouts_by_status(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Payout count and amount per status."""
    wh = warehouse(spark, location, as_of)
    return reports.payouts_by_status(wh.table("fact_payouts"))


def monthly_revenue(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Monthly gross revenue, refunds, fees and net revenue."""
    wh = warehouse(spark, location, as_of, materialize=WITH_CHILDREN)
    return reports.monthly_revenue(wh.table("fact_transaction_details"), wh.transaction_facts(),
                                   wh.table("dim_date"))


def customer_key_metrics(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Headline counts of customers, active and verified customers."""
    wh = warehouse(spark, location, as_of, materialize=())
    return reports.customer_key_metrics(wh.table("dim_customers"))


def transaction_key_metrics(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Headline statistics of the transaction fact."""
    wh = warehouse(spark, location, as_of)
    return reports.transaction_key_metrics(wh.transaction_facts())


def method_key_metrics(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Headline counts of methods, holders and default methods."""
    wh = warehouse(spark, location, as_of)
    return reports.method_key_metrics(wh.table("dim_payment_methods"))


def customer_activity(spark: SparkSession, location: str, as_of: AsOf = None, fanout: bool = False) -> DataFrame:
    """Per customer: payments sent and payouts received, with true totals (or the fan-out form)."""
    wh = warehouse(spark, location, as_of)
    return reports.customer_activity(wh.table("dim_customers"), wh.transaction_facts(),
                                     wh.table("fact_payouts"), fanout=fanout)


def check_not_null(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """NULL counts of the columns the staged tables require."""
    return quality.check_not_null(warehouse(spark, location, as_of, materialize=EVERYTHING))


def check_star_not_null(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """NULL counts of the columns that dimensions and facts must fill."""
    return quality.check_star_not_null(warehouse(spark, location, as_of, materialize=EVERYTHING))


def row_count_summary(spark: SparkSession, location: str, as_of: AsOf = None,
                      expected: Mapping[str, int] = quality.SAMPLE_ROW_COUNTS) -> DataFrame:
    """Row count of each staged, dimension and fact table beside the count expected of it."""
    wh = warehouse(spark, location, as_of, materialize=EVERYTHING)
    return quality.row_count_summary({name: wh.table(name) for name in quality.SAMPLE_ROW_COUNTS}, expected)


def check_unique_keys(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Key values seen more than once in staged, dimension and fact tables."""
    return quality.check_unique_keys(warehouse(spark, location, as_of, materialize=EVERYTHING))


def check_accepted_values(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Staged enum values outside their accepted sets."""
    return quality.check_accepted_values(warehouse(spark, location, as_of, materialize=EVERYTHING))


def check_strict_keys(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Key checks that count NULL keys as duplicates and orphans."""
    return quality.check_strict_keys(warehouse(spark, location, as_of, materialize=EVERYTHING))


def check_relationships(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Child key values that have no parent row."""
    return quality.check_relationships(warehouse(spark, location, as_of, materialize=EVERYTHING))


def check_forbidden_values(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Counts of leftover test and unmapped values in staged tables."""
    return quality.check_forbidden_values(warehouse(spark, location, as_of, materialize=EVERYTHING))


def check_self_transfer(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Staged transactions whose debtor and creditor are the same customer."""
    return quality.check_self_transfer(warehouse(spark, location, as_of))


def check_leg_count(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Ledger transactions without exactly two rows."""
    return quality.check_leg_count(warehouse(spark, location, as_of, materialize=()))


def check_ledger_balance(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Ledger transactions whose debits and credits disagree."""
    return quality.check_ledger_balance(warehouse(spark, location, as_of, materialize=()))


def check_net_amount(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Transactions whose net amount is not amount minus refunds minus fees."""
    return quality.check_net_amount(warehouse(spark, location, as_of, materialize=WITH_CHILDREN))


def check_completeness(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Staged ids missing from the dimension or fact built from them."""
    return quality.check_completeness(warehouse(spark, location, as_of, materialize=EVERYTHING))


def check_positive_amounts(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Staged money rows whose amount is not positive."""
    return quality.check_positive_amounts(warehouse(spark, location, as_of, materialize=EVERYTHING))


def check_duplicate_rate(spark: SparkSession, location: str, threshold: float = 0.05) -> DataFrame:
    """Share of duplicate business keys per raw CDC table, flagged above ``threshold``."""
    return quality.check_duplicate_rate(spark, location, threshold)


def check_column_types(spark: SparkSession, location: str) -> DataFrame:
    """Whether the money columns of raw transactions and legs are stored as numbers."""
    return quality.check_column_types(spark, location)


def build_target(spark: SparkSession, location: str) -> str:
    """Default output folder of a build: under the session's shared folder, one per input, replaced by each build."""
    return sinks.run_folder(spark, "warehouse", location)


def warehouse_build(spark: SparkSession, location: str, as_of: AsOf = None, target: str | None = None,
                    refreshable: bool = False) -> DataFrame:
    """Full-refresh build of all 21 models into ``target``; returns (model, row_count) per written table.

    A ``refreshable`` build also records which raw rows it has seen, for :func:`warehouse_refresh`.
    """
    wh = warehouse(spark, location, as_of, materialize=())
    build = refresh.build_refreshable if refreshable else build_warehouse
    return build(wh, target or build_target(spark, location))


def quality_report(spark: SparkSession, location: str, as_of: AsOf = None, target: str | None = None) -> DataFrame:
    """Build the warehouse, run the declared suite, store failing rows per check and report pass or error."""
    wh = warehouse(spark, location, as_of, materialize=())
    target = target or build_target(spark, location)
    build_warehouse(wh, target)
    return quality.quality_report(wh, f"{target}/_check_failures")


def quality_report_for_build(spark: SparkSession, target: str) -> DataFrame:
    """Run the declared suite over an existing build at ``target``; failing rows go beside it."""
    wh = Warehouse.from_build(spark, target)
    return quality.quality_report(wh, f"{target.rstrip('/')}/_check_failures")


def customer_envelope_unpack(spark: SparkSession, location: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed customer rows from the raw JSON envelopes; unreadable payloads go to a quarantine table.

    The envelopes are deduplicated and parsed once, into a narrow scratch
    table from which both the quarantine and the returned rows are read.
    """
    from paylake.sources.envelope import quarantined, readable_customers, unpack_all
    from paylake.sources.raw import read_envelopes

    unpacked = unpack_all(read_envelopes(spark, location))
    stored = sinks.write_and_reload(spark, unpacked, f"{sinks.scratch_folder(spark, 'envelopes')}/unpacked")
    sinks.write_table(quarantined(stored), quarantine_path or sinks.run_folder(spark, "envelope_quarantine", location))
    return readable_customers(stored)


def mask_contacts(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """The customer dimension for analytics, with email and phone masked."""
    from paylake.functions.masking import mask_email, mask_phone

    dim = warehouse(spark, location, as_of, materialize=()).table("dim_customers")
    return dim.select("customer_id", "customer_type", "kyc_status", mask_email("email").alias("email_masked"),
                      mask_phone("phone_number").alias("phone_masked"))


def ledger_currency_exposure(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Ledger volume per currency and direction, unconverted."""
    wh = warehouse(spark, location, as_of, materialize=())
    return reports.ledger_currency_exposure(wh.table("stg_transaction_legs"))


def mandates_by_status(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Staged mandates per status, with the number of customers holding them."""
    wh = warehouse(spark, location, as_of)
    return reports.mandates_by_status(wh.table("stg_mandates"))


def mandate_expiry_outlook(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Mandates per status and age, with how many have expired or soon will, to plan renewals."""
    wh = warehouse(spark, location, as_of)
    terms = staging.mandate_terms(read_raw(spark, location, "mandate_terms"))
    return reports.mandate_expiry_outlook(wh.table("stg_mandates"), terms, wh.as_of)


def refund_reason_breakdown(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Refund count, amount and share per reason."""
    wh = warehouse(spark, location, as_of)
    return marts.refund_reason_breakdown(wh.table("stg_refunds"))


def payout_delay_by_status(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Days from scheduled to executed per payout status."""
    wh = warehouse(spark, location, as_of)
    return marts.payout_delay_by_status(wh.table("fact_payouts"))


def mandate_coverage(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Per customer type, the share of customers with an active mandate on their default method."""
    wh = warehouse(spark, location, as_of)
    return reports.mandate_coverage(wh.table("stg_customers"), wh.table("stg_payment_methods"),
                                    wh.table("stg_mandates"))


def staging_reconciliation(spark: SparkSession, location: str, quarantine: str | None = None) -> DataFrame:
    """What became of every raw row; rows that were not staged go to a quarantine table per raw table."""
    wh = warehouse(spark, location, materialize=())
    return reconciliation.staging_reconciliation(wh, quarantine or sinks.run_folder(spark, "staging_quarantine", location))


def ledger_reconciliation(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """Staged transactions beside the ledger: which match, differ, or are missing on one side."""
    wh = warehouse(spark, location, as_of)
    return reconciliation.ledger_reconciliation(wh.table("stg_transactions"), wh.table("stg_transaction_legs"))


def settlement_balances(spark: SparkSession, location: str, as_of: AsOf = None) -> DataFrame:
    """What each customer received, was paid out and is still owed, per currency."""
    wh = warehouse(spark, location, as_of, materialize=WITH_CHILDREN)
    return reconciliation.settlement_balances(wh.table("stg_transactions"), wh.table("fact_transaction_details"),
                                              wh.table("stg_payouts"))


def customer_history(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Versions of every staged customer's type, contact data and KYC status over time, stored as a table."""
    wh = warehouse(spark, location)
    history = staging.customer_history(wh.raw("customers"), wh.table("stg_customers"))
    return sinks.write_and_reload(spark, history, target or f"{sinks.run_folder(spark, 'models', location)}/customer_history")


def warehouse_refresh(spark: SparkSession, location: str, stored: str, target: str, as_of: AsOf = None) -> DataFrame:
    """Apply raw rows that the warehouse at ``stored`` has not seen, and write the refreshed tables to ``target``.

    ``stored`` comes from ``warehouse_build(..., refreshable=True)`` or an earlier refresh.
    """
    return refresh.refresh_warehouse(warehouse(spark, location, as_of, materialize=()), stored, target)


def kyc_at_payment(spark: SparkSession, location: str) -> DataFrame:
    """Whether both parties of each payment were verified when it was made, by what was recorded then."""
    wh = warehouse(spark, location, materialize=WITH_CHILDREN)
    history = staging.customer_history(wh.raw("customers"), wh.table("stg_customers"))
    return screening.kyc_at_payment(wh.table("stg_transactions"), history)


def payment_risk_features(spark: SparkSession, location: str) -> DataFrame:
    """What was known about the payer when each payment was made, and whether it was disputed later."""
    wh = warehouse(spark, location, materialize=(*WITH_CHILDREN, "stg_disputes"))
    return screening.payment_risk_features(wh.table("stg_transactions"), wh.table("stg_disputes"))


def linked_customers(spark: SparkSession, location: str) -> DataFrame:
    """Groups of customer accounts connected by shared phone numbers or email addresses."""
    return screening.linked_customers(warehouse(spark, location).table("stg_customers"))


def customer_retention(spark: SparkSession, location: str) -> DataFrame:
    """How many customers of each starting month keep paying in later months, and what they brought in."""
    wh = warehouse(spark, location, materialize=WITH_CHILDREN)
    return retention.customer_retention(wh.table("stg_transactions"), wh.table("fact_transaction_details"))


def raw_feed_compaction(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Copy the raw tables without repeated and unchanged rows to ``target``; builds over the copy give the same warehouse."""
    return raw_feeds.compact_raw_feeds(spark, location, target or sinks.run_folder(spark, "compacted", location))


def customer_erasure(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Copy the tables with personal data to ``target``, without the data of customers deleted at the source."""
    return raw_feeds.erase_deleted_customers(spark, location, target or sinks.run_folder(spark, "erased", location))
