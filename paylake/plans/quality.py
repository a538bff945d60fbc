"""The declared data-quality suite of the warehouse and its report.

The suite states which columns must be filled, which keys must be unique,
which values each enum may take, which foreign keys must resolve and which
leftovers must be gone. Each check is a query whose rows are failures;
``quality_report`` stores every check's failing rows as its own table and
reports pass or error per check.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paylake.functions import values as V
from paylake.functions.columns import money_difference
from paylake.operators import checks
from paylake.plans.warehouse import Warehouse
from paylake.sources import sinks
from paylake.sources.raw import read_raw, table_path
from paylake.sources.schemas import CDC_TABLES, NATURAL_KEYS, table_name

REQUIRED_COLUMNS = {
    "stg_customers": ["customer_id", "customer_type", "kyc_status", "created_at"],
    "stg_payment_methods": ["payment_method_id", "customer_id", "method_type", "is_default", "created_at"],
    "stg_transactions": ["transaction_id", "debtor_customer_id", "creditor_customer_id", "amount", "currency",
                         "status", "created_at"],
    "stg_transaction_legs": ["transaction_id", "direction", "amount", "currency", "created_at", "is_balanced"],
    "stg_refunds": ["refund_id", "original_transaction_id", "amount", "currency", "created_at"],
    "stg_disputes": ["dispute_id", "transaction_id", "amount", "currency", "created_at"],
    "stg_fees": ["fee_id", "transaction_id", "amount", "currency", "created_at"],
    "stg_mandates": ["mandate_id", "customer_id", "created_at"],
    "stg_payouts": ["payout_id", "recipient_customer_id", "amount", "currency", "created_at"],
}

STAR_REQUIRED_COLUMNS = {
    "dim_customers": ["customer_key", "customer_id", "customer_type", "kyc_status", "is_kyc_verified", "is_active",
                      "created_at"],
    "dim_payment_methods": ["payment_method_key", "payment_method_id", "method_type", "is_default", "created_at"],
    "dim_date": ["date_key", "calendar_date", "year", "month", "day", "quarter", "week", "day_of_week", "is_weekend",
                 "day_name", "month_name", "year_month"],
    "fact_transactions": ["transaction_key", "transaction_id", "date_key", "transaction_amount", "currency",
                          "transaction_status", "created_at"],
    "fact_transaction_details": ["transaction_key", "transaction_id", "transaction_amount", "net_transaction_amount"],
    "fact_payouts": ["payout_key", "payout_id", "date_key", "payout_amount", "currency", "payout_status",
                     "created_at"],
}

# Rows of each table in the sample data set that the row counts are compared with by default.
SAMPLE_ROW_COUNTS = {
    "stg_customers": 34, "stg_payment_methods": 21, "stg_transactions": 21, "stg_transaction_legs": 42,
    "stg_refunds": 12, "stg_disputes": 12, "stg_fees": 21, "stg_mandates": 21, "stg_payouts": 21,
    "dim_customers": 34, "dim_payment_methods": 21, "fact_transactions": 21, "fact_transaction_details": 21,
    "fact_payouts": 21,
}

UNIQUE_KEYS = [
    ("stg_customers", "customer_id"), ("stg_payment_methods", "payment_method_id"),
    ("stg_transactions", "transaction_id"), ("stg_refunds", "refund_id"), ("stg_disputes", "dispute_id"),
    ("stg_fees", "fee_id"), ("stg_mandates", "mandate_id"), ("stg_payouts", "payout_id"),
    ("dim_customers", "customer_id"), ("dim_customers", "customer_key"),
    ("dim_payment_methods", "payment_method_id"), ("dim_payment_methods", "payment_method_key"),
    ("dim_date", "calendar_date"), ("dim_date", "date_key"),
    ("fact_transactions", "transaction_id"), ("fact_transactions", "transaction_key"),
    ("fact_transaction_details", "transaction_key"),
    ("fact_payouts", "payout_id"), ("fact_payouts", "payout_key"),
]

# (child model, child column, parent model, parent column)
RELATIONSHIPS = [
    ("stg_payment_methods", "customer_id", "stg_customers", "customer_id"),
    ("stg_transactions", "debtor_customer_id", "stg_customers", "customer_id"),
    ("stg_transactions", "creditor_customer_id", "stg_customers", "customer_id"),
    ("stg_mandates", "customer_id", "stg_customers", "customer_id"),
    ("stg_payouts", "recipient_customer_id", "stg_customers", "customer_id"),
    ("stg_refunds", "original_transaction_id", "stg_transactions", "transaction_id"),
    ("stg_disputes", "transaction_id", "stg_transactions", "transaction_id"),
    ("stg_fees", "transaction_id", "stg_transactions", "transaction_id"),
    ("dim_payment_methods", "customer_key", "dim_customers", "customer_key"),
    ("fact_transactions", "debtor_customer_key", "dim_customers", "customer_key"),
    ("fact_transactions", "creditor_customer_key", "dim_customers", "customer_key"),
    ("fact_transactions", "payment_method_key", "dim_payment_methods", "payment_method_key"),
    ("fact_transactions", "date_key", "dim_date", "date_key"),
    ("fact_payouts", "date_key", "dim_date", "date_key"),
    ("fact_transaction_details", "transaction_key", "fact_transactions", "transaction_key"),
    ("fact_payouts", "recipient_customer_key", "dim_customers", "customer_key"),
]

# (staged model, downstream model, key)
COMPLETENESS = [
    ("stg_customers", "dim_customers", "customer_id"),
    ("stg_payment_methods", "dim_payment_methods", "payment_method_id"),
    ("stg_transactions", "fact_transactions", "transaction_id"),
    ("stg_payouts", "fact_payouts", "payout_id"),
]

# (model, id column) of staged money tables
MONEY_TABLES = [("stg_transactions", "transaction_id"), ("stg_refunds", "refund_id"),
                ("stg_disputes", "dispute_id"), ("stg_fees", "fee_id"), ("stg_payouts", "payout_id")]

TYPE_CHECKS = [("raw_transactions", "amount"), ("raw_transaction_legs", "amount")]

# Relationships that a NULL key breaks too.
STRICT_RELATIONSHIPS = [
    ("dim_payment_methods", "customer_key", "dim_customers", "customer_key"),
    ("fact_transactions", "date_key", "dim_date", "date_key"),
    ("fact_payouts", "date_key", "dim_date", "date_key"),
    ("fact_transaction_details", "transaction_key", "fact_transactions", "transaction_key"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_not_null(wh: Warehouse) -> DataFrame:
    """NULL counts of every required staged column, zeros included."""
    return _union([checks.null_counts(wh.table(m), m, cols) for m, cols in REQUIRED_COLUMNS.items()])


def check_star_not_null(wh: Warehouse) -> DataFrame:
    """NULL counts of every required dimension and fact column, zeros included."""
    tables = {m: wh.transaction_facts() if m == "fact_transactions" else wh.table(m) for m in STAR_REQUIRED_COLUMNS}
    return _union([checks.null_counts(tables[m], m, cols) for m, cols in STAR_REQUIRED_COLUMNS.items()])


def key_counts(wh: Warehouse, keys: Collection[tuple[str, str]],
               observed: Mapping[str, tuple[Observation, Sequence[Column]]] | None = None) -> DataFrame:
    """(model, column_name, value, rows) for every value, NULL included, of the given key columns.

    Every table is read once for all its columns, and each value is counted
    before the shuffle, so a key that fills a table travels as a few rows. The
    counts are stored, as checks compare them with each other. ``observed`` adds
    measures that are taken of a table on the way.
    """
    columns: dict[str, list[str]] = {}
    for model, column in sorted(set(keys)):
        columns.setdefault(model, []).append(column)
    stacked = []
    for model, names in columns.items():
        df = wh.table(model)
        if observed and model in observed:
            observation, measures = observed[model]
            df = df.observe(observation, *measures)
        values = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in names))
        stacked.append(df.select(F.lit(model).alias("model"), F.inline(values)))
    counts = _union(stacked).groupBy("model", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    return sinks.write_and_reload(wh.spark, counts, sinks.scratch_folder(wh.spark, "key_counts"))


def orphan_keys(counts: DataFrame, relationships: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Child values of :func:`key_counts` without an equal parent value; NULL has none."""
    parents = counts.sparkSession.createDataFrame(relationships, "model string, column_name string, parent string, parent_column string")
    known = counts.select(F.col("model").alias("parent"), F.col("column_name").alias("parent_column"), "value")
    return counts.join(F.broadcast(parents), ["model", "column_name"]).join(
        known, ["parent", "parent_column", "value"], "left_anti").select("model", "column_name", "value", "rows")


def _related_keys(relationships: Sequence[tuple[str, str, str, str]]) -> list[tuple[str, str]]:
    return [key for child, column, parent, parent_column in relationships for key in ((child, column), (parent, parent_column))]


def check_unique_keys(wh: Warehouse) -> DataFrame:
    """Key values seen more than once in staged, dimension and fact tables."""
    return key_counts(wh, UNIQUE_KEYS).where("value IS NOT NULL AND rows > 1").select(
        "model", "column_name", F.col("value").alias("key_value"), F.col("rows").alias("occurrences"))


def check_strict_keys(wh: Warehouse) -> DataFrame:
    """Per key check, the NULL rows and the failures, where NULL keys count as duplicates and as orphans."""
    counts = key_counts(wh, [*UNIQUE_KEYS, *_related_keys(STRICT_RELATIONSHIPS)])
    checked = [("unique", model, column) for model, column in UNIQUE_KEYS]
    checked += [("relationships", child, column) for child, column, _, _ in STRICT_RELATIONSHIPS]
    key = ["model", "column_name"]
    nulls = counts.where("value IS NULL").select(*key, F.col("rows").alias("null_rows"))
    repeated = counts.where("rows > 1").groupBy(*key).agg(F.count("*").alias("failures")).withColumn("check_kind", F.lit("unique"))
    orphans = orphan_keys(counts, STRICT_RELATIONSHIPS).groupBy(*key).agg(F.sum("rows").alias("failures")).withColumn(
        "check_kind", F.lit("relationships"))
    return (wh.spark.createDataFrame(checked, "check_kind string, model string, column_name string")
            .join(nulls, key, "left").join(repeated.unionByName(orphans), ["check_kind", *key], "left")
            .select("check_kind", *key, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("null_rows", "failures"))))


def check_accepted_values(wh: Warehouse) -> DataFrame:
    """Staged enum values outside their accepted sets (exact, case-sensitive)."""
    return checks.values_outside_many([(wh.table(m), m, c, vals) for (m, c), vals in V.ACCEPTED_VALUES.items()])


def check_relationships(wh: Warehouse) -> DataFrame:
    """Child key values with no parent row."""
    return orphan_keys(key_counts(wh, _related_keys(RELATIONSHIPS)), RELATIONSHIPS).where("value IS NOT NULL")


def check_forbidden_values(wh: Warehouse) -> DataFrame:
    """Counts of leftover test and unmapped values, zeros included."""
    return _union([checks.value_matches(wh.table(m), m, c, v) for m, c, v in V.FORBIDDEN_VALUES])


def check_self_transfer(wh: Warehouse) -> DataFrame:
    """Staged transactions whose debtor is their creditor."""
    return checks.self_transfers(wh.table("stg_transactions"))


def check_leg_count(wh: Warehouse) -> DataFrame:
    """Ledger transactions that do not have exactly two rows."""
    return (
        wh.table("stg_transaction_legs").groupBy("transaction_id").agg(F.count(F.lit(1)).alias("leg_count"))
        .where(F.col("leg_count") != 2)
    )


def check_ledger_balance(wh: Warehouse) -> DataFrame:
    """Ledger transactions whose totals differ by more than 0.01 or are not exactly balanced."""
    legs = wh.table("stg_transaction_legs")
    failing = legs.where(
        (F.abs(money_difference("total_debit", "total_credit")) > F.lit("0.01").cast("decimal(3,2)"))
        | ~F.col("is_balanced")
    )
    return failing.groupBy("transaction_id").agg(
        F.max("total_debit").alias("total_debit"), F.max("total_credit").alias("total_credit"),
        F.min("is_balanced").alias("is_balanced"))


def check_net_amount(wh: Warehouse) -> DataFrame:
    """Transactions whose net amount is not amount - refunds - fees (within 0.01)."""
    details = wh.table("fact_transaction_details")
    calculated = money_difference("transaction_amount", "refund_amount", "fee_amount")
    out = details.select("transaction_id", "net_transaction_amount", calculated.alias("calculated_net"))
    out = out.withColumn("difference", money_difference("net_transaction_amount", "calculated_net"))
    return out.where(F.abs(F.col("difference")) > F.lit("0.01").cast("decimal(3,2)"))


def check_completeness(wh: Warehouse) -> DataFrame:
    """Staged ids missing from the dimension or fact built from them."""
    return _union([checks.missing_downstream(wh.table(up), wh.table(down), key, up)
                   for up, down, key in COMPLETENESS])


def check_positive_amounts(wh: Warehouse) -> DataFrame:
    """Staged money rows whose amount is zero or negative."""
    frames = [checks.non_positive(wh.table(m), m, F.col(k)) for m, k in MONEY_TABLES]
    legs_id = F.concat_ws("|", "transaction_id", "direction", "currency")
    frames.append(checks.non_positive(wh.table("stg_transaction_legs"), "stg_transaction_legs", legs_id))
    return _union(frames)


def check_duplicate_rate(spark: SparkSession, location: str, threshold: float = 0.05) -> DataFrame:
    """Share of duplicate business keys in each raw CDC table, flagged above ``threshold``."""
    return _union([
        checks.duplicate_rate(read_raw(spark, location, e), table_name(e), NATURAL_KEYS[e], threshold)
        for e in CDC_TABLES
    ])


def check_column_types(spark: SparkSession, location: str) -> DataFrame:
    """Whether the money columns of raw transactions and legs are stored as numbers."""
    schemas = [(t, spark.read.parquet(table_path(location, t)).schema, c) for t, c in TYPE_CHECKS]
    return checks.column_type_report(spark, schemas)


def row_count_summary(tables: Mapping[str, DataFrame], expected: Mapping[str, int] | None = None) -> DataFrame:
    """(model, row_count, expected_count) per table; expected_count is NULL where none is given."""
    expected = expected or {}
    return _union([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("model"), "row_count", F.lit(expected.get(name)).cast("long").alias("expected_count"))
        for name, df in tables.items()
    ])


def failing_rows_by_check(wh: Warehouse) -> dict[str, tuple[str, DataFrame]]:
    """check_name -> (model, failing rows) for every check of the declared suite."""
    out: dict[str, tuple[str, DataFrame]] = {}
    for model, columns in REQUIRED_COLUMNS.items():
        for c in columns:
            out[f"not_null__{model}__{c}"] = (model, checks.null_rows(wh.table(model), c))
    for model, c in UNIQUE_KEYS:
        out[f"unique__{model}__{c}"] = (model, checks.duplicate_keys(wh.table(model), model, c))
    for (model, c), vals in V.ACCEPTED_VALUES.items():
        out[f"accepted_values__{model}__{c}"] = (model, checks.values_outside(wh.table(model), model, c, vals))
    for child, c, parent, pc in RELATIONSHIPS:
        keys = wh.table(parent).select(F.col(pc).alias("_pk"))
        child_df = wh.table(child)
        orphan_rows = child_df.where(F.col(c).isNotNull()).join(keys, child_df[c] == keys["_pk"], "left_anti")
        out[f"relationships__{child}__{c}"] = (child, orphan_rows)
    for model, c, v in V.FORBIDDEN_VALUES:
        out[f"forbidden_value__{model}__{c}"] = (model, wh.table(model).where(F.col(c) == F.lit(v)))
    out["self_transfer__stg_transactions__debtor_customer_id"] = ("stg_transactions", check_self_transfer(wh))
    return out


def suspect_checks(wh: Warehouse) -> set[str]:
    """Names of the checks of the suite that find anything, from one reading of each table.

    Plain values are counted while the keys are being stacked. A task that runs
    twice may count them twice, which makes no difference between none and some.
    """
    measures: dict[str, list[Column]] = {}
    for model, columns in REQUIRED_COLUMNS.items():
        measures[model] = [F.count_if(F.col(c).isNull()).alias(f"not_null__{model}__{c}") for c in columns]
    for (model, c), accepted in V.ACCEPTED_VALUES.items():
        outside = ~F.col(c).cast("string").isin(list(accepted))
        measures.setdefault(model, []).append(F.count_if(outside).alias(f"accepted_values__{model}__{c}"))
    for model, c, value in V.FORBIDDEN_VALUES:
        measures.setdefault(model, []).append(F.count_if(F.col(c) == F.lit(value)).alias(f"forbidden_value__{model}__{c}"))
    measures["stg_transactions"].append(F.count_if(F.col("debtor_customer_id") == F.col("creditor_customer_id")).alias(
        "self_transfer__stg_transactions__debtor_customer_id"))
    observed = {model: (Observation(), columns) for model, columns in measures.items()}
    # The ledger has no key of its own in the suite; its transaction ids take it along.
    keys = [*UNIQUE_KEYS, *_related_keys(RELATIONSHIPS), ("stg_transaction_legs", "transaction_id")]
    counts = key_counts(wh, keys, observed)
    found = {name for observation, _ in observed.values() for name, count in observation.get.items() if count}
    repeated = counts.where("value IS NOT NULL AND rows > 1").join(
        F.broadcast(wh.spark.createDataFrame(UNIQUE_KEYS, "model string, column_name string")), ["model", "column_name"])
    orphans = orphan_keys(counts, RELATIONSHIPS).where("value IS NOT NULL")
    broken = repeated.select(F.lit("unique").alias("kind"), "model", "column_name").union(
        orphans.select(F.lit("relationships"), "model", "column_name")).distinct()
    return found | {"__".join(row) for row in broken.collect()}


def quality_report(wh: Warehouse, failures_location: str) -> DataFrame:
    """Store each check's failing rows under ``failures_location/<check>`` and report per check.

    Returns (check_name, model, failures, status) where status is 'pass' when
    the check found nothing and 'error' otherwise (every check is an error).
    One reading of each table tells which checks fail. Only those look for their
    rows; the others replace what an earlier run left by an empty table. The
    failure counts come from the writes themselves.
    """
    per_check = failing_rows_by_check(wh)
    suspects = suspect_checks(wh)
    failing = {name: df if name in suspects else df.where(F.lit(False)) for name, (_, df) in per_check.items()}
    counts = sinks.store_failures(failing, failures_location)
    rows = [(name, model, counts[name], "pass" if counts[name] == 0 else "error")
            for name, (model, _) in per_check.items()]
    return wh.spark.createDataFrame(rows, "check_name string, model string, failures bigint, status string")
