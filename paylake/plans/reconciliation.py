"""Reconciliations: raw rows with staging, transactions with the ledger, and payments received with payouts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.functions import values as V
from paylake.functions.columns import MONEY, MONEY_TOTAL, money_difference
from paylake.operators.cleaning import CDC_ORDER_COLUMNS, DELETE_MARKER, cdc_order, drop_soft_deleted, keep_first
from paylake.operators.joins import left_lookup
from paylake.plans.ledger import BALANCE_TOLERANCE, balanced_ledger
from paylake.plans.warehouse import Warehouse
from paylake.sources import sinks
from paylake.sources.schemas import NATURAL_KEYS, table_name

_NOT_POSITIVE = "amount <= 0"


def _test_row(column: str) -> str:
    return f"{column} IS NULL OR contains(lower({column}), '{V.TEST_MARKER}')"


#: Raw table -> when the values of a kept row rule it out, whatever its parents.
REJECTED = {
    "customers": f"customer_type IS NULL OR customer_type = '{V.TEST_CUSTOMER_TYPE}'",
    "payment_methods": "false",
    "transactions": "debtor_customer_id IS NULL OR creditor_customer_id IS NULL OR "
                    f"debtor_customer_id = creditor_customer_id OR {_NOT_POSITIVE}",
    "mandates": "false",
    "payouts": _NOT_POSITIVE,
    "refunds": _NOT_POSITIVE,
    "disputes": f"{_test_row('reason')} OR {_NOT_POSITIVE}",
    "fees": f"{_test_row('fee_type')} OR {_NOT_POSITIVE}",
}

#: Raw table -> the columns that must name a staged row of another table. Parents come first.
REQUIRED_PARENTS = {
    "customers": {},
    "payment_methods": {"customer_id": "customers"},
    "transactions": {"debtor_customer_id": "customers", "creditor_customer_id": "customers"},
    "mandates": {"customer_id": "customers"},
    "payouts": {"recipient_customer_id": "customers"},
    "refunds": {"original_transaction_id": "transactions"},
    "disputes": {"transaction_id": "transactions"},
    "fees": {"transaction_id": "transactions"},
}


def _kept_rows(raw: DataFrame, entity: str, staged: dict[str, DataFrame]) -> DataFrame:
    """Key and place of every key's first live copy with its ``outcome``: staged, rejected or orphan."""
    key, parents = NATURAL_KEYS[entity], REQUIRED_PARENTS[entity]
    rejected = F.coalesce(F.expr(REJECTED[entity]), F.lit(False)).alias("_rejected")
    live = drop_soft_deleted(raw).select(*dict.fromkeys([key, *parents, *CDC_ORDER_COLUMNS]), "_row", rejected)
    kept = keep_first(live, [key], [*cdc_order(), F.col("_row")]).select(*dict.fromkeys([key, *parents]), "_row", "_rejected")
    found = []
    for n, (column, parent) in enumerate(parents.items()):
        known = staged[parent].select(F.col(NATURAL_KEYS[parent]).alias("_parent"), F.lit(True).alias(f"_found_{n}"))
        kept = left_lookup(kept, known, column, "_parent", [f"_found_{n}"], row_key=key).drop(*({column} - {key}))
        found.append(F.col(f"_found_{n}").isNotNull())
    outcome = F.when(F.col("_rejected"), "rejected")
    if found:
        outcome = outcome.when(~reduce(lambda a, b: a & b, found), "orphan")
    return kept.select(key, "_row", outcome.otherwise("staged").alias("outcome"))


def _kept_legs(raw: DataFrame, valid: str, folder: str) -> DataFrame:
    """Place of the first valid leg per transaction and direction with its ``outcome``: staged or unbalanced."""
    legs = drop_soft_deleted(raw).where(valid).select(
        "transaction_id", "direction", "amount", "currency", *CDC_ORDER_COLUMNS, "_row")
    first = keep_first(legs, ["transaction_id", "direction"], [*cdc_order(), F.col("_row")])
    # Stored, since the legs are both summed and marked.
    first = sinks.write_and_reload(raw.sparkSession, first.select("transaction_id", "direction", "amount", "currency", "_row"), folder)
    ledger = balanced_ledger(first.withColumns({"account": F.lit(""), "created_at": F.lit(None).cast("timestamp")}))
    balanced = ledger.select(F.col("transaction_id").alias("_id")).distinct().withColumn("_found", F.lit(True))
    joined = first.select("transaction_id", "_row").join(balanced, F.col("transaction_id").eqNullSafe(F.col("_id")), "left")
    return joined.select("transaction_id", "_row", F.when(F.col("_found"), "staged").otherwise("unbalanced").alias("outcome"))


def _left_out(raw: DataFrame, kept: DataFrame, lost: Column) -> DataFrame:
    """The rows of ``raw`` that are not staged with their ``outcome``, which is ``lost`` for all but the ``kept`` ones.

    Each outcome of the kept rows is a bit at the row's place, 64 rows to a number. That makes a small table to join
    with the raw rows, which therefore rarely have to be shuffled.
    """
    place = F.col("_row.row_index")
    part = [F.col("_row.file_path").alias("_file"), F.shiftright(place, 6).cast("int").alias("_part")]
    bit = F.expr("shiftleft(1L, int(_row.row_index % 64))")
    outcomes = ("staged", "rejected", "orphan", "unbalanced")
    marks = kept.groupBy(*part).agg(*(
        F.coalesce(F.bit_or(F.when(F.col("outcome") == o, bit)), F.lit(0)).alias(f"_{o}") for o in outcomes))
    marks = sinks.write_and_reload(raw.sparkSession, marks, sinks.scratch_folder(raw.sparkSession, "outcomes"))
    outcome = F.coalesce(*(F.when(F.getbit(f"_{o}", (place % 64).cast("int")) == 1, o) for o in outcomes), lost)
    return raw.select("*", *part).join(marks, ["_file", "_part"], "left").withColumn("outcome", outcome).where(
        "outcome <> 'staged'").select(*(c for c in raw.columns if c != "_row"), "outcome")


def staging_reconciliation(wh: Warehouse, quarantine: str) -> DataFrame:
    """(table_name, outcome, row_count): what became of every row of the nine raw tables.

    ``deleted`` rows carry a delete marker; ``duplicate`` ones lost to the first
    copy of their key; the first copy is ``rejected`` for its own values, an
    ``orphan`` without its staged parent, or ``staged``. Legs are rejected before
    duplicates are sought, and ``unbalanced`` where their transaction does not balance.
    Rows that are not staged are written to ``quarantine``, a table per raw table.

    Rows are told apart by their place in the files, so that of exact repeats
    one is staged and the others are duplicates. The raw tables must therefore be
    read from files. A key repeated very often costs nothing extra: only the
    first copies are grouped by key, without the columns that don't decide the
    outcome, and the rest are found by their places.
    """
    spark, scratch = wh.spark, sinks.scratch_folder(wh.spark, "reconciliation")
    staged: dict[str, DataFrame] = {}
    outcomes = []
    for entity in [*REQUIRED_PARENTS, "transaction_legs"]:
        raw = wh.raw(entity)
        raw = raw.select(*raw.columns, F.struct("_metadata.file_path", "_metadata.row_index").alias("_row"))
        lost = F.when(F.col(DELETE_MARKER).isNotNull(), "deleted")
        if entity == "transaction_legs":
            valid = f"amount > 0 AND direction IN ({', '.join(map(repr, V.LEG_DIRECTIONS))})"
            kept = _kept_legs(raw, valid, f"{scratch}/first_legs")
            lost = lost.when(~F.coalesce(F.expr(valid), F.lit(False)), "rejected")
        else:
            kept = _kept_rows(raw, entity, staged)
        kept = sinks.write_and_reload(spark, kept, f"{scratch}/{entity}")
        staged[entity] = kept.where("outcome = 'staged'")
        left_out = _left_out(raw, kept, lost.otherwise("duplicate"))
        left_out = sinks.write_and_reload(spark, left_out, f"{quarantine}/{table_name(entity)}")
        outcomes += [df.select(F.lit(table_name(entity)).alias("table_name"), "outcome") for df in (staged[entity], left_out)]
    return reduce(DataFrame.union, outcomes).groupBy("table_name", "outcome").agg(F.count("*").alias("row_count"))


def ledger_reconciliation(transactions: DataFrame, legs: DataFrame) -> DataFrame:
    """Every transaction of staging or the ledger, with both amounts and whether they match.

    A NULL id in the ledger is one row that matches nothing. Every ledger row
    carries its transaction's totals, so one of them stands for all.
    """
    ledger = legs.groupBy(F.col("transaction_id").alias("_ledger_id")).agg(
        F.max("total_debit").alias("total_debit"), F.max("total_credit").alias("total_credit"), F.lit(True).alias("_in_ledger"))
    paid = transactions.select("transaction_id", F.col("amount").alias("transaction_amount"), F.lit(True).alias("_paid"))
    difference = money_difference("transaction_amount", "total_debit")
    close = F.abs(difference) < F.lit(BALANCE_TOLERANCE).cast("decimal(3,2)")
    return paid.join(ledger, F.col("transaction_id") == F.col("_ledger_id"), "full").select(
        F.coalesce("transaction_id", "_ledger_id").alias("transaction_id"), F.col("transaction_amount").cast(MONEY),
        "total_debit", "total_credit", difference.alias("difference"),
        F.when(F.col("_in_ledger").isNull(), "MISSING_IN_LEDGER").when(F.col("_paid").isNull(), "MISSING_IN_TRANSACTIONS")
        .when(close, "MATCHED").otherwise("AMOUNT_MISMATCH").alias("reconciliation_status"))


def settlement_balances(transactions: DataFrame, details: DataFrame, payouts: DataFrame) -> DataFrame:
    """Per customer and currency: received as payee, paid out, pending, and still owed.

    Payments and payouts are stacked and summed together rather than joined, so
    neither repeats the other, NULL is a currency like others, and a merchant
    with very many payments is summed partly before the shuffle.
    """
    received = transactions.where("status = 'COMPLETED'").join(
        details.select("transaction_id", "net_transaction_amount"), "transaction_id")
    movements = received.select(F.col("creditor_customer_id").alias("customer_id"), "currency",
                                F.lit("received_amount").alias("kind"), F.col("net_transaction_amount").alias("amount"))
    kind = F.when(F.col("status") == "COMPLETED", "paid_out_amount").otherwise("pending_amount")
    movements = movements.union(payouts.where("status IN ('COMPLETED', 'SCHEDULED', 'PROCESSING')").select(
        "recipient_customer_id", "currency", kind, F.col("amount").cast(MONEY_TOTAL)))
    columns = ["received_amount", "paid_out_amount", "pending_amount"]
    sums = [F.coalesce(F.sum(F.when(F.col("kind") == c, F.col("amount"))), F.lit(0)).cast(MONEY_TOTAL).alias(c) for c in columns]
    return movements.groupBy("customer_id", F.upper("currency").alias("currency")).agg(*sums).withColumn(
        "balance", money_difference(*columns))
