"""The double-entry ledger rebuilt from raw transaction legs.

One row per transaction, direction and currency, with the transaction's debit
and credit totals. Unlike the other staging models the leg filter runs before
deduplication, and only the first leg per exact-case direction counts: legs
are not summed beyond that and no missing leg is invented.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions import values as V
from paylake.functions.columns import MONEY_TOTAL, money_difference
from paylake.operators.cleaning import drop_soft_deleted, keep_first

LEDGER_COLUMNS = ["transaction_id", "direction", "amount", "currency", "account", "created_at", "total_debit",
                  "total_credit", "is_balanced"]

BALANCE_TOLERANCE = "0.01"


def stg_transaction_legs(raw_legs: DataFrame) -> DataFrame:
    """Rebuild the ledger.

    1. live legs with a positive amount and an exact DEBIT/CREDIT/debit/credit direction;
    2. the first leg per transaction and exact-case direction;
    3. per transaction, upper-cased direction and currency: summed amount,
       greatest account text, latest time;
    4. debit and credit totals per transaction across currencies;
    5. transactions with both directions whose totals differ by less than 0.01;
       ``is_balanced`` is exact equality.

    Step 2's partial group limit runs before its shuffle, so a transaction with
    millions of legs costs one row per input partition. After it at most four
    legs per transaction remain, and a single repartition by transaction
    serves both the regrouping and the per-transaction totals.
    """
    legs = drop_soft_deleted(raw_legs).where(
        (F.col("amount") > F.lit(0)) & F.col("direction").isin(V.LEG_DIRECTIONS)
    ).select("transaction_id", "direction", "amount", "currency", "account", "created_at", "_airbyte_extracted_at",
             "_airbyte_raw_id")
    return balanced_ledger(keep_first(legs, ["transaction_id", "direction"]))


def balanced_ledger(first: DataFrame) -> DataFrame:
    """Steps 3 to 5 of :func:`stg_transaction_legs`, applied to the first legs."""
    per_currency = (
        first.repartition("transaction_id")
        .groupBy("transaction_id", F.upper("direction").alias("direction"), "currency")
        .agg(
            F.sum("amount").cast(MONEY_TOTAL).alias("amount"),
            F.max("account").alias("account"),
            F.max("created_at").alias("created_at"),
        )
    )
    w = Window.partitionBy("transaction_id")
    is_debit, is_credit = F.col("direction") == "DEBIT", F.col("direction") == "CREDIT"
    totals = per_currency.withColumns(
        {
            "total_debit": F.sum(F.when(is_debit, F.col("amount")).otherwise(F.lit(0))).over(w).cast(MONEY_TOTAL),
            "total_credit": F.sum(F.when(is_credit, F.col("amount")).otherwise(F.lit(0))).over(w).cast(MONEY_TOTAL),
            "_directions": F.max(is_debit.cast("int")).over(w) + F.max(is_credit.cast("int")).over(w),
        }
    )
    kept = totals.where(
        (F.col("_directions") == 2)
        & (F.abs(money_difference("total_debit", "total_credit")) < F.lit(BALANCE_TOLERANCE).cast("decimal(3,2)"))
    )
    return kept.withColumn("is_balanced", F.col("total_debit") == F.col("total_credit")).select(*LEDGER_COLUMNS)
