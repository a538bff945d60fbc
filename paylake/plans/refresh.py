"""Bring a stored warehouse up to date with newly captured raw rows, without cleaning everything again.

``build_refreshable`` stores a full build together with the ids of the raw rows
it has seen. ``refresh_warehouse`` finds the raw rows that are not among them,
whenever they were captured, and follows them through the models:

1. A staged key is touched if a new live row has it, or if a raw row of it names
   a parent that was staged before or after, but not both. Only touched keys are
   cleaned again, from all their raw rows, by the same code as in a full build.
2. A dimension or fact row is touched if a row it is made from has changed. The
   detail rows of a transaction follow its refunds, disputes and fees, also those
   that left it for another transaction.
3. Marts are summaries of whole tables and are computed from the refreshed ones.

The refreshed tables equal a full build over all raw rows. They are written to
a new location, since Parquet tables can't be changed while they are read; rows
that are not touched are copied as they are and never shuffled by key unless
there are too many touched keys to broadcast. The ids of applied rows are written last, so a
location that has them is complete, and a refresh that broke off is simply run again.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.functions.columns import as_of_timestamp, updated_within
from paylake.operators.cleaning import DELETE_MARKER
from paylake.plans.star import ACTIVE_PROFILE_DAYS
from paylake.plans.warehouse import BUILD_LEVELS, MODELS, STAGING_MODELS, Warehouse, audit_column, build_warehouse
from paylake.sources import sinks
from paylake.sources.schemas import CDC_TABLES

APPLIED_ROWS = "applied_rows"

#: What identifies a row of each model. Tables that are not listed have one row, which is matched as a whole.
MODEL_KEYS = {
    "stg_customers": ["customer_id"], "stg_payment_methods": ["payment_method_id"],
    "stg_transactions": ["transaction_id"], "stg_transaction_legs": ["transaction_id", "direction", "currency"],
    "stg_refunds": ["refund_id"], "stg_disputes": ["dispute_id"], "stg_fees": ["fee_id"],
    "stg_mandates": ["mandate_id"], "stg_payouts": ["payout_id"],
    "dim_customers": ["customer_id"], "dim_payment_methods": ["payment_method_id"], "dim_date": ["date_key"],
    "fact_transactions": ["transaction_id"], "fact_transaction_details": ["transaction_id"], "fact_payouts": ["payout_id"],
    "mart_transaction_metrics": ["date_key"], "mart_customer_metrics": ["customer_id"],
}

#: Model -> columns that name a row of another model, which must exist or is looked up.
PARENTS = {
    "stg_payment_methods": {"customer_id": "stg_customers"},
    "stg_transactions": {"debtor_customer_id": "stg_customers", "creditor_customer_id": "stg_customers"},
    "stg_refunds": {"original_transaction_id": "stg_transactions"},
    "stg_disputes": {"transaction_id": "stg_transactions"},
    "stg_fees": {"transaction_id": "stg_transactions"},
    "stg_mandates": {"customer_id": "stg_customers"},
    "stg_payouts": {"recipient_customer_id": "stg_customers"},
    "fact_transactions": {"payment_method_id": "dim_payment_methods"},
}

#: Dimension or fact -> the models it is made from row by row, with their columns that hold its key.
MADE_FROM = {
    "dim_customers": {"stg_customers": "customer_id"},
    "dim_payment_methods": {"stg_payment_methods": "payment_method_id"},
    "fact_payouts": {"stg_payouts": "payout_id"},
    "fact_transactions": {"stg_transactions": "transaction_id"},
    "fact_transaction_details": {"fact_transactions": "transaction_id", "stg_refunds": "original_transaction_id",
                                 "stg_disputes": "transaction_id", "stg_fees": "transaction_id"},
}


def _join(rows: DataFrame, column: str, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join with a one-column table of keys; NULL is a key like others."""
    keys = keys.toDF("_key")
    return rows.join(keys, rows[column].eqNullSafe(keys["_key"]), how)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, frames)


def compare_rows(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of both tables matched by ``keys``: ``before``, ``after`` and ``status``.

    The status is inserted, deleted, updated (any column differs) or unchanged; NULL equals NULL.
    """
    sides = [df.select(*(F.col(k).alias(f"{side}_{n}") for n, k in enumerate(keys)), F.struct(*before.columns).alias(side))
             for side, df in (("before", before), ("after", after))]
    same_key = reduce(Column.__and__, (F.col(f"before_{n}").eqNullSafe(F.col(f"after_{n}")) for n in range(len(keys))))
    return sides[0].join(sides[1], same_key, "full").select("before", "after", (
        F.when(F.col("before").isNull(), "inserted").when(F.col("after").isNull(), "deleted")
        .when(F.col("before").eqNullSafe(F.col("after")), "unchanged").otherwise("updated")).alias("status"))


def _captured(wh: Warehouse, entity: str, *columns: str) -> DataFrame:
    return wh.raw(entity).select(F.lit(entity).alias("entity"), "_airbyte_raw_id", *columns)


def build_refreshable(wh: Warehouse, target: str) -> DataFrame:
    """A full build at ``target`` that :func:`refresh_warehouse` can bring up to date later."""
    counts = build_warehouse(wh, target)
    sinks.write_table(_union([_captured(wh, entity) for entity in CDC_TABLES]), f"{target.rstrip('/')}/{APPLIED_ROWS}")
    return counts


class _Refresh:
    """One refresh of the warehouse at ``stored``, written to ``target``."""

    def __init__(self, wh: Warehouse, stored: str, target: str):
        self.wh, self.spark, self.target = wh, wh.spark, target.rstrip("/")
        self.stored = stored.rstrip("/")
        self.scratch = sinks.scratch_folder(self.spark, "refresh")
        self.before = Warehouse.from_build(self.spark, stored, wh.as_of)
        self.changes: dict[str, DataFrame] = {}

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        return sinks.write_and_reload(self.spark, df, f"{self.scratch}/{name}")

    def find_new_rows(self) -> None:
        """Raw rows that the stored warehouse has not seen, with the key of the staged row they belong to."""
        applied = self.spark.read.parquet(f"{self.stored}/{APPLIED_ROWS}")
        keys = {name.removeprefix("stg_"): MODEL_KEYS[name][0] for name in STAGING_MODELS}
        captured = _union([
            _captured(self.wh, entity, F.col(keys[entity]).alias("key"), F.col(DELETE_MARKER).isNull().alias("live"))
            for entity in CDC_TABLES])
        self.new_rows = self.keep(captured.join(applied, ["entity", "_airbyte_raw_id"], "left_anti"), "new_rows")

    def moved(self, model: str) -> DataFrame:
        """Keys that ``model`` gained or lost."""
        key = MODEL_KEYS[model][0]
        return self.changes[model].where("status IN ('inserted', 'deleted')").select(
            F.coalesce(f"before.{key}", f"after.{key}"))

    def changed(self, model: str, column: str) -> DataFrame:
        """Values of ``column`` in the changed rows of ``model``, before and after."""
        rows = self.changes[model].where("status <> 'unchanged'")
        return rows.select(F.explode(F.array(f"before.{column}", f"after.{column}")))

    def refresh(self, model: str) -> tuple[int, int, int, int, int]:
        """Write one model and count its inserted, updated, deleted, unchanged and all rows."""
        stored = self.before.table(model)
        if model in STAGING_MODELS or model in MADE_FROM:
            touched, fresh = self.cleaned(model) if model in STAGING_MODELS else self.derived(model)
            key = MODEL_KEYS[model][0]
            fresh = self.keep(fresh.select(*stored.columns), f"fresh_{model}")
            changes = compare_rows(_join(stored, key, touched, "left_semi"), fresh, MODEL_KEYS[model])
            result = _join(stored, key, touched, "left_anti").union(fresh)
        else:
            result = self.keep(self.wh.table(model).select(*stored.columns), f"fresh_{model}")
            changes = compare_rows(stored, result, MODEL_KEYS.get(model, stored.columns))
        # Later models ask only for keys.
        keys = dict.fromkeys([*MODEL_KEYS.get(model, []), *(made[model] for made in MADE_FROM.values() if model in made)])
        sides = (F.struct(*(F.col(f"{side}.{key}") for key in keys)).alias(side) for side in ("before", "after") if keys)
        self.changes[model] = self.keep(changes.select(*sides, "status"), f"changes_{model}")
        stamped = result.withColumn(audit_column(model), as_of_timestamp(self.wh.as_of))
        rows = sinks.write_counted(stamped, f"{self.target}/{model}")
        self.wh.use_table(model, sinks.reload(self.spark, stamped, f"{self.target}/{model}").drop(audit_column(model)))
        counts = dict(self.changes[model].groupBy("status").count().collect())
        inserted, updated, deleted = (counts.get(s, 0) for s in ("inserted", "updated", "deleted"))
        return inserted, updated, deleted, rows - inserted - updated, rows

    def over(self, raw: dict[str, Callable[[], DataFrame]], tables: dict[str, DataFrame]) -> Warehouse:
        """A warehouse that reads the refreshed tables, but ``raw`` and ``tables`` in place of whole ones."""
        part = Warehouse(self.spark, raw, self.wh.as_of)
        for name in self.changes:
            part.use_table(name, tables.get(name, self.wh.table(name)))
        return part

    def cleaned(self, model: str) -> tuple[DataFrame, DataFrame]:
        """Touched keys of a staged model, and their staged rows."""
        entity, key = model.removeprefix("stg_"), MODEL_KEYS[model][0]
        raw = self.wh.raw(entity)
        touched = [self.new_rows.where(F.col("live") & (F.col("entity") == entity)).select("key")]
        touched += [_join(raw, column, self.moved(parent), "left_semi").select(key)
                    for column, parent in PARENTS.get(model, {}).items()]
        keys = self.keep(_union(touched).distinct(), f"touched_{model}")
        return keys, self.over({entity: lambda: _join(raw, key, keys, "left_semi")}, {}).table(model)

    def derived(self, model: str) -> tuple[DataFrame, DataFrame]:
        """Touched keys of a dimension or fact, and their rows."""
        inputs = MADE_FROM[model]
        touched = [self.changed(name, column) for name, column in inputs.items()]
        for column, parent in PARENTS.get(model, {}).items():
            name, key = next(iter(inputs.items()))
            touched.append(_join(self.wh.table(name), column, self.moved(parent), "left_semi").select(key))
        if model == "dim_customers":  # a profile ages without any new row
            aged = updated_within("updated_at", self.wh.as_of, ACTIVE_PROFILE_DAYS) != F.col("is_active")
            touched.append(self.before.table(model).where(aged).select("customer_id"))
        keys = self.keep(_union(touched).distinct(), f"touched_{model}")
        return keys, getattr(self.over({}, {name: _join(self.wh.table(name), column, keys, "left_semi")
                                            for name, column in inputs.items()}), model)


def refresh_warehouse(wh: Warehouse, stored: str, target: str, parallelism: int = 8) -> DataFrame:
    """Apply the raw rows of ``wh`` that the warehouse at ``stored`` has not seen, and write the result to ``target``.

    ``stored`` comes from :func:`build_refreshable` or an earlier refresh, and
    stays as it is. Returns (model, inserted, updated, deleted, unchanged,
    row_count) per model. Applying the same rows again changes nothing.
    """
    run = _Refresh(wh, stored, target)
    run.find_new_rows()
    counts = {}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for level in BUILD_LEVELS:
            counts.update(zip(level, pool.map(run.refresh, level)))
    applied = run.spark.read.parquet(f"{run.stored}/{APPLIED_ROWS}")
    sinks.write_table(applied.union(run.new_rows.select(*applied.columns)), f"{run.target}/{APPLIED_ROWS}")
    return run.spark.createDataFrame(
        [(model, *counts[model]) for model in MODELS],
        "model string, inserted bigint, updated bigint, deleted bigint, unchanged bigint, row_count bigint")
