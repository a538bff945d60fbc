"""Wiring of the models: one ``Warehouse`` per build, with one ``as_of`` for the whole build.

Models are built lazily and memoised, so a report that reaches a staging table
along several paths shares one DataFrame (and Spark can reuse its exchanges).
``build_warehouse`` writes every model in dependency order and re-reads it for
the next ones, like a full-refresh warehouse: each written table cuts the
lineage, is shared by all downstream models, and survives the loss of the
executors that computed it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from paylake.functions import values as V
from paylake.functions.columns import as_of_timestamp, to_as_of
from paylake.plans import ledger, marts, staging, star
from paylake.sources import sinks
from paylake.sources.raw import read_raw

AS_OF_CONF = "spark.paylake.asOf"

STAGING_MODELS = ["stg_customers", "stg_payment_methods", "stg_transactions", "stg_transaction_legs", "stg_refunds",
                  "stg_disputes", "stg_fees", "stg_mandates", "stg_payouts"]
STAR_MODELS = ["dim_customers", "dim_payment_methods", "dim_date", "fact_transactions", "fact_transaction_details",
               "fact_payouts"]
MART_MODELS = ["mart_transaction_metrics", "mart_customer_metrics", "mart_refund_dispute_metrics",
               "mart_fee_metrics", "mart_payout_metrics", "kpi_summary"]
MODELS = STAGING_MODELS + STAR_MODELS + MART_MODELS

# Build order: each model reads only models of earlier levels.
BUILD_LEVELS = [
    ["stg_customers", "stg_transaction_legs", "dim_date"],
    ["stg_payment_methods", "stg_transactions", "stg_mandates", "stg_payouts", "dim_customers"],
    ["stg_refunds", "stg_disputes", "stg_fees", "dim_payment_methods", "fact_payouts"],
    ["fact_transactions", "mart_payout_metrics"],
    ["fact_transaction_details", "mart_transaction_metrics", "mart_refund_dispute_metrics", "mart_fee_metrics"],
    ["mart_customer_metrics"],
    ["kpi_summary"],
]

# Staged tables that star-level models read along several paths.
SHARED_STAGING = ("stg_customers", "stg_transactions", "stg_payouts")


def resolve_as_of(spark: SparkSession, as_of: datetime | str | None) -> datetime:
    """The build's as-of instant: the argument, else ``spark.paylake.asOf``, else now."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or None
    return to_as_of(as_of)


class Warehouse:
    """The models of one build over one set of raw tables.

    ``raw`` maps an entity name (``"customers"``, ``"transactions"``...) to a
    function returning its raw DataFrame, so tables are only read when a model
    needs them.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: Mapping[str, Callable[[], DataFrame]],
        as_of: datetime | str | None = None,
        calendar: tuple[str, str] = (V.CALENDAR_START, V.CALENDAR_END),
        materialize: Collection[str] = (),
    ):
        self.spark = spark
        self._raw = raw
        self.as_of = resolve_as_of(spark, as_of)
        self.calendar = calendar
        self._overrides: dict[str, DataFrame] = {}
        self._materialize = set(materialize)
        self._scratch: str | None = None

    @classmethod
    def from_location(cls, spark: SparkSession, location: str, as_of: datetime | str | None = None,
                      **kwargs) -> "Warehouse":
        """A warehouse over the raw Parquet tables in ``location``."""
        entities = ["customers", "payment_methods", "transactions", "transaction_legs", "refunds", "disputes",
                    "fees", "mandates", "payouts"]
        raw = {e: (lambda e=e: read_raw(spark, location, e)) for e in entities}
        return cls(spark, raw, as_of, **kwargs)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame], as_of=None, **kwargs) -> "Warehouse":
        """A warehouse over in-memory raw DataFrames keyed by entity name."""
        return cls(spark, {e: (lambda df=df: df) for e, df in frames.items()}, as_of, **kwargs)

    @classmethod
    def from_build(cls, spark: SparkSession, target: str, as_of: datetime | str | None = None) -> "Warehouse":
        """The models of a finished ``build_warehouse`` run at ``target``, read from storage.

        Partition values are read back as text (the layout may partition by
        text keys such as ``date_key``), and the build stamp columns are
        dropped, so each model has the columns of the computed one.
        """
        wh = cls(spark, {}, as_of)
        inference = "spark.sql.sources.partitionColumnTypeInference.enabled"
        before = spark.conf.get(inference)
        spark.conf.set(inference, "false")
        try:
            for name in MODELS:
                wh.use_table(name, spark.read.parquet(f"{target.rstrip('/')}/{name}").drop(audit_column(name)))
        finally:
            spark.conf.set(inference, before)
        return wh

    def raw(self, entity: str) -> DataFrame:
        """The raw DataFrame of one CDC entity."""
        return self._raw[entity]()

    def table(self, name: str) -> DataFrame:
        """A model by name; a written copy replaces the computed one once registered.

        Models named in ``materialize`` are written once to a scratch folder
        under the session's shared folder when first needed (removed when the
        process ends, see ``sinks.release_scratch``) and read back: a staged
        table that several branches of one plan read (each pruned to other
        columns, so Spark cannot share their shuffles) is then deduplicated
        once instead of once per branch.
        """
        if name in self._overrides:
            return self._overrides[name]
        df = getattr(self, name)
        if name in self._materialize:
            if self._scratch is None:
                self._scratch = sinks.scratch_folder(self.spark, "materialized")
            df = sinks.write_and_reload(self.spark, df, f"{self._scratch}/{name}")
            self._overrides[name] = df
        return df

    def store(self, name: str, location: str) -> DataFrame:
        """Write a model as a full-refresh table and return the stored table.

        The table lies under the session's shared folder, one per model and
        ``location``. The next call replaces it, so other queries never read it.
        """
        return sinks.write_and_reload(self.spark, self.table(name),
                                      f"{sinks.run_folder(self.spark, 'models', location)}/{name}")

    def transaction_facts(self) -> DataFrame:
        """The transaction fact for models that don't use its payment-method key.

        The stored fact if there is one; else it is computed without that
        column, which spares a lookup of every transaction.
        """
        if "fact_transactions" in self._overrides:
            return self._overrides["fact_transactions"]
        return star.fact_transactions(self.table("stg_transactions"))

    def transaction_children(self, entity: str) -> DataFrame:
        """Clean refunds, disputes or fees for a left join from the transaction fact.

        That join drops children of unknown transactions anyway. Unless the
        staged table is stored, they are therefore not checked here, so that
        sums per transaction are partly made before the first shuffle by transaction.
        """
        name = f"stg_{entity}"
        if name in self._overrides:
            return self._overrides[name]
        return getattr(staging, name)(self.raw(entity))

    def register_views(self, names: Collection[str] | None = None) -> list[str]:
        """Expose the models (all by default) to ``spark.sql`` as temporary views of the same names.

        Views are lazy: a SQL query builds only the models it reads, and
        models shared by several views are built once per query plan.
        """
        names = list(names or MODELS)
        sinks.register_views({name: self.table(name) for name in names})
        return names

    def use_table(self, name: str, df: DataFrame) -> None:
        """Serve ``name`` from ``df`` (for example the table just written) from now on."""
        self._overrides[name] = df

    # ------------------------------------------------------------ staging

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw("customers"))

    @cached_property
    def stg_payment_methods(self) -> DataFrame:
        return staging.stg_payment_methods(self.raw("payment_methods"), self.table("stg_customers"))

    @cached_property
    def stg_transactions(self) -> DataFrame:
        return staging.stg_transactions(self.raw("transactions"), self.table("stg_customers"))

    @cached_property
    def stg_transaction_legs(self) -> DataFrame:
        return ledger.stg_transaction_legs(self.raw("transaction_legs"))

    @cached_property
    def stg_refunds(self) -> DataFrame:
        return staging.stg_refunds(self.raw("refunds"), self.table("stg_transactions"))

    @cached_property
    def stg_disputes(self) -> DataFrame:
        return staging.stg_disputes(self.raw("disputes"), self.table("stg_transactions"))

    @cached_property
    def stg_fees(self) -> DataFrame:
        return staging.stg_fees(self.raw("fees"), self.table("stg_transactions"))

    @cached_property
    def stg_mandates(self) -> DataFrame:
        return staging.stg_mandates(self.raw("mandates"), self.table("stg_customers"))

    @cached_property
    def stg_payouts(self) -> DataFrame:
        return staging.stg_payouts(self.raw("payouts"), self.table("stg_customers"))

    # ------------------------------------------------------------ star schema

    @cached_property
    def dim_customers(self) -> DataFrame:
        return star.dim_customers(self.table("stg_customers"), self.as_of)

    @cached_property
    def dim_payment_methods(self) -> DataFrame:
        return star.dim_payment_methods(self.table("stg_payment_methods"))

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.spark, *self.calendar)

    @cached_property
    def dim_date_from_data(self) -> DataFrame:
        return star.dim_date_from_data(self.table("stg_transactions"))

    @cached_property
    def fact_transactions(self) -> DataFrame:
        return star.fact_transactions(self.table("stg_transactions"), self.table("dim_payment_methods"))

    @cached_property
    def fact_transaction_details(self) -> DataFrame:
        return star.fact_transaction_details(
            self.transaction_facts(), self.transaction_children("refunds"), self.transaction_children("disputes"),
            self.transaction_children("fees"),
        )

    @cached_property
    def fact_payouts(self) -> DataFrame:
        return star.fact_payouts(self.table("stg_payouts"))

    # ------------------------------------------------------------ marts

    @cached_property
    def mart_transaction_metrics(self) -> DataFrame:
        return marts.mart_transaction_metrics(self.transaction_facts(), self.table("dim_date"))

    @cached_property
    def mart_customer_metrics(self) -> DataFrame:
        return marts.mart_customer_metrics(
            self.table("dim_customers"), self.transaction_facts(), self.table("fact_transaction_details"),
            self.table("dim_date"), self.as_of,
        )

    @cached_property
    def mart_refund_dispute_metrics(self) -> DataFrame:
        return marts.mart_refund_dispute_metrics(
            self.transaction_facts(), self.table("stg_refunds"), self.table("stg_disputes"))

    @cached_property
    def mart_fee_metrics(self) -> DataFrame:
        return marts.mart_fee_metrics(self.transaction_facts(), self.table("stg_fees"))

    @cached_property
    def mart_payout_metrics(self) -> DataFrame:
        return marts.mart_payout_metrics(self.table("fact_payouts"), self.table("dim_customers"))

    @cached_property
    def kpi_summary(self) -> DataFrame:
        return marts.kpi_summary(
            self.table("mart_transaction_metrics"), self.table("mart_customer_metrics"),
            self.table("mart_refund_dispute_metrics"), self.table("mart_fee_metrics"),
            self.table("mart_payout_metrics"), self.as_of,
        )


def audit_column(name: str) -> str:
    """Name of the build stamp column of a model: ``staged_at`` on staging tables, else ``loaded_at``."""
    return "staged_at" if name.startswith("stg_") else "loaded_at"


def build_warehouse(wh: Warehouse, target: str, parallelism: int = 8,
                    partition_by: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Full-refresh build: write all 21 models under ``target/<model>`` in dependency order.

    Each table is stamped with the build's as-of time (``staged_at`` on
    staging tables, ``loaded_at`` elsewhere), written, and re-read so every
    later model reads the stored table. Models of one level of
    ``BUILD_LEVELS`` do not read each other, so their writes run as
    concurrent Spark jobs. ``partition_by`` optionally lays out large
    models by columns (for example ``{"fact_transactions": ["date_key"]}``)
    so date-bounded readers prune files. Returns ``(model, row_count)`` per
    model, counted by the writes themselves.
    """
    layout = dict(partition_by or {})
    spark = wh.spark
    stamp = as_of_timestamp(wh.as_of)
    paths = {name: f"{target.rstrip('/')}/{name}" for name in MODELS}
    counts: dict[str, int] = {}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for level in BUILD_LEVELS:
            frames = {name: wh.table(name).withColumn(audit_column(name), stamp) for name in level}
            written = pool.map(
                lambda name: sinks.write_counted(frames[name], paths[name], layout.get(name, ())), level)
            counts.update(zip(level, written))
            for name in level:
                wh.use_table(name, sinks.reload(spark, frames[name], paths[name]).drop(audit_column(name)))
    return spark.createDataFrame([(name, counts[name]) for name in MODELS], "model string, row_count bigint")
