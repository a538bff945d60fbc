"""Staged transactions maintained from a stream of raw transaction rows.

Keeping the first copy per key is an order-independent minimum: the winner
is the live copy with the smallest (created_at, extraction time, raw id), a
missing created_at first. A streaming aggregation keeps that minimum per
transaction id in Spark's checkpointed state store, so late rows (even months
late) replace the kept copy when they sort first, repeats change nothing and
delete copies are dropped before they reach the state. Each micro-batch
rewrites the maintained table from the complete state: the kept copies are
validated and checked against the staged customers exactly as in batch
staging, so after the whole feed has been read the table equals the batch
``stg_transactions``. Progress lives in the checkpoint, so a stopped query
resumes where it left off; a batch replayed after a crash rewrites the same
table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.operators.cleaning import drop_soft_deleted
from paylake.plans.staging import STG_COLUMNS, clean_transactions, stg_customers
from paylake.sources import sinks
from paylake.sources.raw import read_raw
from paylake.sources.schemas import raw_schema

ORDER_FIELDS = ["created_at", "_airbyte_extracted_at", "_airbyte_raw_id"]

# Version of the state layout and of the staging rules; part of the default
# checkpoint and output folders. Bump it when either changes: a resumed query
# only rewrites its table when new rows arrive, so new rules need a fresh
# checkpoint (which replays the feed) rather than an old one.
STATE_VERSION = "2"


def first_copy_per_key(raw_stream: DataFrame) -> DataFrame:
    """Streaming aggregation: the best live copy per transaction id, as flat columns."""
    payload = [c for c in STG_COLUMNS["stg_transactions"] if c not in ("transaction_id", "created_at")]
    best = drop_soft_deleted(raw_stream).groupBy("transaction_id").agg(
        F.min(F.struct(*ORDER_FIELDS, *payload)).alias("_best"))
    return best.select("transaction_id", "_best.*")


def staged_changes(batch: DataFrame, customers: DataFrame) -> DataFrame:
    """For the keys of an update-mode batch: the staged row, and ``_keep`` false when the key must go.

    A key leaves the staged table when its newly kept copy fails validation
    or a party is not a staged customer.
    """
    valid = clean_transactions(batch, customers).withColumn("_keep", F.lit(True))
    changed = batch.select("transaction_id").join(valid, "transaction_id", "left")
    return changed.withColumn("_keep", F.coalesce(F.col("_keep"), F.lit(False)))


def rewrite_sink(output_path: str, customers: DataFrame) -> Callable[[DataFrame, int], None]:
    """Complete-mode sink: rewrite the staged table at ``output_path`` from the whole state.

    A batch replayed after a failure rewrites the same table, so the result
    is exactly-once. Each trigger costs a full rewrite; where a table format
    with MERGE is available, run in update mode with a sink that merges
    :func:`staged_changes` instead.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        sinks.write_table(clean_transactions(batch, customers), output_path)

    return publish


def start_transactions_stream(
    spark: SparkSession,
    source_dir: str,
    customers: DataFrame,
    output_path: str,
    checkpoint_path: str,
    file_glob: str = "raw_transactions{,-*}.parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    output_mode: str = "complete",
    sink: Callable[[DataFrame, int], None] | None = None,
):
    """Start the query that maintains staged transactions.

    ``source_dir`` is the landing folder and ``file_glob`` names the table in
    it: a single file, a folder of part files, or files landed one by one
    (``raw_transactions-0001.parquet``...); every file under a match is read,
    in arrival order. ``customers`` are the staged customers. In
    ``complete`` mode the default sink rewrites ``output_path``; in
    ``update`` mode each batch holds only the keys whose kept copy changed
    and ``sink`` must merge them (see :func:`staged_changes`).
    """
    reader = spark.readStream.schema(raw_schema("transactions"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(f"{source_dir.rstrip('/')}/{file_glob}")
    if sink is None:
        if output_mode != "complete":
            raise ValueError("update mode needs a merging sink")
        sink = rewrite_sink(output_path, customers)

    writer = (
        first_copy_per_key(raw).writeStream.outputMode(output_mode).foreachBatch(sink)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def transactions_stream_staging(spark: SparkSession, location: str, output_path: str | None = None,
                                checkpoint_path: str | None = None) -> DataFrame:
    """Bring the maintained staged transactions up to date with ``location`` and return them.

    Raw transactions are read as a stream from ``location`` and customers as
    a whole table. By default the table and its checkpoint live under the
    session's shared folder, keyed by ``location``, so a later call resumes
    from the checkpoint and only reads files that arrived since. The stream
    keeps the first copies beside the table; every call checks them against the
    customers as they are now, also when no transaction arrived.
    """
    base = sinks.run_folder(spark, "transactions_stream", location, STATE_VERSION)
    output_path = output_path or f"{base}/stg_transactions"
    checkpoint_path = checkpoint_path or f"{base}/_checkpoint"
    customers = stg_customers(read_raw(spark, location, "customers"))
    copies_path = f"{output_path.rstrip('/')}_first_copies"
    query = start_transactions_stream(spark, location, customers, output_path, checkpoint_path,
                                      sink=lambda batch, _: sinks.write_table(batch, copies_path))
    query.awaitTermination()
    return sinks.write_and_reload(spark, clean_transactions(spark.read.parquet(copies_path), customers), output_path)
