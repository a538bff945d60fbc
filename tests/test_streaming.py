"""Continuous staging: late rows, repeats, delete copies and restarts converge to batch staging."""

from __future__ import annotations

import os

from paylake.plans.staging import STG_COLUMNS
from paylake.streaming.transactions import start_transactions_stream

from .rows import customer, raw, transaction, ts, warehouse

COLS = STG_COLUMNS["stg_transactions"]


def land(spark, folder, name, rows):
    raw(spark, "transactions", rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "_tmp"))
    src = [f for f in os.listdir(os.path.join(folder, "_tmp")) if f.endswith(".parquet")][0]
    os.replace(os.path.join(folder, "_tmp", src), os.path.join(folder, name))


def run_once(spark, folder, customers_df, out, ck):
    q = start_transactions_stream(spark, folder, customers_df, out, ck)
    q.awaitTermination()
    return sorted(map(tuple, spark.read.parquet(out).select(COLS).collect()), key=str)


def test_stream_converges_to_batch_staging_across_restarts(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    customers = [customer("c1"), customer("c2")]
    wh_customers = warehouse(spark, customers=customers).stg_customers

    first = [transaction("t1", status="completed", created_at=ts(5), _airbyte_raw_id="a1"),
             transaction("t2", status="pending", created_at=ts(3), _airbyte_raw_id="a2")]
    late = [transaction("t1", status="failed", created_at=ts(4), _airbyte_raw_id="a3"),
            transaction("t4", status="done", created_at=ts(2), _airbyte_raw_id="a8"),
            transaction("t4", status="declined", created_at=None, _airbyte_raw_id="a9"),
            transaction("t2", status="completed", created_at=ts(1), _ab_cdc_deleted_at="2025-03-01T00:00:00Z",
                        _airbyte_raw_id="a4"),
            transaction("t2", status="pending", created_at=ts(3), _airbyte_raw_id="a2")]
    invalid_first = [transaction("t3", amount=0, created_at=ts(1), _airbyte_raw_id="a5"),
                     transaction("t3", amount=5, created_at=ts(2), _airbyte_raw_id="a6")]

    land(spark, landing, "raw_transactions-001.parquet", first)
    after_first = run_once(spark, landing, wh_customers, out, ck)
    assert [r[0] for r in after_first] == ["t1", "t2"]

    land(spark, landing, "raw_transactions-002.parquet", late)
    land(spark, landing, "raw_transactions-003.parquet", invalid_first)
    final = run_once(spark, landing, wh_customers, out, ck)
    again = run_once(spark, landing, wh_customers, out, ck)

    batch = warehouse(spark, customers=customers, transactions=first + late + invalid_first).stg_transactions
    expected = sorted(map(tuple, batch.select(COLS).collect()), key=str)
    assert final == expected == again
    assert {r[0]: r[6] for r in final} == {"t1": "FAILED", "t2": "PENDING", "t4": "FAILED"}


def test_update_mode_changes_merge_to_batch_staging(spark, tmp_path):
    """Update mode emits only changed keys; merging them (here into a dict) gives batch staging."""
    from paylake.streaming.transactions import staged_changes

    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    customers = [customer("c1"), customer("c2")]
    staged_customers = warehouse(spark, customers=customers).stg_customers
    table: dict[str, tuple] = {}

    def merge(batch, batch_id):
        for r in staged_changes(batch, staged_customers).collect():
            if r["_keep"]:
                table[r["transaction_id"]] = tuple(r[c] for c in COLS)
            else:
                table.pop(r["transaction_id"], None)

    waves = [
        [transaction("t1", created_at=ts(5), _airbyte_raw_id="b1"), transaction("t2", created_at=ts(3),
                                                                                _airbyte_raw_id="b2")],
        [transaction("t2", amount=-5, created_at=ts(1), _airbyte_raw_id="b3"),
         transaction("t1", status="failed", created_at=ts(4), _airbyte_raw_id="b4")],
    ]
    all_rows = []
    for i, wave in enumerate(waves):
        all_rows += wave
        land(spark, landing, f"raw_transactions-{i}.parquet", wave)
        q = start_transactions_stream(spark, landing, staged_customers, "", str(tmp_path / "ck"),
                                      output_mode="update", sink=merge)
        q.awaitTermination()
    batch = warehouse(spark, customers=customers, transactions=all_rows).stg_transactions
    assert sorted(table.values(), key=str) == sorted(map(tuple, batch.select(COLS).collect()), key=str)
    assert sorted(table) == ["t1"]


def test_stop_mid_feed_and_resume(spark, tmp_path):
    """Stop after the first of several micro-batches, then resume from the checkpoint."""
    import time

    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    customers = [customer("c1"), customer("c2")]
    staged_customers = warehouse(spark, customers=customers).stg_customers
    waves = [[transaction(f"t{i}", created_at=ts(5 - i), _airbyte_raw_id=f"w{i}a"),
              transaction("t0", status="failed", created_at=ts(9 - i), _airbyte_raw_id=f"w{i}b")] for i in range(4)]
    for i, wave in enumerate(waves):
        land(spark, landing, f"raw_transactions-{i}.parquet", wave)

    q = start_transactions_stream(spark, landing, staged_customers, out, ck, available_now=False,
                                  max_files_per_trigger=1)
    deadline = time.time() + 60
    while not q.recentProgress and time.time() < deadline:
        time.sleep(0.2)
    q.stop()
    assert q.recentProgress, "the first micro-batch did not finish"
    partial = spark.read.parquet(out).count()

    q = start_transactions_stream(spark, landing, staged_customers, out, ck, max_files_per_trigger=1)
    q.awaitTermination()
    final = sorted(map(tuple, spark.read.parquet(out).select(COLS).collect()), key=str)
    batch = warehouse(spark, customers=customers, transactions=sum(waves, [])).stg_transactions
    assert final == sorted(map(tuple, batch.select(COLS).collect()), key=str)
    assert partial < len(final) == 4


def test_stream_reads_a_table_stored_as_a_folder_of_part_files(spark, tmp_path):
    from paylake import jobs
    from paylake.sources.raw import read_raw
    from paylake.streaming.transactions import transactions_stream_staging

    from .conftest import data_dir

    location = str(tmp_path / "raw")
    for entity in ("customers", "transactions"):
        read_raw(spark, data_dir("sf0.001"), entity).repartition(3).write.parquet(
            f"{location}/raw_{entity}.parquet")
    # a made-up stale copy next to the table must not be read
    read_raw(spark, data_dir("sf0.01"), "transactions").write.parquet(f"{location}/raw_transactions_old.parquet")
    streamed = transactions_stream_staging(spark, location, output_path=str(tmp_path / "out"),
                                           checkpoint_path=str(tmp_path / "ck"))
    batch = jobs.stg_transactions(spark, location)
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)
    assert streamed.count() > 0


def test_customers_removed_later_take_their_transactions_along(spark, tmp_path):
    from paylake import jobs
    from paylake.sources.raw import read_raw
    from paylake.streaming.transactions import transactions_stream_staging

    from .conftest import data_dir

    location = str(tmp_path / "raw")
    read_raw(spark, data_dir("sf0.001"), "transactions").write.parquet(f"{location}/raw_transactions.parquet")
    customers = read_raw(spark, data_dir("sf0.001"), "customers")
    counts = []
    for kept in ("true", "hash(customer_id) % 2 = 0"):
        customers.where(kept).write.mode("overwrite").parquet(f"{location}/raw_customers.parquet")
        streamed = transactions_stream_staging(spark, location, output_path=str(tmp_path / "out"),
                                               checkpoint_path=str(tmp_path / "ck"))
        batch = jobs.stg_transactions(spark, location)
        assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)
        counts.append(streamed.count())
    assert 0 < counts[1] < counts[0]
