"""Upkeep of the raw feeds: the compacted and the erased tables build the same warehouse."""

from __future__ import annotations

import os

from paylake import jobs
from paylake.plans.raw_feeds import changes_only
from paylake.sources.schemas import CDC_TABLES, table_name

from .compare import normalised
from .conftest import data_dir
from .rows import customer, raw, ts

MODELS = ["stg_customers", "stg_transaction_legs", "fact_transaction_details", "fact_payouts", "dim_payment_methods", "stg_mandates"]


def rows_of(spark, location: str, name: str, without: tuple[str, ...] = ()) -> list[tuple]:
    return normalised(tuple(r) for r in jobs.warehouse(spark, location, "2026-02-01").table(name).drop(*without).collect())


def test_only_changes_stay(spark):
    def seen(hour: int, raw_id: str, **kw) -> dict:
        return customer("c", _airbyte_extracted_at=ts(0, hour), _airbyte_raw_id=raw_id, **kw)

    rows = [seen(0, "a"), seen(0, "a"), seen(1, "b"), seen(30, "c"), seen(31, "d", email=None), seen(60, "e", email=None),
            seen(61, "f", email=None, _ab_cdc_deleted_at=""), seen(62, "g"), seen(90, "h"), seen(90, "i", email="C@example.com")]
    once = changes_only(raw(spark, "customers", rows), "customer_id")
    assert sorted(r._airbyte_raw_id for r in once.collect()) == ["a", "d", "f", "g", "i"]
    assert changes_only(once, "customer_id").count() == 5


def test_compacted_feeds_build_the_same_warehouse(spark, tmp_path):
    before, after = data_dir("odd"), str(tmp_path / "compacted")
    counts = jobs.raw_feed_compaction(spark, before, after).collect()
    assert sum(r.compacted_rows for r in counts) < sum(r.row_count for r in counts)
    for name in MODELS:
        assert rows_of(spark, before, name) == rows_of(spark, after, name), name
    again = jobs.raw_feed_compaction(spark, after, str(tmp_path / "again")).collect()
    assert all(r.repeated_rows == r.unchanged_rows == 0 for r in again)


def test_erasure_empties_personal_data_and_nothing_else(spark, tmp_path):
    before, after = data_dir("odd"), tmp_path / "erased"
    counts = {r.table_name: r for r in jobs.customer_erasure(spark, before, str(after)).collect()}
    assert counts["raw_customers"].erased_rows > 0
    old, new = (spark.read.parquet(f"{folder}/raw_customers.parquet") for folder in (before, after))
    personal = ["email", "phone_number", "address", "risk_profile"]
    assert normalised(map(tuple, old.drop(*personal).collect())) == normalised(map(tuple, new.drop(*personal).collect()))
    # Whoever was erased has nothing left in any row; everyone else keeps everything.
    kept, emptied = new.exceptAll(old), old.exceptAll(new)
    assert kept.where(" OR ".join(f"{c} IS NOT NULL" for c in personal)).count() == 0
    assert emptied.join(new.where("email IS NOT NULL"), "customer_id", "left_semi").count() == 0
    unresolved = spark.read.parquet(f"{after}/unresolved_rows")
    assert unresolved.count() == sum(r.unresolved_rows for r in counts.values())
    for entity in CDC_TABLES:
        if not (after / f"{table_name(entity)}.parquet").exists():
            os.symlink(f"{before}/{table_name(entity)}.parquet", after / f"{table_name(entity)}.parquet")
    for name in MODELS:
        hidden = ("email", "phone_number") if name == "stg_customers" else ()
        assert rows_of(spark, before, name, hidden) == rows_of(spark, str(after), name, hidden), name
