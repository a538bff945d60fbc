"""Full-refresh build: tables equal the lazily computed models, rebuilds are stable and replace old output."""

from __future__ import annotations

import os

from paylake import jobs
from paylake.plans.warehouse import MODELS, Warehouse

from .conftest import AS_OF, data_dir


def table_rows(spark, path):
    df = spark.read.parquet(path)
    df = df.drop(*[c for c in ("staged_at", "loaded_at") if c in df.columns])
    return sorted(map(tuple, df.collect()), key=str)


def test_build_writes_every_model_and_rebuild_is_stable(spark, tmp_path):
    target = str(tmp_path / "wh")
    first = {r["model"]: r["row_count"] for r in jobs.warehouse_build(spark, data_dir("sf0.001"), as_of=AS_OF,
                                                                        target=target).collect()}
    assert sorted(first) == sorted(MODELS)
    assert first["dim_date"] == 731 and first["kpi_summary"] == 1
    snapshot = {m: table_rows(spark, os.path.join(target, m)) for m in MODELS}

    lazy = Warehouse.from_location(spark, data_dir("sf0.001"), as_of=AS_OF)
    for m in ("stg_transactions", "fact_transaction_details", "mart_customer_metrics"):
        assert snapshot[m] == sorted(map(tuple, lazy.table(m).collect()), key=str), m

    stray = os.path.join(target, "stg_customers", "part-stray.parquet")
    with open(stray, "wb") as fh:
        fh.write(b"not a table")
    second = {r["model"]: r["row_count"] for r in jobs.warehouse_build(spark, data_dir("sf0.001"), as_of=AS_OF,
                                                                         target=target).collect()}
    assert second == first
    assert not os.path.exists(stray)
    assert {m: table_rows(spark, os.path.join(target, m)) for m in MODELS} == snapshot


def test_written_tables_carry_the_build_stamp(spark, tmp_path):
    target = str(tmp_path / "wh")
    jobs.warehouse_build(spark, data_dir("sf0.001"), as_of=AS_OF, target=target).collect()
    staged = spark.read.parquet(os.path.join(target, "stg_customers")).select("staged_at").distinct().collect()
    loaded = spark.read.parquet(os.path.join(target, "kpi_summary")).select("loaded_at").distinct().collect()
    assert len(staged) == 1 and len(loaded) == 1 and staged[0][0] == loaded[0][0]


def test_quality_report_stores_failures_per_check(spark, tmp_path):
    target = str(tmp_path / "wh")
    report = {r["check_name"]: r for r in jobs.quality_report(spark, data_dir("sf0.01"), as_of=AS_OF,
                                                              target=target).collect()}
    assert len(report) == 96
    failing = [r for r in report.values() if r["status"] == "error"]
    assert failing, "the sample data is dirty on purpose, so some checks must fail"
    for r in failing[:5]:
        stored = spark.read.parquet(os.path.join(target, "_check_failures", r["check_name"]))
        assert stored.count() == r["failures"] > 0
    assert report["unique__stg_customers__customer_id"]["status"] == "pass"


def test_partitioned_fact_reads_back_the_same(spark, tmp_path):
    from paylake.plans.warehouse import build_warehouse

    target = str(tmp_path / "wh")
    wh = Warehouse.from_location(spark, data_dir("sf0.001"), as_of=AS_OF)
    counts = {r["model"]: r["row_count"] for r in build_warehouse(
        wh, target, partition_by={"fact_transactions": ["date_key"]}).collect()}
    # read back with the model's schema, as the build does: partition values are text keys, not numbers
    stored = wh.table("fact_transactions")
    assert stored.count() == counts["fact_transactions"] > 0
    assert any(name.startswith("date_key=") for name in os.listdir(os.path.join(target, "fact_transactions")))
    lazy = Warehouse.from_location(spark, data_dir("sf0.001"), as_of=AS_OF).table("fact_transactions")
    cols = lazy.columns
    assert sorted(map(tuple, stored.select(cols).collect()), key=str) == sorted(map(tuple, lazy.collect()), key=str)


def test_scratch_tables_are_removed_on_release(spark):
    from pyspark.sql import functions as F

    from paylake.sources import sinks

    wh = Warehouse.from_location(spark, data_dir("sf0.001"), as_of=AS_OF, materialize=("stg_customers",))
    assert wh.table("stg_customers").agg(F.count(F.lit(1))).first()[0] > 0
    folder = wh._scratch.replace("file:", "")
    assert os.path.isdir(os.path.join(folder, "stg_customers"))
    sinks.release_scratch()
    assert not os.path.exists(folder)


def test_quality_report_over_an_existing_build(spark, tmp_path):
    target = str(tmp_path / "wh")
    fresh = {r["check_name"]: (r["failures"], r["status"]) for r in jobs.quality_report(
        spark, data_dir("sf0.01"), as_of=AS_OF, target=target).collect()}
    again = {r["check_name"]: (r["failures"], r["status"]) for r in jobs.quality_report_for_build(
        spark, target).collect()}
    assert again == fresh
    stored = Warehouse.from_build(spark, target)
    assert dict(stored.table("fact_transactions").dtypes)["date_key"] == "string"
