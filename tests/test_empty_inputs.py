"""Every job runs over empty raw tables (a fresh deployment) and returns sensible empty results."""

from __future__ import annotations

import inspect

from paylake import jobs
from paylake.sources.schemas import RAW_DDL, envelope_schema, raw_schema, table_name

from .conftest import AS_OF

SKIP = {"warehouse", "build_target", "quality_report_for_build", "warehouse_refresh"}


def empty_location(spark, folder):
    for e in RAW_DDL:
        spark.createDataFrame([], raw_schema(e)).write.parquet(f"{folder}/{table_name(e)}.parquet")
    spark.createDataFrame([], envelope_schema()).write.parquet(f"{folder}/raw_customer_envelopes.parquet")
    return folder


def test_every_job_runs_on_empty_tables(spark, tmp_path):
    location = empty_location(spark, str(tmp_path / "raw"))
    results = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name in SKIP:
            continue
        params = inspect.signature(fn).parameters
        kwargs = {"as_of": AS_OF} if "as_of" in params else {}
        if "target" in params:
            kwargs["target"] = str(tmp_path / "build" / name)
        if "output_path" in params:
            kwargs["output_path"] = str(tmp_path / "stream" / name)
        results[name] = fn(spark, location, **kwargs).collect()
    assert results["kpi_summary"] == []
    assert results["stg_transactions"] == [] and results["fact_transaction_details"] == []
    assert len(results["mart_payout_metrics"]) == 1 and results["mart_payout_metrics"][0]["total_payouts_count"] == 0
    assert len(results["transaction_volume"]) == 1 and results["transaction_volume"][0]["total_transactions"] == 0
    assert {r["model"]: r["row_count"] for r in results["warehouse_build"]}["dim_date"] == 731
    assert all(r["status"] == "pass" for r in results["quality_report"])
    assert results["dim_date_from_data"] == []


def test_a_refresh_over_empty_tables(spark, tmp_path):
    location, old, new = (str(tmp_path / name) for name in ("raw", "old", "new"))
    empty_location(spark, location)
    jobs.warehouse_build(spark, location, AS_OF, old, refreshable=True)
    counts = {r["model"]: tuple(r)[1:] for r in jobs.warehouse_refresh(spark, location, old, new, AS_OF).collect()}
    assert all(c[:3] == (0, 0, 0) for c in counts.values()) and counts["stg_customers"][4] == 0
