"""Models are stored as full-refresh tables in a folder that all executors share."""

from __future__ import annotations

import pytest

from paylake import jobs
from paylake.plans.warehouse import MODELS
from paylake.sources import sinks

from .conftest import AS_OF, data_dir

STORED = [name for name in MODELS if name not in ("dim_date", "kpi_summary")]


@pytest.mark.parametrize("name", STORED)
def test_model_is_written_and_replaced(spark, name):
    location = data_dir("odd")
    getattr(jobs, name)(spark, location, as_of=AS_OF)
    rows = getattr(jobs, name)(spark, location, as_of=AS_OF).count()
    assert spark.read.parquet(f"{sinks.run_folder(spark, 'models', location)}/{name}").count() == rows


def test_a_build_replaces_the_one_before(spark):
    location = data_dir("odd")
    for as_of in ("2026-01-01T00:00:00Z", AS_OF):
        jobs.warehouse_build(spark, location, as_of=as_of)
    stored = spark.read.parquet(f"{jobs.build_target(spark, location)}/stg_customers")
    assert [str(r[0]) for r in stored.select("staged_at").distinct().collect()] == ["2026-02-01 00:00:00"]


def test_a_local_folder_is_refused_on_a_cluster():
    assert sinks.require_shared("file:/data/warehouse", "local[8]") == "file:/data/warehouse"
    assert sinks.require_shared("hdfs://data/warehouse", "yarn") == "hdfs://data/warehouse"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        sinks.require_shared("file:/data/warehouse", "yarn")
