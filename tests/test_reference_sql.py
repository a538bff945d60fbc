"""Every model and report equals its independently written DuckDB statement at sf0.01."""

from __future__ import annotations

import inspect

import pytest

from paylake import jobs
from paylake.plans import reference_sql

from .compare import assert_same, duckdb_with_tables
from .conftest import AS_OF, data_dir

# The fixed calendar reads no table; it is checked through the models that use it.
NAMES = [n for n in reference_sql.names() if n != "dim_date"]
NON_EMPTY = {"stg_customers", "stg_transactions", "stg_transaction_legs", "stg_fees", "fact_transaction_details",
             "mart_transaction_metrics", "mart_customer_metrics"}


# sf0.01 is the regular sample; "odd" is a small copy with NULLs, repeated rows and repeated keys.
SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    con = duckdb_with_tables(data_dir(request.param))
    yield request.param, con
    con.close()


def run_job(spark, name, folder, tmp_path):
    fn = getattr(jobs, name)
    params = inspect.signature(fn).parameters
    kwargs = {}
    if "as_of" in params:
        kwargs["as_of"] = AS_OF
    if "target" in params:
        kwargs["target"] = str(tmp_path / "warehouse")
    return fn(spark, data_dir(folder), **kwargs)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, scale, name, tmp_path):
    folder, duck = scale
    df = run_job(spark, name, folder, tmp_path)
    n = assert_same(df, duck, reference_sql.reference_sql(name, as_of=AS_OF))
    if name in NON_EMPTY:
        assert n > 0
