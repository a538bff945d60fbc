"""Calendar dates, date keys and day differences are UTC-based whatever the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from paylake import jobs

from .conftest import AS_OF, data_dir

DATE_JOBS = ["fact_transactions", "fact_payouts", "dim_date_from_data", "mart_transaction_metrics",
             "mart_payout_metrics", "mart_customer_metrics", "payouts_by_date", "monthly_revenue"]


def portable_rows(df):
    """Rows with timestamps as epoch microseconds, so they compare across session zones."""
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)
            for f in df.schema.fields]
    return sorted(map(tuple, df.select(cols).collect()), key=str)


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kolkata"])
def test_results_do_not_depend_on_the_session_zone(spark, zone):
    utc = {name: portable_rows(getattr(jobs, name)(spark, data_dir("sf0.001"), as_of=AS_OF)) for name in DATE_JOBS}
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for name in DATE_JOBS:
            assert portable_rows(getattr(jobs, name)(spark, data_dir("sf0.001"), as_of=AS_OF)) == utc[name], name
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
