"""JSON customer envelopes: typed fields, wrong types to NULL, unreadable payloads quarantined.

The payloads below are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql.types import StructType

from paylake.sources.envelope import unpack_envelopes
from paylake.sources.schemas import ENVELOPE_DDL

GOOD = ('{"customer_id": "cus_1", "customer_type": "Business", "email": "a@example.com", "phone_number": "+1555",'
        ' "kyc_status": "ok", "address": {"line1": "1 \\u017b\\u00f3\\u0142w St", "city": "Straße",'
        ' "country": "ZZ"}, "risk_profile": {"score": 34, "flags": []},'
        ' "created_at": "2025-08-10T01:20:04.741923Z", "updated_at": null, "extra": "' + "x" * 300 + '"}')
EPOCH = '{"customer_id": "cus_2", "created_at": 1700000000, "kyc_status": 5, "address": "flat text"}'
TRUNCATED = '{"customer_id": "cus_3", "email": "b@exa'
ARRAY = '[1, 2]'


def envelopes(spark, rows):
    t = datetime(2025, 1, 1, tzinfo=timezone.utc)
    return spark.createDataFrame([(rid, t, t, data) for rid, data in rows], StructType.fromDDL(ENVELOPE_DDL))


def test_unpack(spark):
    df = envelopes(spark, [("r1", GOOD), ("r1", GOOD), ("r2", EPOCH), ("r3", TRUNCATED), ("r4", ARRAY),
                           ("r5", ""), ("r6", None)])
    customers, quarantine = unpack_envelopes(df)
    got = {r["_airbyte_raw_id"]: r for r in customers.collect()}
    assert sorted(got) == ["r1", "r2"]
    r1 = got["r1"]
    assert (r1["customer_id"], r1["customer_type"], r1["kyc_status"]) == ("cus_1", "Business", "ok")
    assert (r1["address_line1"], r1["city"], r1["country"]) == ("1 Żółw St", "Straße", "ZZ")
    assert r1["risk_score"] == 34 and r1["updated_at"] is None
    assert r1["created_at"].replace(tzinfo=timezone.utc) == datetime(2025, 8, 10, 1, 20, 4, 741923,
                                                                     tzinfo=timezone.utc)
    r2 = got["r2"]
    assert (r2["created_at"], r2["kyc_status"], r2["address_line1"], r2["email"]) == (None, None, None, None)
    assert sorted(r["_airbyte_raw_id"] for r in quarantine.collect()) == ["r3", "r4", "r5", "r6"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder):
    from paylake import jobs
    from paylake.sources.envelope import CUSTOMER_ENVELOPE_UNPACK_SQL

    from .compare import assert_same, duckdb_with_tables
    from .conftest import data_dir

    con = duckdb_with_tables(data_dir(folder))
    df = jobs.customer_envelope_unpack(spark, data_dir(folder), quarantine_path=str(spark.conf.get(
        "spark.sql.warehouse.dir")) + f"/quarantine-{folder}")
    assert assert_same(df, con, CUSTOMER_ENVELOPE_UNPACK_SQL) > 0


def test_times_without_an_offset_are_utc_in_any_session(spark):
    texts = {"2025-08-10T01:20:04Z": 1754788804, "2025-08-10T01:20:04": 1754788804, "2025-08-10T03:20:04+02:00": 1754788804,
             "12:30": None, "2025-08-10": None}
    rows = [(t, None, None, '{"created_at": "' + t + '"}') for t in texts]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        customers, _ = unpack_envelopes(spark.createDataFrame(rows, StructType.fromDDL(ENVELOPE_DDL)))
        got = {r[0]: r[1] for r in customers.selectExpr("_airbyte_raw_id", "unix_seconds(created_at)").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == texts
