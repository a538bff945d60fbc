"""Builders of small raw CDC tables for unit tests.

Every row is made up for the tests. Unlisted columns are NULL, except the
ingest metadata, which gets a unique raw id and an extraction time.
"""

from __future__ import annotations

import itertools
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from paylake.plans.warehouse import Warehouse
from paylake.sources.schemas import RAW_DDL, raw_schema

_ids = itertools.count()
T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)


def ts(day: int, hour: int = 0) -> datetime:
    """2025-01-01 plus ``day`` days (UTC)."""
    return T0 + timedelta(days=day, hours=hour)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text.replace("Z", "+00:00"))


def dec(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def raw(spark: SparkSession, entity: str, rows: list[dict]) -> DataFrame:
    schema = raw_schema(entity)
    out = []
    for r in rows:
        r = dict(r)
        r.setdefault("_airbyte_raw_id", f"raw-{next(_ids):06d}")
        r.setdefault("_airbyte_extracted_at", ts(400))
        if "amount" in r and not isinstance(r["amount"], Decimal):
            r["amount"] = dec(r["amount"])
        out.append(tuple(r.get(f.name) for f in schema.fields))
    return spark.createDataFrame(out, schema)


def customer(cid: str, **kw) -> dict:
    base = {"customer_id": cid, "customer_type": "individual", "email": f"{cid}@example.com",
            "phone_number": "+15550100000", "kyc_status": "ok", "created_at": ts(0), "updated_at": ts(10)}
    base.update(kw)
    return base


def transaction(tid: str, debtor: str = "c1", creditor: str = "c2", amount=100, **kw) -> dict:
    base = {"transaction_id": tid, "debtor_customer_id": debtor, "creditor_customer_id": creditor,
            "payment_method_id": None, "amount": amount, "currency": "USD", "status": "completed",
            "reference": "ref", "created_at": ts(1), "updated_at": ts(1)}
    base.update(kw)
    return base


def warehouse(spark: SparkSession, as_of: str = "2026-01-01T00:00:00Z", **tables: list[dict]) -> Warehouse:
    """A warehouse over the given raw rows; every entity not given is empty."""
    frames = {e: raw(spark, e, tables.get(e, [])) for e in RAW_DDL}
    return Warehouse.from_frames(spark, frames, as_of=as_of)
