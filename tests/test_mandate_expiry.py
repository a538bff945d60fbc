"""Mandate expiry: calendar months of age, the latest end of a mandate's terms, and both ends of the due periods."""

from __future__ import annotations

from paylake.functions.columns import to_as_of
from paylake.plans.reports import mandate_expiry_outlook

from .conftest import AS_OF


def test_counts_by_status_and_age(spark):
    mandates = spark.sql("""
        SELECT * FROM VALUES ('m1', 'ACTIVE', timestamp'2026-01-31 23:00:00Z'), ('m2', 'ACTIVE', timestamp'2026-01-01 00:00:00Z'),
               ('m3', 'ACTIVE', timestamp'2026-01-15 00:00:00Z'), ('m4', 'ACTIVE', timestamp'2026-01-15 00:00:00Z'),
               ('m5', 'EXPIRED', timestamp'2026-03-01 00:00:00Z'), ('m6', 'EXPIRED', NULL) AS t(mandate_id, status, created_at)""")
    terms = spark.sql("""
        SELECT * FROM VALUES ('t1', 'm1', timestamp'2026-01-31 23:59:59Z'), ('t2', 'm2', timestamp'2025-01-01 00:00:00Z'),
               ('t3', 'm2', timestamp'2026-03-03 00:00:00Z'), ('t4', 'm3', timestamp'2026-05-02 00:00:00Z'),
               ('t5', 'm4', NULL), ('t6', 'm5', timestamp'2026-02-01 00:00:00Z'), ('t7', NULL, timestamp'2026-02-01 00:00:00Z')
               AS t(term_id, mandate_id, expires_at)""")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in mandate_expiry_outlook(mandates, terms, to_as_of(AS_OF)).collect()}
    # mandates, expired, due in 30 days, due in 90 days, without expiry
    assert got == {("ACTIVE", 1): (4, 1, 1, 2, 1), ("EXPIRED", -1): (1, 0, 1, 1, 0), ("EXPIRED", None): (1, 0, 0, 0, 1)}
