"""Lookups into a dimension keep every row; NULL keys never match, even a key equal to their salt."""

from __future__ import annotations

from pyspark.sql import functions as F

from paylake.operators.joins import left_lookup


def test_left_lookup(spark):
    facts = spark.createDataFrame([("t1", "pm1"), ("t2", None), ("t3", "pm-unknown"), ("t4", None), ("t5", "pm1")],
                                  "transaction_id string, payment_method_id string")
    salt = facts.where("transaction_id = 't2'").select(
        F.xxhash64("transaction_id").cast("string")).first()[0]
    # a made-up dimension row whose key equals the salt of a NULL-key row must not match it
    dim = spark.createDataFrame([("pm1", "card"), (salt, "trap")], "payment_method_id string, method_type string")
    got = sorted(tuple(r) for r in left_lookup(facts, dim, "payment_method_id", "payment_method_id",
                                               ["method_type"], row_key="transaction_id").collect())
    assert got == [("t1", "pm1", "card"), ("t2", None, None), ("t3", "pm-unknown", None), ("t4", None, None),
                   ("t5", "pm1", "card")]
