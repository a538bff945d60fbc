"""Masking laws for emails and phone numbers. The contact data is made up for the tests."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from paylake.functions.masking import mask_email, mask_phone

EMAILS = ["alice@example.com", "a@x.org", "@nolocal.net", "no-at-sign", "a***@example.com", "x@y@z.com", "",
          None, "Zoë.Ünïcode@example.com"]
PHONES = ["+15550104519", "+1 (555) 010-4519", "123", "", None, "+44 20 7946 0958 ext 12"]


def test_email_mask_laws(spark):
    df = spark.createDataFrame([(e,) for e in EMAILS], "email string").select(
        "email", mask_email("email").alias("m"))
    for r in df.collect():
        e, m = r["email"], r["m"]
        if e is None:
            assert m is None
            continue
        assert m != e
        at = e.rfind("@")
        suffix = e[at:] if at >= 0 else ""
        assert m.endswith(suffix)
        local = e[:at] if at >= 0 else e
        visible = m[: len(m) - len(suffix)]
        assert all(ch == "*" for ch in visible[1:])
        assert visible[:1] in ("", local[:1]) or visible[:1] == "*"


def test_phone_mask_shows_at_most_last_four_digits(spark):
    df = spark.createDataFrame([(p,) for p in PHONES], "p string").select("p", mask_phone("p").alias("m"))
    for r in df.collect():
        p, m = r["p"], r["m"]
        if p is None:
            assert m is None
            continue
        digits = re.findall(r"\d", p)
        shown = re.findall(r"\d", m)
        assert shown == digits[-4:] if len(digits) >= 4 else shown == digits
        assert len(m) == len(p)


def test_equal_inputs_give_equal_masks(spark):
    df = spark.createDataFrame([("bob@example.com",), ("bob@example.com",), ("bea@example.com",)], "e string")
    masks = [r[0] for r in df.select(mask_email(F.col("e"))).collect()]
    assert masks[0] == masks[1] == masks[2] == "b***@example.com"


def python_mask_email(email):
    """The masking rule written out in plain Python."""
    if email is None:
        return None
    at = email.rfind("@")
    domain = email[at:] if at >= 0 else ""
    local = email[: len(email) - len(domain)]
    first = local[:1]
    masked = first + "***" + domain
    return first + "****" + domain if masked == email else masked


def python_mask_phone(phone):
    if phone is None:
        return None
    digits_left = sum(ch.isdigit() for ch in phone)
    out = []
    for ch in phone:
        if ch.isdigit():
            out.append("*" if digits_left > 4 else ch)
            digits_left -= 1
        else:
            out.append(ch)
    return "".join(out)


def test_mask_contacts_matches_plain_python_over_the_sample(spark):
    from paylake import jobs

    from .conftest import AS_OF, data_dir

    masked = {r["customer_id"]: (r["email_masked"], r["phone_masked"])
              for r in jobs.mask_contacts(spark, data_dir("sf0.01"), as_of=AS_OF).collect()}
    source = jobs.dim_customers(spark, data_dir("sf0.01"), as_of=AS_OF).select("customer_id", "email",
                                                                                 "phone_number").collect()
    assert len(masked) == len(source) > 0
    for r in source:
        assert masked[r["customer_id"]] == (python_mask_email(r["email"]), python_mask_phone(r["phone_number"]))
