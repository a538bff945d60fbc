"""Linked accounts, running totals before a payment, and KYC as recorded then, on made-up rows."""

from __future__ import annotations

import random
from datetime import timedelta

from paylake.operators.groups import connected_groups
from paylake.plans.screening import kyc_at_payment, linked_customers, payment_risk_features

from .rows import dec, ts


def smallest_reachable(links: list[tuple[str, str]]) -> dict[str, str]:
    near: dict[str, set] = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    out = {}
    for start in sorted(near):
        todo = [] if start in out else [start]
        while todo:
            node = todo.pop()
            if node not in out:
                out[node] = start
                todo += near[node]
    return out


def test_groups_equal_a_search_over_random_links(spark):
    rng = random.Random(3)
    links = [(f"n{rng.randrange(400):03d}", f"n{rng.randrange(400):03d}") for _ in range(180)]
    order = rng.sample(range(60), 60)
    links += [(f"chain{a:02d}", f"chain{b:02d}") for a, b in zip(order, order[1:])]
    links += [("hub", f"spoke{n:03d}") for n in range(200)] + [("alone", "alone")]
    found = connected_groups(spark.createDataFrame(links, "a string, b string")).collect()
    assert len(found) == len({r.member for r in found})
    assert {r.member: r.group_id for r in found} == smallest_reachable(links)


def test_contacts_link_whatever_their_spelling(spark):
    rows = [("a", " Ann@Example.com ", None, "REJECTED"), ("b", "ann@example.com", "+1 (555) 01", "VERIFIED"), ("c", None, "155501", "REJECTED"),
            ("d", "", "-", "VERIFIED"), ("e", "  ", "", "VERIFIED"), ("f", "155501", None, "VERIFIED")]
    customers = spark.createDataFrame(rows, "customer_id string, email string, phone_number string, kyc_status string")
    assert sorted(map(tuple, linked_customers(customers).collect())) == [
        ("a", "a", 3, 2, "REJECTED"), ("b", "a", 3, 2, "VERIFIED"), ("c", "a", 3, 2, "REJECTED")]


def test_linked_customers_are_not_broadcast(spark):
    customers = spark.createDataFrame([("a", "x@y", None, "VERIFIED"), ("b", "x@y", None, "REJECTED")],
                                      "customer_id string, email string, phone_number string, kyc_status string")
    linked = linked_customers(customers)
    assert linked.count() == 2
    assert "BroadcastHashJoin" not in linked._jdf.queryExecution().executedPlan().toString()


def test_a_payment_exactly_as_old_as_the_period_counts(spark):
    micro = timedelta(microseconds=1)
    rows = [("p0", "c", "x", "m", 1, ts(0)), ("p1", "c", "y", None, 2, ts(30)), ("p2", "c", "x", "m", 4, ts(31)), ("p3", "c", "x", "n", None, ts(31)),
            ("p4", "c", "y", "m", 8, ts(61) + micro), ("p5", "c", "y", "m", 16, None), ("q", "d", "y", "m", 32, ts(40))]
    paid = spark.createDataFrame([(*r[:4], dec(r[4]), r[5]) for r in rows], "transaction_id string, debtor_customer_id string, "
                                 "creditor_customer_id string, payment_method_id string, amount decimal(28,9), created_at timestamp")
    disputes = spark.createDataFrame([("p0", ts(31)), ("p0", ts(2)), ("p5", ts(3)), ("p1", None)], "transaction_id string, created_at timestamp")
    found = {r[0]: tuple(r)[1:] for r in payment_risk_features(paid, disputes).collect()}
    day = {n: ts(n).replace(tzinfo=None) for n in (0, 30, 31)}
    assert found == {
        "p0": (0, 0, 0, 0, None, True, True, 0, True), "p1": (0, 0, 1, 1, day[0], True, None, 2, True),
        "p2": (1, 2, 1, 2, day[30], False, False, 2, False), "p3": (1, 2, 1, 2, day[30], False, True, 2, False),
        "p4": (0, 0, 0, 0, day[31], False, False, 3, False), "p5": (None,) * 8 + (True,), "q": (0, 0, 0, 0, None, True, True, 0, False)}


def test_kyc_status_is_the_one_recorded_then(spark):
    history = spark.createDataFrame([("a", "PENDING", ts(0), ts(10)), ("a", "VERIFIED", ts(10), ts(50)), ("a", "REJECTED", ts(90), None),
                                     ("b", "VERIFIED", ts(5), None)], "customer_id string, kyc_status string, valid_from timestamp, valid_to timestamp")
    times = {"early": ts(1), "change": ts(10), "gone": ts(50), "back": ts(400), "unknown": None}
    paid = spark.createDataFrame([(t, at, "a", "b", dec(1), "USD", "COMPLETED") for t, at in times.items()],
                                 "transaction_id string, created_at timestamp, debtor_customer_id string, creditor_customer_id string, "
                                 "amount decimal(28,9), currency string, status string")
    assert {r.transaction_id: tuple(r)[-3:] for r in kyc_at_payment(paid, history).collect()} == {
        "early": ("PENDING", None, False), "change": ("VERIFIED", "VERIFIED", True), "gone": (None, "VERIFIED", False),
        "back": ("REJECTED", "VERIFIED", False), "unknown": (None, None, False)}
