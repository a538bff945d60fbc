"""Customer history against a walk over the observations in plain Python, on made-up feeds."""

from __future__ import annotations

import random
from itertools import groupby

from paylake.operators.history import versions
from paylake.plans.staging import customer_history

from .rows import customer, raw, ts


def walked(rows: list[dict]) -> list[tuple]:
    out = []
    for key, own in groupby(sorted(rows, key=lambda r: (r["k"], r["at"])), key=lambda r: r["k"]):
        runs: list[list] = []
        for r in own:
            state = None if r["gone"] else (r["a"], r["b"])
            if not runs or runs[-1][0] != state:
                if runs:
                    runs[-1][2] = r["at"]
                runs.append([state, r["at"], None])
        live = [run for run in runs if run[0] is not None]
        out += [(key, n, *state, begin, end, end is None) for n, (state, begin, end) in enumerate(live, 1)]
    return out


def test_versions_equal_a_walk_over_random_feeds(spark):
    rng = random.Random(7)
    rows = []
    for key in range(30):
        # Some keys are seen many times a day, others every few weeks.
        times = sorted(rng.sample(range(60 if key % 2 else 5000), 40))
        rows += [{"k": f"k{key:02d}", "at": ts(0, hour), "a": rng.choice(["x", "X", None]), "b": rng.choice(["y", None, "y"]),
                  "gone": rng.random() < 0.15} for hour in times]
    rng.shuffle(rows)
    seen = spark.createDataFrame(rows, "k string, at timestamp, a string, b string, gone boolean").repartition(5)
    found = versions(seen, "k", "at", ["a", "b"], seen["gone"]).orderBy("k", "version").collect()
    expected = walked(rows)
    naive = [tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") else v for v in row) for row in expected]
    assert [tuple(row) for row in found] == naive and len(naive) > 100


def test_observations_of_one_instant_deletions_and_returns(spark):
    def seen(day: int, raw_id: str, **kw) -> dict:
        return customer("c1", _airbyte_extracted_at=ts(day), _airbyte_raw_id=raw_id, **kw)

    rows = [seen(0, "a", kyc_status="pending"), seen(0, "b", kyc_status="rejected"), seen(0, "b", kyc_status="rejected"),
            seen(1, "c", kyc_status="ok"), seen(2, "d", kyc_status="DONE"), seen(3, "e", email="New@example.com"),
            seen(4, "f", email="New@example.com", _ab_cdc_deleted_at=""), seen(5, "g", _ab_cdc_deleted_at="2025"),
            seen(6, "h", email="New@example.com"), customer("not staged")]
    staged = spark.createDataFrame([("c1",)], "customer_id string")
    found = customer_history(raw(spark, "customers", rows), staged).orderBy("version").collect()
    day = {ts(n).replace(tzinfo=None): n for n in range(9)}
    assert [(r.version, r.email, r.kyc_status, day[r.valid_from], day.get(r.valid_to), r.is_current) for r in found] == [
        (1, "c1@example.com", "REJECTED", 0, 1, False), (2, "c1@example.com", "VERIFIED", 1, 3, False),
        (3, "New@example.com", "VERIFIED", 3, 4, False), (4, "New@example.com", "VERIFIED", 6, None, True)]
