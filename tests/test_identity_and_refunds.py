"""Persons against a plain union of linked ids, and refunds set against hand-written orders."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from strata.operators import identity, refunds
from strata.plans import pipeline
from strata.sources.tables import RAW_CUSTOMER_PROFILE_SCHEMA
from tests.conftest import data_dir


def persons(profiles: list[tuple[str | None, str | None]], ids: set[str]) -> dict[str, tuple[str, int]]:
    """Each id's least linked id and how many ids the person has."""
    root: dict[str, str] = {}

    def find(x: str) -> str:
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for customer, email in profiles:
        if customer is not None and email and "@" in email:
            root[find("id " + customer.strip(" ").lower())] = find("mail " + email.strip(" ").lower())
    groups = defaultdict(list)
    for customer in ids:
        groups[find("id " + customer.strip(" ").lower())].append(customer)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_groups_match_a_plain_union(spark, scale):
    profiles, orders = pipeline.raw_inputs(spark, data_dir(scale))
    rows = [(r.customer_id, r.email) for r in profiles.collect()]
    bought = defaultdict(list)
    for r in orders.select("customer_id", "amount").collect():
        if r.customer_id is not None:
            bought[r.customer_id] += [r.amount] if r.amount is not None and not r.amount <= 0 else []
    want = persons(rows, {c for c, _ in rows if c is not None} | set(bought))
    got = pipeline.customer_identity_groups(spark, data_dir(scale)).collect()
    assert len(got) == len(want)
    for r in got:
        assert (r.person_id, r.person_ids) == want[r.customer_id]
        total = sum(bought[r.customer_id])
        assert r.order_rows == len(bought[r.customer_id])
        assert math.isclose(r.order_amount, total, abs_tol=1e-6) or math.isnan(total) and math.isnan(r.order_amount)


def test_long_chains_and_popular_emails_make_one_person(spark, workdir):
    """Profiles made up for the test: 60 ids in a chain of shared emails, 200 with one email, and some without."""
    chain = [(f"c{i:03}", None, f"m{i + k}@x.example", None, None) for i in range(60) for k in (0, 1)]
    crowd = [(f"p{i:03}", None, " Desk@X.example", None, None) for i in range(200)]
    alone = [("q1", None, "none", None, None), ("q2", None, "none", None, None), (" Q2 ", None, None, None, None), (None, None, "m1@x.example", None, None)]
    profiles = spark.createDataFrame(chain + crowd + alone, RAW_CUSTOMER_PROFILE_SCHEMA)
    orders = spark.createDataFrame([("C000", 5.0), ("new", 1.0), (None, 2.0)], "customer_id string, amount double")

    def keep(rows, name):
        rows.write.parquet(f"{workdir}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{workdir}/{name}")

    got = {r.customer_id: tuple(r)[1:] for r in identity.customer_identity_groups(profiles, orders, orders, keep).collect()}
    assert len(got) == 60 + 200 + 3 + 2
    assert got["c059"] == ("C000", 61, 0, 0.0) and got["C000"] == ("C000", 61, 1, 5.0)
    assert got["p199"] == ("p000", 200, 0, 0.0)
    assert got["q1"] == ("q1", 1, 0, 0.0) and got["q2"] == (" Q2 ", 2, 0, 0.0) and got["new"] == ("new", 1, 1, 1.0)


def test_refunds_count_in_their_orders_month(spark):
    """Orders and refunds made up for the test: a repeat, a late refund, an unknown order and invalid amounts."""
    day = dt.date(2025, 1, 5)
    orders = spark.createDataFrame(
        [("A", "C1", 10.0, day), ("B", "C1", 5.0, day), ("D", None, 3.0, None), (None, "C1", 1.0, day)],
        "order_id string, customer_id string, amount double, order_date date")
    late = dt.datetime(2025, 3, 1)
    rows = [(1, "A", 4.0), (1, "A", 4.0), (2, "A", 20.0), (3, "B", -1.0), (4, "B", None), (5, "Z", 2.0), (6, None, 2.0), (7, "D", math.nan)]
    given = spark.createDataFrame([(i, o, "refund", a, late) for i, o, a in rows], "refund_id long, order_id string, kind string, amount double, refunded_at timestamp")
    matched = refunds.refunds_by_order(given, orders)
    assert {r.refund_id for r in matched.where("not has_order").collect()} == {5, 6}
    got = {r.customer_id: tuple(r)[1:] for r in refunds.customer_net_revenue(orders, matched).collect()}
    assert got["C1"] == ("2025-01", 2, 16.0, 24.0, -8.0)
    assert got[None][:3] == (None, 1, 3.0) and math.isnan(got[None][3]) and math.isnan(got[None][4])
