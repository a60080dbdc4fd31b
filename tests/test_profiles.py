"""Profiles, parsing and lookups on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from mercantil import jobs
from mercantil.contracts import SOURCE_COLUMNS
from mercantil.operators import profiling as P
from mercantil.operators import quality as Q
from mercantil.operators import reports as R
from mercantil.operators import silver as S
from mercantil.operators.buyers import orders_of_people
from mercantil.sources.tables import read_source

from tests.conftest import rows


def table(spark, name, data):
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in SOURCE_COLUMNS[name]))


@pytest.fixture(scope="module")
def orders(spark):
    return table(spark, "src_orders", [
        ("o1", "c1", "shipped", "2020-01-01 00:00:00", "2020-01-01 06:00:00", "2020-01-02 06:00:00", None, "x"),
        ("o2", "c2", "shipped", "2020-01-03 00:00:00", None, None, None, None),
        ("o3", "c3", None, "2020-02-30 00:00:00", "2020-01-01 06:00:00", None, None, None),
    ])


def test_timestamp_profiles(spark, orders):
    got = {r[0]: tuple(r[1:]) for r in rows(P.timestamp_profile(orders))}
    first = got["order_purchase_timestamp"]
    assert first[0] == 1 and first[1] == pytest.approx(1 / 3)
    assert first[2:] == (dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 3))
    assert got["order_estimated_delivery_date"][0] == 3
    nulls = {r.order_status: r.asDict() for r in P.nulls_by_status(orders).collect()}
    assert set(nulls) == {"shipped", None}
    assert 2 in nulls["shipped"].values()


def test_status_and_zip_counts_come_largest_first(spark, orders):
    assert [r[1] for r in rows(P.status_counts(orders))] == [2, 1]
    points = table(spark, "src_geolocation", [(z, "1", "1", "rio", "RJ") for z in ("7", "8", "8", "9", "8", "9")])
    assert rows(P.zip_fanout(points)) == [("8", 3), ("9", 2), ("7", 1)]


def test_headers_and_types_are_reported_as_delivered(spark):
    mixed = {"src_sellers": spark.createDataFrame([("s", 1)], "`﻿seller_id` string, zip int")}
    assert rows(P.strip_header_bom(spark, mixed)) == [("src_sellers", 1, "seller_id"), ("src_sellers", 2, "zip")]
    assert rows(P.table_profile(spark, mixed)) == [
        ("src_sellers", "seller_id", "string", 1, 2), ("src_sellers", "zip", "int", 1, 2)]


def test_milestone_lags_and_events(spark, orders):
    got = {r.lag: (r.n, r.p50) for r in R.milestone_lag_quantiles(orders).collect()}
    assert got == {"approval": (1, 6.0), "handover": (1, 24.0)}
    events = rows(S.order_status_events(S.silver_orders(orders)))
    assert sorted((e[0], e[1]) for e in events) == [
        ("o1", "aprobado"), ("o1", "creado"), ("o1", "despachado"), ("o2", "creado"), ("o3", "aprobado")]


def test_buyers_are_counted_closely(spark, sf001):
    people = {}
    both = [read_source(spark, sf001, t) for t in ("src_orders", "src_customers")]
    for r in orders_of_people(*both).collect():
        people.setdefault((r.purchase.year, r.purchase.month), set()).add(r.customer_unique_id)
    got = {(r[0], r[1]): r[2] for r in rows(jobs.approx_distinct_buyers_by_month(spark, sf001))}
    assert set(got) == set(people)
    assert all(abs(n - len(people[m])) <= max(1, 0.02 * len(people[m])) for m, n in got.items())


def test_distance_and_centroids(spark, orders):
    points = table(spark, "src_geolocation", [("1", "0", "0", "a", "RJ"), ("1", "0", "2", "a", "RJ"), ("2", "0", "2", "b", "RJ")])
    customers = table(spark, "src_customers", [("c1", "ana", "1", "a", "RJ"), ("c2", "bia", "x", "a", "RJ")])
    sellers = table(spark, "src_sellers", [("s1", "2", "b", "RJ")])
    items = table(spark, "src_order_items", [(o, "1", "p", "s1", None, "1", "1") for o in ("o1", "o2")])
    assert sorted(rows(S.geo_enrich_customers(customers, points))) == [("c1", 1, 0.0, 1.0), ("c2", None, None, None)]
    assert rows(S.geo_enrich_sellers(sellers, points)) == [("s1", 2, 0.0, 2.0)]
    far = {r.order_id: r.distance_km for r in R.seller_customer_distance(items, orders, customers, sellers, points).collect()}
    # One degree of longitude on the equator.
    assert far["o1"] == pytest.approx(111.19, abs=0.01) and far.get("o2") is None


def test_foreign_keys_count_rows_and_pass_nulls(spark):
    one = {
        "silver_orders": spark.createDataFrame([("o1", "c1"), ("o2", None)], "order_id string, customer_id string"),
        "silver_customers": spark.createDataFrame([("c1",)], "customer_id string"),
        "silver_products": spark.createDataFrame([("p1",)], "product_id string"),
        "silver_sellers": spark.createDataFrame([("s1",)], "seller_id string"),
        "silver_order_items": spark.createDataFrame(
            [("o1", "p9", "s1"), ("o1", "p9", None), ("o8", "p1", "s1")],
            "order_id string, product_id string, seller_id string"),
        "silver_order_payments": spark.createDataFrame([(None,)], "order_id string"),
        "silver_order_reviews": spark.createDataFrame([("o8",)], "order_id string"),
    }
    got = {(r[0], r[2].split("->")[0]): r[3] for r in rows(Q.check_foreign_keys(one))}
    assert got == {
        ("silver_order_items", "order_id"): 1, ("silver_order_items", "product_id"): 2,
        ("silver_order_items", "seller_id"): 0, ("silver_order_payments", "order_id"): 0,
        ("silver_order_reviews", "order_id"): 1, ("silver_orders", "customer_id"): 0}
