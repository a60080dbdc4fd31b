"""Listing and setting aside the records that fail the Silver checks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mercantil import jobs
from mercantil.contracts import SOURCE_COLUMNS
from mercantil.operators import gold as G
from mercantil.operators import quality as Q
from mercantil.plans import layers as Y
from mercantil.sources.tables import read_sources

from tests.conftest import rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_listed_records_number_what_the_checks_count(spark, request, folder):
    path = request.getfixturevalue(folder)
    listed = jobs.gate_violation_rows(spark, path).groupBy("table_name", "rule", "subject").count()
    judged = [r for r in rows(Q.silver_checks(spark, read_sources(spark, path)))
              if r[1] in ("not_null", "primary_key", "foreign_key", "parseable", "measure_range", "status_null")]
    assert sorted(rows(listed)) == sorted(r for r in judged if r[3])


def test_rejects_and_kept_rows_are_the_whole_feed(spark, sf001, tmp_path):
    got = {r.table_name: r.n_rows for r in jobs.quarantine_refresh(spark, sf001, str(tmp_path)).collect()}
    assert set(got) == {*Y.SILVER_TABLES, *G.GOLD_TABLES, "rejected_rows"}
    rejected = dict(rows(spark.table("rejected_rows").groupBy("source_table").count()))
    assert sum(rejected.values()) == got["rejected_rows"] > 0
    for source, silver in [("src_order_items", "silver_order_items"), ("src_order_payments", "silver_order_payments"),
                           ("src_customers", "silver_customers")]:
        n = spark.read.parquet(os.path.join(sf001, f"{source}.parquet")).count()
        assert got[silver] + rejected.get(source, 0) == n
    assert got["fct_pedidos"] == got["silver_order_items"] == spark.table("fct_pedidos").count()


def test_faults_reach_children_and_repeated_keys_lose_all_rows(spark, sf0001):
    from mercantil.operators.faults import set_aside

    def table(name, data):
        return spark.createDataFrame(data, ", ".join(f"{c} string" for c in SOURCE_COLUMNS[name]))

    # Made-up rows: o2's person is missing, o3 has two conflicting copies, o4 repeats exactly.
    times = ("2020-01-01 00:00:00", None, None, None, "2020-01-09 00:00:00")
    feed = {
        "src_customers": table("src_customers", [("c1", "ana", "1", "rio", "RJ")]),
        "src_products": table("src_products", [("p1", None, *["1"] * 7)]),
        "src_sellers": table("src_sellers", [("s1", "1", "rio", "RJ")]),
        "src_geolocation": table("src_geolocation", [("1", "1.0", "x", "rio", "RJ")]),
        "src_category_translation": table("src_category_translation", []),
        "src_orders": table("src_orders", [
            ("o1", "c1", "created", *times), ("o2", "c9", "created", *times), ("o3", "c1", "created", *times),
            ("o3", "c1", "canceled", *times), ("o4", "c1", "created", *times), ("o4", "c1", "created", *times)]),
        "src_order_items": table("src_order_items", [
            (o, "1", "p1", "s1", "2020-01-02 00:00:00", price, "0")
            for o, price in [("o1", "abc"), ("o2", "1"), ("o3", "1"), ("o4", "1")]]),
        "src_order_payments": table("src_order_payments", [("o4", "1", "voucher", "0", "-1")]),
        "src_order_reviews": table("src_order_reviews", []),
    }
    kept, rejected = set_aside(feed)
    assert {t: df.count() for t, df in kept.items() if df.count()} == {
        "src_customers": 1, "src_products": 1, "src_sellers": 1, "src_orders": 3, "src_order_items": 1}
    got = sorted((r.source_table, r.id, r.reasons) for r in rejected.select(
        "source_table", F.get_json_object("record", "$.order_id").alias("id"), "reasons").collect() if r.id)
    orphan = ["foreign_key[order_id->silver_orders]"]
    assert got == [
        ("src_order_items", "o1", ["parseable[price]"]), ("src_order_items", "o2", orphan),
        ("src_order_items", "o3", orphan),
        ("src_order_payments", "o4", ["measure_range[payment_value]", "measure_range[payment_installments]"]),
        ("src_orders", "o2", ["foreign_key[customer_id->silver_customers]"]),
        ("src_orders", "o3", ["primary_key[order_id]"]), ("src_orders", "o3", ["primary_key[order_id]"]),
    ]
