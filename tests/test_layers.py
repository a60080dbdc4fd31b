"""Layer jobs: gates before writes, publication, and the dimension merge."""

from __future__ import annotations

import datetime as dt

import pytest

from mercantil import jobs
from mercantil.contracts import SOURCE_COLUMNS
from mercantil.operators import gold as G
from mercantil.operators import silver as S
from mercantil.operators.buyers import products_bought_together
from mercantil.operators.quality import QualityGateError
from mercantil.plans import layers as Y
from mercantil.plans.workspace import computed
from mercantil.sources.tables import read_source

from tests.conftest import rows


def test_upsert_replaces_and_inserts(spark, sf0001, tmp_path):
    translation = read_source(spark, sf0001, "src_category_translation")
    target = G.dim_producto(read_source(spark, sf0001, "src_products"), translation).cache()
    ids = sorted(r.product_id for r in target.select("product_id").collect())
    changed = target.where(target.product_id == ids[0]).withColumn("product_weight_g", target.product_weight_g + 1)
    added = target.where(target.product_id == ids[1]).withColumn("product_id", target.product_id.substr(1, 5))
    merged = Y.gold_upsert(spark, target, changed.unionByName(added), str(tmp_path))
    assert merged.count() == target.count() + 1
    assert merged.select("product_id").distinct().count() == merged.count()
    old = target.where(target.product_id == ids[0]).first().product_weight_g
    new = merged.where(merged.product_id == ids[0]).first().product_weight_g
    assert (old, new) in {(None, None)} or new == old + 1
    assert spark.table("dim_producto").count() == merged.count()


def test_upsert_rejects_repeated_keys(spark, sf0001, tmp_path):
    translation = read_source(spark, sf0001, "src_category_translation")
    target = G.dim_producto(read_source(spark, sf0001, "src_products"), translation)
    one = target.limit(1)
    with pytest.raises(Y.DuplicateKeyError):
        Y.gold_upsert(spark, target, one.unionByName(one), str(tmp_path / "x"))
    assert not (tmp_path / "x").exists()


def table(spark, name, data):
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in SOURCE_COLUMNS[name]))


def test_star_schema_of_the_time_before_a_fault(spark, sf001, tmp_path):
    got = {r.table_name: r.n_rows for r in jobs.publish_gold(spark, sf001, str(tmp_path), dt.date(2019, 5, 12)).collect()}
    assert set(got) == set(G.GOLD_TABLES) and got["fct_pedidos"] == spark.table("fct_pedidos").count() > 0
    with pytest.raises(QualityGateError):
        jobs.publish_gold(spark, sf001, str(tmp_path / "whole"))
    assert got["fct_pedidos"] == spark.table("fct_pedidos").count()


def test_a_feed_without_dates_is_landed_and_promoted(spark, tmp_path):
    for name in SOURCE_COLUMNS:
        table(spark, name, []).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = jobs.promote_silver(spark, str(tmp_path), str(tmp_path / "work"))
    assert {r.table_name: r.n_rows for r in got.collect()} == dict.fromkeys(Y.SILVER_TABLES, 0)


def test_repeated_lookup_names_and_lines_without_an_order(spark):
    lookup = table(spark, "src_category_translation", [("flores", "flowers"), ("flores", None), ("flores", "blooms")])
    products = table(spark, "src_products", [("p", "flores", *["1"] * 7)])
    assert S.silver_products(products, lookup).first().product_category_name_english == "blooms"
    items = table(spark, "src_order_items", [
        (order, str(i), product, "s", None, "1", "1") for order in ("o", None) for i, product in enumerate("ab")])
    assert [tuple(r) for r in products_bought_together(items).collect()] == [("a", "b", 1, 1, 1, 1.0)]


def test_tables_kept_for_the_gate_take_less_than_their_ids_as_text(spark, sf001):
    ids = jobs.silver_customers(spark, sf001).select("customer_id")
    kept = computed({"ids": ids})["ids"]
    assert sorted(rows(kept)) == sorted(rows(ids))
    size = int(kept._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    assert size < 32 * 0.8 * ids.count()
