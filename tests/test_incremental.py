"""Versions of published tables, and bringing them up to date with new records."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mercantil import jobs
from mercantil.operators.bronze import DAY, first_arrivals
from mercantil.plans import incremental as N
from mercantil.plans import versions as V
from mercantil.sources.tables import read_sources

from tests.conftest import assert_same_rows, rows

LAYOUT = V.Layout(["id"], V.bucket_of("id", 4))


def folders(table: V.Table) -> set[str]:
    return {path for paths in table.parts.values() for path in paths}


def test_upsert_rewrites_only_the_parts_it_changes(spark, tmp_path):
    root = str(tmp_path)
    version = V.publish(spark, root, {"t": spark.range(100).selectExpr("id", "'a' AS name")}, {"t": LAYOUT})
    before = V.read_table(spark, version.tables["t"])
    new = spark.createDataFrame([(7, "b"), (8, "a"), (1000, "c")], "id long, name string")
    changes = V.differences(before.where("id IN (7, 8)"), new, ["id"])
    assert sorted(rows(changes.selectExpr("old.id", "new.id")), key=str) == [(7, 7), (None, 1000)]
    after = V.with_changes(spark, root, "t", version.tables["t"], changes, LAYOUT)
    assert len(folders(version.tables["t"]) - folders(after)) == 1
    V.commit(spark, root, version, {"t": after})
    now = V.read_version(spark, V.current_version(spark, root))["t"]
    assert_same_rows(rows(now), [(i, "b" if i == 7 else "a") for i in range(100)] + [(1000, "c")])


def test_a_failed_publication_leaves_all_tables(spark, tmp_path):
    root, good = str(tmp_path), spark.range(3).selectExpr("id")
    first = V.publish(spark, root, {"a": good, "b": good, "none": good.limit(0)}, dict.fromkeys(["a", "b", "none"], LAYOUT))
    broken = good.selectExpr("assert_true(id < 2) AS x", "id").select("id", "x")
    with pytest.raises(Exception, match="ASSERT|assert|not true"):
        V.publish(spark, root, {"a": good.limit(1), "b": broken}, {"a": LAYOUT, "b": LAYOUT})
    assert V.current_version(spark, root) == first
    assert {t: df.count() for t, df in V.read_version(spark, first).items()} == {"a": 3, "b": 3, "none": 0}
    V.commit(spark, root, first, {})
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        V.commit(spark, root, first, {})


def test_new_records_give_the_tables_of_a_full_refresh(spark, sf0001, tmp_path):
    feed = read_sources(spark, sf0001)
    day = F.coalesce(F.col(DAY) >= "2021-05-01", F.lit(False))
    split = first_arrivals(feed)
    known = {t: df.where(~day).drop(DAY) for t, df in split.items()}
    new = {t: df.where(day).drop(DAY) for t, df in split.items()}
    # Made up for this test: a conflicting copy of one old order, and a later answer to the review of another.
    reviewed = known["src_order_reviews"].join(known["src_orders"].where("order_status = 'delivered'"), "order_id", "left_semi")
    copied, answered = (r.order_id for r in reviewed.select("order_id").distinct().orderBy("order_id").limit(2).collect())
    copy = known["src_orders"].where(F.col("order_id") == copied).limit(1).withColumn("order_status", F.lit("created"))
    answer = known["src_order_reviews"].where(F.col("order_id") == answered).withColumns(
        {"review_answer_timestamp": F.lit("2021-06-30 00:00:00"), "review_score": F.lit("1")})
    new["src_orders"] = new["src_orders"].unionByName(copy)
    new["src_order_reviews"] = new["src_order_reviews"].unionByName(answer)
    whole = feed | {t: known[t].unionByName(new[t]) for t in new}

    root = str(tmp_path / "kept")
    N.publish_whole(spark, feed | known, root)
    got = {r.table_name: r for r in N.refresh_touched(spark, root, whole, new).collect()}
    version = V.current_version(spark, root)
    want = V.read_version(spark, N.publish_whole(spark, whole, str(tmp_path / "whole")))
    for table, stored in V.read_version(spark, version).items():
        assert_same_rows(rows(stored), rows(want[table]))
    assert got["silver_orders"].n_removed == 1 and got["silver_order_reviews"].n_changed >= 1
    assert got["silver_orders"].n_rows == want["silver_orders"].count() and got["silver_products"][2:] == (0, 0, 0)

    again = N.refresh_touched(spark, root, whole, new)
    assert again.where("n_added + n_changed + n_removed > 0").count() == 0
    assert V.current_version(spark, root) == version and os.path.isdir(root)


def test_records_are_dated_once(spark, sf0001):
    known, new = jobs._before_and_since(read_sources(spark, sf0001), jobs.FIRST_NEW_DAY)
    for df in [*known.values(), *new.values()]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in plan and "Exchange" not in plan
