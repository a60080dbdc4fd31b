"""Rejects per day, profiles of ranges of days, and the sellers' backlog."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mercantil import jobs
from mercantil.operators.backlog import SELLER_DISPATCH_BACKLOG_SQL
from mercantil.operators.faults import judge, set_aside
from mercantil.sources.tables import read_sources

from tests.conftest import assert_same_rows, duck, rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_backlog_matches_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(rows(jobs.seller_dispatch_backlog(spark, path)), duck(path, SELLER_DISPATCH_BACKLOG_SQL))


def test_rejects_per_day_add_up(spark, sf001):
    got = jobs.rejects_by_arrival_day(spark, sf001)
    _, rejected = set_aside(read_sources(spark, sf001))
    rule = F.explode(F.array_distinct(F.transform("reasons", lambda r: F.regexp_extract(r, r"^\w+", 0))))
    assert_same_rows(rows(got.groupBy("table_name", "reason").agg(F.sum("n_rejected"))),
                     rows(rejected.select("source_table", rule.alias("reason")).groupBy("source_table", "reason").count()))
    broken = {dt.date(2019, 5, 13), dt.date(2019, 11, 29), dt.date(2020, 3, 16), dt.date(2020, 8, 3), dt.date(2021, 2, 8)}
    lines = got.where("table_name = 'src_order_items' AND dia_simulado IS NOT NULL").select("dia_simulado").distinct()
    assert {r[0] for r in lines.collect()} <= broken


def test_profile_of_any_range(spark, sf001, tmp_path):
    ranges = [(dt.date(2020, 3, 1), dt.date(2020, 3, 20)), (dt.date(1999, 1, 1), dt.date(1999, 1, 2)), (None, None)]
    got = {(r.table_name, r.first_day, r.column_name): r for r in jobs.feed_profile_by_range(spark, sf001, ranges, str(tmp_path / "s")).collect()}
    assert len(got) == 3 * 27 and all(r.n_rows == 0 == r.n_distinct for k, r in got.items() if k[1] == ranges[1][0])
    review = jobs.bronze_order_reviews(spark, sf001)
    for first, last in (ranges[0], ranges[2]):
        part = review.where(F.col("dia_simulado").between(first, last)) if first else review
        for column in ("review_comment_message", "review_answer_timestamp"):
            n, texts, distinct = part.agg(F.count("*"), F.count(column), F.count_distinct(column)).first()
            r = got["src_order_reviews", first, column]
            assert (r.n_rows, r.n_null) == (n, n - texts) and abs(r.n_distinct - distinct) <= 0.05 * distinct
            assert (r.lo is None) == (column == "review_comment_message")
    whole = jobs.feed_profile_by_range(spark, sf001)
    assert whole.where("first_day IS NULL").count() == 27


def test_whole_records_are_marked_without_a_shuffle(spark, sf001):
    sources = read_sources(spark, sf001)
    marked = judge("src_order_items", sources["src_order_items"], sources)
    assert "hashpartitioning" not in marked._jdf.queryExecution().executedPlan().toString()
    assert marked.where("size(_reasons) > 0").count() > 0
