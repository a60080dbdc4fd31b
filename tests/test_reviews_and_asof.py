"""As-of lookups, review terms and the streamed status history."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mercantil.operators import reviews as R
from mercantil.operators import silver as S
from mercantil.operators.asof import as_of_join
from mercantil.sources.tables import read_source
from mercantil.streaming.history import order_milestones, stream_status_history

from tests.conftest import assert_same_rows, duck, rows


def time(day: int, month: int = 1) -> dt.datetime:
    return dt.datetime(2020, month, day)


@pytest.mark.parametrize("span", ["year", "month", "day"])
def test_last_event_before_each_instant(spark, span):
    events = spark.createDataFrame(
        [("a", time(2), 1, "x"), ("a", time(2), 2, "y"), ("a", time(9), 1, "z"), ("b", time(5), 1, "w"), (None, time(1), 1, "n"),
         ("a", None, 1, "never")], "id string, time timestamp_ntz, stage int, name string")
    probes = [("a", time(1), None), ("a", time(2), "y"), ("a", time(2), "y"), ("a", time(8), "y"), ("a", time(3, 6), "z"),
              ("a", time(9, 6), "z"), ("b", time(4), None), ("c", time(9), None), (None, time(9), None), ("a", None, None)]
    asked = spark.createDataFrame(probes, "id string, time timestamp_ntz, want string")
    got = as_of_join(asked, events, "id", "time", "time", F.col("stage"), span).select("id", "time", "want", "event.name")
    assert_same_rows(rows(got), [(*p, p[2]) for p in probes])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reviews_match_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    reviews, orders = (read_source(spark, path, t) for t in ("src_order_reviews", "src_orders"))
    assert_same_rows(rows(R.order_status_at_review(reviews, orders)), duck(path, R.ORDER_STATUS_AT_REVIEW_SQL))
    assert_same_rows(rows(R.review_terms(reviews)), duck(path, R.REVIEW_TERMS_SQL))


def test_terms_ignore_case_accents_and_repeats(spark):
    # The messages are made up for this test.
    messages = [("1", "1", "N\u00e3o  chegou, n\u00c3o!"), ("2", "5", "na\u0303o\r\nchegou"), ("3", "9", "nao"), ("4", "3", None), ("5", "3", "12 !")]
    made = spark.createDataFrame([(i, "o", s, None, m, None, None) for i, s, m in messages], ", ".join(
        f"{c} string" for c in S.SILVER_TYPES["silver_order_reviews"]))
    assert sorted(rows(R.review_terms(made))) == [
        ("chegou", 2, 1, 3.0), ("chegou nao", 1, 1, 1.0), ("nao", 2, 1, 3.0), ("nao chegou", 2, 1, 3.0)]


def test_streamed_history_is_right_after_every_run(spark, sf0001, tmp_path):
    orders = read_source(spark, sf0001, "src_orders")
    # Later files bring milestones that earlier ones lack, and a conflicting copy of every order.
    first = orders.withColumn("order_delivered_customer_date", F.lit(None).cast("string"))
    files = [first.where("order_id < '8'"), orders.where("order_id >= '4'"), orders.withColumn("order_status", F.lit("approved"))]
    landing, work = tmp_path / "landing", str(tmp_path / "work")
    seen = None
    for number, rows_ in enumerate(files):
        rows_.coalesce(1).write.parquet(str(landing / f"src_orders_{number}.parquet"))
        seen = rows_ if seen is None else seen.unionByName(rows_)
        got = stream_status_history(spark, str(landing), work)
        want = S.silver_order_status_history(order_milestones(S.parse_order_timestamps(seen)))
        assert_same_rows(rows(got), rows(want))
    assert_same_rows(rows(stream_status_history(spark, str(landing), work)), rows(want))
