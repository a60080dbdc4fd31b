"""Routing, batch fingerprints and the day-partitioned landing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from mercantil.contracts import SOURCE_COLUMNS
from mercantil.operators import bronze as B

ORDER_SCHEMA = ", ".join(f"{c} string" for c in SOURCE_COLUMNS["src_orders"])

# Made-up order rows for the test: two events on one day, a bad text time,
# an order with no valid time at all, and an exact repeat.
ORDERS = [
    ("o1", "c1", "delivered", "2020-01-01 10:00:00", "2020-01-01 11:00:00", "2020-01-02 09:00:00",
     "2020-01-05 12:00:00", "2020-01-10 00:00:00"),
    ("o2", "c2", "shipped", "2020-01-02 08:00:00", "2020-13-01 08:00:00", None, None, "2020-01-12 00:00:00"),
    ("o3", "c3", None, "2020-02-30 10:11:12", None, None, None, "2020-03-10 00:00:00"),
    ("o3", "c3", None, "2020-02-30 10:11:12", None, None, None, "2020-03-10 00:00:00"),
]


def orders_df(spark, data=ORDERS):
    return spark.createDataFrame(data, ORDER_SCHEMA)


def test_bronze_orders_one_row_per_distinct_event_day(spark):
    got = sorted(
        (r.order_id, r.dia_simulado) for r in B.bronze_orders(orders_df(spark)).collect()
    )
    d = dt.date
    assert got == [
        ("o1", d(2020, 1, 1)), ("o1", d(2020, 1, 2)), ("o1", d(2020, 1, 5)),
        ("o2", d(2020, 1, 2)), ("o3", None), ("o3", None),
    ]


def test_items_route_to_earliest_purchase_once(spark):
    items = spark.createDataFrame(
        [("o1", "1", "p", "s", "x", "1.0", "0.0"), ("zz", "1", "p", "s", "x", "1.0", "0.0"),
         ("o3", "1", "p", "s", "x", "1.0", "0.0")],
        ", ".join(f"{c} string" for c in SOURCE_COLUMNS["src_order_items"]),
    )
    got = sorted((r.order_id, r.dia_simulado) for r in B.bronze_order_items(items, orders_df(spark)).collect())
    assert got == [("o1", dt.date(2020, 1, 1)), ("o3", None), ("zz", None)]


def _hash(spark, data):
    return B.table_hash(orders_df(spark, data)).first()


def test_fingerprint_laws(spark):
    base = _hash(spark, ORDERS)
    assert len(base.batch_hash) == 64 and base.batch_hash == base.batch_hash.lower()
    assert _hash(spark, list(reversed(ORDERS))).batch_hash == base.batch_hash
    assert _hash(spark, ORDERS + ORDERS[:1]).batch_hash != base.batch_hash
    changed = [ORDERS[0][:2] + ("canceled",) + ORDERS[0][3:]] + ORDERS[1:]
    assert _hash(spark, changed).batch_hash != base.batch_hash
    # A null moved to another column, and a null against an empty string.
    a = [("o9", "c9", None, "x", "", None, None, None)]
    b = [("o9", "c9", "", "x", None, None, None, None)]
    c = [("o9", "c9", "", "x", "", None, None, None)]
    assert len({_hash(spark, a).batch_hash, _hash(spark, b).batch_hash, _hash(spark, c).batch_hash}) == 3


def test_empty_batches_hash_alike(spark):
    assert _hash(spark, []).batch_hash == _hash(spark, []).batch_hash
    assert _hash(spark, []).n_rows == 0


def write_feed(spark, folder, orders=ORDERS):
    """A landing folder of nine small tables built from the shared test tables."""
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for t in SOURCE_COLUMNS:
        df = spark.read.parquet(os.path.join(src, f"{t}.parquet"))
        if t == "src_orders":
            df = orders_df(spark, orders)
        df.write.parquet(os.path.join(folder, f"{t}.parquet"))


def test_stream_equals_batch_and_restart_repeats_nothing(spark, sf0001, tmp_path):
    from mercantil.sources.tables import read_source
    from mercantil.streaming.orders import stream_bronze_orders

    work = str(tmp_path / "stream")
    got = stream_bronze_orders(spark, sf0001, work)
    want = B.bronze_orders(read_source(spark, sf0001, "src_orders"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    again = stream_bronze_orders(spark, sf0001, work)
    assert again.count() == want.count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_batch_hash_covers_every_row(spark, request, folder):
    from mercantil import jobs

    path = request.getfixturevalue(folder)
    total = jobs.batch_hash(spark, path).agg(F.sum("n_rows")).first()[0]
    assert total == jobs.bronze_orders(spark, path).count()
