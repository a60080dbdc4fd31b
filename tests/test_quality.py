"""Each quality rule fires on its defect and stays silent on tolerated values."""

from __future__ import annotations

import os

import pytest

from mercantil.contracts import SOURCE_COLUMNS
from mercantil.operators import quality as Q
from mercantil.operators import silver as S
from mercantil.sources.tables import read_sources


def _schema(table: str) -> str:
    return ", ".join(f"{c} string" for c in SOURCE_COLUMNS[table])


def _counts(report) -> dict[tuple, int]:
    return {(r.table_name, r.rule, r.subject): r.n_violations for r in report.collect()}


@pytest.fixture(scope="module")
def clean_sources(spark):
    return read_sources(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


def test_parse_and_null_rules(spark, clean_sources):
    # Made-up order lines: a comma decimal, text, a negative price, NaN, a
    # blank freight and a zero freight.
    items = spark.createDataFrame([
        ("o1", "1", "p", "s", "2020-01-01 00:00:00", "12,50", "1.0"),
        ("o1", "2", "p", "s", "2020-01-01 00:00:00", "abc", "0.0"),
        ("o1", "3", "p", "s", "2020-01-01 00:00:00", "-0.01", " "),
        ("o1", "4", "p", "s", "2020-01-01 00:00:00", "NaN", None),
    ], _schema("src_order_items"))
    sources = {**clean_sources, "src_order_items": items}
    parse = _counts(Q.check_parseable(sources))
    assert parse[("silver_order_items", "parseable", "price")] == 2
    assert parse[("silver_order_items", "parseable", "freight_value")] == 1
    nulls = _counts(Q.check_not_null(sources))
    assert nulls[("silver_order_items", "not_null", "freight_value")] == 1
    assert nulls[("silver_order_items", "not_null", "price")] == 0
    ranges = _counts(Q.check_measure_ranges(Q.silver_tables(sources)))
    assert ranges[("silver_order_items", "measure_range", "price")] == 2
    assert ranges[("silver_order_items", "measure_range", "freight_value")] == 0


def test_status_nulls_and_history(spark):
    # Made-up orders: delivered without a delivery time, shipped with all
    # it needs, canceled with nothing, and two conflicting copies of one order.
    orders = spark.createDataFrame([
        ("a", "c", "delivered", "2020-01-01 00:00:00", "2020-01-01 01:00:00", "2020-01-02 00:00:00", None,
         "2020-01-09 00:00:00"),
        ("b", "c", "shipped", "2020-01-01 00:00:00", "2020-01-01 01:00:00", "2020-01-02 00:00:00", None,
         "2020-01-09 00:00:00"),
        ("d", "c", "canceled", "2020-01-01 00:00:00", None, None, None, "2020-01-09 00:00:00"),
        ("e", "c", "delivered", "2020-01-01 00:00:00", "2020-01-01 01:00:00", "2020-01-02 00:00:00",
         "2020-01-03 00:00:00", "2020-01-09 00:00:00"),
        ("e", "c", "shipped", "2020-01-01 00:00:00", "2020-01-01 01:00:00", "2020-01-02 00:00:00", None,
         "2020-01-09 00:00:00"),
    ], _schema("src_orders"))
    typed = S.silver_orders(orders)
    status = _counts(Q.check_status_nulls(typed))
    assert status[("silver_orders", "status_null", "order_delivered_customer_date")] == 1
    assert status[("silver_orders", "status_null", "order_approved_at")] == 0
    hist = _counts(Q.check_history(S.silver_order_status_history(typed)))
    assert hist[("silver_order_status_history", "known_label", "order_id")] == 0
    assert hist[("silver_order_status_history", "max_rows", "order_id")] == 1
    assert hist[("silver_order_status_history", "current_when_open", "order_id")] == 0
    assert hist[("silver_order_status_history", "one_current", "order_id")] == 0
    keys = _counts(Q.check_primary_key({"silver_orders": typed}, ["silver_orders"]))
    assert keys[("silver_orders", "primary_key", "order_id")] == 1


def test_gate_passes_clean_report_and_raises_on_any_violation(spark):
    ok = spark.createDataFrame([("t", "r", "s", 0)], Q.REPORT_SCHEMA)
    assert Q.fail_fast_gate(ok).count() == 1
    bad = spark.createDataFrame([("t", "r", "s", 0), ("t", "r", "x", 1)], Q.REPORT_SCHEMA)
    with pytest.raises(Q.QualityGateError) as err:
        Q.fail_fast_gate(bad)
    assert err.value.report == [("t", "r", "x", 1)]


def test_required_columns_flag_a_missing_column(spark, clean_sources):
    sources = {**clean_sources, "src_sellers": clean_sources["src_sellers"].drop("seller_state")}
    got = _counts(Q.check_required_columns(spark, sources))
    assert got[("silver_sellers", "required_column", "seller_state")] == 1
    assert sum(got.values()) == 1
