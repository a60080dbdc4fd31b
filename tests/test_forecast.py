"""The delivery forecast against the median of past deliveries."""

from __future__ import annotations

import os
import statistics

from mercantil import jobs
from mercantil.contracts import SOURCE_COLUMNS
from mercantil.operators import forecast as H

from tests.conftest import data_dir


def test_forecast_beats_the_median(spark):
    got = jobs.delivery_forecast(spark, os.path.join(data_dir(), "sf0.1")).collect()
    assert len({r.order_id for r in got}) == len(got) and all(r.predicted_days >= 0 for r in got)
    middle = statistics.median(r.actual_days for r in got if not r.is_test and r.actual_days is not None)
    test = [r for r in got if r.is_test and r.actual_days is not None]
    error = statistics.fmean(abs(r.actual_days - r.predicted_days) for r in test)
    assert error <= 0.95 * statistics.fmean(abs(r.actual_days - middle) for r in test)


def test_forecast_without_past_deliveries(spark):
    def table(name, data):
        return spark.createDataFrame(data, ", ".join(f"{c} string" for c in SOURCE_COLUMNS[name]))

    # Made-up orders: one without lines or customer row, one without a valid purchase time.
    rows = [("o1", "c1", "created", "2020-01-01 00:00:00", *[None] * 4), ("o2", "c1", "created", "soon", *[None] * 4)]
    facts = H.order_facts(table("src_orders", rows), *(table(t, []) for t in ("src_order_items", "src_customers", "src_sellers")))
    got = H.forecast_delivery_days(facts, H.learn_delivery_days(facts, jobs.FORECAST_FROM)).collect()
    assert [(r.order_id, r.actual_days, r.predicted_days) for r in got] == [("o1", None, 0.0)]
