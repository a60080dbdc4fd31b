"""Keys and links judged batch by batch, against the checks of everything at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercantil.contracts import DATED_TABLES, SNAPSHOT_TABLES
from mercantil.operators import quality as Q
from mercantil.plans import versions as V
from mercantil.plans.key_index import check_arrivals
from mercantil.sources.tables import read_sources

from tests.conftest import assert_same_rows, rows


def full_report(sources: dict[str, DataFrame]) -> list[tuple]:
    silver = Q.silver_tables(sources)
    return rows(Q.check_primary_key(Q.with_exact_keys(silver, sources)).unionByName(Q.check_foreign_keys(silver)))


def test_counts_after_every_batch_equal_the_full_checks(spark, odd, tmp_path):
    feed = read_sources(spark, odd)
    snapshots = {t: feed[t] for t in SNAPSHOT_TABLES}
    # Dealt by whole rows, so that orders, their lines and the copies of one key come in different batches.
    dealt = {t: feed[t].withColumn("_batch", F.pmod(F.xxhash64(*feed[t].columns), F.lit(3))).cache() for t in DATED_TABLES}
    batches = [{t: df.where(F.col("_batch") == i).drop("_batch") for t, df in dealt.items()} for i in range(3)]
    seen = []
    for i, batch in enumerate(batches):
        so_far = {t: reduce(DataFrame.unionByName, [b[t] for b in batches[:i + 1]]) for t in DATED_TABLES}
        got = rows(check_arrivals(spark, str(tmp_path), batch, snapshots))
        assert_same_rows(got, full_report(snapshots | so_far))
        seen += [n for *_, n in got]
    assert any(seen) and V.current_version(spark, str(tmp_path)).number == 3


def test_an_order_that_comes_late_settles_its_lines_and_reviews(spark, sf0001, tmp_path):
    feed = {t: df.limit(0) for t, df in read_sources(spark, sf0001).items()}
    snapshots = {t: feed[t] for t in SNAPSHOT_TABLES}

    def batch(**columns):
        """One made-up record for each table named, the other tables empty."""
        return {t: feed[t] if t not in columns else spark.createDataFrame(
            [tuple(columns[t].get(c) for c in feed[t].columns)], feed[t].schema) for t in DATED_TABLES}

    def orphans(**columns):
        report = check_arrivals(spark, str(tmp_path), batch(**columns), snapshots)
        return {(r.table_name, r.subject.split("->")[0]): r.n_violations for r in report.where("n_violations > 0").collect()}

    review, line = ("silver_order_reviews", "order_id"), ("silver_order_items", "order_id")
    assert orphans(src_order_reviews={"review_id": "r", "order_id": "a", "review_answer_timestamp": "2020-01-01 00:00:00"},
                   src_order_items={"order_id": "a", "order_item_id": "1"}) == {review: 1, line: 1}
    assert orphans(src_orders={"order_id": "a"}) == {}
    # The same review is answered again, on an order that is still missing.
    later = {"review_id": "r", "order_id": "b", "review_answer_timestamp": "2020-01-02 00:00:00"}
    assert orphans(src_order_reviews=later) == {review: 1}
    assert orphans(src_orders={"order_id": "b"}) == {}
    # A conflicting copy of an order repeats its key; an equal one doesn't.
    assert orphans(src_orders={"order_id": "a"}) == {}
    assert orphans(src_orders={"order_id": "a", "order_status": "shipped"}) == {("silver_orders", "order_id"): 1}
