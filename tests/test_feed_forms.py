"""Feeds delivered as folders of part files, as CSV, and with columns beyond the contract."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from mercantil import jobs
from mercantil.contracts import SOURCE_COLUMNS
from mercantil.operators.quality import QualityGateError
from mercantil.sources.tables import read_source


@pytest.fixture(scope="module")
def folders(spark, sf0001, tmp_path_factory):
    """The nine tables as folders of three part files; orders carry one more column."""
    feed = str(tmp_path_factory.mktemp("feed"))
    for t in SOURCE_COLUMNS:
        df = read_source(spark, sf0001, t)
        if t == "src_orders":
            df = df.withColumn("sales_channel", F.lit("web"))
        df.repartition(3).write.parquet(f"{feed}/{t}.parquet")
    return feed


def test_part_files_are_streamed_and_listed(spark, folders):
    want = jobs.bronze_orders(spark, folders)
    got = jobs.stream_bronze_orders(spark, folders)
    assert "sales_channel" in got.columns
    assert want.count() > 0 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    files = jobs.source_file_inventory(spark, folders).collect()
    parts = [f for t in SOURCE_COLUMNS for f in os.listdir(f"{folders}/{t}.parquet") if f.startswith("part")]
    assert sorted(r.source_file for r in files) == sorted(parts)


def test_missing_column_is_named_before_other_checks(spark, folders, tmp_path):
    feed = str(tmp_path)
    for t in SOURCE_COLUMNS:
        df = spark.read.parquet(f"{folders}/{t}.parquet")
        (df.drop("seller_state") if t == "src_sellers" else df).write.parquet(f"{feed}/{t}.parquet")
    for job in (jobs.fail_fast_gate, jobs.promote_silver, jobs.publish_gold):
        with pytest.raises(QualityGateError) as err:
            job(spark, feed)
        assert err.value.report == [("silver_sellers", "required_column", "seller_state", 1)]


def test_csv_files_with_marks_breaks_quotes_and_other_column_order(spark, tmp_path):
    folder = tmp_path / "src_category_translation.csv"
    folder.mkdir()
    (folder / "a.csv").write_text(
        '﻿product_category_name,product_category_name_english\n"a\r\nb ","say ""hi"", x"\n', newline="")
    (folder / "b.csv").write_text('﻿product_category_name_english,product_category_name\ntoys,\n', newline="")
    got = read_source(spark, str(tmp_path), "src_category_translation", lineage=True)
    assert sorted(map(tuple, got.collect()), key=str) == [
        ("a\r\nb ", 'say "hi", x', "a.csv"), (None, "toys", "b.csv")]
