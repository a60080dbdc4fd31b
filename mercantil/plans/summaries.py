"""Daily summaries of the feed, from which any range of days is profiled without reading it again."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercantil.contracts import DATED_TABLES, ORDER_TIMESTAMPS, SOURCE_COLUMNS
from mercantil.functions.parse import parse_timestamp
from mercantil.operators.bronze import DAY, SOURCE_OF, route_dated
from mercantil.plans.workspace import concurrently

TIME_COLUMNS = {*ORDER_TIMESTAMPS, "shipping_limit_date", "review_creation_date", "review_answer_timestamp"}
#: Sketches of 2**14 registers estimate a number of distinct values to within 5 %, at 6 standard errors.
SKETCH_SIZE = 14
RANGE_SCHEMA = "first_day date, last_day date"


def daily_summary(routed: DataFrame, table: str) -> DataFrame:
    """(table_name, dia_simulado, column_name, n_rows, n_null, texts, lo, hi) per arrival day and column.

    ``texts`` is a mergeable sketch of the distinct values.
    """
    columns = SOURCE_COLUMNS[table]
    per_column = [
        F.struct(
            F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("n_null"),
            F.hll_sketch_agg(c, SKETCH_SIZE).alias("texts"),
            *[f(parse_timestamp(c) if c in TIME_COLUMNS else F.lit(None).cast("timestamp_ntz")).alias(name)
              for name, f in (("lo", F.min), ("hi", F.max))])
        for c in columns
    ]
    days = routed.groupBy(DAY).agg(F.count("*").alias("n_rows"), *[s.alias(f"_{i}") for i, s in enumerate(per_column)])
    return days.select(F.lit(table).alias("table_name"), DAY, "n_rows", F.inline(F.array(*[f"_{i}" for i in range(len(columns))])))


def store_summaries(sources: dict[str, DataFrame], folder: str) -> None:
    """Writes the summaries of every arrival day of the four dated tables."""
    routed = route_dated(sources)
    concurrently(lambda b: daily_summary(routed[b], SOURCE_OF[b]).write.parquet(os.path.join(folder, f"table={b}")), list(routed))


def calendar_ranges(summaries: DataFrame) -> list[tuple[dt.date | None, dt.date | None]]:
    """Every month and year with an arrival day, and (None, None) for all rows."""
    days = [r[0] for r in summaries.where(F.col(DAY).isNotNull()).select(F.trunc(DAY, "month")).distinct().collect()]
    months = {(d, (d + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)) for d in days}
    return [*sorted(months), *sorted({(dt.date(d.year, 1, 1), dt.date(d.year, 12, 31)) for d in days}), (None, None)]


def profile_ranges(spark: SparkSession, folder: str, ranges: list[tuple] | None = None) -> DataFrame:
    """(table_name, first_day, last_day, column_name, n_rows, n_null, n_distinct, lo, hi) from stored summaries.

    ``ranges`` are pairs of days, bounds included, by default those of ``calendar_ranges``;
    two nulls stand for all rows, those without an arrival day included.  Only
    ``n_distinct`` is estimated.
    """
    summaries = spark.read.parquet(folder).drop("table")
    wanted = spark.createDataFrame(ranges or calendar_ranges(summaries), RANGE_SCHEMA)
    columns = F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"))
                        for t in DATED_TABLES for c in SOURCE_COLUMNS[t]])
    days = wanted.where("first_day IS NOT NULL").select("*", F.explode(F.sequence("first_day", "last_day")).alias(DAY))
    whole = [F.lit(None).cast("date").alias(c) for c in ("first_day", "last_day")]
    found = summaries.join(days, DAY).unionByName(summaries.select("*", *whole)).groupBy(
        "table_name", "column_name", "first_day", "last_day").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_null").alias("n_null"),
        F.hll_sketch_estimate(F.hll_union_agg("texts")).alias("n_distinct"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    asked, keys = wanted.select("*", F.inline(columns)), ("table_name", "column_name", "first_day", "last_day")
    same = reduce(Column.__and__, [asked[k].eqNullSafe(found[k]) for k in keys])
    counts = [F.coalesce(found[c], F.lit(0)).alias(c) for c in ("n_rows", "n_null", "n_distinct")]
    return asked.join(found, same, "left").select(
        *[asked[c] for c in ("table_name", "first_day", "last_day", "column_name")], *counts, "lo", "hi")
