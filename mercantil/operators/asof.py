"""As-of lookups: the last event before each of many instants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(probes: DataFrame, events: DataFrame, key: str, at: str, time: str, rank: Column | None = None,
               span: str = "month") -> DataFrame:
    """``probes`` with ``event``, the columns of the last event of the same key at or before ``at``.

    ``time`` is when an event happens; of several at one instant the one with the
    highest ``rank`` counts.  Every probe gives one row, repeated ones too; ``event``
    is null if nothing had happened, or if the key or instant is null.

    Probes and events of a key are stacked and put in order once, so there is no range
    join.  They are cut into years, months or days (``span``), and what a span starts
    with comes from a summary of the earlier ones: even a key that holds much of the
    table is spread over many tasks.
    """
    cut = {"year": 4, "month": 7, "day": 10}[span]
    known = F.col(key).isNotNull() & F.col(at).isNotNull()
    happened = events.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    no_event, no_probe = F.lit(None).cast(events.schema), F.lit(None).cast(probes.schema)
    stacked = happened.select(
        F.col(key).alias("_key"), F.col(time).alias("_at"), F.lit(0).alias("_is_probe"),
        (F.lit(0) if rank is None else rank).cast("int").alias("_rank"), F.struct(*events.columns).alias("_event"),
        no_probe.alias("_probe"),
    ).unionByName(probes.where(known).select(
        F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(1).alias("_is_probe"), F.lit(None).cast("int").alias("_rank"),
        no_event.alias("_event"), F.struct(*probes.columns).alias("_probe"),
    )).withColumn("_span", F.substring(F.col("_at").cast("string"), 1, cut))

    closing = F.max_by("_event", F.when(F.col("_is_probe") == 0, F.struct("_at", "_rank")))
    earlier = Window.partitionBy("_key").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = stacked.groupBy("_key", "_span").agg(closing.alias("_last")).select(
        "_key", "_span", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    # An event at the very instant of a probe has happened.
    so_far = Window.partitionBy("_key", "_span").orderBy("_at", "_is_probe", "_rank").rowsBetween(Window.unboundedPreceding, 0)
    found = stacked.withColumn("_event", F.last("_event", ignorenulls=True).over(so_far)).where("_is_probe = 1")
    return found.join(carried, ["_key", "_span"], "left").select(
        "_probe.*", F.coalesce("_event", "_carried").alias("event")
    ).unionByName(probes.where(~known).select("*", no_event.alias("event")))
