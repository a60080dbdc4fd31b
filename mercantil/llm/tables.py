"""Small helpers for reading corpus tables and cutting lineage."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A corpus table of the folder; Spark opens the path, so any store it knows will do."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


#: Whether Spark deletes a query's shuffle files as soon as it ends.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpointed(df: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder.

    ``free_shuffles`` deletes the shuffle files behind them at once, for large
    intermediate tables that nothing else reads.

    The folder comes from ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a folder of its own; a cluster must name one,
    since its machines don't see each other's disks.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
    if not free_shuffles:
        return df.checkpoint()
    conf = df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES, "false")
    conf.set(_FREE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint()
    finally:
        conf.set(_FREE_SHUFFLES, before)


def broadcast_if_small(df: DataFrame, most_rows: int = 200_000) -> DataFrame:
    """The table, marked for a broadcast join if it has so few rows; a larger one is left to a shuffled join."""
    df = checkpointed(df)
    return F.broadcast(df) if df.count() <= most_rows else df


def numbered(df: DataFrame, group: str, order: list[str], bucket_rows: int = 100_000) -> DataFrame:
    """Adds ``rank``: the row's number from 0 among the rows of its group.

    A group may hold most of the table, so it is numbered in hash buckets:
    each bucket is ranked alone, and the buckets' counts give the offsets.
    ``order`` must be unique.  Rows keep their rank when tasks are rerun.
    """
    buckets = max(1, -(-df.count() // bucket_rows))
    split = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    offsets = df.sparkSession.sql(f"""
        SELECT {group} AS _group, _bucket AS _of,
               sum(n) OVER (PARTITION BY {group} ORDER BY _bucket) - n AS _before
        FROM (SELECT {group}, _bucket, count(*) AS n FROM {{split}} GROUP BY ALL)""", split=split)
    inside = F.expr(f"row_number() OVER (PARTITION BY {group}, _bucket ORDER BY {', '.join(order)}) - 1")
    ranked = split.withColumn("_inside", inside)
    joined = ranked.join(offsets, ranked[group].eqNullSafe(offsets["_group"]) & (ranked["_bucket"] == offsets["_of"]))
    return joined.withColumn("rank", F.col("_inside") + F.col("_before")).drop(
        "_bucket", "_group", "_of", "_before", "_inside")
