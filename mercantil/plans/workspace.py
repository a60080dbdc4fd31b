"""Run folders under the cluster's shared checkpoint folder.

Jobs that write intermediate or published tables without an explicit
destination use a fresh folder under ``spark.checkpoint.dir``, the shared
folder every executor can reach.  Each run gets a new folder, so a run never
overwrites or removes what another run wrote.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

#: Ids written as hexadecimal text take half the space of Spark's default compression.
COMPACT = {"compression": "zstd"}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for the session.

    Only a local-mode session (one machine, nothing to share) without the
    setting gets a scratch folder of its own; a cluster must name one.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()


def concurrently(fn, items: list) -> list:
    """``fn`` of every item, as concurrent jobs of one session, in the order of ``items``."""
    with ThreadPoolExecutor(max_workers=max(1, len(items))) as pool:
        return list(pool.map(fn, items))


def computed(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The same tables, each computed once and kept in the shared checkpoint folder.

    For tables that are checked first and written afterwards, and for small ones joined
    to large ones: they are kept as Parquet, so Spark knows their size and sends a small
    one to the rows of the other instead of shuffling both.
    """
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    folder = new_run_dir(spark, "computed")

    def kept(name: str) -> DataFrame:
        path = os.path.join(folder, name)
        tables[name].write.options(**COMPACT).parquet(path)
        return spark.read.schema(tables[name].schema).parquet(path)

    return dict(zip(tables, concurrently(kept, list(tables))))


def new_run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh, not yet existing folder for one run of ``job``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(base or shared_dir(spark), "mercantil", job, f"{stamp}-{uuid.uuid4().hex[:8]}")
