"""Streaming ingest of order files into an append-only raw sink.

Order files are picked up as they land in the landing folder; every row is
re-emitted once per arrival date exactly as the batch routing does
(``bronze_orders``), which is a stateless, per-row step, so the stream
needs no state store and no watermark: a late row is emitted like any
other.  The file sink with a checkpoint commits each micro-batch exactly
once, so a restart neither loses nor repeats a file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mercantil.operators.bronze import bronze_orders
from mercantil.sources.tables import strip_bom


def order_files(spark: SparkSession, landing_dir: str, file_format: str = "parquet", files_per_batch: int = 100) -> DataFrame:
    """The landed order files as a stream of text rows.

    Order files may lie in the landing folder itself (``src_orders*.parquet``)
    or be part files of a folder of that name.  A micro-batch takes at most
    ``files_per_batch`` files, so a large backlog never becomes one giant
    batch.  Files must carry the columns that the first run found.
    """
    files = f"{landing_dir}/src_orders*.{file_format}"
    options = {"header": True, "escape": '"', "multiLine": True} if file_format == "csv" else {}
    found = spark.read.format(file_format).options(**options).load(files).columns
    return (
        spark.readStream.format(file_format).options(**options)
        .schema(", ".join(f"`{c}` string" for c in found))
        .option("maxFilesPerTrigger", files_per_batch)
        .load(files)
        .withColumnsRenamed({c: strip_bom(c) for c in found})
    )


def start_order_stream(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                       file_format: str = "parquet", files_per_batch: int = 100):
    """Start the stream; returns the running StreamingQuery.

    The trigger processes every file available at start and then stops (``availableNow``).
    """
    return (
        bronze_orders(order_files(spark, landing_dir, file_format, files_per_batch))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(sink_dir)
    )


def stream_bronze_orders(spark: SparkSession, landing_dir: str, work_dir: str,
                         file_format: str = "parquet") -> DataFrame:
    """Run the stream over all landed order files, then read the sink.

    ``work_dir`` holds the sink (``orders``) and its checkpoint
    (``_checkpoint``); rerunning with the same folder resumes where the
    last run stopped.
    """
    sink = os.path.join(work_dir, "orders")
    query = start_order_stream(spark, landing_dir, sink, os.path.join(work_dir, "_checkpoint"), file_format)
    query.awaitTermination()
    return spark.read.parquet(sink)
