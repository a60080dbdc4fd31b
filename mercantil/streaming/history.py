"""The order status history, kept up to date while order files stream in.

Two stored tables stand behind it: what is known of each order (its lowest status
and the earliest time of each milestone) and the history made from that.  A batch
merges its rows into both and commits them together.  Merging takes minima, so
neither the order of arrival nor a batch that is run again after a failure matters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercantil.contracts import MILESTONES
from mercantil.operators import silver as S
from mercantil.plans import versions as V
from mercantil.plans.workspace import computed
from mercantil.streaming.orders import order_files

LAYOUTS = {
    "order_milestones": V.Layout(["order_id"], V.month_of("order_purchase_timestamp")),
    "order_status_history": V.Layout(["order_id", "status_event"], V.month_of("valid_from")),
}


def order_milestones(typed_orders: DataFrame) -> DataFrame:
    """One row per order id: its lowest status and the earliest time of each milestone."""
    columns = ["order_status", *[ts for _, ts in MILESTONES]]
    return typed_orders.where("order_id IS NOT NULL").groupBy("order_id").agg(*[F.min(c).alias(c) for c in columns])


def merge_orders(spark: SparkSession, root: str, orders: DataFrame) -> V.Version:
    """Brings the stored history up to date with raw order rows; without news nothing is written.

    Rows without an order id are left out.  Only orders of the batch are read
    again, and only months that hold changed rows are rewritten.
    """
    arrived = computed({"new": order_milestones(S.parse_order_timestamps(orders))})["new"]
    version = V.current_version(spark, root)
    empty = {"order_milestones": arrived, "order_status_history": S.silver_order_status_history(arrived)}
    tables = {t: version.tables.get(t) or V.Table(df.schema.json(), {}) for t, df in empty.items()}
    old = {t: V.read_table(spark, tables[t]).join(arrived.select("order_id"), "order_id", "left_semi") for t in tables}
    known = order_milestones(old["order_milestones"].unionByName(arrived))
    new = {"order_milestones": known, "order_status_history": S.silver_order_status_history(known)}
    changes = computed({t: V.differences(old[t], new[t], LAYOUTS[t].key) for t in new})
    if version.number and changes["order_milestones"].isEmpty():
        return version
    return V.commit(spark, root, version, {
        t: V.with_changes(spark, root, t, tables[t], changes[t], LAYOUTS[t]) for t in new})


def stream_status_history(spark: SparkSession, landing_dir: str, work_dir: str, file_format: str = "parquet",
                          files_per_batch: int = 100) -> DataFrame:
    """Merges all landed order files that no earlier run has taken; returns the stored history.

    ``work_dir`` holds the tables and the stream's checkpoint; a run with the same
    folder resumes where the last one stopped.
    """
    root = os.path.join(work_dir, "tables")

    def merge(batch: DataFrame, _: int) -> None:
        merge_orders(batch.sparkSession, root, batch)

    query = (
        order_files(spark, landing_dir, file_format, files_per_batch)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", os.path.join(work_dir, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return V.read_table(spark, V.current_version(spark, root).tables["order_status_history"])
