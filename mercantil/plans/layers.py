"""Layer jobs: promote Silver, publish Gold, merge dimension changes, refresh.

Each layer is computed once, judged by its checks, and written only after
the fail-fast gate passes.  Tables are written to a fresh run folder and
then exposed by pointing a catalog table at it, so readers switch from the
old version to the new one at once and a failed run leaves the published
tables as they were.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercantil.operators import gold as G
from mercantil.operators import quality as Q
from mercantil.operators import silver as S
from mercantil.operators.faults import set_aside
from mercantil.plans.buckets import bucket_count, write_bucketed
from mercantil.plans.landing import read_raw
from mercantil.plans.workspace import COMPACT, computed, new_run_dir

HISTORY = "silver_order_status_history"
SILVER_TABLES = [
    "silver_orders", "silver_order_items", "silver_order_payments", "silver_order_reviews",
    "silver_customers", "silver_products", "silver_sellers", "silver_geolocation_agg",
    "silver_category_translation", HISTORY,
]
#: Tables with rows per order are stored in buckets of it, so that joins between them need no shuffle.
BY_ORDER = ["silver_orders", "silver_order_items", "silver_order_payments", HISTORY]
COUNT_SCHEMA = "table_name string, n_rows bigint"


def expose(spark: SparkSession, name: str, path: str, like: str | None = None) -> None:
    """Make ``name`` a SQL table reading the Parquet folder ``path``, in the buckets of table ``like`` if given.

    An existing table is re-pointed (``SET LOCATION``), a new one created;
    either way the previous folder is left on storage, untouched.
    """
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {name}")
    elif like:
        spark.sql(f"CREATE TABLE {name} LIKE {like} LOCATION '{path}'")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], run_dir: str) -> DataFrame:
    """Write every table under ``run_dir``, then expose all of them.

    Exposure happens only after every write succeeded, so a failed write
    leaves all names on their previous versions.  Returns (table_name,
    n_rows) of the written tables, counted as readers now see them.
    """
    paths, bucketed = {}, {}
    for name, df in tables.items():
        path = os.path.join(run_dir, name)
        buckets = bucket_count(spark, name) if name in BY_ORDER else 0
        if buckets:
            bucketed[name] = write_bucketed(df, path, "order_id", buckets)
        else:
            df.write.mode("errorifexists").options(**COMPACT).parquet(path)
        paths[name] = path
    for name, path in paths.items():
        expose(spark, name, path, bucketed.get(name))
    for table in bucketed.values():
        spark.sql(f"DROP TABLE {table}")  # the name only: the folder of an external table stays
    counts = [(name, spark.table(name).count()) for name in paths]
    return spark.createDataFrame(counts, COUNT_SCHEMA)


def build_silver(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The ten Silver tables from source-shaped raw tables."""
    silver = Q.silver_tables(sources)
    silver[HISTORY] = S.silver_order_status_history(silver["silver_orders"])
    return silver


def gate_silver(spark: SparkSession, sources: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The clean report of all Silver checks, and the Silver tables it vouches for.

    Missing columns are judged first, as nothing can be built without them.
    Raises ``QualityGateError`` on any violation.
    """
    Q.fail_fast_gate(Q.check_required_columns(spark, sources))
    silver = computed(Q.silver_tables(sources))
    silver |= computed({HISTORY: S.silver_order_status_history(silver["silver_orders"])})
    return Q.fail_fast_gate(Q.silver_checks(spark, sources, silver)), silver


def promote_silver(spark: SparkSession, raw_dir: str, run_dir: str, through_day=None) -> DataFrame:
    """Build Silver from the stored raw layer, gate it, then write and expose it.

    Raises ``QualityGateError`` before any write on a single violation.
    """
    _, silver = gate_silver(spark, read_raw(spark, raw_dir, through_day))
    return write_tables(spark, silver, run_dir)


def read_published(spark: SparkSession, names: list[str]) -> dict[str, DataFrame]:
    return {n: spark.table(n) for n in names}


def publish_gold(spark: SparkSession, silver: dict[str, DataFrame], run_dir: str) -> DataFrame:
    """Build the star schema from validated Silver, gate it, publish it.

    Raises before writing when any Gold check fails; the published tables
    then stay as they were.  What both facts take from an order is stored
    once, in the buckets of the Silver tables, so that lines and payments read
    from those tables are joined where they lie.
    """
    side = write_bucketed(G.order_side(silver["silver_orders"], silver["silver_customers"]),
                          new_run_dir(spark, "order_side"), "order_id", bucket_count(spark, "silver_order_items"))
    gold = computed(G.gold_tables(spark, silver, spark.table(side)))
    spark.sql(f"DROP TABLE {side}")
    Q.fail_fast_gate(Q.gold_checks(gold))
    return write_tables(spark, gold, run_dir)


def refresh_layers(spark: SparkSession, raw_dir: str, run_dir: str, through_day=None) -> DataFrame:
    """Silver, its gate, Gold, its gate, then publication, as one job.

    Gold is built from the Silver just written (read back from its run
    folder), so the two layers always agree; a failed gate writes nothing
    of its layer or later ones.
    """
    silver_counts = promote_silver(spark, raw_dir, os.path.join(run_dir, "silver"), through_day)
    silver = read_published(spark, SILVER_TABLES)
    gold_counts = publish_gold(spark, silver, os.path.join(run_dir, "gold"))
    return silver_counts.unionByName(gold_counts)


def quarantine_refresh(spark: SparkSession, sources: dict[str, DataFrame], run_dir: str) -> DataFrame:
    """Silver and Gold from the valid records; the others go to the table ``rejected_rows``.

    Both layers pass the same gates as a refresh without quarantine.  Returns
    (table_name, n_rows) of every table written.
    """
    Q.fail_fast_gate(Q.check_required_columns(spark, sources))
    kept, rejected = set_aside(sources)
    _, silver = gate_silver(spark, kept)
    counts = write_tables(spark, {**silver, "rejected_rows": rejected}, os.path.join(run_dir, "silver"))
    silver = read_published(spark, SILVER_TABLES)
    return counts.unionByName(publish_gold(spark, silver, os.path.join(run_dir, "gold")))


class DuplicateKeyError(ValueError):
    """Raised when a change set repeats a key."""


def gold_upsert(spark: SparkSession, target: DataFrame, changes: DataFrame, run_dir: str,
                key: str = "product_id", name: str = "dim_producto") -> DataFrame:
    """Merge ``changes`` into ``target`` on ``key``, write, then expose as ``name``.

    Target rows whose key is absent from the changes are kept; every change
    row replaces or adds its key.  A change set repeating a key is rejected
    before anything is written.  The merge is an anti-join plus a union:
    the change set's key column is the only thing shuffled against the
    target when it is too large to broadcast.
    """
    dup = changes.groupBy(key).count().where(F.col("count") > 1).select(key).limit(5).collect()
    if dup:
        raise DuplicateKeyError(f"changes repeat {key}: {[r[0] for r in dup]}")
    kept = target.join(changes.select(key), key, "left_anti")
    merged = kept.unionByName(changes.select(*target.columns))
    path = os.path.join(run_dir, name)
    merged.write.mode("errorifexists").parquet(path)
    expose(spark, name, path)
    return spark.read.parquet(path)
