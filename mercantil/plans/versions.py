"""Published tables kept as versions, so that a change rewrites only what it touches.

Layout under a root folder::

    versions/00000003/...                        which folders make up each table in version 3
    silver_orders/<run>/part=2021-05/...         rows of one part, written by one run

A table is cut into parts by an expression over its columns, such as a month.
Added rows go to new folders beside the old ones; a part is rewritten only if it
holds rows that change or vanish.  Folders are never altered.  All tables of a
version become visible at once, when the single file of its manifest appears, so
a job that dies before leaves the previous version whole.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mercantil.plans.workspace import COMPACT, concurrently

MANIFESTS = "versions"
#: The layout of a table that is kept in one part.
WHOLE = "'all'"
MANIFEST_SCHEMA = "table_name string, columns string, part string, path string"


class Table(NamedTuple):
    """The columns of a stored table, as JSON, and the folders of each part."""

    columns: str
    parts: dict[str, list[str]]


class Layout(NamedTuple):
    """The key of a table and the SQL expression that gives a row's part."""

    key: list[str]
    part: str


class Version(NamedTuple):
    number: int
    tables: dict[str, Table]


def month_of(column: str) -> str:
    """The month of a date or time as text, whatever the session's time zone."""
    return f"coalesce(substr(cast({column} AS string), 1, 7), 'none')"


def bucket_of(column: str, buckets: int = 16) -> str:
    return f"cast(pmod(xxhash64({column}), {buckets}) AS string)"


def current_version(spark: SparkSession, root: str) -> Version:
    """The version committed last; number 0, without tables, if there is none."""
    manifests = spark.read.schema(MANIFEST_SCHEMA)
    try:
        files = manifests.parquet(f"{root}/{MANIFESTS}/*").select("_metadata.file_path").distinct().collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return Version(0, {})
    number = max((int(re.search(rf"/{MANIFESTS}/(\d+)/", f.file_path)[1]) for f in files), default=0)
    tables: dict[str, Table] = {}
    for r in manifests.parquet(f"{root}/{MANIFESTS}/{number:08d}").collect() if number else []:
        parts = tables.setdefault(r.table_name, Table(r.columns, {})).parts
        if r.part is not None:
            parts.setdefault(r.part, []).append(r.path)
    return Version(number, tables)


def read_table(spark: SparkSession, table: Table, parts: list[str] | None = None) -> DataFrame:
    """The rows of a stored table, or of some of its parts only."""
    columns = StructType.fromJson(json.loads(table.columns))
    paths = [path for part, folders in table.parts.items() if parts is None or part in parts for path in folders]
    return spark.read.schema(columns).parquet(*paths) if paths else spark.createDataFrame([], columns)


def read_version(spark: SparkSession, version: Version) -> dict[str, DataFrame]:
    return {name: read_table(spark, table) for name, table in version.tables.items()}


def write_table(rows: DataFrame, root: str, name: str, layout: Layout) -> Table:
    """Stores rows in new folders, one for each part."""
    folder = os.path.join(root, name, uuid.uuid4().hex)
    parted = rows.withColumn("part", F.expr(layout.part))
    if layout.part != WHOLE:
        parted = parted.hint("rebalance", "part")
    parted.write.partitionBy("part").options(**COMPACT).parquet(folder)
    parts = [r[0] for r in rows.sparkSession.read.schema("part string").parquet(folder).distinct().collect()]
    return Table(rows.schema.json(), {part: [os.path.join(folder, f"part={part}")] for part in parts})


def commit(spark: SparkSession, root: str, after: Version, tables: dict[str, Table]) -> Version:
    """Makes a version of ``after`` with these tables new or replaced; fails if another one came between."""
    version = Version(after.number + 1, {**after.tables, **tables})
    rows = [(name, t.columns, part, path) for name, t in version.tables.items()
            for part, paths in (t.parts or {None: [None]}).items() for path in paths]
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
        f"{root}/{MANIFESTS}/{version.number:08d}")
    return version


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame], layouts: dict[str, Layout]) -> Version:
    """Stores whole tables and commits them as one version."""
    written = concurrently(lambda n: write_table(tables[n], root, n, layouts[n]), list(tables))
    return commit(spark, root, current_version(spark, root), dict(zip(tables, written)))


def differences(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """(old, new): the rows of each key whose row differs; null where there is none."""
    def keyed(df: DataFrame, name: str) -> DataFrame:
        return df.select(*[F.col(c).alias(f"_{c}") for c in key], F.struct(*old.columns).alias(name))

    both = keyed(old, "old").join(keyed(new, "new"), [f"_{c}" for c in key], "full")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select("old", "new")


def with_rows(root: str, name: str, table: Table, rows: DataFrame, layout: Layout) -> Table:
    """The table with more rows, in folders beside those it has."""
    parts = {part: list(paths) for part, paths in table.parts.items()}
    for part, paths in write_table(rows, root, name, layout).parts.items():
        parts.setdefault(part, []).extend(paths)
    return Table(table.columns, parts)


def with_changes(spark: SparkSession, root: str, name: str, table: Table, changes: DataFrame, layout: Layout) -> Table:
    """The table after the changes; parts without changed or removed rows keep their folders."""
    gone = changes.where("old IS NOT NULL").select("old.*")
    hit = [r[0] for r in gone.select(F.expr(layout.part)).distinct().collect()]
    rows = changes.where("new IS NOT NULL").select("new.*")
    if hit:
        rows = rows.unionByName(read_table(spark, table, hit).join(gone.select(layout.key), layout.key, "left_anti"))
    kept = {part: paths for part, paths in table.parts.items() if part not in hit}
    return with_rows(root, name, Table(table.columns, kept), rows, layout)
