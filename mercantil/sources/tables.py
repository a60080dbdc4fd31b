"""Loading the raw source tables.

Each table is a Parquet or CSV export: one file, or a folder of part files.
Every column is read as text: typing is the Silver layer's job, so a malformed
value survives to be reported.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercantil.contracts import SOURCE_COLUMNS

BOM = "\ufeff"


def strip_bom(name: str) -> str:
    """Remove one leading byte-order mark from a header name."""
    return name[1:] if name.startswith(BOM) else name


def _clean_header(df: DataFrame) -> DataFrame:
    names = [strip_bom(n) for n in df.columns]
    return df.toDF(*names) if names != df.columns else df


def read_csv(spark: SparkSession, path: str, lineage: bool = False) -> DataFrame:
    """Read a CSV export by its header lines, every column as text.

    Files of one export may order their columns differently, so files with the
    same header line are read together and the groups matched by name.  Quoted
    fields may hold line breaks and doubled quotes; a file is therefore read by
    one task, and a large export should come as many files.
    """
    headers = (
        spark.read.text(path)
        .select("value", F.monotonically_increasing_id().alias("line"), F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.file_block_start").alias("start"))
        .where("start = 0")
        .groupBy("file").agg(F.min_by("value", "line").alias("header"))
        .groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files"))
        .orderBy("files")
    )
    parts = []
    for header, files in headers.collect():
        names = next(csv.reader([strip_bom(header)]))
        part = (
            spark.read.schema(", ".join(f"`{n}` string" for n in names))
            .option("header", True).option("escape", '"').option("multiLine", True)
            .csv([unquote(f) for f in files])
        )
        parts.append(part.select("*", F.col("_metadata.file_name").alias("source_file")) if lineage else part)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_as_delivered(spark: SparkSession, folder: str, table: str, lineage: bool = False) -> DataFrame:
    """Source table ``table`` with the types and column order of its files.

    ``<table>.parquet`` is preferred, else ``<table>.csv`` is read.  Spark itself
    looks for the path, so any store it can read will do.  With ``lineage`` a
    ``source_file`` column names the file each row came from.
    """
    try:
        df = spark.read.parquet(f"{folder}/{table}.parquet")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return read_csv(spark, f"{folder}/{table}.csv", lineage)
    names = [F.col(f"`{c}`").alias(strip_bom(c)) for c in df.columns]
    return df.select(*names, F.col("_metadata.file_name").alias("source_file")) if lineage else _clean_header(df)


def read_source(spark: SparkSession, folder: str, table: str, lineage: bool = False) -> DataFrame:
    """Source table ``table`` as text: the contract's columns first, then any others."""
    df = read_as_delivered(spark, folder, table, lineage)
    known = [c for c in SOURCE_COLUMNS.get(table, []) if c in df.columns]
    types = dict(df.dtypes)
    return df.select([
        F.col(f"`{c}`") if types[c] == "string" else F.col(f"`{c}`").cast("string").alias(c)
        for c in known + [c for c in df.columns if c not in known]
    ])


def read_sources(spark: SparkSession, folder: str, tables: list[str] | None = None) -> dict[str, DataFrame]:
    """Read several source tables into a ``{name: DataFrame}`` mapping."""
    return {t: read_source(spark, folder, t) for t in (tables or list(SOURCE_COLUMNS))}
