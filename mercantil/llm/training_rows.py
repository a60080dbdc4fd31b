"""Labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def training_sample(labels: DataFrame, label: str, train: str, rows_a_class: int) -> DataFrame:
    """(doc_id, label, weight): up to so many labelled ids of each class, evenly chosen by hash.

    ``train`` is the condition for rows that may be learned from.  ``weight``
    restores each class's part of all such rows.
    """
    usable = labels.where(F.expr(train)).where(f"{label} IN (0, 1) AND doc_id IS NOT NULL")
    sides = []
    for value in (0, 1):
        side = usable.where(F.col(label) == value)
        total = side.count()
        chosen = side.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_a_class)
        sides.append(chosen.select("doc_id", F.col(label).cast("int").alias("label"),
                                   F.lit(total / max(1, min(total, rows_a_class))).alias("weight")))
    return sides[0].union(sides[1])


def held_out(divisor: int, remainder: int) -> str:
    """The condition for documents that are kept for measuring, never for learning."""
    return f"crc32(cast(doc_id AS string)) % {divisor} = {remainder}"
