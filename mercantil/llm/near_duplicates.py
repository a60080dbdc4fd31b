"""Near-duplicate documents by MinHash with tensored banding.

Plain banding needs a fresh group of minhashes for each table.  Here two
collections of small groups are made, and every pair of a left and a right
group is the key of one table: ``side * side`` tables from ``2 * side`` groups.
Documents that share a key are candidates, and their links are confirmed on
the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components
from .tables import checkpointed, corpus_table
from .words import mixed, shingle_sets, texts

GROUPS_A_SIDE = 8
HASHES_A_GROUP = 2
_FACTORS = np.random.default_rng(7).integers(1, 2**63, 2 * GROUPS_A_SIDE * HASHES_A_GROUP, dtype=np.uint64) | np.uint64(1)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): every document with its group of near-duplicates.

    Two documents are linked when their sets of ``shingle_words``-word windows
    share at least ``percent`` % of their union; a group is what links connect,
    named by its smallest doc_id, which is the one kept.

    A shorter text is one shingle; a null text or one without words has no
    shingles and stands alone, as do rows with a null doc_id.  Equal sets are
    one class before any comparison, so thousands of copies cost one row each.
    A pair at exactly 80 % shares a key with probability 0.9994.

    Only ``doc_id`` and ``text`` are read; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = checkpointed(docs.mapInArrow(
        _signatures(shingle_words), "doc_id long, n_shingles long, low long, high long, sides array<long>"))
    same_set = ["n_shingles", "low", "high"]
    classes = checkpointed(signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(same_set).agg(
        F.min("doc_id").alias("id"), F.min("sides").alias("sides")))

    members = _shared_keys(classes)
    sets = _sets(docs, members.select("id").distinct(), shingle_words)
    members = checkpointed(members.join(_reach(sets), "id"))
    stars = members.groupBy("key").agg(F.min("id").alias("centre")).join(members, "key").where("id <> centre")
    centres = members.select(*(F.col(c).alias(f"centre_{c}") for c in ("id", "size", "common"))).distinct()
    stars = stars.select("centre", "id", "size", "common").distinct().join(
        centres, F.col("centre") == F.col("centre_id"))
    # Two sets share no more shingles than the smaller ``common``.
    near = stars.where(f"(100 + {percent}) * least(centre_common, common) >= {percent} * (centre_size + size)")
    links = _confirmed(near.selectExpr("centre AS a", "id AS b"), sets, percent)
    links = checkpointed(links.union(_confirmed(_unsettled(members, components(links), sets, percent), sets, percent)))

    found = components(links)
    named = classes.join(found, classes["id"] == found["node"], "left").select(
        *same_set, F.coalesce("component", "id").alias("component_id"))
    return signed.drop("sides").join(named, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"))


def _signatures(width: int):
    """Per document: the size and a 128-bit sum of its set, and the hashes of its minhash groups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in texts(batch.column("text")):
                sets = shingle_sets(block, width)
                size = np.array([len(s) for s in sets], np.int64)
                some = np.flatnonzero(size)
                totals = np.zeros((len(sets), 2), np.uint64)
                sides = np.zeros((len(sets), 2 * GROUPS_A_SIDE), np.uint64)
                if len(some):
                    every = np.concatenate([sets[i] for i in some])
                    first = np.append(0, np.cumsum(size[some])[:-1])
                    totals[some, 0] = np.add.reduceat(every, first)
                    totals[some, 1] = np.add.reduceat(mixed(every), first)
                    for k, factor in enumerate(_FACTORS):
                        least = np.minimum.reduceat(every * factor, first)
                        group = k // HASHES_A_GROUP
                        sides[some, group] = mixed(sides[some, group] + least + np.uint64(k))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[block.rows.start:block.rows.stop], pa.array(size),
                    pa.array(totals[:, 0].view(np.int64)), pa.array(totals[:, 1].view(np.int64)),
                    _lists(sides.view(np.int64).ravel(), np.full(len(sets), sides.shape[1])),
                ], ["doc_id", "n_shingles", "low", "high", "sides"])

    return run


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(values))


def _shared_keys(classes: DataFrame) -> DataFrame:
    """(key, id) for the table keys that at least two classes have."""
    n = GROUPS_A_SIDE
    pairs = f"""flatten(transform(slice(sides, 1, {n}), (x, i) ->
                transform(slice(sides, {n + 1}, {n}), (y, j) -> xxhash64(x, y, i, j))))"""
    keys = classes.select("id", F.explode(F.expr(pairs)).alias("key"))
    return checkpointed(keys.join(keys.groupBy("key").count().where("count > 1").select("key"), "key"))


def _sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """(id, shingles) of the documents with these ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in texts(batch.column("text")):
                sets = shingle_sets(block, width)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[block.rows.start:block.rows.stop],
                    _lists(np.concatenate(sets).view(np.int64), np.array([len(s) for s in sets])),
                ], ["id", "shingles"])

    wanted = docs.join(ids, docs["doc_id"] == ids["id"], "left_semi")
    return checkpointed(wanted.mapInArrow(run, "id long, shingles array<long>"))


def _reach(sets: DataFrame) -> DataFrame:
    """(id, size, common): how many shingles a set has, and how many of them any other set has too."""
    one = sets.select("id", F.explode("shingles").alias("shingle"))
    alone = one.groupBy("shingle").agg(F.min("id").alias("id"), F.count("*").alias("n")).where("n = 1")
    alone = alone.groupBy("id").agg(F.count("*").alias("alone"))
    return sets.select("id", F.size("shingles").alias("size")).join(alone, "id", "left").selectExpr(
        "id", "size", "size - coalesce(alone, 0) AS common")


def _unsettled(members: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of keys' members that can be linked but aren't connected yet.

    A member whose ``common`` is too small even for the smallest set under the
    key can be linked with none there and leaves; keys whose remaining members
    are all connected are settled.  That leaves little of even a huge group.

    Among what is left, sets are compared by their rarest shingles: similar
    sets share one of so few, and where the first shared one stands in each
    bounds what they can share in all.
    """
    least = members.groupBy("key").agg(F.min("size").alias("least"))
    alive = members.join(least, "key").where(f"(100 + {percent}) * common >= {percent} * (size + least)").drop("least")
    alive = alive.join(found, alive["id"] == found["node"], "left").withColumn("component", F.coalesce("component", "id"))
    open_keys = alive.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    alive = alive.join(open_keys.select("key"), "key").select("id", "size", "component").distinct()

    one = checkpointed(alive.join(sets, "id").select("id", "size", "component", F.explode("shingles").alias("shingle")))
    one = one.join(one.groupBy("shingle").agg(F.count("*").alias("n")), "shingle")
    one = one.withColumn("place", F.expr("row_number() OVER (PARTITION BY id ORDER BY n, shingle)"))
    rare = checkpointed(one.where(f"n > 1 AND place <= size - ceil({percent} * size / 100) + 1").withColumn(
        "rest", F.expr("size - place + 1")))
    a, b = rare.alias("a"), rare.alias("b")
    return a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.id") < F.col("b.id"))
                  & (F.col("a.component") != F.col("b.component"))
                  & F.expr(f"(100 + {percent}) * least(a.rest, b.rest) >= {percent} * (a.size + b.size)")
                  ).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(left, "a").join(right, "b").selectExpr(
        "a", "b", "size(x) + size(y) AS total", "size(array_intersect(x, y)) AS shared")
    return checkpointed(both.where(f"(100 + {percent}) * shared >= {percent} * total").select("a", "b"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles."""
    return near_duplicates(corpus_table(spark, folder, "documents"), shingle_words=4)
