"""A Merkle manifest of a dataset: one root for all rows, and a proof for each.

Rows are the leaves of one tree per group, and the groups' roots are the leaves of
a last tree.  The trees are cut into superblocks of ``2**levels`` neighbouring
nodes.  Going up, each superblock is reduced to one node, which is a leaf of the
next, much smaller tree.  Coming back, the nodes outside that a superblock's proofs
need are cogrouped with its leaves, and one task finishes the superblock: it
reduces the leaves again, joins both parts of each proof and folds the rows as
they were received up to the root.
"""

from __future__ import annotations

import re
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .tables import checkpointed

LEVELS = 12
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_STEP = re.compile("([<>.])([0-9a-f]*)")


def manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, received: tuple[str, ...] = FIELDS,
             group: str = "lang", order: str = "doc_id", levels: int = LEVELS) -> DataFrame:
    """(order, leaf, subroot, root, proof, folded_root, verified) for each row.

    ``leaf`` is the digest of the ``fields``, and ``received`` names the columns that
    hold them as they arrived; a row is ``verified`` if those fold to the same root.
    A ``proof`` has one step for each level, from the leaf up: ``<`` and the digest of
    the node on the left, ``>`` and that of the one on the right, or ``.`` where a node
    stands alone.  The digest of several strings is the lower-case hex SHA-256 of them
    joined; a field gives ``-`` if null, else its length in bytes, ``:`` and the value.

    Leaves ascend by ``order``, nulls first; rows that share it ascend by leaf.  Rows
    without a group form the first one.  Equal rows are leaves of their own.  An empty
    table gives no rows, and columns not named here are ignored.
    """
    leaf = digest(fields)
    claim = leaf if tuple(received) == tuple(fields) else F.when(_differs(fields, received), digest(received)).otherwise(leaf)
    leaves = docs.select(
        F.expr(f"coalesce('=' || `{group}`, '-')").alias("tree"), F.col(order).alias("id"), leaf.alias("digest"), claim.alias("received"))
    placed = _placed(checkpointed(leaves), ["id", "digest", "received"])
    return _finished(placed, levels).select(
        F.col("id").alias(order), F.col("digest").alias("leaf"), "subroot", "root", "proof", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def digest(fields: tuple[str, ...]) -> F.Column:
    """The digest of a row's fields."""
    parts = []
    for name in fields:
        text = F.col(name).cast("string")
        parts += [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":")), F.lit("-")), F.coalesce(text, F.lit(""))]
    return F.sha2(F.concat(*parts), 256)


def proof_digest(proof: str) -> F.Column:
    """The digest of all other nodes that a proof names."""
    return F.sha2(F.translate(proof, "<>.", ""), 256)


def folded(leaf: str, proof: str) -> str:
    """The root to which a leaf's digest and its proof lead."""
    for side, other in _STEP.findall(proof):
        leaf = _hash(other + leaf if side == "<" else leaf + other)
    return leaf


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _differs(fields: tuple[str, ...], received: tuple[str, ...]) -> F.Column:
    pairs = [~F.col(a).eqNullSafe(F.col(b)) for a, b in zip(fields, received, strict=True) if a != b]
    return F.greatest(*pairs) if len(pairs) > 1 else pairs[0]


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``at``, the node's place in its tree, and ``size``, how many nodes the tree has.

    Rows are sorted over all partitions, so a tree that holds most of them takes many
    tasks; only the counts of each partition are summed up along a tree.
    """
    keys = ["tree", *order]
    rows = checkpointed(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id()))
    part = F.shiftright("row", 33).alias("part")
    parts = rows.groupBy("tree", part).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = nodes.sparkSession.sql("""
        SELECT tree, part, first, sum(n) OVER (PARTITION BY tree ORDER BY part) - n AS before, sum(n) OVER (PARTITION BY tree) AS size
        FROM {parts}""", parts=parts)
    return rows.withColumn("part", part).join(before, ["tree", "part"]).select(
        *nodes.columns, (F.col("row") - F.col("first") + F.col("before")).alias("at"), "size")


def _finished(nodes: DataFrame, levels: int, last: bool = False) -> DataFrame:
    """Placed nodes with subroot, root and proof, and folded_root if they have a received digest."""
    block = F.shiftright("at", levels)

    def reduced(nodes: pd.DataFrame) -> pd.DataFrame:
        size = int(nodes["size"].iloc[0])
        root = _levels(nodes.sort_values("at")["digest"].tolist(), size, levels)[-1][0]
        return pd.DataFrame({"tree": nodes["tree"].iloc[:1], "at": nodes["block"].iloc[:1], "size": -(-size >> levels), "digest": root})

    def joined(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        nodes, above = nodes.sort_values("at"), outer.iloc[0]
        inside = _levels(nodes["digest"].tolist(), int(nodes["size"].iloc[0]), levels)
        proofs = [above["proof"]]
        for level in inside[-2::-1]:
            proofs = [_step(level, i) + proofs[i // 2] for i in range(len(level))]
        ends = [folded(leaf, proof) for leaf, proof in zip(nodes["received"], proofs)] if "received" in nodes else None
        return nodes.assign(subroot=above["subroot"], root=above["root"], proof=proofs, folded_root=ends)

    blocks = nodes.select("tree", block.alias("block"), "at", "size", "digest").groupBy("tree", "block").applyInPandas(
        reduced, "tree string, at long, size long, digest string")
    outer = _ways_up(checkpointed(blocks), levels, last)
    fields = [*nodes.schema, *(StructField(c, StringType()) for c in ("subroot", "root", "proof", "folded_root"))]
    return nodes.groupBy("tree", block).cogroup(outer.groupBy("tree", "at")).applyInPandas(joined, StructType(fields))


def _ways_up(nodes: DataFrame, levels: int, last: bool) -> DataFrame:
    """(tree, at, subroot, root, proof) for each of the nodes; ``last`` if they belong to the tree of trees."""
    if (nodes.agg(F.max("size")).first()[0] or 0) > 1:
        return _finished(nodes, levels, last).select("tree", "at", "subroot", "root", "proof")
    if last:
        return nodes.selectExpr("tree", "at", "digest AS subroot", "digest AS root", "'' AS proof")
    trees = _placed(nodes.selectExpr("'' AS tree", "tree AS name", "digest"), ["name"])
    over = _ways_up(trees.drop("name"), levels, True).select("at", "root", "proof")
    return trees.join(over, "at").selectExpr("name AS tree", "0L AS at", "digest AS subroot", "root", "proof")


def _levels(digests: list[str], size: int, most: int) -> list[list[str]]:
    """All levels of a superblock in a tree of so many nodes, from its leaves to its one root."""
    levels = [digests]
    for _ in range(min(most, (size - 1).bit_length())):
        below = levels[-1]
        levels.append([_hash("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    return levels


def _step(level: list[str], i: int) -> str:
    other = i ^ 1
    return ("<" if i & 1 else ">") + level[other] if other < len(level) else "."
