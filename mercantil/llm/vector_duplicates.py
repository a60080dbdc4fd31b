"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction, and a vector passes it if it points close enough to it.
Directions come from a product code: the vector is turned, halved, and each half
compared with a small codebook, so the few filters that a vector passes, among
millions, are found without trying them all.  Similar vectors pass common
filters; pairs found that way are checked by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components
from .tables import checkpointed, corpus_table

CODES, CODEWORDS, FILTERS_A_CODE = 3, 2048, 32
LEAST_DIMENSIONS = 8
#: Signs of a vector on 128 random directions; for a cosine of 0.9, 18 differ on average and over 42 practically never.
SKETCH_WORDS, MOST_DIFFERENT = 2, 42


def vector_links(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept): every vector with its links and its group.

    Vectors are linked if their cosine, in double precision, is at least
    ``cosine`` (0.9 or more).  ``n_links`` counts the others linked directly,
    ``component_id`` is the smallest vec_id reachable, and the vector of that
    id is kept.  A vector that is null, zero, or holds a null or non-finite number
    has no links, and neither have vectors of different lengths.

    Equal vectors are one row in all comparisons.  Vectors close to one centre
    must be close enough to each other: such balls are counted, not compared,
    so a dense group doesn't cost its square.  Of pairs at exactly 0.9 about one
    in a hundred shares no filter; closer pairs are found more surely.

    Only ``vec_id`` and ``embedding`` are read.
    """
    given = vectors.selectExpr("vec_id", "cast(embedding AS array<double>) AS embedding")
    usable = F.expr("""vec_id IS NOT NULL AND embedding IS NOT NULL
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity')) AND exists(embedding, x -> x <> 0)""")
    classes = checkpointed(given.where(usable).groupBy("embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("weight")))
    passed = checkpointed(classes.mapInArrow(
        _passed_filters, "id long, filters array<long>, s0 long, s1 long").withColumn("filter", F.explode("filters")).drop("filters"))

    near = F.expr(f"bit_count(a.s0 ^ b.s0) + bit_count(a.s1 ^ b.s1) <= {MOST_DIFFERENT}")
    first = passed.groupBy("filter").agg(F.min_by(F.struct("id", "s0", "s1"), "id").alias("c")).select("filter", "c.*")
    stars = first.alias("a").join(passed.alias("b"), (F.col("a.filter") == F.col("b.filter")) & (F.col("a.id") < F.col("b.id")) & near)
    stars = checkpointed(_cosines(stars.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct(), classes))
    # Two directions within half the angle of a third are within the whole angle of each other.
    half = float(np.sqrt((1 + cosine) / 2)) + 1e-9
    balls = stars.where(f"cosine >= {half}").groupBy("b").agg(F.min("a").alias("ball"))
    placed = checkpointed(classes.select("id", "weight").join(balls, F.col("id") == F.col("b"), "left").select(
        "id", "weight", F.coalesce("ball", "id").alias("ball")))

    member = passed.join(placed.select("id", "ball"), "id")
    apart = (F.col("a.filter") == F.col("b.filter")) & (F.col("a.id") < F.col("b.id")) & (F.col("a.ball") != F.col("b.ball")) & near
    pairs = member.alias("a").join(member.alias("b"), apart).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()
    links = checkpointed(_cosines(pairs, classes).where(f"cosine >= {cosine}").select("a", "b"))

    weights = placed.select(F.col("id").alias("b"), "weight")
    across = links.union(links.select("b", "a")).join(weights, "b").groupBy("a").agg(F.sum("weight").alias("across"))
    inside = placed.groupBy("ball").agg(F.sum("weight").alias("inside"))
    groups = components(links.union(placed.where("id <> ball").select("ball", "id")))
    found = placed.join(inside, "ball").join(across, F.col("id") == F.col("a"), "left").join(
        groups, F.col("id") == F.col("node"), "left").selectExpr(
        "id", "inside - 1 + coalesce(across, 0) AS n_links", "coalesce(component, id) AS component_id")
    found = classes.select("id", "embedding").join(found, "id").drop("id")
    return given.join(found, given["embedding"] == found["embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"))


@cache
def _code(dimensions: int, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """A rotation, two codebooks, and the response that a random vector reaches on FILTERS_A_CODE filters."""
    random = np.random.default_rng([dimensions, number])
    turn = np.linalg.qr(random.normal(size=(dimensions, dimensions)))[0]
    half = dimensions // 2
    books = [random.normal(size=(n, CODEWORDS)) for n in (half, dimensions - half)]
    left, right = (b / np.linalg.norm(b, axis=0) for b in books)
    trial = random.normal(size=(64, dimensions))
    trial /= np.linalg.norm(trial, axis=1)[:, None]
    best = [-np.sort(-x)[:, :256] for x in (trial[:, :half] @ left, trial[:, half:] @ right)]
    sums = np.sort((best[0][:, :, None] + best[1][:, None]).ravel())
    return turn, left, right, float(sums[-64 * FILTERS_A_CODE])


def passed_filters(units: np.ndarray) -> list[np.ndarray]:
    """The filters that each of these unit vectors passes, as numbers."""
    n, dimensions = units.shape
    out: list[list[np.ndarray]] = [[] for _ in range(n)]
    for number in range(CODES):
        turn, left, right, least = _code(dimensions, number)
        turned = units @ turn
        one, two = turned[:, :dimensions // 2] @ left, turned[:, dimensions // 2:] @ right
        for i in range(n):
            a = np.flatnonzero(one[i] >= least - two[i].max())
            b = np.flatnonzero(two[i] >= least - one[i].max())
            x, y = np.nonzero(one[i][a][:, None] + two[i][b] >= least)
            out[i].append(((dimensions * CODES + number) * CODEWORDS + a[x]) * CODEWORDS + b[y])
    return [np.concatenate(x) for x in out]


def _passed_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column("embedding").value_lengths().to_numpy()
        for size in np.unique(sizes):
            same = batch.filter(pa.array(sizes == size))
            units = _units(same.column("embedding").flatten().to_numpy().reshape(-1, size))
            units = np.pad(units, ((0, 0), (0, max(0, LEAST_DIMENSIONS - size))))
            signs = units @ np.random.default_rng(units.shape[1]).normal(size=(units.shape[1], 64 * SKETCH_WORDS)) > 0
            words = np.packbits(signs, axis=1).view(np.int64)
            for lo in range(0, len(units), 256):
                hi = min(lo + 256, len(units))
                yield pa.RecordBatch.from_arrays([
                    same.column("id")[lo:hi], pa.array(passed_filters(units[lo:hi]), pa.list_(pa.int64())),
                    pa.array(words[lo:hi, 0]), pa.array(words[lo:hi, 1])], ["id", "filters", "s0", "s1"])


def _units(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1)[:, None]
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def _cosines(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """(a, b, cosine) of pairs of ids; vectors of different lengths have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("x").value_lengths().to_numpy()
            for size in np.unique(sizes):
                same = batch.filter(pa.array(sizes == size))
                x, y = (_units(same.column(c).flatten().to_numpy().reshape(-1, size)) for c in "xy")
                yield pa.RecordBatch.from_arrays(
                    [same.column("a"), same.column("b"), pa.array(np.einsum("ij,ij->i", x, y))], ["a", "b", "cosine"])

    side = lambda key, name: classes.select(F.col("id").alias(key), F.col("embedding").alias(name))
    both = pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").where("size(x) = size(y)")
    return both.mapInArrow(run, "a long, b long, cosine double")


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.9."""
    return vector_links(corpus_table(spark, folder, "embeddings"))
