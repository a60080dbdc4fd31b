"""Compressing vectors to a few bytes: one codebook entry for each part of a vector.

The codebooks are fitted by Lloyd's rounds over trees.  The parts of each block of
vectors are sorted into a tree once; the entries get a new one every round.  A pair
of a node with parts and a node with entries is dropped when the boxes around them
show that every part is nearer to another entry.  Where one entry is left, the whole
node is assigned with its running totals; what stays uncertain down to the leaves is
measured part by part.  All values are integers, so results don't depend on how the
rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import broadcast_if_small, checkpointed, corpus_table

SCALE = 1024
LEAF_PARTS = 32


def compressed(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4,
               vector: str = "embedding", columns: tuple[str, str] = ("vec_id", "label")) -> tuple[DataFrame, np.ndarray]:
    """((columns, code, error) for each vector, codebooks): ``code`` holds one byte for each part.

    Components become ``floor(1024 * x)``.  Each codebook starts as the parts of the
    vectors with the smallest ids; a round assigns every part to the nearest entry, the
    first of equally near ones, and moves each used entry to the floor of its parts' mean.
    ``error`` is the squared distance from the vector to what its code stands for.

    Left out are vectors that are null, hold a null or non-finite component, aren't as
    long as the one with the smallest id, or are too large for exact sums (components
    of 2**20 over the root of the length, 131,072 for 64).  Repeated rows count each time,
    a null id comes last.  An empty table gives no rows and empty codebooks.
    """
    whole = vectors.select(*columns, F.transform(vector, lambda x: x.cast("double")).alias("values")).where(
        f"values IS NOT NULL AND NOT exists(values, x -> x IS NULL OR isnan(x) OR abs(x) >= {2**20} / sqrt(size(values)))")
    whole = whole.withColumn("values", F.transform("values", lambda x: F.floor(x * SCALE).cast("int")))
    first = whole.orderBy(F.col(columns[0]).asc_nulls_last(), "values").limit(entries).select("values").toArrow()["values"].to_pylist()
    width = len(first[0]) if first else parts
    if width == 0 or width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    starts = np.array([v for v in first if len(v) == width], np.int64).reshape(-1, parts, width // parts)
    books = starts.transpose(1, 0, 2)

    types = dict(whole.dtypes)
    lists = ", ".join(f"`{c}` array<{types[c]}>" for c in columns)
    blocks = checkpointed(whole.where(f"size(values) = {width}").mapInArrow(
        _blocks(parts, columns), f"{lists}, places binary, points binary"))
    for _ in range(rounds):
        books = _moved(blocks, books)
    coded = blocks.mapInArrow(_codes(books, columns), ", ".join(
        [*(f"`{c}` {types[c]}" for c in columns), "code binary", "error long"]))
    return coded, books


def _blocks(parts: int, columns: tuple[str, ...]):
    """One row for each batch of vectors, with the parts of every position in the order of their tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            values = batch.column("values").flatten().to_numpy().astype(np.int32).reshape(len(batch), parts, -1)
            places = np.stack([tree_order(values[:, k], LEAF_PARTS) for k in range(parts)]).astype(np.int32)
            points = np.stack([values[places[k], k] for k in range(parts)])
            ends = pa.array([0, len(batch)], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(pa.ListArray.from_arrays(ends, batch.column(c)) for c in columns), pa.array([places.tobytes()]), pa.array([points.tobytes()])],
                [*columns, "places", "points"])

    return run


def _cuts(n: int, level: int) -> np.ndarray:
    """Where the nodes of a level begin, and where the last one ends."""
    return np.arange((1 << level) + 1) * n >> level


def _depth(n: int, leaf: int) -> int:
    return max(0, -(-n // leaf) - 1).bit_length()


def tree_order(points: np.ndarray, leaf: int) -> np.ndarray:
    """The order in which every node's points are halved along the node's widest side."""
    order = np.arange(len(points))
    for level in range(_depth(len(points), leaf)):
        cuts = _cuts(len(points), level)
        low, high = _boxes(points[order], cuts)
        node = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
        side = np.argmax(high - low, 1)[node]
        order = order[np.lexsort((points[order, side], node))]
    return order


def _boxes(points: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and largest coordinates of each node; nodes without points get any."""
    starts = np.minimum(cuts[:-1], len(points) - 1)
    return np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts)


def nearest_entries(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(entry, sums, counts): the nearest entry of each point, and the total and number of each entry's points.

    Points must be in tree order.  Both trees are descended together, the entries' twice as fast.
    """
    n, points = len(points), points.astype(np.int64)
    order = tree_order(book, 1)
    sorted_book, totals = book[order], np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points, 0)])
    nearest, sums, counts = np.empty(n, np.int64), np.zeros_like(book), np.zeros(len(book), np.int64)
    bottom, single = _depth(n, LEAF_PARTS), _depth(len(book), 1)
    level = depth = 0
    node, group = np.zeros(1, np.int64), np.zeros(1, np.int64)
    while True:
        cuts, groups = _cuts(n, level), _cuts(len(book), depth)
        some = groups[group] < groups[group + 1]
        node, group = node[some], group[some]
        (low, high), (least, most) = _boxes(points, cuts), _boxes(sorted_book, groups)
        gap = np.maximum(np.maximum(low[node] - most[group], least[group] - high[node]), 0)
        reach = np.maximum(high[node] - least[group], most[group] - low[node])
        begins = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        bound = np.minimum.reduceat((reach * reach).sum(1), begins)
        near = (gap * gap).sum(1) <= np.repeat(bound, np.diff(np.append(begins, len(node))))
        node, group = node[near], group[near]
        if depth == single:
            alone = np.bincount(node, minlength=len(cuts) - 1)[node] == 1
            for lo, hi, entry in zip(cuts[node[alone]], cuts[node[alone] + 1], order[groups[group[alone]]]):
                nearest[lo:hi] = entry
                sums[entry] += totals[hi] - totals[lo]
                counts[entry] += hi - lo
            node, group = node[~alone], group[~alone]
            if level == bottom or not len(node):
                break
        if level < bottom:
            node, group, level = np.append(2 * node, 2 * node + 1), np.append(group, group), level + 1
        for _ in range(min(2, single - depth)):
            node, group, depth = np.append(node, node), np.append(2 * group, 2 * group + 1), depth + 1
        turn = np.argsort(node, kind="stable")
        node, group = node[turn], group[turn]

    squares = (book * book).sum(1)
    begins = np.flatnonzero(np.append(True, node[1:] != node[:-1])) if len(node) else []
    for lo, hi in zip(begins, np.append(begins[1:], len(node))):
        a, b = cuts[node[lo]], cuts[node[lo] + 1]
        left = np.sort(order[groups[group[lo:hi]]])
        found = left[np.argmin(squares[left] - 2 * (points[a:b] @ book[left].T), 1)]
        nearest[a:b] = found
        np.add.at(sums, found, points[a:b])
        counts += np.bincount(found, minlength=len(book))
    return nearest, sums, counts


def _points(row: pa.Scalar, books: np.ndarray) -> np.ndarray:
    return np.frombuffer(row.as_buffer(), np.int32).reshape(len(books), -1, books.shape[2])


def _moved(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one more round; only sums for each entry reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for row in batch.column("points"):
                for k, points in enumerate(_points(row, books)):
                    _, more, n = nearest_entries(points, books[k])
                    sums[k] += more
                    counts[k] += n
        flat = np.concatenate([sums, counts[:, :, None]], 2).ravel()
        used = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[used])], ["place", "total"])

    found = blocks.select("points").mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    flat = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
    flat.reshape(-1)[found["place"].to_numpy()] = found["total"].to_numpy()
    counts = flat[:, :, -1:]
    return np.where(counts > 0, flat[:, :, :-1] // np.maximum(counts, 1), books)


def _codes(books: np.ndarray, columns: tuple[str, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                points = _points(batch.column("points")[i], books)
                places = np.frombuffer(batch.column("places")[i].as_buffer(), np.int32).reshape(len(books), -1)
                codes, error = np.empty(places.shape[::-1], np.uint8), np.zeros(places.shape[1], np.int64)
                for k, book in enumerate(books):
                    nearest, _, _ = nearest_entries(points[k], book)
                    codes[places[k], k] = nearest
                    error[places[k]] += ((points[k] - book[nearest]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c)[i].values for c in columns), pa.array(list(map(bytes, codes)), pa.binary()), pa.array(error)],
                    [*columns, "code", "error"])

    return run


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding, with the errors of all that share its label."""
    coded, books = compressed(corpus_table(spark, folder, "embeddings"))
    coded = checkpointed(coded)
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(broadcast_if_small(labels), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
