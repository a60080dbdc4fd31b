"""Packing tokenized documents into few full sequences by fitted length patterns.

Only the histogram of lengths reaches the driver, and it has one row for each
possible length.  Patterns of two to four lengths that fill a sequence are
enumerated, non-negative least squares finds how often each should be used,
and what the rounded counts leave over is packed best-fit.  The result is a
small table of slots; each document takes the slot of its number among the
documents of the same length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import checkpointed, corpus_table, numbered
from .tokens import word_encoder
from .words import texts

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
FIT_STEPS = 60
#: For the longest length of a pattern, so many second lengths are tried, spread over the range.
SECOND_LENGTHS = 8


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): every document's ids and an end mark, cut only beyond ``capacity``.

    A null text is an empty one and has just the end mark.  Only ``doc_id``
    and ``text`` are read.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer_path)
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for block in texts(batch.column("text")):
                out = []
                for i, row in enumerate(block.rows):
                    tokens = encode(block.text(i)) + end
                    for piece, at in enumerate(range(0, len(tokens), 4 * capacity)):
                        part = tokens[at:at + 4 * capacity]
                        out.append((ids[row], piece, at // 4, len(part) // 4, zlib.crc32(part)))
                kinds = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), kinds)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def packed(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset``: each piece's sequence and its place there, without gaps.

    Repeated pieces are packed once for each repeat.
    """
    order = ["doc_id", "piece", "start", "ids_crc32"]
    pieces = pieces.groupBy(*order, "length").agg(F.count("*").alias("_copies")).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).drop("_copies")
    pieces = checkpointed(pieces)
    histogram = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    slots = pieces.sparkSession.createDataFrame(
        slot_table(pack_histogram(histogram, capacity)),
        "_length long, _from long, _to long, _sequence long, offset long")
    ranked = numbered(pieces, "length", [*order, "_copy"])
    fits = (F.col("length") == F.col("_length")) & (F.col("rank") >= F.col("_from")) & (F.col("rank") < F.col("_to"))
    # One row for each run of equal slots: a few for each of the possible lengths.
    return ranked.join(F.broadcast(slots), fits).withColumn(
        "sequence_id", F.col("_sequence") + F.col("rank") - F.col("_from")).select(*order[:3], "length", "ids_crc32", "sequence_id", "offset")


def slot_table(patterns: Counter) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, end rank, first sequence, offset) for each place in each pattern."""
    taken, rows, sequence = Counter(), [], 0
    for pattern, times in patterns.items():
        offset = 0
        for length in pattern:
            rows.append((length, taken[length], taken[length] + times, sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return rows


def pack_histogram(histogram: dict[int, int], capacity: int) -> Counter:
    """How often to use each pattern, a tuple of lengths, so that every length is used up."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    chosen: Counter = Counter()
    patterns = _full_patterns(left, capacity)
    if len(patterns):
        times = _fit(patterns, left)
        for i in np.argsort(-times, kind="stable"):
            pattern = tuple(int(x) for x in patterns[i] if x)
            need = Counter(pattern)
            # With few pieces of each length most fitted counts are below 1; such patterns are used once while their pieces last.
            k = min(max(1, int(times[i])), *(int(left[x]) // n for x, n in need.items()))
            if k:
                chosen[tuple(sorted(pattern, reverse=True))] += k
                for x, n in need.items():
                    left[x] -= k * n
    chosen.update(_best_fit(left, capacity))
    return chosen


def _full_patterns(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Rows of up to four present lengths that fill a sequence exactly; 0 means none."""
    present = np.flatnonzero(counts[1:]) + 1
    if not len(present):
        return np.zeros((0, 4), np.int64)
    has = counts > 0
    pairs = present[(present < capacity) & (2 * present >= capacity)]
    pairs = pairs[has[capacity - pairs]]
    found = [np.stack([pairs, capacity - pairs, 0 * pairs, 0 * pairs], 1)]
    second = np.unique(present[np.linspace(0, len(present) - 1, SECOND_LENGTHS * 4).astype(int)])
    a, b = (x.ravel() for x in np.meshgrid(present, second, indexing="ij"))
    rest = capacity - a - b
    three = (rest > 0) & has[np.maximum(rest, 0)]
    found.append(np.stack([a[three], b[three], rest[three], 0 * rest[three]], 1))
    small = second[:SECOND_LENGTHS]
    a, b, c = (x.ravel() for x in np.meshgrid(present, small, small, indexing="ij"))
    rest = capacity - a - b - c
    four = (b <= c) & (rest > 0) & has[np.maximum(rest, 0)]
    found.append(np.stack([a[four], b[four], c[four], rest[four]], 1))
    return np.unique(np.sort(np.concatenate(found), 1)[:, ::-1], axis=0)


def _fit(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative least squares of pattern counts against the histogram, by multiplicative steps."""
    real = patterns > 0
    spread = lambda x: np.bincount(patterns.ravel(), (x[:, None] * real).ravel(), len(counts))
    gather = lambda h: (h[patterns] * real).sum(1)
    goal = gather(counts.astype(float))
    times = np.full(len(patterns), counts.sum() / (4.0 * len(patterns)))
    for _ in range(FIT_STEPS):
        times *= goal / np.maximum(gather(spread(times)), 1e-12)
    return times


def _best_fit(left: np.ndarray, capacity: int) -> Counter:
    """Longest first, each into the fullest sequences that still hold it; equal ones together."""
    open_: dict[int, Counter] = {capacity: Counter()}
    rooms = np.zeros(capacity + 1, bool)
    for length in np.flatnonzero(left)[::-1]:
        length, count = int(length), int(left[length])
        while count:
            fitting = np.flatnonzero(rooms[length:])
            if len(fitting):
                room = length + int(fitting[0])
                pattern, there = open_[room].popitem()
                k = min(count, there)
                if there > k:
                    open_[room][pattern] = there - k
                if not open_[room]:
                    rooms[room] = False
            else:
                each = capacity // length
                room, pattern = capacity, ()
                k = count
                if each > 1 and count >= each:
                    k = count // each
                    pattern, room = (length,) * (each - 1), capacity - length * (each - 1)
                    count -= k * (each - 1)
            open_.setdefault(room - length, Counter())[(*pattern, length)] += k
            rooms[room - length] = True
            count -= k
    packed_: Counter = Counter()
    for patterns in open_.values():
        packed_.update(patterns)
    return packed_


def packed_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All documents in sequences of 4096 tokens; the tokenizer's folder defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed(token_pieces(corpus_table(spark, folder, "documents"), path))
