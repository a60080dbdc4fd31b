"""A byte-level convolutional network in numpy that tells good text from junk.

Learned filters slide over every byte of a document.  The document is cut
into overlapping chunks; each filter's largest response in a chunk goes through
a small hidden layer, and the chunks' results are averaged into one
probability.  Varied prose drives most filters high somewhere in a chunk;
repetition leaves many of them low, and junk symbols set off their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import corpus_table
from .training_rows import held_out, training_sample
from .words import texts

FILTERS, WIDTH, HIDDEN = 16, 6, 16
CHUNK, STEP = 512, 256
#: At most so many labelled documents of each class are learned from, and chunks of each of them.
TRAINING_ROWS_A_CLASS = 3000
TRAINING_CHUNKS = 4
EPOCHS, BATCH, RATE = 12, 64, 0.01


class Network(NamedTuple):
    """``filters[k]`` has every filter's weight for each value of the k-th byte under it."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray


def score_quality(docs: DataFrame, network: Network) -> DataFrame:
    """(doc_id, score) for every document, from its whole text; a null text counts as empty.

    Only ``doc_id`` and ``text`` are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer(network)
        for batch in batches:
            for block in texts(batch.column("text")):
                scores = [score(block.data[a:b]) for a, b in zip(block.offsets[:-1], block.offsets[1:])]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[block.rows.start:block.rows.stop].cast(pa.int64()),
                    pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def good_documents(docs: DataFrame, network: Network, least: float = 0.5) -> DataFrame:
    """The documents, with all their columns, that score at least so much."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer(network)
        for batch in batches:
            good = [score(block.data[a:b]) >= least for block in texts(batch.column("text"))
                    for a, b in zip(block.offsets[:-1], block.offsets[1:])]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def scorer(network: Network):
    """A function from a text's bytes to its probability of being good."""
    pairs = [(network.filters[k][:, None] + network.filters[k + 1][None]).reshape(65536, FILTERS)
             for k in range(0, WIDTH, 2)]
    section = STEP * 256

    def score(data: np.ndarray) -> float:
        padded = np.concatenate([data, np.zeros(max(WIDTH, CHUNK // 8 - len(data)), np.uint8)])
        both = padded[:-1].astype(np.int32) * 256 + padded[1:]
        n = len(both) - WIDTH + 2
        peaks = []
        for lo in range(0, n, section):
            hi = min(n, lo + section)
            response = pairs[0][both[lo:hi]]
            for k, table in enumerate(pairs[1:], 1):
                response += table[both[lo + 2 * k:hi + 2 * k]]
            peaks.append(np.maximum.reduceat(response, np.arange(0, hi - lo, STEP)))
        peaks = np.concatenate(peaks)
        full = max(1, n // STEP)
        if len(peaks) > full:  # the last step is short: it joins the one before
            peaks[full - 1] = np.maximum(peaks[full - 1], peaks[full])
        chunks = np.maximum(peaks[:full], peaks[np.minimum(np.arange(1, full + 1), full - 1)])
        return float(_sigmoid(_chunk_logits(network, chunks, min(len(data), CHUNK)).mean()))

    return score


def _chunk_logits(network: Network, peaks: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    filled = np.broadcast_to(np.asarray(size, np.float32) / CHUNK, len(peaks))[:, None]
    hidden = np.tanh(np.concatenate([peaks, filled, np.sqrt(filled)], 1) @ network.hidden + network.hidden_bias)
    return hidden @ network.out + network.out_bias


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame, train: str) -> Network:
    """Fits the network to ``labels.quality`` on a bounded sample of the rows for which ``train`` holds.

    Both classes weigh the same.  Without labelled rows every score is near one half.
    """
    chosen = training_sample(labels, "quality", train, TRAINING_ROWS_A_CLASS)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = rows.mapInArrow(_training_chunks, "doc_id long, part int, label int, chunk binary").toPandas()
    found = found.sort_values(["doc_id", "part"])
    return train_network(list(found["chunk"]), found["label"].to_numpy(np.float32))


def _training_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        ids, marks = batch.column("doc_id").to_pylist(), batch.column("label").to_pylist()
        for block in texts(batch.column("text")):
            for i, row in enumerate(block.rows):
                size = int(block.offsets[i + 1] - block.offsets[i])
                random = np.random.default_rng(ids[row] % 2**63)
                starts = np.unique(random.integers(0, max(1, size - CHUNK + 1), TRAINING_CHUNKS))
                for part, start in enumerate(starts):
                    begin = block.offsets[i] + start
                    stop = min(begin + CHUNK, block.offsets[i + 1])
                    out.append((ids[row], part, marks[row], block.data[begin:stop].tobytes()))
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
                ["doc_id", "part", "label", "chunk"])


def train_network(chunks: list[bytes], labels: np.ndarray, seed: int = 0) -> Network:
    """Adam on the cross-entropy of single chunks, each with its document's label."""
    random = np.random.default_rng(seed)
    net = Network(
        random.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
        random.normal(0, 0.2, (FILTERS + 2, HIDDEN)).astype(np.float32), np.zeros(HIDDEN, np.float32),
        random.normal(0, 0.2, HIDDEN).astype(np.float32), np.zeros(1, np.float32))
    if not len(chunks):
        return net
    sizes = np.array([len(c) for c in chunks])
    data = np.zeros((len(chunks), CHUNK + WIDTH), np.uint8)
    for i, chunk in enumerate(chunks):
        data[i, :len(chunk)] = np.frombuffer(chunk, np.uint8)
    positives = max(1.0, float(labels.sum()))
    weights = np.where(labels > 0, len(labels) / (2 * positives), len(labels) / (2 * max(1.0, len(labels) - positives)))
    slopes, squares = [np.zeros_like(p) for p in net], [np.zeros_like(p) for p in net]
    step = 0
    for epoch in range(EPOCHS):
        order = random.permutation(len(chunks))
        for lo in range(0, len(order), BATCH):
            pick = order[lo:lo + BATCH]
            step += 1
            rate = RATE * (1 - epoch / EPOCHS)
            for p, slope, m, v in zip(net, _slopes(net, data[pick], sizes[pick], labels[pick], weights[pick]), slopes, squares):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope * slope - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return net


def _slopes(net: Network, data: np.ndarray, sizes: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    places = CHUNK
    response = net.filters[0][data[:, :places]]
    for k in range(1, WIDTH):
        response += net.filters[k][data[:, k:k + places]]
    short = sizes < CHUNK
    if short.any():
        beyond = np.arange(places)[None] > np.maximum(sizes, CHUNK // 8)[:, None]
        response[beyond] = -1e9
    best = response.argmax(1)
    peaks = np.take_along_axis(response, best[:, None], 1)[:, 0]
    filled = (np.minimum(sizes, CHUNK) / CHUNK).astype(np.float32)[:, None]
    given = np.concatenate([peaks, filled, np.sqrt(filled)], 1)
    hidden = np.tanh(given @ net.hidden + net.hidden_bias)
    error = ((_sigmoid(hidden @ net.out + net.out_bias) - labels) * weights / len(labels)).astype(np.float32)
    back = error[:, None] * net.out * (1 - hidden**2)
    to_peaks = (back @ net.hidden.T)[:, :FILTERS]
    filters = np.zeros_like(net.filters)
    rows, columns = np.arange(len(data))[:, None], np.arange(FILTERS)[None]
    for k in range(WIDTH):
        np.add.at(filters[k], (data[rows, best + k], np.broadcast_to(columns, best.shape)), to_peaks)
    return [filters + 1e-5 * net.filters, given.T @ back, back.sum(0), hidden.T @ error, error.sum(keepdims=True)]


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labelled ones."""
    docs = corpus_table(spark, folder, "documents")
    unseen = held_out(4, 2)
    network = fit_quality(docs, corpus_table(spark, folder, "labels"), f"NOT {unseen}")
    return score_quality(docs, network).selectExpr(
        "doc_id", f"{unseen} AS held_out", "score", "cast(score >= 0.7 AS int) AS predicted")
