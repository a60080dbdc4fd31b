"""Quality rules on how well a text compresses, beside a few counts of its words and lines.

Natural text of a given length compresses to within a narrow band.  Text far
below it repeats itself; text far above it is noise, such as encoded data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from .tables import corpus_table
from .words import Texts, mixed, shingles, split_words, texts, word_hashes

#: Up to so many bytes: the least and most compressed bytes per byte of a whole text.
WHOLE_BANDS = ((256, 0.20, 2.00), (1024, 0.28, 0.95), (8192, 0.25, 0.85), (float("inf"), 0.18, 0.80))
#: The same for one chunk of CHUNK_BYTES; so large a part of the chunks may lie outside.
CHUNK_BYTES = 4096
CHUNK_BAND = (0.18, 0.85)
MAX_ODD_CHUNKS = 0.25
LEVEL = 3
SYMBOLS = b"#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compression_verdicts(docs: DataFrame) -> DataFrame:
    """(doc_id, five counts, base_failed, whole_ratio, odd_chunks, kept) for every document.

    * ``n_words`` and ``word_chars``: words, and the characters in them;
    * ``n_symbols``: characters that are one of ``#*$%&|<>``;
    * ``n_dup_lines``: lines with a word that equal an earlier line;
    * ``n_repeat_words``: words within three-word windows that occur more than once;
    * ``base_failed``: fewer than 50 words, or more than half of them repeated so;
    * ``whole_ratio``: compressed bytes per byte of the whole text;
    * ``odd_chunks``: the part of its chunks outside their band; the last one ends with
      the text and may overlap the one before, a text shorter than a chunk has none.

    ``kept`` means that neither the counts nor the compression speak against
    the text.  A null or empty text has zeros, a ratio of 0, and fails.  Only
    ``doc_id`` and ``text`` are read.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _verdicts, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
        + ", base_failed boolean, whole_ratio double, odd_chunks double, kept boolean")


def _verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    for batch in batches:
        for block in texts(batch.column("text")):
            counts = text_counts(block)
            failed = (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])
            ratios = np.array([_ratios(block.text(i), compressor) for i in range(len(block.rows))])
            sizes = np.diff(block.offsets)
            band = np.array(WHOLE_BANDS)[np.searchsorted([b[0] for b in WHOLE_BANDS], sizes)]
            natural = (ratios[:, 0] >= band[:, 1]) & (ratios[:, 0] <= band[:, 2]) & (ratios[:, 1] <= MAX_ODD_CHUNKS)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id")[block.rows.start:block.rows.stop].cast(pa.int64()),
                *(pa.array(counts[c].astype(np.int64)) for c in COUNTS), pa.array(failed),
                pa.array(ratios[:, 0]), pa.array(ratios[:, 1]), pa.array(natural & ~failed),
            ], ["doc_id", *COUNTS, "base_failed", "whole_ratio", "odd_chunks", "kept"])


def _ratios(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float]:
    whole = len(compressor.compress(text)) / len(text) if text else 0.0
    full = [*range(0, len(text) - CHUNK_BYTES + 1, CHUNK_BYTES)]
    if full and len(text) % CHUNK_BYTES:
        full.append(len(text) - CHUNK_BYTES)
    chunks = [len(compressor.compress(text[i:i + CHUNK_BYTES])) / CHUNK_BYTES for i in full]
    return whole, sum(not CHUNK_BAND[0] <= r <= CHUNK_BAND[1] for r in chunks) / max(1, len(chunks))


def text_counts(block: Texts) -> dict[str, np.ndarray]:
    """The counts named in COUNTS, per text."""
    data, words = block.data, split_words(block)
    per_row = lambda mask: np.diff(np.append(0, np.cumsum(mask))[block.offsets])
    solid = np.zeros(len(data) + 1, np.int8)
    np.add.at(solid, words.starts, 1)
    np.add.at(solid, words.ends, -1)
    in_word = np.cumsum(solid[:-1], dtype=np.int8).astype(bool)
    n_words = np.diff(words.first)
    return {
        "n_words": n_words,
        "word_chars": per_row(in_word & ((data & 0xC0) != 0x80)),
        "n_symbols": per_row(np.isin(data, np.frombuffer(SYMBOLS, np.uint8))),
        "n_dup_lines": _repeated_lines(block, words.starts),
        "n_repeat_words": _repeated_words(word_hashes(data, words.starts, words.ends), words.first),
    }


def _seen_before(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: whether its row holds an equal one before it, and whether one at all."""
    keys = mixed(hashes + mixed(rows.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    equal = keys[order][1:] == keys[order][:-1]
    before, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:]] = equal
    any_[order[1:]] = equal
    any_[order[:-1]] |= equal
    return before, any_


def _repeated_lines(block: Texts, word_starts: np.ndarray) -> np.ndarray:
    if not len(block.data):
        return np.zeros(len(block.rows), np.int64)
    breaks = np.flatnonzero(block.data == 0x0A)
    starts = np.union1d(breaks + 1, block.offsets[:-1])
    starts = starts[starts < len(block.data)]
    ends = np.append(starts[1:], len(block.data))
    ends = ends - (block.data[ends - 1] == 0x0A)
    worded = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends = starts[worded], ends[worded]
    rows = np.searchsorted(block.offsets, starts, "right") - 1
    before, _ = _seen_before(rows, word_hashes(block.data, starts, ends))
    return np.bincount(rows[before], minlength=len(block.rows))


def _repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = np.flatnonzero(rows[2:] == rows[:-2])
    _, again = _seen_before(rows[inside], shingles(hashes, 3)[inside])
    covered = np.zeros(len(rows), bool)
    for k in range(3):
        covered[inside[again] + k] = True
    return np.bincount(rows[covered], minlength=len(first) - 1)


def compression_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and compression verdicts of all documents."""
    return compression_verdicts(corpus_table(spark, folder, "documents"))
