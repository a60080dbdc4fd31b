"""Removing lines and passages that recur across documents.

A line ends with a line break; a long sentence inside one counts as a line of its
own.  Lines are found with a tree of templates of a fixed depth: its first level is
the number of words, the next ones are the leading words.  In a leaf, variable fields
are generalised: words with digits always, and one third of the rest of a longer line.
Passages are found by runs of RUN_WORDS words, wherever in a line they begin.  What
enough documents share is boilerplate or copied; it stays only in the document with the
smallest id.  Shorter sentences inside a line never go by themselves, as people write
the same ones again and again.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import checkpointed, corpus_table
from .words import IS_SPACE, Texts, Words, mixed, power_tables, split_words, texts, word_hashes

LEADING_WORDS = 3
#: Shorter lines recur by chance; a third may vary only in lines of at least GENERAL_WORDS.
MIN_WORDS, GENERAL_WORDS = 5, 12
#: Runs of so many words, and lines as long, count as copied from two documents on.
RUN_WORDS = 16
#: How many documents must share a long line or run, another line, and one under MIN_WORDS.
LONG_DOCUMENTS, MIN_DOCUMENTS, SHORT_DOCUMENTS = 2, 3, 30
#: Lines under MIN_WORDS must also be in one of so many documents, however large the corpus.
SHORT_ONE_IN = 1000
#: A document of which one other holds this part is a copy, which is for document-level removal to judge.
#: With a part p in common, two documents have a similarity of p / (2 - p), here 0.8.
COPIED = 0.89
#: Texts are worked on in blocks of about so many bytes, which bounds a worker's memory.
BLOCK_BYTES = 1 << 19
#: Batches are cut into so many rows first, as some steps copy all texts at hand.
BATCH_ROWS = 1000
#: Bitmaps have 16 bits for each entry, within these bounds; a false mark only costs time.
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 30

_DIGIT = np.uint64(0xD1617)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: The lowest bits of a key tell which number of documents it needs.
_LONG, _LINE, _SHORT = (np.uint64(k) for k in range(3))
_NEED = np.uint64(3)
_NO_RUN = np.uint64(2**64 - 1)


class Lines(NamedTuple):
    """The row, first word, word behind the last one, and key of lines and runs; a longer line has several keys."""

    row: np.ndarray
    begin: np.ndarray
    stop: np.ndarray
    key: np.ndarray


def _words(block: Texts) -> Words:
    """The block's words; in scripts without spaces each character is one."""
    words, data = split_words(block), block.data
    long = np.flatnonzero(data >= 0xE0)
    lead, after = data[long], data[np.minimum(long + 1, len(data) - 1)]
    wide = long[
        ((lead >= 0xE3) & (lead <= 0xE9)) | ((lead == 0xEF) & (after >= 0xBC)) | ((lead == 0xE0) & (after >= 0xB8) & (after <= 0xBB))
        | ((lead == 0xE1) & ((after == 0x80) | (after == 0x81) | (after == 0x9E) | (after == 0x9F)))]
    if not len(wide):
        return words
    behind = wide[wide + 3 < len(data)] + 3
    starts = np.union1d(words.starts, np.append(wide, behind[~IS_SPACE[data[behind]]]))
    ends = words.ends[np.searchsorted(words.starts, starts, "right") - 1]
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


def _prefix_sums(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the hashes before each word, weighted by its place, and what takes a first word's weight out again."""
    up, down = power_tables(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:len(hashes)], out=sums[1:])
    return sums, down[:len(sums)]


def _lines(block: Texts, words: Words, hashes: np.ndarray) -> Lines:
    """Lines between line breaks and long sentences, with one key for each way to generalise them."""
    data, n = block.data, len(words.starts)
    breaks, last = np.zeros(n, bool), np.isin(data[words.ends - 1], np.frombuffer(b".!?", np.uint8))
    wide = np.flatnonzero(words.ends - words.starts == 3)
    marks = [int.from_bytes(c.encode()) for c in "。！？"]
    last[wide] |= np.isin(sum(data[words.starts[wide] + k].astype(np.int64) << (16 - 8 * k) for k in range(3)), marks)
    before = np.searchsorted(words.starts, np.flatnonzero(data == 0x0A))
    breaks[before[before > 0] - 1] = True
    breaks[words.first[1:][words.first[1:] > 0] - 1] = True
    stop, sentence = np.flatnonzero(breaks) + 1, np.flatnonzero(breaks | last) + 1
    begin, opening = np.append(0, stop[:-1]), np.append(0, sentence[:-1])
    line = np.searchsorted(stop, sentence)
    inner = (sentence - opening >= RUN_WORDS) & ((begin[line] < opening) | (sentence < stop[line]))
    begin, stop = np.append(begin, opening[inner]), np.append(stop, sentence[inner])
    size = stop - begin

    hashes = hashes.copy()
    hashes[np.searchsorted(words.starts, np.flatnonzero(data - np.uint8(0x30) < 10), "right") - 1] = _DIGIT
    sums, down = _prefix_sums(hashes)

    need = np.where(size >= RUN_WORDS, _LONG, np.where(size >= MIN_WORDS, _LINE, _SHORT))
    salt = size.astype(np.uint64) * _STEP
    whole = (sums[stop] - sums[begin]) * down[begin]
    row = np.searchsorted(words.first, begin, "right") - 1
    found = [Lines(row, begin, stop, mixed(whole + salt) & ~_NEED | need)]
    some = np.flatnonzero(size >= GENERAL_WORDS)
    row, begin, stop, whole, salt, rest = row[some], begin[some], stop[some], whole[some], salt[some], size[some] - LEADING_WORDS
    for third in range(3):
        lo, hi = (begin + LEADING_WORDS + rest * k // 3 for k in (third, third + 1))
        general = whole - (sums[hi] - sums[lo]) * down[begin] + salt + np.uint64(third + 1)
        found.append(Lines(row, begin, stop, mixed(general) & ~_NEED | _LINE))
    return Lines(*map(np.concatenate, zip(*found)))


def _runs(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The key of the run that begins with each word, and which runs are marks.

    The smallest of any RUN_WORDS successive keys is a mark, so texts that share
    twice as many words share a mark, whatever stands around them.
    """
    runs = np.full(len(hashes), _NO_RUN)
    sums, down = _prefix_sums(hashes)
    found = mixed((sums[RUN_WORDS:] - sums[:-RUN_WORDS]) * down[:-RUN_WORDS]) & ~_NEED | _LONG
    runs[:len(found)] = found
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(hashes))
    runs[left < RUN_WORDS] = _NO_RUN
    # With none before and behind them, the texts at either end of a block have the same marks as others.
    none = np.full(RUN_WORDS, _NO_RUN)
    least = np.concatenate([none, runs, none])
    step = 1
    while step < RUN_WORDS:
        least[:-step] = np.minimum(least[:-step], least[step:])
        step *= 2
    most, step = least, 1
    while step < RUN_WORDS:
        most[step:] = np.maximum(most[step:], most[:-step])
        step *= 2
    return runs, np.flatnonzero((most[RUN_WORDS:-RUN_WORDS] == runs) & (runs != _NO_RUN))


def _around(words: Words, hashes: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Short hashes of the words before and after each run, nearest first; 0 beyond the text.

    There are as many as may lie between the end of a passage and its nearest mark.
    """
    reach = np.arange(1, RUN_WORDS)
    at = runs[:, None] + np.concatenate([-reach, RUN_WORDS - 1 + reach])
    row = np.searchsorted(words.first, runs, "right")
    inside = (at >= words.first[row - 1][:, None]) & (at < words.first[row][:, None])
    short = np.maximum(hashes >> np.uint64(48), np.uint64(1)).astype(np.uint16)
    return np.where(inside, short[np.clip(at, 0, len(short) - 1)], np.uint16(0))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), BATCH_ROWS):
            yield batch.slice(start, BATCH_ROWS)


def _keyed(column: pa.Array) -> Iterator[tuple[Texts, Words, Lines]]:
    """The lines and marks of all texts."""
    for block in texts(column, BLOCK_BYTES):
        words = _words(block)
        if len(words.starts):
            hashes = word_hashes(block.data, words.starts, words.ends, fold_case=True)
            runs, marks = _runs(words, hashes)
            found = Lines(np.searchsorted(words.first, marks, "right") - 1, marks, marks + RUN_WORDS, runs[marks])
            yield block, words, Lines(*map(np.concatenate, zip(_lines(block, words, hashes), found)))


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        for block, _, lines in _keyed(batch.column("text")):
            _, once = np.unique(lines.key ^ mixed(lines.row.astype(np.uint64) + _STEP), return_index=True)
            once.sort()
            rows = pa.array(lines.row[once] + block.rows.start)
            yield pa.RecordBatch.from_arrays([pa.array(lines.key[once].view(np.int64)), batch.column("doc_id").take(rows)], ["key", "doc_id"])


def _shared(docs: DataFrame, min_documents: int) -> DataFrame:
    """(key, first): the keys that enough documents have, and the first of them; rows that share an id count each."""
    long, short = min(LONG_DOCUMENTS, min_documents), max(SHORT_DOCUMENTS, min_documents, docs.count() // SHORT_ONE_IN)
    enough = f"n >= CASE key & 3 WHEN {_LONG} THEN {long} WHEN {_LINE} THEN {min_documents} ELSE {short} END"
    counts = docs.mapInArrow(_keys, "key long, doc_id long").groupBy("key").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("first"))
    return checkpointed(counts.where(enough).select("key", "first"), free_shuffles=True)


def _bitmap(numbers: DataFrame, entries: int) -> np.ndarray:
    """A bitmap, as 64-bit words, with the bits of all numbers in the only column set."""
    bits = min(max(1 << (16 * entries).bit_length(), LEAST_BITS), MOST_BITS)
    bit = f"(shiftright(number, 2) & {bits - 1})"
    # At most one row for each word of the bitmap, however many numbers there are.
    words = numbers.toDF("number").groupBy(F.expr(f"cast({bit} >> 6 AS int)").alias("word")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast({bit} & 63 AS int)))").alias("bits")).toArrow()
    bitmap = np.zeros(bits // 64, np.int64)
    bitmap[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return bitmap.view(np.uint64)


def _marked(bitmap: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Which of the numbers may be in the bitmap."""
    bit = (numbers >> np.uint64(2)) & np.uint64(64 * len(bitmap) - 1)
    return ((bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1)).astype(bool)


def _repeats(bitmap):
    """Where documents have lines and runs that are shared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            for block, words, lines in _keyed(batch.column("text")):
                row, begin, stop, key = (x[_marked(bitmap.value, lines.key)] for x in lines)
                rows, offset = pa.array(row + block.rows.start), block.offsets[row]
                places = (words.starts[begin] - offset) << 32 | (words.ends[stop - 1] - offset)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(rows) for c in ("doc_id", "digest")), pa.array(places), pa.array(key.view(np.int64))],
                    ["doc_id", "digest", "place", "key"])

    return run


def _surroundings(firsts, pairs):
    """The words around shared runs in the first document that has them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            ids = batch.column("doc_id").to_numpy().view(np.uint64)
            some = np.flatnonzero(_marked(firsts.value, ids << np.uint64(2)))
            ids = ids[some]
            for block in texts(batch.column("text").take(pa.array(some)), BLOCK_BYTES):
                words = _words(block)
                hashes = word_hashes(block.data, words.starts, words.ends, fold_case=True)
                runs, marks = _runs(words, hashes)
                of = ids[np.searchsorted(words.first, marks, "right") - 1 + block.rows.start]
                wanted = _marked(pairs.value, runs[marks] ^ (of << np.uint64(2)))
                marks, of = marks[wanted], of[wanted]
                around = _around(words, hashes, marks)
                cuts = (np.arange(len(marks) + 1) * around[:1].nbytes).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(runs[marks].view(np.int64)), pa.array(of.view(np.int64)),
                    pa.Array.from_buffers(pa.binary(), len(marks), [None, pa.py_buffer(cuts), pa.py_buffer(around.tobytes())]),
                ], ["key", "first", "around"])

    return run


def recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(doc_id, digest, spans): where a document has text to remove, the first document that has it, and the words around it there.

    ``digest`` is the text's ``xxhash64``, as several texts may share an id.  A span's
    place is its start in bytes times 2**32 plus its end; spans may overlap.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("digest")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    shared, send = _shared(docs.select("doc_id", "text"), min_documents), docs.sparkSession.sparkContext.broadcast
    entries, runs = shared.count(), shared.where(f"key & 3 = {_LONG}")
    repeats = docs.mapInArrow(_repeats(send(_bitmap(shared.select("key"), entries))), "doc_id long, digest long, place long, key long")
    firsts = send(_bitmap(runs.selectExpr("shiftleft(first, 2)").distinct(), entries))
    pairs = send(_bitmap(runs.selectExpr("key ^ shiftleft(first, 2)"), entries))
    around = docs.select("doc_id", "text").mapInArrow(_surroundings(firsts, pairs), "key long, first long, around binary")
    # The first document may hold a run twice; either place will do, so long as it is one.
    found = shared.join(around.groupBy("key", "first").agg(F.min("around").alias("around")), ["key", "first"], "left")
    return repeats.join(found, "key").where("doc_id > first").groupBy("doc_id", "digest").agg(
        F.collect_list(F.struct("place", "first", "around")).alias("spans"))


def without_recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The documents, with all their columns, without lines whose template ``min_documents`` or more share.

    Long lines and passages go from LONG_DOCUMENTS on, lines of few words from
    SHORT_DOCUMENTS on, if they are also in one of SHORT_ONE_IN documents.  Adds
    ``dropped_lines``, the number of places where something was removed, and
    ``dropped_words``; columns of these names are replaced.

    A copy of one other document is left whole, and so is a document with a null id or
    text.  Documents that share an id keep what only they have in common, whether their
    texts are equal or not.  What stands between two removed lines stays, line breaks
    and spaces included.
    """
    names = [c for c in docs.columns if c.lower() not in ("dropped_lines", "dropped_words")]
    spans = recurring_lines(docs, min_documents).toDF("_id", "_digest", "_spans")
    same = (docs["doc_id"] == spans["_id"]) & (F.xxhash64(docs["text"]) == spans["_digest"])
    joined = docs.join(spans, same, "left").select(*(docs[c] for c in names), spans["_spans"])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(names).schema)
    return joined.mapInArrow(_cut(names), f"{schema}, dropped_lines long, dropped_words long")


def _joined(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches that overlapping spans cover."""
    places = np.unique(places)
    start, end = places >> 32, np.maximum.accumulate(places & 0xFFFFFFFF)
    new = np.append(True, start[1:] >= end[:-1])
    return start[new], end[np.append(new[1:], True)]


def _is_copy(letters: np.ndarray, places: np.ndarray, first: np.ndarray, least: float) -> bool:
    """Whether a single other document holds so many of the text's characters, given their number before each byte."""
    ids, which = np.unique(first, return_inverse=True)
    most = np.argmax(np.bincount(which, (places & 0xFFFFFFFF) - (places >> 32)))
    start, end = _joined(places[first == ids[most]])
    return (letters[end] - letters[start]).sum() >= least


class _Removal(NamedTuple):
    """What to take out of a text: where each stretch starts and ends, and how many words they have."""

    text: bytes
    start: np.ndarray
    end: np.ndarray
    words: int


def _removals(column: pa.Array, spans: pa.Array) -> Iterator[_Removal | None]:
    """What goes from each text, None if it is a copy; runs reach as far as the first document has the same words."""
    for block in texts(column, BLOCK_BYTES):
        words = _words(block)
        hashes = word_hashes(block.data, words.starts, words.ends, fold_case=True)
        here = spans.take(pa.array(np.arange(block.rows.start, block.rows.stop)))
        places, first, around = here.flatten().flatten()
        places, first = places.to_numpy().copy(), first.to_numpy()
        sizes = here.value_lengths().to_numpy()
        is_run = pc.greater(pc.binary_length(around), 0)
        runs = np.flatnonzero(is_run.to_numpy(zero_copy_only=False))
        if len(runs):
            offset = np.repeat(block.offsets[:-1], sizes)[runs]
            at = np.searchsorted(words.starts, (places[runs] >> 32) + offset)
            there = np.frombuffer(b"".join(around.filter(is_run).to_pylist()), np.uint16).reshape(len(runs), -1)
            own = _around(words, hashes, at)
            same = ((own == there) & (own > 0)).reshape(len(runs), 2, -1)
            before, after = np.cumprod(same, 2).sum(2).T
            places[runs] = (words.starts[at - before] - offset) << 32 | (words.ends[at + RUN_WORDS - 1 + after] - offset)
        letters = np.append(0, np.cumsum(~IS_SPACE[block.data]))
        ends = np.cumsum(sizes)
        for i, (lo, hi) in enumerate(zip(ends - sizes, ends)):
            offset, least = block.offsets[i], COPIED * (letters[block.offsets[i + 1]] - letters[block.offsets[i]])
            start, end = _joined(places[lo:hi])
            if (end - start).sum() >= least and _is_copy(letters[offset:], places[lo:hi], first[lo:hi], least):
                yield None
            else:
                inside = np.searchsorted(words.starts, end + offset) - np.searchsorted(words.starts, start + offset)
                yield _Removal(block.text(i), start, end, inside.sum())


def _cut(names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            whole, spans = batch.column(names.index("text")), batch.column(len(names))
            lines, words = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            new = {}
            some = np.flatnonzero(spans.is_valid().to_numpy(zero_copy_only=False))
            for i, gone in zip(some, _removals(whole.take(pa.array(some)), spans.take(pa.array(some)))):
                if gone is not None:
                    cuts = zip([0, *gone.end], [*gone.start, len(gone.text)])
                    new[i] = b"".join(gone.text[lo:hi] for lo, hi in cuts).decode()
                    lines[i], words[i] = len(gone.start), gone.words
            if new:
                column = whole.to_pylist()
                for i, text in new.items():
                    column[i] = text
                whole = pa.array(column, pa.string())
            columns = [whole if c == "text" else batch.column(k) for k, c in enumerate(names)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lines), pa.array(words)], [*names, "dropped_lines", "dropped_words"])

    return run


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that recur across them."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    return without_recurring_lines(docs)
