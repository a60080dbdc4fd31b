"""Finding benchmark passages in a training corpus with a positional inverted index.

The index is stored in shards of a few thousand documents.  A shard holds, for each of
its terms, the places where it occurs.  A phrase is looked up in every shard by itself:
the places of its rarest term there, moved back by the term's offset in the phrase, are
the candidates, and the lists of its other terms, rarest first, thin them out.  So no
term's list ever leaves its shard, however common the term is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import checkpointed, corpus_table
from .words import split_words, texts, word_hashes

#: A word holds digits, letters and everything beyond ASCII.
IS_BREAK = np.ones(256, bool)
for _first, _last in ("09", "AZ", "az"):
    IS_BREAK[ord(_first):ord(_last) + 1] = False
IS_BREAK[0x80:] = False

#: Phrases are looked up in blocks of about so many words, each of which is sent to all tasks.
BLOCK_WORDS = 1 << 20
#: Candidates compared at once.
CANDIDATES = 1 << 20


class Phrases(NamedTuple):
    """Words of some items, and the (item, first word, number of words) of each phrase in them."""

    terms: np.ndarray
    words: np.ndarray
    items: pa.Array
    item: np.ndarray
    at: np.ndarray
    size: np.ndarray


def positional_index(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row for each shard: its documents, their numbers of words, and the places of all terms.

    ``terms`` are the sorted hashes of the shard's words, A-Z taken as a-z, ``begins``
    tells where the places of each one begin in ``places``.  All are whole numbers in
    little-endian bytes.  A null text has no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id")
            for block in texts(batch.column("text")):
                words = split_words(block, IS_BREAK)
                hashes = word_hashes(block.data, words.starts, words.ends, fold_case=True)
                places = np.argsort(hashes, kind="stable")
                hashes = hashes[places]
                begins = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else places
                here = ids[block.rows.start:block.rows.stop]
                ends = pa.array([0, len(here)], pa.int32())
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(ends, here), pa.ListArray.from_arrays(ends, pa.array(np.diff(words.first))),
                    *(pa.array([x.tobytes()]) for x in (hashes[begins], begins.astype(np.int32), places.astype(np.int32))),
                ], ["ids", "n_words", "terms", "begins", "places"])

    docs = docs.select(F.col(id_column).alias("id"), F.col("text"))
    return docs.mapInArrow(run, f"ids array<{dict(docs.dtypes)['id']}>, n_words array<long>, terms binary, begins binary, places binary")


def phrase_matches(index: DataFrame, items: DataFrame, width: int = 10, slop: int = 0, item_id: str = "item_id") -> DataFrame:
    """(shard, row, item, start, stop, exact): the stretches of words in which phrases of the items occur.

    Phrases are an item's windows of ``width`` words; a shorter item is one phrase, and
    one without words has none.  A phrase occurs where its words follow each other, or,
    if not ``exact``, stand in order with up to ``slop`` other words among them.
    Overlapping occurrences of one item make one stretch.  ``start`` and ``stop`` count
    words from the document's first one.  ``index`` needs a column ``shard`` that
    numbers its rows.
    """
    chunks = checkpointed(_chunks(items.select(F.col(item_id).alias("item"), "text"), width).distinct())
    blocks = -(-(chunks.agg(F.sum(F.size("words"))).first()[0] or 1) // BLOCK_WORDS)
    chunks = chunks.withColumn("block", F.pmod(F.xxhash64("item", "words"), F.lit(blocks)))
    schema = f"shard long, row int, item {dict(chunks.dtypes)['item']}, start long, stop long, exact boolean"
    found = None
    for block in range(blocks):
        phrases = _phrases(chunks.where(F.col("block") == block).select("item", "words").toArrow(), width)
        part = index.mapInArrow(_search(index.sparkSession.sparkContext.broadcast(phrases), slop), schema)
        found = part if found is None else found.union(part)
    return found


def _chunks(items: DataFrame, width: int, most: int = 4096) -> DataFrame:
    """(item, words): hashed words in pieces that overlap so that every phrase is whole in one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in texts(batch.column("text")):
                words = split_words(block, IS_BREAK)
                hashes = word_hashes(block.data, words.starts, words.ends, fold_case=True).view(np.int64)
                rows, pieces = [], []
                for row, (lo, hi) in enumerate(zip(words.first[:-1], words.first[1:]), block.rows.start):
                    for at in range(lo, max(lo + 1, hi - width + 1) if hi > lo else lo, most):
                        rows.append(row)
                        pieces.append(hashes[at:min(at + most + width - 1, hi)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.list_(pa.int64()))], ["item", "words"])

    return items.mapInArrow(run, f"item {dict(items.dtypes)['item']}, words array<long>")


def _phrases(chunks: pa.Table, width: int) -> Phrases:
    chunks = chunks.combine_chunks()
    sizes = np.array([len(x) for x in chunks["words"]], np.int64)
    terms, words = np.unique(np.concatenate([np.zeros(0, np.int64), *(x.values.to_numpy() for x in chunks["words"])]).view(np.uint64), return_inverse=True)
    counts = np.maximum(sizes - width + 1, 1)
    chunk = np.repeat(np.arange(len(sizes)), counts)
    at = np.arange(len(chunk)) - np.repeat(np.cumsum(counts) - counts, counts) + (np.cumsum(sizes) - sizes)[chunk]
    items = chunks["item"].combine_chunks().dictionary_encode("encode")
    return Phrases(terms, words, items.dictionary, items.indices.to_numpy()[chunk], at, np.minimum(sizes, width)[chunk])


class _Postings:
    """The postings of one shard, as sorted numbers: the term's rank, then the place."""

    def __init__(self, terms: np.ndarray, begins: np.ndarray, places: np.ndarray):
        self.terms, self.counts = terms, np.diff(np.append(begins, len(places)))
        self.begins = begins
        rank = np.repeat(np.arange(len(terms), dtype=np.int64), self.counts)
        self.all = np.append(rank << 32 | places, np.int64(2**63 - 1))

    def ranks(self, terms: np.ndarray) -> np.ndarray:
        """The rank of each term, -1 for those that don't occur."""
        rank = np.searchsorted(self.terms, terms)
        known = np.append(self.terms, np.uint64(0))[rank] == terms
        return np.where(known & (rank < len(self.terms)), rank, -1)

    def near(self, rank: np.ndarray, place: np.ndarray, slop: int) -> np.ndarray:
        """Whether the term occurs at most ``slop`` words from the place."""
        key = rank << 32 | np.maximum(place, 0)
        low = np.maximum(key - slop, rank << 32)
        return self.all[np.searchsorted(self.all, low)] <= key + slop

    def beside(self, rank: np.ndarray, place: np.ndarray, after: bool) -> np.ndarray:
        """The term's nearest place after or before the given one, or one that is too far."""
        at = np.searchsorted(self.all, rank << 32 | place, "right" if after else "left") - (not after)
        key = self.all[at]
        return np.where((at >= 0) & (key >> 32 == rank), key & 0xFFFFFFFF, 2**40 if after else -2**40)


def _occurrences(postings: _Postings, phrases: Phrases, slop: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(phrase, start, stop) of all occurrences, those that run over the end of a text included."""
    rank = postings.ranks(phrases.terms)
    counts = np.where(rank >= 0, postings.counts[rank] if len(postings.counts) else 0, 0)
    for size in np.unique(phrases.size):
        which = np.flatnonzero(phrases.size == size)
        terms = phrases.words[phrases.at[which][:, None] + np.arange(size)]
        there = counts[terms].min(1) > 0
        which, terms = which[there], terms[there]
        order = np.argsort(counts[terms], 1, kind="stable")
        rarest = counts[np.take_along_axis(terms, order[:, :1], 1)[:, 0]]
        slices = np.flatnonzero(np.diff(np.append(-1, (np.cumsum(rarest) - rarest) // CANDIDATES)))
        for lo, hi in zip(slices, np.append(slices[1:], len(which))):
            n = rarest[lo:hi]
            phrase = np.repeat(np.arange(lo, hi), n)
            anchor = order[phrase, 0]
            first = postings.begins[rank[terms[phrase, anchor]]]
            place = postings.all[first + np.arange(len(phrase)) - np.repeat(np.cumsum(n) - n, n)] & 0xFFFFFFFF
            start = place - anchor
            for k in range(1, size):
                other = order[phrase, k]
                same = postings.near(rank[terms[phrase, other]], start + other, slop)
                phrase, start, anchor = phrase[same], start[same], anchor[same]
            begin, stop = start + anchor, start + anchor
            for k in range(1, size):
                back, on = anchor >= k, anchor + k < size
                begin[back] = postings.beside(rank[terms[phrase[back], anchor[back] - k]], begin[back], False)
                stop[on] = postings.beside(rank[terms[phrase[on], anchor[on] + k]], stop[on], True)
            close = stop - begin < size + slop
            yield which[phrase[close]], begin[close], stop[close] + 1


def _search(phrases, slop: int):
    """Finds the phrases in each shard of the index."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted: Phrases = phrases.value
        for batch in batches:
            for i in range(len(batch)):
                terms, begins, places = (
                    np.frombuffer(batch.column(c)[i].as_buffer(), t) for c, t in (("terms", np.uint64), ("begins", np.int32), ("places", np.int32)))
                first = np.append(0, np.cumsum(batch.column("n_words")[i].values.to_numpy()))
                found = [np.zeros((3, 0), np.int64), *map(np.stack, _occurrences(_Postings(terms, begins, places), wanted, slop))]
                phrase, start, stop = np.concatenate(found, 1)
                row = np.searchsorted(first, start, "right") - 1
                inside = (start >= 0) & (stop <= first[np.minimum(row + 1, len(first) - 1)])
                phrase, start, stop, row = phrase[inside], start[inside], stop[inside], row[inside]
                yield _stretches(batch.column("shard")[i].as_py(), row, wanted.items, wanted.item[phrase], start - first[row], stop - first[row],
                                 stop - start == wanted.size[phrase])

    return run


def _stretches(shard: int, row: np.ndarray, items: pa.Array, item: np.ndarray, start: np.ndarray, stop: np.ndarray,
               exact: np.ndarray) -> pa.RecordBatch:
    """Joins what overlaps in the same text, for the same item."""
    order = np.lexsort((start, exact, item, row))
    row, item, start, stop, exact = (x[order] for x in (row, item, start, stop, exact))
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (exact[1:] != exact[:-1])
    shift = np.cumsum(new) << 32
    reach = np.maximum.accumulate(stop + shift)
    new[1:] |= (start + shift)[1:] > reach[:-1]
    last = np.append(new[1:], True)[:len(new)]
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(new.sum(), shard)), pa.array(row[new].astype(np.int32)), items.take(pa.array(item[new])),
        pa.array(start[new]), pa.array((reach - shift)[last]), pa.array(exact[new])], ["shard", "row", "item", "start", "stop", "exact"])


def contamination(docs: DataFrame, items: DataFrame, width: int = 10, slop: int = 0) -> DataFrame:
    """(doc_id, n_words, n_hit, items): for each document, how many words lie inside phrases of which items.

    Repeated documents are judged each by itself, and repeated items count once.
    Documents without hits, or with a null text, have an empty list.  Only ``doc_id``
    and ``text``, ``item_id`` and ``text`` are read.
    """
    index = checkpointed(positional_index(docs)).withColumn("shard", F.monotonically_increasing_id())
    found = phrase_matches(index, items, width, slop)
    hits = docs.sparkSession.sql("""
        SELECT shard, row, sum(greatest(0, stop - greatest(start, before))) AS n_hit, collect_set(coalesce(cast(item AS string), '')) AS items
        FROM (SELECT *, coalesce(max(stop) OVER (PARTITION BY shard, row ORDER BY start, stop ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                        AS before FROM {found})
        GROUP BY shard, row""", found=found)
    every = index.select("shard", F.posexplode(F.arrays_zip("ids", "n_words")).alias("row", "doc"))
    return every.join(hits, ["shard", "row"], "left").select(
        F.col("doc.ids").alias("doc_id"), "doc.n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.sort_array(F.coalesce("items", F.array().cast("array<string>"))).alias("items"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten or more successive words of a benchmark item."""
    found = contamination(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
