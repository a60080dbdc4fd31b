"""Words of whole Arrow batches of text, found and hashed with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  None of these bytes occurs inside a longer UTF-8
character, so all texts of a batch are split in one pass over their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUE = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


class Texts(NamedTuple):
    """Some rows of a batch: their numbers there, their bytes, and where each row's bytes begin."""

    rows: range
    data: np.ndarray
    offsets: np.ndarray

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row]:self.offsets[row + 1]].tobytes()


class Words(NamedTuple):
    """Where each word begins and ends, and the number of words before each row."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def texts(column: pa.Array, block_bytes: int = 4 * BLOCK_BYTES) -> Iterator[Texts]:
    """The rows of a string column in blocks of about so many bytes; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + block_bytes, "right")) - 1)
        yield Texts(range(lo, hi), data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
        lo = hi


def split_words(block: Texts, separators: np.ndarray = IS_SPACE) -> Words:
    """The runs of bytes that aren't separators, in all the block's texts."""
    space = separators[block.data]
    edge = np.ones(len(space) + 1, bool)
    edge[1:-1] = space[:-1]
    edge[block.offsets] = True
    starts = np.flatnonzero(edge[:-1] & ~space)
    edge[:-1] = space
    edge[block.offsets] = True
    ends = np.flatnonzero(edge[1:] & ~space) + 1
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the base, and of its inverse, both from 1 on."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES)
        made = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            made.append(np.cumprod(factors))
        if size > 4 * BLOCK_BYTES:
            return made[0], made[1]
        _powers = made[0], made[1]
    return _powers


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each span of bytes; ``fold_case`` takes A-Z as a-z.

    Spans must not overlap and must be in order.  Prefix sums of byte values
    times powers of a base give every span's polynomial at once.
    """
    out = np.empty(len(starts), np.uint64)
    values = _FOLDED_VALUE if fold_case else _BYTE_VALUE
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data) + 1, BLOCK_BYTES)), len(starts)))
    for i, j in zip(cuts[:-1], cuts[1:]):
        lo, hi = starts[i], ends[j - 1]
        up, down = power_tables(hi - lo + 1)
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(values[data[lo:hi]] * up[:hi - lo], out=sums[1:])
        s, e = starts[i:j] - lo, ends[i:j] - lo
        out[i:j] = mixed((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
    return out


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every window of so many words; windows may span rows."""
    n = max(0, len(hashes) - width + 1)
    out = np.full(n, width, np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + hashes[k:k + n]
    return mixed(out)


def shingle_sets(block: Texts, width: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingles of A-Z-folded words.

    A text with fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    words = split_words(block)
    hashes = word_hashes(block.data, words.starts, words.ends, fold_case=True)
    windows = shingles(hashes, width)
    sets = []
    for lo, hi in zip(words.first[:-1], words.first[1:]):
        if hi - lo >= width:
            found = np.sort(windows[lo:hi - width + 1])
            keep = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            sets.append(found[keep])
        else:
            sets.append(shingles(hashes[lo:hi], hi - lo)[:int(hi > lo)])
    return sets
