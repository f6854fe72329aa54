"""Words of whole texts as 64-bit hashes, computed with array arithmetic instead of a loop over words.

A word is a maximal run of bytes outside ``20`` and ``09``-``0D`` (hex), the ASCII white space. UTF-8 never
uses those bytes inside a longer character, so splitting bytes equals splitting characters.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; a single longer word is still hashed whole.
PIECE = 1 << 18
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def join_hashes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of what ``a`` stands for followed by what ``b`` stands for."""
    return mix(a * np.uint64(0xD6E8FEB86659FD93) + b)


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _power_table(base: int, n: int) -> np.ndarray:
    key = str(base)
    table = _powers.get(key)
    if table is None or len(table) < n:
        table = np.full(max(n, PIECE + 1), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        _powers[key] = table
    return table


@dataclass
class Words:
    """Words of a batch of texts: ``hashes`` of all words, and where each text's words begin (one more at the end)."""

    hashes: np.ndarray
    firsts: np.ndarray

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``length`` words from each word on, and which of them lie within one text."""
        total = len(self.hashes)
        hashes, span = self.hashes, 1
        while span * 2 <= length and span < total:
            hashes, span = join_hashes(hashes[: total - 2 * span + 1], hashes[span:]), span * 2
        if total < length:
            return np.empty(0, np.uint64), np.empty(0, bool)
        if span < length:
            hashes = join_hashes(hashes[: total - length + 1], hashes[length - span :])
        inside = np.ones(total + 1, bool)
        counts = np.diff(self.firsts)
        ends = self.firsts[1:][counts > 0]
        short = np.minimum(counts[counts > 0], length - 1)
        drop = np.repeat(ends - short, short) + _steps(short)
        inside[drop] = False
        return hashes, inside[: total - length + 1]


def _steps(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each count, one after another."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _hash_piece(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    forward, back = _power_table(_BASE, len(data) + 1), _power_table(pow(_BASE, -1, 1 << 64), len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * forward[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def hash_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Hash every word of every text; ``fold_case`` first turns A-Z into a-z. Null and empty texts have no words."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None and len(texts) else np.empty(0, np.uint8)
    bounds = offsets - offsets[0]
    if not len(data):
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    word = ~_SPACE[data]
    begins, closes = word.copy(), word.copy()
    begins[1:] &= ~word[:-1] | cut[1:-1]
    closes[:-1] &= ~word[1:] | cut[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    if fold_case:
        data = _LOWER[data]
    hashes, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + PIECE, "right")))
        low = starts[at]
        hashes[at:to] = _hash_piece(data[low : ends[to - 1]], starts[at:to] - low, ends[at:to] - low)
        at = to
    return Words(hashes, np.searchsorted(starts, bounds).astype(np.int64))


def small_batches(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds about ``limit`` bytes at most, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column).cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def free_unused_memory() -> None:
    """Return freed memory to the system at the end of a task, since Spark keeps the idle worker process for later ones."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)
