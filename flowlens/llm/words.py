"""Vectorised word tables for batches of texts, used inside Spark's Arrow tasks.

A batch is handled as one byte buffer: words, their hashes and the hashes of runs of
words come from array operations, never from a loop over words. Hashes are 64-bit and do
not depend on the process, so every task and every run agrees on them.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The white space that separates words: tab to carriage return, and space.
ASCII_SPACE = bytes([*range(0x09, 0x0E), 0x20])
BASE, STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256).astype(np.uint64)
BLOCK = 1 << 19


def _powers(base: np.uint64) -> np.ndarray:
    out = np.full(BLOCK, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


POWERS, INVERSES = _powers(BASE), _powers(BASE_INVERSE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """Words of a batch in text order: byte range in `buffer`, index of the text, hash."""

    buffer: bytes
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray
    #: First word of each text, with the number of all words at the end.
    first: np.ndarray

    def rolling(self, k: int, step: np.uint64 = STEP) -> np.ndarray:
        """Hash of the `k` words from each word on, also where these reach into the next text."""
        n = max(0, len(self.hash) - k + 1)
        total = self.hash[:n].copy()
        for j in range(1, k):
            total *= step
            total += self.hash[j : j + n]
        return mix(total)

    def inside(self, k: int) -> np.ndarray:
        """First words of all runs of `k` words that lie within one text."""
        n = max(0, len(self.hash) - k + 1)
        return np.flatnonzero(self.doc[:n] == self.doc[k - 1 : k - 1 + n])

    def runs(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of `k` words within one text."""
        at = self.inside(k)
        return at, self.rolling(k)[at]


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hashes of byte ranges, in blocks that bound the scratch memory."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        low = start[i]
        j = int(np.searchsorted(end, low + BLOCK, side="right"))
        if j <= i:  # one word longer than a block: Horner's rule over its blocks
            total = np.uint64(0)
            for at in range(int(low), int(end[i]), BLOCK):
                piece = BYTE_VALUES[data[at : min(at + BLOCK, int(end[i]))]]
                total = total * BASE + (piece * POWERS[: len(piece)]).sum(dtype=np.uint64)
            out[i] = total
            i += 1
            continue
        values = BYTE_VALUES[data[low : end[j - 1]]]
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * POWERS[: len(values)], out=sums[1:])
        a, b = start[i:j] - low, end[i:j] - low
        out[i:j] = (sums[b] - sums[a]) * INVERSES[a]
        i = j
    return mix(out)


def split_words(texts: list[bytes], separators: bytes = ASCII_SPACE) -> Words:
    """Words of UTF-8 texts: longest runs of bytes that are not separators."""
    is_space = np.zeros(256, bool)
    is_space[list(separators)] = True
    gap = separators[-1:]
    buffer = gap + gap.join(texts) + gap
    data = np.frombuffer(buffer, np.uint8)
    space = is_space[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    offsets = np.cumsum([1, *(len(t) + 1 for t in texts)])
    first = np.searchsorted(start, offsets)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    with np.errstate(over="ignore"):
        return Words(buffer, start, end, doc, _hashes(data, start, end), first)


def free_memory() -> None:
    """Give freed memory back to the system; an idle Python worker would keep it from the tasks that follow."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about `size` bytes of `column`, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = batch.column(column)
        lengths = pc.binary_length(lengths).fill_null(0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
    free_memory()


def utf8(column: pa.Array, lower: bool = False) -> list[bytes]:
    """Texts as UTF-8 bytes, null as empty; `lower` maps A-Z only."""
    texts = column.cast(pa.binary()).fill_null(b"").to_pylist()
    return [t.lower() for t in texts] if lower else texts
