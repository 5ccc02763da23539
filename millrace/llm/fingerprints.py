"""Fingerprints of words, lines and windows, computed on the raw UTF-8 bytes of Arrow columns.

A document batch is one byte buffer with a boundary per document. Words and
lines are byte ranges of that buffer, and a range's fingerprint is a 64-bit
polynomial hash, so equal text gives equal fingerprints in every task. Nothing
here copies a word into a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once; a longer document is handled on its own.
CHUNK_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers = {False: np.ones(1, np.uint64), True: np.ones(1, np.uint64)}

WHITE_SPACE = b" \t\n\v\f\r"


def byte_class(members: bytes) -> np.ndarray:
    """A 256-entry table that is True for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


# Words are runs without ASCII white space; alphanumeric words are runs of
# digits, letters and everything beyond ASCII.
NOT_SPACE = ~byte_class(WHITE_SPACE)
ALPHANUMERIC = byte_class(bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def _powers_up_to(n: int, inverse: bool) -> np.ndarray:
    have = _powers[inverse]
    if len(have) < n:
        size = max(n, CHUNK_BYTES + 1)
        have = np.full(size, _INVERSE if inverse else _BASE, np.uint64)
        have[0] = 1
        _powers[inverse] = have = np.multiply.accumulate(have)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class RangeHasher:
    """Fingerprints of any ranges of a value sequence, in constant time each."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers_up_to(len(values), False), out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _powers_up_to(len(self.sums), True)[starts])

    def windows(self, width: int) -> np.ndarray:
        """One fingerprint per start of a window of ``width`` values."""
        n = max(0, len(self.sums) - width)
        return mix((self.sums[width : width + n] - self.sums[:n]) * _powers_up_to(len(self.sums), True)[:n])


class Texts:
    """Documents as one byte buffer; NULL counts as empty text."""

    def __init__(self, column: pa.Array, lower: bool = False):
        if column.null_count:
            column = pc.fill_null(column, "")
        column = column.cast(pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        buffer = column.buffers()[2]
        data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer else np.zeros(0, np.uint8)
        self.data = _LOWER[data] if lower else data
        self.bounds = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def spans(self, members: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal byte runs within documents whose bytes are all in ``members``, as :meth:`runs` gives them."""
        return self.runs(members[self.data], cuts)

    def runs(self, inside: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of bytes that are ``inside``, within documents.

        ``cuts`` marks bytes that begin a new run in any case. Returns the runs'
        starts and ends, and per document the index of its first run (with the
        total at the end).
        """
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        if cuts is not None:
            first |= cuts
            last[:-1] |= cuts[1:]
        filled = np.diff(self.bounds) > 0
        heads, tails = self.bounds[:-1][filled], self.bounds[1:][filled] - 1
        first[heads], last[tails] = inside[heads], inside[tails]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)

    def hasher(self) -> RangeHasher:
        return RangeHasher(_BYTE_VALUES[self.data])


def text_chunks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Row slices of at most :data:`CHUNK_BYTES` of text each, or of one longer document."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def owners(firsts: np.ndarray) -> np.ndarray:
    """The document index of every span, from the first-span index per document."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """True for every place of a sequence of ``size`` that lies in one of the ranges."""
    edges = np.bincount(starts, minlength=size + 1)[: size + 1] - np.bincount(ends, minlength=size + 1)[: size + 1]
    return np.cumsum(edges)[:size] > 0


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of True."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).view(np.int8)))
    return edges[::2], edges[1::2]


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which have occurred before."""
    order = np.argsort(keys, kind="stable")
    equal = np.concatenate(([False], keys[order][1:] == keys[order][:-1], [False]))
    often, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order], often[order] = equal[:-1][: len(keys)], (equal[:-1] | equal[1:])[: len(keys)]
    return often, later


def salts(n: int) -> np.ndarray:
    """One random-looking value per document, to keep equal words of different documents apart."""
    return mix(np.arange(1, n + 1, dtype=np.uint64))
