"""Hashes of the words of Arrow text columns, computed with numpy on their UTF-8 bytes.

Both word patterns used here are decided byte by byte (every byte of a non-ASCII
character counts as part of a word), so texts never become Python strings.
A word's hash is a polynomial over random byte values modulo 2**64; runs of words
are hashed the same way over the words' hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 19

_RNG = np.random.default_rng(20240229)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0xD1342543DE82EF95)
_BYTE_VALUES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]

#: Everything but the space and the control characters tab to carriage return.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: ASCII letters and digits and everything outside ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(factor: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, factor, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


class Words:
    """The hashes of the words of some texts, and the bounds of each text in them."""

    def __init__(self, column: pa.Array, word_bytes: np.ndarray):
        column = column.cast(pa.large_string()).fill_null("")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        first, last = int(bounds[0]), int(bounds[-1])
        raw = np.frombuffer(data, np.uint8)[first:last] if data is not None else np.empty(0, np.uint8)
        bounds = bounds - first
        inside = np.zeros(len(raw) + 2, dtype=bool)
        inside[1:-1] = word_bytes[raw]
        opens = inside[1:-1] & ~inside[:-2]
        closes = inside[1:-1] & ~inside[2:]
        cuts = bounds[(bounds > 0) & (bounds < len(raw))]
        opens[cuts] |= inside[1:-1][cuts]
        closes[cuts - 1] |= inside[1:-1][cuts - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[raw] * _PowerCache.get(_BASE, len(raw)), out=sums[1:])
        self.hashes = mixed((sums[ends] - sums[starts]) * _PowerCache.get(_INVERSE, len(raw))[starts])
        #: Words of text i: hashes[bounds[i]:bounds[i + 1]].
        self.bounds = np.searchsorted(starts, bounds)

    def runs(self, length: int) -> np.ndarray:
        """The hash of each run of ``length`` words by its first word; runs may cross texts."""
        n = max(0, len(self.hashes) - length + 1)
        total = np.zeros(n, dtype=np.uint64)
        factor = np.uint64(1)
        with np.errstate(over="ignore"):
            for k in range(length):
                total += self.hashes[k:k + n] * factor
                factor = factor * _STEP
        return mixed(total + np.uint64(length))


class _PowerCache:
    """Powers of a factor, kept as far as they were asked for, up to a few pieces' length."""

    kept: dict[int, np.ndarray] = {}

    @classmethod
    def get(cls, factor: np.uint64, n: int) -> np.ndarray:
        powers = cls.kept.get(int(factor))
        if powers is None or len(powers) < n:
            powers = _powers(factor, max(n, PIECE_BYTES))
            if n <= 4 * PIECE_BYTES:
                cls.kept[int(factor)] = powers
        return powers[:n]


def pieces(batch: pa.RecordBatch, text: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece has about ``limit`` bytes of text, or a single row."""
    column = batch.column(text)
    lengths = np.asarray(pc.binary_length(column).fill_null(0).cast(pa.int64()))
    groups = np.cumsum(lengths) // limit
    cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1), len(lengths)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)
