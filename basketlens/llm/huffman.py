"""Canonical length-limited Huffman codes over token ids, on numpy arrays."""

from __future__ import annotations

import numpy as np

#: Tokens between two bit-offset checkpoints of a block.
CHECKPOINT = 256


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Best code length of each symbol within ``limit`` bits, by package-merge; 0 where the count is 0."""
    symbols = np.flatnonzero(counts)
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    if len(symbols) < 2:
        lengths[symbols] = 1
        return lengths
    if len(symbols) > 1 << limit:
        raise ValueError(f"{len(symbols)} symbols do not fit codes of {limit} bits")
    weights = counts[symbols].astype(np.float64)
    merged, single = weights, []
    for _ in range(limit):
        single.append(np.ones(len(weights), bool) if not single else is_single)
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        order = np.argsort(both, kind="stable")
        merged, is_single = both[order], order < len(weights)
    taken, own = 2 * len(symbols) - 2, np.zeros(len(symbols), np.int64)
    for level in reversed(single):
        n = int(level[:taken].sum())
        own[:n] += 1
        taken = 2 * (taken - n)
    lengths[symbols] = own
    return lengths


class Codebook:
    """Encoder and decoder tables that follow from the code lengths alone."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.width = max(1, int(lengths.max(initial=0)))
        order = np.flatnonzero(lengths)
        order = order[np.argsort(lengths[order], kind="stable")]
        room = 1 << (self.width - self.lengths[order])
        first = np.cumsum(room) - room
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = first << (32 - self.width)
        symbols = np.repeat(order, room)
        #: By the next ``width`` bits: the symbol, and the bits that it takes.
        self.table = np.zeros(1 << self.width, np.int64)
        self.table[:len(symbols)] = symbols << 6 | self.lengths[symbols]

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids as bits, and the bit offset of every CHECKPOINT-th id."""
        bits = self.lengths[ids]
        ends = np.cumsum(bits)
        at = ends - bits
        words = int(ends[-1] >> 5) + 2 if len(ids) else 1
        shifted = self.codes[ids] << np.uint64(32) >> (at & 31).astype(np.uint64)
        word = at >> 5
        # codes never overlap, so sums put them together exactly
        total = np.bincount(word, (shifted >> np.uint64(32)).astype(np.float64), words)
        total[1:] += np.bincount(word, (shifted & np.uint64(0xFFFFFFFF)).astype(np.float64), words)[:-1]
        return total.astype(np.uint64).astype(">u4").tobytes(), at[::CHECKPOINT]

    def decode(self, payload: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The n ids of a block; all stretches between checkpoints are decoded side by side."""
        words = np.frombuffer(payload, ">u4").astype(np.uint64)
        pairs = np.zeros(len(words) + 1, np.uint64)
        pairs[:-1] = words << np.uint64(32)
        pairs[:-2] |= words[1:]
        at = np.array(checkpoints, np.int64)
        last = (len(words) << 5) - 1
        out = np.empty((min(n, CHECKPOINT), len(at)), np.int64)
        for step in out:
            shift = (64 - self.width - (at & 31)).astype(np.uint64)
            found = self.table[(pairs[at >> 5] >> shift & np.uint64((1 << self.width) - 1)).astype(np.int64)]
            step[:] = found >> 6
            at = np.minimum(at + (found & 63), last)
        return out.T.reshape(-1)[:n]
