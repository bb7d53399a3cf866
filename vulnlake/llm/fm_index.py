"""Full-text index over arrays of symbols: Burrows-Wheeler transform and wavelet matrix."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, sorted by their first ``depth`` symbols at least.

    The sorted length doubles each round; suffixes that agree that far keep
    the order of their positions.
    """
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    order, sorted_to = np.argsort(rank, kind="stable"), 1
    while sorted_to < depth:
        behind = np.zeros_like(rank)
        behind[:-sorted_to] = rank[sorted_to:] + 1
        key = rank * (len(rank) + 1) + behind
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
        sorted_to *= 2
    return order


class BitVector:
    """Bits with a running count for each 64-bit word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 + -len(packed) % 8, np.uint8)).view("<u8")
        self._before = np.append(0, np.cumsum(np.bitwise_count(self._words), dtype=np.int64))
        self.zeros = int(len(bits) - bits.sum())

    def ones_before(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[word] + np.bitwise_count(self._words[word] & mask)


class FmIndex:
    """Backward search for patterns of up to ``depth`` symbols in an array of small integers."""

    def __init__(self, symbols: np.ndarray, depth: int):
        self.positions = suffix_order(symbols, depth)
        last = symbols[self.positions - 1]
        counts = np.bincount(symbols)
        self._first = np.append(0, np.cumsum(counts))
        self._levels = []
        for bit in range(int(symbols.max()).bit_length() - 1, -1, -1):
            ones = (last >> bit & 1).astype(bool)
            self._levels.append((bit, BitVector(ones)))
            last = np.concatenate([last[~ones], last[ones]])
        # Where each symbol's stretch begins on the lowest level.
        self._begin = self._descend(np.arange(len(counts)), np.zeros(len(counts), np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, vector in self._levels:
            ones = vector.ones_before(at)
            at = np.where(symbol >> bit & 1, vector.zeros + ones, at - ones)
        return at

    def all_rows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The row range of the empty pattern, ``n`` times."""
        return np.zeros(n, np.int64), np.full(n, len(self.positions), np.int64)

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of the patterns with ``symbol`` put before them."""
        shift = self._first[symbol] - self._begin[symbol]
        return shift + self._descend(symbol, low), shift + self._descend(symbol, high)
