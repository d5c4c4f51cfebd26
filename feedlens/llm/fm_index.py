"""A compressed full-text index over word numbers: suffix order, wavelet tree, backward search."""

from __future__ import annotations

import numpy as np


class BitRanks:
    """A bit vector in 64-bit words with running counts: how many bits are set before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words))]).astype(np.int32)

    def __call__(self, place: np.ndarray) -> np.ndarray:
        word = place >> 6
        below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FMIndex:
    """Index of a sequence of small non-negative numbers, for patterns of up to ``depth`` of them."""

    def __init__(self, symbols: np.ndarray, depth: int):
        size = len(symbols)
        rank, reach = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1
        self.suffixes = np.argsort(rank, kind="stable")
        while reach < depth:  # order by twice as many symbols each time
            behind = np.zeros(size, np.int64)
            behind[: max(size - reach, 0)] = rank[reach:] + 1
            keys = (rank << 32) | behind
            self.suffixes = np.argsort(keys)
            keys = keys[self.suffixes]
            rank[self.suffixes] = np.concatenate([[0], np.cumsum(keys[1:] != keys[:-1])])
            reach *= 2
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        # The wavelet tree of the symbols before each suffix, one level a bit from the highest.
        before = symbols[self.suffixes - 1]
        self.levels = []
        for bit in range(int(symbols.max()).bit_length() - 1, -1, -1):
            bits = (before >> bit) & 1 == 1
            self.levels.append((bit, BitRanks(bits), size - int(bits.sum())))
            before = np.concatenate([before[~bits], before[bits]])
        self.origin = self._descend(np.arange(len(self.first) - 1), np.zeros(len(self.first) - 1, np.int64))

    def _descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for bit, ranks, zeros in self.levels:
            ones = ranks(place)
            place = np.where((symbol >> bit) & 1 == 1, zeros + ones, place - ones)
        return place

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges in suffix order of the suffixes that begin with each row of ``patterns``."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.suffixes))
        for k in range(patterns.shape[1] - 1, -1, -1):
            symbol = patterns[:, k]
            shift = self.first[symbol] - self.origin[symbol]
            low, high = self._descend(symbol, low) + shift, self._descend(symbol, high) + shift
        return low, high
