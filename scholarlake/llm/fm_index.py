"""A compressed full-text index over sequences of symbols (an FM-index).

The index keeps the symbols before all sorted suffixes in a wavelet tree: one array of bits
for each bit of a symbol, with a count in front of each 64 bits. Backward search then finds how
much of a sequence, read from its end, also stands elsewhere. Searches run for very many
places at once.
"""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Counts symbols in any prefix of a sequence. All nodes of one level share one bit array."""

    def __init__(self, symbols: np.ndarray, most: int):
        self.bits = range(int(most).bit_length() - 1, -1, -1)
        self.levels = []
        for bit in self.bits:
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.concatenate((packed, np.zeros(8 + -len(packed) % 8, np.uint8))).view("<u8")
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(words[:-1]), dtype=np.int64))).astype(np.uint32)
            self.levels.append((words, before, int(len(ones) - ones.sum())))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))
        self.first = self._place(np.arange(most + 1), np.zeros(most + 1, np.int64))

    def _place(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the prefix's last place of each symbol lies in the bottom level."""
        for bit, (words, before, zeros) in zip(self.bits, self.levels):
            word = ends >> 6
            part = words[word] & ((np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1))
            ones = before[word].astype(np.int64) + np.bitwise_count(part)
            ends = np.where(symbols >> bit & 1, zeros + ones, ends - ones)
        return ends

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol stands before the position given for it."""
        return self._place(symbols, ends) - self.first[symbols]


def sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Positions ordered by the symbols from there on, by doubling the compared length."""
    _, ranks = np.unique(symbols, return_inverse=True)
    ranks, width = ranks.astype(np.uint64), 1
    while True:
        keys = ranks << np.uint64(32)
        keys[:-width] |= ranks[width:] + np.uint64(1)
        order = np.argsort(keys)
        new = np.concatenate(([False], keys[order][1:] != keys[order][:-1]))
        ranks[order] = np.cumsum(new).astype(np.uint64)
        width *= 2
        if new[1:].all() or width >= len(symbols):
            return order


class FMIndex:
    """Index of sequences that lie end to end; `ends` are the positions after each."""

    def __init__(self, symbols: np.ndarray, ends: np.ndarray):
        """`symbols` are whole numbers from 0. No match crosses an end."""
        self.most = int(symbols.max(initial=0)) + 1
        closed = np.insert(symbols.astype(np.int64) + 1, ends, 0)
        distinct = closed + len(ends)
        distinct[closed == 0] = np.arange(len(ends))  # of equal sequences the first sorts first
        order = sorted_suffixes(distinct)
        self.tree = WaveletTree(closed[order - 1], self.most)
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(closed, minlength=self.most + 1))))

    def matches(self, symbols: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Matching statistics of indexed sequences, as far as `least` symbols.

        For each of `ends`, positions in `symbols`, gives how many symbols up to there stand at
        more than one place of the index, `least` at most, and the first place of this match among
        the sorted suffixes. Ends with `least` symbols have that place in common only if these are equal.
        """
        lengths, places = np.zeros(len(ends), np.int64), np.zeros(len(ends), np.int64)
        active, low, high = np.arange(len(ends)), np.zeros(len(ends), np.int64), np.full(len(ends), self.smaller[-1])
        for length in range(1, least + 1):
            symbol = symbols[ends[active] - length] + 1
            low = self.smaller[symbol] + self.tree.rank(symbol, low)
            high = self.smaller[symbol] + self.tree.rank(symbol, high)
            more = high - low > 1
            active, low, high = active[more], low[more], high[more]
            lengths[active], places[active] = length, low
        return lengths, places
