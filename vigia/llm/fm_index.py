"""FM-index over a sequence of integer symbols, with a bit-packed wavelet matrix."""

from __future__ import annotations

import numpy as np


def prefix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of a sequence sorted by at least their first ``depth`` symbols.

    Ranks of single symbols are joined to ranks of pairs, fours and so on.
    """
    rank, reach = symbols.astype(np.int64), 1
    while reach < depth:
        after = np.concatenate((rank[reach:] + 1, np.zeros(min(reach, len(rank)), np.int64)))
        rank = np.unique(rank * (after.max(initial=0) + 1) + after, return_inverse=True)[1]
        reach *= 2
    return np.argsort(rank, kind="stable")


class FmIndex:
    """Counts and finds the places of patterns of up to ``depth`` symbols by backward search."""

    def __init__(self, symbols: np.ndarray, depth: int):
        self.order = prefix_order(symbols, depth)
        last = symbols[self.order - 1].astype(np.int64)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(symbols))))
        self.levels = []
        self.begin = np.zeros(len(self.first) - 1, np.int64)
        names = np.arange(len(self.begin))
        for level in reversed(range(int(symbols.max(initial=0)).bit_length())):
            ones = (last >> level & 1).astype(bool)
            words = np.packbits(np.pad(ones, (0, 64 - len(ones) % 64)), bitorder="little").view(np.uint64)
            before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
            self.levels.append((level, words, before, len(ones) - np.count_nonzero(ones)))
            self.begin = self._step(self.levels[-1], names, self.begin)
            last = np.concatenate((last[~ones], last[ones]))

    @staticmethod
    def _step(level: tuple, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where positions of one level go in the next, on the side of the symbols' bits."""
        shift, words, before, zeros = level
        block = at >> 6
        below = words[block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        ones = before[block] + np.bitwise_count(below)
        return np.where(symbols & (1 << shift), zeros + ones, at - ones)

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of patterns after one more symbol in front of each."""
        both, twice = np.concatenate((low, high)), np.concatenate((symbols, symbols))
        for level in self.levels:
            both = self._step(level, twice, both)
        both += self.first[twice] - self.begin[twice]
        return both[: len(low)], both[len(low) :]

    def repeated(self, symbols: np.ndarray, places: np.ndarray, length: int, at_once: int = 1 << 13) -> tuple[np.ndarray, np.ndarray]:
        """Of the patterns at ``places`` of ``symbols``, those found twice or more, and where their interval starts.

        A pattern is dropped as soon as its matched end is found only once.
        So many are searched ``at_once`` that their intervals stay in the processor's cache.
        """
        found = [self._repeated(symbols, places[a : a + at_once], length) for a in range(0, len(places), at_once)]
        left = [f[0] + a for f, a in zip(found, range(0, len(places), at_once))]
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *left]), np.concatenate([none, *(f[1] for f in found)])

    def _repeated(self, symbols: np.ndarray, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        left = np.arange(len(places))
        last = symbols[places + length - 1]
        low, high = self.first[last], self.first[last + 1]
        for back in range(length - 2, -1, -1):
            more = high - low > 1
            left, low, high = left[more], low[more], high[more]
            low, high = self.extend(symbols[places[left] + back], low, high)
        more = high - low > 1
        return left[more], low[more]


def in_phases(grams: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every ``size``-th gram from each of the first ``size`` places on, one sequence after the other, and where each went.

    Grams that follow each other in a text then lie side by side, so a
    pattern of n units is one of n / size grams.
    """
    order = np.argsort(np.arange(len(grams)) % size, kind="stable")
    moved = np.empty(len(grams), np.int64)
    moved[order] = np.arange(len(grams))
    return grams[order], moved
