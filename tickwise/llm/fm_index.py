"""A word-level FM-index over the texts of one shard.

The suffixes of all texts are sorted by prefix doubling; every text ends in a
separator of its own, so comparisons stop there and the order is total.  The
Burrows-Wheeler transform is kept in a wavelet matrix whose rank queries count
bits by machine word, and the positions of every SAMPLE-th word are stored to
locate matches.  All queries take arrays and answer many patterns at once.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def sort_suffixes(rank: np.ndarray, top: int) -> np.ndarray:
    """Suffix array of ``rank`` (values below ``top``), in which no two suffixes may be equal."""
    n, bits = len(rank), max(1, int(top).bit_length())
    step = max(1, 62 // bits)
    key = np.zeros(n, np.int64)
    for j in range(step):
        key <<= bits
        key[: max(0, n - j)] |= rank[j:]
    order = np.argsort(key)
    places, rank = np.arange(n), np.empty(n, np.int64)
    active, moved, key = places, order, key[order]
    while True:
        # A rank is the place where the group of equal suffixes begins.
        new = np.append(True, key[1:] != key[:-1])
        rank[moved] = np.maximum.accumulate(np.where(new, active, 0))
        active = active[~(new & np.append(new[1:], True))]
        if not len(active):
            return order
        at = order[active]
        key = rank[at] << 32 | rank[at + step]
        by = np.argsort(key)
        moved, key = at[by], key[by]
        order[active] = moved
        step *= 2


class Bits:
    """A bit vector that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))[:-1]

    def ones(self, i: np.ndarray) -> np.ndarray:
        word, rest = i >> 6, (i & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << rest) - np.uint64(1)))

    def get(self, i: np.ndarray) -> np.ndarray:
        return (self.words[i >> 6] >> (i & 63).astype(np.uint64)) & np.uint64(1) == 1


class FMIndex:
    """Index of ``codes`` (words, numbered below ``n_codes``) of texts of the given ``lengths``."""

    def __init__(self, codes: np.ndarray, lengths: np.ndarray, n_codes: int):
        texts = len(lengths)
        ends = np.cumsum(lengths + 1) - 1
        word = np.ones(len(codes) + texts, bool)
        word[ends] = False
        self.n = len(word)
        # Separators sort before all words, each by its text.  As symbols they are all 0.
        rank = np.empty(self.n, np.int64)
        rank[word], rank[ends] = codes + texts, np.arange(texts)
        symbols = np.zeros(self.n, np.int64)
        symbols[word] = codes + 1
        order = sort_suffixes(rank, texts + n_codes)
        self.smaller = np.append(0, np.cumsum(np.bincount(symbols, minlength=n_codes + 1)))
        # Walks back through a text end at its first word at the latest.
        kept = np.arange(self.n) % SAMPLE == 0
        kept[np.append(0, ends[:-1] + 1)] = True
        self.sampled = Bits(kept[order])
        self.positions = order[kept[order]]
        row = symbols[order - 1]
        self.levels = []
        for bit in reversed(range(int(n_codes).bit_length())):
            ones = (row >> bit) & 1 == 1
            self.levels.append((bit, Bits(ones), self.n - int(ones.sum())))
            row = np.concatenate([row[~ones], row[ones]])

    def _before(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        """How often each symbol stands before row ``i``."""
        start = np.zeros_like(i)
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            a, b = ones.ones(i), ones.ones(start)
            i, start = np.where(one, zeros + a, i - a), np.where(one, zeros + b, start - b)
        return i - start

    def _symbol(self, i: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(i)
        for bit, ones, zeros in self.levels:
            one, a = ones.get(i), ones.ones(i)
            symbol |= one.astype(np.int64) << bit
            i = np.where(one, zeros + a, i - a)
        return symbol

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows [low, high) of the patterns that occur, with their numbers.

        A pattern is a row of codes from its last word to its first, filled up with -1.
        """
        live = np.arange(len(patterns))
        low, high = np.zeros(len(live), np.int64), np.full(len(live), self.n)
        for column in patterns.T:
            symbol = column[live] + 1
            more = symbol > 0
            s = symbol[more]
            low[more], high[more] = self.smaller[s] + self._before(s, low[more]), self.smaller[s] + self._before(s, high[more])
            found = low < high
            live, low, high = live[found], low[found], high[found]
        return live, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes, counting one separator after every text."""
        found, steps = np.empty(len(rows), np.int64), 0
        open_, rows = np.arange(len(rows)), rows.copy()
        while len(open_):
            hit = self.sampled.get(rows)
            found[open_[hit]] = self.positions[self.sampled.ones(rows[hit])] + steps
            open_, rows = open_[~hit], rows[~hit]
            symbol = self._symbol(rows)
            rows = self.smaller[symbol] + self._before(symbol, rows)
            steps += 1
        return found
