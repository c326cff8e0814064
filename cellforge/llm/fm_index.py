"""A compressed full-text index of word sequences: wavelet tree over the Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Rank queries on a sequence of numbers, one bit row per level."""

    def __init__(self, values: np.ndarray, symbols: int):
        self.levels = max(1, int(symbols - 1).bit_length())
        self.rows, self.ones, self.zeros = [], [], []
        for level in reversed(range(self.levels)):
            bits = (values >> level & 1).astype(np.uint8)
            packed = np.packbits(np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little").view("<u8")
            self.rows.append(packed)
            self.ones.append(np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int32)]))
            self.zeros.append(len(bits) - int(bits.sum()))
            values = np.concatenate([values[bits == 0], values[bits == 1]])
        # Where each symbol's stretch begins on the last level.
        self.begin = self._descend(np.arange(symbols), np.zeros(symbols, np.int64))

    def _descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for level, packed, ones, zeros in zip(reversed(range(self.levels)), self.rows, self.ones, self.zeros):
            block, bit = place >> 6, (place & 63).astype(np.uint64)
            below = packed[block] & ((np.uint64(1) << bit) - np.uint64(1))
            set_before = ones[block] + np.bitwise_count(below)
            place = np.where(symbol >> level & 1, zeros + set_before, place - set_before)
        return place

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place."""
        return self._descend(symbol, place) - self.begin[symbol]


class FMIndex:
    """Backward search for runs of up to ``depth`` symbols.

    Symbol 0 separates texts and is never searched for.  Suffixes are sorted
    by their first 64 symbols, enough for runs of 63.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int, depth: int):
        if depth > 63:
            raise ValueError("runs of at most 63 symbols can be searched")
        rank, half = symbols.astype(np.int64), None
        for width in (1, 2, 4, 8, 16, 32):
            if width == 32:
                half = rank
            key = rank * (int(rank.max()) + 2) + self._shifted(rank, width)
            self.order = np.argsort(key, kind="stable")
            new = np.diff(key[self.order], prepend=-1) != 0
            rank = np.empty_like(rank)
            rank[self.order] = np.cumsum(new) - 1
        self.tree = WaveletTree(symbols[self.order - 1], alphabet)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=alphabet))[:-1]])
        # Suffixes that share their first ``depth`` symbols stand together;
        # the first 32 and the last 32 of these cover them.
        self.depth = depth
        if depth >= 32:
            parts = half, self._shifted(half, depth - 32)
        else:
            parts = tuple(self._shifted(symbols.astype(np.int64), k) for k in range(depth))
        new = np.zeros(len(symbols), bool)
        for part in parts:
            new |= np.diff(part[self.order], prepend=-2) != 0
        self.run_starts = np.flatnonzero(new)
        self.run_of = np.cumsum(new) - 1

    @staticmethod
    def _shifted(rank: np.ndarray, by: int) -> np.ndarray:
        """The rank ``by`` places further on, counted from 1; 0 past the end."""
        out = np.zeros_like(rank)
        out[:len(rank) - by or None] = rank[by:] + 1
        return out

    def prepend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that start with ``symbol`` and go on like those in [low, high)."""
        both = self.before[np.tile(symbol, 2)] + self.tree.rank(np.tile(symbol, 2), np.concatenate([low, high]))
        return both[:len(low)], both[len(low):]

    def runs(self, starts: np.ndarray, ends: np.ndarray, symbols: np.ndarray):
        """Matching statistics of the texts symbols[start:end], capped at ``depth``.

        Yields (text, place, run): from this place of the text on, the next
        ``depth`` symbols are those of this run of suffixes.  All texts are
        read backwards in step; once a match is ``depth`` long, its last
        symbol is let go before the next one is taken in.
        """
        run_ends = np.append(self.run_starts[1:], len(self.order))
        text = np.argsort(starts - ends, kind="stable")
        sizes = (ends - starts)[text]
        low, high = np.zeros(len(text), np.int64), np.full(len(text), len(self.order))
        for step in range(int(sizes.max(initial=0))):
            active = int(np.searchsorted(-sizes, -step, side="left"))
            text, low, high = text[:active], low[:active], high[:active]
            place = ends[text] - 1 - step
            low, high = self.prepend(symbols[place], low, high)
            if step >= self.depth - 1:
                found = high > low
                run = self.run_of[np.minimum(low, len(self.order) - 1)]
                yield text[found], (place - starts[text])[found], run[found]
                low, high = np.where(found, self.run_starts[run], low), np.where(found, run_ends[run], high)
