"""A compressed FM-index over a sequence of numbered words.

The Burrows-Wheeler transform of the sequence is kept in a wavelet matrix: one
bit vector for each bit of a word number, with running counts for every 64
bits. Backward search narrows a range of suffixes word by word, from the last
word of a pattern to its first; all patterns advance together as arrays.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])[:-1]
        self.zeros = len(bits) - int(bits.sum())

    def ones(self, position: np.ndarray) -> np.ndarray:
        """How many bits before each position are set."""
        block = position >> 6
        below = (np.uint64(1) << (position & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.words[block] & below)


class FmIndex:
    """Finds patterns of at most longest words. Words are numbers from 0; the
    sequence must end with one that no pattern holds."""

    def __init__(self, sequence: np.ndarray, longest: int):
        order = sequence.astype(np.int64)
        reach = 1
        while reach < longest:
            later = np.zeros_like(order)
            later[:max(0, len(order) - reach)] = order[reach:] + 1
            order = np.unique(order * (order.max(initial=0) + 2) + later, return_inverse=True)[1]
            reach *= 2
        self.suffixes = np.argsort(order, kind="stable")
        last = sequence[self.suffixes - 1].astype(np.int64)
        self.size = len(sequence)
        count = np.bincount(sequence, minlength=1)
        self.smaller = np.cumsum(count) - count
        self.levels = []
        bits = max(1, int(len(count) - 1).bit_length())
        for level in reversed(range(bits)):
            bit = (last >> level & 1).astype(bool)
            self.levels.append((level, BitVector(bit)))
            last = np.concatenate([last[~bit], last[bit]])
        every = np.arange(len(count))
        self.origin = self._descend(every, np.zeros(len(count), np.int64))

    def _descend(self, word: np.ndarray, position: np.ndarray) -> np.ndarray:
        for level, vector in self.levels:
            ones = vector.ones(position)
            position = np.where(word >> level & 1, vector.zeros + ones, position - ones)
        return position

    def extend(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the suffixes that start with word and go on as in low to high."""
        base = self.smaller[word] - self.origin[word]
        return base + self._descend(word, low), base + self._descend(word, high)

    def search(self, stream: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Suffix range of the width words of stream from each start."""
        low, high = np.zeros(len(start), np.int64), np.full(len(start), self.size)
        for k in reversed(range(width)):
            low, high = self.extend(stream[start + k], low, high)
        return low, high
