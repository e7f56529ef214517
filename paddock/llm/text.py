"""Words, lines and their hashes for whole blocks of texts at a time.

Arrow keeps the texts of a batch end to end in one buffer. The helpers here
find words in that buffer and hash them with a few array operations, so no
Python code runs per word. Words are runs of bytes other than space, tab,
line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
LOWER_BYTES = np.arange(256, dtype=np.uint8)
LOWER_BYTES[65:91] += 32
LOWER_CODES = BYTE_CODES[LOWER_BYTES]


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(length + 1, BASE), np.full(length + 1, BASE_INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    return _powers(max(BLOCK_BYTES, 1 << max(length, 1).bit_length()))


class Block:
    """The UTF-8 bytes of some texts and where each text lies in them."""

    def __init__(self, texts: pa.Array):
        self.rows = len(texts)
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + self.rows + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = raw[bounds[0]:bounds[-1]]
        self.bounds = bounds - bounds[0]

    def row_of(self, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, position, side="right") - 1

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of marked bytes, none across two texts."""
        if not len(inside):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        edge = np.empty(len(inside) + 1, bool)
        edge[0], edge[-1] = True, True
        edge[1:-1] = ~inside[:-1]
        edge[self.bounds] = True
        start = np.flatnonzero(inside & edge[:-1])
        edge[1:-1] = ~inside[1:]
        edge[self.bounds] = True
        return start, np.flatnonzero(inside & edge[1:]) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return self.runs(~SPACE[self.data])

    def hashes(self, start: np.ndarray, stop: np.ndarray,
               codes: np.ndarray = BYTE_CODES) -> np.ndarray:
        """A 64-bit hash of each byte range: equal bytes, equal hashes."""
        up, down = powers(len(self.data))
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(codes[self.data] * up[:len(self.data)], out=total[1:])
        return mix((total[stop] - total[start]) * down[start])


def windows(hashes: np.ndarray, row: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of width consecutive words, and whether all its words
    are in one text. Window i starts at word i."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * BASE + hashes[k:k + n]
    return mix(out), row[:n] == row[width - 1:width - 1 + n]


def covered(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Which of length words lie in a window of width words at one of starts."""
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return np.cumsum(change[:-1]) > 0


def text_array(texts: pa.Array) -> pa.Array:
    """The texts with 64-bit offsets; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return pc.fill_null(texts.cast(pa.large_string()), "")


def split_rows(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Runs of rows with at most block_bytes of text, or a single longer text."""
    if not len(texts):
        yield texts
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    lo = 0
    while lo < len(texts):
        hi = int(np.searchsorted(bounds, bounds[lo] + block_bytes, side="right")) - 1
        hi = min(max(hi, lo + 1), len(texts))
        yield texts.slice(lo, hi - lo)
        lo = hi


def per_block(fn: Callable[[pa.Array], pa.Array],
              block_bytes: int = BLOCK_BYTES) -> Callable[[pa.Array], pa.Array]:
    """Run fn over blocks of bounded size and join what it returns, so the
    arrays it builds stay small whatever the batch holds."""
    def whole(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([fn(part) for part in split_rows(text_array(texts), block_bytes)])
    return whole


def column_function(fn: Callable[..., pa.Array], kind: str) -> Callable:
    """fn as a function of columns that runs once per row.

    It is declared nondeterministic, though it is not: Spark copies a
    deterministic function into every later expression and filter that uses
    its result, and would run it again for each.
    """
    return F.arrow_udf(fn, kind).asNondeterministic()
