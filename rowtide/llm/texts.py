"""Texts of an Arrow batch as plain byte arrays, and hashes of any span of them.

Most operators here look at millions of short spans: words, runs of words, fixed-length
windows. A rolling hash over the bytes of a whole batch gives the hash of every span
from two table look-ups, so no span is ever cut out as a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text handled at once in a Python worker; the arrays beside them take about 30 times that.
CHUNK_BYTES = 1 << 21

_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True


def packed(docs: DataFrame, **inner: Column) -> DataFrame:
    """``docs`` with each row as one struct column ``row`` and the named columns beside it.

    Whatever columns the caller's frame has, they cannot clash with the operator's own.
    """
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), *[c.alias(k) for k, c in inner.items()])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than rows) and bytes of a string column; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or data is None:
        return np.zeros(len(column) + 1, np.int64), np.zeros(0, np.uint8)
    return ends - ends[0], np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]


def chunks(batches: Iterator[pa.RecordBatch], text: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text, or of one longer text."""
    for batch in batches:
        ends, first = utf8(batch.column(text))[0], 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits, one to one."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class SpanHash:
    """64-bit hashes of byte spans: equal bytes give equal hashes, wherever they stand.

    A different ``seed`` gives an independent hash; two of them make a 128-bit digest.
    """

    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, data: np.ndarray, seed: int = 1):
        random = np.random.default_rng(seed)
        values = random.integers(1, 1 << 63, 256, np.uint64)
        base = int(random.integers(1, 1 << 62)) * 8 + 5
        up, self.down = self._tables(seed, base, len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[: len(data)], out=self.sums[1:])

    @classmethod
    def _tables(cls, seed: int, base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
        if seed not in cls._powers or len(cls._powers[seed][0]) < n:
            size = max(CHUNK_BYTES + 4096, n)
            factors = np.array([[base], [pow(base, -1, 1 << 64)]], np.uint64).repeat(size, axis=1)
            factors[:, 0] = 1
            cls._powers[seed] = tuple(np.cumprod(factors, axis=1, dtype=np.uint64))
        return cls._powers[seed]

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from every position that has as many."""
        n = max(0, len(self.sums) - length)
        return mixed((self.sums[length : length + n] - self.sums[:n]) * self.down[:n])


def words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every run of bytes that are not white space; none crosses a row."""
    inside = ~_SPACES[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = ends[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(ends, starts, "right") - 1


def lowered(data: np.ndarray) -> np.ndarray:
    """ASCII capitals as small letters; other bytes as they are."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
