"""Vectorised splitting and hashing of the words of a batch of texts.

A word is a run of bytes other than space and the control characters tab to
carriage return, so no word crosses a text's end and multi-byte characters
stay whole.  Texts are read from their Arrow buffers and handled in pieces of
a quarter of a megabyte; memory follows the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PIECE_BYTES = 1 << 18
ROWS_AT_ONCE = 512
TEXT_BATCH_ROWS = 2000
_STEP = 0x9E3779B97F4A7C13  # odd base of the polynomial word hash
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240607)).integers(
    1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_GAPS = np.zeros(256, dtype=bool)
_GAPS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE_VALUES[_GAPS] = 0
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]


@dataclass
class Words:
    """The words of some consecutive texts.

    ``first``: row of the first text; ``bounds``: word offsets by text (one
    more than texts); ``hashes``: one 64-bit hash a word; ``starts``: byte
    offsets of the words in ``data``; ``ends``: byte offsets of the texts.
    """

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    data: np.ndarray
    ends: np.ndarray

    def texts(self) -> Iterator[tuple[int, np.ndarray]]:
        """Row number and word hashes of each text."""
        bounds = self.bounds.tolist()
        for i in range(len(bounds) - 1):
            yield self.first + i, self.hashes[bounds[i]:bounds[i + 1]]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


class _Powers:
    """Powers of the hash base and of its inverse, grown when a longer text comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            up = np.full(n, _STEP, dtype=np.uint64)
            down = np.full(n, _STEP_INVERSE, dtype=np.uint64)
            up[0] = down[0] = 1
            self.up, self.down = np.cumprod(up), np.cumprod(down)
        return self.up, self.down


_powers = _Powers()


def in_small_batches(table: DataFrame) -> DataFrame:
    """Have the session hand rows to Python TEXT_BATCH_ROWS at a time, since texts can be long."""
    table.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXT_BATCH_ROWS)
    return table


def plain_text(column: pa.Array) -> pa.Array:
    """The column as one large_string array without nulls (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.cast(pa.large_string()).fill_null("")


def split_words(column: pa.Array, lower: bool = False) -> Iterator[Words]:
    """Words of every text of ``column``, a piece at a time; null counts as empty.

    With ``lower``, A-Z hash as a-z.
    """
    for base in range(0, len(column), ROWS_AT_ONCE):
        texts = plain_text(column.slice(base, ROWS_AT_ONCE))
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        row = 0
        while row < len(texts):
            last = int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, side="right")) - 1
            last = min(max(last, row + 1), len(texts))
            yield _piece(data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row], base + row, lower)
            row = last
    # Python workers outlive their tasks and would keep what the largest batch took.
    pa.default_memory_pool().release_unused()


def _piece(data: np.ndarray, ends: np.ndarray, first: int, lower: bool) -> Words:
    gap = _GAPS[data]
    begins = ~gap
    after_gap = np.ones(len(data), dtype=bool)
    after_gap[1:] = gap[:-1]
    after_gap[ends[:-1][ends[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins & after_gap)
    if len(starts):
        up, down = _powers.upto(len(data))
        values = (_LOWER_VALUES if lower else _BYTE_VALUES)[data]
        values *= up[:len(data)]
        hashes = mix(np.add.reduceat(values, starts) * down[starts])
    else:
        hashes = np.zeros(0, dtype=np.uint64)
    return Words(first, np.searchsorted(starts, ends), hashes, starts, data, ends)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive words."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    factor = 1
    for k in range(length):
        factor = factor * 0xD6E8FEB86659FD93 % (1 << 64)
        total += hashes[k:k + n] * np.uint64(factor)
    return mix(total)


def span_hashes(hashes: np.ndarray, firsts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``hashes[first:end]``, in one pass over all words."""
    up, down = _powers.upto(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up[:len(hashes)], out=sums[1:])
    return mix((sums[ends] - sums[firsts]) * down[firsts] + (ends - firsts).astype(np.uint64))
