"""Shuffle many small numeric records as a few packed rows.

A task groups its records by bucket and sends each bucket's records as one
binary value of unsigned 64-bit columns.  That costs 8 bytes a number, against
several times as much for rows, and leaves sorting and matching to numpy.
Tasks drop what they can settle alone before sending, so a frequent key
reaches its bucket at most once per batch of input rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKED_SCHEMA = "bucket long, records binary"
RECORDS_PER_BUCKET = 250_000


def bucket_count(records: int) -> int:
    """Buckets that keep about RECORDS_PER_BUCKET records each, at any input size."""
    return max(32, -(-int(records) // RECORDS_PER_BUCKET))


def text_bytes(texts: DataFrame, column: str) -> int:
    """UTF-8 bytes of all texts of a column."""
    return texts.agg(F.sum(F.octet_length(column))).first()[0] or 0


def pack(buckets: np.ndarray, columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row per bucket with that bucket's records."""
    if not len(buckets):
        return
    order = np.argsort(buckets, kind="stable")
    table = np.stack([c.astype(np.uint64, copy=False)[order] for c in columns])
    ids, firsts = np.unique(buckets[order], return_index=True)
    ends = np.append(firsts[1:], len(order))
    rows = [table[:, a:b].tobytes() for a, b in zip(firsts.tolist(), ends.tolist())]
    yield pa.RecordBatch.from_arrays([pa.array(ids.astype(np.int64)), pa.array(rows, pa.binary())],
                                     names=["bucket", "records"])


def unpack(records: pa.ChunkedArray, width: int) -> np.ndarray:
    """The records of all given rows as an array of ``width`` rows."""
    parts = [np.frombuffer(x.as_buffer(), dtype=np.uint64).reshape(width, -1) for x in records]
    return np.concatenate(parts, axis=1) if parts else np.zeros((width, 0), dtype=np.uint64)


def signed(column: np.ndarray) -> pa.Array:
    """Unsigned 64-bit values as Spark's signed long, bit for bit."""
    return pa.array(np.ascontiguousarray(column).view(np.int64))
