"""Blocks of vectors and merged top lists, shared by the vector searches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SCHEMA = "part int, ids binary, vectors binary"


def usable(table: DataFrame, id_column: str, vector_column: str) -> tuple[DataFrame, int]:
    """``(id, vector)`` of complete, finite vectors as doubles, and their length.

    Only vectors of the most frequent length are comparable; others are left out.
    """
    vectors = table.select(F.col(id_column).cast("long").alias("id"),
                           F.col(vector_column).cast("array<double>").alias("vector")).where(
        "id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))")
    length = (vectors.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"))
              .orderBy(F.desc("n"), "length").first())
    length = length.length if length else 0
    return vectors.where(F.size("vector") == length), length


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """A list column without nulls as a matrix."""
    return column.flatten().to_numpy().reshape(-1, length)


def blocks(vectors: DataFrame, length: int,
           parts: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Pack vectors by part, one row per part and batch of input rows.

    ``parts`` gives, from ids and vectors, row numbers and the part of each; a
    row may go to several parts.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, values = batch.column(0).to_numpy(), matrix(batch.column(1), length)
            rows, part = parts(ids, values)
            for p in np.unique(part).tolist():
                own = rows[part == p]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p], pa.int32()), pa.array([ids[own].tobytes()], pa.binary()),
                     pa.array([values[own].tobytes()], pa.binary())], names=["part", "ids", "vectors"])

    return vectors.select("id", "vector").mapInArrow(pack, BLOCK_SCHEMA)


def unblock(ids: pa.Scalar, vectors: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids.as_buffer(), dtype=np.int64)
    return ids, np.frombuffer(vectors.as_buffer(), dtype=np.float64).reshape(len(ids), -1)


def without_spare_copies(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Rows, by id, of each distinct vector's ``k + 1`` smallest ids.

    A top list of ``k`` that breaks ties by id, and leaves out the query's own
    row, never holds others.
    """
    order = np.argsort(ids, kind="stable")
    raw = np.ascontiguousarray(vectors[order]).view(np.dtype((np.void, vectors.shape[1] * 8))).ravel()
    _, group = np.unique(raw, return_inverse=True)
    by_group = np.argsort(group, kind="stable")
    starts = np.searchsorted(group[by_group], group[by_group])
    return order[np.sort(by_group[np.arange(len(ids)) - starts <= k])]


def top_ranks(found: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best rows per query, ties to smaller ids."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
