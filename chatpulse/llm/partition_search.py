"""Approximate nearest neighbours by learned partitions.

On a bounded sample, the graph of nearest neighbours is cut into parts of equal
size that keep neighbours together.  A small classifier learns which part a
vector belongs to.  It files every vector of the table under its likeliest part
and sends each query to its several likeliest parts, where cosines are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.config import materialize
from chatpulse.llm.vectors import blocks, top_ranks, unblock, usable, without_spare_copies

NEIGHBOURS = 10
MOST_HELD = 500_000  # rows that a task keeps before it hands results on
_FOUND = np.dtype([("query_id", np.int64), ("vec_id", np.int64), ("score", np.float64)])


def neighbour_graph(vectors: np.ndarray, k: int = NEIGHBOURS) -> np.ndarray:
    """Row numbers of the ``k`` nearest other rows by cosine; rows have length 1."""
    near = []
    for first in range(0, len(vectors), 128):
        cosine = vectors[first:first + 128] @ vectors.T
        cosine[np.arange(len(cosine)), first + np.arange(len(cosine))] = -2
        near.append(np.argpartition(-cosine, k, axis=1)[:, :k])
    return np.concatenate(near)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 20) -> np.ndarray:
    """Cut the neighbour graph into parts of near equal size.

    Starts by halving along the widest direction, then rows swap places with
    rows of the part where most of their neighbours are, if both gain together.
    """
    part = np.zeros(len(vectors), dtype=np.int64)
    for _ in range(int(np.log2(parts))):
        halved = part * 2
        for p in range(part.max() + 1):
            own = np.flatnonzero(part == p)
            centred = vectors[own] - vectors[own].mean(axis=0)
            widest = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            halved[own[np.argsort(centred @ widest, kind="stable")[len(own) // 2:]]] += 1
        part = halved
    rows = np.repeat(np.arange(len(part)), graph.shape[1])
    for _ in range(rounds):
        votes = np.zeros((len(part), parts), dtype=np.int32)
        np.add.at(votes, (rows, part[graph.ravel()]), 1)
        np.add.at(votes, (graph.ravel(), part[rows]), 1)
        gain = votes - votes[np.arange(len(part)), part][:, None]
        wish, best = gain.argmax(axis=1), gain.max(axis=1)
        moved = 0
        for a in range(parts):
            for b in range(a + 1, parts):
                out = np.flatnonzero((part == a) & (wish == b) & (best > 0))
                back = np.flatnonzero((part == b) & (wish == a) & (best > 0))
                n = min(len(out), len(back))
                out, back = (x[np.argsort(-best[x], kind="stable")[:n]] for x in (out, back))
                part[out], part[back] = b, a
                moved += n
        if not moved:
            break
    return part


def train_router(vectors: np.ndarray, targets: np.ndarray, epochs: int = 40) -> np.ndarray:
    """Weights of a softmax classifier from vectors, with a constant 1 added, to shares of parts."""
    random = np.random.Generator(np.random.PCG64(3))
    inputs = np.column_stack([vectors, np.ones(len(vectors))])
    weights, mean, square, step = np.zeros((inputs.shape[1], targets.shape[1])), 0, 0, 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(inputs)), max(1, len(inputs) // 256)):
            logits = inputs[rows] @ weights
            likely = np.exp(logits - logits.max(axis=1, keepdims=True))
            slope = inputs[rows].T @ (likely / likely.sum(axis=1, keepdims=True) - targets[rows]) / len(rows)
            step += 1
            mean = 0.9 * mean + 0.1 * slope
            square = 0.999 * square + 0.001 * slope * slope
            weights -= 0.05 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
                       vector_column: str = "embedding", parts: int = 32, target_recall: float = 0.97,
                       sample_rows: int = 4096) -> DataFrame:
    """For the rows where ``is_query`` holds, the ``k`` nearest other rows found.

    Returns ``(query_id, rank, vec_id, score)``, nearest first and ties to the
    smaller id; ``score`` is the cosine of the original vectors in double
    precision.  The graph and classifier are fitted to ``sample_rows`` rows;
    every row is indexed.  ``parts`` is a power of two.  Queries visit as many
    parts as hold ``target_recall`` of the sample's neighbours: few if vectors
    cluster, most if they spread evenly in many dimensions.  Null or zero
    vectors, and those with null or non-finite components or an unusual length,
    take no part.  Fewer than ``k`` other rows give fewer results.
    """
    spark = table.sparkSession
    vectors, length = usable(table, id_column, vector_column)
    vectors = vectors.where("exists(vector, x -> x <> 0)")
    query_ids = table.where(is_query).select(F.col(id_column).cast("long").alias("id")).distinct()
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(sample_rows).collect()
    known = _unit(np.array([x.vector for x in sample], dtype=np.float64).reshape(len(sample), length))
    while parts > 1 and len(known) < parts * 4 * NEIGHBOURS:
        parts //= 2
    if parts > 1:
        graph = neighbour_graph(known)
        part = balanced_parts(known, graph, parts)
        # A row counts for its own part and for those of its neighbours, where a query like it would look.
        shares = np.zeros((len(part), parts))
        np.add.at(shares, (np.repeat(np.arange(len(part)), NEIGHBOURS + 1),
                           part[np.column_stack([np.arange(len(part)), graph])].ravel()), 1 / (NEIGHBOURS + 1))
        weights = train_router(known, shares)
        likely = np.argsort(-(known @ weights[:-1] + weights[-1]), axis=1, kind="stable")
        needed = np.argsort(likely, axis=1)[np.arange(len(known))[:, None], likely[:, 0][graph]]
        probes = int(np.quantile(needed, target_recall, method="higher")) + 1
    else:
        weights, probes = np.zeros((length + 1, 1)), 1

    def route(most: int):
        def parts_of(ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            likely = _unit(values) @ weights[:-1] + weights[-1]
            best = np.argsort(-likely, axis=1, kind="stable")[:, :most]
            return np.repeat(np.arange(len(ids)), most), best.ravel()
        return parts_of

    stored = materialize(spark, blocks(vectors, length, route(1)), "parts")
    asked = materialize(spark, blocks(vectors.join(query_ids, "id", "left_semi"), length, route(probes)), "queries")

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros(0, dtype=_FOUND)
        for batch in batches:
            for i in range(batch.num_rows):
                query, q = unblock(batch.column(0)[i], batch.column(1)[i])
                ids, v = unblock(batch.column(2)[i], batch.column(3)[i])
                keep = without_spare_copies(ids, v, k)
                best = np.concatenate([best, _nearest(query, q, ids[keep], v[keep], k)])
                if len(best) > MOST_HELD:
                    best = _best(best, k)
                    if len(best) > MOST_HELD // 2:  # that many different queries
                        yield _batch(best)
                        best = best[:0]
        yield _batch(_best(best, k))

    pairs = asked.select("part", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")).join(stored, "part")
    found = pairs.select("query_ids", "queries", "ids", "vectors").mapInArrow(
        rerank, "query_id long, vec_id long, score double")
    return top_ranks(found, k)


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300)
    return vectors / largest / np.linalg.norm(vectors / largest, axis=1, keepdims=True)


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """Each query's ``k`` best rows, ties to smaller ids."""
    found = found[np.lexsort((found["vec_id"], -found["score"], found["query_id"]))]
    place = np.arange(len(found)) - np.searchsorted(found["query_id"], found["query_id"])
    return found[place < k]


def _batch(found: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(found[n])) for n in found.dtype.names],
                                      names=list(found.dtype.names))


def _nearest(query: np.ndarray, q: np.ndarray, ids: np.ndarray, v: np.ndarray, k: int) -> np.ndarray:
    """Each query's ``k`` best rows of a block, with one sum per pair so that equal vectors score equal."""
    q, v, out = _unit(q), _unit(v), []
    for first in range(0, len(query), 256):
        cosine = q[first:first + 256] @ v.T
        cosine[query[first:first + 256, None] == ids] = -2
        most = min(len(ids), 2 * k + 2)
        order = np.argsort(-np.round(cosine, 12), axis=1, kind="stable")[:, :most]
        exact = (q[first:first + 256, None, :] * v[order]).sum(axis=2)
        real = np.take_along_axis(cosine, order, 1) > -2
        owner = np.broadcast_to(query[first:first + 256, None], order.shape)
        found = np.zeros(int(real.sum()), dtype=_FOUND)
        found["query_id"], found["vec_id"] = owner[real], ids[order][real]
        found["score"] = np.clip(exact, -1, 1)[real]
        out.append(_best(found, k))
    return np.concatenate(out)
