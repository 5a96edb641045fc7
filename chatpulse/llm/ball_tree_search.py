"""Exact largest inner products by branch and bound over ball trees.

Every block of the table is a shard with a ball tree of its own.  The inner
product of a query with any vector in a ball is at most ``q.c + |q| r``.  A
query visits leaves from the highest bound down and stops when the next bound
is under its kth best score.  Each query is first searched in one shard, and
the others start from the kth score found there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.config import materialize
from chatpulse.llm.vectors import blocks, top_ranks, unblock, usable, without_spare_copies

LEAF_ROWS = 128
EXACT = float(1 << 53)  # up to here doubles hold every integer


def build_tree(vectors: np.ndarray) -> tuple[list[tuple[int, int, int]], np.ndarray, np.ndarray, np.ndarray]:
    """Halve balls along their widest direction until leaves hold LEAF_ROWS rows.

    Returns nodes ``(parent, first, end)`` over the row order, parents first,
    then centres, radii and that order.
    """
    order, nodes, centres, radii = np.arange(len(vectors)), [(-1, 0, len(vectors))], [], []
    at = 0
    while at < len(nodes):
        _, first, end = nodes[at]
        own = vectors[order[first:end]]
        centre = own.mean(axis=0)
        away = np.linalg.norm(own - centre, axis=1)
        centres.append(centre)
        radii.append(away.max())
        if end - first > LEAF_ROWS and away.max() > 0:
            far = own[away.argmax()]
            other = own[np.linalg.norm(own - far, axis=1).argmax()]
            half = (end - first) // 2
            order[first:end] = order[first:end][np.argpartition(own @ (far - other), half)]
            nodes += [(at, first, first + half), (at, first + half, end)]
        at += 1
    return nodes, np.array(centres), np.array(radii), order


def search(query: np.ndarray, q: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
           least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query numbers, ids and scores that may belong to the ``k`` best; ``least``: scores to reach."""
    nodes, centres, radii, order = build_tree(vectors)
    ids, vectors = ids[order], vectors[order]
    size = np.linalg.norm(q, axis=1)[:, None]
    bound = q @ centres.T + size * radii
    bound += 1e-9 * size * (np.linalg.norm(centres, axis=1) + radii) + 1e-6  # for rounding
    parents = {parent for parent, _, _ in nodes}
    for i, (parent, _, _) in enumerate(nodes[1:], 1):
        np.minimum(bound[:, i], bound[:, parent], out=bound[:, i])
    leaves = np.array([i for i in range(len(nodes)) if i not in parents])
    turn = leaves[np.argsort(-bound[:, leaves], axis=1, kind="stable")]
    whole = np.abs(q).max() * np.abs(vectors).max() * vectors.shape[1] < EXACT
    if not whole:
        q, vectors = q.astype(np.int64), vectors.astype(np.int64)
    none = np.iinfo(np.int64).min
    best = np.full((len(q), k), none)
    best_ids = np.full((len(q), k), np.iinfo(np.int64).max)
    active = np.arange(len(q))
    for visit in range(len(leaves)):
        node = turn[active, visit]
        reach = np.maximum(least[active], best[active, -1])
        go = bound[active, node] >= reach
        active, node = active[go], node[go]
        if not len(active):
            break
        for leaf in np.unique(node).tolist():
            rows, (_, first, end) = active[node == leaf], nodes[leaf]
            score = (q[rows] @ vectors[first:end].T).astype(np.int64)
            score[query[rows, None] == ids[first:end]] = none
            scores = np.concatenate([best[rows], score], axis=1)
            names = np.concatenate([best_ids[rows], np.broadcast_to(ids[first:end], score.shape)], axis=1)
            top = np.lexsort((names, -scores.astype(np.float64) if whole else ~scores), axis=1)[:, :k]
            best[rows], best_ids[rows] = np.take_along_axis(scores, top, 1), np.take_along_axis(names, top, 1)
    row, column = np.nonzero((best > none) & (best >= least[:, None]))
    return row, best_ids[row, column], best[row, column]


def largest_inner_products(table: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
                           vector_column: str = "embedding", scale: int = 256) -> DataFrame:
    """For the rows where ``is_query`` holds, the ``k`` other rows of highest score, exactly.

    A component x counts as ``floor(scale * x)``; the score is the inner product
    of these integers.  Returns ``(query_id, rank, vec_id, score)``, best first
    and ties to the smaller id.  Vectors that are null, hold null or non-finite
    components or have an unusual length take no part.  Scores must fit 64 bits.
    """
    spark = table.sparkSession
    vectors, length = usable(table, id_column, vector_column)
    vectors = vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    query_ids = table.where(is_query).select(F.col(id_column).cast("long").alias("id")).distinct()

    def one_part(ids: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.arange(len(ids)), np.zeros(len(ids), dtype=np.int64)

    number = F.xxhash64("ids")
    shards = materialize(spark, blocks(vectors, length, one_part).select(number.alias("shard"), "ids", "vectors"), "shards")
    asked = materialize(spark, blocks(vectors.join(query_ids, "id", "left_semi"), length, one_part)
                        .select("ids", "vectors", number.alias("asked")), "queries")
    schema = "query_id long, vec_id long, score long, asked long"

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                query, q = unblock(batch.column(0)[i], batch.column(1)[i])
                ids, v = unblock(batch.column(2)[i], batch.column(3)[i])
                reached = batch.column(4)[i]
                least = np.full(len(query), np.iinfo(np.int64).min)
                if reached.is_valid and len(reached):
                    known = np.array([(x["query_id"], x["least"]) for x in reached.as_py()], dtype=np.int64)
                    known = known[np.argsort(known[:, 0])]
                    at = np.minimum(np.searchsorted(known[:, 0], query), len(known) - 1)
                    least = np.where(known[at, 0] == query, known[at, 1], least)
                keep = without_spare_copies(ids, v, k)
                row, found, score = search(query, q, ids[keep], v[keep], k, least)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query[row]), pa.array(found), pa.array(score),
                     pa.array(np.full(len(row), batch.column(5)[i].as_py(), dtype=np.int64))],
                    names=["query_id", "vec_id", "score", "asked"])

    # Blocks of the stated queries meet blocks of the table: all pairs of blocks, never of rows.
    sides = asked.select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), "asked")
    home = shards.agg(F.min("shard")).first()[0]
    columns = ["query_ids", "queries", "ids", "vectors", "reached", "asked"]
    start = sides.withColumn("reached", F.lit(None).cast("array<struct<query_id: long, least: long>>"))
    first = materialize(spark, start.crossJoin(shards.where(F.col("shard") == home)).select(*columns)
                        .mapInArrow(visit, schema), "first")
    reached = (first.groupBy("asked", "query_id").agg(F.min("score").alias("least"), F.count("*").alias("n"))
               .where(F.col("n") == k).groupBy("asked").agg(F.collect_list(F.struct("query_id", "least")).alias("reached")))
    rest = sides.join(reached, "asked", "left").crossJoin(shards.where(F.col("shard") != home)).select(*columns)
    return top_ranks(first.union(rest.mapInArrow(visit, schema)), k)
