"""A Merkle tree over a dataset, with a proof for every row.

Leaves are numbered within their group.  The digits of the number place a leaf in
the tree, so a level is built by grouping one digit away: the nodes of a run
become an array of structs inside their parent.  A row holds at most
``FAN_OUT ** LEVELS`` nested leaves.  Such blocks are the leaves of the next tier
of the tree, which is built the same way.  Taking the arrays apart again gives
every leaf the siblings on its path; only a path from a block to the root is
looked up, once for a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.config import materialize

FAN_OUT = 8
LEVELS = 4
BLOCK = FAN_OUT ** LEVELS
# One step of a path: the digests of the siblings before and after the node, joined.
PATH = "array<struct<before: string, after: string>>"


def field_digest(*fields: Column) -> Column:
    """SHA-256, in hex, of the fields: ``-`` for null, else UTF-8 byte count, ``:`` and value."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[
        F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add ``rank``, from 0 by ``(id, node)`` within ``tree``, and ``total``, the tree's leaves.

    The sorted rows are written with their place in the written part, so that
    only one row for each part and tree is needed to turn places into ranks.
    """
    spark = leaves.sparkSession
    # Written first, as sorting reads its input twice.
    leaves = materialize(spark, leaves, "leaves")
    rows = materialize(spark, leaves.orderBy("tree", "id", "node").withColumn(
        "place", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("place", 33).alias("part")
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("tree", part).agg(F.min("place").alias("first"), F.count("*").alias("n"))
              .select(F.col("tree").alias("of"), F.col("part").alias("in"),
                      (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                      F.sum("n").over(Window.partitionBy("tree")).alias("total")))
    same = F.col("tree").eqNullSafe(F.col("of")) & (F.shiftright("place", 33) == F.col("in"))
    return rows.join(starts, same).withColumn("rank", F.col("place") + F.col("shift")).drop("of", "in", "shift", "place")


def _blocks(nodes: DataFrame, payload: list[str]) -> DataFrame:
    """Nest ``nodes(tree, rank, total, node, *payload)`` to ``(tree, block, total, node, parts)``.

    ``total`` counts the tree's nodes.  A level that has only one stays as it is.
    """
    digit = [F.expr(f"rank DIV {FAN_OUT ** i} % {FAN_OUT}").cast("int").alias(f"d{i}") for i in range(LEVELS)]
    rows = (nodes.select("tree", F.expr(f"rank DIV {BLOCK}").alias("block"), "total", *digit, "node", *payload)
            .repartition("tree", "block"))
    inner = payload
    for level in range(LEVELS):
        keys = ["tree", "block", "total", *[f"d{i}" for i in range(level + 1, LEVELS)]]
        several = F.col("total") > FAN_OUT ** level
        run = F.array_sort(F.collect_list(F.struct(F.col(f"d{level}").alias("d"), "node", *inner)))
        rows = (rows.groupBy(*keys).agg(run.alias("parts")).withColumn("node", F.when(
            several, F.sha2(F.array_join("parts.node", ""), 256)).otherwise(F.col("parts")[0]["node"])))
        inner = ["parts"]
    return rows


def _unnested(blocks: DataFrame, outer: list[str], payload: list[str]) -> DataFrame:
    """One row per node nested in ``blocks``: ``outer``, ``node``, ``payload`` and ``path``, extended at its start."""
    outer = [*outer, "total"]
    rows = blocks.select(*outer, "parts", "path")
    for level in reversed(range(LEVELS)):
        # Null at a level with one node, which has no siblings and is not hashed.
        siblings = F.when(F.col("total") > FAN_OUT ** level, F.struct(F.array_join(F.slice("nodes", F.lit(1), F.col("at")), "").alias("before"),
            F.array_join(F.slice("nodes", F.col("at") + 2, F.lit(FAN_OUT)), "").alias("after")))
        rows = (rows.select(*outer, "path", F.col("parts.node").alias("nodes"), F.posexplode("parts").alias("at", "part"))
                .select(*outer, F.concat(F.array(siblings), "path").alias("path"),
                        *(["part.parts"] if level else ["part.node", *[f"part.{c}" for c in payload]])))
    return rows


def _paths(nodes: DataFrame) -> DataFrame:
    """``(tree, rank, path, root)`` of ``nodes(tree, rank, total, node)``, tier by tier; one row per block or tree."""
    spark = nodes.sparkSession
    blocks = materialize(spark, _blocks(nodes, ["rank"]), "tier")
    return _unnested(_with_paths(blocks), ["tree", "root"], ["rank"]).select("tree", "rank", "path", "root")


def _with_paths(blocks: DataFrame) -> DataFrame:
    """Add each block's ``path`` to its tree's ``root``."""
    if blocks.where(F.col("total") > BLOCK).isEmpty():
        return blocks.withColumn("path", F.array().cast(PATH)).withColumn("root", F.col("node"))
    above = _paths(blocks.select("tree", F.col("block").alias("rank"), F.ceil(F.col("total") / BLOCK).alias("total"), "node"))
    above = above.select(F.col("tree").alias("of"), F.col("rank").alias("at"), "path", "root")
    return blocks.join(above, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))).drop("of", "at")


def merkle_proofs(leaves: DataFrame) -> DataFrame:
    """Build one tree per group and a tree over their roots, and prove every leaf.

    ``leaves``: ``tree`` (the group, may be null), ``id`` (orders its leaves, null
    first), ``node`` (the leaf's digest in hex) and ``claimed`` (the digest to
    check, null for ``node``).  While several nodes remain, every FAN_OUT
    consecutive ones are replaced by the SHA-256 of their joined digests; a lone
    leaf is its own root.  Group roots, ordered by group with null first, form a
    tree in the same way.

    Returns per leaf: ``tree``, ``id``, ``node``, ``subroot`` (of its group),
    ``root``, ``proof`` (the siblings' digests joined, level by level and left to
    right) and ``folded`` (the root that ``claimed`` and the proof lead to).
    Repeated rows are leaves of their own.  No leaves give an empty result.
    """
    spark = leaves.sparkSession
    blocks = materialize(spark, _blocks(_numbered(leaves), ["id", "claimed"]), "blocks")
    groups = _with_paths(blocks).withColumnRenamed("root", "subroot")
    # One row per group is sorted, never leaves.
    by_name = Window.orderBy(F.col("tree").asc_nulls_first())
    tops = (groups.select("tree", "subroot").distinct()
            .select(F.lit(0).alias("all"), "tree", "subroot", (F.row_number().over(by_name) - 1).cast("long").alias("rank"),
                    F.count("*").over(Window.partitionBy()).alias("total")))
    tops = materialize(spark, tops, "groups")
    above = _paths(tops.select(F.col("all").alias("tree"), "rank", "total", F.col("subroot").alias("node")))
    ends = (tops.join(above.select("rank", F.col("path").alias("rest"), "root"), "rank")
            .select(F.col("tree").alias("of"), "rest", "root"))
    rooted = (groups.join(ends, F.col("tree").eqNullSafe(F.col("of")))
              .withColumn("path", F.concat("path", "rest")))
    rows = _unnested(rooted, ["tree", "subroot", "root"], ["id", "claimed"])
    steps = F.filter("path", lambda s: s.isNotNull())
    return rows.withColumn("steps", steps).select(
        "tree", "id", "node", "subroot", "root",
        F.array_join(F.transform("steps", lambda s: F.concat(s["before"], s["after"])), "").alias("proof"),
        F.aggregate("steps", F.coalesce("claimed", "node"),
                    lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256)).alias("folded"))
