"""Deal documents to shards of equal row counts, keeping equal texts together.

Balanced label propagation: linked documents (those with equal texts) start
spread evenly, and in every round each wants to join the shard that holds most
of its neighbours.  Moves between two shards are allowed in pairs, plus what
fits the free room of the target, so no shard ever exceeds its quota.  Groups
that are still split after the last round are packed into the room left, the
largest first.  Documents without links fill the rest.

Rounds work on how many documents of a group a shard holds, at most one row
per group and shard, so the size of a group doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.config import materialize
from chatpulse.llm.ranks import ROWS_PER_SLICE, rank_within

MOST_ROUNDS = 12


def _spread(groups: DataFrame, rows: int, shards: int) -> DataFrame:
    """``(group, shard, n)``: the groups' documents dealt out in turn, so evenly to the last one."""
    slices = max(1, rows // ROWS_PER_SLICE)
    sliced = groups.withColumn("slice", F.pmod(F.xxhash64("group"), F.lit(slices)))
    starts = (sliced.groupBy("slice").agg(F.sum("n").alias("total"))
              .withColumn("start", F.sum("total").over(Window.orderBy("slice")) - F.col("total")).drop("total"))
    inside = Window.partitionBy("slice").orderBy("group")
    return (sliced.withColumn("before", F.sum("n").over(inside) - F.col("n")).join(starts, "slice")
            .withColumn("k", F.explode(F.sequence(F.lit(0), F.least("n", F.lit(shards)) - 1)))
            .select("group", ((F.col("start") + F.col("before") + F.col("k")) % shards).cast("int").alias("shard"),
                    F.expr(f"(n - k + {shards - 1}) DIV {shards}").alias("n")))


def propagate(groups: DataFrame, quotas: DataFrame, shards: int) -> DataFrame:
    """``(group, shard, n)``: where each group's documents go.

    ``groups``: ``(group, n)``; ``quotas``: ``(shard, quota)``, which the groups
    together may not exceed.
    """
    spark = groups.sparkSession
    rows = groups.count()
    cells = materialize(spark, _spread(groups, rows, shards), "cells")
    slices = max(1, rows // ROWS_PER_SLICE)
    largest = quotas.agg(F.max("quota")).first()[0]
    for number in range(MOST_ROUNDS):
        room = (quotas.join(cells.groupBy("shard").agg(F.sum("n").alias("held")), "shard", "left")
                .select("shard", (F.col("quota") - F.coalesce("held", F.lit(0))).alias("room")))
        # A group prefers a shard that can take all of it; among full ones, it swaps with groups that prefer the other
        # shard, and ties fall anew each round so that these exist.  Too large for any, it fills one and then the next.
        best = (cells.join(room, "shard").join(groups.withColumnRenamed("n", "all"), "group").groupBy("group")
                .agg(F.reverse(F.array_sort(F.collect_list(F.struct(
                    (F.col("room") >= F.col("all") - F.col("n")).alias("fits"), "n",
                    F.xxhash64("group", "shard", F.lit(number)).alias("tie"), "shard", "room")))).alias("best"),
                     F.first("all").alias("all"))
                .select("group", F.col("best")[0]["shard"].alias("first"), F.expr(
                    f"IF(all > {largest} AND best[0].room <= 0 AND size(best) > 1, best[1], best[0])").alias("top")))
        wishes = (cells.join(best, "group").where("shard <> top.shard AND shard <> first")
                  .select("group", "shard", "n", F.col("top.shard").alias("target"), F.col("top.n").alias("pull")))
        flows = wishes.groupBy("shard", "target").agg(F.sum("n").alias("out"))
        back = flows.select(F.col("shard").alias("target"), F.col("target").alias("shard"), F.col("out").alias("back"))
        allowed = (flows.join(back, ["shard", "target"], "left").join(room.withColumnRenamed("shard", "target"), "target")
                   .withColumn("pairs", F.least("out", F.coalesce("back", F.lit(0))))
                   .withColumn("single", F.col("out") - F.col("pairs"))
                   .withColumn("wanted", F.greatest("room", F.sum("single").over(Window.partitionBy("target")), F.lit(1)))
                   .withColumn("upto", F.sum("single").over(Window.partitionBy("target").orderBy("shard")))
                   .select("shard", "target", F.expr(
                       "pairs + room * upto DIV wanted - room * (upto - single) DIV wanted").alias("allowed")))
        # Each slice of the groups has its share of an allowance, so one sort never holds a whole shard.
        piece = F.pmod(F.xxhash64("group"), F.lit(slices))
        turn = Window.partitionBy("shard", "target", "slice").orderBy(F.desc("pull"), "group")
        share = F.expr(f"(allowed + {slices - 1} - slice) DIV {slices}")
        moves = (wishes.withColumn("slice", piece)
                 .withColumn("before", F.sum("n").over(turn) - F.col("n")).join(allowed, ["shard", "target"])
                 .withColumn("moved", F.greatest(F.lit(0), F.least("n", share - F.col("before")))).where("moved > 0"))
        moves = materialize(spark, moves.select("group", "shard", "target", "moved"), "moves")
        if moves.isEmpty():
            break
        cells = materialize(spark, cells.union(moves.selectExpr("group", "shard", "-moved"))
                            .union(moves.selectExpr("group", "target", "moved"))
                            .groupBy("group", "shard").agg(F.sum("n").alias("n")).where("n > 0"), "cells")
    return _unite(groups, cells, quotas, rows, largest)


def _pack(sizes: dict[int, int], room: dict[int, int], largest: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Deal groups to shards, the largest first, and count those split though no larger than a shard.

    ``sizes``: how many groups there are of each size.  Returns rows ``(n, first,
    end, shard, part)``: the groups of size ``n`` numbered from ``first`` to before
    ``end`` have ``part`` documents in the shard.
    """
    plan, room = [], dict(room)

    def split(n: int, place: int) -> None:
        left = n
        for shard in sorted(room, key=room.get, reverse=True):
            part = min(left, room[shard])
            if part:
                plan.append((n, place, place + 1, shard, part))
                room[shard], left = room[shard] - part, left - part

    late = []
    for n, count in sorted(sizes.items(), reverse=True):
        place = 0
        for shard in sorted(room, key=room.get, reverse=True):
            whole = min(count - place, room[shard] // n)
            if whole:
                plan.append((n, place, place + whole, shard, n))
                room[shard], place = room[shard] - whole * n, place + whole
        # Smaller groups go first, unless no shard could ever hold this one.
        for place in range(place, count):
            split(n, place) if n > largest else late.append((n, place))
    for n, place in late:
        split(n, place)
    return plan, len(late)


def _unite(groups: DataFrame, cells: DataFrame, quotas: DataFrame, rows: int, largest: int) -> DataFrame:
    """``cells`` with the split groups packed anew; all groups, if that leaves fewer of them split.

    Only the number of groups of each size comes to the driver.  There are few
    sizes: k different ones take k * k / 2 documents.
    """
    spark = cells.sparkSession
    split = materialize(spark, cells.groupBy("group").agg(F.sum("n").alias("n"), F.count("*").alias("shards"))
                        .where(f"shards > 1 AND n <= {largest}").select("group", "n"), "split")
    if split.isEmpty():
        return cells

    def packed(some: DataFrame, others: DataFrame) -> tuple[list[tuple[int, int, int, int, int]], int]:
        held = {x.shard: x.n for x in others.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        room = {x.shard: x.quota - held.get(x.shard, 0) for x in quotas.collect()}
        return _pack({x.n: x.k for x in some.groupBy("n").agg(F.count("*").alias("k")).collect()}, room, largest)

    others = cells.join(split, "group", "left_anti")
    plan, cut = packed(split, others)
    if cut:
        whole_plan, fewer = packed(groups, cells.limit(0))
        if fewer < cut:
            plan, split, others = whole_plan, groups, cells.limit(0)
    plan = F.broadcast(spark.createDataFrame(plan, "n long, first long, end long, shard int, part long"))
    dealt = rank_within(split, rows, ["n"], ["group"], "place").join(plan, "n").where("place >= first AND place < end")
    return materialize(spark, others.select("group", "shard", "n").union(
        dealt.select("group", "shard", F.col("part").alias("n"))), "cells")


def shard_documents(docs: DataFrame, shards: int = 24, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Give every document a shard and a slot there.

    Row counts of shards differ by one at most.  Documents with equal texts share
    a shard as far as that allows.  Returns per row: the id column, ``size``
    (UTF-8 bytes of the text and 8), ``text_crc32``, ``shard`` (from 0) and
    ``slot`` (from 0, without gaps in a shard).  A null text counts as empty.
    Rows may repeat, and ids may be null.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = materialize(spark, docs.select(
        F.col(id_column).alias("id"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.md5(text).alias("group")), "rows")
    counts = materialize(spark, rows.groupBy("group").agg(F.count("*").alias("n")).where("n > 1"), "groups")
    total = rows.count()
    quotas = spark.range(shards).select(F.col("id").cast("int").alias("shard"), F.expr(
        f"{total // shards} + IF(id < {total % shards}, 1, 0)").alias("quota"))
    cells = propagate(counts, quotas, shards)

    def ranges(table: DataFrame, keys: list[str]) -> DataFrame:
        upto = F.sum("n").over(Window.partitionBy(*keys).orderBy("shard"))
        return table.withColumn("end", upto).withColumn("first", F.col("end") - F.col("n")).drop("n")

    free = ranges(quotas.join(cells.groupBy("shard").agg(F.sum("n").alias("held")), "shard", "left").select(
        "shard", (F.col("quota") - F.coalesce("held", F.lit(0))).alias("n")), [])
    identity = ["id", "size", "text_crc32"]
    linked = rank_within(rows.join(counts.select("group"), "group", "left_semi"), total, ["group"], identity, "place")
    alone = rank_within(rows.join(counts.select("group"), "group", "left_anti"), total, [], identity, "place")
    here = "place >= first AND place < end"
    # `free` has one row per shard.
    dealt = materialize(spark, linked.join(ranges(cells, ["group"]), "group").where(here).select(*identity, "shard").union(
        alone.join(F.broadcast(free), F.expr(here)).select(*identity, "shard")), "dealt")
    return rank_within(dealt, total, ["shard"], identity, "slot").select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", "slot")
