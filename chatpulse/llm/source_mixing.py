"""Mix sources to target weights with hash thresholds, without sorting documents.

Every document has a fixed pseudo-random number, the hash of its id and text.
A source that should give part of its words takes the documents below a
threshold.  Thresholds come from histograms: words are summed by source, size
class and hash bucket, the bucket in which the budget runs out is found, and
only that bucket is cut into finer ones, until it holds a few documents.

Size classes keep the mix's lengths like the source's.  What the classes'
budgets leave over is spent on the other documents of the last buckets,
largest first, so a source misses its target by very little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.config import materialize
from chatpulse.llm.columns import unused_names

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 12
LAST_BUCKET_ROWS = 64
MOST_COPIES = 3


def word_count(text: str | Column) -> Column:
    """Number of words, runs of anything but spaces and tab to carriage return (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``(source, source_size, target)`` from words by source ``(source, source_size)``.

    Sources in code point order, null last, weigh ``weights``, repeating.  Each
    gets its weight's share of all words, at most MOST_COPIES times its own; the
    excess goes to the others by weight.  One row per source is sorted, never
    documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    # From the source that fills up first, the level is what the full ones leave, by weight.
    levels = (sizes.withColumn("weight", weight).withColumn("most", F.lit(MOST_COPIES) * F.col("source_size"))
              .withColumn("level", (F.sum("source_size").over(everything) - F.sum("most").over(filling) + F.col("most"))
                          / (F.sum("weight").over(everything) - F.sum("weight").over(filling) + F.col("weight"))))
    full = F.col("most") <= F.col("level") * F.col("weight")
    return (levels.withColumn("open_level", F.max(F.when(~full, F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.when(full, F.col("most")).otherwise(F.col("open_level") * F.col("weight"))
                    .cast("double").alias("target")))


def _thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """``(source, class, budget, below, bits, bucket)``: where each class's budget runs out.

    All documents whose hash, cut to ``bits`` bits, is under ``bucket`` fit the
    budget and hold ``below`` words; with that bucket they don't.
    """
    spark = sizes.sparkSession
    same = (F.col("s.source").eqNullSafe(F.col("b.source"))) & (F.col("s.class") == F.col("b.class"))
    inside = F.expr("b.bits = 0 OR shiftright(hash, 64 - b.bits) = bucket")
    finer_bits = F.expr(f"""IF(b.bits > 0 AND rows <= {LAST_BUCKET_ROWS}, b.bits, least(64, b.bits + greatest(1, least(
        {BUCKET_BITS}, ceil(log2(2 * rows / {LAST_BUCKET_ROWS}))))))""").cast("int")
    running = Window.partitionBy("source", "class").orderBy("bucket")
    edge = budgets.select("source", "class", "budget", F.lit(0).alias("below"), F.lit(0).alias("bits"),
                          F.lit(0).alias("bucket"), "rows")
    while True:
        finer = (sizes.alias("s").join(edge.alias("b"), same & inside)
                 .select("s.source", "s.class", "budget", "below", finer_bits.alias("bits"), "hash", "words")
                 .groupBy("source", "class", "budget", "below", "bits", F.expr("shiftright(hash, 64 - bits)").alias("bucket"))
                 .agg(F.sum("words").alias("words"), F.count("*").alias("rows"))
                 .withColumn("upto", F.col("below") + F.sum("words").over(running))
                 .where("upto > budget")
                 .withColumn("place", F.row_number().over(running)).where("place = 1"))
        edge = materialize(spark, finer.select(
            "source", "class", "budget", (F.col("upto") - F.col("words")).alias("below"), "bits", "bucket", "rows"),
            "thresholds")
        if edge.where(f"rows > {LAST_BUCKET_ROWS} AND bits < 64").isEmpty():
            return edge


def _last_bucket_choice(sizes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(source, chosen)``: hashes of the documents taken from the last buckets.

    In each class documents are taken by hash while its budget lasts.  What is
    left over in all classes then takes others that fit, largest first.
    """
    by_hash = Window.partitionBy("source", "class").orderBy("hash")
    inside = (F.col("s.source").eqNullSafe(F.col("e.source")) & (F.col("s.class") == F.col("e.class"))
              & F.expr("shiftright(hash, 64 - bits) = bucket"))
    rows = (sizes.alias("s").join(edges.alias("e"), inside)
            .groupBy("s.source", "s.class", "budget", "below", "hash").agg(F.sum("words").alias("words"))
            .withColumn("fits", F.col("below") + F.sum("words").over(by_hash) <= F.col("budget")))
    left = (rows.groupBy("source", "class").agg(
                (F.first("budget") - F.first("below") - F.coalesce(F.sum(F.expr("IF(fits, words, 0)")), F.lit(0)))
                .alias("left"),
                F.expr("collect_list(hash) FILTER (WHERE fits)").alias("chosen"),
                F.expr("collect_list(struct(words, hash)) FILTER (WHERE NOT fits)").alias("others"))
            .groupBy("source").agg(F.sum("left").alias("left"), F.flatten(F.collect_list("chosen")).alias("chosen"),
                                   F.reverse(F.array_sort(F.flatten(F.collect_list("others")))).alias("others")))
    filled = F.aggregate(
        "others", F.struct("left", "chosen"),
        lambda a, x: F.when(x["words"] <= a["left"], F.struct(
            (a["left"] - x["words"]).alias("left"), F.array_append(a["chosen"], x["hash"]).alias("chosen"))).otherwise(a))
    return left.select("source", filled["chosen"].alias("chosen"))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Say how often the mix takes each document so that sources meet their targets.

    Returns the input's columns and ``size`` (words), ``source_size``,
    ``target`` (both of the document's source), ``copies`` (0 to 3) and
    ``taken`` (``copies * size``).  Input columns of these names are replaced.
    A null text has no words; null is a source of its own.  Equal rows are
    taken together.  The same rows always give the same mix.
    """
    spark = docs.sparkSession
    row, of, whole, cuts_of, chosen = unused_names(docs, "_hash", "_source", "_whole", "_cuts", "_chosen")
    own = [c for c in docs.columns if c.lower() not in ("size", "source_size", "target", "copies", "taken")]
    sized = docs.select(*own, word_count(text_column).alias("size"),
                        F.xxhash64(id_column, text_column).alias(row))
    size_class = F.length(F.bin("size"))
    sizes = materialize(spark, sized.select(
        F.col(source_column).alias("source"), size_class.alias("class"), F.col(row).alias("hash"),
        F.col("size").alias("words")), "sizes")
    classes = materialize(spark, sizes.groupBy("source", "class").agg(
        F.sum("words").alias("class_size"), F.count("*").alias("rows")), "classes")
    targets = materialize(spark, source_targets(
        classes.groupBy("source").agg(F.sum("class_size").alias("source_size")), weights).withColumn(
        "whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))).withColumn(
        "part", F.col("target") - F.col("whole") * F.col("source_size")), "targets")
    budgets = classes.alias("c").join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source"))).select(
        "c.source", "class", "rows", F.coalesce(F.try_divide(F.col("part") * F.col("class_size"), "source_size"), F.lit(0.0))
        .alias("budget"))
    edges = _thresholds(sizes, budgets.where("budget > 0"))
    cuts = (edges.groupBy("source").agg(F.map_from_entries(F.collect_list(
                F.struct("class", F.struct("bucket", "bits")))).alias(cuts_of))
            .join(_last_bucket_choice(sizes, edges).withColumnRenamed("source", "_with"),
                  F.col("source").eqNullSafe(F.col("_with"))).withColumnRenamed("source", "_of"))
    plan = materialize(spark, targets.join(cuts, F.col("source").eqNullSafe(F.col("_of")), "left").select(
        F.col("source").alias(of), "source_size", "target", F.col("whole").alias(whole),
        cuts_of, F.col("chosen").alias(chosen)), "plan")
    cut = F.try_element_at(cuts_of, size_class)
    extra = F.coalesce((F.call_function("shiftright", F.col(row), 64 - cut["bits"]) < cut["bucket"])
                       | F.array_contains(chosen, F.col(row)), F.lit(False))
    return (sized.join(plan, F.col(source_column).eqNullSafe(F.col(of)))
            .withColumn("copies", (F.col(whole) + extra.cast("long")).cast("int"))
            .withColumn("taken", F.col("copies") * F.col("size"))
            .select(*own, "size", "source_size", "target", "copies", "taken"))
