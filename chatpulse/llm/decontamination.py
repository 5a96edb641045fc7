"""Find benchmark passages in training documents, and remove them.

The benchmark's word windows, few against the corpus, are a hash table that
every task holds.  Documents are scanned once and in place.  A window of 10
words holds one of the 5-word blocks that start at every 6th word, so only these
are looked up first; around a block that some item has, whole windows are looked
up and compared word by word.  Only word counts and hits are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.config import materialize
from chatpulse.functions import evaluate_once
from chatpulse.llm.columns import lower_ascii, unused_names

# Words are runs of letters, digits and characters beyond ASCII; these characters lie between them.
BETWEEN = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# Windows that a task holds at once, some 200 bytes each.  Larger benchmarks are scanned for in several blocks.
BLOCK_WINDOWS = 500_000


def _words(text: Column) -> Column:
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), f"[{BETWEEN}]+"), "")


def benchmark_windows(benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text",
                      window: int = 10) -> DataFrame:
    """``(code, words, items)``: the distinct windows and the ids, as text, of the items that hold them.

    An item of fewer words than ``window`` is one window; one without words has
    none.  Windows of an item without an id have no id, but still count.
    """
    items = (benchmark.select(F.col(id_column).cast("string").alias("item"), _words(F.col(text_column)).alias("w"))
             .where("size(w) > 0").withColumn("length", F.least(F.lit(window), F.size("w")))
             .select("item", F.explode(F.expr("transform(sequence(1, size(w) - length + 1), i -> slice(w, i, length))"))
                     .alias("words")))
    return (items.groupBy("words").agg(F.collect_set("item").alias("items"))
            .select(F.xxhash64("words").alias("code"), "words", "items"))


def _scan(docs: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """``(id, mark, n_words, first, length, items)``: each window of ``docs(id, mark, w)`` that is in ``windows``.

    Each document also gives a row with ``first`` 0 and no items.
    """
    # Every window of `length` words holds a whole block that starts at a multiple of `step`.
    block, step = "CAST((length + 1) DIV 2 AS INT)", "CAST(length DIV 2 + 1 AS INT)"
    blocks = (windows.withColumn("length", F.size("words"))
              .select(F.explode(F.expr(f"transform(sequence(1, {step}), i -> xxhash64(slice(words, i, {block})))"))
                      .alias("block_code")).distinct().withColumn("known", F.lit(True)))
    starts = F.expr(f"IF(length = 0, array(0), IF(size(w) < length, array(), sequence(1, size(w) - {block} + 1, {step})))")
    probed = (docs.withColumn("length", F.explode(F.array(F.lit(0), *map(F.lit, lengths))))
              .withColumn("at", F.explode(starts))
              .withColumn("block_code", F.when(F.col("at") > 0, F.xxhash64(F.expr(f"slice(w, at, {block})"))))
              .join(F.broadcast(blocks), "block_code", "left").where("at = 0 OR known"))
    around = F.expr(f"""IF(at = 0, array(0), filter(sequence(at - {step} + 1, at),
                        i -> i > 0 AND i + length <= size(w) + 1))""")
    here = F.slice("w", F.col("first"), F.col("length"))
    return (probed.withColumn("first", F.explode(around))
            .withColumn("code", F.when(F.col("first") > 0, F.xxhash64(here)))
            .join(F.broadcast(windows), "code", "left")
            .where((F.col("first") == 0) | F.when(F.col("first") > 0, here == F.col("words")))
            .select("id", "mark", F.size("w").cast("long").alias("n_words"), "first", "length", "items"))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        item_column: str = "item_id", item_text_column: str = "text", window: int = 10) -> DataFrame:
    """Say which words of each document lie in a benchmark window.

    A window is ``window`` consecutive words of an item, A-Z counting as a-z, or
    a shorter item as a whole.  Returns one row per input row: the id column,
    ``text_hash`` (``xxhash64`` of the text), ``n_words``, ``hit_words`` (places,
    from 1, of the words inside an occurrence) and ``item_ids`` (text, sorted, of
    the items with such windows).  Other columns are ignored.  A null text has
    no words.  Rows may repeat, and ids may be null or name several texts.  An
    empty benchmark hits nothing; an empty table of documents gives an empty result.
    """
    spark = docs.sparkSession
    windows = materialize(spark, benchmark_windows(benchmark, item_column, item_text_column, window), "windows")
    # At most `window` rows: one for each length.
    counts = {r.length: r.n for r in windows.groupBy(F.size("words").alias("length")).agg(
        F.count("*").alias("n")).collect()}
    blocks = max(1, -(-sum(counts.values()) // BLOCK_WINDOWS))

    # Rows of equal id and text have the same hits, so both together name a row.
    scanned = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("mark"),
                          evaluate_once(_words(F.col(text_column))).alias("w"))
    parts = [_scan(scanned, windows.where(F.pmod("code", F.lit(blocks)) == i) if blocks > 1 else windows, sorted(counts))
             for i in range(blocks)]
    places = """array_sort(array_distinct(flatten(transform(spans, s -> sequence(s.first, s.first + s.length - 1)))))"""
    return (reduce(DataFrame.union, parts).groupBy("id", "mark")
            .agg(F.max("n_words").alias("n_words"), F.count_if(F.col("first") == 0).alias("rows"),
                 F.collect_set(F.when(F.col("first") > 0, F.struct("first", "length"))).alias("spans"),
                 F.collect_set("items").alias("items"))
            .withColumn("copy", F.explode(F.expr(f"sequence(1, CAST(rows DIV {blocks} AS INT))")))
            .select(F.col("id").alias(id_column), F.col("mark").alias("text_hash"), "n_words",
                    F.expr(places).alias("hit_words"),
                    F.array_sort(F.array_distinct(F.flatten("items"))).alias("item_ids")))


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          whole_documents: bool = False, **settings) -> DataFrame:
    """The documents without benchmark passages, or without the documents that hold one.

    A passage goes together with the punctuation and white space up to the next
    word; the rest of the text stays as it is.  ``settings`` are those of
    :func:`find_benchmark_text`.
    """
    found = find_benchmark_text(docs, benchmark, id_column, text_column, **settings).where("size(hit_words) > 0")
    hit_id, text_hash, n_words, places, pieces = unused_names(docs, "hit_id", "text_hash", "n_words", "places", "pieces")
    hits = found.select(id_column, "text_hash", "n_words", "hit_words").distinct().toDF(hit_id, text_hash, n_words, places)
    same = F.col(id_column).eqNullSafe(F.col(hit_id)) & (F.xxhash64(text_column) == F.col(text_hash))
    if whole_documents:
        return docs.join(hits, same, "left_anti")
    text = F.col(text_column)
    split = F.when(F.col(n_words).isNotNull(), F.regexp_extract_all(text, F.lit(f"[^{BETWEEN}]+[{BETWEEN}]*"), F.lit(0)))
    kept = F.array_except(F.sequence(F.lit(1), F.col(n_words).cast("int")), F.col(places))
    cut = F.concat(F.regexp_extract(text, f"^[{BETWEEN}]*", 0),
                   F.array_join(F.transform(kept, lambda i: F.element_at(F.col(pieces), i)), ""))
    return (docs.join(hits, same, "left").withColumn(pieces, evaluate_once(split))
            .withColumn(text_column, F.when(F.col(n_words).isNotNull(), cut).otherwise(text)).select(*docs.columns))
