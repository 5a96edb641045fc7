"""What quality filters remove, in every order in which they can be applied.

Words are encoded by a 64-bit hash: one dictionary for the whole corpus that
needs no table, so each task can encode its texts alone.  The texts of a task form
shards of a sparse document-term matrix, whose row sums and numbers of nonzero
entries are a document's words and distinct words.

Which filters a document fails doesn't depend on their order.  Documents are
therefore counted once by part and set of failed filters, at most 32 rows a part,
and all orders are evaluated on these counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from chatpulse.config import materialize
from chatpulse.llm.words import Words, in_small_batches, split_words

FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
SYMBOLS = b"#$%&*|"


@dataclass
class TermMatrix:
    """A shard of the document-term matrix in compressed sparse rows.

    Row ``i`` has the counts ``data[row_ends[i]:row_ends[i + 1]]`` of the terms
    ``terms[...]`` of the same slice.
    """

    row_ends: np.ndarray
    terms: np.ndarray
    data: np.ndarray

    def row_sums(self) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(self.data))[self.row_ends])

    def nonzeros(self) -> np.ndarray:
        return np.diff(self.row_ends)


def term_matrix(words: Words) -> TermMatrix:
    """The matrix of some consecutive texts."""
    row = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    order = np.lexsort((words.hashes, row))
    row, terms = row[order], words.hashes[order]
    first = np.ones(len(terms), dtype=bool)
    first[1:] = (terms[1:] != terms[:-1]) | (row[1:] != row[:-1])
    starts = np.flatnonzero(first)
    return TermMatrix(np.searchsorted(starts, words.bounds), terms[starts], np.diff(np.append(starts, len(terms))))


def failed_text_filters() -> callable:
    """A function of a text column: the bits of the filters A to D that each text fails."""
    capital, symbol, character = (np.zeros(256, dtype=np.int64) for _ in range(3))
    capital[65:91] = 1
    symbol[list(SYMBOLS)] = 1
    character[:] = 1
    character[0x80:0xC0] = 0  # further bytes of a character

    @arrow_udf("int")
    def failed(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts), dtype=np.int32)
        for words in split_words(texts):
            matrix = term_matrix(words)
            total, distinct = matrix.row_sums(), matrix.nonzeros()

            def inside(kind: np.ndarray) -> np.ndarray:
                return np.diff(np.append(0, np.cumsum(kind[words.data]))[words.ends])

            fails = (total < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT_PERCENT * total,
                     100 * inside(capital) > MOST_CAPITALS_PERCENT * inside(character), inside(symbol) > 0)
            out[words.first:words.first + len(total)] = sum(f.astype(np.int32) << i for i, f in enumerate(fails))
        return pa.array(out)

    return failed


def _failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, failed, n, good, toxic)`` from ``docs(id, part, failed, digest)`` and ``labels(id, good, toxic)``."""
    rows = materialize(docs.sparkSession, docs.join(labels, "id", "left").na.fill(0, ["good", "toxic"]), "flags")
    keys = ["part", "failed", "good", "toxic"]
    # A text's first document passes E, all later ones fail.  Counting all and the first ones
    # needs no join, and of many copies each task sends on only the first.
    by_id = Window.partitionBy("digest").orderBy("id")
    first = (rows.where("id IS NOT NULL").withColumn("place", F.rank().over(by_id)).where("place = 1")
             .select(*keys).union(rows.where("id IS NULL").select(*keys)))
    counts = (rows.select(*keys, F.lit(1).alias("all"), F.lit(0).alias("first"))
              .union(first.select(*keys, F.lit(0), F.lit(1)))
              .groupBy(*keys).agg(F.sum("all").alias("all"), F.sum("first").alias("first")))
    return (counts.select(*keys, F.explode(F.expr(
                "array(struct(failed AS mask, first AS n), struct(failed | 16 AS mask, all - first AS n))")).alias("c"))
            .groupBy("part", F.col("c.mask").alias("failed"))
            .agg(F.sum("c.n").alias("n"), F.sum(F.col("c.n") * F.col("good")).alias("good"),
                 F.sum(F.col("c.n") * F.col("toxic")).alias("toxic")))


def audit_filters(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  part_column: str = "source") -> DataFrame:
    """Count what each filter removes, for every part, order of the filters and step.

    A document fails A with under 200 words, B if under 50 % of its words are
    distinct, C if over 2 % of its characters are A-Z, D with any of ``#$%&*|``,
    and E if a document with a smaller id has the same text.  ``labels`` has the id,
    ``quality`` and ``toxic`` (1: good, toxic); ids without a label count as neither,
    and of repeated ids any 1 counts.

    Returns 600 rows per part: ``part``, ``filter_order``, ``step`` (1 to 5) and the
    documents ``kept`` after it, ``removed`` by it, ``redundant`` (failing its filter
    but removed before), ``unique_fails`` (failing only its filter), ``good_lost``
    and ``toxic_lost`` (of the removed), and ``shapley`` (removed by its filter, added
    over all orders).  A null text is empty, a null part is the part with the empty
    name, and a document without an id never fails E.  No documents give no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    flags = in_small_batches(docs).select(
        F.col(id_column).alias("id"), F.coalesce(F.col(part_column), F.lit("")).alias("part"),
        failed_text_filters()(text).alias("failed"), F.unhex(F.md5(text)).alias("digest"))
    known = (labels.groupBy(F.col(id_column).alias("id"))
             .agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                  F.max((F.col("toxic") == 1).cast("int")).alias("toxic")))
    parts = _failure_counts(flags, known).groupBy("part").agg(
        F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("counts"))

    orders = ",".join(map("".join, permutations(FILTERS)))
    steps = (parts.withColumn("filter_order", F.explode(F.split(F.lit(orders), ",")))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("own", F.expr(f"shiftleft(1, instr('{FILTERS}', substr(filter_order, step, 1)) - 1)"))
             .withColumn("earlier", F.expr("aggregate(sequence(0, step - 1), 0, (bits, i) -> bits | "
                                           f"IF(i = 0, 0, shiftleft(1, instr('{FILTERS}', substr(filter_order, i, 1)) - 1)))")))

    def total(what: str, which: str) -> Column:
        return F.expr(f"aggregate(counts, 0L, (sum, c) -> sum + IF({which}, {what}, 0L))")

    removed = "c.failed & earlier = 0 AND c.failed & own > 0"
    return steps.select(
        "part", "filter_order", "step",
        total("c.n", "c.failed & (earlier | own) = 0").alias("kept"), total("c.n", removed).alias("removed"),
        total("c.n", "c.failed & earlier > 0 AND c.failed & own > 0").alias("redundant"),
        total("c.n", "c.failed = own").alias("unique_fails"),
        total("c.good", removed).alias("good_lost"), total("c.toxic", removed).alias("toxic_lost"),
        # In one of k orders a filter comes before the k - 1 others that a document fails.
        total("c.n * 120 DIV bit_count(c.failed)", "c.failed & own > 0").alias("shapley"))
