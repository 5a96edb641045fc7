"""Near-duplicate documents: an exact Jaccard join on word n-grams.

The join is a sparse matrix product of the document by n-gram incidence with
itself, taken in column blocks.

1. Columns are ordered from rare to common.  Two sets of Jaccard similarity t
   share one of their first ``|A| - ceil(t |A|) + 1`` n-grams in that order, so
   the first block holds these prefixes only.  Shuffled packed by hash range,
   it shrinks at once to the n-grams that several documents hold.
   Of n-grams that the same documents hold, one is enough.
2. Two bounds on the overlap drop most pairs below the size-derived minimum
   within the join that finds them: what may follow the first n-gram in common,
   and the parities of column groups, as each group of unequal parity holds an
   n-gram that only one side has.
3. All columns are multiplied for the pairs left, which gives the exact overlap.

Groups of thousands of copies would give millions of pairs.  Equal sets become
one representative, and each n-gram's documents are first compared with a few
pivots, with new ones as long as that joins many documents to large groups.
Only documents not yet in one component are compared pair by pair, so no link
between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.config import materialize
from chatpulse.llm.components import connected_components
from chatpulse.llm.packed import PACKED_SCHEMA, bucket_count, pack, signed, unpack
from chatpulse.llm.words import in_small_batches, mix, sequence_hashes, split_words

SKETCH_BITS = 18
SKETCH_SLICES = 64
FILTER_BITS = 1 << 21
PARITY_WORDS = 8  # 64 n-gram groups each; doubled until a set has at most one n-gram a group
PAIRS_PER_ENTRY = 2  # pair-by-pair comparison starts once it is about as small as its input
PIVOTS = 8  # documents of each n-gram that its others are compared with at once


def _ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of a text's n-grams; a shorter text is one n-gram as a whole."""
    return sequence_hashes(hashes, min(size, len(hashes))) if len(hashes) else hashes


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _parity(grams: np.ndarray) -> np.ndarray:
    """One bit for each group of n-grams, set if the text holds an odd number of them."""
    words = PARITY_WORDS
    while 64 * words < len(grams):
        words *= 2
    odd = np.bincount((grams % np.uint64(64 * words)).astype(np.int64), minlength=64 * words) % 2
    return np.packbits(odd.astype(bool)).view(np.uint64)


def rarity_levels(texts: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """How common n-grams are, by the top bits of their hash, and how many there are.

    All texts are counted, in 2**SKETCH_BITS counters whatever the input's
    size.  Level 0 holds counters within the noise of hashing; each next level
    twice the excess.  Levels only order the columns: no result depends on
    their precision.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
        for batch in batches:
            for words in split_words(batch.column(0), lower=True):
                grams = sequence_hashes(words.hashes, size)
                total += np.bincount((grams >> np.uint64(64 - SKETCH_BITS)).astype(np.int64),
                                     minlength=len(total))
        slices = [x.tobytes() for x in np.split(total, SKETCH_SLICES)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SKETCH_SLICES), pa.int64()), pa.array(slices, pa.binary())],
                                         names=["bucket", "records"])

    def add(slices: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), dtype=np.int64) for x in slices["records"])
        return pa.table({"bucket": slices["bucket"][:1], "records": pa.array([total.tobytes()], pa.binary())})

    slices = (texts.mapInArrow(count, PACKED_SCHEMA).groupBy("bucket")
              .applyInArrow(add, PACKED_SCHEMA).orderBy("bucket").collect())
    if not slices:
        return np.zeros(1 << SKETCH_BITS, dtype=np.uint8), 0
    counts = np.concatenate([np.frombuffer(x.records, dtype=np.int64) for x in slices])
    usual = np.median(counts)
    excess = np.maximum(0, (counts - usual) / np.sqrt(usual + 1) - 3)
    return np.ceil(np.log2(excess + 1)).astype(np.uint8), int(counts.sum())


def _shared_prefixes(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Every text's set size and signature, and the prefix n-grams that several texts hold.

    Rows ``(kind, a, b, c, d, parity)``: kind 0 has id, set size, a 128-bit
    signature and one bit for each group of n-grams, set if the text holds an
    odd number of them; kind 1 an n-gram, an id and the n-gram's place in that
    prefix.
    """
    levels, total = rarity_levels(texts.select("text"), size)
    buckets = bucket_count(total * (100 - percent) // 100)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            sizes = np.zeros(len(ids), dtype=np.uint64)
            marks = np.zeros((2, len(ids)), dtype=np.uint64)
            parities = [np.zeros(PARITY_WORDS, dtype=np.uint64)] * len(ids)
            keys, counts = [], np.zeros(len(ids), dtype=np.int64)
            for words in split_words(batch.column(1), lower=True):
                for row, hashes in words.texts():
                    grams = _distinct(_ngrams(hashes, size))
                    n = len(grams)
                    if not n:
                        continue
                    sizes[row] = n
                    marks[0, row] = grams.sum()
                    marks[1, row] = mix(grams).sum()
                    parities[row] = _parity(grams)
                    level = levels[(grams >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
                    key = (level.astype(np.uint64) << np.uint64(56)) | (grams >> np.uint64(8))
                    keep = n - -(-percent * n // 100) + 1
                    keys.append(np.sort(np.partition(key, keep - 1)[:keep]))
                    counts[row] = keep
            spread = (mix(ids[:1]) % np.uint64(buckets)).astype(np.int64)
            widths = np.array([len(x) for x in parities])
            for width in np.unique(widths):
                rows = np.flatnonzero(widths == width)
                kind = 2 + int(width // PARITY_WORDS).bit_length()
                yield from pack(np.repeat(kind * buckets + spread % buckets, len(rows)),
                                [ids[rows], sizes[rows], *marks[:, rows], *np.stack([parities[i] for i in rows], axis=1)])
            if not keys:
                continue
            key, owner = np.concatenate(keys) & ~np.uint64(1), np.repeat(ids, counts)
            place = np.arange(len(key), dtype=np.uint64) - np.repeat(np.cumsum(counts) - counts, counts).astype(np.uint64)
            order = np.argsort(key, kind="stable")
            key, owner, place = key[order], owner[order], place[order]
            first = np.append(True, key[1:] != key[:-1])
            group = np.cumsum(first) - 1
            repeated = np.bincount(group)[group] > 1
            if repeated.any():
                yield from pack(np.repeat(buckets + spread, repeated.sum()), [key[repeated], owner[repeated], place[repeated]])
            bucket = (mix(key[first]) % np.uint64(buckets)).astype(np.int64)
            yield from pack(bucket, [key[first] | repeated[first].astype(np.uint64), owner[first], place[first]])

    def match(rows: pa.Table) -> pa.Table:
        bucket, parity = rows["bucket"][0].as_py(), None
        if bucket >= 3 * buckets:
            words = PARITY_WORDS << (bucket // buckets - 3)
            columns = unpack(rows["records"], 4 + words)
            parity = pa.FixedSizeListArray.from_arrays(signed(columns[4:].T.ravel()), words)
            kind, columns, parity = 0, columns[:4], parity.cast(pa.list_(pa.int64()))
        elif bucket >= buckets:
            kind, columns = 1, unpack(rows["records"], 3)
        else:
            kind, columns = 1, unpack(rows["records"], 3)
            sent, key = columns[0] & np.uint64(1), columns[0] & ~np.uint64(1)
            _, group, count = np.unique(key, return_inverse=True, return_counts=True)
            keep = (sent == 0) & ((count[group] > 1) | (np.bincount(group, sent)[group] > 0))
            columns = np.stack([key[keep], columns[1][keep], columns[2][keep]])
        none = pa.nulls(columns.shape[1], pa.int64())
        rest = [signed(c) for c in columns] + [none] * (4 - len(columns))
        if parity is None:
            parity = pa.nulls(columns.shape[1], pa.list_(pa.int64()))
        return pa.table([pa.array(np.full(columns.shape[1], kind, dtype=np.int32)), *rest, parity],
                        names=["kind", "a", "b", "c", "d", "parity"])

    return (texts.select("id", "text").mapInArrow(prefixes, PACKED_SCHEMA)
            .groupBy("bucket").applyInArrow(match, "kind int, a long, b long, c long, d long, parity array<long>"))


def ngram_sets(texts: DataFrame, size: int) -> DataFrame:
    """``(id, grams)``: each text's distinct n-gram hashes."""
    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1), lower=True):
                sets = [_distinct(_ngrams(hashes, size)) for _, hashes in words.texts()]
                offsets = np.cumsum([0] + [len(x) for x in sets]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first, len(sets)),
                     pa.ListArray.from_arrays(pa.array(offsets), signed(np.concatenate(sets)))], names=["id", "grams"])

    return texts.select("id", "text").mapInArrow(grams, "id long, grams array<long>")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are at least ``percent`` % alike.

    Returns one row per input row: the id column, ``n_shingles`` (size of the
    set) and ``component_id``, the smallest id reachable over links, itself
    included.  Letters A-Z count as a-z.  A text with fewer words is one
    shingle; a null text or one without words has none and links with nothing.
    Rows that share an id share its component.  Rows without an id keep their
    set size, have a null component and link with nothing.  Other columns are
    ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = in_small_batches(docs).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    known = texts.where("id IS NOT NULL")
    found = materialize(spark, _shared_prefixes(known, size, percent), "shingles")
    sizes = found.where("kind = 0").selectExpr("a AS id", "b AS n", "c", "d")
    same = sizes.where("n > 0").groupBy("n", "c", "d").agg(F.min("id").alias("first"))
    copies = materialize(spark, sizes.join(same, ["n", "c", "d"]).select("id", "first", "n"), "copies")
    parities = found.where("kind = 0 AND b > 0").selectExpr("a AS id", "b AS n", "parity")
    entries = materialize(
        spark, found.where("kind = 1").selectExpr("a AS gram", "b AS id", "c AS place").dropDuplicates(["gram", "id"])
        .join(copies.where("id = first").select("id", "n").distinct(), "id"), "entries")
    entries = materialize(spark, _one_gram_per_list(entries).join(parities.selectExpr("id", f"""
        transform(sequence(0, {PARITY_WORDS - 1}), i -> aggregate(
            sequence(i, size(parity) - 1, {PARITY_WORDS}), 0L, (x, j) -> x ^ parity[j])) AS odd""")
        .dropDuplicates(["id"]), "id"), "entries")
    links = _links(known, entries, parities, size, percent)
    groups = connected_components(copies.where("id <> first").selectExpr("id AS a", "first AS b").union(links))
    component = (sizes.select("id", F.col("n").alias("n_shingles"))
                 .join(groups, "id", "left")
                 .select(F.col("id").alias(id_column), "n_shingles",
                         F.coalesce("component", "id").alias("component_id")))
    unknown = (ngram_sets(texts.where("id IS NULL"), size)
               .select(F.col("id").alias(id_column), F.size("grams").cast("long").alias("n_shingles"),
                       F.lit(None).cast("long").alias("component_id")))
    return component.union(unknown)


def _one_gram_per_list(entries: DataFrame) -> DataFrame:
    """Of n-grams with the same documents, the entries of the first in column order.

    Pairs that have another of them in common have this one too, and earlier.  Lists
    are told apart by length and a 128-bit signature.
    """
    first = (entries.groupBy("gram").agg(F.count("*").alias("k"), F.bit_xor(F.xxhash64("id")).alias("x"),
                                         F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"))
             .where("k > 1").groupBy("k", "x", "y").agg(F.min("gram").alias("gram")))
    return entries.join(first, "gram", "left_semi")


def _only(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``texts`` with one of the ids; most others are left out before texts are shuffled.

    A bitmap of hashed ids does that.  It has FILTER_BITS bits whatever the
    number of ids, so it can be broadcast.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    bitmap = (ids.withColumn("_bit", bit).selectExpr(
        "shiftright(_bit, 6) AS _word", "shiftleft(1L, CAST(_bit % 64 AS INT)) AS _mask")
        .groupBy("_word").agg(F.bit_or("_mask").alias("_mask")))
    return (texts.withColumn("_bit", bit).withColumn("_word", F.shiftright("_bit", 6))
            .join(F.broadcast(bitmap), "_word")
            .where("getbit(_mask, CAST(_bit % 64 AS INT)) = 1").select("id", "text").join(ids, "id", "left_semi"))


def _links(texts: DataFrame, entries: DataFrame, parities: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect all documents which similar pairs connect.

    ``entries``: shared prefix n-grams ``(id, n, gram, place, odd)`` of distinct sets,
    where ``odd`` are the parities of PARITY_WORDS * 64 groups; ``parities``:
    ``(id, n, parity)`` of all sets, in more groups for large ones.
    """
    spark = texts.sparkSession
    # If this is the first n-gram in common, the rest of the shorter side bounds the overlap.
    apart = " + ".join(f"bit_count(odd[{i}] ^ other_odd[{i}])" for i in range(PARITY_WORDS))
    alike = (f"least(n - place, m - other_place) * {100 + percent} >= {percent} * (n + m) "
             f"AND (n + m - ({apart})) * {100 + percent} >= {2 * percent} * (n + m)")

    def similar(pairs: DataFrame) -> DataFrame:
        one, two = (parities.toDF(*names) for names in (("a", "n", "p"), ("b", "m", "q")))
        # Groups of the finer side are merged until both sides have the same.
        merged = "aggregate(sequence(i, size({0}) - 1, least(size(p), size(q))), 0L, (x, j) -> x ^ {0}[j])"
        apart = (f"aggregate(sequence(0, least(size(p), size(q)) - 1), 0, (total, i) -> "
                 f"total + bit_count({merged.format('p')} ^ {merged.format('q')}))")
        bounded = materialize(spark, pairs.join(one, "a").join(two, "b").where(
            f"(n + m - ({apart})) * {100 + percent} >= {2 * percent} * (n + m)").select("a", "b").distinct(), "pairs")
        ids = bounded.selectExpr("a AS id").union(bounded.select("b")).distinct()
        sets = materialize(spark, ngram_sets(_only(texts, ids), size).dropDuplicates(["id"]), "sets")
        left, right = sets.toDF("a", "s"), sets.toDF("b", "t")
        overlap = (bounded.join(left, "a").join(right, "b")
                   .selectExpr("a", "b", "size(s) + size(t) AS total", "size(array_intersect(s, t)) AS both"))
        return overlap.where(f"100 * both >= {percent} * (total - both)").select("a", "b")

    members = entries.withColumn("component", F.col("id"))
    links, expected, turn = [], None, 0
    while True:
        held = members.groupBy("gram", "component").agg(F.count("*").alias("k"))
        open_pairs = (held.groupBy("gram").agg(((F.sum("k") * F.sum("k") - F.sum(F.col("k") * F.col("k"))) / 2)
                                               .cast("double").alias("pairs"), F.sum("k").alias("k"))
                      .where("pairs > 0"))
        left, rows = open_pairs.agg(F.sum("pairs"), F.sum("k")).first()
        if not left:
            break
        if left <= PAIRS_PER_ENTRY * rows or expected is not None and expected <= PAIRS_PER_ENTRY * rows:
            one = members.selectExpr("gram", "id AS a", "n", "place", "odd", "component AS x")
            two = members.selectExpr("gram", "id AS b", "n AS m", "place AS other_place", "odd AS other_odd",
                                     "component AS y")
            pairs = one.join(two, "gram").where(f"a < b AND x <> y AND {alike}").select("a", "b").distinct()
            links.append(materialize(spark, similar(pairs), "links"))
            break
        order = F.xxhash64("id", F.lit(turn))  # by id, the first documents could be a group's least typical
        slot = F.pmod(order, F.lit(PIVOTS))
        pivots = (members.groupBy("gram", slot.alias("slot")).agg(F.min(F.struct(
                      order.alias("o"), "id", "n", "place", "odd", "component")).alias("p"))
                  .selectExpr("gram", "p.id AS b", "p.n AS m", "p.place AS other_place", "p.odd AS other_odd",
                              "p.component AS y"))
        pairs = (members.join(pivots, "gram").where(f"component <> y AND {alike}")
                 .select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")).distinct())
        links.append(materialize(spark, similar(pairs), "links"))
        groups = connected_components(_union(spark, links))
        # The fewer documents still joined a group, the fewer are left to be compared with all of it.
        largest = groups.groupBy("component").count().agg(F.max("count")).first()[0] or 0
        expected = links[-1].count() * largest
        members = materialize(spark, entries.join(groups, "id", "left").withColumn(
            "component", F.coalesce("component", "id")), "members")
        turn += 1
    return _union(spark, links)


def _union(spark, links: list[DataFrame]) -> DataFrame:
    out = spark.createDataFrame([], "a long, b long")
    for found in links:
        out = out.union(found)
    return out
