"""Remove passages that occur more than once in a corpus, by seed and extend.

A passage is a run of ``length`` words.  Its seed (anchor) is the run of
ANCHOR_WORDS words in it with the smallest hash, so equal passages have equal
anchors at equal places, and only a few words in a hundred start an anchor.

1. Consecutive windows with one anchor form a stretch, the anchor extended both
   ways as far as it serves.  Documents are joined on anchors.  A stretch whose
   whole content recurs is repeated; one whose anchor recurs in other
   surroundings stays open.
2. Open stretches, which lie at the ends of copied passages and around edits,
   are compared window by window.
3. The repeated windows of a document together are its maximal repeats; every
   word in them goes.

A task settles alone what its own rows show and sends one record per anchor,
so a passage in a third of all documents doesn't fill one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StringType, StructType

from chatpulse.config import materialize
from chatpulse.llm.columns import unused_names
from chatpulse.llm.packed import PACKED_SCHEMA, bucket_count, pack, signed, text_bytes, unpack
from chatpulse.llm.words import Words, in_small_batches, mix, plain_text, sequence_hashes, span_hashes, split_words

ANCHOR_WORDS = 8
BYTES_PER_ANCHOR = 80  # about what natural text has; only sizes the buckets
REPEATED, OPEN = 0, 1
_PLACE = np.uint64((1 << 24) - 1)
_SINGLE, _SETTLED, _MIXED = 0, 1, 2


def _stretches(words: Words, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, text and word range of windows of each stretch."""
    hashes, anchor = words.hashes, min(ANCHOR_WORDS, length)
    windows = len(hashes) - length + 1
    if windows <= 0:
        return tuple(np.zeros(0, dtype=t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    seeds = sequence_hashes(hashes, anchor)
    place = np.arange(len(seeds), dtype=np.uint64) & _PLACE
    least, width, full = (seeds & ~_PLACE) | place, 1, length - anchor + 1
    while width < full:
        step = min(width, full - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    start = np.flatnonzero(text[:windows] == text[length - 1:])
    if not len(start):
        return _stretches(Words(0, words.bounds[:1], hashes[:0], words.starts[:0], words.data, words.ends), length)
    at = start + (((least[start] & _PLACE) - start.astype(np.uint64)) & _PLACE).astype(np.int64)
    new = np.append(True, (at[1:] != at[:-1]) | (start[1:] != start[:-1] + 1))
    first, last = start[new], start[np.append(np.flatnonzero(new)[1:] - 1, len(start) - 1)]
    content = span_hashes(hashes, first, last + length)
    row = text[first]
    return seeds[at[new]], content, row + words.first, first - words.bounds[row], last - words.bounds[row]


def _match_stretches(texts: DataFrame, length: int) -> DataFrame:
    """``(state, key, first, last)``: stretches of windows that are repeated or open."""
    buckets = bucket_count(text_bytes(texts, "text") // BYTES_PER_ANCHOR)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            parts = [_stretches(words, length) for words in split_words(batch.column(1))]
            if not parts:
                continue
            seed, content, row, first, last = (np.concatenate(x) for x in zip(*parts))
            if not len(seed):
                continue
            order = np.lexsort((content, seed))
            seed, content, key = seed[order] & ~np.uint64(3), content[order], keys[row[order]]
            span = (first[order].astype(np.uint64) << np.uint64(24)) | (last - first)[order].astype(np.uint64)
            new_seed = np.append(True, seed[1:] != seed[:-1])
            new_class = new_seed | np.append(True, content[1:] != content[:-1])
            by_seed, by_class = np.cumsum(new_seed) - 1, np.cumsum(new_class) - 1
            copies = np.bincount(by_class)[by_class]
            mixed = np.bincount(by_seed, new_class)[by_seed] > 1
            spread = (3 * buckets + mix(key[:1]) % np.uint64(buckets)).astype(np.int64)
            for state, rows in ((REPEATED, copies > 1), (OPEN, mixed & new_class)):
                yield from pack(np.repeat(spread + state * buckets, rows.sum()), [key[rows], span[rows]])
            sort = np.where(mixed, _MIXED, np.where(copies > 1, _SETTLED, _SINGLE)).astype(np.uint64)
            sent = seed[new_seed]
            yield from pack((mix(sent) % np.uint64(buckets)).astype(np.int64),
                            [sent | sort[new_seed], content[new_seed], key[new_seed], span[new_seed]])

    def match(rows: pa.Table) -> pa.Table:
        bucket = rows["bucket"][0].as_py()
        if bucket >= 3 * buckets:
            key, span = unpack(rows["records"], 2)
            state = np.full(len(key), REPEATED if bucket < 4 * buckets else OPEN, dtype=np.int32)
        else:
            seed, content, key, span = unpack(rows["records"], 4)
            order = np.lexsort((content, seed & ~np.uint64(3)))
            seed, content, key, span = seed[order], content[order], key[order], span[order]
            sort, seed = seed & np.uint64(3), seed & ~np.uint64(3)
            new_seed = np.append(True, seed[1:] != seed[:-1])
            new_class = new_seed | np.append(True, content[1:] != content[:-1])
            by_seed, by_class = np.cumsum(new_seed) - 1, np.cumsum(new_class) - 1
            same = np.bincount(by_class)[by_class] > 1
            several = (np.bincount(by_seed, new_class) > 1) | (np.bincount(by_seed, sort == _MIXED) > 0)
            repeated = same & (sort != _SETTLED)
            open_ = several[by_seed] & new_class
            key, span = np.append(key[repeated], key[open_]), np.append(span[repeated], span[open_])
            state = np.repeat(np.array([REPEATED, OPEN], dtype=np.int32), [repeated.sum(), open_.sum()])
        first = (span >> np.uint64(24)).astype(np.int64)
        return pa.table([pa.array(state), signed(key), pa.array(first),
                         pa.array(first + (span & _PLACE).astype(np.int64))], names=["state", "key", "first", "last"])

    return (texts.select("key", "text").mapInArrow(stretches, PACKED_SCHEMA).groupBy("bucket")
            .applyInArrow(match, "state int, key long, first long, last long"))


def _open_windows(texts: DataFrame, stretches: DataFrame, length: int) -> DataFrame:
    """``(window, key, first)``: content hash and place of each window of the open stretches."""
    spans = stretches.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("spans"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            bounds, flat = lists.offsets.to_numpy(), lists.values
            first, last = (flat.field(i).to_numpy() for i in (0, 1))
            for words in split_words(batch.column(1)):
                for i in range(len(words.bounds) - 1):
                    row = words.first + i
                    a, b = first[bounds[row]:bounds[row + 1]], last[bounds[row]:bounds[row + 1]]
                    n = b - a + 1
                    start = np.repeat(a - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())
                    own = words.hashes[words.bounds[i]:words.bounds[i + 1]]
                    yield pa.RecordBatch.from_arrays(
                        [signed(span_hashes(own, start, start + length)),
                         pa.array(np.full(len(start), batch.column(0)[row].as_py())), pa.array(start)],
                        names=["window", "key", "first"])

    return texts.join(spans, "key").select("key", "text", "spans").mapInArrow(
        windows, "window long, key long, first long")


@arrow_udf(StructType().add("n_words", LongType()).add("n_removed", LongType()).add("kept_text", StringType()))
def _keep(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    counts, removed, kept = [], [], []
    for text, ranges in zip(plain_text(texts), repeats):
        words = text.as_buffer().to_pybytes().split()
        counts.append(len(words))
        if ranges.is_valid:
            change = np.zeros(len(words) + 1, dtype=np.int64)
            spans = ranges.values
            np.add.at(change, spans.field(0).to_numpy(), 1)
            np.add.at(change, spans.field(1).to_numpy(), -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()]
        removed.append(counts[-1] - len(words))
        kept.append(b" ".join(words))
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
        names=["n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             length: int = 35) -> DataFrame:
    """Remove every word that lies in a run of ``length`` words found elsewhere too.

    Elsewhere means any other place where the run starts, in the same text or
    another.  All copies go, and runs are judged on the texts as given.

    Returns the input's columns and ``n_words``, ``n_removed`` and
    ``kept_text``: the words left, unchanged, joined by one space.  Input
    columns of these names are replaced.  A null text has no words.  Rows may
    repeat and ids may be null or repeated; equal rows count as copies of each
    other.
    """
    spark = docs.sparkSession
    # Equal rows have equal passages, so a hash of the row's content can name it.
    key = F.xxhash64(id_column, text_column)
    texts = in_small_batches(docs).select(key.alias("key"), F.col(text_column).alias("text"))
    found = materialize(spark, _match_stretches(texts, length), "stretches")
    windows = materialize(spark, _open_windows(texts, found.where(F.col("state") == OPEN), length), "windows")
    recurring = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    ranges = (found.where(F.col("state") == REPEATED).select("key", "first", (F.col("last") + length).alias("end"))
              .union(windows.join(recurring, "window").select("key", "first", (F.col("first") + length).alias("end"))))
    row, repeats, kept = unused_names(docs, "_key", "_repeats", "_kept")
    ranges = ranges.groupBy(F.col("key").alias(row)).agg(F.collect_set(F.struct("first", "end")).alias(repeats))
    names = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed", "kept_text")]
    joined = docs.select(*names, key.alias(row)).join(ranges, row, "left")
    return joined.withColumn(kept, _keep(text_column, repeats)).select(*names, f"{kept}.*")
