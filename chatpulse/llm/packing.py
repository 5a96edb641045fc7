"""Pack tokenised documents into fixed-size sequences, best fit first.

Placement is planned on the histogram of piece lengths, not on documents: from
the longest length down, all pieces of a length go to the fullest sequences
that still hold them.  The plan has at most a few runs per length, whatever
the corpus's size.  Pieces then take the planned slots by joining on their
rank within their length.
"""

from __future__ import annotations

import bisect
import json
import zlib
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.config import materialize
from chatpulse.llm.ranks import rank_within
from chatpulse.llm.words import in_small_batches, plain_text

# How byte-level BPE files of this kind split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Returns runs ``(length, first, end, sequence, each, offset)``: the pieces of
    ``length`` with ranks ``first`` to ``end - 1`` go, ``each`` to a sequence,
    into sequences from ``sequence`` on, from ``offset`` on.
    """
    runs, made = [], 0
    room: list[int] = []  # free space that some open sequences have, ascending
    open_: dict[int, list[tuple[int, int]]] = {}  # by free space: first sequence, how many

    def put(space: int, sequence: int, many: int) -> None:
        if space and many:
            if space not in open_:
                bisect.insort(room, space)
            open_.setdefault(space, []).append((sequence, many))

    for length in sorted(counts, reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(f"a piece of {length} tokens doesn't fit a sequence of {capacity}")
        rank, left = 0, counts[length]
        while left:
            i = bisect.bisect_left(room, length)
            if i < len(room):
                space = room[i]
                sequence, many = open_[space].pop()
                if not open_[space]:
                    del open_[space], room[i]
            else:
                space, sequence, many = capacity, made, -(-left // (capacity // length))
                made += many
            each = min(space // length, left)
            used = min(many, left // each)
            runs.append((length, rank, rank + used * each, sequence, each, capacity - space))
            put(space - each * length, sequence, used)
            put(space, sequence + used, many - used)
            rank, left = rank + used * each, left - used * each
    return runs


def encoder(path: str) -> Callable[[str], list[int]]:
    """Text to token ids by a tokenizer file, without added special tokens.

    Byte-level BPE files whose ids follow their merges are run by tiktoken,
    several times faster than and equal to the general library.  That runs all other
    files, and texts with so much white space in a row that tiktoken gives up.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    vocab = model.get("vocab", {})
    merges = [x if isinstance(x, str) else " ".join(x) for x in model.get("merges", [])]
    plain = (model.get("type", "BPE") == "BPE" and before.get("type") == "ByteLevel" and not before["add_prefix_space"]
             and not spec.get("normalizer") and all(vocab.get(m.replace(" ", "")) == 256 + i for i, m in enumerate(merges)))
    general = []  # loaded on first use

    def encode(text: str) -> list[int]:
        if not general:
            from tokenizers import Tokenizer
            general.append(Tokenizer.from_file(path))
        return general[0].encode(text, add_special_tokens=False).ids

    if not plain:
        return encode
    import tiktoken
    special = {x["content"]: x["id"] for x in spec.get("added_tokens", [])}
    # Printable Latin-1 characters stand for their own byte, and those from 256 on for the other bytes in order.
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(own)))}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocab.items() if token not in special}
    fast = tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode_fast(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:
            return encode(text)

    return encode_fast


def token_pieces(docs: DataFrame, tokenizer: str, id_column: str, text_column: str,
                 capacity: int, end_id: int) -> DataFrame:
    """``(id, piece, start, length, ids_crc32)`` of each document's ids and ``end_id``.

    Only documents of more than ``capacity`` ids are cut.  All pieces but the
    first are then full.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            if not batch.num_rows:
                continue
            out = []
            for row, text in enumerate(plain_text(batch.column(1)).to_pylist()):
                ids = np.array([*encode(text), end_id], dtype="<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                out += [(row, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            row, *rest = (pa.array(x, pa.int64()) for x in zip(*out))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(row), rest[0].cast(pa.int32()), *rest[1:]],
                                             names=["id", "piece", "start", "length", "ids_crc32"])

    return (in_small_batches(docs).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(pieces, "id long, piece int, start long, length long, ids_crc32 long"))


def pack_documents(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
                   capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every document's tokens, closed by ``end_id``, in sequences of ``capacity``.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    Returns per piece: the id column, ``piece`` (from 0), ``start`` (ids of its
    document before it), ``length``, ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit numbers), ``sequence_id`` and ``offset`` (its place there).
    A null or empty text is ``end_id`` alone.  Repeated rows and rows without an
    id are packed like any other.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = materialize(spark, token_pieces(docs, tokenizer, id_column, text_column, capacity, end_id), "pieces")
    counts = {row.length: row.n for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_sequences(counts, capacity),
        "length long, first long, stop long, sequence long, each long, place long")
    ranked = rank_within(pieces, sum(counts.values()), ["length"], ["id", "piece", "ids_crc32", "start"], "rank")
    # The plan has a few runs for each of at most `capacity` lengths, so it always fits a broadcast.
    slots = ranked.join(F.broadcast(plan), "length").where("rank >= first AND rank < stop")
    return slots.select(
        F.col("id").alias(id_column), "piece", "start", "length", "ids_crc32",
        F.expr("sequence + (rank - first) DIV each").alias("sequence_id"),
        F.expr("place + (rank - first) % each * length").alias("offset"))
