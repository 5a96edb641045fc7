"""Write rules of the serving tables, as set-based DataFrame operations.

The serving tables are keyed: stored messages keep the first write per
``event_id``; count tables replace a running total on their key; the session
table inserts a session once and sets its end once.  Each rule is a join or
an aggregate over whole DataFrames, so a micro-batch sink and a batch
rebuild apply the same code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse import schemas
from chatpulse.functions import null_safe_join

EVENT_FIELDS = schemas.CHAT_EVENT_FIELDS


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
             columns: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple.

    A ``row_number() == 1`` window: Spark keeps the first row per key in
    each map task before the shuffle (a partial group limit) and only the
    columns later used travel through it.  The order columns must make rows
    unique within a key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_first_rank", F.row_number().over(w))
            .where(F.col("_first_rank") == 1).select(*columns))


def first_write_per_event(valid: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The record with the lowest ``record_offset`` of every ``event_id``."""
    columns = ["record_offset", *EVENT_FIELDS, "event_time", *extra]
    return first_by(valid, ["event_id"], ["record_offset"], columns)


def known_session_ids(session_store: DataFrame, polls: DataFrame) -> DataFrame:
    """Session ids named by the stored table or by a successful poll.

    Grows with the number of broadcasts, not with chat volume.
    """
    from_polls = (polls.where(F.col("ok"))
                  .select(F.explode("data").alias("e"))
                  .select(F.col("e.id").alias("known_id")))
    return (session_store.select(F.col("stream_id").alias("known_id"))
            .unionByName(from_polls)
            .where(F.col("known_id").isNotNull()).distinct())


NULL_SPREAD = 1024


def guard_session_ids(events: DataFrame, known: DataFrame,
                      raw_column: str | None = None, spread_by: str = "event_id") -> DataFrame:
    """Replace session ids that name no known session with NULL; keep rows.

    The known ids grow with the number of broadcasts, not with chat, so the
    join is normally a broadcast after its measured size is checked; beyond
    the threshold it is a sort-merge join whose skewed partitions adaptive
    execution splits.  Records without a session (all offline chat) would
    all hash to one partition there, so they carry a second join key spread
    over ``NULL_SPREAD`` values by ``spread_by``; a NULL id never matches,
    so the spread changes no result.
    """
    ids = known.select("known_id", F.lit(0).alias("_spread_k"))
    spread = F.when(F.col("stream_id").isNull(),
                    F.pmod(F.xxhash64(spread_by), F.lit(NULL_SPREAD))).otherwise(F.lit(0))
    keyed = events.withColumn("_spread", spread)
    out = keyed.join(ids, (keyed["stream_id"] == ids["known_id"])
                     & (keyed["_spread"] == ids["_spread_k"]), "left")
    if raw_column:
        out = out.withColumn(raw_column, F.col("stream_id"))
    return (out.withColumn("stream_id", F.col("known_id"))
            .drop("known_id", "_spread", "_spread_k"))


def message_rows(events: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Stored-message columns: ``text`` becomes ``text_message``."""
    ingested_at = F.current_timestamp() if ingested_at is None else ingested_at
    return events.select("event_id", "channel_id", "channel_name", "stream_id",
                         "user_id", "username", F.col("text").alias("text_message"),
                         "event_time", ingested_at.alias("ingested_at"))


def stored_messages(valid: DataFrame, known: DataFrame,
                    ingested_at: Column | None = None) -> DataFrame:
    """The chat_messages table rebuilt from valid records."""
    return message_rows(guard_session_ids(first_write_per_event(valid), known), ingested_at)


def new_keys_only(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Batch rows whose key is not stored yet (insert-if-absent)."""
    return batch.join(stored.select(key).distinct(), key, "left_anti")


def new_keys_against_store(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Insert-if-absent for a small batch against a large stored table.

    ``batch LEFT ANTI stored`` would shuffle the whole store, because an anti
    join can only broadcast its right side.  Instead the stored keys are
    semi-joined to the batch's keys, which adaptive execution broadcasts
    once their measured size allows, so the store is scanned (one column)
    but not shuffled; the few stored keys found then remove batch rows.
    """
    batch_keys = batch.select(key)
    existing = stored.select(key).join(batch_keys, key, "left_semi").distinct()
    return batch.join(existing, key, "left_anti")


def new_ids_after(valid: DataFrame, cutoff: Column) -> DataFrame:
    """Event ids first delivered at or after ``cutoff``, with that offset.

    Stored ids are those with a delivery published before the cutoff; the
    batch is the deliveries at or after it, reduced to the lowest offset.
    """
    late = F.col("published_at") >= cutoff
    per_id = (valid.groupBy("event_id")
              .agg(F.min(F.when(late, F.col("record_offset"))).alias("record_offset"),
                   F.max((~late).cast("int")).alias("_stored")))
    return (per_id.where(F.col("record_offset").isNotNull() & (F.col("_stored") == 0))
            .select("event_id", "record_offset"))


def merge_counts(target: DataFrame, batch: DataFrame,
                 keys: Sequence[str] = tuple(schemas.COUNT_KEYS),
                 now: Column | None = None) -> DataFrame:
    """Upsert running totals: a batch row replaces the stored row on its key.

    Keys compare null-safely.  A matched or new batch row gets ``updated_at``
    set to the write time; stored rows without a batch row stay as they are.
    The batch must hold one row per key.  With ``keys`` set to
    ``channel_id, start_window`` this is the two-key rule under which
    the stored name and session keep their first values.
    """
    now = F.current_timestamp() if now is None else now
    columns = schemas.COUNT_COLUMNS
    full_key = list(keys) == list(schemas.COUNT_KEYS)
    if full_key:
        incoming = batch.select(*[c for c in columns if c != "updated_at"],
                                now.alias("updated_at"))
    else:
        # Two-key rule: matched rows keep the stored labels.
        t = target.alias("t")
        b = batch.alias("b")
        cond = null_safe_join(t, b, keys)
        matched = target.join(batch, cond, "inner").select(
            *[(t[c] if c in ("channel_name", "stream_id") else b[c]).alias(c)
              for c in columns if c != "updated_at"], now.alias("updated_at"))
        unmatched = batch.join(target, null_safe_join(batch, target, keys), "left_anti")
        incoming = matched.unionByName(
            unmatched.select(*[c for c in columns if c != "updated_at"],
                             now.alias("updated_at")))
    kept = target.join(batch, null_safe_join(target, batch, keys), "left_anti")
    return kept.select(*columns).unionByName(incoming.select(*columns))


def open_new_sessions(opened: DataFrame, session_store: DataFrame) -> DataFrame:
    """Sessions seen opening that the table lacks, from their earliest open."""
    first_open = first_by(opened, ["stream_id"], ["polled_at", "channel_id"],
                          ["stream_id", "polled_at", "channel_id", "channel_name", "started_at"])
    return (new_keys_only(first_open, session_store, "stream_id")
            .select("stream_id", "channel_id", "channel_name", "started_at"))


def close_sessions(closed: DataFrame, session_store: DataFrame,
                   new_sessions: DataFrame) -> DataFrame:
    """End times to set: the earliest close of a session whose end is empty.

    A session qualifies if the stored table has it with a NULL end, or it was
    just opened; closes of any other id change nothing.
    """
    open_ids = (session_store.where(F.col("ended_at").isNull()).select("stream_id")
                .unionByName(new_sessions.select("stream_id")).distinct())
    earliest = closed.groupBy("stream_id").agg(F.min("closed_at").alias("ended_at"))
    return earliest.join(open_ids, "stream_id", "left_semi")


def apply_session_changes(session_store: DataFrame, new_sessions: DataFrame,
                          ends: DataFrame) -> DataFrame:
    """The session table after inserting ``new_sessions`` and setting ``ends``."""
    table = (session_store.select(*schemas.SESSION_COLUMNS)
             .unionByName(new_sessions.select(
                 "stream_id", "channel_id", "channel_name", "started_at",
                 F.lit(None).cast("timestamp").alias("ended_at"))))
    e = ends.select("stream_id", F.col("ended_at").alias("_new_end"))
    return (table.join(e, "stream_id", "left")
            .select("stream_id", "channel_id", "channel_name", "started_at",
                    F.coalesce("ended_at", "_new_end").alias("ended_at")))


def stored_message_rows(events: DataFrame, ingested_at: Column | None = None,
                        keep: Sequence[str] = ()) -> DataFrame:
    """Stored-message columns led by the record offset, as sinks write them.

    The offset is kept so that compaction can tell which delivery came first;
    ``keep`` names further columns to carry along.
    """
    ingested_at = F.current_timestamp() if ingested_at is None else ingested_at
    return events.select(*keep, "record_offset", "event_id", "channel_id", "channel_name",
                         "stream_id", "user_id", "username",
                         F.col("text").alias("text_message"), "event_time",
                         ingested_at.alias("ingested_at"))


def latest_totals(batches: DataFrame, order: str = "batch_id", run: str = "query") -> DataFrame:
    """Resolve a count table written as batches of running totals.

    Per four-part key (NULLs equal, as ``groupBy`` groups them) and ``run``, the
    row of the latest batch wins: a new total replaces the stored one.  A run
    that starts without a checkpoint counts from zero again, so between runs the
    highest total wins and a count never drops while the new run catches up.
    Partial aggregation keeps one row per key and map task before the shuffle.
    """
    latest = F.max_by(F.struct("message_count", "end_window", "updated_at"), F.col(order))
    return (batches.groupBy(*schemas.COUNT_KEYS, run).agg(latest.alias("_t"))
            .groupBy(*schemas.COUNT_KEYS).agg(F.max("_t").alias("_t"))
            .select(*schemas.COUNT_KEYS, "_t.end_window", "_t.message_count", "_t.updated_at"))


def added_counts(batches: DataFrame) -> DataFrame:
    """Resolve a count table written as the counts that each batch adds."""
    return (batches.groupBy(*schemas.COUNT_KEYS)
            .agg(F.max("end_window").alias("end_window"), F.sum("message_count").alias("message_count"),
                 F.max("updated_at").alias("updated_at")))


def latest_tags(batches: DataFrame) -> DataFrame:
    """The current tag of every stored record: that of the latest batch."""
    return (batches.groupBy("record_offset", "event_id", "channel_id", "event_time")
            .agg(F.max_by("stream_id", "batch_id").alias("stream_id")))


def first_stored(batches: DataFrame, compacted: DataFrame | None) -> DataFrame:
    """One message row per event id: compacted rows first, then those of the earliest batch.

    ``batches`` are the batches after the compacted ones.  Their ids, few against
    the compacted table's, are what that table is searched for.
    """
    columns = [f.name for f in schemas.MESSAGE_STORE.fields]
    recent = first_by(batches, ["event_id"], ["batch_id", "record_offset"], columns)
    if compacted is None:
        return recent
    return compacted.select(*columns).unionByName(new_keys_against_store(recent, compacted, "event_id"))


def compact_messages(batches: DataFrame, known: DataFrame,
                     ingested_at: Column | None = None) -> DataFrame:
    """One stored row per event id from message rows written batch by batch.

    The earliest batch wins, and within it the lowest record offset; the
    session guard is applied to the winner.  ``batches`` has ``batch_id``,
    ``record_offset`` and the stored-message columns (``text_message``).
    """
    cols = ["batch_id", "record_offset", "event_id", "channel_id", "channel_name",
            "stream_id", "user_id", "username", "text_message", "event_time"]
    first = first_by(batches.select(*cols), ["event_id"], ["batch_id", "record_offset"], cols)
    guarded = guard_session_ids(first, known)
    ingested_at = F.current_timestamp() if ingested_at is None else ingested_at
    return guarded.select(*[c for c in schemas.CHAT_MESSAGES_COLUMNS if c != "ingested_at"],
                          ingested_at.alias("ingested_at"))
