"""Data-quality and session reports over the serving tables and inputs.

These explain the numbers the dashboard shows: where rollups and stored
messages disagree, which session tags are stale or unknown, where the
collectors were down, which sessions were never closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatpulse import schemas
from chatpulse.functions import micros_between
from chatpulse.operators import ingest


def session_message_totals(sessions: DataFrame, messages: DataFrame) -> DataFrame:
    """Stored messages per session; sessions without messages give 0.

    Messages are counted per session id first (partial aggregation), so the
    join sees one row per session.
    """
    counts = (messages.where(F.col("stream_id").isNotNull())
              .groupBy("stream_id").agg(F.count(F.lit(1)).alias("_n")))
    return (sessions.join(counts, "stream_id", "left")
            .select(*schemas.SESSION_COLUMNS,
                    F.coalesce("_n", F.lit(0)).cast("bigint").alias("message_count")))


def session_durations(sessions: DataFrame) -> DataFrame:
    """Each session's length in microseconds; NULL while it is open."""
    return sessions.select("stream_id", "channel_id", "started_at", "ended_at",
                           micros_between("ended_at", "started_at").alias("duration_us"))


def open_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions without an end time, columns unchanged."""
    return sessions.where(F.col("ended_at").isNull()).select(*schemas.SESSION_COLUMNS)


def reopened_sessions(opened: DataFrame, sessions: DataFrame) -> DataFrame:
    """Sessions that opened more than once: they vanished and came back."""
    agg = (opened.groupBy("stream_id")
           .agg((F.count(F.lit(1)) - 1).cast("bigint").alias("returns"),
                F.min("polled_at").alias("first_open"),
                F.max("polled_at").alias("last_open"))
           .where(F.col("returns") > 0))
    return (agg.join(sessions.select("stream_id", "ended_at"), "stream_id", "left")
            .select("stream_id", "returns", "first_open", "last_open", "ended_at"))


def sessions_left_open(open_rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Open sessions that their channel's latest successful poll does not show."""
    ok = snapshots.where(F.col("ok"))
    latest = (ok.groupBy("channel_id")
              .agg(F.max_by(F.struct("live", "stream_id"),
                            F.struct("polled_at", "poll_id")).alias("_latest")))
    seen = (ok.where(F.col("live")).groupBy("channel_id", "stream_id")
            .agg(F.max("polled_at").alias("last_seen")))
    shows_it = F.coalesce(F.col("_latest.live") & (F.col("_latest.stream_id") == F.col("stream_id")),
                          F.lit(False))
    return (open_rows.select("stream_id", "channel_id", "started_at")
            .join(latest, "channel_id", "left")
            .where(~shows_it)
            .join(seen, ["channel_id", "stream_id"], "left")
            .select("stream_id", "channel_id", "started_at", "last_seen"))


def stale_tagged_messages(joined: DataFrame) -> DataFrame:
    """Messages, joined to their session's start and end, that lie outside the two."""
    side = (F.when(F.col("event_time") < F.col("started_at"), F.lit("before_start"))
            .when(F.col("ended_at").isNotNull() & (F.col("event_time") >= F.col("ended_at")),
                  F.lit("after_end")))
    return (joined.select("event_id", "stream_id", "event_time", "started_at", "ended_at",
                          side.alias("side"))
            .where(F.col("side").isNotNull()))


def unknown_session_tags(guarded: DataFrame) -> DataFrame:
    """Session ids that name no known session, per channel, repeats counted."""
    return (guarded.where(F.col("raw_stream_id").isNotNull() & F.col("stream_id").isNull())
            .groupBy("raw_stream_id", "channel_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("records")))


def tag_disagreements(tagged: DataFrame) -> DataFrame:
    """Records whose carried session differs from the poll-derived one."""
    return (tagged.where(~F.col("stream_id").eqNullSafe(F.col("derived_stream_id")))
            .select("record_offset", "channel_id", "event_time",
                    F.col("stream_id").alias("carried"),
                    F.col("derived_stream_id").alias("derived")))


def poll_gaps(snapshots: DataFrame, gap: str = "5 minutes") -> DataFrame:
    """Consecutive successful polls of a channel more than ``gap`` apart."""
    w = Window.partitionBy("channel_id").orderBy("polled_at", "poll_id")
    ok = snapshots.where(F.col("ok")).select("channel_id", "polled_at", "poll_id")
    return (ok.select("channel_id", F.lag("polled_at").over(w).alias("gap_start"),
                      F.col("polled_at").alias("gap_end"))
            .where(F.col("gap_start").isNotNull()
                   & (F.col("gap_end") > F.col("gap_start") + F.expr(f"INTERVAL {gap}")))
            .select("channel_id", "gap_start", "gap_end",
                    micros_between("gap_end", "gap_start").alias("gap_us")))


def channel_renames(snapshots: DataFrame) -> DataFrame:
    """Display-name changes between consecutive live polls; case counts."""
    w = Window.partitionBy("channel_id").orderBy("polled_at", "poll_id")
    live = snapshots.where(F.col("live")).select("channel_id", "polled_at", "poll_id",
                                                 "channel_name")
    return (live.select("channel_id", F.col("polled_at").alias("first_seen"),
                        F.lag("channel_name").over(w).alias("old_name"),
                        F.col("channel_name").alias("new_name"),
                        F.lag("poll_id").over(w).alias("_prev_poll"))
            .where(F.col("_prev_poll").isNotNull()
                   & ~F.col("old_name").eqNullSafe(F.col("new_name")))
            .drop("_prev_poll"))


def count_reconciliation(valid: DataFrame) -> DataFrame:
    """Per channel: records counted by the rollups against stored messages.

    One pass: a window over each event id marks its first delivery (only
    ids, offsets and channels travel through the shuffle), then one
    aggregate per channel counts all records and first deliveries.
    """
    w = Window.partitionBy("event_id").orderBy("record_offset")
    marked = valid.select("channel_id", (F.row_number().over(w) == 1).alias("_first"))
    return (marked.groupBy("channel_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rollup_total"),
                 F.count(F.when(F.col("_first"), 1)).cast("bigint").alias("stored"))
            .withColumn("difference", F.col("rollup_total") - F.col("stored")))


def untagged_message_counts(messages: DataFrame) -> DataFrame:
    """Per channel, stored messages and those without a session."""
    return (messages.groupBy("channel_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("messages"),
                 F.count(F.when(F.col("stream_id").isNull(), 1)).cast("bigint")
                 .alias("untagged")))


def repeated_event_ids(valid: DataFrame) -> DataFrame:
    """Event ids delivered more than once, and whether the copies disagree.

    A field agrees across copies when it is NULL in all of them, or set in
    all of them with one value; NULLs compare equal.
    """
    n = F.count(F.lit(1))
    aggs = [n.alias("deliveries"), F.min("record_offset").alias("first_record_offset")]
    for f in schemas.CHAT_EVENT_FIELDS:
        aggs += [F.count(f).alias(f"_c_{f}"), F.min(f).alias(f"_lo_{f}"),
                 F.max(f).alias(f"_hi_{f}")]
    agreed = None
    for f in schemas.CHAT_EVENT_FIELDS:
        same = ((F.col(f"_c_{f}") == 0)
                | ((F.col(f"_c_{f}") == F.col("deliveries"))
                   & (F.col(f"_lo_{f}") == F.col(f"_hi_{f}"))))
        agreed = same if agreed is None else (agreed & same)
    return (valid.groupBy("event_id").agg(*aggs)
            .where(F.col("deliveries") > 1)
            .select("event_id", F.col("deliveries").cast("bigint"), "first_record_offset",
                    (~agreed).alias("differing")))


def rejects_by_reason(parsed: DataFrame) -> DataFrame:
    """Quarantined chat-log records per reason and UTC hour of publishing.

    A rise in one reason points at one failure: broken payloads, a
    collector dropping ids, or a clock sending unreadable times.  Counts
    are aggregated per map task before the shuffle.
    """
    return (parsed.where(~ingest.is_valid())
            .groupBy(F.date_trunc("hour", "published_at").alias("hour_start"),
                     ingest.reject_reason().alias("reason"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("records")))


def session_chatters(sessions: DataFrame, messages: DataFrame) -> DataFrame:
    """Per session, its distinct chatters and stored messages (0 when silent).

    The distinct count is planned as two aggregations (per session and
    chatter, then per session), each partial before its shuffle, so a
    session holding a large share of the chat is reduced in every map task.
    """
    per_session = (messages.where(F.col("stream_id").isNotNull())
                   .groupBy("stream_id")
                   .agg(F.count_distinct("user_id").alias("_chatters"),
                        F.count(F.lit(1)).alias("_messages")))
    return (sessions.select("stream_id", "channel_id", "channel_name")
            .join(per_session, "stream_id", "left")
            .select("stream_id", "channel_id", "channel_name",
                    F.coalesce("_chatters", F.lit(0)).cast("bigint").alias("chatters"),
                    F.coalesce("_messages", F.lit(0)).cast("bigint").alias("messages")))
