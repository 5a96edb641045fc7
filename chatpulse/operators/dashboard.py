"""The dashboard's read queries over the serving tables.

Inputs are the serving tables as DataFrames: stored messages
(``chat_messages``), count tables and the session table.  The session table
grows with the number of broadcasts, so joins to it are normally broadcast;
filters on a channel name are applied to it before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions import MICROS_PER_MINUTE, floor_div_micros, micros_between

LATEST_LIMIT = 25
CHANNEL_LIST_LIMIT = 50
SESSION_PARTS = 16


def latest_messages(messages: DataFrame, limit: int = LATEST_LIMIT) -> DataFrame:
    """The newest messages across channels; ties broken by event id."""
    return (messages.orderBy(F.col("event_time").desc(), F.col("event_id").asc())
            .limit(limit)
            .select("channel_name", "username", "text_message", "event_time", "ingested_at"))


def latest_messages_per_channel(messages: DataFrame, limit: int = LATEST_LIMIT) -> DataFrame:
    """The newest messages of each channel, ranked 1 to ``limit``.

    The rank filter lets Spark keep only the first ``limit`` rows per channel
    in every map task before the shuffle, so a busy channel sends at most
    ``limit`` rows per task to the final ranking.
    """
    w = Window.partitionBy("channel_id").orderBy(F.col("event_time").desc(),
                                                 F.col("event_id").asc())
    return (messages.select("channel_id", "event_id", "event_time", "text_message",
                            F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= limit)
            .select("channel_id", "rank", "event_id", "event_time", "text_message"))


def total_messages(messages: DataFrame) -> DataFrame:
    """One row: the number of stored messages (0 when there are none)."""
    return messages.agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def messages_with_sessions(messages: DataFrame, sessions: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Messages joined to their session; untagged messages drop out.

    ``extra`` names further columns of the session table to add.

    One broadcast may hold a large share of all messages.  Where the sessions are
    too many to broadcast, its messages are dealt over ``SESSION_PARTS`` tasks.
    """
    parts = F.explode(F.sequence(F.lit(0), F.lit(SESSION_PARTS - 1))).alias("_part")
    s = sessions.select("stream_id", "channel_name", "started_at", *extra, parts)
    part = F.pmod(F.xxhash64("event_id"), F.lit(SESSION_PARTS)).cast("int").alias("_part")
    return (messages.where(F.col("stream_id").isNotNull()).select("event_id", "stream_id", "event_time", part)
            .join(s, ["stream_id", "_part"], "inner")
            .select("event_id", "stream_id", "channel_name", "started_at", "event_time", *extra))


def stream_minute() -> F.Column:
    """Whole minutes since the session start, floored; may be negative."""
    return floor_div_micros(micros_between("event_time", "started_at"), MICROS_PER_MINUTE)


def session_minute_counts(messages: DataFrame, sessions: DataFrame) -> DataFrame:
    """Messages per session and minute since its start, for all sessions."""
    joined = messages_with_sessions(messages, sessions)
    return (joined.groupBy("stream_id", "channel_name", "started_at",
                           stream_minute().alias("stream_minute"))
            .agg(F.count(F.lit(1)).alias("message_count")))


def sessions_named(sessions: DataFrame, channel_name: str) -> DataFrame:
    """Sessions whose name equals ``channel_name`` exactly (case and spaces count)."""
    return sessions.where(F.col("channel_name") == F.lit(channel_name))


def sessions_started(sessions: DataFrame, started_from=None, started_to=None) -> DataFrame:
    """Sessions with ``started_from <= started_at <= started_to``; an absent bound does not filter."""
    if started_from is not None:
        sessions = sessions.where(F.col("started_at") >= F.lit(started_from).cast("timestamp"))
    if started_to is not None:
        sessions = sessions.where(F.col("started_at") <= F.lit(started_to).cast("timestamp"))
    return sessions


def session_activity_curve(messages: DataFrame, sessions: DataFrame,
                           channel_name: str) -> DataFrame:
    """Per session of one channel, messages per minute since it began."""
    chosen = sessions_named(sessions, channel_name)
    return (session_minute_counts(messages, chosen)
            .select("channel_name", F.col("started_at").alias("start_time"),
                    "stream_minute", "message_count")
            .orderBy("stream_minute", "start_time"))


def peak_session_minute(messages: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per session, its busiest minute (the earliest on ties) and that count."""
    curve = session_minute_counts(messages, sessions)
    best = F.min(F.struct((-F.col("message_count")).alias("neg"),
                          F.col("stream_minute").alias("minute"),
                          F.col("channel_name").alias("name")))
    return (curve.groupBy("stream_id").agg(best.alias("_b"))
            .select("stream_id", F.col("_b.name").alias("channel_name"),
                    F.col("_b.minute").alias("stream_minute"),
                    (-F.col("_b.neg")).cast("bigint").alias("message_count")))


def channel_list(sessions: DataFrame, limit: int = CHANNEL_LIST_LIMIT) -> DataFrame:
    """Distinct session channel names in code point order (NULL first)."""
    return (sessions.select("channel_name").distinct()
            .orderBy(F.col("channel_name").asc_nulls_first()).limit(limit))


def session_start_times(sessions: DataFrame, channel_name: str) -> DataFrame:
    """Start times of one channel's sessions, not de-duplicated."""
    return sessions.where(F.col("channel_name") == F.lit(channel_name)).select("started_at")
