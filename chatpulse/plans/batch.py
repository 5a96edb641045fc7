"""Batch queries over a folder of landed tables.

Each function takes ``(spark, folder)`` plus optional parameters and returns
a DataFrame; nothing is collected.  Most are lazy; the upserts and the
watermark replays first write one intermediate table under the shared
checkpoint folder (``config.materialize``) so that the log is parsed once.
The serving tables they read are rebuilt from the raw inputs by
``ChatInputs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse import config
from chatpulse.operators import (
    analysis,
    audience,
    dashboard,
    directory,
    frames,
    ingest,
    polls,
    replay,
    rollups,
    sessions,
    store,
)
from chatpulse.plans.inputs import ChatInputs

DEFAULT_CHANNEL = "MegaCastCentral"
DEFAULT_CUTOFF = "2026-09-05T00:00:00Z"
DEFAULT_CHANNEL_ID = "7000007"
DEFAULT_STARTS = ("2026-09-04T00:00:00Z", "2026-09-05T00:00:00Z")


def _cutoff(value: str):
    return F.to_timestamp(F.lit(value))


# --- ingest -----------------------------------------------------------------

def decode_chat_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every chat-log record with its value decoded from UTF-8 into JSON text."""
    return ingest.decode_chat_log(ChatInputs(spark, folder).chat_log)


def parse_chat_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every chat-log record parsed into the eight event fields and the event time."""
    return ingest.parse_chat_events(ChatInputs(spark, folder).chat_log)


def rejected_chat_events(spark: SparkSession, folder: str) -> DataFrame:
    """Records that cannot be stored, with the first reason that applies."""
    return ingest.rejected_events(ChatInputs(spark, folder).records)


def encode_chat_events(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events written back as UTF-8 JSON chat-log values, NULLs as null."""
    return ingest.encode_chat_events(ChatInputs(spark, folder).valid)


def localize_event_time(spark: SparkSession, folder: str, host_zone: str = "UTC") -> DataFrame:
    """Event times with the legacy Singapore relabel applied, as a report."""
    return ingest.localize_event_time(ChatInputs(spark, folder).valid, host_zone)


def resolve_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel lookup, each returned login with its channel id."""
    return directory.resolve_channels(ChatInputs(spark, folder).channel_directory)


def watched_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events of channels that some lookup resolved."""
    t = ChatInputs(spark, folder)
    return ingest.watched_messages(t.valid, directory.watched_channel_ids(t.channel_directory))


def parse_frames(spark: SparkSession, folder: str) -> DataFrame:
    """The envelope and chat fields of every notification frame."""
    return frames.parse_frames(ChatInputs(spark, folder).chat_frames)


def route_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Only the chat-message notification frames, unchanged."""
    return frames.route_frames(ChatInputs(spark, folder).chat_frames)


def flatten_chat_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Chat notification frames as chat events with no session."""
    return frames.flatten_chat_frames(ChatInputs(spark, folder).chat_frames)


# --- stored messages ----------------------------------------------------------

def first_write_per_event(spark: SparkSession, folder: str) -> DataFrame:
    """The lowest-offset delivery of every valid event id."""
    return ChatInputs(spark, folder).first_writes


def new_messages_only(spark: SparkSession, folder: str,
                      cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Batch records at or after ``cutoff`` whose event id is not yet stored.

    One pass over the log: per event id, the lowest offset published at or
    after the cutoff and whether any delivery came before it.  The buffers
    are numbers, so the aggregate is hashed and partial before its shuffle.
    """
    return store.new_ids_after(ChatInputs(spark, folder).valid, _cutoff(cutoff))


def guard_session_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records with session ids that name no known session nulled."""
    t = ChatInputs(spark, folder)
    return (store.guard_session_ids(t.valid, t.known_sessions, raw_column="raw_stream_id")
            .select("record_offset", "event_id", "raw_stream_id", "stream_id"))


def chat_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The stored-message table rebuilt in batch."""
    return ChatInputs(spark, folder).chat_messages


def total_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored messages: one per distinct valid event id.

    Counted from the ids alone, so only one column is shuffled, after
    de-duplication in each map task.
    """
    return dashboard.total_messages(ChatInputs(spark, folder).valid.select("event_id").distinct())


def latest_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 newest stored messages across channels."""
    return dashboard.latest_messages(ChatInputs(spark, folder).chat_messages)


def latest_messages_per_channel(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 newest stored messages of every channel, ranked."""
    return dashboard.latest_messages_per_channel(ChatInputs(spark, folder).chat_messages)


def untagged_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel, stored messages and those without a session."""
    return analysis.untagged_message_counts(ChatInputs(spark, folder).chat_messages)


def count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel, records the rollups count against stored messages."""
    return analysis.count_reconciliation(ChatInputs(spark, folder).valid)


def repeated_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids delivered more than once, and whether the copies differ."""
    return analysis.repeated_event_ids(ChatInputs(spark, folder).valid)


def unknown_session_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Session ids that name no known session, per channel."""
    t = ChatInputs(spark, folder)
    guarded = store.guard_session_ids(t.valid, t.known_sessions, raw_column="raw_stream_id")
    return analysis.unknown_session_tags(guarded)


# --- counts ---------------------------------------------------------------

def messages_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Records per one-minute window, channel, name and session."""
    return ChatInputs(spark, folder).messages_per_minute


def messages_per_five_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Records per five-second window, channel, name and session."""
    return ChatInputs(spark, folder).messages_per_five_seconds


def _upsert(spark, folder, size, cutoff):
    """Merge the later totals into the stored table.

    Both sides come from one aggregation of the log, written once so that
    the log is parsed once although the merge reads it three times.
    """
    grouped = rollups.counts_by_cutoff(ChatInputs(spark, folder).valid, size, _cutoff(cutoff))
    target, batch = rollups.split_by_cutoff(config.materialize(spark, grouped, "count-groups"))
    return store.merge_counts(target, batch)


def upsert_minute_counts(spark: SparkSession, folder: str,
                         cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """A later batch of minute totals merged into the stored table."""
    return _upsert(spark, folder, rollups.MINUTE, cutoff)


def upsert_five_second_counts(spark: SparkSession, folder: str,
                              cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """A later batch of five-second totals merged into the stored table."""
    return _upsert(spark, folder, rollups.FIVE_SECONDS, cutoff)


def hourly_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Minute counts rolled up per channel and UTC hour."""
    return rollups.hourly_message_counts(ChatInputs(spark, folder).messages_per_minute)


def split_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Channel minutes counted under more than one name or session."""
    return rollups.split_windows(ChatInputs(spark, folder).messages_per_minute)


def minute_series(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute chart points per channel, oldest first."""
    return rollups.chart_series(ChatInputs(spark, folder).messages_per_minute)


def five_second_series(spark: SparkSession, folder: str) -> DataFrame:
    """Five-second chart points per channel, oldest first."""
    return rollups.chart_series(ChatInputs(spark, folder).messages_per_five_seconds)


def series_in_range(spark: SparkSession, folder: str, series: str = "minute",
                    lo=None, hi=None) -> DataFrame:
    """A chart series clipped to an optional time range."""
    t = ChatInputs(spark, folder)
    counts = {"minute": t.messages_per_minute,
              "five_second": t.messages_per_five_seconds}[series]
    return rollups.clip_series(rollups.chart_series(counts), lo, hi)


def _replay_input(spark: SparkSession, folder: str) -> DataFrame:
    """The columns a watermark replay reads, written once.

    A replay needs every hour's largest event time before it can judge any
    record, so it reads its input twice; reading these narrow columns twice
    is far cheaper than parsing the log twice.
    """
    valid = ChatInputs(spark, folder).valid.select(
        "record_offset", "published_at", "event_time", *rollups.GROUP_KEYS)
    return config.materialize(spark, valid, "replay-input")


def late_rows_dropped(spark: SparkSession, folder: str, size: str = rollups.MINUTE,
                      delay: str = rollups.MINUTE_WATERMARK) -> DataFrame:
    """Records a watermarked count drops when the log arrives hour by hour."""
    return replay.late_rows_dropped(_replay_input(spark, folder), size, delay)


def console_minute_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per hourly batch, the running minute totals that changed."""
    return replay.update_mode_changes(_replay_input(spark, folder))


# --- polls and sessions ------------------------------------------------------

def live_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """One row per poll and covered channel, offline channels explicit."""
    return ChatInputs(spark, folder).snapshots


def normalise_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Per successful poll, one live entry per channel (the last listed)."""
    return polls.normalise_snapshots(ChatInputs(spark, folder).status_polls)


def successful_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Successful polls with their number of live channels."""
    return polls.successful_polls(ChatInputs(spark, folder).status_polls)


def session_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a channel's session between successful polls."""
    return (ChatInputs(spark, folder).transitions
            .select("channel_id", "polled_at", "previous_stream_id", "stream_id"))


def sessions_opened(spark: SparkSession, folder: str) -> DataFrame:
    """Polls at which a channel went live or changed session."""
    return sessions.sessions_opened(ChatInputs(spark, folder).transitions)


def sessions_closed(spark: SparkSession, folder: str) -> DataFrame:
    """Polls at which a channel's previous session ended."""
    return sessions.sessions_closed(ChatInputs(spark, folder).transitions)


def open_new_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions seen opening that the stored table lacks."""
    t = ChatInputs(spark, folder)
    return store.open_new_sessions(sessions.sessions_opened(t.transitions), t.session_store)


def close_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """End times to set on sessions that are still open."""
    t = ChatInputs(spark, folder)
    new = store.open_new_sessions(sessions.sessions_opened(t.transitions), t.session_store)
    return store.close_sessions(sessions.sessions_closed(t.transitions), t.session_store, new)


def stream_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The session table rebuilt in batch."""
    return ChatInputs(spark, folder).stream_sessions


def session_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Validity intervals of each channel's live session."""
    return sessions.session_intervals(ChatInputs(spark, folder).status_polls)


def tag_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records tagged with their channel's session as of the event time."""
    t = ChatInputs(spark, folder)
    return sessions.tag_messages(t.valid, t.status_polls)


def tag_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose carried session differs from the poll-derived one."""
    t = ChatInputs(spark, folder)
    tagged = sessions.tag_with_intervals(
        t.valid.select("record_offset", "channel_id", "event_time", "stream_id"),
        sessions.session_intervals(t.status_polls))
    return analysis.tag_disagreements(tagged)


def session_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions live in each channel's first successful poll."""
    return sessions.session_bootstrap(ChatInputs(spark, folder).status_polls)


def open_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of the final table that have no end time."""
    return analysis.open_sessions(ChatInputs(spark, folder).stream_sessions)


def session_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's length from start to recorded end, in microseconds."""
    return analysis.session_durations(ChatInputs(spark, folder).stream_sessions)


def reopened_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions that vanished from the polls and came back."""
    t = ChatInputs(spark, folder)
    return analysis.reopened_sessions(sessions.sessions_opened(t.transitions), t.stream_sessions)


def sessions_left_open(spark: SparkSession, folder: str) -> DataFrame:
    """Open sessions their channel's latest successful poll does not show."""
    t = ChatInputs(spark, folder)
    return analysis.sessions_left_open(analysis.open_sessions(t.stream_sessions), t.snapshots)


def poll_gaps(spark: SparkSession, folder: str, gap: str = "5 minutes") -> DataFrame:
    """Stretches longer than ``gap`` without a successful poll, per channel."""
    return analysis.poll_gaps(ChatInputs(spark, folder).snapshots, gap)


def channel_renames(spark: SparkSession, folder: str) -> DataFrame:
    """Display-name changes between consecutive live polls."""
    return analysis.channel_renames(ChatInputs(spark, folder).snapshots)


# --- messages with sessions -------------------------------------------------

def messages_with_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored messages joined to their sessions."""
    t = ChatInputs(spark, folder)
    return dashboard.messages_with_sessions(t.session_messages, t.stream_sessions)


def session_activity_curve(spark: SparkSession, folder: str,
                           channel_name: str = DEFAULT_CHANNEL) -> DataFrame:
    """Messages per minute since each session of one channel began."""
    t = ChatInputs(spark, folder)
    return dashboard.session_activity_curve(t.session_messages, t.stream_sessions,
                                            channel_name)


def session_activity_in_range(spark: SparkSession, folder: str, channel_name: str = DEFAULT_CHANNEL,
                              started_from: str | None = DEFAULT_STARTS[0],
                              started_to: str | None = DEFAULT_STARTS[1]) -> DataFrame:
    """The activity curve of those sessions that started between two times, both included."""
    t = ChatInputs(spark, folder)
    picked = dashboard.sessions_started(t.stream_sessions, started_from, started_to)
    return dashboard.session_activity_curve(t.session_messages, picked, channel_name)


def peak_session_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's busiest minute since its start."""
    t = ChatInputs(spark, folder)
    return dashboard.peak_session_minute(t.session_messages, t.stream_sessions)


def session_message_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stored messages per session, 0 for silent sessions."""
    t = ChatInputs(spark, folder)
    return analysis.session_message_totals(t.stream_sessions, t.session_messages)


def stale_tagged_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages tagged with a session they fall before or after."""
    t = ChatInputs(spark, folder)
    joined = dashboard.messages_with_sessions(t.session_messages, t.stream_sessions, ("ended_at",))
    return analysis.stale_tagged_messages(joined)


def channel_list(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 50 distinct session channel names, in code point order."""
    return dashboard.channel_list(ChatInputs(spark, folder).stream_sessions)


def session_start_times(spark: SparkSession, folder: str,
                        channel_name: str = DEFAULT_CHANNEL) -> DataFrame:
    """Start times of one channel's sessions."""
    return dashboard.session_start_times(ChatInputs(spark, folder).stream_sessions, channel_name)



# --- service health and audience --------------------------------------------

def rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined chat-log records per reason and UTC hour of publishing."""
    return analysis.rejects_by_reason(ChatInputs(spark, folder).records)


def session_chatters(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct chatters and stored messages of every broadcast session."""
    t = ChatInputs(spark, folder)
    return analysis.session_chatters(t.stream_sessions, t.session_messages)


def unresolved_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Configured logins each channel lookup failed to resolve."""
    return directory.unresolved_logins(ChatInputs(spark, folder).channel_directory)


def returning_chatters(spark: SparkSession, folder: str) -> DataFrame:
    """Per session, how many chatters had chatted in an earlier session of the channel."""
    t = ChatInputs(spark, folder)
    return audience.returning_chatters(t.session_messages, t.stream_sessions)


def audience_overlap(spark: SparkSession, folder: str, channel_id: str = DEFAULT_CHANNEL_ID) -> DataFrame:
    """Which other channels the chatters of one channel also write in."""
    return audience.audience_overlap(ChatInputs(spark, folder).first_writes, channel_id)


def chat_spikes(spark: SparkSession, folder: str, min_count: int = 3, factor: float = 5) -> DataFrame:
    """Moments at which a channel's chat suddenly speeds up."""
    return audience.chat_spikes(ChatInputs(spark, folder).first_writes, min_count, factor)


def top_words_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words or emotes that most chatters used in each channel and hour."""
    return audience.top_words_per_hour(ChatInputs(spark, folder).first_writes)


def audience_moves(spark: SparkSession, folder: str, minutes: int = 30) -> DataFrame:
    """In which other channels the chatters of a broadcast write next once it has ended."""
    t = ChatInputs(spark, folder)
    return audience.audience_moves(t.session_messages, t.stream_sessions, minutes)


def copied_message_waves(spark: SparkSession, folder: str, gap_seconds: int = 300, min_chatters: int = 3) -> DataFrame:
    """Texts that several chatters post in one channel within minutes."""
    return audience.copied_message_waves(ChatInputs(spark, folder).first_writes, gap_seconds, min_chatters)
