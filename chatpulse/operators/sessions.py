"""Broadcast sessions from poll history, and as-of tagging of messages.

Per channel, successful polls in ``polled_at`` order form a state sequence:
offline, or live with a session id.  Comparing each poll with the one
before (``lag`` over a window partitioned by channel) yields the
transitions: opens, closes and validity intervals.  A channel's window holds
one row per poll that covers it, so its size follows the polling rate and
the time span, never the chat volume.

Messages are tagged with an as-of join against the validity intervals,
keyed by channel and UTC day so that the fallback sort-merge plan stays
partitioned; the intervals are small and normally broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions import MICROS_PER_DAY, floor_div_micros
from chatpulse.operators import polls as P
from chatpulse.operators import store

_ORDER = ["polled_at", "poll_id"]
MICROS_PER_HOUR = MICROS_PER_DAY // 24


def stored_state(session_store: DataFrame) -> DataFrame:
    """Per channel, the session live before the first poll, from the table.

    That is the channel's latest-started stored session if its end is empty;
    otherwise the channel starts offline (NULL).
    """
    latest = store.first_by(
        session_store.select("channel_id", "stream_id", "ended_at",
                             (-F.unix_micros("started_at")).alias("_neg_start")),
        ["channel_id"], ["_neg_start", "stream_id"],
        ["channel_id", "_neg_start", "stream_id", "ended_at"])
    return latest.select("channel_id",
                         F.when(F.col("ended_at").isNull(), F.col("stream_id"))
                         .alias("stream_id"))


def session_transitions(polls: DataFrame, session_store: DataFrame | None = None) -> DataFrame:
    """Every change of a channel's session between consecutive successful polls.

    Starts from the stored open session when ``session_store`` is given.
    Columns: channel_id, polled_at, poll_id, previous_stream_id, stream_id,
    channel_name, started_at (the last two from the poll's entry).
    """
    return transitions_of_states(P.live_states(polls), session_store)


def transitions_of_states(states: DataFrame, session_store: DataFrame | None = None) -> DataFrame:
    """``session_transitions`` from the channel states that polls showed.

    ``states`` has the columns of ``polls.live_states``, one row per poll and
    channel, in any order.
    """
    states = states.withColumn("_seq", F.lit(1))
    if session_store is not None:
        init = stored_state(session_store).select(
            "channel_id", F.lit(None).cast("bigint").alias("poll_id"),
            F.lit(None).cast("timestamp").alias("polled_at"), "stream_id",
            F.lit(None).cast("string").alias("channel_name"),
            F.lit(None).cast("timestamp").alias("started_at"), F.lit(0).alias("_seq"))
        states = states.unionByName(init)
    w = Window.partitionBy("channel_id").orderBy("_seq", *_ORDER)
    prev = F.lag("stream_id").over(w)
    return (states.select("*", prev.alias("previous_stream_id"))
            .where((F.col("_seq") == 1)
                   & ~F.col("stream_id").eqNullSafe(F.col("previous_stream_id")))
            .select("channel_id", "polled_at", "poll_id", "previous_stream_id",
                    "stream_id", "channel_name", "started_at"))


def sessions_opened(transitions: DataFrame) -> DataFrame:
    """Polls at which a channel went live or switched to a new session."""
    return (transitions.where(F.col("stream_id").isNotNull())
            .select("channel_id", "polled_at", "stream_id", "channel_name", "started_at"))


def sessions_closed(transitions: DataFrame) -> DataFrame:
    """Polls at which a channel's previous session ended."""
    return (transitions.where(F.col("previous_stream_id").isNotNull())
            .select("channel_id", F.col("previous_stream_id").alias("stream_id"),
                    F.col("polled_at").alias("closed_at")))


def session_table(polls: DataFrame, session_store: DataFrame) -> DataFrame:
    """The final session table: stored sessions plus opens, with ends set once."""
    return table_from_transitions(session_store, session_transitions(polls, session_store))


def session_intervals(polls: DataFrame) -> DataFrame:
    """Validity intervals of each channel's live session, from polls alone.

    One row per maximal run of consecutive successful polls showing the same
    session; ``valid_to`` is the next poll with another state, NULL if none.
    """
    states = P.live_states(polls)
    w = Window.partitionBy("channel_id").orderBy(*_ORDER)
    starts = (states
              .select("channel_id", "stream_id", *_ORDER,
                      F.lag("stream_id").over(w).alias("_prev"),
                      F.lag("poll_id").over(w).alias("_prev_poll"))
              .where(F.col("_prev_poll").isNull()
                     | ~F.col("stream_id").eqNullSafe(F.col("_prev"))))
    return (starts.select("channel_id", "stream_id", F.col("polled_at").alias("valid_from"),
                          F.lead("polled_at").over(w).alias("valid_to"))
            .where(F.col("stream_id").isNotNull()))


def intervals_from_transitions(transitions: DataFrame) -> DataFrame:
    """Validity intervals from a transition log that started with no state.

    Each transition to a session opens an interval that lasts until the
    channel's next transition; the last one stays open.  Equal to
    ``session_intervals`` over the same polls, at the cost of the (small)
    log instead of the whole poll history.
    """
    w = Window.partitionBy("channel_id").orderBy(*_ORDER)
    return (transitions.select("channel_id", "stream_id", *_ORDER,
                               F.col("polled_at").alias("valid_from"),
                               F.lead("polled_at").over(w).alias("valid_to"))
            .where(F.col("stream_id").isNotNull()).drop(*_ORDER))


_CHANGE = ["channel_id", *_ORDER, "stream_id"]


def current_changes(log: DataFrame) -> DataFrame:
    """The session changes that hold after all batches of a change log."""
    return (log.groupBy(*_CHANGE).agg(F.max_by("removed", "batch_id").alias("removed"))
            .where(~F.col("removed")).drop("removed"))


def changes_since(since: Column, known: DataFrame, states: DataFrame) -> DataFrame:
    """Where channels change session from ``since`` on.

    ``states`` holds what polls from then on showed.  Before that each channel
    shows what its last ``known`` change says, so older polls aren't needed.
    """
    last = (known.where(F.col("polled_at") < since).groupBy("channel_id")
            .agg(F.max_by(F.struct(*_CHANGE), F.struct(*_ORDER)).alias("last")).select("last.*"))
    w = Window.partitionBy("channel_id").orderBy(*_ORDER)
    return (states.select(*_CHANGE).distinct().unionByName(last)
            .withColumn("_previous", F.lag("stream_id").over(w))
            .where((F.col("polled_at") >= since) & ~F.col("stream_id").eqNullSafe(F.col("_previous")))
            .select(*_CHANGE))


def change_log_rows(known: DataFrame, right: DataFrame) -> DataFrame:
    """What a change log lacks to say ``right`` where it says ``known``: new changes and those taken back."""
    return (right.withColumn("_n", F.lit(1)).unionByName(known.withColumn("_n", F.lit(-1)))
            .groupBy(*_CHANGE).agg(F.sum("_n").alias("_n"))
            .where("_n <> 0").select(*_CHANGE, (F.col("_n") < 0).alias("removed")))


def tag_with_intervals(events: DataFrame, intervals: DataFrame,
                       bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Add ``derived_stream_id``: the interval covering each event's time.

    Intervals are cut into fixed time buckets and joined on channel and
    bucket plus the range condition.  Buckets past the last interval start
    are folded into one horizon bucket that only open-ended intervals reach,
    so every open interval is expanded to a bounded number of rows and the
    match stays exact.  Intervals of a channel do not overlap, so each event
    matches at most once.
    """
    iv = intervals.select("channel_id", "stream_id", "valid_from", "valid_to")
    horizon_src = iv.select(
        (floor_div_micros(F.max(F.unix_micros(F.coalesce("valid_to", "valid_from"))),
                          bucket_micros) + 1).alias("h"))
    horizon = horizon_src.scalar()

    def bucket(ts):
        return floor_div_micros(F.unix_micros(ts), bucket_micros)

    last_bucket = F.when(F.col("valid_to").isNull(), horizon).otherwise(bucket(F.col("valid_to")))
    buckets = (iv.select("*", F.explode(F.sequence(bucket(F.col("valid_from")), last_bucket))
                         .alias("_bucket"))
               .select(F.col("channel_id").alias("_iv_channel"), "_bucket",
                       F.col("stream_id").alias("derived_stream_id"),
                       "valid_from", "valid_to"))
    keyed = events.withColumn("_ev_bucket", F.least(bucket(F.col("event_time")), horizon))
    cond = ((keyed["channel_id"] == buckets["_iv_channel"])
            & (keyed["_ev_bucket"] == buckets["_bucket"])
            & (buckets["valid_from"] <= keyed["event_time"])
            & (buckets["valid_to"].isNull() | (keyed["event_time"] < buckets["valid_to"])))
    return (keyed.join(buckets, cond, "left")
            .drop("_iv_channel", "_bucket", "_ev_bucket", "valid_from", "valid_to"))


def decided_spans(states: DataFrame, new: DataFrame) -> DataFrame:
    """The spans of time whose session newly landed polls decide.

    A poll decides from its own time to the channel's next poll.  ``states`` holds
    what polls showed from the first of ``new`` on; only channels that ``new``
    covers are put in order.
    """
    w = Window.partitionBy("channel_id").orderBy(*_ORDER)
    # A shown session is wrapped, to tell an offline channel from a time no new poll decides.
    return (states.join(new.select("channel_id").distinct(), "channel_id", "left_semi")
            .select("channel_id", "poll_id", F.struct("stream_id").alias("stream_id"),
                    F.col("polled_at").alias("valid_from"), F.lead("polled_at").over(w).alias("valid_to"))
            .join(new.select("channel_id", "poll_id").distinct(), ["channel_id", "poll_id"], "left_semi"))


def corrected_tags(tags: DataFrame, spans: DataFrame) -> DataFrame:
    """Stored tags that newly landed polls make wrong, with the right session.

    ``spans`` are those polls' ``decided_spans``.  They last from one poll to the
    next, so tags meet them by the hour: a day would compare each tag with a
    thousand polls.
    """
    right = F.col("derived_stream_id.stream_id")
    return (tag_with_intervals(tags, spans, MICROS_PER_HOUR)
            .where(F.col("derived_stream_id").isNotNull() & ~right.eqNullSafe(F.col("stream_id")))
            .withColumn("stream_id", right).drop("derived_stream_id"))


def tag_messages(valid: DataFrame, polls: DataFrame) -> DataFrame:
    """Each valid record with the session of its channel in the latest
    successful poll at or before the record's time."""
    tagged = tag_with_intervals(valid.select("record_offset", "event_id", "channel_id",
                                             "event_time"),
                                session_intervals(polls))
    return tagged.select("record_offset", "event_id", "channel_id", "event_time",
                         F.col("derived_stream_id").alias("stream_id"))


def session_bootstrap(polls: DataFrame) -> DataFrame:
    """Sessions live in each channel's first successful poll (no stored state)."""
    first = store.first_by(P.live_states(polls), ["channel_id"], _ORDER,
                           ["channel_id", *_ORDER, "stream_id", "channel_name", "started_at"])
    return (first.where(F.col("stream_id").isNotNull())
            .select("stream_id", "channel_id", "channel_name", "started_at"))


_OPEN_TYPE = "struct<at:timestamp,channel:string,channel_name:string,started_at:timestamp>"


def table_from_transitions(session_store: DataFrame, transitions: DataFrame) -> DataFrame:
    """The session table after applying a log of transitions to the stored one.

    Opens insert a session once (its earliest open, never over a stored
    row) and closes set an empty end once (the earliest close); the same
    rules as ``store.open_new_sessions`` and ``store.close_sessions``.  Each
    transition is split into an open of its new session and a close of its
    previous one, both are folded per session id in one aggregation, and one
    full outer join with the stored table applies them, so the transitions
    are computed once.  The log may come from the streaming tracker or from
    ``session_transitions``.
    """
    opened = F.struct(F.col("polled_at").alias("at"), F.col("channel_id").alias("channel"),
                      "channel_name", "started_at")
    events = F.array(
        F.struct(F.col("stream_id").alias("sid"), opened.alias("open"),
                 F.lit(None).cast("timestamp").alias("close")),
        F.struct(F.col("previous_stream_id").alias("sid"),
                 F.lit(None).cast(_OPEN_TYPE).alias("open"),
                 F.col("polled_at").alias("close")))
    per_session = (transitions.select(F.inline(events))
                   .where(F.col("sid").isNotNull())
                   .groupBy("sid")
                   .agg(F.min("open").alias("first_open"), F.min("close").alias("first_close")))
    stored = session_store.select(*[F.col(c).alias(f"s_{c}") for c in
                                    ["stream_id", "channel_id", "channel_name", "started_at",
                                     "ended_at"]])
    joined = stored.join(per_session, stored["s_stream_id"] == per_session["sid"], "full_outer")
    is_stored = F.col("s_stream_id").isNotNull()
    return (joined.where(is_stored | F.col("first_open").isNotNull())
            .select(F.coalesce("s_stream_id", "sid").alias("stream_id"),
                    F.when(is_stored, F.col("s_channel_id"))
                    .otherwise(F.col("first_open.channel")).alias("channel_id"),
                    F.when(is_stored, F.col("s_channel_name"))
                    .otherwise(F.col("first_open.channel_name")).alias("channel_name"),
                    F.when(is_stored, F.col("s_started_at"))
                    .otherwise(F.col("first_open.started_at")).alias("started_at"),
                    F.coalesce("s_ended_at", "first_close").alias("ended_at")))
