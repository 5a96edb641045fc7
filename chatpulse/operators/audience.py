"""Who chats, where else they chat, and what the chat is about.

Inputs are first writes (one row per chat event) or the serving tables.  A
busy channel is reduced to distinct chatters, words or window counts inside
each map task before anything is shuffled by channel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions import MICROS_PER_SECOND, floor_div_micros

SPIKE_WINDOW_MICROS = 5 * MICROS_PER_SECOND
BASELINE_WINDOWS = 60


def chat_spikes(events: DataFrame, min_count: int = 3, factor: float = 5) -> DataFrame:
    """Five-second windows with ``factor`` times the average of the five minutes before.

    Windows without messages count 0, and so does time before a channel's
    first message.  Each count is also copied to the next stretch of
    BASELINE_WINDOWS windows, so a stretch knows all it needs and a channel's
    history never has to meet in one task.
    """
    counts = (events.groupBy("channel_id", floor_div_micros(F.unix_micros("event_time"), SPIKE_WINDOW_MICROS).alias("_at"))
              .agg(F.count(F.lit(1)).alias("message_count")))
    own = F.floor(F.col("_at") / BASELINE_WINDOWS)
    before = Window.partitionBy("channel_id", "_stretch").orderBy("_at").rangeBetween(-BASELINE_WINDOWS, -1)
    return (counts.withColumn("_stretch", F.explode(F.array(own, own + 1)))
            .withColumn("baseline_count", F.coalesce(F.sum("message_count").over(before), F.lit(0)).cast("bigint"))
            .where((F.col("_stretch") == own) & (F.col("message_count") >= min_count)
                   & (BASELINE_WINDOWS * F.col("message_count") >= factor * F.col("baseline_count")))
            .select("channel_id", F.timestamp_micros(F.col("_at") * SPIKE_WINDOW_MICROS).alias("start_window"),
                    "message_count", "baseline_count"))


def returning_chatters(messages: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per session, its chatters and those who chatted in an earlier session of the channel.

    Sessions are ordered by start, then id; an unknown start comes first.
    """
    chatters = messages.where(F.col("user_id").isNotNull()).select("stream_id", "user_id").distinct()
    visits = Window.partitionBy("channel_id", "user_id").orderBy(F.col("started_at").asc_nulls_first(), "stream_id")
    return (chatters.join(sessions.select("stream_id", "channel_id", "started_at"), "stream_id")
            .withColumn("_visit", F.row_number().over(visits))
            .groupBy("stream_id", "channel_id", "started_at")
            .agg(F.count(F.lit(1)).alias("chatters"), F.count_if(F.col("_visit") > 1).alias("returning_chatters")))


def audience_overlap(events: DataFrame, channel_id: str) -> DataFrame:
    """Other channels that share chatters with one channel, with both numbers."""
    pairs = events.where(F.col("user_id").isNotNull()).select("channel_id", "user_id").distinct()
    picked = F.col("channel_id") == F.lit(channel_id)
    return (pairs.withColumn("_shared", F.max(picked).over(Window.partitionBy("user_id")))
            .where(~picked).groupBy("channel_id")
            .agg(F.count(F.lit(1)).alias("chatters"), F.count_if("_shared").alias("shared_chatters"))
            .where(F.col("shared_chatters") > 0))


def top_words_per_hour(events: DataFrame, limit: int = 10) -> DataFrame:
    """The words that most chatters used in each channel and hour.

    Words are split at spaces, tabs and line ends only and compared exactly,
    as case matters in emote codes.  Ties go to the lower word.
    """
    words = F.array_distinct(F.split("text", "[ \t\n\r]+"))
    used = (events.where(F.col("user_id").isNotNull())
            .select("channel_id", F.date_trunc("hour", "event_time").alias("hour"), "user_id", F.explode(words).alias("word"))
            .where(F.col("word") != "").distinct()
            .groupBy("channel_id", "hour", "word").agg(F.count(F.lit(1)).alias("chatters")))
    order = Window.partitionBy("channel_id", "hour").orderBy(F.col("chatters").desc(), "word")
    return (used.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
            .select("channel_id", "hour", "rank", "word", "chatters"))


def audience_moves(messages: DataFrame, sessions: DataFrame, minutes: int = 30) -> DataFrame:
    """Where the chatters of each ended session write next, within ``minutes`` of its end.

    Only a chatter's first message in another channel counts.  Ends of sessions are
    sorted among the messages of each chatter and stretch of time, so neither a busy
    session nor a busy chatter gathers a whole history in one task, and no row is
    made for each pair of a session and a message.
    """
    span = minutes * 60 * MICROS_PER_SECOND
    chatters = (messages.where(F.col("user_id").isNotNull()).select("stream_id", "user_id").distinct()
                .join(sessions.where(F.col("ended_at").isNotNull()).select(
                    "stream_id", F.col("channel_id").alias("_home"), "ended_at"), "stream_id"))
    end = floor_div_micros(F.unix_micros("ended_at"), span)
    written = (messages.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull() & F.col("channel_id").isNotNull())
               .select("user_id", floor_div_micros(F.unix_micros("event_time"), span).alias("_stretch"),
                       F.col("event_time").alias("_at"), F.struct("event_time", "event_id", "channel_id").alias("_message")))
    ends = chatters.withColumn("_stretch", F.explode(F.array(end, end + 1))).withColumn("_at", F.col("ended_at"))
    # Latest first: what is written after a row stands before it.
    latest = Window.partitionBy("user_id", "_stretch").orderBy(F.col("_at").desc(), F.col("_message").desc())
    following = F.last("_message", ignorenulls=True).over(latest.rowsBetween(Window.unboundedPreceding, -1))
    # The next message in another channel than the next one: where the run of its channel ends.
    switch = F.when(F.col("_following.channel_id") != F.col("_message.channel_id"), F.col("_following"))
    switched = F.last(switch, ignorenulls=True).over(latest.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.unix_micros("_next.event_time") - F.unix_micros("ended_at")
    moves = (ends.unionByName(written, allowMissingColumns=True)
             .withColumn("_following", following).withColumn("_switched", switched)
             .where(F.col("ended_at").isNotNull())
             .withColumn("_next", F.when(F.col("_following.channel_id") != F.col("_home"), F.col("_following"))
                         .otherwise(F.col("_switched")))
             .where((after < span) & (F.col("_next.channel_id") != F.col("_home")))
             .groupBy("stream_id", "_home", "user_id").agg(F.min("_next").alias("_next"))
             .groupBy("stream_id", "_home", F.col("_next.channel_id").alias("next_channel_id"))
             .agg(F.count(F.lit(1)).alias("moved_chatters")))
    totals = chatters.groupBy("stream_id").agg(F.count(F.lit(1)).alias("chatters"))
    return (moves.join(totals, "stream_id")
            .select("stream_id", F.col("_home").alias("channel_id"), "next_channel_id", "moved_chatters", "chatters"))


def copied_message_waves(events: DataFrame, gap_seconds: int = 300, min_chatters: int = 3) -> DataFrame:
    """Texts that several chatters post in one channel, each at most ``gap_seconds`` after the one before.

    Texts are compared exactly; those of white space alone are left out.  Messages
    of one stretch of ``gap_seconds`` always belong together, so waves are built
    from one row per stretch, however often a text is repeated.
    """
    gap = gap_seconds * MICROS_PER_SECOND
    at = F.unix_micros("event_time")
    keys = ["channel_id", "text", "_stretch"]
    posted = (events.where(F.col("user_id").isNotNull() & F.col("text").rlike("[^ \t\n\r]"))
              .groupBy("channel_id", "text", floor_div_micros(at, gap).alias("_stretch"), "user_id")
              .agg(F.min(at).alias("_first"), F.max(at).alias("_last"), F.count(F.lit(1)).alias("_n")))
    by_time = Window.partitionBy("channel_id", "text").orderBy("_stretch")
    starts = F.col("_first") - F.lag("_last").over(by_time) > gap
    waves = (posted.groupBy(*keys).agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
             .withColumn("_new", F.coalesce(starts, F.lit(True)).cast("int"))
             .withColumn("_wave", F.sum("_new").over(by_time)).select(*keys, "_wave"))
    return (posted.join(waves, keys).groupBy("channel_id", "text", "_wave", "user_id")
            .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_n").alias("_n"))
            .groupBy("channel_id", "text", "_wave")
            .agg(F.timestamp_micros(F.min("_first")).alias("started_at"), F.timestamp_micros(F.max("_last")).alias("ended_at"),
                 F.sum("_n").alias("messages"), F.count(F.lit(1)).alias("chatters"))
            .where(F.col("chatters") >= min_chatters).drop("_wave"))
