"""Windowed message counts and the rollups built on them.

Counts group by the epoch-aligned tumbling window, channel id, channel name
and session; NULL name or session is its own group.  The aggregation is
partial before the shuffle, so a channel that carries a large share of all
messages reaches the exchange as one row per window and map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse import schemas

MINUTE = "1 minute"
FIVE_SECONDS = "5 seconds"
MINUTE_WATERMARK = "2 minutes"
FIVE_SECOND_WATERMARK = "30 seconds"

GROUP_KEYS = ["channel_id", "channel_name", "stream_id"]


def window_counts(events: DataFrame, size: str) -> DataFrame:
    """Messages per tumbling window of ``size`` and group, repeats counted.

    Works on a batch DataFrame and, after ``withWatermark``, on a stream.
    """
    return (events.groupBy(F.window("event_time", size).alias("window"), *GROUP_KEYS)
            .agg(F.count(F.lit(1)).alias("message_count"))
            .select(*GROUP_KEYS,
                    F.col("window.start").alias("start_window"),
                    F.col("window.end").alias("end_window"),
                    "message_count"))


def messages_per_minute(valid: DataFrame) -> DataFrame:
    """Records per one-minute window and group."""
    return window_counts(valid, MINUTE)


def messages_per_five_seconds(valid: DataFrame) -> DataFrame:
    """Records per five-second window and group."""
    return window_counts(valid, FIVE_SECONDS)


def counts_by_cutoff(valid: DataFrame, size: str, cutoff) -> DataFrame:
    """Per window group: all records, those published before ``cutoff``, and
    whether any was published at or after it; one aggregation."""
    late = F.col("published_at") >= F.lit(cutoff).cast("timestamp")
    return (valid.groupBy(F.window("event_time", size).alias("window"), *GROUP_KEYS)
            .agg(F.count(F.lit(1)).alias("message_count"),
                 F.count(F.when(~late, 1)).alias("early_count"),
                 F.max(late).alias("touched"))
            .select(*GROUP_KEYS, F.col("window.start").alias("start_window"),
                    F.col("window.end").alias("end_window"),
                    "message_count", "early_count", "touched"))


def split_by_cutoff(grouped: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A stored count table and a later batch of running totals.

    The target counts the records published before the cutoff; the batch
    holds the totals over all records of every group that gained a record
    at or after it.  ``grouped`` comes from ``counts_by_cutoff``.
    """
    base = [*GROUP_KEYS, "start_window", "end_window"]
    target = (grouped.where(F.col("early_count") > 0)
              .select(*base, F.col("early_count").alias("message_count"),
                      F.lit(None).cast("timestamp").alias("updated_at")))
    batch = grouped.where(F.col("touched")).select(*base, "message_count")
    return target, batch


def counts_split_by_cutoff(valid: DataFrame, size: str, cutoff) -> tuple[DataFrame, DataFrame]:
    """``split_by_cutoff`` over ``counts_by_cutoff``."""
    return split_by_cutoff(counts_by_cutoff(valid, size, cutoff))


def hourly_message_counts(minute_counts: DataFrame) -> DataFrame:
    """Minute counts rolled up per channel and UTC hour."""
    return (minute_counts
            .groupBy("channel_id", F.date_trunc("hour", "start_window").alias("hour_start"))
            .agg(F.sum("message_count").cast("bigint").alias("message_count")))


def split_windows(minute_counts: DataFrame) -> DataFrame:
    """Channel minutes whose messages fall under more than one name or session."""
    return (minute_counts.groupBy("channel_id", "start_window")
            .agg(F.count(F.lit(1)).alias("groups"),
                 F.sum("message_count").cast("bigint").alias("message_count"))
            .where(F.col("groups") > 1))


def chart_series(counts: DataFrame) -> DataFrame:
    """One point per channel and window: the channel's total, labelled by name.

    Rows of the same channel and window (several names or sessions) are
    summed; the label is the smallest name.  Ordered by time.
    """
    return (counts.groupBy("channel_id", "start_window")
            .agg(F.sum("message_count").cast("bigint").alias("value"),
                 F.min("channel_name").alias("metric"))
            .select("value", F.col("start_window").alias("time"), "metric")
            .orderBy("time"))


def clip_series(series: DataFrame, lo=None, hi=None) -> DataFrame:
    """Keep points with ``lo <= time <= hi``; an absent bound does not filter."""
    if lo is not None:
        series = series.where(F.col("time") >= F.lit(lo).cast("timestamp"))
    if hi is not None:
        series = series.where(F.col("time") <= F.lit(hi).cast("timestamp"))
    return series


def count_rows(counts: DataFrame, updated_at=None) -> DataFrame:
    """Count-table columns, stamping ``updated_at``."""
    updated_at = F.current_timestamp() if updated_at is None else updated_at
    return counts.select(*[c for c in schemas.COUNT_COLUMNS if c != "updated_at"],
                         updated_at.alias("updated_at"))
