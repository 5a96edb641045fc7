"""Live-status polls: explicit per-channel snapshots.

A poll answers for a watch list: channels in ``data`` are live, requested
channels absent from it are offline, and a failed poll (``ok`` false) says
nothing.  Each poll row is expanded inside the row with higher-order array
functions, so building snapshots needs no shuffle apart from dropping copies
of repeated polls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.functions import iso_timestamp


POLL_COLUMNS = ["poll_id", "polled_at", "ok", "requested", "data"]


def distinct_polls(polls: DataFrame, columns=POLL_COLUMNS) -> DataFrame:
    """Repeated rows of a poll are copies: keep one per ``poll_id``.

    Because copies are equal in every column, a ``distinct`` over the
    columns a query needs (``poll_id`` among them) keeps one per poll; it
    groups on the row itself, which plans as a hash aggregate, and columns
    the query does not use are never read.
    """
    return polls.select(*columns).distinct()


def _entries() -> Column:
    return F.coalesce(F.col("data"), F.array().cast("array<struct<id:string,user_id:string,"
                                                    "user_name:string,started_at:string>>"))


def _covered() -> Column:
    """Channels a poll answers for: requested ids and ids reported live."""
    ids = F.concat(F.coalesce(F.col("requested"), F.array().cast("array<string>")),
                   F.transform(_entries(), lambda e: e["user_id"]))
    return F.array_distinct(F.filter(ids, lambda c: c.isNotNull()))


def _last_entry(channel: Column) -> Column:
    """The last live entry of ``channel`` in the poll, NULL when absent."""
    return F.try_element_at(F.filter(_entries(), lambda e: e["user_id"] == channel), F.lit(-1))


def live_snapshots(polls: DataFrame) -> DataFrame:
    """One row per poll and covered channel; offline channels explicit.

    Failed polls keep their requested channels with ``live`` and the session
    columns NULL.
    """
    return snapshot_rows(distinct_polls(polls))


def snapshot_rows(polls: DataFrame) -> DataFrame:
    """``live_snapshots`` without dropping copies, for streams.

    A stream cannot drop copies without unbounded state; readers of the
    session tracker's log drop them instead.
    """
    expanded = (polls
                .select("poll_id", "polled_at", "ok", "data", "requested",
                        F.explode(_covered()).alias("channel_id"))
                .withColumn("_last", _last_entry(F.col("channel_id"))))
    good = F.col("ok")
    return expanded.select(
        "poll_id", "polled_at", "ok", "channel_id",
        F.when(good, F.col("_last").isNotNull()).alias("live"),
        F.when(good, F.col("_last.id")).alias("stream_id"),
        F.when(good, F.col("_last.user_name")).alias("channel_name"),
        F.when(good, iso_timestamp(F.col("_last.started_at"))).alias("started_at"))


def live_states(polls: DataFrame) -> DataFrame:
    """Snapshots of successful polls only: a failed poll changes nothing."""
    return (live_snapshots(polls.where(F.col("ok")))
            .select("poll_id", "polled_at", "channel_id", "stream_id",
                    "channel_name", "started_at"))


def paged_states(pages: DataFrame) -> DataFrame:
    """``live_states`` of polls that were answered page by page, in any order.

    A poll's time is the lowest of its pages.  A channel listed on an answered page
    is live with its last entry.  A requested channel that no page lists is offline
    only if the poll is complete, that is if pages 1, 2, ... are answered up to one
    without a further cursor; otherwise the poll says nothing of it.
    """
    pages = pages.distinct()
    answered = F.coalesce(F.col("ok") & F.col("data").isNotNull(), F.lit(False))
    polls = (pages.groupBy("poll_id")
             .agg(F.min("polled_at").alias("polled_at"),
                  F.collect_set(F.when(answered, F.col("page_number"))).alias("_numbers"),
                  F.min(F.when(answered & F.col("next_cursor").isNull() & (F.col("page_number") > 0),
                               F.col("page_number"))).alias("_last"))
             .select("poll_id", "polled_at", F.coalesce(
                 F.size(F.filter("_numbers", lambda n: (n > 0) & (n <= F.col("_last")))) == F.col("_last"),
                 F.lit(False)).alias("_complete")))
    entry = ["id", "user_name", "started_at"]
    listed = (pages.where(answered).select("poll_id", "page_number", "page_id", F.posexplode("data").alias("_at", "_e"))
              .select("poll_id", F.col("_e.user_id").alias("channel_id"),
                      F.struct("page_number", "page_id", "_at", *[f"_e.{c}" for c in entry]).alias("_entry")))
    asked = pages.select("poll_id", F.explode("requested").alias("channel_id")).distinct()
    shown = (listed.unionByName(asked, allowMissingColumns=True).where(F.col("channel_id").isNotNull())
             .groupBy("poll_id", "channel_id").agg(F.max("_entry").alias("_entry")))
    return (shown.join(polls, "poll_id").where(F.col("_entry").isNotNull() | F.col("_complete"))
            .select("poll_id", "polled_at", "channel_id", F.col("_entry.id").alias("stream_id"),
                    F.col("_entry.user_name").alias("channel_name"),
                    iso_timestamp(F.col("_entry.started_at")).alias("started_at")))


def normalise_snapshots(polls: DataFrame) -> DataFrame:
    """Per successful poll, one entry per live channel; the last entry wins."""
    live_ids = F.array_distinct(F.filter(F.transform(_entries(), lambda e: e["user_id"]),
                                         lambda c: c.isNotNull()))
    return (distinct_polls(polls.where(F.col("ok")), ["poll_id", "polled_at", "data"])
            .select("poll_id", "polled_at", "data", F.explode(live_ids).alias("channel_id"))
            .withColumn("_last", _last_entry(F.col("channel_id")))
            .select("poll_id", "polled_at", "channel_id",
                    F.col("_last.id").alias("stream_id"),
                    F.col("_last.user_name").alias("channel_name"),
                    iso_timestamp(F.col("_last.started_at")).alias("started_at")))


def successful_polls(polls: DataFrame) -> DataFrame:
    """Successful polls with their number of distinct live channels."""
    live_ids = F.array_distinct(F.filter(F.transform(_entries(), lambda e: e["user_id"]),
                                         lambda c: c.isNotNull()))
    return (distinct_polls(polls.where(F.col("ok")), ["poll_id", "polled_at", "data"])
            .select("poll_id", "polled_at", F.size(live_ids).cast("bigint").alias("live_count")))
