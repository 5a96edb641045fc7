"""The streaming jobs run to completion over a folder of landed tables.

Each function starts one job with an ``availableNow`` trigger over the
folder's table read as a file stream, waits for it, and returns the table
the job wrote, read back from its folder.  Output and checkpoint folders
are new folders under the session's shared checkpoint folder.  When the
whole table is read in one trigger, the results equal the batch rebuilds
in ``plans.batch``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse import config, schemas
from chatpulse.operators import rollups, sessions
from chatpulse.plans.inputs import ChatInputs
from chatpulse.sources import stream_table
from chatpulse.streaming import jobs, late, layout


def chat_log_stream(spark: SparkSession, folder: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The folder's chat log as a file stream."""
    return stream_table(spark, layout.table_glob(folder, "chat_log"), "chat_log",
                        max_files_per_trigger)


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_chat_messages(spark: SparkSession, folder: str, log_stream: DataFrame,
                      run_dir: str, after_write=None) -> DataFrame:
    """Run the message job over ``log_stream`` until it has read everything."""
    t = ChatInputs(spark, folder)
    query = jobs.start_chat_messages(log_stream, f"{run_dir}/tables", f"{run_dir}/checkpoint",
                                     lambda: t.known_sessions, after_write=after_write)
    _await(query)
    return jobs.read_chat_messages(spark, f"{run_dir}/tables")


def chat_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the chat log into the de-duplicated chat_messages table."""
    config.use_utc(spark)
    run_dir = config.new_run_dir(spark, "chat-messages")
    stored = run_chat_messages(spark, folder, chat_log_stream(spark, folder), run_dir)
    return stored.select(*schemas.CHAT_MESSAGES_COLUMNS)


def _counts_job(spark: SparkSession, folder: str, size: str, delay: str) -> DataFrame:
    config.use_utc(spark)
    run_dir = config.new_run_dir(spark, "counts")
    table = f"{run_dir}/tables/counts"
    _await(jobs.start_window_counts(chat_log_stream(spark, folder), table,
                                    f"{run_dir}/checkpoint", size, delay))
    return jobs.read_window_counts(spark, table)


def minute_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the chat log into messages_per_minute (2-minute watermark)."""
    return _counts_job(spark, folder, rollups.MINUTE, rollups.MINUTE_WATERMARK)


def five_second_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the chat log into messages_every_five_seconds (30-second watermark)."""
    return _counts_job(spark, folder, rollups.FIVE_SECONDS, rollups.FIVE_SECOND_WATERMARK)


def session_tracking_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream live-status polls into the session table, from the stored one."""
    t = ChatInputs(spark, folder)
    run_dir = config.new_run_dir(spark, "sessions")
    polls = stream_table(spark, layout.table_glob(folder, "status_polls"), "status_polls")
    _await(jobs.start_session_tracker(polls, f"{run_dir}/tables",
                                      f"{run_dir}/checkpoint"))
    return jobs.read_session_table(spark, f"{run_dir}/tables", t.session_store)


def paged_session_tracking_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the pages of live-status polls into the session table, from the stored one."""
    t = ChatInputs(spark, folder)
    run_dir = config.new_run_dir(spark, "paged-sessions")
    pages = stream_table(spark, layout.table_glob(folder, "status_pages"), "status_pages")
    _await(jobs.start_paged_session_tracker(pages, f"{run_dir}/tables", f"{run_dir}/checkpoint"))
    return jobs.read_paged_session_table(spark, f"{run_dir}/tables", t.session_store)


def run_message_tags(log_stream: DataFrame, poll_stream: DataFrame, run_dir: str, before_commit=None) -> DataFrame:
    """Tag messages from both streams until all is read; return the tags."""
    _await(late.start_message_tags(log_stream, poll_stream, f"{run_dir}/tables", f"{run_dir}/checkpoint",
                                   before_commit=before_commit))
    return late.read_message_tags(log_stream.sparkSession, f"{run_dir}/tables")


def run_repaired_counts(spark: SparkSession, folder: str, log_stream: DataFrame, run_dir: str) -> DataFrame:
    """Count ``log_stream`` per minute, then add what its watermark dropped."""
    table = f"{run_dir}/tables/counts"
    _await(jobs.start_window_counts(log_stream, table, f"{run_dir}/checkpoint", rollups.MINUTE, rollups.MINUTE_WATERMARK))
    late.repair_window_counts(spark, table, ChatInputs(spark, folder).valid, rollups.MINUTE)
    return late.read_repaired_counts(spark, table)


def frame_collector_job(spark: SparkSession, folder: str) -> DataFrame:
    """Turn chat frames into tagged chat events and publish them."""
    t = ChatInputs(spark, folder)
    run_dir = config.new_run_dir(spark, "collector")
    frames_stream = stream_table(spark, layout.table_glob(folder, "chat_frames"), "chat_frames")
    _await(jobs.start_frame_collector(frames_stream, f"{run_dir}/tables",
                                      f"{run_dir}/checkpoint",
                                      lambda: sessions.session_intervals(t.status_polls)))
    return jobs.read_tagged_events(spark, f"{run_dir}/tables").drop(layout.BATCH_COLUMN)


def first_topic_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed records of a partitioned chat topic; keep each event's first delivery."""
    config.use_utc(spark)
    run_dir = config.new_run_dir(spark, "topic")
    topic = stream_table(spark, layout.table_glob(folder, "chat_topic"), "chat_topic")
    return run_topic_deliveries(spark, topic.withColumnRenamed("partition_offset", "record_offset"), run_dir)


def run_topic_deliveries(spark: SparkSession, topic_stream: DataFrame, run_dir: str) -> DataFrame:
    """Run the delivery job over ``topic_stream`` until it has read everything."""
    _await(jobs.start_topic_deliveries(topic_stream, f"{run_dir}/tables", f"{run_dir}/checkpoint"))
    return (jobs.read_topic_deliveries(spark, f"{run_dir}/tables")
            .withColumnRenamed("record_offset", "partition_offset")
            .select("event_id", "topic_partition", "partition_offset", "published_at",
                    *[c for c in schemas.CHAT_EVENT_FIELDS if c != "event_id"], "event_time"))


def run_frames_service(spark: SparkSession, folder: str, run_dir: str) -> None:
    """Run the whole service on raw frames and polls until both are read.

    Frames are tagged and published under ``<run_dir>/collector``; the published
    records are read back into the chat tables under ``<run_dir>/tables``, and
    sessions are tracked under ``<run_dir>/sessions``.
    """
    t = ChatInputs(spark, folder)
    frames_stream = stream_table(spark, layout.table_glob(folder, "chat_frames"), "chat_frames")
    polls = stream_table(spark, layout.table_glob(folder, "status_polls"), "status_polls")
    _await(jobs.start_session_tracker(polls, f"{run_dir}/sessions", f"{run_dir}/checkpoints/sessions"))
    _await(jobs.start_frame_collector(frames_stream, f"{run_dir}/collector", f"{run_dir}/checkpoints/collector",
                                      lambda: jobs.read_logged_intervals(spark, f"{run_dir}/sessions")))
    _await(jobs.start_published_chat_tables(spark, f"{run_dir}/collector", f"{run_dir}/tables",
                                            f"{run_dir}/checkpoints/tables", lambda: t.known_sessions))


def frames_to_stored_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole service on raw frames and polls; return the stored messages."""
    config.use_utc(spark)
    run_dir = config.new_run_dir(spark, "service")
    run_frames_service(spark, folder, run_dir)
    return jobs.read_chat_tables(spark, f"{run_dir}/tables")[jobs.MESSAGES].select(*schemas.CHAT_MESSAGES_COLUMNS)


def run_chat_tables(spark: SparkSession, folder: str, log_stream: DataFrame, run_dir: str, before_commit=None) -> None:
    """Fill all four chat tables under ``<run_dir>/tables`` from ``log_stream``."""
    t = ChatInputs(spark, folder)
    _await(jobs.start_chat_tables(log_stream, f"{run_dir}/tables", f"{run_dir}/checkpoint",
                                  lambda: t.known_sessions, before_commit=before_commit))


def compare_chat_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Per channel and minute: what both count tables count and how many messages are stored."""
    def counted(name: str, column: str, time: str, value) -> DataFrame:
        return (tables[name].groupBy("channel_id", F.date_trunc("minute", time).alias("start_window"))
                .agg(value.alias(column)))

    found = [counted(jobs.MINUTE_COUNTS, "minute_count", "start_window", F.sum("message_count")),
             counted(jobs.FIVE_SECOND_COUNTS, "five_second_count", "start_window", F.sum("message_count")),
             counted(jobs.MESSAGES, "stored_messages", "event_time", F.count("*"))]
    columns = ["minute_count", "five_second_count", "stored_messages"]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)
    return (every.groupBy("channel_id", "start_window")
            .agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in columns]))


def land_chat_log(spark: SparkSession, folder: str) -> DataFrame:
    """Land the raw chat log stream, exactly once, by UTC publish date."""
    config.use_utc(spark)
    run_dir = config.new_run_dir(spark, "landing")
    out = f"{run_dir}/chat_log"
    _await(jobs.start_landing(chat_log_stream(spark, folder), out, f"{run_dir}/checkpoint"))
    return spark.read.parquet(out).select("record_offset", "topic_partition", "published_at",
                                          "value", "publish_date")


def known_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Session ids the message store accepts: stored or seen in an ok poll."""
    return ChatInputs(spark, folder).known_sessions


def compact_message_store(spark: SparkSession, source_path: str, folder: str) -> DataFrame:
    """Compact per-batch message folders at ``source_path`` into a new table."""
    out = f"{config.new_run_dir(spark, 'compacted')}/chat_messages"
    return jobs.compact_message_folders(spark, source_path, out,
                                        known_sessions(spark, folder))

