"""The streaming jobs of the service and readers of the tables they write.

Each ``start_*`` function builds one Structured Streaming query and starts
it; the caller chooses the source stream (file or Kafka), the output folder,
the checkpoint folder and the trigger.  Sinks run on the executors through
``foreachBatch`` and write each micro-batch once, to a new folder and a
commit log (see ``layout``), so a batch replayed after a failure adds
nothing and progress is recovered from the checkpoint.

* ``start_chat_messages`` - stored messages: first write per event id,
  unknown sessions nulled, rejects quarantined.
* ``start_window_counts`` - running totals per window, channel, name and
  session under a watermark, in update mode.
* ``start_console_counts`` - the same totals printed to the console.
* ``start_session_tracker`` - opens and closes from live-status polls.
* ``start_chat_tables`` - messages, rejects and both count tables from one
  reading of the log, changed together.
* ``start_topic_deliveries`` - each event's first delivery from a partitioned
  topic.
* ``start_frame_collector`` - notification frames to tagged chat events,
  published as chat-log records.
* ``start_landing`` - the raw chat log, exactly once, by publish date.
* ``start_chat_service`` and ``start_collector_service`` - the jobs that
  run together, with the folder layouts they share.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chatpulse import schemas
from chatpulse.functions import utf8_encode
from chatpulse.operators import frames, ingest, polls, rollups, sessions, store
from chatpulse.streaming import layout

Trigger = dict
AVAILABLE_NOW: Trigger = {"availableNow": True}

# Row cap of one written file, keeping compacted files near a block in size.
MAX_RECORDS_PER_FILE = 5_000_000

MESSAGES = "chat_messages"
REJECTS = "rejected_chat_events"
SESSION_STATES = "session_states"
TAGGED_EVENTS = "chat_events"
PUBLISHED = "chat_log"


def _start(writer: DataStreamWriter, checkpoint: str, trigger: Trigger | None,
           path: str | None = None) -> StreamingQuery:
    writer = (writer.option("checkpointLocation", checkpoint)
              .trigger(**(trigger or AVAILABLE_NOW)))
    return writer.start(path) if path else writer.start()


# --- stored messages ----------------------------------------------------------

class MessageSink:
    """``foreachBatch`` sink of the chat_messages table.

    Per micro-batch: quarantine records that cannot be stored, keep each
    event id's lowest-offset record, null session ids that name no known
    session, and write the rows to the batch's folder.  Stored messages are
    never read: a repeat of an id stored before is written too, and
    ``read_chat_messages`` passes over it.  The known ids are re-read every
    batch, so sessions that appear later are honoured from then on.

    ``after_write`` is called with the batch id once both folders are
    written, before Spark records the batch as done; it lets an operator
    hook (or a fault-injection test) run at the riskiest point.
    """

    def __init__(self, root: str, known_sessions: Callable[[], DataFrame],
                 after_write: Callable[[int], None] | None = None):
        self.root = root.rstrip("/")
        self.known_sessions = known_sessions
        self.after_write = after_write

    @property
    def messages_path(self) -> str:
        return f"{self.root}/{MESSAGES}"

    @property
    def rejects_path(self) -> str:
        return f"{self.root}/{REJECTS}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Parsed once for both outputs; raw bytes are kept only for rejects.
        parsed = (ingest.parse_records(batch)
                  .withColumn("value", F.when(~ingest.is_valid(), F.col("value")))
                  .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            layout.write_batch(ingest.rejected_events(parsed), self.rejects_path, batch_id)
            firsts = store.first_write_per_event(parsed.where(ingest.is_valid()))
            rows = store.stored_message_rows(
                store.guard_session_ids(firsts, self.known_sessions()))
            layout.write_batch(rows, self.messages_path, batch_id)
        finally:
            parsed.unpersist()
        if self.after_write is not None:
            self.after_write(batch_id)


def start_chat_messages(log_stream: DataFrame, root: str, checkpoint: str,
                        known_sessions: Callable[[], DataFrame],
                        trigger: Trigger | None = None,
                        after_write: Callable[[int], None] | None = None) -> StreamingQuery:
    """Stream chat-log records into the de-duplicated message table."""
    sink = MessageSink(root, known_sessions, after_write)
    return _start(log_stream.writeStream.foreachBatch(sink), checkpoint, trigger)


def read_chat_messages(spark: SparkSession, root: str) -> DataFrame:
    """The message table: the compacted rows and the first later write of each other event id."""
    path = f"{root.rstrip('/')}/{MESSAGES}"
    version = layout.current_version(spark, path)
    compacted, upto = (None, None) if version is None else (
        spark.read.schema(schemas.MESSAGE_STORE).parquet(version[0]), version[1])
    return store.first_stored(layout.read_batches(spark, path, schemas.MESSAGE_STORE, after=upto), compacted)


def compact_chat_messages(spark: SparkSession, root: str, before_switch: Callable[[], None] | None = None) -> None:
    """Fold the messages stored so far into one folder and switch all readers to it.

    Safe while the message job runs: batches committed meanwhile stay batches.
    Stopped at any point, it leaves readers as they were and can be run again.
    """
    path = f"{root.rstrip('/')}/{MESSAGES}"
    # The last batch is read before the rows, so that no later one counts as compacted.
    commits = layout.committed_attempts(spark, layout.commit_log_path(path))
    upto = None if commits is None else commits.agg(F.max(layout.BATCH_COLUMN)).first()[0]
    if upto is None:
        return
    version = layout.current_version(spark, path)
    compacted = None if version is None else spark.read.schema(schemas.MESSAGE_STORE).parquet(version[0])
    batches = layout.read_batches(spark, path, schemas.MESSAGE_STORE, commits, after=version and version[1])
    rows = store.first_stored(batches.where(F.col(layout.BATCH_COLUMN) <= upto), compacted)
    layout.write_version(spark, path, upto, lambda folder: (
        rows.withColumn("event_date", utc_date("event_time")).write
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy("event_date").parquet(folder)), before_switch)


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined records the message sink wrote."""
    return layout.read_batches(spark, f"{root.rstrip('/')}/{REJECTS}", schemas.REJECTS)


# --- windowed counts ------------------------------------------------------------

def watermarked_counts(log_stream: DataFrame, size: str, delay: str) -> DataFrame:
    """Running totals per window and group; rejects are not counted."""
    valid = ingest.parse_records(log_stream).where(ingest.is_valid())
    return rollups.window_counts(valid.withWatermark("event_time", delay), size)


def start_window_counts(log_stream: DataFrame, table_path: str, checkpoint: str,
                        size: str, delay: str, trigger: Trigger | None = None) -> StreamingQuery:
    """Stream chat-log records into a count table, replace-on-conflict.

    Update mode emits the running total of every group a batch touched; the
    batch folder stamps them with ``updated_at`` and the reader keeps the
    latest total per key.
    """
    def sink(counts: DataFrame, batch_id: int) -> None:
        layout.write_batch(rollups.count_rows(counts), table_path, batch_id)

    counts = watermarked_counts(log_stream, size, delay)
    return _start(counts.writeStream.outputMode("update").foreachBatch(sink), checkpoint, trigger)


def read_window_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The count table: the latest total of every four-part key."""
    return store.latest_totals(layout.read_batches(spark, table_path, schemas.COUNT_TABLE, with_query=True))


def start_console_counts(log_stream: DataFrame, size: str = rollups.MINUTE,
                         delay: str = rollups.MINUTE_WATERMARK,
                         every: str = "5 seconds") -> StreamingQuery:
    """Print the changed running totals, untruncated, every ``every``."""
    return (watermarked_counts(log_stream, size, delay).writeStream
            .outputMode("update").format("console").option("truncate", False)
            .trigger(processingTime=every).start())


# --- all chat tables from one reading -------------------------------------------

MINUTE_COUNTS = "messages_per_minute"
FIVE_SECOND_COUNTS = "messages_every_five_seconds"
CHAT_TABLES = {MESSAGES: schemas.MESSAGE_STORE, REJECTS: schemas.REJECTS,
               MINUTE_COUNTS: schemas.COUNT_TABLE, FIVE_SECOND_COUNTS: schemas.COUNT_TABLE}


class ChatTablesSink:
    """``foreachBatch`` sink that fills the message, reject and both count tables.

    Each record is parsed once for all tables, and one commit makes a batch of
    all four visible.  Count tables hold what each batch adds, so a record counts
    however late it comes.  ``before_commit`` runs when all folders are written.
    """

    def __init__(self, root: str, known_sessions: Callable[[], DataFrame],
                 before_commit: Callable[[int], None] | None = None):
        self.root = root.rstrip("/")
        self.known_sessions = known_sessions
        self.before_commit = before_commit

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = (ingest.parse_records(batch)
                  .withColumn("value", F.when(~ingest.is_valid(), F.col("value")))
                  .persist(StorageLevel.MEMORY_AND_DISK))
        valid = parsed.where(ingest.is_valid())
        messages = store.guard_session_ids(store.first_write_per_event(valid), self.known_sessions())
        rows = {MESSAGES: store.stored_message_rows(messages), REJECTS: ingest.rejected_events(parsed)}
        for name, size in ((MINUTE_COUNTS, rollups.MINUTE), (FIVE_SECOND_COUNTS, rollups.FIVE_SECONDS)):
            rows[name] = rollups.count_rows(rollups.window_counts(valid, size))
        try:
            layout.write_tables({f"{self.root}/{name}": table for name, table in rows.items()},
                                f"{self.root}/commits", batch_id, self.before_commit)
        finally:
            parsed.unpersist()


def start_chat_tables(log_stream: DataFrame, root: str, checkpoint: str, known_sessions: Callable[[], DataFrame],
                      trigger: Trigger | None = None,
                      before_commit: Callable[[int], None] | None = None) -> StreamingQuery:
    """Stream chat-log records into all four chat tables."""
    sink = ChatTablesSink(root, known_sessions, before_commit)
    return _start(log_stream.writeStream.foreachBatch(sink), checkpoint, trigger)


def start_published_chat_tables(spark: SparkSession, collector_root: str, root: str, checkpoint: str,
                                known_sessions: Callable[[], DataFrame],
                                trigger: Trigger | None = None) -> StreamingQuery:
    """Stream the records that a frame collector published into all four chat tables.

    The stream follows the collector's commits, so that records of an attempt cut
    short are never read.  A record's frame number is its offset.
    """
    path = f"{collector_root.rstrip('/')}/{PUBLISHED}"
    sink = ChatTablesSink(root, known_sessions)

    def read_back(commits: DataFrame, batch_id: int) -> None:
        records = layout.read_commits(spark, path, schemas.PUBLISHED, commits)
        sink(records.select(F.col("frame_id").alias("record_offset"), F.lit(None).cast("int").alias("topic_partition"),
                            F.lit(None).cast("timestamp").alias("published_at"), "value"), batch_id)

    return _start(layout.stream_commits(spark, path).writeStream.foreachBatch(read_back), checkpoint, trigger)


def read_chat_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four chat tables by name, all as of the same batch."""
    root = root.rstrip("/")
    commits = layout.committed_attempts(spark, f"{root}/commits")
    if commits is None:
        commits = spark.createDataFrame([], layout.COMMITS).drop("query_batch")
    rows = {name: layout.read_batches(spark, f"{root}/{name}", schema, commits) for name, schema in CHAT_TABLES.items()}
    return {MESSAGES: store.first_stored(rows[MESSAGES], None), REJECTS: rows[REJECTS].drop(layout.BATCH_COLUMN),
            MINUTE_COUNTS: store.added_counts(rows[MINUTE_COUNTS]),
            FIVE_SECOND_COUNTS: store.added_counts(rows[FIVE_SECOND_COUNTS])}


# --- first deliveries of a partitioned topic ------------------------------------

DELIVERY_ORDER = ["published_at", "topic_partition", "record_offset"]


def start_topic_deliveries(log_stream: DataFrame, root: str, checkpoint: str,
                           trigger: Trigger | None = None) -> StreamingQuery:
    """Stream a partitioned chat topic into a table of each event's deliveries.

    Offsets order records within a partition only, so the first delivery is that
    of the earliest broker time.  A later trigger may bring an earlier delivery;
    each batch stores its own first ones and ``read_topic_deliveries`` decides.
    """
    root = root.rstrip("/")

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest.parse_records(batch).persist(StorageLevel.MEMORY_AND_DISK)
        firsts = store.first_by(parsed.where(ingest.is_valid()), ["event_id"], DELIVERY_ORDER,
                                [f.name for f in schemas.DELIVERIES.fields])
        try:
            layout.write_tables({f"{root}/{MESSAGES}": firsts, f"{root}/{REJECTS}": ingest.rejected_events(parsed)},
                                f"{root}/commits", batch_id)
        finally:
            parsed.unpersist()

    return _start(log_stream.writeStream.foreachBatch(sink), checkpoint, trigger)


def read_topic_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Each event's first delivery among all batches."""
    commits = layout.committed_attempts(spark, f"{root.rstrip('/')}/commits")
    rows = layout.read_batches(spark, f"{root.rstrip('/')}/{MESSAGES}", schemas.DELIVERIES, commits)
    return store.first_by(rows, ["event_id"], DELIVERY_ORDER, [f.name for f in schemas.DELIVERIES.fields])


# --- sessions -------------------------------------------------------------------

SESSION_CHANGES = "session_changes"


class PollUpdate:
    """What a batch of polls adds to the logs of poll states and session changes under ``root``.

    Polls normally arrive in order, and then only each channel's last known
    change is compared with them.  A late poll brings back the stored polls
    since its time, which may split, merge or end sessions there.  So the cost
    follows the new polls and their delay, not the history.

    ``tables`` maps paths to the rows to write, ``changes`` are the session
    changes that hold afterwards, and ``states`` what polls from ``since`` on
    showed.  ``since``, the time of the earliest new poll, and ``states`` are
    None without new polls.  The changes since then are kept until ``unpersist``,
    as ``tables`` and ``changes`` both need them.
    """

    def __init__(self, root: str, new: DataFrame, commits: DataFrame | None):
        spark = new.sparkSession
        states_path, changes_path = f"{root}/{SESSION_STATES}", f"{root}/{SESSION_CHANGES}"
        if commits is None:
            commits = spark.createDataFrame([], layout.COMMITS).drop("query_batch")
        known = sessions.current_changes(layout.read_batches(spark, changes_path, schemas.SESSION_CHANGES, commits))
        earliest = new.agg(F.min(F.unix_micros("polled_at"))).first()[0]
        self.since = self.states = self._right = None
        self.changes, rows = known, spark.createDataFrame([], schemas.SESSION_CHANGES)
        if earliest is not None:
            self.since = F.timestamp_micros(F.lit(earliest))
            # A poll may have been delivered before.
            stored = layout.read_batches(spark, states_path, schemas.SESSION_STATES, commits).drop(layout.BATCH_COLUMN)
            self.states = stored.where(F.col("polled_at") >= self.since).unionByName(new).distinct()
            right = self._right = (sessions.changes_since(self.since, known, self.states)
                                   .persist(StorageLevel.MEMORY_AND_DISK))
            rows = sessions.change_log_rows(known.where(F.col("polled_at") >= self.since), right)
            self.changes = known.where(F.col("polled_at") < self.since).unionByName(right)
        self.tables = {states_path: new, changes_path: rows}

    def unpersist(self) -> None:
        if self._right is not None:
            self._right.unpersist()


def start_session_tracker(poll_stream: DataFrame, root: str, checkpoint: str,
                          trigger: Trigger | None = None) -> StreamingQuery:
    """Stream live-status polls into a log of what each channel showed and one of session changes.

    Failed polls say nothing and are dropped.  The session table is derived from
    the first log in ``polled_at`` order when it is read (``read_transitions``),
    so a poll counts however late it lands.  That log has a row per poll and
    channel; its size follows the polling rate, not the chat.  The second log is
    small and kept right by each batch; messages are tagged from it
    (``read_logged_intervals``).
    """
    root = root.rstrip("/")
    log_path = layout.commit_log_path(f"{root}/{SESSION_STATES}")

    def sink(polls_batch: DataFrame, batch_id: int) -> None:
        new = polls.live_states(polls_batch).persist(StorageLevel.MEMORY_AND_DISK)
        kept = [new]
        try:
            commits = layout.committed_attempts(polls_batch.sparkSession, log_path)
            update = PollUpdate(root, new, commits)
            kept.append(update)
            layout.write_tables(update.tables, log_path, batch_id)
        finally:
            for df in kept:
                df.unpersist()

    return _start(poll_stream.writeStream.foreachBatch(sink), checkpoint, trigger)


SESSION_PAGES = "status_pages"


def start_paged_session_tracker(page_stream: DataFrame, root: str, checkpoint: str,
                                trigger: Trigger | None = None) -> StreamingQuery:
    """Stream the pages of live-status polls into a log.

    Pages of a poll may land in different triggers and in any order;
    ``read_paged_session_table`` puts them together.
    """
    path = f"{root.rstrip('/')}/{SESSION_PAGES}"

    def sink(pages: DataFrame, batch_id: int) -> None:
        layout.write_batch(pages, path, batch_id)

    return _start(page_stream.writeStream.foreachBatch(sink), checkpoint, trigger)


def read_paged_session_table(spark: SparkSession, root: str, session_store: DataFrame) -> DataFrame:
    """The session table: the stored one with the logged pages applied."""
    pages = layout.read_batches(spark, f"{root.rstrip('/')}/{SESSION_PAGES}", schemas.STATUS_PAGES)
    states = polls.paged_states(pages.drop(layout.BATCH_COLUMN))
    return sessions.table_from_transitions(session_store, sessions.transitions_of_states(states, session_store))


KNOWN_IDS = "known_session_ids"


def start_known_sessions(poll_stream: DataFrame, root: str, checkpoint: str,
                         trigger: Trigger | None = None) -> StreamingQuery:
    """Index the session ids named by successful polls, batch by batch.

    Each micro-batch appends its distinct ids, so the index grows with the
    number of broadcasts rather than with the poll history, and the message
    sink reads it instead of rescanning every poll.
    """
    path = f"{root.rstrip('/')}/{KNOWN_IDS}"

    def sink(polls_batch: DataFrame, batch_id: int) -> None:
        ids = (polls_batch.where(F.col("ok")).select(F.explode("data").alias("e"))
               .select(F.col("e.id").alias("known_id"))
               .where(F.col("known_id").isNotNull()).distinct())
        layout.write_batch(ids, path, batch_id)

    return _start(poll_stream.writeStream.foreachBatch(sink), checkpoint, trigger)


def read_known_sessions(spark: SparkSession, root: str, session_store: DataFrame) -> DataFrame:
    """Known session ids: the stored sessions and the indexed poll ids."""
    indexed = layout.read_batches(spark, f"{root.rstrip('/')}/{KNOWN_IDS}",
                                  schemas.KNOWN_IDS).select("known_id")
    return (session_store.select(F.col("stream_id").alias("known_id"))
            .unionByName(indexed).where(F.col("known_id").isNotNull()).distinct())


def read_transitions(spark: SparkSession, root: str,
                     session_store: DataFrame | None = None) -> DataFrame:
    """Session changes between consecutive logged polls, from the stored open sessions on."""
    log = layout.read_batches(spark, f"{root.rstrip('/')}/{SESSION_STATES}", schemas.SESSION_STATES)
    # A poll may have been delivered again in another batch.
    states = log.drop(layout.BATCH_COLUMN).distinct()
    return sessions.transitions_of_states(states, session_store)


def read_session_table(spark: SparkSession, root: str, session_store: DataFrame) -> DataFrame:
    """The session table: the stored one with the tracker's log applied."""
    return sessions.table_from_transitions(
        session_store, read_transitions(spark, root, session_store))


# --- frames to chat-log records -----------------------------------------------

def start_frame_collector(frame_stream: DataFrame, root: str, checkpoint: str,
                          intervals: Callable[[], DataFrame],
                          trigger: Trigger | None = None,
                          publish: Callable[[DataFrame, int], None] | None = None
                          ) -> StreamingQuery:
    """Route and flatten chat frames, tag them, and publish chat-log records.

    Tagging reads the session intervals afresh each batch.  The tagged
    events are kept in a batch folder, and ``publish`` (default: a Parquet
    ``value`` folder standing for the topic) receives the UTF-8 JSON records
    without a key.
    """
    root = root.rstrip("/")

    def default_publish(records: DataFrame, batch_id: int) -> None:
        layout.write_batch(records, f"{root}/{PUBLISHED}", batch_id)

    publish = publish or default_publish

    def sink(batch: DataFrame, batch_id: int) -> None:
        events = frames.flatten_frames(batch).select(
            "frame_id", *[c for c in schemas.CHAT_EVENT_FIELDS if c != "stream_id"],
            "event_time")
        tagged = (sessions.tag_with_intervals(events, intervals())
                  .select("frame_id", "event_id", "channel_id", "channel_name",
                          F.col("derived_stream_id").alias("stream_id"), "user_id",
                          "username", "text", "timestamp")
                  .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            layout.write_batch(tagged, f"{root}/{TAGGED_EVENTS}", batch_id)
            publish(tagged.select("frame_id",
                                  utf8_encode(ingest.event_json()).alias("value")), batch_id)
        finally:
            tagged.unpersist()

    return _start(frame_stream.writeStream.foreachBatch(sink), checkpoint, trigger)


def read_logged_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals from a tracker's change log under ``root``; tagging uses polls alone."""
    root = root.rstrip("/")
    commits = layout.committed_attempts(spark, layout.commit_log_path(f"{root}/{SESSION_STATES}"))
    log = layout.read_batches(spark, f"{root}/{SESSION_CHANGES}", schemas.SESSION_CHANGES, commits)
    return sessions.intervals_from_transitions(sessions.current_changes(log))


def start_collector_service(frame_stream: DataFrame, poll_stream: DataFrame, root: str,
                            trigger: Trigger | None = None,
                            publish: Callable[[DataFrame, int], None] | None = None
                            ) -> list[StreamingQuery]:
    """Start the frame collector with an interval log of its own.

    A session tracker logs session changes under ``<root>/intervals``; each
    collector batch tags frames with intervals derived from that log.  Frames
    are tagged with the polls logged when their batch runs.
    """
    root = root.rstrip("/")
    spark = frame_stream.sparkSession
    tracker = start_session_tracker(poll_stream, f"{root}/intervals",
                                    f"{root}/_checkpoints/intervals", trigger)
    collector = start_frame_collector(
        frame_stream, f"{root}/collector", f"{root}/_checkpoints/collector",
        lambda: read_logged_intervals(spark, f"{root}/intervals"), trigger, publish)
    return [tracker, collector]


def kafka_publisher(servers: str, topic: str) -> Callable[[DataFrame, int], None]:
    """Publish records to a Kafka topic without a key (at least once)."""
    def publish(records: DataFrame, batch_id: int) -> None:
        (records.select("value").write.format("kafka")
         .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
    return publish


def read_tagged_events(spark: SparkSession, root: str) -> DataFrame:
    """The tagged chat events the frame collector wrote."""
    schema = frames.TAGGED_EVENT
    return layout.read_batches(spark, f"{root.rstrip('/')}/{TAGGED_EVENTS}", schema)


# --- landing ------------------------------------------------------------------

def utc_date(ts: str):
    """The UTC calendar date of an instant, whatever the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def start_landing(log_stream: DataFrame, out_path: str, checkpoint: str,
                  trigger: Trigger | None = None) -> StreamingQuery:
    """Land every chat-log record unchanged, partitioned by publish date.

    The file sink commits each batch in its metadata log, so a restart
    neither repeats nor loses a record, and readers of ``out_path`` see only
    committed files.
    """
    landed = log_stream.withColumn("publish_date", utc_date("published_at"))
    writer = landed.writeStream.format("parquet").partitionBy("publish_date")
    return _start(writer, checkpoint, trigger, path=out_path)


# --- compaction ---------------------------------------------------------------

def compact_message_folders(spark: SparkSession, source_path: str, out_path: str,
                            known: DataFrame) -> DataFrame:
    """Fold per-batch message folders into one de-duplicated table.

    Reads the batch folders under ``source_path``, keeps each event id's row
    from the earliest batch (lowest offset within it), applies the session
    guard, and writes the result to ``out_path``, which must be new,
    partitioned by the UTC date of ``event_time`` so that reads over a time
    range prune whole days.  The source folders are only read.  Returns the
    written table with the stored-message columns.
    """
    batches = layout.read_batches(spark, source_path, schemas.MESSAGE_STORE)
    compacted = store.compact_messages(batches, known)
    (compacted.withColumn("event_date", utc_date("event_time"))
     .write.mode("errorifexists").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy("event_date").parquet(out_path))
    return spark.read.parquet(out_path).select(*schemas.CHAT_MESSAGES_COLUMNS)


def compact_count_folders(spark: SparkSession, source_path: str, out_path: str) -> DataFrame:
    """Fold a count table's batch folders into one table of latest totals.

    The result is written to ``out_path`` (which must be new), partitioned by
    the UTC date of ``start_window`` so that chart reads over a time range
    prune whole days.  The batch folders are only read.
    """
    totals = read_window_counts(spark, source_path)
    # Every task writes its own share of each date (no shuffle by date, which
    # would put a whole day in one task); files are capped in rows.
    (totals.withColumn("window_date", utc_date("start_window"))
     .write.mode("errorifexists").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy("window_date").parquet(out_path))
    return spark.read.parquet(out_path)


# --- the whole service ----------------------------------------------------------

def start_chat_service(log_stream: DataFrame, poll_stream: DataFrame,
                       session_store: DataFrame, root: str,
                       known_sessions: Callable[[], DataFrame] | None = None,
                       trigger: Trigger | None = None,
                       console: bool = False) -> list[StreamingQuery]:
    """Start every table job of the service over one chat-log stream.

    Each query reads its source on its own and keeps its own checkpoint
    under ``<root>/_checkpoints``; tables land in ``<root>/messages``,
    ``<root>/minute_counts``, ``<root>/five_second_counts`` and
    ``<root>/sessions``, the layout ``plans.serving.ServingTables`` reads.
    Unless ``known_sessions`` is given, the message sink checks session ids
    against the stored sessions and the poll-id index kept in
    ``<root>/sessions``.  Wait with ``spark.streams.awaitAnyTermination()``
    and stop them together.
    """
    root = root.rstrip("/")
    cp = f"{root}/_checkpoints"
    spark = log_stream.sparkSession
    queries = [
        start_session_tracker(poll_stream, f"{root}/sessions",
                              f"{cp}/sessions", trigger),
        start_known_sessions(poll_stream, f"{root}/sessions", f"{cp}/known_sessions", trigger),
    ]
    if known_sessions is None:
        def known_sessions():
            return read_known_sessions(spark, f"{root}/sessions", session_store)
    queries += [
        start_chat_messages(log_stream, f"{root}/messages", f"{cp}/messages",
                            known_sessions, trigger),
        start_window_counts(log_stream, f"{root}/minute_counts", f"{cp}/minute_counts",
                            rollups.MINUTE, rollups.MINUTE_WATERMARK, trigger),
        start_window_counts(log_stream, f"{root}/five_second_counts",
                            f"{cp}/five_second_counts", rollups.FIVE_SECONDS,
                            rollups.FIVE_SECOND_WATERMARK, trigger),
    ]
    if console:
        queries.append(start_console_counts(log_stream))
    return queries
