"""The input tables of one folder and the serving tables rebuilt from them.

``ChatInputs`` reads each landed table once per plan and derives the
serving tables with the batch twins of the streaming jobs: stored messages
(first write per event, session guard), the session table (stored sessions
advanced by the poll history) and the count tables.  When the whole log is
read in one trigger these equal what the streaming jobs write.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chatpulse import config
from chatpulse.operators import ingest, polls, rollups, sessions, store
from chatpulse.sources import read_table


class ChatInputs:
    """Lazy DataFrames over the tables of ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        config.use_utc(spark)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def chat_log(self) -> DataFrame:
        return self.table("chat_log")

    @cached_property
    def chat_frames(self) -> DataFrame:
        return self.table("chat_frames")

    @cached_property
    def status_polls(self) -> DataFrame:
        return self.table("status_polls")

    @cached_property
    def channel_directory(self) -> DataFrame:
        return self.table("channel_directory")

    @cached_property
    def session_store(self) -> DataFrame:
        return self.table("session_store")

    @cached_property
    def records(self) -> DataFrame:
        """Every chat-log record parsed, broken ones included."""
        return ingest.parse_records(self.chat_log)

    @cached_property
    def valid(self) -> DataFrame:
        return self.records.where(ingest.is_valid())

    @cached_property
    def known_sessions(self) -> DataFrame:
        return store.known_session_ids(self.session_store, self.status_polls)

    @cached_property
    def first_writes(self) -> DataFrame:
        return store.first_write_per_event(self.valid)

    @cached_property
    def chat_messages(self) -> DataFrame:
        return store.stored_messages(self.valid, self.known_sessions)

    @cached_property
    def session_messages(self) -> DataFrame:
        """Stored messages for joins to the session table on ``stream_id``.

        The first writes without the session-id guard.  Every id in the
        session table is known (it comes from the stored table or from an
        entry of a successful poll), so a join to sessions keeps exactly the
        rows the guard would keep, and the guard (a join over every message)
        is left out.
        """
        return store.message_rows(self.first_writes)

    @cached_property
    def stream_sessions(self) -> DataFrame:
        return sessions.session_table(self.status_polls, self.session_store)

    @cached_property
    def snapshots(self) -> DataFrame:
        return polls.live_snapshots(self.status_polls)

    @cached_property
    def transitions(self) -> DataFrame:
        return sessions.session_transitions(self.status_polls, self.session_store)

    @cached_property
    def messages_per_minute(self) -> DataFrame:
        return rollups.messages_per_minute(self.valid)

    @cached_property
    def messages_per_five_seconds(self) -> DataFrame:
        return rollups.messages_per_five_seconds(self.valid)
