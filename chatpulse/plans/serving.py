"""Dashboard queries over the serving tables the streaming jobs wrote.

``plans.batch`` rebuilds the serving tables from the raw inputs; a running
service instead reads what its jobs have written under one output folder
and asks the dashboard's questions of those tables.  Reads resolve the
per-batch folders by their key rules (see ``streaming.layout``).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chatpulse import config, schemas
from chatpulse.operators import dashboard, rollups
from chatpulse.streaming import jobs


class ServingTables:
    """The tables under ``root`` and the stored sessions they started from.

    Expected layout: ``<root>/messages`` (from ``start_chat_messages``),
    ``<root>/minute_counts`` and ``<root>/five_second_counts`` (from
    ``start_window_counts``) and ``<root>/sessions`` (from
    ``start_session_tracker``).
    """

    def __init__(self, spark: SparkSession, root: str, session_store: DataFrame):
        config.use_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.session_store = session_store

    @cached_property
    def chat_messages(self) -> DataFrame:
        return jobs.read_chat_messages(self.spark, f"{self.root}/messages").select(
            *schemas.CHAT_MESSAGES_COLUMNS)

    @cached_property
    def messages_per_minute(self) -> DataFrame:
        return jobs.read_window_counts(self.spark, f"{self.root}/minute_counts")

    @cached_property
    def messages_every_five_seconds(self) -> DataFrame:
        return jobs.read_window_counts(self.spark, f"{self.root}/five_second_counts")

    @cached_property
    def stream_sessions(self) -> DataFrame:
        return jobs.read_session_table(self.spark, f"{self.root}/sessions", self.session_store)

    def minute_series(self, lo=None, hi=None) -> DataFrame:
        return rollups.clip_series(rollups.chart_series(self.messages_per_minute), lo, hi)

    def five_second_series(self, lo=None, hi=None) -> DataFrame:
        return rollups.clip_series(rollups.chart_series(self.messages_every_five_seconds), lo, hi)

    def latest_messages(self) -> DataFrame:
        return dashboard.latest_messages(self.chat_messages)

    def total_messages(self) -> DataFrame:
        return dashboard.total_messages(self.chat_messages)

    def session_activity_curve(self, channel_name: str) -> DataFrame:
        return dashboard.session_activity_curve(self.chat_messages, self.stream_sessions,
                                                channel_name)

    def channel_list(self) -> DataFrame:
        return dashboard.channel_list(self.stream_sessions)

    def session_start_times(self, channel_name: str) -> DataFrame:
        return dashboard.session_start_times(self.stream_sessions, channel_name)
