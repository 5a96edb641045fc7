"""Chat tables that several runs, triggers or tables share.

All rows that the tests write themselves are made up.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from chatpulse import config, schemas
from chatpulse.operators import store
from chatpulse.plans import streams
from chatpulse.plans.inputs import ChatInputs
from chatpulse.sources import read_table, stream_table
from chatpulse.streaming import jobs, layout


def _rows(df, written=("ingested_at", "updated_at")):
    return Counter(tuple(r) for r in df.drop(*written).collect())


def _in_parts(spark, folder, out, parts=3):
    """The chat log as one file for each of ``parts`` offset ranges, read one a trigger."""
    log = read_table(spark, folder, "chat_log")
    edges = log.approxQuantile("record_offset", [k / parts for k in range(1, parts)], 0.01)
    for k, (lo, hi) in enumerate(itertools.pairwise([-1, *edges, 1 << 60])):
        (log.where((F.col("record_offset") > lo) & (F.col("record_offset") <= hi))
         .coalesce(1).write.parquet(f"{out}/part-{k}"))
    return lambda: stream_table(spark, f"{out}/part-*/*.parquet", "chat_log", max_files_per_trigger=1)


def test_messages_stay_complete_while_they_are_compacted(spark, tiny_dir):
    run_dir = config.new_run_dir(spark, "compaction-test")
    log = _in_parts(spark, tiny_dir, f"{run_dir}/log", 4)
    seen = []

    def stop():
        raise RuntimeError("stopped half-way")

    def compact(batch_id):
        before = _rows(jobs.read_chat_messages(spark, f"{run_dir}/tables"), ())
        if batch_id == 0:
            with pytest.raises(RuntimeError):
                jobs.compact_chat_messages(spark, f"{run_dir}/tables", before_switch=stop)
        else:
            jobs.compact_chat_messages(spark, f"{run_dir}/tables")
        seen.append(_rows(jobs.read_chat_messages(spark, f"{run_dir}/tables"), ()) == before)

    got = streams.run_chat_messages(spark, tiny_dir, log(), run_dir, after_write=compact)
    assert seen == [True] * 4
    assert layout.current_version(spark, f"{run_dir}/tables/{jobs.MESSAGES}")[1] == 3
    assert _rows(got.select(*schemas.CHAT_MESSAGES_COLUMNS)) == _rows(ChatInputs(spark, tiny_dir).chat_messages)


def test_chat_tables_change_together(spark, tiny_dir):
    run_dir = config.new_run_dir(spark, "together-test")
    log = _in_parts(spark, tiny_dir, f"{run_dir}/log")

    def crash(batch_id):
        if batch_id == 1:
            raise RuntimeError("stopped before the commit")

    def agree(tables):
        rows = streams.compare_chat_tables(tables).collect()
        assert all(r.minute_count == r.five_second_count >= r.stored_messages for r in rows)
        return sum(r.minute_count for r in rows), sum(r.stored_messages for r in rows)

    assert agree(jobs.read_chat_tables(spark, f"{run_dir}/tables")) == (0, 0)
    with pytest.raises(StreamingQueryException):
        streams.run_chat_tables(spark, tiny_dir, log(), run_dir, before_commit=crash)
    half = agree(jobs.read_chat_tables(spark, f"{run_dir}/tables"))
    streams.run_chat_tables(spark, tiny_dir, log(), run_dir)
    tables, t = jobs.read_chat_tables(spark, f"{run_dir}/tables"), ChatInputs(spark, tiny_dir)
    assert (0, 0) < half < agree(tables) == (t.valid.count(), t.chat_messages.count())
    assert _rows(tables[jobs.MINUTE_COUNTS]) == _rows(t.messages_per_minute)
    assert tables[jobs.REJECTS].count() == t.records.count() - t.valid.count()


def test_service_from_frames_to_tables(spark, odd_dir):
    run_dir = config.new_run_dir(spark, "frames-test")
    streams.run_frames_service(spark, odd_dir, run_dir)
    tables = jobs.read_chat_tables(spark, f"{run_dir}/tables")
    published = (jobs.read_tagged_events(spark, f"{run_dir}/collector").where("event_id IS NOT NULL")
                 .groupBy("event_id").agg(F.min_by("text", "frame_id"), F.min_by("stream_id", "frame_id")))
    got = tables[jobs.MESSAGES].select("event_id", "text_message", "stream_id")
    assert _rows(got) == _rows(published)
    assert (tables[jobs.MINUTE_COUNTS].agg(F.sum("message_count")).first()[0] > got.count())
    stored = ChatInputs(spark, odd_dir)
    assert _rows(jobs.read_session_table(spark, f"{run_dir}/sessions", stored.session_store)) == _rows(stored.stream_sessions)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 0, 2)])
def test_first_delivery_of_a_partitioned_topic(spark, order):
    def record(offset, partition, second, event, text):
        at = dt.datetime(2026, 9, 4, 9, 0, second)
        body = {"event_id": event, "channel_id": "c", "text": text, "timestamp": "2026-09-04T09:00:00Z"}
        return offset, partition, at, json.dumps(body).encode()

    fetched = [[record(900, 0, 5, "a", "late"), record(901, 0, 7, "b", "lower partition")],
               [record(3, 1, 2, "a", "first"), record(4, 1, 7, "b", "higher partition")],
               [record(902, 0, 7, "b", "higher offset"), (903, 0, dt.datetime(2026, 9, 4), b"{oops")]]
    run_dir = config.new_run_dir(spark, "topic-test")
    for k in order:
        spark.createDataFrame(fetched[k], schemas.CHAT_TOPIC).coalesce(1).write.parquet(f"{run_dir}/topic/fetch-{k}")
    topic = stream_table(spark, f"{run_dir}/topic/fetch-*/*.parquet", "chat_topic", max_files_per_trigger=1)
    got = streams.run_topic_deliveries(spark, topic.withColumnRenamed("partition_offset", "record_offset"), run_dir)
    assert {r.event_id: (r.text, r.partition_offset) for r in got.collect()} == {
        "a": ("first", 3), "b": ("lower partition", 901)}


def test_a_second_run_never_lowers_a_count(spark):
    start = dt.datetime(2026, 9, 4)
    rows = [("c", "C", None, start, start, n, start, batch, run)
            for batch, (run, n) in enumerate([("old", 5), ("old", 9), ("new", 2), ("new", 7)])]
    columns = [*schemas.COUNT_TABLE.names, "batch_id", "query"]
    batches = spark.createDataFrame(rows, ", ".join(
        f"{c} {'timestamp' if c in ('start_window', 'end_window', 'updated_at') else 'long' if c in ('message_count', 'batch_id') else 'string'}"
        for c in columns))
    totals = [store.latest_totals(batches.where(F.col("batch_id") <= last)).first().message_count for last in range(4)]
    assert totals == [5, 9, 9, 9]
