"""Polls and messages that arrive late.  All rows written here are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import StreamingQueryException

from chatpulse import config, schemas
from chatpulse.operators import polls, sessions
from chatpulse.plans import streams
from chatpulse.plans.inputs import ChatInputs
from chatpulse.sources import stream_table
from chatpulse.streaming import jobs


def _at(minute):
    return dt.datetime(2026, 9, 4, 9, minute)


def _message(offset, event, minute, channel="c"):
    body = {"event_id": event, "channel_id": channel, "timestamp": f"2026-09-04T09:{minute:02}:00Z"}
    return offset, 0, _at(minute), json.dumps(body).encode()


def _poll(poll_id, minute, session, ok=True):
    return poll_id, _at(minute), ok, ["c"], [(session, "c", "C", None)] if session else []


def _stream(spark, root, name, files):
    for k, rows in enumerate(files):
        spark.createDataFrame(rows, schemas.CHAT_LOG if name == "chat_log" else schemas.STATUS_POLLS) \
            .coalesce(1).write.parquet(f"{root}/{name}/file-{k}")
    return lambda: stream_table(spark, f"{root}/{name}/file-*/*.parquet", name, max_files_per_trigger=1)


LOG = [[_message(5, "a", 2), _message(6, "b", 12), _message(7, "c", 22)],
       [_message(3, "a", 21), _message(8, "other", 12, "d")], [_message(9, "d", 0), _message(10, "e", 15)]]
POLLS = [[_poll(1, 1, "s1")], [_poll(4, 20, "s3"), _poll(2, 10, None)],
         [_poll(5, 20, "s4"), _poll(3, 14, "s2"), _poll(6, 13, None, ok=False), _poll(1, 1, "s1")]]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 0)])
def test_late_polls_correct_stored_tags(spark, order):
    run_dir = config.new_run_dir(spark, "retag-test")
    log = _stream(spark, run_dir, "chat_log", LOG)
    poll = _stream(spark, run_dir, "status_polls", [POLLS[k] for k in order])

    def stop(batch_id):
        if batch_id == 1:
            raise RuntimeError("stopped before the commit")

    with pytest.raises(StreamingQueryException):
        streams.run_message_tags(log(), poll(), run_dir, before_commit=stop)
    got = streams.run_message_tags(log(), poll(), run_dir)
    assert {r.event_id: r.stream_id for r in got.collect()} == {
        "a": "s4", "b": None, "c": "s4", "d": None, "e": "s2", "other": None}


def _tracked(spark, run_dir, poll_stream):
    jobs.start_session_tracker(poll_stream, f"{run_dir}/tables", f"{run_dir}/checkpoint").awaitTermination()
    return sorted(map(str, jobs.read_logged_intervals(spark, f"{run_dir}/tables").collect()))


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_late_polls_split_and_end_logged_sessions(spark, order):
    run_dir = config.new_run_dir(spark, "intervals-test")
    files = [POLLS[k] for k in order]
    got = _tracked(spark, run_dir, _stream(spark, run_dir, "status_polls", files)())
    all_polls = spark.createDataFrame([r for f in files for r in f], schemas.STATUS_POLLS).distinct()
    assert got == sorted(map(str, sessions.session_intervals(all_polls).collect()))
    assert len(got) == 4  # that of s3 is empty, as a poll of the same time showed s4


def test_change_log_of_shuffled_polls_equals_their_intervals(spark, odd_dir):
    run_dir = config.new_run_dir(spark, "intervals-test")
    polls = ChatInputs(spark, odd_dir).status_polls
    polls.repartition(4, "poll_id").write.parquet(f"{run_dir}/polls")
    got = _tracked(spark, run_dir, stream_table(spark, f"{run_dir}/polls", "status_polls", max_files_per_trigger=1))
    assert got == sorted(map(str, sessions.session_intervals(polls).collect()))


def test_change_log_grows_with_changes_only(spark):
    run_dir = config.new_run_dir(spark, "intervals-test")
    files = [[_poll(m, m, "s1" if m < 6 else "s2")] for m in range(1, 9)]
    assert len(_tracked(spark, run_dir, _stream(spark, run_dir, "status_polls", files)())) == 2
    log = spark.read.schema(schemas.SESSION_CHANGES).parquet(f"{run_dir}/tables/{jobs.SESSION_CHANGES}")
    assert sorted((r.polled_at.minute, r.stream_id, r.removed) for r in log.collect()) == [
        (1, "s1", False), (6, "s2", False)]


def test_pages_of_a_poll_are_put_together(spark):
    def page(page_id, poll, number, listed, cursor=None, ok=True):
        data = None if listed is None else [(s, c, c.upper(), None) for c, s in listed]
        return page_id, poll, number, _at(poll), ok, ["a", "b", "c"], data, cursor

    pages = [page(1, 1, 1, [("a", "s1")], "more"), page(2, 1, 2, [("b", "s2"), ("a", "s3")]),
             page(3, 2, 1, [("a", "s3")], "more"), page(4, 2, 2, None, ok=False),      # a page failed
             page(5, 3, 2, [("b", "s2")]),                                             # the first page is missing
             page(6, 4, 1, [], "more"), page(7, 4, 2, None, ok=False), page(8, 4, 2, []),  # asked again
             page(8, 4, 2, [])]
    got = polls.paged_states(spark.createDataFrame(pages, schemas.STATUS_PAGES)).collect()
    assert {(r.poll_id, r.channel_id): r.stream_id for r in got} == {
        (1, "a"): "s3", (1, "b"): "s2", (1, "c"): None, (2, "a"): "s3", (3, "b"): "s2",
        (4, "a"): None, (4, "b"): None, (4, "c"): None}
    assert len(got) == 8
    assert polls.paged_states(spark.createDataFrame([], schemas.STATUS_PAGES)).count() == 0


def test_paged_job_equals_plain_polls_when_each_has_one_page(spark, tmp_path, odd_dir):
    t = ChatInputs(spark, odd_dir)
    pages = t.status_polls.selectExpr("poll_id AS page_id", "poll_id", "1 AS page_number", "polled_at", "ok", "requested",
                                      "coalesce(data, array()) AS data", "CAST(NULL AS string) AS next_cursor")
    pages.write.parquet(f"{tmp_path}/status_pages.parquet")
    t.session_store.write.parquet(f"{tmp_path}/session_store.parquet")
    got = streams.paged_session_tracking_job(spark, str(tmp_path))
    assert sorted(map(str, got.collect())) == sorted(map(str, t.stream_sessions.collect()))
