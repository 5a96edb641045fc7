"""Plan shape of every batch query: built-in expressions only, no cartesian
product or nested-loop join, no window without a partition key, and column
pruning and filter pushdown reaching the Parquet scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from chatpulse.operators import audience, sessions
from chatpulse.plans import batch

QUERIES = [
    "decode_chat_log", "parse_chat_events", "rejected_chat_events", "encode_chat_events",
    "localize_event_time", "resolve_channels", "watched_messages", "parse_frames",
    "route_frames", "flatten_chat_frames", "first_write_per_event", "new_messages_only",
    "guard_session_ids", "total_messages", "latest_messages", "latest_messages_per_channel",
    "untagged_message_counts", "count_reconciliation", "repeated_event_ids",
    "unknown_session_tags", "messages_per_minute", "messages_per_five_seconds",
    "upsert_minute_counts", "upsert_five_second_counts", "hourly_message_counts",
    "split_windows", "minute_series", "five_second_series", "series_in_range",
    "late_rows_dropped", "console_minute_changes", "live_snapshots", "normalise_snapshots",
    "successful_polls", "session_transitions", "sessions_opened", "sessions_closed",
    "open_new_sessions", "close_sessions", "session_intervals", "tag_messages",
    "tag_disagreements", "session_bootstrap", "open_sessions", "session_durations",
    "reopened_sessions", "sessions_left_open", "poll_gaps", "channel_renames",
    "messages_with_sessions", "session_activity_curve", "peak_session_minute",
    "session_message_totals", "stale_tagged_messages", "channel_list", "session_start_times",
    "rejects_by_reason", "session_chatters", "unresolved_logins",
]

# The replays number the publishing hours with one ordered window: a table
# of one row per hour of the span, whatever the chat volume.
HOUR_TABLE_WINDOWS = {"late_rows_dropped", "console_minute_changes"}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_shape(spark, small_dir, name):
    plan = _plan(getattr(batch, name)(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad
    # A window spec lists its partition keys first; a leading sort order
    # means the window has none and runs in a single task.
    unpartitioned = re.findall(r"windowspecdefinition\([^,()]+ (?:ASC|DESC)", plan)
    if name in HOUR_TABLE_WINDOWS:
        assert unpartitioned
    else:
        assert not unpartitioned


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(batch.total_messages(spark, small_dir))
    assert "ReadSchema: struct<value:binary>" in plan


def test_filters_reach_the_poll_scan(spark, small_dir):
    plan = _plan(batch.successful_polls(spark, small_dir))
    assert "PushedFilters: [IsNotNull(ok), EqualTo(ok,true)]" in plan
    assert "requested" not in re.search(r"ReadSchema: (.*)", plan).group(1)


def test_a_hot_session_is_dealt_over_tasks(spark, small_dir):
    sizes = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name, None) for name in sizes}
    expected = sorted(map(str, batch.peak_session_minute(spark, small_dir).collect()))
    try:
        for name, value in sizes.items():
            spark.conf.set(name, value)
        found = batch.peak_session_minute(spark, small_dir)
        dealt = re.findall(r"hashpartitioning\((stream_id#\d+, _part#\d+), ", _plan(found))
        assert len(dealt) == 2
        assert sorted(map(str, found.collect())) == expected
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_moves_join_no_session_with_each_message(spark):
    messages = spark.createDataFrame([], "stream_id string, user_id string, event_time timestamp, event_id string, "
                                         "channel_id string")
    ended = spark.createDataFrame([], "stream_id string, channel_id string, ended_at timestamp")
    assert not re.search(r"Join \[user_id#", _plan(audience.audience_moves(messages, ended)))


def test_tags_meet_polls_by_the_hour(spark):
    tags = spark.createDataFrame([], "channel_id string, event_time timestamp, stream_id string")
    spans = spark.createDataFrame([], "channel_id string, stream_id struct<stream_id: string>, valid_from timestamp, "
                                      "valid_to timestamp")
    plan = _plan(sessions.corrected_tags(tags, spans))
    assert "3.6E9" in plan and "8.64E10" not in plan
