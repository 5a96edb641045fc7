"""The Spark operators against the brute-force model, on whole small tables.

The ``odd`` tables carry nulls, repeated rows and repeated keys; sf0.01 is a
regular sample.  Every row of both is compared.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from chatpulse.plans import batch
from tests import model

UTC = dt.timezone.utc


def _utc(t):
    return None if t is None else (t.replace(tzinfo=UTC) if t.tzinfo is None else t.astimezone(UTC))


def _micros(t):
    t = _utc(t)
    return int(t.timestamp()) * 1_000_000 + t.microsecond


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, odd_dir, small_dir):
    return odd_dir if request.param == "odd" else small_dir


@pytest.fixture(scope="module")
def records(folder):
    return model.parsed_log(folder)


def test_parse_matches_model(spark, folder, records):
    got = {r["record_offset"]: r for r in
           (x.asDict() for x in batch.parse_chat_events(spark, folder).collect())}
    assert len(got) == len(records)
    for m in records:
        g = got[m["record_offset"]]
        for f in model.FIELDS:
            assert g[f] == m[f], (m["record_offset"], f)
        assert _utc(g["event_time"]) == m["event_time"], m["record_offset"]


def test_rejects_match_model(spark, folder, records):
    got = {r.record_offset: r.reason for r in batch.rejected_chat_events(spark, folder).collect()}
    want = {}
    for m in records:
        if not m["is_object"]:
            want[m["record_offset"]] = "unparsed"
        elif m["event_id"] is None:
            want[m["record_offset"]] = "no_event_id"
        elif m["channel_id"] is None:
            want[m["record_offset"]] = "no_channel_id"
        elif m["event_time"] is None:
            want[m["record_offset"]] = "no_event_time"
    assert got == want


def test_first_writes_and_guard_match_model(spark, folder, records):
    known = model.known_sessions(folder)
    first = model.first_writes(records)
    got = {r.event_id: r for r in batch.chat_messages(spark, folder).collect()}
    assert set(got) == set(first)
    for k, m in first.items():
        g = got[k]
        assert g.text_message == m["text"]
        assert g.channel_id == m["channel_id"]
        assert g.stream_id == (m["stream_id"] if m["stream_id"] in known else None)
        assert _utc(g.event_time) == m["event_time"]


@pytest.mark.parametrize("name,size", [("messages_per_minute", 60),
                                       ("messages_per_five_seconds", 5)])
def test_window_counts_match_model(spark, folder, records, name, size):
    want = model.window_counts(records, size)
    got = {}
    for r in getattr(batch, name)(spark, folder).collect():
        assert _micros(r.end_window) - _micros(r.start_window) == size * 1_000_000
        got[(r.channel_id, r.channel_name, r.stream_id, _micros(r.start_window))] = r.message_count
    assert got == dict(want)


def test_session_table_matches_model(spark, folder):
    want, _ = model.session_table(folder)
    got = {r.stream_id: r for r in batch.stream_sessions(spark, folder).collect()}
    assert set(got) == set(want)
    for k, m in want.items():
        g = got[k]
        assert (g.channel_id, g.channel_name) == (m["channel_id"], m["channel_name"]), k
        assert _utc(g.started_at) == _utc(m["started_at"]), k
        assert _utc(g.ended_at) == _utc(m["ended_at"]), k


def test_transitions_match_model(spark, folder):
    _, want = model.session_table(folder)
    got = [(r.channel_id, _utc(r.polled_at), r.previous_stream_id, r.stream_id)
           for r in batch.session_transitions(spark, folder).collect()]
    assert Counter(got) == Counter((c, _utc(t), a, b) for c, t, a, b in want)


def test_intervals_match_model(spark, folder):
    want = model.intervals(folder)
    got = [(r.channel_id, r.stream_id, _utc(r.valid_from), _utc(r.valid_to))
           for r in batch.session_intervals(spark, folder).collect()]
    assert Counter(got) == Counter((c, s, _utc(a), _utc(b)) for c, s, a, b in want)


def test_tags_match_model(spark, folder, records):
    want = model.tag(records, model.intervals(folder))
    got = {r.record_offset: r.stream_id for r in batch.tag_messages(spark, folder).collect()}
    assert got == want
