"""Hand-written cases: one poll history with every transition, parsing edge
cases, session minutes, routing, empty input and a late-data trace.

All ids, names, texts and times below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from chatpulse import schemas
from chatpulse.functions import iso_timestamp, json_object
from chatpulse.operators import dashboard, frames, ingest, replay, rollups
from chatpulse.operators import sessions as S
from chatpulse.operators import store

T0 = dt.datetime(2026, 9, 6)


def at(minutes: float = 0, seconds: float = 0) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds)


def chat_log(spark, values, published=None):
    """Chat-log rows from JSON-able events (or raw strings / None)."""
    rows = []
    for i, v in enumerate(values):
        raw = v if v is None or isinstance(v, str) else json.dumps(v)
        pub = published[i] if published else at(0)
        rows.append((i, 0, pub, None if raw is None else raw.encode("utf-8")))
    return spark.createDataFrame(rows, schemas.CHAT_LOG)


def event(eid, minute=0.0, second=0.0, channel="7301", stream=None, text="hi"):
    ts = at(minute, second).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return {"event_id": eid, "channel_id": channel, "channel_name": "Chan", "stream_id": stream,
            "user_id": "7", "username": "viewer", "text": text, "timestamp": ts}


# --- one poll history ---------------------------------------------------------

# Poll id, minute, and the live session of each channel; None for a failed poll.
# Two polls share a minute, a session comes back after its end, and one is never closed.
POLLS = [
    (11, 2, {"north": "morning"}),
    (12, 7, {"south": "warm-up", "north": "morning"}),
    (13, 7, {"south": "concert"}),
    (14, 12, None),
    (15, 17, {"north": "morning", "south": "concert"}),
    (16, 22, {}),
    (17, 27, {"north": "evening"}),
]


@pytest.fixture(scope="module")
def history(spark):
    def entries(live):
        return [{"id": session, "user_id": channel, "user_name": channel.title(),
                 "started_at": "2026-09-05T21:14:00Z"} for channel, session in live.items()]

    rows = [(poll, at(minute), live is not None, ["north", "south"], None if live is None else entries(live))
            for poll, minute, live in POLLS]
    return spark.createDataFrame(rows, schemas.STATUS_POLLS)


def test_history_sessions(spark, history):
    empty = spark.createDataFrame([], schemas.SESSION_STORE)
    got = {r["stream_id"]: r["ended_at"] for r in S.session_table(history, empty).collect()}
    assert got == {"morning": at(7), "warm-up": at(7), "concert": at(22), "evening": None}


def test_history_tags(spark, history):
    want = {("north", 1): None, ("north", 3): "morning", ("north", 8): None, ("north", 18): "morning",
            ("north", 24): None, ("north", 28): "evening", ("south", 3): None, ("south", 7): "concert",
            ("south", 13): "concert", ("south", 23): None}
    valid = ingest.valid_events(chat_log(spark, [event(f"{c} {m}", m, 30, channel=c) for c, m in want]))
    got = {r["event_id"]: r["stream_id"] for r in S.tag_messages(valid, history).collect()}
    assert got == {f"{c} {m}": session for (c, m), session in want.items()}
    logged = S.tag_with_intervals(valid, S.intervals_from_transitions(S.session_transitions(history)))
    assert {r["event_id"]: r["derived_stream_id"] for r in logged.collect()} == got


# --- parsing --------------------------------------------------------------------

def test_parse_edge_cases(spark):
    values = [
        {**event("e1", text="first"), "channel_id": 7301, "extra": [1, 2]},
        {**event("e1", text="second"), "channel_id": 7301},
        "{oops",
        "",
        {**event("e3", channel="1"), "timestamp": "nope"},
        {**event("e4", channel="1"), "timestamp": "2026-09-06T08:00:01+08:00"},
        {**event("e5", channel="1"), "timestamp": "2026-09-06T00:00:01.123456789Z"},
        "null",
        None,
        {**event("e6"), "event_id": None, "Event_ID": "e6"},
    ]
    log = chat_log(spark, values)
    parsed = {r["record_offset"]: r for r in ingest.parse_chat_events(log).collect()}
    assert parsed[0]["channel_id"] == "7301"
    assert parsed[5]["event_time"] == at(0, 1)
    assert parsed[6]["event_time"] == at(0, 1.123456)
    rejects = {r["record_offset"]: (r["reason"], r["raw"])
               for r in ingest.rejected_chat_events(log).collect()}
    assert rejects == {2: ("unparsed", "{oops"), 3: ("unparsed", ""),
                       4: ("no_event_time", json.dumps(values[4])),
                       7: ("unparsed", "null"), 8: ("unparsed", None),
                       9: ("no_event_id", json.dumps(values[9]))}
    valid = ingest.valid_events(log)
    firsts = {r["event_id"]: r["text"] for r in store.first_write_per_event(valid).collect()}
    assert firsts["e1"] == "first"
    counts = rollups.messages_per_minute(valid).where(F.col("channel_id") == "7301").collect()
    assert sum(r["message_count"] for r in counts) == 2


@pytest.mark.parametrize("value", ["{} xyz", "{}{}", "{}}", "{'event_id': 'a'}", '{"event_id": NaN}', "[{}]", "1", '"a"',
                                   "{},{}", "{", '{"event_id":"1"}],"x":[1', '{"event_id":"1"},"value":{"event_id":"2"}',
                                   '{"event_id": 01}'])
def test_malformed_json_is_no_event(spark, value):
    rows = spark.createDataFrame([(value,)], "json string")
    assert rows.select(json_object(F.col("json"), schemas.CHAT_EVENT).isNull()).first()[0]


@pytest.mark.parametrize("number", ["1.50", "1e5", "-0.10", "42", "12345678901234567890123"])
def test_numbers_keep_their_text(spark, number):
    value = f'{{"event_id" : {number},"text":"\\"event_id\\": 1.50","user_id":"1.50"}}'
    rows = spark.createDataFrame([(value,)], "json string")
    event_ = rows.select(json_object(F.col("json"), schemas.CHAT_EVENT).alias("e")).first().e
    assert (event_.event_id, event_.text, event_.user_id) == (number, '"event_id": 1.50', "1.50")


@pytest.mark.parametrize("text,want", [
    ("2026-09-05T00:00Z", "2026-09-05 00:00:00"), ("2026-09-05T08:00+08:00", "2026-09-05 00:00:00"),
    ("2026-09-05T01:02:03.1234567Z", "2026-09-05 01:02:03.123456"), ("12:30:00", None), ("T12:30", None), ("2026", None),
    ("2026-09", None), (" 2026-09-05T00:00:00Z", None), ("2026-09-05T00:00:00 Europe/Paris", None), ("2026-13-05T00:00:00Z", None)])
def test_only_iso_times_are_read(spark, text, want):
    row = spark.createDataFrame([(text,)], "t string").select(iso_timestamp("t").cast("string")).first()
    assert row[0] == want


def test_window_edge(spark):
    log = chat_log(spark, [event("a", 0, 59.999999), event("b", 1, 0)])
    got = sorted(r["start_window"] for r in
                 rollups.messages_per_minute(ingest.valid_events(log)).collect())
    assert got == [at(0), at(1)]


# --- session minutes and names -----------------------------------------------------

def test_stream_minute_floors_fractions_and_negatives(spark):
    sessions = spark.createDataFrame([("100", "7301", "o'brien", at(0, 0.5), None)],
                                     schemas.SESSION_STORE)
    messages = spark.createDataFrame(
        [("before", "100", at(0, 0.0)), ("within", "100", at(1, 0.1))],
        "event_id string, stream_id string, event_time timestamp")
    got = {r["stream_minute"]: r["message_count"] for r in
           dashboard.session_activity_curve(messages, sessions, "o'brien").collect()}
    assert got == {-1: 1, 0: 1}


# --- frames ---------------------------------------------------------------------------

def test_control_frames_give_no_rows(spark):
    def frame(mtype, sub=None):
        meta = {"message_type": mtype, "message_timestamp": "2026-09-06T00:00:01Z"}
        if sub:
            meta["subscription_type"] = sub
        return json.dumps({"metadata": meta, "payload": {
            "event": {"message_id": "x", "broadcaster_user_id": "7301",
                      "message": {"text": "hi"}}}})
    rows = [frame("session_welcome"), frame("session_keepalive"), frame("session_reconnect"),
            frame("notification", "channel.follow"), frame("revocation", "channel.chat.message"),
            frame("notification", "channel.chat.message"), "PING", ""]
    df = spark.createDataFrame([(i, at(0), f) for i, f in enumerate(rows)], schemas.CHAT_FRAMES)
    assert [r["frame_id"] for r in frames.route_frames(df).collect()] == [5]
    flat = frames.flatten_chat_frames(df).collect()
    assert [(r["event_id"], r["channel_id"], r["text"], r["stream_id"]) for r in flat] == \
        [("x", "7301", "hi", None)]


# --- empty input ------------------------------------------------------------------------

def test_empty_tables(spark):
    log = spark.createDataFrame([], schemas.CHAT_LOG)
    valid = ingest.valid_events(log)
    assert dashboard.total_messages(store.first_write_per_event(valid)).first()["count"] == 0
    assert rollups.messages_per_minute(valid).count() == 0


# --- late data ----------------------------------------------------------------------------

# Event times per micro-batch, as minutes and seconds after T0; each batch is
# published in its own hour.
LATE_BATCHES = [[(0, 10), (0, 20), (0, 10)], [(5, 0)], [(0, 30)],
                [(0, 40), (2, 59), (3, 0), (4, 30)]]


@pytest.fixture(scope="module")
def late_log(spark):
    values, published = [], []
    for b, times in enumerate(LATE_BATCHES):
        for k, (m, s) in enumerate(times):
            values.append(event(f"b{b}-{k}", m, s))
            published.append(at(60 * b + 1))
    values[2]["event_id"] = values[0]["event_id"]
    return ingest.valid_events(chat_log(spark, values, published))


def test_late_rows_minute(spark, late_log):
    dropped = replay.late_rows_dropped(late_log).collect()
    assert sorted(r["event_time"] for r in dropped) == [at(0, 40), at(2, 59)]
    assert {r["batch"] for r in dropped} == {3}
    changes = sorted((r["batch"], r["start_window"], r["message_count"])
                     for r in replay.update_mode_changes(late_log).collect())
    assert changes == [(0, at(0), 3), (1, at(5), 1), (2, at(0), 4),
                       (3, at(3), 1), (3, at(4), 1)]


def test_late_rows_five_seconds(spark, late_log):
    dropped = replay.late_rows_dropped(late_log, rollups.FIVE_SECONDS,
                                       rollups.FIVE_SECOND_WATERMARK).collect()
    assert sorted(r["event_time"] for r in dropped) == [at(0, 40), at(2, 59), at(3, 0)]


@pytest.mark.parametrize("size,delay", [(rollups.MINUTE, rollups.MINUTE_WATERMARK),
                                        (rollups.FIVE_SECONDS, rollups.FIVE_SECOND_WATERMARK)])
def test_streaming_counts_drop_what_the_replay_drops(spark, late_log, size, delay):
    """The count job fed one file per batch keeps exactly the replay's rows."""
    from chatpulse import config
    from chatpulse.sources import stream_table
    from chatpulse.streaming import jobs

    run = config.new_run_dir(spark, "late-data-test")
    log = late_log.select("record_offset", "topic_partition", "published_at", "value")
    for b in range(len(LATE_BATCHES)):
        (log.where(F.hour("published_at") == b).coalesce(1)
         .write.parquet(f"{run}/log/batch-{b}"))
    source = stream_table(spark, f"{run}/log/batch-*/*.parquet", "chat_log",
                          max_files_per_trigger=1)
    jobs.start_window_counts(source, f"{run}/counts", f"{run}/cp", size, delay) \
        .awaitTermination()
    got = sorted((r["start_window"], r["message_count"])
                 for r in jobs.read_window_counts(spark, f"{run}/counts").collect())
    kept = replay.with_batches(late_log, size, delay).where(~F.col("dropped"))
    want = sorted((r["start_window"], r["message_count"])
                  for r in rollups.window_counts(kept, size).collect())
    assert got == want
