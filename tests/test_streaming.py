"""Streaming jobs against their batch twins, in one and in several triggers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from chatpulse import config, schemas
from chatpulse.operators import ingest
from chatpulse.operators import sessions as S
from chatpulse.operators import store
from chatpulse.plans import batch, streams
from chatpulse.plans.inputs import ChatInputs
from chatpulse.sources import read_table, stream_table
from chatpulse.streaming import jobs, layout


def _rows(df, drop=()):
    """All rows, in a fixed order that tolerates NULLs."""
    return sorted((tuple(r) for r in df.drop(*drop).collect()),
                  key=lambda r: tuple((v is not None, v if v is not None else 0)
                                      if not isinstance(v, str) else (True, v) for v in r))


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, odd_dir, tiny_dir):
    return odd_dir if request.param == "odd" else tiny_dir


def test_chat_messages_job_equals_batch(spark, folder):
    got = streams.chat_messages_job(spark, folder)
    want = batch.chat_messages(spark, folder)
    assert got.columns == schemas.CHAT_MESSAGES_COLUMNS
    assert _rows(got, ["ingested_at"]) == _rows(want, ["ingested_at"])


@pytest.mark.parametrize("job,twin", [
    (streams.minute_counts_job, batch.messages_per_minute),
    (streams.five_second_counts_job, batch.messages_per_five_seconds),
])
def test_count_jobs_equal_batch(spark, folder, job, twin):
    got = job(spark, folder)
    assert got.columns == schemas.COUNT_COLUMNS
    assert _rows(got, ["updated_at"]) == _rows(twin(spark, folder))


def test_session_tracking_job_equals_batch(spark, folder):
    got = streams.session_tracking_job(spark, folder)
    assert _rows(got) == _rows(batch.stream_sessions(spark, folder))


def test_frame_collector_tags_like_batch(spark, folder):
    got = streams.frame_collector_job(spark, folder)
    flat = batch.flatten_chat_frames(spark, folder)
    tagged = S.tag_with_intervals(flat.drop("stream_id"),
                                  batch.session_intervals(spark, folder))
    want = tagged.select("frame_id", "event_id", "channel_id", "channel_name",
                         F.col("derived_stream_id").alias("stream_id"), "user_id",
                         "username", "text", "timestamp")
    assert _rows(got) == _rows(want)


def test_land_chat_log_keeps_every_record(spark, folder):
    got = streams.land_chat_log(spark, folder)
    log = read_table(spark, folder, "chat_log")
    assert _rows(got, ["publish_date"]) == _rows(log)
    bad = got.where(F.col("publish_date") != F.to_date("published_at"))
    assert bad.count() == 0


# --- several triggers ---------------------------------------------------------

def _t(minute: int) -> dt.datetime:
    return dt.datetime(2026, 9, 4, 12, 0) + dt.timedelta(minutes=minute)


def _entry(sid, cid, name):
    return {"id": sid, "user_id": cid, "user_name": name, "started_at": "2026-09-04T11:00:00Z"}


# Made-up poll history: a stored open session, a replaced session, a failed
# poll, a repeated poll, a session that vanishes and comes back, and a
# channel listed twice in one poll.
POLL_FILES = [
    [(1, _t(0), True, ["a", "b"], [_entry("s1", "a", "A")]),
     (2, _t(1), True, ["a", "b"], [_entry("s1", "a", "A"), _entry("s2", "b", "B")])],
    [(3, _t(2), False, ["a", "b"], None),
     (4, _t(3), True, ["a", "b"], [_entry("s3", "a", "A")]),
     (4, _t(3), True, ["a", "b"], [_entry("s3", "a", "A")])],
    [(5, _t(4), True, ["a", "b"], []),
     (6, _t(5), True, ["a", "b"], [_entry("s3", "a", "a"), _entry("s2", "b", "B"),
                                    _entry("s4", "b", "b")])],
    [(7, _t(6), True, ["a", "b", "c"], [_entry("s3", "a", "A")])],
]

STORED = [("s0", "c", "C", _t(-60), None), ("s9", "b", "B", _t(-120), _t(-100))]


def test_tracker_over_several_triggers_equals_batch(spark):
    scratch = config.new_run_dir(spark, "tracker-test")
    for k, rows in enumerate(POLL_FILES):
        spark.createDataFrame(rows, schemas.STATUS_POLLS).coalesce(1) \
            .write.parquet(f"{scratch}/polls/part-{k}")
    stored = spark.createDataFrame(STORED, schemas.SESSION_STORE)
    polls = stream_table(spark, f"{scratch}/polls/part-*/*.parquet", "status_polls",
                         max_files_per_trigger=1)
    q = jobs.start_session_tracker(polls, f"{scratch}/out", f"{scratch}/cp")
    q.awaitTermination()
    got = jobs.read_session_table(spark, f"{scratch}/out", stored)
    all_polls = spark.read.schema(schemas.STATUS_POLLS).parquet(f"{scratch}/polls/part-*")
    want = S.session_table(all_polls, stored)
    assert _rows(got) == _rows(want)
    by_id = {r["stream_id"]: r for r in got.collect()}
    assert by_id["s1"]["ended_at"] == _t(3)
    assert by_id["s2"]["ended_at"] == _t(3)
    assert by_id["s3"]["ended_at"] == _t(4)
    assert by_id["s4"]["ended_at"] == _t(6)
    assert by_id["s0"]["ended_at"] == _t(6)
    assert by_id["s9"]["ended_at"] == _t(-100)
    assert layout.read_batches(spark, f"{scratch}/out/{jobs.SESSION_STATES}",
                               schemas.SESSION_STATES).select("batch_id").distinct().count() > 1


def test_polls_that_land_days_late_count(spark):
    """Made-up polls a day apart, landing newest first, one per trigger."""
    scratch = config.new_run_dir(spark, "late-polls-test")
    showed = [("s1", 0), (None, 1), ("s2", 2), ("s2", 3), (None, 4)]
    for k, (session, day) in enumerate(reversed(showed)):
        row = (day, _t(day * 1440), True, ["a"], [_entry(session, "a", "A")] if session else [])
        spark.createDataFrame([row], schemas.STATUS_POLLS).coalesce(1).write.parquet(f"{scratch}/polls/part-{k}")
    polls = stream_table(spark, f"{scratch}/polls/part-*/*.parquet", "status_polls", max_files_per_trigger=1)
    jobs.start_session_tracker(polls, f"{scratch}/out", f"{scratch}/cp").awaitTermination()
    got = jobs.read_session_table(spark, f"{scratch}/out", spark.createDataFrame([], schemas.SESSION_STORE))
    assert {r["stream_id"]: r["ended_at"] for r in got.collect()} == {"s1": _t(1440), "s2": _t(4 * 1440)}


def test_new_checkpoint_on_existing_tables_loses_nothing(spark, tiny_dir):
    scratch = config.new_run_dir(spark, "new-checkpoint-test")
    log = read_table(spark, tiny_dir, "chat_log").orderBy("record_offset")
    known = read_table(spark, tiny_dir, "session_store").select(F.col("stream_id").alias("known_id"))
    middle = log.approxQuantile("record_offset", [0.5], 0.01)[0]
    log.where(F.col("record_offset") <= middle).coalesce(1).write.parquet(f"{scratch}/log/part-0")

    def run(checkpoint):
        stream = stream_table(spark, f"{scratch}/log/part-*/*.parquet", "chat_log", max_files_per_trigger=1)
        jobs.start_chat_messages(stream, f"{scratch}/out", f"{scratch}/{checkpoint}/a", lambda: known).awaitTermination()
        jobs.start_window_counts(stream, f"{scratch}/counts", f"{scratch}/{checkpoint}/b",
                                 "1 minute", "7 days").awaitTermination()

    run("first")
    log.where(F.col("record_offset") > middle).coalesce(1).write.parquet(f"{scratch}/log/part-1")
    run("second")
    valid = ingest.valid_events(log)
    stored = jobs.read_chat_messages(spark, f"{scratch}/out")
    assert stored.count() == valid.select("event_id").distinct().count()
    assert stored.count() == stored.select("event_id").distinct().count()
    counted = jobs.read_window_counts(spark, f"{scratch}/counts").agg(F.sum("message_count")).first()[0]
    assert counted == valid.count()


class _Crash(RuntimeError):
    pass


def test_message_job_restart_after_sink_write(spark, tiny_dir):
    """A crash after the sink wrote, before the commit, replays the batch."""
    scratch = config.new_run_dir(spark, "restart-test")
    log = read_table(spark, tiny_dir, "chat_log")
    lo, hi = log.agg(F.min("record_offset"), F.max("record_offset")).first()
    step = (hi - lo) // 4 + 1
    for k in range(4):
        log.where(F.col("record_offset").between(lo + k * step, lo + (k + 1) * step - 1)) \
            .coalesce(1).write.parquet(f"{scratch}/log/chunk-{k}")

    def source():
        return stream_table(spark, f"{scratch}/log/chunk-*/*.parquet", "chat_log",
                            max_files_per_trigger=1)

    def crash(batch_id):
        if batch_id == 1:
            raise _Crash("stop inside the sink")

    with pytest.raises(StreamingQueryException):
        streams.run_chat_messages(spark, tiny_dir, source(), f"{scratch}/run", crash)
    got = streams.run_chat_messages(spark, tiny_dir, source(), f"{scratch}/run")
    want = batch.chat_messages(spark, tiny_dir)
    assert got.count() == got.select("event_id").distinct().count()
    assert _rows(got.select(*schemas.CHAT_MESSAGES_COLUMNS), ["ingested_at"]) == \
        _rows(want, ["ingested_at"])


def test_compaction_prefers_earliest_batch(spark):
    cols = ["batch_id", "record_offset", "event_id", "channel_id", "channel_name",
            "stream_id", "user_id", "username", "text_message", "event_time"]
    t = _t(0)
    rows = [(0, 9, "e1", "c", "C", "s1", "u", "U", "first", t),
            (1, 3, "e1", "c", "C", "s1", "u", "U", "later batch", t),
            (1, 5, "e2", "c", "C", "zz", "u", "U", "only", t),
            (1, 4, "e2", "c", "C", "s1", "u", "U", "lower offset", t)]
    batches = spark.createDataFrame(rows, cols)
    known = spark.createDataFrame([("s1",)], ["known_id"])
    got = {r["event_id"]: r for r in store.compact_messages(batches, known).collect()}
    assert got["e1"]["text_message"] == "first"
    assert got["e2"]["text_message"] == "lower offset"
    assert got["e2"]["stream_id"] == "s1"


def test_serving_tables_answer_like_batch(spark, odd_dir):
    from chatpulse.plans.serving import ServingTables

    root = config.new_run_dir(spark, "serving-test")
    store_df = read_table(spark, odd_dir, "session_store")
    known = ChatInputs(spark, odd_dir).known_sessions
    polls = stream_table(spark, layout.table_glob(odd_dir, "status_polls"), "status_polls")
    service = jobs.start_chat_service(streams.chat_log_stream(spark, odd_dir), polls, store_df,
                                      root, lambda: known)
    for q in service:
        q.awaitTermination()
    index = jobs.read_known_sessions(spark, f"{root}/sessions", store_df)
    assert _rows(index) == _rows(known)
    served = ServingTables(spark, root, store_df)
    assert _rows(served.session_activity_curve("MegaCastCentral")) == \
        _rows(batch.session_activity_curve(spark, odd_dir))
    assert _rows(served.minute_series()) == _rows(batch.minute_series(spark, odd_dir))
    assert _rows(served.five_second_series()) == _rows(batch.five_second_series(spark, odd_dir))
    assert _rows(served.channel_list()) == _rows(batch.channel_list(spark, odd_dir))
    assert _rows(served.total_messages()) == _rows(batch.total_messages(spark, odd_dir))
    compacted = jobs.compact_count_folders(spark, f"{root}/minute_counts", f"{root}/compacted")
    assert _rows(compacted.drop("window_date", "updated_at")) == \
        _rows(batch.messages_per_minute(spark, odd_dir))


def test_intervals_from_a_stateless_transition_log(spark, folder):
    polls = read_table(spark, folder, "status_polls")
    transitions = S.session_transitions(polls)
    assert _rows(S.intervals_from_transitions(transitions)) == \
        _rows(S.session_intervals(polls))


def test_collector_tags_from_its_interval_log(spark, odd_dir):
    root = config.new_run_dir(spark, "collector-test")
    polls = stream_table(spark, layout.table_glob(odd_dir, "status_polls"), "status_polls")
    jobs.start_session_tracker(polls, f"{root}/intervals",
                               f"{root}/cp/intervals").awaitTermination()
    frames_stream = stream_table(spark, layout.table_glob(odd_dir, "chat_frames"), "chat_frames")
    jobs.start_frame_collector(
        frames_stream, f"{root}/collector", f"{root}/cp/collector",
        lambda: jobs.read_logged_intervals(spark, f"{root}/intervals")).awaitTermination()
    got = jobs.read_tagged_events(spark, f"{root}/collector").drop(layout.BATCH_COLUMN)
    assert _rows(got) == _rows(streams.frame_collector_job(spark, odd_dir))


def test_collector_service_runs_both_jobs(spark, odd_dir):
    root = config.new_run_dir(spark, "collector-service-test")
    polls = stream_table(spark, layout.table_glob(odd_dir, "status_polls"), "status_polls")
    frames_stream = stream_table(spark, layout.table_glob(odd_dir, "chat_frames"), "chat_frames")
    for q in jobs.start_collector_service(frames_stream, polls, root):
        q.awaitTermination()
        assert q.exception() is None
    got = jobs.read_tagged_events(spark, f"{root}/collector")
    assert got.count() == batch.route_frames(spark, odd_dir).count()


def test_batches_are_written_once_and_orphans_ignored(spark):
    root = config.new_run_dir(spark, "layout-test")
    schema = "v long"
    layout.write_batch(spark.createDataFrame([(1,), (2,)], schema), f"{root}/t", 0)
    layout.write_batch(spark.createDataFrame([(9,)], schema), f"{root}/t", 0)
    # An attempt cut short before its commit, as a crash would leave it.
    spark.createDataFrame([(7,)], schema).write.parquet(f"{root}/t/batch_id=1/attempt=orphan")
    layout.write_batch(spark.createDataFrame([(3,)], schema), f"{root}/t", 2)
    from pyspark.sql import types as T
    data = T.StructType([T.StructField("v", T.LongType())])
    got = sorted(tuple(r) for r in layout.read_batches(spark, f"{root}/t", data).collect())
    assert got == [(1, 0), (2, 0), (3, 1)]
    plain = f"{root}/plain"
    spark.createDataFrame([(5, 4)], "v long, batch_id long").write.partitionBy("batch_id") \
        .parquet(plain)
    assert [tuple(r) for r in layout.read_batches(spark, plain, data).collect()] == [(5, 4)]


def test_message_job_with_the_known_session_index(spark, odd_dir):
    root = config.new_run_dir(spark, "index-test")
    store_df = read_table(spark, odd_dir, "session_store")
    polls = stream_table(spark, layout.table_glob(odd_dir, "status_polls"), "status_polls")
    jobs.start_known_sessions(polls, f"{root}/sessions", f"{root}/cp/index").awaitTermination()
    jobs.start_chat_messages(
        streams.chat_log_stream(spark, odd_dir), f"{root}/messages", f"{root}/cp/messages",
        lambda: jobs.read_known_sessions(spark, f"{root}/sessions", store_df)).awaitTermination()
    got = jobs.read_chat_messages(spark, f"{root}/messages").select(*schemas.CHAT_MESSAGES_COLUMNS)
    assert _rows(got, ["ingested_at"]) == _rows(batch.chat_messages(spark, odd_dir),
                                                ["ingested_at"])
