"""Round trips and idempotence laws of the encode and merge operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from chatpulse import schemas
from chatpulse.operators import ingest, rollups, store
from chatpulse.plans import batch
from chatpulse.plans.inputs import ChatInputs


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple(str(v) for v in r))


def test_encoded_events_parse_back_to_the_same_fields(spark, odd_dir):
    encoded = batch.encode_chat_events(spark, odd_dir)
    again = ingest.parse_chat_events(encoded.select(
        "record_offset", F.lit(0).alias("topic_partition"),
        F.current_timestamp().alias("published_at"), "value"))
    fields = ["record_offset", *schemas.CHAT_EVENT_FIELDS]
    want = ChatInputs(spark, odd_dir).valid.select(*fields)
    assert _rows(again.select(*fields)) == _rows(want)
    keys = (encoded.select(F.json_object_keys(F.col("value").cast("string")).alias("k"))
            .select(F.array_sort("k").alias("k")).distinct().collect())
    assert [r["k"] for r in keys] == [sorted(schemas.CHAT_EVENT_FIELDS)]


def test_merging_a_batch_twice_changes_only_updated_at(spark, odd_dir):
    valid = ChatInputs(spark, odd_dir).valid
    target, incoming = rollups.counts_split_by_cutoff(
        valid, rollups.MINUTE, F.to_timestamp(F.lit("2026-09-05T00:00:00Z")))
    once = store.merge_counts(target, incoming)
    twice = store.merge_counts(once, incoming)
    assert _rows(once.drop("updated_at")) == _rows(twice.drop("updated_at"))
    assert _rows(once.drop("updated_at")) == \
        _rows(rollups.messages_per_minute(valid))


def test_two_key_rule_keeps_first_labels(spark):
    cols = ["channel_id", "channel_name", "stream_id", "start_window", "end_window",
            "message_count"]
    t0 = "2026-09-04 12:00:00"
    target = spark.createDataFrame(
        [("c", "Name", "s1", t0, t0, 3, None)],
        "channel_id string, channel_name string, stream_id string, start_window string, "
        "end_window string, message_count bigint, updated_at timestamp") \
        .withColumn("start_window", F.to_timestamp("start_window"))
    incoming = spark.createDataFrame([("c", "name", "s2", t0, t0, 5)], cols) \
        .withColumn("start_window", F.to_timestamp("start_window"))
    merged = store.merge_counts(target, incoming, keys=["channel_id", "start_window"]).collect()
    assert [(r["channel_name"], r["stream_id"], r["message_count"]) for r in merged] == \
        [("Name", "s1", 5)]
