"""Chat-log ingest: decode, lenient parse, quarantine, encode, watch list.

Every function maps a DataFrame with the chat-log columns
(``record_offset, topic_partition, published_at, value``) to another
DataFrame.  They are narrow transformations (no shuffle) and work the same
on a batch table and on a streaming micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse import schemas
from chatpulse.functions import evaluate_once, iso_timestamp, json_object, utf8_decode, utf8_encode

EVENT_FIELDS = schemas.CHAT_EVENT_FIELDS

# Where legacy collectors stamped times: the wall clock they kept was read as
# Singapore local time.
LEGACY_STORE_ZONE = "Asia/Singapore"


def decode_chat_log(chat_log: DataFrame) -> DataFrame:
    """Keep the delivery columns and decode ``value`` as UTF-8 JSON text."""
    return chat_log.select("record_offset", "topic_partition", "published_at",
                           utf8_decode("value").alias("json"))


def parse_records(chat_log: DataFrame) -> DataFrame:
    """Parse every record with the eight-string chat event schema.

    Keeps the delivery columns, adds the eight fields, ``event_time`` and
    ``is_object`` (the value was a JSON object).  A JSON number read into a
    string field gives its literal text; anything that is not an object
    gives eight NULLs.  Strings are kept exactly as sent.
    """
    parsed = chat_log.select(
        "record_offset", "topic_partition", "published_at", "value",
        evaluate_once(json_object(utf8_decode("value"), schemas.CHAT_EVENT)).alias("_e"))
    is_object = F.col("_e").isNotNull()
    fields = [F.col(f"_e.{n}").alias(n) for n in EVENT_FIELDS]
    return (parsed
            .select("record_offset", "topic_partition", "published_at", "value",
                    is_object.alias("is_object"), *fields)
            .withColumn("event_time", iso_timestamp("timestamp")))


def parse_chat_events(chat_log: DataFrame) -> DataFrame:
    """One row per record: offset, the eight fields and the event time."""
    return parse_records(chat_log).select("record_offset", *EVENT_FIELDS, "event_time")


def is_valid() -> Column:
    """A record can be stored when it has an event id, channel id and time."""
    return (F.col("event_id").isNotNull() & F.col("channel_id").isNotNull()
            & F.col("event_time").isNotNull())


def valid_events(chat_log: DataFrame) -> DataFrame:
    """Parsed records that can be stored, delivery columns kept."""
    return parse_records(chat_log).where(is_valid())


def reject_reason() -> Column:
    """Why a parsed record cannot be stored; the first reason that applies."""
    return (F.when(~F.col("is_object"), F.lit("unparsed"))
            .when(F.col("event_id").isNull(), F.lit("no_event_id"))
            .when(F.col("channel_id").isNull(), F.lit("no_channel_id"))
            .when(F.col("event_time").isNull(), F.lit("no_event_time")))


def rejected_events(parsed: DataFrame) -> DataFrame:
    """Records that cannot be stored, with the first reason that applies."""
    return (parsed.where(~is_valid())
            .select("record_offset", reject_reason().alias("reason"),
                    utf8_decode("value").alias("raw")))


def rejected_chat_events(chat_log: DataFrame) -> DataFrame:
    """Records of a chat log that cannot be stored, with their reason."""
    return rejected_events(parse_records(chat_log))


def event_json(cols: list[str] | None = None) -> Column:
    """One JSON object with exactly the eight chat-event keys; NULL as null."""
    cols = cols or EVENT_FIELDS
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def encode_chat_events(events: DataFrame) -> DataFrame:
    """Serialise chat events as UTF-8 JSON chat-log values, without a key."""
    return events.select("record_offset", utf8_encode(event_json()).alias("value"))


def localize_event_time(events: DataFrame, host_zone: str = "UTC") -> DataFrame:
    """The legacy relabel: the host wall clock stored as Singapore local time."""
    wall = F.from_utc_timestamp(F.col("event_time"), host_zone)
    return events.select("record_offset", "event_time",
                         F.to_utc_timestamp(wall, LEGACY_STORE_ZONE).alias("relabelled_time"))


def watched_messages(events: DataFrame, channels: DataFrame) -> DataFrame:
    """Events of channels on the watch list (exact id match).

    ``channels`` holds resolved ``channel_id`` values; its size is bounded by
    the configured watch lists, so the semi join plans as a broadcast.
    """
    watched = channels.select("channel_id").where(F.col("channel_id").isNotNull()).distinct()
    return (events.join(watched, "channel_id", "left_semi")
            .select("record_offset", "event_id", "channel_id", "event_time"))
