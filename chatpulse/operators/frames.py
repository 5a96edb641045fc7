"""Notification frames from the chat socket: decode, route, flatten.

Frames are landed as JSON text.  Only ``notification`` frames of type
``channel.chat.message`` carry chat data; welcome, keepalive, reconnect,
revocation and other subscription types yield nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatpulse import schemas
from chatpulse.functions import evaluate_once, iso_timestamp, json_object

CHAT_NOTIFICATION = ("notification", "channel.chat.message")

# A flattened frame tagged with its session, as the collector keeps it.
TAGGED_EVENT = T.StructType(
    [T.StructField("frame_id", T.LongType())]
    + [T.StructField(n, T.StringType()) for n in schemas.CHAT_EVENT_FIELDS])

_FRAME_PATHS = {
    "message_type": "metadata.message_type",
    "subscription_type": "metadata.subscription_type",
    "message_timestamp": "metadata.message_timestamp",
    "message_id": "payload.event.message_id",
    "broadcaster_user_id": "payload.event.broadcaster_user_id",
    "broadcaster_user_name": "payload.event.broadcaster_user_name",
    "chatter_user_id": "payload.event.chatter_user_id",
    "chatter_user_name": "payload.event.chatter_user_name",
    "message_text": "payload.event.message.text",
}


def _with_frame_fields(frames: DataFrame) -> DataFrame:
    parsed = frames.select(
        *frames.columns,
        evaluate_once(json_object(F.col("frame"), schemas.FRAME)).alias("_f"))
    return parsed.select(
        *frames.columns,
        *[F.col(f"_f.{p}").alias(n) for n, p in _FRAME_PATHS.items()])


def parse_frames(frames: DataFrame) -> DataFrame:
    """The envelope and chat-event strings of each frame; NULL where absent."""
    return _with_frame_fields(frames).select("frame_id", *_FRAME_PATHS)


def _is_chat_notification():
    return ((F.col("message_type") == CHAT_NOTIFICATION[0])
            & (F.col("subscription_type") == CHAT_NOTIFICATION[1]))


def route_frames(frames: DataFrame) -> DataFrame:
    """Only chat-message notifications, returned unchanged."""
    return (_with_frame_fields(frames).where(_is_chat_notification())
            .select(*frames.columns))


def flatten_frames(frames: DataFrame) -> DataFrame:
    """Chat notifications as chat events; the session is left empty.

    ``timestamp`` is the envelope's message time, not the event's.  Keeps the
    frame columns so callers can order or tag the rows.
    """
    return (_with_frame_fields(frames).where(_is_chat_notification())
            .select(*frames.columns,
                    F.col("message_id").alias("event_id"),
                    F.col("broadcaster_user_id").alias("channel_id"),
                    F.col("broadcaster_user_name").alias("channel_name"),
                    F.lit(None).cast("string").alias("stream_id"),
                    F.col("chatter_user_id").alias("user_id"),
                    F.col("chatter_user_name").alias("username"),
                    F.col("message_text").alias("text"),
                    F.col("message_timestamp").alias("timestamp"))
            .withColumn("event_time", iso_timestamp("timestamp")))


def flatten_chat_frames(frames: DataFrame) -> DataFrame:
    """Chat notifications as the eight chat-log fields and the event time."""
    return flatten_frames(frames).select("frame_id", *schemas.CHAT_EVENT_FIELDS, "event_time")
