"""Declared schemas of the inputs and serving tables.

Nothing is inferred: JSON payloads are read with these schemas, and fields
outside them are ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight fields of a chat event, in the order they are published.
CHAT_EVENT_FIELDS = ["event_id", "channel_id", "channel_name", "stream_id",
                     "user_id", "username", "text", "timestamp"]

CHAT_EVENT = T.StructType([T.StructField(n, T.StringType()) for n in CHAT_EVENT_FIELDS])

# The chat event plus a field that receives the raw text of any record that
# is not a JSON object, so one parse tells objects from broken records.
CHAT_LOG = T.StructType([
    T.StructField("record_offset", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

CHAT_FRAMES = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("frame", T.StringType()),
])

_S = T.StringType()

# The subset of a notification frame that becomes data.
FRAME = T.StructType([
    T.StructField("metadata", T.StructType([
        T.StructField("message_type", _S),
        T.StructField("subscription_type", _S),
        T.StructField("message_timestamp", _S),
    ])),
    T.StructField("payload", T.StructType([
        T.StructField("event", T.StructType([
            T.StructField("message_id", _S),
            T.StructField("broadcaster_user_id", _S),
            T.StructField("broadcaster_user_name", _S),
            T.StructField("chatter_user_id", _S),
            T.StructField("chatter_user_name", _S),
            T.StructField("message", T.StructType([T.StructField("text", _S)])),
        ])),
    ])),
])

LIVE_ENTRY = T.StructType([
    T.StructField("id", _S),
    T.StructField("user_id", _S),
    T.StructField("user_name", _S),
    T.StructField("started_at", _S),
])

STATUS_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("requested", T.ArrayType(_S)),
    T.StructField("data", T.ArrayType(LIVE_ENTRY)),
])

SESSION_STORE = T.StructType([
    T.StructField("stream_id", _S),
    T.StructField("channel_id", _S),
    T.StructField("channel_name", _S),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
])

CHAT_MESSAGES_COLUMNS = ["event_id", "channel_id", "channel_name", "stream_id",
                         "user_id", "username", "text_message", "event_time",
                         "ingested_at"]

COUNT_KEYS = ["channel_id", "channel_name", "stream_id", "start_window"]

COUNT_COLUMNS = ["channel_id", "channel_name", "stream_id", "start_window",
                 "end_window", "message_count", "updated_at"]

SESSION_COLUMNS = ["stream_id", "channel_id", "channel_name", "started_at", "ended_at"]


_TS = T.TimestampType()

# Stored chat messages as the sinks write them: the served columns plus the
# record offset that decides which delivery of an event is the first.
MESSAGE_STORE = T.StructType(
    [T.StructField("record_offset", T.LongType())]
    + [T.StructField(c, _TS if c in ("event_time", "ingested_at") else _S)
       for c in CHAT_MESSAGES_COLUMNS])

COUNT_TABLE = T.StructType([
    T.StructField("channel_id", _S),
    T.StructField("channel_name", _S),
    T.StructField("stream_id", _S),
    T.StructField("start_window", _TS),
    T.StructField("end_window", _TS),
    T.StructField("message_count", T.LongType()),
    T.StructField("updated_at", _TS),
])

REJECTS = T.StructType([
    T.StructField("record_offset", T.LongType()),
    T.StructField("reason", _S),
    T.StructField("raw", _S),
])

# Records as the frame collector publishes them.
PUBLISHED = T.StructType([T.StructField("frame_id", T.LongType()), T.StructField("value", T.BinaryType())])

# Deliveries of a partitioned topic; offsets count within a partition.
DELIVERIES = T.StructType(
    [T.StructField("event_id", _S), T.StructField("topic_partition", T.IntegerType()),
     T.StructField("record_offset", T.LongType()), T.StructField("published_at", _TS)]
    + [T.StructField(c, _S) for c in CHAT_EVENT_FIELDS if c != "event_id"] + [T.StructField("event_time", _TS)])

CHAT_TOPIC = T.StructType([
    T.StructField("partition_offset", T.LongType()), T.StructField("topic_partition", T.IntegerType()),
    T.StructField("published_at", _TS), T.StructField("value", T.BinaryType())])

KNOWN_IDS = T.StructType([T.StructField("known_id", _S)])

# The session that a message was tagged with; a later batch may correct it.
MESSAGE_TAGS = T.StructType([
    T.StructField("record_offset", T.LongType()),
    T.StructField("event_id", _S),
    T.StructField("channel_id", _S),
    T.StructField("event_time", _TS),
    T.StructField("stream_id", _S),
])

# A status poll answered page by page; the pages of a poll share its id.
STATUS_PAGES = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("poll_id", T.LongType()),
     T.StructField("page_number", T.IntegerType())]
    + [STATUS_POLLS[c] for c in ("polled_at", "ok", "requested", "data")] + [T.StructField("next_cursor", _S)])

# What a successful poll showed for one channel; no session id means offline.
SESSION_STATES = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("channel_id", _S),
    T.StructField("stream_id", _S),
    T.StructField("channel_name", _S),
    T.StructField("started_at", T.TimestampType()),
])

# A log of where channels change session; a later batch may take a change back.
SESSION_CHANGES = T.StructType([
    T.StructField("channel_id", _S),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("stream_id", _S),
    T.StructField("removed", T.BooleanType()),
])
