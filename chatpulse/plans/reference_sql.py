"""Reference SQL for the batch queries, in DuckDB's dialect.

Each constant states, in plain SQL over the input tables (registered as
views named ``chat_log``, ``status_polls``, ``session_store``,
``channel_directory`` and ``chat_frames``), what one query of
``plans.batch`` returns.  The tests run both and compare every row.
Times are returned as UTC timestamps without a zone.  Queries with a column
that holds the write time are left out, as is anything whose result plain
SQL cannot state.
"""

from __future__ import annotations

_FIELDS = ["event_id", "channel_id", "channel_name", "stream_id", "user_id",
           "username", "text", "timestamp"]


def _utc_time(text: str) -> str:
    """ISO-8601 text to a UTC timestamp; NULL when unreadable."""
    return (f"CASE WHEN regexp_matches({text}, '([Zz]|[+-][0-9]{{2}}:?[0-9]{{2}})$') "
            f"THEN TRY_CAST({text} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' "
            f"ELSE TRY_CAST({text} AS TIMESTAMP) END")


_FIELD_LIST = ",\n    ".join(
    f"CASE WHEN is_object THEN json_extract_string(j, '$.{f}') END AS \"{f}\""
    for f in _FIELDS)

# Every chat-log record parsed; valid records; first write per event.
_EVENTS = f"""
decoded AS (
  SELECT record_offset, topic_partition, published_at AT TIME ZONE 'UTC' AS published_at,
         decode(value) AS j
  FROM chat_log
),
objects AS (
  SELECT *, coalesce(CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' END, false)
            AS is_object
  FROM decoded
),
parsed AS (
  SELECT record_offset, topic_partition, published_at, j, is_object,
    {_FIELD_LIST}
  FROM objects
),
events AS (
  SELECT *, {_utc_time('"timestamp"')} AS event_time FROM parsed
),
valid AS (
  SELECT * FROM events
  WHERE event_id IS NOT NULL AND channel_id IS NOT NULL AND event_time IS NOT NULL
),
firsts AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY record_offset) = 1
)"""


def _counts(micros: int) -> str:
    return f"""
counts AS (
  SELECT channel_id, channel_name, stream_id,
         make_timestamp(floor(epoch_us(event_time) / {micros})::BIGINT * {micros})
           AS start_window,
         make_timestamp(floor(epoch_us(event_time) / {micros})::BIGINT * {micros} + {micros})
           AS end_window,
         count(*)::BIGINT AS message_count
  FROM valid
  GROUP BY ALL
)"""


_MINUTE = 60_000_000
_FIVE_SECONDS = 5_000_000

# Successful polls, one row per poll id, and their per-channel state.
_POLLS = f"""
polls AS (
  SELECT poll_id, any_value(polled_at) AT TIME ZONE 'UTC' AS polled_at, any_value(ok) AS ok,
         any_value(requested) AS requested, any_value(data) AS data
  FROM status_polls GROUP BY poll_id
),
entries AS (
  SELECT poll_id, polled_at, ok, e.user_id AS channel_id, e.id AS stream_id,
         e.user_name AS channel_name, {_utc_time('e.started_at')} AS started_at
  FROM (SELECT poll_id, polled_at, ok, unnest(data) AS e,
               generate_subscripts(data, 1) AS pos
        FROM polls WHERE ok)
  WHERE e.user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY poll_id, e.user_id ORDER BY pos DESC) = 1
),
covered AS (
  SELECT DISTINCT poll_id, channel_id FROM (
    SELECT poll_id, unnest(requested) AS channel_id FROM polls
    UNION ALL
    SELECT poll_id, unnest(list_transform(coalesce(data, []), lambda x: x.user_id)) FROM polls)
  WHERE channel_id IS NOT NULL
),
snapshots AS (
  SELECT p.poll_id, p.polled_at, p.ok, c.channel_id,
         CASE WHEN p.ok THEN e.channel_id IS NOT NULL END AS live,
         e.stream_id, e.channel_name, e.started_at
  FROM covered c JOIN polls p USING (poll_id)
  LEFT JOIN entries e ON e.poll_id = c.poll_id AND e.channel_id = c.channel_id
),
states AS (
  SELECT poll_id, polled_at, channel_id, stream_id, channel_name, started_at
  FROM snapshots WHERE ok
)"""

# Per channel, every change of session between consecutive successful polls,
# starting from the stored open session.
_TRANSITIONS = f"""{_POLLS},
stored_state AS (
  SELECT channel_id, CASE WHEN ended_at IS NULL THEN stream_id END AS stream_id
  FROM session_store
  QUALIFY row_number() OVER (PARTITION BY channel_id
                             ORDER BY started_at DESC, stream_id) = 1
),
sequence AS (
  SELECT 1 AS seq, poll_id, polled_at, channel_id, stream_id, channel_name, started_at
  FROM states
  UNION ALL
  SELECT 0, NULL, NULL, channel_id, stream_id, NULL, NULL FROM stored_state
),
transitions AS (
  SELECT * FROM (
    SELECT *, lag(stream_id) OVER (PARTITION BY channel_id ORDER BY seq, polled_at, poll_id)
                AS previous_stream_id
    FROM sequence)
  WHERE seq = 1 AND previous_stream_id IS DISTINCT FROM stream_id
),
opened AS (
  SELECT channel_id, polled_at, stream_id, channel_name, started_at
  FROM transitions WHERE stream_id IS NOT NULL
),
closed AS (
  SELECT channel_id, previous_stream_id AS stream_id, polled_at AS closed_at
  FROM transitions WHERE previous_stream_id IS NOT NULL
),
store AS (
  SELECT stream_id, channel_id, channel_name, started_at AT TIME ZONE 'UTC' AS started_at,
         ended_at AT TIME ZONE 'UTC' AS ended_at
  FROM session_store
),
new_sessions AS (
  SELECT stream_id, channel_id, channel_name, started_at FROM opened
  WHERE stream_id NOT IN (SELECT stream_id FROM store)
  QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY polled_at, channel_id) = 1
),
closes AS (
  SELECT stream_id, min(closed_at) AS ended_at FROM closed
  WHERE stream_id IN (SELECT stream_id FROM store WHERE ended_at IS NULL
                      UNION SELECT stream_id FROM new_sessions)
  GROUP BY stream_id
),
sessions AS (
  SELECT t.stream_id, t.channel_id, t.channel_name, t.started_at,
         coalesce(t.ended_at, c.ended_at) AS ended_at
  FROM (SELECT * FROM store
        UNION ALL
        SELECT stream_id, channel_id, channel_name, started_at, NULL FROM new_sessions) t
  LEFT JOIN closes c USING (stream_id)
)"""

# Validity intervals of each channel's live session, from polls alone.
_INTERVALS = f"""{_POLLS},
marked AS (
  SELECT *, lag(stream_id) OVER w AS prev, lag(poll_id) OVER w AS prev_poll
  FROM states WINDOW w AS (PARTITION BY channel_id ORDER BY polled_at, poll_id)
),
runs AS (
  SELECT channel_id, stream_id, polled_at AS valid_from,
         lead(polled_at) OVER (PARTITION BY channel_id ORDER BY polled_at, poll_id) AS valid_to
  FROM marked WHERE prev_poll IS NULL OR prev IS DISTINCT FROM stream_id
),
intervals AS (SELECT * FROM runs WHERE stream_id IS NOT NULL)"""

_KNOWN = """
known AS (
  SELECT known_id FROM (
    SELECT stream_id AS known_id FROM session_store
    UNION
    SELECT unnest(data).id FROM status_polls WHERE ok)
  WHERE known_id IS NOT NULL
)"""

DECODED_CHAT_LOG_SQL = """
SELECT record_offset, topic_partition, published_at AT TIME ZONE 'UTC' AS published_at,
       decode(value) AS json
FROM chat_log
"""

PARSED_CHAT_EVENTS_SQL = f"""WITH {_EVENTS}
SELECT record_offset, {", ".join(f'"{f}"' for f in _FIELDS)}, event_time FROM events
"""

REJECTED_CHAT_EVENTS_SQL = f"""WITH {_EVENTS}
SELECT record_offset,
       CASE WHEN NOT is_object THEN 'unparsed'
            WHEN event_id IS NULL THEN 'no_event_id'
            WHEN channel_id IS NULL THEN 'no_channel_id'
            ELSE 'no_event_time' END AS reason,
       j AS raw
FROM events
WHERE event_id IS NULL OR channel_id IS NULL OR event_time IS NULL
"""

FIRST_WRITE_PER_EVENT_SQL = f"""WITH {_EVENTS}
SELECT record_offset, {", ".join(f'"{f}"' for f in _FIELDS)}, event_time FROM firsts
"""

TOTAL_MESSAGES_SQL = f"""WITH {_EVENTS}
SELECT count(*)::BIGINT AS count FROM firsts
"""

LOCALIZED_EVENT_TIME_SQL = f"""WITH {_EVENTS}
SELECT record_offset, event_time, event_time - INTERVAL 8 HOUR AS relabelled_time FROM valid
"""

MESSAGES_PER_MINUTE_SQL = f"""WITH {_EVENTS},{_counts(_MINUTE)}
SELECT * FROM counts
"""

MESSAGES_PER_FIVE_SECONDS_SQL = f"""WITH {_EVENTS},{_counts(_FIVE_SECONDS)}
SELECT * FROM counts
"""


def _series(micros: int) -> str:
    return f"""WITH {_EVENTS},{_counts(micros)}
SELECT sum(message_count)::BIGINT AS value, start_window AS time, min(channel_name) AS metric
FROM counts GROUP BY channel_id, start_window
ORDER BY time
"""


MINUTE_SERIES_SQL = _series(_MINUTE)
FIVE_SECOND_SERIES_SQL = _series(_FIVE_SECONDS)

HOURLY_MESSAGE_COUNTS_SQL = f"""WITH {_EVENTS},{_counts(_MINUTE)}
SELECT channel_id, date_trunc('hour', start_window) AS hour_start,
       sum(message_count)::BIGINT AS message_count
FROM counts GROUP BY ALL
"""

SPLIT_WINDOWS_SQL = f"""WITH {_EVENTS},{_counts(_MINUTE)}
SELECT channel_id, start_window, count(*)::BIGINT AS groups,
       sum(message_count)::BIGINT AS message_count
FROM counts GROUP BY ALL HAVING count(*) > 1
"""

COUNT_RECONCILIATION_SQL = f"""WITH {_EVENTS}
SELECT r.channel_id, r.rollup_total, coalesce(s.stored, 0)::BIGINT AS stored,
       r.rollup_total - coalesce(s.stored, 0)::BIGINT AS difference
FROM (SELECT channel_id, count(*)::BIGINT AS rollup_total FROM valid GROUP BY ALL) r
LEFT JOIN (SELECT channel_id, count(*)::BIGINT AS stored FROM firsts GROUP BY ALL) s
USING (channel_id)
"""

REPEATED_EVENT_IDS_SQL = f"""WITH {_EVENTS}
SELECT event_id, count(*)::BIGINT AS deliveries, min(record_offset) AS first_record_offset,
       count(DISTINCT struct_pack({", ".join(f'"{f}"' for f in _FIELDS)})) > 1 AS differing
FROM valid GROUP BY event_id HAVING count(*) > 1
"""

GUARDED_SESSION_IDS_SQL = f"""WITH {_EVENTS},{_KNOWN}
SELECT record_offset, event_id, stream_id AS raw_stream_id,
       CASE WHEN stream_id IN (SELECT known_id FROM known) THEN stream_id END AS stream_id
FROM valid
"""

UNKNOWN_SESSION_TAGS_SQL = f"""WITH {_EVENTS},{_KNOWN}
SELECT stream_id AS raw_stream_id, channel_id, count(*)::BIGINT AS records
FROM valid
WHERE stream_id IS NOT NULL AND stream_id NOT IN (SELECT known_id FROM known)
GROUP BY ALL
"""

UNTAGGED_MESSAGE_COUNTS_SQL = f"""WITH {_EVENTS},{_KNOWN}
SELECT channel_id, count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE stream_id IS NULL
                        OR stream_id NOT IN (SELECT known_id FROM known))::BIGINT AS untagged
FROM firsts GROUP BY ALL
"""

NEW_MESSAGES_ONLY_SQL = f"""WITH {_EVENTS}
SELECT event_id, min(record_offset) AS record_offset FROM valid
WHERE published_at >= TIMESTAMP '2026-09-05 00:00:00'
  AND event_id NOT IN (SELECT event_id FROM valid
                       WHERE published_at < TIMESTAMP '2026-09-05 00:00:00')
GROUP BY event_id
"""

_RESOLVED = """
resolved AS (
SELECT lookup_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, e.login AS login,
       e.id AS channel_id
FROM (SELECT lookup_id, fetched_at, unnest(data) AS e, generate_subscripts(data, 1) AS pos
      FROM channel_directory)
QUALIFY row_number() OVER (PARTITION BY lookup_id, e.login ORDER BY pos DESC) = 1
)"""

RESOLVED_CHANNELS_SQL = f"""WITH {_RESOLVED}
SELECT * FROM resolved
"""

WATCHED_MESSAGES_SQL = f"""WITH {_EVENTS},{_RESOLVED}
SELECT record_offset, event_id, channel_id, event_time FROM valid
WHERE channel_id IN (SELECT channel_id FROM resolved WHERE channel_id IS NOT NULL)
"""

LIVE_SNAPSHOTS_SQL = f"""WITH {_POLLS}
SELECT poll_id, polled_at, ok, channel_id, live, stream_id, channel_name, started_at
FROM snapshots
"""

NORMALISED_SNAPSHOTS_SQL = f"""WITH {_POLLS}
SELECT poll_id, polled_at, channel_id, stream_id, channel_name, started_at FROM entries
"""

SUCCESSFUL_POLLS_SQL = f"""WITH {_POLLS}
SELECT p.poll_id, p.polled_at, count(e.channel_id)::BIGINT AS live_count
FROM polls p LEFT JOIN entries e USING (poll_id)
WHERE p.ok GROUP BY p.poll_id, p.polled_at
"""

SESSION_TRANSITIONS_SQL = f"""WITH {_TRANSITIONS}
SELECT channel_id, polled_at, previous_stream_id, stream_id FROM transitions
"""

SESSIONS_OPENED_SQL = f"""WITH {_TRANSITIONS}
SELECT * FROM opened
"""

SESSIONS_CLOSED_SQL = f"""WITH {_TRANSITIONS}
SELECT * FROM closed
"""

OPEN_NEW_SESSIONS_SQL = f"""WITH {_TRANSITIONS}
SELECT * FROM new_sessions
"""

CLOSE_SESSIONS_SQL = f"""WITH {_TRANSITIONS}
SELECT * FROM closes
"""

OPEN_SESSIONS_SQL = f"""WITH {_TRANSITIONS}
SELECT * FROM sessions WHERE ended_at IS NULL
"""

SESSION_DURATIONS_SQL = f"""WITH {_TRANSITIONS}
SELECT stream_id, channel_id, started_at, ended_at,
       epoch_us(ended_at) - epoch_us(started_at) AS duration_us
FROM sessions
"""

CHANNEL_LIST_SQL = f"""WITH {_TRANSITIONS}
SELECT DISTINCT channel_name FROM sessions ORDER BY channel_name NULLS FIRST LIMIT 50
"""

SESSION_START_TIMES_SQL = f"""WITH {_TRANSITIONS}
SELECT started_at FROM sessions WHERE channel_name = 'MegaCastCentral'
"""

REOPENED_SESSIONS_SQL = f"""WITH {_TRANSITIONS}
SELECT o.stream_id, (count(*) - 1)::BIGINT AS returns, min(o.polled_at) AS first_open,
       max(o.polled_at) AS last_open, any_value(s.ended_at) AS ended_at
FROM opened o LEFT JOIN sessions s USING (stream_id)
GROUP BY o.stream_id HAVING count(*) > 1
"""

SESSION_BOOTSTRAP_SQL = f"""WITH {_POLLS}
SELECT stream_id, channel_id, channel_name, started_at FROM (
  SELECT * FROM states
  QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY polled_at, poll_id) = 1)
WHERE stream_id IS NOT NULL
"""

SESSION_INTERVALS_SQL = f"""WITH {_INTERVALS}
SELECT * FROM intervals
"""

TAGGED_MESSAGES_SQL = f"""WITH {_EVENTS},{_INTERVALS}
SELECT v.record_offset, v.event_id, v.channel_id, v.event_time, i.stream_id
FROM valid v LEFT JOIN intervals i
  ON i.channel_id = v.channel_id AND i.valid_from <= v.event_time
 AND (i.valid_to IS NULL OR v.event_time < i.valid_to)
"""

TAG_DISAGREEMENTS_SQL = f"""WITH {_EVENTS},{_INTERVALS}
SELECT v.record_offset, v.channel_id, v.event_time, v.stream_id AS carried,
       i.stream_id AS derived
FROM valid v LEFT JOIN intervals i
  ON i.channel_id = v.channel_id AND i.valid_from <= v.event_time
 AND (i.valid_to IS NULL OR v.event_time < i.valid_to)
WHERE v.stream_id IS DISTINCT FROM i.stream_id
"""

POLL_GAPS_SQL = f"""WITH {_POLLS}
SELECT channel_id, gap_start, gap_end, epoch_us(gap_end) - epoch_us(gap_start) AS gap_us
FROM (SELECT channel_id,
             lag(polled_at) OVER (PARTITION BY channel_id ORDER BY polled_at, poll_id)
               AS gap_start,
             polled_at AS gap_end
      FROM snapshots WHERE ok)
WHERE gap_end > gap_start + INTERVAL 5 MINUTE
"""

CHANNEL_RENAMES_SQL = f"""WITH {_POLLS}
SELECT channel_id, first_seen, old_name, new_name FROM (
  SELECT channel_id, polled_at AS first_seen,
         lag(channel_name) OVER w AS old_name, channel_name AS new_name,
         lag(poll_id) OVER w AS prev_poll
  FROM snapshots WHERE live
  WINDOW w AS (PARTITION BY channel_id ORDER BY polled_at, poll_id))
WHERE prev_poll IS NOT NULL AND old_name IS DISTINCT FROM new_name
"""

# Keyed by the name of the query each statement states.
REFERENCE_SQL = {
    "decode_chat_log": DECODED_CHAT_LOG_SQL,
    "parse_chat_events": PARSED_CHAT_EVENTS_SQL,
    "rejected_chat_events": REJECTED_CHAT_EVENTS_SQL,
    "first_write_per_event": FIRST_WRITE_PER_EVENT_SQL,
    "total_messages": TOTAL_MESSAGES_SQL,
    "localize_event_time": LOCALIZED_EVENT_TIME_SQL,
    "messages_per_minute": MESSAGES_PER_MINUTE_SQL,
    "messages_per_five_seconds": MESSAGES_PER_FIVE_SECONDS_SQL,
    "minute_series": MINUTE_SERIES_SQL,
    "five_second_series": FIVE_SECOND_SERIES_SQL,
    "series_in_range": MINUTE_SERIES_SQL,
    "hourly_message_counts": HOURLY_MESSAGE_COUNTS_SQL,
    "split_windows": SPLIT_WINDOWS_SQL,
    "count_reconciliation": COUNT_RECONCILIATION_SQL,
    "repeated_event_ids": REPEATED_EVENT_IDS_SQL,
    "guard_session_ids": GUARDED_SESSION_IDS_SQL,
    "unknown_session_tags": UNKNOWN_SESSION_TAGS_SQL,
    "untagged_message_counts": UNTAGGED_MESSAGE_COUNTS_SQL,
    "new_messages_only": NEW_MESSAGES_ONLY_SQL,
    "resolve_channels": RESOLVED_CHANNELS_SQL,
    "watched_messages": WATCHED_MESSAGES_SQL,
    "live_snapshots": LIVE_SNAPSHOTS_SQL,
    "normalise_snapshots": NORMALISED_SNAPSHOTS_SQL,
    "successful_polls": SUCCESSFUL_POLLS_SQL,
    "session_transitions": SESSION_TRANSITIONS_SQL,
    "sessions_opened": SESSIONS_OPENED_SQL,
    "sessions_closed": SESSIONS_CLOSED_SQL,
    "open_new_sessions": OPEN_NEW_SESSIONS_SQL,
    "close_sessions": CLOSE_SESSIONS_SQL,
    "open_sessions": OPEN_SESSIONS_SQL,
    "session_durations": SESSION_DURATIONS_SQL,
    "channel_list": CHANNEL_LIST_SQL,
    "session_start_times": SESSION_START_TIMES_SQL,
    "reopened_sessions": REOPENED_SESSIONS_SQL,
    "session_bootstrap": SESSION_BOOTSTRAP_SQL,
    "session_intervals": SESSION_INTERVALS_SQL,
    "tag_messages": TAGGED_MESSAGES_SQL,
    "tag_disagreements": TAG_DISAGREEMENTS_SQL,
    "poll_gaps": POLL_GAPS_SQL,
    "channel_renames": CHANNEL_RENAMES_SQL,
}


# Stored messages: first write per event with the session guard.
_MESSAGES = f"""{_KNOWN},
messages AS (
  SELECT event_id, channel_id, channel_name,
         CASE WHEN stream_id IN (SELECT known_id FROM known) THEN stream_id END AS stream_id,
         user_id, username, "text" AS text_message, event_time
  FROM firsts
)"""

_STORED = f"{_EVENTS},{_MESSAGES},{_TRANSITIONS}"


def _stream_minute(ts: str, start: str) -> str:
    return f"floor((epoch_us({ts}) - epoch_us({start})) / 60000000)::BIGINT"


LATEST_MESSAGES_PER_CHANNEL_SQL = f"""WITH {_EVENTS},{_MESSAGES}
SELECT channel_id, rank::INTEGER AS rank, event_id, event_time, text_message FROM (
  SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY event_time DESC, event_id)
              AS rank
  FROM messages)
WHERE rank <= 25
"""

MESSAGES_WITH_SESSIONS_SQL = f"""WITH {_STORED}
SELECT m.event_id, m.stream_id, s.channel_name, s.started_at, m.event_time
FROM messages m JOIN sessions s ON s.stream_id = m.stream_id
"""

SESSION_ACTIVITY_CURVE_SQL = f"""WITH {_STORED}
SELECT s.channel_name, s.started_at AS start_time,
       {_stream_minute("m.event_time", "s.started_at")} AS stream_minute,
       count(*)::BIGINT AS message_count
FROM messages m JOIN sessions s ON s.stream_id = m.stream_id
WHERE s.channel_name = 'MegaCastCentral'
GROUP BY s.stream_id, s.channel_name, s.started_at, stream_minute
ORDER BY stream_minute, start_time
"""

PEAK_SESSION_MINUTE_SQL = f"""WITH {_STORED},
curve AS (
  SELECT s.stream_id, s.channel_name,
         {_stream_minute("m.event_time", "s.started_at")} AS stream_minute,
         count(*)::BIGINT AS message_count
  FROM messages m JOIN sessions s ON s.stream_id = m.stream_id
  GROUP BY ALL
)
SELECT stream_id, channel_name, stream_minute, message_count FROM curve
QUALIFY row_number() OVER (PARTITION BY stream_id
                           ORDER BY message_count DESC, stream_minute) = 1
"""

SESSION_MESSAGE_TOTALS_SQL = f"""WITH {_STORED}
SELECT s.stream_id, s.channel_id, s.channel_name, s.started_at, s.ended_at,
       count(m.event_id)::BIGINT AS message_count
FROM sessions s LEFT JOIN messages m ON m.stream_id = s.stream_id
GROUP BY ALL
"""

STALE_TAGGED_MESSAGES_SQL = f"""WITH {_STORED}
SELECT m.event_id, m.stream_id, m.event_time, s.started_at, s.ended_at,
       CASE WHEN m.event_time < s.started_at THEN 'before_start' ELSE 'after_end' END AS side
FROM messages m JOIN sessions s ON s.stream_id = m.stream_id
WHERE m.event_time < s.started_at OR (s.ended_at IS NOT NULL AND m.event_time >= s.ended_at)
"""

SESSIONS_LEFT_OPEN_SQL = f"""WITH {_TRANSITIONS},
latest AS (
  SELECT channel_id, live, stream_id FROM snapshots WHERE ok
  QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY polled_at DESC, poll_id DESC) = 1
),
seen AS (
  SELECT channel_id, stream_id, max(polled_at) AS last_seen
  FROM snapshots WHERE ok AND live GROUP BY ALL
)
SELECT o.stream_id, o.channel_id, o.started_at, seen.last_seen
FROM sessions o
LEFT JOIN latest l ON l.channel_id = o.channel_id
LEFT JOIN seen ON seen.channel_id = o.channel_id AND seen.stream_id = o.stream_id
WHERE o.ended_at IS NULL AND NOT coalesce(l.live AND l.stream_id = o.stream_id, false)
"""


def _replay(size_micros: int, delay: str) -> str:
    """Valid records with their hourly batch, the batch's cut and window."""
    return f"""{_EVENTS},
hours AS (
  SELECT date_trunc('hour', published_at) AS hour, max(event_time) AS hour_max
  FROM valid GROUP BY ALL
),
running AS (
  SELECT hour, (row_number() OVER (ORDER BY hour) - 1)::BIGINT AS batch,
         max(hour_max) OVER (ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS seen
  FROM hours
),
cuts AS (
  SELECT hour, batch, lag(seen, 2) OVER (ORDER BY hour) - INTERVAL {delay} AS watermark
  FROM running
),
replayed AS (
  SELECT v.*, c.batch, c.watermark,
         make_timestamp(floor(epoch_us(v.event_time) / {size_micros})::BIGINT * {size_micros})
           AS start_window,
         make_timestamp(floor(epoch_us(v.event_time) / {size_micros})::BIGINT * {size_micros}
                        + {size_micros}) AS end_window
  FROM valid v JOIN cuts c ON c.hour = date_trunc('hour', v.published_at)
)"""


LATE_ROWS_DROPPED_SQL = f"""WITH {_replay(_MINUTE, "2 MINUTE")}
SELECT record_offset, event_time, batch, watermark FROM replayed
WHERE end_window <= watermark
"""

CONSOLE_MINUTE_CHANGES_SQL = f"""WITH {_replay(_MINUTE, "2 MINUTE")},
per_batch AS (
  SELECT batch, channel_id, channel_name, stream_id, start_window, end_window,
         count(*) AS delta
  FROM replayed WHERE watermark IS NULL OR end_window > watermark
  GROUP BY ALL
)
SELECT batch, channel_id, channel_name, stream_id, start_window, end_window,
       sum(delta) OVER (PARTITION BY channel_id, channel_name, stream_id, start_window
                        ORDER BY batch ROWS UNBOUNDED PRECEDING)::BIGINT AS message_count
FROM per_batch
"""

_FRAME_PATHS = [
    ("message_type", "metadata.message_type"),
    ("subscription_type", "metadata.subscription_type"),
    ("message_timestamp", "metadata.message_timestamp"),
    ("message_id", "payload.event.message_id"),
    ("broadcaster_user_id", "payload.event.broadcaster_user_id"),
    ("broadcaster_user_name", "payload.event.broadcaster_user_name"),
    ("chatter_user_id", "payload.event.chatter_user_id"),
    ("chatter_user_name", "payload.event.chatter_user_name"),
    ("message_text", "payload.event.message.text"),
]

_FRAMES = """
frames AS (
  SELECT frame_id, received_at AT TIME ZONE 'UTC' AS received_at, frame,
    """ + ",\n    ".join(
        f"CASE WHEN is_object THEN json_extract_string(frame, '$.{path}') END AS {name}"
        for name, path in _FRAME_PATHS) + """
  FROM (SELECT *, coalesce(CASE WHEN json_valid(frame) THEN json_type(frame) = 'OBJECT' END,
                           false) AS is_object
        FROM chat_frames)
),
chat_frames_only AS (
  SELECT * FROM frames
  WHERE message_type = 'notification' AND subscription_type = 'channel.chat.message'
)"""

PARSED_FRAMES_SQL = f"""WITH {_FRAMES}
SELECT frame_id, {", ".join(name for name, _ in _FRAME_PATHS)} FROM frames
"""

ROUTED_FRAMES_SQL = f"""WITH {_FRAMES}
SELECT frame_id, received_at, frame FROM chat_frames_only
"""

FLATTENED_CHAT_FRAMES_SQL = f"""WITH {_FRAMES}
SELECT frame_id, message_id AS event_id, broadcaster_user_id AS channel_id,
       broadcaster_user_name AS channel_name, NULL::VARCHAR AS stream_id,
       chatter_user_id AS user_id, chatter_user_name AS username, message_text AS "text",
       message_timestamp AS "timestamp", {_utc_time("message_timestamp")} AS event_time
FROM chat_frames_only
"""

REFERENCE_SQL.update({
    "latest_messages_per_channel": LATEST_MESSAGES_PER_CHANNEL_SQL,
    "messages_with_sessions": MESSAGES_WITH_SESSIONS_SQL,
    "session_activity_curve": SESSION_ACTIVITY_CURVE_SQL,
    "peak_session_minute": PEAK_SESSION_MINUTE_SQL,
    "session_message_totals": SESSION_MESSAGE_TOTALS_SQL,
    "stale_tagged_messages": STALE_TAGGED_MESSAGES_SQL,
    "sessions_left_open": SESSIONS_LEFT_OPEN_SQL,
    "late_rows_dropped": LATE_ROWS_DROPPED_SQL,
    "console_minute_changes": CONSOLE_MINUTE_CHANGES_SQL,
    "parse_frames": PARSED_FRAMES_SQL,
    "route_frames": ROUTED_FRAMES_SQL,
    "flatten_chat_frames": FLATTENED_CHAT_FRAMES_SQL,
})

SESSION_TABLE_SQL = f"""WITH {_TRANSITIONS}
SELECT * FROM sessions
"""

LANDED_CHAT_LOG_SQL = """
SELECT record_offset, topic_partition, published_at AT TIME ZONE 'UTC' AS published_at, value,
       CAST(published_at AT TIME ZONE 'UTC' AS DATE) AS publish_date
FROM chat_log
"""

COLLECTED_FRAMES_SQL = f"""WITH {_FRAMES},{_INTERVALS}
SELECT f.frame_id, f.message_id AS event_id, f.broadcaster_user_id AS channel_id,
       f.broadcaster_user_name AS channel_name, i.stream_id,
       f.chatter_user_id AS user_id, f.chatter_user_name AS username,
       f.message_text AS "text", f.message_timestamp AS "timestamp"
FROM chat_frames_only f LEFT JOIN intervals i
  ON i.channel_id = f.broadcaster_user_id
 AND i.valid_from <= {_utc_time("f.message_timestamp")}
 AND (i.valid_to IS NULL OR {_utc_time("f.message_timestamp")} < i.valid_to)
"""

REFERENCE_SQL.update({
    "session_tracking_job": SESSION_TABLE_SQL,
    "land_chat_log": LANDED_CHAT_LOG_SQL,
    "frame_collector_job": COLLECTED_FRAMES_SQL,
})

REJECTS_BY_REASON_SQL = f"""WITH {_EVENTS}
SELECT date_trunc('hour', published_at) AS hour_start,
       CASE WHEN NOT is_object THEN 'unparsed'
            WHEN event_id IS NULL THEN 'no_event_id'
            WHEN channel_id IS NULL THEN 'no_channel_id'
            ELSE 'no_event_time' END AS reason,
       count(*)::BIGINT AS records
FROM events
WHERE event_id IS NULL OR channel_id IS NULL OR event_time IS NULL
GROUP BY ALL
"""

SESSION_CHATTERS_SQL = f"""WITH {_STORED}
SELECT s.stream_id, s.channel_id, s.channel_name,
       count(DISTINCT m.user_id)::BIGINT AS chatters, count(m.event_id)::BIGINT AS messages
FROM sessions s LEFT JOIN messages m ON m.stream_id = s.stream_id
GROUP BY ALL
"""

REFERENCE_SQL.update({
    "rejects_by_reason": REJECTS_BY_REASON_SQL,
    "session_chatters": SESSION_CHATTERS_SQL,
})

UNRESOLVED_LOGINS_SQL = """
SELECT lookup_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, (pos - 1)::INTEGER AS position,
       login
FROM (SELECT lookup_id, fetched_at, data, unnest(string_split(logins, ',')) AS login,
             generate_subscripts(string_split(logins, ','), 1) AS pos
      FROM channel_directory)
WHERE NOT coalesce(list_contains(list_transform(data, lambda e: e.login), lower(login)), false)
"""

REFERENCE_SQL["unresolved_logins"] = UNRESOLVED_LOGINS_SQL

SESSION_ACTIVITY_IN_RANGE_SQL = SESSION_ACTIVITY_CURVE_SQL.replace(
    "GROUP BY s.stream_id",
    "AND s.started_at BETWEEN TIMESTAMP '2026-09-04' AND TIMESTAMP '2026-09-05'\nGROUP BY s.stream_id")

RETURNING_CHATTERS_SQL = f"""WITH {_STORED},
chatters AS (
  SELECT DISTINCT s.stream_id, s.channel_id, s.started_at, m.user_id
  FROM messages m JOIN sessions s ON s.stream_id = m.stream_id WHERE m.user_id IS NOT NULL
)
SELECT c.stream_id, c.channel_id, c.started_at, count(*)::BIGINT AS chatters,
       count(*) FILTER (EXISTS (
         SELECT 1 FROM chatters e
         WHERE e.channel_id = c.channel_id AND e.user_id = c.user_id
           AND (coalesce(e.started_at, '-infinity'::TIMESTAMP), e.stream_id)
             < (coalesce(c.started_at, '-infinity'::TIMESTAMP), c.stream_id)))::BIGINT AS returning_chatters
FROM chatters c GROUP BY ALL
"""

AUDIENCE_OVERLAP_SQL = f"""WITH {_EVENTS}
SELECT channel_id, count(DISTINCT user_id)::BIGINT AS chatters,
       count(DISTINCT user_id) FILTER (user_id IN (
         SELECT user_id FROM firsts WHERE channel_id = '7000007' AND user_id IS NOT NULL))::BIGINT AS shared_chatters
FROM firsts WHERE channel_id <> '7000007'
GROUP BY ALL HAVING shared_chatters > 0
"""

CHAT_SPIKES_SQL = f"""WITH {_EVENTS},
windows AS (
  SELECT channel_id, floor(epoch_us(event_time) / {_FIVE_SECONDS})::BIGINT AS place, count(*) AS n
  FROM firsts GROUP BY ALL
),
compared AS (
  SELECT w.channel_id, w.place, w.n, coalesce(sum(b.n), 0) AS baseline
  FROM windows w LEFT JOIN windows b
    ON b.channel_id = w.channel_id AND b.place BETWEEN w.place - 60 AND w.place - 1
  GROUP BY ALL
)
SELECT channel_id, make_timestamp(place * {_FIVE_SECONDS}) AS start_window,
       n::BIGINT AS message_count, baseline::BIGINT AS baseline_count
FROM compared WHERE n >= 3 AND 60 * n >= 5 * baseline
"""

TOP_WORDS_PER_HOUR_SQL = f"""WITH {_EVENTS},
words AS (
  SELECT channel_id, date_trunc('hour', event_time) AS hour, user_id,
         unnest(regexp_extract_all("text", '[^ \\t\\n\\r]+')) AS word
  FROM firsts WHERE user_id IS NOT NULL
),
used AS (
  SELECT channel_id, hour, word, count(DISTINCT user_id)::BIGINT AS chatters FROM words GROUP BY ALL
)
SELECT channel_id, hour,
       row_number() OVER (PARTITION BY channel_id, hour ORDER BY chatters DESC, word)::INTEGER AS rank,
       word, chatters
FROM used QUALIFY rank <= 10
"""

REFERENCE_SQL.update({
    "session_activity_in_range": SESSION_ACTIVITY_IN_RANGE_SQL,
    "returning_chatters": RETURNING_CHATTERS_SQL,
    "audience_overlap": AUDIENCE_OVERLAP_SQL,
    "chat_spikes": CHAT_SPIKES_SQL,
    "top_words_per_hour": TOP_WORDS_PER_HOUR_SQL,
})
