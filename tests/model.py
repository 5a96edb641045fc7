"""A plain-Python model of the service's rules, used as a brute-force oracle.

It reads the same Parquet tables with pyarrow and applies each rule row by
row, the simplest way that can be checked by eye.  Tests compare the Spark
operators with it on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pyarrow.parquet as pq

FIELDS = ["event_id", "channel_id", "channel_name", "stream_id", "user_id",
          "username", "text", "timestamp"]

UTC = dt.timezone.utc
_ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?"
                  r"(Z|[+-]\d{2}:\d{2})?$")


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def iso(text):
    """ISO-8601 text to an aware UTC datetime, None when unreadable."""
    if not isinstance(text, str):
        return None
    m = _ISO.match(text.strip())
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    micros = int((frac or "0")[:6].ljust(6, "0"))
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros)
    except ValueError:
        return None
    if zone in (None, "Z"):
        return t.replace(tzinfo=UTC)
    sign = 1 if zone[0] == "+" else -1
    off = dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return (t - sign * off).replace(tzinfo=UTC)


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"))


def parse(value):
    """The eight fields, event_time and whether the value was an object."""
    empty = {f: None for f in FIELDS}
    if value is None:
        return {**empty, "event_time": None, "is_object": False}
    try:
        obj = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        obj = None
    if not isinstance(obj, dict):
        return {**empty, "event_time": None, "is_object": False}
    out = {f: _as_text(obj.get(f)) for f in FIELDS}
    out["event_time"] = iso(out["timestamp"])
    out["is_object"] = True
    return out


def parsed_log(folder: str) -> list[dict]:
    out = []
    for r in rows(folder, "chat_log"):
        out.append({**r, **parse(r["value"])})
    return out


def valid(records):
    return [r for r in records if r["event_id"] is not None and r["channel_id"] is not None
            and r["event_time"] is not None]


def first_writes(records):
    best = {}
    for r in valid(records):
        k = r["event_id"]
        if k not in best or r["record_offset"] < best[k]["record_offset"]:
            best[k] = r
    return best


def known_sessions(folder):
    ids = {r["stream_id"] for r in rows(folder, "session_store") if r["stream_id"] is not None}
    for p in rows(folder, "status_polls"):
        if p["ok"]:
            for e in p["data"] or []:
                if e["id"] is not None:
                    ids.add(e["id"])
    return ids


def window_counts(records, size_s):
    counts = defaultdict(int)
    for r in valid(records):
        t = r["event_time"]
        micros = int(t.timestamp()) * 1_000_000 + t.microsecond
        start = (micros // (size_s * 1_000_000)) * size_s * 1_000_000
        counts[(r["channel_id"], r["channel_name"], r["stream_id"], start)] += 1
    return counts


def poll_states(folder):
    """Per channel, ordered (polled_at, poll_id, state) of successful polls.

    A state is None (offline) or (stream_id, user_name, started_at text).
    """
    return poll_states_of(rows(folder, "status_polls"))


def poll_states_of(polls):
    seen = set()
    per_channel = defaultdict(list)
    for p in polls:
        if not p["ok"] or p["poll_id"] in seen:
            continue
        seen.add(p["poll_id"])
        data = p["data"] or []
        covered = set(c for c in (p["requested"] or []) if c is not None)
        covered |= {e["user_id"] for e in data if e["user_id"] is not None}
        for c in covered:
            last = None
            for e in data:
                if e["user_id"] == c:
                    last = e
            state = None if last is None else (last["id"], last["user_name"], last["started_at"])
            per_channel[c].append((p["polled_at"], p["poll_id"], state))
    for c in per_channel:
        per_channel[c].sort(key=lambda x: (x[0], x[1]))
    return per_channel


def session_table(folder):
    """The session table after applying every poll transition in order."""
    return session_table_of(rows(folder, "status_polls"), rows(folder, "session_store"))


def session_table_of(polls, stored):
    store = {r["stream_id"]: dict(r) for r in stored}
    latest = {}
    for r in store.values():
        c = r["channel_id"]
        if c not in latest or (r["started_at"], ) > (latest[c]["started_at"], ) or (
                r["started_at"] == latest[c]["started_at"] and r["stream_id"] < latest[c]["stream_id"]):
            latest[c] = r
    table = {k: dict(v) for k, v in store.items()}
    transitions = []
    for c, seq in poll_states_of(polls).items():
        init = latest.get(c)
        state = init["stream_id"] if init is not None and init["ended_at"] is None else None
        for polled_at, _pid, st in seq:
            sid = None if st is None else st[0]
            if sid != state:
                transitions.append((c, polled_at, state, sid))
                if sid is not None and sid not in table:
                    table[sid] = {"stream_id": sid, "channel_id": c, "channel_name": st[1],
                                  "started_at": iso(st[2]), "ended_at": None}
                if state is not None and table[state]["ended_at"] is None:
                    table[state]["ended_at"] = polled_at
            state = sid
    return table, transitions


def intervals(folder):
    out = []
    for c, seq in poll_states(folder).items():
        runs = []
        prev = object()
        for polled_at, _pid, st in seq:
            sid = None if st is None else st[0]
            if sid != prev:
                runs.append([sid, polled_at, None])
                if len(runs) > 1:
                    runs[-2][2] = polled_at
            prev = sid
        for sid, a, b in runs:
            if sid is not None:
                out.append((c, sid, a, b))
    return out


def tag(records, ivs):
    by_channel = defaultdict(list)
    for c, sid, a, b in ivs:
        by_channel[c].append((a, b, sid))
    out = {}
    for r in valid(records):
        hit = None
        for a, b, sid in by_channel.get(r["channel_id"], []):
            if a <= r["event_time"] and (b is None or r["event_time"] < b):
                hit = sid
        out[r["record_offset"]] = hit
    return out
