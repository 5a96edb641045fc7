"""Random poll histories: the transitions and the plain model must agree."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chatpulse import schemas
from chatpulse.operators import sessions as S
from tests import model

T0 = dt.datetime(2026, 9, 4, 12, 0)
CHANNELS = ["a", "b", "c"]
SESSIONS = ["s1", "s2", "s3", "s4"]


@st.composite
def histories(draw):
    """Made-up polls: ok or failed, random live lists (repeats and doubles
    included), repeated rows, and a stored table with open and closed rows."""
    n = draw(st.integers(1, 12))
    minutes = sorted(draw(st.lists(st.integers(0, 40), min_size=n, max_size=n, unique=True)))
    polls = []
    for pid, minute in enumerate(minutes, start=1):
        ok = draw(st.booleans()) or draw(st.booleans())
        requested = draw(st.lists(st.sampled_from(CHANNELS), unique=True, max_size=3))
        entries = [{"id": draw(st.sampled_from(SESSIONS)), "user_id": draw(st.sampled_from(CHANNELS)),
                    "user_name": draw(st.sampled_from(["N", "n"])),
                    "started_at": "2026-09-04T11:00:00Z"}
                   for _ in range(draw(st.integers(0, 3)))] if ok else None
        row = {"poll_id": pid, "polled_at": T0 + dt.timedelta(minutes=minute), "ok": ok,
               "requested": requested, "data": entries}
        polls.append(row)
        if draw(st.integers(0, 5)) == 0:
            polls.append(dict(row))
    stored = []
    for sid in draw(st.lists(st.sampled_from(["s0", "s1", "s9"]), unique=True)):
        closed = draw(st.booleans())
        stored.append({"stream_id": sid, "channel_id": draw(st.sampled_from(CHANNELS)),
                       "channel_name": "N", "started_at": T0 - dt.timedelta(hours=2),
                       "ended_at": T0 - dt.timedelta(hours=1) if closed else None})
    return polls, stored


def _model_transitions(polls, stored):
    _table, transitions = model.session_table_of(polls, stored)
    return sorted((c, t, p, s) for c, t, p, s in transitions)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(histories())
def test_batch_transitions_match_model(spark, history):
    polls, stored = history
    poll_df = spark.createDataFrame(polls, schemas.STATUS_POLLS)
    store_df = spark.createDataFrame(stored, schemas.SESSION_STORE)
    got = sorted(tuple(r) for r in S.session_transitions(poll_df, store_df)
                 .select("channel_id", "polled_at", "previous_stream_id", "stream_id").collect())
    assert got == _model_transitions(polls, stored)
