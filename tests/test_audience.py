"""Audience reports against plain loops over the stored messages."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from chatpulse.operators import audience
from chatpulse.plans import batch
from chatpulse.plans.inputs import ChatInputs


@pytest.fixture(params=["odd", "small"])
def folder(request, odd_dir, small_dir):
    return odd_dir if request.param == "odd" else small_dir


@pytest.mark.parametrize("minutes", [30, 600])
def test_audience_moves(spark, folder, minutes):
    t = ChatInputs(spark, folder)
    messages = t.chat_messages.collect()
    chatters, written = defaultdict(set), defaultdict(list)
    for m in messages:
        if m.user_id is not None:
            chatters[m.stream_id].add(m.user_id)
            written[m.user_id].append((m.event_time, m.event_id, m.channel_id))
    want = defaultdict(int)
    for s in t.stream_sessions.collect():
        for user in chatters[s.stream_id] if s.ended_at else ():
            later = [w for w in written[user] if w[0] >= s.ended_at and w[2] != s.channel_id]
            if later and min(later)[0] < s.ended_at + dt.timedelta(minutes=minutes):
                want[s.stream_id, s.channel_id, min(later)[2], len(chatters[s.stream_id])] += 1
    got = batch.audience_moves(spark, folder, minutes).collect()
    assert {(r.stream_id, r.channel_id, r.next_channel_id, r.chatters): r.moved_chatters for r in got} == want


@pytest.mark.parametrize("gap,least", [(300, 3), (7200, 2)])
def test_copied_message_waves(spark, folder, gap, least):
    posted = defaultdict(list)
    for m in ChatInputs(spark, folder).first_writes.collect():
        if m.user_id is not None and m.text is not None and m.text.strip(" \t\n\r"):
            posted[m.channel_id, m.text].append((m.event_time, m.user_id))
    want = set()
    for (channel, text), rows in posted.items():
        wave = []
        for row in [*sorted(rows), None]:
            if wave and (row is None or row[0] - wave[-1][0] > dt.timedelta(seconds=gap)):
                users = len({u for _, u in wave})
                if users >= least:
                    want.add((channel, text, wave[0][0], wave[-1][0], len(wave), users))
                wave = []
            wave.append(row)
    got = batch.copied_message_waves(spark, folder, gap, least).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_a_move_passes_over_messages_at_home(spark):
    def at(minute):
        return dt.datetime(2026, 9, 4, 9, minute)

    # Made-up messages: (session, user, minute, event, channel).
    rows = [("s", "u", 1, "a", "home"), ("s", "v", 2, "b", "home"), ("s", "w", 3, "c", "home"),
            (None, "u", 20, "e", "home"), (None, "u", 20, "f", "y"), (None, "u", 21, "g", "x"),  # at the very end
            (None, "v", 25, "h", "home"), (None, "v", 31, "i", "home"), (None, "v", 49, "j", "x"),
            (None, "w", 50, "k", "x")]                                                           # too late
    messages = spark.createDataFrame([(s, u, at(m), e, c) for s, u, m, e, c in rows],
                                     "stream_id string, user_id string, event_time timestamp, event_id string, channel_id string")
    ended = spark.createDataFrame([("s", "home", at(20))], "stream_id string, channel_id string, ended_at timestamp")
    got = audience.audience_moves(messages, ended).collect()
    assert sorted(map(tuple, got)) == [("s", "home", "x", 1, 3), ("s", "home", "y", 1, 3)]
