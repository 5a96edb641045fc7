"""Each batch query against its reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from chatpulse.plans import batch, streams
from chatpulse.plans.reference_sql import REFERENCE_SQL

TABLES = ["chat_log", "chat_frames", "status_polls", "channel_directory", "session_store"]
ORDERED = {"minute_series": ["time"], "five_second_series": ["time"],
           "series_in_range": ["time"], "channel_list": ["channel_name"],
           "session_activity_curve": ["stream_minute", "start_time"],
           "session_activity_in_range": ["stream_minute", "start_time"]}


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is not None, str(type(v)), v if v is not None else 0) for v in row)


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, odd_dir, small_dir):
    return odd_dir if request.param == "odd" else small_dir


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, folder, duck, name):
    df = getattr(batch, name, None) or getattr(streams, name)
    df = df(spark, folder)
    cur = duck.execute(REFERENCE_SQL[name])
    want_cols = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert df.columns == want_cols
    got = df.collect()
    assert _rows(got) == _rows(want)
    if name in ORDERED:
        cols = [df.columns.index(c) for c in ORDERED[name]]
        keys = [_key(tuple(r[c] for c in cols)) for r in got]
        assert keys == sorted(keys)
