"""The console job prints whole rows, read from the output of a process of its own."""

from __future__ import annotations

import json
import subprocess
import sys
import tempfile

# The channel name is made up; it is longer than the 20 characters that a truncated table shows.
NAME = "a channel with quite a long display name"

SCRIPT = """
import datetime, json, sys
from chatpulse import schemas
from chatpulse.config import build_session
from chatpulse.sources import stream_table
from chatpulse.streaming import jobs

root, value = sys.argv[1], sys.argv[2].encode()
spark = build_session("local[2]", shuffle_partitions=2, extra={"spark.checkpoint.dir": root + "/shared"})
rows = [(n, 0, datetime.datetime(2026, 9, 4), value) for n in range(3)]
spark.createDataFrame(rows, schemas.CHAT_LOG).write.parquet(root + "/log")
query = jobs.start_console_counts(stream_table(spark, root + "/log", "chat_log"), every="1 second")
query.processAllAvailable()
query.stop()
assert query.exception() is None and not query.isActive
spark.stop()
"""


def test_console_prints_whole_rows():
    event = json.dumps({"event_id": "e", "channel_id": "c", "channel_name": NAME, "timestamp": "2026-09-04T09:00:30Z"})
    done = subprocess.run([sys.executable, "-c", SCRIPT, tempfile.mkdtemp(prefix="console-"), event],
                          capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    row = next(line for line in done.stdout.splitlines() if NAME in line)
    assert [cell.strip() for cell in row.strip("|").split("|")] == [
        "c", NAME, "NULL", "2026-09-04 09:00:00", "2026-09-04 09:01:00", "3"]
