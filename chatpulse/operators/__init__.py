"""DataFrame operators of the chat analytics service.

* ``ingest``    - chat-log decode, lenient parse, rejects, encode.
* ``frames``    - notification frames: decode, route, flatten.
* ``directory`` - login to channel-id resolution, watch list.
* ``store``     - write rules: first write, session-id guard, upserts.
* ``rollups``   - windowed counts, hourly rollup, chart series.
* ``polls``     - per-channel snapshots of live-status polls.
* ``sessions``  - transitions, intervals, session table, as-of tagging.
* ``replay``    - watermark behaviour over hourly micro-batches.
* ``dashboard`` - the dashboard's read queries.
* ``audience``  - chatters, spikes and top words.
* ``analysis``  - data-quality and session reports.
"""
