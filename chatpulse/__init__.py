"""chatpulse: live-broadcast chat analytics on Spark.

The library turns raw chat-log records, chat-socket notification frames and
live-status polls into the serving tables of a chat dashboard (stored
messages, one-minute and five-second activity counts, broadcast sessions)
and answers the dashboard's queries over them.  Every operator is a
``DataFrame -> DataFrame`` function planned by Catalyst, so the same code
serves batch rebuilds and Structured Streaming micro-batches.

Sub-packages:

* ``sources``   - readers for the landed tables, file streams and Kafka.
* ``functions`` - column expressions (JSON, timestamps, windows, buckets).
* ``operators`` - the data transformations: ingest, frames, rollups, polls,
  sessions, store merges, replay of micro-batches, dashboard queries.
* ``streaming`` - the streaming jobs with their idempotent sinks.
* ``plans``     - end-to-end queries over a folder of input tables.
"""

__all__ = ["config", "schemas"]
