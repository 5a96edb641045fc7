"""Readers for the landed input tables, file streams and Kafka."""

from chatpulse.sources.kafka import kafka_chat_log
from chatpulse.sources.tables import TABLE_SCHEMAS, read_table, stream_table, table_path

__all__ = ["TABLE_SCHEMAS", "kafka_chat_log", "read_table", "stream_table", "table_path"]
