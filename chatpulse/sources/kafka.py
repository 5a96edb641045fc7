"""The chat topic read from Kafka, in the chat-log columns.

Needs the Spark Kafka connector on the classpath.  Records carry no key;
``record_offset`` is the offset within ``topic_partition``, so "first
delivery" is ordered within a partition.  ``maxOffsetsPerTrigger`` bounds
each micro-batch, which bounds what the sinks broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_chat_log(spark: SparkSession, servers: str, topic: str,
                   starting_offsets: str = "earliest",
                   max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream the chat topic as ``record_offset, topic_partition, published_at, value``."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger is not None:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        F.col("offset").alias("record_offset"),
        F.col("partition").alias("topic_partition"),
        F.col("timestamp").alias("published_at"),
        "value")
