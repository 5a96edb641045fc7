"""Batch and stream readers for the landed input tables.

A folder of inputs holds one Parquet table per name (``chat_log.parquet``,
``status_polls.parquet``, ...).  Readers declare the schema, so nothing is
inferred and column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatpulse import schemas

TABLE_SCHEMAS = {
    "chat_log": schemas.CHAT_LOG,
    "chat_topic": schemas.CHAT_TOPIC,
    "chat_frames": schemas.CHAT_FRAMES,
    "status_polls": schemas.STATUS_POLLS,
    "status_pages": schemas.STATUS_PAGES,
    "session_store": schemas.SESSION_STORE,
}


def table_path(folder: str, name: str) -> str:
    """Where a named table of ``folder`` is stored."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table of ``folder`` as a batch DataFrame."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read landed Parquet files of one table as a file stream.

    ``path`` is a folder or a glob of files; new files are picked up in
    modification order.  Tests and backfills pair this with an
    ``availableNow`` trigger.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
