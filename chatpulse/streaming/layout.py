"""Folder layout of the serving tables written by the streaming jobs.

Plain Parquet has no ``MERGE``, and a job must not rewrite files it is
reading.  Each sink therefore writes every micro-batch attempt to a new
folder, ``<table>/batch_id=<n>/attempt=<id>``, and then appends one row to the
table's commit log, ``<table>.commits``.  Readers keep one committed attempt
per batch, so an attempt cut short by a failure is never read, and a batch
replayed after a restart finds its commit and writes nothing.  Nothing is ever
deleted.

``batch_id`` numbers a table's commits in order.  A commit also names the
streaming query and that query's own batch number.  A query started with a new
checkpoint is another query, so its batches are written though they count from
0 again, and the table's key rule settles what they repeat.

Tables may share a commit log.  One row then commits a batch of all of them, so
readers that read the log once see all tables as of the same batch.

The table is the union of its committed batches, resolved on read by its
key rule (first write, last total, session log).  Compaction writes the
resolved rows to a new folder, ``<table>.compacted/<id>``, and then names it in
the table's version log, ``<table>.versions``, with the last batch it holds.
That one row switches readers to the new folder and the batches after it.  A
compaction cut short leaves a folder that no version names.  Per-batch folders
written by other tools (``<table>/batch_id=<n>`` with no commit log) are read as
they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"

COMMITS = T.StructType([
    T.StructField(BATCH_COLUMN, T.LongType()),
    T.StructField(ATTEMPT_COLUMN, T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("query_batch", T.LongType()),
])

VERSIONS = T.StructType([
    T.StructField("folder", T.StringType()),
    T.StructField("upto", T.LongType()),
])

# Spark names the running query here while it calls a foreachBatch function.
QUERY_PROPERTY = "sql.streaming.queryId"


def commit_log_path(table_path: str) -> str:
    """Where a table's commit log lives, beside the table folder."""
    return f"{table_path.rstrip('/')}.commits"


def _missing(err: AnalysisException) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "does not exist" in text


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if not _missing(err):
            raise
        return None


def committed_attempts(spark: SparkSession, log_path: str) -> DataFrame | None:
    """One committed attempt per batch and the query that wrote it; None without a log."""
    log = _read_or_none(spark, log_path, COMMITS)
    if log is None:
        return None
    return (log.groupBy(BATCH_COLUMN).agg(F.min(F.struct(ATTEMPT_COLUMN, "query")).alias("first"))
            .select(BATCH_COLUMN, f"first.{ATTEMPT_COLUMN}", "first.query"))


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Write one micro-batch of a table once: a new attempt folder, then its commit."""
    write_tables({table_path: df}, commit_log_path(table_path), batch_id)


def write_tables(tables: Mapping[str, DataFrame], log_path: str, batch_id: int,
                 before_commit: Callable[[int], None] | None = None) -> None:
    """Write one micro-batch of several tables, then one commit for all.

    ``tables`` maps table paths to rows.  ``batch_id`` is the running query's own
    number.  A batch that this query has committed (a replay after a restart)
    writes nothing.  Spark's commit protocol makes the attempt folders complete
    before the commit row is appended; ``before_commit`` runs between the two.
    """
    spark = next(iter(tables.values())).sparkSession
    query = spark.sparkContext.getLocalProperty(QUERY_PROPERTY) or ""
    number = 0
    log = _read_or_none(spark, log_path, COMMITS)
    if log is not None:
        mine = (F.col("query") == query) & (F.col("query_batch") == int(batch_id))
        last, done = log.agg(F.max(BATCH_COLUMN), F.coalesce(F.bool_or(mine), F.lit(False))).first()
        if done:
            return
        number = 0 if last is None else last + 1
    _write_and_commit(tables, log_path, number, query, int(batch_id), before_commit)


def append_tables(tables: Mapping[str, DataFrame], log_path: str, query: str) -> None:
    """Write rows of several tables outside a stream, as a further batch of the run named ``query``."""
    log = _read_or_none(next(iter(tables.values())).sparkSession, log_path, COMMITS)
    last = None if log is None else log.agg(F.max(BATCH_COLUMN)).first()[0]
    number = 0 if last is None else last + 1
    _write_and_commit(tables, log_path, number, query, number)


def _write_and_commit(tables: Mapping[str, DataFrame], log_path: str, number: int, query: str, query_batch: int,
                      before_commit: Callable[[int], None] | None = None) -> None:
    spark = next(iter(tables.values())).sparkSession
    attempt = uuid.uuid4().hex
    for table_path, rows in tables.items():
        rows.write.parquet(f"{table_path.rstrip('/')}/{BATCH_COLUMN}={number}/{ATTEMPT_COLUMN}={attempt}")
    if before_commit is not None:
        before_commit(query_batch)
    (spark.createDataFrame([(number, attempt, query, query_batch)], COMMITS)
     .write.mode("append").parquet(log_path))


def read_batches(spark: SparkSession, table_path: str, schema: T.StructType,
                 commits: DataFrame | None = None, after: int | None = None, with_query: bool = False) -> DataFrame:
    """Every committed batch of a table, with its ``batch_id`` column.

    ``schema`` lists the data columns; a table with no batch yet reads as an
    empty DataFrame of that schema.  ``commits`` are the committed attempts, by
    default those of the table's own log; with ``after`` only later batches are
    read, and ``with_query`` adds the id of the query that wrote each.  The commit
    log is one row per batch, so the join that keeps committed attempts is normally
    a broadcast.
    """
    names = [f.name for f in schema.fields] + [BATCH_COLUMN] + ["query"] * with_query
    full = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    if commits is None:
        commits = committed_attempts(spark, commit_log_path(table_path))
    if commits is None:
        rows = _read_or_none(spark, table_path, full)
        rows = (rows if rows is not None else spark.createDataFrame([], full)).withColumn("query", F.lit(""))
    else:
        with_attempt = T.StructType(full.fields + [T.StructField(ATTEMPT_COLUMN, T.StringType())])
        rows = _read_or_none(spark, table_path, with_attempt)
        rows = rows if rows is not None else spark.createDataFrame([], with_attempt)
        rows = rows.join(commits, [BATCH_COLUMN, ATTEMPT_COLUMN])
    if after is not None:
        rows = rows.where(F.col(BATCH_COLUMN) > after)
    return rows.select(*names)


def stream_commits(spark: SparkSession, table_path: str) -> DataFrame:
    """A table's commits as a stream: one row for each batch written, in any number of triggers."""
    # The pattern matches the log alone, which need not exist yet.
    return spark.readStream.schema(COMMITS).parquet(f"{commit_log_path(table_path)[:-1]}[s]")


def read_commits(spark: SparkSession, table_path: str, schema: T.StructType, commits: DataFrame) -> DataFrame:
    """The rows of the given commits only, one folder for each."""
    folders = [f"{table_path.rstrip('/')}/{BATCH_COLUMN}={r[BATCH_COLUMN]}/{ATTEMPT_COLUMN}={r[ATTEMPT_COLUMN]}"
               for r in commits.select(BATCH_COLUMN, ATTEMPT_COLUMN).distinct().collect()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def current_version(spark: SparkSession, table_path: str) -> tuple[str, int] | None:
    """The compacted folder that readers use and the last batch it holds."""
    log = _read_or_none(spark, f"{table_path.rstrip('/')}.versions", VERSIONS)
    row = None if log is None else log.orderBy(F.desc("upto"), "folder").first()
    return None if row is None else (f"{table_path.rstrip('/')}.compacted/{row.folder}", row.upto)


def write_version(spark: SparkSession, table_path: str, upto: int, write: Callable[[str], None],
                  before_switch: Callable[[], None] | None = None) -> None:
    """Have ``write`` fill a new folder with all rows up to batch ``upto``, then switch readers to it."""
    folder = uuid.uuid4().hex
    write(f"{table_path.rstrip('/')}.compacted/{folder}")
    if before_switch is not None:
        before_switch()
    (spark.createDataFrame([(folder, upto)], VERSIONS).coalesce(1)
     .write.mode("append").parquet(f"{table_path.rstrip('/')}.versions"))


def table_glob(folder: str, name: str) -> str:
    """A path pattern that matches a table stored as one file or a folder.

    The file-stream source needs a folder or a pattern, not a single file.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"
