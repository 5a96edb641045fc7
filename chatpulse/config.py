"""Session settings and scratch locations.

Jobs that write intermediate tables or streaming checkpoints put them under
the shared folder named by ``spark.checkpoint.dir``.  On a cluster that
setting must name shared storage; only a local-mode session without it gets
a fresh folder of its own under the system temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings every job relies on: UTC instants, adaptive execution for runtime
# re-planning (coalescing, skew splitting, size-checked broadcast).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "chatpulse",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Compute in UTC: inputs and outputs hold UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The value comes from ``spark.checkpoint.dir`` (or the context's
    checkpoint folder).  When neither is set and the session runs in local
    mode, a new folder is made and becomes the context's checkpoint folder;
    on a cluster an unset value is an error, because executors cannot share
    a machine-local folder.
    """
    root = (spark.conf.get(CHECKPOINT_DIR_KEY, None)
            or spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
            or spark.sparkContext.getCheckpointDir())
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="chatpulse-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique path under the checkpoint root; Spark makes the folder on writing."""
    root = checkpoint_root(spark)
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder.

    Returns the written table, read back.  Used where a plan would otherwise
    compute the same expensive input several times; the write also cuts the
    lineage, so a lost executor recomputes from the table, not the source.
    """
    path = f"{new_run_dir(spark, purpose)}/table"
    df.write.parquet(path)
    return spark.read.parquet(path)
