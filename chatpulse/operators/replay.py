"""What a watermarked stream does when the log arrives in micro-batches.

The chat log is replayed as one micro-batch per UTC hour of publishing.
Spark filters late rows with the watermark of the previous batch: in batch
``b`` the cut is ``M(b-2) - delay``, ``M(b)`` being the largest event time
seen in batches 0 to ``b``; batches 0 and 1 drop nothing.  These functions
compute, in one batch job, which rows such a stream drops and what its
update-mode sink prints, so the effect of the watermark can be reviewed
on whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.operators.rollups import GROUP_KEYS, MINUTE, MINUTE_WATERMARK


def hourly_batches(valid: DataFrame, delay: str) -> DataFrame:
    """One row per publishing hour holding records: batch number and cut.

    The table has one row per hour of the span, so the ordered window over
    it stays small however much chat an hour holds.
    """
    hours = (valid.groupBy(F.date_trunc("hour", "published_at").alias("hour"))
             .agg(F.max("event_time").alias("_hour_max")))
    w = Window.orderBy("hour")
    running = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (hours
            .select("hour", (F.row_number().over(w) - 1).cast("bigint").alias("batch"),
                    F.max("_hour_max").over(running).alias("_max_seen"))
            .select("hour", "batch",
                    (F.lag("_max_seen", 2).over(w) - F.expr(f"INTERVAL {delay}"))
                    .alias("watermark")))


def with_batches(valid: DataFrame, size: str, delay: str) -> DataFrame:
    """Valid records with their batch, the batch's cut and a ``dropped`` flag."""
    batches = hourly_batches(valid, delay)
    window_end = F.window("event_time", size).end
    return (valid.withColumn("hour", F.date_trunc("hour", "published_at"))
            .join(batches, "hour")
            .withColumn("dropped", F.coalesce(window_end <= F.col("watermark"), F.lit(False))))


def late_rows_dropped(valid: DataFrame, size: str = MINUTE,
                      delay: str = MINUTE_WATERMARK) -> DataFrame:
    """Records a windowed count drops as too late, with batch and watermark."""
    return (with_batches(valid, size, delay).where("dropped")
            .select("record_offset", "event_time", "batch", "watermark"))


def update_mode_changes(valid: DataFrame, size: str = MINUTE,
                        delay: str = MINUTE_WATERMARK) -> DataFrame:
    """Per batch, the running totals of the groups that batch touched."""
    kept = with_batches(valid, size, delay).where(~F.col("dropped"))
    per_batch = (kept.groupBy("batch", F.window("event_time", size).alias("w"), *GROUP_KEYS)
                 .agg(F.count(F.lit(1)).alias("_delta")))
    group = Window.partitionBy(*GROUP_KEYS, "w").orderBy("batch") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_batch.select(
        "batch", *GROUP_KEYS, F.col("w.start").alias("start_window"),
        F.col("w.end").alias("end_window"),
        F.sum("_delta").over(group).cast("bigint").alias("message_count"))
