"""Number rows within groups of any size without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_SLICE = 100_000


def rank_within(table: DataFrame, rows: int, groups: list[str], order: list[Column | str], name: str) -> DataFrame:
    """Add column ``name``: each row's place, from 0 without gaps, within its group.

    Groups are cut into slices by a hash of the ``order`` columns, which must
    tell rows apart; ``rows`` (about how many there are in all) sets the number
    of slices.  Places follow the slice, then ``order``; equal rows take places
    in any order.  ``table`` is read twice.
    """
    slices = max(1, -(-rows // ROWS_PER_SLICE)) * 4
    sliced = table.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    keys = [*groups, "_slice"]
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy(*keys).agg(F.count("*").alias("_n"))
              .select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return (sliced.withColumn("_place", inside).join(starts, keys)
            .withColumn(name, F.col("_start") + F.col("_place")).drop("_start", "_place", "_slice"))
