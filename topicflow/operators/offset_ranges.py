"""Sets of message offsets, kept as ranges.

A range is (topic, partition, bucket, first, last), both ends included, and
never crosses a bucket of offsets.  So ranges are merged and looked up bucket by
bucket, and one busy partition is the work of many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL = ["topic", "partition", "bucket"]
RANGES = "topic string, partition int, bucket bigint, first bigint, last bigint"


def as_ranges(offsets: DataFrame, width: int) -> DataFrame:
    """Every (topic, partition, offset) as a range of its own, in buckets of `width` offsets."""
    return offsets.select("topic", "partition", F.floor(F.col("offset") / width).cast("bigint").alias("bucket"),
                          F.col("offset").alias("first"), F.col("offset").alias("last"))


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """The same offsets in as few ranges as possible: those that touch or overlap become one."""
    in_order = Window.partitionBy(*CELL).orderBy("first", "last")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(before.isNull() | (F.col("first") > before + 1), F.col("first"))
    return (ranges.withColumn("start", F.max(starts).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*CELL, "start").agg(F.max("last").alias("last")).select(*CELL, F.col("start").alias("first"), "last"))


def split_by_ranges(offsets: DataFrame, ranges: DataFrame, width: int) -> DataFrame:
    """Distinct (topic, partition, offset) with `inside`, whether a range holds it.

    Offsets and ranges are put on one line per bucket; no offset is compared
    with every range.
    """
    line = (ranges.select(*CELL, F.col("first").alias("offset"), F.col("last").alias("until"))
            .unionByName(as_ranges(offsets, width).select(*CELL, F.col("first").alias("offset"),
                                                          F.lit(None).cast("bigint").alias("until"))))
    reached = F.max("until").over(Window.partitionBy(*CELL).orderBy("offset"))
    return (line.withColumn("inside", F.coalesce(reached >= F.col("offset"), F.lit(False)))
            .filter("until IS NULL").select("topic", "partition", "offset", "inside").distinct())
