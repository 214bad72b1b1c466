"""Incremental consumer-group reads: each group resumes where it last committed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicflow.operators.groups import CommitLog
from topicflow.operators.sinks import write_batch
from topicflow.sources.tables import path_exists
from topicflow.streaming.delivery import Reader, once_per_message
from topicflow.streaming.runner import AVAILABLE_NOW, await_streams, run_id_for, start_stream
from topicflow.streaming.source import topic_stream


def group_checkpoint(root: str, group: str, topic: str) -> str:
    """One checkpoint per group and topic."""
    return f"{root.rstrip('/')}/group={group}/topic={topic}"


def start_group_read(spark: SparkSession, source: str | DataFrame, topic: str, commits: CommitLog, group: str,
                     out: str, checkpoint_root: str, start: str = "earliest",
                     trigger: str = AVAILABLE_NOW, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start one group's incremental read (see `consume_group`) without waiting for it."""
    ckpt = group_checkpoint(checkpoint_root, group, topic)
    reader = Reader(spark, source, topic, ckpt, start, commits, group)

    def deliver(fresh: DataFrame, batch: str) -> None:
        write_batch(fresh.select(F.lit(group).alias("group_id"), "partition", "offset", "key", "value",
                                 "timestamp"),
                    out, batch, partition_by=["group_id"])

    return start_stream(topic_stream(spark, reader, max_files_per_trigger),
                        once_per_message(reader, run_id_for(ckpt), deliver), ckpt, trigger=trigger)


def consume_group(spark: SparkSession, source: str | DataFrame, topic: str, commits: CommitLog, group: str,
                  out: str, checkpoint_root: str, start: str = "earliest", trigger: str = AVAILABLE_NOW,
                  run_for: float | None = None, max_files_per_trigger: int | None = None) -> None:
    """Read what `group` has not read yet and write it to `out`; commit the new positions.

    Partitions without a commit start at `start`.  Each stored message is
    delivered once per group, with a new checkpoint too.  Groups are
    independent: each has its own checkpoint and commit rows.
    """
    await_streams([start_group_read(spark, source, topic, commits, group, out, checkpoint_root, start,
                                    trigger, max_files_per_trigger)], run_for)


def read_delivered(spark: SparkSession, out: str) -> DataFrame:
    """The messages a group read delivered, with the group that read them."""
    schema = "partition int, offset bigint, key binary, value binary, timestamp timestamp, " \
             "group_id string, batch string"
    if not path_exists(spark, out):
        return spark.createDataFrame([], schema).drop("batch")
    return spark.read.schema(schema).parquet(out).drop("batch")
