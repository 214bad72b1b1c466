"""The latest message of every key, kept as the state of a running query."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from topicflow.operators.latest import latest_by_key
from topicflow.streaming.delivery import Reader
from topicflow.streaming.runner import AVAILABLE_NOW, run_id_for, run_stream
from topicflow.streaming.source import topic_stream

ORDER = ["timestamp", "partition", "offset"]


def follow_latest(spark: SparkSession, source: str | DataFrame, topic: str, write: Callable[[DataFrame, str], None],
                  checkpoint: str, start: str = "earliest", trigger: str = AVAILABLE_NOW, run_for: float | None = None,
                  max_files_per_trigger: int | None = None) -> None:
    """Hand `write` the latest message (key, value and position) of every key that got a new one.

    Spark's state store holds one row per key, so a micro-batch costs in
    proportion to its own messages, and a restart with the same checkpoint goes
    on where it stopped.  The latest is the one of greatest timestamp, partition
    and offset; any split of the topic gives the same, and stored copies change
    nothing.  Messages without a key count as one key, null.

    `write` also gets the micro-batch's name.  It may be given the same rows
    again after a stop, and replaces a key's row by the newer one.
    """
    reader = Reader(spark, source, topic, checkpoint, start)
    latest = latest_by_key(topic_stream(spark, reader, max_files_per_trigger), ["key"], ORDER, ["value", *ORDER])
    run = run_id_for(checkpoint)
    run_stream(latest, lambda rows, number: write(rows, f"{run}-{number}"), checkpoint, trigger=trigger, run_for=run_for,
               output_mode="update")
