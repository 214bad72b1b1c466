"""Streaming message counts per topic, partition and minute of message time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.operators.sinks import write_batch
from topicflow.sources.tables import path_exists
from topicflow.sources.topics import ENVELOPE_COLUMNS, read_topic
from topicflow.streaming.delivery import Reader, once_per_message
from topicflow.streaming.runner import AVAILABLE_NOW, run_id_for, run_stream

_MINUTE_MICROS = 60_000_000
KEYS = ["topic", "partition", "minute"]
_COUNTS = "topic string, partition int, minute timestamp, messages bigint, value_bytes bigint, batch string"


def minute_of(ts: Column) -> Column:
    """The timestamp truncated to its UTC minute."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MINUTE_MICROS)))


def message_rate_per_minute(spark: SparkSession, sources: list[str | DataFrame], table: str, checkpoint: str,
                            trigger: str = AVAILABLE_NOW, run_for: float | None = None,
                            max_files_per_trigger: int | None = None) -> None:
    """Count messages and value bytes per (topic, partition, minute), as a stream.

    One checkpointed query reads all the topics.  Each (topic, partition,
    offset) counts once whatever micro-batch it arrives in (see `delivery`).
    Every micro-batch writes its partial counts to its own batch folder, and
    `read_rates` adds them up, so no watermark is needed and a late message
    still counts in its own minute; a restart continues the counts and a
    replayed micro-batch replaces its own folder.
    """
    root = checkpoint.rstrip("/")
    streams = [read_topic(spark, s, streaming=True, max_files_per_trigger=max_files_per_trigger) if isinstance(s, str)
               else s.select(*ENVELOPE_COLUMNS) for s in sources]
    stream = streams[0]
    for s in streams[1:]:
        stream = stream.unionByName(s)
    reader = Reader(spark, None, None, f"{root}/query")

    def count(fresh: DataFrame, batch: str) -> None:
        partial = fresh.groupBy("topic", "partition", minute_of(F.col("timestamp")).alias("minute")).agg(
            F.count(F.lit(1)).alias("messages"),
            F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("value_bytes"))
        write_batch(partial, table, batch)

    run_stream(stream, once_per_message(reader, run_id_for(f"{root}/query"), count), f"{root}/query",
               trigger=trigger, run_for=run_for)


def read_rates(spark: SparkSession, table: str) -> DataFrame:
    """Counts per (topic, partition, minute) so far: the sum of every micro-batch's partial counts."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], _COUNTS).drop("batch")
    parts = spark.read.schema(_COUNTS).parquet(table)
    return parts.groupBy(*KEYS).agg(F.sum("messages").alias("messages"), F.sum("value_bytes").alias("value_bytes"))
