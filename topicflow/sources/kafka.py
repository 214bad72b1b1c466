"""Topics on a Kafka cluster, through Spark's own Kafka source and sink.

Used where the spark-sql-kafka package is on the classpath; the jobs then
read and write the same envelope columns as a topic folder.  These helpers
only build the reader and writer options.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from topicflow.sources.topics import ENVELOPE_COLUMNS


def source_options(bootstrap_servers: str, topic: str, start: str | dict[int, int] = "earliest",
                   max_offsets_per_trigger: int | None = None, group_id: str | None = None) -> dict[str, str]:
    """Options of `spark.readStream.format("kafka")` for one topic.

    `start` is `earliest`, `latest` or a {partition: offset} map (a group's
    committed positions).  A checkpoint, not the group id, records progress;
    `group_id` only names the consumer on the brokers.
    """
    if isinstance(start, dict):
        starting = json.dumps({topic: {str(p): int(o) for p, o in sorted(start.items())}})
    elif start in ("earliest", "latest"):
        starting = start
    else:
        raise ValueError("start must be 'earliest', 'latest' or a partition -> offset map")
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic, "startingOffsets": starting,
            "failOnDataLoss": "true", "includeHeaders": "false"}
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    if group_id:
        opts["groupIdPrefix"] = group_id
    return opts


def sink_options(bootstrap_servers: str, topic: str, acks: str = "all") -> dict[str, str]:
    """Options of `df.write.format("kafka")`: acknowledged sends, one topic."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, "kafka.acks": acks}


def read_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str, start="earliest",
                     streaming: bool = True, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Envelope rows of a Kafka topic (same columns as a topic folder)."""
    opts = source_options(bootstrap_servers, topic, start, max_offsets_per_trigger)
    reader = spark.readStream if streaming else spark.read
    if not streaming:
        opts.pop("maxOffsetsPerTrigger", None)
    return reader.format("kafka").options(**opts).load().select(*ENVELOPE_COLUMNS)


def write_kafka_topic(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send messages (key, value and an optional partition column) to a Kafka topic."""
    cols = [c for c in ("key", "value", "partition") if c in messages.columns]
    messages.select(*cols).write.format("kafka").options(**sink_options(bootstrap_servers, topic)).save()
