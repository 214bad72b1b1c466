"""The topic catalog: partition counts and value layouts, checked before a job starts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.schemas import UnsupportedSchema, avro_record_fields, text_layout_fields


@dataclass(frozen=True)
class TopicInfo:
    topic: str
    partitions: int
    key_format: str
    value_format: str
    value_schema: str

    def avro_fields(self) -> list[tuple[str, str]]:
        """The Avro record layout; refuses topics that are not flat Avro records."""
        if self.value_format != "avro":
            raise UnsupportedSchema(f"topic {self.topic} holds {self.value_format}, not avro")
        return avro_record_fields(self.value_schema)

    def text_layout(self) -> str:
        """The delimited text layout; refuses topics that are not csv text."""
        if self.value_format != "csv":
            raise UnsupportedSchema(f"topic {self.topic} holds {self.value_format}, not csv")
        text_layout_fields(self.value_schema)
        return self.value_schema


def topic_info(catalog: DataFrame, topic: str) -> TopicInfo:
    """Look up one topic's catalog row (the catalog has one row per topic)."""
    rows = (
        catalog.filter(F.col("topic") == topic)
        .select("topic", "partitions", "key_format", "value_format", "value_schema")
        .limit(2)
        .collect()
    )
    if len(rows) != 1:
        raise UnsupportedSchema(f"topic {topic} is not in the catalog exactly once")
    r = rows[0]
    if r.partitions is None or r.partitions <= 0:
        raise UnsupportedSchema(f"topic {topic} has no partitions")
    return TopicInfo(r.topic, int(r.partitions), r.key_format, r.value_format, r.value_schema)
