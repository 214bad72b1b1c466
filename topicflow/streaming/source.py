"""Streaming reads of a topic from where its reader was placed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicflow.sources.topics import ENVELOPE_COLUMNS, read_topic
from topicflow.streaming.delivery import Reader, at_or_after


def topic_stream(spark: SparkSession, reader: Reader, max_files_per_trigger: int | None = None) -> DataFrame:
    """The reader's topic as a stream of envelope rows, from its start offsets on.

    `max_files_per_trigger` bounds a micro-batch of a topic folder; a stream
    passed in brings its own bound.
    """
    stream = reader.source
    if isinstance(stream, str):
        stream = read_topic(spark, stream, streaming=True, max_files_per_trigger=max_files_per_trigger)
    return stream.select(*ENVELOPE_COLUMNS).filter(at_or_after(reader.starts))
