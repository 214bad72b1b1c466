"""Topic folders: a topic stored as Parquet files of envelope rows.

A topic is a folder (or a single Parquet file) of envelope rows
`key, value, topic, partition, offset, timestamp`.  Publishing appends new
files, so a streaming reader picks up exactly the new messages.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.schemas import ENVELOPE
from topicflow.sources.tables import is_file, path_exists

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]
#: Most messages in one file of a published topic.
FILE_MESSAGES = 1 << 20


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A streaming file source needs a folder; a single file is read through a glob filter."""
    if is_file(spark, path):
        return os.path.dirname(path.rstrip("/")) or "/", os.path.basename(path.rstrip("/"))
    return path, None


def end_offsets(messages: DataFrame) -> DataFrame:
    """Per partition, the next offset a producer appends at: greatest offset + 1."""
    return messages.groupBy("partition").agg((F.max("offset") + 1).alias("end_offset"))


def read_topic(
    spark: SparkSession,
    path: str,
    start: str = "earliest",
    streaming: bool = False,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read every partition of a topic as envelope rows.

    `start="earliest"` returns everything stored; `start="latest"` returns only
    messages appended after the reader first started.  For a stream the start
    positions are recorded once beside the checkpoint (`<checkpoint>/start`),
    so a restarted query keeps its original start.  The envelope schema is
    declared up front, never inferred.  Stored repeats are passed on as stored.
    """
    if start not in ("earliest", "latest"):
        raise ValueError("start must be 'earliest' or 'latest'")
    if not streaming:
        if start == "latest" or not path_exists(spark, path):
            return spark.createDataFrame([], ENVELOPE)
        return spark.read.schema(ENVELOPE).parquet(path).select(*ENVELOPE_COLUMNS)
    location, glob = stream_location(spark, path)
    reader = spark.readStream.schema(ENVELOPE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(location).select(*ENVELOPE_COLUMNS)
    if start == "earliest":
        return stream
    if checkpoint is None:
        raise ValueError("start='latest' on a stream needs a checkpoint folder to record the start")
    marker = f"{checkpoint.rstrip('/')}/start"
    if not path_exists(spark, marker):
        existing = read_topic(spark, path)
        end_offsets(existing).write.mode("overwrite").parquet(marker)
    starts = spark.read.parquet(marker)
    return (
        stream.join(starts, "partition", "left")
        .filter(F.col("end_offset").isNull() | (F.col("offset") >= F.col("end_offset")))
        .select(*ENVELOPE_COLUMNS)
    )


def append_messages(messages: DataFrame, path: str) -> None:
    """Append envelope rows to a topic folder (existing files are never rewritten)."""
    messages.select(*ENVELOPE_COLUMNS).write.mode("append").parquet(path)


def per_partition(numbers: Mapping[int, int]) -> Column:
    """The number given for a row's topic partition, 0 where there is none."""
    zero = F.lit(0).cast("bigint")
    if not numbers:
        return zero
    pairs = [F.lit(x) for p, n in sorted(numbers.items()) for x in (p, n)]
    return F.coalesce(F.create_map(*pairs)[F.col("partition")].cast("bigint"), zero)


def append_in_order(messages: DataFrame, path: str, starts: Mapping[int, int], sizes: Mapping[int, int],
                    per_file: int = FILE_MESSAGES) -> None:
    """Append envelope rows so that each file holds consecutive messages of one partition.

    A reader that starts at some offset then skips all files before it.
    `starts` has each partition's first new offset (default 0) and `sizes` its
    number of new messages, whose offsets are consecutive.  A partition of more
    than `per_file` messages becomes several files, written side by side.
    """
    files, first = 0, {}
    for partition, size in sorted(sizes.items()):
        first[partition] = files
        files += -(-size // per_file)
    if files:
        place = per_partition(first) + F.floor((F.col("offset") - per_partition(starts)) / per_file)
        append_messages(messages.repartitionById(files, place.cast("int")).sortWithinPartitions("offset"), path)
