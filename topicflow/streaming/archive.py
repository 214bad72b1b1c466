"""Typed history tables of a topic, partitioned by the UTC day of the message time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.avro import decode_avro
from topicflow.functions.text import parse_delimited, utf8_text
from topicflow.operators.sinks import write_batch
from topicflow.sources.catalog import TopicInfo
from topicflow.sources.tables import path_exists
from topicflow.streaming.delivery import Reader, once_per_message
from topicflow.streaming.runner import AVAILABLE_NOW, persisted, run_id_for, run_stream
from topicflow.streaming.source import topic_stream

_DAY_MICROS = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS)).cast("int"))


def _archive(spark: SparkSession, source: str | DataFrame, topic: str, table: str, quarantine: str, checkpoint: str,
             trigger: str, run_for: float | None, max_files_per_trigger: int | None,
             typed: Callable[[DataFrame], DataFrame], good_cols: list[Column], bad_cols: list[Column]) -> None:
    """Stream a topic into a day-partitioned table; misfits go to quarantine.

    Each stored message is written once, even across restarts (see
    `delivery`), and every micro-batch overwrites only its own batch folders.
    """
    run = run_id_for(checkpoint)
    reader = Reader(spark, source, topic, checkpoint)

    def write(fresh: DataFrame, batch: str) -> None:
        with persisted(typed(fresh)) as b:
            write_batch(b.filter(~F.col("ok")).select(*bad_cols), quarantine, batch)
            write_batch(b.filter(F.col("ok")).select(*good_cols), table, batch, partition_by=["day"])

    run_stream(topic_stream(spark, reader, max_files_per_trigger), once_per_message(reader, run, write), checkpoint,
               trigger=trigger, run_for=run_for)


def archive_transactions(spark: SparkSession, source: str | DataFrame, info: TopicInfo, table: str,
                         quarantine: str, checkpoint: str, trigger: str = AVAILABLE_NOW,
                         run_for: float | None = None, max_files_per_trigger: int | None = None) -> None:
    """Every decodable transaction message once, typed, in a table partitioned by day."""
    fields = info.avro_fields()

    def typed(fresh: DataFrame) -> DataFrame:
        return decode_avro(fresh, fields=fields, keep=["partition", "offset", "timestamp"], with_reason=True,
                           keep_value=True)

    good = [F.col("partition"), F.col("offset"), F.col("timestamp"), utc_day(F.col("timestamp")).alias("day")]
    good += [F.col(n) for n, _ in fields]
    bad = [F.col("partition"), F.col("offset"), F.col("value"), F.col("reason")]
    _archive(spark, source, info.topic, table, quarantine, checkpoint, trigger, run_for,
             max_files_per_trigger, typed, good, bad)


def parse_visits(messages: DataFrame, layout: str) -> DataFrame:
    """Decode text values by the topic's layout: adds the layout columns and `ok`."""
    text = utf8_text("value")
    fits, typed = parse_delimited(text, layout)
    return messages.select("*", *[c.alias(n) for n, c in typed.items()], fits.alias("ok"))


def archive_visits_by_day(spark: SparkSession, source: str | DataFrame, info: TopicInfo, table: str,
                          quarantine: str, checkpoint: str, trigger: str = AVAILABLE_NOW,
                          run_for: float | None = None, max_files_per_trigger: int | None = None) -> None:
    """Every page-visit message once, typed by the layout, in a table partitioned by day.

    Lines that miss the layout (wrong field count, bad number, null or empty
    value) go to the quarantine folder instead.
    """
    layout = info.text_layout()
    cols = [n for n, _ in [p.split() for p in layout.split(",")]]
    good = [F.col("partition"), F.col("offset"), F.col("timestamp"), utc_day(F.col("timestamp")).alias("day")]
    good += [F.col(c) for c in cols]
    bad = [F.col("partition"), F.col("offset"), F.col("timestamp"), F.col("value")]
    _archive(spark, source, info.topic, table, quarantine, checkpoint, trigger, run_for,
             max_files_per_trigger, lambda fresh: parse_visits(fresh, layout), good, bad)


def read_archive(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Read an archive table written by these jobs (the batch folder column is dropped)."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema + ", day date")
    return spark.read.schema(schema + ", day date, batch string").parquet(table).drop("batch")
