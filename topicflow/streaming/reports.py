"""Printable reports of topic messages: the transaction monitor and the text export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.avro import decode_avro
from topicflow.functions.text import entity_amount_line, thread_line, utf8_text
from topicflow.operators.groups import CommitLog
from topicflow.operators.sinks import write_batch
from topicflow.sources.catalog import TopicInfo
from topicflow.sources.tables import path_exists
from topicflow.streaming.delivery import Reader, once_per_message
from topicflow.streaming.runner import AVAILABLE_NOW, run_id_for, run_stream
from topicflow.streaming.source import topic_stream


def _write_lines(b: DataFrame, out: str, batch: str) -> None:
    """Lines go to a text folder; (partition, offset, line) to a Parquet index beside it."""
    write_batch(b.select("line"), f"{out}/lines", batch, fmt="text")
    write_batch(b.select("partition", "offset", "line"), f"{out}/index", batch)


def monitor_transactions(spark: SparkSession, source: str | DataFrame, info: TopicInfo, out: str,
                         checkpoint: str, quarantine: str, trigger: str = AVAILABLE_NOW,
                         run_for: float | None = None, start: str = "earliest",
                         commits: CommitLog | None = None, group: str | None = None,
                         max_files_per_trigger: int | None = None) -> None:
    """Report `Entity = <e>, Amount = <a>` for every valid transaction message.

    Without a group the query reads from `start`; with a group it resumes from the group's commits
    and commits as it goes.  Each stored message is reported once even when
    the topic holds copies.
    """
    fields = info.avro_fields()
    run = run_id_for(checkpoint)
    reader = Reader(spark, source, info.topic, checkpoint, start, commits, group)

    def report(fresh: DataFrame, batch: str) -> None:
        dec = decode_avro(fresh, fields=fields, keep=["partition", "offset"], with_reason=True,
                          keep_value=True, only=["Entity", "Amount"]).persist()
        try:
            write_batch(dec.filter(~F.col("ok")).select("partition", "offset", "value", "reason"),
                        quarantine, batch)
            good = dec.filter(F.col("ok")).select(
                "partition", "offset", entity_amount_line(F.col("Entity"), F.col("Amount")).alias("line"))
            _write_lines(good, out, batch)
        finally:
            dec.unpersist()

    run_stream(topic_stream(spark, reader, max_files_per_trigger), once_per_message(reader, run, report), checkpoint,
               trigger=trigger, run_for=run_for)


def export_text_topic(spark: SparkSession, source: str | DataFrame, topic: str, commits: CommitLog, group: str,
                      out: str, checkpoint: str, trigger: str = AVAILABLE_NOW,
                      run_for: float | None = None, start: str = "earliest",
                      max_files_per_trigger: int | None = None) -> None:
    """Report a group's unread text messages as `Thread <partition>: <text>` lines.

    Resumes from the group's committed positions, commits the new positions
    after each micro-batch, and a rerun with nothing new reports nothing.
    """
    reader = Reader(spark, source, topic, checkpoint, start, commits, group)

    def report(fresh: DataFrame, batch: str) -> None:
        lines = fresh.filter(F.col("value").isNotNull()).select(
            "partition", "offset", thread_line(F.col("partition"), utf8_text("value")).alias("line"))
        _write_lines(lines, out, batch)

    run_stream(topic_stream(spark, reader, max_files_per_trigger),
               once_per_message(reader, run_id_for(checkpoint), report), checkpoint, trigger=trigger, run_for=run_for)


def read_report(spark: SparkSession, out: str) -> DataFrame:
    """The (partition, offset, line) rows a report wrote."""
    if not path_exists(spark, f"{out}/index"):
        return spark.createDataFrame([], "partition int, offset bigint, line string")
    return spark.read.schema("partition int, offset bigint, line string, batch string").parquet(
        f"{out}/index").drop("batch")
