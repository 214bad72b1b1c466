"""Streaming reads, monitors, archives and rate counters over the stored topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicflow.plans.common import TXN_TOPIC, VISIT_TOPIC, catalog_info, txn_topic_path, visit_topic_path
from topicflow.schemas import ENVELOPE
from topicflow.session import new_run_dir
from topicflow.sources.tables import path_exists
from topicflow.sources.topics import ENVELOPE_COLUMNS
from topicflow.sources.topics import read_topic as topic_reader
from topicflow.streaming.archive import archive_transactions as run_txn_archive
from topicflow.streaming.archive import archive_visits_by_day as run_visit_archive
from topicflow.streaming.archive import read_archive
from topicflow.streaming.directory import keep_directory, read_directory
from topicflow.streaming.rates import message_rate_per_minute as run_rates
from topicflow.streaming.rates import read_rates
from topicflow.streaming.reports import monitor_transactions as run_monitor
from topicflow.streaming.reports import read_report
from topicflow.streaming.runner import AVAILABLE_NOW, run_stream
from topicflow.streaming.sessions import read_sessions
from topicflow.streaming.sessions import visitor_sessions as run_sessions
from topicflow.operators.sinks import write_batch


def read_topic(spark: SparkSession, data_dir: str, start: str = "earliest") -> DataFrame:
    """Stream the transaction topic from `start` to its end and return the envelope rows read."""
    root = new_run_dir(spark, "read-topic")
    stream = topic_reader(spark, txn_topic_path(data_dir), start=start, streaming=True,
                          checkpoint=f"{root}/checkpoint")

    def land(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/rows", batch_id)

    run_stream(stream, land, f"{root}/checkpoint", trigger=AVAILABLE_NOW)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ENVELOPE.fields)
    if not path_exists(spark, f"{root}/rows"):
        return spark.createDataFrame([], ENVELOPE)
    return spark.read.schema(schema + ", batch string").parquet(f"{root}/rows").select(*ENVELOPE_COLUMNS)


def monitor_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transaction topic and report one entity-amount line per valid message."""
    root = new_run_dir(spark, "monitor")
    info = catalog_info(spark, data_dir, TXN_TOPIC)
    run_monitor(spark, txn_topic_path(data_dir), info, f"{root}/report", f"{root}/checkpoint",
                f"{root}/quarantine")
    return read_report(spark, f"{root}/report")


_TXN_ARCHIVE = ("partition int, offset bigint, timestamp timestamp, Entity string, Country string, "
                "Address string, PostCode string, Latitude double, Longitude double, Amount double, "
                "Currency string")
_VISIT_ARCHIVE = "partition int, offset bigint, timestamp timestamp, ts_ms bigint, site string, ip string"


def archive_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream decodable transactions into a typed history table partitioned by day."""
    root = new_run_dir(spark, "archive-transactions")
    info = catalog_info(spark, data_dir, TXN_TOPIC)
    run_txn_archive(spark, txn_topic_path(data_dir), info, f"{root}/table", f"{root}/quarantine",
                    f"{root}/checkpoint")
    t = read_archive(spark, f"{root}/table", _TXN_ARCHIVE)
    return t.select("partition", "offset", "timestamp", "day", "Entity", "Country", "Address", "PostCode",
                    "Latitude", "Longitude", "Amount", "Currency")


def archive_visits_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream page visits into a typed table partitioned by day, misfit lines set aside."""
    root = new_run_dir(spark, "archive-visits")
    info = catalog_info(spark, data_dir, VISIT_TOPIC)
    run_visit_archive(spark, visit_topic_path(data_dir), info, f"{root}/table", f"{root}/quarantine",
                      f"{root}/checkpoint")
    t = read_archive(spark, f"{root}/table", _VISIT_ARCHIVE)
    return t.select("partition", "offset", "timestamp", "day", "ts_ms", "site", "ip")


def message_rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming count of messages and value bytes per topic, partition and minute."""
    root = new_run_dir(spark, "message-rates")
    run_rates(spark, [txn_topic_path(data_dir), visit_topic_path(data_dir)], f"{root}/table",
              f"{root}/checkpoint")
    return read_rates(spark, f"{root}/table")


def shop_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream transactions into a directory: one entry per shop, with its current address and location."""
    root = new_run_dir(spark, "shop-directory")
    keep_directory(spark, txn_topic_path(data_dir), catalog_info(spark, data_dir, TXN_TOPIC), f"{root}/table",
                   f"{root}/checkpoint", f"{root}/quarantine")
    return read_directory(spark, f"{root}/table")


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream page visits into a table of sessions: one address's visits with pauses of at most 30 minutes."""
    root = new_run_dir(spark, "visitor-sessions")
    run_sessions(spark, visit_topic_path(data_dir), catalog_info(spark, data_dir, VISIT_TOPIC), f"{root}/table",
                 f"{root}/checkpoint", f"{root}/quarantine")
    return read_sessions(spark, f"{root}/table").select("ip", "start_ms", "end_ms", "visits", "sites")
