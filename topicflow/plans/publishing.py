"""Publishing record tables to topic folders, and republishing a topic with more partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.routing import route_by_key_suffix
from topicflow.functions.text import utf8_text
from topicflow.operators.keyed_table import read_table
from topicflow.operators.messages import distinct_messages
from topicflow.operators.publish import partition_sizes, publish, transaction_messages, visit_messages
from topicflow.operators.sequence import rank_within, time_bucket
from topicflow.operators.sinks import write_folder
from topicflow.plans.common import (
    TXN_TOPIC, VISIT_PARTITIONS, VISIT_TOPIC, WIDE_VISIT_TOPIC, catalog_info, txn_topic, visit_topic,
)
from topicflow.session import new_run_dir
from topicflow.sources.catalog import topic_info
from topicflow.sources.tables import load_table
from topicflow.sources.topics import append_in_order
from topicflow.streaming.ingest import ingest_transactions
from topicflow.streaming.runner import AVAILABLE_NOW

_OUT = ["seq", "key", "value", "partition", "offset"]


def publish_page_visits(spark: SparkSession, data_dir: str, num_partitions: int = VISIT_PARTITIONS,
                        topic_path: str | None = None, log: str | None = None) -> DataFrame:
    """Publish valid page-visit records as keyed text messages, routed by address suffix.

    Invalid records go to a quarantine folder with their reason.  Offsets
    continue from each partition's end when the topic folder already holds
    messages.  With a `log` folder, a later run publishes only what earlier
    ones, stopped or not, did not.
    """
    root = new_run_dir(spark, "publish-visits")
    topic_path = topic_path or f"{root}/topic"
    msgs = visit_messages(load_table(spark, data_dir, "visit_records"), num_partitions).checkpoint(eager=True)
    write_folder(msgs.filter(~F.col("ok")).select("seq", "ip", "reason"), f"{root}/quarantine")
    out = publish(spark, msgs.filter(F.col("ok")).select("seq", "key", "value", "partition"), topic_path,
                  VISIT_TOPIC, log=log)
    return out.select(*_OUT)


def publish_transactions(spark: SparkSession, data_dir: str, topic_path: str | None = None,
                         log: str | None = None) -> DataFrame:
    """Publish complete transaction records as unkeyed Avro messages in seq order; `log` as for page visits."""
    root = new_run_dir(spark, "publish-transactions")
    topic_path = topic_path or f"{root}/topic"
    info = catalog_info(spark, data_dir, TXN_TOPIC)
    msgs = transaction_messages(load_table(spark, data_dir, "txn_records"), info.partitions,
                                info.avro_fields()).checkpoint(eager=True)
    write_folder(msgs.filter(~F.col("ok")).select("seq", "null_fields"), f"{root}/quarantine")
    out = publish(spark, msgs.filter(F.col("ok")).select("seq", "key", "value", "partition"), topic_path,
                  TXN_TOPIC, log=log)
    return out.select(*_OUT)


def publish_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append keyed visit messages to the existing page-visit topic, continuing its offsets.

    The new messages go to a folder of their own that is read together with the stored topic.
    """
    root = new_run_dir(spark, "publish-keyed")
    msgs = visit_messages(load_table(spark, data_dir, "visit_records"), VISIT_PARTITIONS).checkpoint(eager=True)
    write_folder(msgs.filter(~F.col("ok")).select("seq", "ip", "reason"), f"{root}/quarantine")
    out = publish(spark, msgs.filter(F.col("ok")).select("seq", "key", "value", "partition"),
                  f"{root}/appended", VISIT_TOPIC, stored=visit_topic(spark, data_dir))
    return out.select(*_OUT)


def publish_unkeyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append unkeyed Avro transaction messages to the existing transaction topic.

    The new messages go to a folder of their own that is read together with the stored topic.
    """
    root = new_run_dir(spark, "publish-unkeyed")
    info = catalog_info(spark, data_dir, TXN_TOPIC)
    msgs = transaction_messages(load_table(spark, data_dir, "txn_records"), info.partitions,
                                info.avro_fields()).checkpoint(eager=True)
    write_folder(msgs.filter(~F.col("ok")).select("seq", "null_fields"), f"{root}/quarantine")
    out = publish(spark, msgs.filter(F.col("ok")).select("seq", "key", "value", "partition"),
                  f"{root}/appended", TXN_TOPIC, stored=txn_topic(spark, data_dir))
    return out.select(*_OUT)


def repartition_visit_topic(spark: SparkSession, data_dir: str, target: str = WIDE_VISIT_TOPIC) -> DataFrame:
    """Republish the page-visit topic into the wider topic, routed by the same suffix rule.

    New offsets follow (timestamp, source partition, source offset) within each
    new partition.  Unroutable messages go to a quarantine folder.
    """
    root = new_run_dir(spark, "repartition-visits")
    n = topic_info(load_table(spark, data_dir, "topic_catalog"), target).partitions
    msgs = distinct_messages(visit_topic(spark, data_dir)).select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        "key", "value", "timestamp")
    partition, routable = route_by_key_suffix(utf8_text("key"), n)
    routed = msgs.withColumn("partition", partition).checkpoint(eager=True)  # read three times below
    write_folder(routed.filter(F.col("partition").isNull()).drop("partition"), f"{root}/quarantine")
    ranked = rank_within(routed.filter(F.col("partition").isNotNull()), ["partition"],
                         ["timestamp", "source_partition", "source_offset"], time_bucket(), "offset")
    out = ranked.select("source_partition", "source_offset", "key", "value", "timestamp", "partition", "offset")
    append_in_order(out.withColumn("topic", F.lit(target)), f"{root}/topic", {},
                    partition_sizes(routed.filter(F.col("partition").isNotNull())))
    return out


def records_to_latest_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish transaction records, stream them back from the earliest offset, upsert the latest amounts."""
    root = new_run_dir(spark, "records-to-latest")
    info = catalog_info(spark, data_dir, TXN_TOPIC)
    publish_transactions(spark, data_dir, topic_path=f"{root}/topic")
    ingest_transactions(spark, f"{root}/topic", info, f"{root}/table", f"{root}/checkpoint",
                        f"{root}/quarantine", trigger=AVAILABLE_NOW)
    return read_table(spark, f"{root}/table")
