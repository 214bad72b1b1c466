"""Shared inputs of the named jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.avro import decode_avro
from topicflow.operators.messages import distinct_messages
from topicflow.sources.catalog import TopicInfo, topic_info
from topicflow.sources.tables import load_table, table_path

TXN_TOPIC = "shop_txns"
VISIT_TOPIC = "site_visits"
WIDE_VISIT_TOPIC = "site_visits_wide"
VISIT_PARTITIONS = 5


def txn_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "txn_topic")


def visit_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "visit_topic")


def txn_topic_path(data_dir: str) -> str:
    return table_path(data_dir, "txn_topic")


def visit_topic_path(data_dir: str) -> str:
    return table_path(data_dir, "visit_topic")


def catalog_info(spark: SparkSession, data_dir: str, topic: str) -> TopicInfo:
    return topic_info(load_table(spark, data_dir, "topic_catalog"), topic)


def decoded_transactions(spark: SparkSession, data_dir: str, keep=("partition", "offset", "timestamp"),
                         with_reason: bool = False, keep_value: bool = False, only_bad: bool = False) -> DataFrame:
    """Each stored transaction message once, decoded (permissive).

    Copies of a message are identical, so messages are decoded where they are
    read (no shuffle before the codec) and the identity dedupe runs last, on
    the decoded columns the caller keeps; `only_bad` filters to undecodable
    payloads before that dedupe, so it shuffles only those, and builds no field.
    """
    dec = decode_avro(txn_topic(spark, data_dir), keep=list(keep), with_reason=with_reason,
                      keep_value=keep_value, only=() if only_bad else None)
    if only_bad:
        dec = dec.filter(~F.col("ok"))
    return distinct_messages(dec)


def decodable_transactions(spark: SparkSession, data_dir: str, fields: Sequence[str],
                           keep=("partition", "offset", "timestamp"), dedupe: bool = True) -> DataFrame:
    """The named fields of decoded transaction messages whose value reads as a full record.

    The dedupe of stored copies runs on the kept columns and those fields only.
    `dedupe=False` skips it for callers whose result cannot change with
    stored copies (a latest-by-key reduction, a set of keys).
    """
    dec = decode_avro(txn_topic(spark, data_dir), keep=list(keep), only=fields).filter("ok").select(*keep, *fields)
    return distinct_messages(dec) if dedupe else dec
