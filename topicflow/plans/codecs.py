"""Message encoding, decoding, routing and projection over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions import avro
from topicflow.functions.routing import route_by_key_suffix as route
from topicflow.functions.text import entity_amount_line, thread_line, utf8_text
from topicflow.operators.latest import latest_by_key as latest
from topicflow.operators.messages import distinct_messages
from topicflow.operators.sinks import write_folder
from topicflow.plans.common import (
    TXN_TOPIC, VISIT_PARTITIONS, VISIT_TOPIC, catalog_info, decodable_transactions, decoded_transactions,
    visit_topic,
)
from topicflow.session import new_run_dir
from topicflow.sources.tables import load_table
from topicflow.streaming.archive import parse_visits


def encode_page_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-visit records as keyed text messages (`ok` false when a field is null)."""
    recs = load_table(spark, data_dir, "visit_records").dropDuplicates(["seq"])
    complete = F.col("ts_ms").isNotNull() & F.col("site").isNotNull() & F.col("ip").isNotNull()
    text = F.concat(F.col("ts_ms").cast("string"), F.lit(","), F.col("site"), F.lit(","), F.col("ip"))
    return recs.select(
        "seq",
        F.when(complete, F.encode("ip", "UTF-8")).alias("key"),
        F.when(complete, F.encode(text, "UTF-8")).alias("value"),
        complete.alias("ok"),
    )


def route_by_key_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition of every page-visit record by the integer after its address's last dot."""
    recs = load_table(spark, data_dir, "visit_records").dropDuplicates(["seq"])
    partition, routable = route(F.col("ip"), VISIT_PARTITIONS)
    return recs.select("seq", "ip", partition.alias("partition"), routable.alias("routable"))


def encode_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction records as bare Avro datums (null when a required field is null)."""
    recs = load_table(spark, data_dir, "txn_records").dropDuplicates(["seq"])
    return avro.encode_avro(recs, keep=["seq"])


def decode_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction message decoded permissively, with `ok` marking readable payloads."""
    dec = decoded_transactions(spark, data_dir)
    return dec.select("partition", "offset", "timestamp", *[n for n, _ in avro.TRANSACTION_FIELDS], "ok")


def decode_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and value of each page-visit message as text (invalid bytes become U+FFFD)."""
    msgs = visit_topic(spark, data_dir).select(
        "partition", "offset", utf8_text("key").alias("key_text"), utf8_text("value").alias("text"))
    return distinct_messages(msgs)


def decode_visit_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-visit messages typed by the catalog's text layout; misfits are flagged and quarantined."""
    layout = catalog_info(spark, data_dir, VISIT_TOPIC).text_layout()
    rows = parse_visits(visit_topic(spark, data_dir).select("partition", "offset", "timestamp", "value"), layout)
    misfits = distinct_messages(rows.filter(~F.col("ok")).select("partition", "offset", "timestamp", "value"))
    write_folder(misfits, f"{new_run_dir(spark, 'decode-visits')}/quarantine")
    delay = F.floor(F.unix_micros("timestamp") / F.lit(1000)).cast("bigint") - F.col("ts_ms")
    return distinct_messages(rows.select("partition", "offset", "ts_ms", "site", "ip",
                                         F.when(F.col("ok"), delay).alias("delay_ms"), "ok"))


def project_entity_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity and amount of every decodable transaction message, renamed to lower case."""
    return decodable_transactions(spark, data_dir, ["Entity", "Amount"]).select(
        "partition", "offset", "timestamp", F.col("Entity").alias("entity"), F.col("Amount").alias("amount"))


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last-written page-visit message per key, by (timestamp, partition, offset).

    Stored copies are identical, so the reduction runs without a dedupe pass.
    """
    msgs = visit_topic(spark, data_dir).filter(F.col("key").isNotNull())
    return latest(msgs, ["key"], ["timestamp", "partition", "offset"],
                  ["value", "timestamp", "partition", "offset"])


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The printable line of every message: thread form for text, entity form for transactions."""
    visits = distinct_messages(visit_topic(spark, data_dir).filter(F.col("value").isNotNull()).select(
        F.lit(VISIT_TOPIC).alias("topic"), "partition", "offset", F.lit("text").alias("kind"),
        thread_line(F.col("partition"), utf8_text("value")).alias("line")))
    txns = decodable_transactions(spark, data_dir, ["Entity", "Amount"], ("partition", "offset")).select(
        F.lit(TXN_TOPIC).alias("topic"), "partition", "offset", F.lit("transaction").alias("kind"),
        entity_amount_line(F.col("Entity"), F.col("Amount")).alias("line"))
    return visits.unionByName(txns)


def compact_visit_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log compaction: the newest message of each key within each partition.

    A winning message with a null value is a tombstone and removes its key.
    The compacted topic is written as a new topic folder.
    """
    msgs = visit_topic(spark, data_dir).filter(F.col("key").isNotNull())
    kept = latest(msgs, ["partition", "key"], ["offset"], ["offset", "value", "timestamp", "topic"]).filter(
        F.col("value").isNotNull())
    path = new_run_dir(spark, "compacted-visits")
    write_folder(kept.select("key", "value", "topic", "partition", "offset", "timestamp"), path)
    return spark.read.parquet(path).select("partition", "offset", "key", "value", "timestamp")
