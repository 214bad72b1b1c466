"""Topic statistics: partition load, busiest keys, heavy hitters, distinct visitors, writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from topicflow.functions.text import ascii_lower, utf8_text
from topicflow.functions.unicode import normalized_key
from topicflow.operators.messages import distinct_messages
from topicflow.operators.sequence import previous_values, time_bucket
from topicflow.plans.audits import visit_layout_rows
from topicflow.plans.common import TXN_TOPIC, VISIT_TOPIC, decodable_transactions, txn_topic, visit_topic
from topicflow.sources.tables import load_table


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, payload sizes, offset and time range of every partition of both topics."""
    msgs = distinct_messages(
        txn_topic(spark, data_dir).unionByName(visit_topic(spark, data_dir))
        .select("topic", "partition", "offset", "timestamp", F.octet_length("value").alias("size")),
        with_topic=True)
    per = msgs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("size").isNull()).alias("null_values"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.max("size").cast("int").alias("max_value_bytes"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("min_ts"), F.max("timestamp").alias("max_ts"),
    )
    share = F.col("messages") / F.sum("messages").over(Window.partitionBy("topic"))
    return per.withColumn("share", share.cast("double"))


def _top(counts: DataFrame, topic: str, n: int) -> DataFrame:
    counts = counts.checkpoint(eager=True)  # counted once; the total and the top n both read it
    total = counts.agg(F.sum("messages").alias("total"))
    top = counts.orderBy(F.desc("messages"), F.asc("key")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("messages"), F.asc("key")))
    return top.crossJoin(total).select(
        F.lit(topic).alias("topic"), rank.cast("int").alias("rank"), "key", "messages",
        (F.col("messages") / F.col("total")).alias("share"))


def top_keys_per_topic(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n busiest keys of each topic: visitor addresses and decoded entities.

    Counts are partial aggregates; each topic's top n is taken per task and
    merged (TakeOrderedAndProject), so no task sees every key.
    """
    visits = (
        distinct_messages(visit_topic(spark, data_dir).filter(F.col("key").isNotNull())
                          .select("partition", "offset", "key"))
        .groupBy(utf8_text("key").alias("key")).agg(F.count(F.lit(1)).alias("messages"))
    )
    entities = (
        decodable_transactions(spark, data_dir, ["Entity"], ("partition", "offset"))
        .groupBy(F.col("Entity").alias("key")).agg(F.count(F.lit(1)).alias("messages"))
    )
    return _top(visits, VISIT_TOPIC, n).unionByName(_top(entities, TXN_TOPIC, n))


def approx_hot_entities(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Entities receiving at least `share` of all decodable transaction messages.

    The per-entity counts are exact partial aggregates (a hot entity is
    combined map-side in every task), so the reported counts carry no error.
    """
    counts = (
        decodable_transactions(spark, data_dir, ["Entity"], ("partition", "offset"))
        .groupBy(F.col("Entity").alias("entity")).agg(F.count(F.lit(1)).alias("est_messages"))
        .checkpoint(eager=True)  # counted once; the total and the filter both read it
    )
    total = counts.agg(F.sum("est_messages").alias("m"))
    return counts.crossJoin(total).filter(F.col("est_messages") >= F.lit(share) * F.col("m")).select(
        "entity", "est_messages")


def approx_distinct_visitors(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct visitor addresses per site (HyperLogLog++, relative error `rsd`)."""
    rows = visit_layout_rows(spark, data_dir, dedupe=False).filter(F.col("ok"))
    return rows.groupBy(ascii_lower(F.col("site")).alias("site")).agg(
        F.approx_count_distinct("ip", rsd).cast("bigint").alias("est_visitors"))


def entity_write_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity: writes, amount changes in message order, first and last message time.

    Changes compare each message with the previous one of the same entity in
    (timestamp, partition, offset) order.  The comparison is cut into minute
    buckets so a hot entity is spread over many tasks.
    """
    msgs = decodable_transactions(spark, data_dir, ["Entity", "Amount"]).select(
        F.col("Entity").alias("entity"), "Amount", "timestamp", "partition", "offset")
    with_prev = previous_values(msgs, ["entity"], ["timestamp", "partition", "offset"], time_bucket(),
                                ["Amount"])
    changed = F.col("prev_exists") & ~F.col("Amount").eqNullSafe(F.col("prev_Amount"))
    return with_prev.groupBy("entity").agg(
        F.count(F.lit(1)).alias("writes"),
        F.count_if(changed).alias("changes"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def entity_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity keys that differ only in case, white space or Unicode normal form.

    Keys are made distinct in Spark first; only the distinct keys pass through
    the normaliser, and variants are grouped by their normalised form.
    """
    keys = (
        load_table(spark, data_dir, "entity_amounts").select(F.col("entity").alias("key"))
        .unionByName(decodable_transactions(spark, data_dir, ["Entity"], (), dedupe=False)
                     .select(F.col("Entity").alias("key")))
        .distinct()
    )
    grouped = keys.select("key", normalized_key("key").alias("norm_key")).groupBy("norm_key").agg(
        F.sort_array(F.collect_list("key")).alias("variants"))
    return grouped.select("norm_key", "variants", F.size("variants").alias("n_variants")).filter(
        F.col("n_variants") >= 2)


def partition_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: distinct keys, the busiest key and its share of the partition.

    Keys are visitor addresses of the visit topic and decoded entities of the
    transaction topic; each stored message counts once.  A partition whose
    busiest key holds a large share will not spread by adding partitions; its
    readers need the key salted instead.  Ties go to the key first in UTF-8
    byte order.  The per-key counts are combined map-side and checkpointed once.
    """
    visits = distinct_messages(visit_topic(spark, data_dir).filter(F.col("key").isNotNull())
                               .select("partition", "offset", "key")).select(
        F.lit(VISIT_TOPIC).alias("topic"), "partition", utf8_text("key").alias("key"))
    txns = decodable_transactions(spark, data_dir, ["Entity"], ("partition", "offset")).select(
        F.lit(TXN_TOPIC).alias("topic"), "partition", F.col("Entity").alias("key"))
    counts = (
        visits.unionByName(txns).groupBy("topic", "partition", "key").agg(F.count(F.lit(1)).alias("n"))
        .checkpoint(eager=True)
    )
    per = counts.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("distinct_keys"), F.sum("n").alias("messages"), F.max("n").alias("top"))
    best = (
        counts.join(per, ["topic", "partition"]).filter(F.col("n") == F.col("top"))
        .groupBy("topic", "partition").agg(F.min("key").alias("top_key"))
    )
    return per.join(best, ["topic", "partition"]).select(
        "topic", "partition", "distinct_keys", "top_key", F.col("top").alias("top_messages"), "messages",
        (F.col("top") / F.col("messages")).alias("top_share"))


def entity_amount_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit trail behind the keyed table: every message that set a new amount.

    Per entity (byte for byte), messages in (timestamp, partition, offset)
    order; a row for the first message and for every later one whose amount
    differs from the previous message's (NaN equals NaN), with that previous
    amount.  Rewrites of the same amount are left out.  The comparison runs
    per (entity, minute) bucket so a hot entity is spread over many tasks.
    """
    msgs = decodable_transactions(spark, data_dir, ["Entity", "Amount"]).select(
        F.col("Entity").alias("entity"), "Amount", "timestamp", "partition", "offset")
    with_prev = previous_values(msgs, ["entity"], ["timestamp", "partition", "offset"], time_bucket(),
                                ["Amount"])
    changed = ~F.col("prev_exists") | ~F.col("Amount").eqNullSafe(F.col("prev_Amount"))
    return with_prev.filter(changed).select(
        "entity", "timestamp", "partition", "offset", F.col("Amount").alias("amount"),
        F.col("prev_Amount").alias("previous_amount"))
