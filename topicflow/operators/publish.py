"""Turn record tables into topic messages and append them to a topic folder.

Offsets continue from each partition's end: offset = E(p) + position of the
message within its partition in `order_by` order, where E(p) is the greatest
stored offset + 1 (0 for an empty partition).  Positions come from the
bucketed rank in `sequence`, so a hot partition is never ranked in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.avro import encode_avro
from topicflow.functions.routing import route_by_key_suffix
from topicflow.operators.publish_log import PublishLog
from topicflow.operators.sequence import rank_within
from topicflow.schemas import TRANSACTION_FIELDS
from topicflow.sources.topics import FILE_MESSAGES, append_in_order, end_offsets, per_partition, read_topic

SEQ_BUCKET = 1 << 18


def visit_messages(records: DataFrame, num_partitions: int) -> DataFrame:
    """Keyed text messages from page-visit records, one per distinct `seq`.

    key = ip as UTF-8 bytes; value = `<ts_ms>,<site>,<ip>` exactly as stored.
    Adds `partition` from key-suffix routing, `ok` and a `reason`
    (`null_field` or `unroutable`) for records that cannot be published.
    """
    recs = records.dropDuplicates(["seq"])
    complete = F.col("ts_ms").isNotNull() & F.col("site").isNotNull() & F.col("ip").isNotNull()
    partition, routable = route_by_key_suffix(F.col("ip"), num_partitions)
    text = F.concat(F.col("ts_ms").cast("string"), F.lit(","), F.col("site"), F.lit(","), F.col("ip"))
    reason = F.when(~complete, F.lit("null_field")).when(~routable, F.lit("unroutable"))
    return recs.select(
        "seq", "ip",
        F.when(complete, F.encode(F.col("ip"), "UTF-8")).alias("key"),
        F.when(complete, F.encode(text, "UTF-8")).alias("value"),
        F.when(complete, partition).alias("partition"),
        reason.alias("reason"),
        reason.isNull().alias("ok"),
    )


def null_fields(fields: list[tuple[str, str]] = TRANSACTION_FIELDS) -> Column:
    """Names of the null fields of a record, in schema order."""
    names = F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n, _ in fields])
    return F.filter(names, lambda x: x.isNotNull())


def transaction_messages(records: DataFrame, num_partitions: int,
                         fields: list[tuple[str, str]] = TRANSACTION_FIELDS) -> DataFrame:
    """Unkeyed Avro messages from transaction records, one per distinct `seq`.

    A record with a null field cannot be encoded (`ok` false, `null_fields`
    lists them).  The partition is a hash of the first field (the entity), so
    one entity's messages stay in one partition, in `seq` order, and the
    latest-message rule downstream agrees with publish order.
    """
    recs = records.dropDuplicates(["seq"]).withColumn("null_fields", null_fields(fields))
    encoded = encode_avro(recs, fields=fields, keep=["seq", "null_fields", fields[0][0]])
    return encoded.select(
        "seq",
        F.lit(None).cast("binary").alias("key"),
        "value",
        F.when(F.col("ok"), F.pmod(F.xxhash64(F.col(fields[0][0])), F.lit(num_partitions)).cast("int"))
        .alias("partition"),
        "null_fields",
        "ok",
    )


def assign_offsets(messages: DataFrame, ends: Mapping[int, int], order_by: str = "seq") -> DataFrame:
    """offset = E(partition) + 0-based rank of the message within its partition; E is 0 where `ends` has none."""
    ranked = rank_within(messages, ["partition"], [order_by],
                         F.floor(F.col(order_by) / F.lit(SEQ_BUCKET)).cast("bigint"), "__rank")
    return ranked.withColumn("offset", per_partition(ends) + F.col("__rank")).drop("__rank")


def partition_sizes(messages: DataFrame) -> dict[int, int]:
    """Messages per topic partition."""
    return {r["partition"]: r["count"] for r in messages.groupBy("partition").count().collect()}


def publish(spark: SparkSession, messages: DataFrame, topic_path: str, topic: str,
            timestamp: Column | None = None, order_by: str = "seq", stored: DataFrame | None = None,
            log: str | None = None, per_file: int = FILE_MESSAGES) -> DataFrame:
    """Append `messages` (seq, key, value, partition) to a topic folder.

    Offsets continue each partition's end; the message timestamp is the
    publish time (fixed when the call starts) unless `timestamp` gives one.
    A topic kept in several folders passes its messages so far as `stored`;
    only their partitions and offsets are read.  The partition ends, one number
    each, are known before anything is written, so the
    returned rows (seq, key, value, partition, offset, timestamp) are exactly
    the appended ones even when recomputed.  `messages` is read several times
    (to count and to number); pass a checkpointed or cheap DataFrame.  Existing
    files are never rewritten, and a new one holds up to `per_file` messages of
    one partition.

    `log` names a folder in which the runs for these records are noted.  With
    it, records that an earlier run published are left out, also if that run was
    stopped, and a run without anything to add leaves no trace.
    """
    before = read_topic(spark, topic_path) if stored is None else stored
    if log is not None:
        messages = messages.join(PublishLog(log).written(spark, before).select("seq"), "seq", "left_anti")
    ends = {r["partition"]: r["end_offset"] for r in end_offsets(before.select("partition", "offset")).collect()}
    numbered = assign_offsets(messages, ends, order_by)
    ts = timestamp if timestamp is not None else F.lit(dt.datetime.now(dt.timezone.utc))
    numbered = numbered.withColumn("timestamp", ts)
    sizes = partition_sizes(messages)
    run = PublishLog(log).start(numbered) if log is not None and sizes else None
    append_in_order(numbered.withColumn("topic", F.lit(topic)), topic_path, ends, sizes, per_file)
    if run is not None:
        PublishLog(log).finish(spark, run)
    return numbered


def published_messages(spark: SparkSession, topic_path: str, log: str) -> DataFrame:
    """The stored messages of all runs in `log`, with their record's `seq` and the `run` that wrote them."""
    topic = read_topic(spark, topic_path)
    return topic.join(PublishLog(log).written(spark, topic), ["partition", "offset"])
