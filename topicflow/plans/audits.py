"""Audits of the stored topics and record tables: bad payloads, routing, gaps, retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.routing import route_by_key_suffix
from topicflow.functions.text import is_valid_utf8_bytes, parse_delimited, utf8_text
from topicflow.operators.messages import distinct_messages
from topicflow.operators.publish import null_fields, visit_messages
from topicflow.operators.sequence import max_before, offset_bucket, previous_values
from topicflow.operators.sinks import write_folder
from topicflow.plans.common import (
    TXN_TOPIC, VISIT_PARTITIONS, VISIT_TOPIC, decoded_transactions, txn_topic, visit_topic,
)
from topicflow.schemas import PAGE_VISIT_LAYOUT
from topicflow.session import new_run_dir
from topicflow.sources.tables import load_table


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a result folder under a fresh run folder and read it back."""
    path = new_run_dir(spark, name)
    write_folder(df, path)
    return spark.read.parquet(path)


def quarantine_bad_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction messages whose value is not a decodable Avro record, with the first reason."""
    dec = decoded_transactions(spark, data_dir, keep=("partition", "offset"), with_reason=True,
                               keep_value=True, only_bad=True)
    bad = dec.select("partition", "offset", "value", "reason")
    return _written(spark, bad, "quarantine-payloads")


def validate_visit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-visit records that cannot be published: a null field or an unroutable address."""
    msgs = visit_messages(load_table(spark, data_dir, "visit_records"), VISIT_PARTITIONS)
    return _written(spark, msgs.filter(~F.col("ok")).select("seq", "ip", "reason"), "quarantine-visits")


def validate_transaction_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction records that cannot be Avro-encoded: names of their null fields."""
    recs = load_table(spark, data_dir, "txn_records").dropDuplicates(["seq"])
    bad = recs.select("seq", null_fields().alias("null_fields")).filter(F.size("null_fields") > 0)
    return _written(spark, bad, "quarantine-transactions")


def dedupe_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean copies of both topics, each stored message once, with its number of copies.

    Copies of a message are identical, so grouping by every column of the
    message counts them with a hash aggregate (combined map-side).
    """
    root = new_run_dir(spark, "dedupe-topics")
    out = []
    for name, df in ((TXN_TOPIC, txn_topic(spark, data_dir)), (VISIT_TOPIC, visit_topic(spark, data_dir))):
        once = df.groupBy("topic", "partition", "offset", "key", "value", "timestamp").agg(
            F.count(F.lit(1)).alias("copies"))
        write_folder(once, f"{root}/{name}")
        out.append(spark.read.parquet(f"{root}/{name}"))
    return out[0].unionByName(out[1]).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "copies")


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offset ranges between each partition's smallest and largest stored offset."""
    # stored copies share an offset, so they never open a gap: no dedupe pass is needed
    offsets = (
        txn_topic(spark, data_dir).select("topic", "partition", "offset")
        .unionByName(visit_topic(spark, data_dir).select("topic", "partition", "offset"))
    )
    with_prev = previous_values(offsets, ["topic", "partition"], ["offset"], offset_bucket(), ["offset"])
    return with_prev.filter(F.col("prev_exists") & (F.col("offset") > F.col("prev_offset") + 1)).select(
        "topic", "partition",
        (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


def routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-visit messages whose stored partition is not the one key-suffix routing gives.

    Copies of a message are identical, so the identity dedupe runs on the few
    flagged rows only.
    """
    msgs = visit_topic(spark, data_dir).select("partition", "offset", utf8_text("key").alias("key_text"))
    expected, routable = route_by_key_suffix(F.col("key_text"), VISIT_PARTITIONS)
    problem = (
        F.when(F.col("key_text").isNull(), F.lit("null_key"))
        .when(~routable, F.lit("unroutable"))
        .when(expected != F.col("partition"), F.lit("wrong_partition"))
    )
    flagged = msgs.select("partition", "offset", "key_text", expected.alias("expected_partition"),
                          problem.alias("problem")).filter(F.col("problem").isNotNull())
    return distinct_messages(flagged)


def key_value_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-visit messages whose key differs from the address written in the text."""
    msgs = visit_topic(spark, data_dir).filter(F.col("key").isNotNull())
    parts = F.split(utf8_text("value"), ",", -1)
    mismatched = (
        msgs.select("partition", "offset", utf8_text("key").alias("key_text"), parts.alias("parts"))
        .filter(F.size("parts") == 3)
        .select("partition", "offset", "key_text", F.get("parts", 2).alias("value_ip"))
        .filter(F.col("key_text") != F.col("value_ip"))
    )
    return distinct_messages(mismatched)


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction messages created before a message stored earlier in the same partition.

    A stored copy shares its message's offset and time, so it can never make
    that message late; copies are dropped from the (small) result only.
    """
    msgs = txn_topic(spark, data_dir).select("partition", "offset", "timestamp")
    scanned = max_before(msgs, ["partition"], ["offset"], offset_bucket(), "timestamp", "prior_max")
    late = distinct_messages(scanned.filter(F.col("timestamp") < F.col("prior_max")))
    lateness = (F.unix_micros("prior_max") - F.unix_micros("timestamp")) / F.lit(1000)
    return late.select("partition", "offset", "timestamp", F.floor(lateness).cast("bigint").alias("lateness_ms"))


def producer_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages repeating an earlier message's payload and create time at another offset.

    Messages are compared by create time and the payload's SHA-256 and length.
    An aggregate with map-side combine finds what was sent more than once; only
    those few are looked up again, so no payload's messages are gathered whole.
    """
    msgs = (
        txn_topic(spark, data_dir).filter(F.col("value").isNotNull())
        .select("partition", "offset", "timestamp", F.sha2("value", 256).alias("digest"),
                F.octet_length("value").alias("size")))
    sent, place = ["timestamp", "digest", "size"], F.struct("partition", "offset")
    repeated = msgs.groupBy(*sent).agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first != last")
    retries = msgs.join(repeated, sent).filter(place != F.col("first")).select(
        "partition", "offset", F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"))
    # stored copies of a retry repeat its row; drop them from the small result
    return distinct_messages(retries)


def invalid_utf8_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-visit keys and values whose bytes are not well-formed UTF-8."""
    msgs = visit_topic(spark, data_dir).select("partition", "offset", "key", "value")
    fields = F.array(
        F.struct(F.lit("key").alias("field"), F.col("key").alias("bytes")),
        F.struct(F.lit("value").alias("field"), F.col("value").alias("bytes")),
    )
    bad = F.filter(fields, lambda f: f["bytes"].isNotNull() & ~is_valid_utf8_bytes(f["bytes"]))
    found = (
        msgs.select("partition", "offset", F.explode(bad).alias("f"))
        .select("partition", "offset", F.col("f.field").alias("field"), F.col("f.bytes").alias("bytes"))
    )
    return found.dropDuplicates(["partition", "offset", "field"])


def visit_layout_rows(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    """Page-visit messages split by the visit layout (ok, ts_ms, site, ip).

    With `dedupe` each stored message appears once; callers whose result
    cannot change with stored copies (distinct counts) skip that shuffle.
    """
    msgs = visit_topic(spark, data_dir)
    if dedupe:
        msgs = distinct_messages(msgs)
    fits, typed = parse_delimited(utf8_text("value"), PAGE_VISIT_LAYOUT)
    return msgs.select("partition", "offset", "timestamp", "key",
                       *[c.alias(n) for n, c in typed.items()], fits.alias("ok"))
