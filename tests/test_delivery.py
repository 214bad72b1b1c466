"""Streaming readers get every message once, in whatever order the topic's files appear."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from topicflow.functions.avro import encode_avro
from topicflow.operators.groups import CommitLog
from topicflow.operators.messages import distinct_messages
from topicflow.plans.common import catalog_info
from topicflow.schemas import ENVELOPE
from topicflow.sources.generate import generate_transactions
from topicflow.streaming import archive, delivery, groups, rates, reports

TIME = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def transactions(spark, n):
    """Made-up transaction messages over two partitions."""
    rows = encode_avro(generate_transactions(spark, n), keep=["seq"])
    return rows.select(F.lit(None).cast("binary").alias("key"), "value", F.lit("shop_txns").alias("topic"),
                       (F.col("seq") % 2).cast("int").alias("partition"), F.col("seq").alias("offset"),
                       F.lit(TIME).alias("timestamp")).select(*(f.name for f in ENVELOPE.fields))


def read_offsets(spark, kind, topic, info, root):
    """Run one job to the end of what is visible and return the offsets of all it has delivered so far."""
    log = CommitLog(f"{root}/commits")
    if kind == "group":
        groups.consume_group(spark, topic, "shop_txns", log, "g", f"{root}/out", f"{root}/ckpt")
        return [r.offset for r in groups.read_delivered(spark, f"{root}/out").collect()]
    if kind == "export":
        reports.export_text_topic(spark, topic, "shop_txns", log, "g", f"{root}/out", f"{root}/ckpt")
        return [r.offset for r in reports.read_report(spark, f"{root}/out").collect()]
    if kind == "monitor":
        reports.monitor_transactions(spark, topic, info, f"{root}/out", f"{root}/ckpt", f"{root}/bad")
        return [r.offset for r in reports.read_report(spark, f"{root}/out").collect()]
    archive.archive_transactions(spark, topic, info, f"{root}/out", f"{root}/bad", f"{root}/ckpt")
    return [r.offset for r in archive.read_archive(spark, f"{root}/out", "partition int, offset bigint").collect()]


@pytest.mark.parametrize("kind", ["group", "export", "monitor", "archive"])
@pytest.mark.parametrize("high_first", [True, False])
def test_late_files_with_lower_offsets_are_delivered(spark, small, workdir, kind, high_first):
    topic, info = f"{workdir}/topic", catalog_info(spark, small, "shop_txns")
    messages = transactions(spark, 40)
    low, high = messages.filter("offset < 20"), messages.filter("offset >= 20")
    first, second = (high, low) if high_first else (low, high)
    first.write.mode("append").parquet(topic)
    assert len(read_offsets(spark, kind, topic, info, workdir)) == 20
    # the second part brings copies of some messages already delivered
    second.unionByName(first.limit(5)).write.mode("append").parquet(topic)
    assert sorted(read_offsets(spark, kind, topic, info, workdir)) == list(range(40))


def test_late_files_count_once_in_rates_and_for_a_new_checkpoint(spark, workdir):
    topic, log = f"{workdir}/topic", CommitLog(f"{workdir}/commits")
    messages = transactions(spark, 40)
    for part, seen in ((messages.filter("offset >= 20"), 20), (messages.filter("offset < 25"), 40)):
        part.write.mode("append").parquet(topic)
        rates.message_rate_per_minute(spark, [topic], f"{workdir}/rates", f"{workdir}/ckpt")
        assert rates.read_rates(spark, f"{workdir}/rates").agg(F.sum("messages")).first()[0] == seen
        groups.consume_group(spark, topic, "shop_txns", log, "g", f"{workdir}/out", f"{workdir}/group-{seen}")
        assert groups.read_delivered(spark, f"{workdir}/out").count() == seen
    assert {r.partition: r.position for r in log.positions(spark, "g", "shop_txns").collect()} == {0: 39, 1: 40}


def test_a_position_stops_at_a_message_not_yet_read(spark, workdir):
    topic, log = f"{workdir}/topic", CommitLog(f"{workdir}/commits")
    messages = transactions(spark, 40).filter("partition = 0")
    messages.filter("offset >= 20").coalesce(1).write.mode("append").parquet(topic)
    seen = []

    class Watched(CommitLog):
        def commit(self, spark, positions, *rest):
            seen.append(dict(positions))
            super().commit(spark, positions, *rest)

    messages.filter("offset < 20").coalesce(1).write.mode("append").parquet(topic)
    groups.consume_group(spark, topic, "shop_txns", Watched(log.log_dir), "g", f"{workdir}/out", f"{workdir}/ckpt",
                         max_files_per_trigger=1)
    assert groups.read_delivered(spark, f"{workdir}/out").count() == 20
    assert seen in ([{0: 0}, {0: 39}], [{0: 20}, {0: 39}])


def test_a_micro_batch_reads_only_the_delivered_messages_near_its_own(spark, workdir, monkeypatch):
    monkeypatch.setattr(delivery, "OFFSET_BUCKET", 10)
    topic, read = f"{workdir}/topic", []
    messages = transactions(spark, 120)
    find = delivery.Reader._delivered

    def watched(self, *args):
        seen = find(self, *args)
        read.append(0 if seen is None else len(seen.inputFiles()))
        return seen

    monkeypatch.setattr(delivery.Reader, "_delivered", watched)
    for first in range(0, 120, 10):
        # every step repeats half of the messages before it
        messages.filter(F.col("offset").between(first - 5, first + 9)).coalesce(1).write.mode("append").parquet(topic)
        rates.message_rate_per_minute(spark, [topic], f"{workdir}/rates", f"{workdir}/ckpt")
    assert rates.read_rates(spark, f"{workdir}/rates").agg(F.sum("messages")).first()[0] == 120
    assert len(read) == 12 and max(read[6:]) == max(read[1:6]) > 0


def test_copies_keep_the_sign_of_zero(spark):
    rows = [(0, 1, -0.0), (0, 1, -0.0), (0, 2, 0.0), (0, 3, float("nan"))]
    got = {r.offset: r.amount for r in distinct_messages(
        spark.createDataFrame(rows, "partition int, offset bigint, amount double")).collect()}
    assert len(got) == 3 and math.copysign(1, got[1]) == -1 and math.copysign(1, got[2]) == 1 and math.isnan(got[3])
