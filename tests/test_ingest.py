"""The ingest with sources and tables of other kinds, resets, and many small micro-batches."""

from pyspark.sql import functions as F

from topicflow.functions.avro import encode_avro
from topicflow.operators.groups import CommitLog
from topicflow.operators.keyed_table import read_table, stored_batches
from topicflow.plans import keyed
from topicflow.plans.common import catalog_info
from topicflow.schemas import ENVELOPE
from topicflow.sources.generate import generate_transactions
from topicflow.sources.tables import list_dirs
from topicflow.sources.topics import read_topic
from topicflow.streaming.groups import consume_group, read_delivered
from topicflow.streaming.ingest import create_entity_table, ingest_transactions
from topicflow.streaming.runner import AVAILABLE_NOW


def publish(spark, topic, first, n):
    """Append made-up transactions of one partition as one file."""
    rows = encode_avro(generate_transactions(spark, n).withColumn("Amount", F.lit(float(first))), keep=["seq"])
    rows.select(F.lit(None).cast("binary").alias("key"), "value", F.lit("shop_txns").alias("topic"),
                F.lit(0).alias("partition"), (F.col("seq") + first).alias("offset"),
                F.timestamp_seconds(F.col("seq") + first).alias("timestamp")).select(
        *(f.name for f in ENVELOPE.fields)).coalesce(1).write.mode("append").parquet(topic)


def test_a_stream_and_a_table_writer_can_be_passed_in(spark, small, workdir):
    topic, kept, info = f"{workdir}/topic", {}, catalog_info(spark, small, "shop_txns")

    def keep_latest(rows, batch):
        for r in rows.collect():
            version = (r.timestamp, r.partition, r.offset)
            kept[r.entity] = max(kept.get(r.entity, (version, r.amount)), (version, r.amount))

    for first in (0, 30):
        publish(spark, topic, first, 30)
        ingest_transactions(spark, read_topic(spark, topic, streaming=True), info, keep_latest, f"{workdir}/ckpt",
                            f"{workdir}/bad", trigger=AVAILABLE_NOW)
    ingest_transactions(spark, topic, info, f"{workdir}/table", f"{workdir}/other", f"{workdir}/bad",
                        trigger=AVAILABLE_NOW)
    table = {r.entity: r.amount for r in read_table(spark, f"{workdir}/table").collect()}
    assert table and table == {entity: amount for entity, (_, amount) in kept.items()}


def test_a_group_reads_a_stream_passed_in(spark, workdir):
    topic, log = f"{workdir}/topic", CommitLog(f"{workdir}/commits")
    for first in (0, 10):
        publish(spark, topic, first, 10)
        # a new checkpoint each time: the group's position alone tells where to go on
        consume_group(spark, read_topic(spark, topic, streaming=True), "shop_txns", log, "g", f"{workdir}/out",
                      f"{workdir}/ckpt{first}")
    assert sorted(r.offset for r in read_delivered(spark, f"{workdir}/out").collect()) == list(range(20))
    assert [r.position for r in log.positions(spark, "g", "shop_txns").collect()] == [20]


def test_rebuild_replaces_the_table_and_later_ingests_go_on_from_it(spark, small, workdir):
    create_entity_table(spark, f"{workdir}/table", spark.createDataFrame([("gone", 1.0)], "entity string, amount double"))
    rebuilt = {r.entity: str(r.amount) for r in keyed.rebuild_entity_table(spark, small, workdir).collect()}
    assert "gone" not in rebuilt and len(rebuilt) > 10
    writes = stored_batches(spark, f"{workdir}/table")
    ingest_transactions(spark, f"{small}/txn_topic.parquet", catalog_info(spark, small, "shop_txns"),
                        f"{workdir}/table", f"{workdir}/checkpoint", f"{workdir}/quarantine", trigger=AVAILABLE_NOW)
    assert stored_batches(spark, f"{workdir}/table") == writes  # its checkpoint has nothing new to read


def test_many_small_batches_do_not_add_up(spark, small, workdir):
    topic, info = f"{workdir}/topic", catalog_info(spark, small, "shop_txns")
    for first in range(0, 35, 5):
        publish(spark, topic, first, 5)
    ingest_transactions(spark, topic, info, f"{workdir}/table", f"{workdir}/ckpt", f"{workdir}/bad",
                        trigger=AVAILABLE_NOW, max_files_per_trigger=1, compact_after=2)
    assert stored_batches(spark, f"{workdir}/table") <= 3
    assert len(list_dirs(spark, f"{workdir}/table")) <= 3
    # every batch holds the same entities, so the last one's amounts are left
    assert {r.amount for r in read_table(spark, f"{workdir}/table").collect()} == {30.0}
    ingest_transactions(spark, topic, info, f"{workdir}/table", f"{workdir}/ckpt", f"{workdir}/bad",
                        until_drained=True)
    assert {r.amount for r in read_table(spark, f"{workdir}/table").collect()} == {30.0}
