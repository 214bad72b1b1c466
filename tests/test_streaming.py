"""Streaming reads and jobs: resume, independent groups, start positions, restarts."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow.operators.groups import CommitLog
from topicflow.operators.keyed_table import read_table
from topicflow.operators.publish import publish, transaction_messages, visit_messages
from topicflow.plans.common import catalog_info
from topicflow.schemas import ENVELOPE
from topicflow.sources.generate import generate_page_visits, generate_transactions
from topicflow.sources.topics import read_topic
from topicflow.streaming.groups import consume_group, read_delivered
from topicflow.streaming.ingest import ingest_transactions
from topicflow.streaming.rates import message_rate_per_minute, read_rates
from topicflow.streaming.runner import AVAILABLE_NOW, run_stream
from topicflow.operators.sinks import write_batch


def publish_visits(spark, path, first_seq, n):
    """Publish n made-up visits (generated rows) starting at seq `first_seq`."""
    visits = generate_page_visits(spark, n).withColumn("seq", F.col("seq") + first_seq)
    msgs = visit_messages(visits, 5).filter("ok").select("seq", "key", "value", "partition")
    publish(spark, msgs, path, "site_visits")


def delivered(spark, out, group):
    return read_delivered(spark, out).filter(F.col("group_id") == group).count()


def test_group_reads_resume_and_stay_independent(spark, workdir):
    topic = f"{workdir}/topic"
    log = CommitLog(f"{workdir}/commits")
    publish_visits(spark, topic, 0, 10)

    def run(group, out, start="earliest"):
        consume_group(spark, topic, "site_visits", log, group, out, f"{workdir}/ckpt", start=start,
                      trigger=AVAILABLE_NOW)
        return delivered(spark, out, group)

    assert run("a", f"{workdir}/a1") == 10
    assert run("a", f"{workdir}/a2") == 0
    assert run("b", f"{workdir}/b1", start="latest") == 0
    publish_visits(spark, topic, 10, 5)
    assert run("a", f"{workdir}/a3") == 5
    assert run("b", f"{workdir}/b2", start="latest") == 5
    assert run("c", f"{workdir}/c1") == 15


def test_group_resumes_from_commits_with_a_new_checkpoint(spark, workdir):
    topic = f"{workdir}/topic"
    log = CommitLog(f"{workdir}/commits")
    publish_visits(spark, topic, 0, 10)
    consume_group(spark, topic, "site_visits", log, "g", f"{workdir}/o1", f"{workdir}/ckpt1")
    publish_visits(spark, topic, 10, 4)
    # a fresh checkpoint: only the commits say where the group stopped
    consume_group(spark, topic, "site_visits", log, "g", f"{workdir}/o2", f"{workdir}/ckpt2")
    assert delivered(spark, f"{workdir}/o2", "g") == 4


def test_start_latest_reads_only_new_messages(spark, workdir):
    topic = f"{workdir}/topic"
    publish_visits(spark, topic, 0, 8)
    ckpt = f"{workdir}/ckpt"

    def drain(out):
        stream = read_topic(spark, topic, start="latest", streaming=True, checkpoint=ckpt)
        run_stream(stream, lambda b, i: write_batch(b, out, i), ckpt)
        if not os.path.exists(out):
            return 0
        schema = T.StructType(ENVELOPE.fields + [T.StructField("batch", T.StringType())])
        return spark.read.schema(schema).parquet(out).count()

    assert drain(f"{workdir}/r1") == 0
    publish_visits(spark, topic, 8, 3)
    assert drain(f"{workdir}/r2") == 3
    assert read_topic(spark, topic).count() == 11


def test_ingest_restart_split_and_reset(spark, data_root, workdir):
    small = f"{data_root}/sf0.001"
    info = catalog_info(spark, small, "shop_txns")
    topic = f"{workdir}/topic"
    recs = generate_transactions(spark, 30).withColumn("Amount", F.col("seq").cast("double"))
    msgs = transaction_messages(recs, 4).filter("ok").select("seq", "key", "value", "partition")
    publish(spark, msgs.filter("seq < 20"), topic, "shop_txns")
    args = dict(trigger=AVAILABLE_NOW)
    ingest_transactions(spark, topic, info, f"{workdir}/t", f"{workdir}/c", f"{workdir}/q", **args)
    assert read_table(spark, f"{workdir}/t").count() == 20
    # a second publish with a later amount for Shop 1, then a restart on the same checkpoint
    again = generate_transactions(spark, 2).withColumn("seq", F.col("seq") + 100).withColumn("Amount", F.lit(-1.0))
    publish(spark, transaction_messages(again, 4).filter("ok").select("seq", "key", "value", "partition"), topic,
            "shop_txns")
    publish(spark, msgs.filter("seq >= 20"), topic, "shop_txns")
    ingest_transactions(spark, topic, info, f"{workdir}/t", f"{workdir}/c", f"{workdir}/q", **args)
    got = {r.entity: r.amount for r in read_table(spark, f"{workdir}/t").collect()}
    assert len(got) == 30 and got["Shop 1"] == -1.0 and got["Shop 25"] == 25.0
    # one file per micro-batch gives the same table
    ingest_transactions(spark, topic, info, f"{workdir}/t2", f"{workdir}/c2", f"{workdir}/q2",
                        max_files_per_trigger=1, **args)
    assert {r.entity: r.amount for r in read_table(spark, f"{workdir}/t2").collect()} == got
    # reset: a new generation with a new checkpoint re-reads everything into an empty table
    seed = spark.createDataFrame([("only in seed", 1.0)], "entity string, amount double")
    ingest_transactions(spark, topic, info, f"{workdir}/t", f"{workdir}/c", f"{workdir}/q", reset=True,
                        seed=seed, **args)
    after = {r.entity: r.amount for r in read_table(spark, f"{workdir}/t").collect()}
    assert after == {**got, "only in seed": 1.0}


def test_rates_continue_after_restart_without_double_counting(spark, workdir):
    topic = f"{workdir}/topic"
    publish_visits(spark, topic, 0, 6)
    message_rate_per_minute(spark, [topic], f"{workdir}/rates", f"{workdir}/ckpt")
    publish_visits(spark, topic, 6, 4)
    message_rate_per_minute(spark, [topic], f"{workdir}/rates", f"{workdir}/ckpt")
    total = read_rates(spark, f"{workdir}/rates").agg(F.sum("messages")).first()[0]
    assert total == 10


def test_generators(spark):
    assert generate_page_visits(spark, 0).count() == 0
    assert generate_page_visits(spark, -3).count() == 0
    assert generate_transactions(spark, -1).count() == 0
    octets = [int(r.ip.rsplit(".", 1)[1]) for r in generate_page_visits(spark, 6).orderBy("seq").collect()]
    assert octets == [240, 228, 180, 241, 62, 128]
    wide = generate_page_visits(spark, 50).repartition(7)
    assert sorted(wide.collect()) == sorted(generate_page_visits(spark, 50).collect())


def test_stream_read_equals_batch_read(spark, data_root):
    from collections import Counter

    from topicflow.plans import streams
    small = f"{data_root}/sf0.001"
    path = f"{small}/txn_topic.parquet"
    streamed = Counter(tuple(r) for r in streams.read_topic(spark, small).collect())
    batch = Counter(tuple(r) for r in read_topic(spark, path).collect())
    assert streamed == batch and sum(batch.values()) == spark.read.parquet(path).count()


def test_latest_start_only_places_partitions_without_a_commit(spark, workdir):
    topic = f"{workdir}/topic"
    log = CommitLog(f"{workdir}/commits")
    publish_visits(spark, topic, 0, 40)
    # the group read everything once, then more messages arrive before it restarts
    consume_group(spark, topic, "site_visits", log, "g", f"{workdir}/o1", f"{workdir}/ckpt1")
    publish_visits(spark, topic, 40, 10)
    consume_group(spark, topic, "site_visits", log, "g", f"{workdir}/o2", f"{workdir}/ckpt2", start="latest")
    assert delivered(spark, f"{workdir}/o2", "g") == 10
