"""Published files hold one partition each, and a stopped publish can be continued."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from topicflow.operators import publish as publishing
from topicflow.operators.publish import publish, published_messages
from topicflow.operators.publish_log import PublishLog
from topicflow.plans.publishing import publish_page_visits, publish_transactions
from topicflow.sources.topics import read_topic


def messages(spark, first, last):
    """Made-up messages, most of them in partition 1."""
    return spark.range(first, last).select(
        F.col("id").alias("seq"), F.lit(None).cast("binary").alias("key"), F.lit(b"same").alias("value"),
        F.when(F.col("id") % 10 == 0, 0).otherwise(1).alias("partition"))


def test_a_file_holds_consecutive_messages_of_one_partition(spark, workdir):
    for first, last in ((0, 100), (100, 150)):
        publish(spark, messages(spark, first, last), workdir, "t", per_file=40)
    spans = []
    for file in glob.glob(f"{workdir}/*.parquet"):
        rows = pq.read_table(file, columns=["partition", "offset"]).to_pydict()
        assert len(set(rows["partition"])) == 1 and rows["offset"] == list(range(rows["offset"][0], rows["offset"][-1] + 1))
        spans.append((rows["partition"][0], rows["offset"][0], rows["offset"][-1]))
    assert sorted(spans) == [(0, 0, 9), (0, 10, 14), (1, 0, 39), (1, 40, 79), (1, 80, 89), (1, 90, 129), (1, 130, 134)]


class Stopped(Exception):
    """Stands for the loss of the publishing process."""


def stop_at(monkeypatch, where):
    def stop(*_):
        raise Stopped

    if where == "before writing":
        monkeypatch.setattr(publishing, "append_in_order", stop)
    elif where == "half written":
        write = publishing.append_in_order
        monkeypatch.setattr(publishing, "append_in_order", lambda rows, path, starts, sizes, per_file: (
            write(rows.filter("partition = 0"), path, starts, sizes, per_file), stop()))
    else:
        monkeypatch.setattr(PublishLog, "finish", stop)


@pytest.mark.parametrize("where", ["before writing", "half written", "before it is marked as done"])
def test_a_stopped_run_is_continued(spark, workdir, monkeypatch, where):
    topic, log = f"{workdir}/topic", f"{workdir}/log"
    publish(spark, messages(spark, 0, 10), topic, "t", log=log)
    with monkeypatch.context() as patched, pytest.raises(Stopped):
        stop_at(patched, where)
        publish(spark, messages(spark, 0, 40), topic, "t", log=log)
    # meanwhile another publisher takes the places that the stopped run had in mind
    publish(spark, messages(spark, 0, 5).withColumn("value", F.lit(b"other")), topic, "t")
    publish(spark, messages(spark, 0, 50), topic, "t", log=log)
    got = published_messages(spark, topic, log).collect()
    assert sorted(r.seq for r in got) == list(range(50)) and {bytes(r.value) for r in got} == {b"same"}
    stored = read_topic(spark, topic)
    assert stored.count() == 55 == stored.select("partition", "offset").distinct().count()
    publish(spark, messages(spark, 0, 50), topic, "t", log=log)
    assert read_topic(spark, topic).count() == 55


@pytest.mark.parametrize("job", [publish_page_visits, publish_transactions])
def test_a_second_run_of_a_job_adds_nothing(spark, small, workdir, job):
    topic, log = f"{workdir}/topic", f"{workdir}/log"
    n = job(spark, small, topic_path=topic, log=log).count()
    assert n == read_topic(spark, topic).count() > 0
    job(spark, small, topic_path=topic, log=log)
    assert read_topic(spark, topic).count() == n == published_messages(spark, topic, log).filter("run = 1").count()
