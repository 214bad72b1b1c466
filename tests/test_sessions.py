"""Sessions come out the same in any arrival order, also when a micro-batch runs twice."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from topicflow.plans.common import catalog_info
from topicflow.schemas import ENVELOPE
from topicflow.sources.topics import append_messages, read_topic
from topicflow.streaming import sessions
from topicflow.streaming.delivery import Reader
from topicflow.streaming.sessions import read_sessions, visitor_sessions

from helpers import assert_same, sessions_of, spark_rows


def test_late_visits_join_sessions(spark, small, workdir, monkeypatch):
    # made-up visits of three addresses over a day, in random order
    rng, minute = random.Random(3), 60_000
    visits = [(rng.randrange(1440) * minute, rng.choice(["a.example", "A.example", "b.example"]), f"10.0.0.{i % 3}")
              for i in range(150)]
    topic, info, removed = f"{workdir}/topic", catalog_info(spark, small, "site_visits"), []

    def run(table, checkpoint):
        visitor_sessions(spark, topic, info, table, f"{workdir}/{checkpoint}", f"{workdir}/bad", compact_after=2)

    def stop(*args):
        raise RuntimeError("stopped before the micro-batch was complete")

    for first in range(0, 150, 50):
        rows = [(None, f"{ts},{site},{ip}".encode(), "site_visits", 0, first + i, None)
                for i, (ts, site, ip) in enumerate(visits[first:first + 50])]
        append_messages(spark.createDataFrame(rows + rows[:3], ENVELOPE).coalesce(1), topic)
        if first == 50:
            with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
                patched.setattr(Reader, "record", stop)
                run(f"{workdir}/table", "ckpt")
        run(f"{workdir}/table", "ckpt")
        assert_same(spark_rows(read_sessions(spark, f"{workdir}/table"), ["ip", "start_ms", "end_ms", "visits", "sites"]),
                    sessions_of(visits[:first + 50]))
    # a table kept elsewhere is told the same changes
    for part in (visits[::2], visits[1::2]):
        rows = [(None, f"{ts},{site},{ip}".encode(), "site_visits", 1, visits.index((ts, site, ip)), None)
                for ts, site, ip in part]
        append_messages(spark.createDataFrame(rows, ENVELOPE).coalesce(1), f"{workdir}/halves")
        visitor_sessions(spark, read_topic(spark, f"{workdir}/halves", streaming=True), info,
                         lambda changes, batch: removed.extend(changes.filter("removed").collect()),
                         f"{workdir}/other", f"{workdir}/bad")
    assert removed


def test_a_micro_batch_sums_its_visits_once(spark, small, workdir, monkeypatch):
    minute, parts_of, summed = 60_000, sessions.visit_parts, spark.sparkContext.accumulator(0)
    info, changes = catalog_info(spark, small, "site_visits"), []

    def seen(row):
        summed.add(1)
        return row

    def watched(visits):
        parts = parts_of(visits)
        return spark.createDataFrame(parts.rdd.map(seen), parts.schema)

    monkeypatch.setattr(sessions, "visit_parts", watched)
    # made-up visits, also of an address without a name, and values that are no visit
    first = [b"0,a.example,x", b"3000000,A.example,x", b"3000000,b.example,x", b"0,a.example,", b"0,a.example", None]
    for start, values in ((0, first), (6, [b"1500000,c.example,x"])):
        rows = [(None, value, "site_visits", 0, start + i, None) for i, value in enumerate(values)]
        append_messages(spark.createDataFrame(rows + rows[:2], ENVELOPE).coalesce(1), f"{workdir}/topic")
        visitor_sessions(spark, f"{workdir}/topic", info, lambda rows, batch: changes.append(sorted(map(tuple, rows.select(
            "ip", "start_ms", "end_ms", "visits", "sites", "removed").collect()))), f"{workdir}/ckpt", f"{workdir}/bad")
    assert changes == [
        [("", 0, 0, 1, 1, False), ("x", 0, 0, 1, 1, False), ("x", 50 * minute, 50 * minute, 2, 2, False)],
        [("x", 0, 50 * minute, 4, 3, False), ("x", 50 * minute, 50 * minute, 0, 0, True)],
    ]
    assert summed.value == 4 + 1
