"""Delivered offsets as ranges, against sets of numbers."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from topicflow.operators.offset_ranges import as_ranges, merge_ranges, split_by_ranges
from topicflow.schemas import ENVELOPE
from topicflow.streaming import delivery
from topicflow.streaming.delivery import Reader, once_per_message

SOME = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
OFFSETS = st.lists(st.tuples(st.sampled_from("ab"), st.integers(0, 1), st.integers(0, 40)), max_size=40)


def offsets(spark, rows):
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint")


@SOME
@given(OFFSETS, OFFSETS)
def test_ranges_hold_exactly_their_offsets(spark, held, asked):
    ranges = merge_ranges(as_ranges(offsets(spark, held), 16))
    got = ranges.collect()
    assert {(r.topic, r.partition, o) for r in got for o in range(r.first, r.last + 1)} == set(held)
    assert all(r.first // 16 == r.last // 16 == r.bucket for r in got)
    starts = sum((t, p, o - 1) not in set(held) or o % 16 == 0 for t, p, o in set(held))
    assert len(got) == starts
    split = split_by_ranges(offsets(spark, asked), ranges, 16).collect()
    assert {(r.topic, r.partition, r.offset): r.inside for r in split} == {a: a in set(held) for a in asked}
    assert len(split) == len(set(asked))


def stored(spark, partition, first, last):
    rows = spark.range(first, last).select(F.lit("t").alias("topic"), F.lit(partition).alias("partition"), F.col("id").alias("offset"))
    return rows.select(*(F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in ENVELOPE.fields))


def read_all(reader, parts):
    """Hand one micro-batch after the other to the reader; the offsets it delivered."""
    out = []
    handle = once_per_message(reader, "run", lambda fresh, name: out.append(sorted((r.partition, r.offset) for r in fresh.collect())))
    for number, part in enumerate(parts):
        handle(part, number)
    return out


def test_a_contiguous_stream_leaves_one_range_a_partition(spark, workdir):
    reader = Reader(spark, None, None, workdir)
    got = read_all(reader, (stored(spark, 0, i * 5, i * 5 + 5).union(stored(spark, 1, i, i + 1)) for i in range(25)))
    assert [len(part) for part in got] == [6] * 25
    kept = spark.read.parquet(f"{reader.folder}/delivered")
    assert kept.count() <= 4  # the last micro-batch's ranges, and those it replaced
    # a new reader of the same checkpoint still knows them all
    assert read_all(Reader(spark, None, None, workdir), [stored(spark, 0, 0, 126)]) == [[(0, 125)]]


def test_an_old_and_a_new_partition_read_only_their_own_buckets(spark, workdir, monkeypatch):
    monkeypatch.setattr(delivery, "OFFSET_BUCKET", 10)
    reader, read, find = Reader(spark, None, None, workdir), [], Reader._delivered

    def watched(self, *args):
        found = find(self, *args)
        read.append(0 if found is None else len(found.inputFiles()))
        return found

    monkeypatch.setattr(Reader, "_delivered", watched)
    parts = [stored(spark, 0, 0, 300), *(stored(spark, 0, 300 + i, 301 + i).union(stored(spark, 1, i, i + 1)) for i in range(1, 5))]
    assert [len(part) for part in read_all(reader, parts)] == [300, 2, 2, 2, 2]
    assert max(read) <= 4


def test_a_repeated_micro_batch_is_delivered_again(spark, workdir):
    parts = [stored(spark, 0, 0, 5), stored(spark, 0, 3, 9)]
    assert read_all(Reader(spark, None, None, workdir), parts) == [[(0, o) for o in range(5)], [(0, o) for o in range(5, 9)]]
    handle = []
    again = once_per_message(Reader(spark, None, None, workdir), "run", lambda fresh, name: handle.append(fresh.count()))
    again(parts[1], 1)  # as after a stop before the checkpoint noted it
    assert handle == [4]


def test_a_micro_batch_is_read_once_from_its_source(spark, workdir):
    reader, read = Reader(spark, None, None, workdir), spark.sparkContext.accumulator(0)

    def seen(row):
        read.add(1)
        return row

    parts = [spark.createDataFrame(stored(spark, 0, first, last).rdd.map(seen), ENVELOPE) for first, last in ((0, 5), (3, 9))]
    assert read_all(reader, parts) == [[(0, o) for o in range(5)], [(0, o) for o in range(5, 9)]]
    assert read.value == 5 + 6
