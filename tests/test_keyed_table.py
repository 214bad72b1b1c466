"""Keyed table rules: last write wins, replays change nothing, reset empties the table."""

import datetime as dt

from topicflow.operators.keyed_table import read_table, replace_table, upsert_table
from topicflow.schemas import ENTITY_AMOUNT
from topicflow.streaming.ingest import message_version, seed_version

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def batch(spark, rows):
    data = [(T0 + dt.timedelta(seconds=ts), p, o, e, a) for ts, p, o, e, a in rows]
    return spark.createDataFrame(data, "timestamp timestamp, partition int, offset bigint, entity string, amount double")


def table(spark, path):
    return {r.entity: r.amount for r in read_table(spark, path).collect()}


# Made-up micro-batches: (seconds after T0, partition, offset, entity, amount).
B0 = [(1, 0, 0, "Shop 0", 6.023), (1, 0, 1, "Shop 1", 9.0), (1, 0, 2, "Shop 1", 4.0)]
B1 = [(3, 1, 0, "Shop 0", 1.5), (3, 0, 3, "Shop 2", 8.0), (3, 1, 1, "Shop 2", -2.0)]


def test_overwrite_replay_and_reset(spark, workdir):
    path = f"{workdir}/table"
    replace_table(spark.createDataFrame([], ENTITY_AMOUNT), path, ["entity"], seed_version())
    upsert_table(batch(spark, B0), path, ["entity"], message_version(), "q-0", values=["amount"])
    assert table(spark, path) == {"Shop 0": 6.023, "Shop 1": 4.0}
    upsert_table(batch(spark, B1), path, ["entity"], message_version(), "q-1", values=["amount"])
    after = {"Shop 0": 1.5, "Shop 1": 4.0, "Shop 2": -2.0}
    assert table(spark, path) == after
    # the same batch again, under its own id or a new one, changes nothing
    upsert_table(batch(spark, B0), path, ["entity"], message_version(), "q-0", values=["amount"])
    upsert_table(batch(spark, B0), path, ["entity"], message_version(), "q-9", values=["amount"])
    assert table(spark, path) == after
    replace_table(spark.createDataFrame([], ENTITY_AMOUNT), path, ["entity"], seed_version())
    empty = read_table(spark, path)
    assert empty.count() == 0 and empty.columns == ["entity", "amount"]
    upsert_table(batch(spark, B1), path, ["entity"], message_version(), "q-1", values=["amount"])
    assert table(spark, path) == {"Shop 0": 1.5, "Shop 2": -2.0}


def test_seed_rows_lose_to_messages_and_keep_nulls(spark, workdir):
    path = f"{workdir}/table"
    seed = spark.createDataFrame([("Shop 0", None), ("Shop 5", 3.0), ("Shop 5 ", 4.0)], ENTITY_AMOUNT)
    replace_table(seed, path, ["entity"], seed_version())
    upsert_table(batch(spark, [(1, 0, 0, "Shop 0", float("nan"))]), path, ["entity"], message_version(), "q-0",
                 values=["amount"])
    got = table(spark, path)
    assert got["Shop 5"] == 3.0 and got["Shop 5 "] == 4.0
    assert got["Shop 0"] != got["Shop 0"]  # NaN is copied like any value


def test_any_batch_split_gives_the_same_table(spark, workdir):
    rows = B0 + B1
    whole = f"{workdir}/whole"
    split = f"{workdir}/split"
    for path in (whole, split):
        replace_table(spark.createDataFrame([], ENTITY_AMOUNT), path, ["entity"], seed_version())
    upsert_table(batch(spark, rows), whole, ["entity"], message_version(), "q-0", values=["amount"])
    for i, row in enumerate(reversed(rows)):
        upsert_table(batch(spark, [row]), split, ["entity"], message_version(), f"q-{i}", values=["amount"])
    assert table(spark, whole) == table(spark, split)


def test_compaction_keeps_the_visible_rows(spark, workdir):
    from topicflow.operators.keyed_table import compact_table, current_generation
    path = f"{workdir}/table"
    replace_table(spark.createDataFrame([], ENTITY_AMOUNT), path, ["entity"], seed_version())
    for i, rows in enumerate((B0, B1)):
        upsert_table(batch(spark, rows), path, ["entity"], message_version(), f"q-{i}", values=["amount"])
    before = table(spark, path)
    gen = current_generation(spark, path)
    assert compact_table(spark, path) == gen + 1
    assert table(spark, path) == before
    # later writes still compare against the carried versions: an older message loses
    upsert_table(batch(spark, [(0, 0, 0, "Shop 0", 99.0)]), path, ["entity"], message_version(), "q-old",
                 values=["amount"])
    assert table(spark, path) == before
