"""Rewriting topics: repair framed messages, move topics to another cluster."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.avro import decode_avro
from topicflow.operators.groups import COMMIT_COLUMNS, latest_positions
from topicflow.operators.messages import distinct_messages
from topicflow.operators.sequence import neighbours, offset_bucket, rank_within
from topicflow.operators.sinks import write_folder
from topicflow.plans.common import txn_topic, visit_topic
from topicflow.session import new_run_dir
from topicflow.sources.tables import load_table
from topicflow.sources.topics import ENVELOPE_COLUMNS, append_messages
from topicflow.sources.topics import read_topic

FRAME_BYTES = 5  # a zero byte and a four-byte schema id
_REST = 2**31 - 1


def _frame_schema_id() -> Column:
    """The four bytes after the first as a big-endian signed integer."""
    unsigned = F.conv(F.hex(F.substring("value", 2, FRAME_BYTES - 1)), 16, 10).cast("bigint")
    return F.when(unsigned >= 2**31, unsigned - 2**32).otherwise(unsigned).cast("int")


def unframed(messages: DataFrame) -> DataFrame:
    """Envelope rows with the registry frame cut off transaction values that have one.

    A value is framed if a zero byte and four more precede exactly one whole
    record.  Adds `schema_id` (null where nothing was cut), `entity` and `amount`.
    """
    may_be = F.substring("value", 1, 1) == F.lit(b"\x00")
    parts = messages.select(*ENVELOPE_COLUMNS, F.when(may_be, F.substring("value", FRAME_BYTES + 1, _REST)).alias("body"))
    read = decode_avro(parts, value_col="body", keep=ENVELOPE_COLUMNS, keep_value=True, with_left_over=True,
                       only=["Entity", "Amount"])
    framed = F.col("ok") & (F.col("left_over") == 0)
    return read.select(
        "key", F.when(framed, F.col("body")).otherwise(F.col("value")).alias("value"), "topic", "partition", "offset",
        "timestamp", F.when(framed, _frame_schema_id()).alias("schema_id"),
        F.when(framed, F.col("Entity")).alias("entity"), F.when(framed, F.col("Amount")).alias("amount"))


def repair_framed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction messages sent with a schema-registry frame, without it.

    The whole topic is written anew with those values repaired and all else as
    it was; the repaired messages are returned.
    """
    stored = txn_topic(spark, data_dir)
    append_messages(unframed(stored), f"{new_run_dir(spark, 'repaired-transactions')}/topic")
    candidates = stored.filter(F.substring("value", 1, 1) == F.lit(b"\x00"))
    return distinct_messages(unframed(candidates).filter("schema_id IS NOT NULL").select(
        "partition", "offset", "schema_id", "value", "entity", "amount"))


def new_offsets(messages: DataFrame) -> DataFrame:
    """Each message's place and time once, with `new_offset` counting from 0 in every partition in the order of the old offsets."""
    return rank_within(distinct_messages(messages.select("topic", "partition", "offset", "timestamp")),
                       ["topic", "partition"], ["offset"], offset_bucket(), "new_offset")


def moved_positions(moved: DataFrame, commits: DataFrame) -> DataFrame:
    """Where every group goes on in the moved topics: at the first message it had not read.

    Positions and messages are put on one line per partition, on which each
    position looks up the next message; a position in a gap or past the end
    needs no special treatment.
    """
    where = ["topic", "partition"]
    held = latest_positions(commits).select("group_id", *where, F.col("position").alias("old_position"))
    message = F.struct("new_offset", "timestamp")
    line = moved.select(*where, "offset", F.lit(1).alias("kind"), message.alias("message")).unionByName(
        held.select(*where, F.col("old_position").alias("offset"), F.lit(0).alias("kind")).distinct(),
        allowMissingColumns=True)
    looked_up = neighbours(line, where, ["offset", "kind"], offset_bucket(), "message").filter("kind = 0").select(
        *where, F.col("offset").alias("old_position"), F.col("after").alias("next"))
    ends = moved.groupBy(*where).agg(F.count(F.lit(1)).alias("new_end"))
    end = F.coalesce("new_end", F.lit(0)).cast("bigint")
    return held.join(looked_up, [*where, "old_position"]).join(ends, where, "left").select(
        "group_id", *where, "old_position", F.coalesce("next.new_offset", end).alias("new_position"),
        end.alias("new_end"), F.col("next.timestamp").alias("next_timestamp"))


def move_topic(messages: DataFrame, moved: DataFrame, there: DataFrame, write: Callable[[DataFrame], None]) -> None:
    """Send messages to their new topic at their new offsets, but for those that are `there` since an earlier, stopped run.

    Copies are dropped by the columns that the join needs, so payloads are shuffled once.
    """
    where = ["topic", "partition"]
    missing = moved.drop("timestamp").join(
        there.select(*where, F.col("offset").alias("new_offset")).distinct(), [*where, "new_offset"], "left_anti")
    write(messages.select(*ENVELOPE_COLUMNS).dropDuplicates([*where, "offset"]).join(missing, [*where, "offset"])
          .drop("offset").withColumnRenamed("new_offset", "offset").select(*ENVELOPE_COLUMNS))


def migrate_topics(spark: SparkSession, data_dir: str, target: str | None = None,
                   read: Callable[[str], DataFrame] | None = None,
                   write: Callable[[DataFrame, str], None] | None = None) -> DataFrame:
    """Move both topics and restart every consumer group at exactly the message it had reached.

    The moved topics and the groups' commits go to folders under `target` (a
    new one by default); a rerun with the same target adds what is missing.  For
    another kind of topic, `read(name)` returns the messages that the new topic
    holds and `write(messages, name)` appends to it.
    """
    target = target or new_run_dir(spark, "migration")
    read = read or (lambda name: read_topic(spark, f"{target}/{name}"))
    write = write or (lambda messages, name: append_messages(messages, f"{target}/{name}"))
    moved = []
    for name, stored in (("txn_topic", txn_topic(spark, data_dir)), ("visit_topic", visit_topic(spark, data_dir))):
        moved.append(new_offsets(stored).checkpoint())
        move_topic(stored, moved[-1], read(name), lambda new, name=name: write(new, name))
    commits = load_table(spark, data_dir, "group_commits")
    positions = moved_positions(moved[0].unionByName(moved[1]), commits).checkpoint()
    write_folder(positions.select("group_id", "topic", "partition", F.col("new_position").alias("offset"),
                                  F.current_timestamp().alias("committed_at"), F.lit("moved").alias("metadata"))
                 .select(*COMMIT_COLUMNS), f"{target}/group_commits")
    return positions
