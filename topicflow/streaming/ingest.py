"""Keep the latest amount per entity up to date from the Avro transaction topic."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.avro import decode_avro
from topicflow.operators.groups import CommitLog
from topicflow.operators.keyed_table import VERSION, compacting_upserts, last_reset, replace_table, table_exists
from topicflow.operators.latest import latest_by_key
from topicflow.operators.sinks import write_batch
from topicflow.schemas import ENTITY_AMOUNT
from topicflow.sources.catalog import TopicInfo
from topicflow.streaming.delivery import Reader, once_per_message
from topicflow.streaming.figures import BatchFigures
from topicflow.streaming.runner import DEFAULT_TRIGGER, persisted, run_id_for, run_stream
from topicflow.streaming.source import topic_stream

_ORDER = ["timestamp", "partition", "offset"]
_FLOOR = dt.datetime(1, 1, 1, tzinfo=dt.timezone.utc)


def message_version() -> Column:
    """Which message wins per entity: the greatest (create time, partition, offset)."""
    return F.struct(*_ORDER)


def seed_version() -> Column:
    """Rows loaded from an existing table lose to any message."""
    return F.struct(F.lit(_FLOOR).alias("timestamp"), F.lit(-1).alias("partition"),
                    F.lit(-1).cast("bigint").alias("offset"))


def create_entity_table(spark: SparkSession, table: str, seed: DataFrame | None = None) -> int:
    """Start (or restart) the keyed table, optionally filled from existing rows."""
    rows = seed.select("entity", "amount") if seed is not None else spark.createDataFrame([], ENTITY_AMOUNT)
    return replace_table(rows, table, ["entity"], seed_version())


def entity_amounts(decoded: DataFrame) -> DataFrame:
    """Keep entity and amount of each decoded transaction, renamed to lower case."""
    return decoded.select(
        "partition", "offset", "timestamp",
        F.col("Entity").alias("entity"), F.col("Amount").alias("amount"),
    )


def ingest_transactions(
    spark: SparkSession,
    source: str | DataFrame,
    info: TopicInfo,
    table: str | Callable[[DataFrame, str], None],
    checkpoint: str,
    quarantine: str,
    trigger: str = DEFAULT_TRIGGER,
    run_for: float | None = None,
    until_drained: bool = False,
    reset: bool = False,
    seed: DataFrame | None = None,
    start: str = "earliest",
    commits: CommitLog | None = None,
    group: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_after: int = 100,
    figures: str | None = None,
) -> None:
    """Stream the topic into the keyed table, one upsert per micro-batch.

    The value layout comes from the catalog and unsupported layouts are refused
    before anything starts.  Payloads that cannot be decoded go to
    `quarantine`.  `reset` (or a missing table) empties the table, or fills it
    from `seed` when given, and every reset has its own checkpoint under
    `checkpoint`, so it never resumes an old position.  With `commits` and
    `group` the read starts at the group's committed positions and each
    micro-batch commits new ones.  After `compact_after` micro-batches the
    table's visible rows are written anew.

    `source` is a topic folder or any stream of envelope rows.  `table` is a
    folder or, for a table kept elsewhere, a function that is given each
    micro-batch's latest row per entity (entity, amount, timestamp, partition,
    offset) and the micro-batch's name.  It must keep the row with the greatest
    (timestamp, partition, offset), and may be given the same rows again; such
    a table is reset by its owner, together with the checkpoint.

    `figures` names a folder for each micro-batch's own figures per partition
    (see `figures.read_figures`): rows read, messages not seen before, those set
    aside, entities upserted, and the seconds it took.
    """
    fields = info.avro_fields()
    if isinstance(table, str):
        if reset or not table_exists(spark, table):
            create_entity_table(spark, table, seed)
        checkpoint = f"{checkpoint.rstrip('/')}/reset={last_reset(spark, table)}"
        write = compacting_upserts(spark, table, ["entity"], message_version(), ["amount"], compact_after)
    else:
        if reset or seed is not None:
            raise ValueError("a table kept elsewhere is reset and filled by its owner")

        def write(rows: DataFrame, batch: str, watch: Callable[[DataFrame], DataFrame]) -> None:
            table(watch(latest_by_key(rows, ["entity"], _ORDER, ["amount", *_ORDER])), batch)

    run = run_id_for(checkpoint)
    reader = Reader(spark, source, info.topic, checkpoint, start, commits, group)

    def upsert(messages: DataFrame, batch: str, counts: BatchFigures | None = None) -> None:
        decoded = decode_avro(messages, fields=fields, keep=["partition", "offset", "timestamp"],
                              with_reason=True, keep_value=True, only=["Entity", "Amount"])
        def watch(rows: DataFrame) -> DataFrame:
            at = F.col(f"{VERSION}.partition" if VERSION in rows.columns else "partition")
            return rows if counts is None else counts.watch(rows, at, upserted=F.lit(True))

        if counts is not None:
            decoded = counts.watch(decoded, messages=F.lit(True), set_aside=~F.col("ok"))
        with persisted(decoded) as b:
            write_batch(b.filter(~F.col("ok")).select("partition", "offset", "value", "reason"), quarantine, batch)
            write(entity_amounts(b.filter(F.col("ok"))), batch, watch=watch)

    def counted(batch: DataFrame, batch_id: int) -> None:
        counts = BatchFigures(info.partitions)
        once_per_message(reader, run, lambda fresh, name: upsert(fresh, name, counts))(
            counts.watch(batch, rows_read=F.lit(True)), batch_id)
        counts.write(batch.sparkSession, figures, f"{run}-{batch_id}")

    # copies of a message cannot change the table, so only a group and the figures keep track of what was read
    handle = (counted if figures is not None else once_per_message(reader, run, upsert) if group is not None
              else lambda batch, batch_id: upsert(batch, f"{run}-{batch_id}"))
    run_stream(topic_stream(spark, reader, max_files_per_trigger), handle, checkpoint, trigger=trigger,
               run_for=run_for, until_drained=until_drained)
