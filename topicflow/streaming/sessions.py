"""Visitor sessions from page visits, kept up to date whatever order the visits arrive in."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.functions.text import ascii_lower
from topicflow.operators.keyed_table import compacting_upserts, read_table, replace_table, table_exists
from topicflow.operators.sinks import BATCH_COL, write_batch
from topicflow.sources.catalog import TopicInfo
from topicflow.streaming.archive import parse_visits
from topicflow.streaming.delivery import Reader, once_per_message
from topicflow.streaming.runner import AVAILABLE_NOW, persisted, run_id_for, run_stream
from topicflow.streaming.source import topic_stream

PAUSE_MS = 1_800_000
DAY_MS = 86_400_000
_PART = ["ip", "start_ms", "site"]
_PARTS = "ip string, start_ms bigint, site string, end_ms bigint, visits bigint"
_SESSIONS = "ip string, start_ms bigint, end_ms bigint, visits bigint, sites bigint, removed boolean"


def visit_parts(visits: DataFrame) -> DataFrame:
    """Visits of one address to one site within one slot of the pause's length, as one row.

    Two visits in a slot are never further apart than the pause, so they always
    share a session.
    """
    return visits.groupBy("ip", ascii_lower(F.col("site")).alias("site"),
                          F.floor(F.col("ts_ms") / PAUSE_MS).alias("slot")).agg(
        F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms"), F.count(F.lit(1)).alias("visits"),
    ).drop("slot")


def touched_times(visits: DataFrame, most: int = 64) -> list[tuple[int, int]]:
    """The spans of time in which sessions can meet the visits, at most `most`.

    Visits of one day make one span, so a single visit with a wrong time adds a
    short span of its own.  Where there are more, the nearest ones are joined.
    """
    days = visits.groupBy(F.floor(F.col("ts_ms") / DAY_MS).alias("day")).agg(F.min("ts_ms").alias("low"), F.max("ts_ms").alias("high"))
    spans = [(r["low"] - PAUSE_MS, r["high"] + PAUSE_MS) for r in days.orderBy("low").collect()]
    gaps = sorted((after[0] - before[1] for before, after in zip(spans, spans[1:])), reverse=True)
    least = max(gaps[most - 1] if len(gaps) >= most else 0, 0)
    joined: list[tuple[int, int]] = []
    for low, high in spans:
        if joined and low - joined[-1][1] <= least:
            low = joined.pop()[0]
        joined.append((low, high))
    return joined


def parts_by_slot(new: DataFrame, stored: DataFrame) -> DataFrame:
    """New parts and those of stored sessions, dealt out by address and the slot they start in."""
    parts = new.withColumn("is_new", F.lit(True)).unionByName(stored.withColumn("is_new", F.lit(False)))
    return parts.withColumn("slot", F.floor(F.col("start_ms") / PAUSE_MS)).repartition("ip", "slot")


def joined_sessions(parts: DataFrame) -> DataFrame:
    """The parts, each with the session it belongs to now (`first_ms`, `last_ms`).

    Sessions without new visits are left out.  Parts are first merged by
    the slot they start in, so an address has a row per slot, not per visit,
    when its rows are put in order.
    """
    spans = parts.groupBy("ip", "slot").agg(
        F.min("start_ms").alias("low"), F.max("end_ms").alias("high"), F.bool_or("is_new").alias("has_new"))
    in_order = Window.partitionBy("ip").orderBy("slot")
    before = F.max("high").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(before.isNull() | (F.col("low") - before > PAUSE_MS), F.col("low"))
    session = Window.partitionBy("ip", "first_ms")
    placed = (
        spans.withColumn("starts", starts).withColumn("first_ms", F.max("starts").over(in_order))
        .select("ip", "slot", "first_ms", F.max("high").over(session).alias("last_ms"),
                F.max("has_new").over(session).alias("changed"))
        .filter("changed").drop("changed")
    )
    return parts.join(placed, ["ip", "slot"]).drop("slot")


def changed_parts(joined: DataFrame) -> DataFrame:
    """The visits per session and site as they are now.

    A stored session that another one took in stays, with the new end and no visits.
    """
    was = F.when(F.col("is_new"), F.col("first_ms")).otherwise(F.col("start_ms"))
    places = joined.withColumn("place", F.explode(F.array_distinct(F.array("first_ms", was))))
    visits = F.when(F.col("place") == F.col("first_ms"), F.col("visits")).otherwise(0)
    return places.groupBy("ip", F.col("place").alias("start_ms"), "site").agg(
        F.max("last_ms").alias("end_ms"), F.sum(visits).alias("visits"))


def visitor_sessions(spark: SparkSession, source: str | DataFrame, info: TopicInfo,
                     table: str | Callable[[DataFrame, str], None], checkpoint: str, quarantine: str,
                     trigger: str = AVAILABLE_NOW, run_for: float | None = None,
                     max_files_per_trigger: int | None = None, compact_after: int = 100) -> None:
    """Keep a table of sessions: an address's visits with pauses of at most 30 minutes.

    A late visit extends a stored session or joins two, whose later one is then
    removed.  Any order and any split into micro-batches gives the same table.
    Values that are no page visit go to `quarantine`.

    `source` is a topic folder or any stream of envelope rows.  `table` is a
    folder (see `read_sessions`) or a function that is given the changed rows
    (ip, start_ms, end_ms, visits, sites, removed) and the micro-batch's name,
    and may be given the same ones again.

    The visits per session and site are kept beside the checkpoint.  A
    micro-batch reads those of the time its own visits touch, and leaves out
    what an earlier, stopped attempt at it wrote.
    """
    layout = info.text_layout()
    root = checkpoint.rstrip("/")
    run, state = run_id_for(root), f"{root}/sessions"
    version = F.col("version")
    if not table_exists(spark, state):
        replace_table(spark.createDataFrame([], _PARTS), state, _PART, F.lit(-1).cast("bigint"))
    keep = compacting_upserts(spark, state, _PART, version, ["end_ms", "visits"], compact_after)
    write = table
    if isinstance(table, str):
        if not table_exists(spark, table):
            replace_table(spark.createDataFrame([], _SESSIONS), table, ["ip", "start_ms"], F.lit(-1).cast("bigint"))
        upsert = compacting_upserts(spark, table, ["ip", "start_ms"], version, ["end_ms", "visits", "sites", "removed"],
                                    compact_after)

        def write(rows: DataFrame, batch: str) -> None:
            upsert(rows.withColumn("version", F.lit(int(batch.rsplit("-", 1)[1])).cast("bigint")), batch)

    def update(fresh: DataFrame, batch: str) -> None:
        read = parse_visits(fresh, layout)
        write_batch(read.filter("NOT ok").select("partition", "offset", "value"), quarantine, batch)
        with persisted(visit_parts(read.filter("ok"))) as new:
            times = touched_times(new.select(F.explode(F.array("start_ms", "end_ms")).alias("ts_ms")))
            if not times:
                return
            # a session's end only grows, so its newest rows are among those that reach the visits
            near = reduce(or_, ((F.col("end_ms") >= low) & (F.col("start_ms") <= high) for low, high in times))
            stored = read_table(spark, state, where=near & (F.col(BATCH_COL) != batch)).filter("visits > 0")
            stored = stored.join(new.select("ip").distinct(), "ip", "left_semi")
            with persisted(parts_by_slot(new, stored)) as parts, persisted(changed_parts(joined_sessions(parts))) as changed:
                write(changed.groupBy("ip", "start_ms").agg(
                    F.max("end_ms").alias("end_ms"), F.sum("visits").alias("visits"), F.count_if(F.col("visits") > 0).alias("sites"),
                    (F.sum("visits") == 0).alias("removed")), batch)
                number = F.lit(int(batch.rsplit("-", 1)[1])).cast("bigint")
                keep(changed.withColumn("version", number), batch)

    reader = Reader(spark, source, info.topic, root)
    run_stream(topic_stream(spark, reader, max_files_per_trigger), once_per_message(reader, run, update), f"{root}/query",
               trigger=trigger, run_for=run_for)


def read_sessions(spark: SparkSession, table: str) -> DataFrame:
    """The sessions in a table folder."""
    return read_table(spark, table).filter("NOT removed").drop("removed")
