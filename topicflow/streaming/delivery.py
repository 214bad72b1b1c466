"""Deliver each stored message once per reader, in whatever order its files appear.

A reader is placed once, when it first starts: at its group's committed
positions, at the topic's end, or at the beginning.  From then on the
checkpoint decides which files are new, and no offset is taken as a sign that a
message was read: files with lower offsets may become visible after files with
higher ones.  Stored copies of a message that arrive in a later micro-batch are
recognised by (topic, partition, offset) in a table of the offsets delivered so
far.  It holds ranges, so a contiguous stream leaves one range per partition and
offset bucket, however many messages and micro-batches it had.  A micro-batch
lists, reads and rewrites only the buckets of each partition that it touches.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Container
from contextlib import nullcontext
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from topicflow.operators.groups import CommitLog
from topicflow.operators.messages import distinct_messages
from topicflow.operators.offset_ranges import RANGES, as_ranges, merge_ranges, split_by_ranges
from topicflow.operators.sequence import OFFSET_BUCKET
from topicflow.operators.sinks import BATCH_COL, write_batch
from topicflow.sources.tables import list_dirs, path_exists, read_text_file, remove_folder, write_text_file
from topicflow.sources.topics import end_offsets, read_topic
from topicflow.streaming.runner import persisted

_KEYS = ["topic", "partition", "offset"]
_DELIVERED = f"{RANGES}, {BATCH_COL} string"

Cell = tuple[int, int]


def _by_partition(rows: DataFrame, column: str) -> dict[int, int]:
    """One number per topic partition."""
    return {r["partition"]: r[column] for r in rows.collect()}


def at_or_after(starts: dict[int, int]) -> Column:
    """Messages from the start offset of their partition on; literals, so that Parquet can skip row groups."""
    if not starts:
        return F.lit(True)
    placed = [(F.col("partition") == p) & (F.col("offset") >= o) for p, o in sorted(starts.items())]
    return reduce(or_, placed, ~F.col("partition").isin(sorted(starts)))


class Reader:
    """One reader's start in a topic and the messages it was given.

    A group's reader keeps its table beside the commit log, so a new checkpoint
    goes on where the group stopped; when someone else commits other positions
    for the group, its reader starts afresh from those.  A reader without a
    group keeps everything under its checkpoint.

    `source` is a topic folder or any stream of envelope rows, such as a Kafka
    topic's.  Such a stream has a start of its own and gives each partition in
    order, so a group's position is where the delivered messages end.
    """

    def __init__(self, spark: SparkSession, source: str | DataFrame | None, topic: str | None, checkpoint: str,
                 start: str = "earliest", commits: CommitLog | None = None, group: str | None = None):
        if start not in ("earliest", "latest"):
            raise ValueError("start must be 'earliest' or 'latest'")
        if start == "latest" and not isinstance(source, str):
            raise ValueError("a stream passed in starts where it was told to")
        self.source, self.topic, self.commits, self.group = source, topic, commits, group
        given: dict[int, int] = {}
        self.folder = f"{checkpoint.rstrip('/')}/reader"
        if group is not None:
            given = _by_partition(commits.given_positions(spark, group, topic), "position")
            name = json.dumps([group, topic, sorted(given.items())])
            self.folder = f"{commits.log_dir.rstrip('/')}-readers/{hashlib.sha1(name.encode()).hexdigest()[:16]}"
        marker = f"{self.folder}/start.json"
        if not path_exists(spark, marker):
            ends = _by_partition(end_offsets(read_topic(spark, source)), "end_offset") if start == "latest" else {}
            write_text_file(spark, marker, json.dumps({**ends, **given}))
        self.starts = {int(p): o for p, o in json.loads(read_text_file(spark, marker)).items()}
        committed = {} if group is None else _by_partition(commits.positions(spark, group, topic), "position")
        self.positions = {**self.starts, **committed}
        self.ends = dict(self.positions)
        self._spans: list[Row] = []
        self._near: DataFrame | None = None
        self._written: dict[Cell, str] = {}
        self._replaced: tuple[str, list[str]] = ("", [])

    def _delivered(self, spark: SparkSession, buckets: dict[int, Container[int]]) -> DataFrame | None:
        """Ranges of delivered offsets in the given buckets of each partition."""
        path = f"{self.folder}/delivered"
        kept = [f"{path}/partition={p}/{d}" for p, wanted in sorted(buckets.items())
                for d in list_dirs(spark, f"{path}/partition={p}") if d.startswith("bucket=") and int(d[7:]) in wanted]
        return spark.read.schema(_DELIVERED).option("basePath", path).parquet(*kept) if kept else None

    def unread(self, messages: DataFrame, name: str) -> DataFrame:
        """Of the distinct messages of micro-batch `name`, those that no other micro-batch had."""
        spark = messages.sparkSession
        self._drop_replaced(spark, name)
        bucket = F.floor(F.col("offset") / OFFSET_BUCKET).cast("bigint").alias("bucket")
        self._spans = messages.groupBy("partition", bucket).agg(
            F.min("offset").alias("low"), F.max("offset").alias("high")).collect()
        touched: dict[int, set[int]] = {}
        for r in self._spans:
            touched.setdefault(r["partition"], set()).add(r["bucket"])
        seen = self._delivered(spark, touched)
        self._near = None if seen is None else seen.filter(F.col(BATCH_COL) != name).drop(BATCH_COL)
        if self._near is None:
            return messages
        met = self._near.join(spark.createDataFrame(self._spans, "partition int, bucket bigint, low bigint, high bigint"),
                              ["partition", "bucket"]).filter("first <= high AND last >= low")
        if met.isEmpty():  # as for every new part of a topic
            return messages
        again = split_by_ranges(messages.select(*_KEYS), met.select(*self._near.columns), OFFSET_BUCKET).filter("inside")
        return messages.join(again.select(*_KEYS), _KEYS, "left_anti")

    def record(self, fresh: DataFrame, name: str, run_id: str, batch_id: int) -> None:
        """Note the messages as delivered and, for a group, commit how far it has read without a hole."""
        if not self._spans:
            return
        # This comes last: the write drops the cached `fresh`, which was compared with the same table.
        self._note(fresh, name)
        if self.group is None:
            return
        spark, ends = fresh.sparkSession, {}
        for r in self._spans:
            ends[r["partition"]] = max(r["high"] + 1, ends.get(r["partition"], self.ends.get(r["partition"], 0)))
        self.ends.update(ends)
        if isinstance(self.source, str):
            ends = self._without_holes(spark, ends)
        self.positions.update(ends)
        self.commits.commit(spark, ends, self.group, self.topic, run_id, batch_id)

    def _note(self, fresh: DataFrame, name: str) -> None:
        """Write the touched buckets anew, with the micro-batch's offsets merged in."""
        path, ranges = f"{self.folder}/delivered", as_ranges(fresh, OFFSET_BUCKET)
        if self._near is not None:
            ranges = ranges.unionByName(self._near)
        write_batch(merge_ranges(ranges), path, name, ["partition", "bucket"])
        cells = [(r["partition"], r["bucket"]) for r in self._spans]
        self._replaced = name, [f"{path}/partition={p}/bucket={b}/{BATCH_COL}={self._written[p, b]}" for p, b in cells
                                if self._written.get((p, b), name) != name]
        self._written.update(dict.fromkeys(cells, name))

    def _drop_replaced(self, spark: SparkSession, name: str) -> None:
        """Remove what the micro-batch before `name` replaced, if this reader wrote it; that one is done for good."""
        by, folders = self._replaced
        if by != name:
            for folder in folders:
                remove_folder(spark, folder)
            self._replaced = by, []

    def _without_holes(self, spark: SparkSession, ends: dict[int, int]) -> dict[int, int]:
        """The ends, or where a stored message below them is still unread, that message."""
        starts = {p: self.positions.get(p, 0) for p in ends}
        ahead = reduce(or_, [(F.col("partition") == p) & (F.col("offset") >= starts[p]) & (F.col("offset") < end)
                             for p, end in sorted(ends.items())])
        seen = self._delivered(spark, {p: range(starts[p] // OFFSET_BUCKET, end // OFFSET_BUCKET + 1)
                                       for p, end in ends.items()})
        waiting = read_topic(spark, self.source).select(*_KEYS).filter(ahead)
        if seen is not None:
            waiting = split_by_ranges(waiting, seen.drop(BATCH_COL), OFFSET_BUCKET).filter("NOT inside")
        holes = _by_partition(waiting.groupBy("partition").agg(F.min("offset").alias("first")), "first")
        return {p: holes.get(p, end) for p, end in ends.items()}


def once_per_message(reader: Reader, run: str,
                     process: Callable[[DataFrame, str], None]) -> Callable[[DataFrame, int], None]:
    """A micro-batch function that hands `process` only unread messages, then records them.

    The micro-batch is read from its source once; everything after that uses
    its cached messages.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        name = f"{run}-{batch_id}"
        with persisted(distinct_messages(batch)) as messages:
            fresh = reader.unread(messages, name)
            with nullcontext() if fresh is messages else persisted(fresh):
                process(fresh, name)
                reader.record(fresh, name, run, batch_id)

    return handle
