"""A log of publish runs, by which a stopped run is continued.

A run first notes which record gets which place in the topic, then appends the
messages, then marks itself as done.  After a stop at any point, a later run
looks up which of the noted places hold their message and publishes the other
records.  Records are told apart by `seq`, never by content.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.sources.tables import list_dirs, path_exists, read_text_file, write_text_file

_PLACES = "seq bigint, partition int, offset bigint, content bigint"


def _content() -> Column:
    """Tells a run's own message from one that another publisher put in its place."""
    return F.xxhash64("key", "value").alias("content")


class PublishLog:
    """The runs that published one set of records to one topic."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _runs(self, spark: SparkSession) -> list[int]:
        return sorted(int(d[4:]) for d in list_dirs(spark, self.path) if d.startswith("run="))

    def _places(self, spark: SparkSession, run: int, which: str) -> DataFrame:
        return spark.read.schema(_PLACES).parquet(f"{self.path}/run={run}/{which}")

    def start(self, numbered: DataFrame) -> int:
        """Note where a new run puts its messages; returns the run's number."""
        run = max(self._runs(numbered.sparkSession), default=0) + 1
        numbered.select("seq", "partition", "offset", _content()).write.parquet(f"{self.path}/run={run}/planned")
        return run

    def finish(self, spark: SparkSession, run: int, which: str = "planned") -> None:
        write_text_file(spark, f"{self.path}/run={run}/done", which)

    def _settle(self, spark: SparkSession, run: int, topic: DataFrame) -> None:
        """Find out what a stopped run wrote, and note just that."""
        if path_exists(spark, f"{self.path}/run={run}/planned"):
            there = topic.select("partition", "offset", _content())
            self._places(spark, run, "planned").join(there, ["partition", "offset", "content"], "left_semi").select(
                "seq", "partition", "offset", "content").write.mode("overwrite").parquet(f"{self.path}/run={run}/written")
            self.finish(spark, run, "written")

    def written(self, spark: SparkSession, topic: DataFrame) -> DataFrame:
        """(seq, partition, offset, run) of every message that earlier runs wrote; `topic` has the stored messages."""
        parts = []
        for run in self._runs(spark):
            done = f"{self.path}/run={run}/done"
            if not path_exists(spark, done):
                self._settle(spark, run, topic)
            if path_exists(spark, done):
                parts.append(self._places(spark, run, read_text_file(spark, done)).select(
                    "seq", "partition", "offset", F.lit(run).alias("run")))
        none = spark.createDataFrame([], "seq bigint, partition int, offset bigint, run int")
        return reduce(DataFrame.unionAll, parts, none)
