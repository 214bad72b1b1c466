"""What a micro-batch did, per topic partition, counted while it does it.

The counts are observed metrics: Spark takes them as the rows pass through the
jobs that run anyway, so they cost no pass of their own.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from topicflow.operators.sinks import write_batch
from topicflow.sources.tables import path_exists

COUNTS = ["rows_read", "messages", "set_aside", "upserted"]
_FIGURES = f"partition int, {', '.join(f'{c} bigint' for c in COUNTS)}, seconds double, batch string"


class BatchFigures:
    """The counts of one micro-batch of a topic with `partitions` partitions."""

    def __init__(self, partitions: int):
        self.partitions = partitions
        self._taken: dict[str, Observation] = {}
        self._start = time.monotonic()

    def watch(self, rows: DataFrame, partition: str | Column = "partition", **counts: Column) -> DataFrame:
        """`rows`, which count under each given name where its condition holds."""
        at, taken = F.col(partition) if isinstance(partition, str) else partition, Observation()
        self._taken.update(dict.fromkeys(counts, taken))
        return rows.observe(taken, *(F.count_if((at == p) & condition).alias(f"{name}_{p}")
                                     for name, condition in counts.items() for p in range(self.partitions)))

    def write(self, spark: SparkSession, path: str, batch: str) -> None:
        """One row per partition; a repeated micro-batch replaces its own."""
        seconds = time.monotonic() - self._start
        values = {name: taken.get for name, taken in self._taken.items()}
        rows = [(p, *(values.get(c, {}).get(f"{c}_{p}", 0) for c in COUNTS), seconds) for p in range(self.partitions)]
        write_batch(spark.createDataFrame(rows, _FIGURES.removesuffix(", batch string")).coalesce(1), path, batch)


def read_figures(spark: SparkSession, path: str) -> DataFrame:
    """The figures of every micro-batch so far; `seconds` is how long the whole micro-batch took."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], _FIGURES)
    return spark.read.schema(_FIGURES).parquet(path)
