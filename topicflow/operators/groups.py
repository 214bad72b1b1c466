"""Consumer-group positions kept as a commit log table.

A group's committed position in a partition is the offset of its commit with
the latest `committed_at` (ties: the larger offset): the next offset it
reads.  New commits are appended to a log folder, one batch folder per
micro-batch, so a replayed batch commits the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow.operators.sinks import BATCH_COL, write_batch
from topicflow.sources.tables import path_exists

COMMIT = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)
COMMIT_COLUMNS = [f.name for f in COMMIT.fields]
#: Metadata of commits that a reader made itself.
OWN_COMMIT = "delivered"


def latest_positions(commits: DataFrame) -> DataFrame:
    """(group_id, topic, partition, position, last_commit) from a commit log."""
    last = F.max_by(F.struct("offset", "committed_at"), F.struct("committed_at", "offset"))
    return commits.groupBy("group_id", "topic", "partition").agg(last.alias("__c")).select(
        "group_id", "topic", "partition",
        F.col("__c.offset").alias("position"), F.col("__c.committed_at").alias("last_commit"),
    )


class CommitLog:
    """Commits of all groups: an optional existing table plus our appended log folder."""

    def __init__(self, log_dir: str, existing: DataFrame | None = None):
        self.log_dir = log_dir
        self.existing = existing

    def read(self, spark: SparkSession) -> DataFrame:
        parts = []
        if self.existing is not None:
            parts.append(self.existing.select(*COMMIT_COLUMNS))
        if path_exists(spark, self.log_dir):
            schema = T.StructType(COMMIT.fields + [T.StructField(BATCH_COL, T.StringType())])
            parts.append(spark.read.schema(schema).parquet(self.log_dir).select(*COMMIT_COLUMNS))
        if not parts:
            return spark.createDataFrame([], COMMIT)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def positions(self, spark: SparkSession, group: str, topic: str) -> DataFrame:
        """(partition, position) of one group on one topic."""
        return latest_positions(self.read(spark).filter(
            (F.col("group_id") == group) & (F.col("topic") == topic))).select("partition", "position")

    def given_positions(self, spark: SparkSession, group: str, topic: str) -> DataFrame:
        """The positions that others set for a group, without those its own reads committed."""
        own = F.col("metadata").eqNullSafe(OWN_COMMIT)
        return latest_positions(self.read(spark).filter(
            (F.col("group_id") == group) & (F.col("topic") == topic) & ~own)).select("partition", "position")

    def commit(self, spark: SparkSession, positions: dict[int, int], group: str, topic: str, run_id: str,
               batch_id: int | str) -> None:
        """Commit the next offset to read of each partition.

        `run_id` names the reading query (one per checkpoint), so batch numbers
        of a query started afresh never replace an earlier query's commits.
        """
        rows = spark.createDataFrame(sorted(positions.items()), "partition int, offset bigint").select(
            F.lit(group).alias("group_id"), F.lit(topic).alias("topic"), "partition", "offset",
            F.current_timestamp().alias("committed_at"), F.lit(OWN_COMMIT).alias("metadata"),
        )
        write_batch(rows.coalesce(1), self.log_dir, f"{run_id}-{batch_id}", partition_by=["group_id", "topic"])
