"""Intermediate results kept in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from topicflow.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet under the shared checkpoint folder and read it back.

    Work before this point is not repeated when the result is read several
    times or when an executor is lost, and the frame read back carries no
    partitioning, so adaptive execution may split its hot keys in later joins.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
