"""Idempotent batch writes for micro-batch sinks and quarantine folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_COL = "batch"


def write_batch(df: DataFrame, path: str, batch_id: str | int, partition_by: Sequence[str] = (),
                fmt: str = "parquet") -> None:
    """Write one batch so that writing it again replaces it instead of adding to it.

    Rows go to `<path>/<partition_by=...>/batch=<id>/` with dynamic partition
    overwrite: a replayed micro-batch rewrites only its own folders and every
    other batch stays as it is.  Streaming callers pass `<query id>-<batch id>`
    so that two queries writing one folder never share a batch name.
    """
    (
        df.withColumn(BATCH_COL, F.lit(str(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH_COL)
        .format(fmt)
        .save(path)
    )


def write_folder(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> None:
    """Write a whole result folder (a new folder per run)."""
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
