"""Distributed generators of page visits and transactions, built with `spark.range`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def generate_page_visits(spark: SparkSession, n: int, seed: int = 42, start_ms: int = 1704067200000) -> DataFrame:
    """`n` visits: time `start_ms + id`, site `www.example.com`, address `10.55.61.<x>`.

    The last octet is uniform in 0..254, taken from a seeded hash of the row id
    so the rows are the same at any parallelism.
    """
    if n <= 0:
        return spark.range(0).select(
            F.col("id").alias("seq"), F.lit(0).cast("bigint").alias("ts_ms"),
            F.lit("").alias("site"), F.lit("").alias("ip"))
    octet = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string"))), 1, 8), 16, 10)
    return spark.range(n).select(
        F.col("id").alias("seq"),
        (F.lit(start_ms) + F.col("id")).alias("ts_ms"),
        F.lit("www.example.com").alias("site"),
        F.concat(F.lit("10.55.61."), (octet.cast("bigint") % 255).cast("string")).alias("ip"),
    )


def generate_transactions(spark: SparkSession, n: int) -> DataFrame:
    """`n` transactions `Shop 0` .. `Shop n-1`; the other fields are fixed sample values."""
    return spark.range(max(n, 0)).select(
        F.col("id").alias("seq"),
        F.concat(F.lit("Shop "), F.col("id").cast("string")).alias("Entity"),
        F.lit("GR").alias("Country"),
        F.lit("Right Here").alias("Address"),
        F.lit("123456").alias("PostCode"),
        F.lit(1.2).alias("Latitude"),
        F.lit(0.3).alias("Longitude"),
        F.lit(6.023).alias("Amount"),
        F.lit("$").alias("Currency"),
    )
