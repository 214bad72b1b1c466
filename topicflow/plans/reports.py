"""Business reports from the topics: shop turnover by day, site traffic by hour, unusual amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.functions.avro import decode_avro
from topicflow.functions.text import ascii_lower, parse_delimited, utf8_text
from topicflow.operators.messages import distinct_messages
from topicflow.operators.sequence import rank_within
from topicflow.operators.sinks import write_folder
from topicflow.plans.common import txn_topic, visit_topic
from topicflow.schemas import PAGE_VISIT_LAYOUT
from topicflow.session import new_run_dir
from topicflow.streaming.archive import utc_day

HOUR_MS = 3_600_000
_TURNOVER = "entity string, currency string, transactions bigint, turnover double, day date"


def daily_shop_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and turnover per UTC day, shop and currency, written partitioned by day.

    A message sent again has the payload and create time of the first, in
    whatever partition, and counts once, as stored copies do.  The payload's
    SHA-256 stands for it in the shuffle.  NaN and infinite amounts count as
    transactions but add nothing to the turnover.
    """
    messages = txn_topic(spark, data_dir).select("timestamp", "value", F.sha2("value", 256).alias("digest"))
    sent = decode_avro(messages, keep=["timestamp", "digest"], only=["Entity", "Amount", "Currency"]).filter("ok")
    once = sent.groupBy("timestamp", "digest", "Entity", "Currency").agg(F.first("Amount").alias("amount"))
    finite = F.when(F.abs("amount") < F.lit(float("inf")), F.col("amount"))
    report = once.groupBy(
        F.col("Entity").alias("entity"), F.col("Currency").alias("currency"), utc_day(F.col("timestamp")).alias("day"),
    ).agg(F.count(F.lit(1)).alias("transactions"), F.coalesce(F.sum(finite), F.lit(0.0)).alias("turnover"))
    path = new_run_dir(spark, "shop-turnover")
    write_folder(report.hint("rebalance", "day"), path, partition_by=["day"])
    return spark.read.schema(_TURNOVER).parquet(path).select("day", "entity", "currency", "transactions", "turnover")


def unusual_transactions(spark: SparkSession, data_dir: str, times: float = 20.0, least: int = 20) -> DataFrame:
    """Transactions of at least `times` the shop's usual amount in that currency, refunds included.

    Usual is the exact median of the amounts' sizes, for shops with at least
    `least` transactions.  A message sent again counts once.  A busy shop's
    amounts are ranked in ranges of size, so no task sorts them all.
    """
    messages = txn_topic(spark, data_dir).select("partition", "offset", "timestamp", "value", F.sha2("value", 256).alias("digest"))
    sent = decode_avro(messages, keep=["partition", "offset", "timestamp", "digest"], only=["Entity", "Amount", "Currency"]).filter("ok")
    shop = ["entity", "currency"]
    once = (
        sent.filter(F.abs("Amount") < F.lit(float("inf")))
        .groupBy("timestamp", "digest", F.col("Entity").alias("entity"), F.col("Currency").alias("currency"))
        .agg(F.min(F.struct("partition", "offset")).alias("at"), F.first("Amount").alias("amount"))
        .select("at.*", "timestamp", *shop, "amount", F.abs("amount").alias("size")).checkpoint()
    )
    sizes = once.groupBy(*shop).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)
    in_order = rank_within(once.select(*shop, "size"), shop, ["size"], F.floor(F.log2(F.col("size") + 1) * 64), "rank")
    middle = (F.col("rank") == F.floor((F.col("n") - 1) / 2)) | (F.col("rank") == F.floor(F.col("n") / 2))
    usual = in_order.join(sizes, shop).filter(middle).groupBy(*shop).agg(F.avg("size").alias("usual")).filter("usual > 0")
    return once.join(usual, shop).filter(F.col("size") >= times * F.col("usual")).select(
        "partition", "offset", "timestamp", *shop, "amount", "usual")


def site_traffic_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, distinct visitors and first-time visitors per site and hour of visit time.

    Visits are first counted per site, visitor and hour.  What is left of one
    visitor at one site is a row per hour, however many visits they made, and
    the first of these rows is where they are new.
    """
    fits, visit = parse_delimited(utf8_text("value"), PAGE_VISIT_LAYOUT)
    visits = distinct_messages(visit_topic(spark, data_dir).filter(fits).select(
        "partition", "offset", ascii_lower(visit["site"]).alias("site"), visit["ip"].alias("ip"),
        (visit["ts_ms"] - visit["ts_ms"] % HOUR_MS).alias("hour_ms")))
    per_visitor = visits.groupBy("site", "ip", "hour_ms").agg(F.count(F.lit(1)).alias("n"))
    first_hour = F.min("hour_ms").over(Window.partitionBy("site", "ip"))
    return per_visitor.withColumn("is_new", F.col("hour_ms") == first_hour).groupBy("site", "hour_ms").agg(
        F.sum("n").alias("visits"), F.count(F.lit(1)).alias("visitors"), F.count_if("is_new").alias("new_visitors"))
