"""Page visits: how visitors move between sites, and a copy that can be shared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.text import ascii_lower, parse_delimited, utf8_text
from topicflow.functions.tokens import keyed_token
from topicflow.operators.messages import distinct_messages
from topicflow.operators.sequence import previous_values
from topicflow.operators.sinks import write_folder
from topicflow.plans.common import visit_topic
from topicflow.plans.reports import HOUR_MS
from topicflow.schemas import PAGE_VISIT_LAYOUT
from topicflow.session import new_run_dir
from topicflow.streaming.sessions import PAUSE_MS

def page_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """(partition, offset, ts_ms, site, ip) of every stored message that is a page visit, each once."""
    fits, visit = parse_delimited(utf8_text("value"), PAGE_VISIT_LAYOUT)
    return distinct_messages(visit_topic(spark, data_dir).filter(fits).select(
        "partition", "offset", *(visit[c].alias(c) for c in ("ts_ms", "site", "ip"))))


def site_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a visit to one site is followed by one to another, within the pause that ends a session.

    A busy visitor's visits are put in order hour by hour, never all in one task.
    """
    visits = page_visits(spark, data_dir).withColumn("site", ascii_lower(F.col("site")))
    steps = previous_values(visits, ["ip"], ["ts_ms", "partition", "offset"], F.floor(F.col("ts_ms") / HOUR_MS), ["ts_ms", "site"])
    pause = F.col("ts_ms") - F.col("prev_ts_ms")
    moves = steps.filter(F.col("prev_exists") & (pause <= PAUSE_MS) & (F.col("site") != F.col("prev_site")))
    # first per visitor, so that one pair of sites is counted by many tasks
    return moves.groupBy("prev_site", "site", "ip").agg(F.count(F.lit(1)).alias("n"), F.sum(pause).alias("pause")).groupBy(
        F.col("prev_site").alias("from_site"), F.col("site").alias("to_site")).agg(
        F.sum("n").alias("moves"), F.count(F.lit(1)).alias("visitors"), (F.sum("pause") / F.sum("n")).alias("mean_pause_ms"))


def share_visits(spark: SparkSession, data_dir: str, secret: bytes, path: str | None = None) -> DataFrame:
    """The page visits with a token in place of each visitor's address.

    The copy to hand on goes to `path` (by default a new folder).  It has no
    key, partition or offset, which hint at the address, and is in order of
    time, so that the order of its rows tells nothing either.  Returned with
    partition and offset, for the topic's owner.
    """
    visits = page_visits(spark, data_dir)
    visits = visits.select("partition", "offset", "ts_ms", "site", keyed_token(F.col("ip"), secret).alias("visitor")).checkpoint()
    write_folder(visits.select("ts_ms", "site", "visitor").repartitionByRange("ts_ms", "visitor").sortWithinPartitions(
        "ts_ms", "visitor", "site"), path or new_run_dir(spark, "shared-visits"))
    return visits
