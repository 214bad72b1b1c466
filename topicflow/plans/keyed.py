"""The keyed entity table: streaming ingest, full rebuild, point-in-time view, reconcile, upsert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.avro import decode_avro
from topicflow.operators.groups import CommitLog
from topicflow.operators.keyed_table import VERSION, read_table, replace_table
from topicflow.operators.keyed_table import upsert_table as upsert
from topicflow.operators.latest import latest_by_key
from topicflow.plans.common import TXN_TOPIC, catalog_info, decodable_transactions, txn_topic, txn_topic_path
from topicflow.session import new_run_dir
from topicflow.sources.tables import load_table
from topicflow.streaming.figures import read_figures
from topicflow.streaming.ingest import ingest_transactions as run_ingest
from topicflow.streaming.runner import AVAILABLE_NOW

AS_OF = dt.datetime(2026, 3, 5, 12, 0, 0, tzinfo=dt.timezone.utc)
INGEST_GROUP = "txn-ingest"


def latest_amounts(decoded: DataFrame) -> DataFrame:
    """Amount of each entity's latest message by (timestamp, partition, offset)."""
    return latest_by_key(decoded.select(F.col("Entity").alias("entity"), F.col("Amount").alias("amount"),
                                        "timestamp", "partition", "offset"),
                         ["entity"], ["timestamp", "partition", "offset"], ["amount", "timestamp"])


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: stream the whole transaction topic into the keyed table seeded from entity_amounts.

    Runs the checkpointed ingest, with a trigger every 2 s, until it has read
    all that is stored, and returns the table.
    """
    root = new_run_dir(spark, "ingest")
    info = catalog_info(spark, data_dir, TXN_TOPIC)
    run_ingest(spark, txn_topic_path(data_dir), info, f"{root}/table", f"{root}/checkpoint",
               f"{root}/quarantine", until_drained=True, seed=load_table(spark, data_dir, "entity_amounts"))
    return read_table(spark, f"{root}/table")


def ingest_run_report(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """What the ingest read, set aside and changed, per partition of the transaction topic.

    An entity counts where its latest message is stored: as inserted if the
    table did not have it before the run, else as overwritten.
    """
    root = new_run_dir(spark, "ingest-report")
    info, seed = catalog_info(spark, data_dir, TXN_TOPIC), load_table(spark, data_dir, "entity_amounts")
    run_ingest(spark, txn_topic_path(data_dir), info, f"{root}/table", f"{root}/checkpoint", f"{root}/quarantine",
               trigger=AVAILABLE_NOW, seed=seed, max_files_per_trigger=max_files_per_trigger, figures=f"{root}/figures")
    read = read_figures(spark, f"{root}/figures").groupBy("partition").agg(
        *(F.sum(c).alias(c) for c in ("rows_read", "messages", "set_aside"))).filter("rows_read > 0")
    written = read_table(spark, f"{root}/table", with_version=True).select(
        "entity", F.col(f"{VERSION}.partition").alias("partition")).filter("partition >= 0")
    changed = written.join(seed.select("entity", F.lit(True).alias("known")), "entity", "left").groupBy("partition").agg(
        F.count_if(F.col("known").isNull()).alias("inserted"), F.count_if("known").alias("overwritten"))
    return read.join(changed, "partition", "left").na.fill(0)


def ingest_resume_from_commits(spark: SparkSession, data_dir: str, group: str = INGEST_GROUP) -> DataFrame:
    """Restart the ingest from the ingest group's committed positions and bring the table up to date."""
    root = new_run_dir(spark, "ingest-resume")
    info = catalog_info(spark, data_dir, TXN_TOPIC)
    log = CommitLog(f"{root}/commits", existing=load_table(spark, data_dir, "group_commits"))
    run_ingest(spark, txn_topic_path(data_dir), info, f"{root}/table", f"{root}/checkpoint",
               f"{root}/quarantine", trigger=AVAILABLE_NOW, seed=load_table(spark, data_dir, "entity_amounts"),
               commits=log, group=group)
    return read_table(spark, f"{root}/table")


def rebuild_entity_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Full refresh: the ingest starts over, with an emptied table and a new checkpoint, and reads the whole topic.

    `root` is the folder in which an earlier ingest keeps its table and
    checkpoint, by default a new one.  A later ingest there goes on from here.
    """
    root = root or new_run_dir(spark, "rebuild")
    run_ingest(spark, txn_topic_path(data_dir), catalog_info(spark, data_dir, TXN_TOPIC), f"{root}/table",
               f"{root}/checkpoint", f"{root}/quarantine", trigger=AVAILABLE_NOW, reset=True)
    return read_table(spark, f"{root}/table")


def entity_amounts_as_of(spark: SparkSession, data_dir: str, at: dt.datetime = AS_OF) -> DataFrame:
    """The keyed table as it stood at `at`, from the messages created by then."""
    msgs = txn_topic(spark, data_dir).filter(F.col("timestamp") <= F.lit(at))
    dec = decode_avro(msgs, keep=["partition", "offset", "timestamp"], only=["Entity", "Amount"]).filter("ok")
    return latest_amounts(dec).select("entity", "amount", F.col("timestamp").alias("last_ts"))


def reconcile_entity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored keyed table against the latest amounts the topic implies, entity by entity."""
    topic = latest_amounts(decodable_transactions(spark, data_dir, ["Entity", "Amount"], dedupe=False)).select(
        "entity", F.col("amount").alias("topic_amount"), F.lit(True).alias("on_topic"))
    table = load_table(spark, data_dir, "entity_amounts").select(
        "entity", F.col("amount").alias("table_amount"), F.lit(True).alias("in_table"))
    both = table.join(topic, "entity", "full")
    status = (
        F.when(F.col("on_topic").isNull(), F.lit("table_only"))
        .when(F.col("in_table").isNull(), F.lit("topic_only"))
        .when(F.col("table_amount") == F.col("topic_amount"), F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return both.select("entity", "table_amount", "topic_amount", status.alias("status"))


def upsert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one batch (latest amount per entity of txn_records by seq) into the keyed table."""
    root = new_run_dir(spark, "upsert")
    table = f"{root}/table"
    seed_version = F.struct(F.lit(0).cast("bigint").alias("write"), F.lit(-1).cast("bigint").alias("seq"))
    replace_table(load_table(spark, data_dir, "entity_amounts").select("entity", "amount"), table, ["entity"],
                  seed_version)
    batch = (
        load_table(spark, data_dir, "txn_records").dropDuplicates(["seq"])
        .filter(F.col("Entity").isNotNull() & F.col("Amount").isNotNull())
        .select(F.col("Entity").alias("entity"), F.col("Amount").alias("amount"), "seq")
    )
    version = F.struct(F.lit(1).cast("bigint").alias("write"), F.col("seq"))
    upsert(batch, table, ["entity"], version, values=["amount"])
    return read_table(spark, table)
