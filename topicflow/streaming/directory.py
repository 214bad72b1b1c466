"""A directory of shops, kept up to date from the transaction topic, however a shop's name is spelled."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.avro import decode_avro
from topicflow.functions.unicode import normalized_key
from topicflow.operators.keyed_table import compacting_upserts, read_table, replace_table, table_exists
from topicflow.operators.sinks import BATCH_COL, write_batch
from topicflow.sources.catalog import TopicInfo
from topicflow.streaming.delivery import Reader, once_per_message
from topicflow.streaming.runner import AVAILABLE_NOW, persisted, run_id_for, run_stream
from topicflow.streaming.source import topic_stream

_AT = "timestamp: timestamp, partition: int, offset: bigint"
_TEXTS = {"country": "Country", "address": "Address", "post_code": "PostCode"}
_LATEST = {**{c: f"struct<{_AT}, value: string>" for c in _TEXTS}, "last": f"struct<{_AT}, latitude: double, longitude: double>"}
_NAMES = ", ".join(["shop_key string", "name string", "messages bigint", *(f"{c} {kind}" for c, kind in _LATEST.items())])
_ENTRIES = ("shop_key string, name string, country string, address string, post_code string, latitude double, "
            "longitude double, messages bigint, last_seen timestamp")
_VALUES = [column.split()[0] for column in _ENTRIES.split(", ")[1:]]


def _merged(rows: DataFrame, by: Sequence[str], *more: Column) -> DataFrame:
    """Counts and latest values of several rows in one; the order of the rows does not matter."""
    return rows.groupBy(*by).agg(F.sum("messages").alias("messages"), *(F.max(c).alias(c) for c in _LATEST), *more)


def shops_by_name(decoded: DataFrame) -> DataFrame:
    """Per spelling of a shop's name: its messages, each text field's last value that is not empty, and the last place."""
    at = [F.col(c) for c in ("timestamp", "partition", "offset")]
    texts = [F.when(F.col(field) != "", F.struct(*at, F.col(field).alias("value"))).alias(c) for c, field in _TEXTS.items()]
    last = F.struct(*at, F.col("Latitude").alias("latitude"), F.col("Longitude").alias("longitude")).alias("last")
    names = _merged(decoded.select(F.col("Entity").alias("name"), F.lit(1).alias("messages"), *texts, last), ["name"])
    return names.select(normalized_key("name").alias("shop_key"), "name", "messages", *_LATEST)


def directory_entries(names: DataFrame) -> DataFrame:
    """One entry per shop from all spellings of its name; the most frequent one is shown."""
    usual = F.min(F.struct((-F.col("messages")).alias("n"), "name"))["name"].alias("name")
    return _merged(names, ["shop_key"], usual).select(
        "shop_key", "name", *(F.coalesce(F.col(c)["value"], F.lit("")).alias(c) for c in _TEXTS), "last.latitude",
        "last.longitude", "messages", F.col("last.timestamp").alias("last_seen"))


def keep_directory(spark: SparkSession, source: str | DataFrame, info: TopicInfo,
                   table: str | Callable[[DataFrame, str], None], checkpoint: str, quarantine: str,
                   trigger: str = AVAILABLE_NOW, run_for: float | None = None,
                   max_files_per_trigger: int | None = None, compact_after: int = 100) -> None:
    """Stream transactions into a directory with one entry per shop.

    Each stored message counts once, in any order of arrival and across
    restarts.  Payloads that are no transaction go to `quarantine`.  `table` is a
    folder (see `read_directory`) or a function that is given the entries that
    changed and the micro-batch's name, and may be given the same ones again.

    What is known of each spelling is kept beside the checkpoint; a micro-batch
    rewrites it for the spellings it brings, and leaves out what an earlier,
    stopped attempt at it wrote.
    """
    fields, root = info.avro_fields(), checkpoint.rstrip("/")
    run, state, version, never = run_id_for(root), f"{root}/names", F.col("version"), F.lit(-1).cast("bigint")
    if not table_exists(spark, state):
        replace_table(spark.createDataFrame([], _NAMES), state, ["shop_key", "name"], never)
    keep = compacting_upserts(spark, state, ["shop_key", "name"], version, ["messages", *_LATEST], compact_after)
    write = table
    if isinstance(table, str):
        if not table_exists(spark, table):
            replace_table(spark.createDataFrame([], _ENTRIES), table, ["shop_key"], never)
        upsert = compacting_upserts(spark, table, ["shop_key"], version, _VALUES, compact_after)

        def write(rows: DataFrame, batch: str) -> None:
            upsert(rows.withColumn("version", number(batch)), batch)

    def number(batch: str) -> Column:
        return F.lit(int(batch.rsplit("-", 1)[1])).cast("bigint")

    def update(fresh: DataFrame, batch: str) -> None:
        decoded = decode_avro(fresh, fields=fields, keep=["partition", "offset", "timestamp"], with_reason=True, keep_value=True,
                              only=["Entity", "Latitude", "Longitude", *_TEXTS.values()])
        with persisted(decoded) as read:
            write_batch(read.filter("NOT ok").select("partition", "offset", "value", "reason"), quarantine, batch)
            with persisted(shops_by_name(read.filter("ok"))) as spellings:
                # above the cache: below it, the filter would have the name of every message normalised
                new = spellings.filter("shop_key <> ''")
                known = read_table(spark, state, where=F.col(BATCH_COL) != batch).join(
                    new.select("shop_key").distinct(), "shop_key", "left_semi")
                # dealt out by shop, which serves the sums per spelling and per shop alike
                by_shop = new.unionByName(known).repartition("shop_key")
                with persisted(_merged(by_shop, ["shop_key", "name"])) as names:
                    write(directory_entries(names), batch)
                    keep(names.withColumn("version", number(batch)), batch)

    reader = Reader(spark, source, info.topic, root)
    run_stream(topic_stream(spark, reader, max_files_per_trigger), once_per_message(reader, run, update), f"{root}/query",
               trigger=trigger, run_for=run_for)


def read_directory(spark: SparkSession, table: str) -> DataFrame:
    """The entries in a table folder."""
    return read_table(spark, table)
