"""What every filter of a cleaning chain removes, for every order of the filters, kept up to date as files arrive.

Documents are read as a stream.  The state holds the smallest document id of
every text seen so far.  When a smaller id arrives, the text's earlier first
document becomes a copy: it is taken back from the counter it was in and counted
again with the copy filter against it.  The counters (documents by part, failed
filters and labels) are sums of such changes, so the result does not depend on
the order in which files arrive, and every order of the filters follows from them
without another look at the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm.store import stored
from topicflow.llm.words import spaced_words, text_bytes
from topicflow.operators.sinks import write_batch
from topicflow.sources.tables import path_exists
from topicflow.sources.topics import stream_location
from topicflow.streaming.runner import run_id_for, run_stream

#: Short texts, repetitive texts, many capitals, markup signs, copies of a text with a smaller id.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 100, 80, 10
_CAPITALS, _SIGNS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"

_CELL = ["part", "failed", "good", "toxic"]
_COUNTS = "part string, failed int, good boolean, toxic boolean, n bigint, batch string"
_FIRST = "struct<unnamed:boolean,id:bigint,part:string,failed:int,good:boolean,toxic:boolean>"


def failed_filters(text: bytes, length: int) -> int:
    """One bit for each of the filters A to D that the text fails; `length` is its number of characters."""
    words = spaced_words(text)
    return (
        (len(words) < LEAST_WORDS)
        | (100 * len(set(words)) < LEAST_DISTINCT * len(words)) << 1
        | (100 * (len(text) - len(text.translate(None, _CAPITALS))) > MOST_CAPITALS * length) << 2
        | (len(text) > len(text.translate(None, _SIGNS))) << 3
    )


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.utf8_length(batch.column(4)).to_pylist()
        failed = [failed_filters(t, n) for t, n in zip(text_bytes(batch.column(4)), lengths)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(failed, pa.int32())],
                                         names=["id", "part", "a", "b", "failed"])


def measured(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """Per document its part, text hash, failed filters but the last, and labels."""
    text = F.coalesce(text_col, F.lit(""))
    slim = docs.select(
        F.col(id_col).cast("bigint").alias("id"), F.coalesce(part_col, F.lit("")).alias("part"), F.xxhash64(text).alias("a"),
        F.xxhash64(F.lit("second"), text).alias("b"), text.alias("text"),
    ).mapInArrow(_measure, "id long, part string, a long, b long, failed int")
    known = labels.groupBy(F.col(id_col).cast("bigint").alias("id")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    flags = [F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    return slim.join(known, "id", "left").select("id", "part", "a", "b", "failed", *flags)


def changes(new: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How the counters change with new documents, and the texts whose first document is new.

    Every document is first counted as a copy; then the first of its text is
    taken back and counted as an original, and so is, the other way round, the
    one that was first before.
    """
    first = F.struct(F.col("id").isNull().alias("unnamed"), "id", *_CELL).cast(_FIRST)
    texts = (state.select("a", "b", F.col("first").alias("old"), F.lit(None).cast(_FIRST).alias("new"))
             .unionByName(new.select("a", "b", F.lit(None).cast(_FIRST).alias("old"), first.alias("new")))
             .groupBy("a", "b").agg(F.min("old").alias("old"), F.min("new").alias("new"))
             .filter(F.col("new").isNotNull() & (F.col("old").isNull() | (F.col("new") < F.col("old")))))
    texts = stored(texts, "changed-texts")

    def counted(which: str, as_copy: bool, n: int) -> Column:
        own = F.col(which)
        failed = own["failed"].bitwiseOR(F.lit(COPY if as_copy else 0))
        return F.struct(own["part"].alias("part"), failed.alias("failed"), own["good"].alias("good"),
                        own["toxic"].alias("toxic"), F.lit(n).alias("n"))

    moved = texts.select(F.explode(F.array(
        counted("new", True, -1), counted("new", False, 1), counted("old", False, -1), counted("old", True, 1))).alias("c"))
    every = new.select("part", F.col("failed").bitwiseOR(F.lit(COPY)).alias("failed"), "good", "toxic", F.lit(1).alias("n"))
    delta = every.unionByName(moved.select("c.*").filter("part IS NOT NULL")).groupBy(*_CELL).agg(
        F.sum("n").cast("bigint").alias("n")).filter("n <> 0")
    return delta, texts.select("a", "b", F.col("new").alias("first"))


def count_documents(spark: SparkSession, docs_path: str, labels: DataFrame, folder: str, micro_batches: int = 4,
                    id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> None:
    """Count the documents that arrived at `docs_path` since the last call; state and counters are kept in `folder`.

    The files there are read in about `micro_batches` steps.  Each reads the
    whole state, a few dozen bytes a text, so their number is bounded, not their
    size.  A stopped step is done again and replaces what it had written.
    """
    root = folder.rstrip("/")
    stored_docs = spark.read.parquet(docs_path)
    location, name = stream_location(spark, docs_path)
    reader = spark.readStream.schema(stored_docs.schema).option(
        "maxFilesPerTrigger", str(-(-max(len(stored_docs.inputFiles()), 1) // micro_batches)))
    stream = (reader.option("pathGlobFilter", name) if name else reader).parquet(location)
    run = run_id_for(root)

    def read(batch: DataFrame, number: int) -> None:
        own = f"{run}-{number}"
        new = stored(measured(batch, labels, id_col, text_col, part_col), "measured")
        schema = f"a bigint, b bigint, first {_FIRST}, batch string"
        state = (spark.read.schema(schema).parquet(f"{root}/texts").filter(F.col("batch") != own)
                 if path_exists(spark, f"{root}/texts") else spark.createDataFrame([], schema))
        delta, firsts = changes(new, state)
        write_batch(firsts, f"{root}/texts", own)
        write_batch(delta, f"{root}/counters", own)

    run_stream(stream, read, f"{root}/checkpoint")


def read_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Documents by part, failed filters (one bit each, A first) and labels."""
    path = f"{folder.rstrip('/')}/counters"
    if not path_exists(spark, path):
        return spark.createDataFrame([], _COUNTS).drop("batch")
    return spark.read.schema(_COUNTS).parquet(path).groupBy(*_CELL).agg(F.sum("n").alias("n")).filter("n > 0")


def _outcomes(spark: SparkSession) -> DataFrame:
    """What each step of every order does to a document, by the filters that it fails."""
    orders = factorial(len(FILTERS))
    rows = []
    for order in permutations(range(len(FILTERS))):
        for failed in range(1 << len(FILTERS)):
            by = next((step for step, f in enumerate(order) if failed >> f & 1), len(order))
            for step, f in enumerate(order):
                fails = failed >> f & 1
                # of the filters that a document fails, each comes first in as many orders
                share = orders // failed.bit_count() if fails else 0
                rows.append(("".join(FILTERS[i] for i in order), step + 1, failed, int(by > step), int(by == step),
                             int(fails and by < step), int(failed == 1 << f), share))
    return spark.createDataFrame(
        rows, "filter_order string, step int, failed int, kept int, removed int, redundant int, alone int, share int")


def audit_orders(counters: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, with the documents that the step's filter removes.

    `kept` documents passed all filters so far, `removed` ones fail here first
    and `redundant` ones fail here but were gone already.  `unique_fails` counts
    those that fail this filter only, `good_lost` and `toxic_lost` the removed
    ones with such a label, and `shapley` what the filter removes in all orders
    together.  A part without documents has no rows.
    """
    def total(column: str, where: Column | None = None) -> Column:
        n = F.col("n") * F.col(column)
        return F.sum(n if where is None else F.when(where, n).otherwise(0)).cast("bigint")

    # 19,200 outcomes, whatever the data
    return counters.join(F.broadcast(_outcomes(counters.sparkSession)), "failed").groupBy("part", "filter_order", "step").agg(
        total("kept").alias("kept"), total("removed").alias("removed"), total("redundant").alias("redundant"),
        total("alone").alias("unique_fails"), total("removed", F.col("good")).alias("good_lost"),
        total("removed", F.col("toxic")).alias("toxic_lost"), total("share").alias("shapley"))


def audit_filters(spark: SparkSession, docs_path: str, labels: DataFrame, folder: str, **options) -> DataFrame:
    """Count what is new at `docs_path` (options as for `count_documents`), then audit all documents counted in `folder`.

    A null text is empty and a null part the empty one.  Of rows with one text
    the smallest id is the original, null ids come last, and a row that repeats
    an id and a text is a copy.  Labels of ids without a document are ignored;
    several labels of one id count together.
    """
    count_documents(spark, docs_path, labels, folder, **options)
    return audit_orders(read_counters(spark, folder))
