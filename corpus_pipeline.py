"""The corpus pipeline: from raw documents to a training mix.

`run` applies the stages to the `documents` table in order.  Every stage takes
(spark, docs, data_dir) and works on all that the one before it kept; its
result is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm.decontaminate import drop_contaminated
from topicflow.llm.line_dedup import remove_repeated_lines
from topicflow.llm.mixing import mix_sources
from topicflow.llm.queries import TOXIC_FROM, held_out
from topicflow.llm.simhash import drop_near_copies
from topicflow.llm.store import stored
from topicflow.llm.toxicity import fit_toxicity, score_toxicity
from topicflow.sources.tables import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not scored toxic."""
    labels = load_table(spark, data_dir, "labels").filter(~held_out(F.col("doc_id")))
    return score_toxicity(docs, fit_toxicity(docs, labels)).filter(F.col("toxicity") < TOXIC_FROM).select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without repeated blocks of lines; those of which nothing is left go."""
    cut = remove_repeated_lines(docs).filter("n_removed = 0 OR trim(text) <> ''")
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, load_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated so that their sources meet the target weights."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
