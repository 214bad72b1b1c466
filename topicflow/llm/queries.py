"""Named jobs over the stored text tables; each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm.decontaminate import find_passages
from topicflow.llm.fertility import apply_quality_rules
from topicflow.llm.filter_audit import audit_filters
from topicflow.llm.licenses import scan_licenses
from topicflow.llm.line_dedup import remove_repeated_lines
from topicflow.llm.mixing import plan_copies
from topicflow.llm.quality import fit_quality, score_quality
from topicflow.llm.sentence_dedup import remove_repeated_sentences
from topicflow.llm.simhash import group_near_copies
from topicflow.llm.toxicity import fit_toxicity, score_toxicity
from topicflow.llm.vector_search import nearest_vectors, whole_vector
from topicflow.session import new_run_dir
from topicflow.sources.tables import load_table, table_path

#: A text is called toxic from this probability up.
TOXIC_FROM = 0.3


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def sentence_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the sentence runs that an earlier document has."""
    return remove_repeated_sentences(load_table(spark, data_dir, "documents"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the blocks of lines that an earlier document has."""
    return remove_repeated_lines(load_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic, with its nearest examples."""
    docs = load_table(spark, data_dir, "documents")
    labels = load_table(spark, data_dir, "labels").filter(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of every document's words lie in benchmark passages, and of which items."""
    sizes, matches = find_passages(load_table(spark, data_dir, "documents").select("doc_id", "text"),
                                   load_table(spark, data_dir, "benchmark"))
    spans = F.array_sort(F.collect_list(F.when(F.col("exact"), F.struct("first_word", "n_words"))))
    # words under any match: each match adds what lies beyond the furthest end so far
    state = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("hit"))

    def add(s: Column, m: Column) -> Column:
        end = m["first_word"] + m["n_words"]
        return F.struct(F.greatest(s["end"], end).alias("end"),
                        (s["hit"] + F.greatest(F.lit(0), end - F.greatest(s["end"], m["first_word"]))).alias("hit"))

    per_doc = matches.groupBy("id").agg(
        F.aggregate(spans, state, add)["hit"].alias("n_hit"),
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias("items"),
        F.count_distinct(F.when(~F.col("exact"), F.col("item_id"))).alias("n_near_items"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return (sizes.join(per_doc.withColumnRenamed("id", "_id"), F.col("id") == F.col("_id"), "left")
            .select(F.col("id").alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                    (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
                    F.coalesce("n_near_items", F.lit(0).cast("long")).alias("n_near_items")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document: 0 poor, 1 well written but toxic, 2 good; selected from grade 1 up."""
    docs, labels = load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2)
    model = fit_quality(docs, labels.filter(~held_out(F.col("doc_id"))).select("doc_id", grade.alias("grade")), "grade", 3)
    return (score_quality(docs.select("doc_id", "text"), model)
            .select("doc_id", "expected_grade", "tail_probability", "selected"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, repeats counted."""
    return (plan_copies(load_table(spark, data_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                    "source", "rate", "copies"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near copies."""
    return (group_near_copies(load_table(spark, data_dir, "documents"))
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def token_quality(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's word counts and token measures, and whether it stays within its language's bands."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return apply_quality_rules(load_table(spark, data_dir, "documents"), model)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that every document names or quotes."""
    return scan_licenses(load_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str, every: int = 50) -> DataFrame:
    """The five most similar embeddings of every fiftieth one, by inner product of their components in 256ths."""
    rows = load_table(spark, data_dir, "embeddings").select("vec_id", whole_vector(F.col("embedding")).alias("vector"))
    return nearest_vectors(rows, F.col("vec_id") % every == 0)


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from the documents of every language, in every order of the filters."""
    return audit_filters(spark, table_path(data_dir, "documents"), load_table(spark, data_dir, "labels"),
                         new_run_dir(spark, "filter-audit"))
