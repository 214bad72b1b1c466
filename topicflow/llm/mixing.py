"""Mix sources to target weights by repeating documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.llm.store import stored
from topicflow.operators.sequence import rank_within, sum_before

#: A word is a run of characters other than the space and the control characters 0x09 to 0x0D.
WORD = r"[^\x20\x09-\x0D]+"
#: Seeds tried for every source; each draws its own set of extra copies.
SEEDS = 32


def _draw(id_col: Column, seed: Column) -> Column:
    """A number in [0, 1) fixed by id and seed."""
    return F.pmod(F.xxhash64(id_col, seed), F.lit(1 << 40)) / F.lit(float(1 << 40))


def _in_ranges(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The rows with `range`, a number that never falls along the order, so that no task has to hold them all."""
    return stored(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")


def source_rates(sizes: DataFrame, weights: Sequence[float], total_share: float, max_rate: float) -> DataFrame:
    """Per source its `source_size`, `target` and `rate` (target over size).

    `sizes` has `source` and `size`.  Sources in code point order, null last,
    take `weights` in turn and share `total_share` of all sizes; a target stops
    at `max_rate` times its source's size and the others share the excess by
    weight.  Filling all sources at one speed per weight gives that split at
    once: sources are full in order of size over weight, and one division finds
    the level at which the total is reached.  Sources are put in order by
    ranges, so there may be very many.
    """
    by_name, bucket = [F.col("source").asc_nulls_last()], F.col("range")
    turns = rank_within(_in_ranges(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), by_name),
                        [], by_name, bucket, "turn").drop("range")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("turn") % len(weights) + 1).cast("int"))
    fill = turns.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(max_rate))
    by_level = [F.col("level"), *by_name]
    fill = _in_ranges(fill.withColumn("level", F.col("cap") / F.col("weight")), by_level)
    size, weight_sum = fill.agg(F.sum("source_size"), F.sum("weight")).first()
    fill = sum_before(sum_before(fill, [], by_level, bucket, "cap", "full"), [], by_level, bucket, "weight", "before")
    # with the first k sources full, the rest would have to reach this level; the true level is the greatest
    reached = fill.agg(F.max((F.lit(float(size or 0) * total_share) - F.col("full")) / (F.lit(weight_sum) - F.col("before")))).first()[0]
    target = F.least(F.col("cap"), F.lit(reached) * F.col("weight"))
    return fill.select("source", "source_size", target.alias("target"),
                       F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0).alias("rate"))


def _source_plan(docs: DataFrame, weights: Sequence[float], total_share: float, max_rate: float, id_col: str,
                 text_col: str, source_col: str) -> tuple[DataFrame, DataFrame]:
    """Sizes per row, and per source its rate with the seed that brings its words nearest its target."""
    sizes = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    rates = stored(source_rates(sizes, weights, total_share, max_rate).withColumnRenamed("source", "_source"), "rates")
    part = F.col("rate") - F.floor("rate")
    extra = [F.sum(F.when(_draw(F.col("id"), F.lit(s)) < part, F.col("size")).otherwise(0)).alias(f"s{s}")
             for s in range(SEEDS)]
    missing = part * F.col("source_size")
    tried = F.array(*(F.struct(F.abs(F.col(f"s{s}") - missing).alias("off"), F.lit(s).alias("seed"))
                      for s in range(SEEDS)))
    plan = (sizes.join(rates, F.col("source").eqNullSafe(F.col("_source")))
            .groupBy("_source", "source_size", "target", "rate").agg(*extra)
            .select("_source", "source_size", "target", "rate", F.array_min(tried)["seed"].alias("_seed")))
    return sizes, stored(plan, "source-plan")


def _copies(id_col: str) -> Column:
    """floor(rate), and one more if the id's draw lies below the rate's fraction."""
    part = F.col("rate") - F.floor("rate")
    return (F.floor("rate") + (_draw(F.col(id_col), F.col("_seed")) < part).cast("long")).cast("int")


def plan_copies(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5,
                max_rate: float = 2.0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """Per row of `docs`: id, `source`, `size` in words, `source_size`, `target`, `rate` and `copies`.

    A document is taken floor(rate) times, and once more if a number drawn from
    its id and the source's seed lies below the rate's fraction.  Of 32 seeds
    each source uses the one whose draws bring its words nearest its target, so
    a few very long documents don't throw a small source off.  Runs repeat
    exactly.

    Null and empty texts have size 0; null is a source of its own, the last.
    Rows that share an id share their draw.
    """
    sizes, plan = _source_plan(docs, weights, total_share, max_rate, id_col, text_col, source_col)
    return (sizes.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .select(F.col("id").alias(id_col), "source", "size", "source_size", "target", "rate",
                    _copies("id").alias("copies")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5,
                max_rate: float = 2.0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """The rows of `docs`, each as often as `plan_copies` says, numbered in `copy` from 1.

    Texts aren't shuffled: the number of copies follows from the id and the
    plan of its source.  A column `copy` is replaced; others pass through.
    """
    plan = _source_plan(docs, weights, total_share, max_rate, id_col, text_col, source_col)[1]
    names = [c for c in docs.columns if c != "copy"]
    keyed = docs.select(F.struct(*names).alias("_row"), F.col(id_col).alias("_id"), F.col(source_col).alias("_from"))
    return (keyed.join(plan, F.col("_from").eqNullSafe(F.col("_source"))).withColumn("_copies", _copies("_id"))
            .filter("_copies > 0")
            .select("_row.*", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy")))
