"""Exact nearest vectors by inner product, with a vector-approximation file.

Every vector is also kept as a row of small cells on a grid of its own.  A
search scans the cells only.  They bound every score from both sides, so most
vectors are ruled out unread.  The exact vectors of the others are read in the
order of the greatest score they could have, until no unread one can be among
the best.

Vectors that are equal count once in a search, whatever their number: of each
only the smallest ids can be among the best.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicflow.llm.store import stored

#: Scores computed at a time in a task.
_SCORES = 1 << 21


def whole_vector(vector: Column, scale: int = 256) -> Column:
    """Components as whole numbers, floor(scale * x); null for a vector that is null or has one without a finite value."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Lists of numbers as rows; shorter ones are filled up with zeros."""
    flat, lengths = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False)
    if len(lengths) and (lengths == size).all():
        return flat.reshape(-1, size)
    out = np.zeros((len(lengths), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = flat
    return out


def _approximate(size: int, cells: int):
    """Per vector: its grid's first value and step, and the cell of every component."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exact = _matrix(batch.column(1), size)
            low = exact.min(axis=1, initial=0)
            step = (exact.max(axis=1, initial=0) - low) // cells + 1
            own = ((exact - low[:, None]) // step[:, None]).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(low), pa.array(step), pa.array([row.tobytes() for row in own], pa.binary())],
                names=["key", "low", "step", "cells"])
    return run


def _scan(shared, size: int, k: int):
    """Vectors that can be among the `k` best of a query, by what this task has seen, with bounds of their score."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, queries = shared.value
        queries = queries.astype(float)
        spread, total = np.abs(queries).sum(axis=1), queries.sum(axis=1)
        best = np.full((len(queries), k), -np.inf)  # the greatest lower bounds so far
        for batch in batches:
            keys, low, step = (batch.column(i).to_numpy() for i in range(3))
            cells = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(-1, size).astype(float)
            half = (step - 1) / 2
            found = []
            rows = max(1, _SCORES // max(len(keys), 1))
            for q in range(0, len(queries), rows):
                part = slice(q, q + rows)
                middle = queries[part] @ cells.T * step + total[part, None] * (low + half)
                # beyond 2^53 sums are rounded
                reach = spread[part, None] * half + np.abs(middle) * 1e-12
                lower = np.concatenate([best[part], middle - reach], axis=1)
                best[part] = np.partition(lower, -k, axis=1)[:, -k:]
                own, at = np.nonzero(middle + reach >= best[part].min(axis=1)[:, None])
                found.append((names[own + q], keys[at], (middle - reach)[own, at], (middle + reach)[own, at]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)],
                                             names=["query", "key", "least", "most"])
    return run


def _in_blocks(queries: DataFrame, size: int, query_bytes: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Query keys and vectors, at most about `query_bytes` at a time."""
    blocks = -(-queries.count() * 8 * max(size, 1) // query_bytes)
    for block in range(blocks):
        rows = queries.filter(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block).select("key", "vector").toArrow()
        if rows.num_rows:
            yield rows.column(0).to_numpy(), _matrix(rows.column(1).combine_chunks(), size)


def _exact(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """The pairs with their exact score."""
    product = F.aggregate(F.zip_with("vector", "other", lambda x, y: F.coalesce(x * y, F.lit(0).cast("bigint"))),
                          F.lit(0).cast("bigint"), lambda s, x: s + x)
    return (pairs.join(vectors.select("key", "vector"), "key")
            .join(vectors.select(F.col("key").alias("query"), F.col("vector").alias("other")), "query")
            .select("query", "key", product.alias("score")))


def _first(rows: DataFrame, by: str, order: list[Column], n: int, name: str = "place") -> DataFrame:
    """The first `n` rows of each group, numbered from 1; Spark cuts groups down before it shuffles them."""
    return rows.withColumn(name, F.row_number().over(Window.partitionBy(by).orderBy(*order))).filter(F.col(name) <= n)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, cells: int = 64, query_bytes: int = 1 << 25,
                    id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The `k` vectors of greatest inner product for every row that `is_query` holds for.

    `vector_col` holds arrays of whole numbers.  Returns `query_id`, `rank` from
    1, the found vector's id and its `score`; equal scores are ranked by id.  A
    row is never found by itself, and a query with fewer others gets those.

    Rows with a null id or vector take no part.  Of rows that share an id, the
    one with the smallest vector counts.  Missing components of a shorter vector
    count as zeros.  Queries visit the approximations in blocks of about
    `query_bytes`, whatever their number.
    """
    if not 2 <= cells <= 256:
        raise ValueError("a component has 2 to 256 cells")
    rows = stored(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<bigint>").alias("vector"),
                                 is_query.alias("asks")).dropna(subset=["id", "vector"])
                  .groupBy("id").agg(F.min(F.struct("vector", "asks")).alias("row")).select("id", "row.*"), "vectors")
    # one more than asked for, as a query does not find itself
    distinct = stored(_first(rows, "vector", [F.col("id")], k + 1).groupBy("vector").agg(
        F.min("id").alias("key"), F.sort_array(F.collect_list("id")).alias("ids")), "distinct-vectors")
    asked = stored(rows.filter("asks").select("id", "vector").join(distinct.select("key", "vector"), "vector")
                   .select("id", "key"), "queries")
    size = distinct.agg(F.max(F.size("vector"))).first()[0] or 0
    kind = rows.schema["id"].dataType.simpleString()
    file = stored(distinct.select("key", "vector").mapInArrow(
        _approximate(size, cells), f"key {kind}, low long, step long, cells binary"), "approximations")

    spark, scans = vectors.sparkSession, []
    searched = distinct.join(asked.select("key").distinct(), "key", "left_semi")
    for block in _in_blocks(searched, size, query_bytes):
        scans.append(stored(file.mapInArrow(_scan(spark.sparkContext.broadcast(block), size, k + 1),
                                            f"query {kind}, key {kind}, least double, most double"), "scan"))
    if not scans:
        return spark.createDataFrame([], f"query_id {kind}, rank int, {id_col} {kind}, score long")
    bounded = reduce(DataFrame.unionAll, scans)
    sure = _first(bounded.select("query", "least"), "query", [F.desc("least")], k + 1).groupBy("query").agg(
        F.count(F.lit(1)).alias("n"), F.min("least").alias("enough"))
    possible = stored(bounded.join(sure, "query").filter((F.col("n") <= k) | (F.col("most") >= F.col("enough"))).select(
        "query", "key", "most"), "possible")
    # read those that could score most; of the others only what could still reach the last of them
    begun = stored(_first(possible, "query", [F.desc("most"), F.col("key")], k + 1), "begun")
    first = stored(_exact(begun, distinct), "first-scores")
    reached = first.groupBy("query").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("score"))
    last = begun.filter(F.col("place") == k + 1).select("query", F.col("most").alias("last_most"), F.col("key").alias("last_key"))
    unread = (possible.join(last, "query").join(reached, "query")
              .filter((F.col("most") < F.col("last_most")) | ((F.col("most") == F.col("last_most")) & (F.col("key") > F.col("last_key"))))
              .filter(F.col("most") >= F.col("score")).select("query", "key"))
    scored = first.unionByName(_exact(unread, distinct))
    best = _first(scored, "query", [F.desc("score"), F.col("key")], k + 1).join(distinct.select("key", "ids"), "key")
    found = _first(best.select("query", "score", F.explode("ids").alias("found")), "query",
                   [F.desc("score"), F.col("found")], k + 1)
    lists = found.groupBy(F.col("query").alias("key")).agg(
        F.sort_array(F.collect_list(F.struct("place", "found", "score"))).alias("found"))
    others = F.slice(F.filter("found", lambda f: f["found"] != F.col("id")), 1, k)
    return (asked.join(lists, "key").select("id", F.posexplode(others))
            .select(F.col("id").alias("query_id"), (F.col("pos") + 1).alias("rank"), F.col("col.found").alias(id_col), "col.score"))
