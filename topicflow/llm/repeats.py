"""Find and cut out passages that an earlier document, or an earlier place in the same one, already has.

A document is cut into pieces (lines, sentences).  Windows over consecutive
pieces are hashed; a window whose hash was seen before is a later copy, and the
pieces under all such windows, overlaps merged, are removed.  The earliest
occurrence of a window is the one in the smallest document id, then the first
place, so some copy of every passage always stays.

The global step compares 64-bit hashes only: one partial aggregate gives each
hash its smallest document id (a passage shared by a third of all documents
shrinks inside every task), and the join that brings it back is one that
adaptive execution can split on hot hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow.llm.store import stored

Pieces = list[str]
#: Cuts a text into pieces; joined again they give the text.
Splitter = Callable[[str], Pieces]
#: First piece, number of pieces and content of every window.
Windows = Callable[[Pieces], Iterable[tuple[int, int, str]]]


def _hash_windows(split: Splitter, windows: Windows):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            rows, at, n, again, hashes = [], [], [], [], []
            for i, text in enumerate(texts):
                seen: set[int] = set()
                for start, length, content in windows(split(text)) if text else ():
                    h = xxhash.xxh64_intdigest(content.encode())
                    rows.append(i)
                    at.append(start)
                    n.append(length)
                    hashes.append(h)
                    again.append(h in seen)
                    seen.add(h)
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(rows, pa.int64())), pa.array(np.array(hashes, np.uint64).view(np.int64)),
                 pa.array(at, pa.int32()), pa.array(n, pa.int32()), pa.array(again, pa.bool_())],
                names=["id", "hash", "at", "n", "again"])
    return run


def _cut(split: Splitter, text_at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, gone = batch.column(text_at).to_pylist(), [], []
            for i, (text, spans) in enumerate(zip(texts, batch.column(batch.num_columns - 1).to_pylist())):
                pieces = split(text) if text else []
                covered = {k for s in spans or () for k in range(s["at"], s["at"] + s["n"])}
                if covered:
                    texts[i] = "".join(p for k, p in enumerate(pieces) if k not in covered)
                    if len(pieces) - 1 in covered:
                        texts[i] = texts[i].rstrip()
                totals.append(len(pieces))
                gone.append(len(covered))
            columns = batch.columns[:-1]
            columns[text_at] = pa.array(texts, batch.column(text_at).type)
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(totals, pa.int32()), pa.array(gone, pa.int32())],
                names=[*batch.schema.names[:-1], "_pieces", "_removed"])
    return run


def cut_later_copies(docs: DataFrame, split: Splitter, windows: Windows, id_col: str, text_col: str,
                     total_col: str, removed_col: str) -> DataFrame:
    """`docs` with later copies cut from the text, plus the number of pieces and of those removed.

    Where several rows share an id, their texts tell them apart; rows equal in
    both are one document and stay alike.
    """
    docs = docs.drop(total_col, removed_col)
    key = F.col(id_col)
    if not docs.groupBy(id_col).count().filter(F.col(id_col).isNotNull() & (F.col("count") > 1)).isEmpty():
        key = F.struct(F.col(id_col), F.xxhash64(text_col).alias("content"))
    id_type = docs.select(key.alias("id")).schema["id"].dataType
    spans = stored(docs.filter(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
                   .select(key.alias("id"), F.col(text_col).alias("text"))
                   .mapInArrow(_hash_windows(split, windows), T.StructType([
                       T.StructField("id", id_type), T.StructField("hash", T.LongType()),
                       T.StructField("at", T.IntegerType()), T.StructField("n", T.IntegerType()),
                       T.StructField("again", T.BooleanType())])), "windows")
    firsts = stored(spans.groupBy("hash").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
                    .filter("last_id > first_id").select("hash", "first_id"), "first-windows")
    later = (spans.filter("NOT again").join(firsts, "hash").filter("id > first_id").select("id", "at", "n")
             .unionAll(spans.filter("again").select("id", "at", "n")))
    covered = later.groupBy(F.col("id").alias("_of")).agg(F.collect_list(F.struct("at", "n")).alias("_spans"))
    joined = docs.join(covered, key == F.col("_of"), "left").drop("_of")
    schema = T.StructType([*docs.schema.fields, T.StructField("_pieces", T.IntegerType()),
                           T.StructField("_removed", T.IntegerType())])
    return (joined.mapInArrow(_cut(split, docs.columns.index(text_col)), schema)
            .withColumnsRenamed({"_pieces": total_col, "_removed": removed_col}))
