"""Find benchmark passages in training texts through a positional inverted index.

The index is split by document, as search clusters split theirs: a segment
holds about a million words of consecutive documents and, for each term of the
benchmark, the sorted places where it occurs.  Every segment answers every
benchmark window by itself: it starts from the places of the window's rarest
term there, shifts them to where the other terms should stand, and keeps those
found in the other terms' lists, the rarest first.  No posting is shuffled, so
common words and passages cost no more than their share.

The benchmark is the query set.  It goes to the segments in blocks of bounded
size, however large it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from topicflow.llm.store import stored
from topicflow.llm.words import plain_words, text_bytes

_SEGMENT_WORDS = 1 << 20
_CHUNK_WORDS = 4096
#: Benchmark words that are looked for in one scan of the documents.
_BLOCK_WORDS = 1 << 19
#: Places compared at a time in a task.
_CANDIDATES = 1 << 21


@dataclass
class Queries:
    """One block of benchmark windows; rows of `terms` are padded with -1."""

    vocabulary: dict[bytes, int]
    terms: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    names: list[str | None]


def _chunks(window: int):
    """Item texts as word lists of bounded length that share no window start and miss none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, chunks, sizes = [], [], []
            for name, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                words = plain_words(text)
                for start in range(0, max(1, len(words) - window + 1) if words else 0, _CHUNK_WORDS):
                    names.append(name)
                    chunks.append(b" ".join(words[start:start + _CHUNK_WORDS + window - 1]))
                    sizes.append(min(len(words) - start, _CHUNK_WORDS + window - 1))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(chunks, pa.binary()), pa.array(sizes, pa.int64())],
                                             names=["item", "words", "n"])
    return run


def _query_block(rows: list, window: int) -> Queries:
    vocabulary: dict[bytes, int] = {}
    names: dict[str | None, int] = {}
    terms, lengths, items = [], [], []
    for r in rows:
        codes = [vocabulary.setdefault(w, len(vocabulary)) for w in bytes(r["words"]).split()]
        item = names.setdefault(r["item"], len(names))
        for i in range(max(1, len(codes) - window + 1)):
            own = codes[i:i + window]
            terms.append(own + [-1] * (window - len(own)))
            lengths.append(len(own))
            items.append(item)
    return Queries(vocabulary, np.array(terms, np.int32).reshape(-1, window), np.array(lengths, np.int32),
                   np.array(items, np.int32), list(names))


def _segments(shared, gap: int):
    """Turn documents into index segments; `gap` free places keep matches inside a document."""
    def row(ids, starts, sizes, codes, places):
        code, place = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (codes, places))
        keys = np.sort(code << 32 | place)
        terms, first = np.unique(keys >> 32, return_index=True)
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), pa.concat_arrays(ids)),
             *(pa.array([np.asarray(x, np.int32).tobytes()], pa.binary())
               for x in (starts, sizes, terms, first, keys & 0xFFFFFFFF))],
            names=["ids", "starts", "sizes", "terms", "first", "places"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = shared.value.vocabulary.get
        ids, starts, sizes, codes, places, at = [], [], [], [], [], 0
        for batch in batches:
            for i, text in enumerate(text_bytes(batch.column(1))):
                words = plain_words(text)
                found = np.fromiter(map(code, words, repeat(-1)), np.int64, len(words))
                known = np.flatnonzero(found >= 0)
                ids.append(batch.column(0).slice(i, 1))
                starts.append(at)
                sizes.append(len(words))
                codes.append(found[known])
                places.append(known + at)
                at += len(words) + gap
                if at >= _SEGMENT_WORDS:
                    yield row(ids, starts, sizes, codes, places)
                    ids, starts, sizes, codes, places, at = [], [], [], [], [], 0
        if ids:
            yield row(ids, starts, sizes, codes, places)
    return run


def _match(q: Queries, keys: np.ndarray, counts: np.ndarray, first: np.ndarray, slop: int):
    """Windows found: (window, place of its first word, exact)."""
    per_term = np.where(q.terms >= 0, counts[q.terms], np.iinfo(np.int64).max)
    alive = np.flatnonzero(per_term.min(axis=1) > 0)
    order = np.argsort(per_term[alive], axis=1, kind="stable")
    rarest = np.take_along_axis(per_term[alive], order[:, :1], 1)[:, 0]
    edges = np.searchsorted(np.cumsum(rarest), np.arange(0, rarest.sum() + _CANDIDATES, _CANDIDATES), "left")
    for lo, hi in zip(edges, [*edges[1:], len(alive)]):
        if lo == hi:
            continue
        n, windows, rank = rarest[lo:hi], alive[lo:hi], order[lo:hi]
        w = np.repeat(np.arange(hi - lo), n)
        anchor = q.terms[windows, rank[:, 0]]
        start = (keys[np.repeat(first[anchor] - np.cumsum(n) + n, n) + np.arange(n.sum())] & 0xFFFFFFFF) - rank[w, 0]
        exact = np.ones(len(w), bool)
        for j in range(1, q.terms.shape[1]):
            offset = rank[w, j]
            term = q.terms[windows[w], offset].astype(np.int64)
            base = np.maximum(term, 0) << 32
            place = base | np.maximum(start + offset - slop, 0)
            i = np.minimum(np.searchsorted(keys, place), len(keys) - 1)
            fits = (term < 0) | (keys[i] >= place) & (keys[i] <= base + start + offset + slop)
            if slop:
                goal = base + start + offset
                exact &= (term < 0) | (keys[np.minimum(np.searchsorted(keys, goal), len(keys) - 1)] == goal)
            w, start, exact = w[fits], start[fits], exact[fits]
        yield windows[w], start, exact


def _search(shared, slop: int, id_type: pa.DataType):
    names = ["id", "item_id", "exact", "first_word", "n_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = shared.value
        for batch in batches:
            for i in range(batch.num_rows):
                starts, sizes, terms, heads, places = (
                    np.frombuffer(batch.column(c)[i].as_buffer(), np.int32).astype(np.int64) for c in range(1, 6))
                if not len(places) or not len(q.terms):
                    continue
                first, counts = np.zeros(len(q.vocabulary), np.int64), np.zeros(len(q.vocabulary), np.int64)
                lengths = np.diff(np.append(heads, len(places)))
                first[terms], counts[terms] = heads, lengths
                keys = np.repeat(terms << 32, lengths) | places
                found = [np.concatenate(x) for x in zip(*_match(q, keys, counts, first, slop))]
                if not found or not len(found[0]):
                    continue
                window, start, exact = found
                doc = np.searchsorted(starts, np.maximum(start + slop, 0), "right") - 1
                item, begin = q.items[window].astype(np.int64), np.maximum(start - starts[doc], 0)
                end = np.minimum(start - starts[doc] + q.lengths[window], sizes[doc])
                # windows of one item that touch or overlap become one match
                by = np.lexsort((end, begin, exact, item, doc))
                doc, item, exact, begin, end = (x[by] for x in (doc, item, exact, begin, end))
                new = np.ones(len(doc), bool)
                new[1:] = ((doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (exact[1:] != exact[:-1])
                           | (begin[1:] > end[:-1]))
                head = np.flatnonzero(new)
                stop = np.maximum.reduceat(end, head)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i].values.take(pa.array(doc[head])).cast(id_type),
                     pa.array([q.names[k] for k in item[head]], pa.string()), pa.array(exact[head]),
                     pa.array(begin[head]), pa.array(stop - begin[head])], names=names)
    return run


def _document_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            sizes = np.frombuffer(batch.column(1)[i].as_buffer(), np.int32).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0)[i].values, pa.array(sizes)], names=["id", "n_words"])


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 2, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                  ) -> tuple[DataFrame, DataFrame]:
    """Word counts of `docs` and the places where benchmark passages occur in them.

    Every run of `window` words of an item is searched for; an item of fewer
    words is one window.  Returns (id, n_words) per row of `docs`, and matches
    (id, item_id, exact, first_word, n_words).  An exact match has the words in
    order without a gap.  In a proximity match (`exact` false) each word stands
    within `slop` places of where it should, counted from the window's rarest
    word.  Overlapping windows of one item are one match.

    Null and empty texts have no words and no match; items without words are
    ignored, and copies of an item act as one.
    """
    spark, id_type = docs.sparkSession, docs.schema[id_col].dataType
    chunks = stored(benchmark.select(F.col(item_col).cast("string"), F.col(item_text_col))
                    .mapInArrow(_chunks(window), "item string, words binary, n long").distinct(), "benchmark")
    blocks = max(1, -(-(chunks.agg(F.sum("n")).first()[0] or 0) // _BLOCK_WORDS))
    sizes, matches = None, []
    for block in range(blocks):
        # about _BLOCK_WORDS words, whatever the number of items
        rows = chunks.filter(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(_query_block(sorted(rows, key=lambda r: (r["item"] or "", r["words"])), window))
        index = stored(docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
            _segments(shared, window + 2 * slop),
            T.StructType([T.StructField("ids", T.ArrayType(id_type)), *(
                T.StructField(c, T.BinaryType()) for c in ("starts", "sizes", "terms", "first", "places"))])), "index")
        if sizes is None:
            sizes = index.select("ids", "sizes").mapInArrow(_document_sizes, T.StructType(
                [T.StructField("id", id_type), T.StructField("n_words", T.LongType())]))
        matches.append(stored(index.mapInArrow(_search(shared, slop, to_arrow_type(id_type)), T.StructType([
            T.StructField("id", id_type), T.StructField("item_id", T.StringType()), T.StructField("exact", T.BooleanType()),
            T.StructField("first_word", T.LongType()), T.StructField("n_words", T.LongType())])), "matches"))
    return sizes, reduce(DataFrame.unionAll, matches)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The rows of `docs` without an exact benchmark passage; rows with a null id stay."""
    hits = find_passages(docs, benchmark, window, 0, id_col, text_col)[1].select(F.col("id").alias("_hit")).distinct()
    return docs.join(hits, F.col(id_col) == F.col("_hit"), "left_anti")
