"""SimHash near-dedup: fingerprints of word shingles, linked within a few bits.

Two 64-bit fingerprints differ in at most 2r bits exactly if some value lies
within r bits of both.  So every distinct fingerprint emits all values within r
bits of itself, equal values meet, and those that meet are linked.  Values that
share their leading bits travel as one row (leading bits, fingerprint) and are
spelled out, sorted and compared in the task that owns those leading bits; all
that meet at one value lie within 2r bits of each other, so a link from each to
the smallest of them is enough, and no task emits all pairs of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow.llm.store import stored
from topicflow.llm.words import text_bytes

_BITS = 64
_LOWER = bytes(c + 32 if 0x41 <= c <= 0x5A else c for c in range(256))
#: Values that one task holds at a time, about 100 MB with their order.
_VALUES_PER_TASK = 1 << 22


def fingerprint(text: bytes | None, shingle: int) -> int:
    """A bit is 1 if it is set in over half of the shingles' XXH64 hashes (seed 42, repeats included)."""
    words = text.translate(_LOWER).split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[shingle - 1:] or ends[-1:])], "<u8")
    ones = np.zeros(_BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(text_at: int, shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in text_bytes(batch.column(text_at))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["id", "print"])
    return run


def _masks(bits: int, flips: int) -> np.ndarray:
    """All `bits`-bit values with at most `flips` bits set."""
    return np.array([sum(1 << i for i in c) for n in range(flips + 1) for c in combinations(range(bits), n)], np.uint64)


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to size - 1 linked by a[i]-b[i], the smallest node that each one reaches."""
    parent = np.arange(size)
    while (apart := parent[a] != parent[b]).any():
        x, y = parent[a[apart]], parent[b[apart]]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (up := parent[parent]).tobytes() != parent.tobytes():
            parent = up
    return parent


def _meet(prefix_bits: int, distance: int):
    """Links among the fingerprints sent to one owner of leading bits."""
    rest, half = _BITS - prefix_bits, distance // 2
    tails = [_masks(rest, n) for n in range(half + 1)]

    def run(table: pa.Table) -> pa.Table:
        region = np.uint64(table.column("region")[0].as_py())
        prints = np.unique(table.column("print").to_numpy().view(np.uint64))
        left = half - np.bitwise_count((prints >> np.uint64(rest)) ^ region).astype(int)
        links_a, links_b = [], []
        # values are dealt once more by their next bits if the task got more than it may hold at a time
        count = int(sum((left == n).sum() * len(m) for n, m in enumerate(tails)))
        cut = max(0, math.ceil(math.log2(max(1, count / (2 * _VALUES_PER_TASK)))))
        for part in range(1 << cut):
            values, owners = [], []
            for n, masks in enumerate(tails):
                own = np.flatnonzero(left == n)
                for chunk in np.array_split(own, max(1, len(own) * len(masks) // _VALUES_PER_TASK + 1)):
                    # flips in the leading bits are fixed by the region
                    base = (region << np.uint64(rest)) | (prints[chunk] & np.uint64((1 << rest) - 1))
                    v, o = (base[:, None] ^ masks).ravel(), np.repeat(chunk.astype(np.int32), len(masks))
                    if cut:
                        mine = (v >> np.uint64(rest - cut)) & np.uint64((1 << cut) - 1) == part
                        v, o = v[mine], o[mine]
                    values.append(v)
                    owners.append(o)
            v, o = np.concatenate(values), np.concatenate(owners)
            ordered = np.sort(v)
            shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
            if not len(shared):
                continue
            at = np.minimum(np.searchsorted(shared, v), len(shared) - 1)
            met = shared[at] == v
            at, o = at[met], o[met]
            first = np.full(len(shared), len(prints), np.int64)
            np.minimum.at(first, at, o)
            pairs = np.unique(first[at] * len(prints) + o)
            a, b = np.divmod(pairs, len(prints))
            near = (a != b) & (np.bitwise_count(prints[a] ^ prints[b]) <= distance)
            links_a.append(a[near])
            links_b.append(b[near])
        a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (links_a, links_b))
        roots = _roots(len(prints), a, b)
        moved = np.flatnonzero(roots != np.arange(len(prints)))
        signed = prints.view(np.int64)
        return pa.table({"a": signed[moved], "b": signed[roots[moved]]})
    return run


def linked_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct `print` values within `distance` bits of each other."""
    half = distance // 2
    count = prints.count()
    values = sum(math.comb(_BITS, n) for n in range(half + 1))
    bits = max(4, math.ceil(math.log2(max(1, count * values / _VALUES_PER_TASK))))
    lead = F.shiftrightunsigned("print", _BITS - bits)
    regions = F.array(*(lead.bitwiseXOR(F.lit(int(m))) for m in _masks(bits, half)))
    return (prints.select("print", F.explode(regions).alias("region"))
            .groupBy("region").applyInArrow(_meet(bits, distance), "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """Per linked node its component's smallest node, as (node, root).

    Rounds of two steps join every node's larger, then smaller, neighbours to
    the smallest one it knows, until nothing changes.  The minimum per node is
    a partial aggregate and stored, so hubs don't land in one task.
    """
    def joined(edges: DataFrame) -> DataFrame:
        least = stored(edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")), "least")
        return edges.join(least, "u")

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "links")
    before = state(edges)
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = stored(joined(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "large")
        least = stored(large.groupBy("u").agg(F.min("v").alias("m")), "least")
        small = large.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.unionAll(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        if (now := state(edges)) == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now


def group_near_copies(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Per row of `docs`: id, `fingerprint` (long) and `component_id`.

    Words are runs without white space, ASCII letters in lower case; a text of
    fewer than `shingle` words is one shingle.  Texts whose fingerprints differ
    in at most `distance` bits (an even number) are linked; `component_id` is
    the smallest id that links reach, a document's own included.

    Null and empty texts have fingerprint 0 and are linked like any other.
    A null id stays null but belongs to its component.
    """
    if distance % 2 or not 0 <= distance <= 8:
        raise ValueError("distance must be 0, 2, 4, 6 or 8")
    id_type = docs.schema[id_col].dataType
    prints = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _fingerprints(1, shingle),
        T.StructType([T.StructField("id", id_type), T.StructField("print", T.LongType())])), "fingerprints")
    firsts = stored(prints.groupBy("print").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = components(linked_fingerprints(firsts.select("print"), distance))
    grouped = stored(firsts.join(roots, F.col("print") == F.col("node"), "left")
                     .select("print", "first", F.coalesce("root", "print").alias("root")), "grouped")
    least = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = stored(grouped.join(least, "root").select(F.col("print").alias("_print"), "component_id"), "components")
    return (prints.join(labels, F.col("print") == F.col("_print"))
            .select(F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id"))


def drop_near_copies(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row of each component of near copies: that of the smallest id, null ids last.

    Of rows that share this id one stays.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col("_row").alias("row"))
    copies = (group_near_copies(rows.select(key.alias("_key"), F.col(text_col).alias("_text")), shingle, distance, "_key", "_text")
              .filter(F.col("_key.row") != F.col("component_id.row")).select(F.col("_key.row").alias("_copy")))
    return rows.join(copies, F.col("_row") == F.col("_copy"), "left_anti").drop("_row")
