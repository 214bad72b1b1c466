"""The prefix trie of conversations: which beginnings they share, and what sharing them saves.

A node stands for one beginning, a sequence of turns, and is named by its depth
and the smallest id of a conversation that starts with it.  No conversation is
gathered: beginnings are compared by running hashes of their turns.

Subtree sums go up in bands of a fixed height.  A node first reaches its
ancestors within its band only.  The nodes at the bands' tops then form a trie
of their own, whose depth is smaller by the height of a band, and are summed up
in the same way; their totals go to the ancestors in the band above.  So a node
becomes at most twice as many rows as a band is high, and the rounds grow with
the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicflow.llm.store import stored
from topicflow.operators.sequence import rank_within

#: Turns of one conversation that a task puts in order at a time.
_RUN = 4096
#: Conversation ids that are joined into one text before they are hashed.
_IDS = 1024


def _run(number: Column) -> Column:
    """Ordered pieces of a conversation; turns without a number come first."""
    return F.coalesce(F.floor(number / _RUN), F.lit(-(1 << 60))).cast("bigint")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every turn's depth, and a 128-bit hash of the turns up to it.

    A turn's hash covers its depth, so the exclusive or over a beginning is the
    same for equal beginnings only.
    """
    deep = stored(rank_within(turns, ["conv"], ["turn", "a", "b"], _run(F.col("turn")), "depth").select(
        "conv", (F.col("depth") + 1).alias("depth"), "size",
        F.xxhash64(F.col("depth"), "a", "b").alias("a"), F.xxhash64("b", F.col("depth"), "a").alias("b")), "turns-in-order")
    deep = deep.withColumn("run", _run(F.col("depth")))
    before = Window.partitionBy("conv").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    carried = deep.groupBy("conv", "run").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")).select(
        "conv", "run", *(F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"{c}_before") for c in "ab"))
    inside = Window.partitionBy("conv", "run").orderBy("depth")
    return (deep.withColumns({c: F.bit_xor(c).over(inside) for c in "ab"}).join(carried, ["conv", "run"])
            .select("conv", "depth", "size", *(F.col(c).bitwiseXOR(F.col(f"{c}_before")).alias(c) for c in "ab")))


def subtree_sums(values: DataFrame, paths: DataFrame, columns: list[str], deepest: int, band: int = 16,
                 step: int = 1) -> DataFrame:
    """(node, depth) with every one of `columns` summed over the node's subtree, itself included.

    `values` has the nodes whose depth is a multiple of `step`; `paths` has the
    node of every conversation at every depth.  A node's ancestors are those of
    the conversation that it is named after.
    """
    height = step * band
    ancestors = paths.filter(F.col("depth") % step == 0).select(
        F.col("conv").alias("node"), F.floor(F.col("depth") / height).alias("band"), F.col("node").alias("above"),
        F.col("depth").alias("at"))

    def lifted(rows: DataFrame, bands_up: int) -> DataFrame:
        own = rows.withColumn("band", F.floor(F.col("depth") / height) - bands_up)
        return own.join(ancestors, ["node", "band"]).filter("at <= depth").select(
            F.col("above").alias("node"), F.col("at").alias("depth"), *columns)

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("node", "depth").agg(*(F.sum(c).alias(c) for c in columns))

    within = summed(lifted(values, 0))
    if deepest < height:
        return within
    within = stored(within, "sums-within-bands")
    tops = stored(subtree_sums(within.filter(F.col("depth") % height == 0), paths, columns, deepest, band, height),
                  "band-totals")
    return summed(within.unionByName(lifted(tops.filter("depth > 0"), 1)))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of every node's ids, which come in order and in pieces."""
    current, digest = None, None

    def row(node, depth, sha):
        return pa.RecordBatch.from_arrays(
            [pa.array(node, pa.int64()), pa.array(depth, pa.int64()), pa.array(sha, pa.string())],
            names=["node", "depth", "ends_sha256"])

    for batch in batches:
        done = []
        for node, depth, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
            if (node, depth) == current:
                digest.update(b"," + ids.encode())
                continue
            if current:
                done.append((*current, digest.hexdigest()))
            current, digest = (node, depth), hashlib.sha256(ids.encode())
        yield row(*(zip(*done) if done else ([], [], [])))
    if current:
        yield row([current[0]], [current[1]], [digest.hexdigest()])


def _ends(paths: DataFrame) -> DataFrame:
    """Per node at which conversations end, a digest of their ids in ascending order."""
    last = paths.groupBy("conv").agg(F.max(F.struct("depth", "node")).alias("last")).select("conv", "last.*")
    pieces = last.groupBy("node", "depth", F.floor(F.col("conv") / _IDS).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))
    return (pieces.repartition("node", "depth").sortWithinPartitions("node", "depth", "piece")
            .mapInArrow(_digests, "node long, depth long, ends_sha256 string"))


def conversation_trie(messages: DataFrame, conversations: DataFrame | None = None, band: int = 16,
                      chat_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                      text_col: str = "text") -> DataFrame:
    """One row per node of the trie over all conversations' turns (role and text).

    `conv_id` is the smallest id that starts with the node's turns, `depth`
    their number and `parent_conv_id` the parent's `conv_id` (null for the root,
    which all conversations share).  `n_convs` counts the conversations that
    start so, `n_children` the ways in which they go on and `n_leaves` the
    different ends below.  `saved_tokens` is what a cache of the subtree saves:
    the bytes of every node's last text for all but one of its conversations.
    `ends_sha256` digests the ids of the conversations that end here, ascending
    and comma-joined.

    `messages` has one row per turn.  Turns are sorted by number, null first,
    and equal numbers by a hash of role and text; a repeated row is a turn of
    its own.  A null role or text is an empty one.  Ids are integers; rows with
    a null id are left out.  `conversations` may name further ids, in a column
    of the same name, of conversations that have no turns.  Without any
    conversation there is no node.
    """
    content = [F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))]
    turns = stored(messages.filter(F.col(chat_col).isNotNull()).select(
        F.col(chat_col).cast("bigint").alias("conv"), F.col(turn_col).alias("turn"), F.xxhash64(*content).alias("a"),
        F.xxhash64(F.lit("second"), *content).alias("b"), F.octet_length(content[1]).cast("bigint").alias("size")), "turns")
    ids = turns.select("conv")
    if conversations is not None:
        ids = ids.unionAll(conversations.select(F.col(chat_col).cast("bigint")).dropna())
    zero = F.lit(0).cast("bigint")
    prefixes = stored(_prefixes(turns).unionByName(ids.distinct().select(
        "conv", *(zero.alias(c) for c in ("depth", "size", "a", "b")))), "prefixes")
    where = ["depth", "a", "b"]
    beginnings = stored(prefixes.groupBy(*where).agg(
        F.min("conv").alias("node"), F.count(F.lit(1)).alias("n_convs"), F.max("size").alias("size")), "beginnings")
    paths = stored(prefixes.drop("size").join(beginnings.select(*where, "node"), where).select("conv", "depth", "node"), "paths")

    parents = paths.select(F.col("conv").alias("node"), (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    nodes = stored(beginnings.join(parents, ["node", "depth"], "left"), "nodes")
    children = nodes.filter("depth > 0").groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, ["node", "depth"], "left").select(
        "node", "depth", "parent", "n_convs", F.coalesce("n_children", zero).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")), "nodes-with-children")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    sums = ["n_leaves", "saved_tokens"]
    totals = subtree_sums(nodes.select("node", "depth", *sums), paths, sums, deepest, band)
    return (nodes.drop(*sums).join(totals, ["node", "depth"]).join(_ends(paths), ["node", "depth"], "left")
            .select(F.col("node").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
                    *sums, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
