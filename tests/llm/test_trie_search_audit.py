"""The conversation trie, the vector search and the filter audit against plain Python, on rows made up for the tests."""

import hashlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from topicflow.llm import filter_audit, prefix_trie, vector_search

SOME = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def plain_trie(conversations):
    """Nodes of the trie over {id: [(role, text)]}."""
    members, children, out = defaultdict(list), defaultdict(set), {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    for node in sorted(members, key=len, reverse=True):
        own, below = members[node], [out[k] for k in children[node]]
        ends = sorted(c for c in own if len(conversations[c]) == len(node))
        out[node] = (
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(below),
            sum(k[5] for k in below) if below else 1,
            sum(k[6] for k in below) + ((len(own) - 1) * len(node[-1][1].encode()) if node else 0),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return Counter(out.values())


def trie_of(spark, conversations, **options):
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return Counter(tuple(r) for r in prefix_trie.conversation_trie(messages, ids, **options).collect())


@SOME
@given(st.dictionaries(st.integers(0, 3000), st.lists(st.sampled_from([("u", "a"), ("u", "é"), ("a", "a")]), max_size=7),
                       min_size=1, max_size=12))
def test_trie_equals_a_plain_one_in_bands_of_two(spark, conversations):
    assert trie_of(spark, conversations, band=2) == plain_trie(conversations)


def test_long_conversations_are_put_in_order_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_RUN", 7)
    monkeypatch.setattr(prefix_trie, "_IDS", 2)
    turns = [("u", str(i % 5)) for i in range(60)]
    conversations = {c: turns[:60 - c % 3] + [("a", "end")] * (c % 4 == 0) for c in range(9)}
    assert trie_of(spark, conversations, band=3) == plain_trie(conversations)


def test_trie_of_odd_turns(spark):
    schema = "conv_id long, turn long, role string, text string, node string"
    rows = [(1, 2, "u", "b", "x"), (1, None, None, None, "x"), (2, 5, "", "", "x"), (2, 5, "", "", "x"), (None, 1, "u", "a", "x")]
    got = prefix_trie.conversation_trie(spark.createDataFrame(rows, schema))
    assert Counter(tuple(r) for r in got.collect()) == plain_trie({1: [("", ""), ("u", "b")], 2: [("", "")] * 2})
    assert prefix_trie.conversation_trie(spark.createDataFrame([], schema)).count() == 0


def plain_nearest(vectors, queries, k):
    out = Counter()
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out.update((q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1))
    return out


@pytest.mark.parametrize("cells", [2, 16, 256])
def test_search_equals_a_full_comparison(spark, cells, monkeypatch):
    monkeypatch.setattr(vector_search, "_SCORES", 50)
    rng = np.random.default_rng(cells)
    vectors = {i: rng.integers(-40, 40, 6).tolist() for i in range(200)}
    vectors |= {i: vectors[3] for i in range(200, 260)}  # many copies of one vector, queries among them
    vectors |= {300: [10**6, 0, 0, 0, 0, -10**6], 301: [0] * 6, 302: [5, 5]}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>").repartition(5)
    got = vector_search.nearest_vectors(df, F.col("vec_id") % 10 == 0, 4, cells, query_bytes=600)
    assert Counter(tuple(r) for r in got.collect()) == plain_nearest(vectors, [i for i in vectors if i % 10 == 0], 4)


def test_search_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.5], "a"), (1, [0.999, -0.001], "a"), (2, None, "a"), (3, [nan, 1.0], "a"), (4, [1.0, None], "a"),
            (5, [-inf, 1.0], "a"), (None, [1.0, 1.0], "a"), (1, [0.999, -0.001], "a"), (6, [], "a")]
    df = spark.createDataFrame(rows, "vec_id long, v array<double>, score string").withColumn(
        "vector", vector_search.whole_vector(F.col("v")))
    found = vector_search.nearest_vectors(df, F.col("vec_id") <= 2)
    assert sorted(tuple(r) for r in found.collect()) == [
        (0, 1, 1, 255 * 256 - 128), (0, 2, 6, 0), (1, 1, 0, 255 * 256 - 128), (1, 2, 6, 0)]
    assert vector_search.nearest_vectors(df.filter("vec_id > 90"), F.lit(True)).count() == 0
    assert vector_search.nearest_vectors(df.filter("vec_id = 0"), F.lit(True)).count() == 0


def plain_audit(docs, labels):
    """Rows of (id, text, part) and {id: (good, toxic)} through every order of the filters."""
    first, out, removed_by = {}, defaultdict(lambda: [0] * 6), Counter()
    for i, text, _ in docs:
        first[text or ""] = min(first.get(text or "", i), i)
    for i, text, part in docs:
        text, part = text or "", part or ""
        words = text.split()
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
                 "D": any(c in "#$%&*|" for c in text), "E": first[text] < i}
        good, toxic = labels.get(i, (0, 0))
        for order in permutations("ABCDE"):
            gone = False
            for step, f in enumerate(order, 1):
                row, now = out[part, "".join(order), step], fails[f] and not gone
                removed_by[part, f] += now
                row[2] += fails[f] and gone
                gone |= fails[f]
                row[0] += not gone
                row[1] += now
                row[3] += fails[f] and sum(fails.values()) == 1
                row[4] += now and good == 1
                row[5] += now and toxic == 1
    return Counter((*key, *row, removed_by[key[0], key[1][key[2] - 1]]) for key, row in out.items())


def test_audit_follows_files_in_any_order(spark, workdir):
    clean = " ".join(f"w{i}" for i in range(120))
    texts = [clean, clean + " #", "short", "", None, "ABC " * 100, clean.upper(), "é" * 30]
    docs = [(i, texts[i * 7 % len(texts)], [None, "", "en"][i % 3]) for i in range(60)]
    labels = {i: (i % 2, i % 5 == 0) for i in range(0, 70, 2)}
    known = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int")
    path, seen = f"{workdir}/documents", []
    for part in (docs[40:], docs[10:20], docs[:10] + docs[20:40]):  # smaller ids arrive later
        seen += part
        spark.createDataFrame(part, "doc_id long, text string, lang string").repartition(3).write.mode("append").parquet(path)
        got = filter_audit.audit_filters(spark, path, known, f"{workdir}/audit", micro_batches=2)
        assert Counter(tuple(r) for r in got.collect()) == plain_audit(seen, labels)
    again = filter_audit.audit_filters(spark, path, known, f"{workdir}/audit")
    assert Counter(tuple(r) for r in again.collect()) == plain_audit(docs, labels)


def test_audit_of_repeated_rows_and_no_rows(spark, workdir):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = spark.createDataFrame([(1, "a", "en"), (1, "a", "en"), (None, "a", "en")], "doc_id long, text string, lang string")
    rows.write.parquet(f"{workdir}/some")
    got = filter_audit.audit_filters(spark, f"{workdir}/some", labels, f"{workdir}/a")
    assert got.filter("filter_order = 'EABCD' AND step = 1").first().removed == 2
    rows.limit(0).write.parquet(f"{workdir}/none")
    assert filter_audit.audit_filters(spark, f"{workdir}/none", labels, f"{workdir}/b").count() == 0
