"""The named text jobs over small stored tables, against plain Python."""

import hashlib
import re
import zlib

import pytest
import xxhash

from topicflow.llm import queries

#: Made up for the tests.
TEXTS = ["The quick brown fox jumps over the lazy dog while ten others look on", "quick brown", None, "", "a b c d e f g h i j k l m",
         "x a b c d e f g h i j k y quick BROWN", "quick brown fox jumps over the lazy dog while ten others look on again"]
ITEMS = [("i2", "Quick Brown"), ("i10", TEXTS[4]), ("i1", "fox jumps over the lazy dog while ten others look on"), ("i3", None)]


@pytest.fixture()
def tables(spark, workdir):
    docs = [(i, TEXTS[i % len(TEXTS)], "en", "s", 1) for i in range(60)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{workdir}/benchmark.parquet")
    labels = [(i, 1, int("quick" in (t or ""))) for i, t, *_ in docs]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    return workdir, docs


def plain_overlap(text):
    words, hit, found = re.findall(r"[a-z0-9]+", (text or "").lower()), set(), set()
    for name, item in ITEMS:
        item = re.findall(r"[a-z0-9]+", (item or "").lower())
        for start in range(max(1, len(item) - 9) if item else 0):
            window = item[start:start + 10]
            for i in range(len(words) - len(window) + 1):
                if words[i:i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add(name)
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_benchmark_overlap_counts_every_hit_word_once(spark, tables):
    folder, docs = tables
    got = queries.benchmark_overlap(spark, folder).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {i: plain_overlap(text) for i, text, *_ in docs}


def test_near_copies_show_their_fingerprint(spark, tables):
    folder, docs = tables
    marks = {}
    for text in TEXTS:
        words = (text or "").lower().split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3) if words else 0)]
        marks[text] = f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"
    near = {i: min(j for j, other, *_ in docs if (int(marks[text], 16) ^ int(marks[other], 16)).bit_count() <= 4) for i, text, *_ in docs}
    got = queries.near_copy_groups(spark, folder).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {i: (marks[text], near[i]) for i, text, *_ in docs}


def test_toxicity_marks_a_fixed_quarter_as_held_out(spark, tables):
    folder, docs = tables
    got = {r["doc_id"]: r for r in queries.toxicity_scores(spark, folder).collect()}
    assert {i: r["held_out"] for i, r in got.items()} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i, *_ in docs}
    assert all(r["predicted"] == (r["score"] >= 0.3) == ("quick" in (text or "")) for i, text, *_ in docs for r in [got[i]])
