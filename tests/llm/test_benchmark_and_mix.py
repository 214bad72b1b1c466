"""Benchmark passages and source mixing, against plain loops."""

import random
import re

import pytest

from topicflow.llm import decontaminate
from topicflow.llm.decontaminate import drop_contaminated, find_passages
from topicflow.llm.mixing import mix_sources, plan_copies, source_rates


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(text, items):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        for s in range(max(1, len(item) - 9) if item else 0):
            window = item[s:s + 10]
            for i in range(len(own) - len(window) + 1):
                if own[i:i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add(name)
    return len(own), hit, found


@pytest.mark.parametrize("block_words", [1 << 19, 2000])
def test_passages_match_a_plain_search(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontaminate, "_BLOCK_WORDS", block_words)
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choices(["the", "of", "Öl", "a-b", "x1", "<b>", "."], k=n))
    items = [("i1", text(40)), ("i2", text(12)), ("i3", "Tiny item"), ("i4", None), ("i5", "..."), ("i2", text(11)),
             ("i6", "Tiny item"), ("i7", text(5000))]
    docs = []
    full = [t for _, t in items if t]
    for i in range(120):
        docs.append((i, text(rng.randint(0, 80)) + (" " + rng.choice(full)[:rng.randint(9, 250)] if i % 3 else ""), i))
    docs += [(200, None, 0), (201, "", 0), (202, "tiny ITEM", 0), (203, "tiny", 0), (204, "item tiny", 0)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id long")
    bench = spark.createDataFrame(items, "item_id string, text string")
    sizes, matches = find_passages(frame, bench, slop=2)
    assert {r["id"]: r["n_words"] for r in sizes.collect()} == {i: len(words(t)) for i, t, _ in docs}
    hit, found = {}, {}
    for m in matches.filter("exact").collect():
        hit.setdefault(m["id"], set()).update(range(m["first_word"], m["first_word"] + m["n_words"]))
        found.setdefault(m["id"], set()).add(m["item_id"])
    for i, t, _ in docs:
        _, want_hit, want_found = plain_hits(t, items)
        assert (hit.get(i, set()), found.get(i, set())) == (want_hit, want_found), t
    kept = {r["doc_id"] for r in drop_contaminated(frame, bench).collect()}
    assert kept == {i for i, _, _ in docs} - set(hit)
    assert find_passages(frame.limit(0), bench)[1].count() == 0
    assert find_passages(frame, bench.limit(0))[0].count() == len(docs)


def test_proximity_matches_allow_small_shifts(spark):
    item = "k1 k2 k3 k4 k5 k6 k7 k8 k9 k10"
    docs = [(1, item), (2, "k1 k2 k3 oops k4 k5 k6 k7 k8 k9 k10"), (3, "k1 k2 k3 no no no k4 k5 k6 k7 k8 k9 k10"), (4, "k1 k2")]
    _, matches = find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame([("a", item)], "item_id string, text string"), slop=2)
    assert {(m["id"], m["exact"]) for m in matches.collect()} == {(1, True), (2, False)}


def plain_targets(sizes, weights, share, most):
    """Share by weight, cap, and give the excess to the others until none is above."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_sources = dict.fromkeys(order, 0.0), share * sum(sizes.values()), set(order)
    while open_sources:
        level = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if level * weight[s] > most * sizes[s]}
        for s in full or open_sources:
            target[s] = most * sizes[s] if full else level * weight[s]
            left -= target[s]
        open_sources -= full or open_sources
    return target


@pytest.mark.parametrize("seed", range(3))
def test_mix_meets_its_targets(spark, seed):
    rng = random.Random(seed)
    names = [None, "", "Z", "a", "é", "b", "same", "hot"]
    docs = [(i, " ".join(["w"] * rng.randint(0, 60)) if i % 50 else None, rng.choice(names + ["hot"] * 4), "x")
            for i in range(3000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, rate string")
    plan = {r["doc_id"]: r for r in plan_copies(frame).collect()}
    sizes, taken = {}, {}
    for i, t, s, _ in docs:
        assert plan[i]["size"] == len((t or "").split())
        sizes[s] = sizes.get(s, 0) + plan[i]["size"]
        taken[s] = taken.get(s, 0) + plan[i]["size"] * plan[i]["copies"]
    want = plain_targets(sizes, (5, 2, 1), 1.5, 2.0)
    for r in plan.values():
        assert r["target"] == pytest.approx(want[r["source"]]) and 0 <= r["copies"] <= 2
    for s, target in want.items():
        assert taken[s] == pytest.approx(target, rel=0.05)
    mixed = mix_sources(frame)
    assert mixed.columns == [*frame.columns, "copy"]
    counts = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {i: r["copies"] for i, r in plan.items() if r["copies"]}


def test_many_sources_are_ranked_by_ranges(spark):
    spread = "spark.sql.adaptive.coalescePartitions.enabled"
    rng = random.Random(5)
    sizes = {f"host-{i:03}": rng.choice([0, 10, 10, 500, rng.randint(1, 9999)]) for i in range(300)} | {None: 700}
    frame = spark.createDataFrame(list(sizes.items()), "source string, size long")
    spark.conf.set(spread, "false")
    try:
        got = {r["source"]: r for r in source_rates(frame, (5, 2, 1), 1.5, 2.0).collect()}
    finally:
        spark.conf.unset(spread)
    want = plain_targets(sizes, (5, 2, 1), 1.5, 2.0)
    assert got.keys() == sizes.keys()
    for source, row in got.items():
        assert row["source_size"] == sizes[source] and row["target"] == pytest.approx(want[source])


def test_empty_and_wordless_sources(spark):
    schema = "doc_id long, text string, source string"
    assert plan_copies(spark.createDataFrame([], schema)).count() == 0
    assert [r["copies"] for r in plan_copies(spark.createDataFrame([(1, " ", "a"), (2, None, None)], schema)).collect()] == [0, 0]
