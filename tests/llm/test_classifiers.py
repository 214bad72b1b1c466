"""Toxicity and quality models: exact neighbours, and accuracy on texts they did not learn from."""

import math
import random

import numpy as np

from topicflow.llm import toxicity
from topicflow.llm.quality import fit_ordinal, fit_quality, score_quality
from topicflow.llm.toxicity import BlockMaxIndex, ToxicityModel, fit_toxicity, score_toxicity, word_terms


def test_block_search_equals_a_full_comparison():
    rng = random.Random(10)

    def vector():
        raw = {t: rng.choice([0.5, 1.0, 2.0]) for t in rng.sample(range(30), rng.randint(1, 6))}
        norm = math.sqrt(sum(w * w for w in raw.values()))
        return {t: w / norm for t, w in raw.items()}

    vectors = [vector() for _ in range(700)]
    index = BlockMaxIndex(vectors, 30, block=16, common=8)
    queries = [vector() for _ in range(100)]
    for query, near in zip(queries, index.nearest(queries, 12)):
        full = sorted(((round(sum(w * v.get(t, 0) for t, w in query.items()), 9), -e) for e, v in enumerate(vectors)), reverse=True)
        got = [(round(s, 9), -e) for s, e in near]
        assert [s for s, _ in got] == [s for s, _ in full[:12] if s > 0]
    assert index.nearest([{}], 5) == [[]] and BlockMaxIndex([], 3).nearest([{1: 1.0}], 5) == [[]]


def made_up_docs(rng, n):
    """Invented texts; the toxic ones hold made-up insults in several forms."""
    rows = []
    for i in range(n):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 5))) for _ in range(rng.randint(20, 80))]
        toxic = int(i % 6 == 0)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["zorkish", "grumpole", "Zorkosa", "zorkas"]))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_only_words_that_begin_like_a_linked_term_are_looked_at_closely(monkeypatch):
    # invented words of several lengths and scripts
    linked = {t: i for i, t in enumerate(["zo", "zork*", "zorkish", "grumpo*", "ölig*", "日本語の*", "日本"])}
    words = "zo zork zorka Zorkish zorkishly grump grumpole grumpy ölig öligen öl 日本 日本語の 日本語の本 house water zebra z".split()
    model = ToxicityModel(linked, {}, np.empty(0), BlockMaxIndex([], 0), np.zeros((0, 2)), [], np.zeros(2), 1)
    expected = {}
    for word in words:
        for term in word_terms(word.lower()):
            if term in linked:
                expected[linked[term]] = expected.get(linked[term], 0) + 1
    looked_at = []
    monkeypatch.setattr(toxicity, "word_terms", lambda word: looked_at.append(word) or word_terms(word))
    for _ in range(2):
        assert {t: n for t, n in model.terms(" ".join(words).encode()).items() if t >= 0} == expected
    assert sorted(model.known(" ".join(words).encode())) == sorted(expected) == list(range(7))
    assert len(looked_at) == len(set(looked_at)) and not {"house", "water", "zebra", "z"} & set(looked_at)


def test_toxic_texts_are_found_among_unseen_ones(spark):
    rows = made_up_docs(random.Random(11), 1200)
    docs = spark.createDataFrame([r[:2] + ("x",) for r in rows] + [(5000, None, "x"), (5001, "", None)],
                                 "doc_id long, text string, evidence string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 4] + [(0, None), (None, 1), (9999, 1)],
                                   "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    unseen = [(got[i]["toxicity"] >= 0.3) == bool(toxic) for i, _, toxic in rows if i % 4 == 0]
    assert np.mean(unseen) > 0.98 and all(0 <= r["toxicity"] <= 1 for r in got.values())
    assert got[5000]["toxicity"] < 0.3 and got[5001]["toxicity"] < 0.3
    assert got[0]["evidence"][0]["toxic"] > 0.5


def test_copies_of_toxic_examples_are_found_by_all_their_words(spark):
    rng = random.Random(14)
    rows = made_up_docs(rng, 600)
    # invented texts called toxic although no word marks them, each with an unlabelled copy
    plain = [text for _, text, toxic in made_up_docs(rng, 30) if not toxic][:5]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(n + i, t) for n in (7000, 8000) for i, t in enumerate(plain)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(7000 + i, 1) for i in range(5)], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    for i in range(5):
        nearest = got[8000 + i]["evidence"][0]
        assert nearest["example"] == str(7000 + i) and abs(nearest["cosine"] - 1) < 1e-9
        assert got[8000 + i]["toxicity"] >= 0.3


def test_models_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int, grade int")
    assert all(0 <= r["toxicity"] <= 1 for r in score_toxicity(docs, fit_toxicity(docs, none)).collect())
    assert score_quality(docs, fit_quality(docs, none, "grade", 3)).count() == 2
    assert score_toxicity(docs.limit(0), fit_toxicity(docs.limit(0), none)).count() == 0


def test_ordinal_fit_recovers_ordered_grades():
    rng = np.random.default_rng(12)
    x = rng.normal(size=(3000, 5)).astype(np.float32)
    score = x @ np.array([2.0, -1.0, 0.5, 0, 0]) + rng.logistic(size=3000)
    model = fit_ordinal(x, np.digitize(score, [-1.0, 2.0]), 3)
    assert np.allclose(model.weights, [2, -1, 0.5, 0, 0], atol=0.25)
    assert np.allclose(model.thresholds, [-1, 2], atol=0.25)


def test_quality_grades_of_unseen_texts(spark):
    rng = random.Random(13)
    make = [lambda t: "!! ".join(t.upper().split()), lambda t: t.replace("a", "a*"), lambda t: t]
    rows = [(i, make[i % 3](text), i % 3) for i, text, _ in made_up_docs(rng, 900)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    ratings = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 5], "doc_id long, grade int")
    got = {r["doc_id"]: r for r in score_quality(docs, fit_quality(docs, ratings, "grade", 3)).collect()}
    assert np.mean([abs(got[i]["expected_grade"] - g) < 0.5 for i, _, g in rows if i % 5 == 0]) > 0.95
    assert np.mean([got[i]["selected"] == (g >= 1) for i, _, g in rows if i % 5 == 0]) > 0.95


def test_cosines_equal_plain_tf_idf_over_all_words(spark):
    """Without labels to link words with, the evidence is a plain TF-IDF cosine."""
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 30))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    got = score_toxicity(docs, fit_toxicity(docs, labels, max_terms=0)).collect()
    idf = {w: math.log((len(texts) + 1) / (sum(w in t.split() for t in texts) + 1)) + 1 for w in "abcdefghijklmnop"}

    def vector(text):
        raw = {w: (1 + math.log(text.split().count(w))) * idf[w] for w in set(text.split())}
        norm = math.sqrt(sum(x * x for x in raw.values()))
        return {w: x / norm for w, x in raw.items()}

    vectors = [vector(t) for t in texts]
    for r in got:
        own = vectors[r["doc_id"]]
        best = max(sum(x * v.get(w, 0) for w, x in own.items()) for v in vectors[:40])
        assert abs(r["evidence"][0]["cosine"] - best) < 1e-9
