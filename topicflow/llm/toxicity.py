"""Toxicity scores from the nearest labelled examples.

A bounded set of labelled texts is indexed once, with all their words weighted
by TF-IDF, in an inverted index whose blocks of examples carry the largest
weight of each term; the most common terms are a matrix beside it.  Words and
word beginnings that occur in one class far more than in the other weigh more,
so that a few of them count in a long text; texts without any are compared by
their other words, and a copy always has cosine 1.  A search leaves out the
blocks that can't hold a nearer example than those found, so its result equals a
full comparison.  Neighbours vote with weights that fall with the square of the
distance, and a logistic curve fitted on the examples' own leave-one-out votes
turns votes into probabilities.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow.llm.store import stored
from topicflow.llm.words import plain_words, text_bytes

#: Lengths of word beginnings that are terms of their own, so that inflected forms count together.
_STEMS = range(4, 9)
_CACHED_WORDS = 200_000
#: Texts compared with the examples at a time.
_GROUP = 64
#: Added to a neighbour's distance, so that exact matches have a finite vote.
_NEAR = 0.005
#: Share of a text's squared length that its terms linked with a class get, if it has any.  The examples predict each
#: other about equally well with any share from 0.2; the larger it is, the more blocks a search leaves out.
_LINKED_SHARE = 0.95


def word_terms(word: str) -> list[str]:
    """A word and its longer forms' common beginnings, marked with a star."""
    return [word, *(f"{word[:n]}*" for n in _STEMS if len(word) > n)]


class BlockMaxIndex:
    """Unit vectors of examples by term, in blocks of `block` examples.

    The `common` terms with most postings are kept as a matrix, so that a group
    of queries meets them in one product; all others have postings.  Examples
    are put in order by how usual their common terms are, which sets apart those
    that a query can't be near to.
    """

    def __init__(self, vectors: Iterable[dict[int, float]], n_terms: int, block: int = 512, common: int = 512):
        parts = [(np.fromiter(v, np.int64, len(v)), np.fromiter(v.values(), float, len(v))) for v in vectors]
        self.size, self.block, self.n_blocks = len(parts), block, -(-len(parts) // block)
        terms = np.concatenate([np.empty(0, np.int64), *(t for t, _ in parts)])
        examples = np.repeat(np.arange(self.size), [len(t) for t, _ in parts])
        weights = np.concatenate([np.empty(0), *(w for _, w in parts)])
        often = np.argsort(-np.bincount(terms, minlength=n_terms), kind="stable")[:common]
        self.column = np.full(n_terms, -1)
        self.column[often] = np.arange(len(often))
        dense = self.column[terms] >= 0
        self.matrix = np.zeros((len(often), self.size))
        self.matrix[self.column[terms[dense]], examples[dense]] = weights[dense]
        length = np.sqrt((self.matrix ** 2).sum(axis=0))
        self.examples = np.argsort(-(self.matrix.sum(axis=1) @ self.matrix) / np.maximum(length, 1e-9), kind="stable")
        self.matrix = self.matrix[:, self.examples]
        place = np.argsort(self.examples)[examples[~dense]]
        cell = terms[~dense] * self.n_blocks + place // block
        order = np.argsort(cell, kind="stable")
        self.places, self.weights = place[order].astype(np.int32), weights[~dense][order]
        self.starts = np.searchsorted(cell[order], np.arange(n_terms * self.n_blocks + 1)).astype(np.int32)
        self.block_max = np.zeros(n_terms * self.n_blocks)
        np.maximum.at(self.block_max, cell, weights[~dense])
        self.block_max = self.block_max.reshape(n_terms, self.n_blocks)

    def nearest(self, queries: list[dict[int, float]], k: int) -> list[list[tuple[float, int]]]:
        """Per query the `k` examples of greatest cosine above zero as (cosine, example); ties go to the smaller example."""
        if not self.size:
            return [[] for _ in queries]
        terms = [np.fromiter(q, np.int64, len(q)) for q in queries]
        weights = [np.fromiter(q.values(), float, len(q)) for q in queries]
        common = np.zeros((len(queries), len(self.matrix)))
        for row, t, w in zip(common, terms, weights):
            own = self.column[t]
            row[own[own >= 0]] = w[own >= 0]
        return [self._search(scores, t[self.column[t] < 0], w[self.column[t] < 0], k)
                for scores, t, w in zip(common @ self.matrix, terms, weights)]

    def _search(self, scores: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int) -> list[tuple[float, int]]:
        """Add the postings to the scores of the common terms, in those blocks only that can hold a near example.

        The blocks that promise most come first, and their k-th example tells which others matter.
        """
        bounds = weights @ self.block_max[terms] + np.maximum.reduceat(scores, np.arange(0, self.size, self.block))
        blocks, first = np.argsort(-bounds, kind="stable"), -(-k // self.block)
        at = self._add_postings(scores, terms, weights, blocks[:first])
        enough = np.partition(scores[at], -k)[-k] - 1e-9 if len(at) >= k else 0.0
        rest = blocks[first:][bounds[blocks[first:]] >= max(enough, 1e-12)]
        if len(rest):
            at = np.append(at, self._add_postings(scores, terms, weights, rest))
        at = at[scores[at] > 0]
        if len(at) > k:  # those below the k-th greatest can't be among the nearest
            at = at[scores[at] >= np.partition(scores[at], -k)[-k] - 1e-9]
        cosines, examples = np.round(scores[at], 12), self.examples[at]
        order = np.lexsort((examples, -cosines))[:k]
        return list(zip(cosines[order].tolist(), examples[order].tolist()))

    def _add_postings(self, scores: np.ndarray, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Complete the scores of all examples in some blocks; returns their places."""
        cells = (terms[:, None] * self.n_blocks + blocks).ravel()
        first, n = self.starts[cells], self.starts[cells + 1] - self.starts[cells]
        own = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        scores += np.bincount(self.places[own], np.repeat(np.repeat(weights, len(blocks)), n) * self.weights[own], self.size)
        at = (blocks[:, None] * self.block + np.arange(self.block)).ravel()
        return at[at < self.size]


@dataclass
class ToxicityModel:
    """Distinct example vectors with the weight of clean and toxic texts behind each."""

    linked: dict[str, int]  # codes from 0 of the terms linked with a class
    vocabulary: dict[bytes, int]  # the codes after them, of all words of the examples
    idf: np.ndarray  # by code, and last that of a word no text has
    index: BlockMaxIndex
    weights: np.ndarray  # per example: clean, toxic
    names: list[str]  # the id of one text of each example
    blank: np.ndarray  # weights of the texts without words
    k: int
    slope: float = 1.0
    shift: float = 0.0
    seen: dict = field(default_factory=dict, repr=False)
    heads: frozenset[bytes] = field(init=False, repr=False)  # the first bytes of the linked terms
    linked_in: dict[bytes, tuple[int, ...]] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        self.heads = frozenset(term.encode()[:_STEMS.start] for term in self.linked)

    def with_linked(self, words: Iterable[bytes]) -> list[tuple[bytes, tuple[int, ...]]]:
        """Those of some distinct words that may have linked terms, with these terms.

        No word beginning among the terms is shorter than a head, so few words need a closer look.
        """
        heads, known, head = self.heads, self.linked_in, _STEMS.start
        found = [word for word in words if word[:head] in heads]
        if len(known) > _CACHED_WORDS:
            known.clear()
        for word in found:
            if word not in known:
                known[word] = tuple(self.linked[t] for t in word_terms(word.decode("utf-8", "replace")) if t in self.linked)
        return [(word, known[word]) for word in found]

    def terms(self, text: bytes | None) -> dict[int, int]:
        """How often each known term stands in a text; words that no example has count under negative codes."""
        words = Counter(plain_words(text))
        codes = map(self.vocabulary.get, words, range(-1, -1 - len(words), -1))
        out = dict(zip(codes, words.values()))
        for word, own in sorted(self.with_linked(words)):
            for t in own:
                out[t] = out.get(t, 0) + words[word]
        return out

    def known(self, text: bytes | None) -> list[int]:
        """The known terms in a text, each once."""
        words = set(plain_words(text))
        return list({*map(self.vocabulary.get, words), *chain.from_iterable(own for _, own in self.with_linked(words))} - {None})

    def vector(self, counts: dict[int, int]) -> dict[int, float]:
        """The unit vector of a text, without the words that no example has."""
        codes = np.fromiter(counts, np.int64, len(counts))
        raw = (1 + np.log(np.fromiter(counts.values(), float, len(counts)))) * self.idf[np.maximum(codes, -1)]
        linked = (codes >= 0) & (codes < len(self.linked))
        share = _LINKED_SHARE if linked.any() else 0.0
        for part, size in ((linked, share), (~linked, 1 - share)):
            if part.any():
                raw[part] *= math.sqrt(size / (raw[part] ** 2).sum())
        return dict(zip(codes[codes >= 0].tolist(), raw[codes >= 0].tolist()))

    def vote(self, near: list[tuple[float, int]], own: tuple[int, np.ndarray] | None = None) -> float:
        """Share of toxic votes; `own` (example, weights) is left out."""
        total = self.blank / self.blank.sum() * 1e-3 if self.blank.sum() else np.array([1e-3, 0.0])
        if not near:
            total = self.blank + np.array([1e-3, 0.0])
        else:
            cosines, examples = np.array([c for c, _ in near]), np.array([e for _, e in near])
            weights = self.weights[examples]
            if own:
                weights[examples == own[0]] -= own[1]
            total = total + (_NEAR + np.maximum(0, 1 - cosines)) ** -2 @ np.maximum(weights, 0)
        return float(total[1] / total.sum())

    def scores(self, texts: list[bytes | None]) -> list[tuple[float, list[tuple[float, int]]]]:
        """The probability of being toxic and the three nearest examples of every text."""
        keys = [xxhash.xxh3_128_digest(text or b"") for text in texts]
        if len(self.seen) > 50_000:
            self.seen.clear()
        new = {key: text for key, text in zip(keys, texts) if key not in self.seen}
        vectors = [self.vector(self.terms(text)) for text in new.values()]
        for key, near in zip(new, self.index.nearest(vectors, self.k)):
            self.seen[key] = (1 / (1 + math.exp(-(self.slope * self.vote(near) + self.shift))), near[:3])
        return [self.seen[key] for key in keys]


def _example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per example its text and terms, with a hash of the words around the first place of each term."""
    for batch in batches:
        terms, contexts = [], []
        for text in text_bytes(batch.column(2)):
            words = plain_words(text)
            around: dict[str, int] = {}
            for before, word, after in zip([b"", *words], words, [*words[1:], b""]):
                own = word_terms(word.decode("utf-8", "replace"))
                if any(t not in around for t in own):
                    context = xxhash.xxh64_intdigest(before + b" " + after) >> 1
                    for t in own:
                        around.setdefault(t, context)
            terms.append(list(around))
            contexts.append(list(around.values()))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(terms, pa.list_(pa.string())), pa.array(contexts, pa.list_(pa.int64()))],
            names=["name", "toxic", "text", "terms", "contexts"])


def _document_frequencies(shared):
    """How many texts have each term, by code; -1 counts all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        seen = np.zeros(len(model.idf), np.int64)
        for batch in batches:
            for text in text_bytes(batch.column(0)):
                seen[model.known(text)] += 1
            seen[-1] += batch.num_rows
        codes = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.where(codes == len(seen) - 1, -1, codes), pa.int32()), pa.array(seen[codes])], names=["code", "n"])
    return run


def _platt(votes: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> tuple[float, float, float]:
    """Mean loss, slope and shift of a logistic curve through weighted votes, with a light ridge on the slope."""
    x, beta = np.column_stack([votes, np.ones(len(votes))]), np.zeros(2)
    weights = weights / weights.sum() * len(weights)
    ridge = np.diag([0.05, 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + ridge,
                               x.T @ (weights * (toxic - p)) - ridge @ beta)
        beta += np.clip(step, -3, 3)
        if abs(step).max() < 1e-6:
            break
    p = np.clip(1 / (1 + np.exp(-np.clip(x @ beta, -30, 30))), 1e-12, 1 - 1e-12)
    return -float(weights @ np.log(np.where(toxic == 1, p, 1 - p))) / len(weights), float(beta[0]), float(beta[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, examples_per_class: int = 2000, max_terms: int = 2048,
                 false_terms: float = 0.1, min_contexts: int = 3, neighbours: Sequence[int] = (16, 32, 64),
                 example_bytes: int = 1 << 17, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic") -> ToxicityModel:
    """Index labelled texts as examples.

    At most `examples_per_class` texts of each class become examples, those of
    smallest id hash, but for those of over `example_bytes` bytes; the model
    holds all their words.  The number of `neighbours` that vote is the one by
    which the examples themselves are predicted best.  Document frequencies
    come from every text of `docs`.  At most `max_terms` terms linked with a class
    weigh more than others.  They need `min_contexts` different surroundings, counted instead of
    texts so that copies of one text weigh no more than one, and a link so strong
    that `false_terms` terms would reach it by chance.

    Labels that are null, or whose id is null or not in `docs`, are ignored.
    With labels of one class, or none, every text gets that class's share.
    """
    labels = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("toxic")).dropna()
    totals = {r["toxic"]: r["count"] for r in labels.filter("toxic IN (0, 1)").groupBy("toxic").count().collect()}
    order = [F.xxhash64("_id"), F.col("_id")]
    chosen = (labels.filter("toxic = 0").orderBy(*order).limit(examples_per_class)
              .unionAll(labels.filter("toxic = 1").orderBy(*order).limit(examples_per_class)))
    # at most 2 * examples_per_class ids, whatever the size of the labels
    texts = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "_id")
             .filter(F.coalesce(F.octet_length("text"), F.lit(0)) <= example_bytes)
             .select(F.col("_id").cast("string").alias("name"), "toxic", "text"))
    examples = stored(texts.mapInArrow(
        _example_terms, "name string, toxic int, text string, terms array<string>, contexts array<long>"), "examples")
    sizes = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    c, t = sizes.get(0, 0), sizes.get(1, 0)
    each = examples.select("toxic", F.inline(F.arrays_zip("terms", "contexts")))
    per_term = each.groupBy(F.col("terms").alias("term")).agg(
        F.count_distinct(F.when(F.col("toxic") == 1, F.col("contexts"))).alias("a"),
        F.count_distinct(F.when(F.col("toxic") == 0, F.col("contexts"))).alias("b"))
    per_term = stored(per_term.filter(F.col("a") + F.col("b") >= min_contexts), "terms")
    cells = [(F.col("a"), t), (F.col("b"), c)]
    seen_in, all_in = F.col("a") + F.col("b"), max(t + c, 1)
    # log-likelihood ratio of a term standing in toxic and clean texts alike
    ratio = sum(n * F.log(F.greatest(n, F.lit(1e-9)) * all_in / (part * total))
                for held, total in cells if total
                for n, part in ((held, seen_in), (total - held, F.greatest(all_in - seen_in, F.lit(1e-9))))) * F.lit(2.0)
    chance = 2 * math.log(max(per_term.count(), 1) / false_terms)
    terms = [r["term"] for r in per_term.withColumn("ratio", ratio).filter(F.col("ratio") >= chance)
             .orderBy(F.desc("ratio"), "term").limit(max_terms).collect()]
    model = ToxicityModel({term: i for i, term in enumerate(terms)}, {}, np.empty(0), BlockMaxIndex([], 0),
                          np.zeros((0, 2)), [], np.zeros(2), max(neighbours))
    share = {0: totals.get(0, 0) / max(c, 1), 1: totals.get(1, 0) / max(t, 1)}
    # at most 2 * examples_per_class texts of example_bytes, of which only packed term counts are kept
    merged: dict[bytes, list] = {}
    for r in examples.select("name", "toxic", "text").orderBy("name").toLocalIterator():
        text = (r["text"] or "").encode()
        for word in plain_words(text):
            model.vocabulary.setdefault(word, len(terms) + len(model.vocabulary))
        packed = np.array(sorted(model.terms(text).items()), np.int32).tobytes()
        merged.setdefault(packed, [r["name"], np.zeros(2)])[1][r["toxic"]] += share[r["toxic"]]
    model.blank = merged.pop(b"", [None, np.zeros(2)])[1]
    model.linked_in.clear()

    n_terms = len(terms) + len(model.vocabulary)
    model.idf, seen = np.ones(n_terms + 1), np.zeros(n_terms + 1)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    for r in (docs.select(F.col(text_col).alias("text")).mapInArrow(_document_frequencies(shared), "code int, n long")
              .groupBy("code").agg(F.sum("n").alias("n")).collect()):
        seen[r["code"]] = r["n"]
    model.idf = np.log((seen[-1] + 1) / (np.append(seen[:-1], 0) + 1)) + 1

    def vector(packed: bytes) -> dict[int, float]:
        return model.vector(dict(np.frombuffer(packed, np.int32).reshape(-1, 2).tolist()))

    examples_packed = list(merged)
    model.index = BlockMaxIndex(map(vector, examples_packed), n_terms)
    model.names = [name for name, _ in merged.values()]
    model.weights = np.array([w for _, w in merged.values()]).reshape(-1, 2)
    near = [*chain.from_iterable(model.index.nearest([*map(vector, examples_packed[i:i + _GROUP])], model.k)
                                 for i in range(0, len(examples_packed), _GROUP)), []]
    # every example's own weight is left out of the vote on it
    cases = [(e, toxic, np.eye(2)[toxic] * share[toxic], total[toxic])
             for e, total in enumerate([*model.weights, model.blank]) for toxic in (0, 1) if total[toxic] > 0]
    if cases:
        toxic, weights = (np.array([c[i] for c in cases]) for i in (1, 3))
        curves = [(*_platt(np.array([model.vote(near[e][:k], (e, one)) for e, _, one, _ in cases]), toxic, weights), k)
                  for k in sorted(neighbours)]
        _, model.slope, model.shift, model.k = min(curves)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Every row of `docs` with `toxicity` (a probability) and `evidence`.

    `evidence` names up to three nearest examples with cosine and toxic share.
    Null and empty texts, and texts without any word of an example, get the
    share of toxic texts among examples without words.  Columns of these names
    are replaced; others pass through.
    """
    docs = docs.drop("toxicity", "evidence")
    at = docs.columns.index(text_col)
    kind = pa.list_(pa.struct([("example", pa.string()), ("cosine", pa.float64()), ("toxic", pa.float64())]))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        toxic = own.weights[:, 1] / own.weights.sum(axis=1)
        for batch in batches:
            texts = text_bytes(batch.column(at))
            found = [f for i in range(0, len(texts), _GROUP) for f in own.scores(texts[i:i + _GROUP])]
            evidence = [[{"example": own.names[e], "cosine": s, "toxic": float(toxic[e])} for s, e in near]
                        for _, near in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([s for s, _ in found], pa.float64()), pa.array(evidence, kind)],
                names=[*batch.schema.names, "toxicity", "evidence"])

    return docs.mapInArrow(run, T.StructType([
        *docs.schema.fields, T.StructField("toxicity", T.DoubleType()),
        T.StructField("evidence", T.ArrayType(T.StructType([
            T.StructField("example", T.StringType()), T.StructField("cosine", T.DoubleType()),
            T.StructField("toxic", T.DoubleType())])))]))
