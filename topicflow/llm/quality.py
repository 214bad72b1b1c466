"""Quality scores from graded ratings by ordinal regression.

A cumulative-link model shares one weight per hashed text feature among all
grades and sets ordered thresholds between them: the probability of a grade of
at least g is logistic(score - threshold[g]).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicflow.llm.words import text_bytes

_BUCKETS = 4096


def features(text: bytes | None) -> np.ndarray:
    """Hashed counts of three-byte sequences, damped and scaled to length 1, and the share of words equal to the one before."""
    out = np.zeros(_BUCKETS + 1, np.float32)
    if not text:
        return out
    raw = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(raw) >= 3:
        codes = raw[:-2] | raw[1:-1] << 8 | raw[2:] << 16
        counts = np.bincount((codes * np.uint32(2654435761)) >> 20, minlength=_BUCKETS)
        out[:-1] = np.sqrt(counts)
        out /= np.linalg.norm(out)
    words = text.split()
    out[-1] = sum(map(eq, words, words[1:])) / max(1, len(words))
    return out


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one fewer than grades

    def tails(self, x: np.ndarray) -> np.ndarray:
        """P(grade >= 1), P(grade >= 2) and so on, per row of `x`."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - (x @ self.weights)[:, None], -30, 30)))


def fit_ordinal(x: np.ndarray, grades: np.ndarray, n_grades: int, steps: int = 300, ridge: float = 1e-4) -> OrdinalModel:
    """Maximum likelihood by Adam; gaps between thresholds are exponentials, which keeps their order."""
    weights, raw = np.zeros(x.shape[1], np.float32), np.zeros(n_grades - 1)
    first = [np.zeros_like(weights), np.zeros_like(raw)]
    second = [np.zeros_like(weights), np.zeros_like(raw)]
    tiny = 1e-9
    for step in range(1, steps + 1):
        gaps = np.exp(raw[1:])
        cuts = raw[0] + np.concatenate([[0.0], np.cumsum(gaps)])
        above = 1 / (1 + np.exp(np.clip(cuts - (x @ weights)[:, None], -30, 30)))
        edges = np.hstack([np.ones((len(x), 1)), above, np.zeros((len(x), 1))])
        rows = np.arange(len(x))
        p = np.maximum(edges[rows, grades] - edges[rows, grades + 1], tiny)
        slope = edges * (1 - edges)
        by_score = -(slope[rows, grades] - slope[rows, grades + 1]) / p / len(x)
        by_cut = np.zeros(n_grades + 1)
        np.add.at(by_cut, grades, slope[rows, grades] / p / len(x))
        np.add.at(by_cut, grades + 1, -slope[rows, grades + 1] / p / len(x))
        later = np.cumsum(by_cut[1:-1][::-1])[::-1]
        grads = [(by_score.astype(np.float32) @ x) + ridge * weights, np.concatenate([later[:1], later[1:] * gaps])]
        for value, g, m, v in zip((weights, raw), grads, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            value -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return OrdinalModel(weights, raw[0] + np.concatenate([[0.0], np.cumsum(np.exp(raw[1:]))]))


def fit_quality(docs: DataFrame, ratings: DataFrame, grade_col: str, n_grades: int, sample_rows: int = 8000,
                id_col: str = "doc_id", text_col: str = "text") -> OrdinalModel:
    """Fit on at most `sample_rows` rated texts, those of smallest id hash.

    Grades run from 0 to `n_grades` - 1; ratings that are null or outside are
    ignored.  Without any rating all weights are 0.
    """
    rated = (ratings.select(F.col(id_col).alias("_id"), F.col(grade_col).cast("int").alias("grade")).dropna()
             .filter(F.col("grade").between(0, n_grades - 1)).orderBy(F.xxhash64("_id"), "_id").limit(sample_rows))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, grades = [np.zeros((0, _BUCKETS + 1), np.float32)], [np.zeros(0, np.int64)]
        for batch in batches:
            rows.append(np.array([features(t) for t in text_bytes(batch.column(0))]).reshape(-1, _BUCKETS + 1))
            grades.append(batch.column(1).to_numpy().astype(np.int64))
        model = OrdinalModel(np.zeros(_BUCKETS + 1), np.zeros(n_grades - 1))
        if sum(map(len, grades)):
            model = fit_ordinal(np.concatenate(rows), np.concatenate(grades), n_grades)
        yield pa.RecordBatch.from_arrays([pa.array([x.astype(float).tolist()]) for x in (model.weights, model.thresholds)],
                                         names=["weights", "thresholds"])

    # the sample is bounded: one task holds its features, 16 KB a row
    found = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(F.broadcast(rated), "_id")
             .select("text", "grade").repartition(1)
             .mapInArrow(fit, "weights array<double>, thresholds array<double>").first())
    if found is None:
        return OrdinalModel(np.zeros(_BUCKETS + 1, np.float32), np.zeros(n_grades - 1))
    return OrdinalModel(np.array(found["weights"], np.float32), np.array(found["thresholds"]))


def score_quality(docs: DataFrame, model: OrdinalModel, min_grade: int = 1, threshold: float = 0.5,
                  text_col: str = "text") -> DataFrame:
    """Every row of `docs` with `expected_grade`, `tail_probability` and `selected`.

    `tail_probability` is that of a grade of at least `min_grade`; `selected`
    is true from `threshold` up.  Null and empty texts have no features and get
    the score of the thresholds alone.  Columns of these names are replaced;
    others pass through.
    """
    docs = docs.drop("expected_grade", "tail_probability", "selected")
    at, shared = docs.columns.index(text_col), docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            expected, tail = [], []
            for text in text_bytes(batch.column(at)):
                p = shared.value.tails(features(text)[None])[0]
                expected.append(float(p.sum()))
                tail.append(float(p[min_grade - 1]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(expected, pa.float64()), pa.array(tail, pa.float64()),
                 pa.array([p >= threshold for p in tail], pa.bool_())],
                names=[*batch.schema.names, "expected_grade", "tail_probability", "selected"])

    return docs.mapInArrow(run, T.StructType([
        *docs.schema.fields, T.StructField("expected_grade", T.DoubleType()),
        T.StructField("tail_probability", T.DoubleType()), T.StructField("selected", T.BooleanType())]))
