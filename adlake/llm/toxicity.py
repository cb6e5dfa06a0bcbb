"""Grade the toxicity of texts with a cumulative-link ordinal regression.

A text is the set of its hashed words and word beginnings. One weight vector gives its
score, and ordered thresholds on that score separate the grades: P(grade >= k) is the
logistic of score - threshold k. The expected severity is the sum of these chances.

Only features that occur clearly more often in toxic texts get a weight, so unknown
vocabulary leaves a text at the base rate. The model is fitted on a bounded sample of
labelled texts; every text is then scored where it lies, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.llm.ngrams import grouped_words, mix
from adlake.llm.store import text_slices

_BITS = 20
_BEGINNING = 6


def text_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature) of every word and word beginning, repeats included."""
    words = grouped_words(texts, lower=True)
    of = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    hashed = [words.hashes, words.beginnings(_BEGINNING) + np.uint64(1)]
    return np.concatenate([of, of]), (mix(np.concatenate(hashed)) >> np.uint64(64 - _BITS)).astype(np.int32)


@dataclass
class SeverityModel:
    """Weights by hashed feature, and the score at which each grade from 1 on begins."""

    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, texts: list[str | None]) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ..., one row a text."""
        of, features = text_features(texts)
        known = self.weights[features] != 0
        pairs = np.unique(of[known] << _BITS | features[known])  # presence, not frequency
        score = np.bincount(pairs >> _BITS, self.weights[pairs & ((1 << _BITS) - 1)], len(texts))
        return _logistic(score[:, None] - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def informative(features: list[np.ndarray], toxic: np.ndarray, least_z: float) -> np.ndarray:
    """Features that more toxic than other texts have, by a two-sample test of proportions."""
    counts = np.zeros((2, 1 << _BITS))
    for own, is_toxic in zip(features, toxic.astype(int)):
        counts[is_toxic, own] += 1
    n = np.maximum(1, np.bincount(toxic.astype(int), minlength=2))
    pooled = (counts.sum(0) + 1) / (n.sum() + 2)
    return np.flatnonzero((counts[1] / n[1] - counts[0] / n[0]) / np.sqrt(pooled * (1 - pooled) * (1 / n).sum()) > least_z)


def fit_ordinal(features: list[np.ndarray], grades: np.ndarray, *, least_z: float = 3.0, steps: int = 300,
                shrink: float = 1e-5) -> SeverityModel:
    """Maximum likelihood of the cumulative-link model; ``features`` are distinct in each text.

    With one grade only, no feature has a weight and every text keeps the base rate.
    """
    levels = max(1, int(grades.max(initial=0)))
    kept = informative(features, grades > 0, least_z)
    table = np.full(1 << _BITS, -1, np.int32)
    table[kept] = np.arange(len(kept))
    own = [table[f][table[f] >= 0] for f in features]
    of, column = np.repeat(np.arange(len(own)), [len(x) for x in own]), np.concatenate([*own, np.zeros(0, np.int32)])
    # Parameters: a weight for each feature, then the thresholds; Adam steps.
    share = np.array([(grades >= k).mean() if len(grades) else 0 for k in range(1, levels + 1)])
    x = np.concatenate((np.zeros(len(kept)), -np.log((share + 1e-6) / (1 - share + 1e-6))))
    first, second = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1 if len(kept) else 1):
        weights, thresholds = x[:len(kept)], x[len(kept):]
        score = np.bincount(of, weights[column], len(grades))
        above = np.column_stack((np.ones(len(grades)), _logistic(score[:, None] - thresholds), np.zeros(len(grades))))
        rows = np.arange(len(grades))
        low, high = above[rows, grades], above[rows, grades + 1]
        chance = np.maximum(low - high, 1e-9)
        by_score = (1 - low - high) / len(grades)
        slope = above * (1 - above) / chance[:, None] / len(grades)
        by_threshold = np.zeros((len(grades), levels + 2))
        by_threshold[rows, grades] -= slope[rows, grades]
        by_threshold[rows, grades + 1] += slope[rows, grades + 1]
        up = np.concatenate((np.bincount(column, by_score[of], len(kept)) - shrink * weights, by_threshold.sum(0)[1:-1]))
        first, second = 0.9 * first + 0.1 * up, 0.99 * second + 0.01 * up * up
        x = x + 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
        x[len(kept):] = np.maximum.accumulate(x[len(kept):] + 1e-6 * np.arange(levels))
    found = np.zeros(1 << _BITS)
    found[kept] = x[:len(kept)]
    return SeverityModel(found, x[len(kept):])


def graded(features: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Grades 0, 1 and 2 from yes/no labels: toxic texts above their median score by a first fit are severe."""
    first = fit_ordinal(features, toxic)
    score = np.array([first.weights[f].sum() for f in features])
    middle = np.median(score[toxic > 0]) if (toxic > 0).any() else 0.0
    return np.where(toxic > 0, 1 + (score > middle), 0)


def fit_severity(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                 grade: str = "toxic", sample_rows: int = 12_000) -> SeverityModel:
    """Fit on the ``sample_rows`` labelled texts that come first by a hash of their id.

    ``grade`` holds whole numbers from 0 (not toxic). If it only says yes or no, toxic texts
    are split into two grades. Rows with a null id, label or text are not used; repeated rows
    count once. Without usable rows nothing is toxic.
    """
    sample = (labels.where(F.col(doc_id).isNotNull() & (F.col(grade) >= 0))
              .groupBy(F.col(doc_id).alias("id")).agg(F.max(grade).cast("int").alias("grade"))
              .orderBy(F.xxhash64("id"), "id").limit(sample_rows))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("text is not null")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            of, features = text_features(batch["text"].to_pylist())
            pairs = np.unique(of << _BITS | features)
            cuts = np.searchsorted(pairs >> _BITS, np.arange(batch.num_rows + 1))
            own = (pairs & ((1 << _BITS) - 1)).astype(np.int32)
            yield pa.RecordBatch.from_pydict({"grade": batch["grade"].cast(pa.int32()), "features": pa.array(
                [own[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})

    # The sample's size is bounded by sample_rows, so it may be sent to all tasks.
    found = (texts.join(F.broadcast(sample), "id").dropDuplicates(["id"]).select("text", "grade")
             .mapInArrow(run, "grade int, features binary").toArrow())
    features = [np.frombuffer(f, np.int32) for f in found["features"].to_pylist()]
    grades = found["grade"].to_numpy().astype(int)
    if not len(grades):
        return SeverityModel(np.zeros(1 << _BITS), np.array([60.0]))
    return fit_ordinal(features, graded(features, grades) if grades.max() <= 1 else grades)


def score_severity(docs: DataFrame, model: SeverityModel, *, text: str = "text", toxic_from: float = 0.3) -> DataFrame:
    """Add ``toxic_chance`` (of grade 1 or more), ``severity`` (expected grade) and ``is_toxic``.

    Columns of these names are replaced. Null and empty texts have no features and so the base
    rate's score; they are never toxic. Every row comes back once.
    """
    names = ["toxic_chance", "severity", "is_toxic"]
    docs = docs.drop(*names)
    kept = docs.columns
    used = np.flatnonzero(model.weights)
    sent = docs.sparkSession.sparkContext.broadcast((used, model.weights[used], model.thresholds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << _BITS)
        weights[sent.value[0]] = sent.value[1]
        own = SeverityModel(weights, sent.value[2])
        for batch in text_slices(batches, text):
            texts = batch[text].to_pylist()
            chances = own.chances(texts)
            toxic = (chances[:, 0] >= toxic_from) & np.array([bool(t) for t in texts])
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), *map(pa.array, (chances[:, 0], chances.sum(1), toxic))], names=[*kept, *names])

    schema = docs.select("*", *(F.lit(0.0).alias(n) for n in names[:2]), F.lit(True).alias(names[2])).schema
    return docs.mapInArrow(run, schema)
