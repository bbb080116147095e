"""A quality score from text statistics: random Fourier features, ridge regression, isotonic calibration.

Statistics of the whole text (repetition, signs, letter case, line shape) are
mapped to random Fourier features, whose inner products approximate a Gaussian
kernel, so a linear fit on them is a kernel fit. The normal equations are sums
over rows, which partitions add up on their own; their size depends on the
number of features alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendance.llm.shared import (in_slices, in_training_fold, labelled_texts, map_batches, map_texts, stored,
                                   sum_arrays, texts_of)

FEATURES = 256
WIDTH = 3.0              # of the kernel, in standard deviations of the statistics
RIDGE = 1e-3
BINS = 500
SAMPLE_PER_LABEL = 50_000
THRESHOLD = 0.7
HELD_OUT = (4, 2)        # crc32 of the id modulo 4 is 2: never learnt from

_UPPER, _LOWER, _DIGIT = slice(65, 91), slice(97, 123), slice(48, 58)
_SIGNS = np.array([b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,'\"()-"])


def statistics(text: str) -> list[float]:
    """Figures that tell prose from junk; all are zero for an empty text."""
    tokens = text.split()
    if not tokens:
        return [0.0] * 13
    raw = np.frombuffer(text.encode("utf-8"), np.uint8)
    counts = np.bincount(raw, minlength=256)
    n, size = len(tokens), len(raw)
    letters = counts[_UPPER].sum() + counts[_LOWER].sum() + counts[128:].sum()
    distinct = len(set(tokens))
    lines = [line for line in text.split("\n") if line]
    return [
        1.0, np.log1p(n), distinct / n, np.log(distinct) / np.log(n + 1.0),
        sum(map(eq, tokens, islice(tokens, 1, None))) / n,
        sum(map(eq, tokens, islice(tokens, 2, None))) / n,
        counts[_SIGNS].sum() / size, np.sqrt(counts[_SIGNS].max() / size), counts[_UPPER].sum() / (letters + 1.0),
        counts[_DIGIT].sum() / size, np.log(size / n), len(set(lines)) / len(lines),
        np.log1p(n / len(lines)),
    ]


@dataclass
class Model:
    """Everything needed to score a text; a few hundred kilobytes whatever the training data."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    edges: np.ndarray      # raw scores and the calibrated share of good texts at each
    levels: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        z = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.edges, self.levels)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` in weighted squares (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            u = blocks[-1]
            u[0] = (u[0] * u[1] + v * w) / (u[1] + w)
            u[1] += w
            u[2] += n
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def _matrix(batch: pa.RecordBatch, column: str = "stats") -> np.ndarray:
    return np.array(batch.column(column).to_pylist(), np.float64).reshape(batch.num_rows, -1)


def _numbers(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return np.array(batch.column(column).to_pylist(), np.float64)


def text_statistics(documents: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and the statistics of each whole text."""
    types = dict(documents.dtypes)
    schema = ", ".join([*(f"{c} {types[c]}" for c in keep), "stats array<double>"])
    return map_texts(documents, [*keep, "text"], schema, lambda: lambda batch: {
        **{c: batch.column(c) for c in keep}, "stats": [statistics(t) for t in texts_of(batch)]}, sliced=True)


def fit(sample: DataFrame, seed: int = 7) -> Model | None:
    """Fit on (label, stats, weight) rows; None when there are none.

    A row counts as often as its weight says, so a sample that holds more of one
    label than the data does gives the same scores as the data. Three sums over the rows: means and deviations, the normal equations, and
    counts of good and bad rows by raw score for the calibration.
    """
    def moments(total, batch):
        x, w = _matrix(batch), _numbers(batch, "weight")
        new = np.concatenate([[w.sum()], w @ x, w @ (x * x)])
        return new if total is None else total + new

    sums = sum_arrays(sample, ["stats", "weight"], moments)
    if sums is None:
        return None
    n, width = sums[0], (len(sums) - 1) // 2
    mean = sums[1:width + 1] / n
    deviation = np.sqrt(np.maximum(sums[width + 1:] / n - mean**2, 0))
    random = np.random.default_rng(seed)
    model = Model(mean, np.where(deviation > 1e-9, deviation, 1.0),
                  random.normal(size=(width, FEATURES)) / WIDTH, random.uniform(0, 2 * np.pi, FEATURES),
                  np.zeros(FEATURES + 1), np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def equations(total, batch):
        f, y = model.features(_matrix(batch)), _numbers(batch, "label")
        weighted = f.T * _numbers(batch, "weight")
        new = np.hstack([weighted @ f, (weighted @ y)[:, None]]).ravel()
        return new if total is None else total + new

    system = sum_arrays(sample, ["label", "stats", "weight"], equations).reshape(FEATURES + 1, FEATURES + 2)
    model.weights = np.linalg.solve(system[:, :-1] + RIDGE * n * np.eye(FEATURES + 1) / FEATURES, system[:, -1])

    def histogram(total, batch):
        bins = np.clip(((model.raw(_matrix(batch)) + 0.5) / 2 * BINS).astype(int), 0, BINS - 1)
        y, w = _numbers(batch, "label"), _numbers(batch, "weight")
        new = np.concatenate([np.bincount(bins, w, BINS), np.bincount(bins, w * y, BINS)])
        return new if total is None else total + new

    every, good = sum_arrays(sample, ["label", "stats", "weight"], histogram).reshape(2, BINS)
    filled = np.flatnonzero(every)
    model.edges = (filled + 0.5) / BINS * 2 - 0.5
    model.levels = isotonic(good[filled] / every[filled], every[filled])
    return model


def train(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> Model | None:
    """Learn from at most about ``per_label`` documents of each label outside the held-out fold."""
    texts = labelled_texts(documents, labels.withColumn("quality", F.col("quality").cast("int")), "quality",
                           *HELD_OUT, per_label)
    return fit(stored(text_statistics(texts, ["label", "weight"]), "quality_sample"))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher is better) and predicted (1 from 0.7) for each document.

    Null and empty texts are scored like any text, by their zero statistics.
    Without usable labels every score is 0.5. Other columns are ignored; a
    repeated row is scored again.
    """
    model = documents.sparkSession.sparkContext.broadcast(train(documents, labels))

    def work(batch: pa.RecordBatch) -> dict:
        score = _scores(model.value, batch)
        return {"doc_id": batch.column("doc_id"), "score": score, "predicted": (score >= THRESHOLD).astype(np.int32)}

    scored = map_texts(documents, ["doc_id", "text"], "doc_id long, score double, predicted int", lambda: work,
                       sliced=True)
    return scored.select("doc_id", (~in_training_fold("doc_id", *HELD_OUT)).alias("held_out"), "score", "predicted")


def _scores(model: Model | None, batch: pa.RecordBatch) -> np.ndarray:
    if model is None:
        return np.full(batch.num_rows, 0.5)
    return model.score(np.array([statistics(t) for t in texts_of(batch)]).reshape(batch.num_rows, -1))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that reach the quality threshold, with all their columns; all of them without labels."""
    model = documents.sparkSession.sparkContext.broadcast(train(documents, labels))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            good = _scores(model.value, batch) >= (THRESHOLD if model.value is not None else 0)
            yield batch.filter(pa.array(good))

    return map_batches(documents, keep, documents.schema)
