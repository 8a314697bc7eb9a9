"""Score document quality with ordinal regression on hashed text features.

The cumulative-link model (McCullagh, "Regression Models for Ordinal Data", 1980) shares one weight vector across all
grades, with a threshold between adjacent grades: P(grade > k-th grade) = sigmoid(weights . features - threshold k).
The thresholds are ordered by construction, so a document's tail probabilities are always monotonic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from sensorlake.llm.batches import (
    WorkerSingleton,
    slice_by_bytes,
    split_batches,
    text_or_empty,
)
from sensorlake.llm.training import (
    SAMPLE_BYTES,
    SAMPLE_ROWS,
    sample_labelled_documents,
    minimize,
    sigmoid,
)
from sensorlake.llm.words import SpanHasher, WordSplitter, mix64

BUCKETS = 1 << 17


class SparseFeatures(NamedTuple):
    """A row-major sparse matrix: per-row feature counts, plus flat bucket and value arrays. No row is empty."""

    counts: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            weights[self.buckets] * self.values, np.cumsum(self.counts) - self.counts
        )


class Featurizer:
    """Hashes a full text into three L2-normalized feature groups: words, separators and summary statistics.

    The statistics are the word count, the distinct word ratio and the uppercase ratio, each coarsely binned.
    """

    def __init__(self) -> None:
        self._split = WordSplitter()
        self._hash_spans = SpanHasher()

    def __call__(self, texts: Sequence[str]) -> SparseFeatures:
        words = self._split(texts)
        rows = np.arange(len(texts))
        word_rows = words.owners
        separator_ends = np.minimum(
            np.append(words.starts, len(words.codes))[1:], words.origins[word_rows + 1]
        )
        groups = [
            _compute_sqrt_frequencies(word_rows, words.hashes),
            _compute_sqrt_frequencies(
                word_rows, self._hash_spans(words.codes, words.ends, separator_ends)
            ),
        ]
        distinct_ratio = np.bincount(
            groups[0][0] // BUCKETS, minlength=len(texts)
        ) / np.maximum(words.counts, 1)
        is_upper = (words.codes >= ord("A")) & (words.codes <= ord("Z"))
        upper_ratio = np.add.reduceat(
            is_upper, words.origins[:-1], dtype=np.int64
        ) / np.diff(words.origins)
        stats = np.column_stack(
            [
                2 * np.log2(words.counts + 1),
                100 + 10 * distinct_ratio,
                200 + 5 * upper_ratio,
            ]
        )
        groups.append(
            _compute_sqrt_frequencies(
                np.repeat(rows, stats.shape[1]), mix64(stats.astype(np.uint64).ravel())
            )
        )
        indices, values = (np.concatenate(arrays) for arrays in zip(*groups))
        order = np.argsort(indices, kind="stable")
        return SparseFeatures(
            np.bincount(indices // BUCKETS),
            indices[order] % BUCKETS,
            values[order].astype(np.float32),
        )


def _compute_sqrt_frequencies(
    rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat indices of nonzero (row, bucket) entries and the square roots of their per-row frequencies."""
    indices, counts = np.unique(
        rows * BUCKETS + (hashes.view(np.int64) & (BUCKETS - 1)), return_counts=True
    )
    return indices, np.sqrt(counts / np.bincount(rows)[indices // BUCKETS])


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: the grades in ascending order, the thresholds between them, and one weight per hash bucket."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, features: SparseFeatures) -> np.ndarray:
        """Return the probability of each grade for each row."""
        bounds = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        return np.diff(sigmoid(bounds - features.times(self.weights)[:, None]))


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    l2_penalty: float = 0.1,
    max_rows: int = SAMPLE_ROWS,
    max_bytes: int = SAMPLE_BYTES,
) -> QualityModel:
    """Fit the model to `ratings` (doc_id, grade), on a sample capped at `max_rows` texts and `max_bytes`.

    The grades are the distinct labels in the sample. Null ratings are ignored, and a document with several ratings uses
    the highest. With a single grade the model always predicts that grade; with none, it predicts 0.
    """
    sample = sample_labelled_documents(docs, ratings, "grade", max_rows, max_bytes)
    grades, levels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(
            grades if len(grades) else np.zeros(1), np.empty(0), np.zeros(BUCKETS)
        )
    featurize = Featurizer()
    feature_batches = (
        featurize(batch["text"].to_pylist())
        for batch in split_batches(sample.to_batches())
    )
    features = SparseFeatures(*map(np.concatenate, zip(*feature_batches)))
    solution = minimize(
        lambda params: _loss(params, features, levels, l2_penalty),
        np.zeros(BUCKETS + len(grades) - 1),
    )
    return QualityModel(grades, _thresholds(solution[BUCKETS:]), solution[:BUCKETS])


def _thresholds(threshold_params: np.ndarray) -> np.ndarray:
    """Compute increasing thresholds from the first threshold and the log increments that follow it."""
    return np.cumsum([threshold_params[0], *np.exp(threshold_params[1:])])


def _loss(
    params: np.ndarray, features: SparseFeatures, levels: np.ndarray, l2_penalty: float
) -> tuple[float, np.ndarray]:
    """Return the L2-regularized negative log-likelihood and its gradient w.r.t. weights and threshold parameters."""
    weights = params[:BUCKETS]
    threshold_params = params[BUCKETS:]
    bounds = np.concatenate([[-np.inf], _thresholds(threshold_params), [np.inf]])
    scores = features.times(weights)
    lower = sigmoid(bounds[levels] - scores)
    upper = sigmoid(bounds[levels + 1] - scores)
    likelihoods = np.maximum(upper - lower, 1e-15)
    grad_lower = lower * (1 - lower) / likelihoods
    grad_upper = -upper * (1 - upper) / likelihoods
    grad_terms = (
        np.repeat(-(grad_lower + grad_upper), features.counts) * features.values
    )
    grad_bounds = np.bincount(levels, grad_lower, len(bounds)) + np.bincount(
        levels + 1, grad_upper, len(bounds)
    )
    grad_threshold_params = np.cumsum(grad_bounds[-2:0:-1])[::-1] * [
        1.0,
        *np.exp(threshold_params[1:]),
    ]
    gradient = np.concatenate(
        [
            np.bincount(features.buckets, grad_terms, BUCKETS) + l2_penalty * weights,
            grad_threshold_params,
        ]
    )
    return l2_penalty / 2 * (weights @ weights) - np.log(likelihoods).sum(), gradient


def with_quality(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add or replace `expected_grade`, `tail_probability` (the probability of `min_grade` or higher) and `keep`.

    `keep` is true when the tail probability is at least `min_probability`. Null text is scored as an empty string. Rows
    are scored independently, so duplicate rows and all other columns pass through, and empty input gives empty output.
    """
    worker_state = WorkerSingleton(docs.sparkSession, lambda: (Featurizer(), model))

    def predict_quality(texts: pa.Array) -> pa.Array:
        featurize, worker_model = worker_state.get()
        probs = np.empty((len(texts), len(worker_model.grades)))
        for rows in slice_by_bytes(texts):
            probs[rows] = worker_model.probabilities(featurize(texts[rows].to_pylist()))
        tail_probs = probs[:, worker_model.grades >= min_grade].sum(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [(probs * worker_model.grades).sum(axis=1), tail_probs],
            ["expected", "tail"],
        )

    prediction = arrow_udf(predict_quality, "expected double, tail double")(
        text_or_empty()
    )
    tail_prob = prediction["tail"]
    return docs.withColumns(
        {
            "expected_grade": prediction["expected"],
            "tail_probability": tail_prob,
            "keep": tail_prob >= min_probability,
        }
    )
