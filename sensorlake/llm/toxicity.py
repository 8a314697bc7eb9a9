"""Score toxicity by comparing a text's compressed size under toxic and non-toxic Zstandard dictionaries.

Toxic text differs from non-toxic text in only a few discriminative words. Dictionaries built from each class's most
frequent strings would be nearly identical, with noise dominating the signal. Two design choices avoid this:

- Each word is encoded as an eight-byte hash, so all words have equal weight and shared substrings do not match.
- Each dictionary is trained contrastively and keeps only the words that distinguish its class from the other.

A text is split into windows. A window's gain is the number of bytes the toxic dictionary saves over the non-toxic one.
The evidence is the maximum subarray sum of the gains minus a per-window threshold, so a toxic paragraph is not diluted
in a long document. The dictionaries' log-likelihood ratio cutoff, the gain threshold and the mapping from evidence to
probability are calibrated by cross-validation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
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
from sensorlake.llm.words import WordSplitter, distinct, ngram_hashes

WINDOW_WORDS = 16
DICTIONARY_WORDS = 1 << 14
_FOLDS = 5
# Factor by which a discriminative word multiplies the odds of its class.
_DISCRIMINATIVE_ODDS = 50
# Hyperparameter grid: a word's minimum log-likelihood ratio (LLR), and the gain that a window must exceed.
_STRICTNESS_LEVELS = (9.0, 6.0, 4.0)
_GAIN_THRESHOLDS = (0.125, 0.25, 0.5, 1.0, 2.0)
# Zstandard stores a block raw unless it saves several bytes. Padding guarantees that, so even one match is measurable.
_PADDING = bytes(24)


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted dictionary contents, window gain threshold and logistic regression coefficients."""

    toxic: bytes
    ordinary: bytes
    gain_threshold: float
    coefficients: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = SAMPLE_ROWS,
    max_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train and calibrate a model on `labels` (doc_id, toxic), sampling at most `max_rows` texts and `max_bytes`.

    Null labels are ignored, and conflicting labels resolve to toxic. Exact and near-duplicates count once. The
    dictionaries are empty unless both classes have examples. With no labels at all, every score is 0.5.
    """
    texts, is_toxic = _deduplicate_examples(
        sample_labelled_documents(docs, labels, "toxic", max_rows, max_bytes)
    )
    folds = np.arange(len(texts)) % _FOLDS
    trainer = _DictionaryTrainer(texts, is_toxic, folds)
    held_out_labels = np.concatenate(
        [is_toxic[folds == fold] for fold in range(_FOLDS)]
    )
    trials = []
    for min_llr in _STRICTNESS_LEVELS:
        scorers = (
            _CompressionScorer(*trainer.dictionaries(min_llr, without_fold=fold))
            for fold in range(_FOLDS)
        )
        gains = [
            scorer.gains(words)
            for fold, scorer in enumerate(scorers)
            for words in texts[folds == fold]
        ]
        for threshold in _GAIN_THRESHOLDS:
            trials.append(
                (
                    *_calibrate(_compute_features(gains, threshold), held_out_labels),
                    min_llr,
                    threshold,
                )
            )
    _, coefficients, min_llr, threshold = min(trials, key=lambda trial: trial[0])
    return ToxicityModel(*trainer.dictionaries(min_llr), threshold, coefficients)


def toxicity_score(
    spark: SparkSession, model: ToxicityModel, text: Column | str = "text"
) -> Column:
    """Return a column with the probability, from 0 to 1, that the full text is toxic.

    The score depends only on the text, not on other rows or columns. Null text is scored as an empty string,
    which has no evidence of toxicity.
    """
    state = WorkerSingleton(
        spark,
        lambda: (
            WordSplitter(),
            _CompressionScorer(model.toxic, model.ordinary),
            model,
        ),
    )

    def score_texts(texts: pa.Array) -> pa.Array:
        splitter, scorer, fitted = state.get()
        scores = np.empty(len(texts))
        for rows in slice_by_bytes(texts):
            gains = [
                scorer.gains(words)
                for words in splitter(texts[rows].to_pylist()).by_text()
            ]
            scores[rows] = sigmoid(
                (
                    _compute_features(gains, fitted.gain_threshold)
                    * fitted.coefficients
                ).sum(axis=1)
            )
        return pa.array(scores)

    return arrow_udf(score_texts, "double")(text_or_empty(text))


def _deduplicate_examples(sample: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return one example per (MinHash, label), so rare words in duplicated texts do not appear discriminative."""
    splitter, examples = WordSplitter(), {}
    for batch in split_batches(sample.to_batches()):
        for words, label in zip(
            splitter(batch["text"].to_pylist()).by_text(), batch["label"].to_pylist()
        ):
            examples.setdefault(
                (
                    ngram_hashes(words, min(5, len(words))).min() if len(words) else 0,
                    label > 0,
                ),
                words,
            )
    return np.fromiter(examples.values(), dtype=object), np.array(
        [label for _, label in examples], dtype=bool
    )


class _DictionaryTrainer:
    """Builds the dictionaries from each word's document frequency per fold and class."""

    def __init__(
        self, texts: np.ndarray, is_toxic: np.ndarray, folds: np.ndarray
    ) -> None:
        self._words = np.empty(0, dtype=np.uint64)
        for fold in range(_FOLDS):
            self._words = distinct(np.concatenate([self._words, *texts[folds == fold]]))
        self._counts = np.zeros((_FOLDS, 2, len(self._words)), dtype=np.int32)
        for words, label, fold in zip(texts, is_toxic.astype(int), folds):
            self._counts[
                fold, label, np.searchsorted(self._words, distinct(words))
            ] += 1

    def dictionaries(
        self, min_llr: float, without_fold: int | None = None
    ) -> tuple[bytes, bytes]:
        non_toxic, toxic = sum(
            counts for fold, counts in enumerate(self._counts) if fold != without_fold
        )
        return self._dictionary(toxic, non_toxic, min_llr), self._dictionary(
            non_toxic, toxic, min_llr
        )

    def _dictionary(
        self, class_counts: np.ndarray, other_counts: np.ndarray, min_llr: float
    ) -> bytes:
        """Select words by log-likelihood ratio (discriminative vs. neutral), with the highest-scoring ones last."""
        prior = (class_counts.sum() + 1) / (class_counts.sum() + other_counts.sum() + 2)
        posterior = (
            _DISCRIMINATIVE_ODDS * prior / (_DISCRIMINATIVE_ODDS * prior + 1 - prior)
        )
        llr = class_counts * np.log(posterior / prior) + other_counts * np.log(
            (1 - posterior) / (1 - prior)
        )
        selected = np.flatnonzero(llr >= min_llr)
        return self._words[
            selected[np.argsort(llr[selected], kind="stable")][-DICTIONARY_WORDS:]
        ].tobytes()


class _CompressionScorer:
    """Computes the per-window compression gain of the toxic dictionary over the non-toxic one."""

    def __init__(self, toxic: bytes, non_toxic: bytes) -> None:
        self._toxic = _build_compressor(toxic).compress
        self._ordinary = _build_compressor(non_toxic).compress

    def gains(self, words: np.ndarray) -> list[int]:
        encoded = words.tobytes()
        window_bytes = WINDOW_WORDS * words.itemsize
        windows = (
            encoded[start : start + window_bytes] + _PADDING
            for start in range(0, len(encoded), window_bytes)
        )
        return [
            len(self._ordinary(window)) - len(self._toxic(window)) for window in windows
        ]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Pad both ends of the dictionary because Zstandard does not index them.
    dictionary = zstandard.ZstdCompressionDict(
        b"\xff" * 8 + content + b"\xff" * 8, zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, min_match=4, hash_log=18
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compute_features(gains: Sequence[Sequence[int]], threshold: float) -> np.ndarray:
    """Return per-text features: intercept, evidence indicator, log evidence and a length term for chance matches."""
    window_counts = [len(text_gains) for text_gains in gains]
    prefix_sums = np.cumsum(
        [0.0, *(gain - threshold for text_gains in gains for gain in text_gains)]
    )
    segments = (
        prefix_sums[start : end + 1]
        for start, end in pairwise(np.cumsum([0, *window_counts]))
    )
    evidence = np.array(
        [(segment - np.minimum.accumulate(segment)).max() for segment in segments]
    )
    length_term = np.log1p(window_counts) * (evidence > 0)
    return np.column_stack(
        [
            np.ones(len(window_counts)),
            evidence > 0,
            np.log1p(evidence),
            np.log1p(length_term),
        ]
    )


def _calibrate(
    features: np.ndarray, is_toxic: np.ndarray, ridge: float = 0.1
) -> tuple[float, np.ndarray]:
    """Fit an L2-regularized logistic regression and return its loss and coefficients."""

    def loss(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coefficients
        value = (
            np.logaddexp(0.0, logits).sum()
            - logits[is_toxic].sum()
            + ridge / 2 * (coefficients @ coefficients)
        )
        return value, features.T @ (sigmoid(logits) - is_toxic) + ridge * coefficients

    best_coefficients = minimize(loss, np.zeros(features.shape[1]))
    return loss(best_coefficients)[0], best_coefficients
