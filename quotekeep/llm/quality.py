"""A quality classifier trained on trusted (positive) and unlabelled documents, without negative examples.

The corpus is a mixture of positives, with proportion ``prior``, and negatives. The loss on negatives can
therefore be estimated as the loss on the corpus minus ``prior`` times the loss on trusted documents. Training
minimises this unbiased risk with a non-negativity correction (Kiryo et al., "Positive-Unlabeled Learning
with Non-Negative Risk Estimator", 2017). The class prior is estimated over all documents by best-bin
estimation (Garg et al., "Mixture Proportion Estimation and PU Learning", 2021).

The features are document-level statistics that need no word list, so one model works for many languages.
The model weights how far each feature lies outside its normal range among the trusted documents.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    exp,
    floor,
    greatest,
    lit,
    log1p,
    signum,
    sqrt,
    struct,
    xxhash64,
)

from quotekeep.llm.frames import text_or_empty
from quotekeep.llm.ragged import GOLDEN, Ragged, mixed, iter_text_batches, hash_words
from quotekeep.session import register_pickle_by_value
from quotekeep.workspace import stored

register_pickle_by_value(__name__)

# Byte classes whose frequencies in a text are used as features. All other bytes form one extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".",
    ",;:",
    "!?",
    "\"'()-",
    "#$%&*@^~",
    "|/\\_=+",
    "<>[]{}`",
)
_N_FEATURES = len(_BYTE_CLASSES) + 1 + 6
# A feature value is an outlier beyond this many standard deviations from its mean among trusted documents.
_NORMAL_RANGE_STDDEVS = 3.0
_MIN_STDDEV = 0.02
# Features of short texts are noisy. A text with this many words gets a confidence of 0.5.
_HALF_CONFIDENCE_WORDS = 100
_PRIOR_BINS = 200
_STEPS = 400
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """Logistic model whose logit is ``bias`` minus the weighted feature excesses above and below the normal range."""

    means: np.ndarray
    deviations: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def excesses(self, features: np.ndarray) -> np.ndarray:
        z_scores = (
            (features[:, :-1] - self.means)
            / self.deviations
            * np.sqrt(features[:, -1:])
        )
        return np.log1p(
            np.maximum(np.c_[z_scores, -z_scores] - _NORMAL_RANGE_STDDEVS, 0)
        )

    def score(self, features: Column) -> Column:
        confidence = features[_N_FEATURES]
        moments = enumerate(zip(self.means.tolist(), self.deviations.tolist()))
        z_scores = [
            (features[i] - mean) / stddev * sqrt(confidence)
            for i, (mean, stddev) in moments
        ]
        excesses = [
            greatest(sign * value - _NORMAL_RANGE_STDDEVS, lit(0.0))
            for sign in (1, -1)
            for value in z_scores
        ]
        terms = [
            weight * log1p(value)
            for weight, value in zip(self.weights.tolist(), excesses)
        ]
        return signum(confidence) / (1 + exp(reduce(add, terms) - self.bias))


def fit_quality_model(
    docs: DataFrame, trusted: DataFrame, sample_rows: int = 20_000, seed: int = 0
) -> QualityModel:
    """Fit a model using ``docs`` as unlabelled data, and those whose ``doc_id`` is in ``trusted`` as positives.

    The weights are fitted on at most ``sample_rows`` trusted and ``sample_rows`` unlabelled documents, sampled
    by a hash of id and text. The normal ranges use all trusted documents, and the prior uses all documents.
    Null and duplicate ids in ``trusted`` have no effect, and other columns are ignored. If there are no trusted
    documents, as with empty input, negatives cannot be identified and every text containing words scores 1.
    """
    features_df = docs.select(
        "doc_id",
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        _text_features_column(),
    )
    labels_df = trusted.select("doc_id", lit(True).alias("trusted")).distinct()
    corpus = features_df.filter(col("statistics")[_N_FEATURES] > 0).join(
        labels_df, "doc_id", "left"
    )
    corpus = stored(corpus.drop("doc_id"))
    positives_df = corpus.filter("trusted")
    positives = _sample_features(positives_df, sample_rows)
    unlabelled = _sample_features(corpus, sample_rows)
    if not len(positives):
        return QualityModel(
            np.zeros(_N_FEATURES),
            np.ones(_N_FEATURES),
            np.zeros(2 * _N_FEATURES),
            math.inf,
            1.0,
        )

    model = QualityModel(
        *_compute_feature_moments(positives_df), np.zeros(2 * _N_FEATURES), 0.0, 1.0
    )
    positives = model.excesses(positives)
    unlabelled = model.excesses(unlabelled)
    ranker = _fit_with_adam(model, positives, unlabelled, _logistic_loss_gradients)
    prior = _estimate_class_prior(corpus, ranker)
    return _fit_with_adam(
        replace(ranker, prior=prior),
        positives,
        unlabelled,
        _make_nnpu_gradient_fn(prior),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1, where higher means the document is more likely to be high quality.

    The score depends only on the full text, of any length, so identical texts score the same. Null ids and
    duplicate rows are kept, and text that is null or has no words scores 0. An existing ``score`` is replaced.
    """
    return docs.withColumn("score", _text_features_column()).withColumn(
        "score", model.score(col("score"))
    )


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    scored = score_quality(docs.select(struct("*").alias("row"), "text"), model)
    return scored.filter(col("score") >= threshold).select("row.*")


def _text_features_column() -> Column:
    @arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return Ragged.of_matrix(
            np.concatenate(
                [_extract_features(batch) for batch in iter_text_batches(texts)]
            )
        ).to_arrow()

    # Mark the UDF nondeterministic so that Spark does not inline it into every expression that reads a feature.
    return statistics.asNondeterministic()(text_or_empty()).alias("statistics")


def _extract_features(texts: Ragged) -> np.ndarray:
    """Return one row per text: square roots of frequencies (to stabilise variance), log word length, then confidence."""
    n_texts = len(texts.lengths)
    n_classes = len(_BYTE_CLASSES) + 1
    byte_to_class = np.full(256, n_classes - 1, np.int32)
    for class_id, characters in enumerate(_BYTE_CLASSES):
        byte_to_class[list(characters.encode())] = class_id
    flat_indices = (
        np.repeat(np.arange(n_texts) * n_classes, texts.lengths)
        + byte_to_class[texts.values]
    )
    class_counts = np.bincount(flat_indices, minlength=n_texts * n_classes).reshape(
        n_texts, n_classes
    )

    words = hash_words(texts)
    text_indices = np.repeat(np.arange(n_texts), words.lengths)
    is_same_text = text_indices[1:] == text_indices[:-1]
    adjacent_repeats = np.bincount(
        text_indices[1:][is_same_text & (words.values[1:] == words.values[:-1])],
        minlength=n_texts,
    )
    bigram_hashes = mixed(words.values[:-1] * GOLDEN + words.values[1:])
    bigram_repeats = _count_repeats(
        bigram_hashes[is_same_text], text_indices[1:][is_same_text], n_texts
    )
    repeats = np.c_[
        adjacent_repeats,
        _count_repeats(words.values, text_indices, n_texts),
        bigram_repeats,
    ]
    n_bytes = np.maximum(texts.lengths, 1)[:, None]
    n_words = np.maximum(words.lengths, 1)[:, None]
    confidence = words.lengths / (words.lengths + _HALF_CONFIDENCE_WORDS)
    return np.c_[
        np.sqrt(class_counts / n_bytes),
        np.sqrt(repeats / n_words),
        np.log(n_bytes / n_words),
        confidence,
    ]


def _count_repeats(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return each text's total number of duplicate items and the duplicate count of its most frequent item."""
    shift = np.uint64(40)
    keys, counts = np.unique(
        text_indices.astype(np.uint64) << shift | hashes >> np.uint64(24),
        return_counts=True,
    )
    text_indices = (keys >> shift).astype(np.int64)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, text_indices, counts - 1)
    return np.c_[np.bincount(text_indices, counts - 1, n_texts), max_repeats]


def _sample_features(corpus: DataFrame, size: int) -> np.ndarray:
    sample = corpus.orderBy("draw").limit(size).toArrow()["statistics"]
    return sample.combine_chunks().flatten().to_numpy().reshape(-1, _N_FEATURES + 1)


def _compute_feature_moments(positives_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return confidence-weighted means and standard deviations, rounded so they do not depend on summation order."""
    *features, confidence = (col("statistics")[i] for i in range(_N_FEATURES + 1))
    means = [F.sum(confidence * feature) / F.sum(confidence) for feature in features]
    variances = [
        avg(confidence * feature**2) - avg(confidence) * mean**2
        for feature, mean in zip(features, means)
    ]
    means, stddevs = np.round(
        positives_df.agg(
            array(*means), array(*(sqrt(F.abs(v)) for v in variances))
        ).first(),
        6,
    )
    return means, np.maximum(stddevs, _MIN_STDDEV)


def _estimate_class_prior(corpus: DataFrame, ranker: QualityModel) -> float:
    """Estimate the fraction of positives in the corpus.

    Above a score that only positives reach, the fraction of the corpus is ``prior`` times the fraction
    of trusted documents. Uses the threshold that minimises the upper confidence bound on that ratio.
    """
    score_bin = floor(ranker.score(col("statistics")) * _PRIOR_BINS)
    histogram = corpus.groupBy(score_bin).agg(count("*"), count("trusted"))
    tail_counts = np.array(sorted(histogram.collect(), reverse=True))[:, 1:].cumsum(
        axis=0
    )
    corpus_fraction, trusted_fraction = (
        tail_counts[tail_counts[:, 1] > 0] / tail_counts[-1]
    ).T
    error_margin = np.sqrt(math.log(40) / (2 * tail_counts[-1])).sum()
    best_bin = np.argmin((corpus_fraction + error_margin) / trusted_fraction)
    return min(float(corpus_fraction[best_bin] / trusted_fraction[best_bin]), 1.0)


# Maps the scores of positive and unlabelled documents to the gradients of a risk with respect to their logits.
_GradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _logistic_loss_gradients(
    positives: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return gradients of the positive-vs-unlabelled logistic loss. The fitted scores rank well but are biased low."""
    return (positives - 1) / len(positives), unlabelled / len(unlabelled)


def _make_nnpu_gradient_fn(prior: float) -> _GradientFn:
    """Build the gradient function for the non-negative PU risk with sigmoid loss.

    The risk is ``prior * loss(positives, +1) + max(0, loss(unlabelled, -1) - prior * loss(positives, -1))``.
    A negative second term indicates overfitting, so the step performs gradient ascent on that term instead.
    """

    def compute_gradients(
        positives: np.ndarray, unlabelled: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positive_grad = prior * positives * (1 - positives) / len(positives)
        unlabelled_grad = unlabelled * (1 - unlabelled) / len(unlabelled)
        if unlabelled.mean() < prior * positives.mean():
            return positive_grad, -unlabelled_grad
        return -2 * positive_grad, unlabelled_grad

    return compute_gradients


def _fit_with_adam(
    initial_model: QualityModel,
    positives: np.ndarray,
    unlabelled: np.ndarray,
    gradient_fn: _GradientFn,
) -> QualityModel:
    """Fit with full-batch Adam. Weights are kept non-negative so that outlier features never raise a score."""
    design_matrices = [
        np.c_[np.ones(len(excesses)), -excesses] for excesses in (positives, unlabelled)
    ]
    parameters = np.r_[initial_model.bias, initial_model.weights]
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        scores = [
            0.5 + 0.5 * np.tanh(matrix @ parameters / 2) for matrix in design_matrices
        ]
        gradient = sum(
            logit_grad @ matrix
            for logit_grad, matrix in zip(gradient_fn(*scores), design_matrices)
        )
        gradient[1:] += _WEIGHT_DECAY * parameters[1:]
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        parameters -= (
            _LEARNING_RATE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        parameters[1:] = np.maximum(parameters[1:], 0)
    return replace(initial_model, weights=parameters[1:], bias=float(parameters[0]))
