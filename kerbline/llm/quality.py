"""Quality classifier trained with positive-unlabelled (PU) learning, without negative labels.

Unlabelled text is a mixture in which a fraction ``prior`` resembles the trusted (positive)
documents. The risk on its negative part is therefore its total risk minus ``prior`` times the risk
on the positives. Training minimises this unbiased estimate, clamped at zero (Kiryo, Niu, du Plessis
and Sugiyama, NeurIPS 2017). The prior is found by best-bin estimation (Garg et al., NeurIPS 2021).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.documents import select_keyed_texts, map_text_chunks, make_text_udf
from kerbline.llm.text_statistics import text_statistics
from kerbline.runtime.scratch import ScratchSpace

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.05
# Added to each feature's standard deviation to avoid amplifying noise in near-constant features.
_MIN_FEATURE_SCALE = 0.03
_SCORE_BINS = 200
# Best-bin estimation uses a confidence level of 1 - delta.
_PRIOR_CONFIDENCE_DELTA = 0.1
# Clip the estimated prior so that both classes are always assumed to be present.
_PRIOR_RANGE = (0.01, 0.99)


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over :func:`text_statistics`, and the class prior it was trained with."""

    weights: np.ndarray
    bias: float
    prior: float

    def score(self, text: Column | str = "text") -> Column:
        """Score the full text's similarity to trusted texts from 0 to 1. Null or blank scores 0."""

        def score_batch(texts: pa.Array) -> pa.Array:
            features, word_counts = text_statistics(texts)
            logits = (features * self.weights).sum(axis=1) + self.bias
            return pa.array(np.where(word_counts > 0, _sigmoid(logits), 0.0))

        return make_text_udf(score_batch, "double")(text)


def fit_quality_model(
    documents: DataFrame,
    trusted_ids: DataFrame,
    prior: float | None = None,
    max_examples: int = 20_000,
    penalty: float = 0.1,
) -> QualityModel:
    """Fit a model on ``documents``, using those with a ``doc_id`` in ``trusted_ids`` as positives.

    The weights are fitted on hash-based samples of trusted and unlabelled documents, with at most
    ``max_examples`` in each. ``penalty`` is the precision of the weights' Gaussian prior (L2
    penalty). Feature scaling and the class prior, unless one is given, use all documents.

    Null and blank texts are ignored, null ids are never trusted, and duplicate rows count once per
    occurrence. Without any trusted text the classes cannot be separated, so the model scores every
    non-blank text as 1.
    """
    trusted_ids = (
        trusted_ids.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    )
    features = map_text_chunks(
        select_keyed_texts(documents),
        _extract_features,
        "doc_id long, row_key long, statistics array<float>",
    )
    with ScratchSpace(documents.sparkSession) as scratch:
        with_labels = features.join(trusted_ids.hint("shuffle_hash"), "doc_id", "left")
        examples = scratch.save(with_labels.fillna({"trusted": False}))
        positives = _sample_features(examples.where("trusted"), max_examples)
        if not len(positives):
            return QualityModel(np.zeros(1), math.inf, 1.0)
        trainer = _AdamTrainer(
            examples, positives, _sample_features(examples, max_examples), penalty
        )
        if prior is None:
            prior = _estimate_class_prior(
                examples, *trainer.minimise(_logistic_loss_gradients)
            )
    return QualityModel(
        *trainer.minimise(lambda *scores: _nonnegative_risk_gradients(*scores, prior)),
        prior,
    )


def _extract_features(chunk: pa.RecordBatch) -> list:
    features, word_counts = text_statistics(chunk["text"])
    non_blank = chunk.filter(word_counts > 0)
    values = features[word_counts > 0].astype(np.float32)
    offsets = np.arange(len(values) + 1) * values.shape[1]
    return [
        non_blank["doc_id"],
        non_blank["row_key"],
        pa.ListArray.from_arrays(offsets, values.ravel()),
    ]


def _sample_features(examples: DataFrame, sample_size: int) -> np.ndarray:
    """Collect features for up to ``sample_size`` rows with the smallest keys (uniform hashes)."""
    fraction = 2 * sample_size / max(examples.count(), 1)
    candidates = examples.where(F.col("row_key") / 2.0**64 + 0.5 <= fraction)
    feature_lists = (
        candidates.orderBy("row_key")
        .limit(sample_size)
        .toArrow()["statistics"]
        .combine_chunks()
    )
    values = feature_lists.flatten().to_numpy().astype(float)
    return values.reshape(len(feature_lists), -1) if len(feature_lists) else values


class _AdamTrainer:
    """Gradient descent (Adam) on standardised features of the positive and unlabelled samples."""

    def __init__(
        self,
        examples: DataFrame,
        positives: np.ndarray,
        unlabelled: np.ndarray,
        penalty: float,
    ):
        columns = [F.col("statistics")[index] for index in range(positives.shape[1])]
        moments = examples.agg(
            *map(F.avg, columns), *map(F.stddev_pop, columns)
        ).first()
        # Round away floating-point differences from summation order to keep training deterministic.
        self._centre, stddev = np.round(moments, 6).reshape(2, -1)
        self._spread = stddev + _MIN_FEATURE_SCALE
        standardised = (
            np.vstack([positives, unlabelled]) - self._centre
        ) / self._spread
        self._inputs = np.column_stack([standardised, np.ones(len(standardised))])
        self._positives = len(positives)
        self._decay = np.append(np.full(len(columns), penalty / len(positives)), 0.0)

    def minimise(
        self, gradient_fn: Callable[..., np.ndarray]
    ) -> tuple[np.ndarray, float]:
        """Minimise the loss and return the weights and bias for unscaled features.

        ``gradient_fn`` maps both samples' scores to the loss gradient with respect to each logit.
        """
        weights, first_moment, second_moment = np.zeros((3, self._inputs.shape[1]))
        for step in range(1, _TRAINING_STEPS + 1):
            scores = np.split(_sigmoid(self._inputs @ weights), [self._positives])
            gradient = gradient_fn(*scores) @ self._inputs + self._decay * weights
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12
            weights -= _LEARNING_RATE * first_moment / (1 - 0.9**step) / scale
        unscaled_weights = weights[:-1] / self._spread
        return unscaled_weights, float(weights[-1] - unscaled_weights @ self._centre)


def _logistic_loss_gradients(
    positives: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Return gradients of the balanced logistic loss for trusted versus unlabelled documents."""
    return np.concatenate(
        [(positives - 1) / len(positives), unlabelled / len(unlabelled)]
    )


def _nonnegative_risk_gradients(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return gradients of the non-negative PU risk under the sigmoid loss.

    The positive-class risk is ``prior * mean(1 - positives)`` and the negative-class risk is
    ``mean(unlabelled) - prior * mean(positives)``. The latter can fall below zero only through
    overfitting, so it is clamped at zero.
    """
    positive_gradients = -prior * positives * (1 - positives) / len(positives)
    unlabelled_gradients = unlabelled * (1 - unlabelled) / len(unlabelled)
    is_nonnegative = unlabelled.mean() >= prior * positives.mean()
    return np.concatenate(
        [
            (1 + is_nonnegative) * positive_gradients,
            is_nonnegative * unlabelled_gradients,
        ]
    )


def _estimate_class_prior(
    examples: DataFrame, weights: np.ndarray, bias: float
) -> float:
    """Estimate the fraction of positive documents, using a model that ranks trusted ones first.

    Above a high enough score all documents are positive, so the fraction of all documents above
    that threshold is the prior times the fraction of trusted ones above it. The threshold with the
    lowest upper confidence bound is used.
    """
    terms = (
        F.col("statistics")[index] * float(weight)
        for index, weight in enumerate(weights)
    )
    score = (1 + F.tanh(sum(terms, F.lit(bias)) / 2)) / 2
    bins = examples.groupBy(F.floor(score * _SCORE_BINS)).agg(
        F.count("*"), F.count_if("trusted")
    )
    tail_counts = np.cumsum(
        [counts for _, *counts in sorted(bins.collect(), reverse=True)], axis=0
    )
    error_bound = np.sqrt(
        math.log(4 / _PRIOR_CONFIDENCE_DELTA) / (2 * tail_counts[-1])
    ).sum()
    overall_fraction, trusted_fraction = (
        tail_counts[tail_counts[:, 1] > 0] / tail_counts[-1]
    ).T
    best_bin = np.argmin((overall_fraction + error_bound) / trusted_fraction)
    return float(
        np.clip(overall_fraction[best_bin] / trusted_fraction[best_bin], *_PRIOR_RANGE)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
