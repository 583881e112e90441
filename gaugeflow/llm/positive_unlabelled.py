"""Train a classifier from only positive and unlabelled examples (PU learning).

The unlabelled examples are a mixture of both classes. Subtracting the positives' contribution from
their loss gives an unbiased estimate of the loss on negatives, which training keeps non-negative.
See Kiryo et al., *Positive-unlabeled learning with non-negative risk estimator* (2017), and for
the class prior Garg et al., *Mixture proportion estimation and PU learning* (2021).

The unlabelled rows are split into random shards of bounded size. Each shard minimises its own risk
from the same initial weights and the results are averaged, so training takes four passes over the
data regardless of its size.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

from gaugeflow.llm.boosting import sigmoid

# Applies a function to each shard's rows and sums the resulting arrays of the given shape.
ShardAggregator = Callable[
    [Callable[[np.ndarray], np.ndarray], tuple[int, ...]], np.ndarray
]

# Fraction of positives allowed in each tail outside a feature's usual range.
_TAIL_FRACTION = 0.02
_STEPS = 400
_LEARNING_RATE = 0.1
# L1 penalty per unit of weight, relative to one positive example's share of the loss.
_WEIGHT_DECAY = 0.05

# Which folds (rows) train which ranking models (columns). Models 0 and 1 hold out that fold.
_FOLD_TRAIN_MASK = np.array([[0, 1, 1], [1, 0, 1]])


@dataclass(frozen=True)
class UsualRange:
    """Per-feature quantile bounds that cover nearly all positives."""

    low: np.ndarray
    high: np.ndarray
    scale: np.ndarray

    @classmethod
    def of(cls, positives: np.ndarray, std: np.ndarray) -> "UsualRange":
        low, high = np.quantile(positives, [_TAIL_FRACTION, 1 - _TAIL_FRACTION], axis=0)
        return cls(low, high, high - low + std + 1e-9)

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Return a bias column and each feature's distance below and above its range, in [0, 1]."""
        distances = np.hstack([self.low - features, features - self.high]) / np.tile(
            self.scale, 2
        )
        return np.column_stack(
            [np.ones(len(features)), np.tanh(np.maximum(distances, 0))]
        )


@dataclass(frozen=True)
class PositiveUnlabelledModel:
    """A linear model over out-of-range distances. ``prior`` is the estimated positive fraction."""

    usual: UsualRange
    weights: np.ndarray
    prior: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability that each row is positive."""
        return sigmoid((self.usual.inputs(features) * self.weights).sum(axis=1))


def fit_positive_unlabelled(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float | None = None
) -> PositiveUnlabelledModel:
    """Run `fit_on_shards` on a single in-memory shard, assigning rows to alternating folds."""
    shard = np.column_stack([unlabelled, np.arange(len(unlabelled)) % 2])
    return fit_on_shards(positives, lambda shard_fn, shape: shard_fn(shard), prior)


def fit_on_shards(
    positives: np.ndarray, aggregate: ShardAggregator, prior: float | None = None
) -> PositiveUnlabelledModel:
    """Fit a model by minimising the non-negative risk. If either sample is empty, scores are 0.5.

    Each unlabelled row holds its features followed by its fold, 0 or 1. To estimate the prior,
    each fold is scored by a ranking model trained on the other fold.
    """
    num_features = positives.shape[1]
    power_sums = aggregate(
        lambda rows: np.array([(rows[:, :-1] ** n).sum(0) for n in range(3)]),
        (3, num_features),
    )
    num_rows = power_sums[0, 0]
    if not len(positives) or not num_rows:
        empty_range = UsualRange.of(np.zeros((1, num_features)), np.zeros(num_features))
        return PositiveUnlabelledModel(empty_range, np.zeros(2 * num_features + 1), 0.5)
    usual_range = UsualRange.of(
        positives,
        np.sqrt(
            np.maximum(power_sums[2] / num_rows - (power_sums[1] / num_rows) ** 2, 0)
        ),
    )
    positive_inputs = usual_range.inputs(positives)
    positive_folds = np.arange(len(positives)) % 2

    def get_inputs_and_folds(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return usual_range.inputs(rows[:, :-1]), rows[:, -1].astype(int)

    def fit_shard_rankings(rows: np.ndarray) -> np.ndarray:
        return (
            len(rows)
            / num_rows
            * _fit_ranking_models(
                positive_inputs, positive_folds, *get_inputs_and_folds(rows)
            )
        )

    rankings = aggregate(
        fit_shard_rankings, (positive_inputs.shape[1], _FOLD_TRAIN_MASK.shape[1])
    )
    if prior is None:
        score_fn = partial(
            _held_out_scores, rankings * (len(positive_inputs) > 1 and num_rows > 1)
        )
        thresholds = np.unique(score_fn(positive_inputs, positive_folds))

        def compute_histogram(inputs: np.ndarray, halves: np.ndarray) -> np.ndarray:
            bin_indices = np.searchsorted(
                thresholds, score_fn(inputs, halves), side="right"
            )
            return np.bincount(bin_indices, minlength=len(thresholds) + 1)

        unlabelled_counts = aggregate(
            lambda rows: compute_histogram(*get_inputs_and_folds(rows)),
            (len(thresholds) + 1,),
        )
        prior = estimate_prior(
            compute_histogram(positive_inputs, positive_folds), unlabelled_counts
        )
    # Both classes are equally likely where the positive-vs-unlabelled log-odds are -log(2 * prior).
    initial_weights = rankings[:, 2].copy()
    initial_weights[0] += np.log(2 * prior)

    def minimise_shard_risk(rows: np.ndarray) -> np.ndarray:
        risk_fn = partial(
            non_negative_risk, positive_inputs, usual_range.inputs(rows[:, :-1]), prior
        )
        return (
            len(rows)
            / num_rows
            * _minimise_with_adam(
                initial_weights,
                lambda weights: risk_fn(weights)[1],
                len(positive_inputs),
            )
        )

    return PositiveUnlabelledModel(
        usual_range, aggregate(minimise_shard_risk, initial_weights.shape), prior
    )


def estimate_prior(positive_counts: np.ndarray, unlabelled_counts: np.ndarray) -> float:
    """Estimate the fraction of unlabelled rows that are positive from two score histograms.

    Above a high enough threshold all rows are positive, so the ratio of the two samples' tail
    fractions equals the prior. Uses the threshold that minimises the ratio's upper confidence
    bound.
    """
    histograms = positive_counts, unlabelled_counts
    positive_tail, unlabelled_tail = (
        1 - counts.cumsum()[:-1] / counts.sum() for counts in histograms
    )
    confidence_margin = sum(np.sqrt(2 / counts.sum()) for counts in histograms)
    best_index = np.argmin((unlabelled_tail + confidence_margin) / positive_tail)
    return float(
        np.clip(unlabelled_tail[best_index] / positive_tail[best_index], 0.001, 0.999)
    )


def non_negative_risk(
    known: np.ndarray, mixed: np.ndarray, prior: float, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the non-negative risk under the sigmoid loss and the gradient for the next update.

    ``known`` and ``mixed`` are the positive and unlabelled inputs. If the estimated risk on
    negatives is below zero, the model has overfitted and the update ascends that term instead.
    """

    def compute_loss_and_gradient(inputs: np.ndarray) -> np.ndarray:
        probs = sigmoid(inputs @ weights)
        return np.append(probs.sum(), (probs * (1 - probs)) @ inputs) / len(inputs)

    positive_term = prior * compute_loss_and_gradient(known)
    negative_term = compute_loss_and_gradient(mixed) - positive_term
    gradient = (
        -negative_term[1:]
        if negative_term[0] < 0
        else negative_term[1:] - positive_term[1:]
    )
    return prior - positive_term[0] + max(negative_term[0], 0), gradient


def _fit_ranking_models(
    known: np.ndarray,
    known_folds: np.ndarray,
    mixed: np.ndarray,
    mixed_folds: np.ndarray,
) -> np.ndarray:
    """Fit three logistic models, one per column, that separate positive from unlabelled rows.

    The positive (``known``) and unlabelled (``mixed``) samples get the same total weight.
    """
    train_masks = _FOLD_TRAIN_MASK[known_folds], _FOLD_TRAIN_MASK[mixed_folds]
    counts = [np.maximum(mask.sum(axis=0), 1) for mask in train_masks]
    known_sample_weights, mixed_sample_weights = map(np.divide, train_masks, counts)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        positive_term = known.T @ (sigmoid(-(known @ weights)) * known_sample_weights)
        return (
            mixed.T @ (sigmoid(mixed @ weights) * mixed_sample_weights) - positive_term
        )

    return _minimise_with_adam(
        np.zeros((known.shape[1], _FOLD_TRAIN_MASK.shape[1])),
        compute_gradient,
        counts[0],
    )


def _held_out_scores(
    rankings: np.ndarray, inputs: np.ndarray, halves: np.ndarray
) -> np.ndarray:
    """Score each row with the ranking model that held out its fold, given by ``halves``."""
    return (inputs[:, 1:] * rankings[1:].T[halves]).sum(axis=1)


def _minimise_with_adam(
    initial_weights: np.ndarray,
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    num_positives: int | np.ndarray,
) -> np.ndarray:
    """Run full-batch Adam, keeping non-bias weights non-positive so outliers never score higher."""
    weights = initial_weights.copy()
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, _STEPS + 1):
        gradient = gradient_fn(weights)
        gradient[1:] -= _WEIGHT_DECAY / num_positives
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        gradient_rms = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        weights -= _LEARNING_RATE * first_moment / (1 - 0.9**step) / gradient_rms
        weights[1:] = np.minimum(weights[1:], 0)
    return weights
