"""FTRL-proximal logistic regression on sparse binary features.

See McMahan et al., *Ad click prediction: a view from the trenches* (2013). Each coordinate has two
accumulators: ``z``, the sum of gradients minus the proximal terms, and ``n``, the sum of squared
gradients. Its weight is derived from both, and is exactly 0 while ``|z|`` is within the L1
threshold.
"""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class FtrlOptimiser:
    """FTRL hyperparameters and update rule. Like the loss, regularisation accrues once per pass.

    Attributes:
        rate: Base learning rate. The per-coordinate rate is ``rate / (smoothing + sqrt(n))``.
        smoothing: Limits the size of a coordinate's first updates.
        l1: L1 regularisation strength, which keeps most weights at zero.
        l2: L2 regularisation strength, applied to half the squared weight.
        positive_weight: Weight of a positive example relative to a negative one.
        dropout: Fraction of an example's features dropped in each pass. Without dropout, a rare
            predictive feature gets no weight as long as a common one explains the same examples.
    """

    rate: float = 1.0
    smoothing: float = 1.0
    l1: float = 0.5
    l2: float = 0.0
    positive_weight: float = 3.0
    dropout: float = 0.5

    def weights(self, z: np.ndarray, n: np.ndarray, passes: int) -> np.ndarray:
        """Compute the given coordinates' weights during, or just after, pass number ``passes``."""
        l1_threshold = self.l1 * passes
        denominator = (self.smoothing + np.sqrt(n)) / self.rate + self.l2 * passes
        return (np.clip(z, -l1_threshold, l1_threshold) - z) / denominator

    def run_pass(
        self,
        z: np.ndarray,
        n: np.ndarray,
        examples: list,
        labels: list,
        pass_number: int,
    ) -> None:
        """Train on all examples in random order. Dropout never masks the intercept (index 0)."""
        rng = np.random.default_rng(pass_number)
        for i in rng.permutation(len(labels)):
            features = examples[i]
            keep_mask = (rng.random(len(features)) >= self.dropout) | (features == 0)
            self.learn(
                z, n, features[keep_mask].astype(np.intp), labels[i], pass_number
            )

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        features: np.ndarray,
        label: int,
        passes: int,
    ) -> None:
        """Update ``z`` and ``n`` in place from one example, given its distinct ``features``."""
        active_z, active_n = z[features], n[features]
        weights = self.weights(active_z, active_n, passes)
        probability = (1 + math.tanh(weights.sum() / 2)) / 2
        gradient = self.positive_weight * (probability - 1) if label else probability
        updated_n = active_n + gradient**2
        sigma = (np.sqrt(updated_n) - np.sqrt(active_n)) / self.rate
        z[features] = active_z + gradient - sigma * weights
        n[features] = updated_n
