"""Feature selection for hashed n-gram features.

Among millions of features, thousands correlate with a label by chance. Together they overfit the
examples from which the model should have learned rare but predictive words. Each feature must
therefore pass a likelihood-ratio test first; see Dunning, *Accurate methods for the statistics of
surprise and coincidence* (1993).
"""

from dataclasses import dataclass

import numpy as np

from gaugeflow.llm.word_grams import WordGrams


@dataclass(frozen=True)
class FeatureAdmissionPolicy:
    """Log-likelihood ratio thresholds. A feature must also occur in at least two examples.

    Attributes:
        word_evidence: The threshold for unigrams.
        phrase_evidence: The threshold for all other n-grams, which are far more numerous and so
            produce more false positives.
    """

    word_evidence: float = 4.0
    phrase_evidence: float = 12.0

    def admitted(
        self, examples: list, labels: list, featurizer: WordGrams
    ) -> np.ndarray:
        """Return the sorted buckets that pass, given each example's distinct buckets and label."""
        all_buckets = _sorted_buckets(examples)
        candidates = np.unique(all_buckets[1:][all_buckets[1:] == all_buckets[:-1]])
        positive_buckets = _sorted_buckets(
            [buckets for buckets, label in zip(examples, labels) if label]
        )
        if len(positive_buckets) in (0, len(all_buckets)):
            return candidates[:0]
        positive_counts = _counts(candidates, positive_buckets)
        total_counts = _counts(candidates, all_buckets)
        is_unigram = candidates < featurizer.first_phrase_bucket
        thresholds = np.where(is_unigram, self.word_evidence, self.phrase_evidence)
        return candidates[
            _log_likelihood_ratio(
                positive_counts, total_counts, len(positive_buckets) / len(all_buckets)
            )
            >= thresholds
        ]


def _sorted_buckets(examples: list) -> np.ndarray:
    buckets = np.concatenate([np.empty(0, np.int32), *examples])
    buckets.sort()
    return buckets


def _counts(buckets: np.ndarray, sorted_buckets: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_buckets, buckets, "right") - np.searchsorted(
        sorted_buckets, buckets
    )


def _log_likelihood_ratio(
    positive_counts: np.ndarray, total_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute the log-likelihood ratio of each feature's positive rate against the base rate."""

    def log_ratio_term(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return observed * np.log(np.maximum(observed, 1) / expected)

    return log_ratio_term(positive_counts, total_counts * base_rate) + log_ratio_term(
        total_counts - positive_counts, total_counts * (1 - base_rate)
    )
