"""Filter documents with two fixed rules and boosted trees trained on text statistics."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaugeflow.llm import text_statistics
from gaugeflow.llm.batches import Columns, annotate
from gaugeflow.llm.boosting import Forest, fit_forest
from gaugeflow.llm.examples import sample_labelled_features
from gaugeflow.llm.text_statistics import FEATURES

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# The score is non-decreasing in word count and non-increasing in the other features listed.
MONOTONIC_CONSTRAINTS = {
    "log_words": 1,
    "symbols_per_word": -1,
    "exclamations_per_word": -1,
    "capital_share": -1,
    "digit_share": -1,
    "duplicate_line_share": -1,
    "repeated_word_share": -1,
    "stutter_share": -1,
}

_REPORTED_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_VERDICT_SCHEMA = (
    "".join(f"{name} long, " for name in _REPORTED_STATISTICS)
    + "base_failed boolean, kept boolean, tree_score double"
)


def fit_quality_trees(
    docs: DataFrame,
    labels: DataFrame,
    *,
    monotonic: Mapping[str, int] = MONOTONIC_CONSTRAINTS,
    max_rows: int = 12_000,
) -> Forest:
    """Fit boosted trees on at most ``max_rows`` documents whose ``quality`` label is 0 or 1.

    ``monotonic`` maps names in `text_statistics.FEATURES` to 1 (the score is non-decreasing in the
    feature) or -1 (non-increasing). Other label values and null ids are ignored. Duplicate labels
    count once, and a document with both labels counts in both classes. With no valid labels, the
    trees score every text 0.5.

    The sample is reweighted to the class balance of all labels, so scores are comparable across
    dataset sizes.
    """
    if unknown := monotonic.keys() - set(FEATURES):
        raise ValueError(f"Unknown features: {sorted(unknown)}")
    features, targets, weights = sample_labelled_features(docs, labels, max_rows)
    constraints = np.array([monotonic.get(name, 0) for name in FEATURES])
    return fit_forest(features, targets, constraints, weights=weights)


def apply_quality_rules(
    docs: DataFrame, trees: Forest, *, min_score: float = 0.5
) -> DataFrame:
    """Add statistics and filter results for each full ``text``, replacing same-named columns.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` are defined
    in `text_statistics.compute_text_counts`. ``base_failed`` flags text with fewer than 50 words
    or with more than half of its words repeated, so null or empty text fails. Other rows are
    ``kept`` if ``tree_score`` is at least ``min_score``. Rows are evaluated independently with no
    shuffle, so duplicates get the same result. Empty input returns an empty DataFrame.
    """

    def evaluate_batch(texts: pa.Array) -> Columns:
        counts = text_statistics.compute_text_counts(texts)
        word_counts = counts["n_words"]
        repeat_counts = counts["n_repeat_words"]
        base_failed = (word_counts < MIN_WORDS) | (
            100 * repeat_counts > MAX_REPEATED_PERCENT * word_counts
        )
        scores = trees.probabilities(text_statistics.build_feature_matrix(counts))
        keep_mask = ~base_failed & (scores >= min_score)
        return counts | {
            "base_failed": base_failed,
            "kept": keep_mask,
            "tree_score": scores,
        }

    return annotate(docs, evaluate_batch, _VERDICT_SCHEMA, col("text"))
