"""A fastText-style classifier: averaged hashed subword embeddings and a linear softmax layer.

See Joulin et al., *Bag of tricks for efficient text classification* (2016).
"""

from dataclasses import dataclass, replace
from itertools import compress, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugeflow.llm import ragged

MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
EMBEDDING_DIM = 16
# Training splits texts into excerpts of at most this many subwords, one per SGD step.
EXCERPT_SUBWORDS = 512

_POSITIONS_PER_BATCH = 1 << 15
_HASH_FACTOR = np.uint32(2654435761)
# Small training sets are repeated until either the per-text or the total step count is reached.
_MIN_STEPS_PER_TEXT, _MIN_STEPS = 60, 20_000
_EMBEDDING_RATE, _OUTPUT_RATE = 8.0, 0.01
_CALIBRATION_STRIDE = 5
_MIN_CALIBRATION_EXAMPLES = 20
_LABEL_SMOOTHING = 0.002

# The (sharpness, evidence_power) pairs searched during calibration.
CALIBRATION_GRID = list(
    product(np.geomspace(0.25, 16, 25).tolist(), (0.0, 0.25, 0.5, 0.75))
)


class Subwords:
    """Hashed character n-grams of length 1 to 4 for a column of texts, including word boundaries.

    ``buckets[n, p]`` is the hash bucket of the n-gram of length ``n + 1`` at position ``p``, or 0
    if there is none. Text ``t`` starts at position ``offsets[t]``. Case is ignored, and every
    non-letter is a word boundary.
    """

    def __init__(self, texts: pa.Array) -> None:
        padded = [
            f" {text} " for text in pc.utf8_lower(texts.fill_null("")).to_pylist()
        ]
        self.offsets = ragged.counts_to_offsets(list(map(len, padded)))
        size = self.offsets[-1]
        codes = np.frombuffer(
            ("".join(padded) + " " * MAX_NGRAM_LENGTH).encode("utf-32-le"), "<u4"
        )
        is_letter = np.strings.isalpha(codes.view("<U1"))
        codes = codes * is_letter + np.uint32(1)
        self.buckets = np.empty((MAX_NGRAM_LENGTH, size), np.int32)
        rolling_hash = np.zeros(size, np.uint32)
        is_valid = is_letter[:size]
        for n in range(MAX_NGRAM_LENGTH):
            rolling_hash = (rolling_hash + codes[n : n + size]) * _HASH_FACTOR
            if n == 1:
                is_valid = is_valid | is_letter[1 : 1 + size]
            elif n > 1:
                is_valid = is_valid & is_letter[n - 1 : n - 1 + size]
            self.buckets[n] = (
                (rolling_hash >> np.uint32(32 - BUCKET_BITS)) + np.uint32(1)
            ) * is_valid

    def counts(self) -> np.ndarray:
        """Return each text's subword count, which is 0 if and only if it has no letters."""
        return ragged.row_sums(
            (self.buckets > 0).sum(axis=0, dtype=np.uint8), self.offsets
        )

    def sums(self, embeddings: np.ndarray) -> np.ndarray:
        """Sum the subword embeddings of each text. Row 0 of ``embeddings`` must be zero."""
        sums = np.zeros((len(self.offsets) - 1, embeddings.shape[1]))
        ones = np.ones(MAX_NGRAM_LENGTH * _POSITIONS_PER_BATCH, embeddings.dtype)
        for row, stop in enumerate(self.offsets[1:].tolist()):
            for start in range(self.offsets[row], stop, _POSITIONS_PER_BATCH):
                bucket_ids = self.buckets[
                    :, start : min(start + _POSITIONS_PER_BATCH, stop)
                ].ravel()
                sums[row] += ones[: len(bucket_ids)] @ embeddings.take(
                    bucket_ids, axis=0
                )
        return sums

    def examples(self) -> pa.Array:
        """Return one training example per text: its subword buckets, ordered by position."""
        return ragged.to_lists(
            self.buckets.T[self.buckets.T > 0], ragged.counts_to_offsets(self.counts())
        )


@dataclass(frozen=True)
class SubwordModel:
    """A linear classifier whose logits are a text's mean ``embeddings`` times ``output``.

    Logits are calibrated by the factor ``sharpness * evidence ** evidence_power``. The evidence
    grows from 0 to 1 with the subword count, because a mean over few subwords is less reliable.
    """

    classes: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    evidence_power: float = 0.0

    def probabilities(self, subwords: Subwords, counts: np.ndarray) -> np.ndarray:
        """Return each text's calibrated class probabilities, given its `Subwords.counts`."""
        logits = (
            subwords.sums(self.embeddings)
            @ self.output
            / np.maximum(counts, 1)[:, None]
        )
        return _calibrate_scores(logits, counts, self.sharpness, self.evidence_power)

    def calibrated(self, losses: np.ndarray) -> "SubwordModel":
        """Apply the lowest-loss `CALIBRATION_GRID` entry, or return ``self`` if all losses are 0."""
        sharpness, power = CALIBRATION_GRID[losses.argmin()]
        return (
            replace(self, sharpness=sharpness, evidence_power=power)
            if losses.any()
            else self
        )

    def narrowed(self) -> "SubwordModel":
        """Return an equivalent model, folding the output layer into the embeddings if smaller."""
        if len(self.classes) >= self.embeddings.shape[1]:
            return self
        embeddings = self.embeddings @ self.output
        identity = np.eye(len(self.classes))
        return SubwordModel(
            self.classes, embeddings, identity, self.sharpness, self.evidence_power
        )


def fit_subword_model(examples: list[np.ndarray], labels: list[str]) -> SubwordModel:
    """Train and calibrate a model on in-memory `Subwords.examples`, which must all be non-empty."""
    classes, label_ids = np.unique(np.array(labels, object), return_inverse=True)
    is_holdout = select_calibration_holdout(label_ids)
    layers = train(
        list(compress(examples, ~is_holdout)), label_ids[~is_holdout], len(classes)
    )
    model = SubwordModel(tuple(classes), *layers)
    return model.calibrated(
        surprises(model, list(compress(examples, is_holdout)), label_ids[is_holdout])
    )


def select_calibration_holdout(answers: np.ndarray) -> np.ndarray:
    """Return a mask selecting every fifth example per class, or none if that would be too few."""
    is_holdout = np.zeros(len(answers), bool)
    for label in np.unique(answers):
        indices = np.flatnonzero(answers == label)
        is_holdout[indices[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]] = True
    return is_holdout & (is_holdout.sum() >= _MIN_CALIBRATION_EXAMPLES)


def train(
    examples: list[np.ndarray], answers: np.ndarray, num_classes: int
) -> tuple[np.ndarray, ...]:
    """Run SGD over every subword of the examples and return the embeddings and output layer.

    Every call starts from the same initial weights, so the results can be averaged.
    """
    rng = np.random.default_rng(0)
    # Subwords unseen in training keep a zero embedding, so unknown scripts favor no class.
    embeddings = np.zeros(((1 << BUCKET_BITS) + 1, EMBEDDING_DIM), np.float32)
    output = rng.normal(0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, num_classes)).astype(
        np.float32
    )
    samples = []
    while len(samples) < min(_MIN_STEPS, _MIN_STEPS_PER_TEXT * len(examples)):
        samples += _split_into_excerpts(examples, answers, rng)
    for step, index in enumerate(rng.permutation(len(samples))):
        _sgd_step(embeddings, output, *samples[index], 1 - step / len(samples))
    return embeddings, output


def surprises(
    model: SubwordModel, examples: list[np.ndarray], answers: np.ndarray
) -> np.ndarray:
    """Return the cross-entropy on excerpts of held-out examples for each `CALIBRATION_GRID` entry.

    Label smoothing prevents overconfidence when the whole sample is classified correctly.
    """
    if not examples:
        return np.zeros(len(CALIBRATION_GRID))
    excerpts, labels = zip(
        *_split_into_excerpts(examples, answers, np.random.default_rng(0))
    )
    counts = np.array(list(map(len, excerpts)))
    logits = (
        np.array([model.embeddings[excerpt].mean(axis=0) for excerpt in excerpts])
        @ model.output
    )
    targets = np.eye(logits.shape[1])[list(labels)] + _LABEL_SMOOTHING / logits.shape[1]
    grid_probs = (
        _calibrate_scores(logits, counts, *params) for params in CALIBRATION_GRID
    )
    return np.array([-(targets * np.log(probs + 1e-300)).sum() for probs in grid_probs])


def _split_into_excerpts(
    examples: list[np.ndarray], answers: np.ndarray, rng: np.random.Generator
) -> list[tuple[np.ndarray, int]]:
    """Split examples into random-length excerpts so that the model also learns short texts."""
    excerpts = []
    for example, label in zip(examples, answers):
        max_splits = len(example) // (EXCERPT_SUBWORDS >> 5)
        split_points = np.cumsum(EXCERPT_SUBWORDS >> rng.integers(6, size=max_splits))
        excerpts += [
            (excerpt, label)
            for excerpt in np.split(example, split_points[split_points < len(example)])
        ]
    return excerpts


def _sgd_step(
    embeddings: np.ndarray,
    output: np.ndarray,
    buckets: np.ndarray,
    label: int,
    lr_scale: float,
) -> None:
    """Apply one in-place stochastic gradient descent update for one example's cross-entropy."""
    bucket_ids, counts = np.unique(buckets, return_counts=True)
    weights = counts.astype(np.float32) / len(buckets)
    hidden = weights @ embeddings[bucket_ids]
    error = _softmax(hidden @ output)
    error[label] -= 1
    embeddings[bucket_ids] -= np.outer(
        weights, lr_scale * _EMBEDDING_RATE * (output @ error)
    )
    output -= np.outer(hidden, lr_scale * _OUTPUT_RATE * error)


def _calibrate_scores(
    logits: np.ndarray, counts: np.ndarray, sharpness: float, power: float
):
    evidence = np.minimum(counts / EXCERPT_SUBWORDS, 1)
    return _softmax(logits * (sharpness * evidence**power)[:, None])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
