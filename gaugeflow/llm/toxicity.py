"""Score toxicity with sparse logistic regression over hashed word n-grams and skip-grams.

Labelled documents are hash-partitioned into shards of bounded size. Each shard runs FTRL-proximal
from the broadcast model, and every few passes a shuffle averages the shard states. Regularization
is relative to each shard's own examples, so its strength is independent of the number of shards.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from gaugeflow.llm.admission import FeatureAdmissionPolicy
from gaugeflow.llm.batches import Columns, annotate, map_groups, iter_text_slices
from gaugeflow.llm.ftrl import FtrlOptimiser
from gaugeflow.llm.sampling import uniform
from gaugeflow.llm.staging import Staging
from gaugeflow.llm.word_grams import INTERCEPT, WordGrams, distinct

SHARD_BYTES = 16 << 20
_EXAMPLE_BYTES = 256
# This prefilter fits in the CPU cache and rejects most features before the binary search.
_LOOKUP_FILTER_SIZE = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: the non-zero ``weights`` and their ``buckets`` in ascending order."""

    grams: WordGrams
    buckets: np.ndarray
    weights: np.ndarray


class _LearnerState(NamedTuple):
    """The FTRL accumulators for a subset of coordinates, sorted by ``bucket``."""

    bucket: np.ndarray
    pull: np.ndarray
    squares: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 250_000,
    grams: WordGrams = WordGrams(),
    admission: FeatureAdmissionPolicy = FeatureAdmissionPolicy(),
    learner: FtrlOptimiser = FtrlOptimiser(),
    rounds: int = 3,
    passes_per_round: int = 6,
    shard_bytes: int = SHARD_BYTES,
) -> ToxicityModel:
    """Fit ``labels.toxic`` (0 or 1) on the full ``text`` of up to ``max_examples`` ``docs``.

    ``doc_id`` is used only as the join and sampling key. Null ids, other label values and labels
    without a document are never sampled; a document with conflicting labels is toxic. Rows are
    deduplicated, and null text is treated as empty. A feature enters the model once it passes
    ``admission`` in any shard. With no examples the model has no weights and every text scores 0.5.
    """
    state = _LearnerState(np.empty(0, np.int32), np.empty(0), np.empty(0))
    with Staging() as staging:
        matched_labels = staging.table(_match_labels(docs, labels))
        examples = staging.table(_sample_examples(docs, matched_labels, max_examples))
        total_bytes = (
            examples.agg(F.sum(octet_length("text") + _EXAMPLE_BYTES)).first()[0] or 0
        )
        num_shards = math.ceil(total_bytes / shard_bytes)
        for completed_passes in range(
            0, rounds * passes_per_round if num_shards else 0, passes_per_round
        ):
            passes = range(
                completed_passes + 1, completed_passes + passes_per_round + 1
            )
            train_fn = partial(_train_shard, grams, admission, learner, passes)
            averaged_df = staging.table(
                _train_round(examples, num_shards, state, train_fn, learner, passes)
            )
            state = _LearnerState(
                *(
                    column.to_numpy()
                    for column in averaged_df.toArrow().sort_by("bucket")
                )
            )
    weights = learner.weights(state.pull, state.squares, rounds * passes_per_round)
    return ToxicityModel(grams, state.bucket, weights)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, min_score: float = 0.7
) -> DataFrame:
    """Add a ``score`` in [0, 1] for the full ``text``, and ``predicted``: 1 if >= ``min_score``.

    Features are binary and are not normalized by text length. A null text, or one with no words,
    gets the intercept-only score. Rows are scored independently with no shuffle, so duplicate rows
    get the same score. Existing columns with the same names are replaced. An empty input returns
    an empty DataFrame.
    """
    lookup_filter = np.zeros(_LOOKUP_FILTER_SIZE, bool)
    lookup_filter[model.buckets % _LOOKUP_FILTER_SIZE] = True
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (lookup_filter, model.buckets, model.weights)
    )
    grams = model.grams

    def score_batch(texts: pa.Array) -> Columns:
        prefilter, known_buckets, weights = broadcast_model.value
        matches = []
        for row_ids, buckets in grams.occurrences(texts):
            candidates = np.flatnonzero(prefilter[buckets & (_LOOKUP_FILTER_SIZE - 1)])
            matches.append(
                _lookup_buckets(known_buckets, row_ids[candidates], buckets[candidates])
            )
        row_ids, weight_indices = distinct(matches)
        scores = (
            1 + np.tanh(np.bincount(row_ids, weights[weight_indices], len(texts)) / 2)
        ) / 2
        return {"score": scores, "predicted": (scores >= min_score).astype(np.int32)}

    return annotate(
        docs, score_batch, "score double, predicted int", make_valid_utf8("text")
    )


def _match_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter(col("toxic").cast("double").isin(0, 1)).groupBy(
        "doc_id"
    )
    valid_labels = valid_labels.agg(F.max(col("toxic").cast("int")).alias("label"))
    return valid_labels.join(docs.select("doc_id").distinct(), "doc_id")


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample distinct examples, each with a ``draw`` hash that sets its shard and sort order."""
    sample_key = uniform("doc_id")
    candidate_labels = labels.filter(sample_key * labels.count() <= max_examples)
    # The limit bounds the size of the broadcast join, which avoids shuffling unsampled texts.
    sampled_labels = broadcast(candidate_labels.orderBy(sample_key).limit(max_examples))
    text = make_valid_utf8(coalesce("text", lit(""))).alias("text")
    labelled_df = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("doc_id", text, "label")
    )
    return labelled_df.select(
        xxhash64("doc_id", "text").alias("draw"), "text", "label"
    ).distinct()


def _train_round(
    examples: DataFrame,
    num_shards: int,
    state: _LearnerState,
    train_fn: Callable,
    learner: FtrlOptimiser,
    passes: range,
) -> DataFrame:
    """Train each shard and average the states, keeping coordinates with a non-zero weight."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(tuple(state))

    def train_shards(batch: pa.RecordBatch, offsets: np.ndarray):
        for start, stop in zip(offsets, offsets[1:]):
            shard = batch[start:stop].sort_by("draw")
            yield train_fn(shard, _LearnerState(*broadcast_state.value))._asdict()

    sharded_df = examples.withColumn("shard", pmod("draw", lit(num_shards)))
    schema = "bucket int, pull double, squares double"
    mean_exprs = [
        (F.sum(name) / num_shards).alias(name) for name in ("pull", "squares")
    ]
    averaged_df = (
        map_groups(sharded_df, "shard", train_shards, schema, num_shards)
        .groupBy("bucket")
        .agg(*mean_exprs)
    )
    return averaged_df.filter(F.abs("pull") > learner.l1 * passes[-1])


def _train_shard(
    grams: WordGrams,
    admission: FeatureAdmissionPolicy,
    learner: FtrlOptimiser,
    passes: range,
    shard: pa.RecordBatch,
    start: _LearnerState,
) -> _LearnerState:
    """Train one shard and return the state of coordinates in ``start`` or with non-zero weight."""
    features = _extract_features(shard["text"], grams)
    labels = shard["label"].to_pylist()
    known_buckets = np.append(start.bucket, np.int32(INTERCEPT))
    buckets = np.union1d(known_buckets, admission.admitted(features, labels, grams))
    examples = [
        _lookup_buckets(buckets, doc_buckets, doc_buckets)[1]
        for doc_buckets in features
    ]
    linear_terms, squared_gradients = np.zeros((2, len(buckets)))
    initial_indices = np.searchsorted(buckets, start.bucket)
    linear_terms[initial_indices], squared_gradients[initial_indices] = (
        start.pull,
        start.squares,
    )
    for pass_number in passes:
        learner.run_pass(linear_terms, squared_gradients, examples, labels, pass_number)
    keep_mask = learner.weights(linear_terms, squared_gradients, passes[-1]) != 0
    keep_mask[initial_indices] = True
    return _LearnerState(
        buckets[keep_mask], linear_terms[keep_mask], squared_gradients[keep_mask]
    )


def _extract_features(texts: pa.Array, grams: WordGrams) -> list[np.ndarray]:
    """Return the distinct feature buckets of each text."""
    features = []
    for chunk in iter_text_slices(texts):
        row_ids, buckets = distinct(grams.occurrences(texts[chunk]))
        features += np.split(
            buckets, np.searchsorted(row_ids, range(1, chunk.stop - chunk.start))
        )
    return features


def _lookup_buckets(
    known_buckets: np.ndarray, row_ids: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Look up ``buckets`` in the sorted ``known_buckets``; return matching row ids and indices."""
    indices = np.searchsorted(known_buckets, buckets)
    is_match = indices < len(known_buckets)
    is_match[is_match] = known_buckets[indices[is_match]] == buckets[is_match]
    return row_ids[is_match], indices[is_match].astype(np.int32)
