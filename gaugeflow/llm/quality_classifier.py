"""Score document quality with a classifier trained on trusted positives and unlabelled data."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod

from gaugeflow.llm import ragged, text_statistics
from gaugeflow.llm.batches import Columns, annotate
from gaugeflow.llm.examples import sample_labelled_features, compute_unlabelled_features
from gaugeflow.llm.positive_unlabelled import PositiveUnlabelledModel, fit_on_shards
from gaugeflow.llm.staging import Staging
from gaugeflow.llm.totals import sum_over_shards


def fit_quality_classifier(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    prior: float | None = None,
    max_positives: int = 10_000,
    shard_rows: int = 25_000,
) -> PositiveUnlabelledModel:
    """Fit a positive-unlabelled classifier, using the ``doc_id`` values in ``trusted`` as positives.

    Trains on the text statistics of at most ``max_positives`` trusted documents and of all
    ``docs``. ``prior`` is the fraction of good documents in ``docs``; by default it is estimated
    from all their scores. Null and duplicate trusted ids are ignored. With no trusted documents,
    the model scores every text 0.5.

    Tasks train on shards of about ``shard_rows`` documents, and duplicate rows count once.
    """
    labels = trusted.select("doc_id", lit(1).alias("quality"))
    positives, *_ = sample_labelled_features(docs, labels, max_positives)
    with Staging() as staging:
        features = staging.table(compute_unlabelled_features(docs))
        num_shards = max(ceil(features.count() / shard_rows), 1)
        sharded = features.withColumn("shard", pmod("draw", lit(num_shards)))

        def aggregate_shards(shard_fn, shape):
            def process_shard(batch: pa.RecordBatch) -> np.ndarray:
                return shard_fn(ragged.to_matrix(batch.sort_by("draw")["features"]))

            return sum_over_shards(sharded, num_shards, process_shard, shape)

        return fit_on_shards(positives, aggregate_shards, prior)


def score_quality(
    docs: DataFrame, model: PositiveUnlabelledModel, *, min_score: float = 0.7
) -> DataFrame:
    """Add a ``score`` in [0, 1] for each full ``text``, and a binary ``predicted`` label.

    ``predicted`` is 1 if the score is at least ``min_score``. Null text or text without words
    scores 0. Rows are scored independently with no shuffle, so duplicates get the same score.
    Existing columns with these names are replaced. Empty input returns an empty DataFrame.
    """

    def score_batch(texts: pa.Array) -> Columns:
        counts = text_statistics.compute_text_counts(texts)
        scores = model.probabilities(text_statistics.build_feature_matrix(counts))
        scores[counts["n_words"] == 0] = 0
        return {"score": scores, "predicted": (scores >= min_score).astype(np.int32)}

    return annotate(docs, score_batch, "score double, predicted int", col("text"))
