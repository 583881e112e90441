"""Build training features for the quality models from document statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, broadcast, col, lit, xxhash64

from gaugeflow.llm import ragged, text_statistics
from gaugeflow.llm.batches import annotate
from gaugeflow.llm.sampling import collect_balanced_sample, uniform
from gaugeflow.llm.staging import Staging


def sample_labelled_features(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return features, ``quality`` labels (0 or 1) and weights for up to ``max_rows`` documents.

    Labels are joined to documents first, then each class is downsampled at its own rate. The sample
    weights have mean 1 and restore the original class proportions.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1))
    label = col("quality").cast("int").alias("label")
    matched = (
        valid_labels.select("doc_id", label)
        .distinct()
        .join(docs[["doc_id"]].distinct(), "doc_id")
    )

    def extract_features(sampled: DataFrame) -> DataFrame:
        # Broadcast the sample to avoid shuffling the texts; the limit bounds the broadcast size.
        limited = sampled.orderBy("draw", "label").limit(max_rows)
        return _with_text_features(
            docs.select("doc_id", "text").join(broadcast(limited), "doc_id")
        )

    with Staging() as staging:
        candidates = staging.table(matched).withColumn("draw", uniform("doc_id"))
        return _to_training_arrays(
            collect_balanced_sample(candidates, max_rows, extract_features)
        )


def compute_unlabelled_features(docs: DataFrame) -> DataFrame:
    """Return a pseudorandom sampling key (``draw``) and ``features`` for each distinct document.

    The last element of ``features`` is a fold id, 0 or 1, that splits the documents in half.
    """
    fold = (uniform(lit("half"), "doc_id", "features") < 0.5).cast("double")
    features_df = _with_text_features(docs.select("doc_id", "text"))
    sampling_key = xxhash64("doc_id", "features").alias("draw")
    return features_df.select(
        sampling_key, array_append("features", fold).alias("features")
    ).distinct()


def _with_text_features(df: DataFrame) -> DataFrame:
    return annotate(df, text_statistics.describe, "features array<double>", col("text"))


def _to_training_arrays(
    sample: pa.RecordBatch | None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if sample is None:
        return (
            np.empty((0, len(text_statistics.FEATURES))),
            np.empty(0, int),
            np.empty(0),
        )
    features = ragged.to_matrix(sample["features"])
    weights = 1 / sample["rate"].to_numpy()
    return features, sample["label"].to_numpy(), weights / weights.mean()
