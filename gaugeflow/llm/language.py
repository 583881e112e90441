"""Identify the language of texts and reject low-confidence predictions."""

from collections.abc import Callable
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, sha2, struct

from gaugeflow.llm.batches import Columns, annotate, iter_text_slices
from gaugeflow.llm.sampling import collect_balanced_sample, uniform
from gaugeflow.llm.staging import Staging
from gaugeflow.llm.subwords import (
    BUCKET_BITS,
    CALIBRATION_GRID,
    EMBEDDING_DIM,
    SubwordModel,
    Subwords,
    fit_subword_model,
    select_calibration_holdout,
    surprises,
    train,
)
from gaugeflow.llm.totals import sum_over_shards

UNDETERMINED = "und"
SHARD_SUBWORDS = 6_000_000


def fit_language_model(docs: DataFrame, *, max_rows: int = 8000) -> SubwordModel:
    """Fit a ``lang`` classifier on the ``text`` of up to ``max_rows`` documents, balanced by class.

    ``doc_id`` is used only for sampling. Rows with a null language or no letters are ignored; if no
    rows remain, the model has no classes.

    Training uses every subword of the sampled texts. The texts are split into shards of bounded
    size, gradient descent runs on each shard independently, and the resulting weights are averaged.
    """

    def count_subwords(texts: pa.Array) -> Columns:
        return {"subwords": Subwords(texts).counts()}

    def extract_features(df: DataFrame) -> DataFrame:
        nonlocal sampled_docs
        sanitised = df.withColumn("text", make_valid_utf8("text"))
        with_counts = annotate(sanitised, count_subwords, "subwords long", col("text"))
        non_empty = with_counts.filter(col("subwords") > 0)
        sampled_docs = staging.table(non_empty.withColumn("digest", sha2("text", 256)))
        return sampled_docs.withColumn("features", struct("subwords", "digest"))

    labelled = docs.select(
        "text", col("lang").alias("label"), uniform("doc_id").alias("draw")
    )
    sampled_docs = None
    with Staging() as staging:
        sample = collect_balanced_sample(
            labelled.dropna(subset="label"), max_rows, extract_features
        )
        if sample is None:
            return fit_subword_model([], [])
        counts, digests = sample["features"].flatten()
        classes, labels = np.unique(
            sample["label"].to_numpy(False), return_inverse=True
        )
        manifest = pa.table({"digest": digests, "subwords": counts, "answer": labels})
        is_holdout, texts = (
            select_calibration_holdout(labels),
            sampled_docs.select("digest", "text").distinct(),
        )
        model = _train_subword_model(
            texts, manifest.filter(~is_holdout), tuple(classes)
        )
        holdout = manifest.filter(is_holdout)
        loss_fn = partial(surprises, model.narrowed())
        return model.calibrated(
            _average_over_shards(texts, holdout, loss_fn, (len(CALIBRATION_GRID),))
        )


def identify_language(
    docs: DataFrame, model: SubwordModel, *, max_error: float = 0.4
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` columns based on each row's full ``text``.

    ``score`` is the calibrated probability that ``lang_pred`` is correct, and a text is
    ``rejected`` if the error probability exceeds ``max_error``. Null texts, texts with no letters,
    and all texts when the model has no classes are labelled ``und`` with score 0 and rejected. Ties
    go to the language that sorts first by code point.

    Rows are scored independently, so duplicate rows get identical results and no shuffle is needed.
    Existing columns with the same names are replaced. Empty input produces empty output.
    """
    # The model is serialised in the task closure. Its fixed-size embedding table is at most 8 MB.
    model = model.narrowed()
    class_names = np.array([*model.classes, UNDETERMINED], object)

    def predict(texts: pa.Array) -> Columns:
        predictions = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        if len(class_names) > 1:
            subwords = Subwords(texts)
            counts = subwords.counts()
            probs = model.probabilities(subwords, counts)[counts > 0]
            predictions[counts > 0], scores[counts > 0] = probs.argmax(
                axis=1
            ), probs.max(axis=1)
        rejected = (predictions < 0) | (1 - scores > max_error)
        return {
            "lang_pred": class_names[predictions],
            "score": scores,
            "rejected": rejected,
        }

    schema = "lang_pred string, score double, rejected boolean"
    return annotate(docs, predict, schema, make_valid_utf8("text"))


def _train_subword_model(
    texts: DataFrame, manifest: pa.Table, classes: tuple[str, ...]
) -> SubwordModel:
    def train_shard(examples: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
        embeddings, output = train(examples, labels, len(classes))
        return np.vstack([embeddings, output.T])

    num_buckets = (1 << BUCKET_BITS) + 1
    weights = _average_over_shards(
        texts, manifest, train_shard, (num_buckets + len(classes), EMBEDDING_DIM)
    )
    embeddings, output = np.split(weights.astype(np.float32), [num_buckets])
    return SubwordModel(classes, embeddings, output.T)


def _average_over_shards(
    texts: DataFrame, manifest: pa.Table, shard_fn: Callable, shape: tuple[int, ...]
) -> np.ndarray:
    """Apply ``shard_fn`` to each shard's examples and labels, and average the results.

    ``manifest`` lists the sampled texts by digest. Its rows are assigned to shards round-robin so
    that all shards get a similar mix of labels and text lengths.
    """

    def process_shard(batch: pa.RecordBatch) -> np.ndarray:
        batch = batch.sort_by([("digest", "ascending"), ("answer", "ascending")])
        chunks = (
            Subwords(batch["text"][part]).examples()
            for part in iter_text_slices(batch["text"])
        )
        examples = [example.values.to_numpy() for chunk in chunks for example in chunk]
        return shard_fn(examples, batch["answer"].to_numpy())

    if not len(manifest):
        return np.zeros(shape)
    num_shards = min(
        ceil(manifest["subwords"].to_numpy().sum() / SHARD_SUBWORDS), len(manifest)
    )
    manifest = manifest.sort_by([("answer", "ascending"), ("subwords", "ascending")])
    assignments = manifest.append_column(
        "shard", pa.array(np.arange(len(manifest)) % num_shards)
    )
    sharded_texts = texts.join(
        texts.sparkSession.createDataFrame(assignments), "digest"
    )
    return sum_over_shards(sharded_texts, num_shards, process_shard, shape) / num_shards
