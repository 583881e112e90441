"""Tests for the toxicity classifier against reference implementations and on held-out documents.

The insults here are made up for the tests.
"""

import math
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gaugeflow.llm import queries
from gaugeflow.llm.admission import FeatureAdmissionPolicy
from gaugeflow.llm.ftrl import FtrlOptimiser
from gaugeflow.llm.toxicity import fit_toxicity_model, score_toxicity
from gaugeflow.llm.word_grams import INTERCEPT, WordGrams, distinct
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text, table


def expected_ngrams(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    skip_grams = {
        (a, gap, b) for gap in range(3) for a, b in zip(words, words[gap + 1 :])
    }
    return {(), *zip(words), *skip_grams}


def get_hash_buckets(texts):
    text_indices, buckets = distinct(
        WordGrams().occurrences(pa.array(texts, pa.string()))
    )
    return [set(buckets[text_indices == i].tolist()) for i in range(len(texts))]


def make_labels_df(spark, rows):
    return table(spark, "doc_id long, toxic int", rows)


def make_labeled_example(seed):
    """Return (text, label), labelled toxic if it has "blorf" or "you" shortly before "gourd"."""
    gap = generate_text(seed + 0.5, seed % 3, vocabulary=500)
    phrases = ["Blorf!", f"you {gap} gourd", f"gourd {gap} you", "gourd", "you", ""]
    phrase_index = random.Random(seed).randrange(len(phrases))
    return (
        f"{generate_text(seed, 15, 500)} {phrases[phrase_index]} {generate_text(-seed, 15, 500)}",
        int(phrase_index < 2),
    )


@pytest.fixture(scope="module")
def examples(spark):
    docs = make_documents_df(
        spark, [(i, make_labeled_example(i)[0]) for i in range(1800)]
    )
    return docs, make_labels_df(
        spark, [(i, make_labeled_example(i)[1]) for i in range(1800)]
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity_model(*examples, shard_bytes=200_000)


@given(st.lists(st.none() | st.text("abAÉé  ,«—_", max_size=30), max_size=5))
def test_hash_bucket_overlap_matches_ngram_overlap(texts):
    buckets = get_hash_buckets(texts)
    ngrams = [expected_ngrams(text) for text in texts]
    overlaps, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (buckets, ngrams)
    )
    assert overlaps == expected
    assert all(INTERCEPT in text_buckets for text_buckets in buckets)


@given(st.lists(st.tuples(st.sets(st.integers(1, 8)), st.booleans()), max_size=25))
def test_feature_admission_matches_reference_likelihood_ratio_test(samples):
    def log_likelihood(outcomes, rate):
        return sum(math.log(rate if outcome else 1 - rate) for outcome in outcomes)

    def is_admitted(bucket):
        bucket_labels = [label for buckets, label in samples if bucket in buckets]
        if len(bucket_labels) < 2:
            return False
        base_rate = np.mean([label for buckets, label in samples for _ in buckets])
        log_ratio = log_likelihood(
            bucket_labels, np.mean(bucket_labels)
        ) - log_likelihood(bucket_labels, base_rate)
        return log_ratio >= (0.3 if bucket <= 4 else 0.9)

    features = [np.array(sorted(buckets), np.int32) for buckets, _ in samples]
    labels = [label for _, label in samples]
    admitted = FeatureAdmissionPolicy(0.3, 0.9).admitted(
        features, labels, WordGrams(bits=3)
    )
    assert admitted.tolist() == list(filter(is_admitted, range(1, 9)))


def test_words_and_phrases_never_share_a_bucket():
    (buckets,) = get_hash_buckets(["one two three four"])
    assert (
        sum(INTERCEPT < bucket < WordGrams().first_phrase_bucket for bucket in buckets)
        == 4
    )


def test_ftrl_updates_match_published_algorithm():
    alpha, beta, l1, l2 = 0.7, 1.3, 0.2, 0.1
    optimiser = FtrlOptimiser(alpha, beta, l1, l2, positive_weight=2)
    rng = random.Random(1)
    z, n = defaultdict(float), defaultdict(float)
    actual_z, actual_n = np.zeros((2, 30))

    def compute_weight(i):
        if abs(z[i]) <= l1:
            return 0.0
        return -(z[i] - math.copysign(l1, z[i])) / (
            (beta + math.sqrt(n[i])) / alpha + l2
        )

    for _ in range(300):
        features = rng.sample(range(30), 5)
        label = int(min(features) < 3)
        w = {i: compute_weight(i) for i in features}
        g = (1 / (1 + math.exp(-sum(w.values()))) - label) * (1 + label)
        for i in features:
            z[i] += g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / alpha * w[i]
            n[i] += g * g
        optimiser.learn(actual_z, actual_n, np.array(features), label, passes=1)
    np.testing.assert_allclose(
        optimiser.weights(actual_z, actual_n, 1), list(map(compute_weight, range(30)))
    )


def test_sharded_model_is_sparse_and_learns_words_and_word_order(spark, model):
    held_out_df = make_documents_df(
        spark, [(i, make_labeled_example(i)[0]) for i in range(5000, 5400)]
    )
    predictions = collect_sorted_rows(
        score_toxicity(held_out_df, model), "doc_id", "predicted"
    )
    assert (
        np.mean(
            [prediction == make_labeled_example(i)[1] for i, prediction in predictions]
        )
        >= 0.99
    )
    assert len(model.buckets) < 100 and model.weights.all()


def test_training_ignores_partitioning_duplicates_and_invalid_labels(
    spark, examples, model
):
    docs, labels = examples
    invalid_labels = make_labels_df(
        spark, [(None, 1), (1, None), (2, 7), *[(-i, 1) for i in range(1, 5000)]]
    )
    dirty_docs = (
        docs.union(docs)
        .repartition(7)
        .selectExpr("*", "1 AS toxic", "2 AS label", "3 AS draw")
    )
    labels = labels.union(labels).union(invalid_labels)
    refit_model = fit_toxicity_model(
        dirty_docs, labels, max_examples=1800, shard_bytes=200_000
    )
    assert refit_model.buckets.tolist() == model.buckets.tolist()
    np.testing.assert_allclose(refit_model.weights, model.weights, atol=1e-6)


def test_scores_match_reference_over_full_text(spark, model):
    long_text = "harmless " * 300_000
    texts = [*EDGE_CASE_TEXTS, "blorf " * 50, "blorf", long_text, long_text + "«BLORF»"]
    docs = make_documents_df(spark, [*enumerate(texts), (None, None)]).selectExpr(
        "*", "'old' AS score"
    )
    weights = dict(zip(model.buckets.tolist(), model.weights))
    margins = [
        sum(weights.get(b, 0) for b in text_buckets)
        for text_buckets in get_hash_buckets([None, *texts])
    ]
    scored_df = score_toxicity(docs, model)
    _, scores, predictions = zip(
        *collect_sorted_rows(scored_df, "doc_id", "score", "predicted")
    )
    np.testing.assert_allclose(
        scores, 1 / (1 + np.exp(np.negative(margins))), atol=1e-12
    )
    assert predictions == (0,) * (len(EDGE_CASE_TEXTS) + 1) + (1, 1, 0, 1)


def test_training_handles_edge_case_texts(spark):
    docs = make_documents_df(
        spark, enumerate([*EDGE_CASE_TEXTS, generate_text(1, 150_000)])
    )
    model = fit_toxicity_model(docs, docs.selectExpr("doc_id", "0 AS toxic"), rounds=1)
    assert all(
        score < 0.5
        for (score,) in collect_sorted_rows(score_toxicity(docs, model), "score")
    )


def test_empty_training_set_yields_neutral_scores(spark):
    model = fit_toxicity_model(
        make_documents_df(spark, []), make_labels_df(spark, [(1, 1)])
    )
    scored_df = score_toxicity(make_documents_df(spark, [(1, "any text")]), model)
    assert collect_sorted_rows(scored_df, "score", "predicted") == [(0.5, 0)]
    assert (
        collect_sorted_rows(score_toxicity(make_documents_df(spark, []), model)) == []
    )


def test_job_detects_held_out_toxic_documents(spark, tables):
    data_dir = tables("sf0.1")
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pydict()
    label_by_id = dict(zip(labels["doc_id"], labels["toxic"]))
    scored_rows = queries.toxicity_scores(spark, data_dir).collect()
    assert (
        len(scored_rows) == pq.read_metadata(f"{data_dir}/documents.parquet").num_rows
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored_rows
    )
    assert all(
        row.predicted == (row.score >= 0.7) and 0 <= row.score <= 1
        for row in scored_rows
    )
    clean_predictions, toxic_predictions = (
        [
            row.predicted
            for row in scored_rows
            if row.held_out and label_by_id.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert np.mean(toxic_predictions) >= 0.85 and np.mean(clean_predictions) <= 0.01
