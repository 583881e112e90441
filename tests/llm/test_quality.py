"""Tests for document statistics, boosted trees and positive-unlabelled (PU) learning."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from gaugeflow.llm import queries
from gaugeflow.llm.boosting import fit_forest
from gaugeflow.llm.examples import sample_labelled_features
from gaugeflow.llm.positive_unlabelled import fit_positive_unlabelled, non_negative_risk
from gaugeflow.llm.quality_classifier import fit_quality_classifier, score_quality
from gaugeflow.llm.quality_rules import apply_quality_rules, fit_quality_trees
from gaugeflow.llm.sampling import held_out
from gaugeflow.llm.tables import read_table
from gaugeflow.llm.text_statistics import compute_text_counts
from tests.helpers import assert_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    table,
    split_words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LABELS_SCHEMA = "doc_id long, quality int"


def counts_of(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def corrupt_text(text):
    """Insert symbols between words to create synthetic low-quality text."""
    return text.replace(" ", "### ")


@pytest.fixture
def docs(spark):
    texts = [generate_text(n, 60 + n) for n in range(200)]
    return make_documents_df(
        spark,
        [(n, text if n % 5 else corrupt_text(text)) for n, text in enumerate(texts)],
    )


@given(st.lists(st.none() | st.text("aé#  \n\r", max_size=60), min_size=1, max_size=5))
@example(
    [
        *EDGE_CASE_TEXTS,
        "a b c\na b c\n\n \n \na b c\r\nb c",
        "a a a a",
        "a b",
        "c a b c",
    ]
)
def test_text_counts_match_reference(texts):
    counts = compute_text_counts(pa.array(texts, pa.string()))
    assert list(zip(*(counts[name] for name in COUNT_COLUMNS))) == list(
        map(counts_of, texts)
    )


def test_trees_learn_interaction_and_respect_monotonic_constraints():
    rng = np.random.default_rng(1)
    features = rng.uniform(size=(3000, 3))
    margins = (
        features[:, 0]
        - features[:, 1]
        + 0.4 * np.sign(np.abs(features[:, 2] - 0.5) - 0.25)
    )
    labels = margins + 0.2 * rng.standard_normal(3000) > 0
    constrained = fit_forest(features[:2000], labels[:2000], np.array([1, -1, 0]))
    unconstrained = fit_forest(features[:2000], labels[:2000], np.zeros(3, int))
    assert (
        (constrained.probabilities(features[2000:]) > 0.5) == (margins[2000:] > 0)
    ).mean() > 0.93
    for delta in np.array([[0.03, 0, 0], [0, -0.03, 0]]):
        assert (
            constrained.probabilities(features + delta)
            >= constrained.probabilities(features)
        ).all()
        assert (
            unconstrained.probabilities(features + delta)
            < unconstrained.probabilities(features)
        ).any()


@pytest.mark.parametrize("prior", [0.3, 0.85])
def test_pu_learning_recovers_prior_and_classes(prior):
    rng = np.random.default_rng(2)
    is_positive = rng.uniform(size=6000) < prior
    unlabelled = rng.standard_normal((6000, 4))
    unlabelled[~is_positive, rng.integers(2, size=(~is_positive).sum())] += 7
    model = fit_positive_unlabelled(rng.standard_normal((1500, 4)), unlabelled[:4000])
    assert model.prior == pytest.approx(prior, abs=0.04)
    assert (
        (model.probabilities(unlabelled[4000:]) >= 0.7) == is_positive[4000:]
    ).mean() > 0.98


def test_quality_rules_apply_base_thresholds_and_tree_predictions(spark, docs):
    labels = [
        *((n, int(n % 5 > 0)) for n in range(100)),
        (1, 1),
        (2, None),
        (None, 0),
        (3, 7),
    ]
    trees = fit_quality_trees(docs, table(spark, LABELS_SCHEMA, labels))
    repeated_text = f"{generate_text('twice', 25)} " * 2
    cases = [
        *((text, True, False) for text in EDGE_CASE_TEXTS),
        (generate_text(1, 49), True, False),
        *[(generate_text(1, 50), False, True)] * 2,
        (repeated_text + generate_text(2, 50), False, True),
        (repeated_text + generate_text(2, 49), True, False),
        (corrupt_text(generate_text(3, 90)), False, False),
        (generate_text(4, 200_000), False, True),
    ]
    cases_df = make_documents_df(
        spark, [(None, text) for text, *_ in cases]
    ).withColumn("kept", lit("?"))
    assert_rows(
        apply_quality_rules(cases_df, trees).select(
            *COUNT_COLUMNS, "base_failed", "kept"
        ),
        [(*counts_of(text), *expected_flags) for text, *expected_flags in cases],
    )


@pytest.mark.parametrize("max_rows", [400, 1500, 12_000])
def test_tree_score_stays_calibrated_after_downsampling(spark, max_rows):
    identical_docs = spark.range(3500).select(
        col("id").alias("doc_id"), lit(generate_text(1, 60)).alias("text")
    )
    labels = identical_docs.select(
        "doc_id", (col("doc_id") % 7 > 0).cast("int").alias("quality")
    )
    trees = fit_quality_trees(identical_docs, labels, max_rows=max_rows)
    scored_row = apply_quality_rules(identical_docs.limit(1), trees).first()
    assert scored_row.tree_score == pytest.approx(6 / 7, abs=0.03)


def test_classifier_scores_edge_case_rows(spark, docs):
    trusted_df = table(
        spark, "doc_id long", [(None,), (1,), *((n,) for n in range(200) if n % 5 > 2)]
    )
    model = fit_quality_classifier(docs.withColumn("label", lit(3)), trusted_df)
    scored_df = score_quality(docs.withColumn("score", lit("?")), model)
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == [
        (n, int(n % 5 > 0)) for n in range(200)
    ]
    edge_case_df = make_documents_df(
        spark, enumerate([*EDGE_CASE_TEXTS, generate_text(1, 200_000)] * 2)
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_quality(edge_case_df, model), "doc_id", "score"
        )
    ]
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert scores[: len(scores) // 2] == scores[len(scores) // 2 :]


def test_prior_uses_every_document_in_large_corpus(spark):
    clean_text = generate_text(1, 20)
    text = when(col("id") % 3 > 0, clean_text).otherwise(corrupt_text(clean_text))
    corpus_df = spark.range(30_001).select(
        col("id").alias("doc_id"), text.alias("text")
    )
    model = fit_quality_classifier(corpus_df, corpus_df.filter("doc_id % 30 = 1"))
    assert model.prior == pytest.approx(20_000 / 30_001, abs=1e-12)


def test_sharded_training_matches_single_shard(spark, docs):
    trusted_df = docs.filter("doc_id % 5 > 2")
    unsharded = fit_quality_classifier(docs, trusted_df)
    sharded = fit_quality_classifier(docs.repartition(3), trusted_df, shard_rows=50)
    assert (
        sharded.prior == pytest.approx(unsharded.prior, abs=0.03)
        and unsharded.prior < 0.9
    )
    assert (
        np.allclose(sharded.usual.scale, unsharded.usual.scale)
        and unsharded.weights[1:].any()
    )
    predictions = (
        score_quality(docs, m).select("doc_id", "predicted")
        for m in (unsharded, sharded)
    )
    assert_rows(*predictions)


@pytest.mark.parametrize(("prior", "overfitted"), [(0.2, False), (0.99, True)])
def test_risk_and_gradient_match_reference(prior, overfitted):
    rng = np.random.default_rng(3)
    positives = rng.normal(1, 1, (30, 3))
    unlabelled = rng.normal(0, 1, (50, 3))
    weights = np.array([0.5, 1.0, 0.2])

    def compute_risks(weights):
        def sigmoid_loss(rows, label):
            return sum(
                1 / (1 + math.exp(label * (row @ weights))) for row in rows
            ) / len(rows)

        return np.array(
            [
                prior * sigmoid_loss(positives, 1),
                sigmoid_loss(unlabelled, -1) - prior * sigmoid_loss(positives, -1),
            ]
        )

    positive_risk, negative_risk = compute_risks(weights)
    numerical_grads = (
        np.array(
            [
                compute_risks(weights + h) - compute_risks(weights - h)
                for h in 1e-6 * np.eye(3)
            ]
        )
        / 2e-6
    )
    risk, gradient = non_negative_risk(positives, unlabelled, prior, weights)
    assert (negative_risk < 0) == overfitted and risk == pytest.approx(
        positive_risk + max(negative_risk, 0)
    )
    assert gradient == pytest.approx(
        -numerical_grads[:, 1] if overfitted else numerical_grads.sum(axis=1), abs=1e-8
    )


def test_unmatched_labels_do_not_count_toward_sample_limit(spark, docs):
    labels = spark.range(300_000).selectExpr(
        "id AS doc_id", "int(id % 5 > 0) AS quality"
    )
    _, sampled_labels, _ = sample_labelled_features(docs, labels, max_rows=400)
    assert np.bincount(sampled_labels).tolist() == [40, 160]


def test_vectorized_scoring_matches_recursive_tree_traversal():
    features = np.random.default_rng(4).integers(5, size=(300, 3)).astype(float)
    forest = fit_forest(
        features, features @ [1, -1, 0.5] > 1, np.array([1, 0, 0]), trees=8
    )

    def traverse(node, row):
        if forest.left[node] == node:
            return forest.value[node]
        goes_left = row[forest.feature[node]] <= forest.threshold[node]
        return traverse(forest.left[node] if goes_left else forest.left[node] + 1, row)

    rows = np.vstack([features, features + 0.5])
    margins = [
        forest.base + sum(traverse(root, row) for root in forest.roots) for row in rows
    ]
    assert forest.probabilities(rows) == pytest.approx(
        [1 / (1 + math.exp(-m)) for m in margins]
    )


def test_empty_inputs_yield_neutral_models_and_empty_results(spark):
    empty_df = make_documents_df(spark, [])
    labels = table(spark, LABELS_SCHEMA, [])
    trees = fit_quality_trees(empty_df, labels)
    model = fit_quality_classifier(empty_df, labels)
    for rows, expected in (
        ([], []),
        ([(1, generate_text(1, 60))], [(0.5, True, 0.5, 0)]),
    ):
        scored_df = score_quality(
            apply_quality_rules(make_documents_df(spark, rows), trees), model
        )
        assert (
            collect_sorted_rows(scored_df, "tree_score", "kept", "score", "predicted")
            == expected
        )


def test_jobs_are_accurate_on_held_out_documents(spark, corpus_dir):
    held_out_df = read_table(spark, corpus_dir, "labels").filter(held_out())
    labels = dict(collect_sorted_rows(held_out_df, "doc_id", "quality"))
    texts = dict(
        collect_sorted_rows(
            read_table(spark, corpus_dir, "documents"), "doc_id", "text"
        )
    )
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, corpus_dir).collect()
    }
    rule_results = {
        row.doc_id: row for row in queries.quality_verdicts(spark, corpus_dir).collect()
    }
    assert scores.keys() == rule_results.keys() == texts.keys()
    assert all(scores[doc_id].held_out for doc_id in labels)
    assert (
        np.mean([scores[doc_id].predicted == label for doc_id, label in labels.items()])
        >= 0.97
    )
    eligible_labels = {
        doc_id: label
        for doc_id, label in labels.items()
        if not rule_results[doc_id].base_failed
    }
    assert (
        np.mean(
            [
                rule_results[doc_id].kept == label
                for doc_id, label in eligible_labels.items()
            ]
        )
        >= 0.97
    )
    for doc_id, text in texts.items():
        assert tuple(rule_results[doc_id][name] for name in COUNT_COLUMNS) == counts_of(
            text
        )
