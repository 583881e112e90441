"""Tests for language identification: subwords, held-out accuracy, calibration and rejection."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from gaugeflow.llm import language, queries
from gaugeflow.llm.language import fit_language_model, identify_language
from gaugeflow.llm.subwords import (
    BUCKET_BITS,
    SubwordModel,
    Subwords,
    fit_subword_model,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import table

SCHEMA = "doc_id long, text string, lang string"
# Three synthetic languages with overlapping syllables.
SYLLABLES = {"aa": "ka ta mi so lu", "bb": "ka ta ré nou lu", "cc": "sch ung mi so lu"}


def generate_language_text(lang, seed, num_words):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def test_subwords_ignore_case_and_respect_word_boundaries():
    subwords = Subwords(
        pa.array(["Ab", "ab!", "ab cd", "cd, 12 ab", "123 ...", None, "ab " * 500])
    )
    examples = subwords.examples().to_pylist()
    assert subwords.counts().tolist() == [8, 8, 16, 16, 0, 0, 4000]
    assert examples[0] == examples[1] and sorted(examples[2]) == sorted(examples[3])
    assert examples[6] == examples[0] * 500


def test_scores_match_softmax_of_mean_subword_embeddings():
    def hash_to_bucket(ngram):
        rolling_hash = 0
        for character in ngram:
            rolling_hash = (
                (rolling_hash + 1 + ord(character) * (character != " "))
                * 2654435761
                % 2**32
            )
        return (rolling_hash >> 32 - BUCKET_BITS) + 1

    rng = np.random.default_rng(1)
    texts = ["a", "Ré, nou-nou 42 漢字!", generate_language_text("cc", 1, 9000)]
    embeddings = np.vstack([np.zeros(3), rng.normal(size=(2**BUCKET_BITS, 3))])
    model = SubwordModel(("x", "y"), embeddings, rng.normal(size=(3, 2)))
    expected = []
    for text in texts:
        words = [f" {word} " for word in re.findall(r"[^\W\d]+", text.lower())]
        ngrams = [
            w[i : i + n]
            for w in words
            for n in (1, 2, 3, 4)
            for i in range(len(w) - n + 1)
        ]
        exp_logits = np.exp(
            embeddings[
                [hash_to_bucket(ngram) for ngram in ngrams if ngram != " "]
            ].mean(0)
            @ model.output
        )
        expected.append(exp_logits / exp_logits.sum())
    subwords = Subwords(pa.array(texts))
    assert np.allclose(model.probabilities(subwords, subwords.counts()), expected)


def test_scores_are_calibrated_on_short_ambiguous_texts():
    langs = list(SYLLABLES) * 700
    texts = pa.array(
        [generate_language_text(lang, n, 1 + n % 4) for n, lang in enumerate(langs)]
    )
    examples = [
        np.array(example) for example in Subwords(texts[:900]).examples().to_pylist()
    ]
    model = fit_subword_model(examples, langs[:900])
    held_out = Subwords(texts[900:])
    probs = model.probabilities(held_out, held_out.counts())
    is_correct = np.array(model.classes)[probs.argmax(1)] == langs[900:]
    score = probs.max(1)
    assert score.mean() == pytest.approx(is_correct.mean(), abs=0.04)
    assert is_correct[score >= 0.9].mean() > 0.9 > 0.7 > is_correct[score < 0.6].mean()
    assert np.allclose(
        model.narrowed().probabilities(held_out, held_out.counts()), probs, atol=1e-4
    )


def test_edge_case_rows_are_classified_using_full_text(spark):
    training_rows = [
        (n, generate_language_text(lang, n, 30), lang)
        for n, lang in enumerate(list(SYLLABLES) * 10)
    ]
    invalid_rows = [(None, None, "zz"), (50, "123", "zz"), (51, "kata", None)]
    model = fit_language_model(
        table(spark, SCHEMA, [*training_rows, *invalid_rows, training_rows[0]])
    )
    mixed_language_text = f"{generate_language_text('aa', 1, 20_000)} {generate_language_text('cc', 1, 80_000)}"
    texts = [
        None,
        "",
        "12 + 3 ²",
        *[generate_language_text("bb", 99, 40).upper()] * 2,
        mixed_language_text,
        "Привет, мир",
    ]
    docs_df = table(spark, SCHEMA, [(n, text, "aa") for n, text in enumerate(texts)])
    predictions = identify_language(docs_df.withColumn("score", lit("?")), model)
    predictions = predictions.orderBy("doc_id").collect()
    assert model.classes == ("aa", "bb", "cc")
    assert [row.lang_pred for row in predictions[:6]] == ["und"] * 3 + [
        "bb",
        "bb",
        "cc",
    ]
    assert [row.rejected for row in predictions] == [True] * 3 + [False] * 3 + [True]
    assert predictions[0].score == 0 and predictions[3].score == predictions[4].score
    assert predictions[6].lang_pred in model.classes


def test_training_covers_every_subword_of_long_text(spark, monkeypatch):
    monkeypatch.setattr(language, "SHARD_SUBWORDS", 60_000)
    # Two synthetic languages, each consisting of one long text with no repeated words.
    words = [chr(0x4E00 + n) * 2 for n in range(1000)]
    texts = {"aa": " ".join(words[:500]), "bb": " ".join(words[500:])}
    training_rows = [(n, texts[lang], lang) for n, lang in enumerate(list(texts) * 20)]
    model = fit_language_model(table(spark, SCHEMA, training_rows))
    subwords = Subwords(pa.array(words))
    assert model.embeddings[subwords.examples().values.to_numpy()].any(axis=1).all()
    predictions = model.probabilities(subwords, subwords.counts()).argmax(axis=1)
    assert (predictions == np.arange(1000) // 500).mean() > 0.98


def test_model_without_training_data_rejects_all_documents(spark):
    empty_df = table(spark, SCHEMA, [])
    model = fit_language_model(empty_df)
    assert identify_language(empty_df, model).collect() == []
    predictions_df = identify_language(table(spark, SCHEMA, [(1, "kata", None)]), model)
    assert collect_sorted_rows(predictions_df, "lang_pred", "score", "rejected") == [
        ("und", 0, True)
    ]


def test_job_is_accurate_on_held_out_documents(spark, corpus_dir):
    labels_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    predictions = (
        queries.document_languages(spark, corpus_dir)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == labels_df.count() and len(held_out) > len(predictions) / 5
    )
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() >= 0.99 and held_out.rejected.mean() <= 0.01
