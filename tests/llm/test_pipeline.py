"""End-to-end pipeline tests on a synthetic corpus with injected duplicates and edge-case rows."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from gaugeflow.errors import ValidationError
from gaugeflow.llm import stages
from gaugeflow.llm.language import fit_language_model
from gaugeflow.llm.tables import SCHEMAS
from gaugeflow.llm.tokens import TokenizerFile
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import replace_random_words, generate_text, table

PASSAGE = generate_text("passage", 60)
CLEAN_DOCS = {n: generate_text(n, 200) for n in range(30)}
PLANTED_DOCS = {
    40: CLEAN_DOCS[1],
    41: replace_random_words(CLEAN_DOCS[2], 1, 2),
    42: f"{generate_text(42, 100)} {PASSAGE}",
    43: f"{PASSAGE}\n{generate_text(43, 100)}",
    44: PASSAGE,
    50: None,
    51: "",
    52: "1234 5678",
}


def test_each_stage_produces_expected_output(spark, tmp_path):
    texts = [
        *(CLEAN_DOCS | PLANTED_DOCS).items(),
        (3, CLEAN_DOCS[3]),
        (None, generate_text("no id", 200)),
    ]
    rows = [(n, text, "en", "ab"[(n or 0) % 2], len(text or "")) for n, text in texts]
    conflicting_columns = dict.fromkeys(
        ["row", "kept", "score", "n_words", "copies"], lit("mine")
    )
    docs = table(spark, SCHEMAS["documents"], rows).withColumns(conflicting_columns)
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], "").write.parquet(str(tmp_path / name))
        results.append(spark.read.parquet(str(tmp_path / name)))
    for result_df in results[1:-1]:
        assert result_df.dtypes == docs.dtypes and set(
            collect_sorted_rows(result_df, *conflicting_columns)
        ) == {("mine",) * 5}
    _, language_filtered, deduplicated, trimmed, mixed, packed = (
        result_df.collect() for result_df in results
    )

    def count_ids(rows):
        return Counter(row.doc_id for row in rows)

    assert count_ids(language_filtered) == Counter(
        [*CLEAN_DOCS, 3, None, 40, 41, 42, 43, 44]
    )
    assert count_ids(deduplicated) == Counter([*CLEAN_DOCS, None, 42, 43, 44])
    expected = CLEAN_DOCS | {
        None: generate_text("no id", 200),
        42: PLANTED_DOCS[42],
        43: generate_text(43, 100),
    }
    assert {row.doc_id: row.text for row in trimmed} == expected
    assert all(row.n_chars == len(row.text) for row in trimmed)
    words_a, words_b = (
        sum(len(row.text.split()) for row in mixed if row.source == name)
        for name in "ab"
    )
    assert abs(words_b - 2 * words_a) <= 300 and set(mixed) <= set(trimmed)
    assert count_ids(row for row in packed if row.piece == 0) == count_ids(mixed)


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    table(spark, SCHEMAS["documents"], []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.collect() == [] and {"doc_id", "ids", "sequence_id"} <= set(
        packed_df.columns
    )


def test_upsampled_long_document_yields_complete_numbered_copies(spark, tmp_path):
    texts = CLEAN_DOCS | {
        40: CLEAN_DOCS[1],
        60: generate_text(60, 30_000),
        61: generate_text(61, 110_000),
    }
    texts[62] = texts[60]
    rows = [
        (n, text, "en", "b" if n in (60, 62) else "a", len(text))
        for n, text in texts.items()
    ]
    table(spark, SCHEMAS["documents"], rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    tokens_by_copy = defaultdict(list)
    for row in corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect():
        tokens_by_copy[row.doc_id, row.copy] += np.frombuffer(row.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_str(TokenizerFile.read().definition)
    assert all(
        tokenizer.decode(token_ids[:-1]) == texts[n]
        for (n, _), token_ids in tokens_by_copy.items()
    )
    assert sorted(key for key in tokens_by_copy if key[0] in (40, 60, 62)) == [
        (60, 0),
        (60, 1),
        (60, 2),
    ]


def test_language_filter_requires_model_for_unlabelled_corpus(spark):
    docs = table(
        spark, SCHEMAS["documents"], [(1, "some words", None), (2, "123", None)]
    )
    with pytest.raises(ValidationError, match="language"):
        stages.keep_known_languages(spark, docs, "")
    model = fit_language_model(docs.withColumn("lang", lit("en")))
    assert collect_sorted_rows(
        stages.keep_known_languages(spark, docs, "", model=model), "doc_id"
    ) == [(1,)]


def test_source_mixing_is_independent_of_tied_row_order(spark):
    tied_rows = [(1, "same text", lang, "a", 9) for lang in ("de", "en", "fr")]
    input_dfs = (
        table(spark, SCHEMAS["documents"], rows).coalesce(1)
        for rows in (tied_rows, tied_rows[::-1])
    )
    forward_result, reversed_result = (
        collect_sorted_rows(stages.mix_sources(spark, docs, "")) for docs in input_dfs
    )
    assert forward_result == reversed_result and len(forward_result) == 3
