"""Tests for substring deduplication against a brute-force index of all word windows."""

import random

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from gaugeflow.llm import automaton, queries
from gaugeflow.llm.substrings import remove_repeated_spans
from gaugeflow.llm.window_index import SEGMENT_WINDOWS, find_candidate_matches
from tests.helpers import assert_rows, collect_sorted_rows, setting
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    split_words,
)

PASSAGE = generate_text("passage", 60)
LONG_TEXT = generate_text("long", 6000)
CORPUS = [
    *enumerate(EDGE_CASE_TEXTS * 2),
    (-5, f"{generate_text(1, 120)} {PASSAGE}"),
    *(
        (
            100 + n,
            f"{generate_text(f'a{n}', 7 * n)}\n{PASSAGE}\t{generate_text(f'b{n}', n)}",
        )
        for n in range(40)
    ),
    (20, " ".join(PASSAGE.split()[:12])),
    (21, " ".join(PASSAGE.split()[:13])),
    (22, PASSAGE.upper()),
    (23, f"{generate_text(2, 30)} " * 3),
    (24, LONG_TEXT),
    (25, f"shifted {replace_random_words(LONG_TEXT, 3, 200)}"),
    (26, "la " * 700),
    (27, "la " * 400),
    (28, generate_text(4, 400, vocabulary=2)),
    (29, generate_text(5, 400, vocabulary=2)),
    *[(30, generate_text(6, 20))] * 2,
    (30, f"{generate_text(7, 300)} {PASSAGE}"),
    (31, generate_text(6, 20)),
    (None, PASSAGE),
    (None, generate_text(8, 20)),
    (32, generate_text(8, 20)),
]


def get_word_windows(text, width):
    words = split_words(text)
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def get_first_doc_by_window(rows, width):
    sorted_rows = sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    )
    return {
        window: doc_id
        for doc_id, text in sorted_rows
        for window in get_word_windows(text, width)
    }


def expected_removals(rows, width):
    first_doc_by_window = get_first_doc_by_window(rows, width)
    for doc_id, text in rows:
        removed_positions = {
            start + offset
            for start, window in enumerate(get_word_windows(text, width))
            if doc_id is not None and first_doc_by_window[window] < doc_id
            for offset in range(width)
        }
        remaining_words = [
            word
            for position, word in enumerate(split_words(text))
            if position not in removed_positions
        ]
        yield doc_id, text, len(split_words(text)), len(removed_positions), sorted(
            removed_positions
        ), remaining_words


def collect_removals(result_df):
    for row in result_df.collect():
        assert all(
            a.end < b.start for a, b in zip(row.removed_spans, row.removed_spans[1:])
        )
        assert row.n_removed or row.kept_text == row.text
        removed_positions = [
            position for span in row.removed_spans for position in range(*span)
        ]
        yield row.doc_id, row.text, row.n_words, row.n_removed, removed_positions, split_words(
            row.kept_text
        )


@given(
    st.lists(st.tuples(st.integers(-2, 3), st.text("abc", max_size=15)), max_size=5),
    st.text("abcd", max_size=20),
    st.integers(-2, 4),
)
def test_matching_statistics_use_only_earlier_documents(
    reference_docs, text, cutoff_id
):
    matcher_kwargs = automaton.build_automaton(
        (doc_id, " ".join(words).encode()) for doc_id, words in reference_docs
    )
    match_lengths = automaton.Matcher(**matcher_kwargs).matching_statistics(
        [c.encode() for c in text], cutoff_id
    )
    earlier_text = "|".join(
        words for doc_id, words in reference_docs if doc_id < cutoff_id
    )
    assert match_lengths == [
        max(size for size in range(end + 1) if text[end - size : end] in earlier_text)
        for end in range(1, len(text) + 1)
    ]


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_removes_exactly_the_words_in_repeated_windows(spark, broadcast_bytes):
    rows = random.Random(1).sample(CORPUS, len(CORPUS))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_bytes):
        docs = make_documents_df(spark, rows)
        result_df = remove_repeated_spans(docs, shard_words=1500, visitors_per_bundle=7)
        assert_rows(collect_removals(result_df), expected_removals(rows, 13))


def test_candidates_cover_all_repeats_when_bucketing_needs_multiple_shuffles(spark):
    rows = [row for row in CORPUS if row[0] is not None]
    candidates = collect_sorted_rows(
        find_candidate_matches(
            make_documents_df(spark, rows), 13, bucket_bytes=2000, fan_out_bits=3
        )
    )
    windows_by_segment = {}
    for doc_id, text in rows:
        for start, window in enumerate(get_word_windows(text, 13)):
            windows_by_segment.setdefault(
                (doc_id, start // SEGMENT_WINDOWS), set()
            ).add(window)
    first_doc_by_window = get_first_doc_by_window(rows, 13)
    assert all(source_id < doc_id for doc_id, _, source_id, _ in candidates)
    for segment, windows in windows_by_segment.items():
        candidate_windows = set().union(
            *(
                windows_by_segment[candidate[2:]]
                for candidate in candidates
                if candidate[:2] == segment
            )
        )
        assert {
            window for window in windows if first_doc_by_window[window] < segment[0]
        } <= candidate_windows


def test_preserves_whitespace_and_extra_columns(spark):
    docs = make_documents_df(spark, [(1, "a b c"), (2, " x\ta  b\nc\r\ny  z a b c ")])
    conflicting_columns = {
        name: lit(name) for name in ("spans", "shard", "text_hash", "n_words")
    }
    result_df = remove_repeated_spans(
        docs.withColumns(conflicting_columns), min_words=3
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "kept_text", "n_words", "spans", "shard", "text_hash"
    ) == [
        (1, "a b c", 3, "spans", "shard", "text_hash"),
        (2, " x\ty  z ", 9, "spans", "shard", "text_hash"),
    ]


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'")
        expected = conn.execute(queries.REPEATED_SPANS_SQL).fetchall()
    assert sum(row[2] > 0 for row in expected) > 50
    assert_rows(queries.repeated_spans(spark, corpus_dir), expected)
