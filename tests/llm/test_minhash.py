"""Tests for MinHash near-duplicate clusters against a brute-force pairwise comparison."""

import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from gaugeflow.llm import queries, ragged
from gaugeflow.llm.minhash import HOT_LIST_THRESHOLD, find_near_duplicates
from gaugeflow.llm.shingles import SimilarityRule, sketch
from gaugeflow.llm.tables import read_table
from tests.helpers import assert_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    smallest_reachable,
    split_words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text, shingle_size):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def expected_groups(rows, shingle_size):
    shingle_sets = [(doc_id, get_shingles(text, shingle_size)) for doc_id, text in rows]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingle_sets, 2)
        if None not in (a, b)
        and 10 * min(len(left), len(right)) >= 8 * max(len(left), len(right)) > 0
        and 10 * (overlap := len(left & right))
        >= 8 * (len(left) + len(right) - overlap)
    ]
    components = smallest_reachable([doc_id for doc_id, _ in rows], edges)
    return [
        (doc_id, len(shingles), components[doc_id], components[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def test_handles_edge_case_rows_threshold_ties_and_transitive_matches(spark):
    threshold_words = generate_text("limit", 104).split()
    chain_words = generate_text("story", 400).split()
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (20, "ONE"),
        (21, "école école ecole 漢字 🙂🙂"),
        (30, " ".join(threshold_words)),
        (31, " ".join(threshold_words[:84])),
        (32, " ".join(threshold_words[21:])),
        *((60 - n, " ".join(chain_words[10 * n : 10 * n + 110])) for n in range(20)),
        *[(70, generate_text(1, 50))] * 2,
        (70, generate_text(2, 50)),
        (-1, generate_text(2, 50)),
        (None, generate_text(2, 50)),
        (80, generate_text(3, 30_000)),
        (81, replace_random_words(generate_text(3, 30_000), 1, 300)),
    ]
    conflicting_columns = dict.fromkeys(
        ["node", "token", "signature", "component_id", "kept"], lit("?")
    )
    expected = expected_groups(rows, 5)
    assert {(31, 80, 30, False), (32, 79, 32, True), (60, 106, 41, False)} <= set(
        expected
    )
    assert_rows(
        find_near_duplicates(
            make_documents_df(spark, rows).withColumns(conflicting_columns)
        ),
        expected,
    )


def test_hot_posting_lists_preserve_all_matches(spark, without_broadcasts):
    base_text = generate_text("family", 200)
    template = generate_text("template", 150)
    texts = [
        *(
            replace_random_words(base_text, n, 1 + n % 25)
            for n in range(8 * HOT_LIST_THRESHOLD)
        ),
        *(
            f"{template} {generate_text(f'end{n}', 12 + n % 30)}"
            for n in range(5 * HOT_LIST_THRESHOLD)
        ),
        *[base_text] * 30,
    ]
    rows = [(index * 7919 % 1009, text) for index, text in enumerate(texts)]
    expected = expected_groups(rows, 2)
    assert 20 < sum(row[3] for row in expected) < len(rows) / 2
    assert_rows(
        find_near_duplicates(
            make_documents_df(spark, rows), SimilarityRule(2), tile_side=10
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_signature_collisions_are_binomial_in_jaccard_similarity():
    texts = [
        " ".join(generate_text(n, 100).split()[word_slice])
        for n in range(400)
        for word_slice in np.s_[:90, 10:]
    ]
    rule = SimilarityRule(shingle_words=1)
    signatures = ragged.to_matrix(sketch(pa.array(texts), rule)["signature"])
    collisions = (signatures[0::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.8, abs=1)
    assert collisions.var() == pytest.approx(128 * 0.8 * 0.2, rel=0.25)
    assert collisions.min() >= rule.min_collisions == 82


def test_job_matches_brute_force_comparison(spark, corpus_dir):
    rows = collect_sorted_rows(
        read_table(spark, corpus_dir, "documents"), "doc_id", "text"
    )
    assert_rows(
        queries.near_duplicate_texts(spark, corpus_dir), expected_groups(rows, 2)
    )
