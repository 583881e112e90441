"""Tests for BM25 ranking against an exact-integer Python reference and a SQL reference."""

import math
import re
import string
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gaugeflow.errors import ValidationError
from gaugeflow.llm import impact_tiles, queries
from gaugeflow.llm.search import Bm25, rank_documents
from gaugeflow.llm.terms import Terms
from tests.helpers import assert_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text, table

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def extract_terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def expected_bm25_ranking(docs, items, top_k=10, k1_tenths=8, b_percent=90):
    docs = [
        (i, Counter(extract_terms(text)))
        for i, text in docs
        if i is not None and extract_terms(text)
    ]
    total_terms = sum(counts.total() for _, counts in docs)
    doc_freqs = Counter(term for _, counts in docs for term in counts)
    query_terms = defaultdict(set)
    for item_id, text in items:
        if item_id is not None:
            query_terms[item_id].update(extract_terms(text))

    def score(terms, counts):
        norm = 100 - b_percent + b_percent * counts.total() * len(docs) // total_terms
        return sum(
            math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k1_tenths * norm))
            for term in terms & counts.keys()
        )

    return [
        (item_id, rank, doc_id, -neg_score)
        for item_id, terms in query_terms.items()
        for rank, (neg_score, doc_id) in enumerate(
            sorted((-score(terms, c), i) for i, c in docs), 1
        )
        if neg_score and rank <= top_k
    ]


def make_items_df(spark, rows):
    return table(spark, "item_id long, text string", rows)


@given(st.lists(st.none() | st.text("aZ09 _-\x00\x7f@[`{/:É漢🙂\n")))
def test_terms_match_reference_regex(texts):
    terms = Terms(pa.array(texts, pa.string()))
    assert terms.counts.tolist() == [len(extract_terms(text)) for text in texts]
    assert terms.spellings().to_pylist() == [
        t.encode() for text in texts for t in extract_terms(text)
    ]


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=40),
    st.integers(1, 6),
    st.randoms(),
)
def test_top_k_breaks_ties_by_id_for_any_tile_width(scores, top_k, rng):
    ids = np.array(rng.sample(range(-50, 50), len(scores)))
    accumulator = impact_tiles.TopKAccumulator(1, top_k)
    width = rng.randint(1, len(scores))
    for start in range(0, len(scores), width):
        tile = slice(start, start + width)
        accumulator.admit(slice(0, 1), np.array([scores[tile]]), ids[tile])
    expected = sorted((-score, i) for score, i in zip(scores, ids) if score)[:top_k]
    assert [
        (-score, i)
        for score, i in zip(accumulator.scores[0], accumulator.ids[0])
        if score
    ] == expected


def test_sums_stay_exact_beyond_double_precision():
    size, weight, impact = 3000, 2**24 + 1, 2**24 + 3
    terms = np.arange(size)
    (item_tile,) = impact_tiles.build_item_tiles(
        terms, np.array([0, size]), np.full(size, weight), impact
    )
    doc_tile = impact_tiles.DocumentTile(terms, np.full(size, impact), np.array([size]))
    assert all(len(block.terms) * weight * impact < 2**53 for block in item_tile.strips)
    assert doc_tile.scores(item_tile).tolist() == [[size * weight * impact]]
    with pytest.raises(OverflowError):
        impact_tiles.max_term_block_width(2**30, 2**30)


def test_length_norms_do_not_overflow_on_large_corpus():
    norms = Bm25().length_norms(np.array([10**8]), documents=10**11, terms=10**14)
    assert norms.tolist() == [10 + 90 * 10**5]


@pytest.mark.parametrize("wave_bytes", [10_000_000, 25_000])
def test_ranking_is_exact_across_tiles_and_batches(spark, wave_bytes):
    docs = [(i, generate_text(i, 5 + i % 60, vocabulary=3000)) for i in range(1500)]
    docs += [(-i, "w1 w2 Tied") for i in range(1, 700)] + [
        (9999, generate_text(0, 200_000, 5000))
    ]
    items = [(i, generate_text(-i, 12, vocabulary=3500)) for i in range(200)]
    items += [(500, "tied"), (501, generate_text(7, 4000, vocabulary=3500))]
    corpus_df = make_documents_df(spark, docs).repartition(2)
    ranked_df = rank_documents(
        corpus_df, make_items_df(spark, items), wave_bytes=wave_bytes
    )
    assert_rows(ranked_df, expected_bm25_ranking(docs, items))


def test_ranking_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "one"),
        (20, "One, two; ONE_two"),
    ]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "two"),
        (3, "two"),
        (None, "one"),
        (9, "unheard"),
    ]
    conflicting_columns = {
        name: "'kept out'"
        for name in ("score", "rank", "terms", "length", "lane", "size")
    }
    input_dfs = [
        df.selectExpr(
            "*", *(f"{value} AS {name}" for name, value in conflicting_columns.items())
        )
        for df in (make_documents_df(spark, docs), make_items_df(spark, items))
    ]
    ranked_df = rank_documents(*input_dfs, top=3, scoring=Bm25(12, 75))
    assert ranked_df.dtypes[1] == ("rank", "int")
    assert_rows(ranked_df, expected_bm25_ranking(docs, items, 3, 12, 75))


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, "")], [(1, "")])]
)
def test_empty_input_returns_empty_ranking(spark, docs, items):
    assert (
        collect_sorted_rows(
            rank_documents(make_documents_df(spark, docs), make_items_df(spark, items))
        )
        == []
    )


def test_rejects_invalid_top_k(spark):
    with pytest.raises(ValidationError):
        rank_documents(make_documents_df(spark, []), make_items_df(spark, []), top=0)


def test_job_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
        expected = conn.execute(queries.BENCHMARK_MATCHES_SQL).fetchall()
    assert expected
    assert_rows(queries.benchmark_matches(spark, corpus_dir), expected)
