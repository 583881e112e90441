"""Tests for tokenization, bin packing and round-tripping documents through packed sequences."""

import os
import random
import zlib
from collections import defaultdict
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from gaugeflow.errors import ValidationError
from gaugeflow.llm import queries
from gaugeflow.llm.bins import assign_bins, best_fit_decreasing, improve_packing
from gaugeflow.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from gaugeflow.llm.tables import read_table
from gaugeflow.llm.tokens import DEFAULT_TOKENIZER_FILE, Encoder, TokenizerFile
from tests.helpers import assert_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text, table

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "\x1c",
    "'s",
    "'",
    "a",
    "é",
    "7",
    "漢",
    "🙂",
    ".",
]
TEXTS = st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=12).map(
    "".join
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER_FILE}"
    )


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER_FILE, "word_bpe_49k.json"])
def both_encoders(request):
    path = f"{os.environ['TOKENIZER_DIR']}/{request.param}"
    return Encoder(TokenizerFile.read(path)), Tokenizer.from_file(path)


def expected_pieces(tokenizer, text, capacity):
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    boundaries = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
    for piece_index, (start, end) in enumerate(pairwise(boundaries)):
        yield piece_index, start, end - start, np.array(ids[start:end], "<u4").tobytes()


def get_bin_fill_levels(rows, capacity):
    fills = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == fills[row.sequence_id]
        fills[row.sequence_id] += row.length
    assert max(fills.values()) <= capacity
    return list(fills.values())


@settings(max_examples=300)
@given(st.lists(st.none() | TEXTS | st.text(max_size=20), min_size=1, max_size=6))
@example([*EDGE_CASE_TEXTS, " " * 40_000, "y" * 40_000, generate_text(1, 2000)])
def test_token_ids_match_reference_tokenizer(both_encoders, texts):
    encoder, reference = both_encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize(
    ("before", "fills"),
    [
        ([[7], [3]], [10]),
        ([[4, 4], [3, 3, 3], [3]], [10, 10]),
        ([[5, 4], [4, 3, 2], [2]], [10, 10]),
        ([[6], [6], [6]], [6, 6, 6]),
    ],
)
def test_moves_and_swaps_reduce_bin_count(before, fills):
    assert sorted(map(sum, improve_packing(before, 10, max_sweeps=12))) == fills


def test_local_search_uses_fewer_bins_than_best_fit():
    rng = random.Random(1)
    sizes = [rng.randint(250, 500) for _ in range(600)]
    initial_bins = best_fit_decreasing(sizes, 1024)
    lower_bound = ceil(sum(sizes) / 1024)
    assert len(
        improve_packing(initial_bins, 1024, max_sweeps=12)
    ) - lower_bound <= 0.7 * (len(initial_bins) - lower_bound)


@given(st.lists(st.integers(1, 30), min_size=1, max_size=60))
def test_every_item_is_placed_and_no_bin_overflows(sizes):
    fills = np.bincount(assign_bins(np.array(sizes), 30, 12), sizes)
    initial_fills = np.array(list(map(sum, best_fit_decreasing(sizes, 30))))
    assert 0 < fills.min() and fills.max() <= 30
    assert (
        len(fills) <= len(initial_fills)
        and fills @ fills >= initial_fills @ initial_fills
    )


def test_small_batches_pack_near_optimally():
    def brute_force_min_bins(sizes, fills=()):
        if not sizes:
            return len(fills)
        size, *rest = sizes
        options = {
            (*fills[:n], fill + size, *fills[n + 1 :]) for n, fill in enumerate(fills)
        }
        return min(
            brute_force_min_bins(rest, o)
            for o in options | {(*fills, size)}
            if max(o) <= 100
        )

    rng = random.Random(2)
    batches = [[rng.randint(18, 55) for _ in range(8)] for _ in range(150)]
    optimal_counts = np.array(list(map(brute_force_min_bins, batches)))
    search_counts = np.array(
        [assign_bins(np.array(batch), 100, 12).max() + 1 for batch in batches]
    )
    greedy_counts = np.array(
        [len(best_fit_decreasing(batch, 100)) for batch in batches]
    )
    assert (optimal_counts <= search_counts).all() and (
        search_counts <= optimal_counts + 1
    ).all()
    assert (
        (search_counts == optimal_counts).mean()
        >= 0.98
        > (greedy_counts == optimal_counts).mean()
    )


def test_documents_round_trip_through_sequences(spark, tokenizer):
    boundary_texts = [" a" * (n_tokens - 1) for n_tokens in (15, 16, 17, 32, 33)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *boundary_texts]),
        (None, "no id"),
        *[(99, "again and again")] * 40,
    ]
    pieces_df = tokenize_and_chunk(
        make_documents_df(spark, rows).withColumn("ids", lit(1)), capacity=16
    )
    conflicting_columns = dict.fromkeys(["offset", "row", "lot"], lit("?"))
    packed_df = pack_pieces(
        pieces_df.withColumns(conflicting_columns), capacity=16, pieces_per_lot=20
    )
    expected = [
        (doc_id, *piece)
        for doc_id, text in rows
        for piece in expected_pieces(tokenizer, text, 16)
    ]
    assert_rows(packed_df.select(*pieces_df.columns), expected)
    get_bin_fill_levels(packed_df.collect(), 16)
    unpacked = [
        (doc_id, bytes(row.ids[4 * start : 4 * end]))
        for row in assemble_sequences(packed_df).collect()
        for doc_id, (start, end) in zip(row.doc_ids, pairwise([*row.offsets, 16]))
    ]
    assert_rows(unpacked, [(piece[0], piece[-1]) for piece in expected])


def test_packing_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_pieces(tokenize_and_chunk(make_documents_df(spark, []))).collect() == []
    with pytest.raises(ValidationError, match="3 pieces"):
        pack_pieces(table(spark, "length long", zip([None, 0, 1, 1024, 1025])))


def test_job_packs_all_tokens_with_minimal_padding(spark, corpus_dir, tokenizer):
    expected = [
        (doc_id, *metadata, zlib.crc32(ids))
        for doc_id, text in collect_sorted_rows(
            read_table(spark, corpus_dir, "documents"), "doc_id", "text"
        )
        for *metadata, ids in expected_pieces(tokenizer, text, 1024)
    ]
    packed_rows = queries.packed_pieces(spark, corpus_dir).collect()
    assert_rows([row[:5] for row in packed_rows], expected)
    fills = get_bin_fill_levels(packed_rows, 1024)
    assert len(fills) <= 1.01 * sum(fills) / 1024
