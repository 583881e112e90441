"""Tests for near-duplicate embedding clusters against a brute-force pairwise comparison."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gaugeflow.errors import ValidationError
from gaugeflow.llm import embeddings, queries
from gaugeflow.llm.binary_codes import fit_quantiser, learn_rotation
from gaugeflow.llm.embeddings import find_near_duplicate_vectors
from gaugeflow.llm.tables import read_table
from tests.helpers import INF, NAN, assert_rows, collect_sorted_rows
from tests.llm.corpus import smallest_reachable, table

SCHEMA = "vec_id long, embedding array<double>"


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def expected_groups(matrix):
    adjacency = (normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.95) & ~np.eye(
        len(matrix), dtype=bool
    )
    components = smallest_reachable(range(len(matrix)), np.argwhere(adjacency).tolist())
    return [
        (vec_id, int(adjacency[vec_id].sum()), root_id, root_id == vec_id)
        for vec_id, root_id in components.items()
    ]


def test_high_recall_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    scales = np.geomspace(1, 0.1, 48)
    anchors = rng.standard_normal((1000, 48)) * scales + 0.2
    matrix = np.concatenate(
        [anchors, anchors + 0.33 * rng.standard_normal((1000, 48)) * scales]
    )
    vectors_df = table(spark, SCHEMA, enumerate(matrix))
    actual = collect_sorted_rows(
        find_near_duplicate_vectors(vectors_df, sample_rows=500)
    )
    expected = sorted(expected_groups(matrix))
    assert 500 < sum(row[1] for row in expected) < 1900
    assert all(
        actual_row[1] <= expected_row[1]
        for actual_row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(row[1] for row in actual) >= 0.98 * sum(row[1] for row in expected)


def test_dense_cluster_pairs_are_counted_once_across_tiles_and_hash_tables(
    spark, without_broadcasts
):
    rng = np.random.default_rng(2)
    cluster = rng.standard_normal(32) + 0.05 * rng.standard_normal((90, 32))
    matrix = rng.permutation(
        [*cluster, *[cluster[0]] * 20, *rng.standard_normal((150, 32))]
    )
    result_df = find_near_duplicate_vectors(
        table(spark, SCHEMA, enumerate(matrix)), tile_side=16
    )
    assert_rows(result_df, expected_groups(matrix))


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [NAN, 1.0], [INF, 1.0]]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e200, 0.0]),
        (21, [1e-200, 1e-202]),
        (22, [1.0, 0.0, 0.0]),
        (23, [-1.0, 0.0]),
        *[(24, [0.0, 1.0])] * 2,
        (None, [0.0, 1.0]),
    ]
    vectors_df = table(spark, SCHEMA, rows).withColumns(
        {"node": lit(1), "kept": lit("no")}
    )
    assert_rows(
        find_near_duplicate_vectors(vectors_df),
        [
            *((vec_id, 0, vec_id, True) for vec_id in [*range(12), 22, 23, None]),
            (20, 1, 20, True),
            (21, 1, 20, False),
            *[(24, 1, 24, True)] * 2,
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, SCHEMA, [])).collect() == []


def test_learned_rotation_balances_bits_and_reduces_quantisation_loss():
    rng = np.random.default_rng(3)
    points = rng.standard_normal((2000, 16)) * np.geomspace(3, 0.3, 16)
    rotation = learn_rotation(points, rng)
    random_rotation = np.linalg.qr(rng.normal(size=(16, 16)))[0]
    assert np.allclose(rotation @ rotation.T, np.eye(16))
    assert (
        np.abs(points @ rotation).sum()
        > np.abs(points @ random_rotation).sum()
        > np.abs(points).sum()
    )
    assert np.ptp((points @ rotation).std(axis=0)) < 0.25 * np.ptp(points.std(axis=0))
    assert (points @ rotation > 0).mean(axis=0) == pytest.approx(0.5, abs=0.05)


@pytest.mark.parametrize("sample", [[[1.0]], [[0.6, 0.8]], [[1.0, 0.0], [-1.0, 0.0]]])
def test_quantiser_fits_on_minimal_sample(sample):
    quantiser = fit_quantiser(np.array(sample), 3, 0.95, 0.99)
    assert len(quantiser.keys(quantiser.bits(np.array(sample)))) == len(sample)


def test_unreachable_recall_raises_validation_error():
    sample = normalize_rows(np.random.default_rng(4).standard_normal((200, 32)))
    with pytest.raises(ValidationError, match="3 tables"):
        fit_quantiser(sample, 20, 0.5, 0.99, max_tables=3)


def test_pairs_are_counted_once_when_hash_tables_exceed_sketch_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(embeddings, "_BUCKET_VECTORS", 1)
    matrix = np.random.default_rng(5).standard_normal((600, 8))
    assert (
        fit_quantiser(normalize_rows(matrix), 10, 0.8, 0.995).tables * 10
        > 2 * embeddings.SKETCH_BITS
    )
    result_df = find_near_duplicate_vectors(
        table(spark, SCHEMA, enumerate(matrix)), min_cosine=0.8
    )
    link_counts = np.array(collect_sorted_rows(result_df, "vec_id", "n_links"))[:, 1]
    expected = (normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.8).sum(
        axis=1
    ) - 1
    assert (
        link_counts <= expected
    ).all() and link_counts.sum() >= 0.98 * expected.sum() > 1000


def test_job_finds_injected_duplicates_despite_oversized_vectors(
    spark, corpus_dir, tmp_path
):
    matrix = np.array(
        [
            row[1]
            for row in collect_sorted_rows(read_table(spark, corpus_dir, "embeddings"))
        ]
    )
    noise = normalize_rows(
        np.random.default_rng(6).standard_normal((200, matrix.shape[1]))
    )
    matrix = np.vstack([matrix, normalize_rows(matrix[:200]) + 0.31 * noise])
    oversized_rows = [(-1, [1.0] * 50_000), (-2, [2.0] * 50_000)]
    vectors_df = table(spark, SCHEMA, [*enumerate(matrix), *oversized_rows])
    vectors_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = collect_sorted_rows(
        queries.near_duplicate_embeddings(spark, str(tmp_path))
    )
    expected = [(-2, 1, -2, True), (-1, 1, -2, False), *sorted(expected_groups(matrix))]
    mismatches = [
        actual_row
        for actual_row, expected_row in zip(actual, expected, strict=True)
        if actual_row != expected_row
    ]
    assert sum(row[1] for row in expected) == 402
    assert len(mismatches) <= 8 and not any(row[1] for row in mismatches)
