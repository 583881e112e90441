"""Tests for word splitting, fingerprints, connected components, sampling and staging tables."""

import random
import zlib
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from gaugeflow.llm import blocks
from gaugeflow.llm.batches import map_groups
from gaugeflow.llm.groups import find_connected_components, contract_to_stars
from gaugeflow.llm.sampling import collect_balanced_sample, held_out, uniform
from gaugeflow.llm.staging import Staging
from gaugeflow.llm.words import Words
from tests.helpers import collect_sorted_rows, setting
from tests.llm.corpus import EDGE_CASE_TEXTS, smallest_reachable, table, split_words


@given(st.lists(st.none() | st.text("ab\x00é \t\n\x0b\x1f ", max_size=40), max_size=6))
@example(EDGE_CASE_TEXTS)
def test_words_match_reference_and_map_one_to_one_to_fingerprints(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert [words.passage(i, i + 1).decode() for i in range(len(expected))] == expected
    fingerprints = words.fingerprints().tolist()
    assert (
        len(set(zip(expected, fingerprints)))
        == len(set(expected))
        == len(set(fingerprints))
    )


@given(st.lists(st.tuples(*[st.integers(-(2**63), 2**63 - 1)] * 2)))
def test_block_pack_unpack_round_trip(rows):
    columns = np.array(rows, np.int64).reshape(-1, 2).T
    assert np.array_equal(blocks.unpack_block(blocks.pack_block(columns), 2), columns)


@given(st.lists(st.tuples(st.integers(-9, 30), st.integers(-9, 30))))
def test_star_contraction_maps_nodes_to_smallest_reachable_id(edges):
    actual = contract_to_stars(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = smallest_reachable(range(-9, 31), edges)
    assert dict(zip(actual["a"], actual["b"])) == {
        a: b for a, b in expected.items() if a != b
    }


@pytest.mark.parametrize("links_per_task", [5, 1000])
def test_connected_components_are_independent_of_task_size(spark, links_per_task):
    chain = random.Random(1).sample(range(-5, 20), 25)
    edges = [*zip(chain, chain[1:]), (40, 41), (41, 40), (50, 50)]
    components_df = find_connected_components(
        table(spark, "a long, b long", edges), links_per_task
    )
    assert collect_sorted_rows(components_df) == [
        *((node, -5) for node in range(-4, 20)),
        (41, 40),
    ]


def test_map_groups_passes_complete_groups_across_batch_boundaries(spark):
    def compute_group_sizes(batch, offsets):
        yield {"key": batch["key"].take(offsets[:-1]), "size": np.diff(offsets)}

    df = table(spark, "key long", [(key,) for key in range(1, 12) for _ in range(key)])
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "3"):
        actual = collect_sorted_rows(
            map_groups(df, "key", compute_group_sizes, "key long, size long")
        )
    assert actual == [(key, key) for key in range(1, 12)]


def test_held_out_split_uses_crc32_of_id(spark):
    ids = [None, -3, *range(40)]
    actual = dict(
        collect_sorted_rows(
            table(spark, "doc_id long", zip(ids)).select("doc_id", held_out())
        )
    )
    assert actual == {
        i: i is not None and zlib.crc32(str(i).encode()) % 4 == 2 for i in ids
    }


def test_balanced_sample_is_bounded_and_keeps_minority_class(spark):
    df = spark.range(5000).select(col("id") < 20, uniform("id"), "id")
    df = df.toDF("label", "draw", "features")
    sample = collect_balanced_sample(df, 200, lambda sampled_df: sampled_df)
    assert 80 < len(sample) <= 200 and sum(sample["label"].to_pylist()) == 20
    assert (
        len(
            collect_balanced_sample(
                df.withColumn("draw", lit(0.0)), 200, lambda sampled_df: sampled_df
            )
        )
        == 200
    )
    assert (
        collect_balanced_sample(df.limit(0), 200, lambda sampled_df: sampled_df) is None
    )


def test_staged_tables_are_removed_on_exit(spark):
    with Staging() as staging:
        files = [
            Path(urlparse(file).path)
            for file in staging.table(spark.range(3)).inputFiles()
        ]
        assert files and all(map(Path.exists, files))
    assert not any(map(Path.exists, files))
