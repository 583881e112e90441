"""Tests for data mixing: per-source targets, exponentially tilted sampling rates and rounding."""

import random
from collections import Counter
from itertools import cycle

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gaugeflow.llm import queries
from gaugeflow.llm.mixing import (
    apply_mix,
    compute_capped_targets,
    cycling_weights,
    plan_mix,
    round_rates,
)
from tests.helpers import assert_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, table, split_words

SCHEMA = "doc_id long, text string, source string"


def expected_targets(sizes):
    """Allocate words by cycling weights, cap each source at 3x its size and redistribute the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle((1, 2, 3))))
    capped = {}
    while True:
        uncapped = sizes.keys() - capped.keys()
        remaining_words, total_weight = sum(sizes.values()) - sum(capped.values()), sum(
            map(weights.get, uncapped)
        )
        shares = {
            source: remaining_words * weights[source] / total_weight
            for source in uncapped
        }
        if not (
            newly_capped := {
                s: 3 * sizes[s] for s in uncapped if shares[s] > 3 * sizes[s]
            }
        ):
            return capped | shares
        capped |= newly_capped


@pytest.mark.parametrize("count", [0, 3, 400])
def test_targets_match_iterative_redistribution(spark, count):
    rng = random.Random(count)
    names = [None, *(f"{rng.choice('aZé～🙂')}{index}" for index in range(count))]
    sizes = {name: int(rng.paretovariate(0.7)) - 1 for name in names}
    sources_df = cycling_weights(
        table(spark, "source string, source_size long", sizes.items())
    )
    targets_df = compute_capped_targets(sources_df, 1, 3).select("source", "target")
    assert_rows(targets_df, expected_targets(sizes).items())


def test_balances_high_cardinality_sources(spark):
    docs_df = spark.range(300_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(id % 7)) AS text",
        "string(id % 200000) AS source",
    )
    sizes = Counter()
    for doc_id in range(300_000):
        sizes[str(doc_id % 200_000)] += doc_id % 7
    by_source = plan_mix(docs_df, cycling_weights).groupBy("source", "target")
    totals = by_source.agg(F.sum(col("size") * col("rate")), F.sum("taken")).toArrow()
    targets = np.array(
        list(map(expected_targets(sizes).get, totals["source"].to_pylist()))
    )
    assert len(targets) == 200_000 and np.allclose(totals[1], targets)
    assert np.allclose(totals[2], targets, rtol=2e-6) and np.allclose(
        totals[3], targets, atol=3.01
    )


@given(
    st.lists(
        st.tuples(st.integers(1, 999), st.floats(0, 3), st.floats(0.01, 0.99)),
        min_size=1,
    )
)
def test_rounding_error_is_at_most_half_the_largest_document(rows):
    sizes, rates, draws = map(np.array, zip(*rows))
    copies = round_rates(sizes, rates, draws)
    assert ((np.floor(rates) <= copies) & (copies <= np.ceil(rates))).all()
    assert abs(sizes @ (copies - rates)) <= sizes.max() / 2 + 1e-6


def test_tilted_rates_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = ["big"] * 2500 + ["mid"] * 900 + ["tiny"] * 5 + [None] * 600
    rows = [(n, "w " * rng.randint(1, 80), source) for n, source in enumerate(sources)]
    docs_df = table(spark, SCHEMA, [*rows, (-1, "w " * 20_000, "mid")])
    base_rate = 1.0 + col("doc_id") % 2 / 2
    plan_df = plan_mix(docs_df, cycling_weights, base_rate=base_rate)
    assert_rows(
        plan_mix(docs_df.repartition(5), cycling_weights, base_rate=base_rate), plan_df
    )

    by_source = dict(iter(plan_df.toPandas().fillna("null").groupby("source")))
    targets = {
        source: source_plan.target.iloc[0] for source, source_plan in by_source.items()
    }
    assert targets["mid"] == pytest.approx(2 * targets["big"]) == 2 * targets["null"]
    assert (by_source["tiny"].copies == 3).all()
    for source in ("big", "mid", "null"):
        source_plan = by_source[source]
        assert source_plan["size"] @ source_plan.rate == pytest.approx(
            targets[source], rel=2e-6
        )
        assert source_plan.taken.sum() == pytest.approx(targets[source], abs=40)
        uncapped = source_plan[source_plan.rate < 3]
        assert (
            np.ptp(np.log(uncapped.rate / uncapped.base_rate) / uncapped["size"]) < 1e-9
        )
        assert source_plan.copies.max() <= 3


def test_plans_and_replicates_edge_case_rows(spark):
    rows = [
        *((n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)),
        *[(20, "a b", None)] * 4,
        (None, "c d", None),
        (21, "", "hollow"),
        (22, "e " * 100, "unwanted"),
    ]
    docs_df = table(spark, SCHEMA, rows).withColumns(
        dict.fromkeys(["size", "key", "row"], lit(7))
    )
    plan_df = plan_mix(docs_df, {"odd": 1, None: 1, "hollow": 5})
    copies = [
        3 * (bool(split_words(text)) and source != "unwanted")
        for _, text, source in rows
    ]
    assert_rows(
        plan_df.select("doc_id", "size", "copies"),
        [
            (doc_id, len(split_words(text)), n)
            for (doc_id, text, _), n in zip(rows, copies)
        ],
    )
    expected = [(*row, 7, 7, 7) for row, n in zip(rows, copies) for _ in range(n)]
    assert_rows(apply_mix(docs_df, plan_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(plan_mix(table(spark, SCHEMA, []), cycling_weights)) == []
    )


def test_job_meets_per_source_targets(spark, corpus_dir):
    plan = queries.balanced_mix(spark, corpus_dir).toPandas()
    sources = plan.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "first"}
    )
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").collect()
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(split_words(doc.text))
    assert dict(zip(plan.doc_id, plan["size"])) == {
        d.doc_id: len(split_words(d.text)) for d in docs
    }
    assert sources.target.to_dict() == pytest.approx(expected_targets(sizes))
    assert sources.taken.tolist() == pytest.approx(sources.target.tolist(), rel=0.01)
    assert (plan.taken <= 3 * plan["size"]).all()
    assert (plan.source_size == plan.source.map(sources["size"])).all()
