"""Tests that block-wise operators match a single pass over each full series."""

import math
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lag,
    lead,
    lit,
    spark_partition_id,
)

from gaugeflow.operators import sequences
from gaugeflow.operators.joins import NUM_SALTS, lookup_join, filter_by_keys
from gaugeflow.schemas import LONG, build_schema
from gaugeflow.sources.tables import create_literal_table
from tests.helpers import assert_rows, collect_sorted_rows, setting


@pytest.fixture(scope="module")
def series():
    """Return (time, label) lists by key, with 0 to 20 rows in each block of 20 time steps."""
    rng = random.Random(1)
    return {
        key: [
            (time, int(rng.random() < 0.2))
            for time in sorted(rng.sample(range(-200, 200), size))
        ]
        for key, size in enumerate([1, 2, 15, 40, 120, 300, 400])
    }


@pytest.fixture(scope="module")
def rows(spark, series):
    records = [
        {"key": k, "time": t, "label": label} for k in series for t, label in series[k]
    ]
    return create_literal_table(
        spark, build_schema(key=LONG, time=LONG, label=LONG), records
    )


def time_bucket():
    return floor(col("time") / 20)


def test_rows_are_numbered_across_blocks(rows, series):
    numbered = sequences.number_rows(
        rows, ["key"], "time", sequences.quantile_block(rows, "time")
    )
    expected = [
        (key, *row, row_number, len(items))
        for key, items in series.items()
        for row_number, row in enumerate(items, 1)
    ]
    assert_rows(numbered, expected)


def test_lag_and_lead_span_short_and_empty_blocks(rows, series):
    def add_lag_and_lead(df, window):
        return df.withColumns(
            {"back": lag("time", 3).over(window), "on": lead("time", 3).over(window)}
        )

    actual = sequences.with_bounded_window(
        rows, ["key"], "time", time_bucket(), reach=3, derive=add_lag_and_lead
    )
    expected = []
    for key, items in series.items():
        padded = [None] * 3 + [time for time, _ in items] + [None] * 3
        expected += [
            (key, *row, padded[n], padded[n + 6]) for n, row in enumerate(items)
        ]
    assert_rows(actual, expected)


def test_runs_continue_across_blocks_until_a_gap(rows, series):
    runs = sequences.collapse_runs(
        rows.withColumn("size", lit(1)),
        ["key"],
        "time",
        time_bucket(),
        label="label",
        measures={"size": F.sum("size")},
        max_gap=lit(25),
    )
    expected = []
    for key, items in series.items():
        for label, group in groupby(items, key=lambda row: row[1]):
            times = [time for time, _ in group]
            split_indices = [
                n for n in range(1, len(times)) if times[n] - times[n - 1] > 25
            ]
            for start, stop in zip([0, *split_indices], [*split_indices, len(times)]):
                expected.append(
                    (key, label, times[start], times[stop - 1], stop - start)
                )
    assert_rows(runs, expected)


def test_percentile_is_exact_for_small_and_sketched_groups(spark):
    sizes = [1, 2, 19, 20, 21, 100, 101, 300_007]
    df = (
        spark.range(max(sizes))
        .withColumn("key", explode(lit(sizes)))
        .filter("id < key")
    )
    df = df.select("key", floor(col("id") / 2).cast("double").alias("value"))
    expected = [(size, size, (math.ceil(size * 95 / 100) - 1) // 2) for size in sizes]
    assert (
        collect_sorted_rows(sequences.exact_percentile(df, ["key"], "value", 95))
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, rows, without_broadcasts, how):
    lookup_df = (
        spark.range(3, 11).select((col("id") % 6).alias("key"), "id").filter("key > 1")
    )
    assert_rows(
        lookup_join(rows, lookup_df, ["key"], how, spread_by=["time"]),
        rows.join(lookup_df, "key", how),
    )


def test_salted_lookup_distributes_skewed_key_across_tasks(spark, without_broadcasts):
    facts = spark.range(20_000).withColumn("key", col("id") % 1)
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        with setting(spark, "spark.sql.shuffle.partitions", "64"):
            joined = lookup_join(
                facts, spark.range(5).toDF("key"), ["key"], spread_by=["id"]
            )
            partition_sizes = collect_sorted_rows(
                joined.select(spark_partition_id().alias("task"))
                .groupBy("task")
                .count(),
                "count",
            )
    assert partition_sizes[-1][0] < 4 * 20_000 / NUM_SALTS


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_filter_by_keys_returns_same_rows_with_or_without_broadcast(
    spark, rows, series, broadcast_bytes
):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_bytes):
        filtered = filter_by_keys(
            rows, spark.range(2, 3).toDF("key"), ["key"], spread_by=rows.columns
        )
        assert filtered.count() == len(series[2])
