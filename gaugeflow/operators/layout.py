"""Partition and sort readings for writing, by variable, station and time.

Range partitioning, unlike hashing, lets a high-volume station span several files and gives each
file tight min/max bounds for readers that filter by station. ``repartitionByRange`` would evaluate
its input twice, the first time only to sample it. Here the bounds are estimated from the ``keys``
of a stored table with a similar distribution, so the input is evaluated once. Unrepresentative
keys cause skewed partitions but never affect correctness.
"""

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    from_json,
    get,
    least,
    lit,
    rand,
    size,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
    year,
)
from pyspark.sql.types import ArrayType

from gaugeflow.functions.times import truncate_to_date
from gaugeflow.operators.joins import (
    get_max_task_count,
    hash_bucket,
    get_task_count_for_memory,
)
from gaugeflow.schemas import READING_KEY_COLUMNS

STORAGE_ORDER = ["variable", "station_code", "datetime"]
MIN_ROWS_PER_RANGE = 100_000
# A task sorts this many readings in under 200 MB.
ROWS_PER_SORT = 1_000_000
ROWS_PER_DRAW = 2000

# Ranges consist of whole (series, month) groups. Sample this many groups per potential range.
_SAMPLES_PER_RANGE = 50
# Sampling one in this many keys still estimates the smallest range's size within a few percent.
_KEYS_PER_COUNT = 16
_BOUND_COLUMNS = ["variable", "station_code", "month"]
_BOUNDS_SCHEMA = "array<struct<variable string, station_code string, month int>>"


def sort_in_storage_order(readings: DataFrame, keys: DataFrame) -> DataFrame:
    """Range-partition and sort readings, with roughly the same number of ``keys`` per range."""
    return (
        repartition_by_key_ranges(readings, keys)
        .sortWithinPartitions(*STORAGE_ORDER)
        .drop("_range")
    )


def aggregate_in_storage_order(
    df: DataFrame, aggregates: Sequence[Column], keys: DataFrame
) -> DataFrame:
    """Aggregate by reading key and sort the result in storage order, using a single shuffle."""
    aggregated = (
        repartition_by_key_ranges(df, keys)
        .groupBy("_range", *READING_KEY_COLUMNS)
        .agg(*aggregates)
    )
    return aggregated.sortWithinPartitions(*STORAGE_ORDER).drop("_range")


def compute_range_bounds(keys: DataFrame) -> list[dict]:
    """Return the lower bound of every range except the first.

    The range count is capped at the shuffle partition count, unless more are needed to fit in
    memory. Rows are counted per series and month, and a priority sample of the counts is
    collected: it includes all large groups and reweights the rest to represent unsampled ones.
    """
    shuffle_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_ranges = max(shuffle_partitions, get_task_count_for_memory(keys))
    sample_size = max_ranges * _SAMPLES_PER_RANGE
    uniform_hash = (hash_bucket(_BOUND_COLUMNS, 1 << 30) + 1) / (1 << 30)
    estimated_count = F.count("*") * _KEYS_PER_COUNT
    sampled_keys = keys.select(*STORAGE_ORDER).sample(1 / _KEYS_PER_COUNT, seed=0)
    counts = sampled_keys.groupBy(*_bound_fields()).agg(estimated_count.alias("count"))
    counts = counts.withColumn("priority", col("count") / uniform_hash)
    sample = counts.orderBy(desc("priority")).limit(sample_size).toArrow()
    if not len(sample):
        return []
    sample = sample.sort_by(
        [(name, "ascending") for name in _BOUND_COLUMNS], null_placement="at_start"
    )
    threshold = sample["priority"].to_numpy().min() if len(sample) == sample_size else 0
    weights = np.maximum(sample["count"].to_numpy(), threshold)
    num_ranges = min(max_ranges, math.ceil(weights.sum() / MIN_ROWS_PER_RANGE))
    range_ids = (weights.cumsum() - weights / 2) * num_ranges // weights.sum()
    return (
        sample.select(_BOUND_COLUMNS)
        .take(np.flatnonzero(np.diff(range_ids)) + 1)
        .to_pylist()
    )


def _bound_fields() -> list[Column]:
    month = year(truncate_to_date()) * 12 + F.month(truncate_to_date())
    return [col("variable"), col("station_code"), month.alias("month")]


def repartition_by_key_ranges(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Repartition by ``_range``, assigned by binary search over bounds computed from ``keys``."""
    bounds = compute_range_bounds(keys)
    bounds_array = from_json(lit(json.dumps(bounds)), _BOUNDS_SCHEMA)
    return _repartition_by_bounds(
        df, struct(*_bound_fields()), bounds_array, len(bounds)
    )


def sample_for_range_bounds(df: DataFrame) -> DataFrame:
    """Sample one in `ROWS_PER_DRAW` rows, which is enough to estimate balanced range bounds."""
    return df.sample(1 / ROWS_PER_DRAW, seed=0)


def repartition_by_sampled_ranges(
    df: DataFrame, sample: DataFrame, sort_columns: Sequence[str]
) -> DataFrame:
    """Range-partition on ``sort_columns`` using a ``sample`` from `sample_for_range_bounds`.

    Adds ``_range``, with enough ranges to use all cores and keep each within `ROWS_PER_SORT`,
    capped by `get_max_task_count`. Rows with equal sort keys go to the same partition.
    """
    max_tasks = get_max_task_count(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    key = struct(*sort_columns)
    sample_size = size("keys")
    estimated_rows = sample_size.cast("long") * ROWS_PER_DRAW
    full_wave_tasks = ceil(estimated_rows / ROWS_PER_SORT / cores) * cores
    num_ranges = least(
        full_wave_tasks, ceil(estimated_rows / MIN_ROWS_PER_RANGE), lit(max_tasks)
    )
    stride = ceil(try_divide(sample_size, num_ranges))
    lower_bounds = F.filter(
        "keys", lambda _, index: (index > 0) & (index % stride == 0)
    )
    bounds_json, bound_count = (
        sample.select(*sort_columns, rand(seed=1).alias("chance"))
        .orderBy("chance")
        .limit(max_tasks * ROWS_PER_SORT // ROWS_PER_DRAW)
        .agg(sort_array(collect_list(key)).alias("keys"))
        .select(to_json(lower_bounds), size(lower_bounds))
        .first()
    )
    bounds_array = from_json(
        lit(bounds_json), ArrayType(df.select(*sort_columns).schema)
    )
    return _repartition_by_bounds(df, key, bounds_array, bound_count)


def _repartition_by_bounds(
    df: DataFrame, key: Column, bounds: Column, count: int
) -> DataFrame:
    """Repartition by ``_range``: how many of the ``count`` sorted bounds are <= the row's key."""
    with_range = df.withColumns({"_key": key, "_range": lit(0)})
    range_id = col("_range")
    for step in (1 << power for power in reversed(range(count.bit_length()))):
        meets_bound = get(bounds, range_id + (step - 1)) <= col("_key")
        with_range = with_range.withColumn(
            "_range", when(meets_bound, range_id + step).otherwise(range_id)
        )
    return with_range.drop("_key").repartitionById(count + 1, "_range")
