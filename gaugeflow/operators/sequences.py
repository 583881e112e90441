"""Skew-resistant operators for ordered series of any length.

A window partitioned only by series would send the busiest station to a single task. These operators
split each series into blocks, process the blocks in parallel, and then reconcile block boundaries
using a few rows per block. The results are equivalent to using one window per series.

``block`` must be a non-null expression that is non-decreasing in ``order``, and ``order`` must be
unique within a series.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lag,
    least,
    lit,
    percentile_approx,
    row_number,
    when,
)

from gaugeflow.functions.times import time_bucket
from gaugeflow.operators.joins import lookup_join, repartition_by_size

TIME_BLOCK_DURATION = timedelta(days=64)
MAX_QUANTILE_BLOCKS = 256
SKETCH_ACCURACY = 10_000


def time_block() -> Column:
    """Bucket ``datetime`` into blocks. Even at one reading per second, a block has only 5.5M rows."""
    return time_bucket(TIME_BLOCK_DURATION)


def quantile_block(df: DataFrame, order: str) -> Column:
    """Bucket a numeric column into blocks of roughly equal size using table-wide quantiles."""
    num_blocks = min(
        4 * df.sparkSession.sparkContext.defaultParallelism, MAX_QUANTILE_BLOCKS
    )
    probabilities = [i / num_blocks for i in range(1, num_blocks)]
    boundaries = sorted(set(df.approxQuantile(order, probabilities, 0.25 / num_blocks)))

    def binary_search(low: int, high: int) -> Column:
        if low == high:
            return lit(low)
        mid = (low + high) // 2
        in_lower_half = col(order) <= boundaries[mid]
        return when(in_lower_half, binary_search(low, mid)).otherwise(
            binary_search(mid + 1, high)
        )

    return binary_search(0, len(boundaries))


def number_rows(
    df: DataFrame, keys: Sequence[str], order: str, block: Column
) -> DataFrame:
    """Add the 1-based row ``number`` within each series and the series ``length``."""
    block_keys = [*keys, "_block"]
    bucketed = df.withColumn("_block", block)
    series_window = Window.partitionBy(*keys)
    rows_before = F.sum("count").over(series_window.orderBy("_block")) - col("count")
    offsets = (
        bucketed.groupBy(*block_keys)
        .count()
        .select(
            *block_keys,
            rows_before.alias("_before"),
            F.sum("count").over(series_window).alias("length"),
        )
    )
    block_row_number = row_number().over(Window.partitionBy(*block_keys).orderBy(order))
    numbered = repartition_by_size(bucketed, *block_keys).withColumn(
        "_place", block_row_number
    )
    series_row_number = (col("_before") + col("_place")).alias("number")
    return numbered.join(offsets, block_keys).select(
        *df.columns, series_row_number, "length"
    )


def with_bounded_window(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    *,
    reach: int,
    derive: Callable[[DataFrame, WindowSpec], DataFrame],
) -> DataFrame:
    """Apply ``derive`` to add window columns that look at most ``reach`` rows back or ahead.

    Interior rows, with at least ``reach`` rows on each side, are computed within their block.
    Boundary rows are computed over a reduced series that keeps ``2 * reach`` rows at each end of
    every block. Blocks short enough to be kept in full are computed only in the boundary pass.
    """
    block_partition = Window.partitionBy(*keys, "_block")
    block_window = block_partition.orderBy(order)
    full_frame = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_num = row_number().over(block_window)
    size = F.count("*").over(full_frame)
    with_depth = repartition_by_size(
        df.withColumn("_block", block), *keys, "_block"
    ).withColumn(
        "_depth",
        when(size > 4 * reach, least(row_num, size - row_num + 1)).otherwise(0),
    )
    depth = col("_depth")
    interior = derive(with_depth.filter(depth > 0), block_window).filter(depth > reach)
    boundary_input = repartition_by_size(with_depth.filter(depth <= 2 * reach), *keys)
    boundary = derive(boundary_input, Window.partitionBy(*keys).orderBy(order)).filter(
        depth <= reach
    )
    return interior.unionByName(boundary).drop("_block", "_depth")


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    *,
    label: str,
    measures: Mapping[str, Column],
    max_gap: Column | None = None,
) -> DataFrame:
    """Collapse consecutive rows with the same ``label``, at most ``max_gap`` apart, into one row.

    Each run includes its ``first`` and ``last`` value of ``order``. Each measure aggregates the
    column of the same name and must support re-aggregating partial results, like sum, min and max.
    """

    def merge_runs(
        runs: DataFrame, partition_col: str, *, across_blocks: bool
    ) -> DataFrame:
        window = Window.partitionBy(*keys, partition_col).orderBy("first")
        continues_run = lag(label).over(window) == col(label)
        if max_gap is not None:
            continues_run &= col("first") - lag("last").over(window) <= max_gap
        if across_blocks:
            continues_run &= lag("_block").over(window) != col("_block")
        return (
            runs.withColumn("_opens", ~continues_run.eqNullSafe(True))
            .withColumn("_run", count_if("_opens").over(window))
            .groupBy(*keys, partition_col, "_run", label)
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                *[measure.alias(name) for name, measure in measures.items()],
            )
        )

    single_row_runs = df.withColumns(
        {"_block": block, "first": col(order), "last": col(order)}
    )
    block_runs = merge_runs(single_row_runs, "_block", across_blocks=False)
    # Only a block's first and last runs can span blocks, so merge those in the null _lane partition.
    last_run = F.max("_run").over(Window.partitionBy(*keys, "_block"))
    is_interior = (col("_run") > 1) & (col("_run") < last_run)
    keyed_runs = block_runs.withColumn("_lane", when(is_interior, col("_block")))
    return merge_runs(keyed_runs, "_lane", across_blocks=True).drop("_lane", "_run")


def exact_percentile(
    df: DataFrame, keys: Sequence[str], column: str, percent: int
) -> DataFrame:
    """Return each group's ``size`` and ``percentile``, the value at rank ceil(size * percent / 100).

    A mergeable quantile sketch gives lower and upper bounds for that value. Rows outside the bounds
    are only counted, so only the distinct values in a narrow range of each group are sorted.
    """
    margin = 2 / SKETCH_ACCURACY
    probabilities = [max(percent / 100 - margin, 0.0), min(percent / 100 + margin, 1.0)]
    bounds = df.groupBy(*keys).agg(
        percentile_approx(column, probabilities, SKETCH_ACCURACY).alias("_bracket")
    )
    value = col(column)
    low = col("_bracket")[0]
    high = col("_bracket")[1]
    bucket = (
        when(value < low, float("-inf"))
        .when(value > high, float("inf"))
        .otherwise(value)
    )
    histogram = (
        lookup_join(df, bounds, keys, spread_by=df.columns)
        .groupBy(*keys, bucket.alias("_step"))
        .agg(F.count("*").alias("_rows"), F.min(column).alias(column))
    )
    group_window = Window.partitionBy(*keys)
    return (
        histogram.withColumn(
            "_rank", F.sum("_rows").over(group_window.orderBy("_step"))
        )
        .withColumn("size", F.sum("_rows").over(group_window))
        .filter(col("_rank") * 100 >= col("size") * percent)
        .groupBy(*keys, "size")
        .agg(F.min(column).alias("percentile"))
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], *order: Column | str, count: int = 1
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their 1-based rank as ``place``.

    Spark applies the per-group limit before the shuffle, so large groups do not cause skew.
    """
    row_num = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_num).filter(col("place") <= count)
