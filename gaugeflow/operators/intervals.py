"""Interval operations on date ranges, inclusive of both ``start_date`` and ``end_date``.

Ranges are pre-aggregated by day before window functions are applied, so a series' window
partition has at most one row per calendar day, no matter how often the series was fetched.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    struct,
    when,
)

from gaugeflow.schemas import SERIES_KEY_COLUMNS
from gaugeflow.vocabulary import EMPTY, ERROR, HAS_DATA

UNCHECKED = "unchecked"


def assign_island_ids(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add an ``island`` ID shared by transitively overlapping, nested or adjacent ranges."""
    by_start = Window.partitionBy(*keys).orderBy("start_date")
    prev_max_end = F.max("end_date").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("_after_gap", datediff("start_date", prev_max_end) > 1)
        .withColumn("island", count_if("_after_gap").over(by_start))
        .drop("_after_gap")
    )


def range_envelope_aggregates() -> list[Column]:
    """Return aggregates for a group's earliest ``start_date`` and latest ``end_date``."""
    return [
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
    ]


def merge_ranges(
    ranges: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Merge overlapping and adjacent ranges into the fewest per key that cover the same days.

    Each of ``aggregates`` is computed per key and start date, then summed over the merged range.
    """
    per_start = ranges.groupBy(*keys, "start_date").agg(
        F.max("end_date").alias("end_date"),
        *[agg.alias(name) for name, agg in aggregates.items()],
    )
    return (
        assign_island_ids(per_start, keys)
        .groupBy(*keys, "island")
        .agg(
            *range_envelope_aggregates(),
            *[F.sum(name).alias(name) for name in aggregates],
        )
        .drop("island")
    )


def build_coverage_timeline(
    checked: DataFrame, keys: Sequence[str] = SERIES_KEY_COLUMNS
) -> DataFrame:
    """Split each series' timeline into spans whose ``coverage`` is unchecked, empty or has_data.

    A day in both an empty and a has_data range counts as empty, because such a day is retried.
    The first span has a null ``span_start`` and the last one a null ``span_end``.
    """

    def boundary_event(day: Column, delta: int) -> Column:
        return struct(day.alias("span_start"), lit(delta).alias("change"))

    def classify_coverage(range_count: Column, empty_count: Column) -> Column:
        return (
            when(empty_count > 0, EMPTY)
            .when(range_count > 0, HAS_DATA)
            .otherwise(UNCHECKED)
        )

    events = array(
        boundary_event(lit(None).cast("date"), 0),
        boundary_event(col("start_date"), 1),
        boundary_event(date_add("end_date", 1), -1),
    )
    daily_deltas = (
        checked.select(*keys, "kind", inline(events))
        .groupBy(*keys, "span_start")
        .agg(
            F.sum("change").alias("opened"),
            F.sum(when(col("kind") == EMPTY, col("change")).otherwise(0)).alias(
                "emptied"
            ),
        )
    )
    by_day = Window.partitionBy(*keys).orderBy(asc_nulls_first("span_start"))
    range_count = F.sum("opened").over(by_day)
    empty_count = F.sum("emptied").over(by_day)
    return (
        daily_deltas.withColumns(
            {
                "coverage": classify_coverage(range_count, empty_count),
                "before": classify_coverage(
                    range_count - col("opened"), empty_count - col("emptied")
                ),
            }
        )
        .filter(col("span_start").isNull() | (col("coverage") != col("before")))
        .withColumn("span_end", date_sub(lead("span_start").over(by_day), 1))
        .select(*keys, "span_start", "span_end", "coverage")
    )


def split_by_coverage(
    requested_ranges: DataFrame,
    checked: DataFrame,
    keys: Sequence[str] = SERIES_KEY_COLUMNS,
) -> DataFrame:
    """Split each range into maximal segments of uniform ``coverage``, with no gaps or overlaps."""
    return (
        requested_ranges.join(
            build_coverage_timeline(checked, keys), list(keys), "left"
        )
        .withColumns(
            {
                "start_date": greatest("start_date", "span_start"),
                "end_date": least("end_date", "span_end"),
                "coverage": coalesce("coverage", lit(UNCHECKED)),
            }
        )
        .filter(col("start_date") <= col("end_date"))
        .drop("span_start", "span_end")
    )


def split_by_fetch(segments: DataFrame, fetch: Column) -> DataFrame:
    """Split segments and update their ``coverage`` for a new ``fetch``, a log row as a struct."""
    start = col("start_date")
    end = col("end_date")
    coverage = col("coverage")
    fetch_start = fetch["start_date"]
    fetch_end = fetch["end_date"]
    result = fetch["result"]
    new_coverage = when((result == ERROR) | (coverage == EMPTY), coverage).otherwise(
        result
    )
    field_names = ["start_date", "end_date", "coverage"]
    parts = [
        (start, least(end, date_sub(fetch_start, 1)), coverage),
        (greatest(start, fetch_start), least(end, fetch_end), new_coverage),
        (greatest(start, date_add(fetch_end, 1)), end, coverage),
    ]
    exploded_parts = explode(
        array(*[_named_struct(field_names, part) for part in parts])
    )
    return (
        segments.withColumn("_part", exploded_parts)
        .withColumns({name: col("_part")[name] for name in field_names})
        .filter(start <= end)
        .drop("_part")
    )


def find_unchecked_ranges(requested_ranges: DataFrame, checked: DataFrame) -> DataFrame:
    """Return the parts of each requested range not covered by a checked range of its series."""
    segments = split_by_coverage(requested_ranges, checked)
    return segments.filter(col("coverage") == UNCHECKED).drop("coverage")


def subtract_ranges(
    ranges: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the parts of each range not covered by any of ``others`` with the same keys."""
    segments = split_by_coverage(ranges, others.withColumn("kind", lit(HAS_DATA)), keys)
    return segments.filter(col("coverage") == UNCHECKED).drop("coverage")


def _named_struct(names: Sequence[str], values: Sequence[Column]) -> Column:
    return struct(
        *[value.alias(name) for name, value in zip(names, values, strict=True)]
    )
