"""Consistency checks between the readings pool and the fetch log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bitwise_not,
    col,
    count,
    date_add,
    getbit,
    inline,
    lit,
    shiftleft,
    shiftright,
    transform,
    when,
)

from gaugeflow.functions.aggregates import bitmask_agg
from gaugeflow.functions.times import truncate_to_date, days_in_range, truncate_to_month
from gaugeflow.operators.intervals import build_coverage_timeline
from gaugeflow.operators.readings import drop_incomplete_readings
from gaugeflow.operators.state import checked_ranges
from gaugeflow.schemas import DATE_RANGE_COLUMNS, SERIES_KEY_COLUMNS
from gaugeflow.vocabulary import EMPTY, HAS_DATA


def find_unretried_gaps(log: DataFrame, pool: DataFrame) -> DataFrame:
    """Find date ranges that are logged as having data, have no readings and will never be retried.

    Neither days with a reading nor days with an empty response are gaps, so both are added to the
    timeline as empty ranges. The ranges still marked has_data are the gaps.
    """
    ranges_with_readings = _get_ranges_with_readings(pool).withColumn(
        "kind", lit(EMPTY)
    )
    return (
        build_coverage_timeline(checked_ranges(log).unionByName(ranges_with_readings))
        .filter(col("coverage") == HAS_DATA)
        .withColumnsRenamed({"span_start": "start_date", "span_end": "end_date"})
        .select(*SERIES_KEY_COLUMNS, *DATE_RANGE_COLUMNS, days_in_range().alias("days"))
    )


def _get_ranges_with_readings(pool: DataFrame) -> DataFrame:
    """Return ranges of consecutive days with readings, split at month boundaries.

    Only one bitmask per series and month is shuffled.
    """
    day_mask = col("days")

    def bitmask_to_dates(mask: Column) -> Column:
        days_of_month = F.filter(
            lit(list(range(1, 32))), lambda day: getbit(mask, day) == 1
        )
        return transform(days_of_month, lambda day: date_add("month", day - 1))

    start_dates = bitmask_to_dates(
        day_mask.bitwiseAND(bitwise_not(shiftleft(day_mask, 1)))
    ).alias("start_date")
    end_dates = bitmask_to_dates(
        day_mask.bitwiseAND(bitwise_not(shiftright(day_mask, 1)))
    ).alias("end_date")
    return (
        drop_incomplete_readings(pool)
        .groupBy(*SERIES_KEY_COLUMNS, truncate_to_month().alias("month"))
        .agg(bitmask_agg(F.day(truncate_to_date())).alias("days"))
        .select(*SERIES_KEY_COLUMNS, inline(arrays_zip(start_dates, end_dates)))
    )


def reconcile(pool: DataFrame, log: DataFrame) -> DataFrame:
    """Return the fetches whose pool rows do not match their log row, labelled by ``problem``."""
    fetch_key = ["seq", *SERIES_KEY_COLUMNS]
    pool_summary = (
        pool.select(*fetch_key, "datetime")
        .distinct()
        .groupBy(*fetch_key)
        .agg(
            count("*").alias("pool_rows"),
            F.min(truncate_to_date()).alias("pool_start"),
            F.max(truncate_to_date()).alias("pool_end"),
        )
    )
    log_entries = log.select(*fetch_key, "result", "data_start", "data_end").distinct()
    joined = pool_summary.join(log_entries, fetch_key, "full").fillna(0, ["pool_rows"])

    has_data = col("result") == HAS_DATA
    has_rows = col("pool_rows") > 0
    same_start = col("pool_start").eqNullSafe(col("data_start"))
    same_end = col("pool_end").eqNullSafe(col("data_end"))
    problem = (
        when(col("result").isNull(), "unlogged")
        .when(has_data & ~has_rows, "no_rows")
        .when(~has_data & has_rows, "unexpected_rows")
        .when(has_data & ~(same_start & same_end), "extent_differs")
    )
    report = joined.select(
        *fetch_key, problem.alias("problem"), *joined.columns[len(fetch_key) :]
    )
    return report.filter(col("problem").isNotNull())
