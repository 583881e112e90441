"""Data quality checks for each series: completeness, outages and suspect readings."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    day,
    desc,
    explode,
    lag,
    last_day,
    lead,
    lit,
    month,
    sequence,
    when,
    year,
)

from gaugeflow.functions.aggregates import count_distinct_small
from gaugeflow.functions.times import (
    truncate_to_date,
    truncate_to_month,
    seconds_between,
)
from gaugeflow.operators.joins import lookup_join
from gaugeflow.operators.layout import (
    sample_for_range_bounds,
    repartition_by_sampled_ranges,
)
from gaugeflow.operators.readings import (
    current_readings,
    drop_incomplete_readings,
    is_plausible,
)
from gaugeflow.operators.sequences import (
    top_n_per_group,
    time_block,
    with_bounded_window,
)
from gaugeflow.schemas import READING_KEY_COLUMNS, SERIES_KEY_COLUMNS
from gaugeflow.sources.scratch import materialize
from gaugeflow.vocabulary import RIVER_VARIABLES

SPIKE_FACTOR = 2.0
MIN_FLATLINE_READINGS = 20


def compute_monthly_completeness(pool: DataFrame) -> DataFrame:
    """Count readings and days with data per month of each series' span, including empty months."""
    monthly_counts = (
        _select_reading_times(pool)
        .distinct()
        .groupBy(*SERIES_KEY_COLUMNS, truncate_to_month().alias("month"))
        .agg(
            count("*").alias("readings"),
            count_distinct_small(day(truncate_to_date())).alias("days_with_data"),
            F.min(truncate_to_date()).alias("data_start"),
            F.max(truncate_to_date()).alias("data_end"),
        )
    )
    series_window = Window.partitionBy(*SERIES_KEY_COLUMNS)
    month_number = year("month") * 12 + month("month")
    gap_months = (
        lead(month_number).over(series_window.orderBy("month")) - month_number - 1
    )
    has_rows = (col("offset") == 0).cast("long")
    return (
        monthly_counts.withColumns(
            {
                "data_start": F.min("data_start").over(series_window),
                "data_end": F.max("data_end").over(series_window),
                "empty_after": coalesce(gap_months, lit(0)),
            }
        )
        .withColumn("offset", explode(sequence(lit(0), "empty_after")))
        .withColumns(
            {
                "month_start": add_months("month", col("offset")),
                "readings": col("readings") * has_rows,
                "days_with_data": col("days_with_data") * has_rows,
            }
        )
        .withColumn(
            "completeness", col("days_with_data") / day(last_day("month_start"))
        )
        .select(
            *SERIES_KEY_COLUMNS,
            "month_start",
            "readings",
            "days_with_data",
            "completeness",
            "data_start",
            "data_end",
        )
    )


def detect_outages(pool: DataFrame) -> DataFrame:
    """Find gaps between readings that exceed the series' most frequent sampling interval.

    The readings are shuffled once. Consecutive equal intervals are then run-length encoded, and
    only the runs that are outages are exploded back into individual gaps.
    """

    def with_run_start(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("start", lag("datetime").over(window))

    run_bounds = with_bounded_window(
        _find_interval_run_ends(pool),
        SERIES_KEY_COLUMNS,
        "datetime",
        time_block(),
        reach=1,
        derive=with_run_start,
    )
    start = col("start")
    end = col("datetime")
    n_intervals = col("intervals")
    interval = (end - start) / n_intervals
    gap_seconds = seconds_between(start, start + interval)
    runs = materialize(run_bounds.filter(start.isNotNull()))
    step_counts = runs.groupBy(
        *SERIES_KEY_COLUMNS, gap_seconds.alias("step_seconds")
    ).agg(F.sum(n_intervals).alias("count"))
    modal_steps = top_n_per_group(
        step_counts, SERIES_KEY_COLUMNS, desc("count"), "step_seconds"
    )
    return (
        lookup_join(
            runs,
            modal_steps.select(*SERIES_KEY_COLUMNS, "step_seconds"),
            SERIES_KEY_COLUMNS,
            spread_by=["datetime"],
        )
        .filter(gap_seconds > col("step_seconds"))
        .withColumn("number", explode(sequence(lit(1), n_intervals)))
        .select(
            *SERIES_KEY_COLUMNS,
            (start + interval * (col("number") - 1)).alias("last_before"),
            (start + interval * col("number")).alias("first_after"),
            gap_seconds.alias("gap_seconds"),
            "step_seconds",
        )
    )


def flag_readings(
    pool: DataFrame,
    *,
    of_rivers: bool | None = None,
    spike_factor: float = SPIKE_FACTOR,
    stuck_readings: int = MIN_FLATLINE_READINGS,
) -> DataFrame:
    """Return all current readings, with a ``reject_reason`` on those that fail a quality check.

    Any value can be flagged ``not_finite`` or ``negative``. The remaining river values are flagged
    ``spike`` if they exceed ``spike_factor`` times both adjacent values, or ``stuck`` if they occur
    at least ``stuck_readings`` times in a row. Rain is exempt because both patterns are normal for
    it. Set ``of_rivers`` to True for only the river variables, or False for only the others.
    """
    value = col("value")
    invalid_reason = when(F.abs(value) >= float("inf"), "not_finite").when(
        value < 0, "negative"
    )

    def with_reject_reason(readings: DataFrame, window: WindowSpec) -> DataFrame:
        def is_spike_relative_to(neighbour: Column) -> Column:
            return (neighbour > 0) & (value > spike_factor * neighbour)

        def count_flatlines_through(offset: int) -> Column:
            frame = window.rowsBetween(Window.unboundedPreceding, offset)
            return count_if("fills_run").over(frame)

        prev_value = lag(value).over(window)
        next_value = lead(value).over(window)
        run_offset = stuck_readings - 1
        reject_reason = invalid_reason.when(
            is_spike_relative_to(prev_value) & is_spike_relative_to(next_value), "spike"
        ).when(
            count_flatlines_through(run_offset) > count_flatlines_through(-1), "stuck"
        )
        return (
            readings.withColumn("moved", value != prev_value)
            .withColumn("run", count_if("moved").over(window))
            .withColumn("fills_run", lag("run", run_offset).over(window) == col("run"))
            .select(*readings.columns, reject_reason.alias("reject_reason"))
        )

    is_river = col("variable").isin(*RIVER_VARIABLES)
    non_river_readings = current_readings(pool.filter(~is_river))
    river_readings = current_readings(pool.filter(is_river))
    flagged_non_river = non_river_readings.withColumn("reject_reason", invalid_reason)
    # Partition invalid values separately so that they are never adjacent to a valid value.
    flagged_river = with_bounded_window(
        drop_incomplete_readings(river_readings).withColumn(
            "is_plausible", is_plausible()
        ),
        [*SERIES_KEY_COLUMNS, "is_plausible"],
        "datetime",
        time_block(),
        reach=max(stuck_readings - 1, 1),
        derive=with_reject_reason,
    ).drop("is_plausible")
    if of_rivers is None:
        return flagged_non_river.unionByName(flagged_river)
    return flagged_river if of_rivers else flagged_non_river


def _select_reading_times(pool: DataFrame) -> DataFrame:
    """Select the series key and timestamp of every pool row with a value, including duplicates."""
    return drop_incomplete_readings(pool).select(*READING_KEY_COLUMNS)


def _find_interval_run_ends(pool: DataFrame) -> DataFrame:
    """Find the timestamps at which a series' sampling interval changes.

    ``intervals`` is the number of equal intervals since the previous run end. Rows are
    range-partitioned evenly, so a high-volume or frequently refetched series spans several tasks.
    A series' first and last timestamps in each range also count as run ends.
    """
    reading_times = _select_reading_times(pool)
    timestamp = col("datetime")
    row_number = col("place")
    range_window = Window.partitionBy(*SERIES_KEY_COLUMNS, "_range").orderBy(timestamp)
    prev_timestamp = lag(timestamp).over(range_window)
    next_timestamp = lead(timestamp).over(range_window)
    is_same_interval = timestamp - prev_timestamp == next_timestamp - timestamp
    return (
        repartition_by_sampled_ranges(
            reading_times, sample_for_range_bounds(reading_times), READING_KEY_COLUMNS
        )
        .withColumn("is_repeat", prev_timestamp.eqNullSafe(timestamp))
        .filter(~col("is_repeat"))
        .withColumns(
            {"place": F.row_number().over(range_window), "keeps_pace": is_same_interval}
        )
        .filter(~col("keeps_pace").eqNullSafe(True))
        .select(
            *READING_KEY_COLUMNS,
            (row_number - lag(row_number, 1, 0).over(range_window)).alias("intervals"),
        )
    )
