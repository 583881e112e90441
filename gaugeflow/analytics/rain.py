"""Rain totals, extremes and dry periods."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    datediff,
    day,
    explode,
    expr,
    hour,
    lag,
    last_day,
    lead,
    lit,
    map_from_arrays,
    max_by,
    month,
    rank,
    row_number,
    trunc,
    try_divide,
    unix_date,
    when,
)

from gaugeflow.errors import ValidationError
from gaugeflow.functions.aggregates import count_distinct_small, peak
from gaugeflow.functions.times import (
    truncate_to_date,
    interval_lit,
    truncate_to_month,
    operational_day,
    time_bucket,
)
from gaugeflow.operators.readings import (
    daily_rain,
    filter_by_stations,
    plausible_readings,
)
from gaugeflow.operators.stations import filter_by_type
from gaugeflow.vocabulary import RAIN, TELEMETRIC

STATION_DAY_KEYS = ["station_code", "operational_day"]
PEAK_DURATIONS_HOURS = (1, 6, 24, 72)
MAX_STORM_GAP = timedelta(hours=6)


def round_rain_total(total: Column | str) -> Column:
    """Round a total to 0.001 mm so that it does not depend on floating-point summation order."""
    return F.round(total, 3)


def filter_telemetric_rain_rows(pool: DataFrame, stations: DataFrame) -> DataFrame:
    """Filter the pool to rain rows from telemetric stations."""
    return filter_by_stations(
        pool.filter(col("variable") == RAIN), filter_by_type(stations, TELEMETRIC)
    )


def get_valid_telemetric_rain(pool: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the current, plausible rain readings from telemetric stations."""
    return plausible_readings(filter_telemetric_rain_rows(pool, stations))


def compute_operational_day_totals(rain: DataFrame) -> DataFrame:
    """Sum rain per station and operational day, counting readings and distinct clock hours."""
    return (
        rain.withColumn("operational_day", operational_day())
        .filter(col("operational_day").isNotNull())
        .groupBy(*STATION_DAY_KEYS)
        .agg(
            F.sum("value").alias("rain_mm"),
            count("*").alias("readings"),
            count_distinct_small(hour("datetime")).alias("hours_reported"),
        )
    )


def compute_regional_totals(totals: DataFrame, members: DataFrame) -> DataFrame:
    """Aggregate operational-day rain per ``region`` in ``members`` and find the wettest station."""
    wettest = peak("rain_mm", "station_code")
    return (
        totals.withColumn("rain_mm", round_rain_total("rain_mm"))
        .join(members.select("region", "station_code"), "station_code")
        .groupBy("region", "operational_day")
        .agg(
            count("*").alias("stations"),
            count_if(col("rain_mm") > 0).alias("wet_stations"),
            avg("rain_mm").alias("mean_mm"),
            wettest.value.alias("max_mm"),
            wettest.at.alias("wettest_station"),
        )
    )


def compute_catchment_totals(pool: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the mean and maximum daily rain of the reporting stations in each ``feature_pos``."""
    return (
        daily_rain(pool)
        .join(members.select("feature_pos", "station_code"), "station_code")
        .groupBy("feature_pos", "reading_date")
        .agg(
            count("*").alias("stations"),
            avg("rain_mm").alias("mean_mm"),
            F.max("rain_mm").alias("max_mm"),
        )
    )


def compute_monthly_anomalies(pool: DataFrame, *, min_years: int = 3) -> DataFrame:
    """Compare each complete month's rain with the station's normal for that calendar month.

    The normal is the mean over complete months only.
    """
    day_count = count_distinct_small(day(truncate_to_date()))
    monthly_totals = (
        plausible_readings(pool, RAIN)
        .groupBy("station_code", truncate_to_month().alias("month_start"))
        .agg(round_rain_total(F.sum("value")).alias("rain_mm"), day_count.alias("days"))
        .filter(col("days") == day(last_day("month_start")))
    )
    calendar_month_window = Window.partitionBy("station_code", month("month_start"))
    normal = avg("rain_mm").over(calendar_month_window)
    return monthly_totals.select(
        "station_code",
        "month_start",
        "rain_mm",
        count("*").over(calendar_month_window).alias("years"),
        normal.alias("normal_mm"),
        try_divide("rain_mm", normal).alias("ratio"),
        rank()
        .over(calendar_month_window.orderBy("rain_mm"))
        .cast("long")
        .alias("dry_rank"),
    ).filter(col("years") >= min_years)


def compute_peak_totals(
    rain: DataFrame, hours: Sequence[int] = PEAK_DURATIONS_HOURS
) -> DataFrame:
    """Find the maximum rolling rain total and its end time per station, year and duration.

    Durations are limited to four weeks. A zero reading never increases the rolling total, so only
    positive readings and each year's first timestamp are kept. Rows are partitioned by month, with
    the lookback period replicated from the previous month. Each window is summed from scratch, so
    an extreme value cannot affect the precision of windows that do not contain it.
    """
    max_duration = timedelta(hours=max(hours))
    if max_duration > timedelta(weeks=4):
        raise ValidationError("A window cannot be longer than the shortest month")

    def rolling_sum(duration_hours: int) -> Column:
        lookback_micros = (
            timedelta(hours=duration_hours) // timedelta(microseconds=1) - 1
        )
        return expr(
            "sum(value) OVER (PARTITION BY station_code, month ORDER BY datetime "
            f"RANGE BETWEEN INTERVAL {lookback_micros} MICROSECONDS PRECEDING AND CURRENT ROW)"
        )

    year = F.year(truncate_to_date()).alias("calendar_year")
    wet_readings = rain.filter(col("value") > 0).select(
        "station_code", year, "datetime", "value"
    )
    first_times_per_year = rain.groupBy("station_code", year).agg(
        F.min("datetime").alias("datetime")
    )
    overlap_month = trunc(
        (col("datetime") + interval_lit(max_duration)).cast("date"), "month"
    )
    totals = array(
        *[round_rain_total(rolling_sum(duration_hours)) for duration_hours in hours]
    )
    peak_total = peak("total", "datetime")
    return (
        wet_readings.unionByName(first_times_per_year.withColumn("value", lit(0.0)))
        .withColumn(
            "month", explode(array_distinct(array(truncate_to_month(), overlap_month)))
        )
        .withColumn("totals", map_from_arrays(lit(list(hours)), totals))
        .filter(col("month") == truncate_to_month())
        .select("*", explode("totals").alias("duration_hours", "total"))
        .groupBy("station_code", "calendar_year", "duration_hours")
        .agg(peak_total.value.alias("peak_mm"), peak_total.at.alias("ended_at"))
    )


def detect_storms(rain: DataFrame, max_break: timedelta = MAX_STORM_GAP) -> DataFrame:
    """Sessionize wet readings at most ``max_break`` apart, returning one row per storm.

    Wet readings in the same time bucket of that length always belong to the same storm, so they are
    pre-aggregated and only the buckets are sorted.
    """

    def storm_aggregates() -> list[Column]:
        peak_reading = peak("peak_mm", "peak_at")
        return [
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("wet_readings").alias("wet_readings"),
            F.sum("rain_mm").alias("rain_mm"),
            peak_reading.value.alias("peak_mm"),
            peak_reading.at.alias("peak_at"),
        ]

    wet_readings = rain.filter(col("value") > 0).withColumns(
        {
            **dict.fromkeys(("started_at", "ended_at", "peak_at"), col("datetime")),
            **dict.fromkeys(("rain_mm", "peak_mm"), col("value")),
            "wet_readings": lit(1),
        }
    )
    buckets = wet_readings.groupBy("station_code", time_bucket(max_break)).agg(
        *storm_aggregates()
    )
    station_window = Window.partitionBy("station_code").orderBy("started_at")
    gap = col("started_at") - lag("ended_at").over(station_window)
    return (
        buckets.withColumn("after_break", gap > interval_lit(max_break))
        .withColumn("storm", count_if("after_break").over(station_window))
        .groupBy("station_code", "storm")
        .agg(*storm_aggregates())
        .drop("storm")
    )


def detect_dry_periods(
    pool: DataFrame, *, wet_mm: float = 1.0, min_days: int = 10
) -> DataFrame:
    """Find runs of consecutive days with less than ``wet_mm`` of rain, and why each run ended."""
    station_window = Window.partitionBy("station_code").orderBy("reading_date")
    has_next_day = (
        datediff(lead("reading_date").over(station_window), "reading_date") == 1
    )
    return (
        daily_rain(pool)
        .withColumn("next_day_known", has_next_day)
        .filter(round_rain_total("rain_mm") < wet_mm)
        .withColumn(
            "spell", unix_date("reading_date") - row_number().over(station_window)
        )
        .groupBy("station_code", "spell")
        .agg(
            F.min("reading_date").alias("start_date"),
            F.max("reading_date").alias("end_date"),
            count("*").alias("days"),
            when(max_by("next_day_known", "reading_date"), "rain")
            .otherwise("no_data")
            .alias("ended_by"),
        )
        .filter(col("days") >= min_days)
        .drop("spell")
    )
