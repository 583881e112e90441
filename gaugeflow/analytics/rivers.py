"""Flow statistics, floods and the response of rivers to rain."""

from collections.abc import Iterable, Iterator, Sequence
from datetime import timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    datediff,
    explode,
    floor,
    lag,
    lit,
    map_from_arrays,
    percentile,
    sequence,
    signum,
    stddev_pop,
    try_divide,
    unix_date,
    when,
    year,
)

from gaugeflow.functions.aggregates import peak, has_multiple_values
from gaugeflow.functions.times import truncate_to_date, interval_lit
from gaugeflow.operators.joins import lookup_join, repartition_by_size
from gaugeflow.operators.nearest import find_nearest_stations
from gaugeflow.operators.readings import (
    daily_flow,
    daily_rain,
    aggregate_daily,
    drop_incomplete_readings,
    filter_by_stations,
    plausible_readings,
)
from gaugeflow.operators.sequences import collapse_runs, exact_percentile, time_block
from gaugeflow.operators.stations import filter_by_type
from gaugeflow.schemas import SERIES_KEY_COLUMNS
from gaugeflow.session import register_pickle_by_value
from gaugeflow.sources.scratch import materialize
from gaugeflow.vocabulary import FLOW, RAIN, RAIN_GAUGE, RIVER_GAUGE, RIVER_VARIABLES

register_pickle_by_value(__name__)

EXCEEDANCE_PERCENTS = (5, 10, 25, 50, 75, 90, 95)
LOW_FLOW_DAYS = 7


def compute_flow_duration_curves(
    pool: DataFrame,
    percents: Sequence[int] = EXCEEDANCE_PERCENTS,
    *,
    min_days: int = 30,
) -> DataFrame:
    """Compute the daily flow each station equals or exceeds for given percentages of the time."""
    quantiles = [(100 - percent) / 100 for percent in percents]
    curves = (
        repartition_by_size(daily_flow(pool), "station_code")
        .groupBy("station_code")
        .agg(F.count("*").alias("days"), percentile("flow", quantiles).alias("flows"))
        .filter(col("days") >= min_days)
    )
    points = explode(map_from_arrays(lit(list(percents)), "flows"))
    exploded_curves = curves.select("*", points.alias("exceedance_pct", "flow"))
    return exploded_curves.select("station_code", "exceedance_pct", "days", "flow")


def compute_annual_flow_stats(pool: DataFrame) -> DataFrame:
    """Compute days with data, mean flow, peak flow and seven-day low flow per station and year."""
    daily_peak = peak("value", "datetime")
    annual_peak = peak("peak_flow", "peak_at")
    daily_flows = aggregate_daily(
        pool,
        FLOW,
        avg("value").alias("flow"),
        daily_peak.value.alias("peak_flow"),
        daily_peak.at.alias("peak_at"),
    )
    station_window = Window.partitionBy("station_code").orderBy("day_number")
    week_window = station_window.rangeBetween(1 - LOW_FLOW_DAYS, 0)
    is_full_week = F.count("*").over(week_window) == LOW_FLOW_DAYS
    return (
        repartition_by_size(daily_flows, "station_code")
        .withColumn("day_number", unix_date("reading_date"))
        .withColumn("week_flow", when(is_full_week, avg("flow").over(week_window)))
        .groupBy("station_code", year("reading_date").alias("calendar_year"))
        .agg(
            F.count("*").alias("days"),
            avg("flow").alias("mean_flow"),
            annual_peak.value.alias("peak_flow"),
            annual_peak.at.alias("peak_at"),
            F.min("week_flow").alias("low_7day"),
        )
    )


def detect_high_water_events(
    pool: DataFrame,
    *,
    percent: int = 95,
    min_readings: int = 100,
    max_gap: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Find the periods in which a river series exceeded its own exact ``percent`` percentile."""
    readings = materialize(plausible_readings(pool, *RIVER_VARIABLES))
    thresholds = materialize(
        exact_percentile(readings, SERIES_KEY_COLUMNS, "value", percent)
        .filter(col("size") >= min_readings)
        .select(*SERIES_KEY_COLUMNS, col("percentile").alias("threshold"))
    )
    labelled_readings = lookup_join(
        readings, thresholds, SERIES_KEY_COLUMNS, spread_by=["datetime"]
    ).withColumns(
        {
            "is_high": col("value") > col("threshold"),
            "readings": lit(1),
            "peak_value": col("value"),
            "peak_at": col("datetime"),
        }
    )
    event_peak = peak("peak_value", "peak_at")
    measures = {
        "readings": F.sum("readings"),
        "peak_value": event_peak.value,
        "peak_at": event_peak.at,
        "threshold": F.min("threshold"),
    }
    runs = collapse_runs(
        labelled_readings,
        SERIES_KEY_COLUMNS,
        "datetime",
        time_block(),
        label="is_high",
        measures=measures,
        max_gap=interval_lit(max_gap),
    )
    return runs.filter("is_high").select(
        *SERIES_KEY_COLUMNS,
        col("first").alias("started_at"),
        col("last").alias("ended_at"),
        *measures,
    )


def find_nearest_gauges(
    pool: DataFrame, stations: DataFrame, count: int = 3
) -> DataFrame:
    """Find each river station's nearest daily rain gauges that have at least one rain reading."""
    stations_with_rain = (
        drop_incomplete_readings(pool)
        .filter(col("variable") == RAIN)
        .select("station_code")
        .distinct()
    )
    gauges = filter_by_type(stations, RAIN_GAUGE).join(
        stations_with_rain, "station_code", "left_semi"
    )
    matches = find_nearest_stations(
        filter_by_type(stations, RIVER_GAUGE), gauges, count
    )
    return matches.withColumnsRenamed(
        {"neighbour_rank": "gauge_rank", "neighbour_code": "gauge_code"}
    )


def correlate_flow_with_rain(
    pool: DataFrame, stations: DataFrame, *, max_lag_days: int = 7, min_pairs: int = 30
) -> DataFrame:
    """Correlate each river station's daily flow with lagged rain at its nearest gauge.

    Flow and rain are joined on short date buckets, and a day's rain is replicated to the next
    bucket if the maximum lag extends into it. Day pairs are therefore generated after the shuffle
    and aggregated immediately.
    """
    matches = materialize(
        find_nearest_gauges(pool, stations, 1).select("station_code", "gauge_code")
    )
    gauges = matches.select(col("gauge_code").alias("station_code"))

    def date_bucket(offset_days: int) -> Column:
        return floor((unix_date("reading_date") + offset_days) / (2 * max_lag_days + 1))

    rain = daily_rain(filter_by_stations(pool, gauges)).select(
        col("station_code").alias("gauge_code"),
        col("reading_date").alias("rain_date"),
        "rain_mm",
        explode(sequence(date_bucket(0), date_bucket(max_lag_days))).alias("period"),
    )
    stddev_product = stddev_pop("flow") * stddev_pop("rain_mm")
    correlation = try_divide(covar_pop("flow", "rain_mm"), stddev_product)
    clamped_correlation = when(F.abs(correlation) > 1, signum(correlation)).otherwise(
        correlation
    )
    flows = daily_flow(filter_by_stations(pool, matches)).join(matches, "station_code")
    flows = flows.withColumn("period", date_bucket(0))
    return (
        lookup_join(
            flows, rain, ["gauge_code", "period"], spread_by=["station_code"], salts=4
        )
        .withColumn("lag_days", datediff("reading_date", "rain_date"))
        .filter(col("lag_days").between(0, max_lag_days))
        .groupBy("station_code", "lag_days", "gauge_code")
        .agg(
            F.count("*").alias("pairs"),
            when(
                has_multiple_values("flow") & has_multiple_values("rain_mm"),
                clamped_correlation,
            ).alias("correlation"),
        )
        .filter(col("pairs") >= min_pairs)
    )


def separate_baseflow(pool: DataFrame, recession: float = 0.925) -> DataFrame:
    """Return daily ``flow`` and its ``baseflow`` from one forward pass of the Lyne-Hollick filter.

    Each day depends on the previous day's clamped result, which window functions cannot express.
    Spark sorts the daily flows, and ``mapInArrow`` streams over them with only that result as state.
    """
    station_window = Window.partitionBy("station_code").orderBy("reading_date")
    is_consecutive_day = (
        datediff("reading_date", lag("reading_date").over(station_window)) == 1
    )
    flow_change = when(
        is_consecutive_day, col("flow") - lag("flow").over(station_window)
    )
    return (
        repartition_by_size(daily_flow(pool), "station_code")
        .withColumn("change", flow_change)
        .sortWithinPartitions("station_code", "reading_date")
        .mapInArrow(
            partial(_apply_lyne_hollick_filter, recession),
            "station_code string, reading_date date, flow double, baseflow double",
        )
    )


def _apply_lyne_hollick_filter(
    recession: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace ``change`` with ``baseflow`` in each batch.

    A null ``change`` means the previous day has no flow value, which resets quickflow to 0.
    """
    gain, quickflow = (1 + recession) / 2, 0.0
    for batch in batches:
        baseflows = []
        for flow, change in zip(batch["flow"].to_pylist(), batch["change"].to_pylist()):
            quickflow = 0.0 if change is None else recession * quickflow + gain * change
            quickflow = min(max(quickflow, 0.0), flow)
            baseflows.append(flow - quickflow)
        yield batch.drop_columns("change").append_column(
            "baseflow", pa.array(baseflows, pa.float64())
        )
