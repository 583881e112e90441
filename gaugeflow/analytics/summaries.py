"""Daily summaries and approximate statistics over all readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    substring,
    when,
    xxhash64,
)

from gaugeflow.functions.times import (
    truncate_to_date,
    truncate_to_month,
    seconds_between,
)
from gaugeflow.operators.joins import lookup_join
from gaugeflow.operators.readings import drop_incomplete_readings, plausible_readings
from gaugeflow.schemas import READING_KEY_COLUMNS
from gaugeflow.vocabulary import FLOW, LEVEL, RAIN, STAGE

PERCENTILES = (50, 90, 99)
# The relative rank error of approximate percentiles is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000
# 2^14 HyperLogLog registers give distinct counts a 0.8% standard error in at most 16 kB.
SKETCH_BITS = 14


def build_daily_station_summary(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate to one row per station and date: total rain, and mean level, flow and stage."""

    def value_for(variable: str) -> Column:
        return when(col("variable") == variable, col("value"))

    daily = (
        plausible_readings(readings)
        .groupBy("station_code", truncate_to_date().alias("reading_date"))
        .agg(
            F.sum(value_for(RAIN)).alias("rain_mm"),
            avg(value_for(LEVEL)).alias("level_mean"),
            avg(value_for(FLOW)).alias("flow_mean"),
            avg(value_for(STAGE)).alias("stage_mean"),
            count("*").alias("readings"),
        )
    )
    station_cols = ["station_type", "basin"]
    enriched = daily.join(
        stations.select("station_code", *station_cols), "station_code", "left"
    )
    return enriched.select(*daily.columns[:2], *station_cols, *daily.columns[2:])


def estimate_value_quantiles(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Estimate percentiles of the plausible values per basin and variable."""
    basins = stations.select("station_code", "basin")
    enriched = lookup_join(
        plausible_readings(readings),
        basins,
        ["station_code"],
        "left",
        spread_by=["datetime"],
    ).fillna({"basin": "unknown"})
    return _estimate_quantiles(enriched, ["basin", "variable"], "value", "estimate")


def estimate_arrival_delay_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate percentiles of the delay from measurement to first fetch, per variable and month."""
    delays = (
        drop_incomplete_readings(readings)
        .groupBy(*READING_KEY_COLUMNS)
        .agg(F.min("fetched_at").alias("arrived_at"))
        .select(
            "variable",
            truncate_to_month().alias("month_start"),
            seconds_between(col("datetime"), col("arrived_at")).alias("delay"),
        )
    )
    return _estimate_quantiles(
        delays, ["variable", "month_start"], "delay", "delay_seconds"
    )


def build_station_sketches(readings: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the reporting stations per variable and month.

    Sketches of later readings can be appended incrementally: their union counts each station once.
    """
    return (
        drop_incomplete_readings(readings)
        .select("variable", truncate_to_month().alias("month_start"), "station_code")
        .distinct()
        .groupBy("variable", "month_start")
        .agg(hll_sketch_agg(xxhash64("station_code"), SKETCH_BITS).alias("sketch"))
    )


def estimate_reporting_stations(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``stations`` per variable and ``period`` (month, year and ``all``)."""
    month = col("month_start").cast("string")
    periods = array(substring(month, 1, 7), substring(month, 1, 4), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("variable", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("stations"))
    )


def _estimate_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    aggregated = df.groupBy(*keys).agg(
        count("*").alias("readings"),
        percentile_approx(value_col, probabilities, RANK_ACCURACY).alias("estimates"),
    )
    by_percentile = map_from_arrays(lit(list(PERCENTILES)), "estimates")
    exploded = aggregated.select(
        "*", explode(by_percentile).alias("percentile", output_col)
    )
    return exploded.select(*keys, "percentile", "readings", output_col)
