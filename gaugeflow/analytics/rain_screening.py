"""Check each gauge's daily rain against the nearest gauges that reported on the same day.

The set of reporting gauges varies by day, but a daily nearest-neighbour search would be mostly
redundant. A single search per month therefore finds the neighbours for all of its days, and daily
totals are shuffled as one array per month.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    date_add,
    day,
    floor,
    get,
    inline,
    rint,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from gaugeflow.analytics.rain import round_rain_total
from gaugeflow.functions.aggregates import bitmask_agg
from gaugeflow.functions.sphere import has_position
from gaugeflow.operators.joins import bounded_task_count
from gaugeflow.operators.months import collect_by_day_of_month, with_nearby_totals
from gaugeflow.operators.nearest import find_nearest_per_occasion
from gaugeflow.operators.readings import get_daily_rain_by_month
from gaugeflow.schemas import POSITION_COLUMNS
from gaugeflow.sources.scratch import materialize

UNCHECKED = "unchecked"
TOO_WET = "too_wet"
TOO_DRY = "too_dry"
CONSISTENT = "consistent"

_STATION_DATE_KEYS = ["station_code", "reading_date"]
# Totals are compared in whole thousandths of a millimetre, which doubles represent exactly.
_UNITS_PER_MM = 1000


@dataclass(frozen=True, kw_only=True)
class NeighbourRule:
    """Thresholds for flagging a daily total as suspect.

    Attributes:
        radius_km: Maximum distance to a neighbour, compared to the nearest metre.
        neighbours: Number of nearest neighbours to use. Ties go to the lower station code.
        min_neighbours: Minimum number of neighbours. With fewer, the total is left unchecked.
        factor: Multiplicative tolerance between a total and its neighbours' median, either way.
        allowance_mm: Absolute tolerance added after applying ``factor``.
        shortlist: Number of nearest candidates tried first per month. Does not affect results.
    """

    radius_km: float = 100.0
    neighbours: int = 5
    min_neighbours: int = 2
    factor: float = 2.0
    allowance_mm: float = 5.0
    shortlist: int = 24


def check_against_neighbours(
    pool: DataFrame, stations: DataFrame, rule: NeighbourRule = NeighbourRule()
) -> DataFrame:
    """Return each daily ``rain_mm`` with its ``neighbours`` count, ``median_mm`` and ``verdict``.

    A gauge that is missing from ``stations`` or has no position has no neighbours and is never used
    as one. Suspect totals are still used as neighbours, so verdicts are independent of each other.
    """
    gauge_months = materialize(_aggregate_gauge_months(pool, stations))
    geolocated_months = gauge_months.filter(has_position())
    neighbour_pairs = find_nearest_per_occasion(
        geolocated_months,
        geolocated_months,
        rule.neighbours + 1,
        within=["month"],
        max_distance_m=1000 * rule.radius_km,
        shortlist=rule.shortlist,
    ).filter(col("neighbour_code") != col("station_code"))
    gauge_totals = gauge_months.select("station_code", "month", "totals")
    totals_with_neighbours = with_nearby_totals(
        gauge_totals, neighbour_pairs, geolocated_months, bounded_task_count(pool)
    )
    return _with_verdict(
        _collect_daily_neighbour_totals(totals_with_neighbours, rule), rule
    )


def _aggregate_gauge_months(pool: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate daily rain to one row per gauge and ``month``.

    Each row has the gauge's position, daily ``totals`` and an ``occasions`` bitmask of their days.
    """
    total = rint(round_rain_total("rain_mm") * _UNITS_PER_MM)
    return (
        get_daily_rain_by_month(pool)
        .withColumns({"day": day("reading_date"), "total": total})
        .groupBy("station_code", "month")
        .agg(
            collect_by_day_of_month("total").alias("totals"),
            bitmask_agg(col("day")).alias("occasions"),
        )
        .join(
            stations.select("station_code", *POSITION_COLUMNS), "station_code", "left"
        )
    )


def _collect_daily_neighbour_totals(
    gauge_months: DataFrame, rule: NeighbourRule
) -> DataFrame:
    """Explode to one ``total`` per day, with the nearest reporting gauges' totals in ``nearby``."""

    def build_day_struct(total: Column, index: Column) -> Column:
        same_day_totals = array_compact(
            transform("nearby", lambda gauge: gauge["totals"][index])
        )
        nearest_totals = when(
            total.isNotNull(), F.slice(same_day_totals, 1, rule.neighbours)
        )
        return struct(
            index.alias("index"), total.alias("total"), nearest_totals.alias("nearby")
        )

    daily_totals = gauge_months.select(
        "station_code", "month", inline(transform("totals", build_day_struct))
    )
    return daily_totals.dropna(subset="total").withColumn(
        "reading_date", date_add("month", "index")
    )


def _with_verdict(daily_totals: DataFrame, rule: NeighbourRule) -> DataFrame:
    def exceeds_tolerance(value: Column, reference: Column) -> Column:
        return value > rule.allowance_mm * _UNITS_PER_MM + rule.factor * reference

    n_neighbours = col("neighbours")
    total = col("total")
    median = col("median")
    median_low, median_high = (
        get("nearby", floor(n / 2).cast("int"))
        for n in (n_neighbours - 1, n_neighbours)
    )
    verdict = (
        when(n_neighbours < rule.min_neighbours, UNCHECKED)
        .when(exceeds_tolerance(total, median), TOO_WET)
        .when(exceeds_tolerance(median, total), TOO_DRY)
        .otherwise(CONSISTENT)
    )
    return (
        daily_totals.withColumn("nearby", sort_array(coalesce("nearby", array())))
        .withColumn("neighbours", size("nearby").cast("long"))
        .withColumn("median", (median_low + median_high) / 2)
        .select(
            *_STATION_DATE_KEYS,
            (total / _UNITS_PER_MM).alias("rain_mm"),
            "neighbours",
            (median / _UNITS_PER_MM).alias("median_mm"),
            verdict.alias("verdict"),
        )
    )
