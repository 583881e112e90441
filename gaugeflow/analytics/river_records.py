"""Daily flow and rain records per river station, for calibrating river models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    get,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from gaugeflow.analytics.quality import flag_readings
from gaugeflow.functions.aggregates import stable_mean
from gaugeflow.functions.times import truncate_to_date, truncate_to_month
from gaugeflow.operators.joins import bounded_task_count
from gaugeflow.operators.months import collect_by_day_of_month, with_nearby_totals
from gaugeflow.operators.stations import filter_by_type
from gaugeflow.schemas import SERIES_KEY_COLUMNS
from gaugeflow.sources.scratch import materialize
from gaugeflow.vocabulary import FLOW, RAIN, RIVER_GAUGE, STAGE

# Sources of a daily flow value, in order of preference.
MEASURED = "measured"
RATED = "rated"
INTERPOLATED = "interpolated"
MISSING = "missing"

MAX_GAP_DAYS = 7

_STATION_DATE_KEYS = ["station_code", "reading_date"]


def screen_river_readings(pool: DataFrame) -> DataFrame:
    """Return the current river readings, with any quality flag in ``reject_reason``.

    Flagged readings sort last in each partition, so scans for them can skip the other stored rows.
    """
    return flag_readings(pool, of_rivers=True).sortWithinPartitions("reject_reason")


def screen_rain_readings(pool: DataFrame) -> DataFrame:
    """Run `aggregate_screened_days` on non-river series, collecting daily ``totals`` per ``month``.

    Monthly rows have the month start as ``datetime`` and the monthly sum as ``value``. Flagged
    readings remain separate rows, so every station with at least one reading is in the output.
    """
    return (
        aggregate_screened_days(flag_readings(pool, of_rivers=False))
        .withColumn("day", F.day("reading_date"))
        .groupBy(*SERIES_KEY_COLUMNS, "month", "datetime", "reject_reason")
        .agg(
            zeroifnull(F.sum("value")).alias("value"),
            collect_by_day_of_month("value").alias("totals"),
        )
        .withColumn(
            "datetime", coalesce("datetime", col("month").cast("timestamp_ntz"))
        )
    )


def aggregate_screened_days(
    readings: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Aggregate each series' valid readings to a daily ``value``: sum for rain, mean otherwise.

    ``readings`` is the output of `flag_readings`. Each flagged reading remains a separate row with
    its ``datetime`` and ``reject_reason``.
    """
    flagged_time = when(col("reject_reason").isNotNull(), col("datetime")).alias(
        "datetime"
    )
    daily_value = when(col("variable") == RAIN, F.sum("value")).otherwise(
        stable_mean("value")
    )
    return (
        readings.withColumn("month", truncate_to_month())
        .repartition(
            num_partitions or bounded_task_count(readings), *SERIES_KEY_COLUMNS, "month"
        )
        .groupBy(
            *SERIES_KEY_COLUMNS,
            "month",
            truncate_to_date().alias("reading_date"),
            flagged_time,
            "reject_reason",
        )
        .agg(daily_value.alias("value"))
    )


def impute_daily_flows(
    daily_values: DataFrame,
    stations: DataFrame,
    rating_curves: DataFrame,
    max_gap_days: int = MAX_GAP_DAYS,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return daily ``flow`` and ``flow_source`` from each river station's first to last measured flow.

    A day without a measured flow is estimated from its stage, if the stage is within the fitted
    range of the station's rating curve. Remaining gaps of up to ``max_gap_days`` are linearly
    interpolated, and longer gaps stay missing. Each station's window partition has one row per day.
    """

    def pivot_value(variable: str) -> Column:
        return F.max(when(col("variable") == variable, col("value")))

    river_stations = filter_by_type(stations, RIVER_GAUGE).select("station_code")
    measured_flow = col("measured")
    stage = col("stage")
    date = col("reading_date")
    is_in_range = stage.between(col("min_stage"), col("max_stage"))
    rated_flow = when(is_in_range, col("coefficient") * F.pow(stage, "exponent"))
    station_window = Window.partitionBy("station_code")
    measured_date = when(measured_flow.isNotNull(), date)
    is_in_record_period = date.between(
        F.min(measured_date).over(station_window),
        F.max(measured_date).over(station_window),
    )
    known_flows = (
        daily_values.filter(col("variable").isin(FLOW, STAGE))
        .repartition(num_partitions or bounded_task_count(daily_values), "station_code")
        .join(river_stations, "station_code", "left_semi")
        .groupBy(*_STATION_DATE_KEYS)
        .agg(pivot_value(FLOW).alias("measured"), pivot_value(STAGE).alias("stage"))
        .join(rating_curves, "station_code", "left")
        .withColumns(
            {
                "flow": coalesce(measured_flow, rated_flow),
                "in_record": is_in_record_period,
            }
        )
        .filter(col("in_record") & col("flow").isNotNull())
        .withColumn(
            "flow_source", when(measured_flow.isNull(), RATED).otherwise(MEASURED)
        )
    )
    return _expand_gap_days(
        known_flows.select(*_STATION_DATE_KEYS, "flow", "flow_source"), max_gap_days
    )


def with_nearby_rain(
    records: DataFrame,
    daily_values: DataFrame,
    gauges: DataFrame,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rain_mm`` and ``gauge_code`` from each station's top-ranked gauge with data that day.

    Records and rain are joined as monthly arrays. ``daily_values`` may already be in that form, as
    returned by `screen_rain_readings`. Each station's rows are co-located in one of
    ``num_partitions`` partitions.
    """
    month_keys = ["station_code", "month"]
    day = F.day("reading_date")
    date_columns = {"month": truncate_to_month("reading_date"), "day": day}
    rain = daily_values.filter(col("variable") == RAIN)
    num_partitions = num_partitions or bounded_task_count(daily_values)
    if "totals" in rain.columns:
        rain = rain.repartition(num_partitions, *month_keys)
    else:
        rain_by_month = (
            rain.withColumns(date_columns)
            .repartition(num_partitions, *month_keys)
            .groupBy(*month_keys)
        )
        rain = rain_by_month.agg(collect_by_day_of_month("value").alias("totals"))
    records_array = collect_list(struct(*records.drop("station_code").columns)).alias(
        "records"
    )
    monthly_records = materialize(
        records.withColumns(date_columns).groupBy(*month_keys).agg(records_array)
    )
    ranked_gauges = gauges.withColumnRenamed("gauge_code", "neighbour_code")
    neighbour_pairs = monthly_records.select(*month_keys).join(
        ranked_gauges, "station_code"
    )
    best_gauge = get(
        F.filter("nearby", lambda gauge: gauge["totals"][day - 1].isNotNull()), 0
    )
    return (
        with_nearby_totals(
            monthly_records, neighbour_pairs, rain, num_partitions, by="gauge_rank"
        )
        .select("station_code", "nearby", inline("records"))
        .withColumn("best", best_gauge)
        .select(
            *records.columns,
            col("best.totals")[day - 1].alias("rain_mm"),
            col("best.neighbour_code").alias("gauge_code"),
        )
    )


def _expand_gap_days(known_flows: DataFrame, max_gap_days: int) -> DataFrame:
    """Add a row for each day between known flows, interpolating gaps of up to ``max_gap_days``."""
    station_window = Window.partitionBy("station_code").orderBy("reading_date")
    days_to_next = col("step")
    offset = col("offset")
    flow = col("flow")
    is_known = offset == 0
    is_short_gap = days_to_next - 1 <= max_gap_days
    interpolated_flow = flow + (col("next_flow") - flow) * offset / days_to_next
    flow_source = when(is_known, col("flow_source")).when(is_short_gap, INTERPOLATED)
    return (
        known_flows.withColumn(
            "step", datediff(lead("reading_date").over(station_window), "reading_date")
        )
        .withColumn("next_flow", lead(flow).over(station_window))
        .withColumn(
            "offset", explode(sequence(lit(0), coalesce(days_to_next, lit(1)) - 1))
        )
        .select(
            "station_code",
            date_add("reading_date", offset).alias("reading_date"),
            when(is_known, flow).when(is_short_gap, interpolated_flow).alias("flow"),
            flow_source.otherwise(MISSING).alias("flow_source"),
        )
    )
