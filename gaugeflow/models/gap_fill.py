"""Impute missing days for daily rain gauges from neighbouring stations.

Each estimate starts from the gauge's seasonal normal and is adjusted towards that day's rainfall
at nearby stations. A regression learns the size of the adjustment for each distance range, so a
gauge without close neighbours stays near its normal. One day of every month is held out from
training and from the normals as the test set.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    day,
    exp,
    explode,
    get,
    greatest,
    lag,
    lead,
    lit,
    month,
    nvl2,
    sequence,
    try_divide,
    when,
)

from gaugeflow.functions.sphere import has_position
from gaugeflow.models.training import (
    Scores,
    build_features_column,
    fit_and_save,
    predict_regression,
    report_scores,
)
from gaugeflow.operators.joins import bounded_task_count
from gaugeflow.operators.months import collect_by_day_of_month, with_nearby_totals
from gaugeflow.operators.nearest import find_nearest_stations
from gaugeflow.operators.readings import get_daily_rain_by_month
from gaugeflow.operators.stations import filter_by_type
from gaugeflow.schemas import POSITION_COLUMNS
from gaugeflow.sources.scratch import materialize
from gaugeflow.vocabulary import RAIN_GAUGE

HOLDOUT_DAY = 15
NEIGHBOURS = 5
# Distances at which a neighbour's weight decays to 1/e.
RANGES_KM = (15, 50, 150)
# Weight of a gauge's own normal relative to its neighbours.
NORMAL_WEIGHT = 0.1

_STATION_DAY_KEY = ["station_code", "reading_date"]


def build_rain_examples(pool: DataFrame, stations: DataFrame) -> DataFrame:
    """Build one example per daily rain gauge and date in its period of record.

    ``observed_mm`` is null on missing days.
    """
    station_months = materialize(
        get_daily_rain_by_month(pool)
        .withColumn("day", day("reading_date"))
        .groupBy("station_code", "month")
        .agg(
            collect_by_day_of_month("rain_mm").alias("totals"),
            F.min("reading_date").alias("first_date"),
            F.max("reading_date").alias("last_date"),
        )
        .join(
            stations.select("station_code", "station_type", *POSITION_COLUMNS),
            "station_code",
        )
    )
    station_window = Window.partitionBy("station_code")
    season_window = Window.partitionBy("station_code", month("reading_date"))
    overall_mean = coalesce(_leave_one_out_mean(station_window), lit(0.0))
    seasonal_mean = coalesce(_leave_one_out_mean(season_window), overall_mean)
    adjustments = [
        (col(f"rain_{km}") - seasonal_mean * col(f"weight_{km}"))
        / (col(f"weight_{km}") + NORMAL_WEIGHT)
        for km in RANGES_KM
    ]
    station_days = _expand_to_days(
        _with_nearby_gauges(station_months, bounded_task_count(pool))
    )
    return station_days.select(
        *_STATION_DAY_KEY,
        "observed_mm",
        build_features_column([overall_mean, seasonal_mean, *adjustments]),
    )


def train(examples: DataFrame, model_path: str) -> None:
    """Fit the model on all observed days outside the holdout set and save it."""
    training_examples = examples.withColumn("label", _non_holdout_rain()).filter(
        col("label").isNotNull()
    )
    regression = LinearRegression(solver="normal", regParam=1e-2)
    fit_and_save(regression, training_examples, model_path)


def fill_gaps(examples: DataFrame, model_path: str) -> DataFrame:
    """Return gap-filled series, where ``rain_mm`` is the observed value unless ``is_estimated``.

    Falls back to the gauge's seasonal normal if the model had no training examples.
    """
    scored = predict_regression(examples, model_path, untrained=col("features")[1])
    estimate = greatest("prediction", lit(0.0))
    return scored.select(
        *_STATION_DAY_KEY,
        coalesce("observed_mm", estimate).alias("rain_mm"),
        col("observed_mm").isNull().alias("is_estimated"),
        estimate.alias("estimated_mm"),
    )


def select_gap_and_holdout_estimates(filled_series: DataFrame) -> DataFrame:
    """Return the estimates for missing days (``gap``) and holdout days (``check``)."""
    is_gap = col("is_estimated")
    return filled_series.filter(is_gap | _is_holdout()).select(
        *_STATION_DAY_KEY,
        when(is_gap, "gap").otherwise("check").alias("kind"),
        when(~is_gap, col("rain_mm")).alias("observed_mm"),
        "estimated_mm",
    )


def evaluate(filled_series: DataFrame, report_path: str) -> Scores:
    """Report the holdout MSE of the model and of a per-gauge mean daily rainfall baseline."""
    observed = filled_series.filter(~col("is_estimated"))
    station_means = observed.groupBy("station_code").agg(
        avg("rain_mm").alias("mean_mm")
    )
    errors = [col(column) - col("rain_mm") for column in ("estimated_mm", "mean_mm")]
    holdout = observed.filter(_is_holdout()).join(station_means, "station_code")
    return report_scores(holdout, *errors, report_path)


def _is_holdout() -> Column:
    return day("reading_date") == HOLDOUT_DAY


def _non_holdout_rain() -> Column:
    return when(~_is_holdout(), col("observed_mm"))


def _leave_one_out_mean(window: WindowSpec) -> Column:
    rain = _non_holdout_rain()
    total = F.sum(rain).over(window) - coalesce(rain, lit(0.0))
    return try_divide(total, count(rain).over(window) - rain.isNotNull().cast("long"))


def _with_nearby_gauges(station_months: DataFrame, num_partitions: int) -> DataFrame:
    """Return the daily gauges' monthly rows with their neighbours' totals in ``nearby``.

    Neighbours are selected per month because the set of active stations changes over time.
    """
    with_position = station_months.filter(has_position())
    neighbour_pairs = find_nearest_stations(
        filter_by_type(with_position, RAIN_GAUGE),
        with_position,
        NEIGHBOURS + 1,
        within=["month"],
    ).filter(col("neighbour_code") != col("station_code"))
    gauge_months = filter_by_type(station_months, RAIN_GAUGE).drop(
        "station_type", *POSITION_COLUMNS
    )
    return with_nearby_totals(
        gauge_months, neighbour_pairs, with_position, num_partitions
    )


def _expand_to_days(gauge_months: DataFrame) -> DataFrame:
    """Explode monthly rows into one row per day of each gauge's period of record.

    Each day gets its neighbours' total weight and weighted rainfall per distance range. A monthly
    row also generates the missing days up to the gauge's next row. Daily rows are only created
    here, after the last shuffle.
    """
    station_window = Window.partitionBy("station_code").orderBy("month")
    ranks = range(NEIGHBOURS + 1)
    start = nvl2(lag("month").over(station_window), "month", "first_date")
    end = coalesce(date_sub(lead("month").over(station_window), 1), "last_date")
    neighbours = [get("nearby", rank) for rank in ranks]
    weight_columns = {
        f"weight_{km}_{rank}": exp(-neighbours[rank]["distance_m"] / (1000 * km))
        for km in RANGES_KM
        for rank in ranks
    }
    rain_columns = {
        f"rain_of_{rank}": get(neighbours[rank]["totals"], "index") for rank in ranks
    }

    def weighted_sums(km: int) -> list[Column]:
        terms = [(col(f"weight_{km}_{rank}"), col(f"rain_of_{rank}")) for rank in ranks]
        observed_weights = [
            when(rain.isNotNull(), weight).otherwise(0.0) for weight, rain in terms
        ]
        weighted_rain = [coalesce(weight * rain, lit(0.0)) for weight, rain in terms]
        return [
            sum(observed_weights).alias(f"weight_{km}"),
            sum(weighted_rain).alias(f"rain_{km}"),
        ]

    return (
        gauge_months.withColumns(
            {"start": datediff(start, "month"), "end": datediff(end, "month")}
        )
        .withColumns(weight_columns)
        .withColumn("index", explode(sequence("start", "end")))
        .withColumns(rain_columns)
        .select(
            "station_code",
            date_add("month", "index").alias("reading_date"),
            get("totals", "index").alias("observed_mm"),
            *[column for km in RANGES_KM for column in weighted_sums(km)],
        )
    )
