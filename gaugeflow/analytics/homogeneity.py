"""Homogeneity tests for long records: multi-year trends and drift relative to nearby gauges."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    day,
    desc,
    last_day,
    lit,
    median,
    month,
    posexplode,
    signum,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    year,
    zeroifnull,
)

from gaugeflow.functions.sphere import has_position
from gaugeflow.functions.times import truncate_to_month
from gaugeflow.operators.discs import sum_within_radius
from gaugeflow.operators.readings import daily_flow, daily_rain, filter_by_stations
from gaugeflow.operators.stations import filter_by_type
from gaugeflow.schemas import POSITION_COLUMNS, SERIES_KEY_COLUMNS
from gaugeflow.sources.scratch import materialize
from gaugeflow.vocabulary import FLOW, RAIN, RAIN_GAUGE

# Two-tailed critical value of the standard normal distribution at the 5% significance level.
Z_CRITICAL_VALUE = 1.96


def compute_seasonal_trends(
    pool: DataFrame, *, min_days: int = 25, min_months: int = 60
) -> DataFrame:
    """Compute the seasonal Kendall test and slope for each long rain and flow series.

    Monthly means of daily values are compared only with the same month of other years, so that
    seasonality is not mistaken for a trend. ``score`` is the number of increasing pairs minus the
    number of decreasing pairs, and ``slope_per_year`` is the median pairwise slope. See Hirsch,
    Slack and Smith, *Techniques of trend analysis for monthly water quality data* (1982). The
    number of pairs per series is bounded by its time span.
    """

    def variance_term(count: Column) -> Column:
        return count * (count - 1) * (2 * count + 5)

    def to_long_format(daily_df: DataFrame, variable: str) -> DataFrame:
        return daily_df.toDF("station_code", "day", "value").withColumn(
            "variable", lit(variable)
        )

    monthly_means = (
        to_long_format(daily_rain(pool), RAIN)
        .union(to_long_format(daily_flow(pool), FLOW))
        .groupBy(
            *SERIES_KEY_COLUMNS, year("day").alias("year"), month("day").alias("season")
        )
        .agg(F.round(avg("value"), 6).alias("mean"), F.count("*").alias("days"))
        .filter(col("days") >= min_days)
        .withColumn(
            "months", F.count("*").over(Window.partitionBy(*SERIES_KEY_COLUMNS))
        )
        .filter(col("months") >= min_months)
    )
    season_window = Window.partitionBy(*SERIES_KEY_COLUMNS, "season").orderBy("year")
    prior_means = collect_list(struct("year", "mean")).over(
        season_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    slopes = transform(
        "earlier",
        lambda prior: (col("mean") - prior["mean"]) / (col("year") - prior["year"]),
    )
    # Each month increments its season's variance, minus a correction for ties with earlier years.
    n_prior = size("slopes").cast("long")
    n_ties = size(F.filter("slopes", lambda s: s == 0))
    variance_increment = (
        variance_term(n_prior + 1)
        - variance_term(n_prior)
        - variance_term(n_ties + 1)
        + variance_term(n_ties)
    )
    score, z = col("score"), col("z")
    trend = when(z > Z_CRITICAL_VALUE, "rising").when(z < -Z_CRITICAL_VALUE, "falling")
    return (
        monthly_means.withColumn("earlier", prior_means)
        .withColumn("slopes", slopes)
        .withColumn("growth", variance_increment)
        .select(
            *SERIES_KEY_COLUMNS,
            "months",
            "growth",
            posexplode("slopes").alias("n", "slope"),
        )
        .groupBy(*SERIES_KEY_COLUMNS, "months")
        .agg(
            F.sum(signum("slope").cast("long")).alias("score"),
            median("slope").alias("slope_per_year"),
            (F.sum(when(col("n") == 0, col("growth"))) / 18).alias("variance"),
        )
        .withColumn(
            "z", zeroifnull(try_divide(score - signum(score), sqrt("variance")))
        )
        .withColumn("trend", trend.otherwise("none"))
        .drop("variance")
    )


def compute_double_mass_curves(
    pool: DataFrame, stations: DataFrame, *, radius_km: float = 100.0
) -> DataFrame:
    """Compare each daily rain gauge's cumulative rain with its neighbours' mean, month by month.

    Only complete months with at least one neighbour are included. A gauge that was relocated or has
    drifted shows a breakpoint month at which ``ratio_so_far`` and ``ratio_after`` diverge.
    """
    gauges = (
        filter_by_type(stations, RAIN_GAUGE)
        .filter(has_position())
        .select("station_code", *POSITION_COLUMNS)
    )
    monthly_totals = materialize(
        daily_rain(filter_by_stations(pool, gauges))
        .groupBy("station_code", truncate_to_month("reading_date").alias("month_start"))
        .agg(F.sum("rain_mm").alias("rain_mm"), F.count("*").alias("days"))
        .filter(col("days") == day(last_day("month_start")))
        .join(gauges, "station_code")
    )
    gauge_window = Window.partitionBy("station_code")
    cumulative_window = gauge_window.orderBy("month_start")
    following_window = gauge_window.orderBy(desc("month_start")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    gauge_sum = F.sum("rain_mm")
    regional_sum = F.sum("regional_mm")
    return (
        sum_within_radius(
            monthly_totals, "rain_mm", 1000 * radius_km, within=["month_start"]
        )
        .filter(col("neighbours") > 0)
        .withColumn("regional_mm", col("neighbour_total") / col("neighbours"))
        .select(
            *["station_code", "month_start", "rain_mm", "neighbours", "regional_mm"],
            gauge_sum.over(cumulative_window).alias("cumulative_mm"),
            regional_sum.over(cumulative_window).alias("cumulative_regional_mm"),
            try_divide(
                gauge_sum.over(cumulative_window), regional_sum.over(cumulative_window)
            ).alias("ratio_so_far"),
            try_divide(
                gauge_sum.over(following_window), regional_sum.over(following_window)
            ).alias("ratio_after"),
        )
    )
