"""Closed-form fits per river station, computed as aggregates to avoid collecting station data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    day,
    exp,
    explode,
    greatest,
    lit,
    log,
    max_by,
    regr_intercept,
    regr_r2,
    regr_slope,
    stddev_samp,
    when,
    year,
)

from gaugeflow.functions.aggregates import count_distinct_small, has_multiple_values
from gaugeflow.functions.times import truncate_to_date, truncate_to_month
from gaugeflow.operators.joins import repartition_by_size
from gaugeflow.operators.readings import drop_incomplete_readings, plausible_readings
from gaugeflow.vocabulary import FLOW, STAGE

RETURN_PERIOD_YEARS = (2, 10, 50, 100)
EULER_GAMMA = 0.5772156649


def fit_rating_curves(
    pool: DataFrame, *, min_pairs: int = 30, tasks: int | None = None
) -> DataFrame:
    """Fit ``flow = coefficient * stage ^ exponent`` per station by log-log least squares.

    ``tasks`` is the number of partitions used to pair stage and flow readings. By default it is
    derived from the size of the pool.
    """

    def latest_value(variable: str) -> Column:
        return max_by("value", when(col("variable") == variable, col("seq")))

    readings = (
        drop_incomplete_readings(pool)
        .filter(col("variable").isin(STAGE, FLOW))
        .withColumn("month", truncate_to_month())
    )
    partition_key = ["station_code", "month"]
    partitioned = (
        readings.repartition(tasks, *partition_key)
        if tasks
        else repartition_by_size(readings, *partition_key)
    )
    pairs = (
        partitioned.groupBy(*partition_key, "datetime")
        .agg(latest_value(STAGE).alias("stage"), latest_value(FLOW).alias("flow"))
        .filter((col("stage") > 0) & (col("flow") > 0))
        .filter(greatest("stage", "flow") < float("inf"))
    )
    log_columns = log("flow"), log("stage")
    return (
        pairs.groupBy("station_code")
        .agg(
            count("*").alias("pairs"),
            exp(regr_intercept(*log_columns)).alias("coefficient"),
            regr_slope(*log_columns).alias("exponent"),
            regr_r2(*log_columns).alias("r_squared"),
            F.min("stage").alias("min_stage"),
            F.max("stage").alias("max_stage"),
            (has_multiple_values("stage") & has_multiple_values("flow")).alias(
                "determined"
            ),
        )
        .filter(col("determined") & (col("pairs") >= min_pairs))
        .drop("determined")
    )


def estimate_flood_levels(
    pool: DataFrame,
    return_years: Sequence[int] = RETURN_PERIOD_YEARS,
    *,
    min_days: int = 300,
    min_years: int = 5,
) -> DataFrame:
    """Estimate the flow for each return period from a Gumbel fit to annual peak flows.

    The fit uses the method of moments and only years with at least ``min_days`` observed days.
    """
    annual_peaks = (
        plausible_readings(pool, FLOW)
        .groupBy("station_code", truncate_to_month().alias("month"))
        .agg(
            F.max("value").alias("peak"),
            count_distinct_small(day(truncate_to_date())).alias("days"),
        )
        .groupBy("station_code", year("month"))
        .agg(F.max("peak").alias("peak"), F.sum("days").alias("days"))
        .filter(col("days") >= min_days)
    )
    scale = stddev_samp("peak") * math.sqrt(6) / math.pi
    reduced_variate = -log(-log(1 - 1 / col("return_years")))
    flow = col("mean") + col("scale") * (reduced_variate - EULER_GAMMA)
    return (
        annual_peaks.groupBy("station_code")
        .agg(count("*").alias("years"), avg("peak").alias("mean"), scale.alias("scale"))
        .filter(col("years") >= min_years)
        .withColumn("return_years", explode(lit(list(return_years))))
        .select("station_code", "return_years", "years", flow.alias("flow"))
    )
