"""Filter and deduplicate the append-only pool to get current readings.

A reading is keyed by station, variable and time. Fetches can duplicate or revise readings; the row
with the highest ``seq`` wins regardless of fetch time, and a null never overwrites a value. Most
readings occur only once, so rows are shuffled before aggregation. Partitioning by series and time
bucket spreads a high-volume station over many tasks and keeps rows in runs that compress well.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    max_by,
    months_between,
    pmod,
    sequence,
    unix_date,
    when,
)

from gaugeflow.functions.aggregates import stable_mean
from gaugeflow.functions.times import (
    truncate_to_date,
    in_row_date_range,
    truncate_to_month,
)
from gaugeflow.operators.joins import (
    NUM_SALTS,
    bounded_task_count,
    can_broadcast,
    lookup_join,
    filter_by_keys,
    repartition_by_size,
    get_task_count_for_memory,
)
from gaugeflow.operators.sequences import number_rows, time_block
from gaugeflow.operators.skipping import prune_pool
from gaugeflow.schemas import (
    DATE_RANGE_COLUMNS,
    READING_KEY_COLUMNS,
    SERIES_KEY_COLUMNS,
)
from gaugeflow.vocabulary import FLOW, RAIN

_POOL_ROW_KEY = ["datetime", "seq"]
_TIME_BUCKET_DAYS = 32
_SHUFFLE_BUCKET_DAYS = 128


def drop_incomplete_readings(pool: DataFrame) -> DataFrame:
    """Drop rows with a null key column or value. NaN values are kept."""
    for column in (*READING_KEY_COLUMNS, "value"):
        pool = pool.filter(col(column).isNotNull())
    return pool


def filter_by_stations(pool: DataFrame, stations: DataFrame) -> DataFrame:
    """Filter the pool to the given stations."""
    return filter_by_keys(pool, stations, ["station_code"], spread_by=_POOL_ROW_KEY)


def of_series(pool: DataFrame, series: DataFrame) -> DataFrame:
    """Filter the pool to the given series, skipping files and row groups that contain none."""
    return filter_by_keys(
        prune_pool(pool, series), series, SERIES_KEY_COLUMNS, spread_by=_POOL_ROW_KEY
    )


def within_windows(pool: DataFrame, windows: DataFrame) -> DataFrame:
    """Join each pool row to the windows of its series whose date range contains it.

    Each row is compared with every window of its series, so a series should have few windows.
    """
    pruned = prune_pool(pool, windows, dated=True)
    if can_broadcast(windows):
        return pruned.join(broadcast(windows), SERIES_KEY_COLUMNS).filter(
            in_row_date_range()
        )

    # Salt by time bucket to spread skewed series. Rows then stay in runs that compress well,
    # and each window is replicated only to the salts that its date range overlaps.
    first_bucket, last_bucket = (
        _day_bucket(col(name), _SHUFFLE_BUCKET_DAYS) for name in DATE_RANGE_COLUMNS
    )
    window_buckets = explode(
        sequence(first_bucket, least(last_bucket, first_bucket + NUM_SALTS - 1))
    )
    join_key = [*SERIES_KEY_COLUMNS, "_share"]
    num_partitions = max(map(bounded_task_count, (pool, windows)))

    def repartition_with_salt(df: DataFrame, bucket: Column) -> DataFrame:
        salted = df.withColumn("_share", bucket).withColumn(
            "_share", pmod("_share", NUM_SALTS)
        )
        return salted.repartition(num_partitions, *join_key)

    salted_windows = repartition_with_salt(
        windows.filter(first_bucket <= last_bucket), window_buckets
    ).hint("shuffle_hash")
    joined = repartition_with_salt(
        pruned, _day_bucket(truncate_to_date(), _SHUFFLE_BUCKET_DAYS)
    ).join(salted_windows, join_key)
    return joined.filter(in_row_date_range()).drop("_share")


def within_many_windows(pool: DataFrame, windows: DataFrame) -> DataFrame:
    """Join like `within_windows`, but compare each row only with windows overlapping its month."""
    month_offsets = sequence(
        lit(0), months_between(truncate_to_month("end_date"), "_month").cast("int")
    )
    monthly_windows = (
        windows.withColumn("_month", truncate_to_month("start_date"))
        .withColumn("_later", explode(month_offsets))
        .select(*windows.columns, add_months("_month", col("_later")).alias("_month"))
    )
    pruned = prune_pool(pool, windows, dated=True).withColumn(
        "_month", truncate_to_month()
    )
    join_key = [*SERIES_KEY_COLUMNS, "_month"]
    if can_broadcast(monthly_windows, monthly_windows.count()):
        joined = pruned.join(broadcast(monthly_windows), join_key)
    else:
        # The month key already spreads skewed series. Hashing only the windows avoids a sort.
        num_partitions = max(map(bounded_task_count, (pool, windows)))
        build_side = monthly_windows.repartition(num_partitions, *join_key).hint(
            "shuffle_hash"
        )
        joined = pruned.repartition(num_partitions, *join_key).join(
            build_side, join_key
        )
    return joined.filter(in_row_date_range()).drop("_month")


def repartition_for_sort(df: DataFrame) -> DataFrame:
    """Repartition pool rows using `get_task_count_for_memory`. Small inputs are returned unchanged."""
    num_partitions = get_task_count_for_memory(df)
    if num_partitions <= df.sparkSession.sparkContext.defaultParallelism:
        return df
    return df.repartition(
        num_partitions,
        *SERIES_KEY_COLUMNS,
        _day_bucket(truncate_to_date(), _TIME_BUCKET_DAYS)
    )


def current_readings(pool: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest ``value`` of each reading within each group of the ``per`` columns."""
    return newest_rows(pool, per).drop("seq", "fetched_at")


def newest_rows(pool: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Deduplicate the pool, keeping the latest row for each reading."""
    key = [*per, *SERIES_KEY_COLUMNS, "_stretch"]
    bucketed = drop_incomplete_readings(pool).withColumn(
        "_stretch", _day_bucket(truncate_to_date(), _TIME_BUCKET_DAYS)
    )
    latest = (
        repartition_by_size(bucketed, *key)
        .groupBy(*key, "datetime")
        .agg(*latest_row_aggregates(pool))
    )
    return latest.drop("_stretch")


def latest_row_aggregates(pool: DataFrame) -> list[Column]:
    """Return aggregates for the ``value``, ``seq`` and ``fetched_at`` of a reading's latest row."""
    return [
        max_by(name, recency_rank(pool)).alias(name)
        for name in ("value", "seq", "fetched_at")
    ]


def recency_rank(pool: DataFrame) -> Column:
    """Return an expression that ranks a reading's versions, with the latest ranked highest.

    If the pool has an ``appended`` flag, as an archive's does, appended rows win ties on ``seq``.
    Both are encoded in one number because ordering by a struct would prevent hash aggregation.
    """
    if "appended" in pool.columns:
        return col("seq") * 2 + col("appended").cast("long")
    return col("seq")


def is_plausible() -> Column:
    """Return whether ``value`` is finite and non-negative. Spark sorts NaN above infinity."""
    return (col("value") >= 0) & (col("value") < float("inf"))


def sum_positive_values() -> Column:
    """Sum a group's finite positive values, returning 0 if there are none."""
    return coalesce(F.sum(when(is_plausible(), col("value"))), lit(0.0))


def plausible_readings(pool: DataFrame, *variables: str) -> DataFrame:
    """Return current readings with plausible values, never falling back to an older version."""
    if variables:
        pool = pool.filter(col("variable").isin(*variables))
    return current_readings(pool).filter(is_plausible())


def aggregate_daily(pool: DataFrame, variable: str, *aggregates: Column) -> DataFrame:
    """Aggregate a variable's plausible current readings by station, ``month`` and ``reading_date``.

    A single shuffle by station and month covers deduplication, the daily aggregation, and any
    downstream grouping by station and ``month``.
    """
    readings = (
        drop_incomplete_readings(pool)
        .filter(col("variable") == variable)
        .withColumn("month", truncate_to_month())
    )
    partitioned = readings.repartition(
        bounded_task_count(pool), "station_code", "month"
    )
    return (
        partitioned.groupBy("station_code", "month", "datetime")
        .agg(*latest_row_aggregates(pool))
        .filter(is_plausible())
        .groupBy("station_code", "month", truncate_to_date().alias("reading_date"))
        .agg(*aggregates)
    )


def get_daily_rain_by_month(pool: DataFrame) -> DataFrame:
    """Return daily ``rain_mm`` totals from `aggregate_daily`, keeping the ``month`` column."""
    return aggregate_daily(pool, RAIN, F.sum("value").alias("rain_mm"))


def daily_rain(pool: DataFrame) -> DataFrame:
    """Return total ``rain_mm`` per station and ``reading_date``."""
    return get_daily_rain_by_month(pool).drop("month")


def daily_flow(pool: DataFrame) -> DataFrame:
    """Return mean ``flow`` per station and ``reading_date``."""
    return aggregate_daily(pool, FLOW, stable_mean("value").alias("flow")).drop("month")


def number_readings(readings: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Add ``reading_no``, the 1-based row number within each series, ordered by time."""
    numbered = number_rows(
        readings, [*per, *SERIES_KEY_COLUMNS], "datetime", time_block()
    )
    return numbered.withColumnRenamed("number", "reading_no").drop("length")


def _day_bucket(day: Column, bucket_days: int) -> Column:
    """Return the index of the ``bucket_days``-day bucket that contains a date."""
    return floor(unix_date(day) / bucket_days).cast("int")
