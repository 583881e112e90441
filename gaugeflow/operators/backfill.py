"""Plan which date ranges of which series to fetch from the slow upstream service.

A ``demand`` DataFrame has one row per request and series: ``request_id``, ``station_code``,
``variable``, ``station_type``, ``start_date``, ``end_date`` and ``is_live``.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    greatest,
    last_day,
    lit,
    make_dt_interval,
    struct,
    when,
)

from gaugeflow.functions.text import map_lookup
from gaugeflow.functions.times import (
    days_in_range,
    interval_lit,
    timestamp_ntz_lit,
    truncate_to_month,
)
from gaugeflow.operators.intervals import (
    UNCHECKED,
    range_envelope_aggregates,
    assign_island_ids,
    split_by_coverage,
    split_by_fetch,
)
from gaugeflow.operators.joins import hash_bucket
from gaugeflow.operators.state import (
    attach_state,
    result_count_aggregates,
    state_after_fetch,
)
from gaugeflow.schemas import DATE_RANGE_COLUMNS, FETCH_LOG_SCHEMA, SERIES_KEY_COLUMNS
from gaugeflow.vocabulary import (
    ACTIVE,
    DAILY_DATA_TYPES,
    DAILY_METHOD,
    DAILY_TAGS,
    EMPTY,
    TELEMETRIC,
    TELEMETRY_METHOD,
    TELEMETRY_TAGS,
)

BACKFILL = "backfill"
TAIL = "tail"
REFRESH = "refresh"

NUMBERING_BUCKETS = 4096


@dataclass(frozen=True, kw_only=True)
class FetchPolicy:
    """Retry and refresh settings that control when a series is fetched again.

    Attributes:
        retry_bands: Pairs of (maximum days since the last data, TTL in days for empty results).
            The lowest matching band applies; a TTL of 0 never expires.
        stale_ttl_days: Empty-result TTL for a series whose last data is older than every band.
        unknown_ttl_days: Empty-result TTL for a series that has never had data.
        tail_ttl: How long the last two days of a live series are considered fresh.
        cooldown: How long to wait before retrying a series after a failed call.
        refresh: Fetch the full requested range regardless of coverage. Cooldown still applies.
        backfill_active: Backfill gaps in the active series of a live request instead of only
            fetching their tail.
    """

    retry_bands: tuple[tuple[int, int], ...] = ((30, 1), (365, 3))
    stale_ttl_days: int = 7
    unknown_ttl_days: int = 30
    tail_ttl: timedelta = timedelta(hours=1)
    cooldown: timedelta = timedelta(days=1)
    refresh: bool = False
    backfill_active: bool = False


DEFAULT_POLICY = FetchPolicy()


def with_retry_flags(
    state: DataFrame, now: datetime, policy: FetchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add non-null ``ttl_days``, ``empties_expired``, ``in_cooldown`` and ``tail_due`` columns."""
    days_since_data = datediff(lit(now.date()), "known_data_end")
    ttl = when(days_since_data.isNull(), policy.unknown_ttl_days)
    for max_days, ttl_days in sorted(policy.retry_bands):
        ttl = ttl.when(days_since_data <= max_days, ttl_days)
    ttl = ttl.otherwise(policy.stale_ttl_days)

    age = timestamp_ntz_lit(now) - col("last_checked")
    is_expired = (ttl > 0) & (age >= make_dt_interval(ttl))
    in_cooldown = (col("consecutive_errors") > 0) & (
        age < interval_lit(policy.cooldown)
    )
    in_cooldown = in_cooldown.eqNullSafe(True)
    is_fresh = (age < interval_lit(policy.tail_ttl)).eqNullSafe(True)
    return state.withColumns(
        {
            "ttl_days": ttl,
            "empties_expired": is_expired.eqNullSafe(True),
            "in_cooldown": in_cooldown,
            "tail_due": (col("status") == ACTIVE) & ~in_cooldown & ~is_fresh,
        }
    )


def get_target_ranges(
    requested_ranges: DataFrame,
    state: DataFrame,
    checked: DataFrame,
    now: datetime,
    policy: FetchPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return contiguous ranges of requested days that are unchecked or empty past their TTL."""
    keys = [name for name in requested_ranges.columns if name not in DATE_RANGE_COLUMNS]
    flagged = with_retry_flags(attach_state(requested_ranges, state), now, policy)
    segments = split_by_coverage(flagged, checked).filter(_is_target())
    is_unchecked = col("coverage") == UNCHECKED
    return (
        assign_island_ids(segments, keys)
        .groupBy(*keys, "island")
        .agg(
            *range_envelope_aggregates(),
            F.sum(when(is_unchecked, days_in_range()).otherwise(0)).alias(
                "unchecked_days"
            ),
            F.sum(when(~is_unchecked, days_in_range()).otherwise(0)).alias(
                "retry_days"
            ),
        )
        .drop("island")
    )


def plan_tasks(
    demand: DataFrame,
    state: DataFrame,
    checked: DataFrame,
    now: datetime,
    policy: FetchPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Plan at most one task per demand row, with its date range, ``reason`` and ``wanted_days``.

    Series in cooldown are skipped. An active series of a live request fetches yesterday and today
    when they are due. Any other series fetches a single range from its first to its last target
    day, since one long call is cheaper than several short ones.
    """
    keys = [name for name in demand.columns if name not in DATE_RANGE_COLUMNS]
    return (
        _with_due_start(
            split_demand_by_coverage(demand, state, checked, policy), now, policy
        )
        .withColumn("start_date", col("due_start"))
        .filter(col("start_date").isNotNull())
        .groupBy(*keys, "reason")
        .agg(*range_envelope_aggregates(), F.sum(days_in_range()).alias("wanted_days"))
    )


def split_demand_by_coverage(
    demand: DataFrame,
    state: DataFrame,
    checked: DataFrame,
    policy: FetchPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Split demand into segments of uniform ``coverage``, with the state needed for planning."""
    enriched = attach_state(demand, state).withColumn("last_date", col("end_date"))
    if policy.refresh:
        return enriched.withColumn("coverage", lit(UNCHECKED))
    return split_by_coverage(enriched, checked)


def plan_next_tasks(
    segments: DataFrame, now: datetime, policy: FetchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each series' task for its first due request, plus the segments of later requests.

    ``is_task`` marks the task rows. Each task matches the one `plan_tasks` would produce.
    """
    series_window = Window.partitionBy(*SERIES_KEY_COLUMNS)
    request_id = col("request_id")
    due_start = col("due_start")
    is_scheduled = (request_id == col("served")) & due_start.isNotNull()
    is_task = (is_scheduled & (due_start == col("task_start"))).alias("is_task")
    date_columns = {
        "start_date": when(is_scheduled, due_start).otherwise(col("start_date")),
        "end_date": when(is_scheduled, col("task_end")).otherwise(col("end_date")),
    }
    return (
        _with_due_start(segments, now, policy)
        .withColumn(
            "served", F.min(when(due_start.isNotNull(), request_id)).over(series_window)
        )
        .withColumn(
            "task_start", F.min(when(is_scheduled, due_start)).over(series_window)
        )
        .withColumn(
            "task_end", F.max(when(is_scheduled, col("end_date"))).over(series_window)
        )
        .withColumns(date_columns)
        .filter(is_task | (request_id > col("served")))
        .select(*segments.columns, is_task)
    )


def apply_fetches_to_segments(segments: DataFrame, fetches: DataFrame) -> DataFrame:
    """Update segments with one new fetch log row per series, without re-reading the log."""
    fetch = col("fetch")
    results = fetches.select(
        *SERIES_KEY_COLUMNS, struct(*FETCH_LOG_SCHEMA.names).alias("fetch")
    )
    # Use a window instead of a join so that the next planning step can reuse its shuffle.
    enriched = (
        segments.unionByName(results, allowMissingColumns=True)
        .withColumn("fetch", F.max(fetch).over(Window.partitionBy(*SERIES_KEY_COLUMNS)))
        .filter(col("coverage").isNotNull())
    )
    return split_by_fetch(enriched.withColumns(state_after_fetch(fetch)), fetch).drop(
        "fetch"
    )


def assign_task_seq(tasks: DataFrame, after: int) -> DataFrame:
    """Assign each task a unique, deterministic ``seq`` greater than ``after``.

    Tasks are numbered within hash buckets whose sequences interleave, which avoids a
    single-partition window. All tasks of a series share a bucket, in which later requests get
    higher numbers.
    """
    bucketed = tasks.withColumn(
        "_lane", hash_bucket(SERIES_KEY_COLUMNS, NUMBERING_BUCKETS)
    )
    window = Window.partitionBy("_lane").orderBy(
        "request_id", *SERIES_KEY_COLUMNS, "start_date"
    )
    row_number = F.row_number().over(window).cast("long")
    seq = (row_number - 1) * NUMBERING_BUCKETS + col("_lane") + (after + 1)
    return bucketed.withColumn("seq", seq).drop("_lane")


def route(tasks: DataFrame) -> DataFrame:
    """Add each task's service call parameters. Daily series can only be queried in whole months."""
    is_telemetric = col("station_type") == TELEMETRIC

    def by_station_type(telemetry: Column, daily: Column) -> Column:
        return when(is_telemetric, telemetry).otherwise(daily)

    return tasks.withColumns(
        {
            "method": by_station_type(lit(TELEMETRY_METHOD), lit(DAILY_METHOD)),
            "data_type": by_station_type(
                lit(None), map_lookup(DAILY_DATA_TYPES, "variable")
            ),
            "tag": by_station_type(
                map_lookup(TELEMETRY_TAGS, "variable"),
                map_lookup(DAILY_TAGS, "variable"),
            ),
            "query_start": by_station_type(
                col("start_date"), truncate_to_month("start_date")
            ),
            "query_end": by_station_type(col("end_date"), last_day("end_date")),
        }
    )


def summarize_requests(
    requests: DataFrame, demand: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Count ``selected`` stations, ``resolved`` fetches, results and ``readings`` per request."""
    station_counts = demand.groupBy("request_id").agg(count("*").alias("selected"))
    fetch_counts = fetches.groupBy("request_id").agg(
        count("*").alias("resolved"),
        *result_count_aggregates(),
        F.sum("readings").alias("readings"),
    )
    return (
        requests.select("request_id", "experiment", "request_name")
        .join(station_counts, "request_id", "left")
        .join(fetch_counts, "request_id", "left")
        .fillna(0)
    )


def _with_due_start(
    segments: DataFrame, now: datetime, policy: FetchPolicy
) -> DataFrame:
    """Add the fetch ``reason`` and ``due_start``, a segment's first due day (null if not due)."""
    tail_only = (
        col("is_live") & (col("status") == ACTIVE) & (not policy.backfill_active)
    )
    reason = (
        lit(REFRESH) if policy.refresh else when(tail_only, TAIL).otherwise(BACKFILL)
    )
    is_tail = col("reason") == TAIL
    start = greatest("start_date", when(is_tail, date_sub("last_date", 1)))
    needs_fetch = when(is_tail, col("tail_due")).otherwise(
        _is_target() | policy.refresh
    )
    is_due = needs_fetch & ~col("in_cooldown") & (start <= col("end_date"))
    flagged = with_retry_flags(segments, now, policy).withColumn("reason", reason)
    return flagged.withColumn("due_start", when(is_due, start))


def _is_target() -> Column:
    coverage = col("coverage")
    return (coverage == UNCHECKED) | ((coverage == EMPTY) & col("empties_expired"))
