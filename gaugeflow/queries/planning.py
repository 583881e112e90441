"""Derive each series' state from the fetch log and plan the fetch tasks that are due."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size

from gaugeflow.functions.times import days_in_range, interval_lit
from gaugeflow.operators import backfill, state
from gaugeflow.operators.backfill import DEFAULT_POLICY, FetchPolicy
from gaugeflow.operators.intervals import (
    range_envelope_aggregates,
    merge_ranges,
    find_unchecked_ranges,
)
from gaugeflow.plans.collect import simulate_tasks
from gaugeflow.queries.inputs import HISTORY_START, NOW, Inputs, resolve_output_folder
from gaugeflow.schemas import (
    DATE_RANGE_COLUMNS,
    SERIES_KEY_COLUMNS,
    SERIES_STATE_SCHEMA,
)
from gaugeflow.sources.file_cache import write_state_files
from gaugeflow.sources.folders import publish
from gaugeflow.sources.quarantine import write_by_verdict
from gaugeflow.sources.scratch import materialize
from gaugeflow.sources.state_json import (
    parse_state_files,
    render_state_files,
    extract_saved_state,
)


def station_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the log into each series' status, consecutive errors, data range and last check."""
    return state.compute_series_state(Inputs(spark, data_dir).log)


def attach_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of every catalogued station and variable, including those never fetched."""
    series = Inputs(spark, data_dir).catalogued_series
    return state.attach_state(series, station_state(spark, data_dir))


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' status transitions: when it stopped reporting, failed or recovered."""
    return state.get_status_changes(Inputs(spark, data_dir).log)


def merge_checked_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the queried dates into a minimal set of ranges per series, by result and overall."""
    return state.merged_checked_ranges(Inputs(spark, data_dir).log)


def state_to_json(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    unpack_to: str | None = None,
) -> DataFrame:
    """Export each series' state as a JSON document, and read the written documents back.

    The documents and their paths are written to one table. If ``unpack_to`` is given, each
    document is also written there as a separate file.
    """
    fetch_log = Inputs(spark, data_dir).log
    merged_ranges = merge_ranges(
        state.checked_ranges(fetch_log), [*SERIES_KEY_COLUMNS, "kind"]
    )
    state_files = render_state_files(
        state.compute_series_state(fetch_log), merged_ranges
    )
    published_files = publish(
        state_files, f"{resolve_output_folder(spark, out_dir, 'state')}/state_files"
    )
    if unpack_to is not None:
        write_state_files(published_files, unpack_to)
    range_count = size("ranges").cast("long").alias("range_count")
    return parse_state_files(published_files).select(
        "file_path", "body", "status", range_count
    )


def continue_from_state_files(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Apply the fetch log to a legacy collector's saved state and quarantine corrupt files."""
    inputs = Inputs(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir, "state")
    state_files = write_by_verdict(
        parse_state_files(inputs.table("state_files")), f"{output_folder}/state_files"
    )
    initial_state, initial_ranges = extract_saved_state(state_files)
    all_ranges = state.checked_ranges(inputs.log).unionByName(initial_ranges)
    merged_ranges = publish(
        merge_ranges(all_ranges, [*SERIES_KEY_COLUMNS, "kind"]),
        f"{output_folder}/checked_ranges",
    )
    updated_state = (
        state.with_range_totals(
            state.compute_series_state(inputs.log, initial_state), merged_ranges
        )
        .join(
            initial_state.select(*SERIES_KEY_COLUMNS, lit(True).alias("imported")),
            SERIES_KEY_COLUMNS,
            "left",
        )
        .fillna({"imported": False})
        .select(*SERIES_STATE_SCHEMA.names, "checked_days", "imported")
    )
    return publish(updated_state, f"{output_folder}/state")


def unchecked_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = HISTORY_START,
    now: datetime = NOW,
) -> DataFrame:
    """List each series' date ranges since ``start`` that were never successfully queried."""
    inputs = Inputs(spark, data_dir)
    requested_ranges = inputs.every_series(start, now.date())
    gaps = find_unchecked_ranges(requested_ranges, state.checked_ranges(inputs.log))
    return gaps.withColumn("days", days_in_range())


def retry_schedule(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    policy: FetchPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each series' TTL for empty responses and flags indicating whether a fetch is due."""
    retry_state = backfill.with_retry_flags(station_state(spark, data_dir), now, policy)
    return retry_state.select(
        *SERIES_KEY_COLUMNS,
        "status",
        "ttl_days",
        "empties_expired",
        "in_cooldown",
        "tail_due",
    )


def error_cooldown(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    policy: FetchPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """List the series in cooldown after a failed fetch, with the cooldown end time."""
    retry_state = backfill.with_retry_flags(station_state(spark, data_dir), now, policy)
    cooldown_end = (col("last_checked") + interval_lit(policy.cooldown)).alias(
        "cooling_until"
    )
    return retry_state.filter("in_cooldown").select(
        *SERIES_KEY_COLUMNS, "status", "consecutive_errors", cooldown_end
    )


def live_tail(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    policy: FetchPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Plan polling tasks covering yesterday and today for every active series that is due."""
    inputs = Inputs(spark, data_dir)
    requested_ranges = inputs.every_series(HISTORY_START, now.date()).withColumn(
        "is_live", lit(True)
    )
    tasks = _plan_backfill_tasks(inputs, requested_ranges, now, policy)
    return tasks.filter(col("reason") == backfill.TAIL).select(
        *SERIES_KEY_COLUMNS, *DATE_RANGE_COLUMNS
    )


def fetch_targets(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = HISTORY_START,
    now: datetime = NOW,
    policy: FetchPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """List the date ranges to fetch: unchecked ranges and empty ranges due for a retry."""
    inputs = Inputs(spark, data_dir)
    requested_ranges = inputs.every_series(start, now.date())
    return backfill.get_target_ranges(
        requested_ranges, *_load_state_and_ranges(inputs), now, policy
    )


def fetch_envelope(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = HISTORY_START,
    now: datetime = NOW,
    policy: FetchPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Combine each series' target ranges into one fetch range and count the days it refetches."""
    target_ranges = fetch_targets(spark, data_dir, start=start, now=now, policy=policy)
    envelopes = target_ranges.groupBy(*SERIES_KEY_COLUMNS).agg(
        *range_envelope_aggregates(),
        count("*").alias("targets"),
        F.sum(days_in_range()).alias("wanted_days"),
    )
    return envelopes.withColumn("refetched_days", days_in_range() - col("wanted_days"))


def backfill_worklist(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    policy: FetchPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Plan at most one fetch task per request and station.

    ``policy`` sets the retry schedule and the live tail TTL, and can enable a full refresh or a
    backfill of active stations.
    """
    inputs = Inputs(spark, data_dir)
    tasks = _plan_backfill_tasks(
        inputs, inputs.demand(inputs.valid_requests(now)), now, policy
    )
    return tasks.select(
        "request_id", *SERIES_KEY_COLUMNS, *DATE_RANGE_COLUMNS, "reason", "wanted_days"
    )


def route_tasks(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    policy: FetchPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Map planned tasks to service call parameters: method, data type, XML tag and query dates."""
    inputs = Inputs(spark, data_dir)
    tasks = _plan_backfill_tasks(
        inputs, inputs.demand(inputs.valid_requests(now)), now, policy
    )
    return backfill.route(tasks).select(
        "request_id",
        *SERIES_KEY_COLUMNS,
        "method",
        "data_type",
        "tag",
        "query_start",
        "query_end",
    )


def collection_report(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    policy: FetchPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Dry-run each request independently against the recorded responses and count the results.

    Nothing is written to the observation pool.
    """
    inputs = Inputs(spark, data_dir)
    valid_requests = inputs.valid_requests(now)
    requested_ranges = materialize(inputs.demand(valid_requests))
    tasks = materialize(_plan_backfill_tasks(inputs, requested_ranges, now, policy))
    return backfill.summarize_requests(
        valid_requests,
        requested_ranges,
        simulate_tasks(tasks, inputs.recorded_provider),
    )


def _load_state_and_ranges(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    return state.compute_series_state(inputs.log), state.checked_ranges(inputs.log)


def _plan_backfill_tasks(
    inputs: Inputs, requested_ranges: DataFrame, now: datetime, policy: FetchPolicy
) -> DataFrame:
    return backfill.plan_tasks(
        requested_ranges, *_load_state_and_ranges(inputs), now, policy
    )
