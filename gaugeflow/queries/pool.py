"""Maintain and audit the observation pool."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.analytics import quality, summaries
from gaugeflow.operators import audits, readings, revisions
from gaugeflow.operators.layout import sort_in_storage_order
from gaugeflow.operators.rejects import rejected
from gaugeflow.operators.selection import get_listed_histories
from gaugeflow.queries.inputs import NOW, Inputs, resolve_output_folder
from gaugeflow.sources.archive import POOL_LAYOUT
from gaugeflow.sources.folders import publish
from gaugeflow.sources.quarantine import write_by_verdict, quarantine_rejected
from gaugeflow.sources.scratch import materialize
from gaugeflow.sources.series_xml import (
    select_failed_replies,
    select_pool_readings,
    parse_replies,
)


def dedupe_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the pool, keeping the latest non-null value for each reading."""
    return readings.current_readings(Inputs(spark, data_dir).pool)


def compact_pool(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the pool to a new folder with one row per reading, in storage order."""
    compacted_df = revisions.compact(Inputs(spark, data_dir).pool)
    return readings.number_readings(
        _publish_pool(compacted_df, resolve_output_folder(spark, out_dir, "pool"))
    )


def cluster_pool(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Cluster the pool by station, then read back the series that requests list by code.

    Unlike compaction, this keeps every row, so revisions and past states can still be queried.
    """
    inputs = Inputs(spark, data_dir)
    sorted_df = sort_in_storage_order(inputs.pool, keys=inputs.pool)
    clustered_df = _publish_pool(
        sorted_df, resolve_output_folder(spark, out_dir, "pool")
    )
    return get_listed_histories(inputs.valid_requests(now), clustered_df)


def upsert_observations(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert a batch of raw replies, write the merged pool and return each reading's outcome."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "pool")
    parsed_df = materialize(parse_replies(inputs.replies))
    quarantine_rejected(select_failed_replies(parsed_df), folder, "replies")
    merged_df = revisions.upsert(inputs.pool, select_pool_readings(parsed_df))
    return _publish_pool(merged_df, folder).drop("fetched_at")


def _publish_pool(df: DataFrame, folder: str) -> DataFrame:
    return publish(df, f"{folder}/observation_pool.parquet", **POOL_LAYOUT)


def pool_as_of(
    spark: SparkSession, data_dir: str, *, known_at: datetime = NOW - timedelta(days=1)
) -> DataFrame:
    """Return the readings as of ``known_at``, flagging those revised since."""
    return revisions.get_readings_as_of(Inputs(spark, data_dir).pool, known_at)


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every upstream revision of a previously collected value."""
    return revisions.get_value_changes(Inputs(spark, data_dir).pool)


def pool_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fetches that are inconsistent between the pool and the log, e.g. after a crash."""
    inputs = Inputs(spark, data_dir)
    return audits.reconcile(inputs.pool, inputs.log)


def silent_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days logged as having data that have no readings and that no backfill will retry."""
    inputs = Inputs(spark, data_dir)
    return audits.find_unretried_gaps(inputs.log, inputs.pool)


def monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days with data per series and month, to help choose usable stations."""
    return quality.compute_monthly_completeness(Inputs(spark, data_dir).pool)


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each series' reporting interval and list its outages."""
    return quality.detect_outages(Inputs(spark, data_dir).pool)


def reading_quality_flags(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Split current readings into clean and quarantined sets, and return the latter with flags."""
    flagged_df = quality.flag_readings(Inputs(spark, data_dir).pool)
    written_df = write_by_verdict(
        flagged_df, f"{resolve_output_folder(spark, out_dir, 'quality')}/readings"
    )
    return rejected(written_df).withColumnRenamed("reject_reason", "flag")


def daily_station_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all series to one wide row per station and day."""
    inputs = Inputs(spark, data_dir)
    return summaries.build_daily_station_summary(inputs.pool, inputs.stations)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate value quantiles per basin and variable, to set plausibility limits."""
    inputs = Inputs(spark, data_dir)
    return summaries.estimate_value_quantiles(inputs.pool, inputs.stations)


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ingestion latency of readings, to tune live refetching."""
    return summaries.estimate_arrival_delay_quantiles(Inputs(spark, data_dir).pool)


def approx_reporting_stations(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write monthly station sketches and use them to estimate reporting stations per period."""
    sketches_df = summaries.build_station_sketches(Inputs(spark, data_dir).pool)
    path = f"{resolve_output_folder(spark, out_dir, 'sketches')}/station_sketches"
    return summaries.estimate_reporting_stations(publish(sketches_df, path))
