"""Refetch days that are logged as having data but have no readings.

Each provider call covers a date range, and a single reading in the reply marks the whole range as
checked. Regular collection never retries the days in that range that had no readings.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit, when, xxhash64

from gaugeflow.functions.times import truncate_to_date
from gaugeflow.operators.audits import find_unretried_gaps
from gaugeflow.operators.backfill import assign_task_seq, with_retry_flags
from gaugeflow.operators.readings import (
    current_readings,
    sum_positive_values,
    within_many_windows,
)
from gaugeflow.operators.state import attach_state
from gaugeflow.plans.collect import Collector
from gaugeflow.schemas import DATE_RANGE_COLUMNS, LONG, SERIES_KEY_COLUMNS, TEXT
from gaugeflow.sources.archive import COLLECTED, Archive
from gaugeflow.sources.scratch import materialize
from gaugeflow.vocabulary import EMPTY

COOLDOWN = "cooldown"

_HOLE_KEY = [*SERIES_KEY_COLUMNS, "start_date"]


def repair_holes(
    collector: Collector, now: datetime, stations: DataFrame | None = None
) -> DataFrame:
    """Refetch the exact date range of each gap, save the results and return a per-gap report.

    ``result`` is the fetch result, or ``cooldown`` if the series was skipped during its cooldown.
    The report also has the number of readings ``recovered``, their ``value_sum`` and the gap's
    ``days_left``. Readings outside a gap are discarded, so existing pool data is unchanged. Rerun
    an interrupted repair to resume it.

    ``stations`` is required if the provider chooses its fetch method by station type.
    """
    archive = collector.archive
    gaps = materialize(find_unretried_gaps(archive.log(), archive.pool()))
    state, _ = archive.history(gaps)
    flagged_gaps = with_retry_flags(attach_state(gaps, state), now, collector.policy)
    tasks = _holes_to_tasks(
        flagged_gaps.select(*gaps.columns, "in_cooldown"), stations, now
    )
    tasks = materialize(assign_task_seq(tasks, after=archive.last_seq()))
    last_part = archive.last_part()
    collector.fetch(tasks.filter(~col("in_cooldown")), now, only_asked_dates=True)
    return _build_repair_report(archive, tasks, last_part)


def _holes_to_tasks(
    gaps: DataFrame, stations: DataFrame | None, now: datetime
) -> DataFrame:
    """Convert gaps to fetch tasks with a null ``request_id`` and one ``turn`` per repair run."""
    if stations is None:
        gaps_with_type = gaps.withColumn("station_type", lit(None).cast(TEXT))
    else:
        gaps_with_type = gaps.join(
            stations.select("station_code", "station_type"), "station_code", "left"
        )
    turn_id = xxhash64(lit(f"repair at {now}"))
    return gaps_with_type.withColumns(
        {"request_id": lit(None).cast(LONG), "turn": turn_id}
    )


def _build_repair_report(
    archive: Archive, tasks: DataFrame, last_part: int
) -> DataFrame:
    """Summarize the fetch result and recovered readings for each gap.

    Only pool parts after ``last_part`` are read, since the others have no readings in the gaps.
    """
    new_readings = within_many_windows(
        archive.pool_after(last_part),
        tasks.select(*SERIES_KEY_COLUMNS, *DATE_RANGE_COLUMNS),
    )
    recovery_stats = (
        current_readings(new_readings, per=["start_date"])
        .groupBy(*_HOLE_KEY)
        .agg(
            count("*").alias("recovered"),
            sum_positive_values().alias("value_sum"),
            count_distinct(truncate_to_date()).alias("days_filled"),
        )
    )
    days_left = when(col("result") == EMPTY, 0).otherwise(
        col("days") - col("days_filled")
    )
    return (
        tasks.join(archive.log(COLLECTED).select("seq", "result"), "seq", "left")
        .join(recovery_stats, _HOLE_KEY, "left")
        .fillna({"result": COOLDOWN, "recovered": 0, "value_sum": 0, "days_filled": 0})
        .withColumn("days_left", days_left)
        .select(
            *SERIES_KEY_COLUMNS,
            *DATE_RANGE_COLUMNS,
            "days",
            "result",
            "recovered",
            "value_sum",
            "days_left",
        )
    )
