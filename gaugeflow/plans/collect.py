"""Collection job: plan and fetch missing data, add the readings to the pool and log the fetches."""

import logging
import math
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from gaugeflow.functions.times import (
    truncate_to_date,
    in_row_date_range,
    timestamp_ntz_lit,
)
from gaugeflow.operators.backfill import (
    DEFAULT_POLICY,
    FetchPolicy,
    split_demand_by_coverage,
    plan_next_tasks,
    assign_task_seq,
    apply_fetches_to_segments,
    route,
)
from gaugeflow.operators.geography import Geography
from gaugeflow.operators.joins import hash_bucket
from gaugeflow.operators.readings import repartition_for_sort
from gaugeflow.operators.rejects import filter_accepted, fail_on_rejects
from gaugeflow.operators.requests import check_requests
from gaugeflow.operators.selection import select_stations
from gaugeflow.operators.state import attach_state
from gaugeflow.plans.intake import (
    Request,
    validate_and_resolve_requests,
    build_request_table,
)
from gaugeflow.schemas import DATE_RANGE_COLUMNS, SERIES_KEY_COLUMNS, STATE_FIELDS
from gaugeflow.sources.archive import Archive
from gaugeflow.sources.providers import Provider, RecordedProvider
from gaugeflow.sources.quarantine import quarantine_rejected
from gaugeflow.sources.runs import open_run
from gaugeflow.sources.scratch import materialize, materialize_split
from gaugeflow.sources.series_xml import (
    normalize_row_responses,
    select_failed_replies,
    fetch_outcome_aggregates,
    select_pool_readings,
    parse_replies,
)
from gaugeflow.vocabulary import DAILY_METHOD, RAIN

logger = logging.getLogger(__name__)


def build_task_results(tasks: DataFrame, parsed: DataFrame, now: datetime) -> DataFrame:
    """Return each task with the result of its parsed response. A missing response is a failure."""
    fetch_keys = ["seq", *SERIES_KEY_COLUMNS, *DATE_RANGE_COLUMNS]
    request_cols = ["request_id", "turn"]
    return (
        parsed.unionByName(
            tasks.select(*fetch_keys, *request_cols), allowMissingColumns=True
        )
        .groupBy(*fetch_keys)
        .agg(
            *fetch_outcome_aggregates(),
            *[F.max(name).alias(name) for name in request_cols],
        )
        .filter(col("turn").isNotNull())
        .withColumn("checked_at", timestamp_ntz_lit(now))
    )


def simulate_tasks(tasks: DataFrame, provider: RecordedProvider) -> DataFrame:
    """Compute the ``result`` and ``readings`` each task would get from recorded responses.

    Many requests can share a series, so its response is parsed once and aggregated to daily counts.
    """
    day = truncate_to_date().cast("timestamp_ntz").alias("datetime")
    daily_counts = (
        parse_replies(provider.replies_for(tasks))
        .groupBy(*SERIES_KEY_COLUMNS, "method", "reject_reason", day)
        .count()
    )
    return (
        tasks.join(daily_counts, SERIES_KEY_COLUMNS, "left")
        .fillna({"method": DAILY_METHOD})
        .groupBy("request_id", *SERIES_KEY_COLUMNS)
        .agg(*fetch_outcome_aggregates(col("count")))
    )


def fetch_responses(provider: Provider, tasks: DataFrame, now: datetime) -> DataFrame:
    """Fetch raw responses for sequenced tasks. Each Spark action on the result refetches them."""
    calls = route(tasks).withColumn("fetched_at", timestamp_ntz_lit(now))
    return provider.fetch_series(calls).withColumn("fetched_at", timestamp_ntz_lit(now))


@dataclass(frozen=True)
class Collector:
    """Fetches requested data into an archive.

    A run is recorded as open until it completes. If restarted at any time with the same requests
    and policy, it resumes and fetches only the tasks that have not been logged yet.

    Attributes:
        batch_size: Approximate number of calls between saves, which limits the work lost if a
            slow live run is interrupted. By default, all due tasks are fetched in one batch.
    """

    archive: Archive
    provider: Provider
    policy: FetchPolicy = DEFAULT_POLICY
    batch_size: int | None = None

    def collect(
        self,
        requests: DataFrame,
        stations: DataFrame,
        now: datetime,
        geography: Geography | None = None,
        *,
        refresh: bool = False,
        strict: bool = False,
    ) -> DataFrame:
        """Quarantine invalid requests, run the valid ones, and return the run's log rows.

        With ``refresh``, each request's full date range is refetched to pick up revisions. In
        ``strict`` mode, an invalid request raises ``ValidationError`` before anything is fetched.
        """
        geography = geography or Geography.of(self.archive.spark)
        valid_requests = validate_and_resolve_requests(
            requests, geography, now.date(), self.archive.folder, strict=strict
        )
        collector = (
            replace(self, policy=replace(self.policy, refresh=True))
            if refresh
            else self
        )
        return collector.serve(
            select_stations(valid_requests, stations, geography), now
        )

    def serve(self, demand: DataFrame, now: datetime) -> DataFrame:
        """Process resolved requests as if they ran sequentially and return the run's log rows.

        A request depends on earlier requests' fetches only within the same series, so each
        iteration processes the next request that needs data for all series in parallel. The number
        of iterations is the maximum task count per series, regardless of the number of requests.
        The log is read once, and each iteration's results are applied to the pending demand.
        """
        request_hash = xxhash64(
            "experiment", "request_id", "variable", *DATE_RANGE_COLUMNS, "is_live"
        )
        columns = [
            "request_id",
            *SERIES_KEY_COLUMNS,
            "station_type",
            *DATE_RANGE_COLUMNS,
            "is_live",
        ]
        demand = demand.select(*columns, request_hash.alias("turn"))
        demand = materialize(assign_task_seq(demand, after=self.archive.last_seq()))
        fingerprint = demand.agg(F.min("turn"), F.max("turn")).first()

        with open_run(self.archive, (*fingerprint, self.policy), now) as started_at:
            run_key = lit(repr((started_at, self.policy)))
            demand = demand.withColumn("turn", xxhash64(run_key, "turn"))
            pending = demand
            if self.archive.fetches.live_parts():
                pending = _get_remaining_demand(
                    demand, self._logged(demand, started_at)
                )
            segments = split_demand_by_coverage(
                pending, *self.archive.history(pending), self.policy
            )
            while segments is not None:
                tasks, segments = materialize_split(
                    plan_next_tasks(segments, now, self.policy), "is_task"
                )
                if tasks is not None:
                    fetches = self.fetch(tasks, now)
                    segments = (
                        None
                        if segments is None
                        else apply_fetches_to_segments(segments, fetches)
                    )
        return self._logged(demand, started_at)

    def probe(
        self,
        stations: DataFrame,
        now: datetime,
        *,
        variable: str = RAIN,
        days: int = 30,
    ) -> DataFrame:
        """Probe the last ``days`` days and return each station's probe result, if any, and state."""
        spark, today = self.archive.spark, now.date()
        request = Request(start=today - timedelta(days), end=today, variable=variable)
        empty_geography = Geography.of(spark)
        validated = check_requests(
            build_request_table(spark, "probe", {"probe": request}),
            empty_geography,
            today,
        )
        fail_on_rejects(validated)
        catalog = stations.drop("inventory_kind")
        probes = self.serve(
            select_stations(filter_accepted(validated), catalog, empty_geography), now
        ).select(
            *SERIES_KEY_COLUMNS,
            col("start_date").alias("probe_start"),
            col("end_date").alias("probe_end"),
            "result",
        )
        series = catalog.select("station_code", lit(variable).alias("variable"))
        state, _ = self.archive.history(series)
        return attach_state(
            series.join(probes, SERIES_KEY_COLUMNS, "left"), state
        ).select("station_code", "probe_start", "probe_end", "result", *STATE_FIELDS)

    def fetch(
        self, tasks: DataFrame, now: datetime, *, only_asked_dates: bool = False
    ) -> DataFrame:
        """Fetch sequenced tasks in batches, save the results and return their log rows.

        With ``only_asked_dates``, readings outside a task's date range are dropped, even telemetry.
        """
        num_batches = (
            max(math.ceil(tasks.count() / self.batch_size), 1) if self.batch_size else 1
        )
        logger.info("Fetching the tasks that are due in %d batches", num_batches)
        batches = (
            tasks.filter(hash_bucket(["seq"], num_batches) == i)
            for i in range(num_batches)
        )
        batch_logs = [
            self._fetch_batch(batch, now, only_asked_dates) for batch in batches
        ]
        return reduce(DataFrame.union, batch_logs)

    def _fetch_batch(
        self, tasks: DataFrame, now: datetime, only_asked_dates: bool
    ) -> DataFrame:
        """Fetch one batch, save the results and return its log rows.

        Responses are saved first so they are fetched only once. The log is written last so it never
        records readings missing from the pool. For row-format responses, only failures are retained.
        """
        responses = fetch_responses(self.provider, tasks, now)
        if "payload" in responses.columns:
            parsed = materialize(parse_replies(self.archive.replies.append(responses)))
        else:
            parsed = materialize(normalize_row_responses(responses))
            if not (failed := select_failed_replies(parsed)).isEmpty():
                quarantine_rejected(failed, self.archive.folder, "answers")
        if only_asked_dates:
            datetime_in_range = when(in_row_date_range(), col("datetime"))
            parsed = parsed.withColumn("datetime", datetime_in_range)
        self.archive.add_readings(repartition_for_sort(select_pool_readings(parsed)))
        return self.archive.add_fetches(build_task_results(tasks, parsed, now))

    def _logged(self, demand: DataFrame, started_at: datetime) -> DataFrame:
        recent_fetches = self.archive.fetches.read().filter(
            col("checked_at") >= timestamp_ntz_lit(started_at)
        )
        return recent_fetches.join(
            demand, [*SERIES_KEY_COLUMNS, "turn"], "left_semi"
        ).drop("turn", "origin")


def _get_remaining_demand(demand: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return each series' demand after its last logged request, or all of it if none is logged."""
    last_processed = run_log.groupBy(*SERIES_KEY_COLUMNS).agg(
        F.max("request_id").alias("served")
    )
    is_pending = col("served").isNull() | (col("request_id") > col("served"))
    return materialize(
        demand.join(last_processed, SERIES_KEY_COLUMNS, "left")
        .filter(is_pending)
        .drop("served")
    )
