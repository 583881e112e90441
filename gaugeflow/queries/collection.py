"""Collection jobs that write readings to the observation pool and calls to the fetch log.

The default provider replays recorded responses.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from gaugeflow.errors import GaugeflowError
from gaugeflow.functions.times import timestamp_ntz_lit
from gaugeflow.operators.joins import lookup_join
from gaugeflow.operators.readings import (
    current_readings,
    of_series,
    sum_positive_values,
)
from gaugeflow.operators.revisions import count_changes
from gaugeflow.operators.state import attach_state, with_range_totals
from gaugeflow.plans.collect import Collector
from gaugeflow.plans.experiment import Workspace, collect_regional_rain
from gaugeflow.plans.ingest import POOLED, ingest, ingest_stepwise
from gaugeflow.plans.intake import Request, build_request_table
from gaugeflow.plans.repair import repair_holes
from gaugeflow.queries.inputs import HISTORY_START, NOW, Inputs, resolve_output_folder
from gaugeflow.schemas import DATE_RANGE_COLUMNS, POSITION_COLUMNS, SERIES_KEY_COLUMNS
from gaugeflow.sources.file_cache import FileCache, select_completed_readings
from gaugeflow.sources.folders import exists
from gaugeflow.sources.providers import (
    LiveProvider,
    Provider,
    TableProvider,
    as_provider,
)
from gaugeflow.sources.soap import SoapClient
from gaugeflow.sources.stores import OBSERVATIONS_TABLE, STATIONS_TABLE
from gaugeflow.sources.tables import table_path
from gaugeflow.vocabulary import RAIN, TELEMETRIC, VARIABLES

SCHEDULE = (datetime(2024, 2, 12, 12), datetime(2024, 2, 17, 12), NOW)


def fetch_from_live_service(
    spark: SparkSession,
    data_dir: str,
    *,
    url: str,
    namespace: str,
    out_dir: str | None = None,
    start: date = HISTORY_START,
    workers: int = 4,
    batch_size: int = 2000,
) -> DataFrame:
    """Run all due fetch tasks against the SOAP service at ``url`` and return the raw responses."""
    inputs = Inputs(spark, data_dir)
    provider = LiveProvider(SoapClient(url, namespace), workers)
    collector = replace(
        _build_collector(inputs, out_dir, provider), batch_size=batch_size
    )
    requests = _build_all_variable_requests(spark, start, None)
    collector.collect(requests, inputs.stations, datetime.now(), strict=True)
    return collector.archive.replies.read()


def incremental_collect(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    start: date = HISTORY_START,
    now: datetime = NOW,
    provider: Provider | None = None,
) -> DataFrame:
    """Incrementally collect all variables for all stations in live mode.

    Returns each fetch task with the resulting totals and state of its series.
    """
    inputs = Inputs(spark, data_dir)
    collector = _build_collector(inputs, out_dir, provider)
    requests = _build_all_variable_requests(spark, start, None)
    fetches = collector.collect(requests, inputs.stations, now, strict=True)
    state, _ = collector.archive.history(fetches)
    return (
        fetches.select(
            *SERIES_KEY_COLUMNS,
            *DATE_RANGE_COLUMNS,
            "result",
            col("readings").alias("returned"),
        )
        .join(
            _summarize_pool_series(of_series(collector.archive.pool(), fetches)),
            SERIES_KEY_COLUMNS,
            "left",
        )
        .fillna(0, ["readings", "value_sum"])
        .join(
            state.select(
                *SERIES_KEY_COLUMNS, "status", "consecutive_errors", "known_data_end"
            ),
            SERIES_KEY_COLUMNS,
        )
    )


def forced_refresh_collect(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    start: date = date(2024, 1, 1),
    now: datetime = NOW,
    provider: Provider | None = None,
) -> DataFrame:
    """Refetch a period, including already checked dates, and count upstream changes per series."""
    inputs = Inputs(spark, data_dir)
    collector = _build_collector(inputs, out_dir, provider)
    requests = _build_all_variable_requests(spark, start, now.date())
    fetches = collector.collect(
        requests, inputs.stations, now, refresh=True, strict=True
    )

    refetched_series = fetches.filter(col("readings") > 0).select(
        *SERIES_KEY_COLUMNS, col("seq").alias("refetch")
    )
    readings = lookup_join(
        collector.archive.pool(),
        refetched_series,
        SERIES_KEY_COLUMNS,
        spread_by=["datetime", "seq"],
    )
    previous_readings = current_readings(readings.filter(col("seq") < col("refetch")))
    change_counts = count_changes(
        previous_readings,
        readings.filter(col("seq") == col("refetch")),
        per=SERIES_KEY_COLUMNS,
    )
    return (
        inputs.every_series(start, now.date())
        .select(*SERIES_KEY_COLUMNS)
        .join(
            fetches.select(*SERIES_KEY_COLUMNS, col("result").alias("outcome")),
            SERIES_KEY_COLUMNS,
            "left",
        )
        .join(change_counts, SERIES_KEY_COLUMNS, "left")
        .fillna({"outcome": "cooldown", "added": 0, "revised": 0, "unchanged": 0})
    )


def collect_requests_in_turn(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = NOW,
    provider: Provider | None = None,
) -> DataFrame:
    """Collect all experiments' requests in order into a shared pool, reusing earlier fetches."""
    inputs = Inputs(spark, data_dir)
    collector = _build_collector(inputs, out_dir, provider)
    fetches = collector.collect(inputs.requests, inputs.stations, now, inputs.geography)
    returned_count = col("readings").alias("returned")
    return fetches.select(
        "request_id", *SERIES_KEY_COLUMNS, *DATE_RANGE_COLUMNS, "result", returned_count
    )


def availability_probe(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    variable: str = RAIN,
    days: int = 30,
    now: datetime = NOW,
    provider: Provider | None = None,
) -> DataFrame:
    """Query the last ``days`` days for every station to find which ones report ``variable``."""
    inputs = Inputs(spark, data_dir)
    collector = _build_collector(inputs, out_dir, provider)
    return collector.probe(inputs.stations, now, variable=variable, days=days)


def regional_rain_run(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    region: str = "RJ",
    start: date | None = None,
    end: date | None = None,
    refresh: bool = False,
    now: datetime = NOW,
    provider: Provider | None = None,
) -> DataFrame:
    """Load the inventory, collect one region's telemetric rainfall and publish it to a store."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(
        spark,
        resolve_output_folder(spark, out_dir, "regional-rain"),
        provider or inputs.recorded_provider,
        inputs.geography,
        base_pool=inputs.pool_path,
        base_log=inputs.log_path,
        snapshots=inputs.snapshots,
        clock=lambda: now,
    )
    experiment = collect_regional_rain(workspace, region, start, end, refresh=refresh)
    store = workspace.stores.open(experiment.name, ordered=False)
    readings = store[OBSERVATIONS_TABLE].select(
        "station_code", "datetime", "variable", "value"
    )
    stations = store[STATIONS_TABLE].select("station_code", "name", *POSITION_COLUMNS)
    return lookup_join(readings, stations, ["station_code"], spread_by=["datetime"])


def resume_ingest_after_stop(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Test recovery by interrupting an ingest between its two writes and restarting it.

    Returns the state, fetch count and reading count of each series.
    """
    inputs = Inputs(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir, "ingest")
    for progress in ingest_stepwise(
        inputs.archive(output_folder), inputs.replies, batches
    ):
        if progress.stage == POOLED:
            break

    archive = inputs.archive(output_folder)
    ingest(archive, inputs.replies, batches)
    if ingest(archive, inputs.replies):
        raise GaugeflowError("The restarted ingest left replies behind")
    state, _ = archive.history()
    fetch_counts = (
        archive.log()
        .groupBy(*SERIES_KEY_COLUMNS)
        .agg(count_distinct("seq").alias("fetches"))
    )
    reading_counts = _summarize_pool_series(archive.pool()).drop("value_sum")
    return (
        state.join(fetch_counts, SERIES_KEY_COLUMNS)
        .join(reading_counts, SERIES_KEY_COLUMNS, "left")
        .fillna(0, ["readings"])
    )


def adopt_file_cache(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cache_dir: str | None = None,
    start: date = date(2022, 7, 1),
    end: date = date(2022, 10, 31),
    now: datetime = datetime(2023, 1, 1),
    provider: Provider | None = None,
) -> DataFrame:
    """Import a file-per-station cache, fetch only the ranges still due, and summarize each series.

    The cache is read from ``cache_dir`` if given, otherwise from the ``state_files`` and
    ``cached_readings`` tables. The archive starts empty. The default provider serves responses
    from the input observation pool.
    """
    inputs = Inputs(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir, "adoption")
    workspace = Workspace(
        spark, output_folder, provider or TableProvider(inputs.pool), clock=lambda: now
    )
    workspace.adopt_file_cache(
        cache_dir
        or FileCache.in_tables(*map(inputs.table, ("state_files", "cached_readings")))
    )
    requests = _build_all_variable_requests(spark, start, end)
    fetches = workspace.collector().collect(requests, inputs.stations, now, strict=True)

    archive = workspace.archive
    state, checked_ranges = archive.history()
    imported_series = archive.adopted_state().select(
        *SERIES_KEY_COLUMNS, lit(True).alias("imported")
    )
    imported_counts = (
        archive.adopted_readings()
        .groupBy(*SERIES_KEY_COLUMNS)
        .agg(count("*").alias("adopted"))
    )
    series = (
        inputs.catalogued_series.join(imported_series, SERIES_KEY_COLUMNS, "full")
        .join(imported_counts, SERIES_KEY_COLUMNS, "full")
        .join(
            fetches.select(*SERIES_KEY_COLUMNS, *DATE_RANGE_COLUMNS, "result"),
            SERIES_KEY_COLUMNS,
            "left",
        )
        .join(_summarize_pool_series(archive.pool()), SERIES_KEY_COLUMNS, "left")
        .fillna({"imported": False, "adopted": 0, "readings": 0, "value_sum": 0})
    )
    series_with_state = with_range_totals(attach_state(series, state), checked_ranges)
    return series_with_state.select(*series.columns, "status", "checked_days")


def repair_silent_holes(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = NOW,
    provider: Provider | Callable | None = None,
) -> DataFrame:
    """Refetch only the days wrongly marked as having data and report the data recovered per gap.

    ``provider`` may also be a callable accepted by `FunctionProvider`. The default provider serves
    responses from the completed files of a legacy collector's cache, in ``cached_readings``.
    """
    inputs = Inputs(spark, data_dir)
    if provider is None:
        cached_readings = select_completed_readings(inputs.table("cached_readings"))
        provider = TableProvider(
            cached_readings.withColumns(
                {"seq": lit(0), "fetched_at": timestamp_ntz_lit(now)}
            )
        )
    stations = (
        inputs.stations if exists(spark, table_path(data_dir, "stations")) else None
    )
    return repair_holes(
        _build_collector(inputs, out_dir, as_provider(provider)), now, stations
    )


def live_run(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str,
    start: date = date(2024, 1, 1),
    variable: str = RAIN,
    now: datetime | None = None,
    provider: Provider | None = None,
) -> DataFrame:
    """Collect and publish all operating telemetric stations once, resuming from ``out_dir``.

    ``now`` defaults to the system time. The default provider serves the snapshots and the
    observation pool as of ``now``. Returns each stored station with its fetch task.
    """
    inputs, now = Inputs(spark, data_dir), now or datetime.now()
    provider = provider or TableProvider(
        inputs.pool, inputs.snapshots, as_known_then=True
    )
    workspace = Workspace(spark, str(out_dir), provider, clock=lambda: now)
    request = Request(start=start, variable=variable, station_type=TELEMETRIC)
    experiment = workspace.experiment(f"live-{variable}", live=request)
    experiment.run()

    store = workspace.stores.open(experiment.name, ordered=False)
    is_current_run = (col("checked_at") == timestamp_ntz_lit(now)) & (
        col("variable") == variable
    )
    fetches = workspace.archive.log().filter(is_current_run)
    return (
        store[STATIONS_TABLE]
        .join(fetches, "station_code", "left")
        .join(
            store[OBSERVATIONS_TABLE].groupBy("station_code").agg(*_totals()),
            "station_code",
            "left",
        )
        .withColumn("run_at", timestamp_ntz_lit(now))
        .select(
            "run_at",
            "station_code",
            "name",
            *DATE_RANGE_COLUMNS,
            "result",
            "readings",
            "value_sum",
        )
        .fillna(0)
    )


def scheduled_live_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    schedule: Sequence[datetime] = SCHEDULE,
    provider: Provider | None = None,
) -> DataFrame:
    """Run a new live experiment at each time in ``schedule`` and union the results."""
    output_folder = resolve_output_folder(spark, out_dir, "live-runs")
    run_results = [
        live_run(spark, data_dir, out_dir=output_folder, now=run_at, provider=provider)
        for run_at in schedule
    ]
    return reduce(DataFrame.union, run_results)


def _build_collector(
    inputs: Inputs, out_dir: str | None, provider: Provider | None
) -> Collector:
    archive = inputs.archive(resolve_output_folder(inputs.spark, out_dir, "collection"))
    return Collector(archive, provider or inputs.recorded_provider)


def _build_all_variable_requests(
    spark: SparkSession, start: date, end: date | None
) -> DataFrame:
    requests = {
        variable: Request(start=start, end=end, variable=variable)
        for variable in VARIABLES
    }
    return build_request_table(spark, "whole-network", requests)


def _summarize_pool_series(pool: DataFrame) -> DataFrame:
    return current_readings(pool).groupBy(*SERIES_KEY_COLUMNS).agg(*_totals())


def _totals() -> list[Column]:
    return [count("*").alias("readings"), sum_positive_values().alias("value_sum")]
