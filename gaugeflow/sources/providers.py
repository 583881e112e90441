"""Data providers backed by a live service, recorded responses, tables, or user functions."""

import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import batched
from typing import Protocol
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct

from gaugeflow.errors import InventoryError
from gaugeflow.functions.times import timestamp_ntz_lit
from gaugeflow.operators.joins import lookup_join, filter_by_keys
from gaugeflow.operators.readings import current_readings, within_many_windows
from gaugeflow.operators.sequences import top_n_per_group
from gaugeflow.operators.stations import get_latest_snapshot
from gaugeflow.schemas import (
    DATE_RANGE_COLUMNS,
    DOUBLE,
    INVENTORY_REPLIES_SCHEMA,
    SERIES_KEY_COLUMNS,
    SERIES_REPLIES_SCHEMA,
    SNAPSHOTS_SCHEMA,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from gaugeflow.session import register_pickle_by_value
from gaugeflow.sources.scratch import materialize
from gaugeflow.sources.tables import create_literal_table
from gaugeflow.sources.typed_answers import READINGS_ARROW_SCHEMA, to_readings_table
from gaugeflow.vocabulary import (
    ACTIVE_INVENTORY,
    DAILY_METHOD,
    FULL_INVENTORY,
    TELEMETRY_METHOD,
)

register_pickle_by_value(__name__)

CALL_COLUMNS = ["seq", *SERIES_KEY_COLUMNS, *DATE_RANGE_COLUMNS, "method"]
_CALL_SCHEMA = build_schema(
    **{name: SERIES_REPLIES_SCHEMA[name].dataType for name in CALL_COLUMNS}
)
RESPONSE_SCHEMA = build_schema(_CALL_SCHEMA, payload=TEXT, error=TEXT)
ROW_RESPONSE_SCHEMA = build_schema(
    _CALL_SCHEMA, datetime=TIMESTAMP, value=DOUBLE, error=TEXT
)
RECORDS_PER_BATCH = 10_000

# The service's inventory methods and their parameters. Blank filters match all stations.
FULL_INVENTORY_FILTERS = (
    "codEstDE codEstATE tpEst nmEst nmRio codSubBacia codBacia nmMunicipio nmEstado "
    "sgResp sgOper telemetrica"
).split()
INVENTORY_CALLS = {
    FULL_INVENTORY: ("HidroInventario", dict.fromkeys(FULL_INVENTORY_FILTERS, "")),
    ACTIVE_INVENTORY: (
        "ListaEstacoesTelemetricas",
        {"statusEstacoes": "0", "origem": ""},
    ),
}
# Maps each series method parameter to the routed task column that supplies its value.
SERIES_PARAMETERS = {
    "codEstacao": "station_code",
    "dataInicio": "query_start",
    "dataFim": "query_end",
    "tipoDados": "data_type",
}

Transport = Callable[[str, dict[str, str]], str]


class Provider(Protocol):
    """Executes DataFrames of calls. Calls must be idempotent because Spark may rerun them."""

    def fetch_inventory(
        self, spark: SparkSession, kind: str, now: datetime
    ) -> DataFrame:
        """Fetch the current inventory of the given kind.

        Returns either XML (``INVENTORY_REPLIES_SCHEMA``) or parsed rows (``SNAPSHOTS_SCHEMA``).
        """

    def fetch_series(self, calls: DataFrame) -> DataFrame:
        """Fetch responses for routed tasks issued at their ``fetched_at``.

        A missing response is an error. An XML response is one ``RESPONSE_SCHEMA`` row, possibly
        duplicated. A tabular response has one ``ROW_RESPONSE_SCHEMA`` row per ``datetime``, or a
        single row with a null ``datetime`` if there are no readings.
        """


@dataclass(frozen=True)
class RecordedProvider:
    """Replays the latest recorded response for each series and the latest recorded inventory."""

    series_replies: DataFrame
    inventory_replies: DataFrame | None = None

    def fetch_inventory(
        self, spark: SparkSession, kind: str, now: datetime
    ) -> DataFrame:
        if self.inventory_replies is None:
            raise InventoryError("No inventory was recorded")
        pages = self.inventory_replies.filter(col("inventory_kind") == kind)
        return get_latest_snapshot(pages, "reply_id")

    def fetch_series(self, calls: DataFrame) -> DataFrame:
        """Return each call's latest recorded response, defaulting to an empty daily response."""
        requests = calls.select(*CALL_COLUMNS).drop("method")
        recorded = self.series_replies.drop(*DATE_RANGE_COLUMNS).withColumnRenamed(
            "seq", "recorded"
        )
        empty_responses = requests.withColumns(
            {"method": lit(DAILY_METHOD), "payload": lit("")}
        )
        candidates = lookup_join(
            recorded, requests, SERIES_KEY_COLUMNS, spread_by=["recorded"], salts=4
        )
        candidates = candidates.unionByName(empty_responses, allowMissingColumns=True)
        # Spark applies the group limit map-side, so only each task's latest candidate is shuffled.
        return top_n_per_group(candidates, ["seq"], desc("recorded")).select(
            *RESPONSE_SCHEMA.names
        )

    def replies_for(self, series: DataFrame) -> DataFrame:
        """Return the latest recorded response for each series, ranking on key columns only."""
        keys = filter_by_keys(
            self.series_replies.select(*SERIES_KEY_COLUMNS, "seq"),
            series,
            SERIES_KEY_COLUMNS,
            spread_by=["seq"],
        )
        latest_keys = materialize(
            keys.groupBy(*SERIES_KEY_COLUMNS).agg(F.max("seq").alias("seq"))
        )
        return self.series_replies.join(
            latest_keys, [*SERIES_KEY_COLUMNS, "seq"], "left_semi"
        )


@dataclass(frozen=True)
class TableProvider:
    """Serves tabular responses from another system's tables, such as an upstream archive.

    Attributes:
        pool: Readings with their full revision history. A task gets the latest values in its
            date range.
        snapshots: Inventory snapshots. A call gets the latest of its kind as of the call time.
        as_known_then: Whether to exclude ``pool`` rows fetched after the call time, giving a
            point-in-time view.
    """

    pool: DataFrame
    snapshots: DataFrame | None = None
    as_known_then: bool = False

    def fetch_inventory(
        self, spark: SparkSession, kind: str, now: datetime
    ) -> DataFrame:
        if self.snapshots is None:
            raise InventoryError("This provider has no inventories")
        is_eligible = (col("inventory_kind") == kind) & (
            col("fetched_at") <= timestamp_ntz_lit(now)
        )
        return get_latest_snapshot(self.snapshots.filter(is_eligible))

    def fetch_series(self, calls: DataFrame) -> DataFrame:
        requests = calls.select(*CALL_COLUMNS, col("fetched_at").alias("asked_at"))
        revisions = within_many_windows(
            self.pool, requests.withColumnRenamed("seq", "call")
        )
        if self.as_known_then:
            revisions = revisions.filter(col("fetched_at") <= col("asked_at"))
        readings = current_readings(
            revisions, per=["call", *DATE_RANGE_COLUMNS, "method"]
        )
        readings = readings.withColumnRenamed("call", "seq")
        responses = readings.unionByName(
            calls.select(*CALL_COLUMNS), allowMissingColumns=True
        )
        return responses.select(
            *CALL_COLUMNS, "datetime", "value", lit(None).cast(TEXT).alias("error")
        )


@dataclass(frozen=True)
class LiveProvider:
    """Makes rate-limited calls to a live service from the executors.

    Attributes:
        transport: A picklable callable, such as a ``SoapClient``, that takes a method name and
            parameters and returns the response text. Any exception becomes that call's ``error``.
        workers: Maximum number of concurrent calls.
        pause_seconds: Minimum interval between the starts of consecutive calls on one worker.
    """

    transport: Transport
    workers: int = 4
    pause_seconds: float = 0.3

    def fetch_inventory(
        self, spark: SparkSession, kind: str, now: datetime
    ) -> DataFrame:
        page = {"reply_id": 1, "inventory_kind": kind, "fetched_at": now}
        download = partial(_download_page, self.transport, *INVENTORY_CALLS[kind])
        request = create_literal_table(spark, INVENTORY_REPLIES_SCHEMA, [page]).drop(
            "payload"
        )
        return request.mapInArrow(download, INVENTORY_REPLIES_SCHEMA)

    def fetch_series(self, calls: DataFrame) -> DataFrame:
        parameters = [
            col(column).cast("string").alias(name)
            for name, column in SERIES_PARAMETERS.items()
        ]
        return (
            calls.select(*CALL_COLUMNS, struct(*parameters).alias("parameters"))
            .repartition(self.workers, "seq")
            .mapInArrow(
                partial(_execute_calls, self.transport, self.pause_seconds),
                RESPONSE_SCHEMA,
            )
        )


@dataclass(frozen=True)
class FunctionProvider:
    """Fetches stations and readings as rows, rather than XML, through user-supplied functions.

    Attributes:
        read: A picklable function that takes ``station_code``, ``variable``, ``start_date`` and
            ``end_date`` and returns (time, value) pairs or a table of them; see
            `to_readings_table`. The call fails if it raises or any part of its result is invalid.
        list_stations: A picklable function that takes an inventory kind and returns one mapping of
            ``STATIONS_SCHEMA`` columns per station. If omitted, stations must come from snapshots.
        workers: Maximum number of concurrent calls.
        zone: The stations' time zone, such as ``America/Sao_Paulo``. Timezone-aware timestamps
            are converted to it, and are invalid if it is not set.
    """

    read: Callable[..., object]
    list_stations: Callable[[str], Iterable[Mapping]] | None = None
    workers: int = 4
    zone: str | None = None

    def __post_init__(self) -> None:
        """Fail fast on an unknown time zone, rather than in every call."""
        if self.zone is not None:
            ZoneInfo(self.zone)

    def fetch_inventory(
        self, spark: SparkSession, kind: str, now: datetime
    ) -> DataFrame:
        if self.list_stations is None:
            raise InventoryError(
                f"This provider has no {kind} inventory; supply a fresh snapshot"
            )
        request = create_literal_table(
            spark, SNAPSHOTS_SCHEMA, [{"inventory_kind": kind, "fetched_at": now}]
        )
        return request.mapInArrow(
            partial(_list_records, self.list_stations), SNAPSHOTS_SCHEMA
        )

    def fetch_series(self, calls: DataFrame) -> DataFrame:
        """Call ``read`` with exact date ranges, as for telemetry, so responses are not trimmed."""
        return (
            calls.withColumn("method", lit(TELEMETRY_METHOD))
            .select(*CALL_COLUMNS)
            .repartition(self.workers, "seq")
            .mapInArrow(
                partial(_read_series_batches, self.read, self.zone), ROW_RESPONSE_SCHEMA
            )
        )


def as_provider(source: Provider | Callable[..., object]) -> Provider:
    """Return a provider unchanged, or wrap a plain ``read`` function in a `FunctionProvider`."""
    return source if hasattr(source, "fetch_series") else FunctionProvider(source)


def _read_series_batches(
    read: Callable, zone: str | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load one response at a time, validating it in full before yielding any of its rows."""
    null_row_batch = pa.RecordBatch.from_pylist([{}], READINGS_ARROW_SCHEMA)
    for batch in batches:
        for index, request in enumerate(
            batch.select([*SERIES_KEY_COLUMNS, *DATE_RANGE_COLUMNS]).to_pylist()
        ):
            try:
                readings, error = to_readings_table(read(**request), zone), None
            except Exception as exc:
                readings, error = (
                    READINGS_ARROW_SCHEMA.empty_table(),
                    _format_exception(exc),
                )
            for chunk in (
                readings.to_batches(RECORDS_PER_BATCH)
                if len(readings)
                else [null_row_batch]
            ):
                call_columns = [
                    pa.repeat(column[index], len(chunk)) for column in batch.columns
                ]
                errors = pa.repeat(pa.scalar(error, pa.string()), len(chunk))
                yield pa.record_batch(
                    [*call_columns, *chunk.columns, errors], ROW_RESPONSE_SCHEMA.names
                )


def _format_exception(exc: Exception) -> str:
    return f"{type(exc).__name__}: {exc}"


def _list_records(
    list_stations: Callable, calls: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in calls:
        for call in batch.to_pylist():
            stations = enumerate(list_stations(call["inventory_kind"]))
            records = (
                {**call, **station, "record_id": record_id}
                for record_id, station in stations
            )
            for chunk in batched(records, RECORDS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(chunk, batch.schema)


def _download_page(
    transport: Transport, method: str, parameters: dict, pages: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for page in pages:
        yield page.append_column(
            "payload", pa.array([transport(method, parameters)], pa.string())
        )


def _execute_calls(
    transport: Transport, pause_seconds: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Execute rate-limited calls, yielding each response so only one payload is held in memory."""
    next_start = 0.0
    for batch in batches:
        for index, call in enumerate(
            batch.select(["method", "parameters"]).to_pylist()
        ):
            time.sleep(max(next_start - time.monotonic(), 0))
            next_start = time.monotonic() + pause_seconds
            parameters = {
                name: value
                for name, value in call["parameters"].items()
                if value is not None
            }
            try:
                payload, error = transport(call["method"], parameters), None
            except Exception as exc:
                payload, error = None, _format_exception(exc)
            response = batch.slice(index, 1).select(CALL_COLUMNS)
            response = response.append_column(
                "payload", pa.array([payload], pa.string())
            )
            yield response.append_column("error", pa.array([error], pa.string()))
