"""Streaming jobs that process fetch results."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, get, lit

from gaugeflow.operators.state import (
    checked_ranges,
    result_count_aggregates,
    compute_series_state,
    with_range_totals,
)
from gaugeflow.schemas import (
    BOOLEAN,
    DOUBLE,
    FETCH_LOG_SCHEMA,
    LONG,
    SERIES_KEY_COLUMNS,
    SERIES_STATE_SCHEMA,
    TIMESTAMP,
    build_schema,
)
from gaugeflow.streaming.base import UpsertTable, StreamJob, computed_once
from gaugeflow.streaming.condensers import FETCH_RESULT_VALUES, condense_fetches
from gaugeflow.streaming.keyed import compact_series_history

HEALTH_WINDOW = timedelta(hours=6)
# Fewer failures than this in a window suggest station-level problems, not a service outage.
OUTAGE_FAILURE_THRESHOLD = 3

_STATE_SCHEMA = build_schema(SERIES_STATE_SCHEMA, range_count=LONG, checked_days=LONG)
_HEALTH_SCHEMA = build_schema(
    window_start=TIMESTAMP,
    fetches=LONG,
    with_data=LONG,
    without_data=LONG,
    failed=LONG,
    error_rate=DOUBLE,
    outage=BOOLEAN,
)


class SeriesStateStream(StreamJob):
    """Maintains each series' status, error streak, data range and checked days, with no expiry.

    Spark's state store holds a compacted log per series rather than a running status, because a
    late-arriving success can shorten an error streak. Each micro-batch reads the logs only for
    the series it contains and derives their state with the same operators as a batch job.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._state = UpsertTable(
            spark, f"{folder}/state", _STATE_SCHEMA, SERIES_KEY_COLUMNS
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        result_values = lit(FETCH_RESULT_VALUES)
        result_col = col("result")
        encoded_df = stream_df.withColumn(
            "result", array_position(result_values, result_col) - 1
        )
        log_df = compact_series_history(
            encoded_df.select(*FETCH_LOG_SCHEMA.names).filter(result_col >= 0),
            condense_fetches,
        )
        return log_df.withColumn("result", get(result_values, result_col.cast("int")))

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(batch_df) as log_df:
            self._state.merge(
                with_range_totals(compute_series_state(log_df), checked_ranges(log_df)),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self._state.read()


class ServiceHealthStream(StreamJob):
    """Maintains the service's error rate per tumbling window.

    Spark's state store retains every ``seq`` for deduplication, so a long-running job
    should use the RocksDB provider.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, window: timedelta = HEALTH_WINDOW
    ) -> None:
        super().__init__(spark, folder)
        self._window = f"{window // timedelta(seconds=1)} seconds"
        self._windows = UpsertTable(
            spark, f"{folder}/windows", _HEALTH_SCHEMA, ["window_start"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        failure_count = col("failed")
        fetch_count = col("fetches")
        return (
            stream_df.select("seq", "checked_at", "result")
            .dropDuplicates(["seq"])
            .groupBy(F.window("checked_at", self._window))
            .agg(count("*").alias("fetches"), *result_count_aggregates())
            .withColumns(
                {
                    "window_start": col("window.start"),
                    "error_rate": failure_count / fetch_count,
                    "outage": (failure_count >= OUTAGE_FAILURE_THRESHOLD)
                    & (2 * failure_count > fetch_count),
                }
            )
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(batch_df) as windows_df:
            self._windows.merge(windows_df, batch_id)

    def result(self) -> DataFrame:
        return self._windows.read()
