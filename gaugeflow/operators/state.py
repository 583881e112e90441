"""Derive per-series state from the append-only fetch log.

Rows are always ordered by ``seq``, never by ``checked_at``, and duplicate rows are counted once.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from gaugeflow.functions.times import days_in_range
from gaugeflow.operators.intervals import merge_ranges
from gaugeflow.operators.joins import lookup_join
from gaugeflow.operators.sequences import (
    collapse_runs,
    quantile_block,
    with_bounded_window,
)
from gaugeflow.schemas import (
    DATE_RANGE_COLUMNS,
    FETCH_LOG_SCHEMA,
    SERIES_KEY_COLUMNS,
    SERIES_STATE_SCHEMA,
    STATE_FIELDS,
)
from gaugeflow.vocabulary import ACTIVE, EMPTY, ERROR, HAS_DATA, INACTIVE, UNKNOWN

# Number of consecutive failed fetches that puts a series in error status.
FAILING_STREAK = 3
ANY_KIND = "any"


def checked_ranges(log: DataFrame) -> DataFrame:
    """Return the fetched date ranges, with the result as ``kind``. Failed fetches are excluded."""
    return log.filter(_is_answered()).select(
        *SERIES_KEY_COLUMNS, col("result").alias("kind"), *DATE_RANGE_COLUMNS
    )


def merged_checked_ranges(log: DataFrame) -> DataFrame:
    """Merge checked ranges per result and across both results, counting the ``fetches`` in each."""
    kinds = explode(array("result", lit(ANY_KIND)))
    ranges = log.filter(_is_answered()).withColumn("kind", kinds)
    return merge_ranges(
        ranges, [*SERIES_KEY_COLUMNS, "kind"], fetches=count_distinct("seq")
    )


def with_range_totals(state: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``range_count`` (ranges merged per kind) and ``checked_days`` (distinct across kinds)."""
    is_overall = col("overall")
    exploded = ranges.withColumn("overall", explode(lit([False, True])))
    exploded = exploded.withColumn("kind", when(~is_overall, col("kind")))
    totals = (
        merge_ranges(exploded, [*SERIES_KEY_COLUMNS, "overall", "kind"])
        .groupBy(*SERIES_KEY_COLUMNS)
        .agg(
            count_if(~is_overall).alias("range_count"),
            F.sum(when(is_overall, days_in_range())).alias("checked_days"),
        )
    )
    return state.join(totals, SERIES_KEY_COLUMNS, "left").fillna(
        0, ["range_count", "checked_days"]
    )


def compute_series_state(
    log: DataFrame, initial_state: DataFrame | None = None
) -> DataFrame:
    """Compute each series' status, consecutive error count, known data range and last check time.

    ``initial_state`` holds the state from before the log began, with one row per series.
    """
    has_data = col("result") == HAS_DATA
    streak_errors = _get_streak_errors(log).withColumn("streak_seq", col("seq"))
    log_summary = (
        log.unionByName(streak_errors, allowMissingColumns=True)
        .groupBy(*SERIES_KEY_COLUMNS)
        .agg(
            max_by(has_data, _answer_seq()).alias("had_data"),
            count_distinct("streak_seq").alias("consecutive_errors"),
            F.min(when(has_data, col("data_start"))).alias("known_data_start"),
            F.max(when(has_data, col("data_end"))).alias("known_data_end"),
            max_by("checked_at", "seq").alias("last_checked"),
        )
    )
    if initial_state is not None:
        return _merge_with_initial_state(initial_state, log_summary)
    status = _derive_status(col("consecutive_errors"), lit(UNKNOWN), col("had_data"))
    return log_summary.withColumn("status", status).select(*SERIES_STATE_SCHEMA.names)


def attach_state(df: DataFrame, state: DataFrame) -> DataFrame:
    """Join the series state to each row. Unfetched series default to unknown with zero errors."""
    return df.join(state, SERIES_KEY_COLUMNS, "left").fillna(
        {"status": UNKNOWN, "consecutive_errors": 0}
    )


def state_after_fetch(fetch: Column) -> dict[str, Column]:
    """Return the updated state columns after applying ``fetch``, a log row given as a struct."""
    result = fetch["result"]
    error_streak = when(result == ERROR, col("consecutive_errors") + 1).otherwise(0)
    had_data = when(result != ERROR, result == HAS_DATA)
    return {
        "status": _derive_status(error_streak, col("status"), had_data),
        "consecutive_errors": error_streak,
        "known_data_start": least(
            "known_data_start", when(had_data, fetch["data_start"])
        ),
        "known_data_end": greatest("known_data_end", when(had_data, fetch["data_end"])),
        "last_checked": fetch["checked_at"],
    }


def get_status_changes(log: DataFrame) -> DataFrame:
    """Return one row per series status transition, with how many fetches the new status lasted."""

    def with_statuses(fetches: DataFrame, window: WindowSpec) -> DataFrame:
        results = [
            lag("result", offset).over(window) for offset in range(FAILING_STREAK + 1)
        ]
        return fetches.withColumns(
            {
                "from_status": _status_from_latest_results(results[1:]),
                "to_status": _status_from_latest_results(results[:-1]),
                "next_seq": lead("seq").over(window),
            }
        )

    block = quantile_block(log, "seq")
    fetches = log.select("seq", *SERIES_KEY_COLUMNS, "result", "checked_at").distinct()
    status_history = with_bounded_window(
        fetches,
        SERIES_KEY_COLUMNS,
        "seq",
        block,
        reach=FAILING_STREAK,
        derive=with_statuses,
    )
    status_runs = collapse_runs(
        status_history.withColumn("fetches", lit(1)).filter(
            col("to_status") != UNKNOWN
        ),
        SERIES_KEY_COLUMNS,
        "seq",
        block,
        label="to_status",
        measures={
            "checked_at": min_by("checked_at", "first"),
            "from_status": min_by("from_status", "first"),
            "fetches": F.sum("fetches"),
            "next_seq": max_by("next_seq", "last"),
        },
    )
    return status_runs.withColumnRenamed("first", "seq").select(
        "seq",
        *SERIES_KEY_COLUMNS,
        "checked_at",
        "from_status",
        "to_status",
        "fetches",
        "next_seq",
    )


def result_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count a group's fetches by result."""
    aliases = {HAS_DATA: "with_data", EMPTY: "without_data", ERROR: "failed"}
    return [
        count_if(col("result") == result).alias(name)
        for result, name in aliases.items()
    ]


def _is_answered() -> Column:
    return col("result") != ERROR


def _answer_seq() -> Column:
    return when(_is_answered(), col("seq"))


def _get_streak_errors(log: DataFrame) -> DataFrame:
    """Return the errors since each series' last success, joining only errors and failing series."""

    def is_after_last_success(seq_col: str) -> Column:
        return col("last_answer").isNull() | (col(seq_col) > col("last_answer"))

    failing_series = (
        log.groupBy(*SERIES_KEY_COLUMNS)
        .agg(
            F.max(_answer_seq()).alias("last_answer"), F.max("seq").alias("last_fetch")
        )
        .filter(is_after_last_success("last_fetch"))
    )
    errors = lookup_join(
        log.filter(~_is_answered()),
        failing_series,
        SERIES_KEY_COLUMNS,
        spread_by=["seq"],
    )
    return errors.filter(is_after_last_success("seq")).select(*FETCH_LOG_SCHEMA.names)


def _derive_status(
    error_streak: Column, fallback_status: Column, had_data: Column
) -> Column:
    return (
        when(error_streak >= FAILING_STREAK, ERROR)
        .when(had_data, ACTIVE)
        .when(~had_data, INACTIVE)
        .otherwise(fallback_status)
    )


def _merge_with_initial_state(
    initial_state: DataFrame, log_summary: DataFrame
) -> DataFrame:
    """Merge the log summary into the saved state. Only a successful fetch resets the error streak."""
    saved_state = initial_state.select(
        *SERIES_KEY_COLUMNS, struct(*STATE_FIELDS).alias("saved")
    )
    prior_errors = when(col("had_data").isNull(), col("saved.consecutive_errors"))
    error_streak = col("consecutive_errors") + coalesce(prior_errors, lit(0))
    fallback_status = coalesce("saved.status", lit(UNKNOWN))
    return saved_state.join(log_summary, SERIES_KEY_COLUMNS, "full").select(
        *SERIES_KEY_COLUMNS,
        _derive_status(error_streak, fallback_status, col("had_data")).alias("status"),
        coalesce(error_streak, prior_errors).alias("consecutive_errors"),
        least("known_data_start", "saved.known_data_start").alias("known_data_start"),
        greatest("known_data_end", "saved.known_data_end").alias("known_data_end"),
        coalesce("last_checked", "saved.last_checked").alias("last_checked"),
    )


def _status_from_latest_results(latest_results: list[Column]) -> Column:
    """Derive the status from recent results, ordered newest first.

    The latest successful fetch sets the status. Without one, the status is error for a full
    error streak and unknown otherwise.
    """
    statuses = [
        when(result == HAS_DATA, ACTIVE).when(result == EMPTY, INACTIVE)
        for result in latest_results
    ]
    return coalesce(
        *statuses, when(latest_results[-1].isNull(), UNKNOWN).otherwise(ERROR)
    )
