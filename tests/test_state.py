import random
from collections import defaultdict
from datetime import timedelta
from itertools import product

import pytest

from gaugeflow import FetchPolicy, schemas
from gaugeflow.operators import backfill, state
from gaugeflow.operators.intervals import find_unchecked_ranges
from gaugeflow.schemas import BOOLEAN, DATE, LONG, TEXT
from gaugeflow.sources.tables import create_literal_table
from gaugeflow.streaming.base import watch_folder
from gaugeflow.streaming.fetches import SeriesStateStream
from tests.brute.collector import SeriesModel
from tests.helpers import (
    NOW,
    assert_rows,
    day,
    fetch,
    make_fetch_log_df,
    collect_sorted_rows,
)

DEMAND_SCHEMA = schemas.build_schema(
    schemas.SERIES_KEY_SCHEMA,
    request_id=LONG,
    station_type=TEXT,
    start_date=DATE,
    end_date=DATE,
    is_live=BOOLEAN,
)
FETCH_RESULTS = ("has_data", "empty", "error")


def make_demand_df(
    spark, codes, start=1, end=51, is_live=True, station_type="pluviometrica"
):
    common_values = "chuva", 1, station_type, day(start), day(end), is_live
    return create_literal_table(
        spark,
        DEMAND_SCHEMA,
        [dict(zip(DEMAND_SCHEMA.names, (code, *common_values))) for code in codes],
    )


def ago(**duration):
    return NOW - timedelta(**duration)


@pytest.fixture(scope="module")
def every_history():
    """Build a fetch history for every sequence of up to five results, with decreasing timestamps."""
    rng = random.Random(2)
    histories = [
        results
        for size in range(1, 6)
        for results in product(FETCH_RESULTS, repeat=size)
    ]
    return [
        fetch(
            1000 * step + n,
            result,
            start,
            start + rng.randrange(4),
            str(n),
            checked_at=ago(days=step),
        )
        for n, results in enumerate(histories)
        for step, (result, start) in enumerate(
            zip(results, rng.choices(range(12), k=5))
        )
    ]


def test_state_and_status_changes_match_sequential_reference_model(
    spark, every_history
):
    models, changes = defaultdict(SeriesModel), []
    for row in every_history:
        seq, code, _, *outcome = row.values()
        previous_status = models[code].status
        models[code].note(*outcome)
        if models[code].status != previous_status:
            changes.append((seq, previous_status, models[code].status))
    log = make_fetch_log_df(spark, every_history * 2)
    assert_rows(
        state.compute_series_state(log),
        [(code, "chuva", *model.state) for code, model in models.items()],
    )
    assert_rows(
        state.get_status_changes(log).select("seq", "from_status", "to_status"), changes
    )


def test_compacted_log_matches_batch_state_with_late_and_duplicate_fetches(
    spark, tmp_path, every_history
):
    rows = random.Random(3).sample(every_history, len(every_history))
    for batch in (rows[:1200], rows[1000:]):
        make_fetch_log_df(spark, batch).write.mode("append").parquet(f"{tmp_path}/log")
        job = SeriesStateStream(spark, tmp_path)
        job.start(
            watch_folder(spark, f"{tmp_path}/log", schemas.FETCH_LOG_SCHEMA)
        ).awaitTermination()
    log = make_fetch_log_df(spark, rows)
    expected = state.with_range_totals(
        state.compute_series_state(log), state.checked_ranges(log)
    )
    assert_rows(job.result(), expected)


def test_nested_or_adjacent_ranges_of_same_kind_are_merged(spark):
    rows = [
        fetch(1, "has_data", 1, 31),
        fetch(2, "has_data", 5, 6),
        fetch(3, "has_data", 32, 33),
    ]
    rows += [
        fetch(4, "empty", 1, 31),
        fetch(5, "error", 34, 34),
        fetch(6, "empty", 35, 35),
    ]
    merged = state.merged_checked_ranges(make_fetch_log_df(spark, rows * 2))
    assert collect_sorted_rows(merged, "kind", "start_date", "end_date", "fetches") == [
        ("any", day(1), day(33), 4),
        ("any", day(35), day(35), 1),
        ("empty", day(1), day(31), 1),
        ("empty", day(35), day(35), 1),
        ("has_data", day(1), day(33), 3),
    ]


def test_unchecked_ranges_exclude_already_fetched_dates(spark):
    log = make_fetch_log_df(
        spark,
        [fetch(1, "has_data", 1, 5, "partly"), fetch(2, "empty", 0, 20, "wholly")],
    )
    gaps = find_unchecked_ranges(
        make_demand_df(spark, ["partly", "wholly", "never"], 1, 10),
        state.checked_ranges(log),
    )
    assert collect_sorted_rows(gaps, "station_code", "start_date", "end_date") == [
        ("never", day(1), day(10)),
        ("partly", day(6), day(10)),
    ]


FETCH_LOG_SCENARIOS = [
    fetch(1, "error", code="cooling", checked_at=ago(hours=23)),
    fetch(2, "error", code="cooled", checked_at=ago(hours=24)),
    fetch(3, "has_data", 1, 45, "fresh tail", checked_at=ago(minutes=59)),
    fetch(4, "has_data", 1, 45, "stale tail", checked_at=ago(minutes=60)),
    fetch(5, "empty", 1, 51, "trusted", checked_at=ago(days=30, seconds=-1)),
    fetch(6, "has_data", 1, 51, "expired"),
    fetch(7, "empty", 3, 4, "expired"),
    fetch(8, "empty", 9, 9, "expired", checked_at=ago(days=1)),
]
FULL_RANGE_TASK = (1, 51, 51)
DEFAULT_EXPECTED_TASKS = {
    "new": FULL_RANGE_TASK,
    "cooled": FULL_RANGE_TASK,
    "stale tail": (50, 51, 2),
    "expired": (3, 9, 3),
}


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        (FetchPolicy(), DEFAULT_EXPECTED_TASKS),
        (
            FetchPolicy(refresh=True),
            dict.fromkeys(
                [*DEFAULT_EXPECTED_TASKS, "fresh tail", "trusted"], FULL_RANGE_TASK
            ),
        ),
        (
            FetchPolicy(backfill_active=True),
            DEFAULT_EXPECTED_TASKS
            | {"fresh tail": (46, 51, 6), "stale tail": (46, 51, 6)},
        ),
        (
            FetchPolicy(
                retry_bands=((400, 1), (5, 0)),
                unknown_ttl_days=29,
                tail_ttl=timedelta(2),
                cooldown=timedelta(2),
            ),
            {"new": FULL_RANGE_TASK, "trusted": FULL_RANGE_TASK},
        ),
    ],
)
def test_fetch_policy_determines_task_for_each_series(spark, policy, expected):
    log = make_fetch_log_df(spark, FETCH_LOG_SCENARIOS)
    demand = make_demand_df(
        spark, {"new"} | {row["station_code"] for row in FETCH_LOG_SCENARIOS}
    )
    tasks = backfill.plan_tasks(
        demand, state.compute_series_state(log), state.checked_ranges(log), NOW, policy
    )
    assert_rows(
        tasks.select("station_code", "start_date", "end_date", "wanted_days"),
        [
            (code, day(start), day(end), days)
            for code, (start, end, days) in expected.items()
        ],
    )


def test_daily_calls_cover_whole_months(spark):
    tasks = make_demand_df(spark, ["A"], 29, 33).union(
        make_demand_df(spark, ["B"], 29, 33, True, "telemetric")
    )
    assert collect_sorted_rows(
        backfill.route(tasks), "station_code", "data_type", "query_start", "query_end"
    ) == [
        ("A", "2", day(1), day(60)),
        ("B", None, day(29), day(33)),
    ]


def test_task_sequence_numbers_are_unique_and_independent_of_partitioning(spark):
    tasks = make_demand_df(spark, map(str, range(20_000)))
    numbered = collect_sorted_rows(
        backfill.assign_task_seq(tasks, after=70), "seq", "station_code"
    )
    assert len(dict(numbered)) == 20_000 and numbered[0][0] > 70
    assert numbered == collect_sorted_rows(
        backfill.assign_task_seq(tasks.repartition(3), 70), "seq", "station_code"
    )
