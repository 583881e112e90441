"""Edge case tests for the pool operators and the rainfall and river analytics."""

from datetime import date, datetime, timedelta

import pytest

from gaugeflow.analytics import grids, homogeneity, quality, rain, rivers
from gaugeflow.operators import audits, revisions
from tests.helpers import (
    INF,
    NAN,
    assert_rows,
    at,
    day,
    fetch,
    make_fetch_log_df,
    make_pool_df,
    make_reading,
    collect_sorted_rows,
    setting,
    station,
    make_stations_df,
)


def series(values, variable="chuva", code="A", step_days=1):
    """Build readings spaced ``step_days`` apart from day 1; None marks a missing value."""
    return [
        make_reading(at(1 + n * step_days), v, 1, code, variable)
        for n, v in enumerate(values)
    ]


def test_upsert_keeps_latest_value_and_prefers_batch_on_ties(spark):
    pool = [
        make_reading(at(n), value, seq=5)
        for n, value in enumerate([1.0, 1.0, 1.0, NAN, None])
    ]
    batch = [(4, 2.0), (5, 2.0), (6, None), (6, NAN), (1, -9.0)]
    batch = [make_reading(at(n), value, seq) for n, (seq, value) in enumerate(batch)]
    merged_df = revisions.upsert(
        make_pool_df(spark, [*pool, make_reading(None, 1.0)]),
        make_pool_df(spark, batch * 2),
    )
    assert_rows(
        merged_df.select("datetime", "value", "seq", "change_kind"),
        [
            (at(0), 1.0, 5, "unchanged"),
            (at(1), 2.0, 5, "revised"),
            (at(2), 1.0, 5, "unchanged"),
            (at(3), NAN, 6, "unchanged"),
            (at(4), -9.0, 1, "inserted"),
        ],
    )


def test_value_changes_track_revisions_across_many_fetches(spark):
    values = [1.0, 1.0, None, NAN, NAN] * 200
    pool_df = make_pool_df(
        spark, [make_reading(at(1), value, seq) for seq, value in enumerate(values)] * 2
    )
    change_seqs = [seq for seq in range(1, 1000) if seq % 5 in (0, 3)]
    assert collect_sorted_rows(
        revisions.get_value_changes(pool_df), "seq", "revision_no", "is_latest"
    ) == [
        (seq, revision_no, seq == change_seqs[-1])
        for revision_no, seq in enumerate(change_seqs, 1)
    ]


def test_unretried_gaps_span_fetches_and_months(spark):
    log = [
        fetch(1, "has_data", 1, 30),
        fetch(2, "has_data", 31, 70),
        fetch(3, "empty", 40, 60),
    ]
    pool = [make_reading(at(n, 9), NAN) for n in (0, 1, 2, 4, 62, 70)] + [
        make_reading(at(3), None)
    ]
    gaps_df = audits.find_unretried_gaps(
        make_fetch_log_df(spark, log), make_pool_df(spark, pool)
    )
    expected = [(3, 3), (5, 39), (61, 61), (63, 69)]
    assert collect_sorted_rows(gaps_df, "start_date", "end_date") == [
        (day(start), day(end)) for start, end in expected
    ]


def test_stuck_flag_requires_twenty_readings_regardless_of_spacing(spark):
    values = (
        [3.0] * 19
        + [9.0]
        + [4.0] * 10
        + [-1.0, INF]
        + [4.0] * 10
        + [8.0, 4.0, 0.0, 9.0, 1.0]
    )
    pool = (
        series(values, "nivel", "dense")
        + series(values, "cota", "sparse", 50)
        + series(values)
    )
    grouped_flags = quality.flag_readings(make_pool_df(spark, pool)).groupBy(
        "station_code", "reject_reason"
    )
    invalid_counts = {"negative": 1, "not_finite": 1}
    river_counts = {None: 24, "spike": 1, "stuck": 20} | invalid_counts
    expected = {
        "A": {None: 45} | invalid_counts,
        "dense": river_counts,
        "sparse": river_counts,
    }
    assert_rows(
        grouped_flags.count(),
        [(c, *reason_count) for c in expected for reason_count in expected[c].items()],
    )


def test_outage_step_uses_shortest_interval_on_frequency_ties(spark):
    pool_df = make_pool_df(
        spark, [make_reading(at(n), 0.0) for n in (1, 2, 3, 203, 403)]
    )
    assert collect_sorted_rows(
        quality.detect_outages(pool_df), "last_before", "step_seconds"
    ) == [
        (at(3), 86400),
        (at(203), 86400),
    ]


def test_storm_spans_six_hour_gaps_and_reports_earliest_peak(spark):
    mm_by_hour = {0: 1.0, 3: 0.0, 6: 2.0, 12: 2.0, 18.001: 5.0}
    storms_df = rain.detect_storms(
        make_pool_df(
            spark, [make_reading(at(1, hour), mm) for hour, mm in mm_by_hour.items()]
        )
    )
    assert collect_sorted_rows(
        storms_df, "started_at", "wet_readings", "rain_mm", "peak_at"
    ) == [
        (at(1), 3, 5.0, at(1, 6)),
        (at(1, 18.001), 1, 5.0, at(1, 18.001)),
    ]


def test_rain_windows_exclude_start_and_span_year_boundary(spark):
    mm_by_hour = {-2: 0.1, -1: 0.2, 0: 0.0, 4: 0.1}
    pool_df = make_pool_df(
        spark, [make_reading(at(1, hour), mm) for hour, mm in mm_by_hour.items()]
    )
    assert collect_sorted_rows(rain.compute_peak_totals(pool_df, [1, 6])) == [
        ("A", 2023, 1, 0.2, at(1, -1)),
        ("A", 2023, 6, 0.3, at(1, -1)),
        ("A", 2024, 1, 0.1, at(1, 4)),
        ("A", 2024, 6, 0.3, at(1)),
    ]
    with pytest.raises(ValueError):
        rain.compute_peak_totals(pool_df, [1000])


def test_outlier_affects_only_windows_containing_it(spark):
    peaks_df = rain.compute_peak_totals(
        make_pool_df(spark, [make_reading(at(-1), 1e20), make_reading(at(10), 42.0)])
    )
    assert (
        collect_sorted_rows(peaks_df, "calendar_year", "peak_mm")
        == [(2023, 1e20)] * 4 + [(2024, 42.0)] * 4
    )


def test_seasonal_trend_compares_same_calendar_month_and_corrects_for_ties(spark):
    def make_month_readings(code, year, month, value, days=25):
        return [
            make_reading(datetime(year, month, n + 1), value, code=code)
            for n in range(days)
        ]

    readings = make_month_readings("A", 2019, 1, 99.0, days=24)
    for year, january, july in [
        (2020, 1, 50),
        (2021, 2, 50),
        (2022, 3, 52),
        (2024, 9, 54),
    ]:
        readings += make_month_readings(
            "A", year, 1, float(january)
        ) + make_month_readings("A", year, 7, float(july))
        readings += make_month_readings("flat", year, 1, 0.1) + make_month_readings(
            "flat", year, 7, 0.1, days=31
        )
        readings += make_month_readings("short", year, 1, float(january))
    # Eleven of the twelve pairs increase. The variance is 156 / 18 per season, minus 1 for the tie.
    assert_rows(
        homogeneity.compute_seasonal_trends(
            make_pool_df(spark, readings), min_months=8
        ),
        [
            ("A", "chuva", 8, 11, 1.0, 10 / (312 / 18 - 1) ** 0.5, "rising"),
            ("flat", "chuva", 8, 0, 0.0, 0.0, "none"),
        ],
    )


def test_double_mass_curve_compares_neighbours_in_complete_months(spark):
    def make_month_readings(code, month, total, days=31):
        daily_mm = [total, *[0.0] * (days - 1)]
        return [
            make_reading(datetime(2023, month, n + 1), mm, code=code)
            for n, mm in enumerate(daily_mm)
        ]

    # A degree of latitude is 111.2 km.
    latitudes = {"A": -15.0, "twin": -15.0, "near": -15.899, "far": -14.1}
    readings = [
        *make_month_readings("A", 1, 10.0),
        *make_month_readings("twin", 1, 0.0),
        *make_month_readings("far", 1, 500.0),
    ]
    readings += [
        *make_month_readings("A", 3, 7.0),
        *make_month_readings("near", 3, 9.0, days=30),
    ]
    readings += [
        *make_month_readings("A", 5, 30.0),
        *make_month_readings("twin", 5, 10.0),
        *make_month_readings("near", 5, 30.0),
    ]
    stations_df = make_stations_df(
        spark, [station(*entry) for entry in latitudes.items()]
    )
    assert_rows(
        homogeneity.compute_double_mass_curves(
            make_pool_df(spark, readings), stations_df
        ).filter("station_code = 'A'"),
        [
            ("A", date(2023, 1, 1), 10.0, 1, 0.0, 10.0, 0.0, None, 1.5),
            ("A", date(2023, 5, 1), 30.0, 2, 20.0, 40.0, 20.0, 2.0, None),
        ],
    )


def test_dry_period_ends_on_rain_or_missing_day(spark):
    values = [0.9] * 10 + [1.0] + [0.0] * 9 + [-999.0] + [0.0] * 12
    dry_periods_df = rain.detect_dry_periods(make_pool_df(spark, series(values)))
    assert collect_sorted_rows(dry_periods_df, "start_date", "days", "ended_by") == [
        (day(1), 10, "rain"),
        (day(22), 12, "no_data"),
    ]


def test_high_water_events_strictly_exceed_threshold_and_split_on_gaps(spark):
    values = [1.0] * 96 + [2.0, 2.0, None, 3.0, 1.0, 4.0]
    events_df = rivers.detect_high_water_events(
        make_pool_df(spark, series(values, "vazao")), max_gap=timedelta(1)
    )
    assert collect_sorted_rows(
        events_df, "started_at", "readings", "peak_at", "threshold"
    ) == [
        (at(97), 2, at(97), 1.0),
        (at(100), 1, at(100), 1.0),
        (at(102), 1, at(102), 1.0),
    ]


def test_quickflow_state_persists_across_batches_and_resets_on_gap_or_new_station(
    spark,
):
    flows = [10.0, 20.0, 20.0, 1.0, 2.0, None, 50.0, 60.0]
    pool_df = make_pool_df(
        spark, series(flows, "vazao", "A") + series(flows, "vazao", "B")
    )
    expected_baseflow = [10, 10.375, 20 - 0.925 * 9.625, 1, 1.0375, None, 50, 50.375]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "2"):
        actual = collect_sorted_rows(
            rivers.separate_baseflow(pool_df), "reading_date", "baseflow"
        )
    assert_rows(
        actual,
        [(day(n), value) for n, value in enumerate(expected_baseflow, 1) if value] * 2,
    )


def test_flow_correlates_with_rain_at_expected_lag_unless_constant(spark):
    rainfall = [float(n * n % 7) for n in range(40)]
    pool = series(rainfall, code="gauge") + series(
        [None, None, *rainfall], "vazao", "river"
    )
    pool += series([0.1] * 100, "vazao", "canal", step_days=0.4)
    stations = [station("gauge")] + [
        station(c, station_type="fluviometrica") for c in ("river", "canal")
    ]
    correlations_df = rivers.correlate_flow_with_rain(
        make_pool_df(spark, pool), make_stations_df(spark, stations)
    )
    assert_rows(
        correlations_df.filter("lag_days = 2").select("station_code", "correlation"),
        [("canal", None), ("river", 1.0)],
    )


def test_stations_outside_grid_match_only_nodes_within_radius(spark):
    stations = [
        station("edge", 6.8, -74.0),
        station("pole", 90.0, 0.0),
        station("zero", 0.0, 0.0),
    ]
    nearby_nodes_df = grids.NATIONAL_GRID.nodes_near(
        make_stations_df(spark, stations), 100
    )
    assert collect_sorted_rows(nearby_nodes_df, "station_code", *grids.NODE) == [
        ("edge", 6.0, -74.0)
    ]
