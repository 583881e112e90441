"""Test the built-in jobs on small tables with hand-calculated expected results."""

import math
from datetime import date, datetime, timedelta

import pytest

from gaugeflow.queries.catalog import jobs
from tests.helpers import (
    INF,
    NAN,
    NOW,
    TODAY,
    assert_rows,
    at,
    day,
    make_reading,
    collect_sorted_rows,
    station,
    write_table,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name, **tables):
        for table_name, rows in tables.items():
            write_table(tmp_path, table_name, rows)
        return jobs()[job_name](spark, str(tmp_path))

    return run_job


def snapshots(*inventories):
    """Flatten (kind, day, stations) inventories into snapshot rows with sequential record IDs."""
    records = [
        (kind, at(day_number), row)
        for kind, day_number, stations in inventories
        for row in stations
    ]
    return [
        {
            "record_id": record_id,
            "inventory_kind": kind,
            "fetched_at": fetched_at,
            **row,
        }
        for record_id, (kind, fetched_at, row) in enumerate(records)
    ]


def make_daily_flows(values, code="A", first=at(1)):
    """Build one flow reading per day, starting at `first`. A None value marks a missing day."""
    return [
        make_reading(first + timedelta(n), v, 1, code, "vazao")
        for n, v in enumerate(values)
    ]


def test_station_history(run):
    station_a = station("A")
    station_b = station("B")
    padded_b = station("B", name="B ")
    snapshot_rows = snapshots(
        ("full", 1, [station_a, station_b]),
        ("full", 2, [station("A", name="first"), station(" A\t", name="A"), padded_b]),
        ("full", 3, [station("A", latitude=NAN), padded_b]),
        ("full", 4, [station_a, padded_b | {"river": ""}]),
        ("active", 2, [station_a]),
    )
    history_df = run("station_history", station_snapshots=snapshot_rows)
    assert [row[:6] for row in collect_sorted_rows(history_df)] == [
        ("active", "A", at(2), None, None, "A"),
        ("full", "A", at(1), at(3), "removed", "A"),
        ("full", "A", at(4), None, None, "A"),
        ("full", "B", at(1), at(2), "changed", "B"),
        ("full", "B", at(2), at(4), "changed", "B "),
        ("full", "B", at(4), None, None, "B "),
    ]


def test_inventory_disagreements(run):
    def make_telemetric_station(code, latitude=-15.0):
        return station(code, latitude, station_type="telemetric")

    full = [
        *map(make_telemetric_station, ["same", "moved", "idle"]),
        make_telemetric_station("new", NAN),
        station("daily"),
    ]
    full.append(station("untyped", -16.0, station_type=None))
    active = [
        make_telemetric_station("same", 1.0),
        *map(make_telemetric_station, ["same", "new", "untyped"]),
    ]
    active.append(make_telemetric_station("moved", -15.000001))
    snapshot_rows = snapshots(
        ("full", 1, [make_telemetric_station("new")]),
        ("full", 2, full),
        ("active", 3, active),
    )
    assert collect_sorted_rows(
        run("inventory_disagreements", station_snapshots=snapshot_rows)
    ) == [
        ("idle", "not_active", "telemetric", -15, -47, None, None),
        ("moved", "position_differs", "telemetric", -15, -47, -15.000001, -47),
        ("new", "only_active", None, None, None, -15, -47),
        ("untyped", "type_differs", None, -16, -47, -15, -47),
    ]


def test_pool_as_of(run):
    cutoff = NOW - timedelta(days=1)
    after_cutoff = cutoff + timedelta(microseconds=1)
    versions_by_day = {
        1: [(1, 1.0, cutoff), (2, 2.0, after_cutoff)],
        2: [(1, NAN, cutoff), (2, NAN, after_cutoff)],
        3: [(1, 3.0, after_cutoff)],
        4: [(1, 9.0, after_cutoff), (2, 4.0, at(1)), (3, None, cutoff)],
    }
    pool = [
        make_reading(at(day_number), value, seq, fetched_at=fetched_at)
        for day_number, versions in versions_by_day.items()
        for seq, value, fetched_at in versions * 2
    ]
    assert_rows(
        run("pool_as_of", observation_pool=pool).drop("station_code", "variable"),
        [
            (at(1), 1.0, 1, 2.0, True),
            (at(2), NAN, 1, NAN, False),
            (at(4), 4.0, 2, 4.0, False),
        ],
    )


def test_compact_pool(run):
    pool = [
        *[make_reading(at(2), 1.0, seq=1)] * 2,
        make_reading(at(2), NAN, seq=2, fetched_at=at(3)),
        make_reading(at(2), None, seq=3),
        make_reading(at(1), -999.0, seq=4),
        make_reading(at(3), None),
        make_reading(None, 5.0),
        make_reading(at(9), 6.0, variable="cota"),
    ]
    assert_rows(
        run("compact_pool", observation_pool=pool),
        [
            ("A", "chuva", at(1), -999.0, 4, NOW, 1, 1),
            ("A", "chuva", at(2), NAN, 2, at(3), 2, 2),
            ("A", "cota", at(9), 6.0, 1, NOW, 1, 1),
        ],
    )


def test_monthly_completeness(run):
    pool = [
        make_reading(at(0, 23), NAN),
        make_reading(at(15), None),
        *[
            make_reading(at(60, hours), -1.0, seq)
            for hours in (0, 12)
            for seq in (1, 2)
        ],
        make_reading(at(32), 1.0),
        make_reading(at(61), None),
    ]
    date_range = date(2023, 12, 31), date(2024, 2, 29)
    assert_rows(
        run("monthly_completeness", observation_pool=pool).drop(
            "station_code", "variable"
        ),
        [
            (date(2023, 12, 1), 1, 1, 1 / 31, *date_range),
            (date(2024, 1, 1), 0, 0, 0.0, *date_range),
            (date(2024, 2, 1), 3, 2, 2 / 29, *date_range),
        ],
    )


def test_monthly_rain_anomaly(run):
    def make_february_readings(code, year, total):
        daily_rain_mm = [total, *[0.0] * 27]
        return [
            make_reading(datetime(year, 2, n + 1), mm, code=code)
            for n, mm in enumerate(daily_rain_mm)
        ]

    # Two months are incomplete: February 2020 lacks its leap day, and February 2021 starts with NaN.
    totals = {
        "A": {2017: 10.0004, 2018: 10.0, 2019: 40.0, 2020: 99.0, 2021: NAN},
        "dry": {2017: 0.0, 2018: 0.0, 2019: 0.0},
        "short": {2017: 1.0, 2018: 2.0},
    }
    months = [
        make_february_readings(code, *year_total)
        for code in totals
        for year_total in totals[code].items()
    ]
    pool = [row for month in months for row in month]
    assert_rows(
        run("monthly_rain_anomaly", observation_pool=pool),
        [
            ("A", date(2017, 2, 1), 10.0, 3, 20.0, 0.5, 1),
            ("A", date(2018, 2, 1), 10.0, 3, 20.0, 0.5, 1),
            ("A", date(2019, 2, 1), 40.0, 3, 20.0, 2.0, 3),
            *[
                ("dry", date(year, 2, 1), 0.0, 3, 0.0, None, 1)
                for year in totals["dry"]
            ],
        ],
    )


def test_daily_station_table(run):
    pool = [
        *[make_reading(at(1, hours), 1.5) for hours in (0, 23.99)],
        *[
            make_reading(at(1, n), value, variable="nivel")
            for n, value in enumerate([10.0, 20.0, INF])
        ],
        make_reading(at(2), 5.0, seq=1),
        make_reading(at(2), -999.0, seq=2),
        make_reading(at(3), 0.0, code="unlisted", variable="cota"),
    ]
    daily_df = run(
        "daily_station_table", observation_pool=pool, stations=[station("A", basin="4")]
    )
    assert collect_sorted_rows(daily_df) == [
        ("A", day(1), "pluviometrica", "4", 3.0, 15.0, None, None, 4),
        ("unlisted", day(3), None, None, None, None, None, 0.0, 1),
    ]


def test_flow_duration_curve(run):
    # With daily flows of 0 to 29, each interpolated quantile equals its fractional index.
    pool = make_daily_flows(map(float, range(29)))
    pool += make_daily_flows([20.0], first=at(40)) + make_daily_flows(
        [38.0], first=at(40, 6)
    )
    pool += make_daily_flows([*[1.0] * 29, NAN, -1.0], code="short")
    expected = {5: 27.55, 10: 26.1, 25: 21.75, 50: 14.5, 75: 7.25, 90: 2.9, 95: 1.45}
    assert_rows(
        run("flow_duration_curve", observation_pool=pool),
        [("A", percent, 30, flow) for percent, flow in expected.items()],
    )


def test_annual_flow_extremes(run):
    # The only complete 7-day windows end on 3 and 4 January, with means of 3 and 4.
    pool = make_daily_flows(
        [1.0, 1.0, 1.0, 1.0, 8.0, 1.0, 8.0, 8.0, NAN, *[0.0] * 6], first=at(-3)
    )
    assert_rows(
        run("annual_flow_extremes", observation_pool=pool),
        [("A", 2023, 4, 1.0, 1.0, at(-3), None), ("A", 2024, 10, 2.5, 8.0, at(1), 3.0)],
    )


def test_rating_curve_fit(run):
    def make_stage_flow_readings(code, points):
        stages = [
            make_reading(at(1 + n), h, 1, code, "cota")
            for n, (h, _) in enumerate(points)
        ]
        return stages + make_daily_flows([q for _, q in points], code)

    # Flows lie a factor of two above and below 3 * h**2, which explains half of their log variance.
    scattered = [(1.0, 1.5), (1.0, 6.0), (2.0, 6.0), (2.0, 24.0)] * 8
    exact = [(float(h), 0.5 * h**1.5) for h in range(1, 31)]
    pool = [
        *make_stage_flow_readings("scattered", scattered),
        *make_stage_flow_readings(
            "exact", [*exact, (0.0, 1.0), (1.0, NAN), (1.0, None)]
        ),
        *make_stage_flow_readings("few", exact[1:]),
        *make_stage_flow_readings("constant", [(h, 2.0) for h, _ in exact]),
    ]
    assert_rows(
        run("rating_curve_fit", observation_pool=pool),
        [
            ("exact", 30, 0.5, 1.5, 1.0, 1.0, 30.0),
            ("scattered", 32, 3.0, 2.0, 0.5, 1.0, 2.0),
        ],
    )


def test_flood_return_levels(run):
    def make_flows_for_year(code, year, peak, days=300):
        return make_daily_flows(
            [peak, *[1.0] * (days - 1), INF], code, datetime(year, 1, 1)
        )

    # These peaks have a mean of 100 and a sample standard deviation of 10.
    peaks = dict(enumerate([90.0, 90.0, 100.0, 110.0, 110.0], 2015))
    pool = make_flows_for_year("A", 2020, 999.0, days=299)
    for year, peak in peaks.items():
        pool += make_flows_for_year("A", year, peak) + make_flows_for_year(
            "four", year, peak, 299 if year == 2015 else 300
        )
    scale = 10 * math.sqrt(6) / math.pi
    gumbel_variates = {
        2: 0.3665129206,
        10: 2.2503673273,
        50: 3.9019386579,
        100: 4.6001492268,
    }
    assert_rows(
        run("flood_return_levels", observation_pool=pool),
        [
            ("A", return_period, 5, 100 + scale * (y - 0.5772156649))
            for return_period, y in gumbel_variates.items()
        ],
    )


def test_validate_requests(run):
    def make_selection(kind, **fields):
        return {"selection": {"kind": kind, **fields}}

    world_bbox = {"south": -90.0, "north": 90.0, "west": -180.0, "east": 180.0}
    cases = [
        (None, {"variable": None, "start_date": TODAY}),
        (None, {"is_live": True, "end_date": day(999), "experiment": "0._-"}),
        (None, make_selection("codes", codes=[" 7", "007"], region="nowhere")),
        (None, make_selection("area", **world_bbox)),
        (None, make_selection("region", region="BR")),
        (None, make_selection("region", region="SP")),
        (None, make_selection("geometry", layer="plots")),
        *[
            ("bad_experiment", {"experiment": name})
            for name in ("", ".a", "a b", "é", "a\n")
        ],
        ("bad_variable", {"variable": "Chuva", "station_type": "wrong too"}),
        ("bad_type", {"station_type": ""}),
        ("bad_dates", {"end_date": TODAY + timedelta(1)}),
        ("bad_dates", {"start_date": day(2), "end_date": day(1)}),
        ("bad_dates", {"start_date": None}),
        ("bad_dates", {"end_date": None}),
        *[
            ("bad_codes", make_selection("codes", codes=c))
            for c in (None, [], [None], [" \t"], ["7", "7 "])
        ],
        *[
            ("bad_area", make_selection("area", **world_bbox | {"north": n}))
            for n in (-90.0, 90.1, NAN, None)
        ],
        ("bad_area", make_selection("area", **world_bbox | {"west": -180.1})),
        *[
            ("bad_region", make_selection("region", region=name))
            for name in ("sp", None)
        ],
        *[
            ("bad_layer", make_selection("geometry", layer=name))
            for name in ("Plots", None)
        ],
        *[("bad_kind", make_selection(kind, codes=["7"])) for kind in ("Codes", None)],
    ]
    defaults = {
        "experiment": "e",
        "is_live": False,
        "start_date": day(1),
        "end_date": TODAY,
    }
    validated_df = run(
        "validate_requests",
        collect_requests=[
            {"request_id": n} | defaults | case[1] for n, case in enumerate(cases)
        ],
        region_outlines=[{"acronym": "SP"}] * 2,
        layer_files=[{"layer": "plots", "body": ""}],
    )
    rows = collect_sorted_rows(
        validated_df, "request_id", "reject_reason", "variable", "resolved_end"
    )
    assert [row[1] for row in rows] == [reason for reason, _ in cases]
    assert [row[2:] for row in rows[:2]] == [("chuva", TODAY)] * 2
