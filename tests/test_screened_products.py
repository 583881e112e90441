"""Tests for river records and rain screening, using synthetic gauges and hand-computed results."""

import random

import duckdb
import pyarrow.parquet as pq
import pytest

from gaugeflow.analytics.rain_screening import NeighbourRule, check_against_neighbours
from gaugeflow.queries import sql
from gaugeflow.queries.hydrology import rain_neighbour_check, river_model_inputs
from gaugeflow.queries.inputs import Inputs
from tests.helpers import (
    NAN,
    assert_rows,
    at,
    with_row_counter,
    day,
    make_pool_df,
    make_reading,
    collect_sorted_rows,
    station,
    make_stations_df,
    write_table,
)

# Along a meridian, 100 km is 0.8993216 degrees and 1 m is 0.000009 degrees.
AT_THE_LIMIT = 0.8993216
A_METRE_BEYOND = 0.8993306


def test_river_records_label_source_of_each_daily_value(spark, tmp_path):
    def make_river_readings(variable, values):
        return [
            make_reading(at(n), value, code="R", variable=variable)
            for n, value in values.items()
        ]

    # For 30 days the flow is twice the stage, which runs from 101 to 130.
    stages = {n: 100.0 + n for n in range(1, 31)}
    flows = {n: 2 * stage for n, stage in stages.items()} | {
        32: -999.0,
        39: 180.0,
        48: 200.0,
    }
    pool = make_river_readings("vazao", flows) + make_river_readings(
        "cota", stages | {0: 110.0, 31: 130.0, 33: 130.5}
    )
    pool += [make_reading(at(48, 6), 300.0, code="R", variable="vazao")]
    pool += [make_reading(at(1, hour), 1.5, code="near") for hour in (0, 23)]
    pool += [
        make_reading(at(2), NAN, code="near"),
        *(make_reading(at(n), 9.0, code="far") for n in (1, 2)),
    ]
    pool += [make_reading(at(1), 5.0, code="near", variable="vazao")]
    gauges = [station("near", -15.1), station("far", -16.0)]
    write_table(
        tmp_path, "stations", [station("R", station_type="fluviometrica"), *gauges]
    )
    input_dir = write_table(tmp_path, "observation_pool", pool)

    records = river_model_inputs(spark, input_dir, out_dir=tmp_path / "out")
    expected = [(n, 2 * stage, "measured") for n, stage in stages.items()] + [
        (31, 260, "rated")
    ]
    expected += [(n, 260 - 10 * (n - 31), "interpolated") for n in range(32, 39)]
    expected += [(39, 180, "measured"), (48, 250, "measured")]
    expected += [(n, None, "missing") for n in range(40, 48)]
    rain = {1: (3, "near"), 2: (9, "far")}
    assert_rows(
        records,
        [("R", day(n), *rest, *rain.get(n, [None] * 2)) for n, *rest in expected],
    )
    quarantined = spark.read.parquet(f"{tmp_path}/out/quarantine/readings")
    assert collect_sorted_rows(quarantined, "datetime", "reject_reason") == [
        (at(2), "not_finite"),
        (at(32), "negative"),
    ]
    dates = pq.read_table(tmp_path / "out/records")["reading_date"].to_pylist()
    assert dates == sorted(dates)


def test_river_records_scan_pool_once_for_rivers_and_once_for_rain(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_reading(at(1), 2.0, code="R", variable="vazao"),
        make_reading(at(1), 3.0, code="G"),
    ]
    pool, row_counter = with_row_counter(make_pool_df(spark, rows))
    monkeypatch.setattr(Inputs, "pool", pool)
    stations = [station("R", station_type="fluviometrica"), station("G")]
    records = river_model_inputs(spark, write_table(tmp_path, "stations", stations))
    assert collect_sorted_rows(records) == [("R", day(1), 2, "measured", 3, "G")]
    assert row_counter.value == 2 * len(rows)


def test_rating_curves_and_gauge_ranks_count_flagged_readings_but_not_nulls(
    spark, tmp_path, without_broadcasts
):
    def make_river_readings(variable, values, seq=2):
        return [
            make_reading(at(n), value, seq, "R", variable)
            for n, value in values.items()
        ]

    # The rating curve needs all 30 pairs, including the spike on day 15.
    stages = {n: 100.0 + n for n in range(1, 31)} | {15: 500.0}
    flows = {n: 2 * stage for n, stage in stages.items()}
    pool = make_river_readings("vazao", flows | {32: 300.0}) + make_river_readings(
        "cota", stages | {31: 200.0}
    )
    pool += make_river_readings("vazao", {1: 7.0}, seq=1) + make_river_readings(
        "vazao", {2: None}, seq=3
    )
    # Deliberately malformed rows. G1 has no usable rain reading, so G2 to G4 rank as the top three.
    pool += [make_reading(at(1), None, code="G1"), make_reading(None, 1.0, code="G1")]
    pool += [
        make_reading(at(1), -2.0, code="G2"),
        make_reading(at(1), 3.0, seq=None, code="G3"),
    ]
    pool += [make_reading(at(1), 4.0, code="G4"), make_reading(at(2), 5.0, code="G5")]
    pool += [
        make_reading(at(1), -1.0, code=None),
        make_reading(at(1), -1.0, variable=None),
    ]
    pool += [make_reading(at(n), 1.5 - n, code="G1", variable="other") for n in (1, 2)]
    gauges = [station(f"G{n}", -15 - n / 10) for n in range(1, 6)]
    write_table(
        tmp_path, "stations", [station("R", station_type="fluviometrica"), *gauges]
    )
    input_dir = write_table(tmp_path, "observation_pool", pool * 2)

    records = river_model_inputs(spark, input_dir, out_dir=tmp_path / "out")
    expected = {n: (flow, "measured") for n, flow in flows.items()}
    expected |= {15: (230, "interpolated"), 31: (400, "rated"), 32: (300, "measured")}
    rain = dict.fromkeys(expected, (None, None)) | {1: (4, "G4")}
    assert_rows(records, [("R", day(n), *expected[n], *rain[n]) for n in expected])
    quarantined = spark.read.parquet(f"{tmp_path}/out/quarantine/readings").drop("part")
    assert collect_sorted_rows(quarantined) == [
        ("G1", "other", at(2), "negative", -0.5),
        ("G2", "chuva", at(1), "negative", -2),
        ("R", "cota", at(15), "spike", 500),
        ("R", "vazao", at(15), "spike", 1000),
    ]


def test_rain_neighbour_check_at_exact_thresholds(spark, tmp_path):
    locations = {
        "A": (10, 5),
        "twin": (10, 5),
        "edge": (10 + AT_THE_LIMIT, 5),
        "origin": (0, 0),
    }
    locations |= {"beyond": (10 - A_METRE_BEYOND, 5), "by origin": (0, 0.1)}
    daily_totals = {
        "A": [5.3, 5.301, 0.1, 0.099, 50.0],
        "twin": [0.1, 0.1, 5.2, 5.2, 0.0],
        "edge": [0.2, 0.2, 5.2, 5.2],
        **dict.fromkeys(["beyond", "origin", "by origin", "unlisted"], [99.0] * 5),
    }
    pool = [
        make_reading(at(n), mm, code=code)
        for code, totals in daily_totals.items()
        for n, mm in enumerate(totals)
    ]
    write_table(
        tmp_path,
        "stations",
        [station(code, *coords) for code, coords in locations.items()],
    )
    input_dir = write_table(tmp_path, "observation_pool", pool)

    checked = rain_neighbour_check(spark, input_dir, out_dir=tmp_path / "out")
    assert checked.count() == len(pool)
    assert [
        row[2:] for row in collect_sorted_rows(checked.filter("station_code = 'A'"))
    ] == [
        (5.3, 2, 0.15, "consistent"),
        (5.301, 2, 0.15, "too_wet"),
        (0.1, 2, 5.2, "consistent"),
        (0.099, 2, 5.2, "too_dry"),
        (50, 1, 0, "unchecked"),
    ]
    assert set(
        collect_sorted_rows(checked.filter("rain_mm = 99"), "neighbours", "median_mm")
    ) == {(0, None)}
    quarantined = spark.read.parquet(f"{tmp_path}/out/daily_rain/table=quarantine")
    assert collect_sorted_rows(quarantined, "station_code", "reading_date") == [
        ("A", day(1)),
        ("A", day(3)),
    ]


@pytest.mark.parametrize("shortlist", [7, 500])
def test_shortlist_size_does_not_affect_results(spark, without_broadcasts, shortlist):
    rng = random.Random(4)
    locations = [(rng.uniform(-2, 2), rng.uniform(178, 180)) for _ in range(60)] + [
        (1, -180)
    ] * 30
    rows = [
        make_reading(at(n), rng.choice([0.0, 4.0, 13.0, 40.0]), code=str(code))
        for n in range(25, 40)
        for code in range(len(locations))
        if rng.random() < (n % 5 + 0.2) / 5
    ]
    stations = make_stations_df(
        spark, [station(str(n), *coords) for n, coords in enumerate(locations)]
    )
    pool = make_pool_df(spark, rows)
    with duckdb.connect() as conn:
        conn.register("stations", stations.toArrow())
        conn.register("observation_pool", pool.toArrow())
        expected = conn.sql(sql.load_sql("rain_neighbour_check")).fetchall()
    rule = NeighbourRule(shortlist=shortlist)
    assert_rows(check_against_neighbours(pool, stations, rule), expected)


@pytest.mark.parametrize("job", [river_model_inputs, rain_neighbour_check])
def test_empty_pool_produces_empty_output(spark, tmp_path, job):
    write_table(tmp_path, "stations", [station("A")])
    assert job(spark, write_table(tmp_path, "observation_pool", [])).isEmpty()
