import math
import random

from pyspark.sql.functions import col, lit

from gaugeflow.operators import discs
from gaugeflow.operators.discs import sum_within_radius
from tests.brute.geometry import metres
from tests.helpers import assert_rows, station, make_stations_df


def test_radius_sums_match_brute_force_in_clusters_and_across_antimeridian(spark):
    rng = random.Random(1)
    clusters = [
        (-20, -45, 0.05),
        (-20.9, -45, 0.05),
        (-20.4, -45, 2),
        (-20, -45, 0),
        (88.9, 0, 1),
    ]
    positions = [
        (
            latitude + rng.uniform(-spread, spread),
            longitude + rng.uniform(-spread, spread),
        )
        for latitude, longitude, spread in clusters
        for _ in range(70)
    ]
    positions += [(5.0, 179.9), (5.0, -179.9), (50.0, 50.0)]
    values = [
        1e20 if station_index % 100 == 50 else float(station_index)
        for station_index in range(len(positions))
    ]
    station_index = col("station_code").cast("int")
    stations_df = make_stations_df(
        spark, [station(str(n), *position) for n, position in enumerate(positions)]
    )
    stations_df = stations_df.withColumns(
        {"value": lit(values)[station_index], "team": station_index % 3 == 1}
    )

    def compute_expected_row(n):
        same_group = [
            m for m in range(len(positions)) if m != n and (m % 3 == 1) == (n % 3 == 1)
        ]
        neighbour_values = [
            values[m]
            for m in same_group
            if metres(positions[n], positions[m]) <= 100_000
        ]
        return n, len(neighbour_values), math.fsum(neighbour_values)

    result_df = sum_within_radius(stations_df, "value", 100_000, within=["team"])
    expected = map(compute_expected_row, range(len(positions)))
    assert_rows(
        result_df.select(station_index, "neighbours", "neighbour_total"), expected
    )


def test_radius_search_visits_few_tiles_regardless_of_station_density(
    spark, monkeypatch
):
    visit_dfs = []
    original_visit_tiles = discs.visit_tiles

    def spy_visit_tiles(*args, **kwargs):
        visit_dfs.append(original_visit_tiles(*args, **kwargs))
        return visit_dfs[-1]

    monkeypatch.setattr(discs, "visit_tiles", spy_visit_tiles)
    monkeypatch.setattr(discs, "TILE_SIZE", 64)
    rng = random.Random(2)
    positions = [
        (rng.gauss(-20, stddev), rng.gauss(-45, stddev))
        for stddev in [0.05, 0.05, 0.7] * 300
    ]
    stations_df = make_stations_df(
        spark, [station(str(n), *position) for n, position in enumerate(positions)]
    )
    stations_df = stations_df.withColumn("value", col("station_code").cast("double"))

    def compute_expected_row(n):
        ids_in_radius = [
            m
            for m, position in enumerate(positions)
            if metres(positions[n], position) <= 100_000
        ]
        return n, len(ids_in_radius) - 1, sum(ids_in_radius) - n

    result_df = sum_within_radius(stations_df, "value", 100_000).select(
        "value", "neighbours", "neighbour_total"
    )
    assert_rows(result_df, map(compute_expected_row, range(len(positions))))
    assert len(positions) < visit_dfs[0].count() < 16 * len(positions)
