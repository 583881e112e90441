import math
import random

import pytest

from gaugeflow.operators import nearest, tiles
from gaugeflow.operators.components import connected_components
from gaugeflow.operators.nearest import find_nearest_stations
from gaugeflow.operators.sites import assign_station_sites
from tests.brute.geometry import metres, group_colocated_stations
from tests.helpers import assert_rows, collect_sorted_rows, station, make_stations_df

DEGREES_PER_METRE = math.degrees(1 / 6_371_000)


def generate_stations(prefix, rng, count):
    """Generate stations worldwide, in a dense cluster, at one point and across the antimeridian."""
    location_samplers = [
        lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
        lambda: (
            -22 + rng.random() * 90 * DEGREES_PER_METRE,
            -43 + rng.random() * 90 * DEGREES_PER_METRE,
        ),
        lambda: (-10.0, -50.0),
        lambda: (
            5.0,
            rng.choice([-1, 1]) * (180 - rng.random() * 900 * DEGREES_PER_METRE),
        ),
    ]
    return [
        station(f"{prefix}{number}", *rng.choice(location_samplers)())
        for number in range(count)
    ]


def test_nearest_stations_match_brute_force(spark):
    rng = random.Random(3)
    query_stations = [
        *generate_stations("s", rng, 150),
        station("pole", 90.0, 0.0),
        station("zero", 0.0, 0.0),
    ]
    candidates = generate_stations("c", rng, 600)

    def rank_candidates(query_station):
        origin = query_station["latitude"], query_station["longitude"]
        return sorted(
            (round(metres(origin, (c["latitude"], c["longitude"]))), c["station_code"])
            for c in candidates
        )

    expected = [
        (query_station["station_code"], rank, code, distance)
        for query_station in query_stations
        for rank, (distance, code) in enumerate(rank_candidates(query_station)[:3], 1)
    ]
    neighbours_df = find_nearest_stations(
        make_stations_df(spark, query_stations), make_stations_df(spark, candidates), 3
    )
    assert_rows(neighbours_df, expected)


@pytest.mark.parametrize("limit_m", [math.inf, 500])
def test_multi_tile_search_finds_nearest_neighbours_per_occasion(
    spark, monkeypatch, limit_m
):
    monkeypatch.setattr(nearest, "TILE_SIZE", 32)
    monkeypatch.setattr(tiles, "VISITORS_PER_SHARE", 20)
    rng = random.Random(5)
    rows = [
        (
            s["station_code"],
            s["latitude"],
            s["longitude"],
            group,
            rng.choice([1, 3] * 20 + [4]),
        )
        for group, size in (("large", 400), ("medium", 150), ("small", 5))
        for s in generate_stations(group, rng, size)
    ]
    schema = "station_code string, latitude double, longitude double, team string, occasions long"
    gauges_df = spark.createDataFrame(rows, schema)
    neighbours_df = nearest.find_nearest_per_occasion(
        gauges_df, gauges_df, 3, within=["team"], max_distance_m=limit_m, shortlist=4
    )
    pairs = collect_sorted_rows(
        neighbours_df, "station_code", "distance_m", "neighbour_code"
    )

    expected = set()
    for code, *origin, group, query_mask in rows:
        ranked = sorted(
            (round(metres(origin, r[1:3])), r[0], r[4]) for r in rows if r[3] == group
        )
        for bit in (1, 2, 4):
            top_k = [
                pair
                for *pair, candidate_mask in ranked
                if candidate_mask & query_mask & bit
            ][:3]
            expected |= {(code, *pair) for pair in top_k if pair[0] <= limit_m}
    assert expected <= set(pairs)
    assert len(pairs) == len(set(pairs)) < 3 * len(expected)


def test_returns_fewer_than_k_neighbours_only_if_group_has_too_few_candidates(
    spark, without_broadcasts
):
    query_df = make_stations_df(
        spark, [station("a", 0.0, 0.0, basin="1"), station("b", basin="2")]
    )
    candidates_df = make_stations_df(
        spark, [station("antipode", 0.0, 180.0, basin="1")]
    )
    neighbours_df = find_nearest_stations(query_df, candidates_df, 3, within=["basin"])
    assert collect_sorted_rows(neighbours_df) == [
        ("1", "a", 1, "antipode", round(math.pi * 6_371_000))
    ]


def test_site_assignments_match_brute_force(spark):
    rng = random.Random(4)

    def generate_cluster(prefix, north_m, count, size_m):
        offsets = [
            (north_m + rng.random() * size_m, rng.random() * size_m)
            for _ in range(count)
        ]
        return [
            station(f"{prefix}{n}", 20 + y * DEGREES_PER_METRE, x * DEGREES_PER_METRE)
            for n, (y, x) in enumerate(offsets)
        ]

    stations = [
        *generate_stations("s", rng, 120),
        *[
            station(f"chain{n}", 40 + n * 249.9 * DEGREES_PER_METRE, 3.0, "telemetric")
            for n in range(40)
        ],
        *[
            station(f"broken{n}", 50 + n * 250.1 * DEGREES_PER_METRE, 3.0)
            for n in range(5)
        ],
        *generate_cluster("a", 0, 80, 30),
        *generate_cluster("barely linked", 278, 80, 30),
        *generate_cluster("barely apart", 559, 80, 30),
        *generate_cluster("sparse", 9000, 150, 3000),
        *[station(f"unplaced{n}", 0.0, 0.0) for n in range(2)],
        station("near zero", DEGREES_PER_METRE, 0.0),
        *[station(f"pole{n}", 90.0, 60.0 * n) for n in range(3)],
    ]
    assert_rows(
        assign_station_sites(make_stations_df(spark, stations)),
        group_colocated_stations(stations),
    )


def test_connected_components_separates_star_graph_from_pair(spark, without_broadcasts):
    edges = [(0, leaf) for leaf in range(1, 200)] + [(500, 501), (501, 500)]
    labels = dict(
        collect_sorted_rows(
            connected_components(spark.createDataFrame(edges, "a long, b long"))
        )
    )
    assert {labels[node] for node in range(200)} == {labels[0]}
    assert labels[500] == labels[501] != labels[0]
