import json
import math
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, when, xxhash64

from gaugeflow.errors import ValidationError
from gaugeflow.functions import projections
from gaugeflow.functions.grids import METHODS, GridTransformer
from gaugeflow.functions.projections import (
    ALL_SYSTEMS,
    Datum,
    Mercator,
    Polyconic,
    TransverseMercator,
)
from gaugeflow.operators.containment import (
    BOUNDS_COLUMNS,
    join_points_to_boxes,
    join_points_to_zones,
)
from gaugeflow.queries.selection import select_by_projected_layer
from gaugeflow.schemas import DOUBLE, GRID_SCHEMA, LONG, RING_TYPE, TEXT, build_schema
from gaugeflow.sources.scratch import materialize
from gaugeflow.sources.tables import create_literal_table
from tests.brute import surveying
from tests.brute.geometry import MultiPolygon, metres
from tests.helpers import assert_rows, collect_sorted_rows, station, write_table

CLARKE_1866 = Datum(6378206.4, 294.9786982)


def make_box_ring(west, south, east, north):
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def make_points_df(spark, points):
    rows = [{"longitude": x, "latitude": y} for x, y in points]
    return create_literal_table(
        spark, build_schema(longitude=DOUBLE, latitude=DOUBLE), rows
    )


def collect_points_in_zones(spark, zones, points, epsg=4326):
    rings = [
        {"zone": zone, "epsg": epsg, "ring_pos": ring_pos, "points": ring}
        for zone, polygons in zones.items()
        for polygon in polygons
        for ring_pos, ring in enumerate(polygon, 1)
    ]
    rings_df = create_literal_table(
        spark,
        build_schema(zone=TEXT, epsg=LONG, ring_pos=LONG, points=RING_TYPE),
        rings,
    )
    return collect_sorted_rows(
        join_points_to_zones(make_points_df(spark, points), rings_df, ALL_SYSTEMS)
    )


def transform_point(spark, transform, longitude, latitude):
    x, y = transform(col("longitude"), col("latitude"))
    return tuple(make_points_df(spark, [(longitude, latitude)]).select(x, y).first())


def test_boundary_point_is_contained_only_when_surrounded_by_polygons(spark):
    quadrants = [
        [make_box_ring(x, y, x + 2, y + 2)] for x, y in product((-2, 0), repeat=2)
    ]
    zones = {
        "four quarters": quadrants,
        "three quarters": quadrants[:3],
        "touching corners": [quadrants[0], quadrants[3]],
        "hole": [[make_box_ring(-2, -2, 2, 2), make_box_ring(0, 0, 1.5, 1.5)]],
        "filled hole": [
            [make_box_ring(-2, -2, 2, 2), make_box_ring(0, 0, 1.5, 1.5)],
            [make_box_ring(0, 0, 1.5, 1.5)],
        ],
        "degenerate": [
            [[]],
            [[(1, 1)]],
            [[(0, 0), (2, 2), (0, 0)]],
            [[(0, 0), (None, 1), (1, 1)]],
        ],
    }
    centre = (0, 0)
    shared_edge = (0, 1)
    interior = (1, 1)
    outer_edge = (2, 1)
    assert_rows(
        collect_points_in_zones(
            spark, zones, [centre, shared_edge, interior, outer_edge]
        ),
        [
            (zone, *point)
            for zone in ("four quarters", "filled hole")
            for point in (centre, shared_edge, interior)
        ]
        + [("touching corners", *interior)],
    )


def test_containment_matches_brute_force_for_random_triangles(
    spark, without_broadcasts
):
    rng = random.Random(5)
    lattice = list(product(range(5), repeat=2))

    def make_random_triangle():
        a, b, c = rng.sample(lattice, 3)
        is_collinear = (b[0] - a[0]) * (c[1] - a[1]) == (b[1] - a[1]) * (c[0] - a[0])
        return make_random_triangle() if is_collinear else [[a, b, b, c, a]]

    zones = {
        str(zone_id): [make_random_triangle() for _ in range(1 + zone_id % 14)]
        for zone_id in range(60)
    }
    points = [(x / 2, y / 2) for x, y in product(range(9), repeat=2)]
    shapes = {name: MultiPolygon(polygons) for name, polygons in zones.items()}
    expected = [
        (name, *p) for name, shape in shapes.items() for p in points if shape.holds(*p)
    ]
    assert_rows(collect_points_in_zones(spark, zones, points), expected)


def test_box_join_includes_edges_for_all_box_sizes(spark):
    sizes = [2.0**power for power in range(-9, 9)] + [1e300]
    boxes_df = spark.createDataFrame(
        [(-s, s, -s / 2, s / 2) for s in sizes],
        "min_x double, max_x double, min_y double, max_y double",
    )
    points_df = make_points_df(spark, [(-s, s / 2) for s in sizes]).toDF("x", "y")
    actual = collect_sorted_rows(
        join_points_to_boxes(points_df, boxes_df, len(sizes)), "x", "max_x"
    )
    assert_rows(
        actual,
        [(-inner, outer) for inner, outer in product(sizes, sizes) if inner <= outer],
    )


def test_local_grid_selects_by_projected_coordinates(spark):
    zones = {"plot": [[make_box_ring(499_900, 7_400_000, 500_100, 7_500_000)]]}
    points = [
        (-45.0, -23.0),
        (-45.002, -23.0),
        (-45.0, -22.5),
        (135.0, -23.0),
        (-45.0, 90.0),
    ]
    assert collect_points_in_zones(spark, zones, points, epsg=32723) == [
        ("plot", -45.0, -23.0)
    ]


@pytest.mark.parametrize(
    ("system", "position", "expected"),
    [
        (
            TransverseMercator(datum=CLARKE_1866, meridian=-75),
            (-73.5, 40.5),
            (627106.5, 4484124.4),
        ),
        (ALL_SYSTEMS[32631], (0.0, 0.0), (166021.44, 0.0)),
        (ALL_SYSTEMS[31983], (-45.0, 0.0), (500_000.0, 10_000_000.0)),
        (
            Polyconic(datum=CLARKE_1866, meridian=-96, false_northing=-3319933.3),
            (-75, 40),
            (1776774.5, 1319657.8),
        ),
        (
            Polyconic(datum=CLARKE_1866, meridian=-96, origin_latitude=30),
            (-75, 40),
            (1776774.5, 1319657.8),
        ),
        (
            Mercator(datum=CLARKE_1866, meridian=-180),
            (-75, 35),
            (11688673.7, 4139145.6),
        ),
        (ALL_SYSTEMS[5880], (-54.0, 0.0), (5_000_000.0, 10_000_000.0)),
        (ALL_SYSTEMS[3857], (180.0, 85.0511287798), (20037508.34, 20037508.34)),
    ],
)
def test_projections_reproduce_published_examples(spark, system, position, expected):
    assert math.dist(transform_point(spark, system.project, *position), expected) < 0.15


def test_sad69_datum_shifts_position_north_east_by_tens_of_metres(spark):
    longitude, latitude = transform_point(spark, projections.SAD69.locate, -47.0, -22.0)
    assert longitude > -47 and latitude > -22
    assert 60 < metres((latitude, longitude), (-22, -47)) < 75


def layer(name, ring, crs=None, **grid):
    feature = {"geometry": {"type": "Polygon", "coordinates": [ring]}}
    named_crs = crs and {"properties": {"name": crs}}
    body = {"type": "FeatureCollection", "crs": named_crs, "features": [feature]}
    ellipsoid = {"semi_major_m": 6378137.0, "inverse_flattening": 298.257223563}
    return {
        "layer": name,
        "body": json.dumps(body),
        "grid": ellipsoid | grid if grid else None,
    }


def test_layers_select_stations_in_named_or_custom_crs(spark, tmp_path):
    # At 23 degrees south, 0.001 degrees is 110.7 m (363 feet) north and 102.5 m (336 feet) east,
    # and the northing in UTM zone 23S is 7,456,480 m.
    positions = {
        "origin": (-23.0, -45.0),
        "north": (-22.999, -45.0),
        "east": (-23.0, -44.999),
    }
    grid_in_feet = {
        "origin_latitude": -23.0,
        "origin_longitude": -45.0,
        "scale_factor": 1.0,
        "false_easting": 304.8,
        "false_northing": -609.6,
        "unit_m": 0.3048,
    }
    # This datum's centre is offset 102.5 m west, which shifts every station 102.5 m east.
    datum_shift = {"shift_x": -72.5, "shift_y": -72.5, "shift_z": 0.0}
    write_table(
        tmp_path,
        "stations",
        [station(code, *position) for code, position in positions.items()],
    )
    utm_layer = layer(
        "local_grid",
        make_box_ring(499_950, 7_456_430, 500_150, 7_456_530),
        "EPSG:32723",
    )
    write_table(tmp_path, "layer_files", [utm_layer, {"layer": "torn", "body": "{"}])
    town_ring = make_box_ring(995, -1642, 1005, -1632)
    survey_layers = [
        layer(
            "town", town_ring, "EPSG:3857", method="transverse_mercator", **grid_in_feet
        ),
        layer(
            "sheet",
            make_box_ring(1331, -2005, 1341, -1995),
            method="polyconic",
            **grid_in_feet,
        ),
        layer(
            "old",
            make_box_ring(-44.9991, -23.0001, -44.9989, -22.9999),
            method="geographic",
            **datum_shift,
        ),
    ]
    result_df = select_by_projected_layer(
        spark, write_table(tmp_path, "survey_layers", survey_layers)
    )
    assert collect_sorted_rows(result_df, "layer", "station_code") == [
        ("local_grid", "east"),
        ("local_grid", "origin"),
        ("old", "origin"),
        ("sheet", "east"),
        ("town", "north"),
    ]


@pytest.mark.parametrize(
    ("system", "complaint"),
    [
        ({"crs": "EPSG:2154"}, "unknown system 2154"),
        ({"method": "conic"}, "not 'conic'"),
        ({"method": "mercator"}, "origin_longitude"),
        (
            {"method": "geographic", "shift_x": 1.0, "shift_y": math.nan},
            "NaN as its shift_y",
        ),
    ],
)
def test_unresolvable_crs_raises_validation_error(spark, tmp_path, system, complaint):
    write_table(tmp_path, "layer_files", [])
    input_dir = write_table(
        tmp_path, "survey_layers", [layer("plot", make_box_ring(0, 0, 1, 1), **system)]
    )
    with pytest.raises(ValidationError, match=f"Layer plot .*{complaint}"):
        select_by_projected_layer(spark, input_dir)


def make_random_grid(rng, latitude, longitude):
    """Generate random CRS parameters with the given origin (at the equator for Mercator and Web Mercator)."""
    method = rng.choice(list(METHODS))
    has_datum_shift = rng.random() < 0.5
    return {
        "method": method,
        "semi_major_m": rng.uniform(6_377_000, 6_379_000),
        "inverse_flattening": rng.uniform(293, 301),
        **{
            f"shift_{axis}": rng.uniform(-300, 300) for axis in "xyz" if has_datum_shift
        },
        "origin_latitude": 0.0 if method in ("mercator", "web_mercator") else latitude,
        "origin_longitude": longitude,
        "scale_factor": rng.uniform(0.5, 1.5),
        "false_easting": rng.uniform(-1e7, 1e7),
        "false_northing": rng.uniform(-1e7, 1e7),
        "unit_m": rng.choice([1.0, 0.3048]),
    }


def with_images(spark, points):
    """Return a DataFrame of points, each projected to ``x`` and ``y`` in its own grid."""
    transformer = GridTransformer(METHODS)
    schema = build_schema(
        number=LONG, latitude=DOUBLE, longitude=DOUBLE, grid=GRID_SCHEMA
    )
    rows = [
        dict(zip(schema.names, (point_id, *point)))
        for point_id, point in enumerate(points)
    ]
    return materialize(
        transformer.with_images(
            transformer.from_equator(create_literal_table(spark, schema, rows))
        )
    )


def test_per_row_projection_parameters_reproduce_published_examples(spark):
    clarke = {"semi_major_m": 6378206.4, "inverse_flattening": 294.9786982}
    defaults = clarke | {
        "scale_factor": 1,
        "false_easting": 0,
        "false_northing": 0,
        "unit_m": 1,
    }

    def make_grid(method, latitude, longitude, **overrides):
        origin = {"origin_latitude": latitude, "origin_longitude": longitude}
        return defaults | origin | {"method": method} | overrides

    points = [
        (40.5, -73.5, make_grid("transverse_mercator", 0, -75, scale_factor=0.9996)),
        (40, -75, make_grid("polyconic", 30, -96, false_northing=100, unit_m=2)),
        (35, -75, make_grid("mercator", 0, -180)),
        (1, 2, clarke | {"method": "geographic"}),
    ]
    expected = [
        (127106.5, 4484124.4),
        (888387.25, 659878.9),
        (11688673.7, 4139145.6),
        (2, 1),
    ]
    actual = collect_sorted_rows(with_images(spark, points), "number", "x", "y")
    assert all(
        math.dist(projected, expected[point_id]) < 0.15
        for point_id, *projected in actual
    )


def test_projected_coordinates_match_reference_within_one_centimetre(spark):
    rng, points = random.Random(7), []
    while len(points) < 400:
        latitude = rng.uniform(-80, 80)
        longitude = rng.uniform(-170, 170)
        grid = make_random_grid(
            rng, rng.uniform(-60, 60), longitude + rng.uniform(-20, 20)
        )
        points += [(latitude, longitude, grid)] * (grid["method"] != "web_mercator")
    for point_id, *projected in collect_sorted_rows(
        with_images(spark, points), "number", "x", "y"
    ):
        latitude, longitude, grid = points[point_id]
        expected = surveying.project(grid, np.array(longitude), np.array(latitude))
        unit_m = 111_000 if grid["method"] == "geographic" else grid["unit_m"]
        assert math.dist(projected, expected) * unit_m < 0.01


def test_select_by_projected_layer_matches_brute_force(spark, data_dir, network):
    expected = list(surveying.get_stations_by_layer(network))
    assert len({layer_name for layer_name, *_ in expected}) > 15
    assert_rows(select_by_projected_layer(spark, data_dir), expected)


def test_envelopes_tightly_bound_points_in_their_boxes(spark):
    rng, points = random.Random(8), []
    for _ in range(6000):
        latitude = rng.uniform(-89.99, 89.99)
        longitude = rng.uniform(-180, 180)
        meridian = longitude + rng.choice([2, 60, 180]) * rng.uniform(-1, 1)
        points.append(
            (latitude, longitude, make_random_grid(rng, rng.uniform(-80, 80), meridian))
        )
    # Each point is a corner of a box with side lengths between 1 m and 10,000 km.
    unit = when(col("grid.method") == "geographic", 1e-5).otherwise(1)
    bounds = {}
    for axis in "xy":
        axis_hash = F.abs(xxhash64("number", lit(axis)))
        opposite_edge = col(axis) + F.pow(10, axis_hash % 8) * unit * when(
            axis_hash % 3 == 0, 1
        ).otherwise(-1)
        bounds |= {
            f"min_{axis}": least(axis, opposite_edge),
            f"max_{axis}": greatest(axis, opposite_edge),
        }
    boxes_df = with_images(spark, points).dropna(subset=["x", "y"]).withColumns(bounds)
    is_small_box = (
        col("max_x") - col("min_x") + col("max_y") - col("min_y")
    ) < 300 * unit
    boxes_df = boxes_df.withColumn("is_plot", is_small_box).drop("x", "y")

    envelopes_df = (
        GridTransformer(METHODS)
        .envelopes(boxes_df)
        .select("number", "is_plot", *BOUNDS_COLUMNS)
    )
    contained_ids, heights = [], []
    for point_id, is_small_box, west, east, south, north in collect_sorted_rows(
        envelopes_df
    ):
        latitude, longitude, grid = points[point_id]
        if west <= longitude <= east and south <= latitude <= north:
            contained_ids.append((point_id,))
        if (
            is_small_box
            and abs(latitude) < 60
            and abs(longitude - grid["origin_longitude"]) < 3
        ):
            heights.append(north - south)
    assert (
        contained_ids == collect_sorted_rows(boxes_df, "number")
        and len(contained_ids) > 5000
    )
    assert len(heights) > 100 and max(heights) < 0.1


def test_query_plan_size_does_not_grow_with_grid_count(spark, tmp_path, capsys):
    rng = random.Random(9)
    positions = [
        (n // 40 * 2 - 25.0, (n % 40 * 2 + 320) % 360 - 180.0) for n in range(1000)
    ]
    points = [
        (*position, make_random_grid(rng, position[0] + 0.3, position[1] - 0.2))
        for position in positions
    ]
    layers = []
    for point_id, x, y in collect_sorted_rows(
        with_images(spark, points), "number", "x", "y"
    ):
        grid = points[point_id][2]
        margin = 3e-4 if grid["method"] == "geographic" else 30
        layers.append(
            layer(
                str(point_id),
                make_box_ring(x - margin, y - margin, x + margin, y + margin),
                **grid,
            )
        )
    inside_stations = [
        station(str(point_id), *position) for point_id, position in enumerate(positions)
    ]
    outside_stations = [
        station(f"beside {lat} {lon}", lat + 0.001, lon) for lat, lon in positions
    ]

    plan_sizes = []
    for layer_count in (40, 1000):
        (input_dir := tmp_path / str(layer_count)).mkdir()
        write_table(input_dir, "stations", inside_stations + outside_stations)
        write_table(input_dir, "layer_files", [])
        write_table(input_dir, "survey_layers", layers[:layer_count])
        result_df = select_by_projected_layer(spark, str(input_dir))
        result_df.explain("formatted")
        plan_sizes.append(len(capsys.readouterr().out))
        assert_rows(
            result_df.select("layer", "station_code"),
            [(str(n),) * 2 for n in range(layer_count)],
        )
    assert plan_sizes[1] < 1.1 * plan_sizes[0]
