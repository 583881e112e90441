"""Reference spatial join that projects every station into each layer's coordinate system.

No series expansions are used: latitudes are found by iteration and meridian arcs by quadrature.
The transverse Mercator is the analytic continuation of the meridian arc to complex latitudes.
"""

import json

import numpy as np

from tests.brute.geometry import MultiPolygon, read_layer, web_mercator
from tests.brute.parsing import parse_strict_json

WGS84 = {"semi_major_m": 6378137.0, "inverse_flattening": 298.257223563}
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(32)


def get_stations_by_layer(network):
    """Yield (layer, station code, station type) for every station inside each layer."""
    stations = network.table("stations")
    longitudes, latitudes = np.array([(s.longitude, s.latitude) for s in stations]).T
    for layer, body, *extra_columns in [
        *network.table("layer_files"),
        *network.table("survey_layers"),
    ]:
        grid = next(iter(extra_columns), None)
        if grid and isinstance(document := parse_strict_json(body), dict):
            body = json.dumps(
                {key: value for key, value in document.items() if key != "crs"}
            )
        if not (parsed := read_layer(body)):
            continue
        epsg, features = parsed
        zone = MultiPolygon([shape for _, shapes in features for shape in shapes])
        if not grid and epsg == 3857:
            projected_points = map(web_mercator, longitudes, latitudes)
        else:
            projected_points = zip(
                *project(grid or get_grid_for_epsg(epsg), longitudes, latitudes)
            )
        for s, point in zip(stations, projected_points):
            if np.isfinite(point).all() and zone.holds(*point):
                yield layer, s.station_code, s.station_type


def get_grid_for_epsg(epsg):
    if epsg in (4326, 4674):
        return WGS84 | {"method": "geographic"}
    zone, is_south = (23, True) if epsg == 31983 else (epsg % 100, epsg > 32700)
    utm = "transverse_mercator", 6 * zone - 183, 0.9996, 5e5, 1e7 * is_south
    values = {
        3395: ("mercator", 0, 1, 0, 0),
        5880: ("polyconic", -54, 1, 5e6, 1e7),
    }.get(epsg, utm)
    names = (
        "method",
        "origin_longitude",
        "scale_factor",
        "false_easting",
        "false_northing",
    )
    return WGS84 | dict(zip(names, values)) | {"origin_latitude": 0, "unit_m": 1}


@np.errstate(all="ignore")
def project(grid, longitudes, latitudes):
    """Project arrays of WGS 84 coordinates to arrays of x and y in the given grid."""
    radius, e2 = _get_ellipsoid_params(grid)
    if grid.get("shift_x") is not None:
        longitudes, latitudes = _transform_to_datum(
            grid, np.radians(longitudes), np.radians(latitudes)
        )
    if grid["method"] == "geographic":
        return longitudes, latitudes

    def meridian_arc(lat):
        samples = np.multiply.outer(lat, _NODES + 1) / 2
        return (
            radius
            * (1 - e2)
            * lat
            / 2
            * ((1 - e2 * np.sin(samples) ** 2) ** -1.5 @ _WEIGHTS)
        )

    lon = np.radians((longitudes - grid["origin_longitude"] + 180) % 360 - 180)
    lat, e = np.radians(latitudes), np.sqrt(e2)
    isometric_lat = np.arcsinh(np.tan(lat)) - e * np.arctanh(e * np.sin(lat))
    if grid["method"] == "mercator":
        easting = radius * lon
        northing = radius * isometric_lat
    elif grid["method"] == "polyconic":
        angle = lon * np.sin(lat)
        parallel_arc = lon * np.cos(lat) * _prime_vertical_radius(radius, e2, lat)
        easting = parallel_arc * np.sinc(angle / np.pi)
        northing = meridian_arc(lat) + parallel_arc * np.sin(angle / 2) * np.sinc(
            angle / 2 / np.pi
        )
    else:
        sin_complex_lat = 0
        for _ in range(30):
            sin_complex_lat = np.tanh(
                isometric_lat + 1j * lon + e * np.arctanh(e * sin_complex_lat)
            )
        complex_arc = meridian_arc(np.arcsin(sin_complex_lat))
        easting = complex_arc.imag
        northing = complex_arc.real
    northing = northing - meridian_arc(np.radians(grid["origin_latitude"]))
    axes = (easting, grid["false_easting"]), (northing, grid["false_northing"])
    return [
        (offset + grid["scale_factor"] * metres) / grid["unit_m"]
        for metres, offset in axes
    ]


def _get_ellipsoid_params(grid):
    return grid["semi_major_m"], 1 - (1 - 1 / grid["inverse_flattening"]) ** 2


def _prime_vertical_radius(radius, e2, lat):
    return radius / np.sqrt(1 - e2 * np.sin(lat) ** 2)


def _transform_to_datum(grid, lon, lat):
    radius, e2 = _get_ellipsoid_params(WGS84)
    direction = (
        np.cos(lat) * np.cos(lon),
        np.cos(lat) * np.sin(lon),
        (1 - e2) * np.sin(lat),
    )
    x, y, z = (
        _prime_vertical_radius(radius, e2, lat) * d - grid[f"shift_{axis}"]
        for d, axis in zip(direction, "xyz")
    )
    radius, e2 = _get_ellipsoid_params(grid)
    for _ in range(10):
        lat = np.arctan2(
            z + e2 * _prime_vertical_radius(radius, e2, lat) * np.sin(lat),
            np.hypot(x, y),
        )
    return np.degrees(np.arctan2(y, x)), np.degrees(lat)
