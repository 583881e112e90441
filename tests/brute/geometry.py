"""Brute-force geometry reference implementations, using exact arithmetic where needed."""

import math
import re
from fractions import Fraction

import numpy as np

from tests.brute.parsing import parse_strict_json


def metres(point_a, point_b):
    """Return the great-circle distance between (latitude, longitude) pairs using unit vectors."""

    def to_unit_vector(position):
        lat, lon = map(math.radians, position)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    a = to_unit_vector(point_a)
    b = to_unit_vector(point_b)
    return (
        2
        * 6_371_000
        * math.atan2(math.dist(a, b), math.dist(a, [-component for component in b]))
    )


def web_mercator(longitude, latitude):
    isometric_latitude = math.asinh(math.tan(math.radians(latitude)))
    return 6378137 * math.radians(longitude), 6378137 * isometric_latitude


def read_layer(body):
    """Parse a GeoJSON layer into (EPSG code, [(name, polygons), ...]), or None if it is invalid."""
    document = parse_strict_json(body)
    if not isinstance(document, dict) or document.get("type") != "FeatureCollection":
        return None
    crs = document.get("crs", {"properties": {"name": "4326"}}) or {}
    crs_name = crs.get("properties", {}).get("name", "")
    epsg_match = re.search(
        "[0-9]+$",
        "4326" if crs_name.upper().endswith(("CRS84", "CRS:84")) else crs_name,
    )
    features = []
    for feature in document.get("features", []):
        geometry = feature.get("geometry") or {}
        coordinates = geometry.get("coordinates")
        polygons = {"Polygon": [coordinates], "MultiPolygon": coordinates}.get(
            geometry.get("type"), []
        )
        polygons_2d = [
            [[tuple(p[:2]) for p in ring] for ring in polygon] for polygon in polygons
        ]
        features.append(((feature.get("properties") or {}).get("name"), polygons_2d))
    return epsg_match and (int(epsg_match[0]), features)


class MultiPolygon:
    """A union of polygons, each a list of closed rings of (x, y) vertices."""

    def __init__(self, polygons):
        self.edges = [
            np.array(
                [(*a, *b) for ring in rings for a, b in zip(ring, ring[1:])],
                dtype=float,
            )
            for rings in polygons
        ]
        self.boxes = [
            (*edges[:, :2].min(0), *edges[:, :2].max(0)) for edges in self.edges
        ]

    def holds(self, x, y):
        """Return whether the point is in the interior of the union.

        A point is interior if an epsilon offset in any direction falls inside some polygon.
        """
        scanline_edges = [
            [
                tuple(map(Fraction, edge))
                for edge in edges[(edges[:, 1] - y) * (edges[:, 3] - y) <= 0]
            ]
            for edges, (west, south, east, north) in zip(self.edges, self.boxes)
            if west <= x <= east and south <= y <= north
        ]
        x, y, epsilon = Fraction(x), Fraction(y), Fraction(1, 10**40)
        directions = {(1, 0)} | {
            (sign * (bx - ax), sign * (by - ay))
            for edges in scanline_edges
            for ax, ay, bx, by in edges
            for sign in (1, -1)
            if (bx - ax) * (y - ay) == (by - ay) * (x - ax)
        }
        probes = [
            (x + epsilon * (dx - epsilon * dy), y + epsilon * (dy + epsilon * dx))
            for dx, dy in directions
        ]
        return all(
            any(_contains_point(edges, *probe) for edges in scanline_edges)
            for probe in probes
        )


def _contains_point(edges, x, y):
    crossings = [
        ax + (y - ay) * (bx - ax) / (by - ay)
        for ax, ay, bx, by in edges
        if (ay > y) != (by > y)
    ]
    return sum(crossing < x for crossing in crossings) % 2 == 1


def group_colocated_stations(stations, radius=250):
    """Return the site table rows, clustering nearby stations by breadth-first search."""
    coordinates = {s["station_code"]: (s["latitude"], s["longitude"]) for s in stations}
    station_types = {s["station_code"]: s["station_type"] for s in stations}
    unvisited, rows = set(coordinates), []
    while unvisited:
        site = [unvisited.pop()]
        for code in site:
            neighbours = {
                candidate
                for candidate in unvisited
                if abs(coordinates[candidate][0] - coordinates[code][0])
                < radius / 100_000
                and (0, 0) not in (coordinates[code], coordinates[candidate])
                and metres(coordinates[code], coordinates[candidate]) <= radius
            }
            unvisited -= neighbours
            site.extend(neighbours)
        summary = min(site), len(site), len({station_types[code] for code in site})
        rows += [(code, *summary) for code in site]
    return rows
