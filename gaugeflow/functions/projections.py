"""Transform WGS 84 positions into the coordinate system of a polygon layer.

Formulas follow Snyder, *Map Projections: A Working Manual* (1987), and for the transverse
Mercator the series in Karney, *Transverse Mercator with an accuracy of a few nanometers* (2011).
Parameters may be columns, which allows a different coordinate system per row; see `grids`.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    atanh,
    coalesce,
    cos,
    cosh,
    degrees,
    hypot,
    lit,
    log,
    radians,
    rint,
    sin,
    sinh,
    sqrt,
    tan,
    try_divide,
    when,
)


@dataclass(frozen=True)
class Datum:
    """A reference ellipsoid and its geocentric translation to WGS 84, in metres."""

    radius: float
    inverse_flattening: float
    shift: tuple[float, float, float] | None = None

    @property
    def flattening(self) -> float:
        return 1 / self.inverse_flattening

    @property
    def eccentricity_squared(self) -> float:
        return self.flattening * (2 - self.flattening)

    @property
    def third_flattening(self) -> float:
        return self.flattening / (2 - self.flattening)

    @property
    def meridian_radius(self) -> float:
        """The rectifying radius: that of a sphere with the same meridian length."""
        n = self.third_flattening
        return self.radius / (1 + n) * (1 + n**2 / 4 + n**4 / 64)

    def normal_radius(self, lat: Column) -> Column:
        """Compute the prime vertical radius of curvature at a latitude in radians."""
        return self.radius / sqrt(1 - self.eccentricity_squared * sin(lat) ** 2)

    def isometric_latitude(self, lat: Column) -> Column:
        """Compute the isometric latitude (unit Mercator northing) of a latitude in radians."""
        e = self.eccentricity_squared**0.5
        return atanh(sin(lat)) - e * atanh(e * sin(lat))

    def locate(self, longitude: Column, latitude: Column) -> tuple[Column, Column]:
        """Transform a WGS 84 position, in degrees, to this datum."""
        if self.shift is None:
            return longitude, latitude
        lon = radians(longitude)
        lat = radians(latitude)
        normal_radius = WGS84.normal_radius(lat)
        x = normal_radius * cos(lat) * cos(lon) - self.shift[0]
        y = normal_radius * cos(lat) * sin(lon) - self.shift[1]
        z = normal_radius * (1 - WGS84.eccentricity_squared) * sin(lat) - self.shift[2]
        # One iteration of Bowring's method accounts for the point's height above this ellipsoid.
        axis_distance = hypot(x, y)
        axis_ratio = 1 - self.flattening
        reduced_lat = atan2(z, axis_distance * axis_ratio)
        a_e2 = self.radius * self.eccentricity_squared
        numerator = z + a_e2 / axis_ratio * sin(reduced_lat) ** 3
        denominator = axis_distance - a_e2 * cos(reduced_lat) ** 3
        return degrees(atan2(y, x)), degrees(atan2(numerator, denominator))


# Common datums. The two legacy shifts are country-wide averages, accurate to a few metres, and have
# not been checked against the EPSG registry. For higher accuracy, declare a grid on the layer.
WGS84 = Datum(6378137.0, 298.257223563)
SIRGAS2000 = Datum(6378137.0, 298.257222101)
SAD69 = Datum(6378160.0, 298.25, (-66.87, 4.37, -38.52))
CORREGO_ALEGRE = Datum(6378388.0, 297.0, (-205.57, 168.77, -4.12))


@dataclass(frozen=True, kw_only=True)
class CoordinateSystem:
    """A geographic coordinate system on a datum. Subclasses implement map projections."""

    datum: Datum = WGS84

    def project(self, longitude: Column, latitude: Column) -> tuple[Column, Column]:
        """Project a position on this datum to ``x`` and ``y``; null outside the valid domain."""
        return longitude, latitude


@dataclass(frozen=True, kw_only=True)
class Projection(CoordinateSystem):
    """A projected coordinate system with an origin, scale factor, false offsets and linear unit."""

    meridian: float = 0.0
    origin_latitude: float = 0.0
    scale: float = 1.0
    false_easting: float = 0.0
    false_northing: float = 0.0
    unit_m: float = 1.0

    def project(self, longitude: Column, latitude: Column) -> tuple[Column, Column]:
        degrees_east = longitude - self.meridian
        lon = radians(degrees_east - 360 * rint(degrees_east / 360))
        easting, northing = self.metres(lon, radians(latitude))
        if self.origin_latitude:
            northing -= self.metres(lit(0.0), lit(math.radians(self.origin_latitude)))[
                1
            ]
        return (
            (self.false_easting + self.scale * easting) / self.unit_m,
            (self.false_northing + self.scale * northing) / self.unit_m,
        )

    def metres(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        """Convert radians east of the central meridian and north of the equator to metres."""
        raise NotImplementedError


class WebMercator(Projection):
    """The spherical Mercator projection used by web maps."""

    def metres(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        return self.datum.radius * lon, self.datum.radius * log(
            tan(math.pi / 4 + lat / 2)
        )


class Mercator(Projection):
    """The ellipsoidal Mercator projection used by nautical charts."""

    def metres(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        return (
            self.datum.radius * lon,
            self.datum.radius * self.datum.isometric_latitude(lat),
        )


@dataclass(frozen=True, kw_only=True)
class TransverseMercator(Projection):
    """The transverse Mercator projection. Scale and false easting default to the UTM values."""

    scale: float = 0.9996
    false_easting: float = 500_000.0
    # The series diverges beyond this many degrees from the central meridian.
    reach_degrees = 70

    def metres(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        n = self.datum.third_flattening
        radius = self.datum.meridian_radius
        tan_conformal_lat = sinh(self.datum.isometric_latitude(lat))
        xi = atan2(tan_conformal_lat, cos(lon))
        eta = atanh(sin(lon) / hypot(tan_conformal_lat, lit(1.0)))
        coefficients = {
            2: n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16,
            4: 13 * n**2 / 48 - 3 * n**3 / 5,
            6: 61 * n**3 / 240,
        }
        easting = sum(
            (a * cos(k * xi) * sinh(k * eta) for k, a in coefficients.items()), eta
        )
        northing = sum(
            (a * sin(k * xi) * cosh(k * eta) for k, a in coefficients.items()), xi
        )
        in_domain = F.abs(lon) <= math.radians(self.reach_degrees)
        return when(in_domain, radius * easting), radius * northing


class Polyconic(Projection):
    """The American polyconic projection used by national maps."""

    def metres(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        n = self.datum.third_flattening
        coefficients = {
            2: -3 * n / 2 + 9 * n**3 / 16,
            4: 15 * n**2 / 16,
            6: -35 * n**3 / 48,
        }
        meridian_arc = self.datum.meridian_radius * sum(
            (a * sin(k * lat) for k, a in coefficients.items()), lat
        )
        cone_radius = try_divide(self.datum.normal_radius(lat), tan(lat))
        theta = lon * sin(lat)
        easting = coalesce(cone_radius * sin(theta), self.datum.radius * lon)
        return easting, coalesce(
            meridian_arc + 2 * cone_radius * sin(theta / 2) ** 2, lit(0.0)
        )


def _build_utm_zones(
    first_epsg: int, zones: range, datum: Datum, *, south: bool
) -> dict[int, CoordinateSystem]:
    northing = 10_000_000.0 if south else 0.0
    return {
        epsg: TransverseMercator(
            datum=datum, meridian=6 * zone - 183, false_northing=northing
        )
        for epsg, zone in enumerate(zones, first_epsg)
    }


WGS84_EPSG = 4326

# Coordinate systems by EPSG code: those common in GeoJSON files, then all supported ones.
WEB_SYSTEMS = {
    WGS84_EPSG: CoordinateSystem(),
    4674: CoordinateSystem(datum=SIRGAS2000),
    3857: WebMercator(),
}
ALL_SYSTEMS = {
    **WEB_SYSTEMS,
    # NAD83 and ETRS89 share the ellipsoid of SIRGAS 2000, and also lie within 2 m of WGS 84.
    4269: CoordinateSystem(datum=SIRGAS2000),
    4258: CoordinateSystem(datum=SIRGAS2000),
    **_build_utm_zones(25828, range(28, 38), SIRGAS2000, south=False),
    3395: Mercator(),
    4618: CoordinateSystem(datum=SAD69),
    4225: CoordinateSystem(datum=CORREGO_ALEGRE),
    5880: Polyconic(
        datum=SIRGAS2000, meridian=-54, false_easting=5e6, false_northing=1e7
    ),
    29101: Polyconic(datum=SAD69, meridian=-54, false_easting=5e6, false_northing=1e7),
    **_build_utm_zones(32601, range(1, 61), WGS84, south=False),
    **_build_utm_zones(32701, range(1, 61), WGS84, south=True),
    **_build_utm_zones(31965, range(11, 23), SIRGAS2000, south=False),
    **_build_utm_zones(31977, range(17, 26), SIRGAS2000, south=True),
    **_build_utm_zones(29168, range(18, 23), SAD69, south=False),
    **_build_utm_zones(29187, range(17, 26), SAD69, south=True),
    **_build_utm_zones(22521, range(21, 26), CORREGO_ALEGRE, south=True),
}
