"""Per-row coordinate systems, stored in a ``grid`` struct column (``schemas.GRID_SCHEMA``).

Reuses the formulas in `projections` with columns as parameters, so the query plan contains one set
of expressions per projection method, regardless of the number of coordinate systems.
"""

import json
import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asin,
    atan2,
    coalesce,
    col,
    cos,
    cosh,
    degrees,
    element_at,
    explode,
    explode_outer,
    expr,
    format_string,
    from_json,
    greatest,
    hypot,
    least,
    lit,
    pmod,
    radians,
    sin,
    sinh,
    sqrt,
    tanh,
    try_element_at,
    when,
)
from pyspark.sql.types import MapType

from gaugeflow.functions.projections import (
    WGS84,
    CoordinateSystem,
    Datum,
    Mercator,
    Polyconic,
    Projection,
    TransverseMercator,
    WebMercator,
)
from gaugeflow.schemas import GRID_SCHEMA, TEXT

GEOGRAPHIC = "geographic"
METHODS = {
    GEOGRAPHIC: CoordinateSystem,
    "mercator": Mercator,
    "transverse_mercator": TransverseMercator,
    "polyconic": Polyconic,
    "web_mercator": WebMercator,
}

_DATUM_SHIFT_FIELDS = ("shift_x", "shift_y", "shift_z")
# Maps each projection parameter to its field in the grid struct.
_PARAMETERS = {
    "meridian": "origin_longitude",
    "origin_latitude": "origin_latitude",
    "scale": "scale_factor",
    "false_easting": "false_easting",
    "false_northing": "false_northing",
    "unit_m": "unit_m",
}
_EXCLUSIVE_LOWER_BOUNDS = {
    "semi_major_m": 0,
    "inverse_flattening": 1,
    "scale_factor": 0,
    "unit_m": 0,
}
# Upper bound on the ratio of ground distance to projected distance, for any method at scale 1.
# The Mercator variants only stretch; the polyconic shears and is discontinuous beyond the poles.
_MAX_SHRINK_FACTOR = 1.5


def grid_of(system: CoordinateSystem) -> dict:
    """Convert a coordinate system to a dict of grid fields."""
    datum = system.datum
    is_projected = isinstance(system, Projection)
    return {
        "method": next(name for name, cls in METHODS.items() if type(system) is cls),
        "semi_major_m": datum.radius,
        "inverse_flattening": datum.inverse_flattening,
        **dict(zip(_DATUM_SHIFT_FIELDS, datum.shift or ())),
        **{
            field: getattr(system, name)
            for name, field in _PARAMETERS.items()
            if is_projected
        },
    }


def lookup_grid_by_epsg(
    epsg_col: str, systems: Mapping[int, CoordinateSystem]
) -> Column:
    """Look up the grid for each row's EPSG code; null if the code is unknown."""
    grids_json = json.dumps({code: grid_of(system) for code, system in systems.items()})
    return try_element_at(
        from_json(lit(grids_json), MapType(TEXT, GRID_SCHEMA)), col(epsg_col).cast(TEXT)
    )


def grid_validation_error() -> Column:
    """Return the validation error for a row's ``grid``; null if the grid is valid or null.

    The shift fields translate the datum's geocentric coordinates to WGS 84. Without them, WGS 84
    latitudes and longitudes are used unchanged. A ``geographic`` grid only requires its datum.
    """

    def validate_field(name: str, is_required: Column) -> Column:
        value = _grid_field(name)
        is_valid = (value > _EXCLUSIVE_LOWER_BOUNDS.get(name, -math.inf)) & (
            value < math.inf
        )
        message = format_string(f"a grid cannot have %s as its {name}", value)
        return when(is_required & ~is_valid.eqNullSafe(True), message)

    method = _grid_field("method")
    has_grid = col("grid").isNotNull()
    method_error = format_string(
        f"a grid's method is one of {list(METHODS)}, not '%s'", method
    )
    has_shift = coalesce(*map(_grid_field, _DATUM_SHIFT_FIELDS)).isNotNull()
    return coalesce(
        when(has_grid & ~method.isin(*METHODS).eqNullSafe(True), method_error),
        *[
            validate_field(name, has_grid)
            for name in ("semi_major_m", "inverse_flattening")
        ],
        *[validate_field(name, has_shift) for name in _DATUM_SHIFT_FIELDS],
        *[validate_field(name, method != GEOGRAPHIC) for name in _PARAMETERS.values()],
    )


@dataclass(frozen=True)
class GridTransformer:
    """Transforms coordinates for rows with valid grids, omitting unused formulas from the plan.

    Attributes:
        methods: The projection methods present in the data.
        shifted: Whether any grid has a datum shift.
        off_equator: Whether any grid has a non-zero origin latitude.
    """

    methods: Collection[str]
    shifted: bool = True
    off_equator: bool = True

    @property
    def are_plain(self) -> bool:
        """Whether ``x`` and ``y`` equal WGS 84 longitude and latitude in every grid."""
        return not self.shifted and set(self.methods) <= {GEOGRAPHIC}

    def from_equator(self, df: DataFrame) -> DataFrame:
        """Normalize each grid to an origin on the equator, as this class's other methods expect."""
        if not self.off_equator:
            return df
        latitude = _grid_field("origin_latitude")
        northing = _grid_field("false_northing")
        origins = self._projected(df, _grid_field("origin_longitude"), latitude)
        adjusted_northing = when(
            latitude != 0, 2 * northing - col("y") * _grid_field("unit_m")
        )
        grid = col("grid").withField(
            "false_northing", coalesce(adjusted_northing, northing)
        )
        normalized = origins.withColumn(
            "grid", grid.withField("origin_latitude", lit(0.0))
        )
        return normalized.select(*df.columns)

    def with_images(self, df: DataFrame) -> DataFrame:
        """Add projected ``x`` and ``y`` for each WGS 84 position; null outside the valid domain."""
        position = col("longitude"), col("latitude")
        if self.shifted:
            position = map(coalesce, _grid_datum().locate(*position), position)
        return self._projected(df, *position).select(*df.columns, "x", "y")

    def envelopes(self, boxes: DataFrame) -> DataFrame:
        """Convert bounding boxes in grid coordinates to enclosing envelopes in WGS 84 degrees.

        No exact inverse projection is needed. Each box's centre is estimated with a spherical
        approximation, and the estimate is projected exactly. Since no projection shrinks distances
        much, the distance from that projected point to the farthest corner bounds the ground
        distance from the estimate to any point in the box. A poor estimate therefore only enlarges
        the envelope. An envelope that crosses the antimeridian is split into two rows.
        """
        centre = {axis: (col(f"min_{axis}") + col(f"max_{axis}")) / 2 for axis in "xy"}
        estimated = self._projected(
            boxes, *_spherical_inverse(centre["x"], centre["y"])
        )
        if set(self.methods) - {GEOGRAPHIC, "web_mercator"}:
            # The spherical estimate is up to 22 km off on an ellipsoid, so subtract the residual.
            corrected = (2 * centre[axis] - col(axis) for axis in "xy")
            estimated = self._projected(estimated, *_spherical_inverse(*corrected))

        is_projected = _grid_field("method") != GEOGRAPHIC
        max_offsets = (
            expr(f"greatest({axis} - min_{axis}, max_{axis} - {axis})") for axis in "xy"
        )
        corner_distance_m = (
            hypot(*max_offsets) * _grid_field("unit_m") / _grid_field("scale_factor")
        )
        radius_m = when(is_projected, corner_distance_m).otherwise(0)
        if self.shifted:
            radius_m += _max_datum_offset_m()
        margin = least(
            degrees(_MAX_SHRINK_FACTOR * radius_m / _grid_field("semi_major_m")),
            lit(180.0),
        )
        base_bounds = {
            f"{bound}_{axis}": when(is_projected, col(estimate_col)).otherwise(
                col(f"{bound}_{axis}")
            )
            for axis, estimate_col in (("x", "_longitude"), ("y", "_latitude"))
            for bound in ("min", "max")
        }
        return _expand_bounding_boxes(
            estimated.withColumns(base_bounds | {"_margin": margin})
        ).select(*boxes.columns)

    def _projected(
        self, df: DataFrame, longitude: Column, latitude: Column
    ) -> DataFrame:
        """Add projected ``x`` and ``y`` for a position given on each row's own datum.

        Exploding a single-element array stops the optimizer from inlining the projection
        expressions into downstream filters.
        """
        return (
            df.withColumns({"_longitude": longitude, "_latitude": latitude})
            .withColumn("_image", array(self._image))
            .withColumn("_image", explode_outer("_image"))
            .withColumns({"x": col("_image")[0], "y": col("_image")[1]})
        )

    @cached_property
    def _image(self) -> Column:
        """The projected ``[x, y]`` for each row's method.

        Every method is evaluated because Spark does not eliminate common subexpressions within a
        conditional branch.
        """

        def project_with(method: str) -> Column:
            parameters = {
                name: _grid_field(field) for name, field in _PARAMETERS.items()
            }
            kwargs = (
                {} if method == GEOGRAPHIC else parameters | {"origin_latitude": 0.0}
            )
            system = METHODS[method](datum=_grid_datum(), **kwargs)
            return array(*system.project(col("_longitude"), col("_latitude")))

        methods = sorted(set(self.methods))
        method_index = array_position(lit(methods), _grid_field("method")).cast("int")
        return element_at(array(*map(project_with, methods)), method_index)


def _grid_field(name: str) -> Column:
    return col(f"grid.{name}")


def _grid_datum() -> Datum:
    return Datum(
        _grid_field("semi_major_m"),
        _grid_field("inverse_flattening"),
        tuple(map(_grid_field, _DATUM_SHIFT_FIELDS)),
    )


def _max_datum_offset_m() -> Column:
    """Return the maximum distance between equal coordinates on the grid's datum and on WGS 84."""
    datum = _grid_datum()
    shift_m = sqrt(sum(component * component for component in datum.shift))
    flattening_offset_m = F.abs(datum.flattening - WGS84.flattening) * datum.radius
    return coalesce(
        shift_m + flattening_offset_m + F.abs(datum.radius - WGS84.radius), lit(0.0)
    )


def _spherical_inverse(x: Column, y: Column) -> tuple[Column, Column]:
    """Approximate the inverse projection on a sphere, clamped to the projection's valid domain."""

    def clamp(limit: float, value: Column) -> Column:
        return greatest(least(value, lit(limit)), lit(-limit))

    scaled_radius = _grid_field("scale_factor") * _grid_field("semi_major_m")
    east = clamp(
        math.radians(179.9),
        (x * _grid_field("unit_m") - _grid_field("false_easting")) / scaled_radius,
    )
    north = (y * _grid_field("unit_m") - _grid_field("false_northing")) / scaled_radius
    footpoint_lat = clamp(math.pi / 2, north)
    max_lon = math.radians(TransverseMercator.reach_degrees - 1)
    is_normal_aspect = _grid_field("method").isin("mercator", "web_mercator")
    lon = when(is_normal_aspect, east).otherwise(
        clamp(max_lon, atan2(sinh(east), cos(footpoint_lat)))
    )
    lat = asin(
        when(is_normal_aspect, tanh(north)).otherwise(sin(footpoint_lat) / cosh(east))
    )
    longitude = (
        pmod(_grid_field("origin_longitude") + degrees(lon) + 180, lit(360.0)) - 180
    )
    return longitude, clamp(89.9, degrees(lat))


def _expand_bounding_boxes(boxes: DataFrame) -> DataFrame:
    """Buffer geographic bounding boxes by ``_margin`` great-circle degrees in every direction."""
    margin = col("_margin")
    max_abs_lat = greatest(-col("min_y"), col("max_y"))
    lon_margin = degrees(asin(sin(radians(margin)) / cos(radians(max_abs_lat))))
    west = col("min_x") - lon_margin
    east = col("max_x") + lon_margin
    is_lon_bounded = (max_abs_lat + margin < 90) & (east - west < 360)
    wrap_offsets = when(is_lon_bounded, lit([-360.0, 0.0, 360.0])).otherwise(lit([0.0]))
    bounds = {
        "min_x": when(is_lon_bounded, west + col("_turn")).otherwise(-180.0),
        "max_x": when(is_lon_bounded, east + col("_turn")).otherwise(180.0),
        "min_y": col("min_y") - margin,
        "max_y": col("max_y") + margin,
    }
    wrapped = boxes.withColumn("_turn", explode(wrap_offsets)).withColumns(bounds)
    return wrapped.filter((col("min_x") <= 180) & (col("max_x") >= -180))
