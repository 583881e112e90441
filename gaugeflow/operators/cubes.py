"""Hierarchical cube index over Earth-centred coordinates, shared by the proximity operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, greatest, least, lit, sqrt, struct

from gaugeflow.functions.sphere import AXES

# Number of subdivisions per axis at each level.
SPLIT_FACTOR = 4


def xyz_struct(*components: Column) -> Column:
    """Build a struct with fields ``x``, ``y`` and ``z``."""
    return struct(
        *[col.alias(axis) for col, axis in zip(components, AXES, strict=True)]
    )


def cube_index(point: str, cube_size: Column | float) -> Column:
    """Return the integer index of the cube that contains a point."""
    return xyz_struct(*[floor(F.col(f"{point}.{axis}") / cube_size) for axis in AXES])


def parent_cube_index(cube: str) -> Column:
    """Return the index of the enclosing cube, one level up."""
    return cube_index(cube, SPLIT_FACTOR)


def bounding_box(point: str = "point") -> Column:
    """Aggregate a group's points into a bounding box with ``low`` and ``high`` corners."""
    low = xyz_struct(*[F.min(f"{point}.{axis}") for axis in AXES])
    high = xyz_struct(*[F.max(f"{point}.{axis}") for axis in AXES])
    return struct(low.alias("low"), high.alias("high"))


def point_box(point: str = "point") -> Column:
    """Return the zero-size bounding box of a single point."""
    return struct(F.col(point).alias("low"), F.col(point).alias("high"))


def min_box_distance(box_a: Column, box_b: Column) -> Column:
    """Return a lower bound on the distance between a point in one box and a point in the other."""
    return _length([greatest(*_offsets(box_a, box_b, axis), lit(0.0)) for axis in AXES])


def max_box_distance(box_a: Column, box_b: Column) -> Column:
    """Return an upper bound on the distance between a point in one box and a point in the other."""
    return _length([least(*_offsets(box_a, box_b, axis)) for axis in AXES])


def _offsets(box_a: Column, box_b: Column, axis: str) -> tuple[Column, Column]:
    return (
        box_a["low"][axis] - box_b["high"][axis],
        box_b["low"][axis] - box_a["high"][axis],
    )


def _length(components: list[Column]) -> Column:
    x, y, z = (F.pow(component, 2) for component in components)
    return sqrt(x + y + z)
