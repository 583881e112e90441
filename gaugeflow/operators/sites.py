"""Cluster stations into sites, the connected components of stations linked within a radius.

Space is divided into grid cells small enough that all stations in a cell are linked. Only links
between neighbouring cells need to be found, and one matching station pair is enough to link two
cells. This avoids enumerating all station pairs in dense clusters.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    sequence,
    struct,
    when,
)

from gaugeflow.functions.sphere import (
    AXES,
    to_cartesian,
    chord_length_m,
    distance_m,
    has_position,
)
from gaugeflow.operators import cubes
from gaugeflow.operators.components import connected_components
from gaugeflow.operators.joins import lookup_join
from gaugeflow.schemas import POSITION_COLUMNS
from gaugeflow.sources.scratch import materialize

SITE_RADIUS_M = 250.0
# Positions closer than this are indistinguishable at floating-point precision.
RESOLUTION_M = 1e-6
# Width, in radii, of the tiles used to join neighbouring cells. A tile holds at most about 100 cells.
TILE_RADII = 4


def assign_station_sites(
    stations: DataFrame, radius_m: float = SITE_RADIUS_M
) -> DataFrame:
    """Return each station's ``site_code`` (lowest code in the site), ``site_size`` and ``site_types``.

    A station without a known position forms its own site.
    """
    cube_size = (chord_length_m(radius_m) - RESOLUTION_M) / math.sqrt(3)
    points = stations.withColumn("point", to_cartesian())
    points = points.withColumn(
        "cell", when(has_position(), cubes.cube_index("point", cube_size))
    )
    edges = _find_linked_cells(points.filter(has_position()), cube_size, radius_m)
    components = connected_components(edges).toDF("cell", "site")

    members = lookup_join(
        points, components, ["cell"], "left", spread_by=["station_code"]
    )
    members = members.withColumn("site", coalesce("site", "cell"))
    shared_sites = (
        members.groupBy("site")
        .agg(
            F.min("station_code").alias("site_code"),
            count("*").alias("site_size"),
            count_distinct("station_type").alias("site_types"),
        )
        .filter(col("site").isNotNull() & (col("site_size") > 1))
    )
    return (
        lookup_join(members, shared_sites, ["site"], "left", spread_by=["station_code"])
        .withColumn("site_code", coalesce("site_code", "station_code"))
        .select("station_code", "site_code", "site_size", "site_types")
        .fillna(1)
    )


def _find_linked_cells(
    points: DataFrame, cube_size: float, radius_m: float
) -> DataFrame:
    """Return the cell pairs (``a``, ``b``) linked by two stations within the radius.

    Two patches are linked if their sample positions are within the radius, and pruned if their
    bounding boxes are too far apart. The remaining pairs are subdivided until all are resolved.
    """
    candidates = _pair_neighbouring_cells(
        _build_patches(points, cube_size), cube_size, radius_m
    )
    edges = []
    while True:
        pairs = materialize(_prune_pairs(candidates, radius_m))
        edges.append(pairs.filter("linked").select("a", "b").distinct())
        unresolved = lookup_join(
            pairs, edges[-1], ["a", "b"], "left_anti", spread_by=["one.cube"]
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.union, edges)
        cube_size /= cubes.SPLIT_FACTOR
        candidates = _subdivide_pairs(unresolved, points, cube_size)


def _build_patches(points: DataFrame, cube_size: float) -> DataFrame:
    """Aggregate each non-empty cube into a ``patch``: its index, bounding box and a sample position."""
    return (
        points.groupBy("cell", cubes.cube_index("point", cube_size).alias("cube"))
        .agg(
            cubes.bounding_box().alias("box"),
            F.min(struct(*POSITION_COLUMNS)).alias("sample"),
        )
        .select("cell", struct("cube", "box", "sample.*").alias("patch"))
    )


def _pair_neighbouring_cells(
    patches: DataFrame, cube_size: float, radius_m: float
) -> DataFrame:
    tile_width = TILE_RADII * radius_m
    margin = radius_m + cube_size
    left = patches.select(
        cubes.cube_index("patch.box.low", tile_width).alias("tile"),
        col("cell").alias("a"),
        col("patch").alias("one"),
    )
    right = patches
    for axis in AXES:
        corner = col(f"patch.box.low.{axis}")
        first, last = (
            floor((corner + offset) / tile_width) for offset in (-margin, margin)
        )
        right = right.withColumn(axis, explode(sequence(first, last)))
    right = right.select(
        struct(*AXES).alias("tile"), col("cell").alias("b"), col("patch").alias("other")
    )
    return left.join(right, "tile").filter(col("a") < col("b"))


def _subdivide_pairs(
    pairs: DataFrame, points: DataFrame, cube_size: float
) -> DataFrame:
    """Expand each patch pair into all pairs of its child patches, with side length ``cube_size``."""
    cells = pairs.select(explode(array("a", "b")).alias("cell")).distinct()
    cell_points = lookup_join(
        points, cells, ["cell"], "left_semi", spread_by=["station_code"]
    )
    children = materialize(
        _build_patches(cell_points, cube_size).select(
            cubes.parent_cube_index("patch.cube").alias("whole"), "patch"
        )
    )
    for side in ("one", "other"):
        parents = pairs.withColumn("whole", col(f"{side}.cube"))
        pairs = lookup_join(
            parents, children, ["whole"], spread_by=["one.cube", "other.cube"]
        )
        pairs = pairs.withColumn(side, col("patch")).drop("whole", "patch")
    return pairs


def _prune_pairs(pairs: DataFrame, radius_m: float) -> DataFrame:
    """Keep the pairs that are ``linked`` or could be linked after subdivision."""

    def box_diagonal(box: Column) -> Column:
        return cubes.max_box_distance(box, box)

    left_box = col("one.box")
    right_box = col("other.box")
    sample_cols = [
        f"{side}.{axis}" for side in ("one", "other") for axis in POSITION_COLUMNS
    ]
    in_range = (
        cubes.min_box_distance(left_box, right_box)
        <= chord_length_m(radius_m) + RESOLUTION_M
    )
    return (
        pairs.filter(in_range)
        .select(
            "a",
            "b",
            "one",
            "other",
            (distance_m(*sample_cols) <= radius_m).alias("linked"),
        )
        .filter(
            col("linked")
            | (box_diagonal(left_box) + box_diagonal(right_box) > RESOLUTION_M)
        )
    )
