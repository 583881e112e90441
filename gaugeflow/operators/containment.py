"""Point-in-box and point-in-polygon spatial joins, implemented as equi-joins.

Points are joined to boxes on a shared grid cell, and to a ring's edges on a shared horizontal
band. The cost scales with the size of the output rather than the cross product of points and
shapes, and neither side has to fit in memory.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    arrays_zip,
    atan2,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    signum,
    struct,
    try_divide,
    when,
)

from gaugeflow.functions.grids import (
    GridTransformer,
    grid_validation_error,
    grid_of,
    lookup_grid_by_epsg,
)
from gaugeflow.functions.projections import CoordinateSystem
from gaugeflow.operators.joins import lookup_join, repartition_across_cores
from gaugeflow.schemas import GRID_SCHEMA
from gaugeflow.sources.scratch import materialize

BOUNDS_COLUMNS = ["min_x", "max_x", "min_y", "max_y"]
_EDGE_ENDPOINTS = ["low.x", "low.y", "high.x", "high.y"]

# Cell sizes in degrees. A box uses the finest grid where it spans at most CELLS_ACROSS cells.
CELL_SIZES = (1 / 64, 1 / 8, 1.0, 8.0, 64.0)
CELLS_ACROSS = 4
# Coordinates are clamped to this limit, which caps the number of cells per box.
GRID_LIMIT = 191.0
MAX_CELLS_PER_BOX = 36
MAX_BANDS_PER_EDGE = 3
# For size estimates, a ring with its grid counts as this many ordinary rows.
_ROWS_PER_RING = 4


def with_bounds(rings: DataFrame) -> DataFrame:
    """Add the number of ``vertices`` and the bounding box of each ring's ``points``."""
    return rings.withColumns(
        {
            "vertices": F.size("points").cast("long"),
            "min_x": array_min("points.x"),
            "max_x": array_max("points.x"),
            "min_y": array_min("points.y"),
            "max_y": array_max("points.y"),
        }
    )


def join_points_to_boxes(
    points: DataFrame, boxes: DataFrame, box_count: int
) -> DataFrame:
    """Join points (``x``, ``y``) to the boxes (``BOUNDS_COLUMNS``) that contain them.

    Bounds are inclusive and coordinates are in degrees. ``box_count`` is an upper bound on the
    number of boxes.
    """

    def cell_index(coordinate: str) -> Column:
        clamped = greatest(least(coordinate, lit(GRID_LIMIT)), lit(-GRID_LIMIT))
        return floor(clamped / col("_size"))

    extent = greatest(col("max_x") - col("min_x"), col("max_y") - col("min_y"))
    candidate_sizes = [
        when(extent <= CELLS_ACROSS * size, size) for size in CELL_SIZES[:-1]
    ]
    box_cells = (
        boxes.withColumn("_size", coalesce(*candidate_sizes, lit(CELL_SIZES[-1])))
        .withColumn(
            "_column", explode(sequence(cell_index("min_x"), cell_index("max_x")))
        )
        .withColumn("_row", explode(sequence(cell_index("min_y"), cell_index("max_y"))))
    )
    point_cells = points.withColumn("_size", explode(lit(list(CELL_SIZES))))
    point_cells = point_cells.withColumns(
        {"_column": cell_index("x"), "_row": cell_index("y")}
    )
    join_keys = ["_size", "_column", "_row"]
    cell_count = box_count * MAX_CELLS_PER_BOX
    pairs = lookup_join(
        point_cells,
        box_cells,
        join_keys,
        spread_by=points.columns,
        table_rows=cell_count,
    )
    return pairs.filter(_is_in_bounds()).drop(*join_keys)


def join_points_to_zones(
    points: DataFrame, rings: DataFrame, systems: Mapping[int, CoordinateSystem]
) -> DataFrame:
    """Join distinct points to every ``zone`` whose interior contains them.

    ``points`` has ``latitude`` and ``longitude``. ``rings`` has ``zone``, ``epsg``, ``ring_pos``
    (1 for an exterior ring, higher for a hole), ``points``, and optionally a ``grid`` that
    overrides the EPSG code. Rings with an invalid grid, or with no grid and an EPSG code missing
    from ``systems``, are ignored.

    A zone is the union of its polygons. Its boundary is excluded, but a shared edge or vertex that
    its polygons completely surround is included. To test this without computing the union, a ray
    is cast east to get the winding number (the count of covering polygons) just beside the point.
    In an angular sweep around the point, each edge that touches it then enters or leaves a
    polygon. The point is inside if the winding number stays positive throughout.
    """
    if "grid" in rings.columns:
        has_grid = col("grid").isNotNull()
        rings = rings.withColumn("epsg", when(~has_grid, col("epsg")))
        rings = rings.filter(
            _has_epsg_in(systems) | (has_grid & grid_validation_error().isNull())
        )
    else:
        rings = rings.filter(_has_epsg_in(systems)).withColumn(
            "grid", lit(None).cast(GRID_SCHEMA)
        )
    ring_metrics = materialize(_with_ring_metrics(rings))
    ring_count, vertex_count, epsg_codes, methods, has_shift, has_origin_latitude = (
        ring_metrics.agg(
            count("*"),
            coalesce(F.sum("vertices"), lit(0)),
            collect_set("epsg"),
            collect_set("grid.method"),
            count("grid.shift_x") > 0,
            count_if(col("grid.origin_latitude") != 0) > 0,
        ).first()
    )
    used_systems = {code: systems[code] for code in epsg_codes}
    grid_params = list(map(grid_of, used_systems.values()))
    transformer = GridTransformer(
        [*methods, *(params["method"] for params in grid_params)],
        has_shift or any("shift_x" in params for params in grid_params),
        has_origin_latitude
        or any(params.get("origin_latitude") for params in grid_params),
    )
    grid = coalesce("grid", lookup_grid_by_epsg("epsg", used_systems)).alias("grid")
    ring_bounds = ring_metrics.filter("sense != 0").select(
        "zone", "ring_id", "band_height", *BOUNDS_COLUMNS, grid
    )
    # As long as the rings can be broadcast, repartitioning the points is the only shuffle.
    candidates = _find_candidate_rings(
        repartition_across_cores(points, points.columns),
        ring_bounds,
        ring_count,
        transformer,
    )
    point_edges = lookup_join(
        candidates.withColumn("band", _band_index("y")),
        _explode_edges_by_band(ring_metrics),
        ["ring_id", "band"],
        spread_by=points.columns,
        table_rows=vertex_count * MAX_BANDS_PER_EDGE,
    )
    pair_keys = ["zone", *points.columns]
    winding_number = F.sum("change").over(
        Window.partitionBy(*pair_keys).orderBy("angle")
    )
    return (
        _compute_winding_changes(point_edges)
        .groupBy(*pair_keys, "angle")
        .agg(F.sum("change").alias("change"))
        .withColumn("covering", winding_number)
        .groupBy(*pair_keys)
        .agg(F.min("covering").alias("covering"))
        .filter(col("covering") > 0)
        .select(*pair_keys)
    )


def _has_epsg_in(systems: Mapping[int, CoordinateSystem]) -> Column:
    return col("epsg").isin(*systems)


def _find_candidate_rings(
    points: DataFrame,
    ring_bounds: DataFrame,
    ring_count: int,
    transformer: GridTransformer,
) -> DataFrame:
    """Join points to rings by bounding box, adding ``x`` and ``y`` in each ring's CRS.

    A point is projected only for the rings whose envelope in degrees contains it.
    """
    lonlat_points = points.withColumns({"x": col("longitude"), "y": col("latitude")})
    if transformer.are_plain:
        return join_points_to_boxes(lonlat_points, ring_bounds.drop("grid"), ring_count)
    ring_bounds = transformer.from_equator(ring_bounds)
    envelopes = transformer.envelopes(ring_bounds).select("ring_id", *BOUNDS_COLUMNS)
    candidates = join_points_to_boxes(lonlat_points, envelopes, 2 * ring_count).drop(
        "x", "y", *BOUNDS_COLUMNS
    )
    estimated_rows = ring_count * _ROWS_PER_RING
    joined = lookup_join(
        candidates,
        ring_bounds,
        ["ring_id"],
        spread_by=points.columns,
        table_rows=estimated_rows,
    )
    return transformer.with_images(joined).drop("grid").filter(_is_in_bounds())


def _is_in_bounds() -> Column:
    in_range = [
        col(axis).between(col(f"min_{axis}"), col(f"max_{axis}")) for axis in "xy"
    ]
    return in_range[0] & in_range[1]


def _ring_edges() -> Column:
    """Pair each vertex (``tail``) with the next one (``head``), closing the ring if it is open."""
    heads = concat(F.slice("points", 2, F.size("points")), F.slice("points", 1, 1))
    return arrays_zip(col("points").alias("tail"), heads.alias("head"))


def _with_ring_metrics(rings: DataFrame) -> DataFrame:
    """Add each ring's bounds, ID, orientation and band height.

    The orientation, ``sense``, is 1 if the polygon lies to the left of the edges. The band height
    is the ring's mean edge height, so an edge spans at most three bands on average.
    """

    def sum_over_edges(term: Callable[[Column], Column]) -> Column:
        return aggregate("edges", lit(0.0), lambda acc, edge: acc + term(edge))

    def delta_y(edge: Column) -> Column:
        return edge["head"]["y"] - edge["tail"]["y"]

    def shoelace_term(edge: Column) -> Column:
        return (edge["head"]["x"] + edge["tail"]["x"] - 2 * col("min_x")) * delta_y(
            edge
        )

    orientation = signum(sum_over_edges(shoelace_term)) * when(
        col("ring_pos") == 1, 1
    ).otherwise(-1)
    return (
        with_bounds(rings)
        .withColumn("edges", _ring_edges())
        .select(
            "zone",
            "epsg",
            "grid",
            "edges",
            "vertices",
            *BOUNDS_COLUMNS,
            orientation.try_cast("int").alias("sense"),
            try_divide(
                sum_over_edges(lambda edge: F.abs(delta_y(edge))), "vertices"
            ).alias("band_height"),
            monotonically_increasing_id().alias("ring_id"),
        )
    )


def _band_index(y: str) -> Column:
    return floor(try_divide(col(y) - col("min_y"), "band_height"))


def _explode_edges_by_band(ring_metrics: DataFrame) -> DataFrame:
    """Return one row per edge and band it crosses, with endpoints ordered ``low`` to ``high``.

    Adjacent polygons traverse a shared edge in opposite directions. Normalizing the direction gives
    both the same floating-point results, so rounding cannot leave a gap between them. ``upward``
    and ``downward`` are the edge's two directions, as angles in (0, 2 * pi].
    """

    def direction_angle(start: str, end: str) -> Column:
        angle = atan2(*[col(f"{end}.{axis}") - col(f"{start}.{axis}") for axis in "yx"])
        return when(angle > 0, angle).otherwise(angle + 2 * math.pi)

    tail, head = col("tail"), col("head")
    is_upward = struct(tail["y"], tail["x"]) < struct(head["y"], head["x"])
    return (
        ring_metrics.filter(col("sense") != 0)
        .select("ring_id", "sense", "min_y", "band_height", inline("edges"))
        .filter(tail != head)
        .withColumn("low", when(is_upward, tail).otherwise(head))
        .withColumn("high", when(is_upward, head).otherwise(tail))
        .select(
            "ring_id",
            explode(sequence(_band_index("low.y"), _band_index("high.y"))).alias(
                "band"
            ),
            *[col(field).alias(field.replace(".", "_")) for field in _EDGE_ENDPOINTS],
            when(is_upward, col("sense")).otherwise(-col("sense")).alias("sense"),
            direction_angle("low", "high").alias("upward"),
            direction_angle("high", "low").alias("downward"),
        )
    )


def _compute_winding_changes(point_edges: DataFrame) -> DataFrame:
    """Compute each edge's ``change`` to the winding number around a point, by ``angle``.

    An edge crossed by the eastward ray contributes at angle 0. An edge through the point
    contributes in each direction in which it extends from the point.
    """
    cross_product_sql = (
        "(high_x - low_x) * (y - low_y) - (high_y - low_y) * (x - low_x)"
    )
    changes_sql = """stack(
        3,
        side > 0 AND y < high_y,                     0D,        sense,
        side = 0 AND (x != high_x OR y != high_y),   upward,    sense,
        side = 0 AND (x != low_x OR y != low_y),     downward, -sense
    ) AS (applies, angle, change)"""
    return (
        point_edges.filter("y >= low_y AND y <= high_y")
        .withColumn("side", expr(cross_product_sql))
        .filter("side > 0 OR (side = 0 AND (x - low_x) * (x - high_x) <= 0)")
        .selectExpr("*", changes_sql)
        .filter("applies")
    )
