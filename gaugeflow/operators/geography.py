"""Regions and polygon layers that requests can use to filter stations."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    format_string,
    isnotnull,
    lit,
    posexplode,
    sha2,
    when,
)

from gaugeflow.errors import ValidationError
from gaugeflow.functions.grids import grid_validation_error
from gaugeflow.functions.projections import ALL_SYSTEMS, WGS84_EPSG, CoordinateSystem
from gaugeflow.operators.containment import join_points_to_zones
from gaugeflow.operators.rejects import rejected
from gaugeflow.schemas import LAYER_FILES_SCHEMA, REGION_OUTLINES_SCHEMA
from gaugeflow.sources.geojson import layer_rings, parse_layers
from gaugeflow.sources.tables import create_literal_table
from gaugeflow.vocabulary import WHOLE_COUNTRY

UNSUPPORTED_SYSTEM = "unsupported_coordinate_system"

_RING_COLUMNS = ["epsg", "ring_pos", "points"]


@dataclass(frozen=True)
class Geography:
    """Region outlines, GeoJSON layer files, and the coordinate systems that layers may reference.

    Layer files may use ``LAYER_PAGES_SCHEMA``, and may have a ``grid`` column
    (``schemas.GRID_SCHEMA``). A non-null ``grid`` overrides the coordinate system in the file.
    """

    outlines: DataFrame
    layer_files: DataFrame
    systems: Mapping[int, CoordinateSystem]

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        *,
        outlines: DataFrame | None = None,
        layer_files: DataFrame | None = None,
        systems: Mapping[int, CoordinateSystem] = ALL_SYSTEMS,
    ) -> "Geography":
        """Create a ``Geography``, using an empty DataFrame for any omitted table."""
        return cls(
            (
                create_literal_table(spark, REGION_OUTLINES_SCHEMA)
                if outlines is None
                else outlines
            ),
            (
                create_literal_table(spark, LAYER_FILES_SCHEMA)
                if layer_files is None
                else layer_files
            ),
            systems,
        )

    def layer_digests(self) -> DataFrame:
        """Return each ``layer`` with the ``digest`` of its whole file."""
        files = self.layer_files
        body_hash = sha2("body", 256)
        if "digest" not in files.columns:
            return files.select("layer", body_hash.alias("digest"))
        return files.select(
            "layer", coalesce("digest", body_hash).alias("digest")
        ).distinct()

    def region_rings(self) -> DataFrame:
        """Return each region's rings twice, with its acronym and ``WHOLE_COUNTRY`` as ``zone``."""
        return (
            self.outlines.select(
                "acronym", posexplode("rings").alias("index", "points")
            )
            .withColumns({"epsg": lit(WGS84_EPSG), "ring_pos": col("index") + 1})
            .select(
                explode(array("acronym", lit(WHOLE_COUNTRY))).alias("zone"),
                *_RING_COLUMNS,
            )
        )

    def layer_rings(self, names: DataFrame | None = None) -> DataFrame:
        """Return the rings of the named layers (all by default), with the layer as ``zone``."""
        files = self.layer_files
        if names is not None:
            files = files.join(names, "layer", "left_semi")
        return self._rings_of(files, zone="layer")

    def stations_by_region(self, stations: DataFrame) -> DataFrame:
        """Join stations to each ``region`` that strictly contains them."""
        pairs = join_points_to_zones(stations, self.region_rings(), self.systems)
        return pairs.withColumnRenamed("zone", "region")

    def stations_by_layer(self, stations: DataFrame) -> DataFrame:
        """Join stations to each ``layer`` whose union of polygons contains them."""
        pairs = join_points_to_zones(stations, self.layer_rings(), self.systems)
        return pairs.withColumnRenamed("zone", "layer")

    def stations_by_feature(self, stations: DataFrame, layer: str) -> DataFrame:
        """Join stations to the ``feature_pos`` of each feature in ``layer`` that contains them."""
        rings = self._rings_of(
            self.layer_files.filter(col("layer") == layer), zone="feature_pos"
        )
        pairs = join_points_to_zones(stations, rings, self.systems)
        return pairs.withColumnRenamed("zone", "feature_pos")

    def unusable_layers(self) -> DataFrame:
        """Return layers that cannot match stations due to a parse error or a CRS ``fault``."""
        return self._unusable(self.layer_files)

    def _unusable(self, files: DataFrame) -> DataFrame:
        unknown_epsg_message = format_string(
            "it names the unknown system %d; declare its grid", "epsg"
        )
        crs_error = when(~col("epsg").isin(*self.systems), unknown_epsg_message)
        if "grid" in files.columns:
            crs_error = when(col("grid").isNull(), crs_error).otherwise(
                grid_validation_error()
            )
        reason = coalesce("reject_reason", when(isnotnull("fault"), UNSUPPORTED_SYSTEM))
        validated = (
            _parse_layers(files)
            .withColumn("fault", crs_error)
            .withColumn("reject_reason", reason)
        )
        return rejected(
            validated.select("layer", "epsg", "reject_reason", "fault")
        ).distinct()

    def _rings_of(self, files: DataFrame, zone: str) -> DataFrame:
        """Parse layer files into rings, using the given column as ``zone``.

        An unknown EPSG code only leaves a layer empty, but an invalid grid is a caller error and
        raises ``ValidationError``.
        """
        columns = [col(zone).alias("zone"), *_RING_COLUMNS]
        if "grid" in files.columns:
            fail_on_unresolved(
                self._unusable(files.filter(grid_validation_error().isNotNull()))
            )
            columns.append("grid")
        return layer_rings(_parse_layers(files)).select(*columns)


def fail_on_unresolved(unusable_layers: DataFrame) -> None:
    """Raise a ``ValidationError`` naming a readable layer whose CRS cannot be resolved, if any."""
    if example := unusable_layers.filter(
        col("reject_reason") == UNSUPPORTED_SYSTEM
    ).first():
        raise ValidationError(
            f"Layer {example.layer} cannot be placed: {example.fault}"
        )


def _parse_layers(files: DataFrame) -> DataFrame:
    layers = parse_layers(files)
    if "grid" not in files.columns:
        return layers
    # If a grid is declared, don't reject a layer because its ``crs`` names no coordinate system.
    reason = col("reject_reason")
    keep_reason = col("grid").isNull() | (reason != "no_coordinate_system")
    return layers.withColumn("reject_reason", when(keep_reason, reason))
