"""Extract polygon rings from GeoJSON feature collections."""

import posixpath
import re
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    get,
    posexplode,
    regexp_extract,
    struct,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from gaugeflow.functions.markup import parse_json_object
from gaugeflow.functions.projections import WGS84_EPSG
from gaugeflow.functions.text import first_failed_check
from gaugeflow.schemas import LAYER_PAGES_SCHEMA
from gaugeflow.session import register_pickle_by_value
from gaugeflow.sources.feature_pages import iter_feature_pages
from gaugeflow.sources.folders import resolve_hadoop_path, publish
from gaugeflow.sources.listing import list_files, iter_resolved_paths
from gaugeflow.sources.scratch import temporary_folder

register_pickle_by_value(__name__)

PAGE_SIZE = 1 << 20
# Row groups cannot be split across tasks, so limit each one to a few pages.
_PAGE_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": 16}

_COLLECTION_SCHEMA = "type string, crs variant, features array<string>"
_FEATURE_SCHEMA = "properties string, geometry struct<type string, coordinates string>"
_POLYGON_SCHEMA = "array<array<array<double>>>"


def read_layer_files(
    spark: SparkSession, path: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Stream GeoJSON files of any size into pages of about ``page_size`` characters.

    ``path`` is a folder, a file, or a file name glob within a folder. The file stem is the layer
    name, and files may be compressed, as in ``plots.geojson.gz``. The result has
    ``LAYER_PAGES_SCHEMA`` and can be used in place of a DataFrame of whole layer files. Paging
    distributes the features of a single file across tasks.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    folder, file_pattern = (
        (path, "[!._]*")
        if file_system.isDirectory(hadoop_path)
        else posixpath.split(path)
    )
    files = list_files(spark, folder or ".", file_pattern)
    if files.isEmpty():
        raise FileNotFoundError(f"There are no layer files at {path}")
    pages = files.mapInArrow(partial(_read_pages, page_size), LAYER_PAGES_SCHEMA)
    return publish(
        pages, f"{temporary_folder(spark)}/pages", options=_PAGE_ROW_GROUP_OPTIONS
    )


def _read_pages(
    page_size: int, files: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(LAYER_PAGES_SCHEMA)
    for file, file_system, path in iter_resolved_paths(files):
        layer = re.sub(r"\.[^.]*(\.(gz|bz2|zst))?$", "", file["file_path"])
        for page in iter_feature_pages(
            partial(file_system.open_input_stream, path), page_size
        ):
            yield pa.RecordBatch.from_pylist([page | {"layer": layer}], schema)


def parse_layers(files: DataFrame) -> DataFrame:
    """Parse each file or page into ``epsg`` and ``features``, with a ``reject_reason`` if invalid.

    Files without a ``crs`` member default to WGS 84 longitude and latitude, per RFC 7946. Files
    that declare ``CRS84`` are treated the same way.
    """
    crs = col("collection.crs")
    crs_name = try_variant_get(crs, "$.properties.name", "string")
    declared_epsg = regexp_extract(crs_name, r"([0-9]+)\z", 1).try_cast("int")
    is_default_crs = crs.isNull() | crs_name.rlike(r"(?i)CRS:?84\z")
    reason = first_failed_check(
        not_an_object=col("collection").isNotNull(),
        not_a_feature_collection=col("collection.type") == "FeatureCollection",
        no_coordinate_system=col("epsg").isNotNull(),
    )
    return (
        files.withColumn(
            "collection", parse_json_object(col("body"), _COLLECTION_SCHEMA)
        )
        .withColumn("epsg", when(is_default_crs, WGS84_EPSG).otherwise(declared_epsg))
        .select(
            *files.columns, "epsg", "collection.features", reason.alias("reject_reason")
        )
    )


def layer_rings(layers: DataFrame) -> DataFrame:
    """Explode valid layers into one row per polygon ring, with its ``points`` in order.

    Positions are 1-based, and ring 1 is the exterior ring. Features of other geometry types
    produce no rows but still count toward ``feature_pos``. The ``grid`` column is kept if present.
    """
    features = when(col("reject_reason").isNull(), col("features"))
    geometry_type = col("feature.geometry.type")
    coordinates = col("feature.geometry.coordinates")
    polygons = when(
        geometry_type == "Polygon", array(from_json(coordinates, _POLYGON_SCHEMA))
    ).when(
        geometry_type == "MultiPolygon",
        from_json(coordinates, f"array<{_POLYGON_SCHEMA}>"),
    )
    points = transform(
        "ring", lambda point: struct(get(point, 0).alias("x"), get(point, 1).alias("y"))
    )
    crs_columns = [name for name in ("epsg", "grid") if name in layers.columns]
    feature_offset = (
        col("features_before").cast("int") if "features_before" in layers.columns else 0
    )
    return (
        layers.select("*", posexplode(features).alias("index", "text"))
        .select(
            "layer",
            *crs_columns,
            (feature_offset + col("index") + 1).alias("feature_pos"),
            "text",
        )
        .repartition("layer", "feature_pos")
        .withColumn("feature", from_json("text", _FEATURE_SCHEMA))
        .withColumn(
            "feature_name", from_json("feature.properties", "name string")["name"]
        )
        .select("*", posexplode(polygons).alias("polygon_index", "polygon"))
        .select("*", posexplode("polygon").alias("ring_index", "ring"))
        .select(
            "layer",
            "feature_pos",
            (col("polygon_index") + 1).alias("polygon_pos"),
            (col("ring_index") + 1).alias("ring_pos"),
            "feature_name",
            *crs_columns,
            points.alias("points"),
        )
    )
