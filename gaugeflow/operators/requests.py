"""Validate and summarize collection requests."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from gaugeflow.functions.text import first_failed_check, is_blank, plain_decimal, strip
from gaugeflow.operators.geography import Geography
from gaugeflow.operators.intervals import range_envelope_aggregates
from gaugeflow.vocabulary import (
    ACTIVE_INVENTORY,
    EXPERIMENT_NAME_PATTERN,
    FULL_INVENTORY,
    RAIN,
    STATION_TYPES,
    TELEMETRIC,
    VARIABLES,
    WHOLE_COUNTRY,
)

CODES = "codes"
AREA = "area"
REGION = "region"
GEOMETRY = "geometry"

# The spatial axis of every store: a set of stations rather than a raster.
GRID = "point:stations"


def check_requests(requests: DataFrame, geography: Geography, today: date) -> DataFrame:
    """Resolve defaults and live end dates, and set ``reject_reason`` on invalid requests.

    Requests that reference a layer also get the ``layer_digest`` of its content.
    """
    regions = geography.outlines.select(col("acronym").alias("known_region")).distinct()
    layers = geography.layer_digests().toDF("known_layer", "layer_digest")
    resolved = requests.withColumns(
        {
            "variable": coalesce("variable", lit(RAIN)),
            "end_date": when(col("is_live"), lit(today)).otherwise(col("end_date")),
        }
    )
    region = col("selection.region")
    station_type = col("station_type")
    reason = first_failed_check(
        bad_experiment=col("experiment").rlike(rf"\A{EXPERIMENT_NAME_PATTERN}\z"),
        bad_variable=col("variable").isin(*VARIABLES),
        bad_type=station_type.isNull() | station_type.isin(*STATION_TYPES),
        bad_dates=col("end_date").between(col("start_date"), lit(today)),
        bad_codes=~has_selection_kind(CODES) | _has_valid_codes(),
        bad_area=~has_selection_kind(AREA) | _has_valid_area(),
        bad_region=~has_selection_kind(REGION)
        | (region == WHOLE_COUNTRY)
        | isnotnull("known_region"),
        bad_layer=~has_selection_kind(GEOMETRY) | isnotnull("known_layer"),
        bad_kind=isnull("selection")
        | has_selection_kind(CODES, AREA, REGION, GEOMETRY),
    )
    return (
        resolved.join(regions, region == col("known_region"), "left")
        .join(layers, col("selection.layer") == col("known_layer"), "left")
        .select(*requests.columns, "layer_digest", reason.alias("reject_reason"))
    )


def has_selection_kind(*kinds: str) -> Column:
    """Return whether a request's selection kind is one of ``kinds``. The result is never null."""
    return coalesce(col("selection.kind").isin(*kinds), lit(False))


def listed_codes() -> Column:
    """Return the trimmed station codes listed in a request."""
    return transform("selection.codes", strip)


def required_inventory_kind() -> Column:
    """Return the inventory kind a request needs. Only live telemetry uses the active inventory."""
    is_live_telemetry = col("is_live") & (col("station_type") == TELEMETRIC)
    return when(is_live_telemetry, ACTIVE_INVENTORY).otherwise(FULL_INVENTORY)


def selector_labels() -> Column:
    """Return an array of labels describing a validated request's selection."""
    sides = ("south", "north", "west", "east")
    bbox = concat_ws(",", *[plain_decimal(col(f"selection.{side}")) for side in sides])
    label = (
        when(has_selection_kind(REGION), concat(lit("region:"), "selection.region"))
        .when(has_selection_kind(AREA), concat(lit("area:"), bbox))
        .when(has_selection_kind(GEOMETRY), concat(lit("geometry:"), "layer_digest"))
        .otherwise("all")
    )
    return when(has_selection_kind(CODES), listed_codes()).otherwise(array(label))


def summarize_experiment_coverage(valid_requests: DataFrame) -> DataFrame:
    """Summarize each experiment's requested date range, variables and station selectors."""
    return (
        valid_requests.withColumn("selector", explode(selector_labels()))
        .groupBy("experiment")
        .agg(
            *range_envelope_aggregates(),
            sort_array(collect_set("variable")).alias("variables"),
            sort_array(collect_set("selector")).alias("selectors"),
        )
        .withColumn("grid", lit(GRID))
    )


def _has_valid_codes() -> Column:
    codes = listed_codes()
    all_unique = size(array_distinct(codes)) == size(codes)
    return (size(codes) > 0) & ~exists(codes, is_blank) & all_unique


def _has_valid_area() -> Column:
    def is_valid_range(lower_field: str, upper_field: str, limit: int) -> Column:
        lower = col(f"selection.{lower_field}")
        upper = col(f"selection.{upper_field}")
        return (lower >= -limit) & (lower < upper) & (upper <= limit)

    return is_valid_range("south", "north", 90) & is_valid_range("west", "east", 180)
