"""Explicit schemas and key column lists.

Schemas are never inferred: inference would parse the code ``00047008`` as a number and does not
work on an empty table.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(base_fields + [StructField(*field) for field in fields.items()])


SERIES_KEY_SCHEMA = build_schema(station_code=TEXT, variable=TEXT)
SERIES_KEY_COLUMNS = SERIES_KEY_SCHEMA.names
READING_KEY_COLUMNS = [*SERIES_KEY_COLUMNS, "datetime"]
DATE_RANGE_COLUMNS = ["start_date", "end_date"]
POSITION_COLUMNS = ["latitude", "longitude"]

STATIONS_SCHEMA = build_schema(
    station_code=TEXT,
    name=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    station_type=TEXT,
    state=TEXT,
    municipality=TEXT,
    basin=TEXT,
    subbasin=TEXT,
    river=TEXT,
    responsible=TEXT,
)
STATION_ATTRIBUTES = STATIONS_SCHEMA.names[1:]

SNAPSHOTS_SCHEMA = build_schema(
    build_schema(record_id=LONG, inventory_kind=TEXT, fetched_at=TIMESTAMP),
    STATIONS_SCHEMA,
)

INVENTORY_REPLIES_SCHEMA = build_schema(
    reply_id=LONG, inventory_kind=TEXT, fetched_at=TIMESTAMP, payload=TEXT
)

OBSERVATIONS_SCHEMA = build_schema(SERIES_KEY_SCHEMA, datetime=TIMESTAMP, value=DOUBLE)

POOL_SCHEMA = build_schema(
    build_schema(seq=LONG), OBSERVATIONS_SCHEMA, fetched_at=TIMESTAMP
)

FETCH_LOG_SCHEMA = build_schema(
    build_schema(seq=LONG),
    SERIES_KEY_SCHEMA,
    start_date=DATE,
    end_date=DATE,
    result=TEXT,
    data_start=DATE,
    data_end=DATE,
    checked_at=TIMESTAMP,
)

SERIES_REPLIES_SCHEMA = build_schema(
    build_schema(seq=LONG),
    SERIES_KEY_SCHEMA,
    method=TEXT,
    start_date=DATE,
    end_date=DATE,
    fetched_at=TIMESTAMP,
    payload=TEXT,
    error=TEXT,
)

SERIES_STATE_SCHEMA = build_schema(
    SERIES_KEY_SCHEMA,
    status=TEXT,
    consecutive_errors=LONG,
    known_data_start=DATE,
    known_data_end=DATE,
    last_checked=TIMESTAMP,
)
STATE_FIELDS = SERIES_STATE_SCHEMA.names[len(SERIES_KEY_COLUMNS) :]

CHECKED_RANGES_SCHEMA = build_schema(
    SERIES_KEY_SCHEMA, kind=TEXT, start_date=DATE, end_date=DATE
)

STATE_FILES_SCHEMA = build_schema(file_path=TEXT, body=TEXT)

CACHED_READINGS_SCHEMA = build_schema(
    file_path=TEXT, station_code=TEXT, datetime=TIMESTAMP, value=DOUBLE
)

REQUESTS_SCHEMA = build_schema(
    request_id=LONG,
    experiment=TEXT,
    request_name=TEXT,
    start_date=DATE,
    end_date=DATE,
    is_live=BOOLEAN,
    variable=TEXT,
    station_type=TEXT,
    selection=build_schema(
        kind=TEXT,
        codes=ArrayType(TEXT),
        south=DOUBLE,
        north=DOUBLE,
        west=DOUBLE,
        east=DOUBLE,
        region=TEXT,
        layer=TEXT,
    ),
)

RING_TYPE = ArrayType(build_schema(x=DOUBLE, y=DOUBLE))

REGION_OUTLINES_SCHEMA = build_schema(
    outline_id=LONG, acronym=TEXT, rings=ArrayType(RING_TYPE)
)

LAYER_FILES_SCHEMA = build_schema(layer=TEXT, body=TEXT)

# A layer file split into pages. ``digest`` is the SHA-256 of the whole file.
LAYER_PAGES_SCHEMA = build_schema(LAYER_FILES_SCHEMA, features_before=LONG, digest=TEXT)

# A layer's custom coordinate reference system; see ``functions.grids``.
GRID_SCHEMA = build_schema(
    method=TEXT,
    semi_major_m=DOUBLE,
    inverse_flattening=DOUBLE,
    shift_x=DOUBLE,
    shift_y=DOUBLE,
    shift_z=DOUBLE,
    origin_latitude=DOUBLE,
    origin_longitude=DOUBLE,
    scale_factor=DOUBLE,
    false_easting=DOUBLE,
    false_northing=DOUBLE,
    unit_m=DOUBLE,
)

SURVEY_LAYERS_SCHEMA = build_schema(LAYER_FILES_SCHEMA, grid=GRID_SCHEMA)
