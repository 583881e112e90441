"""Parse station records from the service's XML inventory pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, posexplode, when

from gaugeflow.functions.markup import extract_xml_field, extract_xml_records
from gaugeflow.functions.text import (
    first_failed_check,
    is_blank,
    strip,
    to_number,
    map_lookup,
)
from gaugeflow.operators.stations import has_valid_coordinates
from gaugeflow.schemas import STATIONS_SCHEMA
from gaugeflow.vocabulary import (
    ACTIVE_INVENTORY,
    FULL_INVENTORY,
    RAIN_GAUGE,
    RIVER_GAUGE,
    TELEMETRIC,
)

# Column name to XML tag mappings for the full and active inventories.
FULL_TAGS = {
    "station_code": "Codigo",
    "name": "Nome",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "type_code": "TipoEstacao",
    "telemetric_flag": "TipoEstacaoTelemetrica",
    "state": "nmEstado",
    "municipality": "nmMunicipio",
    "basin": "BaciaCodigo",
    "subbasin": "SubBaciaCodigo",
    "river": "RioNome",
    "responsible": "ResponsavelSigla",
}
ACTIVE_TAGS = {
    "station_code": "CodEstacao",
    "name": "NomeEstacao",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "municipality": "Municipio-UF",
    "basin": "Bacia",
    "subbasin": "SubBacia",
    "river": "NomeRio",
    "responsible": "Responsavel",
}

# Maps the full inventory's type codes to station types.
TYPE_CODES = {"1": RIVER_GAUGE, "2": RAIN_GAUGE}

_PAGE_KEY = ["inventory_kind", "fetched_at", "reply_id"]


def parse_inventory(pages: DataFrame) -> DataFrame:
    """Parse station records from both full and active inventory pages."""
    return parse_full_inventory(pages).unionByName(parse_active_inventory(pages))


def parse_full_inventory(pages: DataFrame) -> DataFrame:
    """Parse each complete record of the full inventory, setting ``reject_reason`` if invalid.

    The telemetric flag takes precedence over the type code. A missing type code defaults to rain
    gauge, and a missing coordinate defaults to 0.
    """
    station_type = (
        when(col("telemetric_flag") == "1", TELEMETRIC)
        .when(col("type_code").isNull(), RAIN_GAUGE)
        .otherwise(map_lookup(TYPE_CODES, "type_code"))
    )
    records = _extract_raw_fields(pages, FULL_INVENTORY, FULL_TAGS).withColumns(
        {
            "latitude": to_number(coalesce("latitude", lit("0"))),
            "longitude": to_number(coalesce("longitude", lit("0"))),
            "station_type": station_type,
        }
    )
    reason = first_failed_check(
        blank_code=~is_blank("station_code"),
        unknown_type=col("station_type").isNotNull(),
        bad_coordinates=has_valid_coordinates(),
    )
    return _validate_and_deduplicate(records, reason)


def parse_active_inventory(pages: DataFrame) -> DataFrame:
    """Parse each complete record of the active inventory, setting ``reject_reason`` if invalid."""
    records = (
        _extract_raw_fields(pages, ACTIVE_INVENTORY, ACTIVE_TAGS)
        .withColumn("is_located", ~is_blank("latitude") & ~is_blank("longitude"))
        .withColumns(
            {
                "name": strip("name"),
                "latitude": to_number(col("latitude")),
                "longitude": to_number(col("longitude")),
                "station_type": lit(TELEMETRIC),
                "state": lit(None).cast("string"),
            }
        )
    )
    reason = first_failed_check(
        blank_code=~is_blank("station_code"),
        no_coordinates=col("is_located"),
        bad_coordinates=has_valid_coordinates(),
    )
    return _validate_and_deduplicate(records, reason)


def _extract_raw_fields(pages: DataFrame, kind: str, tags: dict[str, str]) -> DataFrame:
    fields = [
        extract_xml_field("record", tag).alias(name) for name, tag in tags.items()
    ]
    return (
        pages.filter(col("inventory_kind") == kind)
        .select(
            *_PAGE_KEY,
            posexplode(extract_xml_records("payload", "Table")).alias("index", "record")
        )
        .select(*_PAGE_KEY, (col("index") + 1).alias("record_pos"), *fields)
        .withColumns(
            {"station_code": strip("station_code"), "name": coalesce("name", lit(""))}
        )
    )


def _validate_and_deduplicate(records: DataFrame, reason: Column) -> DataFrame:
    """Add ``reject_reason`` and drop rows from duplicate pages.

    Deduplication runs after parsing because the parsed rows are much smaller than the raw XML.
    """
    columns = [
        *_PAGE_KEY,
        "record_pos",
        *STATIONS_SCHEMA.names,
        reason.alias("reject_reason"),
    ]
    return records.select(*columns).distinct()
