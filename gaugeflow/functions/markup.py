"""Extract records and fields from XML and JSON strings.

The service's responses are often truncated or use undeclared namespace prefixes, so an XML parser
would reject pages that still contain valid records. Records are flat, so regexes are sufficient.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_extract_all,
    schema_of_variant,
    size,
    try_element_at,
    when,
    xxhash64,
)

# Matches a field's text content. Self-closing and multi-line fields never match.
FIELD_TEXT_PATTERN = r"[^<\n]*+"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def extract_xml_records(payload: Column | str, element: str) -> Column:
    """Extract the contents of every complete DataSet row named ``element``, in document order."""
    start_tag = f'<{element} diffgr:id="{element}[0-9]+" msdata:rowOrder="[0-9]+">'
    return regexp_extract_all(payload, lit(f"(?s){start_tag}(.*?)</{element}>"), 1)


def has_xml_field(record: Column, tag: str) -> Column:
    """Check whether a record has the field, even if its text is empty."""
    return record.rlike(f"<{tag}>{FIELD_TEXT_PATTERN}</{tag}>")


def extract_xml_field(record: Column | str, tag: str) -> Column:
    """Extract the raw text of a field's last occurrence; null if the field is missing."""
    matches = regexp_extract_all(
        record, lit(f"<{tag}>({FIELD_TEXT_PATTERN})</{tag}>"), 1
    )
    return try_element_at(matches, lit(-1))


def parse_json_object(body: Column, fields_ddl: str) -> Column:
    """Parse exactly one JSON object into a struct of ``fields_ddl``; any other input gives null.

    Spark stops parsing after the first value and so accepts trailing garbage. To detect it, the
    input is wrapped in an array whose second and last element must hold the input's checksum.
    """
    checksum = xxhash64(body)
    wrapped = concat(
        lit("["), body, lit(',{"_seal":'), checksum.cast("string"), lit("}]")
    )
    parsed = from_json(
        wrapped, f"array<struct<{fields_ddl}, _seal bigint>>", _STRICT_JSON_OPTIONS
    )
    valid = F.filter(
        array(parsed), lambda arr: (size(arr) == 2) & (arr[1]["_seal"] == checksum)
    )
    return get(get(valid, 0), 0)


def json_string(value: Column) -> Column:
    """Cast a variant holding a JSON string to a string; null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def variant_to_integer(value: Column) -> Column:
    """Cast a variant holding a JSON integer to a long; null for any other type."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def variant_to_array(value: Column) -> Column:
    """Cast a variant holding a JSON array to an array of variants; null for any other type."""
    return value.try_cast("array<variant>")
