"""Conversions between source strings and typed values. Unparseable strings become null."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    create_map,
    lit,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    substring,
    try_element_at,
    when,
)

WHITE_SPACE = " \t\r\n"

_DIGITS_PATTERN = "[0-9]++(?:_[0-9]++)*+"
_DECIMAL_PATTERN = rf"(?:{_DIGITS_PATTERN}(?:[.,](?:{_DIGITS_PATTERN})?)?|[.,]{_DIGITS_PATTERN})(?:e[+-]?{_DIGITS_PATTERN})?"
_NUMBER_PATTERN = f"(?i)[+-]?(?:{_DECIMAL_PATTERN}|inf|infinity)"
_NAN_PATTERN = "(?i)[+-]?nan"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?"


def strip(text: Column | str) -> Column:
    """Remove spaces, tabs and line breaks from both ends; ``trim`` only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null or empty."""
    return coalesce(text, lit("")) == ""


def to_number(text: Column) -> Column:
    """Parse a number with a decimal point or comma, such as ``12,5``, ``1e3``, ``1_0`` or ``nan``.

    The format is validated first because a plain cast also accepts ``1d`` and ``0x1p3``.
    """
    number = replace(replace(text, lit(","), lit(".")), lit("_")).try_cast("double")
    return when(_matches_pattern(text, _NUMBER_PATTERN), number).when(
        _matches_pattern(text, _NAN_PATTERN), math.nan
    )


def to_timestamp(text: Column) -> Column:
    """Parse an ISO date with an optional time of day and no time zone.

    The format is validated first because a plain cast accepts a bare year and drops zone offsets.
    """
    return when(
        _matches_pattern(text, f"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN})?"), text
    ).try_cast("timestamp_ntz")


def parse_leading_date(text: Column) -> Column:
    """Parse the first ten characters as an ISO date."""
    prefix = substring(text, 1, 10)
    return when(prefix.rlike(_DATE_PATTERN), prefix.try_cast("date"))


def plain_decimal(number: Column) -> Column:
    """Format a double below ten million without scientific notation: ``-24.0``, ``0.00015``."""
    text = number.cast("string")
    exponent = regexp_extract(text, "E-([0-9]+)", 1).try_cast("int")
    digits = regexp_replace(text, r"^-|\.0E.*|\.|E.*", "")
    prefix = when(number < 0, "-0.").otherwise("0.")
    return coalesce(concat(prefix, repeat(lit("0"), exponent - 1), digits), text)


def map_lookup(mapping: Mapping[str, str], key: Column | str) -> Column:
    """Look up a column's value in a constant mapping; null for unknown keys."""
    entries = [lit(item) for pair in mapping.items() for item in pair]
    return try_element_at(create_map(*entries), key)


def first_failed_check(**checks: Column) -> Column:
    """Return the name of the first check that is false or null; null if all checks pass."""
    return coalesce(
        *[when(~check.eqNullSafe(True), name) for name, check in checks.items()]
    )


def _matches_pattern(text: Column, pattern: str) -> Column:
    """Check for a full match, ignoring surrounding whitespace as casts do."""
    return text.rlike(rf"\A[ \t\r\n]*+{pattern}[ \t\r\n]*+\z")
