"""Validate the response of a user-supplied function and convert it to an Arrow table of readings.

Timestamps and values must already be typed: there is no string formatting, parsing or guessing. A
response is accepted or rejected as a whole, because silently dropping a reading would still leave
its day marked as checked.
"""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, time
from decimal import Decimal
from itertools import batched
from numbers import Real
from zoneinfo import ZoneInfo

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from gaugeflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

READINGS_ARROW_SCHEMA = pa.schema(
    {"datetime": pa.timestamp("us"), "value": pa.float64()}
)
_PAIRS_PER_BATCH = 10_000


def to_readings_table(response: object, timezone: str | None = None) -> pa.Table:
    """Convert a response to ``READINGS_ARROW_SCHEMA``, keeping each timestamp's last non-null value.

    Accepts an iterable of (timestamp, value) pairs, a mapping or pandas Series keyed by timestamp,
    or a pandas, Polars or Arrow table with ``datetime`` and ``value`` columns. Timestamps may be
    dates or datetimes; timezone-aware ones are converted to naive local time in ``timezone``. NaN
    is not treated as null.

    Raises ``TypeError`` or ``ValueError`` for an unsupported response, a missing timestamp, or a
    timezone-aware timestamp when no ``timezone`` is given.
    """
    if isinstance(response, pd.DataFrame):
        table = _table_from_columns(
            pa.array(response["datetime"]),
            _to_array_preserving_nans(response["value"]),
            timezone,
        )
    elif isinstance(response, pd.Series):
        table = _table_from_columns(
            pa.array(response.index), _to_array_preserving_nans(response), timezone
        )
    elif hasattr(response, "__arrow_c_stream__"):
        table = _table_from_columns(
            *pa.table(response).select(READINGS_ARROW_SCHEMA.names), timezone
        )
    elif isinstance(response, Iterable) and not isinstance(response, str | bytes):
        table = _table_from_pairs(
            response.items() if isinstance(response, Mapping) else response, timezone
        )
    else:
        raise TypeError(f"An answer cannot be of type {type(response).__name__}")
    if table["datetime"].null_count:
        raise ValueError("A reading has no time")
    by_timestamp = table.drop_null().group_by("datetime", use_threads=False)
    deduplicated = by_timestamp.aggregate([("value", "last")])
    return pa.table(
        [deduplicated["datetime"], deduplicated["value_last"]],
        schema=READINGS_ARROW_SCHEMA,
    )


def _to_array_preserving_nans(values: pd.Series) -> pa.Array:
    return pa.array(values, from_pandas=False)


def _table_from_columns(
    timestamps: pa.Array, values: pa.Array, timezone: str | None
) -> pa.Table:
    if not len(timestamps):
        return READINGS_ARROW_SCHEMA.empty_table()
    if not pa.types.is_timestamp(timestamps.type) and not pa.types.is_date(
        timestamps.type
    ):
        raise TypeError(f"Times cannot be of type {timestamps.type}")
    type_checks = (
        pa.types.is_floating,
        pa.types.is_integer,
        pa.types.is_decimal,
        pa.types.is_null,
    )
    if not any(check(values.type) for check in type_checks):
        raise TypeError(f"Values cannot be of type {values.type}")
    if getattr(timestamps.type, "tz", None):
        timestamps = pc.local_timestamp(
            timestamps.cast(pa.timestamp("us", _clock(timezone).key))
        )
    return pa.table([timestamps, values], READINGS_ARROW_SCHEMA.names).cast(
        READINGS_ARROW_SCHEMA
    )


def _table_from_pairs(pairs: Iterable, timezone: str | None) -> pa.Table:
    typed_pairs = (
        (_to_naive_datetime(timestamp, timezone), _to_float(value))
        for timestamp, value in pairs
    )
    column_batches = (
        list(zip(*batch)) for batch in batched(typed_pairs, _PAIRS_PER_BATCH)
    )
    return pa.Table.from_batches(
        [pa.record_batch(columns, READINGS_ARROW_SCHEMA) for columns in column_batches],
        READINGS_ARROW_SCHEMA,
    )


def _to_naive_datetime(timestamp: object, timezone: str | None) -> datetime:
    if isinstance(timestamp, np.datetime64):
        timestamp = timestamp.astype("datetime64[us]").item()
    if timestamp is pd.NaT or not isinstance(timestamp, date):
        raise TypeError(f"{timestamp!r} is not a time")
    if not isinstance(timestamp, datetime):
        return datetime.combine(timestamp, time())
    return (
        timestamp
        if timestamp.tzinfo is None
        else timestamp.astimezone(_clock(timezone)).replace(tzinfo=None)
    )


def _to_float(value: object) -> float | None:
    if value is None or value is pd.NA:
        return None
    if isinstance(value, bool) or not isinstance(value, Real | Decimal):
        raise TypeError(f"{value!r} is not a number")
    return float(value)


def _clock(timezone: str | None) -> ZoneInfo:
    if timezone is None:
        raise ValueError(
            "A time has a zone, but the provider was not told that of the stations"
        )
    return ZoneInfo(timezone)
