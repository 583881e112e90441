"""Compacted per-series history in Spark's state store.

Rows are compacted map-side, then again when merged with the stored state. A high-volume series
therefore shuffles only one small record per Arrow batch, and each micro-batch accesses state only
for the series it contains.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import BinaryType

from gaugeflow.schemas import SERIES_KEY_COLUMNS, SERIES_KEY_SCHEMA, build_schema
from gaugeflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Takes each row's series ID and the rows as a non-empty structured array.
# Returns both for the retained rows, sorted by series, with at least one row per series.
CompactFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

_STATE_SCHEMA = build_schema(records=BinaryType())
_PACKED_SCHEMA = build_schema(SERIES_KEY_SCHEMA, _STATE_SCHEMA)


def compact_series_history(stream_df: DataFrame, condense: CompactFn) -> DataFrame:
    """Emit the full compacted history of each series in a micro-batch. Requires update mode.

    Non-key columns of ``stream_df`` must be dates, timestamps or non-null numbers.
    ``condense`` must return the same result for partially compacted or duplicated input.
    State never expires, so a long-running job should use the RocksDB provider.
    """
    keyed_df = stream_df.dropna(subset=SERIES_KEY_COLUMNS).select(
        *SERIES_KEY_COLUMNS, *stream_df.drop(*SERIES_KEY_COLUMNS).columns
    )
    value_schema = to_arrow_schema(keyed_df.drop(*SERIES_KEY_COLUMNS).schema)
    record_dtype = np.dtype(
        [
            (field.name, _to_numpy(pa.array([], field.type)).dtype)
            for field in value_schema
        ]
    )
    merge_fn = partial(_merge_state, condense, record_dtype)
    return (
        keyed_df.mapInArrow(
            partial(_pack_records, condense, record_dtype), _PACKED_SCHEMA
        )
        .groupBy(*SERIES_KEY_COLUMNS)
        .applyInPandasWithState(
            merge_fn,
            _PACKED_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .mapInArrow(partial(_unpack_records, record_dtype), keyed_df.schema)
    )


def _to_numpy(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _pack_records(
    condense: CompactFn, record: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compact each Arrow batch and serialize it to one row of binary ``records`` per series."""
    for batch in filter(len, batches):
        station_ids, variable_ids = (
            _to_numpy(batch[name].dictionary_encode().indices)
            for name in SERIES_KEY_COLUMNS
        )
        composite_keys = station_ids.astype(np.int64) << 32 | variable_ids
        _, first_indices, series_ids = np.unique(
            composite_keys, return_index=True, return_inverse=True
        )
        records = np.empty(len(batch), record)
        for name in record.names:
            records[name] = _to_numpy(batch[name])
        series_ids, records = condense(series_ids, records)
        packed = [
            group.tobytes()
            for group in np.split(records, np.flatnonzero(np.diff(series_ids)) + 1)
        ]
        yield batch.select(SERIES_KEY_COLUMNS).take(first_indices).append_column(
            "records", pa.array(packed)
        )


def _merge_state(
    condense: CompactFn,
    record: np.dtype,
    key: tuple,
    arrivals: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    (packed,) = state.getOption or (b"",)
    for pdf in arrivals:
        records = np.frombuffer(b"".join([packed, *pdf["records"]]), record)
        packed = condense(np.zeros(len(records), np.int64), records)[1].tobytes()
    state.update((packed,))
    yield pd.DataFrame([(*key, packed)], columns=_PACKED_SCHEMA.names)


def _unpack_records(
    record: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        packed = batch["records"].to_pylist()
        records = np.frombuffer(b"".join(packed), record)
        record_counts = [len(payload) // record.itemsize for payload in packed]
        output_batch = batch.select(SERIES_KEY_COLUMNS).take(
            np.repeat(np.arange(len(batch)), record_counts)
        )
        for name in record.names:
            output_batch = output_batch.append_column(
                name, pa.array(records[name].copy())
            )
        yield output_batch
