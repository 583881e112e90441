"""Run NumPy code in Spark tasks on Arrow batches of bounded size."""

import ctypes
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeflow.llm import ragged

Columns = Mapping[str, object]

# Arrays derived from this much text stay in the processor's cache.
TEXT_SLICE_BYTES = 1 << 19
_ROW_BYTES = 64
# Spark's default is ten times as much, and a batch is held several times on both sides.
BATCH_BYTES = 6_000_000
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def iter_text_slices(
    texts: pa.Array, budget: int = TEXT_SLICE_BYTES
) -> Iterator[slice]:
    """Cut a column into runs of whole texts of about ``budget`` bytes."""
    return ragged.slice_by_budget(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, budget
    )


def unique_column_name() -> str:
    """A column name that no caller's table has."""
    return f"_{uuid4().int}"


def annotate(
    rows: DataFrame,
    measure: Callable[..., Columns],
    schema: str,
    text: Column,
    *more: Column,
) -> DataFrame:
    """Add the columns that ``measure`` computes from slices of ``text`` and ``more``.

    Columns of the same names are replaced, and no other column travels to Python.
    """
    fields = _ddl_to_arrow_schema(schema)

    def measured(*columns: pa.Array) -> pa.Array:
        found = (
            measure(*(column[part] for column in columns))
            for part in iter_text_slices(columns[0])
        )
        results = pa.concat_arrays(
            [_to_record_batch(part, fields).to_struct_array() for part in found]
        )
        _release_unused_memory()
        return results

    _limit_arrow_batch_size(rows)
    # The mark keeps the optimizer from evaluating the function again for a filter on its result.
    result = arrow_udf(measured, schema).asNondeterministic()(text, *more)
    name = unique_column_name()
    added = {field: col(name)[field] for field in fields.names}
    return rows.withColumn(name, result).withColumns(added).drop(name)


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Turn each partition's batches into the columns that ``work`` yields; absent ones are null."""
    fields = _ddl_to_arrow_schema(schema)

    def mapped(batches):
        yield from (_to_record_batch(columns, fields) for columns in work(batches))
        _release_unused_memory()

    _limit_arrow_batch_size(rows)
    mapped.__name__ = work.__name__
    return rows.mapInArrow(mapped, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    work: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
    groups: int | None = None,
) -> DataFrame:
    """Hand ``work`` batches of whole groups of an integer ``key``, and the groups' offsets.

    Many small groups share one call. The caller must bound the size of a group. If the keys
    count ``groups`` groups of like size from 0, saying so deals them out evenly in turn.
    """

    def grouped(batches):
        for batch in _rebatch_by_group(batches, key):
            yield from work(batch, ragged.run_offsets(batch[key].to_numpy()))

    grouped.__name__ = work.__name__
    if groups is None:
        dealt = rows.repartition(key)
    else:
        tasks = min(
            groups, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        dealt = rows.repartitionById(tasks, (col(key) % tasks).cast("int"))
    return map_batches(dealt.sortWithinPartitions(key), grouped, schema)


def _limit_arrow_batch_size(rows: DataFrame) -> None:
    """Limit the size of the session's Arrow batches, unless the user has chosen one."""
    if rows.sparkSession.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        rows.sparkSession.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def _release_unused_memory() -> None:
    """Workers outlive their tasks, and their allocators would keep the most they ever needed."""
    pa.default_memory_pool().release_unused()
    if os.name == "posix" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
        trim(0)


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    held, open_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and keys[0] != open_key):
            yield pa.concat_batches([*held, batch[:cut]])
            held = []
        held.append(batch[cut:])
        open_key = keys[-1]
    if held:
        yield pa.concat_batches(held)


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, fields: pa.Schema) -> pa.RecordBatch:
    absent = pa.nulls(len(next(iter(columns.values()))))
    arrays = [pa.array(columns.get(field.name, absent), field.type) for field in fields]
    return pa.RecordBatch.from_arrays(arrays, schema=fields)
