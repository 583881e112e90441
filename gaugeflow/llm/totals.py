"""Sum arrays element-wise across a DataFrame, collecting only the result to the driver."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.batches import Columns, map_batches, map_groups

Measure = Callable[[pa.RecordBatch], np.ndarray]

_CELLS_SCHEMA = "cell long, value double"


def total(df: DataFrame, measure_fn: Measure, shape: tuple[int, ...]) -> np.ndarray:
    """Sum the arrays that ``measure_fn`` returns for each batch of ``df``; zeros if it is empty.

    Each task pre-aggregates its own batches, then a shuffle sums the partial results by cell.
    """

    def sum_partition(batches):
        yield _to_sparse_cells(
            sum(map(measure_fn, filter(len, batches)), np.zeros(shape))
        )

    return _sum_cells(map_batches(df, sum_partition, _CELLS_SCHEMA), shape)


def sum_over_shards(
    df: DataFrame, num_shards: int, measure_fn: Measure, shape: tuple[int, ...]
) -> np.ndarray:
    """Like `total`, but call ``measure_fn`` per whole ``shard``. Callers must bound shard size."""

    def measure_shards(batch, offsets):
        return (
            _to_sparse_cells(measure_fn(batch[start:stop]))
            for start, stop in pairwise(offsets)
        )

    return _sum_cells(
        map_groups(df, "shard", measure_shards, _CELLS_SCHEMA, num_shards), shape
    )


def _to_sparse_cells(array: np.ndarray) -> Columns:
    indices = np.flatnonzero(array)
    return {"cell": indices, "value": array.ravel()[indices].astype(float)}


def _sum_cells(cells_df: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    sums = cells_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(shape)
    result.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return result
