"""Connected components of linked ids, each labelled with its smallest id."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from gaugeflow.llm.batches import Columns, map_batches
from gaugeflow.llm.staging import Staging, materialize_table
from gaugeflow.operators.components import connected_components
from gaugeflow.operators.joins import lookup_join

LINKS_PER_TASK = 500_000


def find_connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return the ``component_id`` of each ``member`` connected to a smaller id by ``a``-``b`` links.

    Each task first contracts its own links to star graphs. If at most ``links_per_task`` remain, a
    single task merges the stars; otherwise the distributed algorithm is used.
    """

    def contract_partition(batches):
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > links_per_task:
                yield _contract_batches_to_stars(buffer)
                buffer = []
        if buffer:
            yield _contract_batches_to_stars(buffer)

    with Staging() as staging:
        contracted = staging.table(
            map_batches(links.select("a", "b"), contract_partition, "a long, b long")
        )
        if contracted.count() <= links_per_task:
            components = map_batches(
                contracted.coalesce(1), contract_partition, "a long, b long"
            )
        else:
            labels = connected_components(contracted)
            min_ids = labels.groupBy("component").agg(F.min("node").alias("smallest"))
            joined = lookup_join(
                labels, min_ids, ["component"], spread_by=["node"], salts=4
            )
            components = joined.filter(col("node") != col("smallest")).select(
                "node", "smallest"
            )
        return materialize_table(components.toDF("member", "component_id"))


def with_component_id(df: DataFrame, components: DataFrame, key: str) -> DataFrame:
    """Add ``component_id`` from ``components``, defaulting to the row's own ``key``."""
    joined = df.join(components.withColumnRenamed("member", key), key, "left")
    return joined.withColumn("component_id", coalesce("component_id", key))


def contract_to_stars(a: np.ndarray, b: np.ndarray) -> Columns:
    """Return one link from each non-root id ``a`` to the smallest id ``b`` in its component."""
    ids, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    left = endpoints[: len(a)]
    right = endpoints[len(a) :]
    parent = np.arange(len(ids))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    is_leaf = parent != np.arange(len(ids))
    return {"a": ids[is_leaf], "b": ids[parent[is_leaf]]}


def _contract_batches_to_stars(batches: list[pa.RecordBatch]) -> Columns:
    links = pa.concat_batches(batches)
    return contract_to_stars(links["a"].to_numpy(), links["b"].to_numpy())
