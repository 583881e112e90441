"""Connected components by randomized contraction.

See Bögeholz, Brand and Todor, *In-database connected component analysis* (2020). Each iteration
merges every node into its leader: the node with the lowest hash among itself and its neighbours.
This shrinks the graph by a constant factor, so even a long chain needs only O(log n) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from gaugeflow.operators.joins import lookup_join
from gaugeflow.sources.scratch import materialize

# Keep this low: each salt replicates the node table, which is about as large as the edge table.
_NUM_SALTS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``node`` of the undirected edges ``a``-``b``."""
    edges = materialize(edges.select("a", "b"))
    labels = edges.select(col("a").alias("node"), col("b").alias("component")).limit(0)
    leader_history = []
    while not edges.isEmpty():
        leaders = materialize(_elect_leaders(edges, seed=len(leader_history)))
        leader_history.append(leaders)
        edges = materialize(_contract_edges(edges, leaders))
    for leaders in reversed(leader_history):
        leader_labels = labels.withColumnRenamed("node", "leader")
        joined = lookup_join(
            leaders,
            leader_labels,
            ["leader"],
            "left",
            spread_by=["node"],
            salts=_NUM_SALTS,
        )
        labels = materialize(
            joined.select("node", coalesce("component", "leader").alias("component"))
        )
    return labels


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    hash_a, hash_b = (xxhash64(lit(seed), endpoint) for endpoint in "ab")
    min_hash_node = when(hash_a < hash_b, col("a")).otherwise(col("b"))
    return (
        edges.withColumn("node", explode(array("a", "b")))
        .groupBy("node")
        .agg(min_by(min_hash_node, least(hash_a, hash_b)).alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in "ab":
        renamed = leaders.toDF(endpoint, f"{endpoint}_leader")
        edges = lookup_join(
            edges, renamed, [endpoint], spread_by=["a", "b"], salts=_NUM_SALTS
        )
    leader_cols = ["a_leader", "b_leader"]
    contracted = edges.select(
        least(*leader_cols).alias("a"), greatest(*leader_cols).alias("b")
    )
    return contracted.filter(col("a") != col("b")).distinct()
