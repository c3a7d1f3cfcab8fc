"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from stumpline.operators.joins import lookup
from stumpline.sources.workspace import materialised


def distinct_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return distinct undirected edges as ``a < b``, excluding self-loops and null endpoints."""
    return (
        df.filter(col(src_col) != col(dst_col))
        .select(
            least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias("b")
        )
        .distinct()
    )


def bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Return every edge ``(a, b)`` in both directions, as ``(node, neighbour)``."""
    directions = (
        struct(col(node).alias("node"), col(neighbour).alias("neighbour"))
        for node, neighbour in (("a", "b"), ("b", "a"))
    )
    return edges.select(inline(array(*directions)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with its ``component``, a representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each node is merged into the node with the lowest hash within two hops, which
    shrinks any graph by a constant factor on average. Even a long chain therefore converges in a
    logarithmic number of iterations, and a high-degree node's neighbours are never collected in a
    single task.
    """
    levels = []
    while True:
        leaders = materialised(_choose_leaders(edges, seed=len(levels)))
        levels.append(leaders)
        observation = Observation()
        edges = materialised(
            _contract_edges(edges, leaders).observe(
                observation, count("*").alias("edges")
            )
        )
        if observation.get["edges"] == 0:
            break

    labels = levels.pop()
    for level in reversed(levels):
        joined = lookup(level, labels.toDF("leader", "last_leader"), ["leader"])
        labels = joined.select(
            "node", coalesce("last_leader", "leader").alias("leader")
        )
    return labels.withColumnRenamed("leader", "component")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    node_hash, neighbour_hash, leader_hash = (
        xxhash64(lit(seed), name) for name in ("node", "neighbour", "leader")
    )
    min_hash_leader = min_by("leader", leader_hash).alias("leader")
    adjacency = bidirectional_edges(edges)
    min_hash_endpoint = when(neighbour_hash < node_hash, col("neighbour")).otherwise(
        col("node")
    )
    one_hop_leaders = (
        adjacency.withColumn("leader", min_hash_endpoint)
        .groupBy("neighbour")
        .agg(min_hash_leader)
    )
    return (
        lookup(adjacency, one_hop_leaders, ["neighbour"])
        .groupBy("node")
        .agg(min_hash_leader)
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup(edges, leaders.toDF(endpoint, f"leader_{endpoint}"), [endpoint])
    return distinct_edges(edges, "leader_a", "leader_b")
