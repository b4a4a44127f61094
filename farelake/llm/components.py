"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from farelake.llm.shuffles import aggregate_for_skew_join
from farelake.operators.scaling import choose_join_strategy
from farelake.sources.scratch import stage


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its connected component.

    ``raw_edges`` has the columns ``node`` and ``other``, both of the same orderable type. Edge direction, duplicates,
    self-loops and nulls are ignored. The number of iterations is roughly logarithmic in the longest path.
    Neighbours are only aggregated or joined, never collected into a list, so high-degree nodes are safe.
    Each iteration is checkpointed to shared storage.
    """
    edges = _checkpoint_canonical_edges(raw_edges)
    strategy = None
    while True:
        symmetric_edges = edges.unionByName(
            edges.select(col("other").alias("node"), col("node").alias("other"))
        )
        nodes = stage(
            symmetric_edges.groupBy("node").agg(
                F.min("other").alias("least"), count("*").alias("degree")
            )
        )
        if nodes.filter((col("least") < col("node")) & (col("degree") > 1)).isEmpty():
            return edges.withColumnRenamed("other", "root")
        # Iterations never add nodes, so the first size measurement is an upper bound for every per-node table.
        strategy = strategy or choose_join_strategy(nodes)
        edges = _checkpoint_canonical_edges(
            _small_star(_large_star(edges, nodes.hint(strategy)), strategy)
        )


def _checkpoint_canonical_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and nulls, orient edges from larger node to smaller, then deduplicate and checkpoint."""
    valid_edges = edges.filter(col("node") != col("other"))
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return stage(valid_edges.select(*endpoints).distinct())


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbourhood_min = nodes.select(
        col("node").alias("other"), least("node", "least").alias("lowest")
    )
    return edges.join(neighbourhood_min, "other").select(
        "node", col("lowest").alias("other")
    )


def _small_star(edges: DataFrame, strategy: str) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = edges.join(
        aggregate_for_skew_join(edges, ["node"], F.min("other").alias("least")).hint(
            strategy
        ),
        "node",
    )
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    return joined.select(source_node.alias("node"), col("least").alias("other"))
