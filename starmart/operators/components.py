"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from starmart.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` for an undirected graph given as a two-column edge list.

    Each component is labeled with one of its node ids. Nodes that have only self-loops are excluded.

    Each iteration merges every node into the first-ranked node of its neighborhood. The graph shrinks by a
    constant fraction each time, so even a long chain takes O(log n) iterations. Each one is materialized to
    shared storage, so a lost executor costs one task and adaptive execution can split a high-degree node's edges.
    """
    remaining_edges = _normalize_edges(edges.toDF("first", "second"))
    mappings: list[DataFrame] = []
    while not remaining_edges.isEmpty():
        representatives = _choose_representatives(remaining_edges, len(mappings))
        mappings.append(representatives)
        remaining_edges = _normalize_edges(
            _relabel(
                _relabel(remaining_edges, "first", representatives),
                "second",
                representatives,
            )
        )

    labels = mappings.pop() if mappings else remaining_edges.toDF("node", "component")
    for representatives in reversed(mappings):
        labels = _relabel(representatives, "component", labels)
    return labels.select("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        least("first", "second").alias("first"),
        greatest("first", "second").alias("second"),
    ]
    return materialize(
        edges.filter(col("first") != col("second")).select(*endpoints).distinct()
    )


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the first-ranked node of its neighborhood.

    The first iteration ranks by id, which collapses a star centered on its smallest node in one step.
    """

    def rank_node(endpoint_col: str) -> Column:
        rank = xxhash64(endpoint_col, lit(iteration)) if iteration else lit(0)
        return struct(rank.alias("rank"), col(endpoint_col).alias("node"))

    candidates = edges.select(
        explode(array("first", "second")).alias("node"),
        least(rank_node("first"), rank_node("second")).alias("leader"),
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("leader")["node"].alias("component"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = df.join(
        labels.select("node", "component").toDF(column, "_label"), column, "left"
    )
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")
