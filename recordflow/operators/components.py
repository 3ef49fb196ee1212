"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    stack,
    when,
    xxhash64,
)

from recordflow.operators.joins import lookup_join, join_lookups
from recordflow.workspace import materialize, materialize_if_nonempty


def with_connected_components(
    nodes: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add a ``component`` column identifying each node's connected component.

    ``edges`` has two columns of 64-bit node IDs. A component's ID is the ID of one of its nodes.

    Each iteration merges every node into the node with the lowest random priority within two hops
    (local contraction; Lacki, Mirrokni and Wlodarczyk, 2018). The graph shrinks by a constant
    factor each time and completed components drop out, so even long paths converge quickly.
    High-degree nodes are handled by aggregation, so no task ever collects a node's neighbours.
    """
    label_history: list[DataFrame] = []
    edges = _materialize_edges(edges.toDF("a", "b"))
    while edges is not None:
        labels = materialize(
            _merge_targets(edges, seed=len(label_history)), "merge-targets"
        )
        label_history.append(labels)
        relabelled = join_lookups(
            edges, {side: labels.toDF(side, f"new_{side}") for side in "ab"}
        )
        edges = _materialize_edges(relabelled.select("new_a", "new_b").toDF("a", "b"))

    # Resolve labels backwards from the last (smallest) table so each one is joined only once.
    components = None
    for labels in reversed(
        [nodes.withColumn("component", col(node_col)), *label_history]
    ):
        if components is not None:
            labels = lookup_join(
                labels, components.toDF("component", "_merged"), "component"
            )
            labels = labels.withColumn("component", coalesce("_merged", "component"))
        components = labels.drop("_merged")
    return components


def _materialize_edges(edges: DataFrame) -> DataFrame | None:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return materialize_if_nonempty(
        edges.filter("a != b").select(*endpoints).distinct(), "edges"
    )


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def priority(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    def propagate_labels(df: DataFrame, left: str, right: str) -> DataFrame:
        label = when(priority(left) < priority(right), col(left)).otherwise(col(right))
        candidates = df.select(
            explode(array("a", "b")).alias("node"), label.alias("offer")
        )
        return candidates.groupBy("node").agg(
            min_by("offer", priority("offer")).alias("component")
        )

    one_hop_labels = propagate_labels(edges, "a", "b")
    directed_edges = edges.select(stack(lit(2), "a", "b", "b", "a").alias("a", "b"))
    labelled_edges = lookup_join(
        directed_edges, one_hop_labels.toDF("a", "near_a"), "a", "inner"
    )
    return propagate_labels(labelled_edges, "near_a", "b")
