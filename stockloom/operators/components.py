"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each pass merges every node into the lowest-hash node among itself and its neighbours. The graph
shrinks by a constant factor on average, so even one long chain takes a logarithmic number of
passes, and a high-degree node costs only a partial aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stockloom.operators.joins import lookup_join
from stockloom.runtime import get_group_limit, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with ``component``, a representative node of its component.

    Nodes that have only self-loops are omitted.
    """
    graph = _normalize_edges(edges)
    node_mappings = []
    while graph.count() > get_group_limit(edges.sparkSession):
        node_mapping = materialize(
            _find_min_hash_neighbours(graph, seed=len(node_mappings))
        )
        for endpoint in ("a", "b"):
            graph = (
                lookup_join(graph, node_mapping.toDF(endpoint, "merged"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("merged", endpoint)
            )
        graph = _normalize_edges(graph)
        node_mappings.append(node_mapping)

    labels = materialize(_label_small_graph(graph))
    for node_mapping in reversed(node_mappings):
        propagated = lookup_join(
            node_mapping, labels.toDF("merged", "component"), "merged"
        )
        labels = materialize(
            propagated.selectExpr("node", "coalesce(component, merged) AS component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("a", "b").filter("a != b")
    return materialize(
        non_loop_edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    )


def _find_min_hash_neighbours(graph: DataFrame, seed: int) -> DataFrame:
    closed_neighbourhoods = graph.selectExpr(
        "stack(4, a, b, b, a, a, a, b, b) AS (node, neighbour)"
    )
    return closed_neighbourhoods.groupBy("node").agg(
        expr(f"min_by(neighbour, xxhash64({seed}, neighbour)) AS merged")
    )


def _label_small_graph(graph: DataFrame) -> DataFrame:
    """Label components with union-find. The caller must check that the graph fits in a single task."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent, node_type = {}, None

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            node_type = batch["a"].type
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                low, high = sorted((find_root(a), find_root(b)))
                parent[high] = low
        if nodes := list(parent):
            columns = {"node": nodes, "component": [find_root(node) for node in nodes]}
            yield pa.record_batch(
                {name: pa.array(values, node_type) for name, values in columns.items()}
            )

    return graph.coalesce(1).mapInArrow(
        label_partition, graph.toDF("node", "component").schema
    )
