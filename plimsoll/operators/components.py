"""Compute the connected components of a graph of any size.

The graph is contracted iteratively: each node is mapped to the lowest-hashed node among itself and
its neighbours, and the edges are relabelled to match (Łącki, Mirrokni and Włodarczyk, "Connected
Components at Scale via Local Contractions", 2018). Each iteration removes a constant fraction of the
nodes in expectation, so even long chains converge quickly. High-degree nodes cause no skew, since the
minimum is aggregated map-side. Once the graph is below a fixed size, it is finished in a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from plimsoll.operators.joins import lookup_join
from plimsoll.settings import MAX_EDGES_PER_TASK
from plimsoll.workspace import materialize, materialize_with_count


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component` to rows with a bigint `node`, given undirected `edges` between `a` and `b`.

    Connected nodes share a component, which is labelled with the id of one of its nodes.
    """
    contractions = []
    edges, n_edges = _materialize_distinct_edges(edges)
    while n_edges > MAX_EDGES_PER_TASK.get(nodes.sparkSession):
        contractions.append(
            materialize(_get_min_neighbour_labels(edges, seed=len(contractions)))
        )
        edges, n_edges = _materialize_distinct_edges(
            _relabel(_relabel(edges, "a", contractions[-1]), "b", contractions[-1])
        )
    labels = materialize(
        edges.coalesce(1).mapInArrow(
            _label_components_locally, "node bigint, label bigint"
        )
    )
    for contraction in reversed(contractions):
        labels = materialize(_relabel(contraction, "label", labels))
    return _relabel(nodes.withColumn("component", col("node")), "component", labels)


def _materialize_distinct_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return materialize_with_count(edges.filter("a != b").select(*endpoints).distinct())


def _get_min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    node_hash, neighbour_hash = (
        xxhash64(lit(seed), endpoint) for endpoint in ("node", "other")
    )
    label = when(
        F.min(neighbour_hash) < node_hash, min_by("other", neighbour_hash)
    ).otherwise(col("node"))
    return (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        .groupBy("node")
        .agg(label.alias("label"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = lookup_join(df, labels.toDF(column, "_label"), [column])
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label the components of a small graph in memory, using union-find with pointer jumping."""
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, node_indices = np.unique(np.hstack(edge_arrays), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"node": nodes, "label": nodes[parent]})
