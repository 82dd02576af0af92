"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the node with the lowest hash among itself and its neighbours. This takes
one aggregation and two joins, so high-degree nodes are pre-aggregated and no adjacency list is collected in a
single task. On average an iteration removes a constant fraction of the nodes, even from a long chain, and dense
subgraphs collapse immediately.
"""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from kinledger.operators.keyed import with_group_aggregates
from kinledger.sources.storage import materialize

LOCAL_EDGE_THRESHOLD = 200_000


def connected_components(
    edges: DataFrame,
    group_keys: Sequence[str] = (),
    max_local_edges: int = LOCAL_EDGE_THRESHOLD,
) -> DataFrame:
    """Map each ``node`` in the ``source``-``target`` edges to its ``component``, identified by its smallest node."""
    labels = materialize(label_components(edges, group_keys, max_local_edges))
    return with_group_aggregates(
        labels, [*group_keys, "label"], F.min("node").alias("component")
    ).drop("label")


def label_components(
    edges: DataFrame,
    group_keys: Sequence[str] = (),
    max_local_edges: int = LOCAL_EDGE_THRESHOLD,
) -> DataFrame:
    """Assign each ``node`` in the ``source``-``target`` edges a ``label`` that is unique to its component.

    Each combination of ``group_keys`` is a separate graph. ``edges`` is read twice and should be materialised.
    Contraction runs until at most ``max_local_edges`` edges remain. That bounded remainder is then resolved in
    memory, which avoids a long tail of nearly empty iterations.
    """
    group_keys = list(group_keys)
    label_stack = []
    for iteration in count():
        label_stack.append(
            materialize(_find_merge_targets(edges, group_keys, iteration))
        )
        edges = materialize(_contract_edges(edges, label_stack[-1], group_keys))
        edge_count = edges.count()
        if edge_count <= max_local_edges:
            break
    if edge_count:
        label_stack.append(
            edges.groupBy(*group_keys).applyInPandas(
                _label_components_locally, label_stack[-1].schema
            )
        )

    labels = label_stack.pop()
    while label_stack:
        later_labels = labels.select(
            *group_keys, col("node").alias("label"), col("label").alias("later_label")
        )
        labels = label_stack.pop().join(later_labels, [*group_keys, "label"], "left")
        labels = labels.select(
            *group_keys, "node", coalesce("later_label", "label").alias("label")
        )
        if label_stack:
            labels = materialize(labels)
    return labels


def symmetrise_edges(edges: DataFrame, *keep_columns: str) -> DataFrame:
    """Return each edge in both directions as ``node`` and ``neighbour``."""
    directions = (("source", "target"), ("target", "source"))
    edge_structs = [
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in directions
    ]
    return edges.select(*keep_columns, inline(array(*edge_structs)))


def _find_merge_targets(
    edges: DataFrame, group_keys: list[str], iteration: int
) -> DataFrame:
    node_hash, neighbour_hash = (
        xxhash64(lit(iteration), name) for name in ("node", "neighbour")
    )
    candidate = when(node_hash <= neighbour_hash, col("node")).otherwise(
        col("neighbour")
    )
    return (
        symmetrise_edges(edges, *group_keys)
        .groupBy(*group_keys, "node")
        .agg(min_by(candidate, least(node_hash, neighbour_hash)).alias("label"))
    )


def _contract_edges(
    edges: DataFrame, labels: DataFrame, group_keys: list[str]
) -> DataFrame:
    for side in ("source", "target"):
        edges = edges.join(
            labels.withColumnsRenamed({"node": side, "label": f"{side}_label"}),
            [*group_keys, side],
        )
    endpoints = ("source_label", "target_label")
    cross_edges = edges.where(col("source_label") != col("target_label"))
    return cross_edges.select(
        *group_keys,
        least(*endpoints).alias("source"),
        greatest(*endpoints).alias("target"),
    ).distinct()


def _label_components_locally(edges: pd.DataFrame) -> pd.DataFrame:
    """Label a small graph in memory using vectorised union-find with path compression."""
    codes, nodes = pd.factorize(
        pd.concat([edges["source"], edges["target"]]), sort=True
    )
    endpoints = codes.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (parent[endpoints[0]] != parent[endpoints[1]]).any():
        np.minimum.at(
            parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    group_values = {
        name: edges[name].iloc[0]
        for name in edges.columns
        if name not in ("source", "target")
    }
    return pd.DataFrame({**group_values, "node": nodes, "label": nodes[parent]})
