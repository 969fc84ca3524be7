"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the neighbour with the smallest hash. This removes a constant fraction of
the nodes regardless of graph topology, so even a long chain converges in a logarithmic number of iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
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
    when,
    xxhash64,
)

from hearthline.scaling.checkpoints import checkpoint, snapshot
from hearthline.scaling.joins import Dimension, join_dimension
from hearthline.settings import get_max_group_rows


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with its component. ``edges`` has the bigint columns ``node`` and ``neighbour``.

    Returns ``node`` and ``component``, where the component id is the id of one of its members. Nodes that
    have only self-loops are excluded.
    """
    max_group_rows = get_max_group_rows(edges.sparkSession)
    mappings: list[Dimension] = []
    edges, edge_count = snapshot(_normalize_edges(edges))
    while edge_count > max_group_rows:
        mappings.append(
            Dimension.measure(
                _pick_representatives(edges, seed=len(mappings)), ["node"]
            )
        )
        edges, edge_count = snapshot(
            _normalize_edges(_contract_edges(edges, mappings[-1])).distinct()
        )

    labels = _label_components_in_memory(edges)
    for representatives in reversed(mappings):
        joined_df = join_dimension(
            representatives.frame,
            labels.withColumnRenamed("node", "leader"),
            ["leader"],
        )
        labels = joined_df.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return checkpoint(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(col("node") != col("neighbour")).select(
        least("node", "neighbour").alias("node"),
        greatest("node", "neighbour").alias("neighbour"),
    )


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""

    def hash_node(col_name: str) -> Column:
        return xxhash64(lit(seed), col_name)

    min_hash_node = when(
        hash_node("node") < hash_node("neighbour"), col("node")
    ).otherwise(col("neighbour"))
    candidates = edges.select(
        min_hash_node.alias("offer"), explode(array("node", "neighbour")).alias("end")
    )
    return candidates.groupBy(col("end").alias("node")).agg(
        min_by("offer", hash_node("offer")).alias("leader")
    )


def _contract_edges(edges: DataFrame, representatives: Dimension) -> DataFrame:
    """Replace both endpoints of each edge with their representatives, swapping the endpoints after each join."""
    swapped_cols = [col("neighbour").alias("node"), col("leader").alias("neighbour")]
    return representatives.attach(
        representatives.attach(edges).select(*swapped_cols)
    ).select(*swapped_cols)


def _label_components_in_memory(edges: DataFrame) -> DataFrame:
    """Label components in memory using hooking and pointer jumping. The edges must fit in a single task."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = np.hstack(
            [
                np.empty((2, 0), np.int64),
                *(np.stack(batch.columns) for batch in batches),
            ]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        src, dst = node_indices.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch([nodes, nodes[root]], names=["node", "component"])

    return edges.coalesce(1).mapInArrow(label_partition, "node long, component long")
