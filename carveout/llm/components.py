"""Distributed connected components for graphs that are too large for one machine.

Large-star and small-star steps repeatedly link nodes to smaller ids until each component is a star
rooted at its minimum node (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
Before each iteration, every task merges components locally within a bounded partition of edges,
which removes most edges of dense components at once. Each iteration is checkpointed, so losing an
executor only requires recomputing part of one iteration.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carveout.llm.cluster import distribute_library, checkpoint_to_storage
from carveout.operators.joins import lookup_join

EDGES_PER_TASK = 2_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` with the minimum node of its component as ``root``. Roots are omitted.

    ``edges`` must have two non-null bigint columns. Edges are undirected and may be duplicated.
    """
    distribute_library(edges.sparkSession)
    edges = checkpoint_to_storage(edges.toDF("node", "root"), "edges")
    while num_edges := edges.count():
        partitioned_df = edges.repartition(-(-num_edges // edges_per_task))
        edges = checkpoint_to_storage(
            partitioned_df.mapInArrow(_merge_partition_components, edges.schema),
            "forest",
        )
        if _is_star_forest(edges):
            break
        edges = _small_star(_large_star(edges))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root points to another root."""
    with_self_loops = edges.unionByName(
        edges.select(F.col("root").alias("node"), "root")
    )
    nodes_df = with_self_loops.groupBy("node").agg(
        (F.min("root") < F.max("root")).alias("torn")
    )
    return nodes_df.filter("torn").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of its neighbourhood."""
    joined_df = lookup_join(edges, _min_root_per_node(edges), {"root": "node"})
    return checkpoint_to_storage(
        joined_df.select("node", F.coalesce("lowest", "root").alias("root")), "edges"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    relinked_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = lookup_join(edges, _min_root_per_node(edges), ["node"])
    stars_df = joined_df.select(
        relinked_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()
    return checkpoint_to_storage(stars_df, "edges")


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _merge_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one star per connected component, using union-find."""
    edge_arrays = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = parent != np.arange(len(nodes))
    yield pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[parent[is_non_root]]}
    )
