"""Local and distributed connected components using union-find."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atalaya.llm.batches import rebatch_by_group
from atalaya.session import stage

EDGE_BATCH_SIZE = 1 << 19


def union_find(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component. Nodes are numbered from 0.

    Each iteration unions all edges at once, attaching each root to its smallest neighbour, then compresses paths.
    """
    parent = np.arange(n_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    return parent


def connected_components(
    edges_df: DataFrame, batch_size: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Given (`id`, `root`) edges, return each node's `id` with the smallest id in its component as `root`.

    In each iteration, tasks run union-find on bounded batches of edges and emit only each node's local
    root. If a node has multiple roots, they are merged in the next iteration, when its edges are
    co-located in one task. Every edge is also redirected to its root's root (pointer jumping). The number
    of iterations is logarithmic in the longest chain. Edges are partitioned by child node, so a large
    component never ends up in a single partition.
    """

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "id", batch_size):
            nodes, endpoints = np.unique_inverse(
                np.stack([batch["id"].to_numpy(), batch["root"].to_numpy()])
            )
            yield pa.record_batch(
                {"id": nodes, "root": nodes[union_find(len(nodes), *endpoints)]}
            )

    while True:
        forest_df = stage(
            edges_df.repartition("id")
            .sortWithinPartitions("id")
            .mapInArrow(find_local_roots, "id bigint, root bigint")
        )
        roots_df = forest_df.groupBy("id").agg(
            F.min("root").alias("root"), F.max("root").alias("other")
        )
        conflicts_df = stage(
            roots_df.where("root < other").selectExpr("id AS root", "root AS higher")
        )
        if conflicts_df.isEmpty():
            return roots_df.drop("other")
        edges_df = forest_df.join(conflicts_df, "root", "left").selectExpr(
            "id", "coalesce(higher, root) AS root"
        )
