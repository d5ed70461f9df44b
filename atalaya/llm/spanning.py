"""Connect similar members within groups of any size, without materializing all pairs.

Members are compared in tiles of bounded size. Each tile emits one edge per member, pointing to the
smallest id in its local connected component. A group that fits in one tile needs a single pass. Larger
groups are split into tiles that share a few pivots. Members connected to the best-connected pivot form
the core and need no comparison with each other. A second pass compares non-core members with all others.

The edges give exactly the same connected components as an all-pairs comparison within each group. Cost
is linear for a large group of mutually similar members. It is quadratic for mostly unrelated members,
but the work is split into bounded tiles and distributed across the cluster.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    count,
    explode,
    expr,
    lit,
    min_by,
    xxhash64,
)

from atalaya.llm.batches import SLICE_BYTES, spans, rebatch_by_group
from atalaya.llm.components import union_find
from atalaya.llm.groups import flag_matching_keys
from atalaya.operators.joins import join_aggregate
from atalaya.session import parallelism, stage

# Takes the payloads and offsets of a batch of tiles, and returns a square Boolean similarity matrix per tile.
Compare = Callable[[pa.Array, np.ndarray], Iterable[np.ndarray]]

TILE_ROWS = 1024
# A payload larger than this counts as multiple rows when sizing tiles.
ROW_BYTES = 4096
N_PIVOTS = 8


def find_spanning_edges(
    members: DataFrame,
    payloads: DataFrame,
    compare: Compare,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges (`id`, `root`) connecting the members of each group that `compare` finds similar.

    `members` has columns `group`, `id` and `n_bytes` (the payload size); `payloads` has `id` and
    `payload`. Both are read multiple times. The result may include self-loops.
    """
    n_tiles_expr = (
        f"ceil(sum(greatest(n_bytes, {ROW_BYTES})) / {ROW_BYTES * tile_rows})"
    )
    group_sizes = members.groupBy("group").agg(
        count("*").alias("n"), expr(f"{n_tiles_expr} AS n_tiles")
    )
    candidate_groups = stage(group_sizes.where("n > 1").drop("n"))
    candidates = (
        flag_matching_keys(members, candidate_groups.select("group"), "listed")
        .where("listed")
        .drop("listed")
    )
    sized_members = stage(candidates.join(candidate_groups, "group"))

    pivot_ids = array_distinct(
        array(*(min_by("id", xxhash64("id", lit(k))) for k in range(N_PIVOTS)))
    )
    pivots = (
        sized_members.where("n_tiles > 1")
        .groupBy("group", "n_tiles")
        .agg(explode(pivot_ids).alias("id"))
    )
    pivot_tiles = pivots.selectExpr(
        "group", "id", "explode(sequence(0L, n_tiles - 1)) AS tile", "true AS is_pivot"
    )
    member_tiles = sized_members.selectExpr(
        "group", "id", "pmod(xxhash64(id, group), n_tiles) AS tile", "false AS is_pivot"
    )
    first_pass = stage(
        _compare_in_tiles(member_tiles.unionByName(pivot_tiles), payloads, compare)
    )
    edges = first_pass.select("id", "root")
    if candidate_groups.where("n_tiles > 1").isEmpty():
        return edges

    pivot_edges = first_pass.where("pivot IS NOT NULL").select("group", "id", "pivot")
    pivot_counts = pivot_edges.groupBy("group", "pivot").count()
    cores = pivot_counts.groupBy("group").agg(
        expr("max_by(pivot, struct(`count`, pivot)) AS core")
    )
    large_groups = (
        sized_members.where("n_tiles > 1")
        .join(pivot_edges, ["group", "id"], "left")
        .join(stage(cores), "group", "left")
    )
    large_groups = stage(
        large_groups.selectExpr(
            "group", "id", "n_bytes", "coalesce(pivot = core, false) AS in_core"
        )
    )
    second_pass = _compare_in_tiles(
        _assign_non_core_tiles(large_groups, n_tiles_expr), payloads, compare
    )
    return edges.unionByName(second_pass.select("id", "root"))


def _assign_non_core_tiles(members: DataFrame, n_buckets_expr: str) -> DataFrame:
    """Bucket core and non-core members separately, and pair each non-core bucket with every other bucket as a tile."""
    bucket_counts = members.groupBy("group", "in_core").agg(
        expr(f"{n_buckets_expr} AS n")
    )
    totals = bucket_counts.groupBy("group").agg(
        expr("sum(n) FILTER (WHERE NOT in_core) n_outer"), expr("sum(n) n_parts")
    )
    own_bucket = "if(in_core, n_outer + pmod(xxhash64(id), n_parts - n_outer), pmod(xxhash64(id), n_outer)) AS own"
    other_bucket = "explode(sequence(0L, if(in_core, n_outer, n_parts) - 1)) AS other"
    return (
        join_aggregate(members, totals.where("n_outer > 0"), "group")
        .selectExpr("group", "id", own_bucket, other_bucket)
        .where("own != other")
        .selectExpr(
            "group", "id", "sort_array(array(own, other)) AS tile", "false AS is_pivot"
        )
    )


def _compare_in_tiles(
    assignments: DataFrame, payloads: DataFrame, compare: Compare
) -> DataFrame:
    """Return `group`, `id`, local `root` and smallest connected `pivot` for each member with a match in its tile."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "tile"):
            offsets = np.concatenate(
                [
                    [0],
                    np.flatnonzero(np.diff(batch["tile"].to_numpy())) + 1,
                    [len(batch)],
                ]
            )
            n_bytes = np.add.reduceat(
                pc.binary_length(batch["payload"]).to_numpy(),
                offsets[:-1],
                dtype=np.int64,
            )
            for start, end in spans(n_bytes, SLICE_BYTES):
                yield _find_tile_components(
                    batch[offsets[start] : offsets[end]],
                    offsets[start : end + 1] - offsets[start],
                    compare,
                )

    spark = assignments.sparkSession
    # Use a fixed partition count, since a tile's compute cost is not proportional to its size in bytes.
    n_partitions = max(
        parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    tiles = assignments.withColumn("tile", xxhash64("group", "tile")).join(
        payloads, "id"
    )
    tiles = tiles.repartition(n_partitions, "tile").sortWithinPartitions("tile", "id")
    return tiles.mapInArrow(
        compare_partition, "group bigint, id bigint, root bigint, pivot bigint"
    )


def _find_tile_components(
    batch: pa.RecordBatch, offsets: np.ndarray, compare: Compare
) -> pa.RecordBatch:
    n = len(batch)
    first_match, cross_edges = np.arange(n), []
    for start, adjacency in zip(
        offsets[:-1].tolist(), compare(batch["payload"], offsets), strict=True
    ):
        local_match = adjacency.argmax(axis=1)
        first_match[start : start + len(adjacency)] = start + local_match
        if local_match.any():
            # Members with the same first match are already connected.
            cross_edges.append(
                start
                + np.array(np.nonzero(adjacency & (local_match[:, None] < local_match)))
            )
    root = union_find(
        n, *np.concatenate([[np.arange(n), first_match], *cross_edges], axis=1)
    )
    is_pivot = batch["is_pivot"].to_numpy(zero_copy_only=False)
    pivot = np.full(n, n)
    np.minimum.at(pivot, root[is_pivot], np.flatnonzero(is_pivot))
    columns = {
        "group": batch["group"],
        "id": batch["id"],
        "root": batch["id"].take(root),
        "pivot": batch["id"].take(
            pa.array(pivot[root], mask=is_pivot | (pivot[root] == n))
        ),
    }
    return pa.record_batch(columns).filter(np.bincount(root)[root] > 1)
